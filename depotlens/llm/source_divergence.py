"""How the sources of each language differ in the words they use.

Map tasks count terms in numpy: terms of up to 8 bytes become one 64-bit word,
those of up to 16 bytes two, and both are put in order by a radix sort, so that
equal terms form runs. Longer terms are sorted as bytes, one bucket for each
length. Only counts per source and term are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.rows import stored

SLICE_BYTES = 8 << 20  # texts sorted together; a longer text is a slice of its own
PAIR_CELLS = 1 << 21
SCALE = 1_000_000_000

# ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 0 for b in range(256)).lower()
_FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows of unsigned 64-bit words, by 16 bits at a time from the last on."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            if digits.min(initial=0xFFFF) != digits.max(initial=0):
                order = order[np.argsort(digits[order], kind="stable")]  # a radix sort for 16-bit numbers
    return order


def _runs(keys: list[np.ndarray], group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, length and number of documents of each run of equal keys and groups."""
    begins = np.ones(len(doc), bool)
    begins[1:] = group[1:] != group[:-1]
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(begins)
    new_doc = begins.astype(np.int64)
    new_doc[1:] |= doc[1:] != doc[:-1]
    return first, np.diff(first, append=len(doc)), np.add.reduceat(new_doc, first)


def count_slice(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Group, term, occurrences and documents, in one part for each bucket of term lengths.

    ``groups`` numbers the group of each text, in ascending order.
    """
    data = b"\0".join([b"", *texts, bytes(16)]).translate(_LETTERS)
    letters = np.frombuffer(data, np.uint8) != 0
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    docs = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts)))
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # the 8 bytes from every position on
    for n_words in (1, 2):
        bucket = np.flatnonzero((sizes > 8 * n_words - 8) & (sizes <= 8 * n_words))
        if len(bucket):
            at, size = starts[bucket], sizes[bucket]
            words = [eight[at + 8 * i].astype(np.uint64) & _FIRST_BYTES[np.minimum(size - 8 * i, 8)] for i in range(n_words)]
            order = radix_order(words)
            words, doc = [w[order] for w in words], docs[bucket][order]
            first, n, n_docs = _runs(words, groups[doc], doc)
            terms = np.column_stack([w[first] for w in words]).astype(">u8").view(f"S{8 * n_words}").ravel()
            yield groups[doc][first], terms.tolist(), n, n_docs
    for size in np.unique(sizes[sizes > 16]):
        bucket = np.flatnonzero(sizes == size)
        terms = np.ndarray(len(data) - size + 1, f"S{size}", data, strides=(1,))[starts[bucket]]
        order = np.argsort(terms, kind="stable")
        terms, doc = terms[order], docs[bucket][order]
        first, n, n_docs = _runs([terms], groups[doc], doc)
        yield groups[doc][first], terms[first].tolist(), n, n_docs


def _slices(rows: list[tuple]) -> Iterator[list[tuple]]:
    part, size = [], 0
    for row in rows:
        if part and size + len(row[2]) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(row)
        size += len(row[2])
    if part:
        yield part


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = sorted(zip(*(c.to_pylist() for c in batch.columns)), key=itemgetter(0, 1))
        for part in _slices(rows):
            names = sorted({row[:2] for row in part})
            number = {name: i for i, name in enumerate(names)}
            langs, sources = (pa.array(c, pa.string()) for c in zip(*names))
            for group, terms, n, n_docs in count_slice([r[2] for r in part], np.array([number[r[:2]] for r in part])):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(group)), sources.take(pa.array(group)),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n), pa.array(n_docs)],
                    names=["lang", "source", "term", "n", "n_docs"])


def _texts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Occurrences (n) and documents (n_docs) of every term per language and source.

    A term is a run of letters, of which only A-Z are lower-cased; every character
    outside ASCII is a letter. Nulls count as empty, and every row is a document.
    """
    texts = _texts(docs, lang_col, source_col, text_col).withColumn("text", F.col("text").cast("binary"))
    counted = texts.mapInArrow(_count_batches, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in whole billionths, plus one."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the differences of all pairs of a language's sources over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list] = {}
        for lang, shares in zip(*(c.to_pylist() for c in batch.columns)):
            by_lang.setdefault(lang, []).append(shares)
        for lang, rows in by_lang.items():
            p = np.array(rows, np.int64)
            step = max(1, PAIR_CELLS // p.shape[1] ** 2)
            for i in range(0, len(p), step):
                one, other = p[i:i + step, :, None], p[i:i + step, None, :]
                sums[lang] = sums.get(lang, 0) + ((one - other) ** 2 // (one + other)).sum(axis=0)
    for lang, values in sums.items():
        one, other = np.nonzero(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(one), pa.string()), pa.array(one), pa.array(other), pa.array(values[one, other])],
            names=["lang", "one", "other", "value"])


def compare_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, lang_col: str = "lang",
                    source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Return lang, source, part, item, value and rank: what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by the difference of their
    term shares, summed over the terms in at least ``min_docs`` documents of the
    language. Part ``term`` lists the ``top_terms`` terms that a source uses more
    than the language as a whole. The difference of two shares p and q is
    (p - q)^2 / (p + q), in whole numbers. Nulls count as empty; an empty table
    gives an empty result, and other columns are ignored.
    """
    counts = term_counts(docs, lang_col, source_col, text_col)
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("n_docs") >= min_docs), "terms")
    totals = (kept.select("lang", F.explode("by_source").alias("s")).groupBy("lang", F.col("s.source").alias("source"))
              .agg(F.sum("s.n").alias("total")))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = _texts(docs, lang_col, source_col, text_col).select("lang", "source").distinct()
    languages = stored(
        groups.join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total"))
        .join(terms, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0))), "languages")

    counted = kept.join(languages.select("lang", "sources", "total", "terms"), "lang").withColumn("found", F.map_from_entries("by_source"))
    n = F.transform("sources", lambda s: F.struct(
        s["source"].alias("source"), F.coalesce(F.try_element_at("found", s["source"]), F.lit(0)).alias("n"), s["total"].alias("total")))
    shares = counted.select("lang", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("q"), F.transform(n, lambda s: F.struct(
        s["source"].alias("source"), s["n"].alias("n"), share(s["n"], s["total"], F.col("terms")).alias("p"))).alias("sources"))

    sums = (shares.select("lang", F.col("sources.p").alias("shares"))
            .mapInArrow(_pair_sums, "lang string, one long, other long, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    pairs = (languages.select("lang", "sources", F.posexplode("sources.source").alias("one", "source"))
             .select("lang", "one", "source", F.posexplode("sources.source").alias("other", "item")).where("one != other")
             .join(sums, ["lang", "one", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    typical = (shares.select("lang", "term", "q", F.explode("sources").alias("s")).where("s.n > 0 and s.p > q")
               .select("lang", F.col("s.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                       _difference(F.col("s.p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
