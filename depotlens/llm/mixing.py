"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target divided by its size. These expectations are added up along the source,
after one random offset, and a document is emitted once for each whole number
that its own share of the sum crosses. Documents lie in the order of their
sizes, so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.rows import ROW, with_stored_row_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UNIT = 1 << 20  # one copy, in the whole numbers in which expected copies are added
STRATA = 512  # parts into which the documents of one source and size class are dealt
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets per source from rows of (source, source_size): adds target.

    Sources in ascending order of code points, null last, weigh ``weights`` in
    turn and divide ``share`` times all words. None gets more than ``most`` times
    its own size; what is left over goes to the others by their weights. The
    number of sources, not of documents, bounds the work here.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(w) for w in weights)), (turn % len(weights) + 1).cast("int"))
    full_at = Window.orderBy("fills", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # sources fill up in the order of cap / weight; the level is the highest at which one stays within its cap
    ranked = (sizes.withColumn("weight", weight.cast("double"))
              .withColumn("cap", most * F.col("source_size"))
              .withColumn("fills", F.col("cap") / F.col("weight"))
              .withColumn("capped", F.coalesce(F.sum("cap").over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(full_at.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
              .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills"), F.col("level"))).over(everything)))
    return ranked.select("source", "source_size", F.least(
        "cap", F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")).alias("target"))


def copies(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Return the row key, size (words), source_size, target and copies of every row, also those with 0 copies.

    A null text has size 0; rows without a source form one source; repeated rows
    count separately; an empty table stays empty. No row gets more than
    ``most`` copies, rounded up. The result depends on the rows and ``seed``
    only. ``docs`` must have a stored row key.
    """
    sized = docs.select(
        ROW, F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col, text_col).alias("order"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
    # equal keys for documents of one source and nearly one size, dealt over strata so that no part is large
    placed = (sized.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
              .withColumn("stratum", F.pmod("order", F.lit(STRATA)).cast("int")))
    parts = placed.groupBy("source", "class", "stratum").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    expected = source_targets(sources, weights, share, most).withColumn(
        "each", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(F.lit(0)))
    along = Window.partitionBy("source").orderBy("class", "stratum").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("source"), F.lit(""))), F.lit(UNIT))
    begins = (parts.join(expected.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("begin", offset + F.coalesce(F.sum(F.col("docs") * F.col("each")).over(along), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("class").alias("c"), F.col("stratum").alias("s"),
                      "source_size", "target", "each", "begin"))
    within = Window.partitionBy("source", "class", "stratum").orderBy("order", ROW)
    ranked = placed.withColumn("rank", F.row_number().over(within))
    upto = F.col("begin") + F.col("rank") * F.col("each")
    crossed = (F.floor(upto / UNIT) - F.floor((upto - F.col("each")) / UNIT)).cast("long")
    return (ranked.join(begins, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("c"))
                        & (F.col("stratum") == F.col("s")))
            .select(ROW, "size", "source_size", "target", crossed.alias("copies")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with what ``copies`` returns for each row; columns of the input with one of these names are replaced."""
    keyed = with_stored_row_key(docs)
    return copies(keyed, **options).join(keyed.drop("size", "source_size", "target", "copies"), ROW).drop(ROW)


def repeat(docs: DataFrame, **options) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it, all columns unchanged."""
    keyed = with_stored_row_key(docs)
    taken = copies(keyed, **options).where("copies > 0")
    each = taken.select(ROW, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_turn")).select(ROW)
    return each.join(keyed, ROW).select(*docs.columns)
