"""Source comparison, personal data and centroid clusters. Texts, numbers and addresses are made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np

from depotlens.llm import centroid_clusters, personal_data, source_divergence

DOCS = "doc_id long, text string, lang string, source string, n long, term string, found string"


def compared_by_force(rows, min_docs, top):
    counts, docs = collections.defaultdict(collections.Counter), collections.Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        docs.update((lang or "", t) for t in set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for (of, t), n in docs.items() if of == lang and n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (count[t] + 2) // total for t in kept]

        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        overall = shares(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()))
        for source, p in own.items():
            parts = {"pair": [(sum((a - b) ** 2 // (a + b) for a, b in zip(p, q)), other) for other, q in own.items() if other != source],
                     "term": [((a - b) ** 2 // (a + b), t) for a, b, t in zip(p, overall, kept) if a > b and counts[lang, source][t]]}
            for part, found in parts.items():
                found = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:top if part == "term" else None]
                out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_sources_compared(stored_rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 500)
    rng = random.Random(1)
    terms = ["a", "Of", "THE", "eightlet", "ninelette", "sixteen-letters", "abcdefghijklmnop", "abcdefghijklmnopq", "é", "Éa", "漢字" * 9, "x" * 3000, "abcdefgh", "abcdefghi"]
    rows = [(i, rng.choice(" \n.1").join(rng.choices(terms, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), 1, "t", "f")
            for i in range(150)]
    rows += [(1, None, "en", "nothing", 0, None, None), (1, "", "xx", "one", 0, None, None), (1, "...", "xx", "two", 0, None, None), rows[0], rows[0]]
    docs = stored_rows(rows, DOCS)
    got = source_divergence.compare_sources(docs, min_docs=20, top_terms=3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == compared_by_force(rows, 20, 3)
    assert source_divergence.compare_sources(docs.where("false")).count() == 0


def test_radix_order_is_stable():
    rng = np.random.default_rng(2)
    words = [rng.integers(0, 3, 500).astype(np.uint64) << np.uint64(61), rng.integers(0, 1 << 63, 500).astype(np.uint64) % np.uint64(5)]
    assert source_divergence.radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()


def spans_by_force(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    tests = (lambda m, d: True, lambda m, d: all(int(n) <= 255 for n in m.split(".")),
             lambda m, d: 12 <= len(d) <= 19 and luhn(d), lambda m, d: 9 <= len(d) <= 15)
    return sorted((m.start(), kind, m.end()) for kind, (p, test) in enumerate(zip(patterns, tests))
                  for m in re.finditer(p, text) if test(m[0], re.sub("[^0-9]", "", m[0])))


def test_base_spans():
    rng = random.Random(3)
    for letters in ("a@.-1 %", "01.25 ", "+1 ().-5a", "0123456789- ", "a@b.1+_"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randrange(40)))
            assert [s[:3] for s in personal_data.find_spans(text) if s[1] < 4] == spans_by_force(text), text


def test_checksums_and_context():
    def found(text):
        return [(personal_data.KINDS[kind], text[start:end], score >= personal_data.SURE) for start, kind, end, score in personal_data.find_spans(text)]

    assert found("IBAN DE89 3704 0044 0532 0130 00 AND more") == [("iban", "DE89 3704 0044 0532 0130 00", True)]
    assert found("IBAN DE88 3704 0044 0532 0130 00, XX89 3704 0044 0532 0130 00") == []
    assert found("my ssn: 078-05-1120") == [("ssn", "078-05-1120", True)]
    assert found("part 078-05-1120") == [("ssn", "078-05-1120", False)]
    assert found("numéro INSEE 1 84 12 76 451 089 46") == [("nir", "1 84 12 76 451 089 46", True)]
    assert found("INSEE 1 84 12 76 451 089 47") == []


def test_personal_data_of_odd_texts(stored_rows):
    long = "1" * 300_000 + "a" * 300_000 + "@" * 1000 + "1." * 100_000
    rows = [(1, None), (2, ""), (3, "é𝄞 a@b.example 10.0.0.1"), (3, "é𝄞 a@b.example 10.0.0.1"), (None, "+1 (555) 010-9999"), (4, long), (5, "4111 1111 1111 1111")]
    docs = stored_rows([(i, t, "", "", 0, "", "") for i, t in rows], DOCS)
    got = {r.doc_id: r for r in personal_data.count_personal_data(docs).collect()}
    for i, text in rows:
        if text != long:
            base = [f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in spans_by_force(text or "")]
            assert got[i].spans == ",".join(base) and got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
            assert sum((got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone)) == len(base)
    assert got[4].n_ip == 25_000
    assert personal_data.count_personal_data(docs.where("false")).count() == 0


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(4)
    for width, spread in ((1, 3), (3, 2), (8, 50), (64, 200)):
        centroids, vectors = rng.integers(-spread, spread, (23, width)), rng.integers(-2 * spread, 2 * spread, (300, width))
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = centroid_clusters.NearestCentroid(centroids).find(vectors)
        assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters(stored_rows):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) + i % 3).tolist(), "x") for i in range(300)] + [(7, [0.5] * 6, "x")] * 40
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [None] * 6, "x"), (903, [math.inf] * 6, "x"), (904, [math.nan] * 6, "x"), (905, [], None)]
    table = stored_rows(rows + odd, "vec_id long, embedding array<double>, cluster string")
    got = centroid_clusters.cluster_vectors(table, clusters=5, rounds=3, dimensions=6).collect()

    whole = np.array([[math.floor(256 * x) for x in v] for _, v, _ in rows])
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), whole[i].tolist()))[:5]
    centroids = whole[first]
    for last in (False, False, False, True):
        apart = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = apart.argmin(axis=1), apart.min(axis=1)
        if not last:
            centroids = np.array([whole[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else centroids[k] for k in range(5)])
    want = sorted((rows[i][0], int(k), int(distance[i]), int(distance[nearest == k].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for i, k in enumerate(nearest))
    assert sorted(map(tuple, got)) == want
    huge = stored_rows([(None, [1e300, -1e300], "x"), (1, [1.0, 2.0], "x")], "vec_id long, embedding array<double>, cluster string")
    assert [r.distance for r in centroid_clusters.cluster_vectors(huge, dimensions=2).collect()] == [0, 0]
    assert centroid_clusters.cluster_vectors(table.where("false")).count() == 0
