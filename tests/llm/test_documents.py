"""Copies, near-copies, mixing, secrets and quality. Texts, labels and credentials are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import string

import numpy as np
from depotlens.llm import exact_dedup, mixing, quality, secret_scan, shingle_join
from depotlens.llm.rows import ROW, stored, with_row_key

SCHEMA = "doc_id long, text string, source string, size int, rank int, node long"


def words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(n)]


def test_copies(stored_rows):
    texts = ["Same TEXT", "same text", "SAME text", "É", "é", None, "", "x" * 50_000, "x" * 50_000 + "y", "Same TEXT"]
    rows = [(i, t, "s", 0, 0, 0) for i, t in enumerate(texts)] + [(9, "Same TEXT", "s", 0, 0, 0), (None, "alone", None, 0, 0, 0)]
    docs = stored_rows(rows, SCHEMA)
    got = exact_dedup.text_groups(with_row_key(docs)).collect()
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[hashlib.sha256((t or "").encode().lower()).hexdigest()].append(i)
    assert len(got) == len(rows)
    for r in got:
        own = groups[r.text_sha256]
        assert r.group_size == len(own) and r.keep_id == max((i for i in own if i is not None), default=None)
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(docs.where("false")).count() == 0


def test_trie_splits_edges():
    trie = exact_dedup.Trie()
    for i, key in enumerate([b"abcd", b"abxy", b"ab", b"abcd", b"", b"q"]):
        trie.insert(key, (-i, 0), 1, key)
    assert {d: (best[0], n) for best, n, d in trie.ends} == {
        b"abcd": (-3, 2), b"abxy": (-1, 1), b"ab": (-2, 1), b"": (-4, 1), b"q": (-5, 1)}


def similar_by_force(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= percent * (len(a) + len(sets[j]) - both) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_similar_documents_match_all_pairs(stored_rows, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 8)  # so that groups here span several blocks
    rng = random.Random(8)
    passage, texts = words(rng, 60), [None, "", " \n", "one", "One", "one two", "a b c", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    for size in (12, 40, 90, 300):
        base = words(rng, size)
        for edits in [0, 0, *[1] * 12, *[2] * 6, 4, 9]:
            copy = list(base)
            for _ in range(edits * size // 100 + (edits > 0)):
                copy[rng.randrange(size)] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    texts += [" ".join(passage + words(rng, 30)) for _ in range(30)]
    docs = stored_rows([(i, t, "s", 0, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    for width, percent in ((3, 90), (5, 80)):
        got = shingle_join.join_similar(with_row_key(docs), width, percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == similar_by_force(texts, width, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_linked_sets_share_signatures_whose_number_follows_from_size():
    rng = np.random.default_rng(3)
    frequent = np.full(1 << shingle_join.COUNT_BITS, 20, np.uint8)
    for percent, most in ((90, 0.35), (80, 0.8)):
        limit = shingle_join.small_set_limit(percent)
        for size in (10, 49, 50, 99, 100, 111, 300, 2000):
            one = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
            common = one[np.sort(rng.permutation(size)[:-(-percent * size // 100)])]
            (a, least_a), (b, least_b) = (shingle_join.signatures(s, frequent, limit, percent) for s in (one, common))
            assert size < 11 or len(np.intersect1d(a, b)) >= max(least_a, least_b)
            assert size < 111 or len(a) <= most * size


def test_mix_reaches_targets(stored_rows):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice([1, 3, 10, 40, 200])), rng.choice(["a", "a", "a", "b", "c", "dd", None]), 0, 0, 0)
            for i in range(4000)] + [(None, None, "empty", 0, 0, 0), (7, "", "empty", 0, 0, 0)]
    mixed = mixing.mix(stored_rows(rows, SCHEMA)).collect()
    assert len(mixed) == len(rows)
    totals, taken, target = collections.Counter(), collections.Counter(), {}
    for r in mixed:
        totals[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.size == len((r.text or "").split())
    assert abs(sum(target.values()) - 1.5 * sum(totals.values())) < 1
    for source, total in totals.items():
        assert target[source] <= 2 * total + 1e-6
        assert abs(taken[source] - target[source]) <= 0.03 * target[source] + 200


def test_secrets_match_patterns(stored_rows):
    key, blob = "AKIA" + "Q7" * 8, "kJ8dPq2LxZ0vRt5WmN3bYc7HgF1sAa9E"
    texts = [
        None, "", f'ü😀 password = "{blob}" and {key}.', "token=abc secret :abcdefghij", "TOKEN: 0123456789abcdef0123456789abcdef01",
        "api_key='short' apikey=longenough1", f"{key}{key} AKIA123", "f" * 31 + " " + "e" * 32, blob, "a-1-" * 30, "secret==abcdefghi",
        "nothing to see here, only-some-hyphenated-words-1",
    ]
    patterns = (
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 16), ("hex", re.compile("[0-9a-f]+"), 32))
    got = {r.doc_id: r for r in secret_scan.scan_secrets(stored_rows([(i, t, "s", 0, 0, 0) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, least) in enumerate(patterns)
                       for m in p.finditer(text or "") if len(m[2] if name == "assign" else m[0]) >= least)
        listed = ",".join(s for *_, s in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("random")] == [s for *_, s in spans]
    assert f"random:0:{len(blob)}" in got[8].spans and "random" not in got[9].spans


def test_random_runs_after_names_and_without_digits(stored_rows):
    rng = random.Random(6)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # made-up tokens: text before, alphabet, length, padding
    cases = [("auth=", "0123456789ABCDEF", 40, ""), ("?sig=", upper + "234567", 40, ""), ("x ", upper + lower, 20, ""),
             ("key_of_the_long_named_service=", upper + lower + "0123456789", 40, ""), ("x ", lower, 64, ""), ("v=", upper + lower, 18, "==")]
    rows = [(i, before + "".join(rng.choices(letters, k=n)) + end, "s", 0, 0, 0)
            for i, (before, letters, n, end) in enumerate(case for case in cases for _ in range(200))]
    kept = collections.Counter()
    for r in secret_scan.scan_secrets(stored_rows(rows, SCHEMA)).collect():
        before, _, n, end = cases[r.doc_id // 200]
        kept[r.doc_id // 200] += f"random:{len(before)}:{len(before) + n + len(end)}" in r.spans.split(",")
    assert all(kept[i] >= 188 for i in range(len(cases))), kept
    regular = stored_rows([(0, "auth=" + "ab" * 20, "s", 0, 0, 0), (1, "=" * 50, "s", 0, 0, 0)], SCHEMA)
    assert all("random" not in r.spans for r in secret_scan.scan_secrets(regular).collect())


def test_quality_learns_held_out_texts(spark, stored_rows):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        text = " ".join(w + rng.choice(["", "", ","]) for w in words(rng, rng.randrange(5, 300)))
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text, "s", 0, 0, 0))
        labels.append((i, int(i % 3 > 0)))
    docs = stored_rows(rows + [(9001, None, None, 0, 0, 0), (9002, "", None, 0, 0, 0)], SCHEMA)
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.train(docs, table.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    assert 0 <= scores[9001] == scores[9002] <= 1
    assert quality.train(docs, table.where("false")) is None
    assert quality.score(docs, None).first().score == 0.5
    assert ROW not in docs.columns


def test_secrets_of_long_lists(stored_rows):
    """Time grows with the number of keys, not faster, and positions stay right over many blocks of matches."""
    rng = random.Random(9)
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(5000)]
    row = secret_scan.scan_secrets(stored_rows([(1, " ".join(keys), "s", 0, 0, 0)], SCHEMA)).first()
    assert row.n_access == 5000
    assert [s for s in row.spans.split(",") if s.startswith("access")] == [f"access:{21 * i}:{21 * i + 20}" for i in range(5000)]


def random_runs_by_force(text):
    """The battery and its control of false discoveries, one run after the other."""
    def tail(z):
        z = min(max(z, -8), 8)
        return 1 / (1 + math.exp(1.5976 * z + 0.07056 * z ** 3))

    def chance(run):
        run = run.rstrip("=")
        letters = next((a for p, a in secret_scan.ENCODINGS if re.fullmatch(p, run)), secret_scan.WIDEST)
        n, k, codes = len(run), len(letters), [letters.find(c) + 1 for c in run]
        uniform = (sum(run.count(c) ** 2 for c in letters) * k / n - n - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
        above = [c > k / 2 for c in codes]
        expected = 1 + 2 * sum(above) * (n - sum(above)) / n
        spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 0.25))
        changes = 1 + sum(a != b for a, b in zip(above, above[1:]))
        serial = sum((a - (k + 1) / 2) * (b - (k + 1) / 2) for a, b in zip(codes, codes[1:])) / ((k * k - 1) / 12) / math.sqrt(n - 1)
        return min(1, 3 * min(tail(uniform), 2 * tail(abs((changes - expected) / spread)), 2 * tail(abs(serial))))

    runs = [m for m in re.finditer(secret_scan.RUN, text) if re.search("[A-Za-z]", m[0])]
    mean = sum(len(m[0]) for m in runs) / max(len(runs), 1)
    weighted = sorted((chance(m[0]) * mean / len(m[0]), *m.span()) for m in runs)
    dismissed = max((i + 1 for i, (p, *_) in enumerate(weighted) if p <= (i + 1) * secret_scan.FALSE_DISMISSALS / len(weighted)), default=0)
    return sorted(span for _, *span in weighted[dismissed:])


def test_random_runs_equal_a_plain_version(stored_rows):
    rng = random.Random(10)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghij", string.ascii_letters + string.digits, string.ascii_letters + "+/"]
    texts = [" ".join("".join(rng.choices(a, k=rng.randrange(15, 70))) if rng.random() < 0.6 else rng.choice(["ab", "abcdefgh", "xyz-1"]) * 9
                      for a in rng.choices(alphabets, k=rng.randrange(1, 9))) for _ in range(60)]
    rows = stored_rows([(i, t, "s", 0, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    for r in secret_scan.scan_secrets(rows).collect():
        found = [[int(n) for n in s.split(":")[1:]] for s in r.spans.split(",") if s.startswith("random")]
        assert found == random_runs_by_force(texts[r.doc_id]), texts[r.doc_id]


def test_rows_keep_their_columns_in_the_mix(stored_rows):
    docs = stored_rows([(i, "w " * (1 + i % 50), f"s{i % 3}", 999, i, i) for i in range(300)], SCHEMA)
    mixed = mixing.repeat(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r["size"] == 999 and r["rank"] == r.doc_id for r in rows)
    taken = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    assert collections.Counter(r.doc_id for r in rows) == {i: n for i, n in taken.items() if n}


def test_signatures_of_sets_are_shuffled_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(shingle_join, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or stored(df, name))
    clusters = shingle_join._clusters(spark.sql("select id % 5 node, 10L size, 1L needed, id % 7 signature from range(35)"), 80)
    assert plans[0].split("Physical Plan")[1].count("Exchange") == 1
    assert {(r.node, r.cluster) for r in clusters.collect()} == {(n, 0) for n in range(5)}
