"""Secrets in texts: assigned values, access keys, long hex strings and random-looking runs.

Everything here is Spark SQL expressions over one scan; nothing is shuffled.
Fixed patterns find the first three kinds. For the fourth, each long run of key
characters, unless of digits alone, is tested for randomness over the alphabet of
its inferred encoding: uniform characters (chi-squared), runs above and below
the middle, and correlation of neighbours. Runs that fail are dismissed under
false-discovery control within the document, in which longer runs weigh more
since the tests tell more about them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# 20 key characters or more, of which '=' is one only as padding at the end: in name=value, the value is a run of its own.
RUN = (r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{20,}+(?:={1,6}(?![A-Za-z0-9+/_=-]))?"
       r"|(?:[A-Za-z0-9+/_-]{19}=|[A-Za-z0-9+/_-]{18}==)={0,5}(?![A-Za-z0-9+/_=-]))")
KINDS = ("assign", "access", "hex", "random")
FALSE_DISMISSALS = 0.01
BLOCK_MATCHES = 512

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest on: the characters a run may have, and the alphabet in order.
ENCODINGS = (
    ("[0-9a-f]+", DIGITS + "abcdef"),
    ("[0-9A-F]+", DIGITS + "ABCDEF"),
    ("[a-z]+", LOWER),
    ("[A-Z]+", LOWER.upper()),
    ("[A-Z2-7]+=*", LOWER.upper() + "234567"),
    ("[0-9a-z]+", DIGITS + LOWER),
    ("[0-9A-Z]+", DIGITS + LOWER.upper()),
    ("[A-Za-z]+", LOWER.upper() + LOWER),
    ("[0-9A-Za-z]+", DIGITS + LOWER.upper() + LOWER),
    ("[0-9A-Za-z_-]+=*", DIGITS + LOWER.upper() + LOWER + "-_"),
)
WIDEST = DIGITS + LOWER.upper() + LOWER + "+/"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, at_least: int = 0) -> Column:
    """Spans (start, end, value) of a pattern's leftmost, non-overlapping matches, in code points.

    The text between matches and the matches take turns, so adding up their
    lengths gives the positions: first within blocks of matches, then over the
    blocks, since every step of a sum copies the list it extends. ``at_least``:
    of group 2, in characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if at_least else found
    rows = F.filter(F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("n"), m.alias("value"))), groups,
        lambda r, g: F.struct(r["gap"].alias("gap"), r["n"].alias("n"), r["value"].alias("value"), F.length(g).alias("g"))),
        lambda r: r["n"].isNotNull())

    def place(block: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,value:string,g:int>>")
        return F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda acc, r: F.struct(
            (acc["at"] + r["gap"] + r["n"]).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + r["gap"]).alias("start"), (acc["at"] + r["gap"] + r["n"]).alias("end"),
                r["value"].alias("value"), r["g"].alias("g")))).alias("spans")))

    def join(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, begins, lambda b, begin: F.coalesce(F.transform(b["spans"], lambda s: F.struct(
            (s["start"] + begin).alias("start"), (s["end"] + begin).alias("end"), s["value"].alias("value"), s["g"].alias("g"))), F.array())))

    spans = bound(rows, lambda all_rows: bound(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_rows) / BLOCK_MATCHES).cast("int")),
        lambda b: place(F.slice(all_rows, b * BLOCK_MATCHES + 1, BLOCK_MATCHES))), join))
    return F.filter(spans, lambda s: s["g"] >= at_least) if at_least else spans


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column) -> Column:
    """How likely random characters look at least as regular as ``value``: the least of three
    tests' chances, times three."""
    alphabet = F.lit(WIDEST)
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(value.rlike(f"^{pattern}$"), F.lit(letters)).otherwise(alphabet)

    def battery(x: Column) -> Column:
        s, letters, codes = x["s"], x["letters"], x["codes"]
        n, k = F.length(s).cast("double"), F.length(letters).cast("double")
        squares = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda acc, c: acc + F.pow(
            F.length(s) - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0)))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        high = F.aggregate(codes, F.lit(0.0), lambda acc, c: acc + F.when(c > k / 2, 1.0).otherwise(0.0))
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.aggregate(pairs, F.lit(1.0), lambda acc, p: acc + F.when(
            (p["a"] > k / 2) != (p["b"] > k / 2), 1.0).otherwise(0.0))
        expected = 1 + 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        middle = (k + 1) / 2
        serial = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (p["a"] - middle) * (p["b"] - middle))
        correlation = serial / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return F.least(F.lit(1.0), 3 * F.least(
            _tail(uniform), 2 * _tail(F.abs((changes - expected) / spread)), 2 * _tail(F.abs(correlation))))

    bare = F.rtrim(value, F.lit("="))
    inputs = F.array(F.struct(bare.alias("s"), alphabet.alias("letters")))
    coded = F.transform(inputs, lambda x: F.struct(
        x["s"].alias("s"), x["letters"].alias("letters"),
        F.transform(F.split(x["s"], ""), lambda c: F.instr(x["letters"], c).cast("double")).alias("codes")))
    return F.element_at(F.transform(coded, battery), 1)


def random_runs(text: Column) -> Column:
    """Spans of runs that stay after those too regular to be random are dismissed."""
    runs = F.filter(matches(text, RUN), lambda r: r["value"].rlike("[A-Za-z]"))
    tested = F.transform(runs, lambda r: F.struct(
        randomness(r["value"]).alias("p"), r["start"].alias("start"), r["end"].alias("end")))

    def weighted(x: Column) -> Column:
        # a run's chance is divided by its weight: its length over the mean length
        return F.array_sort(F.transform(x["runs"], lambda r: F.struct(
            (r["p"] * x["mean"] / (r["end"] - r["start"])).alias("p"), r["start"].alias("start"), r["end"].alias("end"))))

    def survivors(runs: Column) -> Column:
        n = F.size(runs)
        dismissed = F.coalesce(F.array_max(F.transform(
            runs, lambda r, i: F.when(r["p"] <= (i + 1) * FALSE_DISMISSALS / n, i + 1).otherwise(0))), F.lit(0))
        return bound(F.struct(runs.alias("runs"), dismissed.alias("dismissed")), lambda x: F.filter(x["runs"], lambda r, i: i >= x["dismissed"]))

    with_mean = bound(tested, lambda rows: F.struct(rows.alias("runs"), (F.aggregate(
        rows, F.lit(0.0), lambda acc, r: acc + (r["end"] - r["start"])) / F.greatest(F.size(rows), F.lit(1))).alias("mean")))
    return bound(bound(with_mean, weighted), survivors)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, counts per fixed kind, base_sha256 and all spans for every row.

    ``spans`` lists kind:start:end by start, then kind; ``base_sha256`` is the hash
    of that list without random runs. A null text counts as empty and has no
    spans. Repeated rows give repeated results; other columns are ignored.
    """
    text, lower = F.col("text"), F.lower(F.col("text"))
    named = any_of([lower.contains(w) for w in ASSIGN_WORDS])
    guarded = {
        "assign": (named, matches(text, ASSIGN, 8)),
        "access": (text.contains("AKIA"), matches(text, ACCESS)),
        "hex": (text.rlike(HEX), matches(text, HEX)),
        "random": (text.rlike(RUN), random_runs(text)),
    }

    def of_kind(number: int):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("id", *(
        F.when(test, F.transform(spans, of_kind(i))).otherwise(none).alias(name)
        for i, (name, (test, spans)) in enumerate(guarded.items())))

    def listed(*kinds: str) -> Column:
        names = F.array(*(F.lit(k) for k in KINDS))
        return F.array_join(F.transform(F.array_sort(F.concat(*kinds)), lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    return found.select(
        F.col("id").alias(id_col), *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(*KINDS[:3]), 256).alias("base_sha256"), listed(*KINDS).alias("spans"))


def any_of(tests: list[Column]) -> Column:
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out
