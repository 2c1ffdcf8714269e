"""Dataset profiling: exact column profiles, top values, type inference, KPIs,
semantic roles and analysis capabilities.

Profiles are computed with one wide aggregation per table (all columns at
once) and returned in long form, one row per column, so only column-level
metadata is ever small enough to reason about on the driver; rows never are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.functions.quantiles import exact_percentiles
from depotlens.functions.reshape import stack_structs
from depotlens.operators.quality import duplicate_rows

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)
TIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Name parts that mark a column as id-like for the numeric KPIs.
KPI_ID_PARTS = ("id", "key", "code", "pk", "uuid", "guid", "_no", "no_")


def is_numeric(f: T.StructField) -> bool:
    return isinstance(f.dataType, NUMERIC_TYPES)


def is_time(f: T.StructField) -> bool:
    return isinstance(f.dataType, TIME_TYPES)


def type_class(f: T.StructField) -> str:
    if is_numeric(f):
        return "numeric"
    if is_time(f):
        return "datetime"
    if isinstance(f.dataType, T.StringType):
        return "string"
    if isinstance(f.dataType, T.BooleanType):
        return "boolean"
    return "other"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, x) for the non-null values of the given numeric columns."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                                for c in columns]))
    return df.select(cells.alias("e")).select("e.column_name", "e.x").where(F.col("x").isNotNull())


def tables_quartiles(frames: dict[str, DataFrame]) -> DataFrame:
    """Exact q25, median and q75 of every numeric column of several tables in one quantile pass."""
    parts = []
    for name, df in frames.items():
        cols = [f.name for f in df.schema.fields if is_numeric(f)]
        if cols:
            parts.append(numeric_long(df, cols).withColumn("table_name", F.lit(name)))
    q = exact_percentiles(union_all(parts), ["table_name", "column_name"], "x", [0.25, 0.5, 0.75])
    return q.select("table_name", "column_name", F.col("p0").alias("__q25"), F.col("p1").alias("__median"),
                    F.col("p2").alias("__q75"))


def column_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact q25, median and q75 per numeric column (one distributed pass over all of them)."""
    q = exact_percentiles(numeric_long(df, columns), ["column_name"], "x", [0.25, 0.5, 0.75])
    return q.select("column_name", F.col("p0").alias("__q25"), F.col("p1").alias("__median"),
                    F.col("p2").alias("__q75"))


def column_profile(df: DataFrame, table_name: str, quartiles: DataFrame | None = None) -> DataFrame:
    """Exact per-column profile: nulls, distinct values, numeric statistics, time range.

    ``quartiles`` (column_name, __q25, __median, __q75) may be passed in when
    several tables share one quantile pass; by default they are computed here.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    structs = []
    null_d = F.lit(None).cast("double")
    null_t = F.lit(None).cast("timestamp")
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        groupable = not isinstance(f.dataType, (T.MapType, T.ArrayType))
        if groupable:
            aggs.append(F.count_distinct(c).alias(f"__d{i}"))
        num = {}
        if is_numeric(f):
            x = c.cast("double")
            aggs += [F.min(x).alias(f"__min{i}"), F.max(x).alias(f"__max{i}"), F.avg(x).alias(f"__avg{i}"),
                     F.stddev_samp(x).alias(f"__std{i}"), F.sum(x).alias(f"__sum{i}")]
            num = {"min": F.col(f"__min{i}"), "max": F.col(f"__max{i}"), "mean": F.col(f"__avg{i}"),
                   "std": F.col(f"__std{i}"), "sum": F.col(f"__sum{i}")}
        times = {}
        if is_time(f):
            ts = c.cast("timestamp")
            aggs += [F.min(ts).alias(f"__tmin{i}"), F.max(ts).alias(f"__tmax{i}")]
            times = {"min_time": F.col(f"__tmin{i}"), "max_time": F.col(f"__tmax{i}")}
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            (F.col(f"__d{i}") if groupable else F.lit(None)).cast("bigint").alias("distinct_count"),
            *[num.get(k, null_d).cast("double").alias(k) for k in ("min", "max", "mean", "std", "sum")],
            times.get("min_time", null_t).alias("min_time"), times.get("max_time", null_t).alias("max_time")))
    long = stack_structs(df.agg(*aggs), ["__rows"], structs)
    numeric = [f.name for f in fields if is_numeric(f)]
    if quartiles is not None:
        long = long.join(quartiles, "column_name", "left")
    elif numeric:
        long = long.join(column_quartiles(df, numeric), "column_name", "left")
    else:
        long = long.select("*", null_d.alias("__q25"), null_d.alias("__median"), null_d.alias("__q75"))
    pct = F.when(F.col("__rows") > 0, 100.0 * F.col("null_count") / F.col("__rows")).otherwise(F.lit(0.0))
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "null_count", pct.alias("null_pct"),
                       "distinct_count", "min", "max", "mean", "std", F.col("__median").alias("median"),
                       F.col("__q25").alias("q25"), F.col("__q75").alias("q75"), "sum", "min_time", "max_time")


def string_cells(df: DataFrame) -> DataFrame:
    """(column_name, value) for every string cell, nulls included."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    return df.select(cells.alias("e")).select("e.column_name", "e.value")


def category_top_values(df: DataFrame, table_name: str, top: int = 50) -> DataFrame:
    """Per string column its ``top`` most frequent values (count desc, then value), with share.

    The rank filter lets Spark keep only each column's top values per
    partition before the shuffle (window group limit), so a column with many
    distinct values is never gathered whole into one task.
    """
    cells = string_cells(df)
    counts = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    totals = cells.groupBy("column_name").agg(F.count("value").alias("__nn"))
    return (ranked.join(totals, "column_name", "inner")
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("rank").cast("int").alias("rank"),
                    "value", "count", (F.col("count") / F.col("__nn")).alias("share")))


def overview_kpis(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns, share of missing cells and exact duplicate rows."""
    ncols = len(df.columns)
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
    agg = df.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("__nulls"))
    dup = duplicate_rows(df, table_name).select("duplicate_rows")
    pct = F.when(F.col("rows") > 0, 100.0 * F.col("__nulls") / (F.col("rows") * ncols)).otherwise(F.lit(0.0))
    return agg.crossJoin(dup).select(F.lit(table_name).alias("table_name"), "rows",
                                     F.lit(ncols).cast("int").alias("columns"), pct.alias("missing_pct"),
                                     "duplicate_rows")


def kpi_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_numeric(f) and not any(p in f.name.lower() for p in KPI_ID_PARTS)]


def numeric_kpis(df: DataFrame, table_name: str) -> DataFrame | None:
    """Count, sum, mean, median, min and max of each numeric, non-id-like column."""
    cols = kpi_columns(df)
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"__c{i}"), F.sum(x).alias(f"__s{i}"), F.avg(x).alias(f"__a{i}"),
                 F.min(x).alias(f"__lo{i}"), F.max(x).alias(f"__hi{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").cast("bigint").alias("count"),
                        F.col(f"__s{i}").alias("sum"), F.col(f"__a{i}").alias("mean"),
                        F.col(f"__lo{i}").alias("min"), F.col(f"__hi{i}").alias("max")) for i, c in enumerate(cols)]
    long = stack_structs(df.agg(*aggs), [], structs).join(column_quartiles(df, cols), "column_name", "left")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "count", "sum", "mean",
                       F.col("__median").alias("median"), "min", "max")


# Lower-cased value sets that mark a text column as boolean.
BOOLEAN_VALUE_SETS = (("true", "false"), ("t", "f"), ("yes", "no"), ("y", "n"), ("1", "0"), ("on", "off"))
PURE_NUMBER = r"^\s*[-+]?\d+(\.\d+)?\s*$"
LETTER_DIGIT = r"[A-Za-z]\d|\d[A-Za-z]"


def inferred_types(df: DataFrame, table_name: str) -> DataFrame | None:
    """Semantic type of each string column from all its values.

    Order of tests: boolean (every value in one true/false pair), datetime
    (more than 80% parse as timestamps with years 1900-2100, at most half pure
    numbers, at most 30% id-like letter-digit codes), numeric (more than 80%
    parse as numbers), else string; unknown when the column has no value.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        v = F.trim(F.col(c))
        low = F.lower(v)
        ts = F.try_to_timestamp(v)
        year = F.year(ts)
        aggs += [F.count(F.col(c)).alias(f"__n{i}"),
                 F.count_if(ts.isNotNull() & year.between(1900, 2100)).alias(f"__dt{i}"),
                 F.count_if(v.rlike(PURE_NUMBER)).alias(f"__pn{i}"),
                 F.count_if((F.length(v) > 3) & v.rlike(LETTER_DIGIT)).alias(f"__ld{i}"),
                 F.count_if(v.try_cast("double").isNotNull()).alias(f"__num{i}")]
        for j, pair in enumerate(BOOLEAN_VALUE_SETS):
            aggs.append(F.count_if(F.col(c).isNotNull() & ~low.isin(*pair)).alias(f"__b{i}_{j}"))
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"__n{i}")
        boolean = reduce(lambda a, b: a | b, [F.col(f"__b{i}_{j}") == 0 for j in range(len(BOOLEAN_VALUE_SETS))])
        dt_share = F.col(f"__dt{i}") / n
        datetime = ((dt_share > 0.8) & (F.col(f"__pn{i}") / n <= 0.5) & (F.col(f"__ld{i}") / n <= 0.3))
        num_share = F.col(f"__num{i}") / n
        kind = (F.when(n == 0, "unknown").when(boolean, "boolean").when(datetime, "datetime")
                .when(num_share > 0.8, "numeric").otherwise("string"))
        structs.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"),
                                n.cast("bigint").alias("non_null"),
                                F.when(n > 0, dt_share).alias("datetime_share"),
                                F.when(n > 0, num_share).alias("numeric_share")))
    return stack_structs(wide, [], structs).select(F.lit(table_name).alias("table_name"), "*")


def column_facts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type class, rows, non-null and distinct counts, min and std (numeric)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    structs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        groupable = not isinstance(f.dataType, (T.MapType, T.ArrayType))
        aggs.append(F.count(c).alias(f"__nn{i}"))
        if groupable:
            aggs.append(F.count_distinct(c).alias(f"__d{i}"))
        if is_numeric(f):
            aggs += [F.min(c.cast("double")).alias(f"__min{i}"), F.stddev_samp(c.cast("double")).alias(f"__std{i}")]
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(type_class(f)).alias("type_class"),
            F.col(f"__nn{i}").cast("bigint").alias("non_null"),
            (F.col(f"__d{i}") if groupable else F.lit(None)).cast("bigint").alias("distinct"),
            (F.col(f"__min{i}") if is_numeric(f) else F.lit(None)).cast("double").alias("min"),
            (F.col(f"__std{i}") if is_numeric(f) else F.lit(None)).cast("double").alias("std")))
    return stack_structs(df.agg(*aggs), ["__rows"], structs).select(
        F.lit(table_name).alias("table_name"), "column_name", "type_class", F.col("__rows").alias("rows"),
        "non_null", "distinct", "min", "std")


# Roles of columns in order, stock and purchase tables: the words of a column name that speak for
# the role, and the type its values must have (None: any).
ROLE_WORDS = {
    "product_item": (["product", "sku"], None),
    "customer": (["customer", "shopper"], None),
    "supplier": (["supplier", "seller", "merchant"], None),
    "quantity": (["quantity", "qty", "units", "moq"], "numeric"),
    "price_revenue_value": (["price", "cost", "freight", "revenue"], "numeric"),
    "inventory_stock": (["stock", "inventory", "hand", "reserved"], "numeric"),
    "latitude": (["latitude", "lat"], "numeric"),
    "longitude": (["longitude", "lng", "lon"], "numeric"),
    "loss_damage": (["damaged", "lost", "scrapped"], "numeric"),
    "expiry": (["expiry", "expires"], "datetime"),
    "delivery_shipment": (["delivery", "delivered", "shipping", "shipment", "carrier"], None),
    "category": (["category", "type", "network"], "string"),
    "status": (["status"], "string"),
    "origin": (["origin"], None),
    "destination": (["destination"], None),
}
NAME_CONFIDENCE = 0.6


def _name_words() -> F.Column:
    return F.split(F.lower("column_name"), "[^a-z]+")


def semantic_roles(facts: DataFrame) -> DataFrame:
    """Roles per column with confidence; a column may carry several roles, or none.

    A role needs a matching whole word in the column's name and values of the
    right type. Timestamps and dates are ``date_time`` whatever their name.
    ``id_key`` marks columns named as ids, and text that never repeats. The
    confidence starts at 0.6 and grows to 1 with the share of rows that have a value.
    """
    words = _name_words()
    filled = F.when(F.col("rows") > 0, F.col("non_null") / F.col("rows")).otherwise(0.0)
    unique_text = (F.col("type_class") == "string") & (F.col("non_null") > 1) & (F.col("distinct") == F.col("non_null"))
    tests = {"id_key": (F.element_at(words, -1) == "id") | unique_text, "date_time": F.col("type_class") == "datetime"}
    for role, (names, kind) in ROLE_WORDS.items():
        named = F.arrays_overlap(words, F.array(*[F.lit(w) for w in names]))
        tests[role] = named if kind is None else named & (F.col("type_class") == kind)
    roles = F.array_compact(F.array(*[F.when(test, F.lit(role)) for role, test in tests.items()]))
    return facts.select("table_name", "column_name", F.explode(roles).alias("role"),
                        F.round(NAME_CONFIDENCE + (1 - NAME_CONFIDENCE) * filled, 2).alias("confidence"))


# What each analysis needs: one column of every role listed. "measure" is any numeric column that is
# neither an id nor a coordinate, "grouping" any text whose values repeat.
ANALYSIS_NEEDS = {
    "trend_analysis": ["date_time", "measure"],
    "inventory_analysis": ["inventory_stock"],
    "expiry_analysis": ["expiry"],
    "geospatial_analysis": ["latitude", "longitude"],
    "route_analysis": ["origin", "destination"],
    "supplier_analysis": ["supplier"],
    "loss_analysis": ["loss_damage"],
    "statistical_analysis": ["measure"],
    "categorical_analysis": ["grouping"],
}


def capabilities(facts: DataFrame, roles: DataFrame) -> DataFrame:
    """Per table and analysis: available, confidence and, where it is not available, what is missing.

    An analysis is as sure as the least sure of the roles it needs, each taken
    at the table's best column for it.
    """
    place = roles.where(F.col("role").isin("id_key", "latitude", "longitude")).select("table_name", "column_name")
    filled = (F.col("non_null") / F.col("rows")).alias("confidence")
    held = facts.where("non_null > 0")
    measures = held.where("type_class = 'numeric'").join(place, ["table_name", "column_name"], "left_anti").select(
        "table_name", F.lit("measure").alias("role"), filled)
    groupings = held.where("type_class = 'string' and distinct < non_null").select(
        "table_name", F.lit("grouping").alias("role"), filled)
    best = union_all([roles.select("table_name", "role", "confidence"), measures, groupings]).groupBy(
        "table_name", "role").agg(F.max("confidence").alias("confidence"))
    needs = facts.sparkSession.createDataFrame([(a, r) for a, needed in ANALYSIS_NEEDS.items() for r in needed],
                                               "capability string, role string")
    asked = facts.select("table_name").distinct().crossJoin(F.broadcast(needs))
    per = asked.join(best, ["table_name", "role"], "left").groupBy("table_name", "capability").agg(
        F.min(F.coalesce("confidence", F.lit(0.0))).alias("least"),
        F.array_sort(F.collect_list(F.when(F.col("confidence").isNull(), F.col("role")))).alias("missing"))
    available = F.size("missing") == 0
    return per.select("table_name", "capability", available.alias("available"),
                      F.when(available, F.round("least", 2)).otherwise(0.0).alias("confidence"),
                      F.when(~available, F.concat(F.lit("no column for "), F.array_join("missing", ", "))).alias("reason"))
