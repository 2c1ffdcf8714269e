"""Dataset analyses: descriptive statistics, outliers, trends, routes, grid histogram,
top and bottom lists, group-bys, frequencies, correlations, approximate
aggregates, drift and search.

Several columns from several tables are analysed together in long form
(table_name, column_name, x): one grouped aggregation then serves all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.joins import broadcast_if_small
from depotlens.functions.quantiles import exact_percentiles
from depotlens.functions.stats import adjusted_kurtosis, adjusted_skewness
from depotlens.functions.text import norm_upper_or_unknown
from depotlens.session import checkpoint_dir

KEY = ["table_name", "column_name"]


def long_values(parts: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union of (table_name, column_name, x) for the given (table, frame, column) parts, nulls dropped."""
    frames = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(c).cast("double").alias("x")).where(F.col("x").isNotNull()) for t, df, c in parts]
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_values(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, x) for several columns of one table, from one pass over it; nulls dropped."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]))
    return df.select(F.lit(table_name).alias("table_name"), cells.alias("c")).select("table_name", "c.*").where(F.col("x").isNotNull())


def descriptive_statistics(values: DataFrame) -> DataFrame:
    """Per column: n, sample variance, range, IQR, adjusted skewness and kurtosis, mode."""
    stats = values.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("variance"),
        (F.max("x") - F.min("x")).alias("range"),
        F.skewness("x").alias("__g1"), F.kurtosis("x").alias("__g2"), F.stddev_pop("x").alias("__sd"))
    quart = exact_percentiles(values, KEY, "x", [0.25, 0.75]).select(*KEY, F.array("p0", "p1").alias("__q"))
    stats = stats.join(quart, KEY, "inner")
    mode = (values.groupBy(*KEY, "x").agg(F.count(F.lit(1)).alias("__c"))
            .groupBy(*KEY).agg(F.min_by("x", F.struct((-F.col("__c")).alias("c"), F.col("x"))).alias("mode")))
    varies = F.col("__sd") > 0
    return stats.join(mode, KEY, "inner").select(
        *KEY, "n", "variance", "range", (F.col("__q")[1] - F.col("__q")[0]).alias("iqr"),
        F.when(varies, adjusted_skewness(F.col("__g1"), F.col("n"))).alias("skewness"),
        F.when(varies, adjusted_kurtosis(F.col("__g2"), F.col("n"))).alias("kurtosis"), "mode")


# Robust z-score constants: 0.6745 scales the MAD to a standard deviation; 3.5 is the cut-off.
ROBUST_SCALE, ROBUST_CUTOFF, STANDARD_CUTOFF, IQR_FACTOR = 0.6745, 3.5, 3.0, 1.5


def outlier_summary(values: DataFrame, min_values: int = 3) -> DataFrame:
    """Bounds and counts per column for the IQR rule, robust z-score (MAD) and standard z-score."""
    base = values.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("values"), F.avg("x").alias("__mean"),
        F.stddev_samp("x").alias("__std")).where(F.col("values") >= min_values)
    quart = exact_percentiles(values, KEY, "x", [0.25, 0.5, 0.75]).select(
        *KEY, F.array("p0", "p1", "p2").alias("__q"))
    # one row per column, used three times below
    checkpoint_dir(values.sparkSession)
    base = base.join(quart, KEY, "inner").checkpoint()
    med = base.select(*KEY, F.col("__q")[1].alias("__m"))
    dev = values.join(F.broadcast(med), KEY, "inner").select(*KEY, F.abs(F.col("x") - F.col("__m")).alias("d"))
    mad = exact_percentiles(dev, KEY, "d", [0.5]).select(*KEY, F.col("p0").alias("__mad"))
    q25, m, q75 = F.col("__q")[0], F.col("__q")[1], F.col("__q")[2]
    iqr = q75 - q25
    bounds = base.join(mad, KEY, "inner").select(
        *KEY, "values", m.alias("__m"), "__mad", "__mean", "__std",
        (q25 - IQR_FACTOR * iqr).alias("iqr_lo"), (q75 + IQR_FACTOR * iqr).alias("iqr_hi"),
        (m - ROBUST_CUTOFF * F.col("__mad") / ROBUST_SCALE).alias("rz_lo"),
        (m + ROBUST_CUTOFF * F.col("__mad") / ROBUST_SCALE).alias("rz_hi"),
        (F.col("__mean") - STANDARD_CUTOFF * F.col("__std")).alias("z_lo"),
        (F.col("__mean") + STANDARD_CUTOFF * F.col("__std")).alias("z_hi")).checkpoint()
    x = F.col("x")
    robust = (F.col("__mad") > 0) & (ROBUST_SCALE * F.abs(x - F.col("__m")) / F.col("__mad") > ROBUST_CUTOFF)
    standard = (F.col("__std") > 0) & (F.abs(x - F.col("__mean")) / F.col("__std") > STANDARD_CUTOFF)
    counts = (values.join(F.broadcast(bounds), KEY, "inner").groupBy(*KEY).agg(
        F.count_if((x < F.col("iqr_lo")) | (x > F.col("iqr_hi"))).alias("o_iqr"),
        F.count_if(F.coalesce(robust, F.lit(False))).alias("o_rz"),
        F.count_if(F.coalesce(standard, F.lit(False))).alias("o_z")))
    joined = bounds.join(counts, KEY, "inner")
    methods = [("iqr", "iqr_lo", "iqr_hi", "o_iqr"), ("robust_z", "rz_lo", "rz_hi", "o_rz"),
               ("standard_z", "z_lo", "z_hi", "o_z")]
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("method"), F.col(lo).alias("lower"),
                                        F.col(hi).alias("upper"), F.col(o).cast("bigint").alias("outliers"))
                               for name, lo, hi, o in methods]))
    return joined.select(*KEY, "values", rows.alias("r")).select(
        *KEY, "r.method", "r.lower", "r.upper", "r.outliers", F.col("values").cast("bigint").alias("values"))


# Outlier methods in the order in which they are tried.
OUTLIER_METHODS = ("iqr", "robust_z", "standard_z")


def outlier_method(summary: DataFrame) -> DataFrame:
    """Per column, the first method of ``outlier_summary`` that finds an outlier, with its bounds.

    The IQR rule says nothing where both quartiles are equal, since every other
    value would be an outlier.
    """
    place = F.array_position(F.array(*map(F.lit, OUTLIER_METHODS)), F.col("method"))
    found = summary.where((F.col("outliers") > 0) & ~((F.col("method") == "iqr") & (F.col("lower") == F.col("upper"))))
    first = F.min_by(F.struct("method", "lower", "upper", "values"), place).alias("chosen")
    return found.groupBy(*KEY).agg(first).select(*KEY, "chosen.*")


def outlying_values(values: DataFrame, methods: DataFrame) -> DataFrame:
    """The values beyond their column's bounds, with the method that marks them."""
    beyond = (F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))
    return values.join(F.broadcast(methods), KEY, "inner").where(beyond).select(*KEY, F.col("x").alias("value"), "method")


def dated_measures(df: DataFrame, table_name: str, dates: list[str], measures: list[str]) -> DataFrame:
    """A series (t, y) of every measure over every date column, from one pass over the table."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("date_column"), F.lit(m).alias("measure_column"), F.col(d).cast("timestamp").alias("t"),
                 F.col(m).cast("double").alias("y")) for d in dates for m in measures]))
    return df.select(F.lit(table_name).alias("table_name"), pairs.alias("p")).select("table_name", "p.*").where(
        F.col("t").isNotNull() & F.col("y").isNotNull())


def _beside(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with what ``right`` has for its series, one row for each; without keys it has a single row.

    Series are as few as columns are. Dealt by series, all rows of one would meet in one task.
    """
    return left.join(F.broadcast(right), keys, "left") if keys else left.crossJoin(F.broadcast(right))


def median_gap_days(ts: DataFrame, keys: list[str] = []) -> DataFrame:
    """Per series: median gap in days between consecutive distinct timestamps, and the span in days.

    Gaps inside an hour come from a window partitioned by hour; the gap across
    hours from each hour's first timestamp to the previous hour's last one,
    over the small per-hour table. No window sorts all timestamps in one task.
    """
    d = ts.select(*keys, "t").distinct().withColumn("__hour", F.date_trunc("hour", "t"))
    secs = F.unix_micros("t") / 1e6
    inner = (d.select(*keys, (secs - F.lag(secs).over(Window.partitionBy(*keys, "__hour").orderBy("t"))).alias("gap"))
             .where(F.col("gap").isNotNull()))
    per_hour = d.groupBy(*keys, "__hour").agg(F.min("t").alias("__first"), F.max("t").alias("__last"))
    before = F.lag(F.unix_micros("__last") / 1e6).over(Window.partitionBy(*keys).orderBy("__hour"))
    cross = per_hour.select(*keys, (F.unix_micros("__first") / 1e6 - before).alias("gap")).where(F.col("gap").isNotNull())
    span = d.groupBy(*keys).agg(((F.unix_micros(F.max("t")) - F.unix_micros(F.min("t"))) / 86_400_000_000.0).alias("span_days"))
    median = exact_percentiles(inner.unionByName(cross), keys, "gap", [0.5]).select(
        *keys, (F.col("p0") / 86400.0).alias("median_gap_days"))
    return _beside(span, median, keys)


def period_letter(m: Column, span: Column) -> Column:
    """Period from the median gap m and span T (days): D, W, M, Q or Y."""
    return (F.when(m <= 1.5, F.when(span >= 60, "W").otherwise("D"))
            .when(m <= 8, F.when(span >= 365, "M").otherwise("W"))
            .when(m <= 31, F.when(span >= 730, "Q").otherwise("M"))
            .otherwise(F.when(span >= 1000, "Y").when(span >= 365, "Q").otherwise("M")))


def period_start(letter: Column, t: Column) -> Column:
    return (F.when(letter == "D", F.to_date(t))
            .when(letter == "W", F.to_date(F.date_trunc("week", t)))
            .when(letter == "M", F.to_date(F.date_trunc("month", t)))
            .when(letter == "Q", F.to_date(F.date_trunc("quarter", t)))
            .otherwise(F.to_date(F.date_trunc("year", t))))


def trend_periods(rows: DataFrame, keys: list[str] = []) -> DataFrame:
    """Count, sum and mean of ``y`` per period of ``t``; each series has a period length chosen from its data."""
    choice = median_gap_days(rows.select(*keys, "t"), keys).select(
        *keys, period_letter(F.col("median_gap_days"), F.col("span_days")).alias("period"))
    tagged = _beside(rows, choice, keys).withColumn("period_start", period_start(F.col("period"), F.col("t")))
    return tagged.groupBy(*keys, "period", "period_start").agg(
        F.count(F.lit(1)).alias("count"), F.sum("y").alias("sum"), F.avg("y").alias("mean"))


def trend_fit(periods: DataFrame, keys: list[str] = [], min_periods: int = 3) -> DataFrame:
    """Per series, the least-squares line over period means in period order (x = 0, 1, 2, ...)."""
    # one row per period: bounded by the calendar, not by rows
    w = Window.partitionBy(*keys).orderBy("period_start")
    pts = periods.select(*keys, (F.row_number().over(w) - 1).cast("double").alias("x"), F.col("mean").alias("y"))
    a = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean_value"), F.stddev_pop("y").alias("std_value"), F.min_by("y", "x").alias("start_value"),
        F.max_by("y", "x").alias("end_value"))
    fitted = _beside(pts, a.select(*keys, "slope", "intercept", "mean_value"), keys).groupBy(*keys).agg(
        F.sum(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)).alias("__ss_res"),
        F.sum(F.pow(F.col("y") - F.col("mean_value"), 2)).alias("__ss_tot"))
    ok = F.col("periods") >= min_periods
    r2 = F.when(F.col("__ss_tot") == 0, F.lit(0.0)).otherwise(1.0 - F.col("__ss_res") / F.col("__ss_tot"))
    direction = (F.when(F.abs("slope") < 1e-10, "stable").when(F.col("slope") > 0, "increasing")
                 .otherwise("decreasing"))
    pct = F.when(F.col("start_value") != 0, 100.0 * (F.col("end_value") - F.col("start_value")) / F.col("start_value"))
    return _beside(a, fitted, keys).select(
        *keys, ok.alias("available"), F.col("periods").cast("bigint"),
        *[F.when(ok, c).alias(n) for n, c in [
            ("slope", F.col("slope")), ("intercept", F.col("intercept")), ("r_squared", r2),
            ("direction", direction), ("start_value", F.col("start_value")), ("end_value", F.col("end_value")),
            ("pct_change", pct), ("mean_value", F.col("mean_value")), ("std_value", F.col("std_value"))]])


def state_routes(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Seller-state to customer-state routes: lines, orders, value and rank by lines."""
    dest = (orders.select("order_id", "customer_id")
            .join(shoppers.select("customer_id", F.upper(F.trim("customer_state")).alias("destination")),
                  "customer_id", "inner"))
    origin = merchants.select("seller_id", F.upper(F.trim("seller_state")).alias("origin"))
    per_order = (lines.select("order_id", "seller_id", "price").join(dest, "order_id", "inner")
                 .join(broadcast_if_small(origin), "seller_id", "inner")
                 .where((F.col("origin") != "") & (F.col("destination") != ""))
                 .groupBy("origin", "destination", "order_id")
                 .agg(F.count(F.lit(1)).alias("__l"), F.sum("price").alias("__p")))
    routes = per_order.groupBy("origin", "destination").agg(
        F.sum("__l").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("__p").alias("total_price"))
    routes = routes.withColumn("route", F.concat_ws(" -> ", "origin", "destination"))
    # one row per state pair: a small table
    w = Window.orderBy(F.col("lines").desc(), F.col("route").asc())
    return routes.select("origin", "destination", "route", "lines", "orders", "total_price",
                         F.row_number().over(w).cast("int").alias("rank"))


def geo_grid_histogram(points: DataFrame, bins: int = 10, top: int = 50) -> DataFrame:
    """2-D histogram of valid (lat, lng) over their bounding box; the ``top`` fullest cells."""
    lat, lng = F.col("lat"), F.col("lng")
    valid = points.where(lat.isNotNull() & lng.isNotNull() & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)
                         & ~((lat == 0.0) & (lng == 0.0)))
    box = valid.agg(F.min("lat").alias("__la0"), F.max("lat").alias("__la1"),
                    F.min("lng").alias("__lo0"), F.max("lng").alias("__lo1"))

    def bin_of(v, lo, hi):
        w = (F.col(hi) - F.col(lo)) / bins
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(
            F.least(F.floor((v - F.col(lo)) / w), F.lit(bins - 1))).cast("int")

    cells = (valid.crossJoin(F.broadcast(box))
             .select(bin_of(lat, "__la0", "__la1").alias("lat_bin"), bin_of(lng, "__lo0", "__lo1").alias("lng_bin"),
                     "__la0", "__la1", "__lo0", "__lo1")
             .groupBy("lat_bin", "lng_bin", "__la0", "__la1", "__lo0", "__lo1").agg(F.count(F.lit(1)).alias("rows")))
    wla, wlo = (F.col("__la1") - F.col("__la0")) / bins, (F.col("__lo1") - F.col("__lo0")) / bins
    return (cells.orderBy(F.col("rows").desc(), "lat_bin", "lng_bin").limit(top)
            .select("lat_bin", "lng_bin", (F.col("__la0") + F.col("lat_bin") * wla).alias("lat_from"),
                    (F.col("__la0") + (F.col("lat_bin") + 1) * wla).alias("lat_to"),
                    (F.col("__lo0") + F.col("lng_bin") * wlo).alias("lng_from"),
                    (F.col("__lo0") + (F.col("lng_bin") + 1) * wlo).alias("lng_to"), "rows"))


def top_products_by_revenue(lines: DataFrame, min_lines: int = 1, top: int = 10) -> DataFrame:
    """The ``top`` products by mean line price among those with at least ``min_lines`` lines."""
    per = (lines.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
                                      F.avg("price").alias("mean_price"))
           .where(F.col("lines") >= min_lines))
    order = [F.col("mean_price").desc(), F.col("product_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "lines",
                       "revenue", "mean_price")


def top_bottom(per_key: DataFrame, key: str, value: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with the highest and with the lowest ``value`` (ties by key), ranked in each list."""
    hi = [F.col(value).desc(), F.col(key).asc()]
    lo = [F.col(value).asc(), F.col(key).asc()]
    parts = []
    for name, order in (("top", hi), ("bottom", lo)):
        head = per_key.orderBy(*order).limit(top)
        parts.append(head.select(F.lit(name).alias("list"),
                                 F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*"))
    return parts[0].unionByName(parts[1])


def top_bottom_sellers(lines: DataFrame, top: int = 10) -> DataFrame:
    per = (lines.where(F.col("seller_id").isNotNull() & F.col("price").isNotNull())
           .groupBy("seller_id").agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("lines")))
    return top_bottom(per, "seller_id", "mean_price", top).select("list", "rank", "seller_id", "mean_price", "lines")


def seeded_sample(df: DataFrame, n: int = 100, seed: int = 42, max_n: int = 1000) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of each row's content.

    The choice depends only on row values and the seed, never on partitioning;
    a distributed top-n keeps the smallest hashes.
    """
    n = max(0, min(n, max_n))
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return df.orderBy(key, *cols).limit(n)


def groupby_summary(df: DataFrame, group_cols: list[str], measures: list[str]) -> DataFrame:
    """Count, mean, sum, min and max of each measure per value of each group column."""
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value"))
                                 for g in group_cols]))
    exploded = df.select(groups.alias("g"), *measures).select("g.group_column", "g.group_value", *measures)
    aggs = []
    for i, m in enumerate(measures):
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"__c{i}"), F.avg(x).alias(f"__a{i}"), F.sum(x).alias(f"__s{i}"),
                 F.min(x).alias(f"__lo{i}"), F.max(x).alias(f"__hi{i}")]
    per = exploded.where(F.col("group_value").isNotNull()).groupBy("group_column", "group_value").agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"__c{i}").cast("bigint").alias("count"),
                                        F.col(f"__a{i}").alias("mean"), F.col(f"__s{i}").alias("sum"),
                                        F.col(f"__lo{i}").alias("min"), F.col(f"__hi{i}").alias("max"))
                               for i, m in enumerate(measures)]))
    return per.select("group_column", "group_value", rows.alias("r")).select("group_column", "group_value", "r.*")


def category_frequency(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Count and percentage of every value (null included) of one column."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "count",
        (100.0 * F.col("count") / F.col("__rows")).alias("pct"))


def numeric_correlations(df: DataFrame, columns: list[str], min_rows: int = 10, top: int = 20) -> DataFrame:
    """Pearson r of every column pair on complete rows; the ``top`` pairs by |r| (ties in list order)."""
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.stddev_pop(c).alias(f"__sd{k}") for k, c in enumerate(columns)]
    aggs += [F.corr(columns[i], columns[j]).alias(f"__r{i}_{j}") for i, j in pairs]
    wide = complete.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(i * len(columns) + j).alias("__ord"),
                                        F.lit(columns[i]).alias("column_a"), F.lit(columns[j]).alias("column_b"),
                                        F.col(f"__r{i}_{j}").alias("r"),
                                        ((F.col(f"__sd{i}") > 0) & (F.col(f"__sd{j}") > 0)).alias("__ok"))
                               for i, j in pairs]))
    long = wide.select("n", rows.alias("p")).select("n", "p.*").where((F.col("n") >= min_rows) & F.col("__ok"))
    order = [F.abs("r").desc(), F.col("__ord").asc()]
    head = long.orderBy(*order).limit(top)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "column_a",
                       "column_b", "r", F.col("n").cast("bigint").alias("n"))


def supplier_domain_metrics(po_lines: DataFrame) -> DataFrame:
    """Suppliers, purchase orders, lines, units and the share of the busiest supplier."""
    per_supplier = (po_lines.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("__n")))
    top = per_supplier.agg(F.min_by("supplier_id", F.struct((-F.col("__n")).alias("n"), F.col("supplier_id")))
                           .alias("top_supplier"), F.max("__n").alias("__top_n"), F.sum("__n").alias("__with"))
    totals = po_lines.agg(F.count_distinct("supplier_id").alias("suppliers"),
                          F.count_distinct("po_id").alias("purchase_orders"), F.count(F.lit(1)).alias("lines"),
                          F.sum("quantity").cast("bigint").alias("total_units"),
                          F.count_distinct("status").alias("status_values"))
    return totals.crossJoin(top).select(
        "suppliers", "purchase_orders", "lines", "total_units", "top_supplier",
        F.when(F.col("__with") > 0, F.col("__top_n") / F.col("__with")).alias("top_supplier_share"),
        "status_values")


def approx_distinct_by_state(orders: DataFrame, shoppers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buyers and orders per customer state."""
    joined = (orders.select("order_id", "customer_id")
              .join(shoppers.select("customer_id", "customer_unique_id",
                                    norm_upper_or_unknown(F.col("customer_state")).alias("state")),
                    "customer_id", "inner"))
    return joined.groupBy("state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"),
        F.approx_count_distinct("order_id", rsd).alias("orders"))


def approx_price_quantiles(lines: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile of price per category
    (rank error at most 1/accuracy of the lines)."""
    cats = products.select("product_id", F.lower(F.trim("product_category_name")).alias("__c"))
    joined = (lines.where(F.col("price").isNotNull()).select("product_id", "price")
              .join(cats, "product_id", "inner")
              .select(F.coalesce("__c", F.lit("unknown")).alias("category"), "price"))
    agg = joined.groupBy("category").agg(F.count(F.lit(1)).alias("lines"),
                                         F.percentile_approx("price", [0.5, 0.9], accuracy).alias("__q"))
    return agg.select("category", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def feature_drift(rows: DataFrame, features: list[str], threshold_pct: float = 20.0) -> DataFrame:
    """Mean shift per feature between ``period`` 'baseline' and 'current' rows; drift at >= threshold."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(F.when(F.col("period") == "baseline", x)).alias(f"__b{i}"),
                 F.avg(F.when(F.col("period") == "current", x)).alias(f"__c{i}")]
    wide = rows.agg(*aggs)
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f"__b{i}").alias("baseline_mean"),
                        F.col(f"__c{i}").alias("current_mean")) for i, f in enumerate(features)]
    long = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    shift = F.abs(F.col("current_mean") - F.col("baseline_mean")) / F.greatest(F.abs("baseline_mean"), F.lit(1e-9)) * 100
    return long.select("*", shift.alias("mean_shift_pct"), (shift >= threshold_pct).alias("drift"))


def entity_search(kinds: list[tuple[str, DataFrame, list[str]]], q: str, per_kind: int = 20) -> DataFrame:
    """Case-insensitive substring search; up to ``per_kind`` distinct hits per kind, by id columns.

    ``kinds`` holds (kind, frame, [id column, label column]) or, for a
    composite id, (kind, frame, [id column, second id column]) where the id
    joins both with '@' (kind 'SKU').
    """
    needle = q.strip().lower()
    parts = []
    for kind, df, cols in kinds:
        cond = reduce(lambda a, b: a | b, [F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False)) for c in cols])
        hits = df.select(*cols).where(cond).distinct().orderBy(*cols).limit(per_kind)
        ident = F.concat_ws("@", *cols) if kind == "SKU" else F.col(cols[0])
        parts.append(hits.select(F.lit(kind).alias("kind"), ident.alias("id"), F.col(cols[1]).alias("label")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def numeric_by_category(df: DataFrame, category: str, measure: str) -> DataFrame:
    """Count, mean, std, min and max of ``measure`` per category value, by mean desc (ties by value)."""
    x = F.col(measure).cast("double")
    per = (df.where(F.col(category).isNotNull() & x.isNotNull()).groupBy(F.col(category).cast("string").alias("value"))
           .agg(F.count(F.lit(1)).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"), F.max(x).alias("max")))
    order = [F.col("mean").desc(), F.col("value").asc()]
    return per.select(F.lit(category).alias("category_column"), F.lit(measure).alias("measure"),
                       F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def sample_values(df: DataFrame, table_name: str, per_column: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``per_column`` distinct non-null values per column, chosen by a seeded hash
    (per-partition limited before the shuffle)."""
    from pyspark.sql import types as T
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.MapType, T.ArrayType))]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    vals = df.select(cells.alias("e")).select("e.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.xxhash64(F.lit(seed), "value"), "value")
    return (vals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_column)
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("rank").cast("int"), "value"))


def route_endpoint_counts(routes: DataFrame) -> DataFrame:
    """Distinct origins, destinations and routes with line totals, from (origin, destination, lines) rows."""
    return routes.agg(F.count_distinct("origin").alias("origins"), F.count_distinct("destination").alias("destinations"),
                      F.count(F.lit(1)).alias("routes"), F.sum("lines").cast("bigint").alias("lines"))


def expiry_domain(df: DataFrame, expiry_col: str, as_of: str) -> DataFrame:
    """Rows expired, expiring within 30 and 90 days, later, and the expired share, at date ``as_of``."""
    d = F.to_date(F.col(expiry_col))
    ref = F.to_date(F.lit(as_of))
    days = F.datediff(d, ref)
    return df.agg(F.count(d).alias("dated_rows"), F.count_if(days < 0).alias("expired"),
                  F.count_if(days.between(0, 30)).alias("within_30_days"),
                  F.count_if(days.between(31, 90)).alias("within_90_days"), F.count_if(days > 90).alias("later")
                  ).withColumn("expired_rate", F.when(F.col("dated_rows") > 0,
                                                      F.col("expired") / F.col("dated_rows")))


def loss_domain(df: DataFrame, loss_col: str, entity_col: str | None = None) -> DataFrame:
    """Total and mean loss, rows with a loss, and (with an entity column) the entity with most loss."""
    x = F.col(loss_col).cast("double")
    base = df.agg(F.sum(x).alias("total_loss"), F.avg(x).alias("mean_loss"), F.count_if(x > 0).alias("rows_with_loss"))
    if entity_col is None:
        return base
    per = df.groupBy(entity_col).agg(F.sum(x).alias("__l"))
    top = per.agg(F.max_by(F.col(entity_col).cast("string"), F.struct("__l", F.col(entity_col))).alias("top_entity"))
    return base.crossJoin(top)
