"""Load raw files as core tables: declared schema, bad values as null, exact copies
dropped, overwrite in dependency order, row counts per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.reshape import comparable
from depotlens.sources.tables import CORE_TABLES, read_table


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (maps compared by content)."""
    complex_cols = [f for f in df.schema.fields if f.dataType.typeName() == "map"]
    if not complex_cols:
        return df.distinct()
    keyed = df.withColumn("__cmp", F.struct(*[comparable(f.name, f.dataType) for f in df.schema.fields]))
    return keyed.dropDuplicates(["__cmp"]).drop("__cmp")


def load_core_table(spark: SparkSession, data_dir: str, name: str, target: str) -> tuple[int, int]:
    """Write one core table (overwrite) and return (rows read, rows written).

    Both counts are column-free scans: Parquet answers them from row-group
    metadata, so neither re-reads the data.
    """
    raw = read_table(spark, data_dir, name)
    distinct_rows(raw).write.mode("overwrite").parquet(target)
    rows_read = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").count()
    rows_written = spark.read.parquet(target).count()
    return int(rows_read), int(rows_written)


def ingest_core_tables(spark: SparkSession, data_dir: str, target_root: str,
                       tables: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """Load every core table (parents first) and report rows read, written and dropped.

    Re-running over the same input overwrites the same tables and reports the
    same counts.
    """
    counts = []
    for name in tables:
        read, written = load_core_table(spark, data_dir, name, f"{target_root.rstrip('/')}/{name}")
        counts.append((name, read, written, read - written))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, repeated_rows_dropped bigint")
