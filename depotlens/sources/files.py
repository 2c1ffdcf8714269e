"""File sources and sinks: CSV with a declared schema, source discovery, staging to
Parquet, preview and column information."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.sources.tables import RAW_COLUMNS, conform, schema_of


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header. With ``schema`` every column is read as text and cast with ``try_cast``
    (bad values become null); without one, types are inferred."""
    if schema is None:
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    text = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return conform(text, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header (overwrite)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def discover(spark: SparkSession, folder: str, names=tuple(RAW_COLUMNS), fmt: str = "parquet") -> DataFrame:
    """One row per known table name: its path and whether it can be read there."""
    rows = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.{fmt}"
        try:
            spark.read.format(fmt).option("header", True).load(path).limit(0).collect()
            present = True
        except AnalysisException:
            present = False
        rows.append((name, path, present))
    return spark.createDataFrame(rows, "name string, path string, present boolean")


def stage_csv_folder(spark: SparkSession, csv_folder: str, target: str, names=tuple(RAW_COLUMNS)) -> DataFrame:
    """Copy each present ``<name>.csv`` to ``<target>/<name>`` as Parquet with its declared schema."""
    found = discover(spark, csv_folder, names, "csv").where("present").collect()
    for row in found:
        read_csv(spark, row.path, schema_of(row.name)).write.mode("overwrite").parquet(f"{target}/{row.name}")
    return spark.createDataFrame([(r.name, f"{target}/{r.name}") for r in found], "name string, path string")


def preview(df: DataFrame, n: int = 50, columns: list[str] | None = None, max_rows: int = 100) -> DataFrame:
    """The first ``n`` rows (at most ``max_rows``) of the chosen columns."""
    cols = column_names(df, columns)
    return df.select(*cols).limit(max(0, min(n, max_rows)))


def column_names(df: DataFrame, columns: list[str] | None) -> list[str]:
    """The requested columns, all when None; unknown names raise ``ValueError``."""
    if columns is None:
        return list(df.columns)
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return list(columns)


def column_info(df: DataFrame) -> DataFrame:
    """One row per column: position, name and type."""
    spark = df.sparkSession
    return spark.createDataFrame([(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
                                 "position int, column_name string, data_type string")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))
