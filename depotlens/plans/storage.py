"""Writing job outputs: overwrite, optional partitioning, read back for reuse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from depotlens.session import output_path
from depotlens.sources.tables import CORE_TABLES
from depotlens.sources.versions import input_version


def write_table(df: DataFrame, data_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the output table ``name`` of the job over ``data_dir`` and read it back.

    Rows are rebalanced on the partition columns before writing so each
    partition folder gets few files, with adaptive execution splitting a hot
    partition value over several tasks. The returned DataFrame reads the
    written files, which cuts the lineage for later steps.
    """
    spark = df.sparkSession
    path = output_path(spark, data_dir, name)
    columns = df.columns
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*columns)


def versioned(spark: SparkSession, data_dir: str, name: str) -> str:
    """Name of an output table for the core tables as they are now: other input, other name."""
    return f"{name}/{input_version(spark, data_dir, CORE_TABLES)}"


def current_table(spark: SparkSession, data_dir: str, name: str, make: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The versioned table ``name`` of this run if the input is unchanged since; otherwise ``make`` writes it anew."""
    path = output_path(spark, data_dir, versioned(spark, data_dir, name))
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    make(spark, data_dir)
    return spark.read.parquet(path)
