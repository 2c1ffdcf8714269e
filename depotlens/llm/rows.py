"""Row keys and shared folders for operators that visit their input more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.session import checkpoint_dir

ROW = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a long column that tells rows apart, also repeated rows and rows without an id.

    The key follows from a row's place in its input split, and Spark may split the
    same files differently on the next pass. So a new key is good for one pass;
    steps that meet the rows again need ``with_stored_row_key``. A key that ``df``
    already has stays.
    """
    return df if ROW in df.columns else df.withColumn(ROW, F.monotonically_increasing_id())


def with_stored_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a row key that is the same on every pass.

    A key that ``df`` already has is taken to be read from files; otherwise the
    rows are written once with a new one.
    """
    return df if ROW in df.columns else stored(with_row_key(df), "rows")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the session's checkpoints and read it back.

    The folder is shared by all executors, so the rows outlive any of them, and
    later steps start from the files instead of the whole history.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
