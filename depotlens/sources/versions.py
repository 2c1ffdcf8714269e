"""Versions of input tables, to tell whether a stored result still describes them."""

from __future__ import annotations

import hashlib

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.sources.tables import table_path


def input_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """A short tag of all files of ``tables``: it changes with any file's name, size or time of change.

    Only the file listing is read, not the files, and by one job for all tables.
    Each table comes down to one number and two sums, whatever the number of its files.
    """
    files = reduce(DataFrame.unionByName, [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
        .select(F.lit(name).alias("name"), "path", "length", "modificationTime") for name in tables])
    key = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    parts = files.groupBy("name").agg(F.count(F.lit(1)), F.sum(key), F.sum("length")).collect()
    return hashlib.sha256(repr(sorted(map(tuple, parts))).encode()).hexdigest()[:16]
