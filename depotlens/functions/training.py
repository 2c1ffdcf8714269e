"""Helpers to train models on all cores of a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

ROWS_PER_PART = 250_000


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` in parts of equal size: two or more for each core, and more of them for more rows.

    Training passes over its rows hundreds of times. Read straight from files, they
    come in as many parts as there are files, which may leave cores idle each time.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(2 * cores, -(-rows.count() // ROWS_PER_PART)))


def side_by_side(spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """``work`` of every item in order, run at the same time so that the Spark jobs of one fill the gaps of another."""
    items = list(items)
    with ThreadPool(len(items)) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items)
