"""Training on all cores."""

import threading

from depotlens.functions.training import side_by_side, spread


def test_rows_of_few_files_reach_all_cores(spark):
    rows = spread(spark.range(1000).coalesce(1))
    sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) >= 2 * spark.sparkContext.defaultParallelism and sum(sizes) == 1000 and max(sizes) <= 2 * min(sizes)


def test_work_runs_at_the_same_time_and_keeps_its_order(spark):
    together = threading.Barrier(3, timeout=60)
    assert side_by_side(spark, lambda n: together.wait() >= 0 and spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
