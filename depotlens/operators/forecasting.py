"""Boosted-tree demand regression and the recursive multi-step forecast.

Training and scoring use Spark ML on the distributed supervised rows. The
recursive forecast has one row per product (its last seven values, running sum
and count); a task scores all its products together, day after day, with the
trees as arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.demand import FEATURES

# Candidate regressors: (name, parameters). Absolute loss fits the WAPE the
# candidates are compared on; daily demand counts are small and skewed.
REGRESSORS = [
    ("GBT Regressor", {"maxIter": 30, "maxDepth": 4, "stepSize": 0.2, "lossType": "absolute"}),
]


def fit_regressor(train: DataFrame, params: dict, seed: int = 42) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="target", predictionCol="raw_prediction", seed=seed,
                       **params)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions floored at 0 in column ``prediction``."""
    return model.transform(rows).withColumn("prediction", F.greatest(F.col("raw_prediction"), F.lit(0.0)))


def initial_state(demand: DataFrame) -> DataFrame:
    """Per product: last date, last seven demands (oldest first), running sum and count."""
    from pyspark.sql import Window
    w = Window.partitionBy("product_id").orderBy(F.col("date").desc())
    ranked = demand.withColumn("__rn", F.row_number().over(w))
    return ranked.groupBy("product_id").agg(
        F.max("date").alias("last_date"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("__rn") <= 7, F.struct("date", F.col("demand")
                                                                                       .cast("double").alias("v"))))),
                    lambda s: s["v"]).alias("history"),
        F.sum(F.col("demand").cast("double")).alias("total"),
        F.count(F.lit(1)).cast("double").alias("n"),
    )


class TreeEnsemble:
    """A fitted boosted-tree model as arrays, to score many rows at once inside a task.

    Every tree is a row of node arrays; a leaf leads to itself.
    """

    def __init__(self, model: PipelineModel):
        boosted = model.stages[-1]
        trees = [self._nodes(tree.toDebugString) for tree in boosted.trees]
        size = max(map(len, trees))
        table = np.array([tree + [(0, np.inf, i, i, 0.0) for i in range(len(tree), size)] for tree in trees])
        self.feature, self.left, self.right = (table[:, :, i].astype(int) for i in (0, 2, 3))
        self.threshold, self.value = table[:, :, 1], table[:, :, 4]
        self.weights = np.array(boosted.treeWeights)
        self.depth = max(tree.depth for tree in boosted.trees)

    @staticmethod
    def _nodes(text: str) -> list[tuple]:
        """(feature, threshold, left, right, value) per node from a tree's printed form, parents before children."""
        nodes: list[list] = []
        upper: list[tuple[int, int]] = []  # nodes whose child comes next, with the place of that child

        def add(node: list) -> int:
            if upper:
                parent, side = upper.pop()
                nodes[parent][side] = len(nodes)
            nodes.append(node)
            return len(nodes) - 1

        for line in text.splitlines():
            split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
            leaf = re.search(r"Predict: (\S+)", line)
            if split:
                place = add([int(split[1]), float(split[2]), 0, 0, 0.0])
                upper += [(place, 3), (place, 2)]
            elif leaf:
                place = add([0, np.inf, 0, 0, float(leaf[1])])
                nodes[place][2:4] = place, place
        return [tuple(node) for node in nodes]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        trees, each = np.arange(len(self.weights)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(trees)), int)
        for _ in range(self.depth):
            low = rows[each, self.feature[trees, node]] <= self.threshold[trees, node]
            node = np.where(low, self.left[trees, node], self.right[trees, node])
        return self.value[trees, node] @ self.weights


def forecast_ahead(ensemble: TreeEnsemble, last_day: np.ndarray, history: list[list[float]], total: np.ndarray, n: np.ndarray,
                   steps: int) -> np.ndarray:
    """Forecasts of some products for ``steps`` days, each fed back into the features of the next.

    ``last_day`` counts days since 1970; ``history`` holds up to seven last demands, oldest first.
    """
    recent = np.full((len(history), 7), np.nan)
    for row, values in zip(recent, history):
        row[7 - len(values):] = values
    total, n = total.copy(), n.copy()
    out = np.empty((len(history), steps))
    for step in range(steps):
        known = ~np.isnan(recent)
        size = known.sum(axis=1)
        values = np.where(known, recent, 0.0)
        mean = values.sum(axis=1) / size
        spread = (np.where(known, recent - mean[:, None], 0.0) ** 2).sum(axis=1)
        day = last_day + step + 1
        features = {
            "lag_1": recent[:, 6], "lag_7": recent[np.arange(len(size)), 7 - size], "rolling_mean_7": mean,
            "rolling_std_7": np.where(size > 1, np.sqrt(spread / np.maximum(size - 1, 1)), 0.0),
            "trend_7": mean - values[:, 4:].sum(axis=1) / np.minimum(size, 3),
            "dow": (day + 3) % 7, "month": day.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12 + 1,
            "product_frequency": total / n}
        out[:, step] = np.maximum(ensemble.predict(np.column_stack([features[f] for f in FEATURES]).astype(float)), 0.0)
        recent = np.column_stack([recent[:, 1:], out[:, step]])
        total, n = total + out[:, step], n + 1
    return out


def recursive_forecast(demand: DataFrame, model: PipelineModel | None, steps: int = 90, horizons=(7, 30, 90),
                       constant: DataFrame | None = None) -> DataFrame:
    """Forecast every product ``steps`` days ahead, feeding each prediction back into its features.

    With ``model`` None the per-product ``constant`` (product_id, forecast)
    is repeated instead (a baseline chosen over the learned models).
    """
    state = initial_state(demand)
    if model is None:
        state = state.join(constant, "product_id", "left").withColumn(
            "forecasts", F.array_repeat(F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)), steps))
    else:
        ensemble = TreeEnsemble(model)

        def ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    day, total, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("day", "total", "n"))
                    forecasts = forecast_ahead(ensemble, day, batch["history"].to_pylist(), total, n, steps)
                    yield pa.RecordBatch.from_arrays([batch["product_id"], batch["last_date"], pa.array(forecasts.tolist())],
                                                     names=["product_id", "last_date", "forecasts"])

        state = state.select("product_id", "last_date", F.unix_date("last_date").cast("long").alias("day"), "history", "total", "n").mapInArrow(
            ahead, "product_id string, last_date date, forecasts array<double>")
    hz = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days")
    out = state.select("product_id", "last_date", "forecasts", hz)
    out = out.select("*", F.explode(F.sequence(F.lit(1), F.col("horizon_days"))).alias("step"))
    return out.select("product_id", F.col("horizon_days").cast("int"), F.col("step").cast("int"),
                      F.date_add("last_date", F.col("step")).alias("forecast_date"),
                      F.element_at("forecasts", F.col("step")).alias("forecast"))
