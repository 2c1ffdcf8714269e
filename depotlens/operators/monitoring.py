"""Model monitoring: drift of predictions between two periods and a monitoring report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIFT_THRESHOLD_PCT = 20.0


def prediction_drift(scores: DataFrame, value: str, threshold_pct: float = DRIFT_THRESHOLD_PCT) -> DataFrame:
    """Mean prediction of 'baseline' and 'current' rows (column ``period``) and their shift in percent."""
    a = scores.agg(F.avg(F.when(F.col("period") == "baseline", F.col(value))).alias("baseline_mean"),
                   F.avg(F.when(F.col("period") == "current", F.col(value))).alias("current_mean"),
                   F.count_if(F.col("period") == "baseline").alias("baseline_rows"),
                   F.count_if(F.col("period") == "current").alias("current_rows"))
    shift = F.abs(F.col("current_mean") - F.col("baseline_mean")) / F.greatest(F.abs("baseline_mean"), F.lit(1e-9)) * 100
    return a.select(F.lit(value).alias("prediction"), "baseline_rows", "current_rows", "baseline_mean",
                    "current_mean", shift.alias("mean_shift_pct"), (shift >= threshold_pct).alias("drift"))


def monitoring_report(feature_drift: DataFrame, pred_drift: DataFrame) -> DataFrame:
    """Long report (kind, name, value, mean_shift_pct, drift): every feature and prediction, and a summary.

    The summary counts the drifting and all features and names the largest shift.
    """
    none = F.lit(None).cast("double")
    feats = feature_drift.select(F.lit("feature").alias("kind"), F.col("feature").alias("name"), none.alias("value"), "mean_shift_pct", "drift")
    preds = pred_drift.select(F.lit("prediction").alias("kind"), F.col("prediction").alias("name"), none.alias("value"), "mean_shift_pct", "drift")
    rows = feats.unionByName(preds)
    is_feature = F.col("kind") == "feature"
    totals = rows.agg(F.count_if(is_feature & F.col("drift")).alias("drifted_features"), F.count_if(is_feature).alias("total_features"),
                      F.count_if("drift").alias("drifting_signals"), F.max("mean_shift_pct").alias("most"))
    summary = totals.select(F.explode(F.array(*[
        F.struct(F.lit("summary").alias("kind"), F.lit(name).alias("name"), F.col(name).cast("double").alias("value"),
                 (F.col("most") if name == "drifting_signals" else none).alias("mean_shift_pct"), (F.col("drifting_signals") > 0).alias("drift"))
        for name in ("drifted_features", "total_features", "drifting_signals")])).alias("s")).select("s.*")
    return rows.unionByName(summary)
