"""Bootstrap confidence interval for each model's live AUC.

Resampling n labelled requests with replacement is the same as drawing a
multinomial over the distinct (score, label) cells with probabilities equal
to their shares.  Scores are first aggregated on Spark into fine bins of
equal count per model, so each
model's resampling input is at most 2 x bins cells however much traffic it
has; the resamples then run per model in one grouped pandas step.  The point
estimate is the exact AUC over all labelled requests.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions import series
from trackfold.functions.ranking import auc_exact, join_on

INTERVAL_SCHEMA = "model_name string, ci_low double, ci_high double"


def _binned_auc(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    """AUC for each row of (resamples x bins) positive and negative counts, ties within a bin one half."""
    neg_below = np.cumsum(neg, axis=1) - neg
    num = (pos * (neg_below + 0.5 * neg)).sum(axis=1)
    den = pos.sum(axis=1) * neg.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(den > 0, num / den, np.nan)


def _interval_fn(resamples: int, seed: int, level: float):
    lo_q, hi_q = 50.0 * (1 - level), 100.0 - 50.0 * (1 - level)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        model = pdf["model_name"].iloc[0]
        pdf = pdf.sort_values(["bin", "label"])
        bins = np.sort(pdf["bin"].unique())
        where = {b: i for i, b in enumerate(bins)}
        counts = pdf["c"].to_numpy(dtype=np.int64)
        n = int(counts.sum())
        rng = np.random.default_rng([seed, zlib.crc32(model.encode("utf-8"))])
        draws = rng.multinomial(n, counts / n, size=resamples)
        pos = np.zeros((resamples, len(bins)))
        neg = np.zeros((resamples, len(bins)))
        for j, (b, label) in enumerate(zip(pdf["bin"], pdf["label"])):
            (pos if label == 1 else neg)[:, where[b]] += draws[:, j]
        aucs = _binned_auc(pos, neg)
        aucs = aucs[~np.isnan(aucs)]
        if len(aucs) == 0:
            return pd.DataFrame({"model_name": [model], "ci_low": [None], "ci_high": [None]})
        return pd.DataFrame({
            "model_name": [model],
            "ci_low": [float(np.percentile(aucs, lo_q))],
            "ci_high": [float(np.percentile(aucs, hi_q))],
        })

    return fn


def _equal_bins(scores: DataFrame, bins: int) -> DataFrame:
    """Bin of every distinct score (``model_name``, ``score``, ``c``): about equal counts per bin, ties never apart."""
    placed = series.running(series.number(scores, ["model_name"], ["score"]), ["model_name"], [("_before", "sum", F.col("c"))], inclusive=False)
    totals = scores.groupBy("model_name").agg(F.sum("c").alias("_total"))
    share = F.col("_before") * F.lit(bins) / F.col("_total")
    return join_on(placed, totals, ["model_name"]).select("model_name", "score", F.floor(share).cast("int").alias("bin"))


def bootstrap_auc_interval(
    labeled: DataFrame, resamples: int = 1000, seed: int = 42, bins: int = 10_000, level: float = 0.95
) -> DataFrame:
    """Per model with both classes: n, exact AUC and a bootstrap percentile interval."""
    lab = labeled.select("model_name", "score", "label")
    point = auc_exact(lab, ["model_name"]).filter(F.col("auc").isNotNull())
    distinct = lab.groupBy("model_name", "score", "label").agg(F.count(F.lit(1)).alias("c"))
    binned = _equal_bins(distinct.groupBy("model_name", "score").agg(F.sum("c").alias("c")), bins)
    cells = join_on(distinct, binned, ["model_name", "score"]).groupBy("model_name", "bin", "label").agg(F.sum("c").alias("c"))
    ci = cells.groupBy("model_name").applyInPandas(_interval_fn(resamples, seed, level), INTERVAL_SCHEMA)
    return point.join(ci, "model_name").select("model_name", "n", "auc", "ci_low", "ci_high")
