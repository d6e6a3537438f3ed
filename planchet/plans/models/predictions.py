"""Predict a coin's missing weight or metal.

Each job assigns coins to a ``fold``: ``missing`` if the target is unknown, ``test`` for 20% of the labeled coins, and
``train`` for the rest. Models are fitted on ``train`` only, so ``test`` estimates the accuracy on ``missing`` rows.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from planchet.functions.dates import period_start
from planchet.functions.text import metal_of
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Warehouse

# Minimum and maximum weight, in grams, that the catalog can store.
_WEIGHT_RANGE = (0.0001, 999_999.9999)
# Baseline when no model is fitted: a copper disc of this density (g/mm^3) and default thickness (mm).
_COPPER_DENSITY = 0.0089
_DEFAULT_THICKNESS = 1.5
# Minimum sample size per regression, and the error factor above which a coin is excluded from the refit.
_MIN_COINS_PER_REGRESSION = 20
_OUTLIER_FACTOR = 3

_NUM_HASH_FEATURES = 1 << 13


def _assign_split(has_label: Column) -> Column:
    return (
        when(~coalesce(has_label, lit(False)), "missing")
        .when(expr("api_id % 5 = 0"), "test")
        .otherwise("train")
    )


def impute_coin_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weight of every coin that has a diameter from its dimensions and metal.

    Fits a least-squares regression of log weight on log volume per metal, separately for coins with and without a known
    thickness. Rare or unknown metals fall back to a pooled regression over all metals. The regressions are then
    refitted without outliers, such as weights recorded in the wrong unit.
    """
    thickness = when(col("thickness") > 0, col("thickness").cast("double"))
    volume = (
        math.pi / 4 * F.pow("size", 2) * coalesce(thickness, lit(_DEFAULT_THICKNESS))
    )
    coins = (
        Warehouse(spark, data_dir)["coins"]
        .filter("size > 0")
        .select(
            "api_id",
            _assign_split(col("weight") > 0).alias("fold"),
            "weight",
            coalesce(metal_of("composition"), lit("")).alias("metal"),
            thickness.isNotNull().alias("has_thickness"),
            ln(volume).alias("log_volume"),
        )
    )
    train_df = coins.filter("fold = 'train'")
    inliers = _with_log_weight_estimate(train_df, _fit_regressions(train_df)).filter(
        f"abs(ln(weight) - estimate) < ln({_OUTLIER_FACTOR})"
    )
    min_weight, max_weight = _WEIGHT_RANGE
    predicted_weight = least(
        greatest(exp("estimate"), lit(min_weight)), lit(max_weight)
    )
    return _with_log_weight_estimate(coins, _fit_regressions(inliers)).select(
        "api_id", "fold", "weight", predicted_weight.alias("predicted_weight")
    )


def _fit_regressions(train_df: DataFrame) -> DataFrame:
    """Fit a regression ``line`` per ``has_thickness`` and ``metal``, plus pooled regressions with a null metal.

    Coefficients are rounded so that predictions do not depend on Spark's floating-point summation order.
    """
    coefficients = [
        F.round(agg_fn(ln("weight"), "log_volume"), 6)
        for agg_fn in (regr_intercept, regr_slope)
    ]
    groups = train_df.groupingSets(
        [["has_thickness", "metal"], ["has_thickness"]], "has_thickness", "metal"
    )
    regressions = groups.agg(
        array(coefficients).alias("line"), count("*").alias("coins")
    )
    return materialize(
        regressions.filter(
            f"coins >= {_MIN_COINS_PER_REGRESSION} AND line[1] IS NOT NULL"
        ).drop("coins")
    )


def _with_log_weight_estimate(coins: DataFrame, regressions: DataFrame) -> DataFrame:
    """Add the predicted log weight as ``estimate``, using the most specific regression available."""
    pooled = regressions.filter("metal IS NULL").selectExpr(
        "has_thickness", "line AS pooled_line"
    )
    coefficients = coalesce(
        "line", "pooled_line", lit([math.log(_COPPER_DENSITY), 1.0])
    )
    # Safe to broadcast: there are at most two pooled regressions.
    coins = coins.join(regressions, ["has_thickness", "metal"], "left").join(
        broadcast(pooled), "has_thickness", "left"
    )
    return coins.withColumn(
        "estimate", coefficients[0] + coefficients[1] * col("log_volume")
    )


def classify_coin_metal(
    spark: SparkSession, data_dir: str, max_metals: int = 1000
) -> DataFrame:
    """Predict the metal of every coin with a weight and diameter, using the training set's metals as classes.

    Uses Naive Bayes with four features: density (weight per area if the thickness is unknown), diameter, period and
    category. Training only counts features, so it is single-pass and deterministic. Model size grows with the number
    of classes, so the job fails if there are more than ``max_metals``.
    """
    coins = (
        Warehouse(spark, data_dir)["coins"]
        .filter("weight > 0 AND size > 0")
        .select(
            "api_id",
            metal_of("composition").alias("metal"),
            _feature_tokens().alias("clues"),
        )
        .withColumn("fold", _assign_split(col("metal").isNotNull()))
    )
    train_df = materialize(
        coins.filter("fold = 'train'").groupBy("metal", "clues").count()
    )
    metal_counts = (
        train_df.groupBy("metal")
        .agg(F.sum("count").alias("coins"))
        .orderBy(desc("coins"), "metal")
    )
    labels = [row.metal for row in metal_counts.take(max_metals + 1)]
    if len(labels) > max_metals:
        raise ValueError(
            f"The compositions name more than {max_metals} metals; clean them or raise max_metals"
        )
    if not labels:
        return coins.selectExpr(
            "api_id", "fold", "metal", "CAST(NULL AS string) AS predicted_metal"
        )

    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    train_df = train_df.withColumn(
        "label", array_position(lit(labels), col("metal")) - 1
    ).filter("label >= 0")
    model = NaiveBayes(smoothing=0.01, weightCol="count").fit(
        hashing_tf.transform(train_df)
    )
    predicted_metal = lit(labels)[col("prediction").cast("int")].alias(
        "predicted_metal"
    )
    return model.transform(hashing_tf.transform(coins)).select(
        "api_id", "fold", "metal", predicted_metal
    )


def _feature_tokens() -> Column:
    """Encode a coin's features as tokens such as ``period 1850``. Measurements use log-scale bins of a few percent."""

    def log_bin(value: Column, width_percent: int) -> Column:
        return floor(ln(value) * 100 / width_percent)

    has_thickness = coalesce(col("thickness") > 0, lit(False))
    weight_per_area = col("weight") / F.pow("size", 2)
    features = {
        "density": when(has_thickness, log_bin(weight_per_area / col("thickness"), 2)),
        "weight per area": when(~has_thickness, log_bin(weight_per_area, 10)),
        "diameter": log_bin(col("size"), 5),
        "period": period_start(col("min_year")),
        "category": col("category"),
    }
    return array_compact(
        array(
            [
                concat(lit(f"{name} "), value.cast("string"))
                for name, value in features.items()
            ]
        )
    )
