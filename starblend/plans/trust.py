"""Jobs that tell how far the stored blender can be trusted, and correct it. Each takes
``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import run_dir
from starblend.functions import vectors as V
from starblend.functions.batched import COMBINER_NAMES, combine_all
from starblend.operators import bank as B
from starblend.operators.confidence import error_differences
from starblend.plans.ensemble import load_bank, stored_weights
from starblend.sources import tables as T


def compare_with_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored blender really beats each member and combiner, or only by
    chance: differences in error with their 95% confidence intervals."""
    bank = load_bank(spark, root)
    blend = V.weighted_sum("predictions", stored_weights(spark, root, bank.members))
    rows = B.labeled_examples(T.ratings(spark, root), bank)
    rows = rows.select("user_id", "rating", "predictions", blend.alias("blend"), combine_all("predictions").alias("combined"))
    predictors = {name: F.col("combined")[name] for name in COMBINER_NAMES}
    predictors |= {f"member_{m}": F.get("predictions", F.lit(j)) for j, m in enumerate(bank.members)}
    return error_differences(rows, predictors, F.col("blend"))


def calibrate_blend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Correct the stored blender's systematic errors: fit the rising curve from its
    predictions to ratings that has the least squared error, save it as ``out/curve`` and
    apply it to all rated pairs.

    ``calibrated`` does the same for later predictions. The curve has one step per
    distinct mean rating, far fewer than there are ratings. Without ratings that the
    blender can predict there is no curve and no row.
    """
    out = out or run_dir(spark, "calibration")
    bank = load_bank(spark, root)
    value = V.weighted_sum("predictions", stored_weights(spark, root, bank.members))
    rows = B.labeled_examples(T.ratings(spark, root), bank).select("user_id", "movie_id", "rating", value.alias("value"))
    pairs = rows.groupBy("user_id", "movie_id", "value").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    pairs.write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    if pairs.isEmpty():
        return pairs.select("user_id", "movie_id", "value", F.col("value").alias("calibrated"))
    levels = pairs.groupBy("value").agg((F.sum("total") / F.sum("n")).alias("rating"), F.sum("n").cast("double").alias("n"))
    IsotonicRegression(featuresCol="value", labelCol="rating", weightCol="n").fit(levels).write().save(f"{out}/curve")
    return calibrated(pairs.select("user_id", "movie_id", "value"), f"{out}/curve")


def calibrated(predictions: DataFrame, curve: str) -> DataFrame:
    """Add ``calibrated`` to rows with a ``value``, by a curve that ``calibrate_blend`` saved.
    Values between two of the curve's are interpolated."""
    model = IsotonicRegressionModel.load(curve)
    return model.setFeaturesCol("value").setPredictionCol("calibrated").transform(predictions)
