"""Refitting the load models, and publishing those that beat the model in force."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.regression import fit_ols
from wattline.plans.models import MODEL_KEYS, SubsystemInputs, feature_names, validation_fold, validation_scores
from wattline.session import materialize
from wattline.sources.models import models_by_day, stored_models
from wattline.sources.tables import LOAD_MODELS, SCHEMAS


def model_error(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Mean over validation folds of each model's squared error on training rows.

    Coefficients are matched to features by name; a feature that the model lacks
    counts for nothing.
    """
    weights = F.transform(feature_names(), lambda name: F.coalesce(
        F.get("coefficients", F.array_position("features", name).cast("int") - 1), F.lit(0.0)))
    # one row per model gets its weights; the training rows only multiply and add
    weighted = models.select(*MODEL_KEYS, "intercept", weights.alias("weights"))
    predicted = F.aggregate(F.zip_with("weights", "x", lambda w, x: w * x), F.col("intercept"), lambda total, v: total + v)
    error = F.col("y") - predicted
    per_fold = rows.join(weighted, MODEL_KEYS).groupBy(*MODEL_KEYS, validation_fold().alias("fold")).agg(
        F.avg(error * error).alias("mse"))
    return per_fold.groupBy(*MODEL_KEYS).agg(F.avg("mse").alias("current_mse"))


class ModelRefit:
    """New load models of every site, next to the ones in force on its last metered day."""

    def __init__(self, inputs: SubsystemInputs, models: DataFrame):
        self.inputs, self.models = inputs, models
        self.last_days = inputs.loads.groupBy("site_code").agg(F.to_date(F.max("ts")).alias("day"))

    @cached_property
    def report(self) -> DataFrame:
        """Per site and subsystem, both errors and the version to publish, if any."""
        current = materialize(models_by_day(self.models, self.last_days))
        (linear, _), (chiller, _) = self.inputs.complete_rows
        errors = model_error(linear.unionByName(chiller), current)
        latest = self.models.groupBy(*MODEL_KEYS).agg(F.max("version").alias("latest"))
        rows = (validation_scores(self.inputs).select(*MODEL_KEYS, F.col("mean_mse").alias("refit_mse"))
                .join(current.select(*MODEL_KEYS, F.col("model_id").alias("current_model_id")), MODEL_KEYS, "left")
                .join(errors, MODEL_KEYS, "left").join(latest, MODEL_KEYS, "left"))
        better = F.col("refit_mse").isNotNull() & (F.col("current_mse").isNull() | (F.col("current_mse") > F.col("refit_mse")))
        return materialize(rows.select(
            *MODEL_KEYS, "current_model_id", "current_mse", "refit_mse", better.alias("publish"),
            F.when(better, F.coalesce("latest", F.lit(0)) + 1).cast("int").alias("new_version")))

    def published(self) -> DataFrame:
        """The models to publish, fitted to all hours and in force from the site's last metered day."""
        linear, chiller = (fit_ols(rows, MODEL_KEYS, k) for rows, k in self.inputs.complete_rows)
        rows = self.report.where("publish").join(linear.unionByName(chiller), MODEL_KEYS).join(self.last_days, "site_code")
        return rows.select(
            F.xxhash64(*MODEL_KEYS, "new_version").alias("model_id"), *MODEL_KEYS, F.col("new_version").alias("version"),
            F.col("day").alias("valid_from"), "intercept", feature_names().alias("features"), "coefficients",
            F.localtimestamp().alias("published_at")).select(*SCHEMAS[LOAD_MODELS].fieldNames())


def promote_load_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which refitted load models predict better than the ones in force."""
    return ModelRefit(SubsystemInputs(spark, base_dir), stored_models(spark, base_dir)).report


def publish_load_models(spark: SparkSession, base_dir: str, models_path: str) -> DataFrame:
    """Add the better refits to the model table at ``models_path``; returns the report.

    Stored models are never rewritten.  A second run finds the new models in force
    and publishes nothing that doesn't beat them.
    """
    refit = ModelRefit(SubsystemInputs(spark, base_dir), stored_models(spark, base_dir, models_path))
    report = refit.report
    refit.published().write.mode("append").partitionBy("subsystem").parquet(models_path)
    return report
