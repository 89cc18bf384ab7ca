"""A generalised additive model over categorical factors, stored as plain tables.

The prediction is an intercept plus one effect per factor, such as the pickup zone or the hour. The trips
are scanned once and aggregated by combination of factor levels. Each factor is then fitted to the
residuals of the previous factors, using a single group-by over those aggregates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.errors import InputError
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.sources.parquet import read_folders, write_table
from tripsieve.sources.scratch import materialize
from tripsieve.sources.versions import VersionStore


@dataclass(frozen=True)
class Factor:
    """A categorical feature with one effect per distinct combination of its columns.

    ``prior_weight`` is the weight of a zero-effect prior, which shrinks rare levels toward 0.
    """

    columns: tuple[str, ...]
    prior_weight: float


@dataclass(frozen=True)
class AdditiveModel:
    """A model of the target's mean or, if ``logistic``, of its log-odds. ``intercept`` is None if untrained."""

    intercept: float | None
    logistic: bool
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column. Unseen levels have zero effect; an untrained model returns no rows."""
        if self.intercept is None:
            return df.withColumn(output_col, F.lit(None).cast("double")).where(
                F.lit(False)
            )
        scored = df.withColumn(output_col, F.lit(self.intercept))
        for effects in self.effects:
            scored = scored.join(
                broadcast_if_small(effects), effects.columns[:-1], "left"
            )
            scored = scored.withColumn(
                output_col, F.col(output_col) + F.coalesce("effect", F.lit(0.0))
            ).drop("effect")
        prediction = (
            1 / (1 + F.exp(-F.col(output_col))) if self.logistic else F.col(output_col)
        )
        return scored.select(*df.columns, prediction.alias(output_col))


def train_model(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    model_dir: str,
    logistic: bool = False,
) -> None:
    """Fit a model and commit it as the latest version in ``model_dir``."""
    group_cols = list(
        dict.fromkeys(column for factor in factors for column in factor.columns)
    )
    cells = materialize(
        df.groupBy(group_cols).agg(
            F.count("*").alias("size"), F.sum(target).alias("total")
        ),
        "cells",
    )
    row_count, target_sum = cells.agg(F.sum("size"), F.sum("total")).first()
    if not row_count:
        intercept = None
    else:
        intercept = (
            math.log((target_sum + 0.5) / (row_count - target_sum + 0.5))
            if logistic
            else target_sum / row_count
        )

    store = VersionStore(df.sparkSession, model_dir)
    version = store.upcoming()
    model = AdditiveModel(intercept, logistic)
    for index, factor in enumerate(factors):
        effects = write_table(
            _fit_factor(model, cells, factor), store.path(version, f"effects-{index}")
        )
        model = AdditiveModel(intercept, logistic, (*model.effects, effects))
    schemas = [effects.schema.toDDL() for effects in model.effects]
    store.commit(
        version, {"intercept": intercept, "logistic": logistic, "effects": schemas}
    )


def _fit_factor(model: AdditiveModel, cells: DataFrame, factor: Factor) -> DataFrame:
    """Estimate each level's effect with one Newton step (the regularised mean residual for a mean model)."""
    fitted = F.col("fitted")
    hessian = F.col("size") * fitted * (1 - fitted) if model.logistic else F.col("size")
    effect = F.sum(F.col("total") - F.col("size") * fitted) / (
        F.sum(hessian) + factor.prior_weight
    )
    return (
        model.predict(cells, "fitted")
        .groupBy(*factor.columns)
        .agg(effect.alias("effect"))
    )


def load_model(spark: SparkSession, model_dir: str) -> AdditiveModel:
    """Load the latest model version from ``model_dir``."""
    store = VersionStore(spark, model_dir)
    version = store.latest()
    if version is None:
        raise InputError(f"no model is stored in {model_dir}")
    metadata = store.facts(version)
    effects = (
        read_folders(spark, [store.path(version, f"effects-{index}")], schema)
        for index, schema in enumerate(metadata["effects"])
    )
    return AdditiveModel(metadata["intercept"], metadata["logistic"], tuple(effects))
