"""Named queries that run the attribution models on a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from linkledger.models import assists
from linkledger.models.rules import MODELS, AttributionModel
from linkledger.models.shares import compute_link_credits
from linkledger.plans.matching import Matches
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS, Settings


def first_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order and value credit per link, giving full credit to the earliest matching touch."""
    return _compute_target_credits(
        Run.open(spark, data_dir, settings), _order_and_value_models(MODELS["first"])
    )


def linear_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order and value credit per link, split equally across all matching touches."""
    return _compute_target_credits(
        Run.open(spark, data_dir, settings), _order_and_value_models(MODELS["linear"])
    )


def time_decay_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order and value credit per link, weighting touches by recency with a one-day half-life."""
    return _compute_target_credits(
        Run.open(spark, data_dir, settings), _order_and_value_models(MODELS["decay"])
    )


def position_based_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order and value credit per link, split 40/20/40 across the first, middle and last touches."""
    return _compute_target_credits(
        Run.open(spark, data_dir, settings), _order_and_value_models(MODELS["position"])
    )


def attribution_model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each link's attributed value under all five models, computed in the same two passes."""
    models = {f"{name}_usd": model.of("value_usd") for name, model in MODELS.items()}
    return _compute_target_credits(Run.open(spark, data_dir, settings), models)


def any_link_last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return order and value credit per link, crediting the visitor's last touch regardless of its target."""
    run = Run.open(spark, data_dir, settings)
    matches = Matches(*run.sides, any_target=True)
    return compute_link_credits(
        matches,
        run.values,
        _order_and_value_models(MODELS["last"]),
        settings.horizon_micros,
    )


def assisted_orders(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the count and value of closed (last-touch) and assisted orders per link."""
    run = Run.open(spark, data_dir, settings)
    return assists.assisted_orders(run.matches, run.values, settings)


def _order_and_value_models(model: AttributionModel) -> dict[str, AttributionModel]:
    return {"order_credit": model, "value_credit": model.of("value_usd")}


def _compute_target_credits(
    run: Run, models: Mapping[str, AttributionModel]
) -> DataFrame:
    return compute_link_credits(
        run.matches, run.values, models, run.settings.horizon_micros
    )
