"""Shared training utilities: the time-based holdout split, model persistence and evaluation metrics."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from newsloom.relational import single_row
from newsloom.settings import Settings
from newsloom.sources.store import Store

logger = logging.getLogger(__name__)

HOLDOUT_DAYS = 14

# Round predictions: partial sums are added in task completion order, so a fit's low-order bits vary between runs.
DECIMALS = 6


def holdout_start(settings: Settings, days: int) -> datetime:
    """Return UTC midnight ``days`` before the run date. Models are trained only on data before this cutoff."""
    return settings.as_of.replace(
        hour=0, minute=0, second=0, microsecond=0
    ) - timedelta(days=days)


def load_or_fit_model(
    store: Store, name: str, settings: Settings, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load this run's model from the state directory, fitting and saving it first if it does not exist."""
    state_key = f"model-{name}-{settings.run_id}"
    if (model_dir := store.noted(state_key)) is None:
        model_dir = f"models/{name}/{settings.run_id}-{uuid.uuid4().hex[:8]}"
        fit().save(f"{store.state_dir}/{model_dir}")
        store.note(state_key, model_dir)
    return PipelineModel.load(f"{store.state_dir}/{model_dir}")


def add_smoothing_examples(
    examples: DataFrame, labels: range, **default_features: Column
) -> DataFrame:
    """Add a ``weight`` column and append one low-weight example with default features per label.

    This ensures the model sees every label, even when the training data is sparse or has only one class.
    """
    priors = examples.sparkSession.range(
        labels.start, labels.stop, labels.step, numPartitions=1
    ).select(
        expr("double(id) AS label"),
        lit(0.01).alias("weight"),
        *(v.alias(k) for k, v in default_features.items()),
    )
    return examples.select(
        "label", lit(1.0).alias("weight"), *default_features
    ).unionByName(priors)


def positive_probability() -> Column:
    return F.round(vector_to_array(col("probability"))[1], DECIMALS)


def record_model_quality(
    store: Store,
    name: str,
    predictions: DataFrame,
    evaluator: Evaluator,
    settings: Settings,
) -> None:
    """Evaluate the holdout rows that have a ``label`` and append the metric to ``model_quality``."""
    labelled = predictions.filter("label IS NOT NULL")
    test_rows = labelled.count()
    metric = evaluator.getMetricName()
    value = evaluator.evaluate(labelled) if test_rows else None
    logger.info(
        "%s model: %s is %s on %d held-out rows", name, metric, value, test_rows
    )
    record = {
        "model": name,
        "trained_at": settings.as_of,
        "metric": metric,
        "value": value,
        "test_rows": test_rows,
    }
    store.append(
        "model_quality", single_row(store.spark, **record), f"{name}-{settings.run_id}"
    )
