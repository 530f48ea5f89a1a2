"""The training cutoff and quality metric reporting shared by all predictive models."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from curul.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Records dated before this cutoff are used for training; the rest are scored.
TRAINING_ENDS = "2025-01-01"


def publish_with_quality(
    name: str,
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    target: str | None,
) -> DataFrame:
    """Publish the predictions together with the single-row metrics table ``<name>_quality``, and log the metrics."""
    with Warehouse(predictions.sparkSession, target).draft() as draft:
        draft.write(name, predictions)
        draft.write(f"{name}_quality", compute_metrics(draft[name]))
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, draft[f"{name}_quality"].first().asDict())
    return draft[name]
