"""Persistence of fitted models and their evaluation metrics."""

import logging
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.ml import PipelineModel

from starmart.session import run_concurrently
from starmart.sources.inline import create_inline_table
from starmart.sources.store import Store

log = logging.getLogger(__name__)


def save_model_and_scores(
    store: Store,
    name: str,
    compute_scores: Callable[[], dict[str, float | None]],
    model: PipelineModel | None = None,
) -> None:
    """Save a model to a new directory in the store and log its scores.

    The table `<name>_scores` records the scores and the path of the evaluated model.
    """
    model_path = f"{store.root}/{name}_model/{uuid4().hex}" if model else None
    save_tasks = [partial(model.save, model_path)] if model else []
    scores, *_ = run_concurrently(store.spark, compute_scores, *save_tasks)
    log.info("%s scores: %s", name, scores)
    rows = [(metric, value, model_path) for metric, value in scores.items()]
    scores_df = create_inline_table(
        store.spark, rows, "metric string, value double, model string"
    )
    store.replace(f"{name}_scores", scores_df)
