"""Versioned storage for fitted models, under ``models/<name>`` in the warehouse."""

import logging
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import PipelineModel

from nightload.sources.files import Location
from nightload.sources.warehouse import NotPublishedError, Warehouse

logger = logging.getLogger(__name__)

ModelMetrics = dict[str, float | None]


class SavedModel(NamedTuple):
    """A model and the evaluation metrics recorded when it was saved."""

    model: PipelineModel
    quality: ModelMetrics


def save_model(
    warehouse: Warehouse,
    name: str,
    fitted_model: PipelineModel,
    evaluate: Callable[[PipelineModel], ModelMetrics],
) -> PipelineModel:
    """Save a model, log its evaluation metrics, and only then publish it as the latest version.

    The model is reloaded before it is evaluated and returned. This matches what later scoring will use and
    drops the training summary, which references the SparkSession and cannot always be serialized to executors.
    """
    model_dir = uuid4().hex
    fitted_model.save(f"{warehouse.path}/models/{name}/{model_dir}")
    model = _load_pipeline_model(warehouse, name, model_dir)
    metrics = evaluate(model)
    logger.info("model %s: %s", name, metrics)
    publish_log = _publish_log_location(warehouse, name)
    version = 1 + max(
        (int(filename.removesuffix(".json")) for filename in publish_log.names()),
        default=0,
    )
    (publish_log / f"{version:010d}.json").create_json(
        {"folder": model_dir, "quality": metrics}
    )
    return model


def load_model(warehouse: Warehouse, name: str) -> SavedModel:
    """Load the latest published version of the named model."""
    publish_log = _publish_log_location(warehouse, name)
    filenames = publish_log.names()
    if not filenames:
        raise NotPublishedError(publish_log.path)
    entry = (publish_log / filenames[-1]).read_json()
    return SavedModel(
        _load_pipeline_model(warehouse, name, entry["folder"]), entry["quality"]
    )


def _load_pipeline_model(
    warehouse: Warehouse, name: str, model_dir: str
) -> PipelineModel:
    return PipelineModel.load(f"{warehouse.path}/models/{name}/{model_dir}")


def _publish_log_location(warehouse: Warehouse, name: str) -> Location:
    return Location(warehouse.spark, f"{warehouse.path}/models/{name}/_published")
