"""Versioned model storage. Each training run adds a numbered file, so versions can be compared."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import SparkSession

from feedwright.environment import Environment
from feedwright.sinks.files import Folder

log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, environment: Environment, name: str, model: dict, metrics: dict
) -> None:
    folder = Folder(spark, environment.path("models", name))
    folder.create_json(
        f"{len(folder.names()) + 1:06d}.json", {"model": model, "quality": metrics}
    )
    log.info("%s: %s", name, metrics)


def load_model(
    spark: SparkSession, environment: Environment, name: str
) -> dict[str, Any]:
    """Load the ``model`` and its ``quality`` metrics from the latest training run."""
    folder = Folder(spark, environment.path("models", name))
    filenames = folder.names()
    if not filenames:
        raise FileNotFoundError(f"no model has been trained at {folder.path}")
    return folder.read_json(filenames[-1])
