"""Named, versioned models in a folder: ``<root>/<name>/<version>``.

Saving a version again replaces it, so the last save wins and no second copy
remains; other versions are untouched and stay loadable.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cardwatch.session import shared_root

MODEL_NAME = "fraud_model"
#: The model with six trees per boosting round.
FOREST_NAME = "boosted_forest"


def registry_root(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/cardwatch/models"


def version_path(root: str, name: str, version: str) -> str:
    if not name or "/" in name or not version or "/" in version:
        raise ValueError("model name and version must be non-empty and contain no '/'")
    return f"{root.rstrip('/')}/{name}/{version}"


def save_version(model: PipelineModel, root: str, name: str, version: str) -> str:
    """Save ``model`` as ``name``/``version``, replacing that version if present."""
    path = version_path(root, name, version)
    model.write().overwrite().save(path)
    return path


def load_version(root: str, name: str, version: str) -> PipelineModel:
    return PipelineModel.load(version_path(root, name, version))
