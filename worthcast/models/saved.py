"""Save and load models with their training settings. Saving to the same folder replaces the previous model."""

from dataclasses import asdict, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from worthcast.config import DEFAULTS, MODEL_SETTINGS, Settings
from worthcast.errors import NotPublishedError
from worthcast.models.linear import LinearModel
from worthcast.storage.releases import Release, require_release, publish


class SavedForest(NamedTuple):
    """A loaded forest, the settings required to build its features, and its cutoff if one was saved."""

    model: PipelineModel
    settings: Settings
    cutoff: datetime | None


class SavedBaseline(NamedTuple):
    """A loaded linear model, its frozen tier edges and the settings required to build its features."""

    model: LinearModel
    edges: list[float]
    settings: Settings


def add_forest(
    release: Release,
    model: PipelineModel,
    settings: Settings,
    cutoff: datetime | None = None,
) -> None:
    """Write a forest to an open release, alongside the run's other outputs."""
    model.save(release.path("forest"))
    release.notes["forest"] = {
        "settings": settings.subset(MODEL_SETTINGS),
        "cutoff": cutoff and cutoff.isoformat(),
    }


def save_forest(
    spark: SparkSession,
    folder: str,
    model: PipelineModel,
    settings: Settings,
    cutoff: datetime | None = None,
) -> None:
    """Publish a forest as a standalone release."""
    with publish(spark, folder) as release:
        add_forest(release, model, settings, cutoff)


def load_forest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> SavedForest:
    """Load the current forest from ``folder``. Its saved settings override those in ``settings``."""
    release, metadata = _find_model_release(spark, folder, "forest")
    cutoff = (
        datetime.fromisoformat(metadata["cutoff"]) if metadata.get("cutoff") else None
    )
    return SavedForest(
        PipelineModel.load(release.path("forest")),
        replace(settings, **metadata["settings"]),
        cutoff,
    )


def save_baseline(
    spark: SparkSession,
    folder: str,
    model: LinearModel,
    edges: list[float],
    settings: Settings,
) -> None:
    """Publish a linear model together with the tier edges of its scores."""
    baseline = {
        "model": asdict(model),
        "edges": edges,
        "settings": settings.subset(MODEL_SETTINGS),
    }
    with publish(spark, folder) as release:
        release.notes["baseline"] = baseline


def load_baseline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> SavedBaseline:
    """Load the current linear model from ``folder``. Its saved settings override those in ``settings``."""
    _, metadata = _find_model_release(spark, folder, "baseline")
    return SavedBaseline(
        LinearModel(**metadata["model"]),
        metadata["edges"],
        replace(settings, **metadata["settings"]),
    )


def _find_model_release(
    spark: SparkSession, folder: str, model_type: str
) -> tuple[Release, dict]:
    release = require_release(spark, folder, f"{model_type} model")
    if model_type not in release.notes:
        raise NotPublishedError(
            f"the latest output in {folder} holds no {model_type} model"
        )
    return release, release.notes[model_type]
