"""Model persistence, with one versioned folder per model. Saving and loading is lossless."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordprior.operators.model import CountModel
from wordprior.operators.scorer import Scorer
from wordprior.operators.softmax import SoftmaxModel
from wordprior.operators.variants import build_hashed_scorer
from wordprior.sources.versions import Table, Version


def _merge_counts(parts: DataFrame) -> DataFrame:
    last_week_agg = (
        [F.max("last_week").alias("last_week")] if "last_week" in parts.columns else []
    )
    merged = parts.groupBy("label", "word").agg(
        F.sum("freq").alias("freq"), *last_week_agg
    )
    return merged.filter(col("freq") != 0)


COUNTS = Table(
    "counts", "label string, word string, freq bigint, last_week date", _merge_counts
)
BUCKET_COUNTS = Table("bucket_counts", "label string, bucket bigint, freq bigint")
CLASSES = Table("classes", "label string")
WEIGHTS = Table("weights", "word string, frequency bigint, weights array<double>")


def save_counts(counts: DataFrame, folder: str, **notes) -> Version:
    """Commit a counts table as the folder's next version, replacing all tables and notes."""
    latest = Version.open(counts.sparkSession, folder)
    empty_version = Version(latest.spark, folder, latest.number)
    return empty_version.commit(replace={COUNTS: counts}, **notes)


def save_model(model: CountModel, folder: str, **notes) -> Version:
    """Save a model atomically. Readers see the previous model until the commit completes."""
    if model.by:
        raise ValueError("store the models of a family one by one")
    return save_counts(model.counts, folder, **notes)


def load_count_model(version: Version) -> CountModel:
    """Load the count model from the given version of a model folder."""
    return CountModel(version.requiring(COUNTS).read(COUNTS))


def load_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> CountModel:
    """Load the given version of the folder's model, defaulting to the latest."""
    return load_count_model(Version.open(spark, folder, version))


def save_temperature(version: Version, temperature: float) -> Version:
    """Commit a calibration temperature for this version, which must still be the latest.

    The next commit invalidates the temperature, since it changes the counts.
    """
    return version.commit(temperature=temperature, calibrated=version.number + 1)


def load_temperature(version: Version) -> float:
    """Return the temperature to divide scores by, or 1 if the version is not calibrated."""
    is_calibrated = version.notes.get("calibrated") == version.number
    return version.notes["temperature"] if is_calibrated else 1.0


def save_hashed_model(bucket_counts: DataFrame, n_buckets: int, folder: str) -> Version:
    """Save the output of :func:`count_hashed_features`."""
    latest = Version.open(bucket_counts.sparkSession, folder)
    return latest.commit(replace={BUCKET_COUNTS: bucket_counts}, n_buckets=n_buckets)


def load_hashed_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Load a hashed model and build its scorer."""
    version = Version.open(spark, folder).requiring(BUCKET_COUNTS)
    return build_hashed_scorer(version.read(BUCKET_COUNTS), version.notes["n_buckets"])


def save_softmax_model(model: SoftmaxModel, folder: str) -> Version:
    """Save a fitted softmax model with its training losses."""
    tables = {CLASSES: model.classes, WEIGHTS: model.weights}
    latest = Version.open(model.classes.sparkSession, folder)
    return latest.commit(replace=tables, losses=list(model.losses))


def load_softmax_model(spark: SparkSession, folder: str) -> SoftmaxModel:
    """Load the folder's latest softmax model."""
    version = Version.open(spark, folder).requiring(WEIGHTS)
    return SoftmaxModel(
        version.read(CLASSES), version.read(WEIGHTS), version.notes["losses"]
    )


@dataclass(frozen=True)
class ModelRegistry:
    """Stores named, versioned models in one folder and tracks which one is active."""

    spark: SparkSession
    folder: str

    def register(self, name: str, model: CountModel) -> Version:
        """Save a new version of a named model without activating it."""
        return save_model(model, self._model_folder(name))

    def activate(self, name: str, version: int) -> None:
        """Activate a registered version. Fails if that version has not been committed."""
        load_model(self.spark, self._model_folder(name), version)
        Version.open(self.spark, self.folder).commit(active=[name, version])

    def active(self) -> tuple[str, int] | None:
        """Return the name and version number of the active model, if any."""
        record = Version.open(self.spark, self.folder).notes.get("active")
        return tuple(record) if record else None

    def open_active(self) -> tuple[str, Version]:
        """Return the name and :class:`Version` of the active model."""
        active = self.active()
        if active is None:
            raise FileNotFoundError(f"{self.folder} has no active model")
        name, version_number = active
        return name, Version.open(self.spark, self._model_folder(name), version_number)

    def load_active(self) -> CountModel:
        """Load the active model."""
        return load_count_model(self.open_active()[1])

    def _model_folder(self, name: str) -> str:
        return f"{self.folder}/models/{name}"
