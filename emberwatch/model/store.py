"""Model registry backed by the ``model_versions`` and ``model_weights`` lake tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emberwatch.errors import MissingInputError
from emberwatch.functions.inputs import report_category_columns, commute_category
from emberwatch.functions.times import to_epoch_micros, utc_now
from emberwatch.functions.values import array_literal
from emberwatch.model.categories import get_values_by_owner, category_values_to_df
from emberwatch.model.scoring import BurnoutModel
from emberwatch.operators.frames import create_local_df
from emberwatch.sources.lake import Lake

MODEL_NAME = "burnout_model"


@dataclass(frozen=True)
class ModelStore:
    """Stores model versions by name, ordered by creation time and then by ID.

    Names not found in this store are looked up in ``fallback``.
    """

    lake: Lake
    fallback: "ModelStore | None" = None

    def latest(self, name: str = MODEL_NAME) -> BurnoutModel:
        """Return the latest version of the model."""
        latest_rows = (
            self._entries(name)
            .orderBy(F.desc("created_at"), F.desc("model_id"))
            .take(1)
        )
        return (
            self._load(latest_rows)[0]
            if latest_rows
            else self._next_store(name).latest(name)
        )

    def versions(self, name: str = MODEL_NAME) -> list[BurnoutModel]:
        """Return all versions of the model, oldest first."""
        entries = self._entries(name).collect()
        entries.sort(key=lambda entry: (entry.created_at, entry.model_id))
        return self._load(entries) if entries else self._next_store(name).versions(name)

    def holds(self, name: str = MODEL_NAME) -> bool:
        """Return whether this store has a version of the model, ignoring the fallback."""
        return not self._entries(name).isEmpty()

    def has_published(self, commit: str) -> bool:
        """Return whether a ``publish`` with this commit name has completed."""
        return self.lake.table("model_versions").has_commit(commit)

    def publish(
        self, model: BurnoutModel, name: str = MODEL_NAME, commit: str | None = None
    ) -> BurnoutModel:
        """Save the model as a version of ``name`` and return it with its ID and creation time.

        A new model gets the current time, with epoch microseconds as its ID. A model from another
        store keeps both values. Weights are written first so a version never exists without them.
        """
        if model.model_id is None:
            now = utc_now()
            model = replace(model, model_id=to_epoch_micros(now), created_at=now)
        spark = self.lake.spark
        model_commit = f"model-{model.model_id}"
        weights_df = category_values_to_df(spark, [model.weights]).select(
            F.lit(model.model_id).alias("model_id"),
            "feature_name",
            "category",
            F.col("value").alias("weight"),
        )
        self.lake.table("model_weights").append(weights_df, model_commit)
        hours_params = (model.hours_mean, model.hours_scale, model.hours_weight)
        version_row = (
            model.model_id,
            name,
            model.created_at,
            model.intercept,
            *hours_params,
        )
        versions_table = self.lake.table("model_versions")
        versions_table.append(
            create_local_df(spark, [version_row], versions_table.schema),
            commit or model_commit,
        )
        return model

    def _entries(self, name: str) -> DataFrame:
        return (
            self.lake.table("model_versions").read().filter(F.col("model_name") == name)
        )

    def _next_store(self, name: str) -> "ModelStore":
        if self.fallback is None:
            raise MissingInputError(
                f"no model named {name!r} is published in {self.lake.folder}"
            )
        return self.fallback

    def _load(self, entries: list[Row]) -> list[BurnoutModel]:
        weights_df = self.lake.table("model_weights").read()
        model_ids = [entry.model_id for entry in entries]
        filtered_df = weights_df.filter(
            F.array_contains(array_literal(model_ids, "bigint"), F.col("model_id"))
        )
        owner = F.col("model_id").cast("string").alias("owner")
        category = commute_category(F.col("commute_minutes"), F.col("category")).alias(
            "category"
        )
        normalized_df = (
            filtered_df.select(
                owner, "feature_name", *report_category_columns(), "weight"
            )
            .groupBy("owner", "feature_name", category)
            .agg(F.sum("weight").alias("value"))
        )
        category_weights = get_values_by_owner(
            normalized_df, [str(model_id) for model_id in model_ids]
        )
        return [
            BurnoutModel(
                entry.intercept,
                entry.hours_mean,
                entry.hours_scale,
                entry.hours_weight,
                weights,
                entry.model_id,
                entry.created_at,
            )
            for entry, weights in zip(entries, category_weights, strict=True)
        ]
