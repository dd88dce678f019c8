"""Fit the burnout model on a whole training table, or on each of its groups in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import HOURS, categories
from emberwatch.functions.values import array_literal
from emberwatch.model.categories import get_values_by_owner
from emberwatch.model.features import ALL_ROWS_GROUP, TrainingTable, require_trainable
from emberwatch.model.scoring import BurnoutModel
from emberwatch.operators.frames import named
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.logistic import fit_indicators
from emberwatch.operators.roc import LABEL_COUNTS
from emberwatch.session import checkpoint

INTERCEPT = "intercept"


class Trainer:
    """Fits one model per group from the checkpointed output of ``TrainingTable.cells``.

    The source is read once. ``groups`` holds the ``row_count``, ``cases``, and hours ``mean`` and
    ``deviation`` per ``group``. Cells, groups and weights stay distributed, so training handles
    high-cardinality groups and categories as well as skewed group sizes.
    """

    def __init__(self, cells_df: DataFrame, features: Sequence[str]) -> None:
        self.cells = checkpoint(cells_df)
        self.groups = checkpoint(_compute_group_stats(self.cells))
        self._features = features

    @classmethod
    def of(cls, table: TrainingTable, group_col: str | None = None) -> "Trainer":
        """Create a trainer grouped by ``group_col``, or with a single group if it is None."""
        return cls(table.cells(group_col), table.categorical)

    def counts(self, group_keys: Sequence[str]) -> list[tuple[int, int]]:
        """Return the row count and positive count for each given group."""
        group_rows = self.groups.filter(F.col("group").isin(*group_keys)).collect()
        counts_by_group = {row.group: (row.row_count, row.cases) for row in group_rows}
        return [counts_by_group.get(key, (0, 0)) for key in group_keys]

    def fit_all(self) -> BurnoutModel:
        """Fit a single model on ungrouped data, raising if it is not trainable."""
        require_trainable(*self.counts([ALL_ROWS_GROUP])[0])
        return self.fit([ALL_ROWS_GROUP])[0]

    def fit(self, group_keys: Sequence[str]) -> list[BurnoutModel]:
        """Fit a separate model for each given group."""
        return self.models(self.fit_terms(F.col("group").isin(*group_keys)), group_keys)

    def fit_terms(self, group_filter: Column) -> DataFrame:
        """Fit the ``groups`` that match ``group_filter``, each on its own categories.

        Returns one row per ``group`` and term, with ``feature_name``, ``category``, ``row_count``,
        ``weight`` and the group's final ``objective`` value.
        """
        category_cols = categories()
        cells_df = lookup_join(
            self.cells, self.groups.filter(group_filter), ["group"]
        ).select(
            "group",
            "group_cells",
            ((F.col("work_hours") - F.col("mean")) / F.col("deviation")).alias("value"),
            *named({feature: category_cols[feature] for feature in self._features}),
            *LABEL_COUNTS,
        )
        feature_names = array_literal(
            [INTERCEPT, HOURS.feature, *self._features], "string"
        )
        terms_df = fit_indicators(cells_df, self._features)
        return terms_df.withColumn(
            "feature_name", F.get(feature_names, "feature_no")
        ).drop("feature_no")

    def models(
        self, terms_df: DataFrame, group_keys: Sequence[str]
    ) -> list[BurnoutModel]:
        """Build models for the given groups from the output of ``fit_terms``."""
        group_filter = F.col("group").isin(*group_keys)
        is_category = F.col("category").isNotNull()
        scalers = {
            r.group: (r.mean, r.deviation)
            for r in self.groups.filter(group_filter).collect()
        }
        scalar_terms = terms_df.filter(group_filter & ~is_category).collect()
        scalar_weights = {
            (term.group, term.feature_name): term.weight for term in scalar_terms
        }
        renames = {"group": "owner", "weight": "value"}
        category_terms_df = terms_df.filter(
            group_filter & is_category
        ).withColumnsRenamed(renames)
        category_weights = get_values_by_owner(category_terms_df, group_keys)
        return [
            BurnoutModel(
                scalar_weights[key, INTERCEPT],
                *scalers[key],
                scalar_weights[key, HOURS.feature],
                weights,
            )
            for key, weights in zip(group_keys, category_weights, strict=True)
        ]


def _compute_group_stats(cells_df: DataFrame) -> DataFrame:
    """Compute per-group statistics, centring hours before squaring for numerical stability."""
    hours = F.col("work_hours").cast("double")
    row_count = F.col("positives") + F.col("negatives")
    span = F.max(hours) - F.min(hours)
    mean = F.when(span > 0, F.sum(hours * row_count) / F.sum(row_count)).otherwise(
        F.min(hours)
    )
    means_df = checkpoint(
        cells_df.groupBy("group").agg(mean.alias("mean"), span.alias("span"))
    )
    scaled_diff = F.try_divide(hours - F.col("mean"), "span")
    stddev = F.col("span") * F.sqrt(
        F.sum(scaled_diff * scaled_diff * row_count) / F.sum(row_count)
    )
    return (
        lookup_join(cells_df, means_df, ["group"])
        .groupBy("group", "mean", "span")
        .agg(
            F.count("*").alias("group_cells"),
            F.sum(row_count).alias("row_count"),
            F.sum("positives").alias("cases"),
            F.coalesce(stddev, F.lit(1.0)).alias("deviation"),
        )
        .drop("span")
    )
