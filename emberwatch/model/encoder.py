"""Model preprocessing: standardise work hours and one-hot encode categorical features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.errors import NotTrainableError
from emberwatch.functions.inputs import COMMUTE, categories
from emberwatch.functions.values import parse_number
from emberwatch.model.categories import (
    CategoryValues,
    get_values_by_owner,
    with_category_values,
)
from emberwatch.model.features import TrainingTable
from emberwatch.model.fitting import Trainer
from emberwatch.operators.columns import ScalerParams, standardize
from emberwatch.operators.frames import named, stack
from emberwatch.operators.running import with_position
from emberwatch.session import checkpoint


@dataclass(frozen=True)
class Encoder:
    """Feature vector layout: work hours at index 0, followed by each feature's categories."""

    hours: ScalerParams
    slots: CategoryValues
    width: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the sparse feature vector: ``width``, ``hours_scaled`` and ``hot_slots``.

        Null and unseen categories are omitted from ``hot_slots``.
        """
        indexed_df, slot_cols = with_category_values(df, [self.slots], F.lit(0))
        vector_cols = {
            "width": F.lit(self.width),
            "hours_scaled": F.col("work_hours"),
            "hot_slots": F.array_compact(F.array(*slot_cols.values())).cast(
                "array<int>"
            ),
        }
        encoded_df = indexed_df.select(*df.columns, *named(vector_cols))
        return standardize(encoded_df, {"hours_scaled": self.hours})


def fit_encoder(table: TrainingTable) -> Encoder:
    """Fit an encoder on all rows of the training table.

    Numeric commute values are indexed in ascending order, all other categories in code point order.
    """
    trainer = Trainer.of(table)
    if (group_stats := trainer.groups.first()) is None:
        raise NotTrainableError("there are no usable rows to fit the encoder on")
    hours_scaler = ScalerParams(group_stats.mean, group_stats.deviation)
    if not table.categorical:
        return Encoder(hours_scaler, {}, 1)
    category_cols = categories()
    stacked_features = stack(
        {
            "feature_no": F.lit(i),
            "feature_name": F.lit(name),
            "category": category_cols[name],
        }
        for i, name in enumerate(table.categorical)
    )
    minutes = F.when(
        F.col("feature_name") == COMMUTE.feature, parse_number(F.col("category"))
    )
    categories_df = trainer.cells.select(stacked_features).distinct()
    categories_df = categories_df.withColumn(
        "minutes", F.coalesce(minutes, F.lit(float("inf")))
    )
    indexed_df = checkpoint(
        with_position(categories_df, [], ["feature_no", "minutes", "category"])
    )
    slots_df = indexed_df.withColumns(
        {"owner": F.lit(""), "value": F.col("position") + 1}
    )
    return Encoder(
        hours_scaler, *get_values_by_owner(slots_df, [""]), indexed_df.count() + 1
    )
