"""Numeric values keyed by feature and category, such as model weights or encoder indices.

Small sets are held in memory and inlined into the query plan. Larger sets are checkpointed to the
shared folder and joined. The representation only affects performance.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberwatch.functions.inputs import categories
from emberwatch.operators.frames import create_local_df
from emberwatch.operators.joins import lookup_join, with_mapped_column
from emberwatch.schemas import DOUBLE, INT, STRING, build_schema
from emberwatch.session import checkpoint

VALUES_IN_MEMORY = 5_000

_VALUE_ROWS_SCHEMA = build_schema(
    _choice=INT, feature_name=STRING, category=STRING, value=DOUBLE
)


@dataclass(frozen=True)
class StoredCategoryValues:
    """Category values for one ``owner``, stored in a DataFrame that other owners may share."""

    rows: DataFrame
    owner: str


CategoryValues = Mapping[str, Mapping[str, float]] | StoredCategoryValues


def get_values_by_owner(rows: DataFrame, owners: Sequence[str]) -> list[CategoryValues]:
    """Split rows of ``owner``, ``feature_name``, ``category`` and ``value`` by owner."""
    rows = rows.select(
        "owner", "feature_name", "category", F.col("value").cast("double")
    )
    head_rows = rows.take(VALUES_IN_MEMORY + 1)
    if len(head_rows) > VALUES_IN_MEMORY:
        checkpointed_df = checkpoint(rows)
        return [StoredCategoryValues(checkpointed_df, owner) for owner in owners]
    values_by_owner = {owner: {} for owner in owners}
    for owner, feature, category, value in head_rows:
        values_by_owner[owner].setdefault(feature, {})[category] = value
    return [values_by_owner[owner] for owner in owners]


def category_values_to_df(
    spark: SparkSession, choices: Sequence[CategoryValues]
) -> DataFrame:
    """Return ``feature_name``, ``category`` and ``value`` rows with their ``_choice`` index."""
    local_rows, indices_by_df = [], defaultdict(dict)
    for i, values in enumerate(choices):
        if isinstance(values, StoredCategoryValues):
            indices_by_df[values.rows][values.owner] = i
        else:
            local_rows += [
                (i, name, *entry)
                for name, mapping in values.items()
                for entry in mapping.items()
            ]
    values_df = create_local_df(spark, local_rows, _VALUE_ROWS_SCHEMA)
    for stored_df, index_by_owner in indices_by_df.items():
        indexed_df = with_mapped_column(
            stored_df, "_choice", F.col("owner"), index_by_owner, INT
        )
        values_df = values_df.union(
            indexed_df.dropna(subset="_choice").select(*_VALUE_ROWS_SCHEMA.names)
        )
    return values_df


def with_category_values(
    df: DataFrame, choices: Sequence[CategoryValues], index: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Look up category values and return the enriched DataFrame and each feature's value column.

    Each record uses the entry of ``choices`` at its ``index``. Unknown categories map to null.
    """
    df = df.withColumn("_choice", index)
    category_cols = categories()
    if any(isinstance(values, StoredCategoryValues) for values in choices):
        values_df = checkpoint(category_values_to_df(df.sparkSession, choices))
        for feature, category in category_cols.items():
            lookup_df = values_df.filter(F.col("feature_name") == feature).drop(
                "feature_name"
            )
            keyed_df = df.withColumn("_category", category)
            join_keys = ["_choice", "_category"]
            df = lookup_join(
                keyed_df, lookup_df.toDF(*join_keys, f"_{feature}"), join_keys, "left"
            )
        return df, {feature: F.col(f"_{feature}") for feature in category_cols}
    for feature, category in category_cols.items():
        mappings = [values.get(feature, {}) for values in choices]
        known_categories = dict.fromkeys(key for mapping in mappings for key in mapping)
        lookup = {
            key: [mapping.get(key) for mapping in mappings] for key in known_categories
        }
        df = with_mapped_column(df, f"_{feature}", category, lookup, ArrayType(DOUBLE))
    return df, {feature: F.get(f"_{feature}", "_choice") for feature in category_cols}
