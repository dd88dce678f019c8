"""Column statistics and the preprocessing steps fitted from them.

Exact medians and distinct counts are derived from value counts, which are partially aggregated
before the shuffle and ranked in chunks. No column is ever collected on a single node.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from emberwatch.functions.values import count_true, finite_or_null, missing_to_null
from emberwatch.operators.frames import collect_bounded, create_local_df
from emberwatch.operators.quantiles import medians, value_counts
from emberwatch.operators.running import with_position
from emberwatch.schemas import STRING, build_schema
from emberwatch.session import checkpoint


class ScalerParams(NamedTuple):
    """Mean and standard deviation for scaling a column. Both are None if all values are missing."""

    mean: float | None
    deviation: float | None


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Compute each column's mean and population standard deviation in one pass.

    Missing values are ignored. Constant columns get a standard deviation of 1. They are detected
    by their range, since rounding errors can leave the variance slightly above 0.
    """
    is_constant = F.min("value") == F.max("value")
    mean = F.when(is_constant, F.min("value")).otherwise(F.avg("value"))
    stddev = F.when(is_constant, 1.0).otherwise(F.stddev_pop("value"))
    stats_df = _unpivot_numeric(df, columns).groupBy("name").agg(F.array(mean, stddev))
    stats_by_column = dict(collect_bounded(stats_df, len(columns), "scales"))
    return {
        name: ScalerParams(*stats_by_column.get(name, (None, None))) for name in columns
    }


def standardize(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Replace each column in ``scalers`` with its z-score."""
    return df.withColumns(
        {
            name: (_finite_double(name) - scaler.mean) / scaler.deviation
            for name, scaler in scalers.items()
        }
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's non-missing values, or None if all are missing."""
    medians_df = medians(
        value_counts(_unpivot_numeric(df, columns), ["name"], "value"),
        ["name"],
        "value",
    )
    return dict.fromkeys(columns) | dict(
        collect_bounded(medians_df, len(columns), "medians")
    )


def impute_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Impute missing values and record the number imputed per row in ``filled_count``."""
    imputed_cols = {
        name: F.coalesce(_finite_double(name), F.lit(value))
        for name, value in fill_values.items()
    }
    filled_count = count_true(
        _finite_double(name).isNull()
        for name, value in fill_values.items()
        if value is not None
    )
    return df.withColumns({**imputed_cols, "filled_count": filled_count})


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's categories and counts, indexed from 0 in code point order."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category")
    counts_df = value_counts(unpivoted_df, ["column_name"], "category")
    category_no = F.col("position").cast("int").alias("category_no")
    indexed_df = with_position(counts_df, ["column_name"], ["category"])
    return indexed_df.select("column_name", "category", category_no, "row_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, missing and distinct counts, range and median."""
    names_by_type = defaultdict(list)
    for field in df.schema:
        names_by_type[field.dataType].append(field.name)
    per_type_dfs = (
        _count_values(df, names, data_type)
        for data_type, names in names_by_type.items()
    )
    counts_df = checkpoint(reduce(DataFrame.union, per_type_dfs))
    stats_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.when(F.col("missing"), F.col("row_count"))).alias("missing_count"),
        F.count_if(~F.col("missing")).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    medians_df = medians(counts_df.drop("missing").dropna(), ["column_name"], "number")
    schema = build_schema(column_name=STRING, column_type=STRING)
    dtypes_df = create_local_df(df.sparkSession, df.dtypes, schema)
    profile_df = dtypes_df.join(stats_df, "column_name", "left").join(
        medians_df, "column_name", "left"
    )
    return profile_df.fillna(0, ["row_count", "missing_count", "distinct_count"])


def _finite_double(name: str) -> Column:
    return finite_or_null(F.col(name).cast("double"))


def _unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``name`` and ``value`` rows."""
    numeric_df = df.select(*(_finite_double(name).alias(name) for name in columns))
    return numeric_df.unpivot([], list(columns), "name", "value")


def _count_values(df: DataFrame, columns: list[str], data_type: DataType) -> DataFrame:
    """Count values in their original type, since distinct large integers can collide as doubles."""
    value = missing_to_null(F.col("value"), data_type)
    numeric_value = value if isinstance(data_type, NumericType) else F.lit(None)
    unpivoted_df = df.unpivot([], columns, "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
    derived_cols = {"missing": value.isNull(), "number": numeric_value.cast("double")}
    return counts_df.withColumns(derived_cols).drop("value")
