"""Standardization of numeric survey features, with scaler parameters saved for use on new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberwatch.operators.columns import ScalerParams, fit_scalers, standardize
from emberwatch.operators.frames import collect_bounded, create_local_df
from emberwatch.schemas import DOUBLE, NUMERIC_FEATURE_COLUMNS, STRING, build_schema
from emberwatch.sources.table import Table

SCALES_SCHEMA = build_schema(column_name=STRING, mean_value=DOUBLE, deviation=DOUBLE)


def fit_and_standardize(
    df: DataFrame, scaler_table: Table, columns: Sequence[str] = NUMERIC_FEATURE_COLUMNS
) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1, and save the parameters."""
    scalers = fit_scalers(df, columns)
    rows = [(name, *params) for name, params in scalers.items()]
    scaler_table.replace(create_local_df(scaler_table.spark, rows, SCALES_SCHEMA))
    return standardize(df, scalers)


def standardize_with_saved_scales(df: DataFrame, scaler_table: Table) -> DataFrame:
    """Standardize the same columns in new data using the saved means and standard deviations."""
    rows = collect_bounded(scaler_table.read(), len(df.columns), "scales")
    return standardize(
        df, {name: ScalerParams(mean, stddev) for name, mean, stddev in rows}
    )
