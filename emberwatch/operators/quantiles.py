"""Exact quantiles and quantile bins per group.

Spark's ``percentile`` collects all distinct values of a group in one buffer. These operators take
*value counts* instead (one row per group and distinct value, with its frequency in ``row_count``)
and rank them in chunks. For ``n`` sorted values, edge ``k`` of ``parts`` is at position
``k (n - 1) / parts``. Positions use integer arithmetic, so rounding never moves a value across an
edge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.operators.frames import sum_aggregates
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.running import running_totals
from emberwatch.session import checkpoint

DECILES = 10


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows for each non-null value, per group."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("row_count")
    )


def quantile_edges(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Compute the ``parts + 1`` quantile edges of each group, from its minimum to its maximum.

    Columns: ``edge_no``, ``edge_value`` (interpolated linearly), ``rows_up_to`` (rows at or below
    the edge) and ``repeated_edge`` (whether it equals the previous edge).
    """
    ranked_df = _with_positions(counts, group_cols, value_col)
    first = F.col("_first")
    last = F.col("_last")
    span = F.col("_span")
    # A value contributes to an edge if the edge is less than one position from that value's rows.
    min_edge_no = F.when(first == 0, 0).otherwise(_count_edges_up_to(first - 1, parts))
    max_edge_no = F.when(last == span, parts).otherwise(
        _count_edges_below(last + 1, parts) - 1
    )
    neighbors_df = ranked_df.filter(min_edge_no <= max_edge_no).withColumn(
        "edge_no",
        F.explode(F.sequence(min_edge_no.cast("int"), max_edge_no.cast("int"))),
    )
    edges = neighbors_df.groupBy(*group_cols, "edge_no").agg(
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        F.min(last + 1).alias("rows_up_to"),
        F.min(F.col("edge_no") * span % parts / parts).alias("_fraction"),
    )
    low = F.col("_low")
    high = F.col("_high")
    fraction = F.col("_fraction")
    interpolated = F.greatest(
        low, F.least(high, low * (1 - fraction) + high * fraction)
    )
    previous_low = F.lag(low).over(Window.partitionBy(*group_cols).orderBy("edge_no"))
    return edges.select(
        *group_cols,
        "edge_no",
        interpolated.alias("edge_value"),
        "rows_up_to",
        previous_low.eqNullSafe(high).alias("repeated_edge"),
    )


def approx_quantile_edges(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    parts: int,
    rank_error: float,
) -> DataFrame:
    """Compute each group's ``row_count`` and inner edges in one pass, using a mergeable sketch.

    Each edge is one of the group's values, with a relative rank error of at most ``rank_error``.
    """
    probabilities = F.lit([i / parts for i in range(1, parts)])
    edges = F.percentile_approx(value_col, probabilities, math.ceil(2 / rank_error))
    groups = df.groupBy(*group_cols).agg(
        edges.alias("_edges"), F.count("*").alias("row_count")
    )
    exploded_edges = F.posexplode("_edges").alias("edge_no", "edge_value")
    return groups.select(*group_cols, exploded_edges, "row_count").withColumn(
        "edge_no", F.col("edge_no") + 1
    )


def medians(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median_value``, averaging the two middle values for an even count."""
    median_edges = quantile_edges(counts, group_cols, value_col, parts=2).filter(
        F.col("edge_no") == 1
    )
    return median_edges.select(*group_cols, F.col("edge_value").alias("median_value"))


def decile_bins(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Bin each group by its distinct decile edges, assigning a value on an edge to the lower bin.

    Returns one row per non-empty bin: ``decile``, ``min_score``, ``max_score``, ``row_count``,
    ``row_count_total`` and the sum of each of ``sum_cols``. The lowest values are decile 10 and the
    number decreases by one at each distinct edge, so with ties decile 1 may not exist. A group
    whose values are all equal has no bins.
    """
    ranked_df = _with_positions(counts, group_cols, value_col).filter(
        "row_count < row_count_total"
    )
    first, last = F.col("_first"), F.col("_last")
    edges_below = _count_edges_below(first, DECILES)
    edges_up_to = _count_edges_up_to(last, DECILES)
    is_inner_edge = ((edges_up_to > edges_below) & (first > 0)).cast("int")
    edges_before_next_value = _count_edges_below(last + 1, DECILES) - edges_up_to
    bins = ranked_df.groupBy(
        *group_cols, "row_count_total", edges_below.alias("_bin")
    ).agg(
        F.min(value_col).alias("min_score"),
        F.max(value_col).alias("max_score"),
        *sum_aggregates(["row_count", *sum_cols]),
        F.sum(is_inner_edge + edges_before_next_value).alias("_closing_edges"),
    )
    closing_edges = F.col("_closing_edges")
    preceding_edges = (
        F.sum(closing_edges).over(Window.partitionBy(*group_cols).orderBy("_bin"))
        - closing_edges
    )
    numbered_bins = bins.withColumn("decile", (DECILES - preceding_edges).cast("int"))
    # The minimum is not an upper bin edge, so it shares its decile with the values just above it.
    return numbered_bins.groupBy(*group_cols, "row_count_total", "decile").agg(
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        *sum_aggregates(["row_count", *sum_cols]),
    )


def with_decile(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add each row's ``decile`` within its group, null for a null value or a group without bins."""
    bins = decile_bins(value_counts(df, [group_col], value_col), [group_col], value_col)
    sorted_bounds = F.sort_array(F.collect_list(F.struct("max_score", "decile"))).alias(
        "_ladder"
    )
    bounds_df = checkpoint(bins.groupBy(group_col).agg(sorted_bounds))
    bounds = [F.get("_ladder", index) for index in range(DECILES)]
    decile = F.coalesce(
        *(F.when(F.col(value_col) <= b["max_score"], b["decile"]) for b in bounds)
    )
    return (
        lookup_join(df, bounds_df, [group_col], "left")
        .withColumn("decile", decile)
        .drop("_ladder")
    )


def _with_positions(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the sorted positions of each value's first and last row, and of the group's last row."""
    rows_before = F.col("row_count_before")
    return running_totals(counts, group_cols, [value_col], ["row_count"]).withColumns(
        {
            "_first": rows_before,
            "_last": rows_before + F.col("row_count") - 1,
            "_span": F.col("row_count_total") - 1,
        }
    )


def _count_edges_up_to(position: Column, parts: int) -> Column:
    return _divided_by_span(position * parts) + 1


def _count_edges_below(position: Column, parts: int) -> Column:
    return _divided_by_span(position * parts + F.col("_span") - 1)


def _divided_by_span(numerator: Column) -> Column:
    return F.call_function("div", numerator, F.greatest("_span", F.lit(1)))
