"""L2-regularised logistic regression: summed log loss plus half the sum of squared weights.

The intercept is penalised like any other weight, which ``pyspark.ml`` does not support.
``fit_numeric`` works around this for numeric columns. With an indicator for every category the
columns are collinear, and Spark's first-order solver needs hundreds of passes per model to
converge. ``fit_indicators`` uses Newton's method instead, which takes about six iterations and
fits any number of models at once.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberwatch.errors import NotConvergedError
from emberwatch.functions.values import sigmoid
from emberwatch.operators.frames import stack, sum_aggregates
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.newton import (
    FIRST_INDICATOR,
    INTERCEPT,
    NUMERIC,
    Search,
    LossDerivatives,
)
from emberwatch.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, build_schema
from emberwatch.session import checkpoint, ship_package

MAX_PASSES = 500
CELLS_PER_TASK = 100_000

# A term is encoded as "<feature_no>", or "<feature_no>:<category>" for an indicator.
_SOLVER_STATE_SCHEMA = build_schema(
    group=STRING,
    term=STRING,
    row_count=BIGINT,
    weight=DOUBLE,
    step=DOUBLE,
    objective=DOUBLE,
    is_done=BOOLEAN,
)


def fit_numeric(
    rows: DataFrame, columns: Sequence[str], label: str, row_count: int
) -> list[float]:
    """Fit on ``row_count`` rows without nulls and return the column weights, then the intercept.

    The intercept is modelled as a column of ones. Spark would drop a constant column, so an
    all-zero row is added: its loss does not depend on the weights, but it makes that column vary.
    """
    features = array_to_vector(F.array(*columns, F.lit(1.0)))
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), len(columns) + 1))
    zero_row = rows.sparkSession.range(1, numPartitions=1).select(
        zeros, F.lit(0), F.lit(row_count)
    )
    training_df = rows.select(features, label, F.lit(1)).union(zero_row)
    # Spark divides the loss by the total sample weight. Assigning half of that weight to the
    # zero row keeps the problem well scaled.
    regression = LogisticRegression(
        regParam=1 / (2 * row_count),
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
        maxIter=MAX_PASSES,
        tol=1e-15,
    )
    model = regression.fit(training_df.toDF("features", "label", "weight"))
    if model.summary.totalIterations >= MAX_PASSES:
        raise NotConvergedError(f"the fit did not converge in {MAX_PASSES} passes")
    return model.coefficients.toArray().tolist()


def fit_indicators(cells: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Fit one regression per ``group``: an intercept, a weight for ``value``, and indicators.

    Each cell is a pre-aggregated row with counts of ``positives`` and ``negatives``, and its
    group's cell count in ``group_cells``. ``cells`` must have no nulls and should be cheap to
    re-read. The result has one row per group and term, with ``feature_no`` (the intercept, the
    value, then ``categorical_cols``), ``category``, ``row_count``, ``weight`` and the group's
    ``objective``.

    Groups of up to ``CELLS_PER_TASK`` cells are fitted in a single task. Larger groups stay
    distributed: each pass aggregates the derivatives per term pair, and one task computes the step.
    """
    ship_package(cells.sparkSession)
    indicators = enumerate(categorical_cols, FIRST_INDICATOR)
    terms = [F.lit(f"{INTERCEPT}"), F.lit(f"{NUMERIC}")]
    terms += [
        F.concat(F.lit(f"{feature_no}:"), name) for feature_no, name in indicators
    ]
    cells = cells.select(
        "group",
        "value",
        F.array(*terms).alias("terms"),
        F.col("positives").alias("cases"),
        (F.col("positives") + F.col("negatives")).alias("people"),
        (F.col("group_cells") <= CELLS_PER_TASK).alias("is_small"),
    )
    small_groups = cells.where("is_small")
    large_groups = cells.where("not is_small")
    fitted_df = checkpoint(
        small_groups.groupBy("group").applyInArrow(_fit_in_task, _SOLVER_STATE_SCHEMA)
    )
    if not large_groups.isEmpty():
        fitted_df = fitted_df.union(
            _fit_distributed(checkpoint(large_groups), len(terms))
        )
    if not fitted_df.where("not is_done").isEmpty():
        raise NotConvergedError(f"the fit did not converge in {MAX_PASSES} passes")
    term_parts = F.split("term", ":", 2)
    term_cols = [
        term_parts[0].cast("int").alias("feature_no"),
        F.get(term_parts, 1).alias("category"),
    ]
    return fitted_df.select("group", *term_cols, "row_count", "weight", "objective")


def _fit_in_task(cells: pa.Table) -> pa.Table:
    encoded_terms = cells["terms"].combine_chunks().flatten().dictionary_encode()
    term_names = encoded_terms.dictionary
    num_terms = len(encoded_terms.dictionary)
    terms = encoded_terms.indices.to_numpy().astype(np.int64).reshape(len(cells), -1).T
    values = np.ones(terms.shape)
    values[NUMERIC] = cells["value"].to_numpy()
    positives = cells["cases"].to_numpy()
    totals = cells["people"].to_numpy()
    left, right = np.triu_indices(len(terms))
    pairs, pair_indexes = np.unique(
        (terms[left] * num_terms + terms[right]).ravel(), return_inverse=True
    )
    products = values[left] * values[right]
    feature_ids = _features(term_names)

    state = Search(np.zeros(num_terms), np.zeros(num_terms))
    for _ in range(MAX_PASSES):
        log_odds = ((state.weights + state.step)[terms] * values).sum(axis=0)
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        gradient = np.bincount(
            terms.ravel(), (values * (totals * probability - positives)).ravel()
        )
        hessian = np.bincount(
            pair_indexes,
            (products * (totals * probability * np.exp(-softplus))).ravel(),
        )
        loss = (totals * softplus - positives * log_odds).sum()
        state = state.advanced(
            LossDerivatives(loss, gradient, *np.divmod(pairs, num_terms), hessian),
            feature_ids,
        )
        if state.is_done:
            break
    row_counts = np.bincount(terms.ravel(), np.tile(totals, len(terms)))
    return _solver_state_to_arrow(
        cells["group"][0], term_names, row_counts.astype(np.int64), state
    )


def _fit_distributed(cells: DataFrame, width: int) -> DataFrame:
    exploded_df = cells.select("group", F.explode("terms").alias("term"), "people")
    terms = exploded_df.groupBy("group", "term").agg(F.sum("people").alias("row_count"))
    initial_state = {
        "weight": 0.0,
        "step": 0.0,
        "objective": float("inf"),
        "is_done": False,
    }
    active_df = checkpoint(
        terms.withColumns({name: F.lit(value) for name, value in initial_state.items()})
    )
    converged_dfs = []
    for _ in range(MAX_PASSES):
        derivatives_df = _aggregate_loss_derivatives(
            cells, active_df, width
        ).withColumnRenamed("group", "summed")
        cogrouped = active_df.groupBy("group").cogroup(derivatives_df.groupBy("summed"))
        updated_df = checkpoint(
            cogrouped.applyInArrow(_update_solver_in_task, _SOLVER_STATE_SCHEMA)
        )
        converged_dfs.append(updated_df.where("is_done"))
        active_df = updated_df.where("not is_done")
        if active_df.isEmpty():
            break
    return checkpoint(reduce(DataFrame.union, converged_dfs, active_df))


def _aggregate_loss_derivatives(
    cells: DataFrame, state_df: DataFrame, width: int
) -> DataFrame:
    """Aggregate the loss and its derivatives at ``weight + step``, per group and term pair."""
    for i in range(width):
        join_keys = ["group", f"term{i}"]
        trial_weights = state_df.selectExpr(
            "group", f"term as term{i}", f"weight + step as weight{i}"
        )
        cells = lookup_join(
            cells.withColumn(f"term{i}", F.col("terms")[i]), trial_weights, join_keys
        )
    values = [F.col("value") if i == NUMERIC else F.lit(1.0) for i in range(width)]
    cells = cells.withColumn(
        "log_odds", sum(F.col(f"weight{n}") * v for n, v in enumerate(values))
    )
    log_odds = F.col("log_odds")
    positives = F.col("cases")
    totals = F.col("people")
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    cell_derivatives = {
        "loss": totals * softplus - positives * log_odds,
        "slope": totals * sigmoid(log_odds) - positives,
        "curve": totals * sigmoid(log_odds) * sigmoid(-log_odds),
    }
    pair_generator = stack(
        {
            "left": F.col(f"term{left}"),
            "right": F.col(f"term{right}"),
            "loss": F.col("loss") if left == right == INTERCEPT else F.lit(0.0),
            "slope": F.col("slope") * values[left] if left == right else F.lit(0.0),
            "curve": F.col("curve") * values[left] * values[right],
        }
        for left, right in combinations_with_replacement(range(width), 2)
    )
    pairs = cells.withColumns(cell_derivatives).select("group", pair_generator)
    return pairs.groupBy("group", "left", "right").agg(
        *sum_aggregates(cell_derivatives)
    )


def _update_solver_in_task(terms: pa.Table, pairs: pa.Table) -> pa.Table:
    term_names = terms["term"].combine_chunks()
    left, right = (
        pc.index_in(pairs[side], term_names).to_numpy() for side in ("left", "right")
    )
    gradient = np.bincount(left, pairs["slope"].to_numpy(), len(term_names))
    derivatives = LossDerivatives(
        pairs["loss"].to_numpy().sum(), gradient, left, right, pairs["curve"].to_numpy()
    )
    weights = terms["weight"].to_numpy()
    step = terms["step"].to_numpy()
    state = Search(weights, step, terms["objective"][0].as_py()).advanced(
        derivatives, _features(term_names)
    )
    return _solver_state_to_arrow(
        terms["group"][0], term_names, terms["row_count"].to_numpy(), state
    )


def _features(terms: pa.Array) -> np.ndarray:
    return (
        pc.list_element(pc.split_pattern(terms, ":", max_splits=1), 0)
        .cast("int64")
        .to_numpy()
    )


def _solver_state_to_arrow(
    group: pa.Scalar, terms: pa.Array, row_counts: np.ndarray, state: Search
) -> pa.Table:
    status_columns = [
        np.full(len(terms), value) for value in (state.objective, state.is_done)
    ]
    columns = [
        pa.repeat(group, len(terms)),
        terms,
        row_counts,
        state.weights,
        state.step,
    ]
    return pa.table(
        columns + status_columns, schema=to_arrow_schema(_SOLVER_STATE_SCHEMA)
    )
