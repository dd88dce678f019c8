"""Synthetic employee data for testing the training pipeline before survey data is available."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.inputs import COMMUTE, GENDER, HOURS, SLEEP, SUPPORT
from emberwatch.operators.frames import named
from emberwatch.operators.splits import DEFAULT_SEED
from emberwatch.schemas import EMPLOYEE_ID

# Weekly hours are sampled uniformly. The other columns use the probabilities below.
WEEKLY_HOURS = range(30, 70)
CATEGORY_PROBABILITIES = {
    SLEEP.feature: {"<6": 0.3, "6-8": 0.5, ">8": 0.2},
    GENDER.feature: {"Masculino": 0.45, "Feminino": 0.45, "Outro": 0.1},
    COMMUTE.feature: {"Curto": 0.4, "Médio": 0.3, "Longo": 0.3},
    SUPPORT.feature: {0: 0.6, 1: 0.4},
    "Burnout": {0: 0.75, 1: 0.25},
}


def generate_synthetic_employees(
    spark: SparkSession, num_rows: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate employees with independently sampled answers and labels (no predictive signal).

    Values are derived from hashes of the ID, so they do not depend on partitioning.
    """
    hours = WEEKLY_HOURS.start + F.floor(
        _uniform(seed, HOURS.feature) * len(WEEKLY_HOURS)
    )
    sampled_cols = {
        name: _choice(_uniform(seed, name), probs)
        for name, probs in CATEGORY_PROBABILITIES.items()
    }
    columns = {EMPLOYEE_ID: F.col("id"), HOURS.feature: hours, **sampled_cols}
    return spark.range(num_rows).select(*named(columns))


def _uniform(seed: int, salt: str) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), "id"), 11) / 2.0**53
    )


def _choice(sample: Column, probs: Mapping[str | int, float]) -> Column:
    cumulative_probs = zip(probs, accumulate(probs.values()), strict=True)
    last_value = F.lit(list(probs)[-1])
    return F.coalesce(
        *(F.when(sample < bound, value) for value, bound in cumulative_probs),
        last_value
    )
