"""Registry of all plans exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberwatch.plans import (
    evaluation,
    layers,
    messages,
    preparation,
    scoring,
    streams,
    surveys,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        surveys,
        layers,
        preparation,
        training,
        evaluation,
        scoring,
        messages,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and inspect.getmodule(plan) is module
    and not name.startswith("_")
}
