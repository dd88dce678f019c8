"""Input source abstraction for streaming jobs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class StreamSource:
    """A stream (``arrivals``) and a function (``portions``) mapping micro-batches to data chunks.

    By default each micro-batch is passed through unchanged. ``portions`` must be deterministic.
    """

    arrivals: DataFrame
    portions: Callable[[DataFrame], Iterable[DataFrame]] = lambda batch_df: [batch_df]
