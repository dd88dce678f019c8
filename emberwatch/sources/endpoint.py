"""Client for calling a remote scoring endpoint from the executors."""

import math
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.session import checkpoint, new_work_dir
from emberwatch.sources.files import escape_glob

DEFAULT_TIMEOUT_SECONDS = 30.0
CALLS_PER_TASK = 500

# Takes a request body and a timeout in seconds; returns the HTTP status and the response body.
Transport = Callable[[str, float], tuple[int, str]]


def create_http_transport(url: str) -> Transport:
    """Create a transport that POSTs each request to ``url`` as JSON."""

    def post(body: str, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(
            url, body.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")

    return post


@dataclass(frozen=True)
class ScoringEndpoint:
    """A remote scoring endpoint, called from every core unless limited by ``connections``."""

    transport: Transport
    timeout: float = DEFAULT_TIMEOUT_SECONDS
    connections: int | None = None
    calls_per_task: int = CALLS_PER_TASK

    def waves(self, requests_df: DataFrame) -> list[DataFrame]:
        """Split the requests into batches of about ``calls_per_task`` calls per connection.

        This limits how many calls are repeated if a task is lost while a batch is being sent.
        """
        requests_df = checkpoint(requests_df)
        num_batches = math.ceil(
            requests_df.count() / (self._tasks(requests_df) * self.calls_per_task)
        )
        if num_batches <= 1:
            return [requests_df]
        spark = requests_df.sparkSession
        work_dir = new_work_dir(spark, "waves")
        batched_df = requests_df.withColumn(
            "wave", F.pmod(F.xxhash64(*requests_df.columns), F.lit(num_batches))
        )
        batched_df.repartition("wave").write.partitionBy("wave").parquet(work_dir)
        staged_df = spark.read.schema(batched_df.schema).parquet(escape_glob(work_dir))
        return [
            staged_df.where(F.col("wave") == i).drop("wave") for i in range(num_batches)
        ]

    def with_responses(self, requests_df: DataFrame) -> DataFrame:
        """Send each ``request_body`` and add ``http_status``, ``response_body`` and ``failure``.

        A call that raises populates only ``failure`` and does not stop the others. Every
        evaluation of the result resends the requests, so write it to a table before using it.
        """
        transport, timeout = self.transport, self.timeout

        def send_request(body: str) -> tuple[int | None, str | None, str | None]:
            try:
                return *transport(body, timeout), None
            except Exception as exc:
                return None, None, repr(exc)

        @F.pandas_udf("http_status int, response_body string, failure string")
        def call_endpoint(bodies: pd.Series) -> pd.DataFrame:
            columns = ["http_status", "response_body", "failure"]
            return pd.DataFrame(
                map(send_request, bodies), columns=columns, dtype=object
            )

        response = call_endpoint.asNondeterministic()("request_body")
        responses_df = requests_df.repartition(self._tasks(requests_df)).withColumn(
            "_response", response
        )
        return responses_df.select(*requests_df.columns, "_response.*")

    def _tasks(self, requests_df: DataFrame) -> int:
        return (
            self.connections or requests_df.sparkSession.sparkContext.defaultParallelism
        )
