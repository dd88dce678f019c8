"""Build and parse the JSON requests and responses of a scoring endpoint.

A request is ``{"instances": [record, ...]}``. A response is either
``{"predictions": [...], "probabilities": [...]}`` or
``{"items": [{"prediction": ..., "probability": ...}, ...]}``, in the order of the instances.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import (
    RECORD_COLUMNS,
    features_json,
    has_required_inputs,
)
from emberwatch.functions.values import parse_number, to_binary_label
from emberwatch.operators.frames import with_column_once
from emberwatch.operators.json_text import (
    STRING_TAG,
    tagged_elements,
    tagged_member,
    tagged_members,
    untag,
    with_json_members,
)
from emberwatch.operators.records import RECORD_KEYS, with_record_columns
from emberwatch.operators.running import with_position

DEFAULT_SLICE_SIZE = 100
MIN_HTTP_ERROR_STATUS = 400

# Line numbers are unique within a file, so each chunk has at most 2**14 rows.
_CHUNK_BITS = 14
# A body has three nesting levels: an object containing an array of objects.
_BODY_PARSE_DEPTH = 3


def with_slice_no(
    records: DataFrame, slice_size: int = DEFAULT_SLICE_SIZE
) -> DataFrame:
    """Keep scorable batch records and add ``slice_no`` and ``instance_no`` within the slice."""
    if slice_size < 1:
        raise ValueError(f"a request must hold at least one instance, not {slice_size}")
    scorable = records.filter(has_required_inputs()).select(
        "batch_id", "line_no", *RECORD_COLUMNS
    )
    chunk = F.shiftright("line_no", _CHUNK_BITS)
    slice_cols = {
        "slice_no": F.expr(f"int(position div {slice_size}) + 1"),
        "instance_no": F.expr(f"int(position % {slice_size}) + 1"),
    }
    numbered = with_position(scorable, ["batch_id"], ["line_no"], chunk)
    return numbered.withColumns(slice_cols).drop("position")


def build_requests(sliced: DataFrame) -> DataFrame:
    """Return one row per slice with its instance count, line range and ``request_body``."""
    instance = F.struct("line_no", features_json().alias("json"))
    instances = F.array_join(F.sort_array(F.collect_list(instance))["json"], ",")
    # Slices are bounded, so they are safe to collect. Shuffle first, as JSON makes records larger.
    by_slice = sliced.repartition("batch_id", "slice_no").groupBy(
        "batch_id", "slice_no"
    )
    return by_slice.agg(
        F.count("*").cast("int").alias("instance_count"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.concat(F.lit('{"instances":['), instances, F.lit("]}")).alias("request_body"),
    )


def with_instances(calls: DataFrame) -> DataFrame:
    """Add the request's ``instances`` array as a column, or null if it has no such array."""
    parsed = with_json_members(
        calls, "instances", F.col("request_body"), _BODY_PARSE_DEPTH
    )
    tagged_instances = tagged_member(F.col("instances"), "instances")
    return parsed.withColumn("instances", tagged_elements(tagged_instances))


def explode_instance_records(calls: DataFrame) -> DataFrame:
    """Return one record per instance, with ``call_id``, ``instance_no`` and ``is_request``.

    A call without instances produces a single row with a null ``instance_no``.
    """
    exploded = with_instances(calls).select(
        "call_id",
        F.col("instances").isNotNull().alias("is_request"),
        F.posexplode_outer("instances").alias("instance_no", "instance"),
    )
    records = with_instance_record(
        exploded.withColumn("instance_no", F.col("instance_no") + 1)
    )
    return records.select("call_id", "is_request", "instance_no", *RECORD_COLUMNS)


def with_instance_record(df: DataFrame) -> DataFrame:
    """Add record columns parsed from ``instance``, an array element from ``with_instances``."""
    parsed = with_column_once(
        df, "_object", tagged_members(F.col("instance"), RECORD_KEYS)
    )
    raw_cols = {f"_{key}": untag(F.col("_object")[key]) for key in RECORD_KEYS}
    records = with_record_columns(
        parsed.withColumns(raw_cols), lambda key: F.col(f"_{key}")
    )
    return records.select(*df.columns, *RECORD_COLUMNS)


def build_responses(scored: DataFrame) -> DataFrame:
    """Build each call's ``response_body`` from the scored rows of ``explode_instance_records``.

    Each call's group is no larger than its request, which already fit in a single row.
    """
    instance_no = F.col("instance_no")
    answer = F.when(
        instance_no.isNotNull(), F.struct(instance_no, "prediction", "probability")
    )
    calls = scored.groupBy("call_id", "model_id", "is_request").agg(
        F.sort_array(F.collect_list(answer)).alias("answers")
    )
    payload = F.struct(
        F.col("answers.prediction").alias("predictions"),
        F.col("answers.probability").alias("probabilities"),
    )
    error_body = F.lit(
        json.dumps({"error": "the request must hold a list under 'instances'"})
    )
    body = F.when(F.col("is_request"), F.to_json(payload)).otherwise(error_body)
    return calls.select("call_id", "model_id", body.alias("response_body"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the output of ``build_responses`` into one row per instance.

    An error response produces a single row with ``instance_no`` 0.
    """
    schema = "predictions array<int>, probabilities array<double>, error string"
    parsed = responses.withColumn("body", F.from_json("response_body", schema))
    answers = F.posexplode_outer(F.arrays_zip("body.probabilities", "body.predictions"))
    exploded = parsed.select("call_id", "model_id", "body.error", answers)
    is_error = F.col("error").isNotNull()
    probability = F.col("col.probabilities")
    status = F.when(is_error, "bad_request").when(probability.isNull(), "unscorable")
    return exploded.filter(is_error | F.col("pos").isNotNull()).select(
        "call_id",
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("instance_no"),
        status.otherwise("ok").alias("status"),
        "model_id",
        probability.alias("probability"),
        F.col("col.predictions").alias("prediction"),
    )


def with_answers(calls: DataFrame) -> DataFrame:
    """Add ``answers``, an array of ``instance_count`` (prediction, probability) structs.

    Values missing due to a failed call, a short array or a malformed entry are null, and extra
    entries are dropped, so answers always stay aligned with their instances.
    """
    body = F.when(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.col("response_body"))
    keys = ["predictions", "probabilities", "items"]
    parsed = with_json_members(calls, "_answer", body, _BODY_PARSE_DEPTH).withColumns(
        {
            f"_{key}": tagged_elements(tagged_member(F.col("_answer"), key))
            for key in keys
        }
    )
    # "probabilities" must be an array or absent; check the key to rule out an explicit null.
    has_probabilities_key = F.array_contains(
        "_answer.keys", f"{STRING_TAG}probabilities"
    )
    is_columnar = (F.array_size("_predictions") > 0) & (
        F.col("_probabilities").isNotNull() | ~has_probabilities_key
    )
    zipped = F.arrays_zip(
        F.col("_predictions").alias("prediction"),
        F.coalesce("_probabilities", F.array()).alias("probability"),
    )
    items = F.transform(
        "_items", lambda item: tagged_members(item, ["prediction", "probability"])
    )
    entries = parsed.withColumn(
        "_entries", F.when(is_columnar, zipped).otherwise(items)
    )
    placeholders = F.array_repeat(F.lit(0), F.coalesce("instance_count", F.lit(0)))
    answers = F.transform(
        placeholders, lambda _, index: _parse_answer(F.get("_entries", index))
    )
    return entries.select(*calls.columns, answers.alias("answers"))


def with_instance_count(calls: DataFrame) -> DataFrame:
    """Add ``instances`` and ``instance_count``, which is 0 if the request has no such array."""
    count = F.coalesce(F.array_size("instances"), F.lit(0))
    return with_instances(calls).withColumn("instance_count", count)


def explode_answers(calls: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys``, ``instance_no``, prediction and probability for each instance sent."""
    exploded = with_answers(calls).select(*keys, F.posexplode_outer("answers"))
    instance_no = (F.col("pos") + 1).alias("instance_no")
    return exploded.filter("pos is not null").select(*keys, instance_no, "col.*")


def join_answers(
    instances: DataFrame, answers: DataFrame, *call_keys: str
) -> DataFrame:
    """Join each instance to its row from ``explode_answers``.

    Uses a sort-merge join because Spark estimates the size of the answers from the unexploded
    calls, and might otherwise broadcast far too many rows.
    """
    return instances.join(answers.hint("merge"), [*call_keys, "instance_no"])


def _parse_answer(entry: Column) -> Column:
    return F.struct(
        to_binary_label(parse_number(untag(entry["prediction"]))).alias("prediction"),
        parse_number(untag(entry["probability"])).alias("probability"),
    )
