"""Reports on check-in messages consumed from the topic, computed from ``DELIVERIES`` rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import (
    HOURS,
    INPUT_COLUMNS,
    SUPPORT,
    categories,
    report_category_columns,
    has_required_inputs,
    support_code,
)
from emberwatch.functions.times import week_start
from emberwatch.model.categories import with_category_values
from emberwatch.model.scoring import BurnoutModel, score_as_of
from emberwatch.operators.conform import with_silver_names
from emberwatch.operators.frames import conditional_counts, named
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.json_text import (
    type_letter,
    type_name,
    untag,
    with_json_members,
    with_json_object,
)
from emberwatch.operators.keyed import last_per_key
from emberwatch.operators.records import (
    parse_message_records,
    deduplicate_messages,
    payload_text,
    normalize_table_records,
)
from emberwatch.schemas import EMPLOYEE_ID
from emberwatch.session import checkpoint

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REACH_SKETCH_BITS = 14
DAYS_PER_WEEK = 7


def profile_json_keys(deliveries: DataFrame) -> DataFrame:
    """Report the frequency and last-seen time of each top-level key and JSON type.

    Messages are aggregated by shape (their list of keys and types), so values are never
    shuffled and only distinct shapes are exploded.
    """
    parsed = with_json_members(deliveries, "members", payload_text())
    shape = {
        "keys": F.col("members.keys"),
        "types": F.transform("members.values", type_letter),
    }
    shapes = checkpoint(
        deduplicate_messages(
            parsed.dropna(subset="members"), "published_at", *named(shape)
        )
        .groupBy(*shape)
        .agg(F.count("*").alias("messages"), F.max("published_at").alias("last_seen"))
        .withColumn("shape_no", F.monotonically_increasing_id())
    )
    members = (
        shapes.select(
            "shape_no", "messages", "last_seen", F.posexplode(F.arrays_zip(*shape))
        )
        .withColumn("json_key", untag(F.col("col.keys")))
        .withColumn("json_type", type_name(F.col("col.types")))
    )
    key_stats = (
        last_per_key(members, ["shape_no", "json_key"], ["pos"])
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    share = (F.col("message_count") / shapes.agg(F.sum("messages")).scalar()).alias(
        "message_share"
    )
    return key_stats.select(
        "json_key", "json_type", "message_count", share, "last_seen"
    )


def daily_quality(deliveries: DataFrame) -> DataFrame:
    """Count daily deliveries and messages, classifying each message by its first failed check."""
    checks = {
        "undecodable": F.col("text").isNull(),
        "not_object": ~F.col("is_object"),
        "no_hours": F.col("work_hours").isNull(),
        "no_support_code": F.col("support").isNull(),
        "scorable": F.lit(True),
    }
    first_failure = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(checks.values()))
    )
    messages = (
        parse_message_records(deliveries)
        .groupBy("message_id", _publish_date(), first_failure.alias("fault"))
        .count()
    )
    return messages.groupBy("publish_date").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        *conditional_counts(
            {name: F.col("fault") == i for i, name in enumerate(checks)}
        ),
    )


def support_spellings(
    bronze: DataFrame, silver: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the frequency and encoded value of each raw support answer, per source."""
    parsed = with_json_object(deliveries, "answers", payload_text(), SUPPORT)
    message_answer = F.coalesce(*(F.col("answers")[key] for key in SUPPORT))
    sources = {
        "bronze": (with_silver_names(bronze), F.col(SUPPORT.silver_name)),
        "silver": (silver, F.col(SUPPORT.silver_name)),
        "messages": (parsed.dropna(subset="answers"), message_answer),
    }
    answers = (
        df.select(
            F.lit(source).alias("origin"), answer.cast("string").alias("raw_value")
        )
        for source, (df, answer) in sources.items()
    )
    return (
        reduce(DataFrame.union, answers)
        .groupBy("origin", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("support_code", support_code(F.col("raw_value")))
    )


def unseen_categories(deliveries: DataFrame, model: BurnoutModel) -> DataFrame:
    """List categories in scorable messages that have no model weight and are ignored in scoring."""
    records, weights = with_category_values(
        _scorable_messages(deliveries), [model.weights], F.lit(0)
    )
    unseen = {
        name: F.when(weights[name].isNull(), value)
        for name, value in categories().items()
    }
    unseen_values = (
        records.select("message_id", "published_at", *named(unseen))
        .unpivot(
            ["message_id", "published_at"], list(unseen), "feature_name", "category"
        )
        .filter(F.col("category").isNotNull())
    )
    counts = (
        deduplicate_messages(unseen_values, "published_at", "feature_name", "category")
        .groupBy("feature_name", "category")
        .agg(
            F.count("*").alias("message_count"),
            F.min("published_at").alias("first_seen"),
        )
    )
    return counts.select(
        "feature_name", *report_category_columns(), "message_count", "first_seen"
    )


def weekly_drift(deliveries: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each feature's weekly total variation distance between live messages and employees.

    Both distributions sum to 1, so the distance is the sum of the positive differences between
    live and baseline shares. Baseline-only categories therefore need not be joined to each week.
    """
    week = week_start(F.col("published_at")).alias("week_start")
    live = deduplicate_messages(_scorable_messages(deliveries), week, *INPUT_COLUMNS)
    baseline = (
        normalize_table_records(employees)
        .filter(has_required_inputs())
        .select(*INPUT_COLUMNS)
    )
    counts = checkpoint(
        _weekly_value_counts(live.unionByName(baseline, allowMissingColumns=True))
    )
    single_feature_counts = counts.filter(F.col("feature_name") == SUPPORT.feature)
    totals = single_feature_counts.groupBy("week_start").agg(
        F.sum("count").alias("message_count")
    )

    is_baseline = F.col("week_start").isNull()
    join_keys = ["feature_name", "value"]
    baseline_counts = counts.filter(is_baseline).select(
        *join_keys, F.col("count").alias("usual_count")
    )
    baseline_total = totals.filter(is_baseline).select("message_count").scalar()
    baseline_share = F.coalesce("usual_count", F.lit(0)) / baseline_total
    positive_diff = F.when(F.col("gap") < 0, 0.0).otherwise(F.col("gap"))
    return (
        lookup_join(counts, totals, ["week_start"])
        .join(baseline_counts, join_keys, "left")
        .withColumn("gap", F.col("count") / F.col("message_count") - baseline_share)
        .groupBy("week_start", "feature_name", "message_count")
        .agg(F.sum(positive_diff).alias("distance"))
    )


def replay_scores(deliveries: DataFrame, versions: Sequence[BurnoutModel]) -> DataFrame:
    """Score each scorable message with the latest model version as of its publish time."""
    scored = score_as_of(
        _scorable_messages(deliveries), versions, F.col("published_at")
    )
    return deduplicate_messages(
        scored, EMPLOYEE_ID, "model_id", "probability", "prediction"
    )


def daily_reach(deliveries: DataFrame) -> DataFrame:
    """Estimate the number of distinct employees checking in per day and per trailing week.

    Daily HyperLogLog sketches are built in one pass, and each week is the union of seven of them.
    """
    sketch = F.hll_sketch_agg("employee_key", REACH_SKETCH_BITS)
    daily_sketches = (
        deliveries.filter(F.col("employee_key").isNotNull())
        .groupBy(_publish_date())
        .agg(F.count("*").alias("rows"), sketch.alias("keys"))
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    )
    is_same_day = F.col("age") == 0
    reach = exploded.groupBy(
        F.date_add("publish_date", "age").alias("publish_date")
    ).agg(
        F.max(F.when(is_same_day, F.col("rows"))).alias("deliveries"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("keys"))).alias(
            "day_employees"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("week_employees"),
    )
    return reach.dropna(subset="deliveries")


def _scorable_messages(deliveries: DataFrame) -> DataFrame:
    return parse_message_records(deliveries).filter(has_required_inputs())


def _publish_date() -> Column:
    return F.col("published_at").cast("date").alias("publish_date")


def _weekly_value_counts(records: DataFrame) -> DataFrame:
    """Count each feature's values per week. Values are wrapped in a struct for null-safe joins."""
    features = {
        HOURS.feature: (F.col("work_hours") + 0.0).cast("string"),
        **categories(),
    }
    return (
        records.select("week_start", *named(features))
        .unpivot("week_start", list(features), "feature_name", "value")
        .groupBy("week_start", "feature_name", "value")
        .count()
        .withColumn("value", F.struct("value"))
    )
