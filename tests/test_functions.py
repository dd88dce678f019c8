import csv
import io
import json
import math
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberwatch.functions import inputs, times, values
from emberwatch.functions.csv_text import header_names
from emberwatch.operators.frames import create_local_df
from emberwatch.operators.json_text import (
    with_json_members,
    with_json_object,
    with_json_validity,
)
from emberwatch.operators.records import parse_json_records
from emberwatch.operators.scorer_protocol import explode_instance_records
from emberwatch.reports.messages import profile_json_keys
from emberwatch.schemas import DELIVERIES, DOUBLE, STRING, TIMESTAMP, build_schema
from tests.awkward_lake import INVALID_JSON_OBJECTS
from tests.brute_force import parse_json

DEEPLY_NESTED_JSON = "[" * 3000 + "]" * 3000
LONG_KEY = "k" * 50_001


@pytest.fixture(scope="module")
def column(spark):
    def create_single_column_df(column_values, data_type=STRING):
        return create_local_df(
            spark, [(value,) for value in column_values], build_schema(value=data_type)
        )

    return create_single_column_df


def apply_and_collect(function, df):
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            values.parse_number,
            {"7": 7.0, "-7.50": -7.5, "+1e2": 100.0, "1e999": None, "7,5": None},
        ),
        (
            values.parse_number,
            dict.fromkeys([" 7", "7\n", "7d", "NaN", ".5", "5.", "", "٧", None]),
        ),
        (
            values.parse_integer,
            {"+07": 7, "7.0": None, str(2**63 - 1): 2**63 - 1, str(2**63): None},
        ),
        (
            values.parse_truncated,
            {"-3.9": -3, "2.5e1": 25, f"{2**53 + 1}.5": 2**53 + 1, "1e19": None},
        ),
        (values.parse_boolean, {"TRUE": True, "false": False, "yes": None, "1": None}),
        (
            inputs.support_code,
            {"Sim": 1, "yes": 1, "1.0": 1, "Não": 0, "Nao": 0, "no": 0, None: 0},
        ),
        (
            inputs.support_code,
            dict.fromkeys(["Yes", "sim", " Sim", "", "2", "0.7", "true"]),
        ),
    ],
)
def test_strings_are_parsed_strictly(column, function, expected):
    assert apply_and_collect(function, column(expected)) == list(expected.values())


def test_doubles_truncate_toward_zero_within_int64_range(column):
    doubles_df = column([-1.9, -(2.0**63), 2.0**63, -1e19, math.nan], DOUBLE)
    assert apply_and_collect(values.truncate, doubles_df) == [
        -1,
        -(2**63),
        None,
        None,
        None,
    ]


def test_sleep_bands_are_closed_on_the_right(column):
    hours = [-1.0, 5.9, 6.0, 6.1, 8.0, 8.1]
    expected = pd.cut(hours, [-math.inf, 6, 8, math.inf], labels=["<6", "6-8", ">8"])
    assert apply_and_collect(inputs.sleep_band, column(hours, DOUBLE)) == list(expected)


def test_time_functions_are_independent_of_session_timezone(column):
    sunday_night_df = column([datetime(2025, 3, 9, 23, 59, 59, 999999)], TIMESTAMP)
    assert apply_and_collect(times.hour_start, sunday_night_df) == [
        datetime(2025, 3, 9, 23)
    ]
    assert apply_and_collect(times.week_start, sunday_night_df) == [date(2025, 3, 3)]
    assert apply_and_collect(times.in_microseconds, sunday_night_df) == [
        1_741_564_799_999_999
    ]
    instant = F.timestamp_seconds(F.lit(1_741_564_800))
    assert apply_and_collect(lambda _: times.to_utc_ntz(instant), sunday_night_df) == [
        datetime(2025, 3, 10)
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," é\\', max_size=5), min_size=1, max_size=5), min_size=20
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(column, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        apply_and_collect(header_names, column(buffer.getvalue().splitlines()))
        == expected
    )


def test_malformed_csv_quoting_returns_null(column):
    assert (
        apply_and_collect(header_names, column(['a"b', '"a', '"a"b', 'a, "b"', '"a" ']))
        == [None] * 5
    )


def test_long_csv_fields_are_not_truncated(column):
    field = 'say "no", ' * 50_000
    assert apply_and_collect(
        header_names, column(['1,"' + field.replace('"', '""') + '"'])
    ) == [["1", field]]


def test_json_validation_matches_strict_parser(column):
    # Corrupt a synthetic message at every position by insertion, deletion, substitution and truncation.
    valid_json = '{"Gender": "a\\"\\u00e9", "n": [1.5e3, {"x": null}], "Gender": true}'
    mutations = [
        valid_json[:pos] + replacement + valid_json[pos + delete_count :]
        for pos in range(len(valid_json) + 1)
        for replacement in ("", '"', ",", "}", "]", "\n", "\\", "0", "'")
        for delete_count in (0, 1, len(valid_json))
    ]
    json_col = F.col("value")
    payloads = [*mutations, *INVALID_JSON_OBJECTS, None]
    df = with_json_validity(column(payloads), "valid", json_col)
    df = with_json_members(
        with_json_object(df, "known", json_col, ["Gender", "n"]), "all", json_col
    )
    for row in df.select(
        "value", "valid", F.isnotnull("known"), F.isnotnull("all")
    ).collect():
        is_json, value = parse_json(row.value)
        assert row[1:] == (
            is_json,
            isinstance(value, dict),
            isinstance(value, dict),
        ), row.value


def test_records_prefer_english_keys_and_last_duplicate_key(column):
    messages = [
        '{"id_funcionario": "12", "WorkHoursPerWeek": null, "horas_trabalhadas_semana": "41",'
        ' "SleepHours": 9, "SleepHours": 6, "Gender": "Outro", "genero": "Feminino",'
        ' "tempo_deslocamento": "Curto", "extra": {"HasMentalHealthSupport": "Sim"}}',
        '{"id_funcionario": 12.0, "WorkHoursPerWeek": "many", "horas_trabalhadas_semana": 41,'
        ' "CommuteTime": "35", "HasMentalHealthSupport": "Yes"}',
    ]
    records_df = parse_json_records(column(messages), F.col("value"))
    assert records_df.select(
        *inputs.RECORD_COLUMNS, inputs.has_required_inputs()
    ).collect() == [
        (12, 41.0, "<6", "Outro", None, "Curto", 0, True),
        (None, None, None, None, 35.0, None, None, False),
    ]
    assert json.loads(records_df.select(inputs.features_json()).first()[0]) == {
        "WorkHoursPerWeek": 41,
        "SleepHours": "<6",
        "Gender": "Outro",
        "CommuteTime": "Curto",
        "HasMentalHealthSupport": 0,
    }


def test_json_parsing_preserves_raw_values_and_handles_oversized_input(column):
    genders = [
        "1.50",
        "1e2",
        "1e999",
        "-0",
        "9" * 5000,
        '[1.0, {"a" : "\\u00e9"}]',
        DEEPLY_NESTED_JSON,
    ]
    payloads = [f'{{"Gender": {gender}, "WorkHoursPerWeek": 41}}' for gender in genders]
    extra_fields = [
        f'"n": {"9" * 1001}',
        f'"{LONG_KEY}": 1',
        f'"n": {DEEPLY_NESTED_JSON}',
        f'"n": {{"{LONG_KEY}": 1}}',
    ]
    payloads += [
        f'{{{field}, "Gender": "x", "WorkHoursPerWeek": 41}}' for field in extra_fields
    ]
    expected = [(gender, 41.0) for gender in genders + ["x"] * len(extra_fields)]
    records_df = parse_json_records(column(payloads), F.col("value"))
    assert records_df.select("gender", "work_hours").collect() == expected
    request_df = column([f'{{"instances": [{",".join(payloads)}]}}']).toDF(
        "request_body"
    )
    instances_df = explode_instance_records(request_df.withColumn("call_id", F.lit(1)))
    assert instances_df.select("gender", "work_hours").collect() == expected
    malformed = [
        DEEPLY_NESTED_JSON[:-1],
        DEEPLY_NESTED_JSON.replace("[]", "[,]"),
        f'{{"{LONG_KEY}" 1}}',
    ]
    validated_df = with_json_validity(
        column([*payloads, DEEPLY_NESTED_JSON, *malformed]), "valid", F.col("value")
    )
    assert [row.valid for row in validated_df.collect()] == [True] * (
        len(payloads) + 1
    ) + [False] * 3


def test_key_profiling_handles_huge_numbers_long_keys_and_deep_nesting(spark):
    payload = f'{{"big": 1e999, "{LONG_KEY}": "1", "deep": {DEEPLY_NESTED_JSON}, "no": false, "none": null}}'
    deliveries_df = create_local_df(
        spark, [(1, 1, datetime(2025, 3, 1), payload.encode())], DELIVERIES
    )
    assert dict(
        profile_json_keys(deliveries_df).select("json_key", "json_type").collect()
    ) == {
        "big": "number",
        LONG_KEY: "string",
        "deep": "array",
        "no": "boolean",
        "none": "null",
    }
