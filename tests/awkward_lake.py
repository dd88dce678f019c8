"""Generate a small data lake of edge cases. All data is synthetic; invalid values are deliberate."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from emberwatch.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    SURVEY_FIELDS,
    SURVEY_HEADERS,
    build_schema,
)
from emberwatch.sources.lake import DECLARED_SCHEMAS

START_TIME = datetime(2025, 3, 1)
KIOSK_ID = 7
SINGLE_ROW_RUNS = [(8, 1, 1, 0.5), (9, 1, 2, 0.5)]

BRONZE_TYPES = {field.header.lower(): field.data_type for field in SURVEY_FIELDS} | {
    **dict.fromkeys(
        ("age", "sleephours", "commutetime", "teamsize", "freetext"), STRING
    ),
    "workhoursperweek": DOUBLE,
}
BRONZE = build_schema(row_seq=BIGINT, load_id=BIGINT, **BRONZE_TYPES)

TEXTS = [
    None,
    "",
    " ",
    "Sim",
    "sim",
    "Não",
    "Não",
    "no",
    "1",
    "0.0",
    "Feminino",
    "Outro",
]
SPECIAL_CHAR_TEXTS = [
    *('a,"b"', '"', '""', "x\\", "\\n", "a\nb", "a\r\nb", "\r"),
    *(" a ", "#", "\U0001f600", "￮", "\0"),
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    6.0,
    8.0,
    35.0,
    35.5,
    0.1 + 0.2,
]
NUMERIC_STRINGS = [
    "0",
    "1",
    "35",
    "35.0",
    "+6",
    "-0",
    "08",
    "8.5",
    "-3.9",
    "4e1",
    "9007199254740993",
]
INVALID_NUMERIC_STRINGS = [
    *("", " 7", "7 ", "7\n", "7,5", "7h", "7d", ".5", "5."),
    *("NaN", "1e999", "1e19", "٧", "true"),
]
JSON_VALUES = [
    *(
        "40",
        "52.5",
        "6",
        "8",
        "8.5",
        "35",
        "35.0",
        "0",
        "1",
        "1.0",
        "null",
        "true",
        "[1]",
        "{}",
    ),
    *(
        json.dumps(text)
        for text in ["45", "35", "1", "6-8", "Curto", "Yes", "[1]", *TEXTS[1:]]
    ),
]
INVALID_JSON_OBJECTS = [
    *(
        "",
        " \t",
        "5",
        "null",
        '"text"',
        "[]",
        '[{"Gender":"Outro"}]',
        "prose",
        "\ufeff{}",
    ),
    *(
        "{",
        '{"Gender":"Out',
        "{'Gender':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        "{a:1}",
    ),
    *(
        "{} {}",
        "{},{}",
        "{}]",
        "{}]}",
        "{} x",
        '{"a":1}],"list":[{"WorkHoursPerWeek":41}',
    ),
    *(
        "{1:2}",
        "{[1]:2}",
        '{"a":[1,]}',
        '{"a":[1}}',
        '{"a":[01]}',
        '{"a":1.}',
        '{"a":-}',
    ),
    *('{"Gender":"a\n}', '{"Gender":"a\\q,"b":1}', '{"a":"\t"}'),
]
RECORD_KEYS = [
    *(
        "id_funcionario",
        "WorkHoursPerWeek",
        "horas_trabalhadas_semana",
        "SleepHours",
        "horas_sono",
    ),
    *(
        "Gender",
        "genero",
        "gender",
        "CommuteTime",
        "tempo_deslocamento",
        "HasMentalHealthSupport",
    ),
    *("possui_apoio_saude_mental", "\\u0047ender", "a.b", "", "list", "broken"),
]


def write_edge_case_lake(folder: Path, seed: int = 1) -> str:
    gen = _RandomDataGenerator(seed)
    objects, lines = gen.bucket()
    versions, weights = gen.models()
    tables = {
        "bucket_objects": objects,
        "survey_lines": lines,
        "silver_employees": [
            gen.employee(key) for key in [*range(150), 2**63 - 1, 2**63 - 2]
        ],
        "bronze_employees": gen.bronze(),
        "topic_messages": gen.deliveries(),
        "batch_lines": [(i % 3 // 2, i * 3000 - 9, gen.check_in()) for i in range(500)],
        "scorer_calls": [gen.call(i) for i in range(150)],
        "prediction_rows": [gen.prediction(i) for i in range(400)],
        "holdout_scores": [
            *(gen.holdout_score() for _ in range(600)),
            *SINGLE_ROW_RUNS,
        ],
        "model_versions": versions,
        "model_weights": weights,
    }
    for name, rows in tables.items():
        gen.shuffle(rows)
        write_table(folder, name, rows)
    return str(folder)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    schema: StructType = DECLARED_SCHEMAS.get(name, BRONZE)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        folder / f"{name}.parquet",
    )


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            hours=self.randrange(0, 24 * 16, 13), microseconds=self.choice([0, -1])
        )

    def answer(self, data_type: DataType):
        if data_type == STRING:
            return self.mostly(self.choice(TEXTS), SPECIAL_CHAR_TEXTS)
        if data_type == DOUBLE:
            return self.mostly(self.choice(DOUBLES[4:]), DOUBLES)
        return self.mostly(self.randrange(30, 60), [None, -1, 0], 0.05)

    def employee(self, employee_id: int) -> tuple:
        answers = (self.answer(field.data_type) for field in SURVEY_FIELDS[1:-1])
        return employee_id, *answers, self.mostly(self.randrange(2), [None, 2, -1])

    def bronze(self) -> list[tuple]:
        def make_row(error_rate: float) -> tuple:
            values = {
                name: self.answer(data_type) for name, data_type in BRONZE_TYPES.items()
            }
            for name in ("age", "sleephours", "commutetime"):
                values[name] = self.mostly(
                    self.choice([None, *NUMERIC_STRINGS]),
                    INVALID_NUMERIC_STRINGS,
                    error_rate,
                )
            values["teamsize"] = self.choice(["+3", "04", None])
            values["workhoursperweek"] = self.mostly(
                self.answer(DOUBLE), [2.0**63, -1e30], error_rate
            )
            values["employeeid"] = self.mostly(
                self.randrange(100, 220), [None], error_rate
            )
            return tuple(values.values())

        loads = [
            [make_row(error_rate) for _ in range(30)]
            for error_rate in (0.1, 0, 0.02, 0, 0)
        ]
        loads += [loads[1][::-1], loads[1] + loads[1][:1], loads[0], loads[1]]
        rows = [(50 - i, *row) for i, load in enumerate(loads) for row in load]
        self.shuffle(rows)
        return [(i * 2, *row) for i, row in enumerate(rows)]

    def bucket(self) -> tuple[list[tuple], list[tuple]]:
        survey_headers = list(SURVEY_HEADERS)
        edge_case_headers = ["Age", "age", "a.b", 'x, "y"', "row_seq", "Flag"]
        files = [
            (
                "mental_health_workplace_survey.csv",
                2,
                survey_headers[:5]
                + ["department"]
                + survey_headers[6:]
                + edge_case_headers,
                0.01,
            ),
            (
                "b/LAST.CSV",
                9,
                self.sample(survey_headers, 12) + edge_case_headers,
                0.003,
            ),
            ("c/last.csv", 9, survey_headers, 0.01),
            ("clean.csv", 2, ["Age", "Gender", "BurnoutLevel", "FreeText", "Age"], 0),
            ("single.csv", 3, ["Gender"], 0),
            ("fractions.csv", 1, survey_headers, 0),
            ("unknown.csv", 1, ["EmployeeID", "Flag"], 0),
            ("skipped.csv.bak", 20, survey_headers, 0),
        ]
        objects = [
            (90, "empty.csv", START_TIME, None),
            (91, "bare.csv", START_TIME, "Age"),
            (92, "q.csv", START_TIME, 'A"ge'),
        ]
        lines = [(92, 1, "5"), (99, 1, "unlisted")]
        for object_id, (name, day, header, error_rate) in enumerate(files):
            objects.append(
                (object_id, name, START_TIME + timedelta(day), self.csv_line(header))
            )
            lines += [
                (object_id, i * 2 - 5, self.survey_line(header, error_rate))
                for i in range(60)
            ]
        return objects, lines

    def survey_line(self, header: list[str], error_rate: float) -> str:
        text_headers = {
            field.header for field in SURVEY_FIELDS if field.data_type == STRING
        }
        value_pools = {
            "EmployeeID": [str(self.randrange(120, 190))],
            "Flag": ["TRUE", "false", ""],
        }
        value_pools |= dict.fromkeys(text_headers, TEXTS[1:] + SPECIAL_CHAR_TEXTS[:5])
        line = self.csv_line(
            [
                self.mostly(
                    self.choice(value_pools.get(name, NUMERIC_STRINGS)),
                    INVALID_NUMERIC_STRINGS,
                    error_rate,
                )
                for name in header
            ]
        )
        return self.mostly(
            line, ["", line + ",", line[:20], f'"{line}', f'a"{line}'], error_rate * 10
        )

    def csv_line(self, fields: list[str]) -> str:
        def format_field(field: str) -> str:
            should_quote = '"' in field or "," in field or self.random() < 0.02
            return '"' + field.replace('"', '""') + '"' if should_quote else field

        return ",".join(map(format_field, fields))

    def record(self) -> str:
        members = [
            f'"{self.choice(RECORD_KEYS)}": {self.choice(JSON_VALUES)}'
            for _ in range(self.randrange(9))
        ]
        hours = f'"horas_trabalhadas_semana":{self.randrange(30, 60)}'
        return (
            "{"
            + self.choice([",", ",\r\n"]).join(
                self.mostly([hours, *members], [members, []])
            )
            + "}"
        )

    def check_in(self) -> str:
        return self.mostly(
            self.choice(["", " \n"]) + self.record(), INVALID_JSON_OBJECTS, 0.25
        )

    def deliveries(self) -> list[tuple]:
        undecodable_payloads = [
            None,
            b"\xff{}",
            b'{"a":"\xed\xa0\x80"}',
            b"\xc0\xaf",
            b'{"a":"\xc3"}',
        ]
        messages = [
            (
                i,
                self.mostly(self.randrange(120, 170), [KIOSK_ID, KIOSK_ID, None], 0.4),
                self.moment(),
                self.mostly(self.check_in().encode(), undecodable_payloads, 0.05),
            )
            for i in range(700)
        ]
        return messages + self.choices(messages, k=100)

    def call(self, call_id: int) -> tuple:
        def make_json_array(make_element) -> str:
            return (
                "[" + ",".join(make_element() for _ in range(self.randrange(5))) + "]"
            )

        def make_value() -> str:
            return self.choice(
                ["0", "1", "1.0", '"1"', "0.25", "2", "null", "true", '"x"', "[1]"]
            )

        def make_item() -> str:
            return self.mostly(
                f'{{"prediction":{make_value()},"probability":{make_value()}}}',
                ["{}", "null", "1"],
            )

        def make_instance() -> str:
            return self.mostly(
                self.record(), ["null", "1", "[]", json.dumps(self.record())]
            )

        edge_case_requests = [
            "{}",
            '{"instances":"[1]"}',
            '{"instances":{}}',
            '{"instances":1,"instances":[{}]}',
        ]
        request = self.mostly(
            f'{{"instances":{make_json_array(make_instance)}}}',
            edge_case_requests + INVALID_JSON_OBJECTS[:6],
            0.25,
        )
        arrays = {
            "predictions": make_json_array(make_value),
            "probabilities": make_json_array(make_value),
            "items": make_json_array(make_item),
        }
        members = (
            f'"{name}":{self.mostly(arrays[name], ["null", "1", json.dumps("[1]")], 0.25)}'
            for name in self.sample(list(arrays), self.randrange(1, 4))
        )
        response = self.mostly(
            "{" + ",".join(members) + "}", [None, *INVALID_JSON_OBJECTS]
        )
        return (
            call_id,
            self.moment(),
            request,
            self.mostly(200, [None, 399, 400, 500]),
            response,
        )

    def prediction(self, line_no: int) -> tuple:
        file_names = [
            "predictions_99.csv",
            "predictions_100.csv",
            "predictions_.csv",
            "predictions_999.CSV",
        ]
        return (
            self.choice(file_names),
            line_no,
            self.mostly(self.randrange(130, 160), [KIOSK_ID, KIOSK_ID, None], 0.4),
            self.mostly(float(self.randrange(2)), DOUBLES),
            self.mostly(self.randrange(11) / 10, DOUBLES),
            self.mostly(self.check_in(), [None]),
            self.mostly(self.moment(), [None]),
        )

    def holdout_score(self) -> tuple:
        scores_by_run = [
            self.random(),
            self.randrange(21) * 5 / 100,
            self.choice([0.0, -0.0, 0.0, 0.5, self.random()]),
            self.choice([1.0, 1.0, 1.0, self.random()]),
            0.5 + self.randrange(30) * 1e-13,
            0.3,
        ]
        run_id = self.randrange(len(scores_by_run))
        label = self.mostly(self.randrange(2) if run_id != 3 else 1, [None, 2])
        employee_id = self.mostly(self.randrange(170), [None])
        return (
            run_id,
            employee_id,
            label,
            self.mostly(scores_by_run[run_id], DOUBLES[:4]),
        )

    def models(self) -> tuple[list[tuple], list[tuple]]:
        version_specs = [
            (5, "burnout_model", 3),
            (2, "burnout_model", 13),
            (3, "burnout_model", 13),
            (9, "Burnout_Model", 15),
        ]
        versions = [
            (
                version_id,
                name,
                START_TIME + timedelta(day),
                self.uniform(-1, 1),
                44.0,
                8.0 * (version_id != 5),
                self.random() / 3,
            )
            for version_id, name, day in version_specs
        ]
        categories_by_feature = {
            "SleepHours": ["<6", "6-8", ">8"],
            "Gender": ["Feminino", "Outro", "", "1"],
            "CommuteTime": ["35", "35.0", "0.0", "8.50", "Curto"],
            "HasMentalHealthSupport": ["0", "1"],
        }
        weights = [
            (version_id, feature, category, self.uniform(-1, 1))
            for version_id, _, _ in version_specs
            for feature, categories in categories_by_feature.items()
            for category in categories
            if (version_id, feature) != (2, "CommuteTime")
        ]
        return versions, weights
