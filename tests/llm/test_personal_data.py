"""Tests for PII detection and masking. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

import pytest

from emberwatch.llm.bootstrapping import BootstrapConfig
from emberwatch.llm.personal_data import find_personal_data, mask_personal_data
from emberwatch.llm.queries import personal_data_spans
from tests.compare import assert_same_rows
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(docs, config=BootstrapConfig()) -> list[tuple]:
    rows = find_personal_data(docs, config).collect()
    return [(row.doc_id, [tuple(span) for span in row.spans]) for row in rows]


def test_seed_spans_match_reference_regexes(spark):
    parts = [
        "a@b.co",
        "_x",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0",
        "007",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "é",
    ]
    parts += [
        "4111 1111 1111 1111",
        "30569309025904",
        "+1 (202) 555-0143",
        "\n",
        "mail",
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(parts, k=12))) for i in range(900)
    ] + make_edge_case_documents()
    rows += [(-1, "1 " * 40_000), (-2, "a@b" + ".c" * 40_000), (-3, "x@y.z " * 5000)]
    rows += [rows[0], (1, "same id, other text: p@q.rs"), (None, "no id: 9.9.9.9")]
    actual = collect_detected_spans(
        create_documents_df(spark, rows), BootstrapConfig(max_iterations=0)
    )
    assert_same_rows(
        actual, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("iterations", [1, 4])
def test_bootstrapping_propagates_confidence_from_seeds_through_patterns(
    spark, request, iterations
):
    if iterations == 1:
        request.getfixturevalue("no_broadcasts")
    lines = [f"reach me: user{i}@example.org" for i in range(12)]
    lines += [f"reach me: KX-{i}00417" for i in range(6)] + ["reach me: @some_one"]
    lines += [f"badge number KX-{i}00417" for i in range(6)] + [
        "badge number 77/ZZ/3141"
    ]
    lines += [f"the 10.0.0.{i} the way the wind the sea" for i in range(9)]
    lines += ["the 5500123456", "in 2024-01-31", "reach me: tomorrow"]
    texts = [f"{prose(i, 9)}{line} {prose(99 + i, 40)}" for i, line in enumerate(lines)]
    detected = collect_detected_spans(
        create_documents_df(spark, enumerate(texts)),
        BootstrapConfig(max_iterations=iterations),
    )
    identifiers = [
        texts[i][start:end]
        for i, spans in detected
        for kind, start, end in spans
        if kind == "identifier"
    ]
    extra_identifiers = ["@some_one", "77/ZZ/3141"][:iterations]
    assert sorted(identifiers) == sorted(
        2 * [f"KX-{i}00417" for i in range(6)] + extra_identifiers
    )


def test_masking_changes_only_detected_spans(spark):
    cases = [
        ("a@b.co", "[EMAIL]"),
        ("﻿😀 a@b.co﻿ é 1.2.3.4, +1 (202) 555-0143.", "﻿😀 [EMAIL]﻿ é [IP], [PHONE]."),
        ("x 1.2.3.4@h.org y 4111111111111111", "x [EMAIL] y [CARD]"),
        ("to u@10.0.0.1 now", "to [EMAIL] now"),
    ]
    docs = create_documents_df(
        spark,
        [(i, case[0]) for i, case in enumerate(cases)] + make_edge_case_documents(),
    )
    masked = mask_personal_data(docs)
    assert masked.dtypes == docs.dtypes
    expected = [
        (i, case[1]) for i, case in enumerate(cases)
    ] + make_edge_case_documents()
    assert_same_rows(masked.select("doc_id", "text"), expected)


def test_empty_table_has_no_spans(spark):
    assert collect_detected_spans(create_documents_df(spark, [])) == []


def test_sample_documents_yield_only_seed_spans(spark, sample_folder):
    expected = []
    for doc_id, text in load_sample_texts(sample_folder):
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(personal_data_spans(spark, sample_folder), expected)
