"""All names, addresses, numbers and credentials in this module are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from bidlens.llm.label_model import estimate_reliabilities
from bidlens.llm.personal_data import find_personal_data, mask_spans
from bidlens.llm.queries import personal_data_spans, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_rows_equal


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = "a@b.c _d@ e.f . @ - + +1 ( ) 0 7 255 256 0001 1.2.3 4111111111111111 000000 5555 🙂 é".split()
    fragments += [" ", " ", " ", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)),
    ]
    rows = find_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.is_certain
        ] == find_reference_spans(row.text), row.text
    assert {span.kind for row in rows for span in row.spans} >= set(REFERENCE_RULES)


def test_label_model_adds_spans_supported_by_labeling_functions(spark):
    cases = {
        "Dear Mr. John Smith, welcome.": [("person", "John Smith")],
        "It was signed by María García today.": [("person", "María García")],
        "Call me on (212) 555-0142 tonight.": [("local_phone", "(212) 555-0142")],
        "Call +1 (212) 555-0142 tonight.": [("phone", "+1 (212) 555-0142")],
        "Her SSN is 123-45-6789.": [("national_id", "123-45-6789")],
        "She lives at 12 Made Up Street now.": [
            ("street_address", "12 Made Up Street")
        ],
        "Write to jane.doe [at] example [dot] com now": [
            ("masked_email", "jane.doe [at] example [dot] com")
        ],
        "IBAN GB82 WEST 1234 5698 7654 32.": [
            ("bank_account", "GB82 WEST 1234 5698 7654 32")
        ],
        'api_key = "0a1b2c3d4e5f60718293a4b5"': [
            ("credential", "0a1b2c3d4e5f60718293a4b5")
        ],
        "See commit 0a1b2c3d4e5f60718293a4b5.": [],
        "Licensed under the Apache License, Version 2.0, in New York on 2024-05-06.": [],
        "Your order 212-555 has shipped to the John Smith Foundation.": [],
    }
    for row in find_personal_data(
        create_documents_df(spark, enumerate(cases))
    ).collect():
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.spans
        ] == cases[row.text]


def test_expectation_maximization_recovers_reliabilities():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.6)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliabilities, abs=0.015)


def test_edge_case_rows(spark):
    cases = [
        (1, None, 0),
        (None, "a@b.c", 1),
        (None, "a@b.c", 1),
        (2, "a@b.c d@e.f", 2),
        (2, "1.2.3.4", 1),
    ]
    cases += [
        (3, "x" * 300_000 + " @", 0),
        (4, "1" * 300_000, 0),
        (5, "1 " * 100_000, 0),
    ]
    cases += [(6, "a@" + "b." * 100_000, 1), (7, "1.2.3.4, " * 3000, 3000)]
    docs_df = with_extra_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "spans",
        "kind",
        "candidates",
    )
    span_counts_df = find_personal_data(docs_df).selectExpr(
        "doc_id", "kind", "size(spans)"
    )
    assert_rows_equal(
        span_counts_df, [(doc_id, "kind", count) for doc_id, _, count in cases]
    )


def test_empty_table(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_rules_without_python_udfs(
    spark, medium_dir, stored_plans
):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    result_df = personal_data_spans(spark, medium_dir)
    for row in result_df.collect():
        text = texts.pop(row.doc_id)
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in REFERENCE_RULES
        ]
        extra_spans = set(filter(None, row.spans.split(","))) ^ set(reference_spans)
        assert len(extra_spans) == len(
            re.findall(r'(?i)password=\w|token = "|AKIA\w*\d', text)
        )
    assert not texts
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*stored_plans, get_physical_plan(result_df)]
    )


def test_spans_are_masked(spark):
    # The addresses and numbers are synthetic. The phone number is also a valid card number.
    cases = [
        *[(text, text) for text in EDGE_CASE_TEXTS],
        ("a@example.com", "[EMAIL]"),
        ("🙂 a@example.com, é 192.0.2.1\n", "🙂 [EMAIL], é [IP]\n"),
        ("dial +4222222222222 now", "dial [PHONE] now"),
        ("é to a@example.com " * 5000, "é to [EMAIL] " * 5000),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, [(None, text) for text, _ in cases] * 2), "reach"
    )
    masked_df = mask_spans(find_personal_data(docs_df))
    assert "Python" not in get_physical_plan(masked_df)
    assert_rows_equal(
        masked_df.select("text", "reach"), [(text, "reach") for _, text in cases] * 2
    )
