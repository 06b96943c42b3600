"""Tests for PII detection and redaction. All addresses, numbers, passwords and keys are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from kerbline.llm.pii.detection import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from kerbline.llm.pii.examples import generate_examples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_examples(spark))


def detect_spans(spark, model, texts: list[str]) -> list[list]:
    spans_by_doc = dict(
        find_personal_data(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = random.Random(13)
    parts = [
        *"@.-+_ (😀a07",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000000000255",
        "4111 1111 1111 1111",
    ]
    parts += ["+1 (203) 555-0100", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1_000)]
    for text, spans in zip(texts, detect_spans(spark, model, texts)):
        expected = [
            (*match.span(), pii_type)
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert sorted(span[:3] for span in spans if span.by_rule) == sorted(
            expected
        ), text


def test_redacts_ambiguous_candidates_by_format_and_context(spark, model):
    expected = {
        "Ring (415) 555-0134 today": "Ring [PHONE] today",
        "Phone: 4155550134.": "Phone: [PHONE].",
        "Your order 1155550134 has shipped": None,
        "ask jo.bloggs [at] example [dot] org first": "ask [EMAIL] first",
        "We stayed at home.Then left": None,
        "SSN 078-05-1120": "SSN [SSN]",
        "set password=9f2c41d07be35a8c61 now": "set password=[SECRET] now",
        "see commit 3f786850e387550fdab836ed7e6dc881de23001b": None,
        "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IP] at 12:30:45",
        "+1 (605) 555-0105 4111111111111111 both": "[PHONE] [CARD] both",
        "😀 10.0.0.1@example.com, Version 2.0, 1999-2004": "😀 [EMAIL], Version 2.0, 1999-2004",
    }
    docs_df = create_documents_df(spark, enumerate(expected))
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    texts = [row.text for row in sorted(redacted_df.collect())]
    assert texts == [redacted_text or text for text, redacted_text in expected.items()]


def test_precision_and_recall_on_unseen_examples(spark, model):
    holdout = generate_examples(spark, 13_500).tail(1_500)
    spans = detect_spans(spark, model, [row.text for row in holdout])
    expected = {
        (doc_id, *span) for doc_id, row in enumerate(holdout) for span in row.spans
    }
    detected = {
        (doc_id, *span[:3]): span.by_rule
        for doc_id, row in enumerate(spans)
        for span in row
    }
    model_spans = {span for span, by_rule in detected.items() if not by_rule}
    assert len(expected & detected.keys()) > 0.93 * len(expected)
    assert len(expected & model_spans) > 0.95 * len(model_spans)


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "a." * 100_000,
        "é a@b.c" * 5_000,
    ]
    *long_run_spans, long_domain_spans, dense_spans = detect_spans(spark, model, texts)
    assert not any(span.by_rule for spans in long_run_spans for span in spans)
    assert [span[:3] for span in long_domain_spans] == [(0, 200_001, "email")]
    assert [span.start for span in dense_spans] == list(range(2, 35_000, 7))


def test_edge_cases_have_no_spans_and_plan_has_no_python_udfs(spark, model):
    spans_df = find_personal_data(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    )
    assert [row.spans for row in spans_df.collect()] == [[]] * len(EDGE_CASE_DOCUMENTS)
    assert not re.search(
        "Python|Arrow|UDF", spans_df._jdf.queryExecution().executedPlan().toString()
    )


def test_untrained_model_falls_back_to_rules(spark):
    untrained_model = fit_span_model(generate_examples(spark, 0))
    (spans,) = detect_spans(spark, untrained_model, ["a@b.c (415) 555-0134"])
    assert spans == [(0, 5, "email", 1.0, True)]
    assert find_personal_data(create_documents_df(spark, []), untrained_model).isEmpty()
