"""Train a PII span classifier, and use it to detect and redact personal data in documents."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.llm.arrays import sigmoid
from kerbline.llm.documents import TEXT
from kerbline.llm.expressions import excerpt, exclusive_scan, let, with_excerpts
from kerbline.llm.pii.boosting import fit_boosted_trees, fit_platt_scaling
from kerbline.llm.pii.patterns import FEATURES, KINDS, candidate_spans, rule_spans

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """SQL for a candidate's calibrated probability, and the redaction threshold for each kind."""

    probability: str
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated: DataFrame, precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model on rows with ``text`` and labelled PII ``spans`` (``start``, ``end``, ``kind``).

    A candidate is positive if it exactly matches a labelled span; null ``spans`` count as empty.
    At most ``max_candidates`` are sampled by hash. Candidates from a third of the texts are held
    out to calibrate the probabilities and to select, per kind, the lowest threshold of at least 0.5
    that reaches ``precision``. Kinds with no such threshold are detected by strict patterns only.
    """
    is_match = """exists(spans, span -> span.kind = candidate.kind
        AND span.start = candidate.start AND span.end = candidate.end)"""
    sample = (
        annotated.selectExpr(f"{TEXT} AS text", "spans")
        .selectExpr("*", f"explode({candidate_spans('text')}) AS candidate")
        .selectExpr(
            "candidate.kind",
            "candidate.features",
            f"coalesce({is_match}, false) AS label",
            "pmod(xxhash64(text), 3) = 0 AS held_out",
            "xxhash64(text, candidate) AS lot",
        )
        .orderBy("lot")
        .take(max_candidates)
    )
    features = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    kinds = np.array([row.kind for row in sample], str)
    labels, held_out = (
        np.array([row[col] for row in sample], bool) for col in ("label", "held_out")
    )

    margin_sql, margins = fit_boosted_trees(
        features, labels, ~held_out, "candidate.features"
    )
    slope, intercept = fit_platt_scaling(margins[held_out], labels[held_out])
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in KINDS:
        eval_mask = held_out & (kinds == kind)
        thresholds[kind] = _min_threshold_for_precision(
            probabilities[eval_mask], labels[eval_mask], precision
        )
    return SpanModel(
        f"1 / (1 + exp(-({slope}D * ({margin_sql}) + {intercept}D)))", thresholds
    )


def _min_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for percent in range(50, 100):
        accepted_labels = labels[probabilities >= percent / 100]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return percent / 100
    return _UNREACHABLE_THRESHOLD


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and detected PII ``spans``, sorted by start offset.

    Each span has ``start`` and ``end`` code point offsets, a ``kind``, a ``probability`` and a
    ``by_rule`` flag for strict pattern matches, which are always reported. A candidate is reported
    if it reaches its threshold and is not contained in another span. Null and empty texts have no
    spans.
    """
    return docs.selectExpr(
        "doc_id",
        f"{let('content', TEXT, _detect_spans_sql('content', model))} AS spans",
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts become empty strings.
    """
    prev_max_ends = exclusive_scan(
        "transform(spans, span -> span.end)", "greatest(a, b)"
    )
    prefix_and_placeholder = (
        f"{excerpt('reach', 'span.start')} || '[' || upper(span.kind) || ']'"
    )
    part = f"if(span.start < reach, '', {prefix_and_placeholder})"
    parts = f"zip_with(spans, {prev_max_ends}, (span, reach) -> {part})"
    suffix = excerpt("array_max(transform(spans, span -> span.end))", "length(content)")
    rewritten = with_excerpts("content", f"array_join({parts}, '') || {suffix}")
    redacted = let(
        "spans",
        _detect_spans_sql("content", model),
        f"if(size(spans) = 0, content, {rewritten})",
    )
    return docs.withColumn("text", expr(let("content", TEXT, redacted)))


def _detect_spans_sql(text: str, model: SpanModel) -> str:
    def build_span_structs(spans: str, probability: str, by_rule: bool) -> str:
        return f"""transform({spans}, candidate -> struct(
            candidate.start, candidate.end, candidate.kind,
            {probability} AS probability, {by_rule} AS by_rule))"""

    thresholds = ", ".join(
        f"'{kind}', {value}D" for kind, value in model.thresholds.items()
    )
    scored = build_span_structs(candidate_spans(text), model.probability, False)
    accepted = (
        f"filter({scored}, span -> span.probability >= map({thresholds})[span.kind])"
    )
    detected = f"concat({build_span_structs(rule_spans(text), '1D', True)}, {accepted})"
    # Sort by start, then longest first, so each span comes after any span that contains it.
    sort_key = (
        "struct(span.start, -span.end, NOT span.by_rule, -span.probability, span)"
    )
    ordered = f"sort_array(transform({detected}, span -> {sort_key})).span"
    prev_max_ends = exclusive_scan(
        "transform(ordered, span -> span.end)", "greatest(a, b)"
    )
    outermost = "filter(ordered, (span, i) -> span.by_rule OR span.end > reach[i])"
    return let("ordered", ordered, let("reach", prev_max_ends, outermost))
