"""PII detection and redaction using fixed rules, plus boosted trees that classify additional candidate spans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from daybook.llm.batches import (
    map_text_batches,
    to_struct_array,
    repartition_corpus,
    with_fields,
)
from daybook.llm.boosting import NewtonBooster, TreeEnsemble, sigmoid
from daybook.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_candidates,
    iter_candidates,
    extract_features,
)
from daybook.llm.pii_examples import Example, generate_synthetic_examples
from daybook.llm.pii_rules import KINDS, RULE_KINDS, Span, find_rule_spans

_BOOSTING = NewtonBooster(trees=50, depth=5, bins=32, rate=0.3)
_CANDIDATES_PER_BATCH = 4096
_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: long, end: long, probability: double, by_rule: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "by_rule": pa.bool_(),
    }
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    by_rule: bool


@dataclass(frozen=True)
class SpanClassifier:
    """A tree ensemble with Platt scaling coefficients and a probability threshold for each PII kind."""

    forest: TreeEnsemble
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def findings(self, texts: pa.Array) -> dict[int, list[Finding]]:
        """Return all rule matches and the accepted candidates left after overlap resolution, keyed by row index.

        Rows without findings are omitted.
        """
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        texts_by_row = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        findings_by_row = {
            row: [Finding(*span, 1.0, True) for span in find_rule_spans(text)]
            for row, text in texts_by_row.items()
        }
        for row, span, probability in self._judged(texts_by_row):
            if probability >= self.thresholds[span.kind]:
                findings_by_row[row].append(Finding(*span, probability, False))
        return {
            row: _resolve_overlaps(spans, len(texts_by_row[row]))
            for row, spans in findings_by_row.items()
            if spans
        }

    def _judged(self, texts: dict[int, str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (row, span) for row, text in texts.items() for span in iter_candidates(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            margins = self.forest.margins(
                np.array(
                    [extract_features(texts[row], span) for row, span in batch],
                    np.float32,
                )
            )
            for (row, span), probability in zip(
                batch, sigmoid(self.slope * margins + self.intercept).tolist()
            ):
                yield row, span, probability


def _resolve_overlaps(findings: list[Finding], text_length: int) -> list[Finding]:
    """Keep all rule matches, then greedily select the longest non-conflicting candidates. Sort by kind and start.

    A rule can match by chance inside a kind that no rule covers, such as an access key. Candidates of those
    kinds may partially overlap rule matches so that the rest of the value is redacted too.
    """
    (rule_mask, candidate_mask), selected = np.zeros((2, text_length), bool), []
    for finding in sorted(
        findings, key=lambda f: (not f.by_rule, f.start - f.end, -f.probability, f)
    ):
        span_slice = slice(finding.start, finding.end)
        conflicts_with_rule = (
            rule_mask[span_slice].any()
            if finding.kind in RULE_KINDS
            else rule_mask[span_slice].all()
        )
        if finding.by_rule or not (
            conflicts_with_rule or candidate_mask[span_slice].any()
        ):
            (rule_mask if finding.by_rule else candidate_mask)[span_slice] = True
            selected.append(finding)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))


def fit_span_classifier(
    examples: Sequence[Example], target_precision: float = 0.98
) -> SpanClassifier:
    """Train a classifier on annotated texts. A candidate is positive if it exactly matches a ground-truth span.

    Strict subspans of a ground-truth span are excluded: they are PII, but not the span to detect.
    The trees are trained on two thirds of the texts. The rest are held out for Platt scaling and for selecting
    each kind's threshold: the lowest value of at least 0.5 that achieves ``target_precision``.
    """
    candidates = [
        (index, span)
        for index, (text, true_spans) in enumerate(examples)
        for span in find_candidates(text)
        if not any(_is_strict_subspan(span, true_span) for true_span in true_spans)
    ]
    features = np.array(
        [
            np.float32(extract_features(examples[index][0], span))
            for index, span in candidates
        ]
    )
    labels = np.array(
        [span in examples[index][1] for index, span in candidates], np.float64
    )
    held_out = np.array([index % 3 == 0 for index, _ in candidates], bool)
    ensemble = _BOOSTING.fit(features[~held_out], labels[~held_out])

    margins, labels = ensemble.margins(features[held_out]), labels[held_out]
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    kinds = np.array([span.kind for _, span in candidates], str)[held_out]
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return SpanClassifier(ensemble, slope, intercept, thresholds)


def _is_strict_subspan(span: Span, outer: Span) -> bool:
    return (
        outer.start <= span.start
        and span.end <= outer.end
        and span.end - span.start < outer.end - outer.start
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a lightly regularised logistic regression on the margins by Newton's method. Return slope and intercept."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) - coefficients
        )
    return coefficients.tolist()


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= target_precision * len(accepted_labels):
            break
    return float(threshold)


@cache
def default_classifier() -> SpanClassifier:
    """Return a classifier trained on synthetic examples, cached per process."""
    return fit_span_classifier(generate_synthetic_examples())


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Detect PII in each full text, adding or replacing the ``findings`` column.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``, and
    ``by_rule``. Findings are sorted by kind (email, ip, card, phone, iban, ssn, secret) and start. Only rule
    matches can overlap other findings. Overlapping candidates are resolved by longest span, then highest
    probability, then sort order. Null and empty texts yield an empty array. Duplicate rows are each
    processed, and empty input yields empty output. No shuffle is required.
    """
    classifier = classifier or default_classifier()

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        findings_by_row = classifier.findings(texts)
        return to_struct_array(
            findings=pa.array(
                [findings_by_row.get(row, []) for row in range(len(texts))],
                pa.list_(_FINDING_ARROW_TYPE),
            )
        )

    return with_fields(docs, detect_batch, _FINDINGS_SCHEMA)


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping findings are merged and use the first one's placeholder. No rows are dropped, and rows without
    findings, including null texts, are unchanged. If present, ``n_chars`` is recomputed for redacted rows.
    """
    classifier = classifier or default_classifier()

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact_text(texts[row].as_py(), findings)
            for row, findings in classifier.findings(texts).items()
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    redacted_text = map_text_batches(redact_batch, "string")
    updates = {
        "text": coalesce(redacted_text, "text"),
        "n_chars": coalesce(length(redacted_text), "n_chars"),
    }
    return repartition_corpus(docs).withColumns(
        {name: value for name, value in updates.items() if name in docs.columns}
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda span: span.start):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"<{finding.kind.upper()}>"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
