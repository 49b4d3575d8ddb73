"""Detect and redact PII using only built-in SQL functions.

Emails, IP addresses, card numbers and phone numbers in a valid standard format are always accepted.
High-recall patterns then produce further candidate spans. Boosted trees, compiled into the same
expression, score each candidate on its format and context, and those that meet their kind's
calibrated threshold are added. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import literal
from watchmill.llm.boosting import BoostedTrees, fit_boosted_trees
from watchmill.llm.network import best_temperature, sigmoid
from watchmill.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_high_confidence_spans,
    span_features,
)
from watchmill.llm.span_sql import let, outermost_spans, redact_spans

# Candidate thresholds, sorted so that ties go to the one closest to 0.5.
THRESHOLDS = sorted(
    (step / 20 for step in range(1, 20)), key=lambda threshold: abs(threshold - 0.5)
)
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    temperature: float
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans`` with the PII detected in ``text``, ordered by kind and start.

        A span has ``start`` and ``end`` in code points, ``kind``, ``certain`` and ``probability``.
        Spans may overlap, but candidates nested in another span are dropped. Null and empty texts
        have no spans.
        """
        logit = let(self.trees.sql("features"), features=span_features())
        probability = f"1 / (1 + exp(-{logit} / {self.temperature}D))"
        thresholds_sql = ", ".join(
            f"{literal(kind)}, {threshold}D"
            for kind, threshold in self.thresholds.items()
        )
        scored = _annotate_spans("candidates", "false", probability)
        rank = f"array_position(array({', '.join(map(literal, PII_KINDS))}), s.kind)"
        ranked = f"transform(taken, s -> named_struct('rank', {rank}, 's', s))"
        return (
            docs.drop("spans")
            .selectExpr(
                "struct(*) AS row",
                "text",
                f"text RLIKE {literal(PREFILTER_PATTERN)} AS suspect",
            )
            .selectExpr(
                "row",
                f"IF(suspect, {find_high_confidence_spans('text')}, array()) AS certain",
                f"IF(suspect, {find_candidate_spans('text')}, array()) AS candidates",
            )
            .selectExpr(
                "row",
                f"{_annotate_spans('certain', 'true', '1D')} AS sure",
                f"filter({scored}, s -> s.probability >= map({thresholds_sql})[s.kind]) AS likely",
            )
            .selectExpr(
                "row",
                f"sure || filter({outermost_spans('sure || likely')}, s -> NOT s.certain) AS taken",
            )
            .selectExpr("row.*", f"sort_array({ranked}).s AS spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace the PII spans in ``text`` with ``[KIND]``, keeping all rows and columns.

        Null text stays null. If an ``n_chars`` column exists, it is updated where the text changes.
        """
        detected = self.find(docs.selectExpr("struct(*) AS document", "text"))
        redacted = detected.selectExpr(
            "document", "text", f"{outermost_spans('spans')} AS cuts"
        ).selectExpr("document", f"{redact_spans('text', 'cuts')} AS text")
        document = F.col("document").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            length = F.length("text").cast(docs.schema["n_chars"].dataType)
            when_unchanged = F.when(
                F.expr("text <=> document.text"), F.col("document.n_chars")
            )
            document = document.withField("n_chars", when_unchanged.otherwise(length))
        return redacted.select(document.alias("document")).select("document.*")


def fit_pii_model(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> PiiModel:
    """Fit a model on ``examples`` of ``text`` with ground-truth ``spans`` (start, end, kind).

    Uses a hash sample of at most ``max_candidates`` spans. A quarter of the sampled texts is held
    out to calibrate the probabilities and tune each kind's threshold, with a missed span costing
    ``false_negative_cost`` times as much as a false positive.
    """
    exact_match = "s.start = span.start AND s.end = span.end AND s.kind = span.kind"
    candidates = examples.selectExpr(
        "xxhash64(text) AS draw",
        "spans",
        f"explode_outer({find_candidate_spans('text')}) AS span",
    ).filter("span IS NOT NULL")
    labelled = candidates.selectExpr(
        "draw",
        "span.kind",
        f"{span_features()} AS features",
        f"coalesce(exists(spans, s -> {exact_match}), false) AS label",
    )
    sample = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    text_hashes, kinds, features, labels = (
        np.array([row[i] for row in sample]) for i in range(4)
    )
    is_holdout = text_hashes % CALIBRATION_FOLDS == 0
    if is_holdout.all():
        raise ValueError("the examples hold too few candidate spans to learn from")

    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout].astype(float))
    logits, kinds, labels = (
        trees.logits(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    temperature = best_temperature(logits, labels)
    predictions = sigmoid(logits / temperature) >= np.array(THRESHOLDS)[:, None]
    costs = np.where(labels, false_negative_cost * ~predictions, predictions)
    best_thresholds = {
        kind: THRESHOLDS[costs[:, kinds == kind].sum(axis=1).argmin()]
        for kind in PII_KINDS
    }
    return PiiModel(trees, temperature, best_thresholds)


def _annotate_spans(spans: str, certain: str, probability: str) -> str:
    return f"""transform({spans}, span -> named_struct(
        'start', span.start, 'end', span.end, 'kind', span.kind,
        'certain', {certain}, 'probability', {probability}))"""
