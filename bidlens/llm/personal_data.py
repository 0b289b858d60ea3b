"""Detect personal data (PII) with weak supervision, using only built-in Spark functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. No labels are
needed: expectation-maximisation estimates each labeler's reliability per kind from the votes across the
corpus, and the posteriors train a logistic span classifier that also uses surface features.

All features are discrete, so one aggregation reduces any corpus to counts of at most a few thousand
feature vectors. The models are fitted on those counts and applied as Spark column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from bidlens.llm.expressions import let, prefix_scan
from bidlens.llm.label_model import estimate_reliabilities, posterior, vote_weights
from bidlens.llm.logistic import fit_logistic
from bidlens.llm.span_kinds import IMPERSONAL_CUES, KINDS, SpanKind, any_word_pattern
from bidlens.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    select_keyed_texts,
    stored,
    clean_text,
)

LABELERS = ("form", "gazetteer", "impersonal_gazetteer", "cue", "impersonal_cue")

# Surface features used alongside the votes: patterns matched against the span and the text before it.
_SHAPE_PATTERNS = ("^.{16}", "[0-9]", r"\p{Lu}", r"\p{Ll}", "[ -]")
_PREFIX_PATTERNS = (r"""[=:]\s*["']?$""", r"(?:^|[.!?\n])\s*$")

# Size of the left context window in characters, and the maximum number of words between a cue and its span.
CONTEXT_CHARACTERS, CUE_REACH = 48, 3

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_certain: boolean, probability: double>>"


@dataclass(frozen=True)
class KindModel:
    """Estimated labeler reliabilities and classifier weights for one span kind."""

    reliabilities: dict[str, float]
    weights: list[float]


def _preceded_by_cue(left_context: Column, cues: str) -> Column:
    return (
        left_context.rlike(
            rf"{any_word_pattern(cues)}\S*+(?:\s++\S++){{0,{CUE_REACH}}}\s*+$"
        )
        if cues
        else lit(False)
    )


def _features(kind: SpanKind, value: Column, left_context: Column) -> Column:
    """Build a candidate's feature vector: votes in ``LABELERS`` order, an intercept, then surface features."""
    format_vote = (
        kind.is_well_formed(value).cast("int") * 2 - 1
        if kind.is_well_formed
        else lit(0)
    )
    is_known, is_impersonal = (
        value.rlike(pattern) if pattern else lit(False)
        for pattern in (kind.known, kind.impersonal)
    )
    votes = [
        coalesce(format_vote, lit(0)),
        is_known.cast("int"),
        -is_impersonal.cast("int"),
        _preceded_by_cue(left_context, kind.cues).cast("int"),
        -_preceded_by_cue(left_context, IMPERSONAL_CUES).cast("int"),
    ]
    surface_features = [
        *map(value.rlike, _SHAPE_PATTERNS),
        *map(left_context.rlike, _PREFIX_PATTERNS),
    ]
    return array(*votes, lit(1), *[feature.cast("int") for feature in surface_features])


def _find_candidates(kind: SpanKind, kind_index: int, text: Column) -> Column:
    """Find the leftmost non-overlapping matches of a kind, deriving offsets from the gaps between them."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )

        def build_candidate(end: Column, i: Column) -> Column:
            left_context = right(gaps[i], lit(CONTEXT_CHARACTERS))
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(kind_index).alias("kind"),
                end.alias("end"),
                let(
                    left_context, lambda context: _features(kind, matches[i], context)
                ).alias("features"),
            )

        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b), build_candidate
        )

    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, kind.pattern), lambda gaps: build_candidates(matches, gaps)
            ),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), locate_matches)


def label_candidates(docs: DataFrame, kinds: Sequence[SpanKind] = KINDS) -> DataFrame:
    """Materialize one row per document that has ``candidates``, which carry their votes and are sorted by start and kind."""
    text = col("text")
    prefilter_cols = {
        pattern: f"screen_{i}"
        for i, pattern in enumerate(dict.fromkeys(kind.needs for kind in kinds))
    }
    flagged_df = select_keyed_texts(docs).withColumns(
        {name: text.rlike(pattern) for pattern, name in prefilter_cols.items()}
    )
    kind_matches = [
        when(col(prefilter_cols[kind.needs]), _find_candidates(kind, i, text))
        for i, kind in enumerate(kinds)
    ]
    candidates = sort_array(flatten(array_compact(array(*kind_matches))))
    # Drop empty arrays with explode, because a row filter would make Spark evaluate the patterns again.
    non_empty_candidates = explode(
        F.filter(array(candidates), lambda spans: size(spans) > 0)
    )
    labelled_df = flagged_df.select(
        *DOCUMENT_KEY, non_empty_candidates.alias("candidates")
    )
    return stored(labelled_df.dropDuplicates(DOCUMENT_KEY), "span-candidates")


def fit_span_models(
    candidates: DataFrame, kinds: Sequence[SpanKind] = KINDS
) -> dict[str, KindModel]:
    """Estimate labeler reliabilities from the output of ``label_candidates`` and train a classifier per kind.

    The labelers' vote weights act as the prior, so a kind that is rare in the corpus falls back on its votes.
    """
    feature_counts = sorted(
        candidates.select(inline("candidates"))
        .groupBy("kind", "features")
        .count()
        .collect()
    )
    n_features = len(LABELERS) + 1 + len(_SHAPE_PATTERNS) + len(_PREFIX_PATTERNS)
    models = {}
    for kind_index, kind in enumerate(kinds):
        rows_with_votes = [
            row
            for row in feature_counts
            if row.kind == kind_index and any(row.features[: len(LABELERS)])
        ]
        features = np.array([row.features for row in rows_with_votes], float).reshape(
            -1, n_features
        )
        votes = features[:, : len(LABELERS)]
        counts = np.array([row["count"] for row in rows_with_votes], float)
        reliabilities = estimate_reliabilities(votes, counts)
        prior = np.pad(vote_weights(reliabilities), (0, n_features - len(LABELERS)))
        weights = fit_logistic(
            features, posterior(votes, reliabilities), prior, pull=1.0, counts=counts
        )
        models[kind.name] = KindModel(
            dict(zip(LABELERS, reliabilities.tolist(), strict=True)), weights.tolist()
        )
    return models


def _accepted_spans(
    candidates: Column,
    kinds: Sequence[SpanKind],
    models: dict[str, KindModel],
    threshold: float,
) -> Column:
    """Return all certain spans, plus those that meet the threshold and do not start inside an earlier span."""
    kind_names = lit([kind.name for kind in kinds])
    certain_flags = lit([kind.certain for kind in kinds])
    weights = lit([models[kind.name].weights for kind in kinds])

    def classify(candidate: Column) -> Column:
        kind = candidate["kind"]
        features = candidate["features"]
        terms = zip_with(
            features, weights[kind], lambda feature, weight: feature * weight
        )
        probability = 1 / (
            1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term))
        )
        span = struct(
            kind_names[kind],
            candidate["start"],
            candidate["end"],
            certain_flags[kind],
            probability,
        )
        return when(
            when(certain_flags[kind], features[0] > 0).otherwise(
                probability >= threshold
            ),
            span,
        )

    def drop_overlaps(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span.is_certain
            | (span.start >= zeroifnull(get(max_ends, i - 1))),
        )

    accepted = array_compact(transform(candidates, classify)).cast(SPANS_TYPE)
    return let(
        accepted,
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: drop_overlaps(spans, max_ends),
        ),
    )


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[SpanKind] = KINDS,
    threshold: float = 0.8,
    models: dict[str, KindModel] | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the personal data detected in ``text``, ordered by start and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` as zero-based code point offsets, ``is_certain``
    and the classifier's ``probability``. Well-formed e-mail and IP addresses, card numbers and international
    phone numbers are certain and may overlap. Other spans need a probability of at least ``threshold``.

    All rows are retained, and null or empty text has no spans. If ``models`` is omitted, they are fitted on
    ``docs``, counting duplicate rows once. Long texts are not truncated, and ids may be null. Other columns
    are preserved, but an existing ``spans`` column is overwritten. Empty input produces empty output.
    """
    candidates = label_candidates(docs, kinds)
    spans = _accepted_spans(
        col("candidates"),
        kinds,
        models or fit_span_models(candidates, kinds),
        threshold,
    )
    findings_df = stored(
        candidates.select(*DOCUMENT_KEY, spans.alias("spans")), "spans"
    )
    joined_df, findings_col = join_findings(docs, findings_df, document_key())
    return joined_df.withColumn(
        "spans", coalesce(findings_col["spans"], array().cast(SPANS_TYPE))
    ).drop(findings_col)


def mask_spans(docs: DataFrame) -> DataFrame:
    """Redact the ``spans`` from ``find_personal_data`` in ``text`` with a placeholder for their kind, e.g. "[EMAIL]".

    Overlapping spans are merged into one mask with the first span's kind. Text without spans is unchanged,
    even if null, and long texts are masked in full. All rows and other columns are preserved, so the offsets
    in ``spans`` still refer to the original text. Empty input produces empty output.
    """
    spans = col("spans")

    def apply_masks(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            mask = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), mask)
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    running_max_ends = prefix_scan(spans["end"], greatest)
    masked_text = let(
        split(clean_text(), ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: apply_masks(chars, max_ends)
        ),
    )
    return docs.withColumn(
        "text", when(size(spans) > 0, masked_text).otherwise(col("text"))
    )
