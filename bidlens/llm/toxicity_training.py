"""Learn a toxicity lexicon and its scoring weights from labelled texts.

1. Spark counts every word and stem across all labelled texts and finds those overrepresented in toxic texts.
2. Greedy set cover selects a small subset of these candidates that covers the toxic texts.
3. Words from clean texts that the automaton would match as misspellings, or as forms of a stem, are added to
   the lexicon as benign terms.
4. A logistic regression fits the feature weights.

Steps 1 to 3 use all texts, and step 4 uses a bounded sample. Each cluster of exact and near duplicates has a total
weight of one, so words in a heavily duplicated text are neither mistaken for toxic terms nor outweigh other words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    exists,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bidlens.llm.batches import list_array, make_text_udf
from bidlens.llm.fuzzy_lexicon import NO_TERM, Term
from bidlens.llm.logistic import fit_logistic
from bidlens.llm.near_duplicates import duplicate_classes
from bidlens.llm.tables import (
    broadcast_if_small,
    hashed_sample,
    join_findings,
    stored,
    clean_text,
)
from bidlens.llm.toxicity import ToxicityModel, automaton_for, gather_evidence
from bidlens.llm.words import code_points, extract_words
from bidlens.scaling.joins import join_skewed

STEM_LENGTHS = range(4, 9)

# A candidate must be at least this many times as frequent in toxic texts as in clean ones.
MIN_RATE_RATIO = 8

# A toxic text is mostly covered once it reaches both this match count and this match rate per word.
ENOUGH_MATCHES, ENOUGH_PER_WORD = 2, 0.01

# A term's gain (toxic minus clean coverage) must exceed both this value and this fraction of all toxic texts.
MIN_GAIN, MIN_GAIN_SHARE = 0.5, 0.002


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum number of labelled ``examples`` used to fit the feature weights."""

    examples: int = 20_000


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for labelled documents. Any toxic label sets the flag; nulls are dropped."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    joined, label_cols = join_findings(
        docs, stored(doc_labels, "labels"), {"doc_id": col("doc_id")}, "inner"
    )
    return joined.select(clean_text().alias("text"), label_cols["toxic"].alias("toxic"))


def _weighted_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate labelled texts and add ``doc_id``, ``weight`` and ``is_first`` (lowest id in its cluster).

    Duplicate clusters are split by label, because a toxic text may differ from a clean one by a single insult.
    Weights sum to one per cluster, so every member's words still contribute.
    """
    texts = stored(
        labelled.distinct().withColumn("doc_id", xxhash64("text", "toxic")),
        "labelled-texts",
    )
    classes = duplicate_classes(texts).where("class_size > 1")
    cluster_key = ["class_id", "toxic"]
    members = stored(
        join_skewed(texts.drop("text"), classes, ["doc_id"], "inner"), "labelled-copies"
    )
    clusters = members.groupBy(cluster_key).agg(
        (1 / count("*")).alias("weight"), F.min("doc_id").alias("first_id")
    )
    weights = join_skewed(members, clusters, cluster_key, "inner").selectExpr(
        "doc_id", "weight", "doc_id = first_id AS is_first"
    )
    weighted = join_skewed(
        texts, broadcast_if_small(stored(weights, "copy-weights")), ["doc_id"]
    )
    return weighted.fillna({"weight": 1.0, "is_first": True})


def _exact_sum(values: Column | str) -> Column:
    """Sum values and round off floating-point error, so that a cluster's weights total exactly one."""
    return F.round(zeroifnull(F.sum(values)), 6)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Return the weighted document frequency of each ``word`` in ``toxic`` and ``clean`` texts."""
    words = texts.select(
        "toxic",
        "weight",
        explode(array_distinct(extract_words(col("text")))).alias("word"),
    )
    return words.groupBy("word").agg(
        expr("sum(if(toxic, weight, 0)) AS toxic"),
        expr("sum(if(toxic, 0, weight)) AS clean"),
    )


def _form(spelling: Column, is_stem: bool) -> Column:
    return struct(spelling.alias("spelling"), lit(is_stem).alias("is_stem"))


def _candidates(counts: DataFrame, min_gain: float) -> DataFrame:
    """Return each ``form`` (word or stem) overrepresented in toxic texts, with one row per matching ``word``.

    ``surprise`` is the log-likelihood ratio. A form's gain cannot exceed the weight of its toxic texts, so
    forms whose toxic weight is at most ``min_gain`` are pruned: set cover would never select them.
    """
    toxic = col("toxic")
    clean = col("clean")
    word = col("word")
    total_toxic, total_clean = counts.agg(_exact_sum(toxic), _exact_sum(clean)).first()
    stems = [
        when(F.length(word) >= length, _form(word.substr(1, length), True))
        for length in STEM_LENGTHS
    ]
    forms = counts.withColumn(
        "form", explode(array_compact(array(_form(word, False), *stems)))
    )
    if not total_toxic or not total_clean:
        return forms.select("form", word, lit(0.0).alias("surprise")).limit(0)

    def llr_term(observed: Column, class_total: float) -> Column:
        return zeroifnull(
            observed
            * log(
                observed / (toxic + clean) * ((total_toxic + total_clean) / class_total)
            )
        )

    toxic_forms = (
        forms.groupBy("form")
        .agg(_exact_sum(toxic).alias("toxic"), _exact_sum(clean).alias("clean"))
        .where(
            (toxic > max(1, min_gain))
            & (toxic / total_toxic >= MIN_RATE_RATIO * clean / total_clean)
        )
        .select(
            "form",
            (llr_term(toxic, total_toxic) + llr_term(clean, total_clean)).alias(
                "surprise"
            ),
        )
    )
    return join_skewed(
        forms.select("form", word),
        broadcast_if_small(stored(toxic_forms, "toxic-forms")),
        ["form"],
        "inner",
    )


def _occurrences(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each matching text's signed weight (``worth``) and candidates (``found``) with coverage ``share``."""
    signed_weight = expr("if(toxic, weight, -weight) AS worth")
    tokenized = texts.select(
        "doc_id", signed_weight, extract_words(col("text")).alias("words")
    ).withColumn("n_words", size("words"))
    # An inner explode would add a filter that tokenizes every text a second time.
    words = tokenized.select(
        "doc_id", "worth", "n_words", explode_outer("words").alias("word")
    )
    saturation_count = greatest(lit(ENOUGH_MATCHES), ENOUGH_PER_WORD * col("n_words"))
    coverage = 1 - exp(-col("count") / saturation_count)
    return (
        join_skewed(words, broadcast_if_small(candidates), ["word"], "inner")
        .groupBy("doc_id", "worth", "n_words", "form", "surprise")
        .count()
        .groupBy("doc_id", "worth")
        .agg(
            collect_list(struct("form", "surprise", coverage.alias("share"))).alias(
                "found"
            )
        )
    )


def _marginal_gains(occurrences: DataFrame, selected_terms: list[Term]) -> DataFrame:
    """Compute the marginal ``gain`` of each candidate that neither subsumes nor is subsumed by a selected term."""
    selected_forms = array(
        *[_form(lit(term.spelling), term.is_stem) for term in selected_terms]
    )
    selected_forms, form = selected_forms.cast(
        "array<struct<spelling: string, is_stem: boolean>>"
    ), col("form")

    def subsumes(general: Column, specific: Column) -> Column:
        return when(
            general.is_stem, specific.spelling.startswith(general.spelling)
        ).otherwise(general == specific)

    selected_matches = F.filter(
        "found", lambda match: array_contains(selected_forms, match.form)
    )
    uncovered_weight = aggregate(
        selected_matches, col("worth"), lambda acc, match: acc * (1 - match.share)
    )
    return (
        occurrences.select(uncovered_weight.alias("unexplained"), "found")
        .select("unexplained", inline("found"))
        .groupBy(form, "surprise")
        .agg(_exact_sum(col("share") * col("unexplained")).alias("gain"))
        .where(
            ~exists(
                selected_forms, lambda term: subsumes(term, form) | subsumes(form, term)
            )
        )
        .select("form.*", "surprise", "gain")
    )


def _greedy_set_cover(texts: DataFrame, counts: DataFrame) -> list[Term]:
    """Select terms greedily by marginal gain: toxic texts covered minus false positives on clean texts.

    Each term takes one pass over the occurrences, and there are fewer than ``1 / MIN_GAIN_SHARE`` terms.
    """
    min_gain = max(
        MIN_GAIN,
        MIN_GAIN_SHARE * texts.where("toxic").agg(_exact_sum("weight")).first()[0],
    )
    candidates = stored(_candidates(counts, min_gain), "candidate-words")
    occurrences = stored(_occurrences(texts, candidates), "candidate-occurrences")
    sort_order = [
        desc("gain"),
        desc("surprise"),
        "is_stem",
        -F.length("spelling"),
        "spelling",
    ]
    selected_terms = []
    while (
        best := _marginal_gains(occurrences, selected_terms)
        .where(col("gain") > min_gain)
        .orderBy(sort_order)
        .first()
    ):
        selected_terms.append(Term(best.spelling, best.is_stem))
    return selected_terms


def _find_benign_terms(counts: DataFrame, terms: tuple[Term, ...]) -> list[Term]:
    """Return fuzzy and prefix matches of ``terms`` that occur mostly in clean texts, most frequent first.

    A fuzzy match of a stem is returned as a stem. A word that starts with the exact stem is allowlisted only
    as a whole word, with a penalty equivalent to one additional toxic text.
    """

    def find_matching_forms(words: list[str]) -> pa.Array:
        automaton = automaton_for(terms)

        def match_terms(spellings: list[str]) -> tuple[np.ndarray, np.ndarray]:
            return automaton.match(
                code_points("".join(spellings)),
                np.array(list(map(len, spellings)), np.int64),
            )

        def get_shortest_form(
            word: str, term_index: int, edits: int
        ) -> tuple[str, bool, int] | None:
            if term_index == NO_TERM or not (edits or terms[term_index].is_stem):
                return None
            if not (edits and terms[term_index].is_stem):
                return word, False, int(edits == 0)
            prefixes = [
                word[: length + 1]
                for length in range(min(len(word), 2 * len(terms[term_index].spelling)))
            ]
            return (
                prefixes[int(np.argmax(match_terms(prefixes)[0] == term_index))],
                True,
                0,
            )

        forms = list(map(get_shortest_form, words, *match_terms(words)))
        return pa.array(
            forms,
            pa.struct(
                {"spelling": pa.string(), "is_stem": pa.bool_(), "doubt": pa.int32()}
            ),
        )

    form = make_text_udf(
        find_matching_forms, "spelling string, is_stem boolean, doubt int"
    )(col("word"))
    benign_forms = (
        counts.select("toxic", "clean", inline(array_compact(array(form))))
        .groupBy("spelling", "is_stem", "doubt")
        .agg(
            _exact_sum("clean").alias("clean"),
            _exact_sum(expr("clean - toxic")).alias("lead"),
        )
        .where("lead > doubt")
        .orderBy(desc("clean"), "spelling", "is_stem")
    )
    return [
        Term(row.spelling, row.is_stem, weight=0.0) for row in benign_forms.collect()
    ]


def _fit_weights(sample: DataFrame, terms: tuple[Term, ...]) -> tuple[float, ...]:
    prior = np.array(ToxicityModel.weights)

    def extract_features(texts: list[str]) -> pa.Array:
        return list_array(
            gather_evidence(texts, terms).features().ravel(),
            np.arange(len(texts) + 1) * len(prior),
        )

    features_df = sample.select(
        make_text_udf(extract_features, "array<double>")(col("text")).alias("features"),
        "toxic",
    )
    examples = sorted(features_df.collect())
    features = np.array([row.features for row in examples]).reshape(-1, len(prior))
    return tuple(
        fit_logistic(
            features, np.array([row.toxic for row in examples], float), prior, pull=0.5
        ).tolist()
    )


def fit_toxicity_model(
    labelled: DataFrame,
    seed_terms: Sequence[Term] = (),
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a model to rows with a ``text`` and a ``toxic`` flag, starting from optional ``seed_terms``.

    Rows with a null flag are ignored. No terms are learned unless both classes are present, and empty input
    yields the default weights. Ties between terms are broken by specificity, then alphabetically.
    """
    labelled = labelled.select(
        clean_text().alias("text"), col("toxic").cast("boolean")
    ).dropna()
    texts = _weighted_texts(labelled)
    counts = stored(_word_counts(texts), "word-counts")
    sample = stored(
        hashed_sample(texts.where("is_first").select("text", "toxic"), limits.examples),
        "toxicity-sample",
    )
    toxic_terms = tuple(dict.fromkeys([*seed_terms, *_greedy_set_cover(texts, counts)]))
    terms = (*toxic_terms, *_find_benign_terms(counts, toxic_terms))
    return ToxicityModel(terms, _fit_weights(sample, terms))
