"""All insults in this module are synthetic test data."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from bidlens.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, Term
from bidlens.llm.queries import read_table, toxicity_model, toxicity_scores
from bidlens.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from bidlens.llm.toxicity_training import (
    TrainingLimits,
    fit_toxicity_model,
    with_labels,
)
from bidlens.llm.words import code_points
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    generate_words,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df

MODEL = ToxicityModel(
    (
        Term("idiot"),
        Term("stupid", is_stem=True),
        Term("worthless"),
        Term("idiom", weight=0),
    )
)


def compute_edit_distance(term, word):
    """Return the edit distance, with transpositions, from a term to a word or, for a stem, to its closest prefix."""
    spelling, word = (
        re.sub(r"(.)\1+", r"\1\1", text) for text in (term.spelling, word)
    )
    distances = [list(range(len(word) + 1))]
    for i, term_char in enumerate(spelling):
        prev_row, row = distances[-1], [i + 1]
        for j, word_char in enumerate(word):
            costs = [
                prev_row[j] + (term_char != word_char),
                prev_row[j + 1] + 1,
                row[j] + 1,
            ]
            if i and j and (term_char, spelling[i - 1]) == (word[j - 1], word_char):
                costs.append(distances[-2][j - 1] + 1)
            row.append(min(costs))
        distances.append(row)
    return min(distances[-1]) if term.is_stem else distances[-1][-1]


def test_automaton_matches_brute_force():
    rng = random.Random(1)

    def generate_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(3, max_length)))

    terms = [
        Term(generate_word(11), rng.random() < 0.2, rng.choice([0, 1, 1, 2]))
        for _ in range(30)
    ]
    terms += [
        Term("abba", True),
        Term("abba", weight=0),
        Term("ébé", True, 0),
        Term("ébéa", True),
    ]
    words = ["abba", "abbaz", "ébézza", "ébéaz"]
    words += [generate_word(13) + rng.choice(["", "z"]) for _ in range(1500)]
    matches = FuzzyLexicon(terms).match(
        code_points("".join(words)), np.array(list(map(len, words)))
    )
    for word, term_index, distance in zip(words, *matches):
        candidates = [
            (compute_edit_distance(term, word), term.is_stem, -term.weight, i)
            for i, term in enumerate(terms)
        ]
        best = min(
            (
                candidate
                for candidate in candidates
                if candidate[0] <= terms[candidate[-1]].max_edits
            ),
            default=(0, NO_TERM),
        )
        assert (distance, term_index) == (best[0], best[-1]), word


def test_drops_misspelled_abuse_and_keeps_quotations(spark):
    abusive = [
        "What an idiot.",
        "You idi0t!",
        "you st*pid thing",
        "You are wortles",
        "you idiiot",
        "Such stupidity",
    ]
    abusive += ['"Fine" is all you say, idiot, "fine"', "I said you are an idiot"]
    abusive += ["You idoit", "you stuuuuuupid thing", "You are wrothlesssss"]
    benign = [
        'He called the referee an "idiot" and was sent off.',
        "The word idiot comes from Greek.",
    ]
    benign += [
        "She wrote: “you are a stupid, worthless idiot”.",
        "An idiom is a phrase.",
        "Room 10107",
    ]
    filtered_df = drop_toxic(
        create_documents_df(spark, enumerate(abusive + benign)), MODEL
    )
    assert [row.text for row in filtered_df.collect()] == benign


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "idiot"),
        (None, "idiot"),
        (20, generate_text(1, 200_000) + " idiott"),
    ]
    scored_df = score_toxicity(
        with_extra_columns(
            create_documents_df(spark, [*rows, (21, "stupid" * 5000)]), "score", "toxic"
        ),
        MODEL,
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    results = scored_df.where("toxic = 'toxic'").collect()
    assert [row.n_matches for row in results] == [0] * len(EDGE_CASE_TEXTS) + [1] * 4
    assert len({row.score for row in results[: len(EDGE_CASE_TEXTS)]}) == 1 and all(
        0 < row.score < 1 for row in results
    )


def test_learns_words_stems_and_allowlisted_terms(spark):
    rows = [(generate_text(seed, 60) + " and wretch", False) for seed in range(200)]
    rows += [
        (f"{generate_text(seed, 60)} wratch and wratch", True)
        for seed in range(200, 220)
    ]
    rows += [
        (f"{generate_text(seed, 60)} zorx{seed}a zorxb{seed}", True)
        for seed in range(220, 240)
    ]
    rows += [
        (f"{generate_text(300, 60)} wratch zorxy wratch copy{n}", True)
        for n in range(10)
    ] + [(None, None)]
    model = fit_toxicity_model(
        create_df(spark, "text string, toxic boolean", rows),
        [Term("idiot")],
        TrainingLimits(examples=200),
    )
    assert set(model.terms) == {
        Term("idiot"),
        Term("wratch"),
        Term("zorx", True),
        Term("wretch", weight=0),
    }


def test_allowlists_common_word_with_toxic_prefix(spark):
    rows = [
        (generate_text(n, 60) + " zorxery" * (n < 6) + " zorxrare" * (n == 9), False)
        for n in range(300)
    ]
    rows += [
        (f"{generate_text(seed, 60)} zorx{seed}a zorxb{seed}", True)
        for seed in range(300, 340)
    ]
    model = fit_toxicity_model(create_df(spark, "text string, toxic boolean", rows))
    assert set(model.terms) == {Term("zorx", True), Term("zorxery", weight=0)}
    texts = ["zorxery and zorxery", "zorxeryface and zorxrare"]
    assert [
        row.text
        for row in drop_toxic(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    ] == texts[:1]


def test_heavily_duplicated_long_text_does_not_displace_toxic_terms(spark):
    rows = [(generate_text(seed, 60), False) for seed in range(180)]
    rows += [
        (f"{generate_text(seed, 60)} wratch wratch", True) for seed in range(200, 210)
    ]
    rows += [(f"{generate_text(seed, 60)} zorx zorx", True) for seed in range(210, 220)]
    rows += [
        (generate_text(300, 1200) + " wratch" * 30 + f" {n}" * (n % 2), True)
        for n in range(100)
    ]
    model = fit_toxicity_model(create_df(spark, "text string, toxic boolean", rows))
    assert set(model.terms) == {Term("wratch"), Term("zorx")}


def test_learns_toxic_term_despite_many_higher_ranked_candidates(spark):
    jargon = [f"q{word}" for word in generate_words(300, 1200)]
    rows = [(generate_text(seed, 60), False) for seed in range(100)]
    rows += [
        (" ".join(random.Random(seed).sample(jargon, 1200)) + " wratch" * 60, True)
        for seed in range(6)
    ]
    # Each of these is a near-duplicate of a non-toxic text.
    rows += [(f"{generate_text(seed, 60)} zorx zorx", True) for seed in range(3)]
    model = fit_toxicity_model(create_df(spark, "text string, toxic boolean", rows))
    assert set(model.terms) == {Term("wratch"), Term("zorx")}


def test_duplicates_do_not_suppress_toxic_term_seen_in_some_benign_texts(
    spark, without_broadcasts
):
    rows = [
        (generate_text(seed, 60) + " zorx" * (seed < 4), False) for seed in range(180)
    ]
    rows += [
        (f"{generate_text(seed, 60)} wratch wratch", True) for seed in range(200, 210)
    ]
    rows += [(f"{generate_text(seed, 60)} zorx zorx", True) for seed in range(210, 220)]
    duplicates = [
        (f"{generate_text(300, 60)} wratch wratch {n * (n % 2)}", True)
        for n in range(100)
    ]
    baseline_model, model_with_duplicates = (
        fit_toxicity_model(
            create_df(spark, "text string, toxic boolean", rows + duplicates[:n])
        )
        for n in (1, 100)
    )
    assert set(model_with_duplicates.terms) == {Term("wratch"), Term("zorx")}
    assert model_with_duplicates == baseline_model


def test_allowlists_all_false_positive_matches(spark):
    false_positives = [f"zorx{n}" for n in range(21_000)]
    rows = [
        (
            " ".join(random.Random(seed).sample(false_positives, len(false_positives))),
            False,
        )
        for seed in range(2)
    ]
    model = fit_toxicity_model(
        create_df(spark, "text string, toxic boolean", rows), [Term("zorx", True)]
    )
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate([" ".join(false_positives), "zorxface"])),
        model,
    )
    assert [row.n_matches for row in scored_df.collect()] == [0, 1]


def test_handles_null_duplicate_and_missing_labels(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None), (3, "c"), (None, "d")])
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)],
    )
    assert_rows_equal(
        with_labels(with_extra_columns(docs_df, "toxic"), labels_df),
        [("a", 1), ("", 0)],
    )
    model = fit_toxicity_model(with_labels(create_documents_df(spark, []), labels_df))
    assert model == ToxicityModel(()) and drop_toxic(docs_df, model).count() == 4
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    rows = (
        toxicity_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert np.mean(is_correct) == pytest.approx(1, abs=0.2 if label else 0.02)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels_df = read_table(spark, small_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(spark, small_dir)
