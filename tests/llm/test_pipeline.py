"""The insults in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from bidlens.llm.tables import stored
from tests.llm.support import generate_text, with_extra_columns
from tests.support import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "n_lines_removed", "score"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = generate_text(100, 60)
    benchmark_text = generate_text(101, 20)
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(40)}
    texts |= {doc_id: f"{texts[doc_id]} nitwit and nitwit" for doc_id in range(8)}
    texts |= {
        10: f"{texts[10]}\n{passage}",
        11: f"{passage}\n{texts[11]}",
        12: f"{texts[12]} {benchmark_text} ending",
    }
    texts |= {40: texts[20], 41: f"{texts[21]} ending", 42: None, 43: ""}
    labels = [(doc_id, int(doc_id < 8)) for doc_id in range(2, 40)]
    write_tables(
        spark,
        tmp_path,
        [*texts.items(), (30, texts[30])],
        labels,
        [(1, benchmark_text)],
    )

    docs_df, removed_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, str(tmp_path)), name)
        assert (
            docs_df.dtypes[: len(input_df.dtypes)] == input_df.dtypes
            and len(input_df.columns) == 8
        )
        removed_ids[name] = sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )

    assert list(removed_ids.values()) == [list(range(8)), [40], [30, 41, 43], [12], []]
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert rows_by_id[10].text == texts[10] and rows_by_id[11].text == generate_text(
        11, 80
    )
    assert rows_by_id[11].n_chars == len(rows_by_id[11].text)
    assert (
        all(row.lossless for row in rows_by_id.values())
        and rows_by_id[42].n_pieces == 0
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    long_text = "\n".join(generate_text(seed, 100) for seed in range(10, 310))
    texts = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 30)),
        (3, long_text),
        *[(4, generate_text(2, 60))] * 2,
    ]
    write_tables(
        spark, tmp_path, texts, [(None, 1), (1, None), (4, 0)], [(None, None), (1, "")]
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn(
        "source", lit(None).cast("string")
    )
    docs_df = docs_df.withColumns(
        {
            conflicting_col: lit(conflicting_col)
            for conflicting_col in ("text_hash", "text_id", "words", "count", "item")
        }
    )

    result_df = stage(spark, docs_df, str(tmp_path)).select(
        [f"`{column}`" for column in docs_df.columns]
    )
    assert_rows_equal(
        result_df,
        (
            docs_df.where("NOT doc_id <=> 2").distinct()
            if name == "near_dedup"
            else docs_df
        ),
    )


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "piece_ids")
        .collect()
        == []
    )
