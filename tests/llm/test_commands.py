"""CLI tests. The pages, email address and toxic term are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException

from bidlens.llm.cli import main
from bidlens.llm.warc import WebArchive
from tests.llm.support import create_documents_df, generate_text, create_pages_df
from tests.support import assert_rows_equal, create_df


def test_chained_commands_convert_archive_to_clean_text(spark, tmp_path):
    first_text, second_text, benchmark_text = (
        generate_text(seed, 25) for seed in (1, 2, 3)
    )
    articles = [
        f"{first_text} a@example.com",
        second_text,
        f"{second_text} too",
        f"see {benchmark_text}",
        generate_text(4, 25),
    ]
    html_template = "<nav><a href='/'>Home</a></nav><article><p>{}.</p></article>"
    rows = [
        (page_id, f"http://example.com/{page_id}", html_template.format(text))
        for page_id, text in enumerate(articles)
    ]
    WebArchive(spark, f"{tmp_path}/crawl").write(create_pages_df(spark, rows))
    create_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark"
    )

    steps = {
        "unpack": [
            "--index",
            "--files",
            f"{tmp_path}/crawl/warc",
            "--where",
            "page_id < 4",
        ],
        "extract": [],
        "mask": [],
        "dedup-lines": [],
        "dedup": [],
        "decontaminate": ["--benchmark", f"{tmp_path}/benchmark"],
        "fingerprint": [],
        "encode": ["--seed", "7"],
        "decode": [],
        "count": [],
    }
    input_path = f"{tmp_path}/archive"
    for command, options in steps.items():
        main([command, input_path, f"{tmp_path}/{command}", *options])
        input_path = f"{tmp_path}/{command}"
    result = spark.read.parquet(input_path).where(
        "n_tokens > 25 AND signatures[0] IS NOT NULL"
    )
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(0, f"{first_text} [EMAIL]."), (1, f"{second_text}.")],
    )


def test_drops_toxic_documents_and_does_not_overwrite_output(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 40) + " wratch" * 3 * (doc_id < 10))
        for doc_id in range(100)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/docs")
    labels = [(doc_id, int(doc_id < 10)) for doc_id in range(2, 100)]
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels"
    )

    main(
        [
            "detoxify",
            f"{tmp_path}/docs",
            f"{tmp_path}/kept",
            "--labels",
            f"{tmp_path}/labels",
        ]
    )
    with pytest.raises(AnalysisException):
        main(["count", f"{tmp_path}/docs", f"{tmp_path}/kept"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/kept"), rows[10:])
