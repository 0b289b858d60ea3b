"""Queries that run the operators with production settings, given a session and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from bidlens.llm.decontamination import find_contamination
from bidlens.llm.line_dedup import drop_repeated_runs
from bidlens.llm.main_text import extract_main_text
from bidlens.llm.main_text_training import fit_block_weights_on_markup
from bidlens.llm.merge_dropout import encode_pieces
from bidlens.llm.near_duplicates import duplicate_classes
from bidlens.llm.personal_data import find_personal_data
from bidlens.llm.span_kinds import KINDS
from bidlens.llm.token_counts import count_tokens
from bidlens.llm.toxicity import ToxicityModel, score_toxicity
from bidlens.llm.toxicity_training import fit_toxicity_model, with_labels
from bidlens.llm.vocabulary import load_vocabulary
from bidlens.llm.warc import WebArchive
from bidlens.sources.scratch import new_scratch_path
from bidlens.sources.tables import resolve_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(resolve_table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids with merge dropout, and report whether they decode to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), load_vocabulary(spark), verify=True
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log-probability."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(spark)
    )
    return counts_df.select("doc_id", "n_tokens", "log_probability")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long runs of lines in the documents, keeping the first occurrence."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the checkpoint directory and read back each record's metadata."""
    archive = WebArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.read_records(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using a block classifier trained on the pages' own markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_weights_on_markup(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of ``is_certain`` spans by kind, a digest of those spans, and all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind.name) for kind in KINDS if kind.certain],
        sha2(
            serialize_spans(F.filter("spans", lambda span: span.is_certain)), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity_model(
        with_labels(read_table(spark, data_dir, "documents"), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_matches",
        "n_misspelled",
        "n_quoted",
    )
