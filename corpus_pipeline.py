"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from bidlens.llm.decontamination import drop_contaminated
from bidlens.llm.line_dedup import drop_repeated_runs
from bidlens.llm.merge_dropout import encode_pieces
from bidlens.llm.near_duplicates import drop_near_duplicates
from bidlens.llm.queries import read_table, toxicity_model
from bidlens.llm.tables import stored, temp_column_name
from bidlens.llm.toxicity import drop_toxic
from bidlens.llm.vocabulary import load_vocabulary


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    The score depends only on the full text, so null and empty texts are kept and duplicate rows get the same result.
    A score of exactly 0.5 counts as toxic. Nothing is dropped if there are no labels. Extra columns are preserved,
    and empty input produces empty output.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and update ``n_chars``. Drop documents whose lines are all removed.

    Each run is kept in the document with the smallest ``doc_id`` (nulls last). Null and empty texts are unchanged,
    long texts are not truncated, and duplicate rows get the same result. Extra columns are preserved, and empty
    input produces empty output.
    """
    removed_count_col = temp_column_name()
    has_removed_lines = col(removed_count_col) > 0
    deduped_df = drop_repeated_runs(docs, count_as=removed_count_col).where(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates.

    Null and empty texts form one group, and long texts are not truncated. Null ids sort last, and exactly one row is
    kept among tied or duplicate rows. Extra columns are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's shingles, anywhere in the text.

    Null and empty texts are kept, duplicate rows get the same result, and ids may be null. Nothing is dropped if
    the benchmark is empty. Extra columns are preserved, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with merge dropout, adding ``piece_ids``, their count, and whether they decode to the original text.

    Null and empty texts produce no pieces, long texts are not truncated, and duplicate rows get the same pieces.
    Extra columns are preserved unless they share a name with an output column, in which case they are overwritten.
    Empty input produces empty output.
    """
    encoded_df = encode_pieces(docs, load_vocabulary(spark), verify=True)
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the checkpoint directory and read by the next stage.

    Null and empty texts count as duplicates of each other, so one is kept and produces no pieces. Duplicate rows
    are reduced to one. Extra columns are preserved, and empty input tables produce empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), stage_name)
    return docs
