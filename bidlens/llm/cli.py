"""Run a corpus operator and write a new Parquet table: ``python -m bidlens.llm COMMAND SOURCE OUTPUT``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm.decontamination import drop_contaminated
from bidlens.llm.fingerprints import IMatch, build_idf_lexicon
from bidlens.llm.line_dedup import LongRun, drop_repeated_runs
from bidlens.llm.main_text import extract_main_text
from bidlens.llm.main_text_training import fit_block_weights_on_markup
from bidlens.llm.merge_dropout import decode_pieces, encode_pieces
from bidlens.llm.near_duplicates import Resemblance, drop_near_duplicates
from bidlens.llm.personal_data import find_personal_data, mask_spans
from bidlens.llm.token_counts import count_tokens
from bidlens.llm.toxicity import drop_toxic
from bidlens.llm.toxicity_training import fit_toxicity_model, with_labels
from bidlens.llm.vocabulary import load_vocabulary
from bidlens.llm.warc import WebArchive
from bidlens.session import build_session
from bidlens.sources.parquet import write_parquet


def unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the selected pages from a web archive."""
    archive = WebArchive(spark, args.source, args.files)
    if args.index:
        archive.index_files()
    return archive.read_pages(archive.index(args.where))


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of each page into a document."""
    pages = spark.read.parquet(args.source)
    articles = extract_main_text(pages, fit_block_weights_on_markup(pages))
    return articles.drop("html", "doc_id").withColumnRenamed("page_id", "doc_id")


def detoxify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop toxic documents using a model trained on the labeled subset."""
    docs = spark.read.parquet(args.source)
    return drop_toxic(
        docs, fit_toxicity_model(with_labels(docs, spark.read.parquet(args.labels)))
    )


def mask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mask personal data (PII) with its entity type."""
    return mask_spans(find_personal_data(spark.read.parquet(args.source)))


def dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence."""
    return drop_repeated_runs(
        spark.read.parquet(args.source), LongRun(args.lines, args.characters)
    )


def dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.source), Resemblance(shingle_words=args.shingle_words)
    )


def fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's I-Match signatures."""
    docs = spark.read.parquet(args.source)
    return IMatch(build_idf_lexicon(docs)).fingerprint(docs)


def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(args.benchmark)
    return drop_contaminated(
        spark.read.parquet(args.source), benchmark, shingle_words=args.shingle_words
    )


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize each text, replacing it with its piece IDs."""
    vocabulary = load_vocabulary(spark, args.model)
    return encode_pieces(
        spark.read.parquet(args.source), vocabulary, args.dropout, args.seed
    ).drop("text")


def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace piece IDs with the decoded text."""
    return decode_pieces(
        spark.read.parquet(args.source), load_vocabulary(spark, args.model)
    ).drop("piece_ids")


def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's token count."""
    return count_tokens(
        spark.read.parquet(args.source), load_vocabulary(spark, args.model)
    )


JOBS = (
    unpack,
    extract,
    detoxify,
    mask,
    dedup_lines,
    dedup,
    fingerprint,
    decontaminate,
    encode,
    decode,
    count,
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "python -m bidlens.llm",
        description="Prepare text for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    job_parsers = {
        job: subparsers.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        for job in JOBS
    }
    for job, subparser in job_parsers.items():
        subparser.add_argument(
            "source",
            help="the archive's folder" if job is unpack else "a Parquet table",
        )
        subparser.add_argument("output", help="a path that does not exist yet")
        subparser.set_defaults(job=job)

    job_parsers[unpack].add_argument(
        "--where", default="true", help="a SQL condition on the index entries"
    )
    job_parsers[unpack].add_argument(
        "--files", help="the folder of the WARC files, if they lie elsewhere"
    )
    job_parsers[unpack].add_argument(
        "--index", action="store_true", help="first index files that have no index yet"
    )
    job_parsers[detoxify].add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )
    job_parsers[dedup_lines].add_argument("--lines", type=int, default=LongRun.lines)
    job_parsers[dedup_lines].add_argument(
        "--characters", type=int, default=LongRun.characters
    )
    job_parsers[decontaminate].add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    job_parsers[encode].add_argument(
        "--dropout", type=float, default=0.1, help="the probability of skipping a merge"
    )
    job_parsers[encode].add_argument("--seed", type=int, default=0)
    for job in (dedup, decontaminate):
        job_parsers[job].add_argument(
            "--shingle-words", type=int, default=Resemblance.shingle_words
        )
    for job in (encode, decode, count):
        job_parsers[job].add_argument(
            "--model", help="a SentencePiece model; by default the one in TOKENIZER_DIR"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    args = _build_parser().parse_args(argv)
    write_parquet(
        args.job(build_session(f"bidlens-{args.job.__name__}"), args), args.output
    )
