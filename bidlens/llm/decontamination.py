"""Find benchmark items inside documents using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles that occur there.
Fixed-length signatures cannot detect it: ten shingles inside twenty thousand have a Jaccard similarity of
0.0005. So, as in LSH Ensemble (Zhu et al., 2016), the indexed sets are partitioned by size, and each
partition's parameters are derived from its upper size bound and the containment threshold:

- An item's signature is its k smallest shingle hashes, where k exceeds the number of unmatched shingles
  allowed for the largest item in the partition.
- A document's sketch is all of its hashes up to the partition's ceiling, the maximum hash in any of those
  signatures. The sketch grows with the document, so matches in long texts are not lost.

A document that contains an item must then share a known number of min-hashes with it, so the search
has no false negatives. Candidate pairs are verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from bidlens.llm.tables import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    join_findings,
    select_keyed_texts,
    stored,
    clean_text,
)
from bidlens.llm.words import extract_words
from bidlens.scaling.joins import join_skewed, estimate_size_bytes, union_by_name

# Extra hashes beyond the minimum signature length, so that a single common phrase does not produce a candidate.
SPARE_HASHES = 3

# Shingles found in more items than this are template text, and are used in signatures only as a last resort.
TEMPLATE_ITEMS = 8

# Benchmark bytes per index file, so the file count follows benchmark size, not the corpus's shuffle partitions.
BENCHMARK_BYTES_PER_FILE = 2**20


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of shared shingles, out of ``size``, needed to meet the threshold."""
    return ceil(size * lit(threshold).cast("decimal(10, 9)")).cast("long")


def _item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles, with their ``width`` in words and their count as ``size``."""
    words, width = col("words"), col("width")
    items = (
        benchmark.select("item_id", extract_words(clean_text()).alias("words"))
        .where(F.size(words) > 0)
        .distinct()
    )
    starts = sequence(lit(1), F.size(words) - width + 1)
    shingles = array_distinct(
        transform(starts, lambda start: array_join(F.slice(words, start, width), " "))
    )
    return (
        items.withColumns(
            {
                "item": xxhash64("item_id", words),
                "width": least(F.size(words), lit(shingle_words)),
            }
        )
        .withColumn("shingles", shingles)
        .select(
            "item", "item_id", "width", F.size("shingles").alias("size"), "shingles"
        )
        .select(
            "item", "item_id", "width", "size", explode("shingles").alias("shingle")
        )
    )


def _signatures(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item ``min_hash``, with the ``size_class`` and the ``hits_needed`` for a candidate pair."""
    template_shingles = (
        item_shingles.groupBy("shingle").count().where(col("count") > TEMPLATE_ITEMS)
    )
    size = col("size")
    size_class = F.pow(2, ceil(log2("size"))).cast("long")
    num_hashes = least(
        size, size_class - _min_overlap(size_class, threshold) + 1 + SPARE_HASHES
    )
    rank_window = Window.partitionBy("item").orderBy(isnotnull("count"), "min_hash")
    return (
        join_skewed(item_shingles, template_shingles, ["shingle"])
        .withColumn("min_hash", xxhash64("shingle"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= num_hashes)
        .withColumns(
            {
                "size_class": size_class,
                "hits_needed": num_hashes - (size - _min_overlap(size, threshold)),
            }
        )
        .select("min_hash", "item", "width", "size_class", "hits_needed")
    )


def _shingles(docs: DataFrame, width: int) -> DataFrame:
    """Explode documents into one row per ``shingle``, with the number of shingle positions as ``places``."""
    tokenized = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, extract_words(col("text")).alias("words")
    )
    tokenized = tokenized.withColumn(
        "places", greatest(F.size("words") - width + 1, lit(0))
    )
    word_columns = [f"word_{offset}" for offset in range(width)]
    shifted = [
        F.slice("words", offset + 1, col("places")).alias(name)
        for offset, name in enumerate(word_columns)
    ]
    exploded = tokenized.select(*DOCUMENT_KEY, "places", inline(arrays_zip(*shifted)))
    return exploded.select(
        *DOCUMENT_KEY, "places", concat_ws(" ", *word_columns).alias("shingle")
    )


def _sketches(
    docs: DataFrame, width: int, ceilings: dict[int, int], threshold: float
) -> DataFrame:
    """Return one row per ``min_hash`` in each document's sketch.

    Sketches for different size classes are nested, so the highest ceiling covers them all. Classes
    whose items are too large for the document are skipped.
    """
    eligible_ceilings = [
        when(
            col("places") >= _min_overlap(lit(size_class // 2 + 1), threshold),
            lit(ceiling).cast("long"),
        )
        for size_class, ceiling in ceilings.items()
    ]
    hashed = _shingles(docs, width).withColumn("min_hash", xxhash64("shingle"))
    return hashed.where(
        col("min_hash") <= greatest(lit(None), *eligible_ceilings)
    ).select(*DOCUMENT_KEY, "min_hash")


def _size_class_ceilings(signatures: DataFrame) -> dict[int, dict[int, int]]:
    """Collect the maximum hash per shingle width and size class. Classes are powers of two, so the result is small."""
    ceilings_by_width = {}
    for width, size_class, ceiling in (
        signatures.groupBy("width", "size_class").max("min_hash").collect()
    ):
        ceilings_by_width.setdefault(width, {})[size_class] = ceiling
    return ceilings_by_width


def _verify(
    docs: DataFrame, candidates: DataFrame, item_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the shared shingles of each candidate pair. Only shingles found in the benchmark are shuffled."""
    item_shingles = broadcast_if_small(item_shingles)
    candidate_docs, _ = join_findings(docs, candidates, document_key(), "left_semi")
    doc_shingles = join_skewed(
        union_by_name(_shingles(candidate_docs, width) for width in widths),
        item_shingles,
        ["shingle"],
        "left_semi",
    )
    candidate_shingles = join_skewed(candidates, item_shingles, ["item"], "inner")
    join_keys = [*DOCUMENT_KEY, "shingle"]
    shared_shingles = join_skewed(
        candidate_shingles,
        doc_shingles.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return shared_shingles.groupBy(*DOCUMENT_KEY, "item", "item_id", "size").agg(
        count("*").alias("n_shared")
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    num_files = min(
        estimate_size_bytes(benchmark) // BENCHMARK_BYTES_PER_FILE + 1, 2**31 - 1
    )
    item_shingles = stored(
        _item_shingles(benchmark, shingle_words).coalesce(num_files), "item-shingles"
    )
    signatures = stored(
        _signatures(item_shingles, threshold).coalesce(num_files), "item-signatures"
    )
    ceilings_by_width = _size_class_ceilings(signatures)
    if not ceilings_by_width:
        docs, ceilings_by_width = docs.where(lit(False)), {shingle_words: {1: 0}}

    sketches = union_by_name(
        _sketches(docs, width, ceilings, threshold)
        for width, ceilings in ceilings_by_width.items()
    )
    candidates = (
        sketches.join(broadcast_if_small(signatures), "min_hash")
        .groupBy(*DOCUMENT_KEY, "item", "hits_needed")
        .agg(count_distinct("min_hash").alias("hits"))
        .where("hits >= hits_needed")
        .select(*DOCUMENT_KEY, "item")
    )
    overlaps = _verify(
        docs,
        stored(candidates, "leak-candidates"),
        item_shingles,
        list(ceilings_by_width),
    )
    return overlaps.where(col("n_shared") >= _min_overlap(col("size"), threshold))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the ``(doc_id, item_id)`` pairs whose ``containment`` (``n_shared / n_shingles``) meets the threshold.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case, punctuation and line breaks. An
    item shorter than one shingle must match in full, and an item with no words never matches. Duplicate
    rows in either table count once; different texts with the same ID count separately, and null is a valid
    ID. Null or empty documents never match, long documents are not truncated, and the threshold is
    inclusive. Other columns are ignored. If either table is empty, the result is empty.
    """
    return _find_contained_items(docs, benchmark, threshold, shingle_words).select(
        "doc_id",
        "item_id",
        "n_shared",
        col("size").cast("long").alias("n_shingles"),
        (col("n_shared") / col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` finds a benchmark item."""
    contaminated_keys = _find_contained_items(
        docs, benchmark, threshold, shingle_words
    ).select(DOCUMENT_KEY)
    clean_docs, _ = join_findings(
        docs, stored(contaminated_keys, "leaks"), document_key(), "left_anti"
    )
    return clean_docs
