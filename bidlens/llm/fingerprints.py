"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The *lexicon* contains the terms whose inverse document frequency (IDF) is within a range, which excludes both
stop words and typos. A text's first signature is the hash of its sorted distinct lexicon terms, so it ignores
order, repetition and noise. Changing a single lexicon term changes that signature, so additional signatures hash
only the terms in random subsets of the lexicon: subsets that exclude the changed term still match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    lit,
    log,
    lower,
    md5,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from bidlens.llm.arrays import (
    lengths_to_offsets,
    run_length_encode,
    hash_segments,
    mix64,
    mix64_scalar,
)
from bidlens.llm.batches import list_array, make_text_udf, slice_texts
from bidlens.llm.shingles import Bags, shingle_bags
from bidlens.llm.shipping import ship_code
from bidlens.llm.tables import join_findings, stored, clean_text
from bidlens.scaling.joins import join_skewed

# Number of terms a task buffers before emitting partial counts.
_TERMS_PER_BATCH = 2_000_000


def _term_bags(texts: list[str]) -> Bags:
    return shingle_bags(texts, 1)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each word's hash as ``term`` and its document frequency as ``documents``."""

    def count_terms(term_arrays: list[np.ndarray]) -> pa.RecordBatch:
        unique_terms, doc_counts = run_length_encode(
            np.sort(np.concatenate(term_arrays))
        )
        return pa.record_batch(
            {"term": unique_terms.view(np.int64), "documents": doc_counts}
        )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                buffer.append(_term_bags(batch["text"][chunk].to_pylist()).shingles)
                if sum(map(len, buffer)) >= _TERMS_PER_BATCH:
                    yield count_terms(buffer)
                    buffer = []
        if buffer:
            yield count_terms(buffer)

    ship_code()
    counts = docs.select(clean_text().alias("text")).mapInArrow(
        count_partition_terms, "term long, documents long"
    )
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def build_idf_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(50_000),
    min_documents: int = 2,
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ln(total documents / document frequency), is within the given range.

    The lexicon size is bounded regardless of corpus size: at most exp(max_idf) times the number of terms in the
    average document. ``min_documents`` filters out typos when the corpus is too small for ``max_idf`` to do so.
    """
    idf = log(lit(docs.count()) / col("documents"))
    frequencies = document_frequencies(docs).where(col("documents") >= min_documents)
    return frequencies.select("term", idf.alias("idf")).where(
        col("idf").between(min_idf, max_idf)
    )


@dataclass(frozen=True)
class SubsetConfig:
    """Random subset settings. Each of the ``draws`` splits the lexicon into ``sizes`` subsets: 1/2, 1/4, 1/8, etc.

    Large subsets identify near-duplicates, and small ones estimate similarity for texts of any length. A text
    with fewer than ``min_terms`` lexicon terms falls back to all its terms, so unrelated short texts do not collide.
    """

    draws: int = 8
    sizes: int = 10
    min_terms: int = 5
    seed: int = 0

    def signatures(
        self,
        terms: np.ndarray,
        in_lexicon: np.ndarray,
        text_index: np.ndarray,
        n_texts: int,
    ) -> pa.Array:
        """Compute each text's signatures from its distinct terms. The input must be sorted by text, then term."""
        has_min_terms = (
            np.bincount(text_index[in_lexicon], minlength=n_texts) >= self.min_terms
        )
        term_mask = in_lexicon | ~has_min_terms[text_index]
        terms = terms[term_mask]
        text_index = text_index[term_mask]

        n_signatures = 1 + self.draws * self.sizes
        hashes = np.zeros(n_texts * n_signatures, np.uint64)
        indices, counts = run_length_encode(text_index * n_signatures)
        hashes[indices] = hash_segments(terms, counts)
        for draw in range(self.draws):
            bits = mix64(terms ^ mix64_scalar(self.seed * self.draws + draw + 1)) >> (
                65 - self.sizes
            )
            subset = (self.sizes - np.frexp(bits)[1]).astype(np.uint8)
            order = np.argsort(subset, kind="stable")
            indices, counts = run_length_encode(
                (text_index * n_signatures + draw * self.sizes + subset)[order]
            )
            hashes[indices] = hash_segments(terms[order], counts) >> 32
        return list_array(
            pa.array(hashes.view(np.int64), mask=hashes == 0),
            np.arange(n_texts + 1) * n_signatures,
        )


class IMatch:
    """Fingerprints texts against a fixed lexicon, such as one from ``build_idf_lexicon``.

    A lexicon of up to ``max_broadcast_terms`` terms is broadcast to avoid a shuffle. A larger one
    is joined to the document terms, with the same result.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        subsets: SubsetConfig = SubsetConfig(),
        max_broadcast_terms: int = 5_000_000,
    ):
        self._subsets = subsets
        self._lexicon = stored(lexicon.select("term"), "lexicon")
        self._shared = None
        if self._lexicon.count() <= max_broadcast_terms:
            terms = pd.Index(self._lexicon.toArrow()["term"].to_numpy().view(np.uint64))
            self._shared = lexicon.sparkSession.sparkContext.broadcast(terms)

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "signatures"
    ) -> DataFrame:
        """Add an array of signatures per text: 64 bits for the full lexicon, then 32 bits for each subset.

        A signature is null if the text has no term in the subset, so a null, empty or wordless text has
        only nulls. Identical texts get identical signatures, and no rows are dropped. Long texts are not truncated.
        Other columns are preserved, but an existing ``output_col`` is overwritten. Empty input gives empty output.
        """
        if self._shared is None:
            return self._fingerprint_by_join(docs, text_col, output_col)
        broadcast_lexicon = self._shared
        subsets = self._subsets

        def compute_signatures(texts: list[str]) -> pa.Array:
            terms = _term_bags(texts)
            in_lexicon = broadcast_lexicon.value.get_indexer(terms.shingles) >= 0
            return subsets.signatures(
                terms.shingles, in_lexicon, terms.bag_index, len(texts)
            )

        return docs.withColumn(
            output_col,
            make_text_udf(compute_signatures, "array<long>")(clean_text(text_col)),
        )

    def _fingerprint_by_join(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        subsets = self._subsets

        def extract_terms(texts: list[str]) -> pa.Array:
            terms = _term_bags(texts)
            counts = np.bincount(terms.bag_index, minlength=len(texts))
            return list_array(terms.shingles.view(np.int64), lengths_to_offsets(counts))

        @arrow_udf("array<long>")
        def signatures_udf(term_lists: pa.Array) -> pa.Array:
            terms, in_lexicon = (
                field.to_numpy(zero_copy_only=False)
                for field in term_lists.flatten().flatten()
            )
            text_index = term_lists.value_parent_indices().to_numpy()
            return subsets.signatures(
                terms.view(np.uint64), in_lexicon, text_index, len(term_lists)
            )

        digest = md5(clean_text(text_col))
        term_array = make_text_udf(extract_terms, "array<long>")(clean_text(text_col))
        terms = docs.select(
            digest.alias("digest"), explode_outer(term_array).alias("term")
        )
        flagged_terms = join_skewed(
            terms, self._lexicon.withColumn("known", lit(True)), ["term"]
        )
        term = when(
            isnotnull("term"), struct("term", isnotnull("known").alias("in_lexicon"))
        )
        signatures = flagged_terms.groupBy("digest").agg(
            signatures_udf(sort_array(collect_set(term))).alias("signatures")
        )
        joined, findings = join_findings(
            docs, stored(signatures, "signatures"), {"digest": digest}
        )
        return joined.withColumn(output_col, findings["signatures"]).drop(findings)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' lexicon terms from their signature arrays.

        At similarity J, a draw has log2(1 / (1 - J)) matching subsets on average. Identical arrays give 1.
        """
        n_matches = size(
            F.filter(
                zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
            )
        )
        return when(left == right, 1.0).otherwise(
            1 - F.pow(2, -n_matches / self._subsets.draws)
        )


def format_fingerprint(signatures: Column) -> Column:
    """Format a signature array as a dash-separated hexadecimal string."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), "-", "")
    )
