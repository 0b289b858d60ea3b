"""Cluster near duplicates with BagMinHash LSH, verified by the exact weighted Jaccard similarity of their shingles.

Texts whose signatures match in a band share a *bucket*. A bucket may hold a third of the corpus, so its pairs are
never enumerated. Instead:

1. Identical texts are deduplicated.
2. Each text in a shared bucket joins the *candidate group* of the most central nearby text, the anchor. A group is
   verified in blocks of bounded size that each include the anchor. This fully resolves a small group,
   and handles any number of true duplicates in linear time.
3. In a large group, a text with too many exclusive shingles provably has no link in that group, and is pruned.
4. A group may contain *non-anchor* classes, such as the copies of another version of the anchor. Their per-block
   representatives are merged in rounds, and shingles exclusive to one large class rule out links to the others.
5. Blocks that still share a bucket and are not known to be in the same class are verified pairwise, so no
   candidate is skipped.

Each block returns only a spanning forest of its links, and the duplicate classes are the connected components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from bidlens.llm.arrays import lengths_to_offsets, hash_segments
from bidlens.llm.bag_minhash import signatures, pairwise_weighted_jaccard
from bidlens.llm.batches import list_array, struct_array, make_text_udf
from bidlens.llm.shingles import shingle_bags
from bidlens.llm.tables import (
    broadcast_if_small,
    join_findings,
    stored,
    clean_text,
    temp_column_name,
)
from bidlens.scaling.graph import connected_components
from bidlens.scaling.joins import join_skewed

# Approximate cap on the number of texts in a block, however short they are.
MAX_TEXTS_PER_BLOCK = 512

# Maximum number of hops through shared buckets from a text to its anchor.
ANCHOR_HOPS = 2

# Each merge round divides a class's representatives by the texts per block. The last step verifies any left unmerged.
TOURNAMENT_HEATS = 4

_MEMBER_COLUMNS = ["anchor", "text_id", "size", "leader"]


@dataclass(frozen=True)
class Resemblance:
    """Similarity settings. Texts are linked if the weighted Jaccard similarity of their shingles reaches ``threshold``.

    With the default bands, the LSH false negative rate is 1 in 57,000 at similarity 0.8, and 1 in 25 million
    at 0.85. ``block_shingles`` bounds the memory used for verification.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    rows_per_band: int = 6
    block_shingles: int = 250_000


def _text_id() -> Column:
    return unhex(md5(clean_text()))


def _sketches(docs: DataFrame, rule: Resemblance) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id``, shingle bag ``size`` and LSH ``buckets``."""

    def compute_sketches(texts: list[str]) -> pa.Array:
        bags = shingle_bags(texts, rule.shingle_words)
        hashes = signatures(bags, rule.bands * rule.rows_per_band)[
            bags.sizes > 0
        ].ravel()
        buckets = hash_segments(
            hashes, np.full(len(hashes) // rule.rows_per_band, rule.rows_per_band)
        ).view(np.int64)
        return struct_array(
            size=bags.sizes,
            buckets=list_array(
                buckets, lengths_to_offsets((bags.sizes > 0) * rule.bands)
            ),
        )

    sketch_col = make_text_udf(compute_sketches, "size long, buckets array<long>")(
        clean_text()
    )
    return docs.select(
        "doc_id", _text_id().alias("text_id"), sketch_col.alias("sketch")
    ).select("doc_id", "text_id", "sketch.*")


def _explode_buckets(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", explode("buckets")).drop("buckets")


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each distinct text that shares a bucket, with its ``size``, shared ``buckets`` and ``anchor``."""
    members = _explode_buckets(sketches.drop("doc_id").dropDuplicates(["text_id"]))
    shared_buckets = stored(
        members.groupBy("bucket").count().where("count > 1"), "shared-buckets"
    )
    buckets = collect_list("bucket").alias("buckets")
    texts = (
        join_skewed(members, broadcast_if_small(shared_buckets), ["bucket"], "inner")
        .groupBy("text_id", "size")
        .agg(
            buckets, struct(F.sum("count").alias("centrality"), "text_id").alias("best")
        )
    )
    for _ in range(ANCHOR_HOPS):
        members = _explode_buckets(stored(texts, "central-texts"))
        best_per_bucket = members.groupBy("bucket").agg(F.max("best").alias("offer"))
        anchor_candidates = join_skewed(
            members.drop("best"), best_per_bucket, ["bucket"], "inner"
        )
        texts = anchor_candidates.groupBy("text_id", "size").agg(
            buckets, F.max("offer").alias("best")
        )
    return texts.withColumn("anchor", col("best.text_id")).drop("best")


def _assign_blocks(texts: DataFrame, group: list[str], rule: Resemblance) -> DataFrame:
    """Hash-partition each group into as many ``blocks`` as its text sizes require, and add each text's ``block``."""
    load = least(
        greatest("size", lit(rule.block_shingles // MAX_TEXTS_PER_BLOCK)),
        lit(rule.block_shingles),
    )
    counts = (
        texts.groupBy(group)
        .agg(ceil(F.sum(load) / rule.block_shingles).alias("blocks"))
        .where("blocks > 1")
    )
    with_counts = join_skewed(
        texts, broadcast_if_small(stored(counts, "block-counts")), group
    ).fillna({"blocks": 1})
    return with_counts.withColumn("block", pmod(xxhash64("text_id"), col("blocks")))


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify(seats: DataFrame, texts: DataFrame, rule: Resemblance) -> DataFrame:
    """Compare the texts in each ``tile`` and link each ``text_id`` to its class representative (``leader``) there."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_anchor", "descending"), ("text_id", "ascending")])
        bags = shingle_bags(tile["text"].to_pylist(), rule.shingle_words)
        roots = _component_roots(pairwise_weighted_jaccard(bags) >= rule.threshold)
        ids = tile["text_id"]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"text_id": ids.take(non_roots), "leader": ids.take(roots[non_roots])}
        )

    tiles = join_skewed(seats, texts, ["text_id"], "inner").groupBy("tile")
    return stored(
        tiles.applyInArrow(build_spanning_forest, "text_id binary, leader binary"),
        "verified-links",
    )


def _assign_group_tiles(groups: DataFrame) -> DataFrame:
    """Assign one tile to each block of a candidate group, replicating the anchor to every tile."""
    tile = xxhash64("anchor", "block").alias("tile")
    non_anchors = groups.where("text_id != anchor")
    anchors = non_anchors.select(
        tile, col("anchor").alias("text_id"), lit(True).alias("is_anchor")
    ).distinct()
    return anchors.union(non_anchors.select(tile, "text_id", lit(False)))


def _with_shingles(
    members: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Explode each member into one row per distinct ``shingle`` of its text, with that shingle's ``weight``."""

    def list_shingles(batch: list[str]) -> pa.Array:
        bags = shingle_bags(batch, rule.shingle_words)
        weighted_shingles = struct_array(
            shingle=bags.shingles.view(np.int64), weight=bags.weights
        )
        return list_array(
            weighted_shingles,
            lengths_to_offsets(np.bincount(bags.bag_index, minlength=len(batch))),
        )

    shingles_col = make_text_udf(
        list_shingles, "array<struct<shingle: long, weight: long>>"
    )(col("text"))
    return join_skewed(members, texts, ["text_id"], "inner").select(
        *members.columns, inline(shingles_col)
    )


def _count_text_exclusive_shingles(
    members: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Count the shingles exclusive to each ``text_id`` within its group as ``own``. Texts with none are omitted."""
    return (
        _with_shingles(members.select("anchor", "text_id"), texts, rule)
        .groupBy("anchor", "shingle")
        .agg(
            count("*").alias("holders"),
            first("text_id").alias("text_id"),
            first("weight").alias("weight"),
        )
        .where("holders = 1")
        .groupBy("text_id")
        .agg(F.sum("weight").alias("own"))
    )


def _count_class_exclusive_shingles(
    members: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Count each text's shingles that are exclusive to its class (``leader``) within its group as ``own``."""
    labelled = members.select("anchor", "text_id", xxhash64("leader").alias("side"))
    shingles = _with_shingles(labelled, texts, rule)
    join_keys = ["anchor", "shingle"]
    common = (
        shingles.groupBy(join_keys)
        .agg(expr("min(side) != max(side) AS is_common"))
        .where("is_common")
    )
    exclusive = join_skewed(
        shingles,
        broadcast_if_small(stored(common, "common-shingles")),
        join_keys,
        "left_anti",
    )
    return exclusive.groupBy("text_id").agg(F.sum("weight").alias("own"))


def _with_may_link(
    members: DataFrame, exclusive_counts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Add ``may_link``: whether a member could link to a text in its group that has none of its exclusive shingles.

    Their overlap is at most the member's non-exclusive shingles, which gives an upper bound on the size of any
    text it links to. The smaller of two linked texts is always within its own bound.
    """
    size, bound = col("size"), col("bound")
    overlap = size - zeroifnull("own")
    with_bounds = join_skewed(members, exclusive_counts, ["text_id"]).withColumn(
        "bound", ceil(overlap / rule.threshold) + overlap - size
    )
    with_bounds = stored(with_bounds, "size-bounds")
    min_sizes = (
        with_bounds.where(size <= bound)
        .groupBy("anchor")
        .agg(F.min(size).alias("smallest"))
    )
    may_link = coalesce((bound >= col("smallest")) & (bound >= overlap), lit(False))
    return join_skewed(with_bounds, min_sizes, ["anchor"]).select(
        *members.columns, may_link.alias("may_link")
    )


def _non_anchor_classes(
    large_groups: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Return the texts of large groups that are linked, but not to the anchor, with their class's ``leader``."""
    pairs = large_groups.where("leader != anchor AND leader != text_id")
    linked_ids = pairs.select(explode(array("text_id", "leader")).alias("text_id"))
    members = stored(
        join_skewed(
            large_groups.select(_MEMBER_COLUMNS), linked_ids, ["text_id"], "left_semi"
        ),
        "rivals",
    )
    for _ in range(0 if members.isEmpty() else TOURNAMENT_HEATS):
        roots = stored(
            _assign_blocks(members.where("text_id = leader"), ["anchor"], rule),
            "leaders",
        )
        tile_assignments = roots.selectExpr(
            "xxhash64(anchor, block) AS tile", "text_id", "false AS is_anchor"
        )
        root_links = _verify(broadcast_if_small(tile_assignments), texts, rule).toDF(
            "leader", "winner"
        )
        merged = join_skewed(members, root_links, ["leader"]).withColumn(
            "leader", coalesce("winner", "leader")
        )
        members = stored(merged.select(_MEMBER_COLUMNS), "rivals")
        if roots.where("blocks > 1").isEmpty() or root_links.isEmpty():
            break
    return members


def _isolated_class_members(
    large_groups: DataFrame, rivals: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Return each ``text_id`` in a multi-block class that cannot link to another such class or the anchor's class."""
    large_classes = (
        _assign_blocks(rivals, ["leader"], rule)
        .where("blocks > 1")
        .select(_MEMBER_COLUMNS)
    )
    if large_classes.isEmpty():
        return large_classes.select("text_id")
    anchor_classes = join_skewed(
        large_groups.where("leader = anchor"),
        large_classes.select("anchor").distinct(),
        ["anchor"],
        "left_semi",
    )
    members = stored(
        large_classes.union(anchor_classes.select(_MEMBER_COLUMNS)), "large-classes"
    )
    return (
        _with_may_link(
            members, _count_class_exclusive_shingles(members, texts, rule), rule
        )
        .where("NOT may_link")
        .select("text_id")
    )


def _with_link_status(
    large_groups: DataFrame, rivals: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Add each text's link status within its large group as ``standing``.

    Two ``settled`` texts are either known to be in the same class or cannot be linked. A ``closed`` text has no
    links within its group, and an ``open`` one may still have some.
    """
    isolated = _isolated_class_members(large_groups, rivals, texts, rule).withColumn(
        "is_settled", lit(True)
    )
    flagged = join_skewed(
        _with_may_link(
            large_groups,
            _count_text_exclusive_shingles(large_groups, texts, rule),
            rule,
        ),
        isolated,
        ["text_id"],
    )
    status = when(expr("leader = anchor OR is_settled"), "settled").when(
        col("may_link"), "open"
    )
    return flagged.select(
        *large_groups.drop("leader").columns,
        status.otherwise("closed").alias("standing"),
    )


def _assign_remaining_tiles(link_statuses: DataFrame, rule: Resemblance) -> DataFrame:
    """Assign a tile to each pair of blocks that may still be linked, holding their texts that share a bucket.

    Blocks are reassigned within each partition by group and link status. Partitions are paired before their
    blocks are, so a ``settled`` partition is never self-joined, however large it is.
    """
    members = _explode_buckets(
        _assign_blocks(
            link_statuses.drop("blocks", "block"), ["anchor", "standing"], rule
        )
    )
    other_keys = ["bucket", "other_anchor", "other_standing"]
    bucket_blocks = (
        members.select("bucket", "anchor", "standing", "block")
        .distinct()
        .toDF(*other_keys, "other_block")
    )
    bucket_blocks = stored(bucket_blocks, "blocks-by-bucket")

    status_pair = "(standing, other_standing)"
    may_link = f"anchor != other_anchor OR ('open' IN {status_pair} AND 'closed' NOT IN {status_pair})"
    partition_pairs = join_skewed(
        members, bucket_blocks.select(other_keys).distinct(), ["bucket"], "inner"
    ).where(may_link)
    block_pairs = join_skewed(partition_pairs, bucket_blocks, other_keys, "inner")
    block_id = xxhash64("anchor", "standing", "block")
    other_block_id = xxhash64(*other_keys[1:], "other_block")
    tile_assignments = block_pairs.select(
        xxhash64(sort_array(array(block_id, other_block_id))).alias("tile"), "text_id"
    )
    return tile_assignments.distinct().withColumn("is_anchor", lit(False))


def _components(docs: DataFrame, rule: Resemblance) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id`` and connected ``component`` of linked texts."""
    sketches = stored(_sketches(docs, rule), "bag-sketches")
    groups = stored(_candidate_groups(sketches), "families")
    candidate_docs, _ = join_findings(
        docs, groups.select("text_id"), {"text_id": _text_id()}, "left_semi"
    )
    texts = candidate_docs.select(
        _text_id().alias("text_id"), clean_text().alias("text")
    )
    texts = stored(texts.dropDuplicates(["text_id"]), "suspect-texts")

    groups = _assign_blocks(groups, ["anchor"], rule)
    links = _verify(_assign_group_tiles(groups), texts, rule)
    large_groups = join_skewed(groups.where("blocks > 1"), links, ["text_id"])
    large_groups = stored(
        large_groups.withColumn("leader", coalesce("leader", "text_id")),
        "large-families",
    )
    non_anchor_members = _non_anchor_classes(large_groups, texts, rule)
    small_groups = groups.where("blocks = 1").withColumn("standing", lit("closed"))
    tile_assignments = _assign_remaining_tiles(
        small_groups.unionByName(
            _with_link_status(large_groups, non_anchor_members, texts, rule)
        ),
        rule,
    )
    links = links.union(non_anchor_members.select("text_id", "leader")).union(
        _verify(tile_assignments, texts, rule)
    )

    components = stored(connected_components(links), "text-components").toDF(
        "text_id", "component"
    )
    doc_components = join_skewed(
        sketches.select("doc_id", "text_id"),
        broadcast_if_small(components),
        ["text_id"],
    )
    return doc_components.withColumn("component", coalesce("component", "text_id"))


def _with_class_stats(doc_components: DataFrame) -> DataFrame:
    """Add the ``class_size`` of each row's component and its ``first`` row, ordered by ``doc_id`` and ``text_id``."""
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_id")
    stats = doc_components.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    return join_skewed(doc_components, stats, ["component"], "inner")


def duplicate_classes(docs: DataFrame, rule: Resemblance = Resemblance()) -> DataFrame:
    """Return each row's ``doc_id`` with its duplicate class's smallest id (``class_id``) and row count (``class_size``).

    A class contains texts that are identical or transitively linked. A text shorter than a shingle counts as
    one shingle; a text without words is grouped only with its exact duplicates. ``class_id`` is null only if
    no row in the class has an id. Null text is treated as empty, long texts are not truncated, and the
    threshold is inclusive. Duplicate rows are each counted and returned. Other columns are ignored, and
    empty input gives empty output.
    """
    return _with_class_stats(_components(docs, rule)).select(
        "doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Deduplicate each of the ``duplicate_classes`` to exactly one row, the one with the smallest ``doc_id``.

    Ties are broken by the smallest text digest, then by the other columns serialized as JSON.
    All columns pass through, regardless of their names.
    """
    duplicates = (
        _with_class_stats(_components(docs, rule))
        .where("class_size > 1")
        .groupBy(
            "doc_id",
            "text_id",
            expr("doc_id <=> first.doc_id AND text_id = first.text_id").alias(
                "is_first"
            ),
        )
        .count()
        .where("NOT is_first OR count > 1")
    )
    join_keys = {"doc_id": col("doc_id"), "text_id": _text_id()}
    duplicates = stored(duplicates, "duplicates")
    unique_docs, _ = join_findings(docs, duplicates, join_keys, "left_anti")
    if duplicates.where("is_first").isEmpty():
        return unique_docs

    # Spark applies this window's group limit before the shuffle, so each task sends only its first row per group.
    tied_docs, _ = join_findings(
        docs, duplicates.where("is_first"), join_keys, "left_semi"
    )
    rank_col = temp_column_name()
    window = Window.partitionBy(_text_id()).orderBy(to_json(struct("*")))
    first_rows = (
        tied_docs.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique_docs.union(first_rows)
