"""Detect changed bids by diffing two snapshots, for sources without change data capture."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from bidlens.functions.labels import first_match
from bidlens.plans.extract import SNAPSHOT_TABLES, Snapshot
from bidlens.scaling.joins import join_skewed, broadcast_if_small, union_by_name
from bidlens.session import run_concurrently
from bidlens.sources.schemas import BID
from bidlens.sources.scratch import materialize
from bidlens.sources.store import TableStore

CHANGED_BIDS = "changed_bids"


def _row_hash(columns: list[str]) -> list[Column]:
    """Return a 128-bit row hash as four 32-bit parts, small enough to sum without overflow."""
    # Spark's hash skips nulls, so without null flags it would miss a value that moves to a null column.
    hash_inputs = [*columns, *map(isnull, columns)]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in range(2)]
    return [
        shiftright(part, 32)
        for hash64 in hashes
        for part in (hash64, shiftleft(hash64, 32))
    ]


def _compare_row_counts(older: DataFrame, newer: DataFrame, table: str) -> DataFrame:
    """Return old and new row counts, tagged by bid, whose differences give the rows added and removed.

    A bid yields a single pair of counts if it exists on only one side, or if its row count and hash sums match.
    Only the remaining bids' rows are shuffled, yielding a pair per distinct row. Grouping by all columns avoids bid skew.
    """
    combined = union_by_name(
        [
            older.withColumn("_is_new", lit(False)),
            newer.withColumn("_is_new", lit(True)),
        ]
    )
    columns = combined.drop("_is_new").columns
    count_exprs = count_if(~col("_is_new")).alias("_older"), count_if("_is_new").alias(
        "_newer"
    )
    hash_columns = {
        f"_hash_{index}": part for index, part in enumerate(_row_hash(columns))
    }
    hashes_match = " AND ".join(
        f"sum(if(_is_new, {name}, -{name})) = 0" for name in hash_columns
    )
    bid_counts = (
        combined.withColumns(hash_columns)
        .groupBy(BID)
        .agg(*count_exprs, expr(hashes_match).alias("_same"))
        .selectExpr(
            BID,
            "_older",
            "_newer",
            "least(_older, _newer) = 0 OR (_older = _newer AND _same) AS _is_settled",
        )
    )
    bid_counts = materialize(bid_counts, "bid-rows")
    modified_bids = materialize(
        bid_counts.where("NOT _is_settled").select(BID), "altered-bids"
    )
    row_counts = (
        join_skewed(combined, broadcast_if_small(modified_bids), [BID], "left_semi")
        .groupBy(columns)
        .agg(*count_exprs)
    )
    return union_by_name([bid_counts.where("_is_settled"), row_counts]).select(
        BID, lit(table).alias("_table"), "_older", "_newer"
    )


def detect_changed_bids(older: Snapshot, newer: Snapshot) -> DataFrame:
    """Return each new, changed or removed bid, with its added and removed row counts and the tables that differ.

    Tables are compared as multisets over all columns, so an updated row counts as one removed and one added.
    """
    old_tables = older.restore()
    new_tables = newer.restore()
    comparisons = [
        partial(_compare_row_counts, old_tables[name], new_tables[name], name)
        for name in SNAPSHOT_TABLES
    ]
    count_delta = col("_newer") - col("_older")
    changed_table_exprs = [
        when(bool_or((col("_table") == name) & (count_delta != 0)), name)
        for name in SNAPSHOT_TABLES
    ]
    return (
        union_by_name(run_concurrently(old_tables.spark, comparisons))
        .groupBy(BID)
        .agg(
            first_match(
                {"new": F.sum("_older") == 0, "removed": F.sum("_newer") == 0},
                "changed",
            ).alias("change"),
            F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
            array_join(sort_array(array(*changed_table_exprs)), ",").alias(
                "changed_tables"
            ),
        )
        .where("rows_added + rows_removed > 0")
    )


def write_changed_bids(
    older: Snapshot, newer: Snapshot, store: TableStore
) -> DataFrame:
    """Write the output of ``detect_changed_bids``, for use as the bid list of a refresh, upsert or run."""
    return store.save(CHANGED_BIDS, detect_changed_bids(older, newer))
