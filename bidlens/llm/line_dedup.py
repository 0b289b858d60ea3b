"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A run is *long* if it meets the line or character threshold, and a *window* is the shortest long run that
starts at a given line. The minimum line hash in each window is a fingerprint. Two copies of a long run contain
the same window, so they are guaranteed to share a fingerprint, and only fingerprints need to be joined.

There is no pairwise self-join on positions, since one line may appear in a third of all documents. Instead, each
match is extended independently in both directions, and identical extensions are grouped to find the earliest.
Extensions can be capped at the window length, because the next fingerprint covers the rest of a longer run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    col,
    collect_set,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from bidlens.llm.expressions import let
from bidlens.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    select_keyed_texts,
    stored,
    clean_text,
)
from bidlens.scaling.joins import join_skewed


@dataclass(frozen=True)
class LongRun:
    """The minimum number of ``lines`` or ``characters`` for a run to be deduplicated. Either is sufficient."""

    lines: int = 3
    characters: int = 200

    def holds_for(self, run: Column) -> Column:
        """Return whether an array of hashed lines meets the threshold."""
        n_chars = aggregate(run["length"], lit(0), lambda acc, length: acc + length)
        return (F.size(run) >= self.lines) | (n_chars >= self.characters)


def _hashed_lines(text: Column) -> Column:
    """Return the ``number``, ``hash`` and ``length`` of each non-blank line after trimming whitespace."""
    normalised = replace(replace(text, lit("\r"), lit(" ")), lit("\t"), lit(" "))

    def to_line_struct(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("length"),
        )

    lines = transform(split(normalised, "\n"), lambda line: trim(line))
    return F.filter(transform(lines, to_line_struct), lambda line: line["length"] > 0)


def winnow(docs: DataFrame, long_run: LongRun = LongRun()) -> DataFrame:
    """Return one row per selected ``fingerprint``, with context lines (``around``) and its position (``centre``)."""
    lines, width = col("lines"), long_run.lines

    def get_window_hashes(_: Column, offset: Column) -> Column:
        runs = transform(
            sequence(lit(1), lit(width)), lambda size: F.slice(lines, offset + 1, size)
        )
        return get(F.filter(runs, long_run.holds_for), 0)["hash"]

    def find_min_position(window: Column, offset: Column) -> Column:
        return offset + array_position(window, array_min(window)).cast("int")

    def with_context(position: Column) -> Column:
        start = greatest(position - width + 1, lit(1))
        return struct(
            element_at(lines, position)["hash"].alias("fingerprint"),
            F.slice(lines, start, position + width - start).alias("around"),
            (position - start + 1).alias("centre"),
        )

    positions = array_distinct(
        array_compact(transform(transform(lines, get_window_hashes), find_min_position))
    )
    hashed_docs = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _hashed_lines(col("text")).alias("lines")
    )
    return hashed_docs.select(*DOCUMENT_KEY, inline(transform(positions, with_context)))


def _extend_matches(matches: DataFrame, long_run: LongRun) -> DataFrame:
    """Extend each match left and right, returning every long ``run`` with its ``place`` and line ``numbers``."""
    left = col("left")
    right = col("right")
    centre = col("centre")
    max_right = least(F.size("around"), left + long_run.lines - 1)
    runs = (
        matches.withColumn("left", explode(sequence(lit(1), centre)))
        .withColumn("right", explode(sequence(centre, max_right)))
        .withColumn("lines", F.slice("around", left, right - left + 1))
        .where(long_run.holds_for(col("lines")))
    )
    sort_key = struct(
        isnull("doc_id").alias("has_no_id"),
        *DOCUMENT_KEY,
        col("lines")[0]["number"].alias("line")
    )
    run_hash = xxhash64("lines.hash").alias("run")
    return runs.select(
        "fingerprint",
        run_hash,
        sort_key.alias("place"),
        col("lines.number").alias("numbers"),
    )


def find_repeated_lines(docs: DataFrame, long_run: LongRun = LongRun()) -> DataFrame:
    """Return the sorted, 0-based ``line_numbers`` of previously seen long runs for each document that has any."""
    fingerprints = stored(winnow(docs, long_run), "line-fingerprints")
    duplicates = fingerprints.groupBy("fingerprint").count().where("count > 1")
    runs = stored(
        _extend_matches(
            join_skewed(fingerprints, duplicates, ["fingerprint"], "left_semi"),
            long_run,
        ),
        "line-runs",
    )

    run_keys = ["fingerprint", "run"]
    first_occurrences = runs.groupBy(run_keys).agg(F.min("place").alias("earliest"))
    duplicate_runs = join_skewed(runs, first_occurrences, run_keys, "inner").where(
        "place > earliest"
    )
    duplicate_lines = duplicate_runs.select(
        "place.doc_id", "place.text_hash", explode("numbers").alias("number")
    )
    return duplicate_lines.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set("number")).alias("line_numbers")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)


def drop_repeated_runs(
    docs: DataFrame, long_run: LongRun = LongRun(), count_as: str = "n_lines_removed"
) -> DataFrame:
    """Remove duplicate long runs of lines from each ``text``, and add a column counting the removed lines.

    Occurrences are ordered by ``doc_id``, then by position in the text, and the first occurrence of every
    line is kept. Lines are trimmed before comparison. Blank lines do not break a run and are not removed.
    Different texts with the same id are ordered by hash, and duplicate rows all get the same result. No rows
    are dropped, and a text with nothing to remove is unchanged, even if null. Null ids sort last, and very
    long texts get no special handling. Other columns are preserved, but an existing ``count_as`` column is
    overwritten. Empty input gives empty output.
    """
    joined, findings = join_findings(
        docs,
        stored(find_repeated_lines(docs, long_run), "repeated-lines"),
        document_key(),
    )
    line_numbers = findings["line_numbers"]
    text = when(line_numbers.isNull(), col("text")).otherwise(
        _remove_lines(clean_text(), line_numbers)
    )
    n_removed = zeroifnull(array_size(line_numbers)).cast("long")
    return joined.withColumns({"text": text, count_as: n_removed}).drop(findings)
