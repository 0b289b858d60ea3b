"""A splittable CSV reader that parses files of any size in parallel, even with multiline values.

Spark's built-in reader processes a multiline file in a single task. Here, tasks read physical lines instead.
A line break ends a record if and only if an even number of quotes precedes it, so per-split quote counts determine
whether each split starts inside a quoted value. The dialect is RFC 4180 in UTF-8, with LF or CRLF line endings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from bidlens.scaling.joins import broadcast_if_small, union_by_name
from bidlens.sources.scratch import materialize

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,\n]*+),'

# Candidate types for schema inference, narrowest first. Codes with leading zeros, such as 007, remain strings.
_TYPE_PATTERNS = {
    "int": "-?(0|[1-9][0-9]*)",
    "bigint": "-?(0|[1-9][0-9]*)",
    "double": r"-?(0|[1-9][0-9]{0,14})?(\.[0-9]*)?([eE][-+]?[0-9]+)?",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
}

# Common formats of each type that are known to be valid without attempting a cast.
_SAFE_DATE_PATTERN = r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
_SAFE_TYPE_PATTERNS = {
    "int": r"-?(?:0|[1-9]\d{0,8})",
    "bigint": r"-?(?:0|[1-9]\d{0,17})",
    "double": r"-?(?:0|[1-9]\d{0,14})(?:\.\d+)?(?:[eE][-+]?\d\d?)?",
    "boolean": "(?i:true|false)",
    "date": _SAFE_DATE_PATTERN,
    "timestamp_ntz": _SAFE_DATE_PATTERN
    + r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?",
    "string": r'"(?:[^"]++|"")*+"|[^,"\n]+',
}

# Number of rows sampled to infer each column's type, which is then validated against all rows.
INFERENCE_SAMPLE_ROWS = 1000


def _merge_record_fragments(
    fragments: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Append each fragment that starts inside a quoted value to the previous one, within ``partition_cols``."""
    window = Window.partitionBy(*partition_cols).orderBy("split", "line")
    return (
        fragments.withColumn("record", count_if("opens").over(window))
        .groupBy(*partition_cols, "record")
        .agg(
            sort_array(
                collect_list(
                    struct("split", "line", "text", "opens", "closes", "is_header")
                )
            ).alias("p")
        )
        .selectExpr(
            "file",
            *[
                f"p[0].{name} AS {name}"
                for name in ("split", "line", "opens", "is_header")
            ],
            "element_at(p, -1).closes AS closes",
            "array_join(p.text, '\\n') AS text",
        )
    )


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's raw ``text`` and an ``is_header`` flag, skipping empty lines."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )
    lines = materialize(lines, "csv-lines")
    split_keys = ["file", "split"]
    splits = lines.groupBy(split_keys).agg(
        F.sum("flips").alias("split_flips"), F.min("line").alias("first_line")
    )
    prior_quote_toggles = F.sum("split_flips").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("split_flips")
    splits = materialize(
        splits.withColumn("carried", prior_quote_toggles % 2), "csv-splits"
    )
    is_header = expr("split = 0 AND line = first_line")
    lines = lines.join(broadcast_if_small(splits), split_keys).withColumn(
        "is_header", is_header
    )

    # In a split without multiline values, every line is a complete record, so no shuffle is needed.
    has_only_complete_lines = expr("split_flips = 0 AND carried = 0")
    record_dfs = [lines.where(has_only_complete_lines)]
    if not splits.where(~has_only_complete_lines).isEmpty():
        quote_toggles = col("carried") + F.sum("flips").over(
            Window.partitionBy(split_keys).orderBy("line")
        )
        boundary_flags = {
            "opens": (quote_toggles - col("flips")) % 2 == 0,
            "closes": quote_toggles % 2 == 0,
        }
        fragments = materialize(
            _merge_record_fragments(
                lines.where(~has_only_complete_lines).withColumns(boundary_flags),
                split_keys,
            ),
            "csv-records",
        )
        # At most two incomplete fragments per split remain to be merged across splits.
        record_dfs += [
            fragments.where("opens AND closes"),
            _merge_record_fragments(
                fragments.where("NOT (opens AND closes)"), ["file"]
            ),
        ]
    text = expr("if(endswith(text, '\\r'), left(text, length(text) - 1), text) AS text")
    return union_by_name(df.select(text, "is_header") for df in record_dfs).where(
        "text != ''"
    )


def _split_fields(
    records: DataFrame, path: str, num_columns: int | None = None
) -> DataFrame:
    """Split each record into raw ``fields``, raising an error on misplaced quotes or an unexpected field count."""
    is_unquoted = col("is_bare")
    fields = col("found")
    regex_fields = regexp_extract_all(concat("text", lit(",")), lit(_FIELD_PATTERN))
    is_fully_parsed = is_unquoted | (array_join(fields, ",") == col("text"))
    is_valid = is_fully_parsed & (
        size(fields) == num_columns if num_columns else lit(True)
    )
    error_message = concat(
        lit(f"{path} has a malformed record: "), substring("text", 1, 200)
    )
    return (
        records.withColumn(
            "is_bare", ~col("text").contains('"') & is_valid_utf8("text")
        )
        .withColumn(
            "found", when(is_unquoted, split("text", ",")).otherwise(regex_fields)
        )
        .select(
            when(is_valid, fields).otherwise(raise_error(error_message)).alias("fields")
        )
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _rows(records: DataFrame, path: str, num_columns: int) -> DataFrame:
    """Parse records into string columns named by position (``c0``, ``c1``, ...)."""
    columns = [
        _unquote(col("fields")[position]).alias(f"c{position}")
        for position in range(num_columns)
    ]
    return _split_fields(records, path, num_columns).select(columns)


def _all_match_type(col_name: str, data_type: str) -> Column:
    """Build an aggregate that checks whether all non-empty values match ``data_type``; null if there are none."""
    matches_type = (
        col(col_name).rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z")
        & col(col_name).try_cast(data_type).isNotNull()
    )
    return bool_and(when(col(col_name) != "", matches_type))


def _find_narrowest_types(df: DataFrame) -> dict[str, str]:
    """Return the narrowest type for each non-empty column by testing every value against every candidate type."""
    values_df = df.select(
        posexplode(array(*df.columns)).alias("position", "value")
    ).where("value != ''")
    narrowest_type = coalesce(
        *[
            when(_all_match_type("value", data_type), data_type)
            for data_type in _TYPE_PATTERNS
        ],
        lit("string"),
    )
    return {
        df.columns[position]: data_type
        for position, data_type in values_df.groupBy("position")
        .agg(narrowest_type)
        .collect()
    }


def _infer_column_types(records: DataFrame, path: str, num_columns: int) -> list[str]:
    """Infer the narrowest type for each column, falling back to string if no type fits or the column is empty.

    A type that fails on a sample also fails on the full data, so only the types inferred from the sample are
    validated against all records: first with a single regex, then value by value for records that do not match.
    Only columns that fail validation or are empty in the sample have all their values tested against all types.
    """
    parsed_df = _rows(records, path, num_columns)
    inferred_types = _find_narrowest_types(parsed_df.limit(INFERENCE_SAMPLE_ROWS))
    record_pattern = ",".join(
        f"(?>{_SAFE_TYPE_PATTERNS[inferred_types.get(name, 'string')]}|)"
        for name in parsed_df.columns
    )
    matches_pattern = col("text").rlike(rf"\A{record_pattern}\z") & is_valid_utf8(
        "text"
    )
    type_checks = [
        _all_match_type(name, data_type).alias(name)
        for name, data_type in inferred_types.items()
        if data_type != "string"
    ]
    # The count forces malformed records to fail here, before any table is replaced, even if all columns are strings.
    check_results = (
        _rows(records.where(~matches_pattern), path, num_columns)
        .agg(count("c0"), *type_checks)
        .first()
        .asDict()
    )
    unresolved_cols = [
        name
        for name in parsed_df.columns
        if name not in inferred_types or check_results.get(name) is False
    ]
    if unresolved_cols:
        inferred_types |= _find_narrowest_types(parsed_df.select(unresolved_cols))
    return [inferred_types.get(name, "string") for name in parsed_df.columns]


def read_csv_records(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, as strings or with inferred types.

    An unquoted empty field is read as null, and a quoted empty field as an empty string.
    """
    records = _read_raw_records(spark, path)
    headers = (
        _split_fields(records.where("is_header"), path)
        .select(transform("fields", _unquote))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"{path} has {'files with different headers' if headers else 'no header'}"
        )
    column_names = [
        name or f"_c{position}" for position, name in enumerate(headers[0][0])
    ]

    data_records = records.where("NOT is_header")
    parsed_df = _rows(data_records, path, len(column_names))
    if infer_types:
        column_types = _infer_column_types(data_records, path, len(column_names))
        parsed_df = parsed_df.select(
            [
                col(name).try_cast(data_type)
                for name, data_type in zip(parsed_df.columns, column_types)
            ]
        )
    return parsed_df.toDF(*column_names)
