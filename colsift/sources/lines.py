"""Line-based reader for small CSV files that tracks each row's source file and line number.

Spark's CSV reader silently repairs lines with stray quotes and does not expose line numbers. This
reader flags such lines as malformed and parses every line independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from colsift.frames import aggregate
from colsift.functions.sqltext import literal, quoted

LINE_SCHEMA = "file_name string, line_no bigint, line string"

# A field is either quoted, with inner quotes escaped by doubling, or has no quotes or commas.
# Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_VALID_LINE_PATTERN = literal(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
_FIELD_AND_COMMA_PATTERN = literal(f"({_FIELD_PATTERN}),")

_IS_DATA_ROW = "line_no > 1 AND trim(line) != ''"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files into ``file_name``, ``line_no`` and ``line`` columns."""
    return number_lines(read_lines_with_offsets(spark.read, path))


def read_lines_with_offsets(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and the byte offset of its input ``split``."""
    return reader.text(path, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add 1-based, per-file line numbers to the output of :func:`read_lines_with_offsets`.

    The input must still be in read order. Each split is numbered separately, so an oversized file
    is never held or sorted in a single partition.
    """
    row_number_sql = "row_number() OVER (PARTITION BY file_name, split ORDER BY read_order) AS in_split"
    indexed_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS read_order")
    split_sizes_df = aggregate(lines_df, ["file_name", "split"], size="count(1)")
    line_offset_sql = (
        "sum(size) OVER (PARTITION BY file_name ORDER BY split) - size AS before"
    )
    offsets_df = split_sizes_df.selectExpr("*", line_offset_sql).filter("before > 0")
    joined_df = indexed_df.selectExpr("*", row_number_sql).join(
        offsets_df, ["file_name", "split"], "left"
    )
    return joined_df.selectExpr(
        "file_name", "nvl(before, 0) + in_split AS line_no", "line"
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line into string ``columns`` by position, with the parse status in ``shape``.

    ``shape`` is ``ok``, ``short``, ``long`` or ``broken``, or null for headers and blank lines,
    which are not data rows. Empty and missing fields are null, as are all fields of a broken line.
    """
    n_columns = len(columns)
    # Wrap the parser in a generator so that predicate pushdown cannot inline it into later filters.
    fields_df = lines_df.selectExpr(
        "file_name",
        "line_no",
        f"{_IS_DATA_ROW} AS is_row",
        f"""explode_outer(array(CASE
            WHEN NOT ({_IS_DATA_ROW}) THEN NULL
            WHEN NOT contains(line, '"') THEN split(line, ',', {n_columns + 1})
            WHEN line RLIKE {_VALID_LINE_PATTERN} THEN regexp_extract_all(line || ',', {_FIELD_AND_COMMA_PATTERN})
        END)) AS fields""",
    )
    field_exprs = (_unquote_sql(f"get(fields, {i})") for i in range(n_columns))
    return fields_df.selectExpr(
        "file_name",
        "line_no",
        *(f"{expr} AS {quoted(name)}" for name, expr in zip(columns, field_exprs)),
        f"""CASE
            WHEN NOT is_row THEN NULL
            WHEN fields IS NULL THEN 'broken'
            WHEN size(fields) < {n_columns} THEN 'short'
            WHEN size(fields) > {n_columns} THEN 'long'
            ELSE 'ok'
        END AS shape""",
    )


def parse_rows(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse data rows with :func:`parse_lines`, skipping headers and blank lines."""
    return parse_lines(lines_df.filter(_IS_DATA_ROW), columns)


def _unquote_sql(field: str) -> str:
    unescaped_sql = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN {unescaped_sql}
        ELSE {field} END"""
