"""DuckDB reference queries for the raw CSV jobs."""

from __future__ import annotations

from colsift.jobs.tables_sql import IS_EXACT_BOOLEAN, unpivot_sql

# Strings treated as null in a CSV field.
NULL_MARKERS_SQL = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def loan_fields_ctes(
    null_markers: str = NULL_MARKERS_SQL, table: str = "loan_file"
) -> str:
    """Build the ``fields`` (column names) and ``raw`` (unpivoted values) CTEs.

    ``raw`` includes ``_row_no``, ``_nth``, ``value`` and the value's detected type, ``form``.
    """
    key_exprs = "row_no AS _row_no, row_number() OVER (ORDER BY row_no) AS _nth"
    return rf"""
    fields AS (SELECT column_name FROM (DESCRIBE FROM {table}) WHERE column_name <> 'row_no'),
    raw AS (
        SELECT *, if(text IN {null_markers}, NULL, text) AS value, CASE
            WHEN value IS NULL THEN NULL
            WHEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'number'
            WHEN value LIKE '0000%' OR try_cast(value AS DATE) IS NULL THEN 'text'
            WHEN regexp_full_match(value, '\d\d\d\d-\d\d-\d\d') THEN 'date'
            WHEN regexp_full_match(value, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN 'timestamp'
            ELSE 'text' END AS form
        FROM fields LEFT JOIN ({unpivot_sql(table, key_exprs)}) USING (column_name))"""


def kind(predicate: str = "true") -> str:
    """Build an aggregate that infers a field's type from ``raw`` rows matching ``predicate``."""
    min_kind = f"min(form) FILTER ({predicate})"
    max_kind = f"max(form) FILTER ({predicate})"
    return f"""CASE
        WHEN {min_kind} = {max_kind} OR {min_kind} = 'integer' AND {max_kind} = 'number' THEN {max_kind}
        ELSE 'text' END"""


def is_compatible_kind(field_kind: str) -> str:
    """Build a predicate that checks whether a ``raw`` value can be parsed as ``field_kind``."""
    return f"({field_kind} IN ('text', form) OR {field_kind} = 'number' AND form = 'integer')"


_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_UNQUOTED = ", ".join(
    f"""nullif(if(f[{n}] LIKE '"%', replace(f[{n}][2:-2], '""', '"'), f[{n}]), '') AS c{n}"""
    for n in range(1, 6)
)

CSV_PARSE_SOURCE_FILES = f"""
    SELECT file_name, line_no, {_UNQUOTED}, CASE
        WHEN f IS NULL THEN 'broken'
        WHEN len(f) < 5 THEN 'short'
        WHEN len(f) = 5 THEN 'ok'
        ELSE 'long' END AS shape
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
            THEN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1) END AS f
        FROM source_lines
        WHERE line_no > 1 AND NOT regexp_full_match(line, ' *'))"""

CSV_INFER_COLUMN_KINDS = f"""
    WITH {loan_fields_ctes()}
    SELECT
        column_name, {kind()} AS kind,
        count(_row_no) - count(value) AS n_missing,
        count(*) FILTER (form = 'integer') AS n_integer,
        count(*) FILTER (form IN ('integer', 'number')) AS n_number,
        count(*) FILTER (form = 'date') AS n_date,
        count(*) FILTER (form = 'timestamp') AS n_timestamp,
        count(*) FILTER (form = 'text') AS n_text
    FROM raw
    GROUP BY column_name"""

CSV_READ_DECLARED_SCHEMA = f"""
    WITH {loan_fields_ctes()},
    declared (column_name, kind) AS (VALUES
        ('issued_on', 'date'), ('booked_at', 'timestamp'), ('score', 'integer'),
        ('open_lines', 'integer'), ('years_employed', 'integer'), ('income', 'number'),
        ('debt_ratio', 'number'), ('purpose', 'text')),
    loans AS (
        SELECT
            _row_no AS row_no,
            map(list(column_name), list(if({is_compatible_kind("kind")}, value, NULL))) AS good,
            list(column_name ORDER BY column_name) FILTER (NOT {is_compatible_kind("kind")}) AS bad
        FROM raw JOIN declared USING (column_name)
        WHERE _row_no IS NOT NULL
        GROUP BY _row_no)
    SELECT
        row_no,
        good['issued_on']::DATE AS issued_on,
        good['booked_at']::TIMESTAMP AS booked_at,
        good['score']::BIGINT AS score,
        good['open_lines']::BIGINT AS open_lines,
        good['years_employed']::BIGINT AS years_employed,
        good['income']::DOUBLE AS income,
        good['debt_ratio']::DOUBLE AS debt_ratio,
        good['purpose'] AS purpose,
        coalesce(bad, []) AS bad_fields
    FROM loans"""

CSV_HEAD_SAMPLE_HINTS = f"""
    WITH {loan_fields_ctes()}
    SELECT
        column_name,
        CASE
            WHEN {kind()} = 'integer' THEN 'int'
            WHEN {kind()} = 'number' THEN 'float'
            WHEN {kind()} IN ('date', 'timestamp') THEN 'datetime'
            WHEN bool_and({IS_EXACT_BOOLEAN}) THEN 'bool'
            WHEN count(_nth) = 0 OR count(DISTINCT value) / count(_nth) <= 0.01 THEN 'text_lowcard'
            ELSE 'text_highcard' END AS hint,
        count(_nth) AS n_sampled,
        count(DISTINCT value) AS n_distinct
    FROM raw
    WHERE coalesce(_nth, 0) <= 25000
    GROUP BY column_name"""

CSV_LATE_TYPE_BREAKS = f"""
    WITH {loan_fields_ctes()},
    kinds AS (
        SELECT
            column_name, head_rows, {kind("_nth <= head_rows")} AS head_kind, {kind()} AS full_kind
        FROM (SELECT *, unnest([10000, 25000]) AS head_rows FROM raw)
        GROUP BY column_name, head_rows)
    SELECT
        kinds.*,
        count(_row_no) AS n_lost,
        min(_row_no) AS first_lost_row,
        arg_min(value, _row_no) AS first_lost_text
    FROM kinds LEFT JOIN raw ON raw.column_name = kinds.column_name AND NOT {is_compatible_kind("head_kind")}
    GROUP BY ALL"""

MISSING_MARK_COUNTS = f"""
    WITH {loan_fields_ctes()}
    SELECT
        column_name, coalesce(text, '') AS mark, count(*) AS cnt,
        (sum(cnt) OVER (PARTITION BY column_name))::BIGINT AS n_missing
    FROM raw
    WHERE value IS NULL AND _row_no IS NOT NULL
    GROUP BY column_name, mark"""

_FIELD_COUNTS = f"""{loan_fields_ctes()},
    counts AS (SELECT column_name, value, form, count(_row_no) AS cnt FROM raw GROUP BY ALL)"""

CSV_COLUMN_PROFILE = f"""
    WITH {_FIELD_COUNTS}
    SELECT
        column_name,
        sum(cnt)::BIGINT AS n_rows,
        sum(if(value IS NULL, cnt, 0))::BIGINT AS n_missing,
        min(if({is_compatible_kind("'number'")}, try_cast(value AS DOUBLE), NULL)) AS min_value,
        max(if({is_compatible_kind("'number'")}, try_cast(value AS DOUBLE), NULL)) AS max_value,
        count(value) AS n_distinct,
        max(if(value IS NULL, 0, cnt)) AS mode_count
    FROM counts
    GROUP BY column_name"""

CAPPED_CATEGORY_TRACKING = f"""
    WITH {_FIELD_COUNTS}
    SELECT
        column_name,
        count(value) > 10000 AS over_cap,
        if(over_cap, NULL, count(value)) AS n_distinct,
        if(over_cap, NULL, count(value) FILTER (cnt >= 50)) AS n_frequent,
        if(over_cap, NULL, max(if(value IS NULL, 0, cnt))) AS mode_count
    FROM counts
    GROUP BY column_name"""
