"""SQL fragments for the DuckDB reference queries that the jobs are tested against.

Each rule is implemented as simply as possible and shares no code with the Spark implementation.
Functions return either a SQL expression or a list of common table expressions (CTEs).
"""

from __future__ import annotations

IS_BOOLEAN = "lower(value) IN ('true', 'false', '1', '0')"
IS_EXACT_BOOLEAN = "value IN ('True', 'true', '1', 'False', 'false', '0')"
IS_KEPT = "(rank = 1 OR rank <= 500 AND cnt >= 50)"
IS_DROPPED = "outcome IN ('mostly_missing', 'near_constant')"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, which is null if the denominator is zero."""
    return f"({numerator} / nullif({denominator}, 0))"


def integer_type(low: str, high: str) -> str:
    """Return SQL that selects the smallest signed integer type that holds both bounds."""
    return f"""CASE
        WHEN {low} >= -128 AND {high} <= 127 THEN 'tinyint'
        WHEN {low} >= -32768 AND {high} <= 32767 THEN 'smallint'
        WHEN {low} >= -2147483648 AND {high} <= 2147483647 THEN 'int'
        ELSE 'bigint' END"""


def fits_integer_type(value: str, type_name: str) -> str:
    """Return SQL that checks whether ``value`` fits the type that ``type_name`` evaluates to."""
    return f"""CASE {type_name}
        WHEN 'tinyint' THEN try_cast({value} AS TINYINT) IS NOT NULL
        WHEN 'smallint' THEN try_cast({value} AS SMALLINT) IS NOT NULL
        WHEN 'int' THEN try_cast({value} AS INTEGER) IS NOT NULL
        ELSE true END"""


def float32(value: str) -> str:
    """Return SQL that casts ``value`` to float, mapping overflow to infinity and NaN to null."""
    return f"""CASE WHEN NOT isnan({value}) THEN
        coalesce(try_cast({value} AS FLOAT), if({value} > 0, 'inf', '-inf')::FLOAT) END"""


def bucket_category_sql(column: str) -> str:
    """Return SQL that replaces all but the retained categories in ``counts`` with OTHER."""
    retained_sql = (
        f"SELECT value FROM counts WHERE column_name = '{column}' AND {IS_KEPT}"
    )
    return f"CASE WHEN {column} IN ({retained_sql}) THEN {column} ELSE 'OTHER' END"


def column_stat_sql(column: str, expression: str, table: str = "profile") -> str:
    """Return a scalar subquery that evaluates ``expression`` on a column's row in ``table``."""
    return f"(SELECT {expression} FROM {table} WHERE column_name = '{column}')"


def unpivot_sql(source: str, keys: str = "NULL AS _key") -> str:
    """Return SQL that unpivots to ``column_name`` and ``text``. Key aliases must start with _."""
    return f"""
        FROM (SELECT {keys}, COLUMNS(*)::VARCHAR FROM {source})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^[^_]')))"""


def profile_ctes(source: str, keys: str = "NULL AS _key") -> str:
    """Return the ``columns``, ``cells``, ``counts`` and ``profile`` CTEs for a typed table."""
    return f"""
    columns AS (
        SELECT column_name, column_type AS dtype, (row_number() OVER ())::INT AS position
        FROM (DESCRIBE SELECT * FROM {source})),
    cells AS (
        SELECT * EXCLUDE (text), CASE
            WHEN dtype <> 'DOUBLE' THEN text
            WHEN text = '-0.0' THEN '0.0'
            WHEN text NOT LIKE '%nan' THEN text END AS value
        FROM ({unpivot_sql(source, keys)}) JOIN columns USING (column_name)),
    {counted(source)}"""


def counted(source: str) -> str:
    """Return the ``counts`` and ``profile`` CTEs, which depend on ``columns`` and ``cells``."""
    return f"""
    counts AS (
        SELECT *,
            (row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value))::INT AS rank
        FROM (
            SELECT column_name, value, count(*) AS cnt
            FROM cells WHERE value IS NOT NULL GROUP BY ALL)),
    profile AS (
        SELECT
            column_name, dtype, position,
            (SELECT count(*) FROM {source}) AS n_rows,
            coalesce(sum(cnt), 0)::BIGINT AS n_present,
            (SELECT count(*) FROM {source}) - n_present AS n_missing,
            count(value) AS n_distinct,
            coalesce(max(cnt), 0) AS mode_count,
            min(whole) AS min_int, max(whole) AS max_int,
            min(number) AS min_value, max(number) AS max_value,
            coalesce(bool_and({IS_BOOLEAN}), true) AS all_boolean,
            coalesce(bool_and({IS_EXACT_BOOLEAN}), true) AS all_exact_boolean,
            n_distinct > 0 AND n_distinct / (SELECT count(*) FROM {source}) <= 0.01 AS low_card
        FROM (
            SELECT *,
                if(dtype IN ('BIGINT', 'INTEGER'), try_cast(value AS BIGINT), NULL) AS whole,
                if(dtype = 'DOUBLE', try_cast(value AS DOUBLE), whole) AS number
            FROM columns LEFT JOIN counts USING (column_name))
        GROUP BY column_name, dtype, position)"""


def plan_ctes(source: str, drops: bool = True, of_doubles: str = "'float'") -> str:
    """Return :func:`profile_ctes` plus a ``plan`` CTE with each column's ``outcome``."""
    return f"""{profile_ctes(source)},
    plan AS (
        SELECT *, CASE
            WHEN n_rows = 0 THEN 'unchanged'
            WHEN {drops} AND n_missing / n_rows >= 0.98 THEN 'mostly_missing'
            WHEN {drops} AND {share("mode_count", "n_present")} >= 0.995 THEN 'near_constant'
            WHEN dtype IN ('BIGINT', 'INTEGER') THEN {integer_type("min_int", "max_int")}
            WHEN dtype = 'DOUBLE' THEN {of_doubles}
            WHEN dtype = 'VARCHAR' AND all_boolean THEN 'boolean'
            WHEN dtype = 'VARCHAR' AND low_card THEN 'category'
            ELSE 'unchanged' END AS outcome
        FROM profile)"""


# Per-column statistics of ``cells`` after the reductions in ``plan`` are applied.
WRITTEN_CTES = f"""
    stored AS (
        SELECT column_name, CASE outcome
            WHEN 'float' THEN regexp_replace(
                ({float32("try_cast(value AS DOUBLE)")})::DOUBLE::VARCHAR, '^-0.0$', '0.0')
            WHEN 'boolean' THEN (lower(value) IN ('true', '1'))::VARCHAR
            WHEN 'category' THEN if({IS_KEPT}, value, 'OTHER')
            ELSE value END AS value
        FROM cells JOIN plan USING (column_name) LEFT JOIN counts USING (column_name, value)),
    written AS (
        SELECT
            column_name, outcome,
            if({IS_DROPPED}, NULL, count(value)) AS n_filled,
            if({IS_DROPPED}, NULL, count(DISTINCT value)) AS n_distinct,
            if({IS_DROPPED}, NULL, count(*) FILTER (outcome = 'category' AND value = 'OTHER'))
                AS n_other
        FROM plan LEFT JOIN stored USING (column_name)
        GROUP BY column_name, outcome)"""
