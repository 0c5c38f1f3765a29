"""DuckDB reference queries for the data quality gate jobs."""

from __future__ import annotations

from colsift.jobs.raw_files_sql import CSV_PARSE_SOURCE_FILES
from colsift.jobs.tables_sql import WRITTEN_CTES, plan_ctes, unpivot_sql

GATED_CLICK_LOAD = "SELECT * FROM web_events WHERE event_type = 'click'"

CLICK_GATE_RESULTS = f"""
    WITH clicks AS ({GATED_CLICK_LOAD})
    SELECT
        'non_null' AS rule, 1 AS position, count(*) - count(user_id) AS observed,
        observed = 0 AS passed, if(passed, NULL, '[DQ-FAIL] NULLs detected in clicks') AS subject
    FROM clicks
    UNION ALL
    SELECT
        'row_count', 2, count(*), count(*) > 1000000 AS passed,
        if(passed, NULL, '[DQ-FAIL] Row count check in clicks')
    FROM clicks"""

GATED_SOURCE_LOAD = f"""
    SELECT
        file_name,
        count(shape) AS n_rows,
        count(shape) - count(c1 || c2 || c3 || c4 || c5) AS n_null_rows,
        n_null_rows = 0 AS non_null_ok,
        n_rows = 10 AS row_count_ok,
        2 - non_null_ok::INT - row_count_ok::INT AS n_alerts
    FROM source_lines LEFT JOIN ({CSV_PARSE_SOURCE_FILES}) USING (file_name, line_no)
    GROUP BY file_name"""

GATE_DAILY_CLICKS = """
    SELECT
        loaded_at::DATE AS load_day, app,
        count(*) FILTER (event_type = 'click') AS n_clicks,
        count(*) FILTER (event_type = 'click' AND user_id IS NULL) AS n_null_user,
        n_null_user = 0 AS non_null_ok,
        n_clicks > 0 AS row_count_ok
    FROM web_events
    GROUP BY load_day, app"""

_MANDATORY_ON_LOAD = """(
    SELECT account_no, lender, opened_on, rate_pct, dependents, purpose, charge_off_flag
    FROM credit_accounts)"""

GATE_NULL_COUNTS = f"""
    WITH checks AS (SELECT column_name FROM (DESCRIBE {_MANDATORY_ON_LOAD}) UNION ALL SELECT '*'),
    nulls AS (
        SELECT *, count(*) OVER (PARTITION BY _account) AS in_row
        FROM ({unpivot_sql(_MANDATORY_ON_LOAD, "account_no AS _account")})
        WHERE text IS NULL),
    offences AS (
        SELECT DISTINCT unnest([column_name, '*']) AS column_name, _account, in_row FROM nulls)
    SELECT
        column_name,
        (SELECT count(*) FROM credit_accounts) AS n_rows,
        count(_account) AS n_null,
        count(*) FILTER (in_row = 1) AS n_only_null,
        n_null = 0 AS passed
    FROM checks LEFT JOIN offences USING (column_name)
    GROUP BY column_name"""

_MANDATORY_IN_REDUCTION = """(
    SELECT account_no, lender, score, rate_pct, job_title, recovery, review_state
    FROM credit_accounts)"""

GATED_REDUCE = f"""
    WITH {plan_ctes(_MANDATORY_IN_REDUCTION)}, {WRITTEN_CTES}
    SELECT
        'before' AS stage, column_name AS check_name, n_rows - count(text) AS observed,
        observed = 0 AS passed
    FROM profile LEFT JOIN ({unpivot_sql(_MANDATORY_IN_REDUCTION)}) USING (column_name)
    GROUP BY column_name, n_rows
    UNION ALL
    SELECT 'after', column_name, n_rows - n_filled, coalesce(n_rows = n_filled, false)
    FROM written JOIN profile USING (column_name)
    UNION ALL
    SELECT unnest(['before', 'after']), 'row_count', count(*), true FROM credit_accounts"""
