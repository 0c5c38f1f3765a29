"""DuckDB reference queries for the final results of the streaming jobs."""

from __future__ import annotations

from colsift.jobs.gates_sql import GATED_CLICK_LOAD, GATED_SOURCE_LOAD
from colsift.jobs.tables_sql import (
    IS_KEPT,
    bucket_category_sql,
    column_stat_sql,
    fits_integer_type,
    float32,
    integer_type,
    profile_ctes,
)

_FROZEN_INTEGERS = ", ".join(
    f"if({fits_integer_type(name, column_stat_sql(name, integer_type('min_int', 'max_int')))}, {name}, NULL)"
    for name in ("term_months", "days_late", "score")
)

STREAM_APPLY_FROZEN_PLAN = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT
        arrival_no, fitting[1] AS term_months, fitting[2] AS days_late, fitting[3] AS score,
        {float32("rate_pct")} AS rate_pct,
        if({column_stat_sql("lender", "low_card")}, {bucket_category_sql("lender")}, lender) AS lender,
        if({column_stat_sql("purpose", "low_card")}, {bucket_category_sql("purpose")}, purpose) AS purpose,
        (list_count([term_months, days_late, score]) - list_count(fitting))::INT AS n_lost
    FROM (SELECT *, [{_FROZEN_INTEGERS}] AS fitting FROM credit_arrivals)"""

STREAM_CLICK_GATES = f"""
    SELECT
        event_ts::DATE AS event_day,
        count(*) AS n_clicks,
        count(*) - count(user_id) AS n_null_user,
        n_null_user = 0 AS non_null_ok,
        sum(n_clicks) OVER () > 1000000 AS total_ok
    FROM ({GATED_CLICK_LOAD})
    GROUP BY event_day"""

STREAM_SOURCE_FILE_ALERTS = f"""
    WITH files AS ({GATED_SOURCE_LOAD})
    SELECT
        file_name, 'non_null' AS rule, n_null_rows AS observed,
        '[DQ-FAIL] NULLs detected in ' || file_name AS subject
    FROM files WHERE NOT non_null_ok
    UNION ALL
    SELECT file_name, 'row_count', n_rows, '[DQ-FAIL] Row count check in ' || file_name
    FROM files WHERE NOT row_count_ok"""

STREAM_RUNNING_PROFILE = f"""
    WITH {profile_ctes("credit_arrivals")}
    SELECT
        column_name, n_rows, n_missing,
        n_rows > 0 AND n_missing / n_rows >= 0.98 AS mostly_missing,
        min_int, max_int,
        if(dtype = 'BIGINT', {integer_type("min_int", "max_int")}, NULL) AS int_type,
        if(dtype = 'DOUBLE', min_value, NULL) AS min_double,
        if(dtype = 'DOUBLE', max_value, NULL) AS max_double
    FROM profile"""

STREAM_KEPT_CATEGORIES = f"""
    WITH {profile_ctes("(SELECT event_type, app, page FROM web_events)")}
    SELECT column_name, value, cnt, rank AS position FROM counts WHERE {IS_KEPT}"""
