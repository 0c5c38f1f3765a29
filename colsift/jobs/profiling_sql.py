"""DuckDB reference queries for the profiling jobs."""

from __future__ import annotations

from colsift.jobs.tables_sql import profile_ctes, share

COLUMN_PROFILE_WIDE = f"""
    WITH {profile_ctes("bureau_wide")}
    SELECT column_name, n_rows, n_missing, n_distinct, mode_count, min_value, max_value
    FROM profile"""

MODAL_VALUES = f"""
    WITH {profile_ctes("bureau_wide")}
    SELECT
        column_name,
        if(dtype = 'DOUBLE', NULL, value) AS mode_text,
        if(dtype = 'DOUBLE', try_cast(value AS DOUBLE), NULL) AS mode_double,
        mode_count,
        {share("mode_count", "n_present")} AS mode_share
    FROM profile LEFT JOIN counts USING (column_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY column_name
        ORDER BY cnt DESC, if(dtype = 'BIGINT', try_cast(value AS BIGINT), 0), mode_double, value
    )"""

VALUE_FREQUENCIES = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT column_name, value, cnt, cnt / n_present AS share
    FROM counts JOIN profile USING (column_name)
    WHERE dtype = 'VARCHAR'"""

TOP_CATEGORIES = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT
        column_name, rank AS position, value, cnt,
        sum(cnt) OVER (PARTITION BY column_name ORDER BY rank) / n_rows AS covered
    FROM counts JOIN profile USING (column_name)
    WHERE dtype = 'VARCHAR' AND rank <= 500"""

LOW_CARDINALITY_COLUMNS = f"""
    WITH {profile_ctes("bureau_wide")}
    SELECT
        column_name, n_distinct, n_distinct / greatest(n_rows, 1) AS distinct_share, low_card,
        n_rows > 0 AND (n_distinct + sign(n_missing)) / n_rows <= 0.01 AS low_card_with_null
    FROM profile
    WHERE dtype = 'VARCHAR'"""

PROFILE_BY_LENDER = f"""
    WITH {profile_ctes("credit_accounts", "lender AS _lender")},
    slices AS (
        SELECT
            _lender AS lender, column_name,
            sum(cnt)::BIGINT AS n_rows,
            sum(if(value IS NULL, cnt, 0))::BIGINT AS n_missing,
            count(value) AS n_distinct,
            max(if(value IS NULL, 0, cnt)) AS mode_count
        FROM (SELECT _lender, column_name, value, count(*) AS cnt FROM cells GROUP BY ALL)
        WHERE column_name <> 'lender'
        GROUP BY ALL)
    SELECT *, CASE
        WHEN n_missing / n_rows >= 0.98 THEN 'mostly_missing'
        WHEN mode_count / (n_rows - n_missing) >= 0.995 THEN 'near_constant' END AS drop_reason
    FROM slices"""

_ALL_CREDIT_ROWS = """(
    FROM credit_accounts
    UNION ALL BY NAME SELECT * EXCLUDE (arrival_no, delivered_on) FROM credit_arrivals)"""

PROFILE_MERGE_DELIVERIES = f"""
    WITH {profile_ctes(_ALL_CREDIT_ROWS)}
    SELECT
        column_name, n_rows, n_missing, min_value, max_value,
        if(dtype = 'VARCHAR', n_distinct, NULL) AS n_distinct,
        if(dtype = 'VARCHAR', mode_count, NULL) AS mode_count
    FROM profile"""

APPROX_HEAVY_HITTERS = f"""
    WITH {profile_ctes("(SELECT user_id, page, app, event_type FROM web_events)")}
    SELECT column_name, value, n_present, cnt AS cnt_estimate
    FROM counts JOIN profile USING (column_name)
    WHERE cnt * 1000 >= n_present"""
