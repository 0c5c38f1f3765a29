"""DuckDB reference queries for the reduction jobs."""

from __future__ import annotations

from colsift.jobs.tables_sql import (
    IS_BOOLEAN,
    IS_DROPPED,
    IS_KEPT,
    WRITTEN_CTES,
    bucket_category_sql,
    column_stat_sql,
    fits_integer_type,
    float32,
    integer_type,
    plan_ctes,
    profile_ctes,
    unpivot_sql,
)

REDUCTION_PLAN = f"""
    WITH {plan_ctes("credit_accounts")},
    lists AS (
        SELECT column_name, list(value ORDER BY rank) AS kept
        FROM counts WHERE {IS_KEPT} GROUP BY ALL)
    SELECT
        column_name, position, outcome, {IS_DROPPED} AS dropped,
        if(outcome = 'category', kept, NULL) AS kept
    FROM plan LEFT JOIN lists USING (column_name)"""

REDUCTION_REPORT = " UNION ALL ".join(
    f"""(
    WITH {plan_ctes(table)}
    SELECT
        '{table}' AS table_name, outcome, count(*)::INT AS n_columns,
        list(column_name ORDER BY column_name) AS column_names
    FROM plan
    GROUP BY outcome)"""
    for table in (
        "credit_accounts",
        "applicants",
        "training_rows",
        "lineitem",
        "orders",
    )
)

REDUCE_WIDE_TABLE = (
    f"WITH {plan_ctes('bureau_wide')}, {WRITTEN_CTES} SELECT * FROM written"
)

_EXACT_TYPE = f"""(
    SELECT CASE
        WHEN bool_and(x = floor(x) AND x >= -pow(2, 63) AND x < pow(2, 63))
            THEN {integer_type("min(x)", "max(x)")}
        WHEN coalesce(bool_and(({float32("x")})::DOUBLE = x), true) THEN 'float'
        ELSE 'unchanged' END
    FROM (SELECT column_name AS name, try_cast(value AS DOUBLE) AS x FROM counts)
    WHERE name = profile.column_name)"""

REDUCE_LOSSLESS = f"""
    WITH {plan_ctes("credit_accounts", of_doubles=_EXACT_TYPE)}, {WRITTEN_CTES} SELECT * FROM written"""

_CHOSEN_TEXT_COLUMNS = ", ".join(
    f"""CASE {column_stat_sql(name, "outcome", "plan")}
        WHEN 'boolean' THEN (lower({name}) IN ('true', '1'))::VARCHAR
        WHEN 'category' THEN {bucket_category_sql(name)}
        ELSE {name} END AS {name}"""
    for name in ("paperless", "purpose", "job_title", "review_state")
)

REDUCE_CHOSEN_COLUMNS = f"""
    WITH {plan_ctes("credit_accounts", drops=False)}
    SELECT
        account_no, score, policy_code, closed_code, {float32("rate_pct")} AS rate_pct,
        {_CHOSEN_TEXT_COLUMNS}
    FROM credit_accounts"""

REDUCE_RESUME_AFTER_STOP = f"""
    WITH {plan_ctes("credit_accounts")}, {WRITTEN_CTES}
    SELECT column_name, outcome, n_rows, n_filled FROM written JOIN profile USING (column_name)"""

APPLY_STORED_PLAN = f"""
    WITH stored AS (
        SELECT
            arrival_no,
            try_cast(term_months AS TINYINT) AS term_months,
            try_cast(days_late AS TINYINT) AS days_late,
            try_cast(score AS SMALLINT) AS score,
            try_cast(credit_limit AS INTEGER) AS credit_limit,
            {float32("rate_pct")} AS rate_pct,
            {float32("debt_ratio")} AS debt_ratio,
            CASE
                WHEN lower(autopay) IN ('true', '1') THEN true
                WHEN lower(autopay) IN ('false', '0') THEN false END AS autopay,
            if(grade IN ('A', 'B', 'C', 'D', 'E'), grade, 'OTHER') AS grade,
            if(purpose IN ('refinance', 'card', 'car'), purpose, 'OTHER') AS purpose,
            job_title
        FROM credit_arrivals)
    SELECT new.*, (
        list_count([old.term_months, old.days_late, old.score, old.credit_limit, len(old.autopay)])
        - list_count([
            new.term_months, new.days_late, new.score, new.credit_limit, new.autopay::INT])
    )::INT AS n_lost
    FROM stored AS new JOIN credit_arrivals AS old USING (arrival_no)"""

FROZEN_PLAN_DRIFT = f"""
    WITH {profile_ctes("credit_accounts")},
    frozen AS (
        SELECT column_name, CASE
            WHEN dtype = 'BIGINT' THEN {integer_type("min_int", "max_int")}
            WHEN dtype = 'VARCHAR' AND n_present > 0 AND all_boolean THEN 'boolean'
            WHEN dtype = 'VARCHAR' AND low_card THEN 'category' END AS stored_as
        FROM profile),
    arrived AS (
        SELECT _day AS delivered_on, column_name, text AS value
        FROM ({unpivot_sql("credit_arrivals", "delivered_on AS _day")}))
    SELECT
        delivered_on, column_name, stored_as,
        count(value) AS n_present,
        count(value) FILTER (NOT CASE stored_as
            WHEN 'boolean' THEN {IS_BOOLEAN}
            WHEN 'category' THEN coalesce({IS_KEPT}, false)
            ELSE {fits_integer_type("value", "stored_as")} END) AS n_misfit,
        count(value) FILTER (stored_as = 'category' AND cnt IS NULL) AS n_unseen
    FROM arrived JOIN frozen USING (column_name) LEFT JOIN counts USING (column_name, value)
    WHERE stored_as IS NOT NULL
    GROUP BY delivered_on, column_name, stored_as"""

PARQUET_NUMBERED_CHUNKS = """
    SELECT
        chunk_no,
        count(*) AS n_rows,
        min(sample_no) AS first_sample,
        max(sample_no) AS last_sample,
        count(*) - count(target) AS n_null_target,
        min(num_var1) FILTER (NOT isnan(num_var1)) AS min_var1,
        max(num_var1) FILTER (NOT isnan(num_var1)) AS max_var1
    FROM (
        SELECT *, (row_number() OVER (ORDER BY sample_no) - 1) // 5000 AS chunk_no
        FROM training_rows)
    GROUP BY chunk_no"""
