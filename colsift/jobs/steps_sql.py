"""DuckDB reference queries for the single-step jobs."""

from __future__ import annotations

from colsift.jobs.tables_sql import (
    IS_BOOLEAN,
    IS_KEPT,
    bucket_category_sql,
    column_stat_sql,
    float32,
    integer_type,
    profile_ctes,
    share,
)

DROP_MOSTLY_MISSING = f"""
    WITH {profile_ctes("bureau_wide")}
    SELECT
        column_name, n_missing, n_missing / greatest(n_rows, 1) AS missing_share,
        missing_share >= 0.98 AS dropped
    FROM profile"""

DROP_NEAR_CONSTANT = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT
        column_name, n_present, mode_count,
        n_present > 0 AND mode_count / n_present >= 0.995 AS dropped,
        dtype = 'VARCHAR' AND n_present > 0 AND mode_count / n_rows >= 0.995
            AS dropped_all_rows_rule
    FROM profile"""

NORMALIZE_BOOLEAN_TEXT = f"""
    WITH {profile_ctes("bureau_wide")}
    SELECT
        column_name,
        count(*) FILTER (NOT {IS_BOOLEAN}) AS n_offending,
        all_boolean AS converted,
        if(all_boolean, count(*) FILTER (lower(value) IN ('true', '1')), NULL) AS n_true,
        if(all_boolean, count(*) FILTER (lower(value) IN ('false', '0')), NULL) AS n_false,
        all_exact_boolean AS strict_spelling
    FROM profile LEFT JOIN cells USING (column_name, dtype)
    WHERE dtype = 'VARCHAR'
    GROUP BY column_name, all_boolean, all_exact_boolean"""

NARROW_INTEGER_TYPES = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT
        column_name, min_int AS min_value, max_int AS max_value,
        {integer_type("min_int", "max_int")} AS signed_type,
        CASE
            WHEN min_int IS NULL OR min_int < 0 THEN NULL
            WHEN max_int <= 255 THEN 'uint8'
            WHEN max_int <= 65535 THEN 'uint16'
            WHEN max_int <= 4294967295 THEN 'uint32'
            ELSE 'uint64' END AS unsigned_type
    FROM profile
    WHERE dtype = 'BIGINT'"""

PROMOTE_WHOLE_FLOATS = f"""
    WITH {profile_ctes("bureau_wide")},
    numbers AS (SELECT column_name, try_cast(value AS DOUBLE) AS x FROM cells)
    SELECT
        column_name,
        count(x) AS n_present,
        count(*) FILTER (x <> floor(x) OR x < -(2 ** 63) OR x >= 2 ** 63) AS n_not_whole,
        n_present > 0 AND n_not_whole = 0 AS promoted,
        if(promoted, {integer_type("min(x)", "max(x)")}, 'double') AS stored_type
    FROM columns LEFT JOIN numbers USING (column_name)
    WHERE dtype = 'DOUBLE'
    GROUP BY column_name"""

NARROW_FLOATS = f"""
    WITH {profile_ctes("credit_accounts")},
    numbers AS (
        SELECT column_name, try_cast(value AS DOUBLE) AS x, ({float32("x")})::DOUBLE AS narrow
        FROM cells)
    SELECT
        column_name,
        count(x) AS n_values,
        count(*) FILTER (narrow <> x) AS n_changed,
        count(*) FILTER (isfinite(x) AND isinf(narrow)) AS n_overflow,
        count(*) FILTER (x <> 0 AND narrow = 0) AS n_underflow,
        max(abs(narrow - x) / abs(x)) FILTER (isfinite(narrow) AND narrow <> 0) AS max_rel_error,
        n_changed = 0 AS lossless
    FROM columns LEFT JOIN numbers USING (column_name)
    WHERE dtype = 'DOUBLE'
    GROUP BY column_name"""

KEPT_CATEGORIES = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT column_name, value, cnt, rank AS position, cnt < 50 AS fallback
    FROM counts JOIN profile USING (column_name)
    WHERE dtype = 'VARCHAR' AND low_card AND {IS_KEPT}"""

_BUCKETED = ", ".join(
    f"if({column_stat_sql(name, 'n_present > 0')}, {bucket_category_sql(name)}, NULL) AS {name}"
    for name in ("lender", "purpose", "branch", "job_title", "promo_code")
)

BUCKET_RARE_CATEGORIES = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT account_no, {_BUCKETED} FROM credit_accounts"""

DROP_THRESHOLD_SWEEP = f"""
    WITH {profile_ctes("bureau_wide")},
    trials AS (
        SELECT *, unnest([900, 990, 995, 1000]) AS constant_permille
        FROM (SELECT *, unnest([500, 900, 950, 980, 995]) AS missing_permille FROM profile)),
    verdicts AS (
        SELECT *, CASE
            WHEN {share("n_missing", "n_rows")} >= missing_permille / 1000 THEN 'missing'
            WHEN {share("mode_count", "n_present")} >= constant_permille / 1000 THEN 'constant'
            ELSE 'kept' END AS verdict
        FROM trials)
    SELECT
        missing_permille, constant_permille,
        count_if(verdict = 'missing')::INT AS n_mostly_missing,
        count_if(verdict = 'constant')::INT AS n_near_constant,
        count_if(verdict = 'kept')::INT AS n_kept,
        sum(if(verdict = 'kept', n_present, 0))::BIGINT AS n_cells_kept
    FROM verdicts
    GROUP BY ALL"""

CATEGORY_RULE_SWEEP = f"""
    WITH {profile_ctes("credit_accounts")},
    trials AS (
        SELECT *, unnest([1, 50, 200]) AS min_count
        FROM (SELECT *, unnest([10, 100, 500]) AS top_k FROM counts))
    SELECT
        column_name, top_k, min_count,
        count(*)::INT AS n_kept,
        (n_rows - sum(cnt))::BIGINT AS n_bucketed,
        n_bucketed / n_rows AS bucketed_share
    FROM trials JOIN profile USING (column_name)
    WHERE dtype = 'VARCHAR' AND (rank = 1 OR rank <= top_k AND cnt >= min_count)
    GROUP BY column_name, top_k, min_count, n_rows"""
