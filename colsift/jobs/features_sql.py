"""DuckDB reference queries for the feature jobs."""

from __future__ import annotations

from colsift.jobs.tables_sql import (
    IS_DROPPED,
    WRITTEN_CTES,
    bucket_category_sql,
    column_stat_sql,
    float32,
    plan_ctes,
    profile_ctes,
    share,
    unpivot_sql,
)

_ID_NAME = r"regexp_matches(lower(column_name), '\b(id|uuid|guid|ssn|account|email)\b')"


def _feature_kind_sql(
    n_distinct: str = "n_distinct",
    n_present: str = "n_present",
    drop_constant: bool = True,
) -> str:
    return f"""CASE
        WHEN {_ID_NAME} OR {n_present} > 0 AND {n_distinct} >= 0.98::DOUBLE * {n_present} THEN 'drop'
        WHEN {drop_constant} AND {n_distinct} <= 1 THEN 'drop'
        WHEN dtype IN ('DATE', 'TIMESTAMP') THEN 'datetime'
        WHEN dtype IN ('BIGINT', 'DOUBLE') AND {n_distinct} > 20 AND {n_distinct} / {n_present} > 0.10 THEN 'continuous'
        WHEN {n_distinct} >= 50 OR {share(n_distinct, n_present)} >= 0.20 THEN 'high_card_cat'
        ELSE 'categorical' END"""


def _levels(columns: str) -> str:
    """Build the ``levels`` CTE for ``columns``, assigning ``code`` and ``slot`` with nulls last."""
    order_by = """
        if(dtype = 'BIGINT', try_cast(value AS BIGINT), NULL),
        if(dtype = 'DOUBLE', try_cast(value AS DOUBLE), NULL),
        value"""
    return f"""
    levels AS (
        SELECT
            column_name, value AS level,
            row_number() OVER (PARTITION BY column_name ORDER BY {order_by}) - 1 AS code,
            (row_number() OVER (ORDER BY place, {order_by}) - 1)::INT AS slot
        FROM (
            SELECT DISTINCT column_name, dtype, value,
                list_position({columns}, column_name) AS place
            FROM cells)
        WHERE place > 0)"""


# Mean and standard deviation of the finite values of each column in ``cells``. Values are first
# scaled by the column's maximum absolute value so that squaring them cannot overflow.
_SCALES_CTE = """
    scales AS (
        SELECT
            column_name, avg(x / unit) * unit AS mean,
            coalesce(nullif(stddev_pop(x / unit) * unit, 0), 1) AS deviation
        FROM (
            SELECT *, greatest(max(abs(x)) OVER (PARTITION BY column_name), 1) AS unit
            FROM (SELECT column_name, try_cast(value AS DOUBLE) AS x FROM cells)
            WHERE isfinite(x))
        GROUP BY column_name, unit)"""

INFER_FEATURE_TYPES = f"""
    WITH {profile_ctes("applicants")}
    SELECT
        column_name,
        CASE dtype WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(dtype) END AS dtype,
        n_distinct AS n_unique, n_distinct / n_present AS pct_unique, {_feature_kind_sql()} AS suggested_kind,
        if(suggested_kind = 'drop', 'id-like', '') AS reason
    FROM profile
    WHERE column_name <> 'y' AND n_distinct > 1"""

FEATURE_TYPES_KEEP_CONSTANTS = f"""
    WITH {profile_ctes("credit_accounts")}
    SELECT
        column_name, n_distinct AS n_unique, {share("n_distinct", "n_present")} AS pct_unique,
        {_feature_kind_sql(drop_constant=False)} AS suggested_kind,
        if(suggested_kind = 'drop', 'id-like', if(n_distinct <= 1, 'constant', '')) AS reason
    FROM profile
    WHERE column_name <> 'charge_off_flag'"""

FEATURE_LISTS_WIDE = f"""
    WITH {profile_ctes("(SELECT * EXCLUDE (charge_off_flag) FROM bureau_wide)")},
    lists (list_name, kind) AS (VALUES
        ('categorical', 'categorical'), ('high_cardinality', 'high_card_cat'),
        ('continuous', 'continuous'), ('id_like_or_constant', 'drop'))
    SELECT
        list_name,
        count(column_name)::INT AS n_columns,
        list_sort(list_distinct(list(column_name))) AS column_names
    FROM lists LEFT JOIN (SELECT column_name, {_feature_kind_sql()} AS kind FROM profile) USING (kind)
    GROUP BY list_name"""

ID_LIKE_COLUMNS = " UNION ALL ".join(
    f"""(
    WITH {profile_ctes(table)}
    SELECT
        '{table}' AS table_name, column_name, n_present, n_distinct AS n_unique,
        {_ID_NAME} AS by_name,
        n_present > 0 AND n_distinct >= 0.98::DOUBLE * n_present AS by_uniqueness,
        n_distinct <= 1 AS is_constant
    FROM profile)"""
    for table in ("applicants", "web_events", "customer", "orders", "events")
)

REDUCE_THEN_INFER = f"""
    WITH {plan_ctes("applicants")}, {WRITTEN_CTES}
    SELECT
        column_name,
        profile.n_distinct AS u_before,
        {_feature_kind_sql("u_before")} AS kind_before,
        written.n_distinct AS u_after,
        if({IS_DROPPED}, 'removed', {_feature_kind_sql("u_after", "n_filled")}) AS kind_after
    FROM profile JOIN written USING (column_name)
    WHERE column_name <> 'y'"""

_STANDARDIZED = ", ".join(
    f"""(if(isfinite({name}), {name}, NULL) - {column_stat_sql(name, "mean", "scales")})
        / {column_stat_sql(name, "deviation", "scales")} AS {name}_z"""
    for name in ("income", "debt_ratio", "savings")
)

STANDARDIZE_CONTINUOUS = f"""
    WITH {profile_ctes("applicants")}, {_SCALES_CTE}
    SELECT id, {_STANDARDIZED} FROM new_applicants"""

ONE_HOT_NEW_ROWS = f"""
    WITH {profile_ctes("applicants")},
    {_levels("['housing', 'channel', 'branch_id', 'children', 'has_guarantor']")}
    SELECT
        _id AS id,
        list_sort(list_distinct(list(slot))) AS hot,
        5 - count(slot)::INT AS n_unseen,
        (SELECT count(*)::INT FROM levels) AS n_slots
    FROM ({unpivot_sql("new_applicants", "id AS _id")}) AS new
    LEFT JOIN levels ON new.column_name = levels.column_name AND text IS NOT DISTINCT FROM level
    GROUP BY _id"""

ENCODE_CATEGORY_CODES = """
    SELECT
        sample_no,
        if(cat_vara IS NULL, NULL, dense_rank() OVER (ORDER BY cat_vara) - 1)::INT AS code_a,
        if(cat_varb IS NULL, NULL, dense_rank() OVER (ORDER BY cat_varb) - 1)::INT AS code_b
    FROM training_rows"""

DESIGN_MATRIX = f"""
    WITH {profile_ctes("applicants", "id AS _id, y AS _y")}, {_SCALES_CTE},
    kinds AS (SELECT column_name, {_feature_kind_sql()} AS kind FROM profile WHERE column_name <> 'y'),
    {_levels("(SELECT list_sort(list(column_name)) FROM kinds WHERE kind = 'categorical')")},
    encoded AS (
        SELECT _id, _y, cells.column_name, kind, slot, try_cast(value AS DOUBLE) AS x,
            if(isfinite(x), (x - mean) / deviation, 0) AS z
        FROM cells JOIN kinds USING (column_name) LEFT JOIN scales USING (column_name)
        LEFT JOIN levels
            ON cells.column_name = levels.column_name AND value IS NOT DISTINCT FROM level)
    SELECT
        _id AS id, _y AS y,
        coalesce(list(z ORDER BY column_name) FILTER (kind = 'continuous'), []) AS scaled,
        list_sort(list_distinct(list(slot))) AS hot
    FROM encoded
    GROUP BY _id, _y"""

CHARGE_OFF_DUMMY_MATRIX = f"""
    WITH {profile_ctes("credit_accounts", "account_no AS _account, charge_off_flag AS _flag")},
    {_levels("['term_months', 'inquiries', 'secured', 'grade', 'purpose', 'lender']")},
    indicators AS (
        SELECT *, column_name || '_' || coalesce(level, 'null') AS name
        FROM levels WHERE code > 0 OR level IS NULL)
    SELECT
        _account AS account_no,
        try_cast(_flag AS TINYINT) AS target,
        coalesce(list(name ORDER BY slot) FILTER (name IS NOT NULL), []) AS dummies,
        (SELECT count(*)::INT FROM indicators) AS n_dummies
    FROM cells LEFT JOIN indicators
        ON cells.column_name = indicators.column_name AND value IS NOT DISTINCT FROM level
    GROUP BY _account, _flag"""

_BUCKETED_FEATURES = ", ".join(
    f"if({column_stat_sql(name, 'low_card')}, {bucket_category_sql(name)}, {name}) AS {name}"
    for name in ("grade", "purpose", "lender", "branch")
)

DENSE_DUMMY_MATRIX = f"""
    WITH accounts AS (
        WITH {profile_ctes("credit_accounts")}
        SELECT account_no, charge_off_flag, term_months, inquiries, secured, {_BUCKETED_FEATURES}
        FROM credit_accounts),
    cells AS (
        SELECT *, text AS value,
            if(column_name IN ('term_months', 'inquiries'), 'BIGINT', 'VARCHAR') AS dtype
        FROM ({unpivot_sql("accounts", "account_no AS _account, charge_off_flag AS _flag")})),
    {_levels("['term_months', 'inquiries', 'secured', 'grade', 'purpose', 'lender', 'branch']")}
    SELECT
        _account AS account_no,
        try_cast(_flag AS TINYINT) AS target,
        coalesce(
            list((value IS NOT DISTINCT FROM level)::FLOAT ORDER BY slot) FILTER (slot IS NOT NULL),
            []) AS cells
    FROM cells LEFT JOIN (FROM levels WHERE code > 0 OR level IS NULL) USING (column_name)
    GROUP BY _account, _flag"""

REDUCED_TRAINING_MATRIX = f"""
    WITH {profile_ctes("training_rows")},
    reduced AS (
        SELECT *,
            if({column_stat_sql("cat_vara", "low_card")}, {bucket_category_sql("cat_vara")}, cat_vara) AS a,
            if({column_stat_sql("cat_varb", "low_card")}, {bucket_category_sql("cat_varb")}, cat_varb) AS b
        FROM training_rows)
    SELECT
        sample_no,
        try_cast(target AS TINYINT) AS target,
        {float32("num_var1")} AS num_var1,
        {float32("num_var2")} AS num_var2,
        if(a > min(a) OVER (), ['cat_vara_' || a], [])
            || if(b > min(b) OVER (), ['cat_varb_' || b], []) AS dummies,
        (SELECT greatest(count(DISTINCT a), 1) + greatest(count(DISTINCT b), 1) - 2 FROM reduced)
            ::INT AS n_dummies
    FROM reduced"""
