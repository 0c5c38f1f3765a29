"""Derive a reduction plan from the profile of a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from colsift.frames import get_columns_by_type, resolve_columns, select_columns
from colsift.functions import conversions as convert
from colsift.functions.sqltext import is_in, literal
from colsift.operators.categories import retained_category_lists
from colsift.operators.cells import Cells, is_countable_type
from colsift.operators.estimates import (
    is_worth_screening,
    find_near_constant_candidates,
    find_low_cardinality_candidates,
)
from colsift.operators.profile import COUNT_MEASURES, RANGE_MEASURES
from colsift.operators.steps import meets_share_threshold
from colsift.plans.plan import DROP_OUTCOMES, ReductionPlan
from colsift.plans.rules import DEFAULT_RULES, ReductionRules


def derive_plan(
    df: DataFrame, rules: ReductionRules = DEFAULT_RULES, screen: bool | None = None
) -> ReductionPlan:
    """Profile ``df`` and return its reduction plan; see :func:`derive_plan_table`."""
    return ReductionPlan.from_table(derive_plan_table(df, rules, screen))


def derive_plan_table(
    df: DataFrame, rules: ReductionRules = DEFAULT_RULES, screen: bool | None = None
) -> DataFrame:
    """Return the plan as a DataFrame with one row per input column.

    The result has ``column_name``, ``position``, ``n_rows``, ``outcome``, ``dropped`` and ``kept``.

    Value counts shuffle every distinct value, so they are skipped where they cannot affect the
    outcome. With ``screen``, a sketch first rules out columns that can be neither near-constant
    nor categorical. Screening does not change the plan and is enabled by default for large inputs.
    """
    resolve_columns(df, rules.protected)
    columns_to_count = (
        df.columns
        if rules.drops_constant_numbers
        else get_columns_by_type(df, "string")
    )
    if screen is None:
        screen = is_worth_screening(df)
    if screen:
        columns_to_count = _select_columns_to_count(df, columns_to_count, rules)

    cells = Cells(df, columns_to_count)
    counts = cells.counts()
    profile_df = cells.per_column(counts, **profile_aggregates(rules))
    if uncounted_columns := sorted(set(df.columns) - set(columns_to_count)):
        # Unaggregated cells are treated as all distinct, which yields the same outcomes.
        profile_df = profile_df.unionByName(
            Cells(df, uncounted_columns).stats(**profile_aggregates(rules))
        )

    unsupported_columns = [
        name for name, dtype in df.dtypes if not is_countable_type(dtype)
    ]
    outcome_expr = f"if({is_in('column_name', unsupported_columns)}, 'unchanged', {outcome_sql(rules)})"
    outcomes_df = profile_df.selectExpr(
        "column_name", "position", "n_rows", f"{outcome_expr} AS outcome"
    )
    return with_retained_categories(
        outcomes_df, cells.named(counts.filter("text IS NOT NULL")), rules
    )


def profile_aggregates(rules: ReductionRules) -> dict[str, str]:
    """Return the aggregates over a column's value counts that :func:`outcome_sql` requires."""
    is_boolean = convert.is_boolean_text("text", any_case=rules.booleans == "any_case")
    return {
        **COUNT_MEASURES,
        **RANGE_MEASURES,
        "all_boolean": f"count_if(NOT {is_boolean}) = 0",
        "all_whole": f"bool_and({convert.is_whole_number('real')})",
        "all_float32": f"count_if(NOT {convert.is_exact_float32('real')}) = 0",
    }


def outcome_sql(
    rules: ReductionRules,
    n_missing: str = "n_missing",
    distinct_share: str | None = None,
) -> str:
    """Return SQL that selects a column's outcome from the first rule matching its profile.

    ``n_missing`` and ``distinct_share`` override the SQL expressions for those two metrics.
    """
    if distinct_share is None:
        null_adjustment = " + int(n_missing > 0)" if rules.null_is_distinct else ""
        distinct_share = f"(n_distinct{null_adjustment}) / n_rows"
    if rules.mode_rule == "text_only":
        all_rows_condition = meets_share_threshold(
            "mode_count", "n_rows", rules.drop_mode_share
        )
        is_near_constant = f"dtype = 'string' AND {all_rows_condition}"
    else:
        is_near_constant = meets_share_threshold(
            "mode_count", "n_present", rules.drop_mode_share
        )
    is_mostly_missing = meets_share_threshold(
        n_missing, "n_rows", rules.drop_missing_share
    )
    is_droppable = f"NOT {is_in('column_name', rules.protected)}"
    is_floating = is_in("dtype", convert.FLOATING_TYPES)
    max_distinct = "n_rows" if rules.max_categories is None else rules.max_categories
    return f"""CASE
        WHEN n_rows = 0 THEN 'unchanged'
        WHEN {is_droppable} AND {is_mostly_missing} THEN 'mostly_missing'
        WHEN {is_droppable} AND {is_near_constant} THEN 'near_constant'
        WHEN {is_in("dtype", convert.INTEGER_BITS)}
            THEN {convert.smallest_integer_type("min_whole", "max_whole")}
        WHEN {is_floating} AND {rules.promote_whole_floats} AND all_whole
            THEN {convert.smallest_integer_type("min_double", "max_double")}
        WHEN {is_floating} AND (all_float32 OR NOT {rules.lossless_floats}) THEN 'float'
        WHEN dtype != 'string' THEN 'unchanged'
        WHEN all_boolean AND {rules.booleans != "off"} THEN 'boolean'
        WHEN n_distinct BETWEEN 1 AND {max_distinct}
            AND {distinct_share} <= {literal(rules.max_distinct_share)} THEN 'category'
        ELSE 'unchanged' END"""


def with_retained_categories(
    outcomes_df: DataFrame, counts: DataFrame, rules: ReductionRules
) -> DataFrame:
    """Add the ``dropped`` flag and the ``kept`` category list to the per-column outcomes.

    ``counts`` holds the string value counts, keyed by ``column_name``.
    """
    value_counts = counts.selectExpr("column_name", "text AS value", "cnt")
    categories_df = retained_category_lists(value_counts, rules.top_k, rules.min_count)
    return outcomes_df.join(categories_df, "column_name", "left").selectExpr(
        "* EXCEPT (kept)",
        f"{is_in('outcome', DROP_OUTCOMES)} AS dropped",
        "if(outcome = 'category', kept, NULL) AS kept",
    )


def _select_columns_to_count(
    df: DataFrame, columns: list[str], rules: ReductionRules
) -> list[str]:
    """Use sketches to select the ``columns`` that may be near-constant or categorical.

    String columns are screened by estimated cardinality: a column with mode share s has at most
    (1 - s) * rows + 1 distinct values. Other columns are selected only if possibly near-constant.
    """
    string_columns = get_columns_by_type(select_columns(df, columns), "string")
    max_share = max(rules.max_distinct_share, 1 - (rules.drop_mode_share or 1))
    candidates = find_low_cardinality_candidates(
        df, string_columns, max_share * df.count() + 1
    )
    if non_string_columns := sorted(set(columns) - set(string_columns)):
        candidates += find_near_constant_candidates(
            df, non_string_columns, rules.drop_mode_share
        )
    return candidates
