"""Feature type inference for linear models, based on column cardinality and names."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from colsift.frames import materialize_report, select_columns, union_all
from colsift.functions.conversions import DATETIME_TYPES, FLOATING_TYPES, INTEGER_BITS
from colsift.functions.sqltext import is_in, literal
from colsift.operators.cells import is_countable_type
from colsift.operators.estimates import (
    DISTINCT_TOLERANCE,
    EXACT_UP_TO,
    approx_distinct,
    is_worth_screening,
)
from colsift.operators.profile import column_profile

# Words that mark a column as an identifier. Names are not split on "_", so user_id does not match.
ID_WORDS = ("id", "uuid", "guid", "ssn", "account", "email")

# SQL predicate that selects the columns of each feature list.
_FEATURE_LIST_PREDICATES = {
    "categorical": "suggested_kind = 'categorical'",
    "high_cardinality": "suggested_kind = 'high_card_cat'",
    "continuous": "suggested_kind = 'continuous'",
    "id_like_or_constant": "reason != ''",
}


@dataclass(frozen=True)
class FeatureRules:
    """Thresholds for feature type inference. Ratios are distinct count / non-missing count.

    Attributes:
        low_card_max_unique: A numeric column is continuous only if its distinct count exceeds this
            and its ratio exceeds half of ``high_card_min_ratio``.
        high_card_min_unique: Distinct count at which a categorical column is high-cardinality.
        high_card_min_ratio: Ratio at which a categorical column is high-cardinality.
        id_min_ratio: Ratio at which a column of any type is treated as an identifier.
        drop_constant: Drop columns with at most one value; otherwise classify and flag them.
    """

    low_card_max_unique: int = 20
    high_card_min_unique: int = 50
    high_card_min_ratio: float = 0.20
    id_min_ratio: float = 0.98
    drop_constant: bool = True


DEFAULT_FEATURE_RULES = FeatureRules()


@dataclass(frozen=True)
class FeatureTypes:
    """Sorted column names for each feature type, with the underlying :func:`feature_summary`."""

    categorical: list[str]
    high_cardinality: list[str]
    continuous: list[str]
    id_like_or_constant: list[str]
    summary: DataFrame


def infer_feature_types(
    df: DataFrame,
    target: str | None = None,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
    approximate: bool = False,
) -> FeatureTypes:
    """Classify all non-target columns, profiling ``df`` once; see :func:`classify_columns`."""
    classified = materialize_report(classify_columns(df, target, rules, approximate))
    return FeatureTypes(
        **_collect_feature_lists(classified), summary=feature_summary(classified)
    )


def select_model_features(
    df: DataFrame,
    target: str,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
    approximate: bool = False,
) -> tuple[list[str], list[str]]:
    """Return the continuous and categorical columns, as defined by :func:`infer_feature_types`.

    Datetime columns and columns with ID-like names are pruned before the scan, since they cannot
    qualify and tend to have the highest cardinality.
    """
    candidates = [
        c for c, dtype in df.dtypes if dtype not in DATETIME_TYPES and not is_id_name(c)
    ]
    classified = infer_column_kinds(
        select_columns(df, candidates), target, rules, approximate
    )
    columns_by_kind = _collect_feature_lists(classified)
    return columns_by_kind["continuous"], columns_by_kind["categorical"]


def classify_columns(
    df: DataFrame,
    target: str | None = None,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
    approximate: bool = False,
) -> DataFrame:
    """Return one row per column with its ``suggested_kind``, excluding ``target`` if present.

    Kinds are drop, datetime, continuous, high_card_cat, categorical and other (for nested types).
    Each row also includes the counts, three flags for uninformative columns (``by_name``,
    ``by_uniqueness`` and ``is_constant``) and the resulting ``reason``.

    With ``approximate``, distinct counts are estimated with sketches to avoid shuffling values.
    Only columns with an estimate near a threshold are counted exactly, so the kinds are the same
    in both modes.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != target}
    is_uncountable = is_in(
        "column_name", (name for name in dtypes if not is_countable_type(dtypes[name]))
    )

    def classify(profile: DataFrame, n_unique_sql: str) -> DataFrame:
        counts = profile.selectExpr(
            "column_name",
            "dtype",
            f"if({is_uncountable}, NULL, n_present) AS n_present",
            f"if({is_uncountable}, NULL, {n_unique_sql}) AS n_unique",
        )
        return _with_kinds(counts, dtypes, rules)

    if not approximate:
        return classify(column_profile(df, dtypes), "n_distinct")
    estimates = materialize_report(approx_distinct(df, dtypes))
    margin = f"if(distinct_estimate <= {EXACT_UP_TO}, 0, distinct_estimate * {DISTINCT_TOLERANCE})"
    bounds = union_all(
        classify(estimates, f"distinct_estimate {sign} {margin}") for sign in "-+"
    )
    bound_kinds = set(
        bounds.select("column_name", "suggested_kind", "reason").collect()
    )
    borderline = [
        name for name, n in Counter(name for name, *_ in bound_kinds).items() if n > 1
    ]
    unambiguous = estimates.filter(f"NOT {is_in('column_name', borderline)}")
    recounted = (
        [classify(column_profile(df, borderline), "n_distinct")] if borderline else []
    )
    return union_all([classify(unambiguous, "distinct_estimate"), *recounted])


def infer_column_kinds(
    df: DataFrame,
    target: str | None = None,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
    approximate: bool = False,
) -> DataFrame:
    """Run :func:`classify_columns` and omit the counts, so large tables can use estimates."""
    classified = classify_columns(
        df, target, rules, approximate or is_worth_screening(df)
    )
    return classified.select("column_name", "suggested_kind", "reason")


def feature_summary(classified: DataFrame) -> DataFrame:
    """Summarize :func:`classify_columns`, sorted by kind and name, excluding dropped constants."""
    filtered = classified.filter(
        "NOT (suggested_kind = 'drop' AND reason = 'constant')"
    )
    return filtered.selectExpr(
        "column_name", "dtype", "n_unique", "pct_unique", "suggested_kind", "reason"
    ).orderBy("suggested_kind", "column_name")


def feature_lists(classified: DataFrame) -> DataFrame:
    """Group classified columns into four rows of ``list_name``, ``n_columns``, ``column_names``."""
    map_entries = ", ".join(
        f"{literal(name)}, sort_array(collect_list(if({predicate}, column_name, NULL)))"
        for name, predicate in _FEATURE_LIST_PREDICATES.items()
    )
    return (
        classified.selectExpr(f"map({map_entries}) AS lists")
        .selectExpr("explode(lists) AS (list_name, column_names)")
        .selectExpr("list_name", "size(column_names) AS n_columns", "column_names")
    )


def is_id_name(name: str) -> bool:
    """Return whether a column name contains any of ``ID_WORDS`` as a whole word."""
    return any(word in ID_WORDS for word in re.split(r"\W+", name.lower()))


def _collect_feature_lists(classified: DataFrame) -> dict[str, list[str]]:
    flag_exprs = (
        f"{predicate} AS {name}" for name, predicate in _FEATURE_LIST_PREDICATES.items()
    )
    rows = classified.selectExpr("column_name", *flag_exprs).collect()
    return {
        name: sorted(row.column_name for row in rows if row[name])
        for name in _FEATURE_LIST_PREDICATES
    }


def _with_kinds(
    counts: DataFrame, features: Iterable[str], rules: FeatureRules
) -> DataFrame:
    flagged = counts.selectExpr(
        "*",
        "try_divide(n_unique, n_present) AS pct_unique",
        f"{is_in('column_name', filter(is_id_name, features))} AS by_name",
        f"n_present > 0 AND n_unique >= {literal(rules.id_min_ratio)} * n_present AS by_uniqueness",
        "n_unique <= 1 AS is_constant",
    )
    reason_sql = f"""CASE
        WHEN is_constant AND {rules.drop_constant} THEN 'constant'
        WHEN by_name OR by_uniqueness THEN 'id-like'
        WHEN is_constant THEN 'constant'
        ELSE '' END"""
    return flagged.selectExpr(
        "*", f"{_feature_kind_sql(rules)} AS suggested_kind", f"{reason_sql} AS reason"
    )


def _feature_kind_sql(rules: FeatureRules) -> str:
    is_numeric = (
        f"({is_in('dtype', [*INTEGER_BITS, *FLOATING_TYPES])} OR dtype LIKE 'decimal%')"
    )
    return f"""CASE
        WHEN by_name OR by_uniqueness OR is_constant AND {rules.drop_constant} THEN 'drop'
        WHEN n_unique IS NULL THEN 'other'
        WHEN {is_in("dtype", DATETIME_TYPES)} THEN 'datetime'
        WHEN {is_numeric} AND n_unique > {rules.low_card_max_unique}
            AND pct_unique > {literal(rules.high_card_min_ratio / 2)} THEN 'continuous'
        WHEN n_unique >= {rules.high_card_min_unique}
            OR pct_unique >= {literal(rules.high_card_min_ratio)} THEN 'high_card_cat'
        ELSE 'categorical' END"""
