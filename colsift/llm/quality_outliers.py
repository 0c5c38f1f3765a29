"""Reject documents whose text statistics are outliers for their language and source.

Fixed thresholds only suit one kind of text, so each language and source gets its own baseline,
estimated robustly so that low-quality documents cannot inflate it. Everything runs as Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.functions.sqltext import literal, quoted
from colsift.llm.common.columns import private_name, text_column
from colsift.llm.common.steps import broadcast_if_small, stored
from colsift.llm.robust_scatter import (
    SUPPORT_FRACTION,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from colsift.llm.text_statistics import with_text_statistics

# Feature expressions and their standard deviation floors. Length is excluded because a long text
# is not necessarily low quality. The asinh of a fraction's odds is a smoothed logit: close to the
# fraction when it is small, but unbounded, so repetition alone can reject a document.
FEATURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.05,
    "log1p(n_symbols / greatest(n_words, 1))": 0.03,
    "asinh(n_dup_lines / greatest(n_lines - n_dup_lines, 1))": 0.12,
    "asinh(n_repeat_words / greatest(n_words - n_repeat_words, 1))": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        tail: Fraction of normally distributed documents that the distance threshold would reject.
        support: Fraction of each group assumed to be free of outliers.
        min_group: Minimum number of distinct documents for a group to get its own estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    support: float = SUPPORT_FRACTION
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    group_by: Sequence[str] = ("lang", "source"),
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with its statistics, ``base_failed``, ``distance`` and ``kept``.

    A minimum covariance determinant estimate is fitted per group on the documents that pass the
    base rules, and ``distance`` is the Mahalanobis distance from it. A group that is too small
    falls back to the next coarser one: its language, then the corpus. If the corpus is also too
    small, the distance is null and only the base rules apply.

    All rows are returned, so empty input gives an empty result. Null or empty text fails the base
    rules, and there is no maximum length. A null language or source forms its own group. Duplicate
    texts count once per group, so they cannot bias its estimate; distinct texts all count, even
    with equal statistics. Other columns pass through unless an output column has the same name.
    """
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    hash_col = private_name("content")
    stats = with_text_statistics(docs, text_col)
    stats = stats.withColumn(hash_col, F.xxhash64(text_column(text_col)))
    stats = stats.drop(text_col, "distance", "kept")
    base_failed = F.expr(f"n_words < {rules.min_words} OR {too_repetitive}")
    depths = range(len(group_by), -1, -1)
    group_keys = {
        private_name("group"): F.expr(_group_key(group_by[:depth])) for depth in depths
    }
    flagged = stored(
        stats.withColumns({"base_failed": base_failed, **group_keys}), "text-statistics"
    )

    features_sql = f"array({', '.join(FEATURES)})"
    points = flagged.filter("NOT base_failed").selectExpr(
        f"explode(array({', '.join(group_keys)})) AS group",
        f"{features_sql} AS point",
        hash_col,
    )
    points = stored(points.distinct().drop(hash_col), "quality-points")
    estimates = fit_mcd(points, list(FEATURES.values()), rules.support, rules.min_group)
    estimates = broadcast_if_small(estimates, estimates.count())

    estimate_col = private_name("estimate")
    candidate_cols = [private_name("estimate") for _ in group_keys]
    for group_col, candidate_col in zip(group_keys, candidate_cols):
        flagged = flagged.join(
            estimates.toDF(group_col, candidate_col), group_col, "left"
        ).drop(group_col)
    threshold = chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    distance_sql = (
        f"sqrt(abs({squared_distance(features_sql, estimate_col, len(FEATURES))}))"
    )
    return (
        flagged.withColumn(estimate_col, F.coalesce(*candidate_cols))
        .withColumn("distance", F.expr(distance_sql))
        .withColumn(
            "kept",
            F.expr(f"NOT base_failed AND nvl(distance <= {literal(threshold)}, true)"),
        )
        .drop(hash_col, estimate_col, *candidate_cols)
    )


def _group_key(columns: Sequence[str]) -> str:
    parts = (f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return f"xxhash64({', '.join([str(len(columns)), *parts])})"
