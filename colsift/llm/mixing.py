"""Sample a corpus to target shares of sources, languages and topics, using only Spark SQL.

Tokens are summed per combination of levels, and iterative proportional fitting (Deming and Stephan,
1940) rakes that small contingency table until its marginals match the targets. Each cell's fitted
rate is the sampling probability of its documents. Documents are never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.functions.sqltext import literal, map_lookup, quoted
from colsift.llm.common.columns import private_name, text_sql
from colsift.llm.common.steps import MAX_BROADCAST_ROWS, broadcast_if_small, stored
from colsift.llm.common.words import WORD_PATTERN

logger = logging.getLogger(__name__)

# Relative weights by level, or an exponent applied to each level's observed share.
type Target = Mapping[object, float] | float

# Exponents below 1 flatten the distribution, upweighting small sources, languages and topics.
FLATTENED: Mapping[str, Target] = {"source": 0.7, "lang": 0.7, "topic": 0.7}
KEEP_SHARE = 0.5
TOPIC_BITS = 3

_SWEEPS_IN_ONE_TASK = 4
_MAX_FACTOR = 1e9


def with_tokens_and_topic(
    docs: DataFrame, topic_bits: int = TOPIC_BITS, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a ``topic``, for corpora without topic labels.

    The topic is a SimHash of a text's long-word counts over ``topic_bits`` random hyperplanes, so
    texts with a similar vocabulary tend to share it. A null text has topic 0.
    """
    majority_vote = (
        "2 * size(filter(hashes, hash -> getbit(hash, bit) = 1)) > size(hashes)"
    )
    add_bit = f"(topic, bit) -> 2 * topic + int({majority_vote})"
    hashes = "transform(filter(words, word -> length(word) > 6), word -> xxhash64(lower(word)))"
    simhash = f"aggregate(sequence(1, {topic_bits}), 0, {add_bit})"
    topic = f"transform(array({hashes}), hashes -> {simhash})"
    words = (
        f"array(regexp_extract_all({text_sql(text_col)}, {literal(WORD_PATTERN)}, 0))"
    )
    count_and_topic = (
        f"transform({words}, words -> struct(bigint(size(words)), {topic}[0]))"
    )
    other_cols = map(quoted, docs.drop("n_tokens", "topic").columns)
    return docs.selectExpr(
        *other_cols, f"inline({count_and_topic}) AS (n_tokens, topic)"
    )


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    Attributes:
        dimensions: The columns that were raked.
        cells: One row per combination of levels, with its hash ``cell`` and its ``probability``.
        n_cells: The number of combinations.
        error: The maximum relative error of any marginal, after redistributing the shortfall.
        shortfall: Per dimension, the number of tokens by which levels fall short of their targets.
    """

    dimensions: Sequence[str]
    cells: DataFrame
    n_cells: int
    error: float
    shortfall: Mapping[str, float]

    def draw(
        self, docs: DataFrame, seed: int = 0, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Add ``probability`` and ``sampled`` to ``docs``, replacing any columns with those names.

        Sampling uses a hash of ``seed`` and the ``keys`` columns, so it is deterministic and rows
        with equal keys get the same random value. A combination not seen in raking has probability 0.
        """
        cell_col = private_name("cell")
        rate_col = private_name("rate")
        rates = broadcast_if_small(self.cells.toDF(cell_col, rate_col), self.n_cells)
        joined = docs.join(
            rates, F.expr(f"{_level_hash(self.dimensions)} = {cell_col}"), "left"
        )
        uniform = f"pmod(xxhash64({seed}, {_level_hash(keys)}), {2**53}) / {2**53}"
        return (
            joined.withColumn("probability", F.expr(f"coalesce({rate_col}, 0)"))
            .withColumn("sampled", F.expr(f"{uniform} < probability"))
            .drop(cell_col, rate_col)
        )


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target] = FLATTENED,
    keep_share: float = KEEP_SHARE,
    *,
    tokens_col: str = "n_tokens",
    tolerance: float = 1e-3,
    max_sweeps: int = 40,
) -> Mixture:
    """Fit probabilities that sample ``keep_share`` of the tokens in the target proportions.

    Sampling is without replacement, so a level that is too small for its share is kept in full and
    the deficit is redistributed to the other levels, with a warning and a :attr:`Mixture.shortfall`.
    The token budget is reduced only if the weighted levels have too few tokens. If the targets
    conflict, fitting stops after ``max_sweeps`` with a warning and a residual :attr:`Mixture.error`.

    Null is treated as a regular level, and levels without a weight are not sampled. Weights of
    absent levels are ignored. Null or negative token counts are treated as 0, and duplicate rows
    are each counted.
    """
    if not 0 < keep_share <= 1 or not targets:
        raise ValueError(
            "at least one target is needed, and a share of the tokens in (0, 1]"
        )
    axes = range(len(targets))
    levels = docs.selectExpr(
        f"{_level_hash(list(targets))} AS cell",
        *(f"string({quoted(name)}) AS level{i}" for i, name in enumerate(targets)),
        f"double(greatest({quoted(tokens_col)}, 0)) AS tokens",
    )
    cells = aggregate(
        levels, ["cell", *(f"level{i}" for i in axes)], tokens="sum(tokens)"
    )
    cells = stored(cells, "mixture-cells")
    table = _ContingencyTable(cells.count())
    cells = table.with_weights(cells, list(targets.values()))
    cells, axis_shortfalls = table.with_goals(cells, axes, keep_share)
    shortfall = dict(zip(targets, axis_shortfalls))
    for name, tokens in shortfall.items():
        if tokens:
            logger.warning(
                "levels of %s are taken whole, %.1f tokens short in all", name, tokens
            )

    error_exprs = (f"nvl(abs(try_divide(margin{i}, goal{i}) - 1), 0)" for i in axes)
    max_error_expr = f"nvl(max(greatest(0, {', '.join(error_exprs)})), 0)"
    for _ in range(0, max(max_sweeps, 1), table.sweeps_per_step):
        cells = table.swept(cells, axes)
        if (error := cells.selectExpr(max_error_expr).first()[0]) <= tolerance:
            break
    else:
        logger.warning(
            "the targets cannot all be met; one is missed by %.1f%%", 100 * error
        )
    rates = cells.selectExpr("cell", "least(factor, 1) AS probability")
    return Mixture(list(targets), rates, table.n_cells, error, shortfall)


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = FLATTENED,
    keep_share: float = KEEP_SHARE,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``docs`` with the probabilities from :func:`rake` and return the rows unchanged.

    Token counts and ``topic`` come from :func:`with_tokens_and_topic`; input columns with the same
    names pass through untouched. A null, empty or very long text gets the probability of its
    combination. Duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    row_col = private_name("row")
    sample_key_col = private_name("luck")
    wrapped = docs.selectExpr(
        "*",
        f"struct(*) AS {row_col}",
        f"{_level_hash([id_col, text_col])} AS {sample_key_col}",
    )
    tagged = with_tokens_and_topic(wrapped, text_col=text_col)
    tagged = stored(
        tagged.selectExpr(row_col, sample_key_col, "n_tokens", *map(quoted, targets)),
        "tagged",
    )
    flagged = rake(tagged, targets, keep_share).draw(tagged, seed, [sample_key_col])
    return flagged.filter("sampled").select(f"{row_col}.*")


def _level_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'{quoted(name)} IS NULL, {quoted(name)}' for name in columns)})"


@dataclass(frozen=True)
class _ContingencyTable:
    """Raking operations on ``n_cells`` cells: small tables run in one task, larger ones shuffle."""

    n_cells: int

    @property
    def is_small(self) -> bool:
        return self.n_cells <= MAX_BROADCAST_ROWS

    @property
    def sweeps_per_step(self) -> int:
        return _SWEEPS_IN_ONE_TASK if self.is_small else 1

    def with_weights(self, cells: DataFrame, targets: Sequence[Target]) -> DataFrame:
        """Add each level's ``weight`` and token ``supply``, and the cell's fraction of it (``part``).

        A cell is ``wanted`` if all its levels have a positive weight, and only those cells supply
        tokens. Weighting cells by ``part`` allows summing over levels without a group-by.
        """
        axes = range(len(targets))
        for i, target in enumerate(targets):
            weight_expr = (
                f"if(margin{i} > 0, {self._weight(target, i)}, 0) AS weight{i}"
            )
            fraction_expr = f"nvl(try_divide(tokens, margin{i}), 0) AS part{i}"
            cells = self._with_margin(cells, i, "tokens").selectExpr(
                "*", weight_expr, fraction_expr
            )
        cells = cells.withColumn(
            "wanted", F.expr(" AND ".join(f"weight{i} > 0" for i in axes))
        )
        for i in axes:
            cells = self._with_margin(cells, i, "if(wanted, tokens, 0)")
            cells = cells.withColumnRenamed(f"margin{i}", f"supply{i}")
        return stored(cells, "weighted-cells")

    def with_goals(
        self, cells: DataFrame, axes: range, keep_share: float
    ) -> tuple[DataFrame, Sequence[float]]:
        """Add target marginals and an initial ``factor``; also return the shortfall per axis."""

        def compute_totals(*exprs: str) -> Sequence[float]:
            return cells.selectExpr(*(f"nvl(sum({expr}), 0)" for expr in exprs)).first()

        weights = (f"weight{i} * part{i}" for i in axes)
        n_tokens, supply, *weights = compute_totals(
            "tokens", "if(wanted, tokens, 0)", *weights
        )
        budget = keep_share * n_tokens
        if supply < budget:
            logger.warning(
                "the levels with a weight hold only %.0f of %.0f tokens", supply, budget
            )
        goal_exprs = []
        saturation_conditions = []
        shortfall = []
        for i, weight in zip(axes, weights):
            rate = budget / weight if weight else 0.0
            prev_n_saturated = 0
            shortfall_expr = (
                f"greatest(weight{i} * {literal(rate)} - supply{i}, 0) * part{i}"
            )
            # Redistribute the shortfall of saturated levels to the others, which may saturate too.
            while True:
                is_saturated = f"supply{i} <= weight{i} * {literal(rate)}"
                n_saturated, saturated_tokens, remaining_weight, axis_shortfall = (
                    compute_totals(
                        f"int({is_saturated})",
                        f"if({is_saturated} AND wanted, tokens, 0)",
                        f"if({is_saturated}, 0, weight{i} * part{i})",
                        shortfall_expr,
                    )
                )
                if n_saturated <= prev_n_saturated or not remaining_weight:
                    break
                rate = max(rate, (budget - saturated_tokens) / remaining_weight)
                prev_n_saturated = n_saturated
            goal_exprs.append(
                f"least(supply{i}, weight{i} * {literal(rate)}) AS goal{i}"
            )
            saturation_conditions.append(is_saturated)
            shortfall.append(round(axis_shortfall, 1))
        keep_all_expr = f"wanted AND ({' OR '.join(saturation_conditions)}) AS whole"
        factor_expr = f"if(whole, 1, {literal(float(keep_share))}) AS factor"
        return (
            cells.selectExpr("*", *goal_exprs, keep_all_expr).selectExpr(
                "*", factor_expr
            ),
            shortfall,
        )

    def swept(self, cells: DataFrame, axes: range) -> DataFrame:
        """Scale unsaturated cells to each axis's targets in turn, then recompute all marginals."""
        expected_tokens = "tokens * least(factor, 1)"
        for i in self.sweeps_per_step * list(axes):
            scaled = (
                f"least(factor * nvl(try_divide(goal{i}, margin{i}), 0), {_MAX_FACTOR})"
            )
            factor = F.expr(f"if(whole, 1, {scaled})")
            cells = self._with_margin(cells, i, expected_tokens).withColumn(
                "factor", factor
            )
        for i in axes:
            cells = self._with_margin(cells, i, expected_tokens)
        return stored(cells, "raked-cells")

    def _with_margin(self, cells: DataFrame, axis: int, amount: str) -> DataFrame:
        """Add the marginal sum of ``amount`` for each cell's level on ``axis``."""
        if self.is_small:
            total = F.expr(f"sum({amount}) OVER (PARTITION BY level{axis})")
            return cells.coalesce(1).withColumn(f"margin{axis}", total)
        sums = aggregate(cells, [f"level{axis}"], total=f"sum({amount})").toDF(
            "level", f"margin{axis}"
        )
        joined = cells.drop(f"margin{axis}").join(
            sums, F.expr(f"level{axis} <=> level")
        )
        return stored(joined.drop("level"), "cell-margins")

    @staticmethod
    def _weight(target: Target, axis: int) -> str:
        if not isinstance(target, Mapping):
            return f"pow(margin{axis}, {literal(float(target))})"
        if min(target.values(), default=0) < 0:
            raise ValueError("a target weight cannot be negative")
        level_weights = {
            str(level): float(weight)
            for level, weight in target.items()
            if level is not None
        }
        null_weight = literal(float(target.get(None, 0)))
        return f"if(level{axis} IS NULL, {null_weight}, nvl({map_lookup(f'level{axis}', level_weights)}, 0D))"
