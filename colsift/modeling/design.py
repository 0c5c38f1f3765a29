"""Design matrix encoding: scaled continuous columns followed by one-hot encoded categoricals."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsift.actions import run_concurrently
from colsift.frames import resolve_columns
from colsift.functions.conversions import finite_or_null
from colsift.functions.sqltext import constant_array, quoted
from colsift.modeling.levels import level_counts, collect_ordered_levels
from colsift.modeling.scaling import Scale, fit_scales
from colsift.operators.cells import value_label_sql

# Encoder outputs, in addition to ``n_unseen``: the feature vector and its two parts as arrays.
FEATURES_COL = "_features"
SCALED_COL = "_scaled"
ONE_HOT_COL = "_hot"


class Indicator(NamedTuple):
    """A binary feature that is 1 where ``column`` equals ``level`` (None for missing values).

    If ``inverted``, it is 1 for all other rows instead. ``n_rows`` is the level's training count.
    """

    column: str
    level: str | None
    n_rows: int
    inverted: bool = False

    @property
    def name(self) -> str:
        """The name of the matrix column."""
        level = "null" if self.level is None else self.level
        return (
            f"{self.column}_not_{level}" if self.inverted else f"{self.column}_{level}"
        )


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted pipeline stage that encodes batch or streaming rows as feature vectors.

    Missing or infinite continuous values are imputed with the training mean. A categorical value
    without an indicator matches no level. All other columns are excluded from the vector.

    Columns are packed into two arrays and encoded together, which keeps the query plan small and
    fixed in size. An indexer and an encoder per column would produce thousands of operators.
    """

    layout = Param(
        Params._dummy(), "layout", "scales, categories and indicators, as JSON"
    )

    @classmethod
    def of(
        cls,
        scales: Sequence[Scale],
        categorical: Sequence[str],
        indicators: Sequence[Indicator],
    ) -> FeatureEncoder:
        """Create an encoder from precomputed statistics."""
        encoder = cls()
        layout = {
            "scales": scales,
            "categorical": categorical,
            "indicators": indicators,
        }
        encoder.set(encoder.layout, json.dumps(layout))
        return encoder

    def scales(self) -> list[Scale]:
        """Return the continuous columns and their scaling statistics, in matrix order."""
        return [Scale(*entry) for entry in self._part("scales")]

    def categorical(self) -> list[str]:
        """Return the categorical column names, in matrix order."""
        return self._part("categorical")

    def indicators(self) -> list[Indicator]:
        """Return the indicators, in matrix order."""
        return [Indicator(*entry) for entry in self._part("indicators")]

    def column_names(self) -> list[str]:
        """Return the names of all matrix columns."""
        return [scale.column for scale in self.scales()] + [
            ind.name for ind in self.indicators()
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales = self.scales()
        categorical = self.categorical()
        indicators = self.indicators()
        resolve_columns(dataset, [*(scale.column for scale in scales), *categorical])
        tokens = _LevelTokens(categorical, indicators)
        df = dataset.selectExpr(
            "*",
            f"{_scaled(scales)} AS {SCALED_COL}",
            f"{tokens.of_row(dataset)} AS _tokens",
        )
        vectors = []
        indices = F.array().cast("array<int>")
        if scales or not indicators:
            # Spark ML cannot fit on empty vectors, so emit a single zero if there are no features.
            scaled_vector = array_to_vector(
                F.expr(SCALED_COL if scales else "array(0D)")
            )
            vectors.append((scaled_vector, len(scales) or 1))
        if indicators:
            vectorizer = CountVectorizerModel.from_vocabulary(
                tokens.known(), "_tokens", "_counts"
            )
            df = vectorizer.transform(df)
            indices = F.unwrap_udt("_counts")["indices"]
            vectors.append((F.col("_counts"), len(indicators)))
        df = df.withColumns(
            {ONE_HOT_COL: indices, "n_unseen": F.size("_tokens") - F.size(indices)}
        )
        return _assemble_features(df, vectors).drop("_tokens", "_counts")

    def _part(self, name: str) -> list:
        return json.loads(self.getOrDefault(self.layout))[name]


def fit_feature_encoder(
    df: DataFrame,
    continuous: Sequence[str],
    categorical: Sequence[str],
    *,
    standardize: bool = True,
    null_level: bool = True,
    drop_first: bool = False,
    invert_dominant: bool = False,
    max_levels: int | None = None,
) -> FeatureEncoder:
    """Fit a :class:`FeatureEncoder` by computing scaling statistics and levels from ``df``.

    Levels are sorted in ascending order, followed by null if it occurs and ``null_level`` is set.
    ``drop_first`` omits each column's smallest value.

    ``invert_dominant`` inverts the indicator of a column's majority level, so that sparse input
    produces a sparse matrix. This is equivalent for a linear model with an unconstrained intercept:
    the coefficient only changes sign.

    Each level adds a coefficient, and every task holds all coefficients. Set ``max_levels`` to fail
    fast when the number of levels exceeds that limit.
    """
    continuous, categorical = resolve_columns(df, continuous), resolve_columns(
        df, categorical
    )
    scales, level_rows = run_concurrently(
        df.sparkSession,
        lambda: (
            fit_scales(df, continuous) if standardize else [*map(Scale, continuous)]
        ),
        lambda: collect_ordered_levels(
            level_counts(df, categorical, null_level), max_levels
        ),
    )
    if level_rows is None:
        raise ValueError(f"more than {max_levels:,} levels; bucket the rare ones first")

    indicators = []
    for column, rows in groupby(level_rows, key=lambda row: row["column_name"]):
        counts = {row["level"]: row["n_rows"] for row in rows}
        majority_cutoff = sum(counts.values()) / 2
        levels = [
            Indicator(
                column,
                level,
                n_rows,
                inverted=invert_dominant and n_rows > majority_cutoff,
            )
            for level, n_rows in counts.items()
        ]
        indicators += (
            levels[1:] if drop_first and levels[0].level is not None else levels
        )
    return FeatureEncoder.of(scales, categorical, indicators)


class _LevelTokens:
    """Encodes levels as tokens prefixed by column index, so all indicators share one hash table."""

    def __init__(
        self, categorical: Sequence[str], indicators: Sequence[Indicator]
    ) -> None:
        self._places = {column: index for index, column in enumerate(categorical)}
        self._indicators = indicators

    def known(self) -> list[str]:
        """Return the vocabulary: one token per indicator, in matrix order."""
        return [self._token(ind.column, ind.level) for ind in self._indicators]

    def of_row(self, df: DataFrame) -> str:
        """Build SQL for the tokens of a row's active indicators and unseen levels."""
        dtypes = dict(df.dtypes)
        labels = ", ".join(
            value_label_sql(column, dtypes[column]) for column in self._places
        )
        null_tokens = self._per_column(dict.fromkeys(self._places))
        prefixes = self._per_column(dict.fromkeys(self._places, ""))
        token = f"if(_label IS NULL, {null_tokens}[_at], {prefixes}[_at] || _label)"
        tokens = f"transform(cast(array({labels}) AS array<string>), (_label, _at) -> {token})"

        inverted_levels = {
            ind.column: ind.level for ind in self._indicators if ind.inverted
        }
        if not inverted_levels:
            return tokens
        invert_sql = """CASE
            WHEN _token = _inverted THEN array()
            WHEN _inverted IS NULL THEN array(_token)
            ELSE array(_token, _inverted) END"""
        zip_args = f"{tokens}, {self._per_column(inverted_levels)}"
        return f"flatten(zip_with({zip_args}, (_token, _inverted) -> {invert_sql}))"

    def _per_column(self, levels: dict[str, str | None]) -> str:
        """Build a SQL array with one token per column, or null for columns not in ``levels``."""
        tokens = {
            column: self._token(column, level) for column, level in levels.items()
        }
        return constant_array(map(tokens.get, self._places), "string")

    def _token(self, column: str, level: str | None) -> str:
        index = self._places[column]
        return f"{index}" if level is None else f"{index}={level}"


def _scaled(scales: Sequence[Scale]) -> str:
    if not scales:
        return "cast(array() AS array<double>)"
    columns, means, stddevs = zip(*scales)
    values = ", ".join(f"double({quoted(column)})" for column in columns)
    centred = f"({finite_or_null('_value')} - {constant_array(means, 'double')}[_at])"
    scaled = f"coalesce({centred} / {constant_array(stddevs, 'double')}[_at], 0D)"
    return f"transform(array({values}), (_value, _at) -> {scaled})"


def _assemble_features(
    df: DataFrame, vectors: Sequence[tuple[Column, int]]
) -> DataFrame:
    """Concatenate ``vectors``, given as (column, size) pairs, into ``FEATURES_COL``."""
    names = [f"_part_{i}" for i in range(len(vectors))]
    input_cols = (
        vector.alias(name, metadata=_vector_size_metadata(size))
        for name, (vector, size) in zip(names, vectors)
    )
    assembler = VectorAssembler(inputCols=names, outputCol=FEATURES_COL)
    assembled = assembler.transform(df.select("*", *input_cols)).drop(*names)
    return assembled.withMetadata(
        FEATURES_COL, _vector_size_metadata(sum(size for _, size in vectors))
    )


def _vector_size_metadata(size: int) -> dict:
    """Build size-only vector metadata to avoid copying feature names into every task and file."""
    return {"ml_attr": {"num_attrs": size}}
