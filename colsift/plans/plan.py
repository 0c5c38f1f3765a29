"""A reduction plan: one decision per column, small enough to review, store and reuse."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import resolve_columns, create_local_df
from colsift.functions import conversions as convert
from colsift.functions.forms import KIND_TYPES, parse_as_kind
from colsift.functions.sqltext import count_true, is_in, quoted
from colsift.sources.parquet import write_parquet

DROP_OUTCOMES = ("mostly_missing", "near_constant")
CONVERTING_OUTCOMES = (*convert.INTEGER_BITS, "float", "boolean", "category")
# A CSV field that is parsed but not otherwise converted uses its kind as its outcome.
PASSTHROUGH_OUTCOMES = ("unchanged", *KIND_TYPES)

PLAN_SCHEMA = (
    "column_name string, position int, outcome string, dropped boolean, kept array<string>,"
    " kind string, marks array<string>"
)

# The kind used to parse string input for a column with a numeric outcome.
_KIND_BY_OUTCOME = {**dict.fromkeys(convert.INTEGER_BITS, "integer"), "float": "number"}


@dataclass(frozen=True)
class ColumnPlan:
    """The reduction decision for a single column.

    Attributes:
        name: Column name.
        outcome: The drop reason, target type or passthrough outcome.
        kept: For a category, the retained (unbucketed) values, most frequent first.
        kind: For a raw CSV field, the kind it is parsed as before conversion.
        marks: For a raw CSV field, the null markers (strings treated as missing).
    """

    name: str
    outcome: str
    kept: tuple[str, ...] = ()
    kind: str | None = None
    marks: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if (
            self.outcome
            not in DROP_OUTCOMES + CONVERTING_OUTCOMES + PASSTHROUGH_OUTCOMES
        ):
            raise ValueError(f"{self.name}: unknown outcome {self.outcome!r}")
        if bool(self.kept) != (self.outcome == "category"):
            raise ValueError(
                f"{self.name}: a category, and nothing else, needs kept values"
            )

    @property
    def dropped(self) -> bool:
        """Whether the column is dropped from the output."""
        return self.outcome in DROP_OUTCOMES

    @property
    def nulls_misfits(self) -> bool:
        """Whether values that do not fit the target type become null."""
        return self.outcome in (*convert.INTEGER_BITS, "boolean")

    def stored(self, dtype: str) -> str:
        """Return SQL that converts the column from source type ``dtype`` to its stored form."""
        value, dtype = self._typed(dtype)
        is_floating = dtype in convert.FLOATING_TYPES
        string_value = value if dtype == "string" else f"string({value})"
        if self.outcome in convert.INTEGER_BITS:
            cast_fn = convert.whole_to_integer if is_floating else convert.to_integer
            return cast_fn(value, self.outcome)
        if self.outcome == "float":
            return convert.to_float32(value)
        if self.outcome == "boolean":
            return convert.to_boolean(string_value)
        if self.outcome == "category":
            return convert.bucket_category(string_value, self.kept)
        return convert.nan_to_null(value) if is_floating else value

    def misfit(self, dtype: str) -> str:
        """Return SQL that flags values the conversion nulls or buckets; null for missing input."""
        value = quoted(self.name)
        if dtype in convert.FLOATING_TYPES:
            value = convert.nan_to_null(value)
        elif dtype == "string":
            value = parse_as_kind(value, "text", self.marks)
        if self.outcome == "category":
            return f"NOT {is_in(f'string({value})', self.kept)}"
        return f"if({value} IS NULL, NULL, {self.stored(dtype)} IS NULL)"

    def _typed(self, dtype: str) -> tuple[str, str]:
        """Return the column's SQL expression and data type after any string parsing."""
        kind = self.kind or _KIND_BY_OUTCOME.get(self.outcome)
        # Null markers are never retained categories, so they map to OTHER without a separate check.
        if dtype != "string" or kind is None or self.outcome == "category":
            return quoted(self.name), dtype
        return parse_as_kind(quoted(self.name), kind, self.marks), KIND_TYPES[kind]


class ReductionPlan:
    """The column plans for a table, in column order.

    Its size is bounded by the number of columns times ``top_k``, regardless of the row count.
    ``n_profiled`` is the profiled row count; it is set on derived plans but not on loaded ones.
    """

    def __init__(
        self, columns: Iterable[ColumnPlan], n_profiled: int | None = None
    ) -> None:
        self.n_profiled = n_profiled
        column_plans = list(columns)
        self._columns = {column.name: column for column in column_plans}
        if len(self._columns) < len(column_plans):
            raise ValueError("a plan holds one decision per column")

    def __iter__(self) -> Iterator[ColumnPlan]:
        return iter(self._columns.values())

    def __len__(self) -> int:
        return len(self._columns)

    def __getitem__(self, name: str) -> ColumnPlan:
        return self._columns[name]

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ReductionPlan) and list(self) == list(other)

    def __repr__(self) -> str:
        return f"ReductionPlan({self.outcome_counts()})"

    @classmethod
    def from_table(cls, plan_df: DataFrame) -> ReductionPlan:
        """Build a plan from a ``PLAN_SCHEMA`` DataFrame; ``kind`` and ``marks`` are optional."""
        rows = sorted(
            (row.asDict() for row in plan_df.collect()), key=lambda row: row["position"]
        )
        columns = (
            ColumnPlan(
                row["column_name"],
                row["outcome"],
                tuple(row["kept"] or ()),
                row.get("kind"),
                tuple(row.get("marks") or ()),
            )
            for row in rows
        )
        return cls(columns, rows[0].get("n_rows") if rows else None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReductionPlan:
        """Load a plan that :meth:`save` wrote to ``path``."""
        return cls.from_table(spark.read.schema(PLAN_SCHEMA).parquet(path))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the plan as a ``PLAN_SCHEMA`` DataFrame."""
        rows = (
            (
                c.name,
                position,
                c.outcome,
                c.dropped,
                c.kept or None,
                c.kind,
                c.marks or None,
            )
            for position, c in enumerate(self, start=1)
        )
        return create_local_df(spark, rows, PLAN_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the plan to Parquet and return the written table."""
        return write_parquet(self.to_table(spark).coalesce(1), path)

    def outcome_counts(self) -> dict[str, int]:
        """Return the number of columns per outcome."""
        return dict(sorted(Counter(column.outcome for column in self).items()))

    def names(self, *outcomes: str) -> list[str]:
        """Return the names of the columns whose outcome is in ``outcomes``."""
        return [column.name for column in self if column.outcome in outcomes]

    def apply(
        self, df: DataFrame, *, carry: Sequence[str] = (), lost_count: str | None = None
    ) -> DataFrame:
        """Apply the plan to a batch or streaming ``df`` as one row-preserving, map-only projection.

        Columns not in the plan are dropped unless listed in ``carry``. Values that violate their
        column plan become null or ``OTHER``. ``lost_count`` names an extra column that counts the
        integer and boolean values nulled this way in each row.
        """
        retained = [column for column in self if not column.dropped]
        resolve_columns(df, [*carry, *(column.name for column in retained)])
        dtypes = dict(df.dtypes)
        select_exprs = [quoted(name) for name in carry]
        select_exprs += (
            f"{c.stored(dtypes[c.name])} AS {quoted(c.name)}" for c in retained
        )
        if lost_count:
            loss_conditions = (
                c.misfit(dtypes[c.name]) for c in retained if c.nulls_misfits
            )
            select_exprs.append(
                f"{count_true(loss_conditions)} AS {quoted(lost_count)}"
            )
        return df.selectExpr(*select_exprs)
