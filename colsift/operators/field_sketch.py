"""Single-scan sketches of raw fields, built without shuffling their values.

Cells are hashed into a few bins per field and format. The bins provide exact counts and ranges, an
upper bound on the mode count and, from their minimum hashes, a distinct count estimate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from colsift.frames import aggregate
from colsift.functions import conversions as convert
from colsift.functions.forms import KIND_TYPES, NUMERIC_KINDS, infer_cell_kind
from colsift.functions.sqltext import is_in
from colsift.operators.fields import unpivot_fields
from colsift.operators.profile import RANGE_MEASURES

_BIN_BITS = 6
# With 64 bins, the probability of overestimating by a factor of three is below 10^-12.
_ESTIMATE_MARGIN = 3
# Sentinel for cells that are not null markers; Spark's fast hash map does not support null keys.
_NO_MARKER = "\0"

_RANGE_REDUCERS = {
    "min_whole": min,
    "max_whole": max,
    "min_double": min,
    "max_double": max,
}
_TYPE_CHECKS = {
    "all_whole": convert.is_whole_number("real"),
    "all_float32": convert.is_exact_float32("real"),
}


@dataclass(frozen=True)
class FieldSketch:
    """A summary of some or all of a field's cells, as ``groups`` keyed by ``form`` and ``mark``."""

    groups: Sequence[Row]

    @property
    def n_cells(self) -> int:
        """The number of cells in the sketch."""
        return sum(sum(group.counts) for group in self.groups)

    def without(self, marks: Sequence[str]) -> FieldSketch:
        """Return a sketch that excludes nulls and the null markers in ``marks``."""
        non_null_groups = (group for group in self.groups if group.form)
        return FieldSketch(
            [group for group in non_null_groups if group.mark not in marks]
        )

    def fitting(self, kind: str) -> FieldSketch:
        """Return a sketch of the cells that can be parsed as ``kind``."""
        compatible_formats = {"text": KIND_TYPES, "number": NUMERIC_KINDS}.get(
            kind, [kind]
        )
        return FieldSketch(
            [group for group in self.groups if group.form in compatible_formats]
        )

    def kind(self) -> str:
        """Return the narrowest kind compatible with all cells, or text if the sketch is empty."""
        return next(
            (k for k in KIND_TYPES if 0 < self.n_cells == self.fitting(k).n_cells),
            "text",
        )

    def most_in_one_value(self) -> int:
        """Return an upper bound on the mode count, regardless of how values are formatted."""
        bin_counts = sum(
            (Counter(dict(zip(g.bins, g.counts))) for g in self.groups), Counter()
        )
        return max(bin_counts.values(), default=0)

    def fewest_values(self) -> float:
        """Return a lower bound on the distinct count that holds with very high probability."""
        min_hashes = [1.0] * 2**_BIN_BITS
        for group in self.groups:
            for bin_id, min_hash in zip(group.bins, group.draws):
                min_hashes[bin_id] = min(min_hashes[bin_id], min_hash)
        return (
            len(min_hashes) ** 2 / sum(min_hashes) - len(min_hashes)
        ) / _ESTIMATE_MARGIN

    def number_facts(self) -> dict[str, object]:
        """Return the numeric min and max, and whether all numbers are whole or exact in float32."""
        return {
            name: reducer({group[name] for group in self.groups} - {None}, default=None)
            for name, reducer in (
                _RANGE_REDUCERS | dict.fromkeys(_TYPE_CHECKS, min)
            ).items()
        }


def sketch_fields(raw: DataFrame, marks: Sequence[str]) -> dict[str, FieldSketch]:
    """Sketch each field of ``raw``, tracking ``marks`` separately so they can be excluded later."""
    cells = unpivot_fields(raw)
    formats_df = (
        cells.rows()
        .filter("cnt > 0")
        .selectExpr(
            "column_id", "text", f"coalesce({infer_cell_kind('text')}, '') AS form"
        )
    )
    parsed_df = formats_df.selectExpr(
        "*", "if(form = 'integer', bigint(text), NULL) AS whole"
    ).selectExpr("*", "if(form = 'number', double(text), double(whole)) AS real")
    hashed_df = parsed_df.selectExpr(
        "*", "if(real IS NULL, xxhash64(text), xxhash64(real)) AS hash"
    )
    binned_df = hashed_df.selectExpr(
        "*",
        f"if({is_in('text', marks)}, text, char({ord(_NO_MARKER)})) AS mark",
        f"hash & {2**_BIN_BITS - 1} AS bin",
    )
    keys = ["column_id", "form", "mark"]
    bin_stats_df = aggregate(
        binned_df,
        [*keys, "bin"],
        cnt="count(1)",
        draw=f"(min(shiftrightunsigned(hash, {_BIN_BITS})) + 1) / {2 ** (64 - _BIN_BITS)}",
        **RANGE_MEASURES,
        **{name: f"min({predicate})" for name, predicate in _TYPE_CHECKS.items()},
    )
    groups_df = aggregate(
        bin_stats_df,
        keys,
        filled="collect_list(struct(bin, cnt, draw))",
        **{
            name: f"{reducer.__name__}({name})"
            for name, reducer in _RANGE_REDUCERS.items()
        },
        **{name: f"min({name})" for name in _TYPE_CHECKS},
    ).selectExpr(
        "* EXCEPT (filled)",
        "filled.bin AS bins",
        "filled.cnt AS counts",
        "filled.draw AS draws",
    )
    groups_by_field = {name: [] for name in raw.columns}
    for group in cells.named(groups_df).collect():
        groups_by_field[group.column_name].append(group)
    return {name: FieldSketch(groups) for name, groups in groups_by_field.items()}
