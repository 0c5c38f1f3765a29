from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import cycle

import pytest

from colsift.operators import cells
from colsift.operators.profile import column_profile, column_ranges, modal_values
from colsift.sources.parquet import write_parquet
from tests.support.frames import INF, NAN, by_column, executed_plan, sorted_rows, table

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def every_type(spark):
    columns = {
        "`a.b ``c``` bigint": [2**53, 2**53 + 1, 2**53 + 1, None],
        "small tinyint": [10, 9, -3, 10, 9],
        "real double": [-0.0, 0.0, NAN, INF],
        "narrow float": [0.5, 0.5, NAN],
        "text string": ["😀", "￮", "😀", "￮", ""],
        "flag boolean": [True, False],
        "day date": [date(1, 1, 1)],
        "local timestamp_ntz": [NOON, NOON.replace(microsecond=1)],
        "instant timestamp": [NOON.replace(tzinfo=UTC)] * 2,
        "money decimal(30,2)": [Decimal("1.5"), Decimal("1.50")],
        "nothing string": [],
    }
    return table(spark, columns)


def test_column_profile_handles_all_data_types(every_type):
    metrics = (
        "n_missing",
        "n_distinct",
        "mode_count",
        "max_int",
        "min_value",
        "max_value",
    )
    assert by_column(column_profile(every_type), *metrics) == {
        "a.b `c`": (2, 2, 2, 2**53 + 1, 2.0**53, 2.0**53),
        "small": (0, 3, 2, 10, -3.0, 10.0),
        "real": (2, 2, 2, None, 0.0, INF),
        "narrow": (3, 1, 2, None, 0.5, 0.5),
        "text": (0, 3, 2, None, None, None),
        "flag": (3, 2, 1, None, None, None),
        "day": (4, 1, 1, None, None, None),
        "local": (3, 2, 1, None, None, None),
        "instant": (3, 1, 2, None, None, None),
        "money": (3, 1, 2, None, None, None),
        "nothing": (5, 0, 0, None, None, None),
    }


def test_mode_breaks_ties_by_smallest_value(every_type):
    assert by_column(
        modal_values(every_type.drop("instant")), "mode_text", "mode_double"
    ) == {
        "a.b `c`": (str(2**53 + 1), None),
        "small": ("9", None),
        "real": (None, 0.0),
        "narrow": (None, 0.5),
        "text": ("￮", None),
        "flag": ("false", None),
        "day": ("0001-01-01", None),
        "local": ("2024-01-01 12:00:00", None),
        "money": ("1.50", None),
        "nothing": (None, None),
    }


@pytest.mark.parametrize("profile", [column_profile, column_ranges])
def test_null_grouping_key_forms_a_separate_group(spark, profile):
    df = table(
        spark, {"lender string": ["a", "a", None, "b"], "x int": [1, None, 5, None]}
    )
    grouped = sorted_rows(
        profile(df, by=["lender"]), "lender", "n_rows", "n_missing", "max_int"
    )
    assert grouped == [("a", 2, 1, 1), ("b", 1, 1, None), (None, 1, 0, 5)]


def test_rejects_grouping_column_that_collides_with_result_column(every_type):
    with pytest.raises(ValueError, match="rename"):
        column_profile(every_type, by=["text"])


def test_large_wide_table_uses_one_vectorized_scan_per_column_group(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "estimated_bytes", lambda df: 2**50)
    rng = random.Random(3)
    values = {f"c{n}": rng.choices([None, *range(n % 9)], k=40) for n in range(190)}
    dtypes = cycle(["int", "bigint", "bigint"])
    columns = {f"{name} {dtype}": values[name] for name, dtype in zip(values, dtypes)}
    profile = column_profile(
        write_parquet(table(spark, columns).coalesce(1), f"{tmp_path}/wide")
    )

    plan = executed_plan(profile)
    # Expect one scan for each of the three column groups, plus one for the row count.
    assert plan.count("Batched: true") == plan.count("FileScan") == 4
    assert "Expand" not in plan
    counts = {
        name: Counter(v for v in values[name] if v is not None) for name in values
    }
    assert by_column(profile, "n_present", "n_distinct", "mode_count") == {
        name: (count.total(), len(count), max(count.values(), default=0))
        for name, count in counts.items()
    }
