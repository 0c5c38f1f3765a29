from __future__ import annotations

import csv
import json
import logging
from dataclasses import replace
from datetime import date
from itertools import zip_longest
from unittest.mock import Mock

import pytest

from colsift.plans import csv_plans
from colsift.plans.comparison import compare_variants
from colsift.plans.csv_plans import (
    TWO_PASS,
    VARIANTS,
    derive_csv_plan,
    derive_csv_plans,
)
from colsift.plans.reduce import (
    apply_stored_plan,
    plan_path_for,
    reduce_csv,
    write_reduction,
)
from colsift.sources.csv import CsvInput
from tests.support.frames import executed_plan, scanned_columns, sorted_rows

# Maps each column of a synthetic 1,000-row CSV to its raw values and its expected outcomes under
# the two-pass, one-shot and tolerant variants, given a 500-row head sample.
FIELDS = {
    "key": (range(1_000), "smallint", "smallint", "smallint"),
    "day": (["2024-01-01", "2024-01-02"] * 500, "date", "date", "date"),
    "late_fraction": ([1, 2] * 499 + [2.5], "tinyint", "float", "tinyint"),
    "marked": (["NA", 1, 2] * 333, "tinyint", "tinyint", "category"),
    "one_number": (
        ["1", "01", "+1", "001"] * 250,
        "tinyint",
        "near_constant",
        "near_constant",
    ),
    "upper_flag": (["TRUE", "false"] * 500, "category", "category", "boolean"),
    "late_text": (
        [1, 2] + [""] * 498 + ["x", "y"] * 250,
        "tinyint",
        "category",
        "mostly_missing",
    ),
    "late_variety": (
        ["a", "b"] * 250 + [f"v{n}" for n in range(500)],
        "category",
        "text",
        "text",
    ),
    "sparse": (["open"] * 100, "category", "near_constant", "near_constant"),
}
SMALL_HEAD_VARIANTS = {
    name: replace(variant, head_rows=variant.head_rows and 500)
    for name, variant in VARIANTS.items()
}


@pytest.fixture(scope="module")
def csv_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "loans.csv"
    with path.open("w", newline="") as file:
        rows = zip_longest(*(values for values, *_ in FIELDS.values()))
        csv.writer(file).writerows([FIELDS, *rows])
    return str(path)


def test_each_variant_derives_expected_outcomes(spark, csv_path):
    plans = derive_csv_plans(
        CsvInput(spark, csv_path), list(SMALL_HEAD_VARIANTS.values())
    )
    for name, (_, *outcomes) in FIELDS.items():
        assert [plan[name].outcome for plan in plans] == outcomes, name


def test_compare_variants_reports_column_and_cell_differences(spark, csv_path):
    source = CsvInput(spark, csv_path, ["key", "late_fraction", "one_number"])
    value_cols = (f"{variant}_value" for variant in VARIANTS)
    diff_df = compare_variants(source, SMALL_HEAD_VARIANTS)
    assert sorted_rows(
        diff_df, "scope", "column_name", "n_cells", "source_text", *value_cols
    ) == [
        ("cell", "late_fraction", 1, "2.5", None, "2.5", None),
        ("column", "late_fraction", 1, None, None, None, None),
        ("column", "one_number", 0, None, None, None, None),
    ]


def test_reduce_csv_writes_output_logs_summary_and_saves_reusable_plan(
    spark, csv_path, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "colsift")
    output_path = f"{tmp_path}/out"
    columns = ["key", "day", "marked", "sparse"]
    reduced_df = reduce_csv(
        spark, csv_path, output_path, columns=columns, rows_per_file=400
    ).data
    assert reduced_df.dtypes == [
        ("key", "smallint"),
        ("day", "date"),
        ("marked", "tinyint"),
    ]
    assert sorted_rows(reduced_df)[:2] == [
        (0, date(2024, 1, 1), None),
        (1, date(2024, 1, 2), 1),
    ]
    assert "wrote 1,000 rows and 3 columns in 3 files" in caplog.text
    assert "dropped as near_constant (1): sparse" in caplog.text

    raw_df = CsvInput(spark, csv_path).rows()
    reapplied = apply_stored_plan(
        raw_df, plan_path_for(output_path), f"{tmp_path}/again"
    )
    assert sorted_rows(reapplied.data) == sorted_rows(reduced_df)


def test_reports_are_saved_regardless_of_log_level(spark, csv_path, tmp_path):
    reduce_csv(
        spark, csv_path, f"{tmp_path}/out", columns=["key", "sparse"], rows_per_file=600
    )
    outcome_counts = json.loads((tmp_path / "out.plan" / "_outcomes.json").read_text())
    assert outcome_counts == {"near_constant": 1, "smallint": 1}
    assert json.loads((tmp_path / "out" / "_summary.json").read_text()) == {
        "rows": 1000,
        "files": 2,
        "columns_before": 2,
        "columns_after": 1,
        "outcomes": {"near_constant": ["sparse"], "smallint": ["key"]},
    }


def test_raises_on_row_count_mismatch_after_profiling(spark, csv_path, tmp_path):
    source = CsvInput(spark, csv_path, ["key"])
    with pytest.raises(RuntimeError, match="holds 999 rows, but its source has 1000"):
        write_reduction(
            source.rows().filter("key != '7'"), derive_csv_plan(source), f"{tmp_path}/o"
        )
    assert not (tmp_path / "o" / "_summary.json").exists()


@pytest.mark.parametrize("variant", VARIANTS)
def test_unclosed_quote_does_not_drop_rows(spark, tmp_path, variant):
    lines = [
        f"{number},{'"open' if number == 10 else 'fine'}" for number in range(1_000)
    ]
    (tmp_path / "in.csv").write_text("\n".join(["key,note", *lines]))
    result = reduce_csv(
        spark,
        f"{tmp_path}/in.csv",
        f"{tmp_path}/out",
        variant=SMALL_HEAD_VARIANTS[variant],
    )
    assert sorted_rows(result.data, "key") == list(zip(range(1_000)))


def test_value_counts_skip_keys_timestamps_and_free_text(spark, tmp_path, monkeypatch):
    exprs = {
        "loan_ref": "'L' || id",
        "booked_at": "string(timestamp_seconds(id))",
        "amount": "id % 977",
        "remarks": "'note ' || id % 2000",
        "grade": "char(65 + id % 5)",
        "policy": "if(id = 3, 2, 1)",
    }
    loans_df = spark.range(20_000).selectExpr(
        *(f"{sql} AS {name}" for name, sql in exprs.items())
    )
    loans_df.write.csv(f"{tmp_path}/in", header=True)
    monkeypatch.setattr(csv_plans, "materialized", Mock(wraps=csv_plans.materialized))
    plans = derive_csv_plans(CsvInput(spark, f"{tmp_path}/in"), list(VARIANTS.values()))
    [((counts_df, _), _)] = csv_plans.materialized.call_args_list
    assert scanned_columns(executed_plan(counts_df)) == ["grade", "policy"]
    outcomes = ["text", "timestamp", "smallint", "text", "category", "near_constant"]
    assert [column.outcome for column in plans[1]] == outcomes


def test_reduces_and_compares_csv_with_1400_columns(spark, tmp_path):
    fields = {
        f"{name}_{n}": FIELDS[name] for n in range(350) for name in list(FIELDS)[:4]
    }
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [fields, *zip_longest(*(f[0] for f in fields.values()))]
        )
    variant = replace(TWO_PASS, head_rows=500)
    result = reduce_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", variant=variant)
    assert [column.outcome for column in result.plan] == [
        field[1] for field in fields.values()
    ]
    assert (result.n_rows, result.data.columns) == (1_000, list(fields))
    diff_df = compare_variants(
        CsvInput(spark, f"{tmp_path}/in.csv"), SMALL_HEAD_VARIANTS
    )
    diff_counts_df = (
        diff_df.filter("scope = 'cell'").groupBy("source_text").sum("n_cells")
    )
    assert sorted_rows(diff_counts_df) == [("2.5", 350), ("NA", 333 * 350), (None, 350)]
