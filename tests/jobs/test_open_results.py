"""Check error bounds and invariants for jobs with approximate or non-unique results."""

from __future__ import annotations

import pytest

from colsift.jobs import features, gates, profiling, reduction
from colsift.jobs.profiling_sql import COLUMN_PROFILE_WIDE

pytestmark = pytest.mark.parametrize("runs", ["awkward", "empty"], indirect=True)


def pair_with_exact_profile(runs, job, left_out=()):
    exact = {
        row["column_name"]: row for row in runs.sql(COLUMN_PROFILE_WIDE).to_pylist()
    }
    rows = runs.result(job).to_pylist()
    assert sorted([*(row["column_name"] for row in rows), *left_out]) == sorted(exact)
    return [(row, exact[row["column_name"]]) for row in rows]


@pytest.mark.parametrize("job", [profiling.approx_distinct_wide])
def test_distinct_estimates_are_within_tolerance(runs, job):
    for row, exact in pair_with_exact_profile(runs, job):
        assert row["n_present"] == exact["n_rows"] - exact["n_missing"]
        assert row["distinct_estimate"] == pytest.approx(
            exact["n_distinct"], rel=0.1, abs=2
        )
        assert min(row["n_present"], 1) <= row["distinct_estimate"] <= row["n_present"]


@pytest.mark.parametrize("job", [profiling.approx_drop_screen])
def test_missing_and_mode_shares_are_within_tolerance(runs, job):
    for row, exact in pair_with_exact_profile(runs, job):
        n_rows = max(exact["n_rows"], 1)
        assert row["n_rows"] == exact["n_rows"]
        assert row["missing_share"] == pytest.approx(
            exact["n_missing"] / n_rows, abs=0.02
        )
        assert row["mode_share"] == pytest.approx(
            exact["mode_count"] / n_rows, abs=0.02
        )


@pytest.mark.parametrize("job", [features.approx_feature_types])
def test_distinct_counts_are_exact_when_feature_type_depends_on_them(runs, job):
    for row, exact in pair_with_exact_profile(runs, job, left_out=["charge_off_flag"]):
        assert row["n_present"] == exact["n_rows"] - exact["n_missing"]
        if exact["n_distinct"] <= 50 or exact["n_distinct"] == row["n_present"]:
            assert row["unique_estimate"] == exact["n_distinct"]
        else:
            assert 50 < row["unique_estimate"] <= row["n_present"]
            assert row["unique_estimate"] == pytest.approx(exact["n_distinct"], rel=0.1)
        for n_unique in (row["unique_estimate"], exact["n_distinct"]):
            kind = expected_bureau_kind(row["column_name"], n_unique, row["n_present"])
            assert row["suggested_kind"] == kind


def expected_bureau_kind(name, n_unique, n_present):
    if n_unique <= 1 or n_unique >= 0.98 * n_present:
        return "drop"
    if name.startswith("dat_"):
        return "datetime"
    if (
        name.startswith(("cnt_", "amt_"))
        and n_unique > 20
        and n_unique / n_present > 0.1
    ):
        return "continuous"
    return (
        "high_card_cat"
        if n_unique >= 50 or n_unique / n_present >= 0.2
        else "categorical"
    )


@pytest.mark.parametrize("job", [gates.gate_null_evidence])
def test_sampled_rows_violate_non_null_rule(runs, job):
    required_columns = ["grade", "lender", "score"]
    accounts = runs.sql(
        "SELECT account_no, lender, score, grade FROM credit_accounts"
    ).to_pylist()
    invalid_rows = {row["account_no"]: row for row in accounts if None in row.values()}
    rows = runs.result(job).sort_by("slot").to_pylist()
    assert [row["slot"] for row in rows] == list(
        range(1, min(len(invalid_rows), 10) + 1)
    )
    assert len({row["account_no"] for row in rows}) == len(rows)
    for row in rows:
        assert invalid_rows[row["account_no"]].items() <= row.items()
        assert row["n_offending"] == len(invalid_rows)
        assert row["null_columns"] == [
            name for name in required_columns if row[name] is None
        ]


@pytest.mark.parametrize("job", [gates.gate_many_loaders])
def test_emits_one_alert_per_loader_and_failed_rule(runs, job):
    loaders = {
        "nation": ("SELECT n_name FROM nation", lambda n: n == 25),
        "orders": ("SELECT o_custkey, o_orderdate FROM orders", lambda n: n == 10),
        "clicks": (
            "SELECT user_id FROM events WHERE event_type = 'click'",
            lambda n: n > 10**6,
        ),
        "applicants": ("SELECT id, email, y FROM applicants", lambda n: n > 0),
        "web_events": ("SELECT event_id FROM web_events", lambda n: n > 10**6),
    }
    expected = []
    for loader, (required_columns_sql, is_valid_count) in loaders.items():
        rows = runs.sql(required_columns_sql)
        if n_null := rows.num_rows - rows.drop_null().num_rows:
            subject = f"[DQ-FAIL] NULLs detected in {loader}"
            expected.append((loader, "non_null", n_null, min(n_null, 10), subject))
        if not is_valid_count(rows.num_rows):
            subject = f"[DQ-FAIL] Row count check in {loader}"
            expected.append((loader, "row_count", rows.num_rows, 0, subject))
    alerts = runs.result(job).drop_columns("body").to_pylist()
    assert sorted(tuple(alert.values()) for alert in alerts) == sorted(expected)


@pytest.mark.parametrize("job", [reduction.reduction_storage_saving])
def test_storage_savings_reconcile_across_scopes(runs, job):
    sums = [
        (name, "sum")
        for name in ("n_columns", "bytes_before", "bytes_after", "bytes_saved")
    ]
    scopes = runs.result(job).group_by("scope").aggregate(sums)
    total, *others = scopes.drop_columns("scope").to_pylist()
    assert others == [total, total]
    assert total["n_columns_sum"] == 1400
    assert (
        total["bytes_saved_sum"]
        == total["bytes_before_sum"] - total["bytes_after_sum"]
        >= 0
    )
