from __future__ import annotations

import logging

import pytest

from colsift.cli import main
from tests.support.frames import sorted_rows


@pytest.fixture
def colsift(spark, tmp_path, caplog):
    """Write sample data to ``@/table`` and return a CLI runner that expands ``@`` to ``tmp_path``."""
    caplog.set_level(logging.INFO, "colsift")
    columns = (
        "id",
        "id % 2 AS y",
        "if(id % 4 = 1, 'rent', 'own') AS housing",
        "'EUR' AS currency",
    )
    spark.range(200, numPartitions=2).selectExpr(*columns).write.parquet(
        f"{tmp_path}/table"
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_profile_and_features_print_results(colsift, capsys):
    colsift("profile @/table --columns id")
    assert "|id|bigint|200|0|200|1|0.0|199.0|" in capsys.readouterr().out.replace(
        " ", ""
    )
    colsift("features @/table --target y --keep-constants")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|currency|string|1|0.005|categorical|constant|" in stdout


@pytest.mark.parametrize(
    "lines",
    [
        ["plan @/table @/plan --top-k 1", "apply @/table @/plan @/out"],
        ["reduce @/table @/out --min-count 51"],
        ["reduce-in-parts @/table @/out --parts 2 --top-k 1"],
    ],
    ids=lambda lines: lines[-1].split()[0],
)
def test_reduce_commands_apply_rule_options(spark, tmp_path, colsift, caplog, lines):
    for command in lines:
        colsift(command)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert sorted_rows(output_df.groupBy("housing").count()) == [
        ("OTHER", 50),
        ("own", 150),
    ]
    assert "dropped as near_constant (1): currency" in caplog.text


def test_validates_and_reduces_csv(spark, tmp_path, colsift):
    (tmp_path / "in.csv").write_text("n,x\n1,NA\n1,\n")
    colsift("gate @/in.csv @/results --csv --non-null n x --rows 2 --more-rows-than 2")
    results = sorted_rows(
        spark.read.parquet(f"{tmp_path}/results"), "position", "passed"
    )
    assert results == [(1, False), (2, True), (3, False)]
    colsift("reduce-csv @/in.csv @/out --variant tolerant --drop-mode-share 0")
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, "NA"), (1, None)]


def test_fits_model_and_scores_table(spark, tmp_path, colsift):
    colsift("fit @/table @/model --target y")
    colsift("score @/table @/model @/scores --keys id")
    owner, renter, *_ = sorted_rows(spark.read.parquet(f"{tmp_path}/scores"))
    assert owner[-1] < 0.5 < renter[-1]
