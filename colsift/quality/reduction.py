"""Run a size reduction with data quality checks before and after."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from colsift.frames import create_local_df
from colsift.plans.reduce import Reduction, reduce_table
from colsift.plans.rules import DEFAULT_RULES, ReductionRules
from colsift.quality.gates import gate
from colsift.quality.rules import NonNull, RowCount

_CHECKS_SCHEMA = "stage string, check_name string, observed bigint, passed boolean"


def reduce_with_validation(
    df: DataFrame,
    name: str,
    output: str,
    required_columns: Sequence[str],
    rules: ReductionRules = DEFAULT_RULES,
) -> tuple[Reduction, DataFrame]:
    """Reduce ``df`` into ``output`` and run the same checks on the source and the written data.

    Returns the reduction and one row per ``stage`` and check. The checks verify that
    ``required_columns`` have no nulls and that the row count matches the source. A required column
    that was dropped fails with a null observed value. Failed checks do not block the write.
    """
    checks = [*(NonNull([column]) for column in required_columns), RowCount(df.count())]

    def validate_stage(stage: str, stage_df: DataFrame) -> list[tuple]:
        results = zip(
            [*required_columns, RowCount.name],
            gate(stage_df, f"{name} {stage} reduction", checks),
        )
        return [
            (stage, check, result.observed, result.passed) for check, result in results
        ]

    before = validate_stage("before", df)
    reduction = reduce_table(df, output, rules=rules)
    after = validate_stage("after", reduction.data)
    return reduction, create_local_df(df.sparkSession, before + after, _CHECKS_SCHEMA)
