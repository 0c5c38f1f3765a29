"""Per-file validation for a directory of small incoming CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from colsift.frames import create_local_df
from colsift.quality.gates import GateLog
from colsift.quality.groups import GroupValidator
from colsift.quality.rules import NonNull, RowCount
from colsift.sources.lines import LINE_SCHEMA, parse_lines, parse_rows, read_lines
from colsift.sources.parquet import materialized


@dataclass(frozen=True)
class ValidatedFiles:
    """All parsed ``rows``, valid or not, and the per-file validation status in ``verdicts``."""

    rows: DataFrame
    verdicts: DataFrame


def build_file_validator(columns: Sequence[str], row_count: RowCount) -> GroupValidator:
    """Build a validator that checks each parsed file for non-null ``columns`` and ``row_count``."""
    return GroupValidator(
        ["file_name"], NonNull(columns), row_count, counted="shape IS NOT NULL"
    )


def load_gated_folder(
    path: str, columns: Sequence[str], row_count: RowCount, log: GateLog
) -> ValidatedFiles:
    """Run :func:`load_validated_files` on the CSV files (with headers) at ``path``.

    Zero-byte files are validated too.
    """
    # Add a placeholder line 0 per file so empty files are validated. It does not count as a row.
    file_names = (
        unquote(file.rpartition("/")[2])
        for file in log.spark.read.text(path).inputFiles()
    )
    placeholders = create_local_df(
        log.spark, ((name, 0, "") for name in file_names), LINE_SCHEMA
    )
    lines = materialized(
        read_lines(log.spark, path).union(placeholders), "delivered-lines"
    )
    return load_validated_files(lines, columns, row_count, log)


def load_validated_files(
    lines: DataFrame, columns: Sequence[str], row_count: RowCount, log: GateLog
) -> ValidatedFiles:
    """Parse ``lines`` into required string ``columns`` and record each file's alerts in ``log``."""
    validator = build_file_validator(columns, row_count)
    metrics = materialized(validator.tally(parse_lines(lines, columns)), "file-tallies")
    log.record_all(validator.outcomes(metrics).filter("NOT passed"))
    return ValidatedFiles(
        parse_rows(lines, columns), validator.verdicts(metrics).drop("evidence")
    )
