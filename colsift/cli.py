"""Profile, shrink, gate and model tables from the command line."""

from __future__ import annotations

import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import select_columns
from colsift.modeling.feature_types import FeatureRules, infer_feature_types
from colsift.modeling.logistic import LogisticModel, fit_on_inferred_features
from colsift.operators.profile import column_profile
from colsift.plans.csv_plans import VARIANTS
from colsift.plans.derive import derive_plan
from colsift.plans.reduce import apply_stored_plan, reduce_csv, reduce_table
from colsift.plans.resume import ResumableReduction
from colsift.plans.rules import DEFAULT_RULES, ReductionRules
from colsift.quality.gates import GateLog, gate
from colsift.quality.rules import NonNull, RowCount
from colsift.sources.csv import CsvInput
from colsift.sources.parquet import read_parquet, write_parquet

# The numeric reduction rules that have an option of their own.
_THRESHOLD_HELP = {
    "drop_missing_share": "drop columns with this share of missing cells; 0 is off",
    "drop_mode_share": "drop columns whose commonest value has this share; 0 is off",
    "max_distinct_share": "text with at most this many values per row is a category",
    "top_k": "most values that a category keeps",
    "min_count": "rows that a value needs to be kept",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` in the current Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("colsift").setLevel(logging.INFO)
    args.run(SparkSession.builder.getOrCreate(), args)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show rows, gaps, distinct values, modal count and range of each column of a table."""
    table = read_parquet(spark, args.input, args.columns)
    shown = ["column_name", "dtype", "n_rows", "n_missing", "n_distinct", "mode_count"]
    profile = (
        column_profile(table)
        .orderBy("position")
        .select(*shown, "min_value", "max_value")
    )
    _show_column_report(profile, table)


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Derive the reduction plan of a table and store it for review."""
    table = read_parquet(spark, args.input, args.columns)
    stored = derive_plan(table, ReductionRules(**_get_rule_overrides(args))).save(
        spark, args.plan
    )
    _show_column_report(
        stored.orderBy("position").select("column_name", "outcome", "kept"), table
    )


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Reduce a table or CSV by a stored plan, without profiling it."""
    rows = _read_input(spark, args)
    apply_stored_plan(rows, args.plan, args.output, rows_per_file=args.rows_per_file)


def _reduce(spark: SparkSession, args: Namespace) -> None:
    """Plan and write the reduction of a table."""
    table = read_parquet(spark, args.input, args.columns)
    rules = ReductionRules(**_get_rule_overrides(args))
    reduce_table(table, args.output, rules=rules, rows_per_file=args.rows_per_file)


def _reduce_in_parts(spark: SparkSession, args: Namespace) -> None:
    """Reduce a table part by part; run it again to carry on after a stop."""
    rules = ReductionRules(**_get_rule_overrides(args))
    ResumableReduction(spark, args.input, args.output, rules, args.parts).finish()


def _reduce_csv(spark: SparkSession, args: Namespace) -> None:
    """Type a header CSV, and plan and write its reduction."""
    reduce_csv(
        spark,
        args.input,
        args.output,
        columns=args.columns,
        variant=VARIANTS[args.variant].with_rules(**_get_rule_overrides(args)),
        rows_per_file=args.rows_per_file,
        multiline=args.multiline,
    )


def _features(spark: SparkSession, args: Namespace) -> None:
    """Show what each column of a table can be to a model."""
    table = read_parquet(spark, args.input, args.columns)
    rules = FeatureRules(drop_constant=not args.keep_constants)
    types = infer_feature_types(table, args.target, rules, args.approximate)
    _show_column_report(types.summary, table)


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a logistic regression on the inferred features of a table, and store it."""
    table = read_parquet(spark, args.input, args.columns)
    fit_on_inferred_features(table, args.target).save(spark, args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Write the probability that a stored model gives each row of a table."""
    scored = LogisticModel.load(spark, args.model).score(
        read_parquet(spark, args.input)
    )
    write_parquet(
        select_columns(scored, [*args.keys, "n_unseen", "probability"]), args.output
    )


def _gate(spark: SparkSession, args: Namespace) -> None:
    """Check a table or CSV and append the outcomes to a result table. An alert is no error."""
    rules: list[NonNull | RowCount] = [NonNull(args.non_null)]
    if args.rows is not None:
        rules.append(RowCount(args.rows))
    if args.more_rows_than is not None:
        rules.append(RowCount.above(args.more_rows_than))
    with GateLog(spark, args.results):
        gate(_read_input(spark, args), args.input, rules)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="colsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, paths: Sequence[str], *options: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        for path in ("input", *paths):
            added.add_argument(path, help=f"path of the {path}")
        added.set_defaults(run=run)
        return added

    rules = _build_rule_parser()
    columns = _build_option_parser(
        "--columns", nargs="+", help="read only these columns"
    )
    file_size = _build_option_parser(
        "--rows-per-file", type=int, help="most rows in one output file"
    )
    csv = _build_option_parser(
        "--csv", action="store_true", help="the input is a header CSV, not Parquet"
    )
    multiline = _build_option_parser(
        "--multiline", action="store_true", help="quoted CSV fields span lines"
    )

    command(_profile, [], columns)
    command(_plan, ["plan"], columns, rules)
    command(_apply, ["plan", "output"], csv, multiline, file_size)
    command(_reduce, ["output"], columns, rules, file_size)
    in_parts = command(_reduce_in_parts, ["output"], rules)
    in_parts.add_argument(
        "--parts", type=int, help="number of parts (default: by size)"
    )
    from_csv = command(_reduce_csv, ["output"], columns, rules, multiline, file_size)
    from_csv.add_argument(
        "--variant", choices=VARIANTS, default="one_shot", help="how to type it"
    )

    features = command(_features, [], columns)
    features.add_argument("--target", help="the label, which is left out")
    features.add_argument(
        "--keep-constants", action="store_true", help="flag instead of drop them"
    )
    features.add_argument(
        "--approximate", action="store_true", help="estimate distinct counts"
    )
    command(_fit, ["model"], columns).add_argument(
        "--target", required=True, help="the 0/1 label"
    )
    score = command(_score, ["model", "output"])
    score.add_argument(
        "--keys", nargs="+", required=True, help="columns to write with each score"
    )

    checks = command(_gate, ["results"], csv, multiline)
    checks.add_argument("--non-null", nargs="+", default=[], help="mandatory columns")
    checks.add_argument("--rows", type=int, help="the exact number of rows")
    checks.add_argument(
        "--more-rows-than", type=int, help="a number that the rows must exceed"
    )
    return parser


def _build_option_parser(flag: str, **settings: object) -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(flag, **settings)
    return shared


def _build_rule_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False, argument_default=SUPPRESS)
    rules = shared.add_argument_group("reduction rules")
    for name, meaning in _THRESHOLD_HELP.items():
        default = getattr(DEFAULT_RULES, name)
        flag = f"--{name.replace('_', '-')}"
        rules.add_argument(
            flag, type=type(default), help=f"{meaning} (default: {default})"
        )
    rules.add_argument("--protected", nargs="+", help="columns that are never dropped")
    rules.add_argument(
        "--lossless-floats", action="store_true", help="narrow only without loss"
    )
    rules.add_argument(
        "--promote-whole-floats", action="store_true", help="store them as integers"
    )
    return shared


def _get_rule_overrides(args: Namespace) -> dict[str, object]:
    """The reduction rules that were set on the command line."""
    names = (rule.name for rule in fields(ReductionRules))
    return {name: getattr(args, name) for name in names if name in args}


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return CsvInput(spark, args.input, multiline=args.multiline).rows()
    return read_parquet(spark, args.input)


def _show_column_report(report: DataFrame, table: DataFrame) -> None:
    report.show(len(table.columns), truncate=60)
