"""Feature type inference and encoding jobs.

``applicants`` holds last year's applications with the label ``y``, ``new_applicants`` holds this
year's unlabelled applications, and ``training_rows`` is a narrow training set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import get_columns_by_type, select_columns, union_all
from colsift.functions.sqltext import literal, quoted
from colsift.jobs.tables import read_table
from colsift.modeling import feature_types
from colsift.modeling.design import ONE_HOT_COL, SCALED_COL, fit_feature_encoder
from colsift.modeling.dummies import dummy_matrix
from colsift.modeling.feature_types import (
    FeatureRules,
    classify_columns,
    infer_column_kinds,
)
from colsift.modeling.levels import fit_levels
from colsift.modeling.reduction_effect import compare_kinds_after_reduction
from colsift.modeling.scaling import fit_scales, standardize
from colsift.plans.derive import derive_plan
from colsift.plans.reduce import reduce_table
from colsift.plans.rules import NARROWING_RULES
from colsift.sources.folders import scratch_path

SCREENED_TABLES = ("applicants", "web_events", "customer", "orders", "events")

APPLICANT_AMOUNTS = ("income", "debt_ratio", "savings")
ONE_HOT_COLUMNS = ("housing", "channel", "branch_id", "children", "has_guarantor")
CREDIT_FEATURES = ("term_months", "inquiries", "secured", "grade", "purpose", "lender")

TRAINING_NUMBERS = ("num_var1", "num_var2")
TRAINING_CATEGORIES = ("cat_vara", "cat_varb")


def infer_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer feature types for the non-constant ``applicants`` columns, with ``y`` as the target."""
    return feature_types.infer_feature_types(
        read_table(spark, data_dir, "applicants"), "y"
    ).summary


def feature_types_keep_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer feature types for ``credit_accounts``, flagging but keeping constant columns."""
    accounts_df = read_table(spark, data_dir, "credit_accounts")
    rules = FeatureRules(drop_constant=False)
    inferred_types = feature_types.infer_feature_types(
        accounts_df, "charge_off_flag", rules
    )
    return inferred_types.summary.drop("dtype")


def feature_lists_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the bureau columns into four lists by inferred feature type."""
    bureau_df = read_table(spark, data_dir, "bureau_wide")
    return feature_types.feature_lists(infer_column_kinds(bureau_df, "charge_off_flag"))


def approx_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer feature types for the bureau columns using approximate distinct counts."""
    bureau_df = read_table(spark, data_dir, "bureau_wide")
    return classify_columns(bureau_df, "charge_off_flag", approximate=True).selectExpr(
        "column_name", "n_present", "n_unique AS unique_estimate", "suggested_kind"
    )


def id_like_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ID-like and constant columns in ``SCREENED_TABLES`` before they leak into a model."""
    return union_all(
        classify_columns(read_table(spark, data_dir, table_name)).selectExpr(
            f"{literal(table_name)} AS table_name",
            "column_name",
            "n_present",
            "n_unique",
            "by_name",
            "by_uniqueness",
            "is_constant",
        )
        for table_name in SCREENED_TABLES
    )


def reduce_then_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct counts and feature types in ``applicants`` before and after reduction."""
    return compare_kinds_after_reduction(read_table(spark, data_dir, "applicants"), "y")


def standardize_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the amounts in ``new_applicants`` using statistics fitted on ``applicants``."""
    scales = fit_scales(read_table(spark, data_dir, "applicants"), APPLICANT_AMOUNTS)
    new_applicants_df = read_table(
        spark, data_dir, "new_applicants", ["id", *APPLICANT_AMOUNTS]
    )
    return standardize(new_applicants_df, scales).drop(*APPLICANT_AMOUNTS)


def one_hot_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``new_applicants`` with ``applicants`` levels; unseen values are all zeros."""
    levels = fit_levels(
        read_table(spark, data_dir, "applicants"), ONE_HOT_COLUMNS, null_level=True
    )
    encoded_df = levels.one_hot(read_table(spark, data_dir, "new_applicants"))
    return encoded_df.selectExpr(
        "id", "hot", "n_unseen", f"{levels.n_slots} AS n_slots"
    )


def encode_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the training set's two categorical columns, each with its own mapping."""
    training_df = read_table(spark, data_dir, "training_rows")
    encoded_df = fit_levels(training_df, TRAINING_CATEGORIES).codes(training_df)
    return encoded_df.selectExpr(
        "sample_no", "cat_vara_code AS code_a", "cat_varb_code AS code_b"
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``applicants`` design matrix of scaled continuous features and one-hot indices."""
    df = read_table(spark, data_dir, "applicants")
    encoder = fit_feature_encoder(df, *feature_types.select_model_features(df, "y"))
    matrix_df = encoder.transform(df)
    return matrix_df.selectExpr(
        "id", "y", f"{SCALED_COL} AS scaled", f"{ONE_HOT_COL} AS hot"
    )


def charge_off_dummy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charge-off target and drop-first dummies of ``CREDIT_FEATURES``, numeric too."""
    accounts_df = read_table(spark, data_dir, "credit_accounts")
    matrix = dummy_matrix(
        accounts_df,
        "charge_off_flag",
        CREDIT_FEATURES,
        carry=["account_no"],
        null_level=True,
    )
    return matrix.rows.selectExpr(
        "account_no",
        "charge_off_flag AS target",
        "dummies",
        f"{matrix.n_dummies} AS n_dummies",
    )


def dense_dummy_matrix(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    target: str = "charge_off_flag",
    features: Sequence[str] = (*CREDIT_FEATURES, "branch"),
) -> DataFrame:
    """Bucket rare categories and write one float column per drop-first dummy of ``features``.

    Return the written table with each account's indicators collected in the ``cells`` array.
    """
    df = read_table(
        spark, data_dir, "credit_accounts", ["account_no", target, *features]
    )
    string_cols = get_columns_by_type(select_columns(df, features), "string")
    plan = derive_plan(select_columns(df, string_cols), NARROWING_RULES)
    bucketed_df = plan.apply(
        df, carry=[name for name in df.columns if name not in string_cols]
    )
    matrix = dummy_matrix(
        bucketed_df, target, features, carry=["account_no"], null_level=True
    )
    dense_df = matrix.write_dense(folder or scratch_path(spark, "dense-dummies"))
    dummies = (
        f"cast(array({', '.join(map(quoted, dense_df.columns[2:]))}) AS array<float>)"
    )
    return dense_df.selectExpr(
        "account_no", f"{quoted(target)} AS target", f"{dummies} AS cells"
    )


def reduced_training_matrix(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the reduced training set's numeric features, drop-first dummies and tinyint target."""
    training_df = reduced_training_rows(spark, data_dir, folder)
    matrix = dummy_matrix(
        training_df,
        "target",
        TRAINING_CATEGORIES,
        TRAINING_NUMBERS,
        carry=["sample_no"],
    )
    return matrix.rows.selectExpr(
        "* EXCEPT (matrix)", f"{matrix.n_dummies} AS n_dummies"
    )


def reduced_training_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the reduced training set without dropping columns, and read back its model columns."""
    df = read_table(spark, data_dir, "training_rows")
    reduction = reduce_table(
        df, folder or scratch_path(spark, "training"), rules=NARROWING_RULES
    )
    return reduction.data.selectExpr(
        "bigint(sample_no) AS sample_no",
        "target",
        *TRAINING_NUMBERS,
        *TRAINING_CATEGORIES,
    )
