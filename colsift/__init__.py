"""Profile, reduce, validate and model wide tables on Spark."""

from colsift.modeling.dummies import dummy_matrix
from colsift.modeling.feature_types import FeatureRules, infer_feature_types
from colsift.modeling.from_csv import model_from_csv
from colsift.modeling.logistic import LogisticModel, fit_on_inferred_features
from colsift.operators.profile import column_profile
from colsift.plans.csv_plans import ONE_SHOT, TOLERANT, TWO_PASS, CsvVariant
from colsift.plans.derive import derive_plan
from colsift.plans.plan import ColumnPlan, ReductionPlan
from colsift.plans.reduce import apply_stored_plan, reduce_csv, reduce_table
from colsift.plans.rules import LOSSLESS_RULES, ReductionRules
from colsift.quality.deliveries import load_gated_folder
from colsift.quality.gates import GateLog, assert_non_null, expect_row_count

__version__ = "0.2.0"

__all__ = [
    "LOSSLESS_RULES",
    "ONE_SHOT",
    "TOLERANT",
    "TWO_PASS",
    "ColumnPlan",
    "CsvVariant",
    "FeatureRules",
    "GateLog",
    "LogisticModel",
    "ReductionPlan",
    "ReductionRules",
    "apply_stored_plan",
    "assert_non_null",
    "column_profile",
    "derive_plan",
    "dummy_matrix",
    "expect_row_count",
    "fit_on_inferred_features",
    "infer_feature_types",
    "load_gated_folder",
    "model_from_csv",
    "reduce_csv",
    "reduce_table",
]
