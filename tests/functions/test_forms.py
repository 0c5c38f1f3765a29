from __future__ import annotations

from datetime import date, datetime

import pytest

from colsift.functions import forms
from tests.support.frames import INF, rows, table

# Synthetic field values; the "text" entries are deliberately malformed.
VALUES_BY_FORMAT = {
    "integer": ["0", "+7", "-007", str(2**63 - 1), str(-(2**63)), "0" * 30 + "1"],
    "number": ["1.0", "1.", ".5", "-2E-2", "1e999", str(2**63)],
    "date": ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"],
    "timestamp": ["2024-03-10 02:30:00", "0001-01-01 23:59:59"],
    "text": [
        " 7",
        "7 ",
        "7\n",
        "12+",
        "1,000",
        "1d",
        "0x10",
        ".",
        "-",
        "1e",
        "inf",
        "٣",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.5",
    ],
}


def test_infers_type_and_parses_only_as_compatible_types(spark):
    df = table(
        spark,
        {"x string": [text for values in VALUES_BY_FORMAT.values() for text in values]},
    )
    parse_exprs = (
        f"{forms.parse_as_kind('x', kind)} IS NOT NULL" for kind in VALUES_BY_FORMAT
    )
    for text, inferred, *parsed in rows(
        df.selectExpr("x", forms.infer_cell_kind("x"), *parse_exprs)
    ):
        assert text in VALUES_BY_FORMAT[inferred]
        compatible_kinds = {
            inferred,
            "text",
            "number" if inferred == "integer" else inferred,
        }
        assert parsed == [kind in compatible_kinds for kind in VALUES_BY_FORMAT], text


@pytest.mark.parametrize(
    ("kind", "text", "value"),
    [
        ("integer", "-007", -7),
        ("number", "1e999", INF),
        ("number", ".5", 0.5),
        ("date", "1582-10-10", date(1582, 10, 10)),
        ("timestamp", "2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("text", " NA", " NA"),
        ("text", "NA", None),
    ],
)
def test_parse_returns_expected_value(spark, kind, text, value):
    parsed_df = table(spark, {"x string": [text]}).selectExpr(
        forms.parse_as_kind("x", kind)
    )
    assert rows(parsed_df) == [(value,)]


def test_custom_numeric_null_marker_parses_as_null(spark):
    df = table(spark, {"x string": ["-999", "-998"]})
    assert rows(df.selectExpr(forms.parse_as_kind("x", "integer", ["-999"]))) == [
        (None,),
        (-998,),
    ]


def test_unknown_kind_raises_value_error():
    with pytest.raises(ValueError, match="unknown kind"):
        forms.parse_as_kind("x", "money")
