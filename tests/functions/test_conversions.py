from __future__ import annotations

import pytest

from colsift.functions import conversions as convert
from tests.support.frames import INF, NAN, rows, table


def converted(spark, dtype, values, expression):
    return [
        value
        for (value,) in rows(
            table(spark, {f"x {dtype}": values}).selectExpr(expression)
        )
    ]


@pytest.mark.parametrize(
    ("dtype", "expression", "expected"),
    [
        pytest.param(
            "bigint",
            convert.smallest_integer_type("x", "x"),
            {
                127: "tinyint",
                -128: "tinyint",
                128: "smallint",
                -129: "smallint",
                32767: "smallint",
                32768: "int",
                -(2**31): "int",
                2**31: "bigint",
                None: "bigint",
            },
            id="signed type",
        ),
        pytest.param(
            "bigint",
            convert.smallest_unsigned_type("x", "x"),
            {
                255: "uint8",
                256: "uint16",
                2**32 - 1: "uint32",
                2**32: "uint64",
                -1: None,
                None: None,
            },
            id="unsigned type",
        ),
        pytest.param(
            "bigint",
            convert.to_integer("x", "tinyint"),
            {127: 127, -128: -128, 128: None, -(2**63): None, None: None},
            id="integer",
        ),
        pytest.param(
            "double",
            convert.whole_to_integer("x", "bigint"),
            {
                3.0: 3,
                -0.0: 0,
                2.5: None,
                -(2.0**63): -(2**63),
                2.0**63: None,
                INF: None,
                NAN: None,
            },
            id="whole float",
        ),
        pytest.param(
            "double",
            convert.to_float32("x"),
            {
                0.5: 0.5,
                2.0**24 + 1: 2.0**24,
                1e300: INF,
                -1e300: -INF,
                1e-60: 0.0,
                NAN: None,
            },
            id="float",
        ),
        pytest.param(
            "string",
            convert.to_boolean("x"),
            {
                "tRUE": True,
                "1": True,
                "False": False,
                "0": False,
                "yes": None,
                " 1": None,
                "": None,
            },
            id="boolean",
        ),
        pytest.param(
            "string",
            convert.bucket_category("x", ["it's", ""]),
            {"it's": "it's", "": "", "IT'S": "OTHER", None: "OTHER"},
            id="category",
        ),
    ],
)
def test_conversion_handles_boundary_values(spark, dtype, expression, expected):
    assert converted(spark, dtype, list(expected), expression) == list(
        expected.values()
    )
