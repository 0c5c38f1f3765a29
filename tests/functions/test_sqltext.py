from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from colsift.functions import sqltext
from tests.support.frames import INF, rows


def evaluate(spark, *expressions):
    return rows(spark.sql("VALUES (1)").selectExpr(*expressions))[0]


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), max_size=20))
@example(
    texts=[
        "it's",
        "\\",
        "\\u0041",
        "${spark.master}",
        "100\\%",
        "'; --",
        "\0",
        "a\r\n",
        "😀",
    ]
)
def test_string_literals_round_trip(spark, texts):
    expressions = (
        f"array({sqltext.literal_list(texts)})",
        sqltext.constant_array(texts, "string"),
    )
    assert evaluate(spark, *expressions) == (texts, texts)


def test_non_string_literals_round_trip(spark):
    values = (
        None,
        True,
        -(2**63),
        0.1,
        5e-324,
        -INF,
        date(1, 1, 1),
        datetime(2024, 3, 10, 2, 30),
    )
    assert evaluate(spark, *map(sqltext.literal, values)) == values
    doubles = [0.1, 1.7e308, 5e-324, None]
    assert evaluate(spark, sqltext.constant_array(doubles, "double")) == (doubles,)


def test_unsupported_literal_raises_type_error():
    with pytest.raises(TypeError, match="bytes"):
        sqltext.literal(b"raw")


def test_helpers_accept_empty_collections(spark):
    expressions = (
        sqltext.is_in("1", []),
        sqltext.is_in("NULL", []),
        sqltext.map_lookup("1", {}),
        sqltext.count_true([]),
        sqltext.names_where({}),
    )
    assert evaluate(spark, *expressions) == (False, None, None, 0, [])


def test_count_true_handles_thousands_of_conditions(spark):
    assert evaluate(
        spark, sqltext.count_true(["true", "false", "NULL"] * 700) + " AS n"
    ) == (700,)
