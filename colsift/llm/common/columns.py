"""Helpers for safely referencing and adding columns in DataFrames with arbitrary schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from colsift.functions.sqltext import quoted


def column(name: str) -> Column:
    """Return the column ``name``, quoted so that it may contain special characters."""
    return F.col(quoted(name))


def text_sql(name: str) -> str:
    """Return SQL that casts column ``name`` to valid UTF-8, replacing nulls with empty strings."""
    return f"coalesce(make_valid_utf8(string({quoted(name)})), '')"


def text_column(name: str) -> Column:
    """Return the :func:`text_sql` expression as a Column."""
    return F.expr(text_sql(name))


def id_column(name: str) -> Column:
    """Return the integer column ``name`` cast to long."""
    return column(name).cast("long")


def private_name(purpose: str) -> str:
    """Generate a temporary column name with a random suffix to avoid name collisions."""
    return f"{purpose}_{uuid.uuid4().hex[:8]}"
