"""Shared test utilities: input DataFrames, comparison helpers and brute-force reference models."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
