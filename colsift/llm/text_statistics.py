"""Compute per-document text statistics in pure Spark SQL, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.functions.sqltext import literal
from colsift.llm.common.columns import column, text_sql
from colsift.llm.common.words import WORD_PATTERN

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]+"


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the :data:`STATISTICS` columns to ``docs``, replacing any columns of the same name.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts ``#*$%&|<>``
    characters. ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` counts how many of
    those duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams that occur more
    than once in the text. All counts are 0 for null text.
    """
    counts_sql = f"""array(struct(
        bigint(size(words)),
        bigint(length(array_join(words, ''))),
        bigint(length(body) - length(regexp_replace(body, {literal(_SYMBOL_PATTERN)}, ''))),
        bigint(size(lines)),
        bigint(size(lines) - size(array_distinct(lines))),
        bigint({_repeated_words_sql()})))"""
    lines_sql = (
        f"filter(split(body, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    )
    words_sql = f"regexp_extract_all(body, {literal(WORD_PATTERN)}, 0)"
    stats_sql = _let_binding_sql(
        "body",
        text_sql(text_col),
        _let_binding_sql(
            "words", words_sql, _let_binding_sql("lines", lines_sql, counts_sql)
        ),
    )
    # A generator blocks predicate pushdown, which would copy the expression into later filters.
    stats_columns = F.inline(F.expr(stats_sql)).alias(*STATISTICS)
    return docs.select(*map(column, docs.drop(*STATISTICS).columns), stats_columns)


def _repeated_words_sql() -> str:
    """Build SQL that counts words in repeated trigrams by sorting trigram hashes, in O(n log n)."""
    trigrams_sql = """transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> named_struct('print', xxhash64(word, words[i + 1], words[i + 2]), 'at', i))"""
    duplicates_sql = """filter(runs, (run, i) ->
        run['print'] = get(runs, i - 1)['print'] OR run['print'] = get(runs, i + 1)['print'])"""
    positions_sql = f"transform({duplicates_sql}, run -> array(run['at'], run['at'] + 1, run['at'] + 2))"
    return _let_binding_sql(
        "runs",
        f"sort_array({trigrams_sql})",
        f"size(array_distinct(flatten({positions_sql})))",
    )


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL binding ``name`` in ``body`` so ``value`` is evaluated once, even in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"
