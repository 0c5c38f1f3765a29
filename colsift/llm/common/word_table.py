"""Build a vocabulary table with one row per distinct word and join it back to the documents."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.llm.common.arrays import (
    packed,
    get_positions_in_row,
    get_row_indices,
    unpack_binary,
)
from colsift.llm.common.batches import Columns, map_slices, with_computed_columns
from colsift.llm.common.columns import column, private_name, text_column
from colsift.llm.common.steps import find_count_threshold, stored
from colsift.llm.common.words import Words

MAX_COMMON_WORDS = 500_000
_COMMON_WORD_BYTES = 32
# For the rare-word join, each word is encoded in three bytes: its rank, or a sentinel if rare.
_CODE_BYTES = 3
_RARE_WORD_CODE = 2 ** (8 * _CODE_BYTES) - 1


class _CommonWords(NamedTuple):
    words: pa.Array
    values: pa.Array


def count_words(
    docs: DataFrame, text_col: str = "text", lower: bool = False
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, lowercasing A-Z first if ``lower``."""

    def count_slice(texts: pa.Array) -> Columns:
        return pc.value_counts(_split_words(texts, lower).strings()).flatten()

    partial_counts = map_slices(
        docs.select(text_column(text_col)), count_slice, "word string, n long"
    )
    return aggregate(partial_counts, ["word"], n="sum(n)")


class WordTable:
    """Lookup table of distinct words, with columns ``word``, ``n`` (count) and ``value``.

    Word frequencies are too skewed for a plain join. The most frequent words (up to ``max_common``,
    each at most 32 bytes) are broadcast, and only occurrences of the remaining words are shuffled.
    """

    def __init__(self, words: DataFrame, max_common: int = MAX_COMMON_WORDS) -> None:
        self.words = stored(words.select("word", "n", "value"), "distinct-words")
        is_short = f"octet_length(word) <= {_COMMON_WORD_BYTES}"
        min_count = find_count_threshold(
            self.words.filter(is_short), min(max_common, _RARE_WORD_CODE)
        )
        is_common = f"{is_short} AND n >= {min_count}"
        common_table = (
            self.words.filter(is_common).toArrow().sort_by([("n", "descending")])
        )
        self._common = words.sparkSession.sparkContext.broadcast(
            _CommonWords(
                common_table["word"].combine_chunks(),
                common_table["value"].combine_chunks(),
            )
        )
        self._rare = self.words.filter(f"NOT ({is_common})").select("word", "value")

    def join_by_position(
        self,
        docs: DataFrame,
        func: Callable[[pa.Array, np.ndarray], Columns],
        schema: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        lower: bool = False,
    ) -> DataFrame:
        """Replace the text column of ``docs`` with the columns in ``schema``, computed by ``func``.

        For each slice of documents, ``func`` receives the word values in text order (null for
        unknown words) and the offsets of each document within those values.
        """
        common_broadcast = self._common
        key_col, codes_col, rare_values_col = map(
            private_name, ("key", "codes", "rare_values")
        )
        join_key = _document_key(docs, id_col, text_col)

        def encode_words(texts: pa.Array) -> Columns:
            words = _split_words(texts, lower)
            ranks = (
                pc.index_in(words.strings(), common_broadcast.value.words)
                .fill_null(_RARE_WORD_CODE)
                .to_numpy()
            )
            code_bytes = (
                ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :_CODE_BYTES]
            )
            return [packed(code_bytes.ravel(), _CODE_BYTES * words.bounds)]

        def decode_and_apply(codes: pa.Array, rare_values: pa.ListArray) -> Columns:
            code_bytes, offsets = unpack_binary(codes)
            ranks = np.zeros(len(code_bytes) // _CODE_BYTES, "<u4")
            ranks.view(np.uint8).reshape(-1, 4)[:, :_CODE_BYTES] = code_bytes.reshape(
                -1, _CODE_BYTES
            )
            values = pa.concat_arrays(
                [common_broadcast.value.values, rare_values.flatten()]
            )
            ranks[ranks == _RARE_WORD_CODE] = np.arange(
                len(common_broadcast.value.values), len(values)
            )
            return func(values.take(ranks), offsets // _CODE_BYTES)

        rare_values_df = self._rare_values(
            docs.select(join_key, text_column(text_col)), lower
        )
        keyed_df = docs.withColumn(key_col, join_key)
        encoded_df = with_computed_columns(
            keyed_df,
            [text_column(text_col)],
            encode_words,
            f"{codes_col} binary",
            [text_col],
        )
        joined_df = encoded_df.join(
            rare_values_df.toDF(key_col, rare_values_col), key_col, "left"
        )
        input_cols = [F.col(codes_col), F.col(rare_values_col)]
        return with_computed_columns(
            joined_df,
            input_cols,
            decode_and_apply,
            schema,
            [key_col, codes_col, rare_values_col],
        )

    def _rare_values(self, texts: DataFrame, lower: bool) -> DataFrame:
        """Return the values of the non-broadcast words for each document key, in text order."""
        common_broadcast = self._common

        def extract_rare_words(keys: pa.Array, contents: pa.Array) -> Columns:
            words = _split_words(contents, lower)
            strings = words.strings()
            rare_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(strings, common_broadcast.value.words))
            )
            offsets = np.searchsorted(
                rare_indices.to_numpy().astype(np.int64), words.bounds
            )
            return (
                keys.take(get_row_indices(offsets)),
                get_positions_in_row(offsets),
                strings.take(rare_indices),
            )

        rare_words_df = map_slices(
            texts,
            extract_rare_words,
            f"key {texts.dtypes[0][1]}, position long, word string",
        )
        ordered_values_sql = "sort_array(collect_set(struct(position, value))).value"
        # A document's words are spread across tasks, so partial aggregation would only add bytes.
        joined_df = (
            rare_words_df.join(self._rare, "word", "left")
            .drop("word")
            .repartition("key")
        )
        return stored(
            aggregate(joined_df, ["key"], found=ordered_values_sql), "rare-words"
        )


def _document_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Return a join key that distinguishes different texts.

    The key is shuffled with every rare word, so the compact id is preferred when it is unique.
    """
    ids = column(id_col)
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct(ids)).first()
    if n_ids == n_rows:
        return ids
    return F.array(
        F.xxhash64(ids, text_column(text_col)),
        F.xxhash64(F.lit(1), text_column(text_col)),
    )


def _split_words(texts: pa.Array, lower: bool) -> Words:
    return Words(pc.ascii_lower(texts) if lower else texts)
