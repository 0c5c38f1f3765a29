"""BPE encoding via a distinct-word lookup table, and decoding via a vocabulary lookup table.

Merging is the expensive part of BPE, and words in a corpus are highly repetitive. Spark therefore
splits and counts the words, each distinct word is encoded once, and its token IDs are joined back
by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from colsift.llm.common.arrays import get_list_offsets, listed, packed, unpack_binary
from colsift.llm.common.batches import Columns, map_batches, with_computed_columns
from colsift.llm.common.columns import column
from colsift.llm.common.word_table import MAX_COMMON_WORDS, WordTable, count_words

DEFAULT_FILE = "word_bpe_49k.json"

_SPACING_SAMPLE = " It's one,  two\n\tthree 45 "


class WordBpe:
    """Wrap a trained tokenizer stored in the JSON format of the ``tokenizers`` library.

    The tokenizer must discard whitespace, so that a word's token IDs do not depend on its position,
    and must not define a decoder. ``path`` defaults to ``word_bpe_49k.json`` in the directory given
    by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        per_word_ids, _ = _encode_words(tokenizer, _SPACING_SAMPLE.split())
        full_text_ids = tokenizer.encode(_SPACING_SAMPLE, add_special_tokens=False).ids
        if per_word_ids != full_text_ids or tokenizer.decoder is not None:
            raise ValueError("the tokenizer must drop white space and have no decoder")
        self._definition = tokenizer.to_str()
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        self.pieces = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )

    def encode(
        self,
        docs: DataFrame,
        *,
        as_bytes: bool = False,
        also_decoded: bool = False,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_common_words: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Tokenize ``docs``, replacing the text column with ``n_tokens`` and ``ids``.

        The token IDs cover the full text, without truncation, padding or added special tokens.
        They are returned as an array or, with ``as_bytes``, as little-endian unsigned 32-bit
        integers, the format that trainers memory-map. ``also_decoded`` adds the same column as
        :meth:`decode` without needing a second Python worker per task.

        All rows are preserved, including those with a null or duplicate document ID, and empty
        input returns an empty result. Null or blank text produces no tokens, and there is no limit
        on text length. Other columns pass through unless their name collides with an output column.
        """
        sc = docs.sparkSession.sparkContext
        tokenizer_json_bc = sc.broadcast(self._definition)
        vocab_bc = sc.broadcast(self.pieces) if also_decoded else None
        # Use the smallest dtype that fits the vocabulary to reduce data transfer.
        id_dtype = np.min_scalar_type(len(self.pieces) - 1)

        def encode_distinct_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            tokenizer = None
            for batch in batches:
                tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json_bc.value)
                ids, offsets = _encode_words(tokenizer, batch["word"].to_pylist())
                yield *batch.columns, packed(np.array(ids, id_dtype), offsets)

        def concat_token_ids(
            per_word_ids: pa.Array, word_offsets: np.ndarray
        ) -> Columns:
            ids, id_offsets = unpack_binary(per_word_ids, id_dtype)
            offsets = id_offsets[word_offsets]
            build_array, dtype = (packed, "<u4") if as_bytes else (listed, "i4")
            cells = build_array(ids.astype(dtype), offsets)
            return (
                np.diff(offsets),
                cells,
                *(_join_token_ids(vocab_bc, cells) if vocab_bc else ()),
            )

        word_counts = count_words(docs, text_col)
        encoded = map_batches(
            word_counts, encode_distinct_words, "word string, n long, value binary"
        )
        schema = f"n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
        schema += ", decoded string" * also_decoded
        return WordTable(encoded, max_common_words).join_by_position(
            docs, concat_token_ids, schema, id_col=id_col, text_col=text_col
        )

    def decode(self, encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` column containing each row's tokens joined by single spaces.

        The ID-to-token lookup table is only the size of the vocabulary, so it is broadcast to avoid
        a shuffle. Both array and binary IDs are supported. Special tokens are kept, null and
        unknown IDs are skipped, and rows with no IDs decode to an empty string.
        """
        decode_ids = partial(
            _join_token_ids, encoded.sparkSession.sparkContext.broadcast(self.pieces)
        )
        return with_computed_columns(
            encoded, [column(ids_col)], decode_ids, "decoded string"
        )


def _join_token_ids(vocab_bc: Broadcast, cells: pa.Array) -> Columns:
    if pa.types.is_list(cells.type):
        ids = cells.flatten().fill_null(-1).to_numpy()
        offsets = get_list_offsets(cells)
    else:
        ids, offsets = unpack_binary(cells, "<u4")
    tokens = vocab_bc.value.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocab_bc.value)))
    )
    null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    valid_tokens = listed(
        tokens.drop_null(), offsets - np.searchsorted(null_indices, offsets)
    )
    return [pc.binary_join(valid_tokens, " ")]


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[list[int], np.ndarray]:
    """Return a flat list of token IDs for ``words`` and each word's offsets into that list."""
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return encoding.ids, np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
