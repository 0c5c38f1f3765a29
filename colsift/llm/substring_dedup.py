"""Deduplicate passages using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus is split into overlapping *reference blocks*. Each document is greedily factorised
against the blocks of earlier documents, and its long factors are the duplicate spans.

Comparing each document with every block is infeasible and unnecessary: a long factor consists of
windows, and one block per window is enough to find it. An inverted index over the windows of all
blocks determines which blocks each document fetches. The resulting spans are the same as when
parsing against all earlier blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.llm.common.arrays import (
    get_list_offsets,
    get_positions_in_row,
    get_row_indices,
    get_run_offsets,
    splitmix64,
)
from colsift.llm.common.batches import Columns, map_slices, with_computed_columns
from colsift.llm.common.columns import id_column, private_name, text_column
from colsift.llm.common.postings import (
    Postings,
    DuplicatePostings,
    select_distinct_records,
)
from colsift.llm.common.steps import hint_shuffle_hash, stored
from colsift.llm.common.words import Words

MIN_WORDS = 13
# Number of consecutive windows of one document in each reference block.
BLOCK_WINDOWS = 64

_RESULT_SCHEMA = """n_words long, n_removed long, kept_text string,
    duplicate_spans array<struct<start: long, end: long>>"""
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SYMBOL_BYTES = 8


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` and ``duplicate_spans`` (zero-based,
    end-exclusive word positions). The remaining text keeps its layout. Passages are matched against
    the original input, not the deduplicated output, and words are compared by 64-bit fingerprint
    without normalisation.

    All rows are returned, so empty input gives an empty result. Text of any length is parsed in
    full, null text is treated as empty, and repeats within a document are kept. Rows that share an
    id are not deduplicated against each other; a row with a null id is neither deduplicated nor
    used as a reference. Other columns pass through unless an output column has the same name.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = docs.select(
        id_column(id_col).alias("doc_id"), text_column(text_col).alias("text")
    )
    blocks = _find_reference_blocks(texts.filter("doc_id IS NOT NULL"), min_words)
    join_key = private_name("key")
    references_col = private_name("references")
    joined = docs.join(
        blocks.toDF(join_key, references_col),
        id_column(id_col) == F.col(join_key),
        "left",
    )
    inputs = [text_column(text_col), F.col(references_col)]
    return with_computed_columns(
        joined,
        inputs,
        partial(_deduplicate_batch, min_words),
        _RESULT_SCHEMA,
        [join_key, references_col],
    )


def _find_reference_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Return the earlier reference blocks that each ``doc_id`` needs, at most one per window."""

    def build_postings(ids: pa.Array, contents: pa.Array) -> Postings:
        windows, offsets = Words(contents).windows(width)
        return Postings(
            windows,
            ids.to_numpy()[get_row_indices(offsets)],
            get_positions_in_row(offsets) // BLOCK_WINDOWS,
        )

    def select_block_refs(duplicates: DuplicatePostings) -> Columns:
        has_earlier = duplicates.earlier_doc < duplicates.doc_id
        return (
            duplicates.doc_id[has_earlier],
            duplicates.earlier_doc[has_earlier],
            duplicates.earlier_tag[has_earlier],
        )

    def extract_blocks(
        ids: pa.Array, contents: pa.Array, block_numbers: pa.ListArray
    ) -> Columns:
        words = Words(contents)
        rows = get_row_indices(get_list_offsets(block_numbers))
        starts = words.bounds[
            rows
        ] + BLOCK_WINDOWS * block_numbers.flatten().to_numpy().astype(np.int64)
        ends = np.minimum(starts + BLOCK_WINDOWS + width - 1, words.bounds[rows + 1])
        # When several rows share an id, some may be too short to contain the block.
        exists = starts < ends
        byte_ranges = zip(words.starts[starts[exists]], words.ends[ends[exists] - 1])
        blocks = pa.array(
            [words.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        )
        return ids.take(rows[exists]), block_numbers.flatten().filter(exists), blocks

    schema = "doc_id long, source long, number int"
    block_refs = select_distinct_records(
        texts, build_postings, select_block_refs, ("i8", "i8", "i4"), schema
    )
    refs_by_source = aggregate(block_refs, ["source"], numbers="collect_set(number)")
    sources = texts.withColumnRenamed("doc_id", "source").join(
        hint_shuffle_hash(refs_by_source), "source"
    )
    blocks = map_slices(
        sources, extract_blocks, "source long, number int, block binary"
    )
    doc_blocks = block_refs.join(
        stored(blocks, "reference-blocks"), ["source", "number"]
    )
    return aggregate(doc_blocks, ["doc_id"], blocks="collect_set(string(block))")


class _ReferenceIndex:
    """A suffix array over the reference blocks of several documents.

    Suffixes are bucketed by document and their first ``width`` words, since shorter matches are
    ignored. Each bucket is sorted lazily on first lookup.
    """

    def __init__(self, references: pa.ListArray, width: int) -> None:
        words = Words(references.flatten())
        windows, offsets = words.windows(width)
        block_indices = get_row_indices(offsets)
        keys = self._bucket_keys(
            windows, get_row_indices(get_list_offsets(references))[block_indices]
        )
        order = np.argsort(keys)
        self._bounds = get_run_offsets(keys[order])
        self._keys = pa.array(keys[order[self._bounds[:-1]]])
        self._starts = (words.bounds[block_indices] + get_positions_in_row(offsets))[
            order
        ]
        self._ends = words.bounds[block_indices + 1][order]
        self._symbols = words.fingerprints
        self._sorted: dict[int, list[bytes]] = {}

    @staticmethod
    def _bucket_keys(windows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return windows ^ splitmix64(rows).view(np.int64)

    def buckets(self, windows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each window's bucket, or -1 if it is not in the reference blocks for its row."""
        return (
            pc.index_in(self._bucket_keys(windows, rows), self._keys)
            .fill_null(-1)
            .to_numpy()
        )

    def longest_match(self, bucket: int, symbols: np.ndarray) -> int:
        """Return the longest common prefix length of ``symbols`` and any suffix in ``bucket``."""
        if bucket not in self._sorted:
            bucket_slice = slice(*self._bounds[bucket : bucket + 2])
            suffix_ranges = zip(self._starts[bucket_slice], self._ends[bucket_slice])
            self._sorted[bucket] = sorted(
                {self._symbols[start:end].tobytes() for start, end in suffix_ranges}
            )
        suffixes = self._sorted[bucket]
        query = symbols.tobytes()
        position = bisect_left(suffixes, query)
        return max(
            _common_prefix_length(query, suffix)
            for suffix in suffixes[max(position - 1, 0) : position + 1]
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    n_bytes = min(len(left), len(right))
    difference = int.from_bytes(left[:n_bytes]) ^ int.from_bytes(right[:n_bytes])
    return (8 * n_bytes - difference.bit_length()) // (8 * _SYMBOL_BYTES)


def _deduplicate_batch(
    width: int, texts: pa.Array, references: pa.ListArray
) -> Columns:
    words = Words(texts)
    index = _ReferenceIndex(references, width)
    windows, offsets = words.windows(width)
    buckets = index.buckets(windows, get_row_indices(offsets))
    deduped_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in deduped_texts]
    for row in np.flatnonzero(np.diff(get_list_offsets(references))):
        doc_slice = slice(*words.bounds[row : row + 2])
        doc_buckets = buckets[offsets[row] : offsets[row + 1]]
        spans[row] = _merge_spans(
            _find_long_factors(words.fingerprints[doc_slice], doc_buckets, index, width)
        )
        deduped_texts[row] = _remove_spans(
            deduped_texts[row],
            words.starts[doc_slice] - words.text_starts[row],
            spans[row],
        )
    n_removed = pa.array(
        [sum(end - start for start, end in doc_spans) for doc_spans in spans],
        pa.int64(),
    )
    return (
        np.diff(words.bounds),
        n_removed,
        pa.array(deduped_texts, pa.string()),
        pa.array(spans, _SPANS_TYPE),
    )


def _find_long_factors(
    symbols: np.ndarray, buckets: np.ndarray, index: _ReferenceIndex, width: int
) -> Iterator[tuple[int, int]]:
    """Yield a document's greedy factors of at least ``width`` words, from left to right.

    A repeated window may straddle the end of a factor, so the long factors of a standard parse can
    miss it. The search therefore resumes at the first window that crosses the boundary.
    """
    starts = np.flatnonzero(buckets >= 0)
    position = 0
    while (next_index := starts.searchsorted(position)) < len(starts):
        start = int(starts[next_index])
        length = index.longest_match(
            buckets[start], symbols[start : start + BLOCK_WINDOWS + width]
        )
        if length >= width:
            yield start, start + length
        position = start + max(length - width, 0) + 1


def _merge_spans(factors: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in factors:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the words in ``spans`` and their trailing whitespace from ``text``."""
    word_offsets = np.append(word_starts, len(text))
    boundaries = [
        0,
        *(word_offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
