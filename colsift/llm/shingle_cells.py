"""Assign documents to buckets (``cell``) so that any two similar documents share a bucket.

This uses prefix filtering. With shingles ordered from rare to common, the first shingle that two
similar sets share precedes the rest of their overlap, so it falls in the prefix of both. A set is
assigned to a bucket for each prefix shingle that also occurs elsewhere, and most documents get
none. Shingles first seen in the same document, their *leader*, share one bucket, which keeps the
number of buckets per set low.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from colsift.frames import aggregate
from colsift.llm.common.arrays import (
    lengths_to_offsets,
    packed,
    get_row_indices,
    get_run_offsets,
)
from colsift.llm.common.batches import Columns, map_slices
from colsift.llm.common.postings import (
    Postings,
    DuplicatePostings,
    summarize_duplicates,
)
from colsift.llm.common.steps import hint_shuffle_hash, stored, aggregate_for_skew_join
from colsift.llm.common.words import Words
from colsift.llm.count_tree import meets_jaccard_threshold

# A bucket with more sets or shingles than these limits is split into partitions.
PART_SETS = 256
PART_SHINGLES = 2_000_000

SET_KEY = ["doc_id", "digest"]

_SET_SCHEMA = """doc_id long, cells array<struct<cell: long, tail: long>>, size long, digest string,
    shingles binary"""
_SIZE_CLASS_RATIO = 1.1


class ShingleBuckets(NamedTuple):
    """The shingle sets of a corpus and their bucket assignments.

    Attributes:
        sizes: ``doc_id`` and ``n_shingles`` for every row.
        copies: ``doc_id`` of each duplicate and ``first``, the smallest id with the same set.
        points: Each distinct set that shares a bucket with another: its first ``doc_id``,
            ``digest``, ``size``, packed ``shingles``, and ``homes``, which lists the ``cell`` and
            ``n_parts`` of its buckets.
    """

    sizes: DataFrame
    copies: DataFrame
    points: DataFrame


def build_shingle_buckets(
    texts: DataFrame, width: int, threshold: Fraction
) -> ShingleBuckets:
    """Bucket (``doc_id``, ``text``) rows by ``width``-word shingles for a Jaccard ``threshold``."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold lies in (0, 1] and a shingle has at least one word"
        )
    buckets = stored(
        _assign_buckets(texts.filter("doc_id IS NOT NULL"), width, threshold), "cells"
    )
    buckets = aggregate(
        buckets.repartition("doc_id"), ["doc_id", "cell"], tail="max(tail)"
    )
    buckets = aggregate(buckets, ["doc_id"], cells="collect_list(struct(cell, tail))")
    joined = texts.join(hint_shuffle_hash(buckets), "doc_id", "left")
    all_sets = stored(
        map_slices(joined, partial(_summarize_shingle_sets, width), _SET_SCHEMA),
        "shingle-sets",
    )

    bucketed_sets = all_sets.filter("cells IS NOT NULL AND size > 0")
    distinct_sets = aggregate(
        bucketed_sets,
        ["digest"],
        first="min(doc_id)",
        size="min(size)",
        cells="min(cells)",
    )
    distinct_sets = stored(distinct_sets, "distinct-sets")
    members = distinct_sets.selectExpr(
        "first AS doc_id", "digest", "size", "inline(cells)"
    )
    members = stored(_filter_by_overlap_bound(members, threshold), "cell-members")
    shared_buckets = aggregate_for_skew_join(
        members, "cell", n_parts=partition_count_sql(), n="count(*)"
    ).filter("n > 1")
    members = members.join(hint_shuffle_hash(shared_buckets), "cell")
    assignments = aggregate(
        members, SET_KEY, homes="collect_list(struct(cell, n_parts))"
    )
    duplicates = (
        bucketed_sets.join(distinct_sets, "digest")
        .filter("doc_id != first")
        .select("doc_id", "first")
    )
    return ShingleBuckets(
        all_sets.selectExpr("doc_id", "size AS n_shingles"),
        stored(duplicates, "equal-sets"),
        stored(
            bucketed_sets.drop("cells").join(hint_shuffle_hash(assignments), SET_KEY),
            "points",
        ),
    )


def partition_count_sql() -> str:
    """Build a SQL aggregate for the partition count, based on set count and total ``size``."""
    return f"ceil(greatest(count(*) / {PART_SETS}, sum(size) / {PART_SHINGLES}))"


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of each text and their row offsets."""
    shingles, offsets = Words(pc.ascii_lower(texts)).windows(width, short_texts=True)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = get_run_offsets(shingles, get_row_indices(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _assign_buckets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return bucket assignments as ``doc_id``, ``cell`` and ``tail``.

    Shingles are ordered by the magnitude of their frequency, then by leader. ``tail`` is the suffix
    length: the number of shingles in the set from that bucket's shingles onward.
    """

    def build_postings(ids: pa.Array, contents: pa.Array) -> Postings:
        shingles, offsets = _build_shingle_sets(contents, width)
        sizes = np.diff(offsets)
        return Postings(
            shingles, np.repeat(ids.to_numpy(), sizes), np.repeat(sizes, sizes)
        )

    def select_fields(duplicates: DuplicatePostings) -> Columns:
        magnitude = np.frexp(duplicates.frequency - 1)[1]
        return duplicates.doc_id, duplicates.tag, magnitude, duplicates.leader

    def apply_prefix_filter(*fields: np.ndarray) -> Columns:
        doc_id, size, _, leader, n_shingles = fields
        doc_offsets = get_run_offsets(doc_id, size)
        shingle_offsets = lengths_to_offsets(n_shingles)
        suffix_length = (
            np.repeat(shingle_offsets[doc_offsets[1:]], np.diff(doc_offsets))
            - shingle_offsets[:-1]
        )
        in_prefix = meets_jaccard_threshold(
            suffix_length, suffix_length + size, threshold
        )
        return doc_id[in_prefix], leader[in_prefix], suffix_length[in_prefix]

    dtypes = ("i8", "i4", "i1", "i8")
    schema = "doc_id long, cell long, tail long"
    return summarize_duplicates(
        texts, build_postings, select_fields, dtypes, apply_prefix_filter, schema
    )


def _filter_by_overlap_bound(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members whose ``tail`` could meet the threshold for some set size in their bucket.

    This empties buckets of templated pages that have too much unique content to match each other.
    """
    binned = members.selectExpr("*", f"floor(log({_SIZE_CLASS_RATIO}, size)) AS class")
    min_sizes = aggregate(binned, ["cell", "class"], size="min(size)")
    bucket_set_sizes = aggregate_for_skew_join(
        min_sizes, "cell", sizes="collect_list(size)"
    )
    numerator, denominator = threshold.as_integer_ratio()
    large_enough = (
        f"(other * {_SIZE_CLASS_RATIO} + 1) * {denominator} >= size * {numerator}"
    )
    small_enough = f"tail * {denominator} >= (size + other - tail) * {numerator}"
    joined = members.join(hint_shuffle_hash(bucket_set_sizes), "cell")
    return joined.filter(
        f"exists(sizes, other -> {large_enough} AND {small_enough})"
    ).drop("sizes")


def _summarize_shingle_sets(
    width: int, ids: pa.Array, texts: pa.Array, cells: pa.Array
) -> Columns:
    """Compute the size of every set, plus the digest and packed shingles of bucketed sets."""
    shingles, offsets = _build_shingle_sets(texts, width)
    packed_sets = pc.if_else(cells.is_valid(), packed(shingles, offsets), None)
    digests = [
        blob and blake2b(blob, digest_size=16).hexdigest()
        for blob in packed_sets.to_pylist()
    ]
    return ids, cells, np.diff(offsets), pa.array(digests, pa.string()), packed_sets
