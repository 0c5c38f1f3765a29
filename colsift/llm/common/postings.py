"""Find the fingerprints in each document that also occur elsewhere in the corpus.

Postings are shuffled by fingerprint to find duplicates, and the results are shuffled back by
document. An initial scan finds hot (very frequent) fingerprints. Their postings are partitioned by
document and resolved with a broadcast lookup, so boilerplate text does not skew the buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from colsift.frames import aggregate, union_all
from colsift.llm.common.arrays import get_run_offsets
from colsift.llm.common.batches import Columns, map_slices
from colsift.llm.common.exchange import Exchange
from colsift.llm.common.steps import find_count_threshold, stored

MAX_HOT_FINGERPRINTS = 1_000_000
# Above this count, postings are shuffled in multiple passes, each rescanning the texts. A third of
# the postings is about as large as the compressed texts, so further passes would save little disk.
PASS_POSTINGS = 10_000_000
_MAX_PASSES = 3
_HOT_IN_SLICE = 4
_SIEVE_MASK = 2**22 - 1


class Postings(NamedTuple):
    """Fingerprint occurrences; ``tag`` is a caller-defined 32-bit integer."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray


class DuplicatePostings(NamedTuple):
    """Postings whose fingerprint occurs more than once.

    Attributes:
        doc_id, tag: The document id and tag of the posting.
        earlier_doc, earlier_tag: A posting with the same fingerprint. It comes from a document
            with an id below ``doc_id`` whenever such a posting exists.
        frequency, leader: The fingerprint's count and a representative document containing it.
            Both are the same across its postings. Very high frequencies may be undercounted.
    """

    doc_id: np.ndarray
    tag: np.ndarray
    earlier_doc: np.ndarray
    earlier_tag: np.ndarray
    frequency: np.ndarray
    leader: np.ndarray


type Poster = Callable[[pa.Array, pa.Array], Postings]


def summarize_duplicates(
    texts: DataFrame,
    build_postings: Poster,
    select_records: Callable[[DuplicatePostings], Sequence[np.ndarray]],
    record_dtypes: Sequence[str],
    summarize: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Summarize each document's duplicate fingerprints as rows of ``schema``.

    Args:
        texts: Document ids and texts, without nulls.
        build_postings: Builds the postings for a slice of ``texts``.
        select_records: Selects the records to shuffle back by document. Their fields must match
            ``record_dtypes``, with the document id first.
        summarize: Receives the sorted, distinct records of a batch of complete documents as one
            array per field, followed by the number of times each record was selected.
    """
    hot_fingerprints, n_postings = _find_hot_fingerprints(texts, build_postings)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_fingerprints)
    return _compute_doc_summaries(
        texts,
        build_postings,
        select_records,
        record_dtypes,
        summarize,
        schema,
        hot_broadcast,
        n_postings,
    )


def select_distinct_records(
    texts: DataFrame,
    build_postings: Poster,
    select_records: Callable[[DuplicatePostings], Sequence[np.ndarray]],
    record_dtypes: Sequence[str],
    schema: str,
) -> DataFrame:
    """Materialize the distinct output of ``select_records``; see :func:`summarize_duplicates`.

    No record depends on a document's other fingerprints, so fingerprints can be split across
    several passes. Each pass releases its shuffle files before the next one begins.
    """
    hot_fingerprints, n_postings = _find_hot_fingerprints(texts, build_postings)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_fingerprints)
    n_passes = min(max(ceil(n_postings / PASS_POSTINGS), 1), _MAX_PASSES)

    def build_pass_postings(
        pass_index: int, ids: pa.Array, contents: pa.Array
    ) -> Postings:
        postings = build_postings(ids, contents)
        indices = np.flatnonzero(postings.fingerprint % n_passes == pass_index)
        return Postings(*(field[indices] for field in postings))

    def run_pass(builder: Poster) -> DataFrame:
        pass_size = ceil(n_postings / n_passes)
        records_df = _compute_doc_summaries(
            texts,
            builder,
            select_records,
            record_dtypes,
            lambda *fields: fields[:-1],
            schema,
            hot_broadcast,
            pass_size,
        )
        return stored(records_df, "picked-repeats")

    if n_passes == 1:
        return run_pass(build_postings)
    pass_dfs = [
        run_pass(partial(build_pass_postings, pass_index))
        for pass_index in range(n_passes)
    ]
    return stored(union_all(pass_dfs).distinct(), "all-repeats")


def _compute_doc_summaries(
    texts: DataFrame,
    build_postings: Poster,
    select_records: Callable[[DuplicatePostings], Sequence[np.ndarray]],
    record_dtypes: Sequence[str],
    summarize: Callable[..., Columns],
    schema: str,
    hot_broadcast: Broadcast[_HotFingerprints],
    n_postings: int,
) -> DataFrame:
    """Shuffle about ``n_postings`` postings by fingerprint, then by document to summarize them."""
    spark = texts.sparkSession
    fingerprint_exchange = Exchange.sized(spark, ("i8", "i8", "i4"), n_postings)
    doc_exchange = Exchange.sized(spark, record_dtypes, n_postings)

    def pack_postings(ids: pa.Array, contents: pa.Array) -> Columns:
        postings = build_postings(ids, contents)
        return fingerprint_exchange.pack(
            hot_broadcast.value.routing_keys(postings), *postings
        )

    def pack_duplicates(*fields: np.ndarray) -> Columns:
        records = select_records(
            _find_duplicate_postings(Postings(*fields), hot_broadcast.value)
        )
        # Sorting by document keeps the deltas small, so records compress to a few bytes.
        order = np.argsort(records[0])
        return doc_exchange.pack(
            records[0][order], *(field[order] for field in records)
        )

    def summarize_bucket(*fields: np.ndarray) -> Columns:
        names = [f"f{i}" for i in range(len(fields))]
        groups = pa.table(list(fields), names).group_by(names, use_threads=False)
        record_counts = groups.aggregate([([], "count_all")]).sort_by(
            [(n, "ascending") for n in names]
        )
        return summarize(
            *(record_counts[name].to_numpy() for name in [*names, "count_all"])
        )

    posting_packets = map_slices(texts, pack_postings, fingerprint_exchange.schema)
    duplicate_packets = fingerprint_exchange.reduce(
        posting_packets, pack_duplicates, doc_exchange.schema
    )
    return doc_exchange.reduce(duplicate_packets, summarize_bucket, schema)


class _HotFingerprints:
    """Sorted lookup table of hot fingerprints, each with an early reference posting (witness)."""

    def __init__(self, witnesses: Postings, frequency: np.ndarray) -> None:
        self.witnesses = witnesses
        self.frequency = frequency
        self._sieve = np.zeros(_SIEVE_MASK + 1, bool)
        self._sieve[witnesses.fingerprint & _SIEVE_MASK] = True

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hot fingerprints in ``fingerprints`` and in this lookup table."""
        hot_keys = self.witnesses.fingerprint
        candidates = np.flatnonzero(self._sieve[fingerprints & _SIEVE_MASK])
        lookup_indices = np.minimum(
            np.searchsorted(hot_keys, fingerprints[candidates]), len(hot_keys) - 1
        )
        is_hot = hot_keys[lookup_indices] == fingerprints[candidates]
        return candidates[is_hot], lookup_indices[is_hot]

    def routing_keys(self, postings: Postings) -> np.ndarray:
        """Return shuffle keys: the document id if the witness is earlier, else the fingerprint."""
        indices, lookup_indices = self.find(postings.fingerprint)
        resolved_indices = indices[
            postings.doc_id[indices] > self.witnesses.doc_id[lookup_indices]
        ]
        keys = postings.fingerprint.copy()
        keys[resolved_indices] = postings.doc_id[resolved_indices]
        return keys


def _find_hot_fingerprints(
    texts: DataFrame, build_postings: Poster
) -> tuple[_HotFingerprints, int]:
    """Return the most frequent fingerprints repeated within slices, and the total posting count."""

    def find_candidates(ids: pa.Array, contents: pa.Array) -> Columns:
        postings = build_postings(ids, contents)
        first_postings, counts = _get_first_postings(
            _filter_and_sort_postings(postings, _HOT_IN_SLICE)
        )
        # Append a row with a null fingerprint to hold the slice's total posting count.
        fingerprint, doc_id, tag = (np.append(field, 0) for field in first_postings)
        fingerprint = pa.array(fingerprint, mask=np.arange(len(doc_id)) == len(counts))
        return fingerprint, doc_id, tag, np.append(counts, len(postings.doc_id))

    candidates_df = map_slices(
        texts, find_candidates, "fingerprint long, doc_id long, tag long, n long"
    )
    aggregated_df = aggregate(
        candidates_df, ["fingerprint"], first="min(struct(doc_id, tag))", n="sum(n)"
    )
    counts_df = stored(
        aggregated_df.select("fingerprint", "first.*", "n"), "frequent-fingerprints"
    )
    frequent_df = counts_df.filter("fingerprint IS NOT NULL")
    hot_table = frequent_df.filter(
        f"n >= {find_count_threshold(frequent_df, MAX_HOT_FINGERPRINTS)}"
    ).toArrow()
    *witnesses, frequency = (
        field.to_numpy() for field in hot_table.sort_by("fingerprint").columns
    )
    n_postings = sum(row.n for row in counts_df.filter("fingerprint IS NULL").collect())
    return _HotFingerprints(Postings(*witnesses), frequency), n_postings


def _find_duplicate_postings(
    bucket: Postings, hot_fingerprints: _HotFingerprints
) -> DuplicatePostings:
    postings = _filter_and_sort_postings(
        bucket, 2, also=hot_fingerprints.find(bucket.fingerprint)[0]
    )
    first_postings, counts = _get_first_postings(postings)
    earlier_doc, earlier_tag, frequency, leader = (
        np.repeat(field, counts)
        for field in (
            first_postings.doc_id,
            first_postings.tag,
            counts,
            first_postings.doc_id,
        )
    )
    indices, lookup_indices = hot_fingerprints.find(postings.fingerprint)
    frequency[indices], leader[indices] = (
        hot_fingerprints.frequency[lookup_indices],
        hot_fingerprints.witnesses.doc_id[lookup_indices],
    )
    is_witness_earlier = leader[indices] < earlier_doc[indices]
    indices = indices[is_witness_earlier]
    lookup_indices = lookup_indices[is_witness_earlier]
    earlier_doc[indices], earlier_tag[indices] = (
        leader[indices],
        hot_fingerprints.witnesses.tag[lookup_indices],
    )
    return DuplicatePostings(
        postings.doc_id, postings.tag, earlier_doc, earlier_tag, frequency, leader
    )


def _filter_and_sort_postings(
    postings: Postings, min_count: int, also: np.ndarray | None = None
) -> Postings:
    """Sort postings by fingerprint, keeping fingerprints that occur at least ``min_count`` times.

    Postings at the indices in ``also`` are kept regardless of their count.
    """
    order = np.argsort(postings.fingerprint)
    counts = np.diff(get_run_offsets(postings.fingerprint[order]))
    keep_mask = np.repeat(counts >= min_count, counts)
    if also is not None:
        always_keep = np.zeros(len(order), bool)
        always_keep[also] = True
        keep_mask |= always_keep[order]
    order = order[keep_mask]
    return Postings(*(field[order] for field in postings))


def _get_first_postings(postings: Postings) -> tuple[Postings, np.ndarray]:
    """Return each fingerprint's first posting by ``(doc_id, tag)`` and its posting count.

    ``postings`` must be sorted by fingerprint.
    """
    offsets = get_run_offsets(postings.fingerprint)
    starts, counts = offsets[:-1], np.diff(offsets)
    doc_id = np.minimum.reduceat(postings.doc_id, starts)
    in_first_doc = postings.doc_id == np.repeat(doc_id, counts)
    tag = np.minimum.reduceat(
        np.where(in_first_doc, postings.tag, np.iinfo(np.int32).max), starts
    )
    return Postings(postings.fingerprint[starts], doc_id, tag), counts
