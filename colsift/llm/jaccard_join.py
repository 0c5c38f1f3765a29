"""Exact Jaccard self-join on word shingles, using R-trees over count vectors.

A tree over the whole corpus would not fit in one task, so the corpus is partitioned into cells that
co-locate similar documents, and large cells are split into tiles. Each tile is indexed with a
:class:`CountTree`, and the candidate pairs that pass its bound are verified on the actual sets.

Connected components only need connectivity, so the cost of duplicate groups stays linear: identical
sets are deduplicated before entering a cell, and already connected pairs are not verified. A large
cell is first searched in a few overlapping tiles; sets outside its largest component are then
compared against the whole cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.llm.common.arrays import unpack_binary
from colsift.llm.common.batches import Columns, group_batches_by_key, map_batches
from colsift.llm.common.columns import column, id_column, private_name, text_column
from colsift.llm.common.components import find_connected_components
from colsift.llm.common.steps import hint_shuffle_hash, stored, aggregate_for_skew_join
from colsift.llm.count_tree import CountTree, meets_jaccard_threshold
from colsift.llm.shingle_cells import (
    SET_KEY,
    partition_count_sql,
    build_shingle_buckets,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_ROWS_PER_BATCH = 10_000


def similarity_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Each document is represented as a set of shingles of ``shingle_words`` words, with A-Z
    lower-cased, compared by 64-bit fingerprint; a shorter text is a single shingle. Documents share
    an edge when their Jaccard similarity is at least ``threshold``, and each connected component is
    labelled with its smallest id.

    Texts are never truncated; a null or blank text has no shingles and no edges. Rows that share an
    id form one node, which can match on any of their texts. A row with a null id has no edges and a
    null component. Other columns are ignored, and empty input returns no rows.
    """
    min_jaccard = _as_fraction(threshold)
    sizes, duplicates, points = build_shingle_buckets(
        _select_texts(docs, id_col, text_col), shingle_words, min_jaccard
    )
    find_edges = partial(
        _map_tiles, search=partial(_merge_labels, min_jaccard), schema="a long, b long"
    )
    roots = find_connected_components(
        duplicates.union(find_edges(_build_overlapping_tiles(points)))
    )
    split_cell_points = points.filter("exists(homes, home -> home.n_parts > 1)")
    if not split_cell_points.isEmpty():
        missed_edges = stored(
            find_edges(_build_remaining_tiles(split_cell_points, roots)), "missed-links"
        )
        roots = (
            roots
            if missed_edges.isEmpty()
            else find_connected_components(roots.union(missed_edges))
        )
    return sizes.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id")


def similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the edges of the :func:`similarity_components` graph.

    Each row has a ``doc_id``, a smaller ``other_id`` and their ``jaccard`` similarity. Documents
    with identical sets are each paired with the first of them, which represents the group in all
    other pairs. Every edge between distinct sets is listed, so unlike the components, this result
    grows quadratically with the size of a near-duplicate group.
    """
    min_jaccard = _as_fraction(threshold)
    _, duplicates, points = build_shingle_buckets(
        _select_texts(docs, id_col, text_col), shingle_words, min_jaccard
    )
    members = points.selectExpr("*", "inline(homes)")
    probe_members = members.selectExpr(
        "*", "doc_id AS label", "true AS outside", "n_parts AS n_outer"
    )
    schema = "doc_id long, other_id long, jaccard double"
    edges = _map_tiles(
        _build_grid_tiles(probe_members), partial(_find_tile_pairs, min_jaccard), schema
    )
    return edges.union(duplicates.selectExpr("*", "1D")).distinct()


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`similarity_components`, unchanged.

    Ties on id are broken by the smallest text. All rows with a null id are kept.
    """
    components = similarity_components(
        docs, threshold, shingle_words, id_col=id_col, text_col=text_col
    )
    key_col = private_name("key")
    rank_col = private_name("rank")
    duplicate_ids = components.filter("doc_id != component_id").select(
        F.col("doc_id").alias(key_col)
    )
    has_id = column(id_col).isNotNull()
    canonical_docs = docs.filter(has_id).join(
        duplicate_ids, id_column(id_col) == F.col(key_col), "left_anti"
    )
    id_window = Window.partitionBy(id_column(id_col)).orderBy(
        column(text_col).asc_nulls_last()
    )
    deduplicated = canonical_docs.withColumn(
        rank_col, F.row_number().over(id_window)
    ).filter(f"{rank_col} = 1")
    return deduplicated.drop(rank_col).union(docs.filter(~has_id))


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        id_column(id_col).alias("doc_id"), text_column(text_col).alias("text")
    )


def _build_overlapping_tiles(points: DataFrame) -> DataFrame:
    """Assign sets to tiles, using a single tile for each small cell.

    Large cells are partitioned twice with independent hashes, so that large groups stay connected.
    """
    first_tile_expr = "pmod(xxhash64(digest, cell, 0), n_parts)"
    second_tile_expr = "pmod(xxhash64(digest, cell, 1), n_parts) + n_parts"
    tiles_expr = f"explode(if(n_parts = 1, array(0L), array({first_tile_expr}, {second_tile_expr}))) AS tile"
    members = points.selectExpr("*", "inline(homes)")
    return members.selectExpr(
        "cell", tiles_expr, "doc_id AS label", "true AS probes", "shingles"
    )


def _build_remaining_tiles(points: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that compare sets outside a split cell's largest component to the whole cell."""
    members = points.selectExpr(*SET_KEY, "size", "inline(homes)").filter("n_parts > 1")
    labelled = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.selectExpr("* EXCEPT (root)", "coalesce(root, doc_id) AS label")
    component_sizes = aggregate(labelled, ["cell", "label"], n="count(*)")
    largest_components = aggregate_for_skew_join(
        component_sizes, "cell", largest="max(struct(n, label)).label"
    )
    flagged = labelled.join(hint_shuffle_hash(largest_components), "cell")
    flagged = stored(
        flagged.selectExpr("*", "label != largest AS outside"), "split-cells"
    )
    outer_partition_counts = aggregate_for_skew_join(
        flagged.filter("outside"), "cell", n_outer=partition_count_sql()
    )
    assignments = flagged.join(hint_shuffle_hash(outer_partition_counts), "cell")
    return _build_grid_tiles(
        points.select(*SET_KEY, "shingles").join(
            hint_shuffle_hash(assignments), SET_KEY
        )
    )


def _build_grid_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each pair of build-side and probe-side partitions in a cell.

    The build side has all sets in ``n_parts`` partitions; the probe side has the sets flagged
    ``outside`` in ``n_outer`` partitions.
    """
    build_tiles = "transform(sequence(0, n_outer - 1), i -> i * n_parts + pmod(hash(digest), n_parts))"
    probe_tiles = "transform(sequence(0, n_parts - 1), i -> pmod(hash(digest), n_outer) * n_parts + i)"
    sides_expr = f"stack(2, false, {build_tiles}, true, if(outside, {probe_tiles}, NULL)) AS (probes, tiles)"
    return members.selectExpr("*", sides_expr).selectExpr(
        "cell", "explode(tiles) AS tile", "label", "probes", "shingles"
    )


class _Tile:
    """A subset of one cell's shingle sets, with their labels and R-tree index."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        rows = pa.concat_batches(batches)
        shingles, offsets = unpack_binary(rows["shingles"], "i8")
        self._sets = [shingles[start:end] for start, end in pairwise(offsets)]
        self.labels = rows["label"].to_numpy()
        self.probes = rows["probes"].to_numpy(zero_copy_only=False)
        self.tree = CountTree(self._sets)

    def verified(self, left: int, right: int, threshold: Fraction) -> float | None:
        """Return the Jaccard similarity of two sets, or ``None`` if it is below ``threshold``."""
        overlap = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        total_size = len(self._sets[left]) + len(self._sets[right])
        return (
            overlap / (total_size - overlap)
            if meets_jaccard_threshold(overlap, total_size, threshold)
            else None
        )


def _map_tiles(
    tiles: DataFrame, search: Callable[[_Tile], Iterator], schema: str
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tile_results = map(
            search, map(_Tile, group_batches_by_key(batches, "cell", "tile"))
        )
        for rows in batched(chain.from_iterable(tile_results), _ROWS_PER_BATCH):
            yield [np.array(values) for values in zip(*rows)]

    sorted_tiles = tiles.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "label"
    )
    return map_batches(sorted_tiles, search_partition, schema)


def _merge_labels(threshold: Fraction, tile: _Tile) -> Iterator[tuple[int, int]]:
    """Merge connected labels into their minimum and return ``(old, new)`` for each change."""
    labels = tile.labels.copy()
    unvisited = np.ones(len(tile.labels), bool)
    for probe in np.flatnonzero(tile.probes):
        unvisited[probe] = False
        unconnected = unvisited & (labels != labels[probe])
        if not unconnected.any():
            continue
        candidates = tile.tree.candidates(probe, threshold)
        for candidate in candidates[unconnected[candidates]]:
            low, high = sorted(labels[[probe, candidate]])
            if low != high and tile.verified(probe, candidate, threshold):
                labels[labels == high] = low
    return ((old, new) for old, new in zip(tile.labels, labels) if old != new)


def _find_tile_pairs(
    threshold: Fraction, tile: _Tile
) -> Iterator[tuple[int, int, float]]:
    for probe in np.flatnonzero(tile.probes):
        is_eligible = ~tile.probes & (tile.labels < tile.labels[probe])
        candidates = tile.tree.candidates(probe, threshold)
        for candidate in candidates[is_eligible[candidates]]:
            if jaccard := tile.verified(probe, candidate, threshold):
                yield tile.labels[probe], tile.labels[candidate], jaccard
