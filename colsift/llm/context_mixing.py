"""Score texts in bits per byte using online logistic context mixing.

Each bit of a text is predicted from hashed contexts of several lengths. Gated mixers combine the
predictions, an adaptive map refines them, and a final mixer adapts online within each document.

A compressor learns all this in one sequential pass, which cannot be distributed. Here the counts
are exact sums over the corpus, the gated weights are learned online in shards and averaged, and
only the final mixer is sequential, within one document. Scores are independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from colsift.frames import aggregate
from colsift.llm.bit_mixer import (
    MAX_LOGIT,
    BitPredictors,
    GatedMixer,
    unpack_bits_with_prefixes,
    compute_slot_indices,
)
from colsift.llm.common.arrays import (
    lengths_to_offsets,
    get_positions_in_row,
    get_row_indices,
    get_run_offsets,
    unpack_binary,
)
from colsift.llm.common.batches import (
    Columns,
    group_batches_by_key,
    map_batches,
    map_slices,
    with_computed_columns,
)
from colsift.llm.common.columns import text_column
from colsift.llm.common.steps import stored

MAX_ORDER = 4
TABLE_BITS = 23

# Start and end markers for each text. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_MAX_COUNT = 2**16 - 1
_GRAMS_PER_SHARD = 250_000
_EPOCHS, _STEPS_PER_EPOCH = 2, 200
# The final mixer is updated after each chunk of a document. It starts with only the refined
# prediction, and may shift weight to the mixers' logit difference and the context-free prediction.
_CHUNK_BYTES = 128
_INITIAL_WEIGHTS = (1.0, 0.0, 0.0)
_ADAPTATION_RATE, _MAX_ADAPTATION = 0.0003, 0.1
_CHUNKS_PER_BATCH = 40_000
_GRAMS_PER_BATCH = 4096
# Number of chunks scored together, chosen so that their inputs fit in the CPU cache.
_CACHE_BLOCK_SIZE = 64
# Number of bits per logarithm, chosen so that the product of their odds fits in a float64.
_BITS_PER_LOG = 16


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: broadcast :class:`BitPredictors` and their :class:`GatedMixer` parameters."""

    predictors: Broadcast
    mixer_parameters: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_bytes``, ``bits`` and ``bits_per_byte`` columns, computed over each full text.

        ``bits`` is the negative log2 probability of the text, with A-Z lowercased. The end marker
        counts as an extra byte, so a null or empty text is scored as one byte. Rows are scored
        independently without a shuffle, so duplicate rows get the same score and empty input
        produces empty output. Other columns pass through unless an output column has the same
        name.
        """
        prediction_cache = _PredictionCache(self)

        def score_slice(texts: pa.Array) -> Columns:
            stream = _ByteStream(texts, self.predictors.value.max_order)
            bits = _compute_coding_cost(stream, prediction_cache)
            return stream.lengths, bits, bits / stream.lengths

        schema = "n_bytes long, bits double, bits_per_byte double"
        return with_computed_columns(docs, [text_column(text_col)], score_slice, schema)


def fit_context_mixing(
    docs: DataFrame,
    max_order: int = MAX_ORDER,
    table_bits: int = TABLE_BITS,
    *,
    text_col: str = "text",
) -> ContextMixingModel:
    """Fit a model on every byte of ``docs``, using contexts of up to ``max_order`` bytes.

    The model size is fixed: four bytes for each of its ``2 ** table_bits`` slots. Null texts are
    treated as empty and rows are not deduplicated. With empty input, every bit starts at
    probability 0.5.
    """
    if not (1 <= max_order <= 6 and 8 <= table_bits <= 28):
        raise ValueError(
            "the order lies between 1 and 6, and the table has 8 to 28 bits"
        )

    def count_ngrams(texts: pa.Array) -> Columns:
        ngram_batches = _ByteStream(texts, max_order).all_grams()
        batch_counts = (
            np.unique(ngrams, return_counts=True) for ngrams in ngram_batches
        )
        return [np.concatenate(field) for field in zip(*batch_counts)]

    partial_counts = map_slices(
        docs.select(text_column(text_col)), count_ngrams, "gram long, n long"
    )
    ngrams_df = stored(aggregate(partial_counts, ["gram"], n="sum(n)"), "byte-grams")
    counts = _count_bits(ngrams_df, max_order, 2**table_bits)
    predictors = docs.sparkSession.sparkContext.broadcast(
        BitPredictors(counts, max_order)
    )
    return ContextMixingModel(
        predictors, _train_mixer(ngrams_df, predictors, max_order)
    )


def _count_bits(ngrams_df: DataFrame, max_order: int, n_slots: int) -> np.ndarray:
    """Count next-bit zeros and ones per slot, scaling pairs proportionally to fit in 16 bits."""

    def expand_to_slot_counts(*columns: pa.Array) -> Columns:
        order, ngram, n = (values.to_numpy().astype(np.int64) for values in columns)
        bits, prefixes = unpack_bits_with_prefixes(ngram >> 8 * order)
        slots = compute_slot_indices(
            ngram & ((1 << 8 * order) - 1), order, prefixes, n_slots
        )
        return (
            slots.ravel(),
            ((1 - bits) * n[:, None]).ravel(),
            (bits * n[:, None]).ravel(),
        )

    by_order_df = ngrams_df.selectExpr(
        "*", f"explode(sequence(0, {max_order})) AS length"
    ).selectExpr("length", f"shiftright(gram, 8 * ({max_order} - length)) AS gram", "n")
    ngram_counts = aggregate(by_order_df, ["length", "gram"], n="sum(n)")
    partial_counts = map_slices(
        ngram_counts, expand_to_slot_counts, "slot int, zeros long, ones long"
    )
    slot_counts = aggregate(
        partial_counts, ["slot"], zeros="sum(zeros)", ones="sum(ones)"
    )
    scale_sql = f"least(1, {_MAX_COUNT - 1} / greatest(zeros, ones))"
    scaled_exprs = (
        f"int(ceil({name} * {scale_sql})) AS {name}" for name in ("zeros", "ones")
    )
    counts = np.zeros((n_slots, 2), np.uint16)
    for batch in slot_counts.selectExpr("slot", *scaled_exprs).toArrow().to_batches():
        counts[batch["slot"].to_numpy()] = np.column_stack(
            [batch["zeros"], batch["ones"]]
        )
    return counts


def _train_mixer(
    ngrams_df: DataFrame, predictors: Broadcast, max_order: int
) -> np.ndarray:
    """Train a mixer online on each shard of the n-grams and average the parameters.

    N-grams with above-average counts are split into several examples, so that all shards have a
    similar distribution.
    """
    n_distinct, n_bytes = ngrams_df.selectExpr("count(*)", "sum(n)").first()
    if not n_distinct:
        return GatedMixer(max_order).parameters
    mean_count = ceil(n_bytes / n_distinct)
    n_shards = ceil(2 * n_distinct / _GRAMS_PER_SHARD)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in map(pa.concat_batches, group_batches_by_key(batches, "shard")):
            mixer = GatedMixer(max_order)
            examples = shard["gram"].to_numpy()
            weights = shard["weight"].to_numpy()
            minibatches = np.array_split(
                np.arange(len(shard)), min(_STEPS_PER_EPOCH, len(shard))
            )
            for minibatch in _EPOCHS * minibatches:
                evidence = predictors.value.evidence(examples[minibatch], counted=True)
                mixer.learn(evidence, np.repeat(weights[minibatch], 8))
            yield np.arange(len(mixer.parameters)), mixer.parameters

    examples_df = ngrams_df.selectExpr(
        "*", f"explode(sequence(0, n - 1, {mean_count})) AS taken"
    ).selectExpr(
        "gram",
        f"least(n - taken, {mean_count}) / {mean_count} AS weight",
        "xxhash64(gram, taken) AS draw",
    )
    sharded_df = examples_df.selectExpr("*", f"int(pmod(draw, {n_shards})) AS shard")
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "draw"
    )
    shard_params = map_batches(sorted_df, train_shards, "position long, value float")
    mean_params = (
        aggregate(shard_params, ["position"], value="avg(value)")
        .toArrow()
        .sort_by("position")
    )
    return mean_params["value"].to_numpy().astype(np.float32)


class _ByteStream:
    """Byte n-grams of a batch of texts; text ``i`` has ``lengths[i]``, from offset ``starts[i]``."""

    def __init__(self, texts: pa.Array, max_order: int) -> None:
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        data, offsets = unpack_binary(
            pc.binary_join_element_wise(_START * max_order, lowercased, _END, b"")
        )
        self._data = np.pad(data, (0, _CHUNK_BYTES + 8))
        self._max_order = max_order
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets) - max_order

    def grams(self, start: int, end: int) -> np.ndarray:
        """Return the n-grams at positions ``[start, end)``. Those spanning two texts are invalid."""
        int64_view = np.ndarray(end - start, "<i8", self._data, start, (1,))
        return int64_view & (2 ** (8 * self._max_order + 8) - 1)

    def all_grams(self) -> Iterator[np.ndarray]:
        """Yield the n-grams of all texts in batches of bounded size."""
        end = self.starts[-1] + self.lengths[-1]
        batch_size = _CHUNKS_PER_BATCH * _CHUNK_BYTES
        for start in range(0, end, batch_size):
            ngrams = self.grams(start, min(start + batch_size, end))
            yield ngrams[ngrams >> 8 * self._max_order != ord(_START)]


class _PredictionCache:
    """Caches the final mixer's inputs for the previous slice, since most of its n-grams recur."""

    def __init__(self, model: ContextMixingModel) -> None:
        self._model = model
        self._grams = pa.array([], pa.int64())
        self._inputs = np.zeros((len(_INITIAL_WEIGHTS), 1, 8), np.float32)

    def of(self, ngrams: pa.Array) -> np.ndarray:
        """Return the final mixer's inputs per n-gram and bit, as log odds of the true bit.

        An extra all-zero n-gram entry is appended for padding.
        """
        predictors = self._model.predictors.value
        mixer = GatedMixer(predictors.max_order, self._model.mixer_parameters)
        cache_indices = pc.index_in(ngrams, self._grams).fill_null(-1).to_numpy()
        self._grams, self._inputs = ngrams, self._inputs.take(
            np.append(cache_indices, -1), axis=1
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        for offset in range(0, len(cache_misses), _GRAMS_PER_BATCH):
            indices = cache_misses[offset : offset + _GRAMS_PER_BATCH]
            evidence = predictors.evidence(ngrams.to_numpy()[indices])
            (first_logits, second_logits), refined_logits = mixer.logits(evidence)
            logits = np.stack(
                [refined_logits, first_logits - second_logits, evidence.inputs[0]]
            )
            self._inputs[:, indices] = (logits * (2 * evidence.bits - 1)).reshape(
                -1, len(indices), 8
            )
        return self._inputs


def _compute_coding_cost(
    stream: _ByteStream, prediction_cache: _PredictionCache
) -> np.ndarray:
    """Return each text's cost in bits. Texts are processed in lockstep, one chunk per step."""
    chunk_offsets = lengths_to_offsets(-(-stream.lengths // _CHUNK_BYTES))
    all_text_indices = get_row_indices(chunk_offsets)
    all_steps = get_positions_in_row(chunk_offsets)
    weights = np.tile(np.float32(_INITIAL_WEIGHTS)[:, None], len(stream.lengths))
    nats = np.zeros(len(stream.lengths))
    for offset in range(0, len(all_text_indices), _CHUNKS_PER_BATCH):
        text_indices = all_text_indices[offset : offset + _CHUNKS_PER_BATCH]
        steps = all_steps[offset : offset + _CHUNKS_PER_BATCH]
        starts = stream.starts[text_indices] + _CHUNK_BYTES * steps
        encoded = pc.dictionary_encode(
            stream.grams(starts[0], starts[-1] + _CHUNK_BYTES)
        )
        inputs = prediction_cache.of(encoded.dictionary)
        chunks = sliding_window_view(encoded.indices.to_numpy(), _CHUNK_BYTES)[
            starts - starts[0]
        ]
        remaining = stream.lengths[text_indices] - _CHUNK_BYTES * steps
        chunks[np.arange(_CHUNK_BYTES) >= remaining[:, None]] = len(encoded.dictionary)
        order = np.argsort(steps, kind="stable")
        for start, end in pairwise(
            get_run_offsets(steps[order], np.arange(len(order)) // _CACHE_BLOCK_SIZE)
        ):
            block_indices = order[start:end]
            active_texts = text_indices[block_indices]
            block_inputs = inputs.take(chunks[block_indices], axis=1).reshape(
                len(inputs), len(block_indices), -1
            )
            cost, weights[:, active_texts] = _score_chunk_and_update(
                block_inputs, weights[:, active_texts]
            )
            nats[active_texts] += cost
    # Subtract the padding in each text's last chunk, which was scored at 8 bits per byte.
    return nats / log(2) - 8 * (_CHUNK_BYTES * np.diff(chunk_offsets) - stream.lengths)


def _score_chunk_and_update(
    inputs: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost in nats of one chunk per text, and the updated weights for the next chunk."""
    neg_logits = np.einsum("itb,it->tb", inputs, -weights)
    odds = np.exp(
        np.clip(neg_logits, -2 * MAX_LOGIT, 2 * MAX_LOGIT, out=neg_logits),
        out=neg_logits,
    )
    inv_probs = odds + 1
    gradient = np.einsum("itb,tb->it", inputs, np.divide(odds, inv_probs, out=odds))
    update = np.clip(_ADAPTATION_RATE * gradient, -_MAX_ADAPTATION, _MAX_ADAPTATION)
    joint_inv_probs = inv_probs.reshape(len(inv_probs), _BITS_PER_LOG, -1).prod(
        axis=1, dtype=np.float64
    )
    return np.log(joint_inv_probs).sum(axis=1), weights + update
