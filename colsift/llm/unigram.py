"""Smoothed unigram scoring, used as a baseline for evaluating language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colsift.llm.common.arrays import get_row_indices
from colsift.llm.common.batches import Columns
from colsift.llm.common.word_table import MAX_COMMON_WORDS, WordTable, count_words

SMOOTHING = 0.1


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = SMOOTHING,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` columns to ``docs``.

    Each text is tokenized into words, with A-Z lowercased, plus one end-of-sequence (EOS) token.
    The score is the text's log10 probability under the token counts of ``train_docs``, with
    additive ``smoothing`` and one extra token representing all out-of-vocabulary words.

    All rows are returned, including those with null or duplicate ids. A null text contains only the
    EOS token. If ``train_docs`` is empty, every token is unknown and every score is 0.
    """
    counts = count_words(train_docs, text_col, lower=True).selectExpr("*", "n AS value")
    table = WordTable(counts, max_common_words)
    n_eos = train_docs.count()
    n_distinct, n_words = table.words.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    train_tokens = n_words + n_eos
    smoothed_total = train_tokens + smoothing * (n_distinct + (n_eos > 0) + 1)

    def score_batch(word_counts: pa.Array, offsets: np.ndarray) -> Columns:
        freqs = word_counts.fill_null(0).to_numpy()
        rows = get_row_indices(offsets)
        n_rows = len(offsets) - 1
        log_probs = np.bincount(
            rows, np.log10((freqs + smoothing) / smoothed_total), n_rows
        )
        return (
            np.diff(offsets) + 1,
            np.bincount(rows[freqs > 0], minlength=n_rows) + (n_eos > 0),
            np.full(n_rows, train_tokens),
            log_probs + np.log10((n_eos + smoothing) / smoothed_total),
        )

    schema = "n_tokens long, n_known long, train_tokens long, base_score double"
    return table.join_by_position(
        docs, score_batch, schema, id_col=id_col, text_col=text_col, lower=True
    )
