"""Toxicity scoring using ordinal regression on term counts.

Spark counts terms in the labelled documents and selects those associated with toxicity. The
regression is fitted on this small vocabulary, and the corpus is scored without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.frames import aggregate
from colsift.functions.sqltext import literal
from colsift.llm.common.arrays import get_list_offsets, listed, get_row_indices
from colsift.llm.common.batches import Columns, map_slices, with_computed_columns
from colsift.llm.common.columns import column, id_column, text_column
from colsift.llm.common.steps import stored
from colsift.llm.common.words import Words
from colsift.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal

MAX_LABELLED = 200_000
MAX_COPIES = 20
MAX_TERMS = 5_000
L2_PENALTY = 0.1
REJECT_THRESHOLD = 0.5

# Word prefixes of these byte lengths are also terms, so inflected forms share features.
_STEM_BYTES = (4, 6)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"
_SHINGLE_WORDS = 5
_TYPICAL_WORDS = 300
_DERIVED_GRADES = 3
_MIN_LIKELIHOOD_RATIO = 1000
# With many labels even weak associations are significant, so common words would fill the matrix.
_MIN_ODDS_RATIO = 3
_ALWAYS_CLEAN_MODEL = OrdinalModel(
    weights=np.zeros(1), thresholds=np.zeros(0), grades=np.zeros(1)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fingerprints of the selected ``terms`` and the ``regression`` fitted on their counts."""

    terms: np.ndarray
    regression: OrdinalModel

    def score(
        self,
        docs: DataFrame,
        threshold: float = REJECT_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Add document-level ``severity``, ``toxic_probability`` and ``toxic`` columns to ``docs``.

        Severity is the expected grade. A text is toxic if the probability of a grade above 0 is at
        least ``threshold``. Rows are scored independently, so duplicates get the same score and
        empty input gives empty output. Null texts and texts without words score 0, and longer texts
        need more toxic terms to be flagged. Other columns are preserved unless they share a name
        with an output column.
        """

        def score_batch(texts: pa.Array) -> Columns:
            features = _features(texts, self.terms)
            grades = self.regression.grades
            has_words = np.bincount(features.rows, minlength=len(texts)) > 0
            grade_probs = self.regression.probabilities(features) * has_words[:, None]
            toxic_probs = grade_probs[:, grades > 0].sum(axis=1)
            return grade_probs @ grades, toxic_probs, toxic_probs >= threshold

        schema = "severity double, toxic_probability double, toxic boolean"
        return with_computed_columns(docs, [text_column(text_col)], score_batch, schema)

    def drop_toxic(
        self,
        docs: DataFrame,
        threshold: float = REJECT_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter out rows that :meth:`score` flags as toxic, leaving the rest unchanged."""
        aliases = [f"c{i}" for i in range(len(docs.columns))]
        scored = self.score(
            docs.toDF(*aliases), threshold, aliases[docs.columns.index(text_col)]
        )
        return scored.filter("NOT toxic").select(*aliases).toDF(*docs.columns)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    *,
    max_labelled: int = MAX_LABELLED,
    max_copies: int = MAX_COPIES,
    max_terms: int = MAX_TERMS,
    penalty: float = L2_PENALTY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the ``docs`` graded in ``labels``, where 0 is clean and higher is more toxic.

    Binary labels yield one threshold, so two more are added to split the toxic examples into three
    equal-sized grades. At most ``max_labelled`` labels, sampled by id hash, and ``max_terms`` terms
    are used; these limits bound the data that is broadcast and collected. Exact and near duplicates
    of a text are downsampled to about ``max_copies`` per grade, because a heavily duplicated toxic
    text would otherwise make its neutral words look toxic.

    Labels with a null id or grade are ignored. Labels and documents are deduplicated by id, keeping
    the highest grade. If no term separates toxic from clean examples, e.g. when one class is
    missing, the model classifies everything as clean.
    """
    grades = labels.select(id_column(id_col), column(grade_col).cast("double")).toDF(
        "id", "grade"
    )
    texts = docs.select(
        id_column(id_col).alias("id"), text_column(text_col).alias("text")
    )
    labelled = texts.join(F.broadcast(_sample_labels(grades, max_labelled)), "id")
    examples = texts.join(F.broadcast(_cap_near_duplicates(labelled, max_copies)), "id")
    terms = _select_toxic_terms(examples.selectExpr("text", "grade > 0"), max_terms)
    if not len(terms):
        return ToxicityModel(terms, _ALWAYS_CLEAN_MODEL)

    schema = "columns array<int>, values array<float>"
    encoded = with_computed_columns(
        examples, [F.col("text")], partial(_encode, terms), schema, ["text"]
    )
    deduplicated = aggregate(
        encoded, ["id"], example="max(struct(grade, columns, values))"
    )
    table = deduplicated.select("id", "example.*").toArrow().sort_by("id")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    entries = columns.flatten().to_numpy(), values.flatten().to_numpy()
    features = SparseRows(
        get_row_indices(get_list_offsets(columns)),
        *entries,
        (len(table), len(terms) + 1),
    )
    grades = table["grade"].to_numpy()
    regression = fit_ordinal(features, grades, penalty)
    if regression.grades.tolist() == [0, 1]:
        regression = _add_derived_grades(
            regression, features.times(regression.weights)[grades == 1]
        )
    return ToxicityModel(terms, regression)


def _sample_labels(grades: DataFrame, limit: int) -> DataFrame:
    """Return the highest grade for each of the ``limit`` ids with the smallest hashes."""
    max_grades = aggregate(grades.dropna(), ["id"], grade="max(grade)")
    uniform_sql = f"pmod(xxhash64(id), {2**53}) / {2**53}"
    hashed = stored(max_grades.selectExpr("*", f"{uniform_sql} AS draw"), "labels")
    # Pre-filter with a loose cutoff so that each task does not send its own top-k hashes.
    candidates = hashed.filter(
        f"draw < {literal((2 * limit + 100) / max(hashed.count(), 1))}"
    )
    return stored(
        candidates.orderBy("draw", "id").limit(limit).drop("draw"), "chosen-labels"
    )


def _cap_near_duplicates(labelled: DataFrame, limit: int) -> DataFrame:
    """Downsample to about ``limit`` texts per grade and MinHash, returning ``id`` and ``grade``.

    Two texts share a MinHash with probability equal to the Jaccard similarity of their shingles.
    """

    def compute_minhash(texts: pa.Array) -> Columns:
        shingles, offsets = Words(texts).windows(_SHINGLE_WORDS, short_texts=True)
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, get_row_indices(offsets), shingles)
        return [minhashes]

    signatures = with_computed_columns(
        labelled, [F.col("text")], compute_minhash, "least long", ["text"]
    )
    signatures = stored(signatures.distinct(), "least-shingles")
    large_buckets = aggregate(signatures, ["least", "grade"], n="count(*)").filter(
        f"n > {limit}"
    )
    with_counts = signatures.join(
        F.broadcast(large_buckets), ["least", "grade"], "left"
    )
    sampled = with_counts.filter(f"n IS NULL OR pmod(xxhash64(least, id), n) < {limit}")
    return stored(sampled.select("id", "grade").distinct(), "examples")


def _select_toxic_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` terms associated with toxicity, ranked by log-likelihood ratio."""

    def count_doc_frequencies(texts: pa.Array, is_toxic: pa.Array) -> Columns:
        rows, terms = _Terms(texts).occurrences()
        # Add a null term to every document so that its frequency gives the document count.
        terms = pa.concat_arrays([pa.array(terms), pa.nulls(len(texts), pa.int64())])
        pairs = pa.table({"term": terms, "row": np.r_[rows, np.arange(len(texts))]})
        pairs = pairs.group_by(["term", "row"], use_threads=False).aggregate([])
        by_term = pairs.append_column("toxic", is_toxic.take(pairs["row"])).group_by(
            "term", False
        )
        sums = by_term.aggregate([([], "count_all"), ("toxic", "sum")])
        return [values.combine_chunks().cast(pa.int64()) for values in sums.columns]

    batch_counts = map_slices(
        examples, count_doc_frequencies, "term long, n long, toxic long"
    )
    counts = stored(
        aggregate(batch_counts, ["term"], n="sum(n)", toxic="sum(toxic)"), "term-counts"
    )
    n_docs, n_toxic = counts.selectExpr("max(n)", "max(toxic)").first()
    if not n_toxic or n_toxic == n_docs:
        return np.zeros(0, np.int64)
    prior = literal(n_toxic / n_docs)
    log_ratio_sql = f"""toxic * ln(toxic / n / {prior})
        + nvl((n - toxic) * ln((1 - toxic / n) / (1 - {prior})), 0)"""
    candidates = counts.filter(
        f"toxic * (1 - {prior}) > {_MIN_ODDS_RATIO} * (n - toxic) * {prior}"
    )
    scored = candidates.selectExpr("term", f"{log_ratio_sql} AS evidence")
    significant = scored.filter(f"evidence > {log(_MIN_LIKELIHOOD_RATIO)}")
    top_terms = significant.orderBy(F.desc("evidence"), "term").limit(limit).collect()
    return np.array([row.term for row in top_terms], np.int64)


class _Terms(Words):
    """Tokenizes texts into lowercase alphanumeric terms."""

    def __init__(self, texts: pa.Array) -> None:
        lowercased = pc.utf8_lower(texts)
        super().__init__(
            pc.replace_substring_regex(lowercased, _NON_ASCII_PUNCTUATION, " ")
        )

    @staticmethod
    def _is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and fingerprint of every word and stem."""
        rows = get_row_indices(self.bounds)
        lengths = self.ends - self.starts
        parts = [(rows, self.fingerprints)]
        for n_bytes in _STEM_BYTES:
            stems = ~self.head_fingerprints(np.minimum(lengths, n_bytes))
            parts.append((rows[lengths > n_bytes], stems[lengths > n_bytes]))
        rows, terms = map(np.concatenate, zip(*parts))
        return rows, terms.view(np.int64)


def _features(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build sparse term counts, followed by a length feature, for each text that has words.

    Values are divided by the square root of the length, since random variation in counts grows at
    that rate. The length feature lets the regression discount the occurrences expected in any text
    of that length.
    """
    terms = _Terms(texts)
    rows, fingerprints = terms.occurrences()
    columns = pc.index_in(fingerprints, pa.array(vocabulary)).fill_null(-1).to_numpy()
    n_features = len(vocabulary) + 1
    lengths = np.diff(terms.bounds) / _TYPICAL_WORDS
    length_indices = np.flatnonzero(lengths) * n_features + len(vocabulary)
    term_indices = (rows * n_features + columns)[columns >= 0]
    flat_indices, counts = np.unique(
        np.r_[term_indices, length_indices], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_features)
    values = np.where(columns == len(vocabulary), lengths[rows], counts)
    return SparseRows(
        rows, columns, values / np.sqrt(lengths[rows]), (len(texts), n_features)
    )


def _encode(vocabulary: np.ndarray, texts: pa.Array) -> Columns:
    rows, columns, values, _ = _features(texts, vocabulary)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return listed(columns.astype(np.int32), offsets), listed(
        values.astype(np.float32), offsets
    )


def _add_derived_grades(
    regression: OrdinalModel, toxic_scores: np.ndarray
) -> OrdinalModel:
    cutpoints = np.quantile(
        toxic_scores, np.arange(1, _DERIVED_GRADES) / _DERIVED_GRADES
    )
    thresholds = np.maximum.accumulate(np.r_[regression.thresholds, cutpoints])
    return OrdinalModel(
        regression.weights, thresholds, np.arange(_DERIVED_GRADES + 1.0)
    )
