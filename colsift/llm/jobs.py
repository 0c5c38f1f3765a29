"""Jobs that apply the corpus operators to whole tables and return results that are easy to audit.

A data directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding). Long outputs are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import has_enough_splits
from colsift.functions.sqltext import is_in, literal
from colsift.jobs.tables import read_table
from colsift.llm.bpe import WordBpe
from colsift.llm.common.steps import stored
from colsift.llm.common.words import WHITESPACE_CHARS
from colsift.llm.context_mixing import fit_context_mixing
from colsift.llm.jaccard_join import similarity_components
from colsift.llm.mixing import rake, with_tokens_and_topic
from colsift.llm.neighbours import build_index
from colsift.llm.quality_outliers import evaluate_quality
from colsift.llm.secret_scan import STRONG_PATTERNS, scan_secrets
from colsift.llm.substring_dedup import remove_repeated_passages
from colsift.llm.toxicity import fit_toxicity
from colsift.llm.unigram import unigram_scores

_HOLDOUT_FILTER = "crc32(string(doc_id)) % 10 = 0"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return counts and the kept text's digest."""
    whitespace_pattern = literal(rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]")
    return remove_repeated_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(trim(regexp_replace(kept_text, {whitespace_pattern}, ' ')), 256) AS kept_sha256",
        "bigint(size(duplicate_spans)) AS n_spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    docs = read_table(
        spark, data_dir, "documents", ["doc_id", "text", "lang", "source"]
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(_repartition_if_needed(docs)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens with flattened shares; return each document's probability and flag."""
    docs = read_table(
        spark, data_dir, "documents", ["doc_id", "text", "lang", "source"]
    )
    tagged = stored(with_tokens_and_topic(docs).drop("text"), "tagged")
    return rake(tagged).draw(tagged)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labels and predict each document's expected severity and toxicity flag."""
    docs = _read_documents(spark, data_dir)
    return (
        fit_toxicity(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .drop("text")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong-pattern secret counts and digest, plus all secret spans.

    Spans are formatted as kind:start:end. The span of an assignment runs from its label to the end
    of its value.
    """

    def filter_spans(*kinds: str) -> str:
        return f"filter(secret_spans, span -> {is_in('span.kind', kinds)})"

    def format_spans(spans: str) -> str:
        span_expr = "concat_ws(':', span.kind, string(span.start), string(span.end))"
        return f"array_join(transform({spans}, span -> {span_expr}), ',')"

    return scan_secrets(_read_documents(spark, data_dir), with_labels=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans(kind)})) AS n_{kind}"
            for kind in STRONG_PATTERNS
        ),
        f"sha2({format_spans(filter_spans(*STRONG_PATTERNS))}, 256) AS base_sha256",
        f"{format_spans('secret_spans')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings by cosine similarity for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return build_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and component at a Jaccard threshold of 0.75."""
    return similarity_components(_read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    return (
        WordBpe()
        .encode(_read_documents(spark, data_dir), as_bytes=True, also_decoded=True)
        .selectExpr(
            "doc_id",
            "n_tokens",
            "sha2(ids, 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models.

    A tenth of the documents is held out from both models, as are those with a null id.
    """
    docs = _read_documents(spark, data_dir)
    train_docs = docs.filter(f"NOT ({_HOLDOUT_FILTER})")
    keyed = docs.selectExpr("*", "struct(doc_id, xxhash64(text) AS content) AS key")
    baseline = unigram_scores(keyed, train_docs).drop("doc_id").dropDuplicates(["key"])
    scored = (
        fit_context_mixing(train_docs)
        .score(_repartition_if_needed(keyed))
        .join(baseline, "key")
    )
    return scored.selectExpr(
        "doc_id",
        f"coalesce({_HOLDOUT_FILTER}, true) AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "-bits * log10(2) AS score",
        "bits_per_byte",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def _repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` before expensive work if it has too few input splits to use all cores."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs if has_enough_splits(docs) else docs.repartition(n_cores)
