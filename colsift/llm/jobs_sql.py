"""DuckDB reference queries for the exact results of the corpus jobs, computed on unhashed words."""

from __future__ import annotations


def _words_cte(text_expr: str = "text") -> str:
    """Build the ``words`` CTE, which adds the word list ``w`` to each document."""
    return rf"""
    words AS (
        SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+') AS w
        FROM documents)"""


def _runs(ngram_size: int, ngram_count_expr: str) -> str:
    """Build the ``runs`` CTE: the word n-gram ``run`` at positions ``p`` up to ``ngram_count_expr``."""
    return f"""
    runs AS (
        SELECT doc_id, p, run
        FROM (
            SELECT *, string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY p
                ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
            FROM (
                SELECT doc_id, {ngram_count_expr} AS n_runs, unnest(w) AS word, generate_subscripts(w, 1) AS p
                FROM words))
        WHERE p <= n_runs)"""


_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES = f"""
    WITH {_words_cte()}, {_runs(13, "len(w) - 12")},
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(p, p + 13)) AS p, true AS gone
        FROM (FROM runs QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id)),
    marked AS (
        SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY p) IS NULL AS opens_span
        FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS p FROM words)
        LEFT JOIN removed USING (doc_id, p))
    SELECT
        doc_id, count(word) AS n_words, count(gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY p) FILTER (gone IS NULL), '')) AS kept_sha256,
        count(*) FILTER (opens_span) AS n_spans
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_words_cte(_LOWERCASE_TEXT)}, {_runs(5, "greatest(len(w) - 4, 1)")},
    shingles AS (SELECT DISTINCT doc_id, run FROM runs),
    sizes AS (
        SELECT doc_id, count(run) AS n
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized AS a JOIN sized AS b USING (run)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sizes
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY ALL"""

# The columns of ``quality_verdicts`` that are computed exactly rather than estimated.
TEXT_STATISTICS = rf"""
    WITH {_words_cte()}, {_runs(3, "len(w) - 2")},
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n
        FROM (
            SELECT doc_id, unnest(range(p, p + 3)) AS covered
            FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
        GROUP BY doc_id)
    SELECT
        doc_id, len(w) AS n_words,
        coalesce(length(array_to_string(w, '')), 0) AS word_chars,
        coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
        coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM (SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM words)
    LEFT JOIN repeats USING (doc_id)"""

# The columns of ``language_model_scores`` that come from the unigram model.
UNIGRAM_SCORES = f"""
    WITH {_words_cte(_LOWERCASE_TEXT)},
    tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest(w || ['']) AS token
        FROM words),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT
        doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.1::DOUBLE)
            / (SELECT coalesce(sum(c), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts)
        )) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out"""

# The expected output of ``nearest_embeddings`` at perfect recall.
EXACT_NEIGHBOURS = """
    SELECT
        query.vec_id AS query_id, other.vec_id,
        list_cosine_similarity(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
    FROM embeddings AS query JOIN embeddings AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0 AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 5"""
