from __future__ import annotations

import random

import corpus_pipeline
from colsift.frames import create_local_df
from colsift.llm.common.steps import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_prose,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic test data: a placeholder for toxic text and a fake credential.
INSULT = " zorblax" * 4
SECRET = "password=hunter2hunter2"


def write_tables(spark, data_dir, texts, labels):
    rows = [(*row, "en", [None, "web"][i % 2], None) for i, row in enumerate(texts)]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_is_applied_and_receives_the_same_schema(spark, tmp_path):
    rng = random.Random(25)
    texts = [(i, generate_prose(rng, 120) + INSULT * (i % 5 == 0)) for i in range(200)]
    texts += [
        (200, texts[1][1]),
        (201, replace_random_words(rng, texts[2][1], 1)),
        texts[3],
    ]
    texts += [
        (202, f"{generate_prose(rng, 30_000)} {SECRET}"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    write_tables(spark, tmp_path, texts, [(i, int(i % 5 == 0)) for i in range(150)])

    docs, outputs = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        outputs.append({row.doc_id: row for row in docs.collect()})
        assert_extra_columns_preserved(docs)
    non_toxic, deduplicated, redacted, mixed, encoded = outputs

    assert set(non_toxic) == set(dict(texts)) - set(range(0, 200, 5))
    assert set(deduplicated) == set(redacted) == set(non_toxic) - {200, 201}
    assert redacted[202].text.endswith("password=[REDACTED]")
    assert redacted[202].n_chars == len(redacted[202].text)
    assert mixed and mixed.items() < redacted.items()
    assert set(encoded) == set(mixed) and docs.count() == len(mixed)
    assert all(len(row.ids) == row.n_tokens for row in encoded.values())


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
