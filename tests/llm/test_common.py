from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from colsift.llm.common import batches
from colsift.llm.common.batches import map_slices, with_computed_columns
from colsift.llm.common.columns import text_column
from colsift.llm.common.exchange import Exchange
from colsift.llm.common.steps import find_count_threshold, stored
from colsift.llm.common.words import Words
from tests.llm.corpus import words_of
from tests.support.frames import rows, sorted_rows, table

texts = st.lists(
    st.lists(st.sampled_from(["a", "\0", "é", " ", "\x0b", "b" * 31])).map("".join)
)


@given(texts, st.integers(1, 3))
def test_fingerprints_match_iff_ngrams_match(contents, width):
    words = Words(pa.array(contents, pa.string()))
    tokenized = list(map(words_of, contents))
    assert words.strings().to_pylist() == [word for doc in tokenized for word in doc]
    ngrams = [
        tuple(doc[i : i + width])
        for doc in tokenized
        for i in range(len(doc) - width + 1)
    ]
    fingerprints = words.windows(width)[0]
    pairs = set(zip(ngrams, fingerprints, strict=True))
    assert len(pairs) == len(set(ngrams)) == len(set(fingerprints))


def test_exchange_groups_by_key_without_losing_records(spark):
    exchange = Exchange(("i8", "i1"), n_tasks=3, n_buckets=12)

    def pack_records(ids):
        keys = np.iinfo(np.int64).max - (ids.to_numpy() % 50) * 2**58
        return exchange.pack(keys, keys, ids.to_numpy() % 256 - 128)

    def sum_by_key(keys, amounts):
        unique_keys, groups = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(groups, amounts)

    packed = map_slices(
        spark.range(10_000, numPartitions=4), pack_records, exchange.schema
    )
    expected = Counter()
    for i in range(10_000):
        expected[2**63 - 1 - (i % 50) * 2**58] += i % 256 - 128
    sums = exchange.reduce(packed, sum_by_key, "key long, total double")
    assert sorted_rows(sums) == sorted(expected.items())


def test_slice_size_is_bounded_and_column_types_pass_through(spark):
    df = spark.range(40, numPartitions=1).selectExpr(
        f"repeat('x', {batches.SLICE_BYTES // 10 + 1}) AS text",
        "map(id, array(named_struct('at', timestamp_seconds(id)))) AS nested",
        "cast(id AS decimal(9, 2)) AS `odd.name`",
    )
    result = with_computed_columns(
        df,
        [text_column("text")],
        lambda arr: [np.full(len(arr), len(arr))],
        "n long",
        ["text"],
    )
    assert rows(result) == rows(df.drop("text").selectExpr("*", "10"))


def test_count_threshold_respects_limit_with_ties(spark):
    counts = table(spark, {"n long": [10**12, 900, 5, 5, 5, 1]})
    assert [find_count_threshold(counts, limit) for limit in (0, 2, 4, 5, 6)] == [
        10**12 + 1,
        6,
        6,
        2,
        0,
    ]


def test_stored_writes_to_checkpoint_dir_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    checkpointed = stored(session.range(3), "numbers")
    assert {str(tmp_path) in file for file in checkpointed.inputFiles()} == {True}
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
