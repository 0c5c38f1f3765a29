from __future__ import annotations

import os
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from colsift.frames import create_local_df
from colsift.llm.bpe import DEFAULT_FILE, WordBpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
)
from tests.support.frames import rows as collected


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.mark.parametrize("max_common_words", [0, 50, 100_000])
def test_encode_and_decode_match_reference_tokenizer(
    spark, tokenizer, max_common_words
):
    rng = random.Random(5)
    alphabet = [
        *" \n\t\x0b\x85\u00a0\u2028'sAΣİe\u0301\u0327가字9.😀",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|startoftext|>DON'T<|ENDOFTEXT|> 12.5%",
        generate_prose(rng, 30_000),
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    rows = list(enumerate(texts))
    rows += [
        rows[7],
        (7, "another text under one id"),
        (None, "no id"),
        (None, "nor here"),
    ]
    bpe = WordBpe()
    result = bpe.decode(
        bpe.encode(documents(spark, rows), max_common_words=max_common_words)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, len(ids), tokenizer.decode(ids, skip_special_tokens=False), *ids
        ] += 1
    assert (
        Counter((r.doc_id, r.n_tokens, r.decoded, *r.ids) for r in result.collect())
        == expected
    )


def test_ids_as_bytes(spark, tokenizer):
    bpe = WordBpe()
    result = bpe.encode(
        documents(spark, [(1, "Hello, world")]), as_bytes=True, also_decoded=True
    )
    ids = struct.pack("<3I", *tokenizer.encode("Hello, world").ids)
    assert collected(result, "ids", "decoded") == [(ids, "hello</w> ,</w> world</w>")]
    assert bpe.decode(result).collect() == result.collect()
    assert_extra_columns_preserved(result)


def test_null_and_unknown_ids_are_skipped(spark):
    ids = create_local_df(
        spark, [([0, None, -1, 10**6, 1],), (None,), ([],), ([2],)], "ids array<int>"
    )
    assert collected(WordBpe().decode(ids), "decoded") == [
        ('! "',),
        ("",),
        ("",),
        ("#",),
    ]


def test_empty_table(spark):
    bpe = WordBpe()
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordBpe(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
