import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from cabinpulse.llm import bpe, queries
from cabinpulse.llm.pretokens import SPLIT_PATTERN
from tests.helpers import assert_rows, final_plan, make_df, read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by,
    generate_prose,
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.ENCODING_RANKS)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_all_documents_match_tiktoken_and_round_trip(spark, small_dir, path):
    encode = make_tiktoken_encoder(bpe.read_ranks(spark, path))
    expected = []
    for row in read_rows(small_dir, "documents"):
        ids = np.array(encode(row["text"]), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, small_dir), expected)


def test_edge_case_and_long_texts_round_trip_with_separate_encode_and_decode(
    spark, path
):
    letters = "".join(random.Random(1).choices("abcdefgé", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " + "-" * 5000,
        " " * 3000 + "x",
        letters,
        generate_prose(500_000),
    ]
    encode = make_tiktoken_encoder(bpe.read_ranks(spark, path))
    docs = documents(spark, texts).withColumn("token_ids", lit(0))
    decoded_df = bpe.decode_tokens(bpe.encode_texts(docs.coalesce(1), path), path)
    for row, text in zip(collect_sorted_by(decoded_df), texts, strict=True):
        assert row["token_ids"] == encode(text or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (text or "").encode(),
        )


def test_encode_and_decode_handles_empty_input_and_does_not_shuffle(spark, path):
    assert bpe.encode_and_decode(documents(spark, []), path).collect() == []
    assert "Exchange" not in final_plan(
        bpe.encode_and_decode(documents(spark, ["a"]), path)
    )


def test_invalid_token_ids_decode_to_null(spark, path):
    token_id = bpe.read_ranks(spark, path)[b"a"]
    packed = token_id.to_bytes(4, "little")
    invalid_rows = [
        (2, None, None),
        (3, [token_id, None], packed[:3]),
        (4, [10**6], b"\xff" * 4),
    ]
    rows = [(0, [token_id, token_id], packed * 2), (1, [], b""), *invalid_rows]
    df = make_df(
        spark, rows, "doc_id long, listed array<long>, packed binary"
    ).coalesce(1)
    for column in ("listed", "packed"):
        assert [
            row["decoded"]
            for row in collect_sorted_by(bpe.decode_tokens(df, path, column))
        ] == [b"aa", b"", *[None] * 3]


@pytest.mark.parametrize("seed", range(6))
def test_merge_ties_and_window_boundaries_match_tiktoken_for_random_ranks(
    monkeypatch, seed
):
    monkeypatch.setattr(bpe, "_WINDOW_BYTES", 8)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.choice([2, 2, 3, 4, 5, 9]))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("ab", [1, seed], k=size)) for size in range(0, 90, 3)]
    texts += map(bytes.decode, tokens)
    actual = bpe.BytePairCodec(ranks, bpe._classes(), cache_size=4).encode(
        pa.array(texts)
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual.to_pylist()] == list(
        map(make_tiktoken_encoder(ranks), texts)
    )
