import json
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import AddedToken, Tokenizer

from cabinpulse.llm import queries, token_counts
from cabinpulse.llm.pretokens import SPLIT_PATTERN
from cabinpulse.llm.token_counts import LengthTable, count_tokens, frequent_pretokens
from tests.helpers import assert_rows, final_plan, read_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.COUNTING_TOKENIZER).removeprefix("file://")


def expected_token_counts(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    counts = {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]


def test_token_counts_match_tokenizers_library(spark, small_dir, path):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    assert_rows(
        queries.token_counts(spark, small_dir), expected_token_counts(path, texts)
    )


@pytest.mark.parametrize(
    "frequent", [[], [b" la", b"one", b"one\x00", b" words", b"x" * 16]]
)
def test_edge_case_counts_are_independent_of_lookup_table_and_cache_contents(
    spark, path, frequent
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 512,
        " a" * 513,
        "x" * 70_000,
        generate_prose(400_000),
    ]
    docs_df = documents(spark, texts).withColumn("n_tokens", lit("stale"))
    counts_df = count_tokens(docs_df, path, frequent=frequent, cache_size=8).drop(
        "text"
    )
    assert_rows(counts_df, expected_token_counts(path, dict(enumerate(texts))))
    assert "Exchange" not in final_plan(counts_df)


def test_empty_input_returns_no_rows(spark, path):
    assert count_tokens(documents(spark, []), path).collect() == []


def test_added_tokens_consume_stripped_whitespace(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    custom_path = str(tmp_path / "tokenizer.json")
    tokenizer.add_special_tokens(
        [AddedToken("<mask>", lstrip=True), AddedToken("<mask>+", rstrip=True)]
    )
    tokenizer.save(custom_path)
    texts = ["a  <mask> b", "a <mask>+ \n b", "<mask>"]
    counts_df = count_tokens(documents(spark, texts), custom_path, frequent=[])
    assert_rows(
        counts_df.drop("text"),
        expected_token_counts(custom_path, dict(enumerate(texts))),
    )


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_merged_sketches_contain_every_frequent_pretoken(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_SKETCHES_PER_MERGE", 2)
    texts = [generate_prose(500, seed) for seed in range(8)]
    counts = Counter(
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(SPLIT_PATTERN, text)
    )
    actual = frequent_pretokens(documents(spark, texts).repartition(4), size=60)
    assert len(actual) <= 60
    assert (
        set(actual)
        >= {
            pretoken
            for pretoken, count in counts.items()
            if count > counts.total() / 60
        }
        != set()
    )


@given(
    st.sets(st.binary(min_size=1, max_size=15), max_size=40),
    st.lists(st.binary(min_size=1, max_size=20)),
)
def test_length_table_lookup_matches_exactly_the_stored_keys(stored_keys, other_keys):
    lengths = {pretoken: i + 1 for i, pretoken in enumerate(stored_keys)}
    lookup_keys = [
        *stored_keys,
        *other_keys,
        *(pretoken + b"\x00" for pretoken in stored_keys),
    ]
    actual = LengthTable.build(list(lengths), list(lengths.values())).look_up(
        pa.array(lookup_keys, pa.binary())
    )
    assert actual.tolist() == [lengths.get(pretoken, 0) for pretoken in lookup_keys]
