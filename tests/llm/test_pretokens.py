from unittest.mock import patch

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cabinpulse.llm.batches import with_computed_columns
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.llm.pretokens import (
    SPLIT_PATTERN,
    PretokenCache,
    character_classes,
    chunk_texts,
    split_pretokens,
)
from cabinpulse.ml.arrays import slice_by_size
from tests.helpers import final_plan
from tests.llm.samples import documents

CLASSES = character_classes(lambda pattern, text: "".join(regex.findall(pattern, text)))
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("'''  \n\t\u00a0strevmldS1\u0661.!é\U0001f600"), max_size=12
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=8), max_size=4))
def test_split_matches_regex_and_respects_text_boundaries(texts):
    pretokens, offsets = split_pretokens(pa.array(["ignored", *texts])[1:], CLASSES)
    actual = [
        [pretoken.decode() for pretoken in pretokens[a:b].to_pylist()]
        for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_chunking_long_texts_preserves_pretokens(texts):
    with patch("cabinpulse.llm.pretokens.SLICE_BYTES", 3):
        chunks, offsets = chunk_texts(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        chunk_pretokens = [
            regex.findall(SPLIT_PATTERN, chunk.decode())
            for chunk in chunks[start:stop].to_pylist()
        ]
        assert sum(chunk_pretokens, []) == regex.findall(SPLIT_PATTERN, text)


def test_cache_retains_recently_used_entries_and_evicts_others():
    misses = []
    cache = PretokenCache(
        lambda pretokens: misses.extend(pretokens) or list(map(len, pretokens)),
        pa.int8(),
        2,
    )
    for rare_pretoken in (b"x", b"yy", b"zzz", b"x"):
        assert cache.resolve(
            pa.array([b"often", rare_pretoken, b"often"])
        ).to_pylist() == [5, len(rare_pretoken), 5]
    assert misses == [b"often", b"x", b"yy", b"zzz", b"x"]


def test_slices_respect_size_limit_without_splitting_rows():
    assert list(slice_by_size(np.array([4, 4, 20, 0, 9, 2]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_computed_columns_are_evaluated_once_and_allow_predicate_pushdown(
    spark, small_dir
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result_df = with_computed_columns(
        docs,
        sanitize_text("text"),
        "LANG long",
        lambda texts: [list(map(len, texts.to_pylist()))],
    )
    assert result_df.columns == ["doc_id", "text", "source", "n_chars", "LANG"]
    plan = final_plan(result_df.filter("LANG > 5 AND doc_id < 9"))
    assert plan.count("ArrowEvalPython") == 1
    assert "LessThan(doc_id,9)" in plan


def test_invalid_utf8_becomes_replacement_characters(spark):
    invalid_df = documents(spark, ["x"]).withColumn(
        "text", lit(b"a\xffb").cast("string")
    )
    assert invalid_df.select(sanitize_text("text")).first()[0] == "a\ufffdb"
