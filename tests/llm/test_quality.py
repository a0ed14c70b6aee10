import base64
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cabinpulse.llm import quality, queries
from tests.helpers import assert_rows, final_plan, make_df, read_rows, session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by,
    generate_prose,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def random_base64_text(n_words):
    rng = random.Random(n_words)
    return " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(n_words))


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("abé#  \n\n\r\x1c\u00a0"), max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_brute_force_and_do_not_leak_between_texts(texts):
    rows = pa.array(
        [
            {"text": text, "text_floor": 0.0, "chunk_floor": 0.0}
            for text in ["a a a a", *texts]
        ]
    )
    report = quality._build_report(rows[1:], quality.QualityRules())
    assert list(zip(*(report[name] for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_assess_quality_handles_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(49),
        generate_prose(50),
        generate_prose(500_000),
    ]
    assessed_df = quality.assess_quality(
        documents(spark, texts).withColumn("kept", lit("stale"))
    )
    assert_rows(
        assessed_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)],
    )
    assert [row["kept"] for row in collect_sorted_by(assessed_df)] == [False] * (
        len(texts) - 2
    ) + [True, True]
    assert quality.assess_quality(documents(spark, [])).collect() == []


def test_compression_thresholds_reject_texts_that_pass_word_count_checks(spark):
    repetitive_text = " ".join(
        f"product-catalogue-entry-number-{i}" for i in range(300)
    )
    expected_reasons = {
        generate_prose(800): None,
        repetitive_text: "repetitive",
        random_base64_text(60): "incompressible",
        random_base64_text(5000): "incompressible",
        f"{generate_prose(3000)} {repetitive_text}": "repetitive_chunks",
        f"{generate_prose(1200)} {random_base64_text(350)} {repetitive_text[:1500]}": "incompressible_chunks",
    }
    rows = collect_sorted_by(
        quality.assess_quality(documents(spark, list(expected_reasons)))
    )
    assert [(row["base_failed"], row["reason"]) for row in rows] == [
        (False, reason) for reason in expected_reasons.values()
    ]


def test_documents_labelled_as_good_pass_compression_thresholds(spark, medium_dir):
    good_ids = {
        row["doc_id"] for row in read_rows(medium_dir, "labels") if row["quality"]
    }
    rows = [
        row
        for row in collect_sorted_by(queries.quality_report(spark, medium_dir))
        if row["doc_id"] in good_ids
    ]
    assert all(row["kept"] != row["base_failed"] for row in rows)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_fitted_floors_reject_padding_and_keep_prose_despite_many_duplicates(
    spark, broadcast_bytes
):
    clean = [generate_prose(500 + 2 * seed, seed) for seed in range(600)]
    padded = [
        " ".join(f"{word}###" for word in text.split()[:600]) for text in clean[100:110]
    ]
    rows = [
        *((text, None) for text in clean + [clean[200]] * 400 + padded),
        (padded[0], "other"),
    ]
    docs_df = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    assert all(
        row["kept"] for row in collect_sorted_by(quality.assess_quality(docs_df))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assessed_rows = collect_sorted_by(
            quality.assess_quality(docs_df, quality.fit_compression_floors(docs_df))
        )
    assert [row["reason"] for row in assessed_rows] == [None] * 1000 + [
        "repetitive"
    ] * 10 + [None]
    assert quality.fit_compression_floors(docs_df.limit(0)).table.isEmpty()


@pytest.mark.parametrize("ending", ["", " copy {}"])
def test_exact_or_near_duplicates_of_padded_texts_do_not_change_assessment(
    spark, ending
):
    clean = [generate_prose(400 + 4 * seed, seed) for seed in range(300)]
    # The padded texts are synthetic and fall into adjacent length buckets.
    padded = [
        " ".join(f"{word}###" for word in generate_prose(n_words, n_words).split())
        for n_words in (500, 600, 700)
    ]
    duplicates = [text + ending.format(i) for text in padded for i in range(300)]
    docs_df = documents(spark, clean + padded + duplicates)
    assessed_rows = collect_sorted_by(
        quality.assess_quality(
            docs_df, quality.fit_compression_floors(docs_df, group=None)
        )
    )
    assert [row["reason"] for row in assessed_rows] == [None] * 300 + [
        "repetitive"
    ] * 903


def test_exact_duplicates_do_not_change_floors(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(100 + 2 * seed, seed) for seed in range(150)),
    ]
    baseline_df, with_duplicates_df = (
        quality.fit_compression_floors(
            documents(spark, texts + texts[60:90:9] * n), None
        ).table
        for n in (0, 200)
    )
    assert collect_sorted_by(baseline_df, "cell") == collect_sorted_by(
        with_duplicates_df, "cell"
    )
    assert baseline_df.first().chunk_floor > 0


def test_floors_are_fitted_for_every_group_at_high_cardinality(spark):
    docs_df = spark.range(12_000).select(
        col("id").cast("string").alias("lang"), lit(generate_prose(80)).alias("text")
    )
    assert quality.fit_compression_floors(docs_df).table.count() == 12_000


def test_drop_low_quality_preserves_columns_without_shuffle(spark):
    filtered_df = quality.drop_low_quality(
        documents(spark, [None, generate_prose(80)]).withColumn("_kept", lit("mine"))
    )
    assert_rows(filtered_df, [(1, generate_prose(80), "mine")])
    assert "Exchange" not in final_plan(filtered_df)


def test_small_floor_table_is_broadcast_and_input_columns_are_preserved(spark):
    extra_columns = dict.fromkeys(["_cell", "_text_floor", "group", "a.b"], lit("mine"))
    docs_df = documents(spark, [None, generate_prose(80)]).withColumns(extra_columns)
    filtered_df = quality.drop_low_quality(
        docs_df, quality.fit_compression_floors(docs_df, group=None)
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, [(1, generate_prose(80), *["mine"] * 4)])
    assert "hashpartitioning" not in final_plan(filtered_df)
