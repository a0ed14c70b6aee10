from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import arrow_table, make_df
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_prose(120, doc_id), "en", "hot" if doc_id < 100 else "small")
        for doc_id in range(120)
    ]
    long_text = generate_prose(30_000, 200)
    injected_rows = [
        (200, long_text, None, None),
        (200, long_text, None, None),
        (201, long_text + " near copy", "en", "small"),
        (202, clean_rows[0][1], "en", "small"),
        # Dummy secret, not a real credential.
        (203, generate_prose(90, 203) + ' token = "madeup123456"', "en", "small"),
        (None, generate_prose(90, 204), "en", "small"),
    ]
    low_quality_rows = [
        (300 + index, text, "en", "small") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_columns = {
        name: lit(name) for name in ("kept", "fingerprint", "secrets", "slot", "row")
    }
    docs = make_df(
        spark, clean_rows + injected_rows + low_quality_rows, SCHEMA
    ).withColumns(extra_columns)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *extra_columns,
        ]
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in clean_rows + injected_rows
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(120), 200, 203, None]
    )
    [changed_row] = set(redacted) - set(deduplicated)
    assert changed_row.text == generate_prose(90, 203) + ' token = "[REDACTED]"'
    assert changed_row.n_chars == len(changed_row.text) and len(redacted) == len(
        deduplicated
    )
    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) < set(redacted)
        and source_counts["small"] == 22
        and 70 < source_counts["hot"] < 100
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 and row.slot == "slot"
        for row in encoded
    )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    pq.write_table(arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.collect() == []
