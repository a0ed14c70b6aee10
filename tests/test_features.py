"""Tests for tokenization, subword encoding and embeddings against naive reference implementations."""

import os
import random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from cabinpulse.ml import embeddings, subwords
from cabinpulse.ml.scoring import classify_sentiment, token_weight_scorer
from cabinpulse.ml.token_table import TokenTable
from cabinpulse.ml.transformer import PROVIDERS_SETTING, OnnxModel, transformer_scorer
from cabinpulse.ml.word_vectors import neighbour_counts, train_word_vectors
from cabinpulse.queries import models
from cabinpulse.sources.tables import load_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    final_plan,
    make_df,
    read_rows,
    collect_sorted_rows,
    session_settings,
    tokens_of,
)
from tests.onnx_graphs import build_lookup_encoder

PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def reference_bpe_merge(word, vocab):
    pieces = [bytes([byte]) for byte in word]
    while merges := [
        (vocab[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False))
        if a + b in vocab
    ]:
        pos = min(merges)[1]
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return pieces


def reference_tokenize(text, vocab):
    # Hardcode the trivial encoding of the one very long word, as the reference merge would take minutes on it.
    precomputed = {" " + "x" * 40_000: [b" ", *[b"xx"] * 20_000]}
    return [
        piece
        for word in PRETOKEN_PATTERN.findall(text or "")
        for piece in precomputed.get(word) or reference_bpe_merge(word.encode(), vocab)
    ]


def make_texts_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "post_id long, text string")


@pytest.fixture
def one_id_per_byte():
    return subwords.Tokenizer(
        lambda: lambda word: [(4 + byte, 1) for byte in word.encode()]
    )


def test_partitioned_token_table_needs_no_broadcast_join_or_shuffle(spark, odd_dir):
    comments, posts, weights, vectors = (
        load_table(spark, odd_dir, name)
        for name in (
            "stream_comments",
            "history_posts",
            "token_weights",
            "token_vectors",
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 0}):
        classified = classify_sentiment(
            comments, token_weight_scorer(weights.repartition(3))
        )
        table = TokenTable(vectors.repartition(3))
        pooled = embeddings.sentence_embeddings(
            posts.select("post_id", "text").dropna(), table
        ).drop("text")
        for result, sql in [
            (
                classified.select("id", "logits", "class_id", "predicted"),
                models.CLASSIFY_SENTIMENT_SQL,
            ),
            (pooled, models.SENTENCE_EMBEDDINGS_SQL),
            (embeddings.embed_tokens(posts, table), models.EMBED_TOKENS_SQL),
        ]:
            assert_matches_sql(result, sql, odd_dir)
            assert "Exchange" not in final_plan(result)


def test_token_table_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="alike"):
        TokenTable(
            make_df(
                spark,
                [("a", [1.0]), ("b", [1.0, 2.0])],
                "token string, vector array<float>",
            )
        )


def test_mean_pool_averages_tokens_and_returns_zeros_without_tokens(
    spark, one_id_per_byte
):
    def stub_model(ids, mask):
        return np.stack([ids, mask], axis=2)

    pooled = embeddings.mean_pool(
        make_texts_df(spark, ["a, cce", "?", None]), lambda: stub_model, one_id_per_byte
    )
    assert_rows(
        pooled.drop("text"),
        [(0, [(101 + 311 / 3) / 2, 1.0]), (1, [0.0, 0.0]), (2, [0.0, 0.0])],
    )


def test_bpe_merges_by_rank_then_position_for_random_vocabularies():
    rng = random.Random(3)

    def random_bytes(max_length):
        return bytes(rng.choices(b"abc", k=rng.randint(1, max_length)))

    for _ in range(2000):
        vocab = {random_bytes(4): rank for rank in range(4, 30)}
        word = random_bytes(14)
        assert subwords.merge_bytes(word, vocab) == reference_bpe_merge(word, vocab)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_subword_ids_match_reference_encoding(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vocab = {row["piece"]: row["token_id"] for row in read_rows(data_dir, "subwords")}
    expected = []
    for comment in read_rows(data_dir, "stream_comments"):
        piece_ids = [
            vocab.get(piece, 3) for piece in reference_tokenize(comment["text"], vocab)
        ]
        expected.append(
            (
                comment["id"],
                [0, *piece_ids[:126], 2],
                len(piece_ids),
                len(piece_ids) > 126,
            )
        )
    assert_rows(models.encode_subwords(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_token_alignment_matches_encoder_input_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vocab = {row["piece"]: row["token_id"] for row in read_rows(data_dir, "subwords")}
    max_id = max(vocab.values(), default=0)
    expected_alignments = []
    expected_embeddings = []
    for post in read_rows(data_dir, "history_posts"):
        if (text := post["text"]) is None:
            continue
        pieces, matches = reference_tokenize(text, vocab), list(
            regex.finditer(r"[\p{L}\p{N}]+", text)
        )
        byte_to_piece = [pos for pos, piece in enumerate(pieces, 1) for _ in piece]
        starts = [
            byte_to_piece[len(text[: match.start()].encode())] for match in matches
        ]
        ends = [
            byte_to_piece[len(text[: match.end()].encode()) - 1] for match in matches
        ]
        input_ids = [
            max_id + 1,
            *(vocab.get(piece, max_id + 3) for piece in pieces),
            max_id + 2,
        ]
        expected_alignments.append(
            (post["post_id"], input_ids, tokens_of(text), starts, ends)
        )
        means = [
            np.float32(np.mean(input_ids[start : end + 1]))
            for start, end in zip(starts, ends, strict=True)
        ]
        expected_embeddings += [
            (post["post_id"], pos, [float(mean)]) for pos, mean in enumerate(means)
        ]
    assert_rows(models.align_tokens_to_subwords(spark, data_dir), expected_alignments)

    posts, vocab_df = (
        load_table(spark, data_dir, name) for name in ("history_posts", "subwords")
    )
    tokenizer = subwords.make_tokenizer(
        vocab_df, subwords.SpecialIds(unknown=max_id + 3)
    )
    embedded = embeddings.embed_tokens_in_context(
        posts, lambda: lambda ids, _: ids[:, :, None], tokenizer
    )
    assert_rows(embedded.drop("token"), expected_embeddings)


def test_padding_adds_attention_mask(spark, one_id_per_byte):
    encoded = subwords.encode_tokens(
        make_texts_df(spark, [None, "a", "abc", "abcd"]), one_id_per_byte, 5, pad=True
    )
    assert_rows(
        encoded.select("input_ids", "attention_mask", "n_pieces", "truncated"),
        [
            ([0, 2, 1, 1, 1], [1, 1, 0, 0, 0], 0, False),
            ([0, 101, 2, 1, 1], [1, 1, 1, 0, 0], 1, False),
            ([0, 101, 102, 103, 2], [1, 1, 1, 1, 1], 3, False),
            ([0, 101, 102, 103, 2], [1, 1, 1, 1, 1], 4, True),
        ],
    )


def test_pretrained_tokenizer_ids_match_tokenizers_library(spark, small_dir):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [post["text"] or "" for post in read_rows(small_dir, "history_posts")]
    pretrained = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    with pytest.raises(ValueError, match="special ids"):
        subwords.make_tokenizer(pretrained.to_str())
    pretrained.post_processor = tokenizers.processors.RobertaProcessing(
        ("[end]", 50300), ("[start]", 50301)
    )
    pretrained.enable_truncation(128)
    encoded = subwords.encode_tokens(
        make_texts_df(spark, texts), subwords.make_tokenizer(pretrained.to_str())
    )
    assert_rows(
        encoded.select("post_id", "input_ids"),
        enumerate(pretrained.encode(text).ids for text in texts),
    )


def test_transformer_batches_are_masked_truncated_and_exclude_empty_text(
    spark, one_id_per_byte
):
    def stub_model(ids, mask):
        if (
            ids.shape[1] > 128
            or ((ids == 1) != (mask == 0)).any()
            or (mask.sum(axis=1) <= 2).any()
        ):
            raise ValueError("not a batch that a transformer should get")
        return np.eye(4, dtype=np.float32)[(mask.sum(axis=1) - 2) % 4]

    texts = [None, "", *["x" * length for length in range(140, 0, -1)]]
    df = make_texts_df(spark, texts).coalesce(1)
    classified = classify_sentiment(
        df, transformer_scorer(lambda: stub_model, one_id_per_byte)
    )
    labels = ["negative", "neutral", "positive", "neutral"]
    expected = [
        labels[min(len(text), 126) % 4] if text else "neutral" for text in texts
    ]
    assert_rows(classified.select("post_id", "predicted"), enumerate(expected))
    assert classified.filter(col("logits").isNull()).count() == 2


def test_contextual_embeddings_average_subword_states_across_windows(
    spark, one_id_per_byte
):
    def stub_model(ids, mask):
        """Return each subword's ID and the sum of the IDs in its window as its hidden state."""
        return np.stack(
            [ids, np.broadcast_to((ids * mask).sum(axis=1, keepdims=True), ids.shape)],
            axis=2,
        )

    texts = [
        "late",
        None,
        "",
        "?!",
        "so  late, café42 \U0001f621 don't\n" * 30,
        "a" * 25,
    ]
    expected = []
    for post_id, text in enumerate(texts):
        ids = np.array([4 + byte for byte in (text or "").encode()])
        window_sums = np.array(
            [ids[pos // 10 * 10 :][:10].sum() + 2 for pos in range(len(ids))]
        )
        for pos, match in enumerate(regex.finditer(r"([\p{L}\p{N}]+)", text or "")):
            byte_span = slice(*(len(text[:offset].encode()) for offset in match.span()))
            vector = np.array(
                [ids[byte_span].mean(), window_sums[byte_span].mean()], np.float32
            )
            expected.append((post_id, pos, match[1], vector.tolist()))
    for df in (make_texts_df(spark, texts), make_texts_df(spark, texts).coalesce(1)):
        assert_rows(
            embeddings.embed_tokens_in_context(
                df, lambda: stub_model, one_id_per_byte, max_length=12
            ),
            expected,
        )


@pytest.mark.parametrize("given", ["model.onnx", ""])
def test_onnx_model_runs_from_file_or_directory_with_configured_providers(
    spark, one_id_per_byte, tmp_path, given
):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_encoder(np.arange(260, dtype=np.float32)[:, None])
    )
    with session_settings(
        spark, {PROVIDERS_SETTING: "CUDAExecutionProvider,CPUExecutionProvider"}
    ):
        model = OnnxModel(spark, str(tmp_path / given))
    assert model.providers == ["CUDAExecutionProvider", "CPUExecutionProvider"]
    embedded = embeddings.embed_tokens_in_context(
        make_texts_df(spark, ["ac,b"]), model, one_id_per_byte
    )
    assert_rows(embedded, [(0, 0, "ac", [102.0]), (0, 1, "b", [102.0])])


def test_neighbours_are_counted_within_the_window(spark):
    texts = ["a b c d a", "alone", None, "b " * 300]
    counts = (
        neighbour_counts(make_texts_df(spark, texts), window=2)
        .groupBy("token")
        .sum("n")
    )
    expected = {}
    for tokens in map(tokens_of, texts):
        for pos, token in enumerate(tokens):
            expected[token] = (
                expected.get(token, 0) + len(tokens[max(0, pos - 2) : pos + 3]) - 1
            )
    assert_rows(counts, [item for item in expected.items() if item[1]])


def test_words_in_similar_contexts_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    texts = [
        f"the {noun} was {adjective}"
        for noun in ("seat", "crew", "gate")
        for adjective in ("awful", "dire")
    ]
    texts += [
        f"thanks for {adjective} flying" for adjective in ("lovely", "smooth")
    ] + [None, "", "alone"]
    df = make_texts_df(spark, texts)
    vectors = {
        token: np.array(vector)
        for token, vector in collect_sorted_rows(train_word_vectors(df, width=3))
    }
    assert np.allclose(vectors["awful"], vectors["dire"])
    assert np.linalg.norm(vectors["awful"] - vectors["lovely"]) > 1
    for token, vector in collect_sorted_rows(
        train_word_vectors(df.coalesce(1), width=3)
    ):
        assert np.allclose(vector, vectors[token], atol=1e-5)
