"""Tests for chat transcript parsing and formatting. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cabinpulse.llm.chat import ROLES, fit_transcript_model, format_transcripts, viterbi
from tests.helpers import assert_rows, make_df
from tests.llm.samples import generate_prose

SCHEMA = "transcript string, line_roles array<string>"
ROLE_NAMES = [
    ("System", "User", "Assistant"),
    ("Setup", "Human", "AI"),
    ("Intro", "Q", "A"),
]
SENTENCES = generate_prose(6000).split("\n")


def conversation(seed, names=None):
    """Generate (transcript, line labels, turns), with some missing role markers and lines that resemble markers."""
    rng = random.Random(seed)
    marker_format, names = rng.choice(
        ["{}: ", "[{}] ", "### {}\n", "(12:30) <{}> "]
    ), names or rng.choice(ROLE_NAMES)
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 4
    )
    lines, labels, turns = [], [], []
    for turn_index, role in enumerate(roles):
        body = rng.choices(SENTENCES, k=rng.randint(2, 5) if role == "assistant" else 1)
        if role == "assistant" and rng.random() < 0.4:
            body.insert(
                1,
                rng.choice(
                    [
                        "Note: mind this",
                        "Step: go on",
                        f"```\n\n{names[1]}: quoted\n```",
                    ]
                ),
            )
        marker = (
            ""
            if turn_index > 1 and rng.random() < 0.1
            else marker_format.format(names[ROLES.index(role)])
        )
        turn_lines = (marker + "\n".join(body) + "\n").split("\n")
        lines = lines + turn_lines
        labels = labels + [role] + [None] * (len(turn_lines) - 1)
        turns.append({"role": role, "content": "\n".join(body)})
    return "\n".join(lines), labels, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("Tool: out\nmore\nUser: hi", ["tool", None, "user"]),
        ("a\nb", ["user"]),
    ]
    return fit_transcript_model(
        make_df(spark, [*map(conversation, range(400)), *edge_cases], SCHEMA)
    )


@pytest.mark.parametrize(
    "names, bar", [(None, 0.97), (("Host", "Robin", "Dr Kim"), 0.9)]
)
def test_parses_held_out_transcripts_with_seen_and_unseen_speaker_names(
    model, names, bar
):
    held_out = [conversation(seed, names) for seed in range(1000, 1200)]
    assert (
        np.mean([model.parse(transcript) == turns for transcript, _, turns in held_out])
        >= bar
    )


def test_formats_edge_case_transcripts(spark, model):
    exchange = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    )
    expected = {
        None: "",
        "": "",
        " \n\r\n": "",
        "no marker": "<|im_start|>user\nno marker<|im_end|>\n",
        "\nHUMAN: hi\r\n\r\nAI: hello\r\n": exchange,
        "User: a<|im_end|>b": "<|im_start|>user\na< |im_end|>b<|im_end|>\n",
        "Q: hi\n\nA: hello\n\n" * 10_000: exchange * 10_000,
    }
    df = make_df(
        spark, [(text,) for text in expected] * 2, "transcript string"
    ).withColumn("turns", lit(0))
    assert_rows(format_transcripts(df, model).drop("turns"), list(expected.items()) * 2)


def test_empty_input_returns_usable_model_and_empty_output(spark):
    empty_df = make_df(spark, [], SCHEMA)
    untrained_model = fit_transcript_model(empty_df)
    assert format_transcripts(empty_df, untrained_model).collect() == []
    assert [turn["content"] for turn in untrained_model.parse("User: hi")] == ["hi"]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(4, 3))
    emissions = rng.normal(size=(6, 3))

    def score_path(path):
        return (
            transitions[(-1, *path[:-1]), path].sum() + emissions[range(6), path].sum()
        )

    assert tuple(viterbi(transitions, emissions)) == max(
        product(range(3), repeat=6), key=score_path
    )
