"""Synthetic text samples for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "two words",
    "It's 'll ''s don't WE'RE  'd\n'm x'",
    "tabs\tand  spaces \n\n  \u00a0 \u2003x\x1c\x85y \r\n",
    "ÉCOLE İstanbul 中文 \U0001f600\U0001f1e9\U0001f1ea e\u0301 \u0661\u0662 ½ \ufeff\x00",
    "before <|endoftext|> after<|endoftext|><|endoftext|>'s <|endoftext",
    # Letters that are assigned only in some Unicode versions.
    "a\U00031350b \U00016d43x \U000323b0y",
    "la la la " * 40 + "\n" + "same line\n" * 5 + "\n \n \n#*$%&|<>",
]


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate sentences and lines of synthetic words with a Zipf-like frequency distribution."""
    vocab_rng = random.Random(0)
    rng = random.Random(seed)
    syllables = "th er an in on re ti st ou ea ble ing ed ly wh sh".split()
    lengths = (1 + min(rank // 8, vocab_rng.randrange(4)) for rank in range(3000))
    vocabulary = ["".join(vocab_rng.choices(syllables, k=length)) for length in lengths]
    sampled_words = rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(3000)], k=num_words
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in sampled_words
    ).rstrip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame with one row per text, using the list index as `doc_id`."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_by(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()
