"""Convert raw chat transcripts to canonical training text.

Speaker markers vary in format, can be missing, and can be confused with ordinary text, so lines are not classified
independently. A hidden Markov model (HMM) has two states per role, one for starting a turn and one for continuing it,
and the Viterbi algorithm finds the most likely state sequence for the whole transcript. The model's probabilities are
estimated with Spark from counts over labelled transcripts.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    replace,
    transform,
)

from cabinpulse.llm.batches import with_computed_columns
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.session import materialize

ROLES = ("system", "user", "assistant")

# Speaker marker formats at the start of a line, each optionally preceded by a timestamp.
_NAME = r"([^\W\d][\w.-]{0,23}(?: [\w.-]{1,24})?)"
_MARKER_STYLES = (
    rf"<\|{_NAME}\|>",
    rf"<{_NAME}>",
    rf"\[{_NAME}\]:?",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"#{{1,4}} ?{_NAME}(?::|\s*$)",
    rf"{_NAME} ?(?::(?!\S)|\uFF1A)",
)
_MARKER = re.compile(
    rf"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?(?:{'|'.join(_MARKER_STYLES)})"
)
_TRANSITION, _SPEAKER = "transition", "speaker"
_BACKGROUND_WEIGHT = 0.01


class _Line(NamedTuple):
    number: int
    marker_end: int
    features: tuple[tuple[str, str], ...]


def _extract_line_features(lines: list[str]) -> list[_Line]:
    """Extract features for each non-blank line. Speaker name is the only high-cardinality feature."""
    markers = [_MARKER.match(line) for line in lines]
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    parsed_lines = []
    speaker_order = {}
    in_code_block = False
    context = "first"
    for line_number, (line, marker) in enumerate(zip(lines, markers, strict=True)):
        if not line or line.isspace():
            context = "after blank" if parsed_lines else "first"
            continue
        marker_type = (
            "none"
            if not marker
            else "usual" if marker.lastindex == dominant_style else "unusual"
        )
        content = line[marker.end() if marker else 0 :].strip()
        features = [
            ("shape", f"{marker_type}, {'fenced' if in_code_block else context}"),
            ("length", str(min(len(content).bit_length(), 11))),
            ("ending", content[-1:] if content[-1:] in "?.!:," else "other"),
        ]
        if marker:
            name = marker[marker.lastindex].lower()
            features.append((_SPEAKER, name))
            if marker_type == "usual" and not in_code_block:
                features.append(
                    (
                        "entrance",
                        str(min(speaker_order.setdefault(name, len(speaker_order)), 3)),
                    )
                )
        parsed_lines.append(
            _Line(line_number, marker.end() if marker else 0, tuple(features))
        )
        in_code_block ^= content.startswith("```") and content.count("```") == 1
        context = "adjoining"
    return parsed_lines


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. For role r, state 2r starts a turn and state 2r + 1 continues it.

    The last row of `transitions` is the initial state distribution. Feature values not in `emissions` are ignored.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: dict[tuple[str, str], np.ndarray]

    def parse(self, transcript: str) -> list[dict[str, str]]:
        lines = transcript.split("\n")
        parsed_lines = _extract_line_features(lines)
        emission_scores = np.zeros((len(parsed_lines), 2 * len(self.roles)))
        for scores, line in zip(emission_scores, parsed_lines, strict=True):
            for feature in line.features:
                scores += self.emissions.get(feature, 0.0)
        states = viterbi(self.transitions, emission_scores)
        turn_starts = [
            (line, state // 2)
            for line, state in zip(parsed_lines, states, strict=True)
            if state % 2 == 0
        ]
        turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(lines)]
        return [
            {
                "role": self.roles[role],
                "content": "\n".join(lines[line.number : end])[
                    line.marker_end :
                ].strip(),
            }
            for (line, role), end in zip(turn_starts, turn_ends, strict=False)
        ]


def viterbi(transitions: np.ndarray, emission_scores: np.ndarray) -> list[int]:
    """Return the most likely state sequence, one state per row of `emission_scores`. Ties go to the lower state."""
    if not len(emission_scores):
        return []
    best_scores = transitions[-1] + emission_scores[0]
    backpointers = np.zeros(emission_scores.shape, np.int16)
    for step in range(1, len(emission_scores)):
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers[step], best_scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + emission_scores[step],
        )
    states = [int(best_scores.argmax())]
    for step in range(len(emission_scores) - 1, 0, -1):
        states.append(int(backpointers[step, states[-1]]))
    return states[::-1]


def _observations(
    transcript: str, line_roles: list[str | None], roles: Sequence[str]
) -> Iterator[tuple]:
    """Yield (feature, value, state) for each line's features and its incoming state transition."""
    prev_state, role = 2 * len(roles), None
    for line in _extract_line_features(transcript.split("\n")):
        label = line_roles[line.number] if line.number < len(line_roles) else None
        role = role if label is None else label
        state = 2 * roles.index(role) + (label is None) if role in roles else None
        if state is not None:
            yield from ((*feature, state) for feature in line.features)
            if prev_state is not None:
                yield _TRANSITION, str(prev_state), state
        prev_state = state


def _transition_log_probs(counts: list[list[int]]) -> np.ndarray:
    from_state, to_state = np.indices(np.shape(counts))
    # A turn can only be continued by the role that started it.
    allowed = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    smoothed = np.array(counts) + 0.5
    return np.where(
        allowed,
        np.log(smoothed / (smoothed * allowed).sum(axis=1, keepdims=True)),
        -np.inf,
    )


def _estimate_emissions(counts: list[list[int]]) -> np.ndarray:
    """Estimate a feature's emission log probabilities per state, interpolated with the background distribution.

    Additive smoothing is avoided because it would favour rare states.
    """
    counts = np.array(counts)
    background_probs = counts.sum(axis=1, keepdims=True) / counts.sum()
    state_totals = counts.sum(axis=0)
    state_probs = np.where(
        state_totals > 0, counts / np.maximum(state_totals, 1), background_probs
    )
    return np.log(
        (1 - _BACKGROUND_WEIGHT) * state_probs + _BACKGROUND_WEIGHT * background_probs
    )


def fit_transcript_model(
    labelled_df: DataFrame,
    roles: Sequence[str] = ROLES,
    max_speakers: int = 4096,
    transcript: str = "transcript",
    line_roles: str = "line_roles",
) -> TranscriptModel:
    """Fit the HMM from transition and feature counts over all labelled transcripts.

    `line_roles` has one entry per line: the role whose turn starts on that line, or null. Unlabelled rows and turns
    whose role is not in `roles` are ignored, and empty input gives a uniform model. Only the `max_speakers` most
    frequent speaker names are kept; the roles of other speakers are inferred from their markers and neighbouring lines.
    """

    def count_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
            batch_counts = Counter(
                obs
                for text, labels in examples
                for obs in _observations(text, labels or [], roles)
            )
            if batch_counts:
                columns = [
                    *zip(*batch_counts, strict=True),
                    list(batch_counts.values()),
                ]
                yield pa.record_batch(
                    columns, names=["feature", "value", "state", "count"]
                )

    partial_counts = labelled_df.select(
        sanitize_text(transcript), line_roles
    ).mapInArrow(
        count_observations, "feature string, value string, state long, count long"
    )
    n_states = 2 * len(roles)
    state_counts = array(
        *(expr(f"sum(if(state = {state}, count, 0))") for state in range(n_states))
    )
    counts = materialize(
        partial_counts.groupBy("feature", "value").agg(
            state_counts, F.sum("count").alias("total")
        )
    )
    is_speaker = col("feature") == _SPEAKER
    top_speakers = (
        counts.filter(is_speaker).orderBy(desc("total"), "value").limit(max_speakers)
    )

    count_tables = defaultdict(dict)
    for feature, value, row, _ in (
        counts.filter(~is_speaker).union(top_speakers).collect()
    ):
        count_tables[feature][value] = row
    trans_counts = count_tables.pop(_TRANSITION, {})
    emissions = {}
    for feature, table in count_tables.items():
        emissions.update(
            zip(
                [(feature, value) for value in table],
                _estimate_emissions(list(table.values())),
                strict=True,
            )
        )
    transitions = _transition_log_probs(
        [trans_counts.get(str(state), [0] * n_states) for state in range(n_states + 1)]
    )
    return TranscriptModel(tuple(roles), transitions, emissions)


def render_turns(
    turns: Column, start_token: str = "<|im_start|>", end_token: str = "<|im_end|>"
) -> Column:
    """Render an array of (`role`, `content`) as canonical text: start token, role, content and end token per turn.

    Control tokens in the content are escaped with a space after their first character to prevent turn injection.
    """

    def render_turn(turn: Column) -> Column:
        content = coalesce(turn["content"], lit(""))
        for token in (start_token, end_token):
            content = replace(content, lit(token), lit(f"{token[0]} {token[1:]}"))
        return concat_ws(
            "",
            lit(start_token),
            turn["role"],
            lit("\n"),
            content,
            lit(end_token + "\n"),
        )

    return array_join(transform(turns, render_turn), "")


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel, transcript: str = "transcript"
) -> DataFrame:
    """Add a `turns` column of (`role`, `content`) structs and a `chat` column with their canonical rendering.

    Only the marker that starts a turn and the whitespace around the turn are stripped. Null, empty and blank
    transcripts produce no turns and an empty `chat`. Ties go to the earlier role, and runtime is linear in the number
    of lines. Duplicate rows are preserved, and existing `turns` and `chat` columns are overwritten.
    """
    parsed_df = with_computed_columns(
        transcripts,
        sanitize_text(transcript),
        "turns array<struct<role:string,content:string>>",
        lambda texts: [list(map(model.parse, texts.to_pylist()))],
    )
    return parsed_df.withColumn("chat", render_turns(col("turns")))
