"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model (HMM).

A line's hidden state is its role and whether it starts a turn. The observations are its speaker marker, if any,
and a few layout features. The model is estimated from labelled transcripts, and the Viterbi algorithm finds the
most likely state sequence for each transcript. As a result, a missing or unknown marker is inferred from the turn
order, and a marker that is only quoted within a turn stays part of its content.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ovenbird.llm.batches import map_slices, make_text_udf
from ovenbird.llm.texts import sanitize_text

# Canonical roles and their aliases in speaker markers.
ROLE_ALIASES = {
    "system": {"system", "sys", "instructions", "système", "sistema"},
    "user": {
        "user",
        "human",
        "customer",
        "q",
        "question",
        "benutzer",
        "usuario",
        "utilisateur",
    },
    "assistant": {
        "assistant",
        "ai",
        "bot",
        "agent",
        "a",
        "answer",
        "assistent",
        "asistente",
    },
}
ROLES = list(ROLE_ALIASES)
_ROLE_INDEX_BY_ALIAS = {
    alias: role_index
    for role_index, aliases in enumerate(ROLE_ALIASES.values())
    for alias in aliases
}

# Marker formats: "### Name:", "**Name:**", "[Name]", "<Name>" and "Name:", each with an optional timestamp prefix.
_SPEAKER_PATTERN = r"([^\W\d_][\w.-]{0,23}(?: [\w.-]{1,23})?)"
_MARKER_FORMATS = (
    rf"#{{1,4}} {_SPEAKER_PATTERN}:",
    rf"\*\*{_SPEAKER_PATTERN}:\*\*",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"<{_SPEAKER_PATTERN}>",
    rf"{_SPEAKER_PATTERN}:",
)
SPEAKER_MARKER = re.compile(
    rf"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_FORMATS)})(?: |$)"
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHAT_SCHEMA = (
    "turns array<struct<role string, content string>>, text string, "
    "assistant_spans array<struct<start long, end long>>"
)

# States are encoded as 2 * role index, plus 1 if the line continues a turn.
_NUM_STATES = 2 * len(ROLES)

# Marker categories after the known roles: a transcript's first, second or any later unknown speaker, then no marker.
_FIRST_OTHER = len(ROLES)
_LATER_OTHER = len(ROLES) + 2
_NO_MARKER = len(ROLES) + 3

# Cardinality of each feature: marker category, marker style and line layout, line length, and end punctuation.
_END_PUNCTUATION = ".?!:"
_FEATURE_SIZES = (_NO_MARKER + 1, 3 * 4 * 2, 12, len(_END_PUNCTUATION) + 1)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES])


class TranscriptModel(NamedTuple):
    """HMM transition and emission log probabilities. The last row of ``transitions`` is the initial distribution."""

    transitions: np.ndarray
    emissions: np.ndarray


def fit_transcript_model(
    labelled_df: DataFrame, smoothing: float = 0.1
) -> TranscriptModel:
    """Fit the HMM on all rows with a ``transcript`` and its ``openings`` labels.

    ``openings`` lists each turn's zero-based start ``line`` and its ``role``. Lines before the first turn, and turns
    whose role is null or not in ``ROLES``, are ignored. With no labels, the model falls back on priors that follow
    ``ROLE_ALIASES`` and treat unmarked lines as continuing the current turn.
    """
    training_df = labelled_df.where(isnotnull("openings")).select(
        sanitize_text("transcript").alias("transcript"), "openings"
    )
    counts = np.full(
        (_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1]), float(smoothing)
    )
    partial_counts = map_slices(
        training_df,
        "transcript",
        _count_transitions_and_emissions,
        "cell long, count long",
    )
    for flat_index, count in partial_counts.groupBy("cell").sum("count").collect():
        counts.flat[flat_index] += count
    transitions = counts[:, :_NUM_STATES]
    emissions = counts[:_NUM_STATES, _NUM_STATES:]
    for role_index in range(len(ROLES)):
        emissions[2 * role_index, role_index] += 3
        emissions[2 * role_index + 1, _NO_MARKER] += 3
        transitions[
            np.arange(_NUM_STATES + 1) // 2 != role_index, 2 * role_index + 1
        ] = 0
    transitions[-1, 2 * ROLES.index("user")] += 1
    emissions_by_feature = np.hsplit(emissions, _FEATURE_OFFSETS[1:-1])
    return TranscriptModel(
        _to_log_probabilities(transitions),
        np.hstack([_to_log_probabilities(part) for part in emissions_by_feature]),
    )


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each row's ``transcript`` into a ``chat`` column, replacing any existing column of that name.

    ``chat.turns`` holds the roles and contents, with markers and surrounding blank lines removed. ``chat.text`` wraps
    each turn in ``TURN_START`` and ``TURN_END``; these tokens are escaped with a space inside content so that they
    cannot be mistaken for turn boundaries. ``chat.assistant_spans`` holds the character ranges to train on, zero-based
    with an exclusive ``end``. A null or blank transcript has no turns. Rows are parsed independently, so they need no
    id and may be duplicated. Ties between equally likely states are broken by ``ROLES`` order.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(CHAT_SCHEMA))

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_render_chat(_parse_turns(model, text)) for text in texts.to_pylist()],
            arrow_type,
        )

    parse_chat = make_text_udf(transcripts.sparkSession, parse_batch, CHAT_SCHEMA)
    return transcripts.withColumn("chat", parse_chat(sanitize_text("transcript")))


def viterbi_decode(model: TranscriptModel, features: np.ndarray) -> list[int]:
    """Return the most likely states for one or more lines, each a row of column indices into ``model.emissions``."""
    emission_scores = model.emissions.T[features].sum(axis=1)
    best_scores = model.transitions[-1] + emission_scores[0]
    backpointers = np.zeros(emission_scores.shape, np.int8)
    for step in range(1, len(emission_scores)):
        path_scores = best_scores[:, None] + model.transitions[:-1]
        backpointers[step] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + emission_scores[step]
    states = [int(best_scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        states.append(int(prev_states[states[-1]]))
    return states[::-1]


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _extract_line_features(
    lines: list[str],
) -> tuple[dict[int, re.Match | None], np.ndarray]:
    """Return the speaker marker matches, keyed by line number, and the feature matrix for the non-blank lines."""
    markers = {
        line_no: SPEAKER_MARKER.match(line)
        for line_no, line in enumerate(lines)
        if line.strip()
    }
    marked_lines = [line_no for line_no, marker in markers.items() if marker]
    style_counts = Counter(markers[line_no].lastindex for line_no in marked_lines)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    is_blank_separated = 2 * sum(
        line_no - 1 in markers for line_no in marked_lines
    ) < max(len(marked_lines), 1)
    unknown_speakers = {}
    in_code_block = False
    features = []
    for line_no, marker in markers.items():
        line, category, style = lines[line_no].rstrip(), _NO_MARKER, 0
        if marker:
            speaker = marker[marker.lastindex].lower()
            style = 1 + (marker.lastindex != dominant_style)
            if style == 1 and not in_code_block:
                next_category = min(_FIRST_OTHER + len(unknown_speakers), _LATER_OTHER)
                category = (
                    _ROLE_INDEX_BY_ALIAS[speaker]
                    if speaker in _ROLE_INDEX_BY_ALIAS
                    else unknown_speakers.setdefault(speaker, next_category)
                )
        context = (
            3
            if in_code_block
            else 2 if not features else int(line_no - 1 not in markers)
        )
        length_bucket = min(
            (len(line) - (marker.end() if marker else 0) + 1).bit_length(),
            _FEATURE_SIZES[2] - 1,
        )
        features.append(
            (
                category,
                (style * 4 + context) * 2 + is_blank_separated,
                length_bucket,
                _END_PUNCTUATION.find(line[-1]) + 1,
            )
        )
        in_code_block ^= line.count("```") % 2 == 1
    return (
        markers,
        np.array(features, np.int64).reshape(-1, len(_FEATURE_SIZES))
        + _FEATURE_OFFSETS[:-1],
    )


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _count_transitions_and_emissions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1]), np.int64)
    for row in (row for batch in batches for row in batch.to_pylist()):
        role_by_start_line = {
            opening["line"]: opening["role"] for opening in row["openings"] if opening
        }
        prev_state, role = _NUM_STATES, None
        for line_no, features in zip(
            *_extract_line_features(_split_lines(row["transcript"]))
        ):
            role = role_by_start_line.get(line_no, role)
            state = (
                2 * ROLES.index(role) + (line_no not in role_by_start_line)
                if role in ROLES
                else None
            )
            if state is not None:
                counts[state, _NUM_STATES + features] += 1
                if prev_state is not None:
                    counts[prev_state, state] += 1
            prev_state = state
    yield np.flatnonzero(counts), counts[counts > 0]


def _parse_turns(model: TranscriptModel, transcript: str) -> list[dict]:
    lines = _split_lines(transcript)
    markers, features = _extract_line_features(lines)
    states = viterbi_decode(model, features) if markers else []
    role_by_start_line = {
        line_no: ROLES[state // 2]
        for line_no, state in zip(markers, states)
        if state % 2 == 0
    }
    turns = []
    for (start, role), stop in zip(
        role_by_start_line.items(), [*list(role_by_start_line)[1:], len(lines)]
    ):
        content = "\n".join(lines[start:stop])[
            markers[start].end() if markers[start] else 0 :
        ]
        turns.append({"role": role, "content": content.lstrip("\n").rstrip()})
    return turns


def _render_chat(turns: list[dict]) -> dict:
    parts, assistant_spans, offset = [], [], 0
    for turn in turns:
        header = f"{TURN_START}{turn['role']}\n"
        content = turn["content"]
        for special_token in (TURN_START, TURN_END):
            content = content.replace(
                special_token, f"{special_token[0]} {special_token[1:]}"
            )
        parts.append(f"{header}{content}{TURN_END}\n")
        if turn["role"] == "assistant":
            assistant_spans.append(
                {"start": offset + len(header), "end": offset + len(parts[-1]) - 1}
            )
        offset += len(parts[-1])
    return {"turns": turns, "text": "".join(parts), "assistant_spans": assistant_spans}
