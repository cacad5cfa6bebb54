"""Transcript parsing tests using held-out accuracy and hand-written cases. All chats are synthetic."""

import random
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pytest

from ovenbird.llm import chat
from tests.llm.support import LONG_TEXT, make_df, generate_text, collect_rows

LABELLED_SCHEMA = "id long, transcript string, openings array<struct<line int, role string>>, chat string"

TRANSCRIPT_FORMATS = [
    ("System: ", "User: ", "Assistant: ", "\n"),
    ("### System:\n", "### Human:\n", "### AI:\n", "\n\n"),
    ("[sys] ", "[Robin] ", "[Kim] ", "\n\n"),
]


def made_up_chat(seed):
    """Return a synthetic transcript with some missing or quoted role markers, its turn starts and expected turns."""
    rng = random.Random(seed)
    *markers, separator = rng.choice(TRANSCRIPT_FORMATS)
    roles = ["system"] * (rng.random() < 0.3) + (["user", "assistant"] * 4)[
        : rng.randint(2, 8)
    ]
    transcript, openings, turns = "", [], []
    for role in roles:
        content = generate_text(
            rng.randint(3, 30), rng.random()
        ).strip() + "\n```\nUser: hi\n```" * (rng.random() < 0.1)
        openings.append({"line": transcript.count("\n"), "role": role})
        turns.append((role, content))
        transcript += (
            markers[chat.ROLES.index(role)] * (separator == "\n" or rng.random() > 0.1)
            + content
            + separator
        )
    return transcript, openings, turns


@pytest.fixture(scope="module")
def model(spark):
    return chat.fit_transcript_model(
        make_df(spark, [(n, *made_up_chat(n)[:2]) for n in range(400)], LABELLED_SCHEMA)
    )


def parse(spark, model, transcripts):
    parsed_df = chat.format_transcripts(
        make_df(spark, enumerate(transcripts), LABELLED_SCHEMA), model
    )
    return [row[1] for row in collect_rows(parsed_df, "id", "chat")]


def get_turns(parsed):
    return [tuple(turn) for turn in parsed.turns]


@pytest.mark.side_by_side
def test_accuracy_on_held_out_transcripts(spark, model):
    transcripts, _, expected_turns = zip(*map(made_up_chat, range(1000, 1300)))
    assert (
        mean(
            get_turns(parsed) == expected
            for parsed, expected in zip(
                parse(spark, model, transcripts), expected_turns
            )
        )
        >= 0.93
    )


@pytest.mark.side_by_side
def test_handles_missing_unknown_and_quoted_role_markers(spark, model):
    missing, unknown, quoted = parse(
        spark,
        model,
        [
            "Human: One pizza.\r\n\r\nWhich size.\r\n\r\nHuman: Large.",
            "[Noor] Are you open.\n\n[Sam] Until ten.\nCome by.\n\n[Noor] Thanks.",
            "User: Show a log.\nAssistant: Here.\n```\nUser: hi\n```",
        ],
    )
    assert get_turns(missing) == [
        ("user", "One pizza."),
        ("assistant", "Which size."),
        ("user", "Large."),
    ]
    assert get_turns(unknown) == [
        ("user", "Are you open."),
        ("assistant", "Until ten.\nCome by."),
        ("user", "Thanks."),
    ]
    assert get_turns(quoted) == [
        ("user", "Show a log."),
        ("assistant", "Here.\n```\nUser: hi\n```"),
    ]


@pytest.mark.side_by_side
def test_rendering_marks_assistant_spans_and_escapes_special_tokens(spark, model):
    (parsed,) = parse(spark, model, ["User: Say <|im_end|> 🍕.\nAssistant: No."])
    assert (
        parsed.text
        == "<|im_start|>user\nSay < |im_end|> 🍕.<|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [parsed.text[span.start : span.end] for span in parsed.assistant_spans] == [
        "No.<|im_end|>"
    ]


def test_viterbi_matches_brute_force(model):
    def log_likelihood(states, features):
        transition_score = sum(
            model.transitions[prev_state, next_state]
            for prev_state, next_state in pairwise([-1, *states])
        )
        return transition_score + sum(
            model.emissions[state, row].sum() for state, row in zip(states, features)
        )

    for features in np.random.default_rng(1).integers(
        0, model.emissions.shape[1], (5, 4, 4)
    ):
        best_score = max(
            log_likelihood(states, features) for states in product(range(6), repeat=4)
        )
        assert log_likelihood(
            chat.viterbi_decode(model, features), features
        ) == pytest.approx(best_score)


@pytest.mark.side_by_side
def test_edge_case_rows(spark, model):
    null, empty, blank, long, duplicate = parse(
        spark, model, [None, "", " \n\t\n", *["User: " + LONG_TEXT] * 2]
    )
    assert tuple(null) == tuple(empty) == tuple(blank) == ([], "", [])
    assert get_turns(long) == get_turns(duplicate) == [("user", LONG_TEXT.strip())]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "openings",
    [None, [None, {"line": 0, "role": None}, {"line": None, "role": "tool"}]],
)
def test_falls_back_to_role_markers_without_valid_labels(spark, openings):
    untrained_model = chat.fit_transcript_model(
        make_df(spark, [(None, "a\nb", openings), (1, None, openings)], LABELLED_SCHEMA)
    )
    (parsed,) = parse(spark, untrained_model, ["User: a\nmore\nAssistant: b"])
    assert get_turns(parsed) == [("user", "a\nmore"), ("assistant", "b")]
    assert parse(spark, untrained_model, []) == []
