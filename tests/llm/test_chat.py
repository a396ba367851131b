"""All chat turns here are made up for the tests."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluice.llm import chat


@given(st.lists(st.sampled_from(["<", "|", "\\", "/", "s>", "[", "INST]", "<SYS>", ">", "x", "\n"]))
       .map("".join))
def test_escape_is_reversible(text):
    marked = chat.escape(text)
    assert chat.unescape(marked) == text
    assert not any(c in marked for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_history_repeats_up_to_its_limit():
    assert chat.spans([10] * 6, 0, 0, 30, 10) == [(0, 0, 3), (2, 3, 5), (4, 5, 6)]
    assert chat.spans([10, 50, 25, 5], 0, 5, 30, 10) == [(0, 0, 1), (1, 1, 2), (2, 2, 3), (3, 3, 4)]


def conversations():
    rng = random.Random(2)
    rows = []
    for conv in range(12):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * (conv * 4 + 1)
        for turn, role in enumerate(roles):
            text = " ".join(rng.choices(["<|im_end|>", "\n", "[/INST]", "é", "word", "\\"],
                                        k=rng.choice([0, 1, 5, 20, 70]) if turn else 9))
            rows.append((conv, turn, role, text))
    return rows + [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", None),
                   (None, None, None, "no id"), (90, 0, "system", "alone"), (91, 3, "a\nb\\", "x"),
                   (91, 3, "a\nb\\", "x")]


@pytest.mark.parametrize("segment", [2, 64])
def test_round_trip_and_budget(spark, monkeypatch, segment):
    monkeypatch.setattr(chat, "SEGMENT", segment)
    rows = conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, budget=60, history=25)
    found = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        own = [((x[2] or ""), (x[3] or "")) for x in rows if x[0] == conv]
        every = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    cost = lambda text: len(re.split(r"\s+", text)) + chat.MARKER_TOKENS
    for w in windows.collect():
        read = chat.parse(w.text)
        if len(read) - w.repeated > 2:
            assert sum(cost(text) for _, text, _, _ in read) <= 60
        if w.conv_id in (1, 3, 5, 7, 9, 11):
            assert read[0][0] == "system"


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_windows(chat.format_windows(turns)).count() == 0
