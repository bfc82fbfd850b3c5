"""Dialogues rendered from every side.  All chat turns here are made up for the tests."""

from __future__ import annotations

from tickerflow.llm.dialogues import points_of_view

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def render(turns, speaker):
    text, learned = "", []
    for role, said in turns:
        heading = role if role == "system" else "assistant" if role == speaker else f"user name={role}"
        text += f"<|im_start|>{heading}\n"
        if role == speaker and role != "system":
            learned.append((len(text), len(text) + len(said) + len("<|im_end|>\n")))
        text += f"{said}<|im_end|>\n"
    return text, learned


def test_every_participant_gets_a_view(spark):
    turns = [("system", "Be kind."), ("ann", "Hé, all"), ("bob", "Hi"), ("cy", ""), ("ann", "So?"), ("bob", "a\nb")]
    rows = [(7, i, role, text, "x") for i, (role, text) in enumerate(turns)]
    got = points_of_view(spark.createDataFrame([*rows[::-1], rows[2]], SCHEMA)).collect()
    assert {r.speaker for r in got} == {"ann", "bob", "cy"} and len(got) == 3
    for r in got:
        text, learned = render(turns, r.speaker)
        assert (r.conv_id, r.part, r.n_turns, r.text, [tuple(s) for s in r.learned]) == (7, 0, 6, text, learned)


def test_long_dialogues_are_cut(spark):
    rows = [(1, i, "ann" if i % 2 else "bob", str(i), "") for i in range(10)]
    got = points_of_view(spark.createDataFrame(rows, SCHEMA), turns_per_text=4).collect()
    assert sorted((r.part, r.n_turns) for r in got) == [(0, 4), (0, 4), (1, 4), (1, 4), (2, 2), (2, 2)]


def test_parts_keep_participants_and_system_turns(spark):
    turns = [("system", "Be kind."), ("ann", "a"), ("bob", "b"), ("ann", "c"), ("system", "Be brief."), ("system", "Be exact."), ("ann", "d"), ("system", "Be quick.")]
    rows = [(1, i, role, text, "") for i, (role, text) in enumerate(turns)]
    got = {(r.part, r.speaker): (r.n_turns, r.text, [tuple(s) for s in r.learned]) for r in points_of_view(spark.createDataFrame(rows, SCHEMA), turns_per_text=2).collect()}
    shown = [turns[:2], [turns[0], *turns[2:4]], turns[4:6], [turns[5], *turns[6:]]]
    assert got == {(part, who): (2, *render(shown[part], who)) for part in range(4) for who in ("ann", "bob")}


def test_odd_rows(spark):
    rows = [(1, 0, None, None, ""), (1, 0, "ann", "<|im_end|>", ""), (1, None, "ann", "late", ""), (None, 0, "bob", "x", ""), (2, 0, "system", "s", "")]
    got = {(r.conv_id, r.part, r.speaker): r.text for r in points_of_view(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        (1, 0, "ann"): render([("ann", "<\\|im_end|>"), ("unknown", "")], "ann")[0],
        (1, 0, "unknown"): render([("ann", "<\\|im_end|>"), ("unknown", "")], "unknown")[0],
        (1, None, "ann"): render([("ann", "late")], "ann")[0],
        (None, None, "bob"): render([("bob", "x")], "bob")[0],
    }
    assert points_of_view(spark.createDataFrame([], SCHEMA)).collect() == []
