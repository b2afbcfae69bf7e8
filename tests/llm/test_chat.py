"""Chat formatting by round trips. All turns are made up for the tests."""

import random

import pytest

import brute
from velostar.llm import chat

MARKS = ["</s>", "[INST]", "[/INST]", "[SYS]", "[ROLE]"]
PARTS = [*MARKS, "[", "<", "\\", "/", "INST]", " ", "s>", "\n", "[\\INST]", "é", "word"]
DDL = "conv_id bigint, turn int, role string, text string, segments string, part string"


def made_up_turns(rng, n):
    roles = ["user", "assistant", "system", "", "tool", "[ROLE] x"]
    return [(rng.choice(roles), "".join(rng.choices(PARTS, k=rng.randint(0, 8)))) for _ in range(n)]


def test_marks_in_texts_are_reversible():
    rng, template = random.Random(1), chat.INSTRUCTIONS
    for _ in range(3000):
        turns = made_up_turns(rng, rng.randint(1, 4))
        segments = [segment for turn in turns for segment in template.emit(*turn)]
        assert template.read("".join(text for text, _ in segments)) == turns
        assert [template.unescape(text) for text, learnt in segments if learnt] == [text for role, text in turns if role == "assistant"]
        assert not any(mark in template.escape(text) for _, text in turns for mark in MARKS)


def test_marks_that_overlap_are_refused():
    with pytest.raises(ValueError):
        chat.Template({"user": chat.Role("<<", ">>", follows=(chat.START,))})


@pytest.mark.parametrize("piece_chars", [chat.PIECE_CHARS, 30])
def test_conversations_survive_the_round_trip(spark, piece_chars):
    rng = random.Random(2)
    turns = [(c, t, *turn) for c in range(40) for t, turn in enumerate(made_up_turns(rng, rng.randint(1, 9)))]
    # One conversation holds most turns and crosses several tasks; others have odd rows.
    turns += [(100, t, "user" if t % 2 == 0 else "assistant", f"text {t}") for t in range(1000)]
    turns += [(200, None, None, None), (200, 0, "user", "a"), (200, 0, "user", "a"), (None, 1, "user", "no id")]
    chats = spark.createDataFrame([(*turn, "x", "y") for turn in turns], DDL).repartition(7)
    formatted = chat.format_chats(chats, piece_chars=piece_chars)
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert sorted((tuple(r)[:5] for r in found.values()), key=str) == sorted(brute.chats(turns), key=str)
    assert found[100].n_misplaced == 0 and found[200].n_misplaced == 3
    sizes = dict.fromkeys(found, 0)
    for piece in formatted.collect():
        sizes[piece.conv_id] += sum(len(segment.text) for segment in piece.segments)
    assert sizes == {conv_id: r.formatted_chars for conv_id, r in found.items()}


def test_no_conversations(spark):
    assert chat.read_back(chat.format_chats(spark.createDataFrame([], DDL))).count() == 0
