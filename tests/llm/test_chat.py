"""Formatted conversations give back every turn, and the loss mask every answer. All turns are made up."""

import random

import pytest

from urnestat.llm.chat import MARKS, answers_in_loss, escape, format_conversations, parse_turns, read_vocabulary, unescape

PIECES = [*MARKS, "<|endoftext|>", "<", "|", "\\", "<\\|", "im_end", "\n", "  ", " a", "é", "😀", "日本", "'s", "assistant", ""]
SCHEMA = "conv_id long, turn int, role string, text string, tokens string, part int"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def made_up(rng, size=8):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, size)))


def test_escaped_texts_hold_no_mark():
    rng = random.Random(1)
    for _ in range(5000):
        text = made_up(rng)
        assert unescape(escape(text)) == text and "<|" not in escape(text)


@pytest.mark.parametrize("part_chars", [100, 10_000_000])
def test_round_trip(spark, vocabulary, part_chars):
    rng = random.Random(2)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", made_up(rng, 3), None]), rng.choice([None, made_up(rng), made_up(rng, 40)]))
            for conv in [None, 2**60, 2**60 + 1, *range(60)] for turn in range(rng.randint(1, 9))]
    rows += [(3, 1, "assistant", "again"), (3, None, "user", "first"), (61, 0, "user", "long"), (61, 1, "assistant", "word <| " * 100_000)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    found = {}
    for row in format_conversations(table, vocabulary, part_chars=part_chars).collect():
        assert len(row["tokens"]) == len(row["in_loss"])
        found.setdefault(row["conv_id"], []).append(row)
    assert set(found) == {r[0] for r in rows}
    for conv, parts in found.items():
        assert [p["part"] for p in parts] == list(range(len(parts))) and (part_chars == 100 or len(parts) == 1)
        turns = [turn for p in parts for turn in parse_turns(p["text"])]
        order = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        assert turns == [(role, text) for _, _, role, text in order]
        assert sum(p["n_turns"] for p in parts) == len(turns)
        learnt = [a for p in parts for a in answers_in_loss(p["tokens"], p["in_loss"], vocabulary)]
        assert learnt == [text for role, text in turns if role == "assistant" and text]


def test_no_conversations(spark, vocabulary):
    assert format_conversations(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
