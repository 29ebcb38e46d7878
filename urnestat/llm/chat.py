"""Conversations as training text: one template, its tokens, and a loss mask over the answers.

A conversation is rendered whole and encoded once. The tokens come with the characters that
they stand for, so the answers' spans in the text find their tokens by binary search. Marks
are single tokens, so no token reaches across the edge of a turn. Mark-like strings inside a
turn are escaped, so that a user can't write a turn of somebody else.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

START, SEPARATOR, END = MARKS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ANSWERS = "assistant"
VOCABULARY = "byte_bpe_50k.json"
# Characters after which a very long conversation goes on in a further row.
PART_CHARS = 4_000_000

FORMATTED = pa.schema({"conv_id": pa.int64(), "part": pa.int32(), "n_turns": pa.int64(), "text": pa.string(),
                       "tokens": pa.list_(pa.int32()), "in_loss": pa.list_(pa.bool_())})
TURN = re.compile("(.*?)".join(map(re.escape, MARKS)), re.DOTALL)


def escape(text: str) -> str:
    """The text without ``<|``, which begins every mark: a backslash goes between the two."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]


def read_vocabulary(path: str | None = None) -> str:
    """A byte-level tokenizer file, by default ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.add_special_tokens(list(MARKS))
    return tokenizer


def render(turns: list[tuple[str, str]], answers: str = ANSWERS) -> tuple[str, np.ndarray]:
    """The formatted turns, and the first and last character of each answer in them."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, said = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == answers:
            spans.append((at + len(head), at + len(head) + len(said)))
        parts += [head, said, END]
        at += len(head) + len(said) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted ``spans`` of characters."""
    edges = np.searchsorted(offsets[:, 0], spans)
    step = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(step, edges[:, 0], 1)
    np.add.at(step, edges[:, 1], -1)
    return step[:-1].cumsum() > 0


def _parts(batches: Iterator[pa.RecordBatch], part_chars: int) -> Iterator[tuple[int | None, int, list[tuple[str, str]]]]:
    """Conversations of sorted rows, the very long ones in parts."""
    key, part, turns, size = None, 0, [], 0
    for batch in batches:
        for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv_id != key or size >= part_chars):
                yield key, part, turns
                part, turns, size = part + 1 if conv_id == key else 0, [], 0
            key, size = conv_id, size + len(role) + len(text)
            turns.append((role, text))
    if turns:
        yield key, part, turns


def format_conversations(rows: DataFrame, vocabulary: str, answers: str = ANSWERS, part_chars: int = PART_CHARS) -> DataFrame:
    """``(conv_id, part, n_turns, text, tokens, in_loss)`` of the conversations in
    ``rows(conv_id, turn, role, text)``.

    ``vocabulary`` is what ``read_vocabulary`` gives. ``in_loss`` tells for each token whether
    it belongs to a turn of the role ``answers``. Turns are in the order of ``turn``, repeated
    ones in that of role and text, nulls first. A null role or text is empty, and rows without
    a conv_id are a conversation of their own. Other columns are left out.

    A task reads its conversations turn by turn. One of more than ``part_chars`` characters is
    cut between turns and goes on in further rows, with ``part`` 1, 2, ..., which stay
    together and in order.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, size = _tokenizer(vocabulary), [], 0
        for conv_id, part, turns in _parts(batches, part_chars):
            text, spans = render(turns, answers)
            tokens = tokenizer.encode(text, add_special_tokens=False)
            out.append((conv_id, part, len(turns), text, tokens.ids, loss_mask(np.array(tokens.offsets), spans)))
            size += len(text)
            if size >= part_chars:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), FORMATTED.types)], FORMATTED)
                out, size = [], 0
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), FORMATTED.types)], FORMATTED)

    turns = rows.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(encode, from_arrow_schema(FORMATTED)))


def answers_in_loss(tokens: list[int], in_loss: list[bool], vocabulary: str) -> list[str]:
    """The text of each stretch of tokens under the mask: what a model learns to say."""
    edges = np.flatnonzero(np.diff(np.r_[False, in_loss, False].astype(np.int8))).reshape(-1, 2)
    return [unescape(_tokenizer(vocabulary).decode(tokens[a:b], skip_special_tokens=False)) for a, b in edges]
