r"""Chat formatting: conversations as marked-up text, with flags that say which parts to learn from.

A template says for each role what stands before and after its text, whether its text is learnt, and
after which roles it may come. A finite-state machine whose states are the roles walks through each
conversation, emits one segment per stretch with the same flag, and counts the turns that may not stand
where they do. They are formatted all the same.

Where a text holds one of the template's own marks, a backslash goes in after the mark's first character
([INST] becomes [\INST], and [\INST] becomes [\\INST]), so that a text can never open or close a turn,
and reading takes the backslash out again.

Turns are dealt to tasks by ranges of conversation and turn. A conversation of any length is thereby
spread over several tasks, and moves through them in pieces of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import staged

START = "start"
#: Characters after which a conversation goes on in a new piece.
PIECE_CHARS = 1 << 20
PIECE_FIELDS = [
    ("conv_id", pa.int64()),
    ("part", pa.int64()),
    ("segments", pa.list_(pa.struct([("text", pa.string()), ("learnt", pa.bool_())]))),
    ("first_role", pa.string()),
    ("last_role", pa.string()),
    ("n_misplaced", pa.int64()),
]
PIECE_DDL = "conv_id bigint, part bigint, segments array<struct<text: string, learnt: boolean>>, first_role string, last_role string, n_misplaced bigint"
DIGEST_FIELDS = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
DIGEST_DDL = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class Role:
    """How the turns of one role look, whether their texts are learnt, and what they may follow."""

    before: str
    after: str
    follows: tuple[str, ...]
    learnt: bool = False


@dataclass(frozen=True)
class Template:
    """Marks for each role; other roles are named between ``name_before`` and ``name_after``.

    Marks consist of words and blanks. No word may hold a backslash or, past its first character, the
    first character of a word: that keeps the words apart wherever they stand.
    """

    roles: dict[str, Role]
    name_before: str = "[ROLE] "
    name_after: str = " [/ROLE] "
    end: str = "</s>"
    escaping: re.Pattern = field(init=False)
    turns: re.Pattern = field(init=False)

    def __post_init__(self):
        marks = [self.name_before, self.name_after, self.end, *(mark for role in self.roles.values() for mark in (role.before, role.after))]
        words = sorted({word for mark in marks for word in mark.split()})
        if any(c in word[1:] or "\\" in word for word in words for c in {w[0] for w in words}):
            raise ValueError(f"marks cannot be told apart: {words}")
        object.__setattr__(self, "escaping", re.compile("|".join(rf"(?<={re.escape(w[0])})\\*(?={re.escape(w[1:])})" for w in words)))
        known = [f"{re.escape(role.before)}(?P<text{n}>.*?){re.escape(role.after)}" for n, role in enumerate(self.roles.values())]
        other = f"{re.escape(self.name_before)}(?P<name>.*?){re.escape(self.name_after)}(?P<other>.*?){re.escape(self.end)}"
        object.__setattr__(self, "turns", re.compile("|".join([other, *known]), re.DOTALL))

    def escape(self, text: str) -> str:
        return self.escaping.sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaping.sub(lambda found: found[0][1:], text)

    def allows(self, state: str, role: str) -> bool:
        """Whether a turn of this role may come in this state (START, or the role of the turn before)."""
        return role in self.roles and state in self.roles[role].follows

    def emit(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn."""
        known = self.roles.get(role)
        if known is None:
            return [(f"{self.name_before}{self.escape(role)}{self.name_after}{self.escape(text)}{self.end}", False)]
        return [(known.before, False), (self.escape(text), known.learnt), (known.after, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of all turns of a formatted text."""
        turns, at, names = [], 0, list(self.roles)
        while at < len(formatted):
            found = self.turns.match(formatted, at)
            if found["other"] is not None:
                turns.append((self.unescape(found["name"]), self.unescape(found["other"])))
            else:
                n = next(n for n in range(len(names)) if found[f"text{n}"] is not None)
                turns.append((names[n], self.unescape(found[f"text{n}"])))
            at = found.end()
        return turns


INSTRUCTIONS = Template(
    {
        "system": Role("[SYS] ", " [/SYS]", follows=(START,)),
        "user": Role("[INST] ", " [/INST]", follows=(START, "system", "assistant")),
        "assistant": Role(" ", "</s>", follows=("user",), learnt=True),
    }
)


def add_segments(segments: list[dict], fresh: list[tuple[str, bool]]) -> None:
    """Append segments; neighbours with the same flag become one."""
    for text, learnt in fresh:
        if segments and segments[-1]["learnt"] == learnt:
            segments[-1]["text"] += text
        else:
            segments.append({"text": text, "learnt": learnt})


def format_chats(chats: DataFrame, template: Template = INSTRUCTIONS, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Format the turns (conv_id, turn, role, text) of all conversations.

    Returns pieces of conversations, nearly always one for each: conv_id, ``part`` (the order of its
    pieces), ``segments`` (text, learnt), the roles of the first and last turn, and ``n_misplaced``, the
    turns after the first that may not follow the one before. Turns stand in order of turn (null first),
    then role; of turns that agree in both, the order is fixed by their texts. Rows that repeat are turns
    of their own. Null roles and texts are empty, and rows without a conv_id form one conversation. Other
    columns are ignored. An empty table gives no pieces.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = chats.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text"), F.xxhash64(text).alias("tie"))
    order = ["conv_id", "turn", "role", "tie"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, size, schema = TaskContext.get().partitionId() << 32, None, 0, pa.schema(PIECE_FIELDS)
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if piece is None or piece["conv_id"] != conv_id or size > piece_chars:
                    if piece:
                        done.append(piece)
                    piece, size, part = {"conv_id": conv_id, "part": part, "segments": [], "first_role": role, "n_misplaced": 0}, 0, part + 1
                else:
                    piece["n_misplaced"] += not template.allows(piece["last_role"], role)
                add_segments(piece["segments"], template.emit(role, text))
                piece["last_role"] = role
                size += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if piece:
            yield pa.RecordBatch.from_pylist([piece], schema)

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn", "tie").mapInArrow(walk, PIECE_DDL)


class Digest:
    """What is read back from the pieces of one conversation, one piece at a time."""

    def __init__(self, template: Template):
        self.template, self.state = template, START
        self.turns, self.loss = sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.n_misplaced = 0

    def add(self, piece: dict) -> None:
        formatted = "".join(segment["text"] for segment in piece["segments"])
        for role, text in self.template.read(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        for segment in piece["segments"]:
            if segment["learnt"]:
                text = self.template.unescape(segment["text"])
                self.loss.update(text.encode())
                self.loss_chars += len(text)
        self.formatted_chars += len(formatted)
        self.n_misplaced += piece["n_misplaced"] + (not self.template.allows(self.state, piece["first_role"]))
        self.state = piece["last_role"]

    def row(self, conv_id: int | None) -> dict:
        digests = {"turns_sha256": self.turns.hexdigest(), "loss_sha256": self.loss.hexdigest()}
        counts = {name: getattr(self, name) for name in ("n_turns", "loss_chars", "formatted_chars", "n_misplaced")}
        return {"conv_id": conv_id, **digests, **counts}


def read_back(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back: one row for each, with digests of its turns and learnt texts.

    Conversations that lie within one task are read there. Only the pieces at the edges of tasks, whose
    conversations may go on in the next one, are written and brought together, and are then read in order
    without ever being held together.
    """

    def read(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(PIECE_FIELDS + DIGEST_FIELDS)
            # The first conversation of a task may have begun in another one; so its pieces pass through.
            held, digest, passing, conv_id, begun = [], None, not whole, None, False
            for batch in batches:
                done = []
                for piece in batch.select([name for name, _ in PIECE_FIELDS]).to_pylist():
                    if begun and piece["conv_id"] != conv_id:
                        if not passing:
                            done.append(digest.row(conv_id))
                        held, digest, passing = [], None, False
                    conv_id, begun, digest = piece["conv_id"], True, digest or Digest(template)
                    if passing:
                        done.append(piece)
                        continue
                    digest.add(piece)
                    if not whole:
                        held.append(piece)
                        if len(held) > 4:
                            done += held
                            held, passing = [], True
                yield pa.RecordBatch.from_pylist(done, schema)
            if begun and not passing:
                yield pa.RecordBatch.from_pylist([digest.row(conv_id)] if whole else held, schema)

        return run

    ddl = f"{PIECE_DDL}, {DIGEST_DDL}"
    found = staged(formatted.mapInArrow(read(whole=False), ddl), "chats-read")
    cut = found.where("n_turns is null").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    rows = found.where("n_turns is not null").unionByName(cut.mapInArrow(read(whole=True), ddl))
    return rows.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_misplaced")
