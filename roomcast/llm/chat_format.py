"""Chat records of many layouts to canonical turns, and turns to marked training text.

A record's layout is known by the hash of its nested field paths. The hash picks
a declarative mapping that says where the turns are.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|start|>", "\n", "<|end|>\n"

# Strings with which chat templates, this one included, control a model.
CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"

# Layouts as (field paths, turns). A turn is (role, path of its text), with a
# role in brackets read from that path; "list" marks turns held in an array,
# which may be null, empty or hold nulls alone.
LAYOUTS = [
    ({"role", "text"}, [("[role]", "text")]),
    ({"role", "content"}, [("[role]", "content")]),
    ({"role"}, [("[role]", "text")]),
    ({"text"}, [("[role]", "text")]),
    (set(), [("[role]", "text")]),
    ({"prompt", "response"}, [("user", "prompt"), ("assistant", "response")]),
    ({"prompt", "completion"}, [("user", "prompt"), ("assistant", "completion")]),
    ({"question", "answer"}, [("user", "question"), ("assistant", "answer")]),
    ({"instruction", "output"}, [("user", "instruction"), ("assistant", "output")]),
    ({"instruction", "input", "output"}, [("user", "instruction+input"), ("assistant", "output")]),
    ({"system", "prompt", "response"},
     [("system", "system"), ("user", "prompt"), ("assistant", "response")]),
    *((paths, [("list", name, role, text)])
      for name, role, text in (("messages", "role", "content"), ("conversations", "from", "value"))
      for paths in ({f"{name}[].{role}", f"{name}[].{text}"}, {f"{name}[]"}, {name})),
]
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value: Any, path: str = "") -> set[str]:
    """The paths of all leaves, null or not; array positions are written ``[]``.

    Empty objects and arrays are leaves. So are null members of an array, if it has no others.
    """
    if value and isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if value and isinstance(value, list):
        found = {p for v in value for p in field_paths(v, f"{path}[]")}
        return found - {f"{path}[]"} or found
    return {path} if path else set()


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def turns_of(record: str | None) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn in a JSON record; an unknown layout is a ValueError.

    The names that some layouts give to speakers become roles; a stored role stays as it is.
    """
    value = json.loads(record or "{}") or {}
    paths = field_paths(value)
    mapping = MAPPINGS.get(fingerprint(paths)) if isinstance(value, dict) else None
    if mapping is None:
        raise ValueError(f"no mapping for records with the fields {sorted(paths)}")
    out, names = [], {}
    for role, field, *keys in mapping:
        if role == "list":
            members = [m or {} for m in value[field] or []]
            if not all(isinstance(m, dict) for m in members):
                raise ValueError(f"a member of {field} is no object")
            out += [(m.get(keys[0]), m.get(keys[1])) for m in members]
            names = SPEAKERS if keys[0] == "from" else {}
        else:
            texts = [value.get(name) for name in field.split("+")]
            role = value.get("role") if role == "[role]" else role
            if not all(text is None or isinstance(text, str) for text in texts):
                raise ValueError(f"{field} is no string")
            out.append((role, "\n".join(text for text in texts if text)))
    if not all(part is None or isinstance(part, str) for turn in out for part in turn):
        raise ValueError("a role or text is no string")
    return [(names.get(role, role or ""), text or "") for role, text in out]


def escape(text: str) -> str:
    """Put a backslash into every control string; one that has some gets one more."""
    return re.sub(rf"([<\[]\\*){CONTROL}", r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(rf"([<\[]\\*)\\{CONTROL}", r"\1", text)


def escape_role(role: str) -> str:
    """A role on one line: control strings as in texts, then backslashes doubled and line breaks as ``\\n``."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def format_chats(records: DataFrame) -> DataFrame:
    """Training text for the rows of ``records(conv_id, turn, record, ...)``.

    ``record`` is JSON in any layout of :data:`LAYOUTS` and may hold one turn
    or a whole conversation. Returns one row per turn: ``conv_id``, ``turn``,
    ``part`` (its number in the record), ``formatted``, ``loss_start`` and
    ``loss_end``, the characters of ``formatted`` that the loss covers: the text
    of assistant turns, and ``problem``. A conversation is its rows' ``formatted``
    joined in order, so that no task has to hold a long one.

    A record that is no JSON or has another layout gives one row with an empty
    ``formatted``, whose ``problem`` says why.

    Null texts and roles count as empty. A null record is one empty turn. Rows
    that repeat a turn are all kept. Further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, turn, record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                try:
                    turns = turns_of(record)
                except (ValueError, RecursionError) as problem:
                    rows.append((conv, turn, 0, "", 0, 0, str(problem)))
                    continue
                for part, (role, text) in enumerate(turns):
                    head = START + escape_role(role) + BREAK
                    body = escape(text)
                    loss = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
                    rows.append((conv, turn, part, head + body + END, *loss, None))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [
                    pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string()], strict=True)],
                ["conv_id", "turn", "part", "formatted", "loss_start", "loss_end", "problem"])

    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record").mapInArrow(
        run, "conv_id long, turn long, part int, formatted string, loss_start int, "
             "loss_end int, problem string")


class _Reader:
    """Digests of one conversation, read back from its formatted turns."""

    def __init__(self) -> None:
        self.turns, self.chars, self.loss_chars, self.unreadable = 0, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        if not formatted:
            self.unreadable += 1
            return
        role, _, text = formatted.removeprefix(START).removesuffix(END).partition(BREAK)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self, conv: int | None) -> tuple:
        return (conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.unreadable)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the result of :func:`format_chats`.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, text and a line
    end after each), ``loss_chars``, ``loss_sha256`` (of all text under the loss),
    ``formatted_chars`` and ``n_unreadable`` (records with a problem). A digest
    needs a conversation's turns in order, so they stream through one task, which
    holds one batch at a time. Turns with the same number go by their role, then text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                 "n_unreadable"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        current, reader = None, None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if reader is None or conv != current:
                    if reader is not None:
                        done.append(reader.row(current))
                    current, reader = conv, _Reader()
                reader.add(*turn)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if reader is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(reader.row(current), types, strict=True)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long, n_unreadable long")
