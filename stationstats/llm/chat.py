"""Chat records of many layouts turned into one training format, and read back.

The layout of a record is recognised by a fingerprint: a hash of the paths of
its nested fields. Each known fingerprint has a declarative mapping that names
where the turns are. Turns are then written between control strings. Control
strings inside a text, of this or another common format, are escaped with a
backslash that reading removes, so every text comes back as it was.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(?=\|[^|<>\s]*\|>|/?s>|unk>|pad>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


@dataclass(frozen=True)
class Listed:
    """Turns in a list field, each with its role and text; ``roles`` renames roles."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Single:
    """One turn in one or more fields of the record, joined by an empty line; left out if all are null."""

    role: str
    fields: tuple[str, ...]


_SHARED = (("human", "user"), ("gpt", "assistant"))
#: Known layouts: the field paths of a record, and where its turns are.
LAYOUTS: dict[tuple[str, ...], tuple[Listed | Single, ...]] = {
    ("messages[].content", "messages[].role"): (Listed("messages", "role", "content"),),
    ("conversations[].from", "conversations[].value"): (Listed("conversations", "from", "value", _SHARED),),
    ("conversations[].from", "conversations[].value", "system"): (
        Single("system", ("system",)), Listed("conversations", "from", "value", _SHARED),
    ),
    ("prompt", "response"): (Single("user", ("prompt",)), Single("assistant", ("response",))),
    ("completion", "prompt"): (Single("user", ("prompt",)), Single("assistant", ("completion",))),
    ("instruction", "output"): (Single("user", ("instruction",)), Single("assistant", ("output",))),
    ("input", "instruction", "output"): (Single("user", ("instruction", "input")), Single("assistant", ("output",))),
}


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` stands for the items of a list."""
    if isinstance(value, dict):
        return {p for key, x in value.items() for p in field_paths(x, f"{path}.{key}" if path else key)}
    if isinstance(value, list) and value:
        return {p for x in value for p in field_paths(x, f"{path}[]")}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(record) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None when the layout is not known."""
    mapping = MAPPINGS.get(fingerprint(field_paths(record)))
    if mapping is None:
        return None
    turns = []
    for part in mapping:
        if isinstance(part, Listed):
            roles = dict(part.roles)
            named = ((_text(x.get(part.role)), _text(x.get(part.text))) for x in record[part.field])
            turns += [(roles.get(role, role), text) for role, text in named]
        elif any(record[f] is not None for f in part.fields):
            turns.append((part.role, "\n\n".join(_text(record[f]) for f in part.fields if record[f] is not None)))
    return turns


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the stretches of it (in code points) that a model is trained on."""
    out, learned, at = [], [], 0
    for role, text in turns:
        opening, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            learned.append((at + len(opening), at + len(opening) + len(body)))
        out += (opening, body, END)
        at += len(opening) + len(body) + len(END)
    return "".join(out), learned


def format_chats(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with ``layout``, ``formatted`` and ``learned`` in place of the JSON column.

    ``layout`` is the fingerprint, ``learned`` the stretches under the loss mask:
    the assistants' texts without any control string. A record that is null, no
    valid JSON or of an unknown layout keeps its row with ``formatted`` null, so
    that new layouts can be found and mapped; a null text is empty.
    """
    rest = [c for c in records.columns if c not in (record_col, "layout", "formatted", "learned")]
    span = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    empty = F.array().cast("array<struct<first: int, end: int>>")
    fields = records.select(*rest, F.lit("").alias("layout"), F.lit("").alias("formatted"), empty.alias("learned")).schema
    for name in ("layout", "formatted", "learned"):
        fields[name].nullable = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, texts, masks = [], [], []
            for line in batch.column(len(rest)).to_pylist():
                try:
                    record = json.loads(line) if line is not None else None
                except ValueError:
                    record = None
                turns = canonical_turns(record) if isinstance(record, dict) else None
                text, learned = (None, None) if turns is None else format_turns(turns)
                layouts.append(fingerprint(field_paths(record)) if record is not None else None)
                texts.append(text)
                masks.append(None if learned is None else [{"first": a, "end": b} for a, b in learned])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(layouts, pa.string()), pa.array(texts, pa.string()), pa.array(masks, span)],
                [*rest, "layout", "formatted", "learned"],
            )

    return records.select(*rest, F.col(record_col).cast("string")).mapInArrow(rows, fields)


def read_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` and ``learned_text``, read from the formatted text and its mask alone."""
    rest = [c for c in chats.columns if c not in ("formatted", "learned", "turns", "learned_text")]
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    empty = F.array().cast("array<struct<role: string, text: string>>")
    fields = chats.select(*rest, "formatted", empty.alias("turns"), F.lit("").alias("learned_text")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, mask in zip(batch.column(len(rest)).to_pylist(), batch.column(len(rest) + 1).to_pylist()):
                found = _TURN.findall(text or "")
                turns.append([{"role": unescape(a), "text": unescape(b)} for a, b in found])
                learned.append("".join(unescape(text[x["first"] : x["end"]]) for x in mask or ()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(turns, turn), pa.array(learned, pa.string())],
                [*rest, "formatted", "turns", "learned_text"],
            )

    return chats.select(*rest, "formatted", "learned").mapInArrow(rows, fields)


def chat_digests(records: DataFrame) -> DataFrame:
    """Turns, loss text and length of each formatted conversation, as read back from the output."""
    read = read_chats(format_chats(records))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("bigint").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
