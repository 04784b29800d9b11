"""Chat records of different layouts as one training format.

A record is a JSON text.  The hash of its nested field paths, its schema
fingerprint, selects a declarative mapping, and the mapping names the fields
that hold the turns.  Fields that no mapping knows do not count, so extra
fields never change the choice.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``each``, that field is a list of turns with a ``role`` and a
    ``text`` field.  Otherwise ``parts`` lists (role, field) in speaking order;
    fields in ``optional`` may be absent, and neighbours of one role are joined
    by a blank line.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = field(default_factory=frozenset)

    def paths(self) -> list[frozenset[str]]:
        """The sets of field paths this layout covers."""
        if self.each:
            return [frozenset({f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"})]
        always = frozenset(path for _, path in self.parts) - self.optional
        some = sorted(self.optional)
        return [always | set(c) for n in range(len(some) + 1) for c in combinations(some, n)]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        if self.each:
            found = [(_text(t.get(self.role)), _text(t.get(self.text))) for t in record[self.each]]
            return [(ROLES.get(role, role), text) for role, text in found]
        turns: list[tuple[str, str]] = []
        for role, path in self.parts:
            text = _text(record.get(path))
            if path in self.optional and not text:
                continue
            if turns and turns[-1][0] == role:
                turns[-1] = (role, f"{turns[-1][1]}\n\n{text}")
            else:
                turns.append((role, text))
        return turns


#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value"),
    Layout(
        "instruction",
        parts=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
        optional=frozenset({"system", "input"}),
    ),
    Layout("prompt_response", parts=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=frozenset({"system"})),
    Layout("prompt_completion", parts=(("user", "prompt"), ("assistant", "completion"))),
)


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def fingerprint(paths) -> str:
    """The hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


KNOWN = frozenset(path for layout in LAYOUTS for paths in layout.paths() for path in paths)
BY_FINGERPRINT = {fingerprint(paths): layout for layout in LAYOUTS for paths in layout.paths()}


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all leaves; a list's items share the path ``list[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")}
    return {at}


def canonical_turns(record: str | None) -> tuple[str, list[tuple[str, str]]]:
    """Layout name and (role, text) turns of one JSON record; an unknown
    layout or broken JSON gives an empty name and no turns."""
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        return "", []
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(parsed) & KNOWN)) if isinstance(parsed, dict) else None
    return (layout.name, layout.turns(parsed)) if layout else ("", [])


def escape(text: str) -> str:
    """Break every ``<|`` with a backslash, so that no text can hold a control
    string; ``<\\|`` and the like gain one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the character ranges that training
    takes its loss on: the assistant's texts."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == "assistant":
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    found = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", formatted, re.DOTALL)
    return [(_unescape_role(role), unescape(text)) for role, text in found]


def rows_to_records(rows: DataFrame) -> DataFrame:
    """Gather a table with a row per turn (conv_id, turn, role, text) into one
    messages record per conversation, ordered by turn, then role and text.

    Null roles and texts become empty.  Repeated rows stay, and rows without a
    conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return (
        rows.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("messages"))
        .select("conv_id", F.to_json(F.struct("messages")).alias("record"))
    )


def format_records(records: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Format JSON records of any known layout.

    Returns the id column, ``layout`` (empty if unknown), ``formatted`` and
    ``loss_spans``.  A record of unknown layout gives an empty conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            layouts, texts, spans = [], [], []
            for record in batch.column(1).to_pylist():
                layout, turns = canonical_turns(record)
                formatted, loss = format_turns(turns)
                layouts.append(layout)
                texts.append(formatted)
                spans.append([{"start": a, "end": b} for a, b in loss])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(layouts, pa.string()), pa.array(texts, pa.string()), pa.array(spans, spans_type)],
                names=[id_col, "layout", "formatted", "loss_spans"],
            )

    kind = records.select(id_col).dtypes[0][1]
    return records.select(id_col, record_col).mapInArrow(
        run, f"`{id_col}` {kind}, layout string, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
    )


def read_back(formatted: DataFrame, *id_cols: str) -> DataFrame:
    """Read formatted conversations back: the given columns, ``turns`` (role,
    text) and ``loss_texts``, the unescaped text of each loss range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(len(id_cols)).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse_turns(x)] for x in texts]
            spans = batch.column(len(id_cols) + 1).to_pylist()
            loss = [[unescape(x[s["start"] : s["end"]]) for s in own] for x, own in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(id_cols)], pa.array(turns, turns_type), pa.array(loss, pa.list_(pa.string()))],
                names=[*id_cols, "turns", "loss_texts"],
            )

    kinds = "".join(f"`{name}` {kind}, " for name, kind in formatted.select(*id_cols).dtypes)
    return formatted.select(*id_cols, F.col("formatted"), F.col("loss_spans")).mapInArrow(
        run, f"{kinds}turns array<struct<role:string,text:string>>, loss_texts array<string>"
    )


def conversation_digest(rows: DataFrame) -> DataFrame:
    """Format a table of turns and describe each conversation by what reads
    back from its formatted text: turns, loss text and their SHA-256."""
    formatted = format_records(rows_to_records(rows), "conv_id")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_back(formatted, "conv_id", "formatted").select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
