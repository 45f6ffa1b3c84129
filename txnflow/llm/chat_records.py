"""Chat records of many layouts as canonical turns, and turns as training text.

Datasets store conversations as message lists, prompt and response pairs, or
instructions with an input. The sorted paths of all fields in a record form its
fingerprint, and the fingerprint selects a declarative mapping to turns. A new
layout needs one more :class:`Layout`, no code.

The training text marks every turn and its role. Marks that occur inside a text
are escaped, so the turns can be read back exactly. The loss mask covers what
the assistant says.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.session import ensure_on_workers

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """How records with exactly these field paths become turns.

    Either ``each`` names a list whose items hold one turn (``role`` and
    ``text`` are fields of an item), or ``turns`` lists roles with the fields
    whose texts make up the turn, joined by an empty line. ``roles`` renames.
    Records may also have fields of ``optional``, which are not read.
    """

    name: str
    paths: tuple[str, ...]
    each: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> set[str]:
        """Fingerprints of all records of this layout."""
        # A record whose only list is empty has no leaves below it.
        plain = [self.paths] + ([(self.each + ": no items",)] if self.each else [])
        extras = [c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n)]
        return {fingerprint([*paths, *extra]) for paths in plain for extra in extras}

    def read(self, record: dict) -> list[Turn]:
        if self.each:
            items = [(item.get(self.role), item.get(self.text)) for item in record[self.each] or ()]
            return [(self.roles.get(role, role) or "", text or "") for role, text in items]
        found = []
        for role, fields in self.turns:
            parts = [record.get(name) or "" for name in fields]
            # Optional further parts, such as an instruction's input, may be empty.
            found.append((role, "\n\n".join([parts[0], *(p for p in parts[1:] if p)])))
        return found


LAYOUTS = (
    Layout("messages", ("messages[].content", "messages[].role"), "messages", "role", "content", optional=("id", "messages[].name")),
    Layout(
        "dialogue",
        ("conversations[].from", "conversations[].value"),
        "conversations",
        "from",
        "value",
        roles={"human": "user", "gpt": "assistant"},
        optional=("id",),
    ),
    Layout("prompt", ("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(
        "prompt_with_system",
        ("prompt", "response", "system"),
        turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
    ),
    Layout(
        "instruction",
        ("input", "instruction", "output"),
        turns=(("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Paths of all leaves; ``[]`` stands for any item of a list. Leaves other than texts and nulls name their type."""
    if isinstance(value, dict):
        return {p for key, item in value.items() for p in field_paths(item, f"{prefix}.{key}" if prefix else key)}
    if isinstance(value, list):
        return {p for item in value for p in field_paths(item, prefix + "[]")} or {prefix + ": no items"}
    return {prefix if value is None or isinstance(value, str) else f"{prefix}: {type(value).__name__}"}


def fingerprint(paths: Sequence[str] | set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()


_MARKS = re.compile(r"\\|(?<=<)/(?=turn>)|(?<=#)#(?=#)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*)</turn>\n", re.DOTALL)


def _escape(text: str) -> str:
    return _MARKS.sub(lambda m: "\\" + m[0], text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the ranges (code points) that count for the loss."""
    pieces, loss, size = [], [], 0
    for role, text in turns:
        head = f"### {_escape(role).replace(':', chr(92) + ':')}: "
        body = _escape(text)
        if role == "assistant":
            loss.append((size + len(head), size + len(head) + len(body)))
        pieces.append(f"{head}{body}</turn>\n")
        size += len(pieces[-1])
    return "".join(pieces), loss


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a training text; raises ``ValueError`` where it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if match is None:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((_unescape(match[1]), _unescape(match[2])))
        at = match.end()
    return turns


def _loss_text(formatted: str, loss: Sequence[tuple[int, int]]) -> str:
    return "".join(_unescape(formatted[start:end]) for start, end in loss)


_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def format_records(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Training texts of JSON records in any known layout.

    Takes ``conv_id`` and ``record`` (JSON text). Returns one row per input row
    with ``conv_id``, ``layout``, ``formatted`` and ``loss`` (ranges in code
    points, end exclusive).

    A null text inside a record counts as empty, a null role as an empty role.
    A record with an empty message list has no turns and an empty text. Records
    that are null, no JSON object or of unknown layout keep their row, with null
    ``layout``, ``formatted`` and ``loss``. Repeated rows get equal results.
    """
    ensure_on_workers(records.sparkSession)
    known = {mark: layout for layout in layouts for mark in layout.fingerprints()}

    def read(raw: str | None) -> tuple[Layout | None, object]:
        try:
            record = json.loads(raw) if raw is not None else None
            return known.get(fingerprint(field_paths(record))) if isinstance(record, dict) else None, record
        except (ValueError, RecursionError):
            return None, None

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts, masks = [], [], []
            for raw in batch.column(1).to_pylist():
                layout, record = read(raw)
                text, loss = format_turns(layout.read(record)) if layout else (None, None)
                names.append(layout.name if layout else None)
                texts.append(text)
                masks.append(None if loss is None else [{"start": a, "end": b} for a, b in loss])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(masks, _LOSS)],
                names=["conv_id", "layout", "formatted", "loss"],
            )

    return records.select(F.col("conv_id").cast("long"), F.col("record").cast("string")).mapInArrow(
        convert, "conv_id long, layout string, formatted string, loss array<struct<start: int, end: int>>"
    )


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """What the texts of :func:`format_records` hold, read back from them alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed of every turn), ``loss_chars`` and ``loss_sha256`` (all text
    under the loss mask, unescaped), ``formatted_chars`` and ``layout``. Rows
    without a text keep null results.
    """
    ensure_on_workers(formatted.sparkSession)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if text is None:
                    rows.append((None,) * 5)
                    continue
                turns = read_turns(text)
                learned = _loss_text(text, [(x["start"], x["end"]) for x in loss])
                rows.append(
                    (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text))
                )
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds)), batch.column(3)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "layout"],
            )

    return formatted.select("conv_id", "formatted", "loss", "layout").mapInArrow(
        summarise,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, layout string",
    )
