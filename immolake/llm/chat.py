"""Chat records of many layouts into one training format with a loss mask.

Data sets store conversations in different shapes: lists of messages, instructions with an
output, prompts with a completion. The set of nested field paths of a record is hashed into
a fingerprint, and the fingerprint selects a declarative mapping from ``LAYOUTS`` to turns
of a role and a text. A fingerprint that occurs for the first time, say because of extra
fields, gets the layout that uses most of its fields; after that its hash is enough.

Turns are written between control strings. Control strings inside texts are escaped, so the
output can be read back exactly; the loss mask covers the text of each assistant turn.

Odd input: null texts and roles count as empty; a record that is null, malformed or fits no
layout gives null; turns with equal positions are ordered by role and text; repeated rows
are repeated turns; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


class Layout(NamedTuple):
    """Where a record keeps its turns.

    ``turns`` has pairs (role, path of the text). A role that starts with ``=`` is meant as
    such, any other is a path. With ``each`` the pairs hold for every item of that list.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    roles: dict[str, str] = {}

    def paths(self) -> set[str]:
        """All field paths that the layout reads."""
        start = f"{self.each}[]." if self.each else ""
        return {start + path for pair in self.turns for path in pair if path[0] != "="}


SPEAKERS = {"human": "user", "gpt": "assistant", "chatgpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = [
    Layout((("role", "text"),), "turns"),
    Layout((("role", "content"),), "messages"),
    Layout((("role", "content[].text"),), "messages"),
    Layout((("from", "value"),), "conversations", SPEAKERS),
    Layout((("=user", "prompt"), ("=assistant", "completion"))),
    Layout((("=user", "prompt"), ("=assistant", "response"))),
    Layout((("=system", "system"), ("=user", "prompt"), ("=assistant", "response"))),
    Layout((("=user", "question"), ("=assistant", "answer"))),
    Layout((("=user", "instruction"), ("=assistant", "output"))),
    Layout((("=user", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    Layout((("=user", "instruction"), ("=user", "context"), ("=assistant", "response"))),
]


def field_paths(value, at: str = "") -> set[str]:
    """The paths of all values in a record, with ``[]`` for the items of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) or {f"{at}[]"}
    return {at}


def schema_fingerprint(paths: set[str]) -> int:
    """Hash of a set of field paths, whatever their order."""
    import xxhash

    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def _known_layouts(layouts: list[Layout]) -> dict[int, Layout | None]:
    return {schema_fingerprint(layout.paths()): layout for layout in layouts}


def _values(value, path: list[str]) -> Iterator:
    if not path:
        yield value
    elif isinstance(value, dict):
        items = value.get(path[0].removesuffix("[]"))
        for item in (items or []) if path[0].endswith("[]") else [items]:
            yield from _values(item, path[1:])


def _text(value, path: str) -> str:
    found = [x for x in _values(value, path.split(".")) if x is not None]
    return "".join(x if isinstance(x, str) else json.dumps(x, ensure_ascii=False) for x in found)


def canonical_turns(record: str | None, known: dict[int, Layout | None], layouts: list[Layout] = LAYOUTS) -> list[tuple[str, str]] | None:
    """The turns (role, text) of a JSON record, or None. ``known``: layouts by fingerprint, added to."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    paths = field_paths(value)
    key = schema_fingerprint(paths)
    if key not in known:
        known[key] = max((x for x in layouts if x.paths() <= paths), key=lambda x: len(x.paths()), default=None)
    layout = known[key]
    if layout is None:
        return None
    turns = []
    for item in (value[layout.each] if layout.each else [value]):
        own = []
        for role, path in layout.turns:
            name = role[1:] if role[0] == "=" else _text(item, role)
            name, text = layout.roles.get(name, name), _text(item, path)
            if own and own[-1][0] == name:  # an instruction and its input are one turn
                text = "\n\n".join(x for x in (own.pop()[1], text) if x)
            own.append((name, text))
        turns += own
    return turns


def escape(text: str) -> str:
    """``text`` without any ``<|``: each gets a backslash between, and so do those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans (start, end) of the loss mask in it."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``write_turns`` was given."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text.removesuffix(END + "\n"))))
    return turns


def format_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with ``formatted`` text and loss ``mask`` in place of the JSON column."""

    @F.pandas_udf("formatted string, mask array<struct<start: int, end: int>>")
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _known_layouts(LAYOUTS)
        for batch in batches:
            rows = []
            for record in batch:
                turns = canonical_turns(record, known)
                text, mask = (None, None) if turns is None else write_turns(turns)
                rows.append((text, mask and [{"start": a, "end": b} for a, b in mask]))
                if len(known) > 100_000:
                    known = _known_layouts(LAYOUTS)
            yield pd.DataFrame(rows, columns=["formatted", "mask"], dtype=object)

    others = [c for c in records.columns if c not in (record_col, "formatted", "mask")]
    return records.select(*others, formatted(F.col(record_col)).alias("chat")).select(*others, "chat.formatted", "chat.mask")


def turns_to_records(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> DataFrame:
    """One JSON record per conversation from a table with one row per turn."""
    turn = F.struct(F.col(turn_col).alias("at"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    own = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    shown = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return own.select(id_col, F.to_json(F.struct(shown.alias("turns"))).alias("record"))
