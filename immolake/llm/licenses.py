"""Licence notices in documents, found by conditional compression.

A notice compresses to almost nothing once the compressor knows its wording. Around each
phrase that licences use, a block of text is compressed alone and again with each template
as raw zstandard dictionary. Templates are ranked by the bytes they save, as a share of their
own compressed size. In this order they are laid over the text word by word, with the phrase in its
place, and the one with the fewest differences is reported if hardly any are left. A notice
thus never hides another that stands before or after it.

Which words differ decides: the names that tell licences apart have to be the same, a few
words such as "the terms of" may be more or fewer in any notice. Version numbers are not
compared but reported: each licence's name takes the one found. SPDX tags are read as they
stand, with a row for each licence they name.

Odd input: null and empty texts have no notices; a text with several notices gets a row for
each; repeated rows each get theirs; an empty table gives an empty result; other columns
play no part. Texts are searched whole.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence name and wording of a notice; ``#`` stands for a version number.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-#", "Licensed under the Apache License, Version #"),
    ("GPL-#", "This work is licensed under the GNU General Public License, version #"),
    ("GPL-#", "Licensed under the GNU General Public License, version #"),
    ("GPL-#-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                       "Software Foundation; either version # of the License, or (at your option) any later version"),
    ("GPL-#", "Licensed under the GNU GPL, version #"),
    ("LGPL-#", "Licensed under the GNU LGPL, version #"),
    ("AGPL-#", "Licensed under the GNU AGPL, version #"),
    ("MPL-#", "Licensed under the Mozilla Public License, version #"),
    ("LGPL-#", "Licensed under the GNU Lesser General Public License, version #"),
    ("LGPL-#-or-later", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
                        "Free Software Foundation; either version # of the License, or (at your option) any later version"),
    ("AGPL-#", "Licensed under the GNU Affero General Public License, version #"),
    ("MPL-#", "This Source Code Form is subject to the terms of the Mozilla Public License, v. #"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-#", "Licensed under CC BY #"),
    ("CC-BY-SA-#", "Licensed under CC BY-SA #"),
    ("CC-BY-NC-#", "Licensed under CC BY-NC #"),
    ("CC-BY-ND-#", "Licensed under CC BY-ND #"),
    ("CC-BY-NC-SA-#", "Licensed under CC BY-NC-SA #"),
    ("CC-BY-NC-ND-#", "Licensed under CC BY-NC-ND #"),
    ("CC-BY-#", "licensed under a Creative Commons Attribution # International License"),
    ("CC-BY-SA-#", "licensed under a Creative Commons Attribution-ShareAlike # International License"),
    ("CC-BY-NC-#", "licensed under a Creative Commons Attribution-NonCommercial # International License"),
    # Short forms.
    ("MIT", "MIT License"),
    ("MIT", "MIT licensed"),
    ("MIT", "License: MIT"),
    ("ISC", "ISC License"),
    ("BSD-#-Clause", "BSD #-Clause License"),
    ("Apache-#", "Apache # License"),
    ("LGPL-#", "GNU Lesser General Public License, version #"),
    ("AGPL-#", "GNU Affero General Public License, version #"),
    ("MPL-#", "Mozilla Public License, version #"),
    ("EPL-#", "Eclipse Public License, version #"),
    # The second of two licences to choose from.
    ("MIT", "or the MIT License"),
    ("MIT", "and the MIT License"),
    ("Apache-#", "Apache License, Version #"),
    ("GPL-#", "GNU General Public License, version #"),
]

#: Phrases of which each notice above has one.
PHRASES = (r"(?i)licen[cs]e|permission is hereby granted|permission to use, copy|redistribution and use|redistribute it"
           r"|public domain|creative commons")
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
SPDX_TAG = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*((?:[(]|[\w.+-]+|[)]|[ \t]+(?=[(\w)]))+)")
SPDX_NAME = re.compile(r"(?i)(?:\bWITH[ \t]+[\w.+-]+)|([\w.+-]*\w[+]?)")
#: The share of a template's words that may differ.
MAX_DIFFERENT = 0.1
#: Words that say nothing about which licence it is, and how many of them may differ in a notice of any length.
FREE_WORDS = frozenset("a an the this these is are of and terms conditions version v licensed released distributed available published "
                       "work software code project program gnu license".split())
MAX_FREE = 5
#: Words that tell licences apart.
NAME_WORDS = frozenset("mit apache gpl lgpl agpl general lesser library affero mozilla eclipse bsd isc cc nc nd sa attribution sharealike noncommercial "
                       "noderivatives noderivs".split())


#: No notice where one of these stands before it.
DENIALS = frozenset("not never isn aren".split())


class Notice(NamedTuple):
    """A notice found: its licence, place in the text, rank value and number of differing words."""

    license: str
    start: int
    end: int
    saved: float
    differences: int


class _Template(NamedTuple):
    license: str
    words: list[str]
    reach: int
    compressor: object
    size: int


def _templates(notices) -> list[_Template]:
    import zstandard

    plain, found = zstandard.ZstdCompressor(level=3), []
    for name, text in notices:
        # The compressor does not look up the last few bytes of a dictionary.
        known = zstandard.ZstdCompressionDict(text.lower().encode() + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        found.append(_Template(name, [m[0] for m in re.finditer(r"#|" + WORD.pattern, text.lower())], len(text) * 9 // 8 + 4,
                               zstandard.ZstdCompressor(level=3, dict_data=known), len(plain.compress(text.lower().encode()))))
    return found


def _plain(word: str) -> str:
    """A word as templates have it: in small letters, numbers as ``#``."""
    return "#" if word[0].isdigit() else word.lower().replace("licence", "license").replace("licenses", "license")


def _weight(word: str) -> int:
    """What a differing word counts: free words one, others a thousand, names a million."""
    return 1 if word in FREE_WORDS else 10**6 if word in NAME_WORDS else 1000


def _lay(wanted: list[str], own: list[str]) -> tuple[int, int]:
    """Least weight of differences between ``wanted`` and a beginning of ``own``, and the length of that beginning."""
    slack = MAX_FREE + len(wanted) // 8
    row = [0]
    for word in own[: len(wanted) + slack]:
        row.append(row[-1] + _weight(word))
    for at, word in enumerate(wanted):
        missing = 10**6 if word == "#" else _weight(word)
        low, high = max(0, at + 1 - slack), min(len(row), at + 2 + slack)
        new = [10**9] * len(row)
        for n in range(low, high):
            new[n] = row[n] + missing
            if n:
                new[n] = min(new[n], new[n - 1] + _weight(own[n - 1]), row[n - 1] if own[n - 1] == word else 10**9)
        row = new
    least = min(row)
    return least, row.index(least)


def _compare(words: list[str], at: int, template: _Template) -> tuple[int, int, int] | None:
    """Number of differing words, first word and end of the template laid over word ``at``; None if too much differs."""
    best = None
    for n, word in enumerate(template.words):
        if word == words[at]:
            before, back = _lay(template.words[:n][::-1], words[:at][::-1])
            after, on = _lay(template.words[n + 1:], words[at + 1:])
            if best is None or before + after < best[0]:
                best = before + after, at - back, at + 1 + on
    if best is None:
        return None
    # A name right before it makes it another licence's notice; a denial before it, none.
    ahead = words[: best[1]]
    if ahead and ahead[-1] in NAME_WORDS:
        return None
    while ahead and ahead[-1] in FREE_WORDS | {"under"}:
        ahead.pop()
    if ahead and ahead[-1] in DENIALS:
        return None
    others, free = divmod(best[0], 1000)
    allowed = MAX_DIFFERENT * len(template.words)
    return (others + free, *best[1:]) if others <= allowed and others + free <= max(MAX_FREE, allowed) else None


def find_notices(text: str | None, templates: list[_Template]) -> list[Notice]:
    """All notices of a text in order."""
    import zstandard

    text = text or ""
    plain, found, done = zstandard.ZstdCompressor(level=3), [], 0
    widest = max((t.reach for t in templates), default=0)
    for phrase in re.finditer(PHRASES, text):
        if phrase.start() < done:
            continue
        tag = SPDX_TAG.match(text, phrase.start() - 5) if phrase.start() >= 5 else None
        if tag:
            names = [m for m in SPDX_NAME.finditer(text, *tag.span(1)) if m[1]]
            # Names are joined by operators; what follows without one is other text.
            for n, name in enumerate(names[::2]):
                if n and names[2 * n - 1][0].upper() not in ("AND", "OR"):
                    break
                found.append(Notice(name[0], name.start() if n else tag.start(), name.end(), 1.0, 0))
                done = name.end()
            continue
        ranked = []
        for t in templates:
            block = text[max(done, phrase.start() - t.reach): phrase.end() + t.reach].lower().encode()
            ranked.append(((len(plain.compress(block)) - len(t.compressor.compress(block))) / t.size, t))
        ranked.sort(key=lambda x: -x[0])
        places = list(WORD.finditer(text, max(done, phrase.start() - widest), phrase.end() + widest))
        at = next(n for n, w in enumerate(places) if w.end() > phrase.start())
        words, best = [_plain(w[0]) for w in places], None
        for saved, t in ranked:
            laid = _compare(words, at, t)
            if laid and (best is None or (laid[0], -len(t.words)) < best[0]):
                different, first, end = laid
                version = next((w[0] for w in places[first:end] if w[0][0].isdigit()), "")
                best = (different, -len(t.words)), Notice(t.license.replace("#", version), places[first].start(), places[end - 1].end(), saved, different)
        if best:
            found.append(best[1])
            done = best[1].end
    return found


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES) -> DataFrame:
    """One row per notice: id, ``license``, ``start``, ``end``, its text as ``notice``, ``saved`` and ``differences``."""
    candidates = docs.where(F.col(text_col).rlike(PHRASES)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches):
        templates = _templates(notices)
        for batch in batches:
            rows = [(doc, n.license, n.start, n.end, text[n.start: n.end], n.saved, n.differences)
                    for doc, text in zip(batch["id"], batch["text"]) for n in find_notices(text, templates)]
            yield pd.DataFrame(rows, columns=["id", "license", "start", "end", "notice", "saved", "differences"])

    kind = candidates.schema["id"].dataType.simpleString()
    found = candidates.mapInPandas(find, f"id {kind}, license string, start long, end long, notice string, saved double, differences long")
    return found.withColumnRenamed("id", id_col)
