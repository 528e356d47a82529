"""License notices in documents, recognised by conditional compression.

A notice's neighbourhood compresses much better when the compressor knows the
right template. Every candidate block is compressed once alone and once with
each template as raw zstandard dictionary; the templates rank by the bytes they
save. In that order, each that saves anything must agree with the block word for word,
but for words that don't matter; a block may hold several notices.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import bytes_column

# License names, kinds and the wordings of their notices.
TEMPLATES = [
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "permissive", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "permissive", "Released under the BSD License."),
    ("ISC", "permissive", "Released under the ISC License."),
    ("GPL-2.0", "copyleft", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "copyleft", "This program is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "copyleft", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "copyleft", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "copyleft", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "attribution", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "copyleft", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "non-commercial", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "public domain", "Dedicated to the public domain under CC0 1.0."),
    ("All rights reserved", "proprietary", "All rights reserved."),
    ("BSD", "permissive", "Released under the BSD 2-Clause License."),
    ("BSD", "permissive", "Released under the BSD 3-Clause License."),
    ("GPL-2.0", "copyleft", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("GPL-3.0", "copyleft", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("LGPL-3.0", "copyleft", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                             "either version 3"),
    ("AGPL-3.0", "copyleft", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                             "either version 3"),
    ("CC-BY-4.0", "attribution", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "copyleft", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "non-commercial", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
# Identifiers that stand in "SPDX-License-Identifier" lines, by license name.
IDENTIFIERS = {
    "MIT": ["MIT"], "Apache-2.0": ["Apache-2.0"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "ISC": ["ISC"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"], "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL-3.0": ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"], "AGPL-3.0": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL-2.0": ["MPL-2.0"], "CC-BY-4.0": ["CC-BY-4.0"], "CC-BY-SA-4.0": ["CC-BY-SA-4.0"], "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
    "CC0-1.0": ["CC0-1.0"],
}
_KINDS = {name: kind for name, kind, _ in TEMPLATES}
TEMPLATES += [(name, _KINDS[name], f"SPDX-License-Identifier: {written}") for name, forms in IDENTIFIERS.items() for written in forms]
# Words of a notice that may differ without changing the license.
FILLERS = frozenset("a an and are by dedicated distributed is it library licensed of program project provided "
                    "published released software terms the this to under use v version work".split())
CUE = (r"(?i)licen[sc]e|all rights reserved|public domain|permission is hereby granted|"
       r"redistribution and use|\bCC0\b|\bCC BY")
BLOCK_WORDS = 14


class Notice(NamedTuple):
    start: int
    block: str
    license: str
    kind: str
    saved: int
    changed: list[str]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())


class NoticeFinder:
    """Finds notices in texts; holds one compressor per template."""

    def __init__(self, templates: list[tuple[str, str, str]]):
        self.alone = zstandard.ZstdCompressor(level=9)
        self.templates = [
            (name, kind, _words(text), zstandard.ZstdCompressor(level=9, dict_data=zstandard.ZstdCompressionDict(
                text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for name, kind, text in templates]
        self.cue = re.compile(CUE)

    def blocks(self, text: str):
        """Start and text of the neighbourhood of each cue; cues inside an earlier block don't start another."""
        end = 0
        for cue in self.cue.finditer(text):
            if cue.start() < end:
                continue
            before = [m.start() for m in re.finditer(r"\S+", text[max(end, cue.start() - 40 * BLOCK_WORDS):cue.start()])]
            start = max(end, cue.start() - 40 * BLOCK_WORDS) + (before[-BLOCK_WORDS:] or [0])[0] if before else cue.start()
            rest = [m.end() for _, m in zip(range(BLOCK_WORDS), re.finditer(r"\S+", text[cue.start():cue.start() + 40 * BLOCK_WORDS]))]
            end = cue.start() + rest[-1]
            yield start, text[start:end]

    def judge(self, start: int, block: str) -> list[Notice]:
        """The notices of a block: the templates, best first, whose telling words all stand in it in order, each word for one."""
        data, words = block.encode(), _words(block)
        present = FILLERS.union(words)
        alone = len(self.alone.compress(data))
        ranked = sorted(((alone - len(c.compress(data)), -i) for i, (*_, c) in enumerate(self.templates)), reverse=True)
        found, places = [], set()
        for saved, i in ranked:
            name, kind, expected, _ = self.templates[-i]
            if saved <= 0 or not present.issuperset(expected):
                continue
            match = [m for m in SequenceMatcher(None, expected, words, autojunk=False).get_matching_blocks() if m.size]
            agreed = {m.a + j for m in match for j in range(m.size)}
            changed = [w for j, w in enumerate(expected) if j not in agreed]
            if not match or not FILLERS.issuperset(changed):
                continue
            telling = [m.b + j for m in match for j in range(m.size) if expected[m.a + j] not in FILLERS]
            between = words[telling[0]:telling[-1] + 1]
            # Further telling words in between ("GNU Lesser General ...") make another license.
            if any(w not in FILLERS and telling[0] + j not in telling for j, w in enumerate(between)) or places & set(telling):
                continue
            places.update(telling)
            found.append(Notice(start, block, name, kind, saved, changed))
        return found

    def find(self, text: str | None) -> list[Notice]:
        return [notice for at, block in self.blocks(text or "") for notice in self.judge(at, block)]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Every license notice in every text of ``docs``.

    One row per notice: ``doc_id``, ``start`` (character where its block begins),
    ``block``, ``license``, ``kind``, ``saved_bytes`` (what the template saved)
    and ``changed_words`` (words of the template that the block lacks). Documents
    without a notice, with a null or an empty text have no row; repeated rows
    give repeated rows, and null keys are kept. Nothing is shuffled.
    """
    templates = templates or TEMPLATES

    def scan(batches):
        finder = NoticeFinder(templates)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(i, *n) for i, text in zip(ids, bytes_column(batch, "text")) for n in finder.find(text)]
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)],
                ["doc_id", "start", "block", "license", "kind", "saved_bytes", "changed_words"])

    return docs.where(F.col("text").rlike(CUE)).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, start long, block string, license string, kind string, saved_bytes long, "
              "changed_words array<string>")
