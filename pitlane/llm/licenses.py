"""License scans: winnowed fingerprints find candidates, banded alignment confirms them.

Each license template is cut into word shingles, and winnowing keeps a few of
their hashes for an inverted index. A document's shingles that are in the
index propose a template and a place; aligning the template with the words
there gives the share of it that matched and the exact span. Names and version
numbers must be those of the template, so similar licenses aren't mixed up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.text_blocks import ALPHANUMERIC, Texts, measure_rows, texts_of, words_of

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version"
)
_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices, headers and grants by which texts state their license; a license may have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL", "Released under the GPL License"),
    *((f"{short}-{v}.0", f"This work is licensed under the GNU {name}, version {v}")
      for short, name in _GNU.items() for v in (2, 3) if (short, v) != ("AGPL", 2)),
    *((f"{short}-{v}.0", _GNU_HEADER.format(name, v)) for short, name in _GNU.items() for v in (2, 3) if (short, v) != ("AGPL", 2)),
    ("LGPL-2.1", _GNU_HEADER.format(_GNU["LGPL"], "2.1")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License")
      for code, name in _CREATIVE_COMMONS.items()),
    ("All-rights-reserved", "All rights reserved"),
)

#: Words that tell one license from another: a notice must have the same ones as the text it matches.
TELLING_WORDS = (
    "apache mit isc bsd gpl lgpl agpl general lesser affero mozilla eclipse cc by sa nc nd creative attribution sharealike "
    "noncommercial noderivatives 0 1 2 3 4"
)

SHINGLE_WORDS = 2
#: One fingerprint is kept of each so many shingles in a row.
WINNOW_WINDOW = 2
#: Words that may be added or missing before the alignment loses its way: a third of a notice, but at most these.
BAND = 6
MIN_COVERAGE = 0.8

_ONE = 1 << 40


@dataclass
class TemplateIndex:
    """Word hashes of the templates, and their winnowed fingerprints in hash order."""

    names: list[str]
    words: list[np.ndarray]
    fingerprints: np.ndarray
    template: np.ndarray
    position: np.ndarray
    telling: np.ndarray


def build_index(notices: Sequence[tuple[str, str]]) -> TemplateIndex:
    """Keep the smallest hash of every window of shingles; a short template keeps at least one."""
    hashed = lambda texts: words_of(texts_of(pa.array(texts, pa.string())), ALPHANUMERIC, lower=True)
    words = hashed([text for _, text in notices])
    start, hashes = words.windows(SHINGLE_WORDS)
    kept = set()
    for t in range(len(notices)):
        own = np.flatnonzero(words.text[start] == t)
        for k in range(max(1, len(own) - WINNOW_WINDOW + 1) if len(own) else 0):
            window = own[k : k + WINNOW_WINDOW]
            kept.add(int(window[np.argmin(hashes[window])]))
    chosen = np.array(sorted(kept, key=lambda i: int(hashes[i])), np.int64)
    template = words.text[start[chosen]]
    return TemplateIndex(
        [name for name, _ in notices],
        [words.hashes[words.first[t] : words.first[t + 1]] for t in range(len(notices))],
        hashes[chosen], template, start[chosen] - words.first[template], np.unique(hashed([TELLING_WORDS]).hashes),
    )


def align(template: np.ndarray, words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Longest common subsequence of a template with the words near each place ``at``.

    Only words in a band around the diagonal and in [low, high) count.
    Returns the number of matched words and the place of the first.
    """
    band = min(BAND, len(template) // 3)
    width = 2 * band + 1
    place = at[:, None] + np.arange(-band, band + 1)
    # Matched words in the upper bits, the first word's place in the lower ones.
    best = np.zeros((len(at), width + 1), np.int64)
    for i, wanted in enumerate(template):
        j = place + i
        inside = (j >= low[:, None]) & (j < high[:, None])
        same = inside & (words[np.where(inside, j, 0)] == wanted)
        before = best[:, :width]
        matched = np.where(before >= _ONE, before + _ONE, _ONE + j)
        above = best[:, 1:]
        row = np.maximum.accumulate(np.maximum(above, np.where(same, matched, 0)), axis=1)
        best = np.append(row, row[:, -1:], axis=1)
    result = best[:, width]
    return result // _ONE, result % _ONE


def scan_block(texts: Texts, index: TemplateIndex) -> list[tuple[int, str, float, int, int]]:
    """Matches (text, license, coverage, first byte, end byte) in a block of texts."""
    words = words_of(texts, ALPHANUMERIC, lower=True)
    start, hashes = words.windows(SHINGLE_WORDS)
    lowest = np.searchsorted(index.fingerprints, hashes, side="left")
    count = np.searchsorted(index.fingerprints, hashes, side="right") - lowest
    hit = np.repeat(np.arange(len(start)), count)
    entry = np.repeat(lowest, count) + np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
    template, at = index.template[entry], start[hit] - index.position[entry]
    found = []
    telling = np.isin(words.hashes, index.telling)
    for t in np.unique(template):
        wanted = index.words[t]
        own = set(wanted[np.isin(wanted, index.telling)].tolist())
        text, place = np.unique(np.stack([words.text[start[hit[template == t]]], at[template == t]], 1), axis=0).T
        matched, first = align(wanted, words.hashes, place, words.first[text], words.first[text + 1])
        good = matched >= MIN_COVERAGE * len(wanted)
        for x, n, f in zip(text[good], matched[good], first[good], strict=True):
            end = int(f) + _span(wanted, words.hashes, f)
            if set(words.hashes[f:end][telling[f:end]].tolist()) == own:
                found.append((int(x), -int(n) / len(wanted), -int(n), int(f), end, t))
    return _without_overlap(found, index, words)


def _span(wanted: np.ndarray, hashes: np.ndarray, first: int) -> int:
    """Words from the first matched one to the last place where the template's remaining words match."""
    k, length = 0, 1
    for ahead, own in enumerate(hashes[first : first + len(wanted) + BAND]):
        left = np.flatnonzero(wanted[k : k + BAND + 1] == own)
        if len(left):
            k, length = k + int(left[0]) + 1, ahead + 1
    return length


def _without_overlap(found: list[tuple], index: TemplateIndex, words) -> list[tuple[int, str, float, int, int]]:
    """Of overlapping matches, the one with the best coverage, then the longest."""
    taken = np.zeros(len(words), bool)
    out = []
    for text, coverage, _, first, end, t in sorted(found):
        if not taken[first:end].any():
            taken[first:end] = True
            place = int(words.start[first]), int(words.end[end - 1])
            out.append((text, index.names[t], -coverage, *place))
    return sorted(out, key=lambda m: (m[0], m[3]))


MATCHES = "matches array<struct<license: string, coverage: double, start: int, end: int>>"


def scan_licenses(docs: DataFrame, text: str = "text", notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Every document as ``row`` with the license notices found in its whole text.

    ``found.matches`` has the license's name, the share of its notice matched in
    order, and the span in characters from 0. At least four fifths of a notice
    must match, and the words that tell licenses apart must be the same. Null and empty texts have no matches. Rows stay where they are.
    """
    index = build_index(notices)

    def run(texts: Texts) -> list[pa.Array]:
        matches = scan_block(texts, index)
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, name, coverage, start, end in matches:
            base = texts.bounds[i]
            before, inside = texts.data[base:start], texts.data[start:end]
            at = int(np.count_nonzero((before & 0xC0) != 0x80))
            to = at + int(np.count_nonzero((inside & 0xC0) != 0x80))
            rows[i].append({"license": name, "coverage": coverage, "start": at, "end": to})
        fields = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]
        return [pa.array(rows, pa.list_(pa.struct(fields)))]

    return measure_rows(docs, text, "found", MATCHES, run)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in every document, with the share matched and its place."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select(F.col("row.doc_id").alias("doc_id"), F.inline("found.matches"))
