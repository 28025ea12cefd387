"""Find licence notices: winnowed fingerprints pick candidates, a banded alignment confirms them.

Each known notice is cut into three-word fingerprints, of which winnowing keeps
one in every few; an inverted index maps each to the notices and word positions
it comes from.  Every three-word window of a document is looked up there.  A hit
fixes where the notice would lie, and a banded edit alignment of the words
around it tells how much of the notice is there and where it begins and ends.
Words that tell licences apart (versions, Lesser, NoDerivatives and so on) must agree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexagone.llm.hashing import row_of_words, slices, text_bytes, window_hashes, word_bounds, word_hashes

def _gnu(kind: str, version: str, dated: str, work: str = "program", mark: str = ";") -> list[str]:
    """A short notice, the standard header and the title of the full text of a GNU licence."""
    return [
        f"This work is licensed under the GNU {kind}General Public License, version {version}.",
        f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind}"
        f"General Public License as published by the Free Software Foundation{mark.replace(':', ',')} either version "
        f"{version} of the License, or (at your option) any later version.",
        f"GNU {kind}General Public License Version {version}, {dated}",
    ]


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.",
            f"This work is licensed under a Creative Commons {long} 4.0 International License.",
            f"Creative Commons {long} 4.0 International Public License"]


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:")
_BSD_CONDITIONS = (
    f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

NOTICES = {
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007", mark=":"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", f"{_BSD_CONDITIONS} {_AS_IS}"],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        _BSD,
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. " + _AS_IS,
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["Licensed under CC0 1.0.", "Creative Commons Legal Code CC0 1.0 Universal",
                "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "GPL-2.0": _gnu("", "2", "June 1991"),
    "GPL-3.0": _gnu("", "3", "29 June 2007", mark=":"),
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999", work="library"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007", mark=":"),
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"],
}
"""Usual wording of licence notices, by SPDX identifier; full texts by their title or conditions."""

TELLING = re.compile(
    r"\b(?:(lesser|library(?= general)|affero|apache|mozilla|mit|isc|bsd|cc0)\b|(nc\b|noncommercial)|(nd\b|noderiv)"
    r"|(sa\b|sharealike)|(?:version|v\.?)\s*([0-9]+(?:\.[0-9]+)?)|([0-9]+\.[0-9]+)|([0-9])-clause)")

SHINGLE = 3
WINNOW = 2
BAND = 3
LEAST_COVERAGE = 0.8

FOUND_DDL = ("doc_id long, license string, coverage double, start long, end long, first_word long, last_word long")


def _words(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), fold_case=True)[0]


def telling_words(text: str) -> set[tuple[int, str]]:
    """What in a notice tells its licence from others: names, Creative Commons terms and versions (2.0 read as 2)."""
    found = set()
    for match in TELLING.finditer(" ".join(text.lower().split())):
        kind = match.lastindex
        value = "" if kind in (2, 3, 4) else match[kind].removesuffix(".0")
        found.add((min(kind, 5), value))
    return found


def winnow(hashes: np.ndarray, window: int = WINNOW) -> list[int]:
    """Positions of the smallest hash of every ``window`` neighbours (the last of equal ones)."""
    if len(hashes) <= window:
        return [int(np.argmin(hashes))] if len(hashes) else []
    return sorted({i + window - 1 - int(np.argmin(hashes[i : i + window][::-1])) for i in range(len(hashes) - window + 1)})


def build_index(notices: dict[str, list[str]]) -> tuple[
        list[tuple[str, np.ndarray, set]], dict[int, list[tuple[int, int]]]]:
    """The notices as word hashes with their telling words, and fingerprint -> (notice, word position)."""
    templates = [(name, _words(text), telling_words(text)) for name, texts in notices.items() for text in texts]
    index = defaultdict(list)
    for number, (_, words, _) in enumerate(templates):
        prints = window_hashes(words, SHINGLE)
        for at in winnow(prints):
            index[int(prints[at])].append((number, at))
    return templates, dict(index)


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``template`` matched in order within ``band`` of a diagonal; first and last matched word."""
    best: dict[int, tuple[int, int, int]] = {}
    for i, wanted in enumerate(template):
        row = {}
        for j in range(max(0, i + diagonal - band), min(len(words), i + diagonal + band + 1)):
            options = [best.get(j, (0, 0, -1)), row.get(j - 1, (0, 0, -1))]
            if words[j] == wanted:
                n, start, _ = best.get(j - 1, (0, 0, -1))
                options.append((n + 1, -j if n == 0 else start, j))
            row[j] = max(options, key=lambda x: (x[0], x[1], -x[2]))
        best = {**{j: v for j, v in best.items() if j >= i + diagonal - band}, **row}
    n, start, last = max(best.values(), key=lambda x: (x[0], x[1], -x[2]), default=(0, 0, -1))
    return n, -start, last


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES,
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per notice found in a whole text, with its coverage and span.

    ``start`` and ``end`` count code points, ``first_word`` and ``last_word``
    words.  Of overlapping finds the one with most words of its notice, then the best
    covered, stays.  Case is ignored.  NULL and empty texts have no notices; equal rows are scanned each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, index = build_index(notices)
        prints = np.array(sorted(index), np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                words, firsts = word_hashes(part["text"], fold_case=True)
                windows = window_hashes(words, SHINGLE)
                at = np.minimum(np.searchsorted(prints, windows), len(prints) - 1)
                hits = np.flatnonzero(prints[at] == windows)
                row = row_of_words(firsts)
                hits = hits[row[hits] == row[hits + SHINGLE - 1]]
                if not len(hits):
                    continue
                data, rows = text_bytes(part["text"])
                starts, ends = word_bounds(data, rows)
                places = sorted({(int(row[h]), number, int(h) - offset) for h in hits
                                 for number, offset in index[int(windows[h])]})
                found = defaultdict(set)
                for doc, number, place in places:
                    name, template, telling = templates[number]
                    low, high = max(firsts[doc], place - BAND), min(firsts[doc + 1], place + len(template) + BAND)
                    n, first, last = align(template, words[low:high], place - int(low))
                    if n < least_coverage * len(template):
                        continue
                    first, last = int(low) + first, int(low) + last
                    # Changed words at either end of the notice lie outside the matched words.
                    begin = max(int(firsts[doc]), first - int(np.flatnonzero(template == words[first])[0]))
                    end = min(int(firsts[doc + 1]) - 1,
                              last + len(template) - 1 - int(np.flatnonzero(template == words[last])[-1]))
                    if telling_words(data[starts[begin] : ends[end]].tobytes().decode()) == telling:
                        found[doc].add((-n, -n / len(template), first, last, name))
                out = []
                for doc, spans in found.items():
                    taken: list[tuple] = []
                    for span in sorted(spans):
                        if all(span[3] < x[2] or span[2] > x[3] for x in taken):
                            taken.append(span)
                    begin = rows[doc]
                    for _, coverage, first, last, name in sorted(taken, key=lambda x: x[2]):
                        start = len(data[begin : starts[first]].tobytes().decode())
                        length = len(data[starts[first] : ends[last]].tobytes().decode())
                        out.append((part["doc_id"][doc].as_py(), name, -coverage, start, start + length,
                                    first - int(firsts[doc]), last - int(firsts[doc])))
                if out:
                    yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, x)) for x in out], FOUND)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, FOUND_DDL)


FOUND = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()),
                   ("end", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
