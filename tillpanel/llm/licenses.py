"""Licence notices in texts, by the Dice coefficient of word bigrams.

Texts and templates are normalised to words of letters in lower case; numbers
and punctuation are dropped, so a notice matches in any version and layout.
The version is read from the text afterwards, next to the notice.  Windows of
up to a template's length are compared with it: twice the number of shared
bigrams over the sum of both lengths, repeated ones counted.  A text whose
words share too few bigrams with a template to reach the threshold in a
window of any size isn't compared with it.

Templates are whole licences, the headers that files carry, the lines that
name a licence and titles.  A line must also hold the last two words of its
template, so that "licensed under the" alone names none, and a title must stand
on a line of its own.  Where windows overlap, the one wins that shares the most
bigrams, less those that only the text or only the template has.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillpanel.llm.text import LETTERS, blocks, ngram_hashes, read_documents, word_hashes

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU_HEADERS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
    "Software Foundation, either version 3 of the License, or (at your option) any later version."
)
_CC = {
    "CC BY": "Attribution",
    "CC BY-SA": "Attribution-ShareAlike",
    "CC BY-ND": "Attribution-NoDerivatives",
    "CC BY-NC": "Attribution-NonCommercial",
    "CC BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Public licence notices by their short names: the lines that projects use, file headers and longer passages.
TEMPLATES = {
    "Apache line": "Licensed under the Apache License, Version 2.0.",
    "Apache header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL line": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MIT line": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "CC BY-NC line": "Licensed under CC BY-NC 4.0.",
    "CC BY-SA line": "Licensed under CC BY-SA 4.0.",
    "CC BY line": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "LGPL header": _GNU_HEADERS.format("Lesser General Public License"),
    "AGPL header": _GNU_HEADERS.format("Affero General Public License"),
    "MPL header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Boost header": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)"
    ),
    "BSD header": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "Unlicense header": "This is free and unencumbered software released into the public domain.",
    "CC0 header": (
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty."
    ),
    "EPL header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which "
        "accompanies this distribution"
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
        "any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, "
        "including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "GPL-3": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "AGPL-3": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically "
        "designed to ensure cooperation with the community in the case of network server software."
    ),
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + "3. " + _BSD_NAMES + _BSD_END,
    "BSD-4-Clause": (
        _BSD_START + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the organization. 4. " + _BSD_NAMES + _BSD_END
    ),
    **{
        name: (
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
            f"Creative Commons {title} 4.0 International Public License (\"Public License\")."
        )
        for name, title in _CC.items()
    },
    **{
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in sorted(files("tillpanel.llm").joinpath("license_texts").iterdir(), key=lambda path: path.name)
    },
}

#: What licences are called in lines such as "Licensed under the ...".
NAMES = {
    "Apache line": ("the Apache License", "the Apache Software License", "Apache"),
    "MIT line": ("the MIT License", "the MIT", "MIT"),
    "ISC line": ("the ISC License", "ISC"),
    "BSD line": ("the BSD License", "the BSD 3-Clause License", "the New BSD License", "the Modified BSD License", "the Simplified BSD License", "BSD"),
    "GPL line": ("the GNU General Public License", "the GNU GPL", "the GPL", "GPL", "the GPLv", "GPLv"),
    "LGPL line": ("the GNU Lesser General Public License", "the GNU Library General Public License", "the GNU LGPL", "the LGPL", "LGPL", "the LGPLv", "LGPLv"),
    "AGPL line": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL", "AGPL", "the AGPLv", "AGPLv"),
    "MPL line": ("the Mozilla Public License", "the MPL", "MPL"),
    "Boost line": ("the Boost Software License", "the Boost License"),
    "Unlicense line": ("the Unlicense", "Unlicense"),
    "EPL line": ("the Eclipse Public License", "the EPL", "EPL"),
    "Zlib line": ("the zlib License", "the zlib/libpng License", "zlib"),
    "Artistic line": ("the Artistic License",),
    "CC0 line": ("CC0", "the CC0 License", "Creative Commons Zero", "the Creative Commons CC0 Universal"),
    **{
        f"{name} line": (name, f"the {name} License", *[f"{a} Creative Commons {title}{b}" for a in ("a", "the") for b in ("", " International License")])
        for name, title in _CC.items()
    },
}
#: What licences are called in the tags of source files, without versions.
TAGS = {
    **{f"{name} line": name for name in ("Apache", "MIT", "ISC", "GPL", "LGPL", "AGPL", "MPL", "Unlicense", "EPL", "Zlib", "Artistic", "CC0", *_CC)},
    "BSD line": "BSD-Clause",
    "Boost line": "BSL",
}
LINES = [(label, f"{start} {name}") for label, names in NAMES.items() for name in names for start in ("licensed under", "released under", "terms of")]
LINES += [(label, f"{start} {tag}") for label, tag in TAGS.items() for start in ("SPDX-License-Identifier:", "License:")]
LINES += [(label, f"is {tag} licensed") for label, tag in TAGS.items()]
TITLES = [(label, name.removeprefix("the ")) for label, names in NAMES.items() for name in names if name.endswith("License")]

_NUMBER = rb"(\d{1,2}(?:\.\d+)*(?:-clause)?)(?![\w.]*\d)"
_STATED = re.compile(rb"v(?:ersion|\.)?\s*" + _NUMBER, re.IGNORECASE)
_BARE = re.compile(rb"(?<![\w.])" + _NUMBER, re.IGNORECASE)
_NEXT = re.compile(rb"[\s,(]*v(?:ersion|\.)?\s*" + _NUMBER + rb"|[ ,-]{0,2}" + _NUMBER, re.IGNORECASE)
_REST_OF_TITLE = re.compile(rb"(?:[^a-z\n]|version|v(?=[\d.]))*(?:\n|$)", re.IGNORECASE)


def bigrams(text: str) -> np.ndarray:
    """The hashed word bigrams of one text, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    words, first = word_hashes(data, np.array([0, len(data)]), LETTERS)
    return ngram_hashes(words, first, 2)[0]


def windows(found: np.ndarray, template: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, shared bigrams) of the windows of ``found`` to compare with ``template``.

    One begins at each bigram that the template has, and ends with the last such
    bigram within the template's length.  A bigram is shared as often as both
    sides have it.
    """
    kinds, counts = np.unique(template, return_counts=True)
    kind = np.minimum(np.searchsorted(kinds, found), len(kinds) - 1)
    at = np.flatnonzero(kinds[kind] == found)
    order = np.argsort(kind[at], kind="stable")
    ranked = kind[at][order]
    back = np.arange(len(at)) - counts[ranked]
    before = np.empty(len(at), np.int64)
    before[order] = np.where(back >= np.searchsorted(ranked, ranked), order[np.maximum(back, 0)], -1)
    first = np.maximum(before + 1, np.searchsorted(at, at - len(template) + 1))
    shared = np.cumsum(np.bincount(first, minlength=len(at)) - np.append(0, np.ones(len(at), np.int64))[: len(at)])
    return at, at[np.searchsorted(at, at + len(template)) - 1] + 1, shared


def _version(text: bytes, begin: int, end: int, short: bool) -> str | None:
    """The version that a notice states, within it or right after it."""
    inside = text[begin:end]
    found = _STATED.search(inside) or (short and _BARE.search(inside)) or _NEXT.match(text, end)
    return next(x for x in found.groups() if x).decode() if found else None


def _notices(data: bytes, own: np.ndarray, near: list[tuple[str, np.ndarray, str]], least: float) -> Iterator[tuple]:
    """(name, version, dice, first word, number of words) of the notices in one text."""
    found = []
    for k, (_, template, form) in enumerate(near):
        begin, end, shared = windows(own, template)
        sizes = end - begin + len(template)
        good = 2 * shared >= least * sizes
        if form != "text":
            last = np.flatnonzero(own == template[-1])
            good &= np.searchsorted(last, begin) < np.searchsorted(last, end)
        found.append(np.stack([sizes - 3 * shared, -2 * shared / sizes, begin, end, np.full(len(begin), k)])[:, good])
    ranked = np.concatenate(found, axis=1)
    if not ranked.size:
        return
    letters = np.concatenate([[0], LETTERS[np.frombuffer(data, np.uint8)], [0]])
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    taken = np.zeros(len(own), bool)
    for _, dice, begin, end, k in ranked[:, np.lexsort(ranked[2::-1])].T.tolist():
        begin, end = int(begin), int(end)
        if taken[begin:end].any():
            continue
        name, _, form = near[int(k)]
        start, stop = int(edges[2 * begin]), int(edges[2 * end + 1])
        if form == "title":
            line = data[data.rfind(b"\n", 0, start) + 1 : start]
            if LETTERS[np.frombuffer(line, np.uint8)].any() or not _REST_OF_TITLE.match(data, stop):
                continue
        taken[begin:end] = True
        yield name, _version(data, start, stop, form != "text"), -dice, begin, end - begin + 1


def _scan(templates: list[tuple[str, np.ndarray, str]], least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    different = [np.unique(found) for _, found, _ in templates]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *different]))
    member = np.zeros((len(known), len(templates)), bool)
    for k, found in enumerate(different):
        member[np.searchsorted(known, found), k] = True
    copies = np.array([len(found) - len(own) for (_, found, _), own in zip(templates, different, strict=True)])
    needed = np.array([len(found) * least / (2 - least) for _, found, _ in templates]) - copies

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, data, offsets in blocks(batch["text"]):
                words, first = word_hashes(data, offsets, LETTERS)
                pairs, at = ngram_hashes(words, first, 2)
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                hits = np.flatnonzero(known[place] == pairs) if len(known) else place[:0]
                text = np.searchsorted(at, hits, "right") - 1
                ids, start = np.unique(text, return_index=True)
                for i, own in zip(ids.tolist(), np.split(hits, start[1:]), strict=False):
                    shared = np.count_nonzero(member[np.unique(place[own])], axis=0)
                    if near := [templates[k] for k in np.flatnonzero(shared >= needed).tolist()]:
                        found = list(_notices(data[offsets[i] : offsets[i + 1]].tobytes(), pairs[at[i] : at[i + 1]], near, least))
                        rows += [row + i] * len(found)
                        out += found
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                names=["doc_id", "license", "version", "dice", "first_word", "n_words"],
            )

    return scan


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """One row for each licence notice in each row of ``docs``, every place included.

    ``version`` is the one stated in the notice or right after it, or null.
    ``dice`` is the likeness of the notice, which begins at word ``first_word``
    of the normalised text and has ``n_words`` words.  Null, empty and one-word
    texts hold none, and templates of fewer than two words are never found.  An
    empty table gives an empty result, repeated rows are reported as often as
    they occur, and other columns are ignored.
    """
    texts = [(name, text, "text") for name, text in (TEMPLATES if templates is None else templates).items()]
    if templates is None:
        texts = [(name, text, "line" if name.endswith(" line") else "text") for name, text, _ in texts]
        texts += [(*line, "line") for line in LINES] + [(*title, "title") for title in TITLES]
    hashed = [(name, bigrams(text), form) for name, text, form in texts]
    hashed = [x for x in hashed if len(x[1])]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, license string, version string, dice double, first_word long, n_words long"
    return docs.select("doc_id", "text").mapInArrow(_scan(hashed, least), schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return license_notices(read_documents(spark, folder))
