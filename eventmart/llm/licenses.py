"""Finding license notices in documents by patience alignment with known wordings.

Words that occur once in both the template and the passage are anchors. The longest
run of anchors in the same order in both is kept, and the gaps between them are
aligned again in the same way. The share of the template's words that find a
counterpart is its coverage, so notices are found with names filled in, words changed
or lines broken differently. Words that tell related licenses apart, such as the name,
the version, "lesser" or "NC", must be the same in both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventmart.llm.batches import with_text_columns

WORD = re.compile(r"[^\W_]+")

# Names that short notices give a license. Versions are words of the name.
NAMES = {
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL 1.2"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
# The GNU licenses, by the word before "General", with the versions there are of each and their dates.
GNU = [
    ("GPL", "", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Lesser", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("LGPL", "Library", {"2": "June 1991"}),
    ("AGPL", "Affero", {"3": "19 November 2007"}),
]
# What Creative Commons licenses ask for besides the name, and their versions.
TERMS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
OPENINGS = ["Licensed under {}", "This work is licensed under the {}", "Released under the {}", "Released under the terms of the {}"]
# Before names so short that every word has to be there; a longer name would be found without it, where a text just mentions it.
LABEL, LABELLED_WORDS = "License: {}", 3
# How metadata name a license by its identifier. "License: MIT" alone is not looked for, since "mit" is also a German word.
IDENTIFIED = "SPDX-License-Identifier: {}"

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission. "
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
    "is furnished to do so"
)
# Longer wordings. Where a relative only adds to one, what follows the addition is part of it.
WORDINGS = [
    ("MIT", _MIT + ", subject to the following conditions:"),
    ("MIT-0", _MIT + ". The Software is provided \"as is\", without warranty of any kind"),
    # Where a text has only the sentence that all of these begin with, it does not say which.
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met:"),
    ("BSD-2-Clause", _BSD + "This software is provided by the copyright holders and contributors \"as is\""),
    ("BSD-3-Clause", _BSD + _BSD_NAMES),
    ("BSD-4-Clause", _BSD + "All advertising materials mentioning features or use of this software must display the following "
     "acknowledgement: This product includes software developed by the organization. " + _BSD_NAMES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
     "The software is provided \"as is\""),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit "
     "the Software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
     "redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # Headings of whole license texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
]


def _templates() -> list[tuple[str, str]]:
    """Wordings of notices with the license identifier of each."""
    out = list(WORDINGS)
    named = [(key, name) for key, names in NAMES.items() for name in names]
    for short, word, versions in GNU:
        for v, date in versions.items():
            key = f"{short}-{v if '.' in v else v + '.0'}"
            full = f"GNU {word} General Public License"
            named += [(key, f"{full}, version {v}"), (key, f"{full} v{v}"), (key, f"{short} version {v}"), (key, f"{short} {v}"), (key, f"{short}v{v}")]
            out.append((key, f"{full} Version {v}, {date} Copyright {date[-4:]} Free Software Foundation"))
            out.append((key, f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by the Free Software "
                        f"Foundation, either version {v} of the License, or (at your option) any later version."))
            out.append((key, f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} version {v} "
                        "as published by the Free Software Foundation"))
    for kind in COMMONS:
        terms = "-".join(["Attribution", *(TERMS[t] for t in kind.split("-")[1:])])
        for v in COMMONS_VERSIONS:
            key = f"CC-{kind}-{v}"
            named += [(key, f"CC {kind} {v}"), (key, f"Creative Commons {terms} {v}")]
            out.append((key, f"This work is licensed under a Creative Commons {terms} {v} International License."))
    identifiers = sorted({key for key, _ in out + named if " " not in key})
    out += [(key, IDENTIFIED.format(key)) for key in identifiers]
    named += [(key, key) for key in identifiers if "-" in key and key != "MIT-0"]
    out += [(key, LABEL.format(name)) for key, name in named if len(WORD.findall(name)) <= LABELLED_WORDS]
    return out + [(key, opening.format(name)) for key, name in named for opening in OPENINGS]


TEMPLATES = _templates()
# Words of which every template has one; passages are looked for around them.
CUES = frozenset(("license", "licensed", "released", "permission", "redistribution", "redistribute", "unencumbered", "terms", "subject"))
CUE_PATTERN = re.compile(r"licen[cs]e|permission|redistribut|unencumbered|released|terms|subject", re.I)
# Other forms of words, also of the parts of "non-commercial", "share alike" and "no derivatives".
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "noncommercial": "nc", "commercial": "nc", "sharealike": "sa", "alike": "sa",
    "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivative": "nd", "derivs": "nd",
}
# Words that tell related licenses apart: names and terms where a notice names its license, conditions where it does not.
TELLING_NAMES = frozenset(
    "mit apache mozilla mpl eclipse epl gnu gpl lgpl agpl lesser affero boost isc bsd zlib artistic cddl european eupl unlicense wtfpl cc cc0 "
    "commons zero nc nd sa simplified new modified clause".split()
)
TELLING_CONDITIONS = frozenset(("subject", "endorse", "advertising"))
VERSION = re.compile(r"([al]?gpl)?v?([1-9])")
MIN_COVERAGE = 0.8

FOUND = T.StructType(
    [
        T.StructField("license", T.StringType()),
        T.StructField("first_word", T.IntegerType()),
        T.StructField("end_word", T.IntegerType()),
        T.StructField("coverage", T.DoubleType()),
    ]
)
LICENSE_FIELDS = T.StructType(
    [T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()), T.StructField("notices", T.ArrayType(FOUND))]
)


def _increasing(values: Sequence[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    ends: list[int] = []
    places: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(ends, v)
        ends[k : k + 1] = [v]
        places[k : k + 1] = [i]
        before[i] = places[k - 1] if k else -1
    out, i = [], places[-1] if places else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience_align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words in ``a`` and ``b``, in order in both."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        anchors = [shared[k] for k in _increasing([j for _, j in shared])]
        out += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k - i > 1 and m - j > 1]
    return sorted(out)


def _words(text: str) -> list[str]:
    return [SPELLINGS.get(w, w) for w in WORD.findall(text.lower())]


def telling_words(words: Sequence[str], named: bool) -> tuple[str, ...]:
    """What in ``words`` tells related licenses apart, in order.

    Versions do so only where a license is ``named``, not in lists of conditions; "2" and "v2.0" are the same.
    """
    if not named:
        return tuple(w for w in words if w in TELLING_CONDITIONS)
    out: list[str] = []
    for i, w in enumerate(words):
        if w in TELLING_NAMES or (w == "library" and words[i + 1 : i + 2] == ["general"]):
            out.append(w)
        elif version := VERSION.fullmatch(w):
            out += filter(None, version.groups())
    return tuple(out)


@dataclass(frozen=True)
class Template:
    """Words of a notice, the places of its cue words, and the words that a text must share exactly."""

    license: str
    words: list[str]
    cues: list[int]
    named: bool
    telling: tuple[str, ...]


def _template(name: str, text: str) -> Template:
    words = _words(text)
    named = not TELLING_NAMES.isdisjoint(words) and "permission" not in words
    return Template(name, words, [k for k, w in enumerate(words) if w in CUES], named, telling_words(words, named))


_SPLIT = [_template(name, text) for name, text in TEMPLATES]


def find_licenses(text: str, min_coverage: float = MIN_COVERAGE) -> list[dict]:
    """Notices in ``text`` that cover at least ``min_coverage`` of a template, in order and not overlapping.

    Of overlapping finds, the one with the most words found, less those missing, stays; then the one with the highest coverage.
    """
    if not CUE_PATTERN.search(text):
        return []
    words = _words(text)
    cues: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        if w in CUES:
            cues.setdefault(w, []).append(i)
    held = {named: set(telling_words(words, named)) for named in (False, True)}
    finds = []
    for t in _SPLIT:
        if not held[t.named].issuperset(t.telling):
            continue
        size = len(t.words)
        slack = 1 + size // 8
        for begin in sorted({i - k for k in t.cues for i in cues.get(t.words[k], ())}):
            start = max(0, begin - slack)
            passage = words[start : max(0, begin + size + slack)]
            near = set(passage)
            if sum(w in near for w in t.words) < min_coverage * size:
                continue
            pairs = patience_align(t.words, passage)
            coverage = len(pairs) / size
            if coverage >= min_coverage and telling_words(passage[pairs[0][1] : pairs[-1][1] + 1], t.named) == t.telling:
                finds.append((2 * len(pairs) - size, coverage, -start, t.license, start + pairs[0][1], start + pairs[-1][1] + 1))
    chosen: list[dict] = []
    for _, coverage, _, name, a, b in sorted(finds, reverse=True):
        if all(b <= c["first_word"] or a >= c["end_word"] for c in chosen):
            chosen.append({"license": name, "first_word": a, "end_word": b, "coverage": coverage})
    return sorted(chosen, key=lambda c: c["first_word"])


def scan_licenses(docs: DataFrame, min_coverage: float = MIN_COVERAGE, keep=None) -> DataFrame:
    """Add each document's best-covered ``license``, its ``coverage`` and all ``notices``.

    Without a notice, as in NULL and empty texts, these are NULL, 0 and an empty list.
    """

    def compute(texts: list[str]) -> dict:
        notices = [find_licenses(text, min_coverage) for text in texts]
        best = [max(found, key=lambda f: f["coverage"], default=None) for found in notices]
        return {
            "license": [f and f["license"] for f in best],
            "coverage": [f["coverage"] if f else 0.0 for f in best],
            "notices": notices,
        }

    return with_text_columns(docs, compute, LICENSE_FIELDS, keep)
