"""License notices in documents, found by patience alignment with templates.

Wherever a text has a telling word of a template, the words around it are aligned with the
template: words that occur once in both are anchors, the longest run of anchors in the same
order in both is kept, and the gaps between them are aligned in the same way. The share
of the template's words that are matched is its coverage. Words that tell related licenses
apart, and version numbers, must agree exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission",
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
    "is furnished to do so"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: Licenses by the names that notices call them.
_NAMES = {
    "Apache-1.1": ("Apache License, Version 1.1",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "EPL-1.0": ("Eclipse Public License, version 1.0",),
    "EPL-2.0": ("Eclipse Public License, version 2.0",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
}
_GNU = {"GPL": ("General", "1.0 2.0 3.0"), "LGPL": ("Lesser General", "2.1 3.0"), "AGPL": ("Affero General", "3.0")}
_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}
_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _templates() -> dict[str, tuple[str, ...]]:
    found = {
        "MIT": [f"{_MIT}, subject to the following conditions"],
        "MIT-0": [_MIT],
        "ISC": [f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies"],
        "0BSD": [_ISC],
        "BSD": [_BSD[0]],
        "BSD-2-Clause": [" ".join(_BSD[:2])],
        "BSD-3-Clause": [" ".join((*_BSD[:2], _BSD[3]))],
        "BSD-4-Clause": [" ".join(_BSD)],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
        "CC0-1.0": [
            "Licensed under CC0 1.0", "Released under CC0 1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        ],
        "Unlicense": ["This is free and unencumbered software released into the public domain"],
    }

    def add(license_: str, *texts: str) -> None:
        found.setdefault(license_, []).extend(texts)

    def named(license_: str, name: str) -> None:
        add(license_, *(f"{start} the {name}" for start in ("Licensed under", "Released under", "This work is licensed under")))

    for license_, names in _NAMES.items():
        for name in names:
            named(license_, name)
    for family, (kind, versions) in _GNU.items():
        name = f"GNU {kind} Public License"
        published = "as published by the Free Software Foundation"
        named(family, name)
        add(family, f"under the terms of the {name} {published}")
        for version in versions.split():
            named(f"{family}-{version}", f"{name}, version {version}")
            add(f"{family}-{version}", f"under the terms of the {name} {published}, either version {version} of the License", f"under the terms of the {name} version {version} {published}")
    add("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License")
    for code, names in _COMMONS.items():
        add(f"CC-{code}", f"Licensed under CC {code}", *(f"This work is licensed under a Creative Commons {name} License" for name in names))
        for version, scope in _COMMONS_VERSIONS.items():
            add(f"CC-{code}-{version}", f"Licensed under CC {code} {version}", *(f"This work is licensed under a Creative Commons {name} {version} {scope} License" for name in names))
    return {license_: tuple(texts) for license_, texts in found.items()}


#: Notices by which documents name their license, and short licenses in full. A family's
#: name, such as GPL, stands for notices that don't say which of its licenses is meant.
TEMPLATES = _templates()
#: Words that tell related licenses apart.
TELLING_APART = frozenset(
    "affero alike apache artistic boost bsd cc0 commercial documentation eclipse lesser library mozilla nc nd noncommercial noderivatives noderivs sa share sharealike".split()
)
COVERAGE = 0.9
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"^v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*$")
#: Words too frequent in any English text to point to a notice.
_PLAIN = frozenset("a above all and any any appear are as by do either fee following for free in is met no of or sell that the this to under use with without work".split())


def _normal(word: str) -> str:
    """A word in lower case; versions such as v3, 3 and 3.0 are the same."""
    word = word.lower()
    return _VERSION.sub(r"\1", word) if word[-1].isdigit() else word


def words_of(text: str) -> list[str]:
    return [_normal(w) for w in _WORD.findall(text)]


def _exact(words: Sequence[str], versions: bool) -> list[str]:
    """The words that a notice and its template must share, with or without version numbers."""
    return [w for w in words if w in TELLING_APART or versions and w[0].isdigit()]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which a and b have the same word, ascending in both."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in place]
        anchors = _ascending(anchors)
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, n) for (i, j), (k, n) in zip(edges, edges[1:])]
    return sorted(pairs)


def _ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, ascending in the first place, that ascends in the second."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        before.append(last[k - 1] if k else -1)
        ends[k : k + 1] = [j]
        last[k : k + 1] = [n]
    found, n = [], last[-1] if last else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


class NoticeFinder:
    """Finds notices of at least `coverage` of a template's words."""

    def __init__(self, templates: Mapping[str, Sequence[str]] = TEMPLATES, coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        self.versions = [any(w[0].isdigit() for w in words) for _, words in self.templates]
        self.exact = [_exact(words, v) for (_, words), v in zip(self.templates, self.versions)]
        # A notice may lack some words, but not all of so many: any notice has one of them.
        self.telling: dict[str, list[tuple[int, int]]] = {}
        for t, (_, words) in enumerate(self.templates):
            missing = int((1 - coverage) * len(words) + 1e-9)
            order = sorted(range(len(words)), key=lambda i: (words[i] in _PLAIN, -len(words[i]), i))
            for i in order[: missing + 1]:
                self.telling.setdefault(words[i], []).append((t, i))

    def pattern(self) -> str:
        """A regular expression that every text with a notice matches."""
        return "(?iu)(?:" + "|".join(re.escape(w) for w in sorted(self.telling)) + ")"

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """License, coverage, start and end (in characters) of each notice, in text order.

        Where notices overlap, the one with most words matched counts.
        """
        spans = [m.span() for m in _WORD.finditer(text or "")]
        words = [_normal(text[a:b]) for a, b in spans]
        found = set()
        for at, word in enumerate(words):
            for t, i in self.telling.get(word, ()):
                name, template = self.templates[t]
                slack = len(template) // 5 + 1
                low, high = max(0, at - i - slack), at - i + len(template) + slack
                near = words[low:high]
                if not set(self.exact[t]).issubset(near):
                    continue
                pairs = align(near, template)
                share = len(pairs) / len(template)
                if share >= self.coverage and _exact(near[pairs[0][0] : pairs[-1][0] + 1], self.versions[t]) == self.exact[t]:
                    found.add((-len(pairs), -share, low + pairs[0][0], low + pairs[-1][0], name))
        kept: list[tuple[int, int, str, float]] = []
        for _, share, first, last, name in sorted(found):
            if all(last < a or first > b for a, b, _, _ in kept):
                kept.append((first, last, name, -share))
        return [(name, share, spans[a][0], spans[b][1]) for a, b, name, share in sorted(kept)]


def license_notices(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """One row per notice: doc_id, license, coverage, start, end, notice.

    `start` and `end` count characters of the whole text from 0; `notice` is what lies
    between. Texts that are null, empty or without a notice give no row. Repeated rows are
    scanned each; other columns are ignored.
    """
    finder = NoticeFinder(templates, coverage)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *found, text[found[2] : found[3]]) for i, text in zip(batch["doc_id"], batch["text"]) for found in finder.find(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end", "notice"])

    likely = docs.select("doc_id", "text").where(F.col("text").rlike(finder.pattern()))
    return likely.mapInPandas(scan, "doc_id bigint, license string, coverage double, start bigint, end bigint, notice string")
