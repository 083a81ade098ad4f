"""Licence scan: licence texts inside documents, found by patience alignment.

A document passage and a licence template are anchored on the words that occur once in both. The longest
increasing run of anchors is kept, and the gaps between them are aligned in the same way. The share of
the template's words that find a partner is its coverage. The words that name a licence and its version
must be there whatever the coverage, and of overlapping passages only the best is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import map_batches

_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
_GNU_HEADER = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the {{GNU {1}}} as "
               "published by the Free Software Foundation, either {{version {2}}} of the License, or (at your option) any later version.")

#: Licence notices, file headers and short licence texts by name. Words in braces tell a licence from others.
TEMPLATES = {
    "Apache-2.0": "Licensed under the {Apache License}, {Version 2.0}",
    "Apache-2.0-header": "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at",
    "GPL": "This work is licensed under the {GNU General Public License}, {version 3}",
    "GPL-2.0": "This work is licensed under the {GNU General Public License}, {version 2}",
    "LGPL-2.1": "This work is licensed under the {GNU Lesser General Public License}, {version 2.1}",
    "LGPL-3.0": "This work is licensed under the {GNU Lesser General Public License}, {version 3}",
    "AGPL-3.0": "This work is licensed under the {GNU Affero General Public License}, {version 3}",
    "GPL-2.0-header": _GNU_HEADER.format("program", "General Public License", "2"),
    "GPL-3.0-header": _GNU_HEADER.format("program", "General Public License", "3"),
    "LGPL-2.1-header": _GNU_HEADER.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0-header": _GNU_HEADER.format("library", "Lesser General Public License", "3"),
    "AGPL-3.0-header": _GNU_HEADER.format("program", "Affero General Public License", "3"),
    "AGPL-3.0-text": "{GNU AFFERO GENERAL PUBLIC LICENSE Version 3}, 19 November 2007 Copyright (C) 2007 Free Software Foundation, "
                     "Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it "
                     "is not allowed. Preamble The GNU Affero General Public License is a free, copyleft license for software and "
                     "other kinds of works, specifically designed to ensure cooperation with the community in the case of network "
                     "server software.",
    "MPL-2.0": "Licensed under the {Mozilla Public License}, {Version 2.0}",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL "
                      "was not distributed with this file, You can obtain one at",
    "MIT": "Released under the {MIT} License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction, including without "
                "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    "BSD": "Released under the {BSD} License",
    "BSD-2-Clause": "Released under the {BSD 2-Clause} License",
    "BSD-3-Clause": "Released under the {BSD 3-Clause} License",
    "BSD-2-Clause-text": _BSD + _DISCLAIMER,
    "BSD-3-Clause-text": _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or "
                                "promote products} derived from this software without specific prior written permission. " + _DISCLAIMER,
    "ISC": "Released under the {ISC} License",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice {appear in all copies}.",
    "CC0-1.0": "Released under {CC0 1.0}",
}
for _code, _title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in ("4.0", "International"), ("3.0", "Unported"):
        _name = f"CC-{_code}-{_version}"
        TEMPLATES[_name] = f"Licensed under {{CC {_code} {_version}}}"
        TEMPLATES[f"{_name}-header"] = f"This work is licensed under a Creative Commons {{{_title} {_version}}} {_scope} License"
    TEMPLATES[f"CC-{_code}-4.0-text"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
        f"this Creative Commons {{{_title} 4.0}} International Public License")
#: Short names of licences in running text, as in "released under the GPL v3".
SHORT_NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0"],
    "GPL-2.0": ["GPL v2", "GPLv2", "GPL version 2", "GPL 2.0", "GPL-2.0"],
    "GPL-3.0": ["GPL v3", "GPLv3", "GPL version 3", "GPL 3.0", "GPL-3.0"],
    "LGPL-2.1": ["LGPL v2.1", "LGPLv2.1", "LGPL version 2.1", "LGPL 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["LGPL v3", "LGPLv3", "LGPL version 3", "LGPL 3.0", "LGPL-3.0"],
    "AGPL-3.0": ["AGPL v3", "AGPLv3", "AGPL version 3", "AGPL 3.0", "AGPL-3.0"],
    "MPL-2.0": ["MPL v2", "MPL 2.0", "MPL-2.0", "Mozilla Public License 2.0"],
    "MIT": ["MIT License", "MIT Licence"],
    "ISC": ["ISC License", "ISC Licence"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "3-Clause BSD"],
    "CC0-1.0": ["CC0", "CC0-1.0"],
}
#: Further ways of writing a template; all are reported by its name.
VARIANTS = {f"{name}-notice": [f"under {{{short}}}" for short in known] for name, known in SHORT_NAMES.items()}
for _name in [n for n in TEMPLATES if re.fullmatch(r"CC-[A-Z-]+-\d\.\d", n)]:
    _title, _version = re.search(r"{(\S+) (\S+)}", TEMPLATES[f"{_name}-header"]).groups()
    VARIANTS[f"{_name}-notice"] = [f"Creative Commons {{{_title} {_version}}}", f"Creative Commons {{{_title} License {_version}}}",
                                   f"under {{{_name}}}"]
#: Machine-readable tags name a licence by its identifier, GNU licences with a suffix.
for _name in [n.removesuffix("-notice") for n in VARIANTS]:
    VARIANTS[f"{_name}-tag"] = [f"{{SPDX-License-Identifier {_name}{end}}}" for end in
                                (["", "-only", "-or-later"] if "GPL" in _name else [""])]
#: Templates with more words are looked for by runs of their words.
LONG = 100
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing on both sides."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once = {w for w, n in Counter(text[a:b]).items() if n == 1} & {w for w, n in Counter(template[c:d]).items() if n == 1}
        if not once:
            continue
        place = {w: c + i for i, w in enumerate(template[c:d]) if w in once}
        tops: list[int] = []  # smallest last template position of an increasing run, by its length
        ends: list[tuple] = []
        for i in range(a, b):
            if text[i] in once:
                j = place[text[i]]
                k = bisect_left(tops, j)
                tops[k:k + 1] = [j]
                ends[k:k + 1] = [(i, j, ends[k - 1] if k else None)]
        run = ends[-1]
        while run:
            i, j, run = run
            pairs.append((i, j))
            todo.append((i + 1, b, j + 1, d))
            b, d = i, j
        todo.append((a, b, c, d))
    return sorted(pairs)


def standard_templates() -> dict[str, str]:
    """``TEMPLATES``, and the long licence texts that are stored beside this module."""
    texts = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return TEMPLATES | {f"{p.stem}-text": p.read_text(encoding="utf-8") for p in texts}


def read_template(text: str) -> tuple[list[str], list[range]]:
    """Words of a template, and the places of the phrases in braces."""
    words, needed = [], []
    for i, part in enumerate(re.split("[{}]", text.lower())):
        found = _WORD.findall(part)
        if i % 2:
            needed.append(range(len(words), len(words) + len(found)))
        words += found
    return words, needed


def find_template(words: list[str], template: list[str], coverage: float,
                  needed: list[range] | None = None) -> list[tuple[int, int, float]]:
    """Passages (first word, end, share of the template found) that cover enough of the template.

    The phrases at the places ``needed`` must be there word by word.
    """
    size = len(template)
    spare = int(size * (1 - coverage) + 1e-9)
    if len(set(template) - set(words)) > spare:
        return []

    def fits(pairs: list[tuple[int, int]]) -> bool:
        place = {j: i for i, j in pairs}
        return len(pairs) >= size - spare and all(
            j in place and place[j] - j == place.get(p[0], -1) - p[0] for p in needed or [] for j in p)

    first, found, at = set(template[: spare + 1]), [], 0
    if size <= LONG:
        reach = size + max(2, size // 4)
        while at < len(words):
            if words[at] in first:
                pairs = align(words[at : at + reach], template)
                if pairs and pairs[0][0] == 0 and fits(pairs):
                    found.append((at, at + pairs[-1][0] + 1, len(pairs) / size))
                    at += pairs[-1][0]
            at += 1
        return found
    # Four words in a row say where a long text would begin; every such place is tried once.
    runs = {tuple(template[j : j + 4]): j for j in reversed(range(size - 3))}
    tried, end = set(), 0
    while at < len(words) - 3:
        j = runs.get(tuple(words[at : at + 4]))
        if j is not None and (place := (at - j) // (size // 16)) not in tried:
            tried.add(place)
            begin = max(end, at - j - j // 4)
            pairs = align(words[begin : at - j + size + size // 4], template)
            if fits(pairs):
                end = begin + pairs[-1][0] + 1
                found.append((begin + pairs[0][0], end, len(pairs) / size))
                at = end - 1
        at += 1
    return found


def best_passages(words: list[str], known: list[tuple[str, tuple[list[str], list[range]]]],
                  coverage: float) -> list[tuple[str, float, int, int]]:
    """Passages (name, share, first word, end) of all templates; where some overlap, the one with most words found."""
    seen, found = set(words), []
    for name, (template, needed) in known:
        if all(template[j] in seen for p in needed for j in p):
            found += [(share * len(template), share, name, start, end)
                      for start, end, share in find_template(words, template, coverage, needed)]
    best: list[tuple[str, float, int, int]] = []
    for _, share, name, start, end in sorted(found, key=lambda f: (-round(f[0]), -f[1], f[2], f[3])):
        if all(end <= b[2] or b[3] <= start for b in best):
            best.append((name, share, start, end))
    return sorted(best, key=lambda b: b[2])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence passage: document, ``license``, ``coverage``, and its words ``first_word`` to ``end_word``.

    ``templates`` are texts by name, with the words that tell a licence from others in braces.
    Words are compared without case and punctuation over whole texts. Null and empty texts have no
    passages, and an empty table gives no rows; repeated rows and null ids are scanned like any other row;
    other columns are ignored. Without ``templates``, the standard texts and short notices are looked for.
    """
    known = [(name, read_template(text)) for name, text in (standard_templates() if templates is None else templates).items()]
    if templates is None:
        known += [(name, read_template(text)) for name, texts in VARIANTS.items() for text in texts]

    def scan(batch: dict) -> dict:
        out: dict[str, list] = {k: [] for k in (id_col, "license", "coverage", "first_word", "end_word")}
        for key, text in zip(batch["id"], batch["text"]):
            words = _WORD.findall((text or "").lower())
            for passage in best_passages(words, known, coverage):
                for column, value in zip(out, (key, *passage)):
                    out[column].append(value)
        return out

    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), scan,
                       f"{id_col} {id_type}, license string, coverage double, first_word long, end_word long")
