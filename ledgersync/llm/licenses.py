"""Licence notices in texts, recognised by how well a known wording helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE'
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
    "or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program."
)
GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
#: Usual wordings of licence notices, the full ones and the parts of them that also stand alone.
WORDINGS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL-2.0", "licensed under the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Licensed under the BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("public-domain", "released into the public domain"),
    ("proprietary", "All rights reserved"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", MIT_GRANT),
    (
        "MIT",
        f"{MIT_GRANT} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {AS_IS} "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("BSD", BSD_GRANT),
    (
        "BSD",
        f"{BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    *((name, GNU_GRANT.format(title, version)) for name, title, version in GNU_LICENSES),
    *((name, (GNU_GRANT + GNU_REST).format(title, version)) for name, title, version in GNU_LICENSES),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("ISC", "Licensed under the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.",
    ),
    ("Zlib", "Licensed under the zlib License"),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions:",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered "
        "by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software",
    ),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Released under the Unlicense"),
)
#: Words that make another licence of a wording.
TELLING = frozenset("lesser affero nc nd sa noncommercial sharealike noderivatives".split())
#: What any of the wordings holds, also across line breaks and comment signs. Wordings are laid over a text at these places.
CUE = re.compile(r"licen[sc]e|rights[\W_]+reserved|public[\W_]+domain|hereby[\W_]+granted|permission[\W_]+is[\W_]+granted|redistribution[\W_]+and[\W_]+use", re.IGNORECASE)
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+|\n+")
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
FOUND = "doc_id long, license string, start long, end long, reduction double, missing string, added string"


class Wording(NamedTuple):
    """A wording's words, those that a notice must have, and where its cues stand."""

    license: str
    words: list[str]
    distinct: frozenset[str]
    needed: frozenset[str]
    cues: list[tuple[str, int]]


def _words(text: str) -> tuple[list[str], list[int], list[int]]:
    found = [(m[0].lower(), *m.span()) for m in WORD.finditer(text)]
    return tuple(map(list, zip(*found, strict=True))) if found else ([], [], [])


def _cues(text: str, starts: list[int]) -> list[tuple[str, int]]:
    """Kind and word number of each cue."""
    return [(m[0][:3].lower(), max(0, bisect_right(starts, m.start()) - 1)) for m in CUE.finditer(text)]


@cache
def wordings() -> tuple[Wording, ...]:
    out = []
    for name, text in WORDINGS:
        words, starts, _ = _words(text)
        # The numbers of a list's points may differ; a version may not.
        versions = {w for w in re.findall(r"(?:version|v\.?|by[a-z-]*|cc0|license|attribution) ?([0-9][0-9.]*[0-9]|[0-9])", text.lower())}
        needed = {w for w in words if w in TELLING or w in versions}
        out.append(Wording(name, words, frozenset(words), frozenset(needed), _cues(text, starts)))
    return tuple(out)


@cache
def compressors() -> tuple[zstandard.ZstdCompressor, ...]:
    """A plain compressor, then one for each wording, with that wording as its raw dictionary."""
    options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    raw = (zstandard.ZstdCompressionDict(w.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, w in WORDINGS)
    return (zstandard.ZstdCompressor(**options), *(zstandard.ZstdCompressor(dict_data=d, **options) for d in raw))


def compare(wording: Wording, words: list[str], misses: float) -> tuple[int, int, list[str], list[str]] | None:
    """First word and end of a wording among the words, with the words missing and added, or None if too many are.

    A notice holds the wording's words in order, but for a share of at most
    ``misses``; so a short one must be word for word, and another version's number
    never passes.
    """
    expected = wording.words
    there = set(words)
    if not wording.needed <= there or len(wording.distinct - there) > misses * len(expected):
        return None
    same = [m for m in SequenceMatcher(None, expected, words, autojunk=False).get_matching_blocks() if m.size]
    kept = {i for m in same for i in range(m.a, m.a + m.size)}
    missing = [w for i, w in enumerate(expected) if i not in kept]
    if len(missing) > misses * len(expected) or not wording.needed.isdisjoint(missing):
        return None
    first, end = same[0].b, same[-1].b + same[-1].size
    used = {i for m in same for i in range(m.b, m.b + m.size)}
    added = [words[i] for i in range(first, end) if i not in used]
    if len(added) > 2 * misses * len(expected) or not TELLING.isdisjoint(added):
        return None
    return first, end, missing, added


def notices(text: str, misses: float = 0.1) -> Iterator[tuple[str, int, int, float, str, str]]:
    """Licence notices of a text with their places, which are whole lines or sentences.

    Each wording is laid over the text wherever they have a cue in common, and that
    block is compressed with the wording as its dictionary. The wording that saves most
    bytes is confirmed by its words first; what overlaps a confirmed notice is left out.
    """
    if not CUE.search(text):
        return
    words, starts, ends = _words(text)
    gaps = [(0, 0), *(m.span() for m in SENTENCE_END.finditer(text)), (len(text), len(text))]
    gap_starts = [g[0] for g in gaps]
    places: dict[str, list[int]] = {}
    for kind, at in _cues(text, starts):
        places.setdefault(kind, []).append(at)
    plain: dict[tuple[int, int], int] = {}
    ranked = []
    for number, wording in enumerate(wordings()):
        slack = int(2 * misses * len(wording.words)) + 1
        for begin in sorted({at - offset for kind, offset in wording.cues for at in places.get(kind, ())}):
            low, high = max(0, begin - slack), min(len(words), max(0, begin + len(wording.words) + slack))
            if low < high:
                block = text[starts[low] : ends[high - 1]].lower().encode()
                if (low, high) not in plain:
                    plain[low, high] = len(compressors()[0].compress(block))
                ranked.append((len(compressors()[number + 1].compress(block)) - plain[low, high], number, low, high))
    taken = bytearray(len(words))
    out = []
    for saved, number, low, high in sorted(ranked):
        if saved >= 0:
            break
        fit = compare(wordings()[number], words[low:high], misses)
        if fit is None or any(taken[low + fit[0] : low + fit[1]]):
            continue
        first, end = low + fit[0], low + fit[1]
        taken[first:end] = b"\1" * (end - first)
        start = gaps[bisect_right(gap_starts, starts[first]) - 1][1]
        stop = gap_starts[bisect_right(gap_starts, ends[end - 1] - 1)]
        block = text[start:stop].lower().encode()
        whole, size = (len(compressors()[i].compress(block)) for i in (0, number + 1))
        out.append((first, (WORDINGS[number][0], start, stop, (whole - size) / whole, " ".join(fit[2]), " ".join(fit[3]))))
    yield from (notice for _, notice in sorted(out))


def identify(block: str, misses: float = 0.1) -> tuple[str, float, str, str] | None:
    """Licence of a block's first notice, the part of its size that the wording saves, and the words missing and added."""
    return next(((name, *rest) for name, _, _, *rest in notices(block, misses)), None)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in FOUND.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string(), pa.string()]
    for batch in batches:
        rows = [(doc, *n) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for n in notices(text.as_py() or "")]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every text: one row each, none for texts without a notice.

    Reads ``doc_id`` and ``text``. Returns the licence, the notice's place in code
    points, the share of its compressed size that the known wording saves, and how
    it differs: words missing and words added. Null and empty texts have no notice.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.where(F.col("text").rlike(f"(?i){CUE.pattern}")).mapInArrow(_scan, FOUND)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, base_dir, "documents"))
