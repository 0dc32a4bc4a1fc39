"""License scans by patience alignment.

A license text is aligned with a document on the words that occur once in both:
the longest run of them in the same order holds the alignment, and the gaps
between are aligned in the same way. The share of the license's words that find
a partner is its coverage. Phrases in braces decide which license it is: all their
words must find partners, and nothing may stand between those.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.llm.text import text_bytes

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {} """
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS {AS IS} AND ANY EXPRESS OR IMPLIED WARRANTIES"
#: License notices, file headers and short licenses, by SPDX identifier.
LICENSES: dict[str, str | tuple[str, ...]] = {
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0}.",
    "MIT": "Released under the {MIT License}.",
    "CC-BY-4.0": "Licensed under {CC BY 4.0}.",
    "CC-BY-SA-4.0": "Licensed under {CC BY-SA 4.0}.",
    "CC-BY-NC-4.0": "Licensed under {CC BY-NC 4.0}.",
    "MIT (full text)": """Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "ISC (full text)": """Permission to use, copy, modify, and/or distribute this software for any purpose {with or without
        fee} is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": "subject to the terms of the {Mozilla Public License, v. 2.0}.",
    "BSD-2-Clause (full text)": _BSD.format("") + _BSD_DISCLAIMER,
    "BSD-3-Clause (full text)": _BSD.format("""Neither the name of the copyright holder nor the names of its contributors may be
        used to {endorse or promote products} derived from this software without specific prior written permission.""") + _BSD_DISCLAIMER,
    "AGPL-3.0 (full text)": """{GNU Affero General Public License Version 3, 19 November 2007} Everyone is permitted to copy and
        distribute verbatim copies of this license document, but changing it is not allowed. Preamble The GNU Affero General
        Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure
        cooperation with the community in the case of network server software.""",
}
for _id, _name, _version in (
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")):
    LICENSES |= {
        f"{_id}-only": f"This work is licensed under the {{GNU {_name}, version {_version}}}.",
        f"{_id}-only (header)": f"""under the terms of the {{GNU {_name}}} as published by the {{Free Software Foundation,
            version {_version}}} of the License""",
        f"{_id}-only (short header)": f"under the terms of the {{GNU {_name} version {_version} as published}} by the Free Software Foundation",
        f"{_id}-or-later (header)": f"""under the terms of the {{GNU {_name}}} as published by the Free Software Foundation,
            either {{version {_version} of the License, or}} (at your option) {{any later version}}.""",
    }
#: What notices call a license, such as "released under the BSD 3-Clause License".
TITLES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0",),
    "GPL-2.0": ("GNU General Public License v2.0", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License v3.0", "GNU GPL v3", "GPLv3"),
}
for _id, _titles in TITLES.items():
    LICENSES[f"{_id} (notice)"] = tuple(f"{verb} under {{{title}}}" for title in _titles
                                        for verb in ("Licensed", "Released", "Distributed", "Available"))
#: Identifiers looked for in "SPDX-License-Identifier" lines; of several in a line the first counts.
for _id in ("MIT", "MIT-0", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause-Clear", "BSL-1.0", "Zlib", "Unlicense", "EPL-2.0",
            "MPL-1.1", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0",
            *(f"{gnu}{which}" for gnu in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for which in ("", "-only", "-or-later"))):
    LICENSES[f"{_id} (SPDX line)"] = f"{{SPDX-License-Identifier: {_id}}}"
#: Long licenses, whose texts stand in the folder ``license_texts``, and their titles.
FULL_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
#: Least coverage that counts as a license.
COVERAGE = 0.85
#: ASCII characters other than letters and digits part words.
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def license_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_APART).split()


def full_texts() -> dict[str, tuple[str, ...]]:
    """The long licenses with their titles in braces, each also without the advice on
    its use that follows its terms, as many copies leave that out."""
    out = {}
    for name, title in FULL_TEXTS.items():
        text = (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text()
        at = re.search(r"\W+".join(re.findall(r"\w+", title)), text, re.IGNORECASE)
        text = f"{text[:at.start()]}{{{at[0]}}}{text[at.end():]}"
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        out[f"{name} (full text)"] = (text,) if terms == text else (text, terms)
    return out


def deciding_phrases(text: str) -> list[range]:
    """The places of the words in braces, phrase by phrase."""
    out, size = [], 0
    for i, part in enumerate(re.split("[{}]", text)):
        end = size + len(license_words(part.encode()))
        if i % 2 and end > size:
            out.append(range(size, end))
        size = end
    return out


def patience(a: Sequence[bytes], b: Sequence[bytes]) -> list[tuple[int, int]]:
    """Pairs of places at which ``a`` and ``b`` have the same word, both ascending."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place]
        # The longest ascending run: ends[n] is the lowest end of a run of n + 1 anchors.
        ends, last, before = [], [], []
        for n, (_, j) in enumerate(anchors):
            at = bisect_left(ends, j)
            before.append(last[at - 1] if at else -1)
            ends[at:at + 1], last[at:at + 1] = [j], [n]
        n, right = last[-1] if last else -1, (a1, b1)
        while n >= 0:
            i, j = anchors[n]
            pairs.append((i, j))
            gaps.append((i + 1, right[0], j + 1, right[1]))
            n, right = before[n], (i, j)
        if last:
            gaps.append((a0, right[0], b0, right[1]))
    return sorted(pairs)


@dataclass(frozen=True)
class Template:
    """The words of a license or notice, and the places of its deciding phrases."""

    license: str
    words: list[bytes]
    phrases: list[range]
    deciding: frozenset[bytes]
    vocabulary: frozenset[bytes]

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        words, phrases = license_words(text.encode()), deciding_phrases(text)
        return cls(name, words, phrases, frozenset(words[i] for p in phrases for i in p), frozenset(words))


class LicenseScanner:
    """Finds licenses in lists of words."""

    def __init__(self, licenses: Mapping[str, str | Sequence[str]], coverage: float) -> None:
        self.coverage = coverage
        texts = [(name, t) for name, some in licenses.items() for t in ([some] if isinstance(some, str) else some)]
        self.templates = [Template.of(name, t) for name, t in texts if t.strip()]
        self.deciding = frozenset().union(*(t.deciding for t in self.templates))

    def _regions(self, places: list[int], size: int) -> Iterator[tuple[int, int]]:
        """Parts of a text with enough of a license's words within twice its length."""
        need, start, end = max(1, int(size * self.coverage + 0.999)), None, 0
        for first, last in zip(places, places[need - 1:]):
            if last - first < 2 * size:
                if start is not None and first > end:
                    yield start, end
                    start = None
                start, end = first if start is None else start, last + 1
        if start is not None:
            yield start, end

    def _decided(self, phrases: list[range], pairs: list[tuple[int, int]]) -> bool:
        """Whether the deciding phrases stand whole in the text."""
        partner = dict(pairs)
        return all(partner.get(i, -1) == partner.get(p[0], -2) + i - p[0] for p in phrases for i in p)

    def scan(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """License, coverage, first word and the word after the last one of each
        license found. Where several licenses overlap, the one with the most
        matching words stands for all."""
        words = license_words(text)
        present, found = self.deciding.intersection(words), []
        for t in self.templates:
            pattern = t.words
            if len(words) < self.coverage * len(pattern) or not t.deciding <= present:
                continue
            for start, end in self._regions([i for i, w in enumerate(words) if w in t.vocabulary], len(pattern)):
                # Repeated notices in one region: a stretch of at most twice the license at a time.
                while end - start >= self.coverage * len(pattern):
                    pairs = patience(pattern, words[start:min(end, start + 2 * len(pattern))])
                    if pairs and len(pairs) >= self.coverage * len(pattern) and self._decided(t.phrases, pairs):
                        first, last = start + min(j for _, j in pairs), start + max(j for _, j in pairs) + 1
                        found.append((len(pairs), len(pairs) / len(pattern), t.license, first, last))
                        start = last
                    else:
                        start += max(1, len(pattern) // 4)
        out: list[tuple[str, float, int, int]] = []
        for _, share, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if all(last <= f or first >= e for _, _, f, e in out):
                out.append((name, share, first, last))
        return sorted(out, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, licenses: Mapping[str, str | Sequence[str]] | None = None, coverage: float = COVERAGE,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``first_word`` and ``end_word``
    for every license found in a document.

    Letter case (ASCII) and punctuation are ignored, whole texts are scanned,
    and a notice that stands in a text several times is reported each time.
    ``licenses`` gives each license's text or alternative texts (by default
    :data:`LICENSES` and :func:`full_texts`); phrases in braces must stand in the
    document whole.
    Null and empty texts have none; repeated rows are reported each.
    """
    licenses = dict(LICENSES | full_texts() if licenses is None else licenses)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = LicenseScanner(licenses, coverage).scan
        for b in batches:
            found = [(i, *f) for i, t in enumerate(text_bytes(b.column(1))) for f in scan(t)]
            row, *columns = zip(*found) if found else [[]] * 5
            types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row, pa.int64())), *map(pa.array, columns, types)],
                                             ["doc_id", "license", "coverage", "first_word", "end_word"])

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, license string, coverage double, first_word long, end_word long")
