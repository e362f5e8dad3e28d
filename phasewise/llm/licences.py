"""Find licence notices in texts by patience alignment with templates.

Words that occur once in the template and once in a stretch of text are
anchors; their longest run in rising order on both sides is fixed, and the gaps
between the anchors are aligned in the same way.  The share of template words
that find a partner is the coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.frames import table, with_text_result

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

#: Short notices by which texts declare common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: Creative Commons licences by the name of their terms.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: GNU licences by the word that sets their name apart.
GNU = {"GPL-2.0": "", "GPL-3.0": "", "LGPL-2.1": "Lesser ", "LGPL-3.0": "Lesser ", "AGPL-3.0": "Affero "}

#: Headers that the authors of the licences recommend for files.
HEADERS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "CC0-1.0": [
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software "
        "to the public domain worldwide. This software is distributed without any warranty."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0"],
}


def all_notices() -> dict[str, list[str]]:
    """Short notices, file headers and, where the package has them, full texts of common licences."""
    found = {name: [text] for name, text in NOTICES.items() if name != "MIT-text"}
    found["MIT"].append(NOTICES["MIT-text"])
    for name, texts in HEADERS.items():
        found.setdefault(name, []).extend(texts)
    for name, kind in GNU.items():
        version = name.split("-")[1]
        number = version.removesuffix(".0")
        found.setdefault(name, []).extend([
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published "
            f"by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published "
            f"by the Free Software Foundation, version {number}.",
            f"This work is licensed under the GNU {kind}General Public License, version {number}."])
    for kind, terms in CREATIVE_COMMONS.items():
        for version, region in CREATIVE_COMMONS_VERSIONS.items():
            found.setdefault(f"CC-{kind}-{version}", []).extend([
                f"Licensed under CC {kind} {version}.",
                f"This work is licensed under a Creative Commons {terms} {version} {region} License."])
    for file in files("phasewise.llm").joinpath("licence_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return {name: list(dict.fromkeys(found[name])) for name in sorted(found)}


FOUND = T.ArrayType(T.StructType([
    T.StructField("licence", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of pairs, sorted by the first, whose second rises (patience sorting)."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [j], [at]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words, rising in both lists."""
    found, work = [], [(0, len(a), 0, len(b))]
    while work:
        i, i_end, j, j_end = work.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        once = Counter(b[j:j_end])
        place = {w: k for k, w in enumerate(b[j:j_end], j) if once[w] == 1}
        own = Counter(a[i:i_end])
        anchors = _rising([(k, place[w]) for k, w in enumerate(a[i:i_end], i) if own[w] == 1 and w in place])
        for (p, q), (r, s) in zip([(i - 1, j - 1), *anchors], [*anchors, (i_end, j_end)]) if anchors else ():
            work.append((p + 1, r, q + 1, s))
        found.extend(anchors)
    return sorted(found)


class Template:
    """The words of a notice, how many of them must be there, and the words that lead to it."""

    def __init__(self, licence: str, words: list[str], coverage: float, spread: Counter):
        self.licence, self.words, self.counts = licence, words, Counter(words)
        self.least = max(1, math.ceil(coverage * len(words) - 1e-9))
        # One more place than may be missed; words of few templates first, then those with one place, then long ones.
        self.keys: dict[str, tuple[int, int]] = {}
        places = 0
        for w in sorted(self.counts, key=lambda w: (spread[w], self.counts[w], -len(w), w)):
            if places > len(words) - self.least:
                break
            self.keys[w] = words.index(w), len(words) - 1 - words[::-1].index(w)
            places += self.counts[w]

    def may_be_in(self, counts: Counter) -> bool:
        """Whether enough words are there, in any order."""
        return sum(min(n, counts.get(w, 0)) for w, n in self.counts.items()) >= self.least

    def find(self, text: list[str]) -> Iterator[dict]:
        done = -1
        for at, w in enumerate(text):
            if at <= done or w not in self.keys:
                continue
            first, last = self.keys[w]
            start = max(done + 1, at - 2 * last - 2)
            stretch = text[start: at + 2 * (len(self.words) - first) + 2]
            if self.may_be_in(Counter(stretch)) and len(pairs := align(stretch, self.words)) >= self.least:
                done = start + pairs[-1][0]
                yield {"licence": self.licence, "coverage": len(pairs) / len(self.words), "start": start + pairs[0][0],
                       "end": done + 1, "matched": len(pairs)}


def scan_licences(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, coverage: float = 0.85,
                  text_col: str = "text") -> DataFrame:
    """Add ``licences`` (replaced if there): every notice found, with its coverage and the words it spans.

    ``notices`` has one text or several for each licence; without it, those of
    ``all_notices`` are looked for.
    Case and punctuation do not matter.  A notice is looked for around each
    occurrence of some of its words, one more than it may miss, in stretches of
    twice its length, so long texts with many notices are read whole.  Of
    notices that overlap, the one with most words found stays, then the one
    covered best.  Null and empty texts have none.
    """
    split = [(name, WORD.findall(text.lower())) for name, texts in (all_notices() if notices is None else notices).items()
             for text in ([texts] if isinstance(texts, str) else texts)]
    spread = Counter(w for _, words in split for w in set(words))
    templates = [Template(name, words, coverage, spread) for name, words in split if words]

    def work(texts: list[str]) -> list[list[dict]]:
        out = []
        for text in texts:
            words = WORD.findall(text.lower())
            counts = Counter(words)
            hits = [h for t in templates if len(words) >= t.least and not t.keys.keys().isdisjoint(counts) and t.may_be_in(counts)
                    for h in t.find(words)]
            kept: list[dict] = []
            for h in sorted(hits, key=lambda h: (-h["matched"], -h["coverage"], h["start"], h["licence"])):
                if all(h["end"] <= k["start"] or k["end"] <= h["start"] for k in kept):
                    kept.append(h)
            out.append([{f: h[f] for f in FOUND.elementType.names} for h in sorted(kept, key=lambda h: h["start"])])
        return out

    return with_text_result(docs, text_col, "licences", FOUND, lambda: work)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence notices found in it."""
    found = scan_licences(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").alias("n_notices"), "licences")
