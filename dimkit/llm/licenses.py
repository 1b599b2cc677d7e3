"""License scan: which license notices a text carries, and where.

Documents are cut into overlapping windows of twice a template's length, half
a window apart, so every notice lies whole in some window. Minimum hashes of
the windows are compared with those of the templates, one hash to a band. The
number of bands follows from the lowest similarity a window with a notice can
have, so that a notice is overlooked with a chance of at most ``MISS``. Each
window found is verified by exact shingle containment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.names import free_name
from dimkit.llm.text_arrays import Words, shingles, word_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 1e-4

_GRANTS = ("licensed under the", "released under the", "distributed under the", "available under the", "published under the",
           "provided under the", "terms of the")


_GNU_DATES = {
    ("General", "1"): "February 1989", ("General", "2"): "June 1991", ("General", "3"): "29 June 2007",
    ("Library General", "2"): "June 1991", ("Lesser General", "2.1"): "February 1999", ("Lesser General", "3"): "29 June 2007",
    ("Affero General", "3"): "19 November 2007",
}


def _gnu(name: str, version: str = "") -> tuple[str, ...]:
    """Wordings that put a work under a GNU license, of one version or of none named."""
    license = f"under the terms [of the GNU {name}] Public License"
    published = "as published by the Free Software Foundation"
    if not version:
        return (f"{license} {published}", *(f"[{grant} GNU] {name} Public License" for grant in _GRANTS))
    return (
        f"{license} {published}; either [version {version} of] the License",
        f"{license} {published}; [version {version} of] the License",
        f"{license} {published}, [version {version}]",
        f"{license} [version {version}] {published}",
        *(f"[{lead} GNU] {name} Public License [{v}{version}]" for lead in ("licensed under the", "under the", "terms of the")
          for v in ("version ", "v", "")),
        f"[GNU {name}] Public License [Version {version}], {_GNU_DATES[name, version]}",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    out = {}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[x] for x in code.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names = {name, name.replace("NoDerivatives", "NoDerivs"), name.replace("NonC", "Non-C").replace("ShareA", "Share-A")}
            out[f"CC-{code}-{version}"] = (
                f"licensed under CC {code} {version}", f"under CC {code} {version}", f"the CC {code} {version}", f"a CC {code} {version}",
                f"CC {code} {version} license", f"creativecommons.org/licenses/{code}/{version}",
                *(f"Creative Commons {x} {version}" for x in sorted(names)),
            )
    return out


#: Wordings of license notices and texts by SPDX identifier. Of each passage in
#: brackets, some shingle must stand in the text, whatever else agrees: it tells
#: the license from its relatives and other versions. A name without a version
#: is for notices that leave it open.
TEMPLATES = {
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "[hereby granted. THE SOFTWARE IS]",),
    "AGPL": _gnu("Affero General"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "Apache": tuple(f"{grant} Apache License" for grant in _GRANTS),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "under the Apache License, Version 2.0", "under the Apache License 2.0",
                   "under the Apache 2.0 license", "terms of the Apache License, Version 2.0", "terms of the Apache License 2.0",
                   "Apache License Version 2.0, January 2004"),
    "Artistic-2.0": ("under the Artistic License 2.0", "terms of the Artistic License 2.0", "under the Artistic License, version 2.0",
                     "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", *(f"{grant} BSD license" for grant in _GRANTS)),
    "BSD-2-Clause": ("documentation and/or other materials provided with [the distribution. THIS SOFTWARE IS] PROVIDED BY",
                     "under the BSD 2-Clause license", "under the 2-clause BSD license", "under the Simplified BSD license"),
    "BSD-3-Clause": (*(f"[{who} used] to endorse or promote products derived from this software without specific prior written permission"
                       for who in ("contributors may be", "contributors may not be", "author may not be")),
                     "under the BSD 3-Clause license", "under the 3-clause BSD license", "under the New BSD license"),
    "BSD-4-Clause": ("All advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",
                "Permission is hereby granted, free of charge, to any [person or organization obtaining a] copy of the software and "
                "accompanying documentation covered by this license"),
    "CC0-1.0": ("under CC0 1.0 Universal", "Creative Commons CC0 1.0", "creativecommons.org/publicdomain/zero/1.0", "CC0 1.0 Universal Public Domain",
                "Legal Code CC0 1.0 Universal",
                "Creative Commons Zero v1.0", "waived all copyright and related or neighboring rights to"),
    **_creative_commons(),
    "EPL-1.0": ("terms of the Eclipse Public License v1.0", "terms of the Eclipse Public License v 1.0", "under the Eclipse Public License 1.0",
                "under the Eclipse Public License, version 1.0", "Eclipse Public License - v 1.0"),
    "EPL-2.0": ("terms of the Eclipse Public License v2.0", "terms of the Eclipse Public License 2.0", "under the Eclipse Public License 2.0",
                "under the Eclipse Public License, version 2.0", "Eclipse Public License - v 2.0"),
    "GFDL-1.2": ("under the terms of the GNU Free Documentation License, [Version 1.2]",),
    "GFDL-1.3": ("under the terms of the GNU Free Documentation License, [Version 1.3]",),
    "GPL": _gnu("General"),
    "GPL-1.0": _gnu("General", "1"),
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "[granted, provided that the above] copyright notice and this permission notice appear in all copies",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "[granted, provided that the above] copyright notice and this permission notice appear in all copies",
            *(f"{grant} ISC license" for grant in _GRANTS)),
    "LGPL": _gnu("Lesser General"),
    "LGPL-2.0": _gnu("Library General", "2"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "MIT": (*(f"{grant} MIT license" for grant in _GRANTS),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License [Version 1.1]", "under the Mozilla Public License, version 1.1",
                "terms of the Mozilla Public License, version 1.1"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, [v. 2.0]", "under the Mozilla Public License 2.0",
                "under the Mozilla Public License, version 2.0", "terms of the Mozilla Public License, version 2.0",
                "Mozilla Public License Version 2.0 1. Definitions"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": ("This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software",),
}
#: Licenses whose text is part of that of another one.
#: Names of a few words that stand for a license and its version.
BRIEF_NAMES = {"GPLv1": "GPL-1.0", "GPLv2": "GPL-2.0", "GPLv3": "GPL-3.0", "LGPLv2": "LGPL-2.0", "LGPLv2.1": "LGPL-2.1",
               "LGPLv3": "LGPL-3.0", "AGPLv3": "AGPL-3.0"}
PART_OF = {"BSD-3-Clause": "BSD-4-Clause"}


class TemplateIndex:
    """Templates grouped by length, with their minimum hashes per band."""

    def __init__(self, templates: Mapping[str, Sequence[str]], size: int, containment: float):
        self.size, self.containment = size, containment
        self.names = [name for name, wordings in templates.items() for _ in wordings]
        wordings = [wording for several in templates.values() for wording in several]
        self.sets: list[np.ndarray] = []
        self.telling: list[list[np.ndarray]] = []
        for first, words in word_slices(pa.array(wordings, pa.large_string()), plain=True):
            hashes, bounds = shingles(words, size)
            if (np.diff(words.bounds) < size).any():
                raise ValueError(f"a template needs at least {size} words")
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                self.sets.append(np.unique(hashes[a:b]))
                self.telling.append([hashes[a:b][low:high] for low, high in self._passages(wordings[first + i])])
        self.short: dict[int, list[tuple[np.ndarray, str]]] = {}
        brief = [*((f"SPDX-License-Identifier: {name}", name) for name in templates), *((k, v) for k, v in BRIEF_NAMES.items() if v in templates)]
        for first, words in word_slices(pa.array([b[0] for b in brief], pa.large_string()), plain=True):
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                self.short.setdefault(int(words.hash[a]), []).append((words.hash[a:b], brief[first + i][1]))
        self.groups: dict[int, list[int]] = {}
        for i, members in enumerate(self.sets):
            self.groups.setdefault(1 << (len(members) - 1).bit_length(), []).append(i)

    def _passages(self, wording: str) -> Iterator[tuple[int, int]]:
        """For each passage in brackets, the range of shingles that hold it whole."""
        for passage in re.finditer(r"\[(.+?)\]", wording):
            start, end = (len(re.findall("[0-9A-Za-z]+", wording[:at])) for at in passage.span())
            if end - start > self.size:
                raise ValueError(f"a passage in brackets has at most {self.size} words")
            yield max(0, end - self.size), start + 1

    def bands(self, length: int) -> np.ndarray:
        """Odd multipliers, one hash function to a band, for windows of ``2 * length`` shingles."""
        least = min(len(self.sets[i]) for i in self.groups[length])
        similar = self.containment * least / (2 * length + (1 - self.containment) * least)
        count = math.ceil(math.log(MISS) / math.log(1 - similar))
        return np.random.default_rng(length).integers(1 << 62, (1 << 63) - 1, count, dtype=np.uint64) | np.uint64(1)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the best window of each license found in it."""
        out: list[list[dict]] = []
        for _, words in word_slices(texts, plain=True):
            hashes, bounds = shingles(words, self.size)
            best: list[dict[str, dict]] = [{} for _ in range(len(bounds) - 1)]
            for length, members in self.groups.items() if len(hashes) else ():
                self._search(hashes, bounds, length, members, best)
            self._find_brief(words, best)
            for found in best:
                for name in [x for x in found if PART_OF.get(x) in found or any(other.startswith(f"{x}-") for other in found)]:
                    del found[name]
            out += [sorted(b.values(), key=lambda x: (x["first_word"], x["license"])) for b in best]
        return out

    def _find_brief(self, words: Words, best: list[dict]) -> None:
        """Add notices of a few words, which must stand in the text word for word."""
        for at in np.flatnonzero(np.isin(words.hash, np.array(list(self.short), np.uint64))).tolist():
            text = words.text[at]
            for notice, name in self.short[int(words.hash[at])]:
                if at + len(notice) <= words.bounds[text + 1] and (words.hash[at : at + len(notice)] == notice).all():
                    best[text].setdefault(name, {"license": name, "containment": 1.0, "first_word": int(at - words.bounds[text])})

    def _search(self, hashes: np.ndarray, bounds: np.ndarray, length: int, members: list[int], best: list[dict]) -> None:
        blocks = -(-np.diff(bounds) // length)
        owner = np.repeat(np.arange(len(blocks)), blocks)
        before = np.concatenate([[0], np.cumsum(blocks)])
        start = bounds[:-1][owner] + (np.arange(len(owner)) - before[:-1][owner]) * length
        paired = np.append(owner[1:] == owner[:-1], False)
        candidates: set[tuple[int, int]] = set()
        sets = np.concatenate([self.sets[item] for item in members])
        heads = np.cumsum([0, *(len(self.sets[item]) for item in members[:-1])])
        for factor in self.bands(length):
            lowest = np.minimum.reduceat(hashes * factor, start)
            window = np.where(paired, np.minimum(lowest, np.append(lowest[1:], lowest[-1:])), lowest)
            minima = np.minimum.reduceat(sets * factor, heads)
            maybe = np.zeros(1 << 16, bool)
            maybe[minima >> np.uint64(16) & np.uint64(0xFFFF)] = True
            hits = np.flatnonzero(maybe[window >> np.uint64(16) & np.uint64(0xFFFF)])
            at, item = np.nonzero(window[hits][:, None] == minima)
            candidates.update((int(w), members[i]) for w, i in zip(hits[at], item, strict=True))
        for window, item in sorted(candidates):
            text, wanted = owner[window], self.sets[item]
            begin = start[window]
            near = hashes[begin : min(begin + 2 * length, bounds[text + 1])]
            if not all(np.isin(passage, near).any() for passage in self.telling[item]):
                continue
            inside = np.isin(near, wanted)
            share = len(np.unique(near[inside])) / len(wanted)
            if share >= self.containment - 1e-9:
                first, name = int(begin + np.argmax(inside) - bounds[text]), self.names[item]
                held = best[text].get(name)
                if held is None or (share, -first) > (held["containment"], -held["first_word"]):
                    best[text][name] = {"license": name, "containment": share, "first_word": first}


def scan_licenses(docs: DataFrame, text: str = "text", out: str = "licenses", templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``out``, an array of the licenses whose notices stand in each
    text: ``license``, ``containment`` and ``first_word`` (counted from 0).

    Case and ASCII punctuation do not matter. Null and empty texts carry none;
    a notice that stands several times is reported once, at its best and first
    place. A license without its version is reported only if none of its versions
    is. Identifiers after ``SPDX-License-Identifier`` and short names such as
    ``GPLv3`` count too. Repeated rows are treated alike and other columns pass
    through; if one is named ``out``, the result's name ends in an underscore.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, size, containment))

    @F.pandas_udf("array<struct<license:string,containment:double,first_word:long>>")
    def notices(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(index.value.find(pa.array(batch, pa.large_string(), from_pandas=True)), dtype=object)

    return docs.withColumn(free_name(docs, out), notices(F.col(text)))


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for every license notice that stands in a document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")
