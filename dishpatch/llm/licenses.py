"""Licence notices in documents, found by a trained classifier of paragraphs.

A logistic regression on sparse word pairs and triples gives each paragraph a
probability for every licence family and for none. The probabilities are calibrated on
paragraphs that the fit has not seen. A prediction only stands if the paragraph names the
family's version and holds most of the word pairs of one of its templates. Notices may be
wrapped over several lines, with or without comment marks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.texts import map_texts

#: Usual wordings of licence notices by SPDX name.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    ],
}
#: Words that a notice must hold, and words that belong to other versions or variants.
NEEDED = {
    "AGPL-3.0": r"affero .*(version|v) 3|agpl ?v?3|agpl (version|v) 3",
    "Apache-2.0": r"2 0", "BSD-2-Clause": r"2 clause|bsd 2|simplified bsd", "BSL-1.0": r"boost .*1 0",
    "CC-BY-4.0": r"4 0", "CC-BY-NC-4.0": r"(nc|non ?commercial) 4 0", "CC-BY-SA-4.0": r"(by sa|share ?alike) 4 0",
    "CC0-1.0": r"cc0|waived all copyright", "EPL-2.0": r"eclipse .*2 0",
    "GPL-2.0": r"(version|v) 2|gplv2|gpl 2", "GPL-3.0": r"(version|v) 3|gplv3|gpl 3", "ISC": r"isc|permission to use",
    "LGPL-2.1": r"lesser .*2 1|lgpl ?v?2 1", "LGPL-3.0": r"lesser .*(version|v) 3|lgpl ?v?3",
    "MPL-2.0": r"2 0",
}
_NOT_GPL = r"(lesser|library|affero) general public|lgpl\w*|agpl\w*"
OTHERS = {
    "BSD-3-Clause": r"2 clause|bsd 2|simplified bsd",
    "CC-BY-4.0": r"by (nc|sa|nd)|non ?commercial|share ?alike|no ?deriv\w*",
    "CC-BY-NC-4.0": r"by nc (sa|nd)|share ?alike|no ?deriv\w*",
    "CC-BY-SA-4.0": r"by nc|non ?commercial",
    "GPL-2.0": _NOT_GPL, "GPL-3.0": _NOT_GPL,
}
#: The full texts of both BSD licences begin alike. Only the longer one has the clause on
#: endorsement before its disclaimer, which ends within so many words.
DISCLAIMER, ENDORSEMENT, CLAUSES = "this software is provided", "endorse or promote", 300
NONE = "none"
BACKGROUND_ROWS = 400
VARIANTS, STEPS, STEP, DECAY = 240, 150, 0.1, 1e-3
TEMPLATE_SHARE = 0.6
_WORD = re.compile(r"[^\W_]+")


def words_of(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


def template_share(words: list[str], family: str) -> float:
    """Largest share of the word pairs of one of the family's templates that the words hold."""
    held = {*zip(words, words[1:])}
    pairs = [{*zip(t, t[1:])} for t in map(words_of, TEMPLATES[family])]
    return max(len(p & held) / len(p) for p in pairs)


def right_version(words: list[str], family: str) -> bool:
    """Whether the words name this version and variant of a licence and no other one."""
    text = " ".join(words)
    named = lambda pattern: re.search(rf"\b({pattern})\b", text) is not None
    return (family not in NEEDED or named(NEEDED[family])) and not (family in OTHERS and named(OTHERS[family]))


def two_clauses(lines: list[str], start: int) -> str | None:
    """The shorter BSD licence, if its full text starts in this line."""
    words = []
    while start < len(lines) and len(words) < CLAUSES:
        words += words_of(lines[start])
        start += 1
    clauses, disclaimer, _ = " ".join(words[:CLAUSES]).partition(DISCLAIMER)
    full = disclaimer and clauses.startswith("redistribution and use in source and binary forms")
    return "BSD-2-Clause" if full and ENDORSEMENT not in clauses else None


TEMPLATE_PAIRS = [{*zip(t, t[1:])} for texts in TEMPLATES.values() for t in map(words_of, texts)]
KNOWN_PAIRS = set().union(*TEMPLATE_PAIRS)
#: A notice that starts in a line ends within so many words after it, some added ones included.
REACH = 2 * max(map(len, TEMPLATE_PAIRS))


def may_hold_notice(words: list[str]) -> bool:
    """Whether the words, or any part of them, can reach the template share of a notice."""
    held = KNOWN_PAIRS.intersection(zip(words, words[1:]))
    return any(len(p & held) >= TEMPLATE_SHARE * len(p) for p in TEMPLATE_PAIRS)


@dataclass
class LicenseModel:
    families: list[str]
    features: dict[tuple[str, ...], int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def chances(self, words: list[str]) -> np.ndarray:
        found = [self.features[g] for g in ngrams(words) if g in self.features]
        scores = (self.weights[found].sum(0) + self.bias) / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def find(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, its probability and its template share, if the paragraph is a notice."""
        words = words_of(paragraph)
        if self.features.keys().isdisjoint(zip(words, words[1:])):
            return None  # without features only the bias counts, which says none
        chances = self.chances(words)
        if chances[self.families.index(NONE)] > 0.5:
            return None
        # Versions share most of their words, so those that the paragraph doesn't name are out.
        chances = chances * [family == NONE or right_version(words, family) for family in self.families]
        chances /= chances.sum()
        family = self.families[int(chances.argmax())]
        if family == NONE or chances.max() < 0.5:
            return None
        share = template_share(words, family)
        return (family, float(chances.max()), share) if share >= TEMPLATE_SHARE else None

    def find_all(self, text: str) -> list[tuple[int, str, float, float]]:
        """First line and finding of every notice; lines without words end a paragraph."""
        lines = text.split("\n")
        found, start = [], 0
        for i in range(len(lines) + 1):
            if i == len(lines) or not _WORD.search(lines[i]):
                paragraph = [words_of(line) for line in lines[start:i]]
                if may_hold_notice([*chain(*paragraph)]):
                    found += [(start + at, *notice) for at, notice in self.find_wrapped(paragraph)]
                start = i + 1
        return [(at, two_clauses(lines, at) or family, *rest) for at, family, *rest in found]

    def find_wrapped(self, lines: list[list[str]]) -> list[tuple[int, tuple[str, float, float]]]:
        """First line and finding of the notices in a paragraph, each over the fewest lines that
        hold most of its template."""
        find = lambda first, last: self.find(" ".join(chain(*lines[first:last])))
        found, start = [], 0
        while start < len(lines):
            end, size = start + 1, 0
            while end < len(lines) and size < REACH:
                size += len(lines[end])
                end += 1
            best, stop = None, start
            if may_hold_notice([*chain(*lines[start:end])]):
                for last in range(start + 1, end + 1):
                    notice = find(start, last)
                    if notice and (best is None or notice[2] > best[2]):
                        best, stop = notice, last
            if best is None:
                start += 1
                continue
            first = start
            while first + 1 < stop and (notice := find(first + 1, stop)) and notice[0] == best[0] and notice[2] >= best[2]:
                first, best = first + 1, notice
            found += [(start + at, notice) for at, notice in self.find_wrapped(lines[start:first])]
            found.append((first, best))
            start = stop
        return found


def fit_licenses(background: list[str], seed: int = 3) -> LicenseModel:
    """Train on changed copies of the templates against ordinary paragraphs.

    Copies lose, gain and repeat words. Mixtures of words from all templates also count
    as ordinary, so single legal words don't make a notice.
    """
    draw = np.random.default_rng(seed)
    families = [NONE, *TEMPLATES]
    plain = [w for w in map(words_of, background) if w
             and max(template_share(w, f) for f in TEMPLATES) < TEMPLATE_SHARE / 2]
    spare = [w for words in plain[:500] for w in words[:20]] or ["text"]
    legal = [w for texts in TEMPLATES.values() for t in texts for w in words_of(t)]
    rows, target = [], []
    for k, family in enumerate(TEMPLATES, 1):
        for i in range(VARIANTS):
            template = words_of(TEMPLATES[family][i % len(TEMPLATES[family])])
            kept = [w for w in template if draw.random() > 0.06]
            rows.append([*draw.choice(spare, draw.integers(0, 6)), *kept, *draw.choice(spare, draw.integers(0, 6))])
            target.append(k)
    rows += plain + [[*draw.choice(legal, draw.integers(2, 14))] for _ in range(len(TEMPLATES) * VARIANTS // 2)]
    target = np.array(target + [0] * (len(rows) - len(target)))
    known = sorted({g for texts in TEMPLATES.values() for t in texts for g in ngrams(words_of(t))})
    features = {g: i for i, g in enumerate(known)}
    data = np.zeros((len(rows), len(features)), np.float32)
    for i, words in enumerate(rows):
        data[i, [features[g] for g in ngrams(words) if g in features]] = 1
    fitted = draw.random(len(rows)) < 0.8
    weights, bias = np.zeros((len(features), len(families)), np.float32), np.zeros(len(families), np.float32)
    moments = [np.zeros_like(x) for x in (weights, bias)]
    truth = np.eye(len(families), dtype=np.float32)[target]

    def log_chances(scores: np.ndarray) -> np.ndarray:
        scores = scores - scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    for _ in range(STEPS):
        error = (np.exp(log_chances(data[fitted] @ weights + bias)) - truth[fitted]) / fitted.sum()
        for value, moment, slope in ((weights, moments[0], data[fitted].T @ error + DECAY / len(families) * weights),
                                     (bias, moments[1], error.sum(0))):
            moment += slope**2
            value -= STEP * slope / (np.sqrt(moment) + 1e-8)
    held = data[~fitted] @ weights + bias
    loss = lambda t: -(log_chances(held / t) * truth[~fitted]).sum()
    return LicenseModel(families, features, weights, bias, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss))


def train_licenses(docs: DataFrame, rows: int = BACKGROUND_ROWS) -> LicenseModel:
    """Fit with ordinary lines, up to 20 spread over each of at most `rows` documents, drawn by a hash of the id."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()

    def make():
        def spread(text):
            lines = (text or "").split("\n")
            return lines[::len(lines) // 20 + 1]

        return lambda texts: [[spread(t) for t in texts]]

    found = map_texts(docs.join(F.broadcast(chosen), "doc_id"), "lines array<string>", make).collect()
    return fit_licenses(sorted({line for r in found for line in r.lines}))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """A row per licence notice: doc_id, paragraph int (its first line, from 0), family, probability,
    template_share.

    Null and blank texts have none. Repeated rows repeat their notices.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        find = shared.value.find_all

        def notices(text):
            return [{"paragraph": i, "family": family, "probability": chance, "template_share": share}
                    for i, family, chance, share in find(text or "")]

        return lambda texts: [[notices(t) for t in texts]]

    notice = "paragraph int, family string, probability double, template_share double"
    return map_texts(docs, f"notices array<struct<{notice}>>", make).selectExpr("doc_id", "inline(notices)")
