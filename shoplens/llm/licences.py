"""Find licence statements in the paragraphs of documents.

A logistic regression over hashed word n-grams tells the licence families apart.
It learns from the statements below, whole, cut and with words left out or
changed, and from paragraphs of the same words in other orders, which are no
licence. How sure it must be is set on examples that it has not seen. Each
stretch of a paragraph that has a statement nearly word for word counts if its
words are predicted to be of that family, and so does each further licence that is
named right after it, as in "Apache-2.0 OR MIT".

A null or empty text has no licences. Repeated rows each get their row.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from shoplens.llm.batches import id_and_text, slices, texts

#: Short statements by which texts name or grant a licence.
STATEMENTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC0": (
        "Released under CC0 1.0 Universal",
        "dedicated to the public domain under the CC0 1.0 Universal dedication",
    ),
}
FAMILIES = ("", *STATEMENTS)  # the empty one is no licence

#: Between paragraphs: lines that are empty or hold only comment marks.
GAP = re.compile(r"\n[\W_]*\n")
#: A word, but for those that mark a comment at the start of a line.
WORD = re.compile(r"^[ \t@]*(?:dnl|rem)\b|([a-z0-9]+)", re.ASCII | re.IGNORECASE | re.MULTILINE)
#: What a statement calls its licence.
NAME = re.compile(r".*\b(?:identifier|under|terms of)(?: the| a)? (.+)")
JOINING = {"or", "and", "the", "a", "later", "either", "under", "of"}
BUCKETS = 1 << 13
SIMILAR = 0.8
#: Every statement has one of these, so no statement is in a paragraph without them.
ANCHOR = re.compile(r"(?i)licen[sc]e|permission|redistribut|public domain|cc0")


def words_of(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text) if word]


def paragraphs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each paragraph; a statement may go over its line breaks."""
    start = 0
    for gap in GAP.finditer(text):
        yield start, gap.start()
        start = gap.end()
    yield start, len(text)


def ngrams(words: list[str], most: int = 3) -> list[int]:
    """The hashed runs of one to ``most`` words, without repeats."""
    runs = {" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)}
    return sorted({zlib.crc32(run.encode()) % BUCKETS for run in runs})


@lru_cache(maxsize=1)
def statements() -> tuple[dict[str, int], list[tuple[str, np.ndarray, int]], list[tuple[str, list[str], list[str]]]]:
    """A number from 1 for each word of the statements, the statements in these numbers, and the licences' names.

    A name is what follows "under the" or the like; each statement comes with the place of its name, or -1 without
    one, and each name with its whole statement, longer names first.
    """
    every = [(family, words_of(s)) for family, group in STATEMENTS.items() for s in group]
    numbers = {word: i for i, word in enumerate(sorted({word for _, words in every for word in words}), 1)}
    names = [(family, NAME.match(" ".join(words)), words) for family, words in every]
    named = sorted(((f, name[1].split(), words) for f, name, words in names if name), key=lambda row: -len(row[1]))
    places = [len(words) - len(name[1].split()) if name else -1 for _, name, words in names]
    coded = [(family, np.array([numbers[word] for word in words]), at) for (family, words), at in zip(every, places)]
    return numbers, coded, named


def stretches(words: np.ndarray, statement: np.ndarray, name: int) -> Iterator[tuple[int, int, float]]:
    """Where ``words`` have most of the statement's words, each in place or shifted by one: first, end and share.

    The word at ``name``, where the licence's name begins, must be among them.
    """
    size = len(statement)
    padded = np.pad(words, size + 1)
    same, named = np.zeros(len(words) + size, np.int64), True
    for i, word in enumerate(statement):
        here = padded == word
        near = (here[:-2] | here[1:-1] | here[2:])[i : i + len(same)]
        same += near
        named = near if i == name else named
    for at in np.flatnonzero((same >= SIMILAR * size) & named).tolist():
        around = padded[at : at + size + 2]
        places = [i + shift for i, word in enumerate(statement) for shift in (1, 0, 2) if around[i + shift] == word]
        yield at + min(places) - size - 1, at + max(places) - size, float(same[at] / size)


def further_names(words: list[str], at: int, listed: bool) -> Iterator[tuple[str, int, int, list[str]]]:
    """Licences named from ``at`` on after "or" or "and": family, first, end and the whole statement.

    ``listed`` tells that a comma or slash stands before ``at``, which joins the first name as well.
    """
    while True:
        first = at
        while first < len(words) and words[first] in JOINING:
            first += 1
        joined = listed or not {"or", "and"}.isdisjoint(words[at:first])
        rows = [row for row in statements()[2] if joined and words[first : first + len(row[1])] == row[1]]
        if not rows:
            return
        family, name, statement = rows[0]
        at, listed = first + len(name), False
        yield family, first, at, statement


def without_parts(found: list[tuple[str, int, int, float, float]]) -> Iterator[tuple[str, int, int, float, float]]:
    """``found`` without what lies inside a more similar stretch of another family, as GPL words in an LGPL notice."""
    around: list[tuple[str, int, int, float, float]] = []
    for row in sorted(found, key=lambda row: (row[1], -row[2])):
        around = [other for other in around if other[2] > row[1]]
        if not any(other[0] != row[0] and other[2] >= row[2] and other[4] > row[4] for other in around):
            yield row
        around.append(row)


@dataclass
class LicenceClassifier:
    weights: np.ndarray  # one column for each family
    bias: np.ndarray
    sure: float

    def probabilities(self, words: list[str]) -> np.ndarray:
        found = ngrams(words)
        odds = self.weights[found].sum(axis=0) / np.sqrt(max(1, len(found))) + self.bias
        odds = np.exp(odds - odds.max())
        return odds / odds.sum()

    def share_of(self, family: str, words: list[str]) -> float:
        """The family's probability, or 0 if another one is likelier or the model is not sure."""
        share = self.probabilities(words)
        best = int(np.argmax(share))
        return float(share[best]) if FAMILIES[best] == family and share[best] >= self.sure else 0.0

    def classify(self, paragraph: str) -> list[tuple[str, int, int, float, float]]:
        """Family, start, end, probability and similarity of each statement; those of a family that overlap are one."""
        spans = [match.span(1) for match in WORD.finditer(paragraph) if match[1]]
        words = [paragraph[start:end].lower().replace("licence", "license") for start, end in spans]
        numbers, every, _ = statements()
        coded = np.array([numbers.get(word, 0) for word in words], np.int64)
        there = np.zeros(len(numbers) + 1, bool)
        there[coded] = True
        similar: dict[tuple[str, int, int], float] = {}
        for family, statement, name in every:
            if there[statement].mean() >= SIMILAR:
                for first, end, share in stretches(coded, statement, name):
                    similar[family, first, end] = max(share, similar.get((family, first, end), 0.0))
        found = [(*place, self.share_of(place[0], words[place[1] : place[2]]), share) for place, share in similar.items()]
        found = list(without_parts([row for row in found if row[3]]))
        for end in {row[2] for row in found if row[2] < len(words)}:
            listed = paragraph[spans[end - 1][1] : spans[end][0]].strip() in {",", "/"}
            for family, first, last, statement in further_names(words, end, listed):
                found.append((family, first, last, self.share_of(family, statement), 1.0))
        merged: list[tuple[str, int, int, float, float]] = []
        for row in sorted(found):
            if merged and merged[-1][0] == row[0] and row[1] < merged[-1][2]:
                row = row[0], merged[-1][1], *map(max, merged.pop()[2:], row[2:])
            merged.append(row)
        placed = [(family, spans[first][0], spans[end - 1][1], *rest) for family, first, end, *rest in merged]
        return sorted(placed, key=lambda row: row[1:3])


def _examples(count: int, random: np.random.Generator) -> tuple[list[list[str]], np.ndarray]:
    """Statements with other words around them and some left out, and as many shuffled ones."""
    statements = [(i, words_of(s)) for i, f in enumerate(FAMILIES) if i for s in STATEMENTS[f]]
    vocabulary = sorted({word for _, words in statements for word in words})
    rows, families = [], []
    for i in range(count):
        family, words = statements[i % len(statements)]
        around = ["".join(random.choice(list("aeinorst"), random.integers(2, 9))) for _ in range(random.integers(0, 30))]
        split = int(random.integers(0, len(around) + 1))
        if random.random() < 0.5:
            kept = [word for word in words if random.random() > 0.05]
        else:
            family, kept = 0, list(random.choice(vocabulary, random.integers(0, 12)))
        rows.append(around[:split] + kept + around[split:])
        families.append(family)
    return rows, np.array(families)


@lru_cache(maxsize=1)
def licence_classifier(examples: int = 1500, steps: int = 80, false_alarms: float = 0.001) -> LicenceClassifier:
    """Fit by Adam steps; the threshold lets at most that share of unseen non-licences pass."""
    random = np.random.default_rng(0)
    rows, families = _examples(examples, random)
    found = [np.array(ngrams(words), np.int64) for words in rows]
    flat, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(found))))
    used, column = np.unique(flat, return_inverse=True)
    x = np.zeros((len(rows), len(used)), np.float32)
    x[owner, column] = scale[owner]
    target = np.eye(len(FAMILIES), dtype=np.float32)[families]
    weights, bias = np.zeros((len(used), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, bias)]
    for step in range(1, steps + 1):
        odds = x @ weights + bias
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (share / share.sum(axis=1, keepdims=True) - target) / len(rows)
        for part, slope, moment in zip((weights, bias), (x.T @ error + 1e-5 * weights, error.sum(axis=0)), moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            part -= 0.1 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    all_weights = np.zeros((BUCKETS, len(FAMILIES)), np.float32)
    all_weights[used] = weights
    model = LicenceClassifier(all_weights, bias, 0.0)
    unseen, truth = _examples(examples // 2, random)
    alarms = [model.probabilities(words)[1:].max() for words, family in zip(unseen, truth) if not family]
    model.sure = float(max(0.5, np.quantile(alarms, 1 - false_alarms)))
    return model


def licences_of(docs: DataFrame) -> DataFrame:
    """``doc_id, licences`` for each row of ``docs``: each licence statement's family, place and evidence."""
    fields = [StructField("family", StringType()), StructField("start", LongType()), StructField("end", LongType())]
    fields += [StructField("probability", DoubleType()), StructField("similarity", DoubleType())]
    schema = StructType([docs.schema["doc_id"], StructField("licences", ArrayType(StructType(fields)))])
    model = licence_classifier()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, names = to_arrow_schema(schema), [field.name for field in fields]
        for batch in slices(batches):
            rows = []
            for text in texts(batch):
                rows.append([])
                for start, end in paragraphs(text) if ANCHOR.search(text) else ():
                    for family, first, last, *evidence in model.classify(text[start:end]) if ANCHOR.search(text, start, end) else ():
                        rows[-1].append(dict(zip(names, (family, start + first, start + last, *evidence))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, arrow.field(1).type)], schema=arrow)

    return id_and_text(docs).mapInArrow(scan, schema)
