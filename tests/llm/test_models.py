"""Classifiers and vector search against held-out labels and brute force, on rows that the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import quality, toxicity
from shoplens.llm.labelled import held_out
from shoplens.llm.licences import licence_classifier, licences_of
from shoplens.llm.vector_search import nearest_vectors, quantised


def _labelled(spark, label, make):
    random = np.random.default_rng(1)
    rows = [(i, *make(random)) for i in range(600)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(600, None), (601, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], f"doc_id long, {label} int")


def _accuracy(scores, labels, label) -> float:
    unseen = scores.join(labels, "doc_id").where(held_out("doc_id"))
    return unseen.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]


def test_toxicity_needs_both_words(spark):
    """An insult or a group alone is harmless in these made-up texts; the two together are not."""

    def make(random):
        words = list(random.choice(["river", "stone", "cloud", "table", "green"], 6))
        insult, group = (random.random(2) < 0.5).tolist()
        return " ".join(words + ["numpty"] * insult + ["goblins"] * group), int(insult and group)

    docs, labels = _labelled(spark, "toxic", make)
    scores = toxicity.toxicity_scores(docs, toxicity.learn(docs, labels))
    assert scores.count() == 602
    assert _accuracy(scores, labels, "toxic") > 0.97


def test_quality_by_neighbours(spark):
    def make(random):
        words = list(random.choice(["river", "stone", "cloud", "table", "green", "And", "then."], 30))
        good = random.random() < 0.7
        return " ".join(words if good else [word.upper() + "!!" for word in words]), int(good)

    docs, labels = _labelled(spark, "quality", make)
    scores = quality.quality_scores(docs, quality.learn(docs, labels))
    assert scores.where("score between 0 and 1").count() == 602
    assert _accuracy(scores, labels, "quality") > 0.97


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r["score"] for r in toxicity.toxicity_scores(docs, toxicity.learn(docs, labels)).collect()} == {0.0}
    assert {r["score"] for r in quality.quality_scores(docs, quality.learn(docs, labels)).collect()} == {0.5}


def test_licences(spark):
    rows = [(1, "Intro.\nReleased under the MIT License."), (2, "a licence to read"), (3, None)]
    found = {r["doc_id"]: r["licences"] for r in licences_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(x["family"], x["start"]) for x in found[1]] == [("MIT", 7)]
    assert found[2] == found[3] == []


@pytest.mark.parametrize("before", [0, 20, 26, 30, 35, 36, 60])
def test_licence_after_other_words(before):
    found = licence_classifier().classify("river " * before + "Released under the MIT License")
    assert [row[0] for row in found] == ["MIT"]


@pytest.mark.parametrize(
    ("text", "families"),
    [
        ("Licensed under the Apache License, Version 2.0, or released under the MIT License.", ["Apache-2.0", "MIT"]),
        ("Licensed under the Apache License, Version 2.0 or the MIT license, at your option.", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["MIT", "Apache-2.0"]),
        ("Released under the River License, SPDX-License-Identifier: River-2.0-only", []),
        ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ["LGPL"]),
        ("Released under the MIT License. " + "river " * 50 + "Licensed under CC BY-SA 4.0. " * 2, ["MIT", "CC-BY-SA", "CC-BY-SA"]),
    ],
)
def test_all_licences_of_a_line(text, families):
    found = licence_classifier().classify(text)
    assert [row[0] for row in found] == families
    assert len({row[1:3] for row in found}) == len(families)


BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Keep this list."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
GPL = """dnl This program is free software: you can redistribute it and/or modify
dnl it under the terms of the GNU General Public License as published by
dnl the Free Software Foundation, either version 3 of the License, or
dnl (at your option) any later version."""


@pytest.mark.parametrize(("family", "notice"), [("BSD", BSD), ("MPL-2.0", MPL), ("GPL", GPL)])
def test_licence_notices_with_line_breaks(spark, family, notice):
    docs = spark.createDataFrame([(1, f"A file.\n\n{notice}\n\nMore.")], "doc_id long, text string")
    assert [found["family"] for found in licences_of(docs).first()["licences"]] == [family]


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    matrix = np.round(random.normal(size=(9000, 6)), 1)
    rows = [(i, row.tolist()) for i, row in enumerate(matrix)]
    odd = [(10001, None), (10002, [None] * 6), (10003, [float("nan")] * 6), (10004, [float("inf")] * 6)]
    short = [(9000, [9.0])]  # counts as if filled up with zeros
    vectors = quantised(spark.createDataFrame(rows + short + odd, "vec_id long, embedding array<float>"))
    found = nearest_vectors(vectors, lambda vec_id: vec_id % 500 == 0).collect()
    matrix = np.vstack([matrix, [9.0] + [0.0] * 5])
    whole = np.floor(256 * matrix.astype(np.float32).astype(float)).astype(np.int64)
    expected = set()
    for query in range(0, 9001, 500):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(9001), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(row) for row in found} == expected
    nothing = quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest_vectors(nothing, lambda vec_id: vec_id % 500 == 0).count() == 0


def test_repeated_query_rows_are_one_query(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(0, [0.0, 1.0])] + [(i, [float(i), float(-i)]) for i in range(1, 8)]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1)
    found = nearest_vectors(vectors, lambda vec_id: vec_id == 0, k=5).collect()
    best = [(0, rank, 8 - rank, 8 - rank) for rank in range(1, 6)]
    assert sorted(tuple(row) for row in found) == sorted(best + [(0, rank, rank, -rank) for rank in range(1, 6)])
