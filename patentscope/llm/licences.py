"""Licence notices in documents, by comparison and a trained classifier.

A passage is a notice if it shares enough 2-grams with one of ``NOTICES``, some of
them with that licence family only.  It is looked for in overlapping windows of
words, so it may be wrapped over several lines or stand within a long one.

A logistic regression over word 1- and 2-grams then tells the passage's family.
It learns from variants of the notices: cuts, dropped words and foreign words,
``VARIANTS`` per notice, so the training set has a fixed size.  The probability
below which a family counts as unknown is set on held-out variants.

Only n-grams that occur in notices carry weight, so the model is small; it goes to
the tasks with the function, and a batch of texts is searched by array operations.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.llm.text import split_words

# Short notices by which authors name a licence.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License.", "Licensed under the Apache License, Version 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", "Use of this source code is governed by a BSD-style license.",
            "Released under the BSD 3-Clause License."],
    "CC": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.",
           "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-ND 4.0."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation", "This work is licensed under the GNU General Public License, "
            "version 3.", "Licensed under the GNU Lesser General Public License, version 2.1."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction", "Released under the MIT License."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Released under the Mozilla Public License 2.0."],
    "proprietary": ["Copyright. All rights reserved.", "No part of this publication may be reproduced without prior written "
                    "permission of the publisher."],
}
# Sentences that share words with notices and are none.
OTHERS = ["She renewed her driving license on the way to work.", "The version of the story that they published is free to read.",
          "Conditions for use of the public library have changed.", "The general public was not permitted to enter the building.",
          "They sell software and documentation under many names.", "The Apache people live in the southwest.",
          "He studied at MIT before the war.", "A copy of the letter was granted to the person without charge.", ""]
NONE, UNKNOWN = "none", "unknown"
VARIANTS = 60
LEAST_SHARED = 0.5
PRECISION = 0.99
# Words a window has beyond the notice's own: half as many, and a few more.
MORE_WORDS = 5
BATCH_TEXTS = 256
WORD = re.compile(rb"[^\t-\r ]+")


def _grams(words: list[bytes]) -> list[bytes]:
    return words + [a + b" " + b for a, b in zip(words, words[1:])]


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _variants(rng: random.Random):
    """(family, words) of made-up variants."""
    filler = [w for text in OTHERS for w in _words(text)]
    for family, texts in [*NOTICES.items(), (NONE, OTHERS)]:
        for text in texts:
            words = _words(text)
            yield family, words
            for _ in range(VARIANTS):
                cut = rng.randrange(max(1, len(words) // 3)) if len(words) > 8 else 0
                kept = [w for w in words[cut:] if rng.random() > 0.08]
                around = [rng.choice(filler) for _ in range(rng.randrange(6))]
                yield family, (around + kept if rng.random() < 0.5 else kept + around)


class Classifier:
    """The trained weights with what confirms their verdict."""

    def __init__(self, spark: SparkSession, seed: int = 1):
        self.names = [*sorted(NOTICES), NONE]
        grams = sorted({g for texts in NOTICES.values() for text in texts for g in _grams(_words(text))})
        place = {g: i for i, g in enumerate(grams)}
        rows = []
        # Over the root of the words, long and short notices have features of like size.
        for family, words in _variants(random.Random(seed)):
            found: dict[int, float] = {}
            for g in _grams(words):
                if g in place:
                    found[place[g]] = found.get(place[g], 0.0) + 1 / max(1, len(words)) ** 0.5
            rows.append((float(self.names.index(family)), Vectors.sparse(len(grams), found)))
        random.Random(seed).shuffle(rows)
        train, held = rows[len(rows) // 5:], rows[:len(rows) // 5]
        model = LogisticRegression(regParam=1e-3, family="multinomial", standardization=False).fit(
            spark.createDataFrame(train, ["label", "features"]))
        self.weights, self.bias = model.coefficientMatrix.toArray().T, model.interceptVector.toArray()
        # The least probability from which held-out variants are right often enough.
        chance = self._chance(np.array([r[1].toArray() for r in held]) @ self.weights)
        right = chance.argmax(1) == np.array([int(r[0]) for r in held])
        top = chance.max(1)
        self.sure = min((t for t in top if right[top >= t].mean() >= PRECISION), default=1.0)
        self.words = {w: i for i, w in enumerate(sorted({w for g in grams for w in g.split(b" ")}))}
        self.single = {self.words[g]: place[g] for g in grams if b" " not in g}
        pairs = sorted((self.words[a] * len(self.words) + self.words[b], place[g]) for g in grams if b" " in g
                       for a, b in [g.split(b" ")])
        self.pairs, self.pair_place = (np.array(x) for x in zip(*pairs))
        code = lambda text: {self.words[a] * len(self.words) + self.words[b] for a, b in zip(_words(text), _words(text)[1:])}
        known = {family: [code(text) for text in texts] for family, texts in NOTICES.items()}
        # Per notice its family, window size, 2-grams and which of those no other family has.
        self.notices = []
        for family, notices in known.items():
            others = set().union(*(n for f, ns in known.items() if f != family for n in ns))
            self.notices += [(family, len(text.split()) * 3 // 2 + MORE_WORDS, sorted(n), [g not in others for g in sorted(n)])
                             for text, n in zip(NOTICES[family], notices)]

    def _chance(self, scores: np.ndarray) -> np.ndarray:
        scores = scores + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def _passages(self, owner: np.ndarray, key: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, str]]:
        """(first word, end, family) of the passages that match a notice; of those
        that overlap, the one that shares the most with its notice."""
        hits = np.flatnonzero(np.isin(key, self.pairs))
        found = []
        for family, width, grams, own in self.notices:
            least = LEAST_SHARED * len(grams)
            here = hits[np.isin(key[hits], grams)]
            stop = np.minimum(here + width - 1, ends[owner[here]] - 1)
            some = np.searchsorted(here, stop) - np.arange(len(here)) >= least
            start, stop = here[some], stop[some]
            if not len(start):
                continue
            shared, only, last = np.zeros(len(start), int), np.zeros(len(start), bool), start.copy()
            for gram, alone in zip(grams, own):
                places = np.append(here[key[here] == gram], len(key) + width)
                first = places[np.searchsorted(places, start)]
                inside = first < stop
                shared += inside
                only |= inside & alone
                last = np.where(inside, np.maximum(last, first), last)
            good = (shared >= least) & only
            found += [(-n, b - a, a, b + 2, family) for n, a, b in zip(*(x[good].tolist() for x in (shared, start, last)))]
        taken = np.zeros(len(owner) + 1, bool)
        kept = []
        for *_, a, b, family in sorted(found):
            if not taken[a:b].any():
                taken[a:b] = True
                kept.append((a, b, family))
        return sorted(kept)

    def classify(self, texts: pa.Array) -> list[tuple[int, int, str, str, float]]:
        """(text, line, notice, family, probability) of the notices in ``texts``."""
        owner, names, which = split_words(texts)
        if len(owner) < 2:
            return []
        ids = np.array([self.words.get(w, -1) for w in names], np.int64)[which]
        key = np.where((ids[:-1] >= 0) & (ids[1:] >= 0) & (owner[:-1] == owner[1:]), ids[:-1] * len(self.words) + ids[1:], -1)
        ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
        found, current, data, places = [], -1, b"", []
        for a, b, family in self._passages(owner, key, ends):
            at = np.minimum(np.searchsorted(self.pairs, key[a:b - 1]), len(self.pairs) - 1)
            features = [self.single[i] for i in ids[a:b].tolist() if i in self.single]
            features += self.pair_place[at[self.pairs[at] == key[a:b - 1]]].tolist()
            chance = self._chance(self.weights[features].sum(0, keepdims=True) / (b - a) ** 0.5)[0]
            sure = self.names[chance.argmax()] == family and chance.max() >= self.sure
            text = int(owner[a])
            if text != current:
                current, data = text, texts[text].as_py().encode()
                places = [m.span() for m in WORD.finditer(data)]
            begin = int(ends[text - 1]) if text else 0
            first, last = places[a - begin][0], places[b - 1 - begin][1]
            found.append((text, data.count(b"\n", 0, first), data[first:last].decode(), family if sure else UNKNOWN, float(chance.max())))
        return found


def licence_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, paragraph, notice, family, probability) per licence notice in ``docs``;
    ``paragraph`` is the line on which the notice begins, from 0.

    Null and empty texts have no notices.  Rows that repeat are reported alike."""
    model = docs.sparkSession.sparkContext.broadcast(Classifier(docs.sparkSession))  # as large as ``NOTICES``
    kind = docs.schema[id_column].dataType.simpleString()

    def of_batches(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                found = model.value.classify(part.column(1))
                if found:
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(rows)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                        ["id", "paragraph", "notice", "family", "probability"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(of_batches, f"id {kind}, paragraph int, notice string, family string, probability double"
                           ).withColumnRenamed("id", id_column)
