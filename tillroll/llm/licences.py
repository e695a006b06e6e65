"""Licence notices in documents, found by a trained classifier of paragraphs.

A logistic regression over the one- to three-word sequences of a paragraph tells the families of
licences and "unknown" apart.  It is trained on notices of each family, with words dropped and
other text around them, and on ordinary text, some of it about licences.  The sharpness of its
probabilities is set on examples kept from training.  A prediction counts only if one of the
family's notices is confirmed in the paragraph by comparing their word sequences.

Every document has one row; null and empty texts and those without licences have an empty list.
Repeated rows are kept, and other columns are not read.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

WORD = re.compile(r"\w+")
SURE = 0.5  # least probability of a family
CONFIRMED = 0.7  # least share of a notice's word sequences that the paragraph must hold
LENGTH = 3  # words in the longest sequence

# Usual notices of each family, and the first sentences of its licence text.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "distributed under the terms of the Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License", "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Licensed under the BSD license", "use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
        "Released under the GPL", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": [
        "under the terms of the GNU Lesser General Public License",
        "licensed under the LGPL", "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": [
        "under the terms of the GNU Affero General Public License",
        "licensed under the AGPL", "SPDX-License-Identifier: AGPL-3.0-only"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "licensed under the MPL", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0", "Licensed under CC BY-NC-SA 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0": [
        "released into the public domain under CC0",
        "This is free and unencumbered software released into the public domain"],
}
# Text that speaks of licences without granting one, and plain text.
OTHER = [
    "the driver was asked for a license and registration", "her fishing license was renewed in may",
    "all rights reserved by the publisher of this version", "please read the terms of the contract",
    "the general public is asked to use the other door", "he released the files to the foundation",
    "the students at mit built a new source of light", "the apache lived in the south west",
    "a person may obtain a copy of the form free of charge", "this work is subject to review",
    "the software was distributed in binary and source forms", "a license is needed to sell wine",
    "cc the other members by mail", "the warranty of the washing machine has run out",
    "permission to enter the building is granted by the guard", "use of the file is permitted",
]
PLAIN = frozenset("""a all and any are as at by copy except file following for
form forms free general in into is it may not of on or other person published public released
source subject terms that the this to under use v version with without you work""".split())


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def sequences(words: list[str], telling: frozenset[str] | None = None) -> set[str]:
    """Sequences of up to LENGTH words, those only with a telling word if given."""
    if telling is None:
        starts = range(len(words))
    else:
        hits = [i for i, w in enumerate(words) if w in telling]
        starts = sorted({j for i in hits for j in range(max(0, i - LENGTH + 1), i + 1)})
    return {" ".join(words[i:i + n]) for i in starts for n in range(1, LENGTH + 1)
            if i + n <= len(words)
            and (telling is None or not telling.isdisjoint(words[i:i + n]))}


class Classifier:
    """Softmax regression over sparse word sequences; class 0 is "unknown"."""

    def __init__(self, seed: int = 11, copies: int = 40, steps: int = 300):
        self.families = ["unknown", *NOTICES]
        notices = [(k + 1, words_of(n)) for k, own in enumerate(NOTICES.values()) for n in own]
        self.telling = frozenset(w for _, own in notices for w in own if w not in PLAIN)
        self.notices = [[sequences(own) for k, own in notices if k == i]
                        for i in range(len(self.families))]
        random = np.random.default_rng(seed)
        plain = [w for text in OTHER for w in words_of(text)]
        examples, labels = [], []
        for label, own in notices + [(0, words_of(t)) for t in OTHER] * 2:
            for _ in range(copies):
                kept = [w for w in own if random.random() > 0.08]
                around = random.choice(plain, size=(2, 6)).tolist()
                examples.append(sequences(around[0] + kept + around[1], self.telling))
                labels.append(label)
        own = [sequences(own, self.telling) for _, own in notices]
        other = [sequences(words_of(t), self.telling) for t in OTHER]
        self.column = {s: i for i, s in enumerate(sorted(set().union(*own, *other)))}
        x = np.zeros((len(examples), len(self.column)))
        for row, own in enumerate(examples):
            x[row, [self.column[s] for s in own if s in self.column]] = 1
        y = np.eye(len(self.families))[labels]
        test = np.arange(len(x)) % 5 == 0
        self.weights = np.zeros((x.shape[1], y.shape[1]))
        self.bias = np.zeros(y.shape[1])
        self.bias[0] = 1.0  # a paragraph that says nothing is unknown
        for _ in range(steps):
            off = self.softmax(x[~test] @ self.weights + self.bias) - y[~test]
            self.weights -= 2.0 * (x[~test].T @ off / (~test).sum() + 1e-4 * self.weights)
        logits = x[test] @ self.weights + self.bias
        self.sharpness = min(np.linspace(0.3, 3, 28), key=lambda s: -np.log(
            (self.softmax(logits * s) * y[test]).sum(axis=1) + 1e-12).mean())

    @staticmethod
    def softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=-1, keepdims=True))
        return x / x.sum(axis=-1, keepdims=True)

    def find(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, its probability and the confirmed share of its best notice."""
        words = words_of(paragraph)
        if self.telling.isdisjoint(words):
            return None
        columns = [self.column[s] for s in sequences(words, self.telling) if s in self.column]
        chance = self.softmax((self.weights[columns].sum(axis=0) + self.bias) * self.sharpness)
        best = int(chance.argmax())
        if best == 0 or chance[best] < SURE:
            return None
        there = sequences(words)
        confirmed = max(len(n & there) / len(n) for n in self.notices[best])
        if confirmed < CONFIRMED:
            return None
        return self.families[best], float(chance[best]), confirmed


@cache
def classifier() -> Classifier:
    """The worker's classifier; training takes about a second and always gives the same one."""
    return Classifier()


def find_licences(docs: DataFrame, text_column: str = "text", name: str = "licences") -> DataFrame:
    """Add the licence notices of each text: paragraph (from 1), family, probability, confirmed."""

    @F.pandas_udf("array<struct<paragraph:int,family:string,probability:double,confirmed:double>>")
    def of(texts: pd.Series) -> pd.Series:
        own = classifier()
        return pd.Series([[
            dict(zip(("paragraph", "family", "probability", "confirmed"), (i, *found)))
            for i, p in enumerate((t or "").split("\n"), 1) if (found := own.find(p))]
            for t in texts], dtype=object)

    return docs.withColumn(name, of(F.col(f"`{text_column}`")))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families named in each document, and where."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return find_licences(docs).select(
        "doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")
