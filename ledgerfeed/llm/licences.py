"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over single words and word pairs tells licence families and
ordinary text apart.  A paragraph reads like a licence if it is less likely to be ordinary
than any held-out ordinary paragraph, and has a phrase of a usual notice.  Its family counts only if the paragraph also has most
of a usual notice of that family; else it is a licence of unknown kind.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.shingles import mix, word_hashes
from ledgerfeed.llm.texts import Block, read_documents, text_blocks, with_text_results

#: Names of each licence family, as notices refer to it.
NAMES = {
    "agpl": ["GNU Affero General Public License, version 3", "AGPL", "AGPLv3"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-3-Clause", "3-Clause BSD License", "BSD-2-Clause"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["GNU General Public License, version 3", "GPL", "GPLv3", "GPL-3.0-or-later"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License, version 3", "LGPL", "LGPLv3", "LGPL-3.0-or-later"],
    "mit": ["MIT License", "MIT"],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"],
    "unlicense": ["Unlicense"],
}
#: How notices refer to a licence by name.
REFERENCES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the terms of the {}.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "SPDX-License-Identifier: {}",
]
_GNU_GRANT = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by the "
    "Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
_GNU_COPY = "You should have received a copy of the {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."


def _gnu(name: str) -> list[str]:
    """The same paragraphs for each kind of work, so that only the licence's name tells the GNU licences apart."""
    return [t.format(work, name) for t in (_GNU_GRANT, _GNU_COPY) for work in ("program", "library", "software")]


#: Usual wordings of the paragraphs in which licences are granted, by family.
GRANTS = {
    "agpl": _gnu("GNU Affero General Public License"),
    "all-rights-reserved": ["All rights reserved.", "Copyright (c) the author. All rights reserved."],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "gpl": _gnu("GNU General Public License"),
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl": _gnu("GNU Lesser General Public License"),
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
}
FAMILIES = sorted(GRANTS.keys() | NAMES.keys())
NOTICES = {
    family: [*GRANTS.get(family, []), *(r.format(name) for name in NAMES.get(family, []) for r in REFERENCES)] for family in FAMILIES
}
#: Documents whose paragraphs teach what ordinary text is, at most; chosen by a hash of doc_id.
ORDINARY_ROWS = 500
FEATURES = 1 << 16
#: A confirmed paragraph has this share of a notice's word pairs, each weighted by how few families have it.
SHARED_PAIRS = 0.6
#: A line may be part of a wrapped notice if this share of its words follow each other in one.
WRAPPED_PAIRS = 1 / 3
_VARIANTS = 10


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the words, and each line's first word, document, first byte and number; lines without words are left out.

    A word has two features, itself and with the one before it in its line; the
    last array has the second one as if the document were a single line.
    """
    hashes, starts, first = word_hashes(block, letters_only=True)
    if not len(hashes):
        return np.empty((0, 2), np.int64), *(np.empty(0, np.int64) for _ in range(5))
    doc = np.repeat(np.arange(len(block)), np.diff(first))
    line = np.cumsum(block.data == 10)[starts]
    new = np.concatenate(([True], (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])))
    begin = np.flatnonzero(new)
    across = mix(np.concatenate((hashes[:1], hashes[:-1])) * np.uint64(3) + hashes)
    pairs = across.copy()
    pairs[begin] = mix(hashes[begin])
    features = (np.stack((hashes, pairs), axis=1) % np.uint64(FEATURES)).astype(np.int64)
    across = (across % np.uint64(FEATURES)).astype(np.int64)
    return features, begin, doc[begin], starts[begin] - block.offsets[doc[begin]], line[begin], across


def _features_of(texts: list[str]) -> list[np.ndarray]:
    """The features of each text, taken as one paragraph."""
    found: list[np.ndarray] = []
    for _, block in text_blocks(pa.array([t.replace("\n", " ") for t in texts], pa.string())):
        features, first, doc, *_ = _lines(block)
        own = dict(zip(doc.tolist(), np.split(features, first[1:])))
        found += [own.get(i, np.empty((0, 2), np.int64)) for i in range(len(block))]
    return found


def _scores(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of ordinary text and of each family for each paragraph."""
    total = np.add.reduceat(weights[features].sum(axis=1), first, axis=0) if len(first) else np.empty((0, weights.shape[1]))
    total = total / np.sqrt(2 * np.diff(np.append(first, len(features))))[:, None] if len(first) else total
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


class LicenceModel:
    """Weights for ordinary text and each family, and the least confidence that counts."""

    def __init__(self, ordinary: list[str]):
        notices = [(t, i) for i, family in enumerate(FAMILIES, 1) for t in NOTICES[family]]
        pairs = [np.unique(f[1:, 1]) for f in _features_of([t for t, _ in notices])]
        self.pairs = np.concatenate(pairs)
        self.starts = np.cumsum([0, *map(len, pairs)])[:-1]
        self.kinds = np.array([kind for _, kind in notices])
        # phrases that most families have, such as "licensed under the", tell nothing
        families = np.zeros((len(FAMILIES) + 1, FEATURES), bool)
        families[np.repeat(self.kinds, list(map(len, pairs))), self.pairs] = True
        self.in_notices = families.any(axis=0)
        self.telling = np.log(len(FAMILIES) / np.maximum(families.sum(axis=0), 1)) + 1e-3
        self.whole = np.add.reduceat(self.telling[self.pairs], self.starts)
        pick = random.Random(0)
        texts, kinds = [], []
        for text, kind in notices:
            words = text.split(" ")
            for _ in range(_VARIANTS):  # notices as they are met: with other words around or a word missing
                own = [w for w in words if len(words) < 5 or pick.random() > 0.05]
                texts.append(" ".join(own))
                kinds.append(kind)
        # sampled documents have notices too, which are no ordinary text
        for text, features in zip(ordinary, _features_of(ordinary)):
            if len(features) and not self._shared(features).any():
                texts.append(text)
                kinds.append(0)
        features, kinds = _features_of(texts), np.array(kinds)
        held = np.arange(len(kinds)) % 5 == 0
        self.weights = self._fit([f for f, h in zip(features, held) if not h], kinds[~held])
        # the unknown class: what no held-out ordinary paragraph reaches
        apart = [f for f, h in zip(features, held) if h]
        first = np.cumsum([0, *map(len, apart)])[:-1]
        scores = 1 - _scores(self.weights, np.concatenate(apart), first)[kinds[held] == 0, 0]
        self.threshold = float(min(max(0.5, scores.max(initial=0.0)), 0.9))

    def _fit(self, features: list[np.ndarray], kinds: np.ndarray) -> np.ndarray:
        flat, first = np.concatenate(features), np.cumsum([0, *map(len, features)])[:-1]
        owner = np.repeat(np.arange(len(features)), list(map(len, features)))
        size = np.sqrt(2 * np.bincount(owner))
        used, at = np.unique(flat, return_inverse=True)
        at = at.reshape(flat.shape)
        weights = np.zeros((len(used), len(FAMILIES) + 1))
        speed = np.full_like(weights, 1e-6)
        wanted = np.eye(len(FAMILIES) + 1)[kinds]
        for _ in range(60):
            error = (wanted - _scores(weights, at, first)) / size[:, None]
            slope = np.stack(
                [np.bincount(at.ravel(), np.repeat(error[owner, c], 2), len(used)) for c in range(weights.shape[1])], axis=1
            )
            slope -= 1e-3 * weights
            speed += slope**2
            weights += 0.3 * slope / np.sqrt(speed)
        full = np.zeros((FEATURES, weights.shape[1]), np.float32)
        full[used] = weights
        return full

    def _shared(self, features: np.ndarray) -> np.ndarray:
        """The families of which the paragraph has most of a notice."""
        own = np.zeros(FEATURES)
        own[features[1:, 1]] = self.telling[features[1:, 1]]
        return self.kinds[np.add.reduceat(own[self.pairs], self.starts) >= SHARED_PAIRS * self.whole]

    def notices(self, block: Block) -> list[list[dict]]:
        features, first, doc, begin, line, across = _lines(block)
        found: list[list[dict]] = [[] for _ in range(len(block))]
        scores = _scores(self.weights, features, first)
        ends = np.append(first, len(features))
        # by its first line: kind (0 if unknown) and score
        kinds: dict[int, tuple[int, float]] = {}
        for i in np.flatnonzero(1 - scores[:, 0] >= self.threshold).tolist():
            kind, own = int(scores[i, 1:].argmax()) + 1, features[ends[i] : ends[i + 1]]
            # a few words that the model never met say nothing, so some phrase must be known
            if self.in_notices[own[1:, 1]].any():
                kinds[i] = kind if kind in self._shared(own) else 0, float(1 - scores[i, 0])
        for a, b in self._wrapped(first, doc, line, across):
            joined = features[ends[a] : ends[b]].copy()
            joined[1:, 1] = across[ends[a] + 1 : ends[b]]
            score = _scores(self.weights, joined, np.zeros(1, np.int64))[0]
            kind = int(score[1:].argmax()) + 1
            if 1 - score[0] >= self.threshold and kind in self._shared(joined):
                # its lines are parts of it, unless one is a whole notice of another kind
                own = [i for i in range(a, b) if kinds.get(i, (0,))[0] in (0, kind)]
                for i in own:
                    kinds.pop(i, None)
                if own:
                    kinds[own[0]] = kind, float(1 - score[0])
        for i, (kind, score) in sorted(kinds.items()):
            found[doc[i]].append({"family": FAMILIES[kind - 1] if kind else "unknown", "first_byte": int(begin[i]), "score": score})
        return found

    def _wrapped(self, first: np.ndarray, doc: np.ndarray, line: np.ndarray, across: np.ndarray) -> list[tuple[int, int]]:
        """First and last (exclusive) of neighbouring lines that may be one notice; a blank line ends it."""
        if not len(first):
            return []
        part = np.add.reduceat(self.in_notices[across].astype(np.int64), first) >= WRAPPED_PAIRS * np.diff(np.append(first, len(across)))
        follows = part[1:] & part[:-1] & (doc[1:] == doc[:-1]) & (line[1:] == line[:-1] + 1)
        edge = np.diff(np.concatenate(([0], follows.astype(np.int8), [0])))
        return list(zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + 1).tolist()))


def learn_licences(docs: DataFrame, rows: int = ORDINARY_ROWS) -> LicenceModel:
    """Learn from the usual notices and from the paragraphs of up to ``rows`` documents."""
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return LicenceModel([line for r in chosen.orderBy("doc_id", "text").collect() for line in (r["text"] or "").split("\n")])


def find_licences(docs: DataFrame, model: LicenceModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``notices``: family, first byte and score of each paragraph that reads like one.

    A paragraph is a line, or neighbouring lines over which a usual notice is
    wrapped.  ``unknown`` is one that reads like a licence but matches
    no usual notice.  The score tells how sure it is that the paragraph is no ordinary text.  Missing and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "notices array<struct<family:string,first_byte:int,score:double>>"
    return with_text_results(docs, lambda block: {"notices": shared.value.notices(block)}, schema, keep)


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence families named in each document, and where."""
    docs = read_documents(spark, location)
    found = find_licences(docs, learn_licences(docs), ["doc_id"])
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
