"""Licence notices in document text, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a
paragraph, or says that it is a notice of no known family, or no notice at
all. It is trained on wordings built from the notices below and on ordinary
paragraphs of the corpus. A family only stands if the paragraph also resembles
one of the family's notices; otherwise the licence is reported as unknown.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import batch_columns
from courtside.llm.text_arrays import TextChunk, Words, find_words, mix, span_hashes, text_chunks

UNKNOWN, NONE = "unknown", "none"
# Names under which notices refer to a licence, by family
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0", "the Apache-2.0 license"],
    "MIT": ["the MIT License", "the MIT/X11 license", "MIT license terms"],
    "BSD": ["the BSD 3-Clause License", "the BSD 2-Clause License", "a BSD-style license"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License, version 2 or later",
            "GPLv3", "GPL-2.0-or-later"],
    "LGPL": ["the GNU Lesser General Public License, version 3", "LGPL-2.1", "LGPLv3"],
    "AGPL": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
    "ISC": ["the ISC License"],
    "CC0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal public domain dedication"],
    "CC-BY": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
# Made-up names that stand for licences of no known family
UNKNOWN_NAMES = ["the Northwind Public License", "the Example Community License 1.1", "a custom license",
                 "the license in the accompanying file", "our terms of use", "the vendor source license, version 4"]
FRAMES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.",
          "This software is made available under {}.", "This file is subject to {}.", "License: {}",
          "You may use this content under the terms of {}.", "Published under {}. All other rights reserved.",
          "Copyright the authors. Licensed under {}."]
# The parts of standard licence texts and file headers that tell them apart.
# Disclaimers are left out: several licences share them.
TEXTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met: Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce "
            "the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
            "other materials provided with the distribution."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"],
    "AGPL": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"],
}
# Made-up sentences that speak of licences without granting any
TALK = ["She renewed her driving licence last week and paid the fee at the office.",
        "The company lost its licence to sell alcohol after the inspection.",
        "Many projects choose a permissive license because lawyers find it easy to read.",
        "The committee discussed copyright law and the rights of authors for two hours.",
        "You need permission from the owner before you enter the building.",
        "The court ruled that the license had expired and the rights went back to the author.",
        "Which license fits your software depends on what others may do with the code.",
        "He asked for permission to copy the report, but nobody answered."]

_BITS = 18
# Paragraphs are classified in windows of so many words, one every few words, so
# that a notice weighs the same however long its paragraph is. Licence texts are
# learned in pieces of which every window of the text holds one.
WINDOW, STEP, PIECE = 16, 4, 12
# Letters and digits; everything else but the line break separates words
_WORDS = np.full(256, 0x20, np.uint8)
_WORDS[0x80:] = np.arange(0x80, 0x100)
_WORDS[0x30:0x3A] = np.arange(0x30, 0x3A)
_WORDS[0x41:0x5B] = _WORDS[0x61:0x7B] = np.arange(0x61, 0x7B)
_NOTICE = "licen[cs]|copyright|permission|rights"


def _paragraphs(chunk: TextChunk) -> tuple[np.ndarray, Words, Words]:
    """Starts of all lines, the words of each line, and those of each
    paragraph: lines that follow each other without an empty one between."""
    breaks = np.flatnonzero(chunk.data == 0x0A) + 1
    starts = np.unique(np.concatenate([chunk.offsets[:-1], breaks[breaks < len(chunk.data)]]))
    ends = np.append(starts, len(chunk.data))
    lines = find_words(TextChunk(0, _WORDS[chunk.data], ends))
    filled = lines.counts > 0
    opens = np.ones(len(starts), bool)
    opens[1:] = ~(filled[1:] & filled[:-1]) | np.isin(starts[1:], chunk.offsets)
    borders = np.append(lines.row_ends[:-1][opens], lines.row_ends[-1])
    return starts, lines, Words(lines.starts, lines.ends, borders)


def _ngrams(chunk: TextChunk, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed runs of one, two and three words, the paragraph of each, and its
    first and last word."""
    hashes, line = span_hashes(_WORDS[chunk.data], words.starts, words.ends), words.rows
    codes, firsts, lasts, run = [], [], [], np.zeros(len(hashes), np.uint64)
    for size in (1, 2, 3):
        n = max(len(hashes) - size + 1, 0)
        run = mix(run[:n] + hashes[size - 1:] * np.uint64(2 * size + 1))
        held = np.flatnonzero(line[:n] == line[size - 1:])
        codes.append((run[held] >> np.uint64(64 - _BITS)).astype(np.int64))
        firsts.append(held)
        lasts.append(held + size - 1)
    first = np.concatenate(firsts)
    return np.concatenate(codes), line[first], first, np.concatenate(lasts)


def _windows(words: Words, lines: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deal n-grams to the windows of their lines. Returns pairs of an n-gram
    and a window that holds it, and the line of each window."""
    counts = words.counts
    number = np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1
    start = np.cumsum(number) - number
    begin, end = first - words.row_ends[lines], last - words.row_ends[lines]
    newest = np.minimum(begin // STEP, number[lines] - 1)
    grams, windows = [], []
    for back in range(WINDOW // STEP):
        at = newest - back
        held = np.flatnonzero((at >= 0) & (end < at * STEP + WINDOW))
        grams.append(held)
        windows.append((start[lines] + at)[held])
    return np.concatenate(grams), np.concatenate(windows), np.repeat(np.arange(len(counts)), number)


@dataclass
class LicenceModel:
    """``place`` maps hashed n-grams to rows of ``weights`` (-1: no weight),
    whose columns are ``families``; ``temperature`` calibrates the scores.
    ``templates`` has each family's notices as sets of n-grams."""

    families: list[str]
    place: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    templates: dict[str, list[np.ndarray]]

    def probabilities(self, codes: np.ndarray, lines: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Class probabilities of the ``chosen`` lines, which ascend."""
        at = self.place[codes]
        row = np.minimum(np.searchsorted(chosen, lines), max(len(chosen) - 1, 0))
        held = (at >= 0) & (chosen[row] == lines) if len(chosen) else np.zeros(len(at), bool)
        seen = np.unique(row[held] * len(self.weights) + at[held])
        row, at = np.divmod(seen, len(self.weights))
        scores = np.tile(self.bias, (len(chosen), 1))
        np.add.at(scores, row, self.weights[at])
        return _softmax(scores / self.temperature)

    def likeness(self, family: str, codes: np.ndarray) -> tuple[float, np.ndarray]:
        """The largest part of a notice of the family that the n-grams
        contain, and that notice; for an unknown family, of any notice."""
        own = np.unique(codes)
        known = [family] if family != UNKNOWN else [f for f in self.templates if f != NONE]
        return max(((len(np.intersect1d(own, t, assume_unique=True)) / len(t), t)
                    for f in known for t in self.templates.get(f, [])), key=lambda x: x[0])


@dataclass
class Notice:
    """A notice found in a paragraph (``line``), with its first and last word."""

    line: int
    family: str
    probability: float
    likeness: float
    first: int
    last: int

    def meets(self, other: Notice) -> bool:
        return self.line == other.line and self.first <= other.last and other.first <= self.last


def _single(found: list[Notice]) -> list[Notice]:
    """One notice for each place: windows see parts of the same notice, and
    some parts read like another family. ``found`` is in the order of lines."""
    out: list[Notice] = []
    for _, group in itertools.groupby(found, key=lambda n: n.line):
        joined: list[Notice] = []
        for new in group:
            old = next((n for n in reversed(joined) if n.family == new.family and n.meets(new)), None)
            if old is None:
                joined.append(new)
                continue
            best = max(old, new, key=lambda n: (n.likeness, n.probability))
            old.likeness, old.probability = best.likeness, best.probability
            old.first, old.last = min(old.first, new.first), max(old.last, new.last)
        kept: list[Notice] = []
        for notice in sorted(joined, key=lambda n: (n.family == UNKNOWN, -n.likeness, -n.probability, n.first)):
            if not any(notice.meets(other) for other in kept):
                kept.append(notice)
        out += sorted(kept, key=lambda n: n.first)
    return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def _features(texts: list[str]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for chunk in text_chunks(pa.array(texts, pa.string())):
        flat = TextChunk(0, np.where(chunk.data == 0x0A, 0x20, chunk.data).astype(np.uint8), chunk.offsets)
        codes, rows, _, _ = _ngrams(flat, find_words(TextChunk(0, _WORDS[flat.data], flat.offsets)))
        order = np.argsort(rows, kind="stable")
        out += [np.unique(part) for part in np.split(codes[order], np.searchsorted(rows[order], np.arange(1, chunk.rows)))]
    return out


def train_licences(ordinary: list[str], rounds: int = 300, decay: float = 1e-4) -> LicenceModel:
    """Fit the classifier on built notices and ``ordinary`` paragraphs. Every
    fifth built notice is held out to calibrate the probabilities."""
    notices = [(family, frame.format(name)) for family, names in [*NAMES.items(), (UNKNOWN, UNKNOWN_NAMES)]
               for name, frame in itertools.product(names, FRAMES)]
    for family, texts in TEXTS.items():
        for words in map(str.split, texts):
            notices += [(family, " ".join(words[i:i + PIECE])) for i in range(0, len(words) - PIECE + 1, STEP)
                        for _ in range(3)]
    ordinary = ordinary + 3 * TALK
    families = [*NAMES, UNKNOWN, NONE]
    labels = np.array([families.index(f) for f, _ in notices] + [len(families) - 1] * len(ordinary))
    with np.errstate(over="ignore"):
        sets = _features([t for _, t in notices] + ordinary)
    vocabulary = np.unique(np.concatenate(sets[:len(notices)]))
    place = np.full(1 << _BITS, -1, np.int64)
    place[vocabulary] = np.arange(len(vocabulary))
    x = np.zeros((len(sets), len(vocabulary)), np.float32)
    for i, codes in enumerate(sets):
        at = place[codes]
        x[i, at[at >= 0]] = 1
    held = np.arange(len(sets)) % 5 == 4
    y = np.eye(len(families), dtype=np.float32)[labels]
    # all families and ordinary text weigh the same as groups
    group = np.bincount(labels[~held], minlength=len(families))[labels]
    weight = ((~held) / np.maximum(group, 1) / len(families))[:, None].astype(np.float32)
    weights, bias = np.zeros((x.shape[1], len(families)), np.float32), np.zeros(len(families), np.float32)
    for _ in range(rounds):
        slope = (_softmax(x @ weights + bias) - y) * weight
        weights -= 4 * (x.T @ slope + decay * weights)
        bias -= 4 * slope.sum(0)
    scores = (x @ weights + bias)[held]
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(scores)), labels[held]] + 1e-12).mean()
            for t in np.geomspace(0.25, 4, 25)}
    templates: dict[str, list[np.ndarray]] = {}
    for (family, _), codes in zip(notices, sets):
        if not any(np.array_equal(codes, t) for t in templates.setdefault(family, [])):
            templates[family].append(codes)
    return LicenceModel(families, place, weights, bias, float(min(loss, key=loss.get)), templates)


def ordinary_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 500,
                        paragraphs: int = 2000) -> list[str]:
    """At most ``paragraphs`` lines without any licence wording from
    ``documents`` documents, those with the smallest hashes of their key; they
    teach the classifier what ordinary text looks like."""
    chosen = docs.select(F.col(key).alias("k")).orderBy(F.xxhash64("k"), "k").limit(documents)
    lines = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
             .select(F.explode(F.split("t", "\n")).alias("line")).distinct()
             .where((F.trim("line") != "") & ~F.col("line").rlike(f"(?i){_NOTICE}")))
    return [row.line for row in lines.orderBy(F.xxhash64("line"), "line").limit(paragraphs).collect()]


def scan_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text",
                  least_likeness: float = 0.5) -> DataFrame:
    """One row per licence notice in the whole text of every document.

    Returns ``key, paragraph`` (number of the line in which the notice begins,
    from 0)``, family, probability, likeness`` (the part of one of the family's
    notices that stands there, 0 to 1) and ``notice`` (its line; where it runs
    over several lines, or its line has more than ``WINDOW`` words, the words
    that are like one). Lines without an empty one between are read as one
    text, so that wrapping does not matter. A notice that has less than ``least_likeness`` of the notices of its
    family is reported as ``unknown``, and not at all if it has less than that
    of any notice. A null or empty text has no notices; repeated rows are
    scanned alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        own = shared.value
        none = own.families.index(NONE)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                starts, by_line, words = _paragraphs(chunk)
                codes, lines, first, last = _ngrams(chunk, words)
                # words that no notice has say nothing
                known = np.flatnonzero(own.place[codes] >= 0)
                codes, first, last = codes[known], first[known], last[known]
                grams, windows, line_of = _windows(words, lines[known], first, last)
                order = np.argsort(windows, kind="stable")
                grams, windows = grams[order], windows[order]
                chosen = np.unique(windows)
                odds = own.probabilities(codes[grams], windows, chosen)
                notices = []
                for at in np.flatnonzero(odds.argmax(1) != none).tolist():
                    held = grams[slice(*np.searchsorted(windows, [chosen[at], chosen[at] + 1]))]
                    family = own.families[int(odds[at].argmax())]
                    likeness, notice = own.likeness(family, codes[held])
                    if likeness < least_likeness and family != UNKNOWN:
                        family = UNKNOWN
                        likeness, notice = own.likeness(family, codes[held])
                    if not likeness or likeness < least_likeness:
                        continue
                    # the longest runs of words in common tell where it stands
                    held = held[np.isin(codes[held], notice)]
                    size = last[held] - first[held]
                    held = held[size == size.max()]
                    notices.append(Notice(int(line_of[chosen[at]]), family, float(odds[at].max()), likeness,
                                          int(first[held].min()), int(last[held].max())))
                found = []
                for notice in _single(notices):
                    line, until = np.searchsorted(by_line.row_ends, [notice.first, notice.last], side="right") - 1
                    document = int(np.searchsorted(chunk.offsets, starts[line], side="right")) - 1
                    begin, end = starts[line], starts[line + 1] if line + 1 < len(starts) else len(chunk.data)
                    if until > line or by_line.counts[line] > WINDOW:
                        begin, end = words.starts[notice.first], words.ends[notice.last]
                    found.append((document, int(line) - int(np.searchsorted(starts, chunk.offsets[document])),
                                  notice.family, notice.probability, notice.likeness,
                                  chunk.data[begin:end].tobytes().decode("utf-8", "replace").strip()))
                if found:
                    row, paragraph, family, probability, likeness, notice = map(list, zip(*found))
                    yield batch_columns({
                        "key": batch.column(0).take(pa.array([chunk.first + r for r in row])),
                        "paragraph": pa.array(paragraph, pa.int32()), "family": pa.array(family, pa.string()),
                        "probability": pa.array(probability, pa.float64()),
                        "likeness": pa.array(likeness, pa.float64()), "notice": pa.array(notice, pa.string())})

    key_type = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, f"key {key_type}, paragraph int, family string, probability double, "
                             "likeness double, notice string").withColumnRenamed("key", key))
