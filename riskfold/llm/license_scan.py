"""Licence notices in documents: short phrases by name, and longer notices by their words.

The notices are found as an exact set-similarity join between the blocks of each text and the templates
below. A template's words are ordered by how often the whole corpus has them, rarest first. A block that
holds enough of a template must hold one of its rarest words (prefix filter), have enough words
(length filter), and have enough of the template left after the first word they share (positional
filter); only then are the two sets compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.text_arrays import ALPHANUMERIC, Words, chunks, split_words

#: Names of licences and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The characteristic sentence of each licence's notice, and its label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "apache": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
#: Texts are compared in blocks of this many words that overlap by half, so a notice of half a block is whole in one.
BLOCK_WORDS = 80


def _hashes(texts: list[str]) -> Words:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC)


def _phrase_hits(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin, in words of the chunk, and which phrase it is."""
    phrases, own = _hashes(list(PHRASES)), words.hashes
    found = [np.empty((2, 0), np.int64)]
    for k, (low, high) in enumerate(zip(phrases.bounds[:-1], phrases.bounds[1:], strict=True)):
        size = high - low
        at = np.flatnonzero(own[: max(0, len(own) - size + 1)] == phrases.hashes[low])
        for i in range(1, size):
            at = at[own[at + i] == phrases.hashes[low + i]]
        text = np.searchsorted(words.bounds, at, side="right") - 1
        at = at[at + size <= words.bounds[text + 1]]
        found.append(np.stack([at, np.full(len(at), k)]))
    return tuple(np.concatenate(found, axis=1))


def template_word_counts(docs: DataFrame) -> dict[int, int]:
    """How often the corpus has each word of the notices, by the word's hash."""
    wanted = np.unique(_hashes(list(NOTICES.values())).hashes)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for part in chunks(batches):
            own = split_words(part.column("text"), ALPHANUMERIC).hashes
            at = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            counts += np.bincount(at[wanted[at] == own], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(counts)], names=["word", "n"])

    total = docs.select("text").mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(wanted.tolist(), [0] * len(wanted), strict=True))
    return counts | {w % (1 << 64): n for w, n in zip(total.column("word").to_pylist(), total.column("n").to_pylist(), strict=True)}


class NoticeIndex:
    """The templates' words in global order, with the prefix words that any matching block must hold."""

    def __init__(self, counts: dict[int, int], percent: int):
        self.labels, words = list(NOTICES), _hashes(list(NOTICES.values()))
        order = lambda word: (counts.get(word, 0), word)
        self.templates = [sorted(set(words.hashes[a:b].tolist()), key=order) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        self.needed = [math.ceil(len(t) * percent / 100) for t in self.templates]
        self.prefix: dict[int, list[tuple[int, int]]] = {}
        for k, (template, needed) in enumerate(zip(self.templates, self.needed, strict=True)):
            for place, word in enumerate(template[: len(template) - needed + 1]):
                self.prefix.setdefault(word, []).append((k, place))
        self.rare = np.sort(np.array(list(self.prefix), np.uint64))

    def search(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """(text, label, share of the template) for every block that holds enough of a template."""
        own = words.hashes
        at = np.minimum(np.searchsorted(self.rare, own), len(self.rare) - 1)
        hits = np.flatnonzero(self.rare[at] == own)
        texts = np.searchsorted(words.bounds, hits, side="right") - 1
        half = BLOCK_WORDS // 2
        # A word stands in the block that begins in its half-block and in the one before.
        places = (hits - words.bounds[texts]) // half
        candidates: dict[tuple[int, int, int], int] = {}
        for text, place, word in zip(texts.tolist(), places.tolist(), own[hits].tolist(), strict=True):
            for template, position in self.prefix[word]:
                for block in {place, max(0, place - 1)}:
                    key = (text, block, template)
                    candidates[key] = min(position, candidates.get(key, position))
        blocks: dict[tuple[int, int], set[int]] = {}
        for (text, block, k), position in candidates.items():
            if (text, block) not in blocks:
                low = int(words.bounds[text]) + block * half
                blocks[text, block] = set(own[low : min(low + BLOCK_WORDS, int(words.bounds[text + 1]))].tolist())
            block_words, template, needed = blocks[text, block], self.templates[k], self.needed[k]
            if len(block_words) < needed or len(template) - position < needed:
                continue
            shared = len(block_words.intersection(template))
            if shared >= needed:
                yield text, self.labels[k], shared / len(template)


def scan_licenses(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Licence phrases and notices of every row of (doc_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Returns doc_id, n_words,
    n_base (places of PHRASES), first_word and last_word (the first and last such place, in words from 0, or
    NULL), base_labels (of the phrases), labels (also of NOTICES, where a block of the text holds at least
    ``percent`` hundredths of the notice's distinct words) and score (1 for a phrase, else the largest share
    of a notice found, else 0). Labels are distinct, sorted and joined by commas. NULL texts count as empty.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(template_word_counts(docs), percent))
    phrase_labels = list(PHRASES.values())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            places: dict[int, list[tuple[int, str]]] = {}
            at, which = _phrase_hits(words)
            texts = np.searchsorted(words.bounds, at, side="right") - 1
            for text, place, k in zip(texts.tolist(), at.tolist(), which.tolist(), strict=True):
                places.setdefault(text, []).append((place - int(words.bounds[text]), phrase_labels[k]))
            notices: dict[int, dict[str, float]] = {}
            for text, label, share in index.value.search(words):
                own = notices.setdefault(text, {})
                own[label] = max(share, own.get(label, 0.0))
            found = []
            for text in range(part.num_rows):
                base, more = places.get(text, []), notices.get(text, {})
                starts, labels = [p for p, _ in base], {label for _, label in base}
                score = 1.0 if base else max(more.values(), default=0.0)
                found.append((len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | set(more))), score))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.bounds)), *columns],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
