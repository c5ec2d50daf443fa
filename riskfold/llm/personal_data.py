"""Personal data in texts: fixed patterns, and a sequence model for what they miss.

The patterns find e-mail and network addresses, card and telephone numbers. A linear-chain conditional random
field labels the words around anything with a digit or an @ by their shapes, and adds telephone numbers in
local forms, identity numbers and secrets such as access keys. It is trained from a small table of
labelled sentences that ``labelled_sentences`` builds, and decodes many windows at once.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskfold.llm.text_arrays import chunks

KINDS = ("email", "ip", "card", "phone")
#: "none" and the kinds that the model tells apart; those after KINDS are its own.
LABELS = ("none", *KINDS, "id", "secret")
#: What the model adds. The other kinds have patterns that check every digit, so what those reject is no such data.
ADDED = ("phone", "id", "secret")
ORDER = {kind: i for i, kind in enumerate(LABELS)}

# \G is where the search goes on: a match may begin there or where no character of its first run stands
# before. Other starts within a run can't succeed where the run's start failed, and trying them takes quadratic time.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text)]
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return found


#: Words that announce personal data.
CUES = frozenset("call phone tel telephone mobile fax mail email e-mail contact card visa ssn passport id account iban key token secret password login ip address server host".split())
_WIDTH = 4096
_AROUND = '"\'`.,;:!?*$#%&<>[]{}'


def word_features(word: str) -> tuple[int, int, int]:
    """Hashed features of a word: its shape, its length and whether it is a cue."""
    return _kept_features(word) if len(word) <= _KEPT else _features(word)


def _features(word: str) -> tuple[int, int, int]:
    core = word.strip(_AROUND)
    if len(core) >= 20 and re.fullmatch(r"[A-Za-z0-9_+/=-]+", core) and re.search("[0-9]", core) and re.search("[A-Za-z]", core):
        shape = "long code"
    else:
        shape = re.sub("[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", core))[:40]
    slot = lambda name: zlib.crc32(name.encode()) % _WIDTH
    return slot(f"shape {shape}"), slot(f"length {min(len(core) // 3, 12)}"), slot(f"cue {core.lower() if core.lower() in CUES else ''}")


#: Features of words up to this length are kept for the next time; longer words would fill the memory.
_KEPT = 200
_kept_features = lru_cache(maxsize=100_000)(_features)


def _emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scores (sequence, word, label) from the features of each word and its two neighbours."""
    padded = np.pad(features, ((0, 0), (1, 1), (0, 0)), constant_values=_WIDTH)
    count = features.shape[1]
    return sum(weights[i][padded[:, i : i + count]].sum(axis=2) for i in range(3))


class SequenceModel:
    """A linear-chain conditional random field: weights by neighbour, feature and label, and label transitions."""

    def __init__(self):
        self.weights = np.zeros((3, _WIDTH + 1, len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))

    def _gradient(self, features, labels, lengths):
        """Of the log-likelihood, by forward and backward sums over all sequences at once."""
        rows, count = labels.shape
        scores = _emissions(self.weights, features)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        total = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        forward[:, 0] = scores[:, 0]
        for t in range(1, count):
            forward[:, t] = total(forward[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
        for t in range(count - 2, -1, -1):
            before = total(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where((t + 1 < lengths)[:, None], before, 0)
        norm = total(forward[np.arange(rows), lengths - 1], 1)
        inside = np.arange(count) < lengths[:, None]
        error = (np.eye(len(LABELS))[labels] - np.exp(forward + backward - norm[:, None, None])) * inside[..., None]
        moves = np.zeros_like(self.moves)
        for t in range(1, count):
            both = inside[:, t]
            pair = np.exp(forward[both, t - 1, :, None] + self.moves + (scores[both, t] + backward[both, t])[:, None] - norm[both, None, None])
            np.add.at(moves, (labels[both, t - 1], labels[both, t]), 1)
            moves -= pair.sum(axis=0)
        padded = np.pad(features, ((0, 0), (1, 1), (0, 0)), constant_values=_WIDTH)
        weights = np.zeros_like(self.weights)
        for i in range(3):
            for j in range(features.shape[2]):
                np.add.at(weights[i], padded[:, i : i + count, j], error)
        return weights, moves

    def fit(self, sentences: list[tuple[list[str], list[str]]], rounds: int = 80) -> SequenceModel:
        """Learn from (words, labels) by gradient steps scaled to each weight's past gradients."""
        features, lengths = pad([[word_features(w) for w in words] for words, _ in sentences])
        labels = np.zeros(features.shape[:2], int)
        for row, (_, own) in zip(labels, sentences, strict=True):
            row[: len(own)] = [LABELS.index(x) for x in own]
        past = [np.full_like(self.weights, 1e-3), np.full_like(self.moves, 1e-3)]
        for _ in range(rounds):
            for values, gradient, seen in zip((self.weights, self.moves), self._gradient(features, labels, lengths), past, strict=True):
                gradient -= 0.05 * values
                seen += gradient**2
                values += 0.3 * gradient / np.sqrt(seen)
        return self

    def label(self, windows: list[list[str]]) -> list[list[int]]:
        """The most likely labels of each window (Viterbi), for windows of similar length together."""
        result: list[list[int]] = [[]] * len(windows)
        order = sorted(range(len(windows)), key=lambda i: len(windows[i]))
        for at in range(0, len(order), 512):
            own = order[at : at + 512]
            features, lengths = pad([[word_features(w) for w in windows[i]] for i in own])
            scores = _emissions(self.weights, features)
            came = np.zeros(scores.shape, int)
            best = scores[:, 0]
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.moves
                came[:, t] = paths.argmax(axis=1)
                best = np.where((t < lengths)[:, None], paths.max(axis=1) + scores[:, t], best)
            state = best.argmax(axis=1)
            labels = np.zeros(features.shape[:2], int)
            for t in range(scores.shape[1] - 1, -1, -1):
                labels[:, t] = state
                state = np.where(t < lengths, came[np.arange(len(own)), t, state], state) if t else state
            for i, row, length in zip(own, labels, lengths, strict=True):
                result[i] = row[:length].tolist()
        return result


def pad(sequences: list[list[tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature sequences as one array, filled up with the empty feature, and their lengths."""
    lengths = np.array([len(s) for s in sequences])
    features = np.full((len(sequences), lengths.max(), 3), _WIDTH)
    for row, own in zip(features, sequences, strict=True):
        row[: len(own)] = own
    return features, lengths


def labelled_sentences(count: int = 900) -> list[tuple[list[str], list[str]]]:
    """The training table: made-up sentences with one value each, built from forms (9 a digit, a a letter, x a hexadecimal digit)."""
    forms = {
        "phone": ["(999) 555-9999", "999-555-9999", "555-9999", "+9 (999) 555-9999", "999 555 9999", "(999)555-9999", "+99 999 9999999"],
        "id": ["999-99-9999", "aa99 9999 9999 9999", "999-99-9999"],
        "email": ["aaaa.99@aaaa.example.com", "aaaa@aaaa.example.org"],
        "ip": ["99.999.99.99", "999.99.9.99"],
        "card": ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999"],
        "secret": ["x" * 40, '"' + "x" * 40 + '"', "AAAA9A9A9A9AA9A9AAAA", "aa-" + "x" * 32, "x" * 32, '"' + "X" * 40 + '"'],
        "none": ["9", "99", "999", "9999", "9.9", "9.9.9", "99%", "$9,999", "99/99/9999", "9999-99-99", "99:99", "999,999", "a9", "A99", "9th", "9.", "(9999)", "99-99", "[9]", "9.9.", "999999", "@aaaa", "(9)", "9,999.99", "9-9",
                 "aaaa999", "Aaaa99", "aaaa9", "aaaaaaa99", "Aaaa999 Aaaa99 Aaaa999", "aaa9 aaaa99 9999", "aa99aa", "AAA999", "999aa", "aaa99,", "9999 9999", "9 9 9"],
    }
    cues = {"phone": ["call", "phone"], "id": ["ssn", "id"], "email": ["mail"], "ip": ["server"], "card": ["card"], "secret": ["key", "token"], "none": ["page", "version", "about"]}
    pick = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    fill = {"9": "0123456789", "a": letters, "A": letters.upper(), "x": "0123456789abcdef", "X": "0123456789ABCDEF"}
    word = lambda: "".join(pick.choices(letters, k=pick.randint(1, 9))).capitalize() if pick.random() < 0.15 else "".join(pick.choices(letters, k=pick.randint(1, 9)))
    table = []
    for i in range(count):
        kind = "none" if i % 2 else pick.choice(LABELS[1:])
        form = pick.choice(forms[kind])
        # Fixed parts of a form stay: example domains and the reserved exchange 555.
        value = re.sub(r"example\.\w+|555|[9aAxX]", lambda m: pick.choice(fill[m[0]]) if len(m[0]) == 1 else m[0], form).split(" ")
        value[-1] += pick.choice(["", "", "", ".", ",", "***", "!!"])
        before = [word() for _ in range(pick.randint(0, 4))] + ([pick.choice(cues[kind])] if pick.random() < 0.4 else [])
        after = [word() for _ in range(pick.randint(0, 4))]
        table.append((before + value + after, ["none"] * len(before) + [kind] * len(value) + ["none"] * len(after)))
    return table


_TRIGGER = re.compile("[0-9@]")
_WORD = re.compile(r"\S+")
#: Characters before a word with a digit or an @ in which the model looks for the words before it.
_SIDE = 60


def windows(text: str) -> Iterator[list[tuple[str, int]]]:
    """Runs of (word, start) around the words with a digit or an @: each with up to two words on either side."""
    at, run, last = 0, [], -1
    while match := _TRIGGER.search(text, at):
        low = max(last, match.start() - _SIDE, 0)
        while low > max(last, 0) and not text[low - 1].isspace():
            low -= 1
        before = [(m[0], m.start()) for m in _WORD.finditer(text, low, match.start())]
        begin = before.pop()[1] if before and before[-1][1] + len(before[-1][0]) == match.start() else match.start()
        word = _WORD.match(text, begin)
        if run and before and len(before) > 4:
            yield run
            run = []
        run += before[-2:] if not run else before
        run.append((word[0], begin))
        at = last = word.end()
        if len(run) >= 64:
            yield run
            run = []
    if run:
        yield run


def model_spans(model: SequenceModel, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) that the model finds in each text: neighbouring words of one kind are one span."""
    owners, found = [], []
    for i, text in enumerate(texts):
        if _TRIGGER.search(text):
            for window in windows(text):
                owners.append(i)
                found.append(window)
    result: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, window, labels in zip(owners, found, model.label([[w for w, _ in x] for x in found]) if found else [], strict=True):
        last = 0
        for (word, start), label in zip(window, labels, strict=True):
            core = word.strip(_AROUND)
            if LABELS[label] in ADDED and core:
                start += word.index(core)
                spans = result[i]
                if label == last and spans and start - spans[-1][2] <= 2:
                    spans[-1] = (*spans[-1][:2], start + len(core))
                else:
                    spans.append((LABELS[label], start, start + len(core)))
            last = label
    return result


def personal_spans(model: SequenceModel, texts: list[str]) -> list[tuple[list, list]]:
    """For each text the pattern spans, and all spans: the model's are added where they overlap none of the patterns'."""
    both = []
    for text, more in zip(texts, model_spans(model, texts), strict=True):
        base = pattern_spans(text)
        taken = sorted((start, end) for _, start, end in base)
        own, k = [], 0
        for span in sorted(more, key=lambda s: s[1]):
            while k < len(taken) and taken[k][1] <= span[1]:
                k += 1
            if all(start >= span[2] or end <= span[1] for start, end in taken[k : k + 4]):
                own.append(span)
        both.append((base, sorted(base + own, key=lambda s: (ORDER[s[0]], s[1], s[2]))))
    return both


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of (doc_id, text): doc_id, base (of the patterns) and spans (all).

    Both are arrays of (kind, start, end) in characters, end exclusive, ordered by kind and start. NULL texts
    count as empty and have no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(SequenceModel().fit(labelled_sentences()))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows_of = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = personal_spans(model.value, [t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([rows_of(b) for b, _ in found], kind), pa.array([rows_of(s) for _, s in found], kind)],
                names=["doc_id", "base", "spans"],
            )

    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id long, base {spans}, spans {spans}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each span in ``text`` replaced by its kind, such as ``[email]``; NULL texts stay NULL."""
    model = docs.sparkSession.sparkContext.broadcast(SequenceModel().fit(labelled_sentences()))

    def redacted(text: str, spans: list) -> str:
        parts, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = part.column("text").to_pylist()
            found = personal_spans(model.value, [t or "" for t in texts])
            new = pa.array([t and redacted(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", new)

    return docs.mapInArrow(rows, docs.schema)
