"""Byte-pair encoding and decoding with a stored vocabulary in the JSON format of the tokenizers library.

A piece of text begins as single bytes, and the adjacent pair with the lowest rank merges until none is
left. A segment tree over the pairs holds the lowest (rank, position) at its root, so a merge costs a
few logarithmic updates and a very long piece takes n log n steps.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskfold.llm.text_arrays import chunks

#: How byte-level vocabularies cut a text into pieces; merges never cross from one piece to the next.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose encoding each worker remembers, and the longest of them.
REMEMBERED = 800_000
REMEMBERED_LENGTH = 40


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, as character -> byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes texts by one vocabulary."""

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        byte_of = _byte_letters()
        ids = stored["model"]["vocab"]
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.first = [0] * 256
        for letter, byte in byte_of.items():
            self.first[byte] = ids[letter]
        self.merges = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.added = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.tokens |= {i: content.encode() for content, i in self.added.items()}
        self.decimal = {i: str(i) for i in self.tokens}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, tuple[int, ...]] = {}

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Merge one piece's bytes until no pair of neighbours is in the vocabulary."""
        ids = [self.first[b] for b in piece.encode()]
        count = len(ids)
        if count < 2:
            return tuple(ids)
        merges, none = self.merges, (1 << 62, 0)
        width = 1 << (count - 1).bit_length()
        # Leaf i is the pair that begins at i: its rank and, in the low bits, its position, so that ties go left.
        tree = [none[0]] * (2 * width)
        for i in range(count - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                tree[width + i] = found[0] * width + i
        for i in range(width - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while (lowest := tree[1]) != none[0]:
            i = lowest % width
            j = after[i]
            ids[i] = merges[ids[i], ids[j]][1]
            ids[j] = -1
            k = after[i] = after[j]
            if k < count:
                before[k] = i
            h = before[i]
            for at, left, right in ((j, -1, -1), (i, i, k), (h, h, i)):
                if at < 0:
                    continue
                found = merges.get((ids[left], ids[right])) if left >= 0 and right < count else None
                at += width
                tree[at] = found[0] * width + left if found else none[0]
                while at > 1:
                    at >>= 1
                    a, b = tree[2 * at], tree[2 * at + 1]
                    low = a if a < b else b
                    if tree[at] == low:
                        break
                    tree[at] = low
        return tuple(i for i in ids if i >= 0)

    def _encode_plain(self, text: str) -> list[int]:
        pieces, known = self.pieces.findall(text), self.known
        new = set(pieces).difference(known)
        for piece in new:
            known[piece] = self.encode_piece(piece)
        ids = list(chain.from_iterable(map(known.__getitem__, pieces)))
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del known[piece]
        if len(known) > REMEMBERED:
            known.clear()
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the vocabulary's added tokens are recognised where they stand in it."""
        if self.split_added is None or not self.split_added.search(text):
            return self._encode_plain(text)
        ids = []
        for part in self.split_added.split(text):
            ids += [self.added[part]] if part in self.added else self._encode_plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def encoder_for(vocabulary: str) -> Encoder:
    """The worker's encoder of this vocabulary, kept between batches and tasks."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, token_ids) for every row of (doc_id, text); a NULL or empty text has no tokens.

    ``vocabulary_path`` is a file on the machine that starts the job; its content is sent to the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(vocabulary_path))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for part in chunks(batches):
            ids = [encoder.encode(text) if text else [] for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, token_ids array<int>")


def check_encoding(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids_sha256 (of the ids joined by commas), decoded_sha256.

    The digests show whether two runs, or two tokenizers, agree without storing the tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(vocabulary_path))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        decimal = encoder.decimal.__getitem__
        for part in chunks(batches):
            found = []
            for text in part.column("text").to_pylist():
                ids = encoder.encode(text or "")
                found.append((len(ids), digest(",".join(map(decimal, ids))), digest(encoder.decode(ids))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c) for c in zip(*found, strict=True))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
