"""Byte-pair encoding and decoding with a public byte-level vocabulary.

Texts are cut into pieces by the vocabulary's split pattern. Inside a piece, a
segment tree holds the merge rank of every adjacent pair: its root names the lowest
rank, leftmost first. Merging that pair changes three leaves, and each change climbs
to the root in logarithmic time, until no pair can be merged. Many pieces of similar
length climb their trees together, one NumPy step for all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cardwise.llm import hashing

#: The byte-level split pattern, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded pieces that a worker remembers before it starts afresh.
CACHED_PIECES = 500_000

_NONE = np.int64(2**62)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    visible Latin-1 characters stand for themselves, the others follow from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """The merges, ids and special tokens of a ``tokenizer.json`` file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged_ids = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; none where they don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def _merge(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        """Encode pieces of at most ``leaves`` bytes, a power of two."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(leaves) < lengths[:, None]
        ids = np.full((n, leaves + 1), -1, np.int64)  # the last column ends every piece
        ids[:, :-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, leaves + 2), leaves), (n, 1))
        after[np.arange(n), lengths - 1] = leaves
        before = np.tile(np.arange(-1, leaves), (n, 1))
        tree = np.full((n, 2 * leaves), _NONE, np.int64)
        place = np.arange(leaves)

        def leaf(left, right, position):
            rank = np.where((left >= 0) & (right >= 0), self._ranks(left, right), _NONE)
            return np.where(rank < _NONE, rank * leaves + position, _NONE)
        tree[:, leaves:] = leaf(ids[:, :-1], np.where(place + 1 < lengths[:, None], ids[:, 1:], -1), place)
        level = leaves
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], leaves)
            gone = after[rows, at]
            follower = after[rows, gone]
            ids[rows, at] = self.merged_ids[rank]
            ids[rows, gone] = -1
            after[rows, at] = follower
            before[rows, follower] = at
            leader = before[rows, at]
            tree[rows, leaves + gone] = _NONE
            tree[rows, leaves + at] = leaf(ids[rows, at], ids[rows, follower], at)
            tree[rows, leaves + np.maximum(leader, 0)] = np.where(
                leader >= 0, leaf(ids[rows, leader], ids[rows, at], leader), tree[rows, leaves + np.maximum(leader, 0)])
            many = np.tile(rows, 3)
            node = leaves + np.concatenate([at, gone, np.maximum(leader, 0)])
            while node[0] > 1:
                node = node >> 1
                tree[many, node] = np.minimum(tree[many, 2 * node], tree[many, 2 * node + 1])
            rows = rows[tree[rows, 1] < _NONE]
        alive = ids[:, :-1] >= 0
        packed = ids[:, :-1][alive].astype("<u4").tobytes()
        cuts = np.r_[0, np.cumsum(alive.sum(axis=1))] * 4
        return [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _learn(self, pieces: set[str]) -> None:
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            by_size.setdefault(1 << max(1, (len(piece.encode()) - 1).bit_length()), []).append(piece)
        for leaves, group in by_size.items():
            step = max(1, (1 << 20) // leaves)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, self._merge([p.encode() for p in part], leaves)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as packed little-endian 32-bit integers. The text
        of a special token becomes that token's id; a null text has no ids."""
        split: list[list[str]] = []
        for text in texts:
            found: list[str] = []
            start = 0
            for hit in self.special_split.finditer(text or ""):
                found += SPLIT.findall(text, start, hit.start())
                found.append(hit[0])
                start = hit.end()
            split.append(found + SPLIT.findall(text[start:] if start else text or ""))
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.known |= {text: np.uint32(i).astype("<u4").tobytes() for text, i in self.special.items()}
        self._learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, found)) for found in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_vocabulary(path: str | None = None) -> BytePairVocabulary:
    """Read a byte-level ``tokenizer.json``; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return BytePairVocabulary(file.read())


def encode_texts(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """``doc_id, token_ids`` for each row: the ids of its whole text, packed as
    little-endian 32-bit integers. A null or empty text has no ids (an empty value).
    Works within each row, so it shuffles nothing and treats repeated rows alike."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.encode(part.column("text").to_pylist()), pa.binary())],
                    names=["doc_id", "token_ids"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_tokens(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``, to ``doc_id, token_ids`` rows.
    Null ids decode to a null text, no ids to an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "token_ids"):
                ids = part.column("token_ids")
                texts = [None if x is None else shared.value.decode(x) for x in ids.to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())],
                                                 names=["doc_id", "token_ids", "text"])
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids binary, text string")
