"""Score texts with an n-gram language model, run as a weighted backoff automaton.

A history of words that the training texts contain is a state. An arc reads the next
word and carries its log-probability; where a state has no arc for a word, its failure
arc leads to the next shorter history at a fixed cost. One pass over a text from left to
right keeps the state and adds up what it meets.

Probabilities are smoothed with a Dirichlet prior (MacKay and Peto, 1995): a word's
count after a history is topped up with ``PRIOR`` times its probability after the next
shorter one. The model needs n-gram counts only, and all probabilities of a state sum
to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm import hashing, slices

#: Longest n-gram.
ORDER = 3
#: Weight of the shorter history, in words seen.
PRIOR = 100.0
#: Added to every word's count; unseen words share one such count.
ADDED = 0.1

_HELD = 2 << 20
_START, _END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0x1B873593CC9E2D51)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text between a start and an end mark."""
    words, offsets = slices.slice_words(table, lower=True)
    texts = np.arange(len(offsets))
    wide = offsets + 2 * texts
    tokens = np.full(wide[-1], _END)
    tokens[wide[:-1]] = _START
    tokens[np.arange(len(words)) + 2 * np.repeat(texts[:-1], np.diff(offsets)) + 1] = words
    return tokens, wide


def _grams(tokens: np.ndarray, offsets: np.ndarray, n: int, spare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the ``n``-grams start, their distinct hashes without the last ``spare`` bits,
    and which of them each has."""
    at = hashing.gram_starts(offsets, n)[0].astype(np.int32)
    keys, which = np.unique(hashing.grams(tokens, n)[at] >> np.uint64(spare), return_inverse=True)
    return at, keys, which.astype(np.int32)


def _count_grams(order: int, buckets: int, spare: int):
    """Send the counts of one length after another, each to buckets of its own."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(table)
        training = np.repeat(table["training"].to_numpy(), np.diff(offsets))
        sent = []
        for n in range(1, order + 1):
            at, keys, which = _grams(tokens, offsets, n, spare)
            counts = np.bincount(which, training[at], len(keys)).astype(np.int64)
            del at, which
            part = slices.to_buckets(key[0].as_py(), keys << np.uint64(spare), buckets, keys=keys, counts=counts)
            sent.append(part.set_column(0, "bucket", pc.add(part["bucket"], (n - 1) * buckets)))
        return pa.concat_tables(sent)
    return run


def _total(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the counts of its key."""
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, counts)[which].astype(np.int64)


def _sum_counts(table: pa.Table) -> pa.Table:
    keys, offsets = slices.unpacked_keys(table)
    return slices.answers(table, _total(keys, slices.unpacked(table["counts"], np.int64)[0]), offsets)


class Automaton:
    """The states and arcs that one slice of texts can reach.

    ``counts`` holds the training count of each distinct n-gram; an n-gram's number is
    the number of its arc and, unless it has full length, of the state behind it. ``at`` and
    ``which`` tell, for each length, where n-grams start and which number each has.
    """

    def __init__(self, at: list[np.ndarray], which: list[np.ndarray], counts: np.ndarray, n_tokens: int, total: int,
                 distinct: int, prior: float):
        self.size = len(counts)
        ids = [np.full(n_tokens + 1, -1, np.int32) for _ in at]  # the n-gram that starts at each token
        for own, starts, numbers in zip(ids, at, which):
            own[starts] = numbers
        self.words = ids[0]
        chance = (counts + ADDED) / (total + ADDED * (distinct + 1))
        # The last state is the empty history.
        self.next = np.where((counts > 0) & (len(at) > 1), np.arange(self.size, dtype=np.int32), np.int32(self.size))
        self.shorter = np.full(self.size + 1, self.size, np.int32)
        # For each length of history, the arc that reads the token at each place; -1 for none.
        arcs = [self.words]
        for n, starts in enumerate(at[1:], 1):
            number = ids[n][starts]
            start, number = starts[counts[number] > 0], number[counts[number] > 0]
            history, rest = ids[n - 1][start], ids[n - 1][start + 1]
            chance[number] = (counts[number] + prior * chance[rest]) / (counts[history] + prior)
            self.shorter[number] = rest
            if n == len(at) - 1:
                self.next[number] = rest
            arcs.append(np.full(n_tokens + 1, -1, np.int32))
            arcs[-1][start + n] = number
        # Memory views give Python numbers quickly and take less room than lists.
        self.arcs = [memoryview(a) for a in arcs]
        self.weight = memoryview(np.log10(chance, out=chance))
        self.failure = memoryview(np.log10(prior / (np.append(counts, 0) + prior)))
        self.next, self.shorter = memoryview(self.next), memoryview(self.shorter)

    def score(self, start: int, end: int) -> float:
        """The log10 probability of the tokens behind ``start``, up to ``end``, given the one there."""
        arcs, weight, failure, follow, shorter, empty = (
            self.arcs, self.weight, self.failure, self.next, self.shorter, self.size)
        longest = len(arcs) - 1
        state = follow[self.words[start]]
        length = int(state != empty)
        total = 0.0
        for place in range(start + 1, end):
            arc = arcs[length][place]
            while arc < 0:
                total += failure[state]
                state = shorter[state]
                length -= 1
                arc = arcs[length][place]
            total += weight[arc]
            state = follow[arc]
            length = 0 if state == empty else length + (length < longest)
        return total


def _score(order: int, spare: int, total: int, distinct: int, prior: float):
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(table)
        counts = slices.answered(replies, np.int64)
        at, which, size = [], [], 0
        for n in range(1, order + 1):
            starts, keys, own = _grams(tokens, offsets, n, spare)
            at.append(starts)
            which.append(own + size)
            size += len(keys)
        del starts, keys, own
        automaton = Automaton(at, which, counts, len(tokens), total, distinct, prior)
        del at, which
        of_token = counts[automaton.words[:-1]]
        of_token[offsets[:-1]] = 0
        base = np.log10((of_token + ADDED) / (total + ADDED * (distinct + 1)))
        base[offsets[:-1]] = 0
        scores = [automaton.score(a, b) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return pa.table({
            "doc_id": table["doc_id"], "training": table["training"], "n_tokens": np.diff(offsets) - 1,
            "n_known": np.add.reduceat(of_token > 0, offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(base, offsets[:-1]), "score": np.array(scores, float)})
    return run


def _distinct_tokens(buckets: int):
    """Report the distinct tokens of a task's texts with their numbers, some millions at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def report():
            keys, counts = map(np.concatenate, zip(*held))
            keys, which = np.unique(keys, return_inverse=True)
            held.clear()
            return slices.to_buckets(0, keys, buckets, counts=np.bincount(which, counts).astype(np.int64)).to_batches()
        for batch in batches:
            for part in hashing.slices(batch):
                tokens, offsets = _tokens(pa.Table.from_batches([part]))
                held.append(np.unique(np.delete(tokens, offsets[:-1]), return_counts=True))
            if sum(len(keys) for keys, _ in held) > _HELD:
                yield from report()
        if held:
            yield from report()
    return run


def _bucket_totals(table: pa.Table) -> pa.Table:
    keys, _ = slices.unpacked_keys(table)
    counts, _ = slices.unpacked(table["counts"], np.int64)
    return pa.table({"total": [int(counts.sum())], "distinct": [np.count_nonzero(np.diff(np.sort(keys))) + 1]})


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Log-probabilities of all texts under a model of those where ``training`` holds.

    ``docs`` needs ``doc_id`` (integer) and ``text``. Words are runs of bytes other than
    ASCII white space, with A-Z folded; every text ends with one more token. Returns a row
    for each input row: ``doc_id, training, n_tokens, n_known`` (tokens that occur in
    training), ``train_tokens, base_score`` (word frequencies alone) and ``score``, both
    log10. A null or empty text is its end token; a null ``training`` counts as true.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    texts, buckets = slices.sliced(docs, F.col("training"))
    # So many bits that an n-gram shares its hash with another once in a million times.
    spare = max(0, 64 - 20 - (buckets * slices.BUCKET_BYTES).bit_length())
    buckets *= 2  # long n-grams have more distinct hashes than a text has words
    packed = "bucket long, slice long, keys binary, counts binary"
    totals = (docs.where("training").select("text").mapInArrow(_distinct_tokens(buckets), packed)
              .groupBy("bucket").applyInArrow(_bucket_totals, "total long, distinct long")
              .agg(F.sum("total"), F.sum("distinct")).first())
    total, distinct = totals[0] or 0, totals[1] or 0
    counts = (texts.groupBy("slice").applyInArrow(_count_grams(order, buckets, spare), packed)
              .groupBy("bucket").applyInArrow(_sum_counts, slices.ANSWER))
    return slices.with_answers(
        texts, counts, _score(order, spare, total, distinct, prior),
        "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double",
    ).withColumn("train_tokens", F.lit(total).cast("long"))
