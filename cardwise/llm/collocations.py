"""Collocations: phrases whose words occur together more often than their parts suggest.

A phrase that occurs often has only parts that occur often (the Apriori property), so
candidates are found in steps. Words and pairs are counted by 63-bit hashes; then longer
phrases whose pairs are all frequent. In between, frequent hashes travel as a bitmap of
fixed size.

Each frequent hash also keeps a mark of one text that holds the phrase. Only there is the
phrase spelled out, so that tasks report each of them once and not once per task. These
counts choose the best phrases of each language. Double-array tries of the chosen ones and
their parts then walk all texts word by word, and what arrives at their ends are the exact
counts. The texts are read four times, however many phrases there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm import hashing
from cardwise.llm.storage import stored
from cardwise.llm.tries import LOST, ROOT, DoubleArrayTrie

MAX_WORDS = 4
#: Bits of the map of frequent hashes. Set bits grow with the frequent phrases; a full map
#: lets more candidates through and loses none.
MAP_BITS = 27
#: The most phrases in one trie. More of them take several, which walk the texts together.
TRIE_PHRASES = 1_000_000
#: A task adds up hashes of this many positions before it reports them.
_HELD = 1 << 20
_SLICE_BYTES = 1 << 20
#: A phrase and the text to spell it from set one bit for each of these shifts of its hash.
_MARK_SHIFTS = (0, 9, 18, 27, 36)
#: Parts of a language that is ranked in steps, so that no task sorts all its phrases.
_RANK_PARTS = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?"] + [10, 11, 12, 13]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[32, 9]] = True


class Positions:
    """The words of a batch of texts: hashes, language hashes, and the piece of text that
    each lies in. Phrases never leave their piece."""

    def __init__(self, part: pa.RecordBatch):
        texts = part.column("text")
        flat, _ = hashing.text_bytes(texts)
        words = hashing.split_words(texts, lower=True, between=_BETWEEN)
        self.hashes, self.texts = words.hashes, words.texts()
        self.piece = np.cumsum(_BREAKS[flat])[words.starts] + self.texts
        self.lang_names = part.column("lang").fill_null("und").dictionary_encode()
        codes = np.array([name_hash(x) for x in self.lang_names.dictionary.to_pylist()], np.uint64)
        self.langs = codes[self.lang_names.indices.to_numpy()[self.texts]]
        self.sources = part.column("source").to_numpy()[self.texts]
        self._flat, self._words = flat, words

    def together(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each position on share a piece of text."""
        size = max(0, len(self.piece) - n + 1)
        return self.piece[:size] == self.piece[n - 1:]

    def keys(self, n: int) -> np.ndarray:
        """Hashes of the ``n``-word phrases from each position on, by language; positive."""
        found = hashing.grams(self.hashes, n)
        return hashing.mix(found ^ self.langs[:len(found)] + np.uint64(n)) >> np.uint64(1)

    def _strings(self) -> pa.Array:
        """The words, in lower case, and the gaps between them in turn."""
        bounds = np.stack([self._words.starts, self._words.ends], axis=1).reshape(-1)
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                     [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(hashing.lowered(self._flat))])

    def symbols(self, langs: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each position, the places of its language and word in two lists, from 1 on;
        0 if they are not there."""
        own = pc.index_in(self.lang_names.dictionary, langs).fill_null(-1).to_numpy() + 1
        strings = self._strings().take(pa.array(2 * np.arange(len(self.hashes)))).cast(pa.string())
        return own[self.lang_names.indices.to_numpy()[self.texts]], pc.index_in(strings, words).fill_null(-1).to_numpy() + 1

    def spelled(self, at: np.ndarray, n: int) -> pa.RecordBatch:
        """Language and words of the phrases at some positions."""
        strings = self._strings()
        words = [strings.take(pa.array(2 * (at + k))).cast(pa.string()) for k in range(n)]
        langs = self.lang_names.dictionary.take(self.lang_names.indices.take(pa.array(self.texts[at])))
        return pa.RecordBatch.from_arrays([langs.cast(pa.string()), pc.binary_join_element_wise(*words, " ")],
                                          names=["lang", "phrase"])


def name_hash(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Positions]:
    for batch in batches:
        for part in hashing.slices(batch, size=_SLICE_BYTES):
            found = Positions(part)
            if len(found.hashes):
                yield found
        pa.default_memory_pool().release_unused()  # workers keep what earlier batches needed


def _summed(keys: np.ndarray, counts: np.ndarray, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with their numbers and the smallest of their sources."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts[order], starts), np.minimum.reduceat(sources[order], starts)


def _key_counts(select: Callable[[Positions], Iterator[tuple[int, np.ndarray]]]):
    """Report the hashes of the selected phrases with their numbers and a source. ``select``
    gives lengths, each with a mask of the positions where phrases start."""
    def batch(held):
        keys, counts, sources = _summed(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts), pa.array(sources)],
                                          names=["key", "n", "source"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in _parts(batches):
            for n, chosen in select(part):
                at = np.flatnonzero(chosen)
                if len(at):
                    held.append(_summed(part.keys(n)[at], np.ones(len(at), np.int64), part.sources[at]))
            if sum(len(keys) for keys, _, _ in held) > _HELD:
                yield batch(held)
                held = []
        if held:
            yield batch(held)
    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """All keys in a bitmap of fixed size, by their lowest bits."""
    place = F.col("key").bitwiseAND((1 << MAP_BITS) - 1) + 1
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()):
        part = np.frombuffer(row.bits, np.uint8)
        start = (row.bucket - 1) * 4096
        bits[start:start + len(part)] = part[:len(bits) - start]
    return bits


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _frequent_pairs(bits: np.ndarray, part: Positions) -> np.ndarray:
    return part.together(2) & in_map(bits, part.keys(2))


def _runs(pairs: np.ndarray, n: int) -> np.ndarray:
    """Positions from which on ``n`` words hold only frequent pairs."""
    size = max(0, len(pairs) - n + 2)
    return np.logical_and.reduce([pairs[k:k + size] for k in range(n - 1)])


def frequent_keys(docs: DataFrame, min_count: int) -> DataFrame:
    """``key, n, source``: hashes of the phrases of up to four words that occur ``min_count``
    times, how often they do, and the smallest ``source`` of the texts that hold them."""
    def short(part):
        for n in (1, 2):
            yield n, part.together(n)

    def frequent(select):
        keys = (docs.mapInArrow(_key_counts(select), "key long, n long, source int")
                .groupBy("key").agg(F.sum("n").alias("n"), F.min("source").alias("source")))
        return stored(keys.where(F.col("n") >= min_count), "frequent-keys")

    found = frequent(short)
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(found))

    def longer(part):
        pairs = _frequent_pairs(bits.value, part)
        for n in range(3, MAX_WORDS + 1):
            yield n, _runs(pairs, n)

    return found.union(frequent(longer))


def _spelled_at_marks(marks):
    """Report language, words and hash of the phrases that are marked to be spelled from the
    text they are in. A few others may slip through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for part in _parts(batches):
            for n in range(1, MAX_WORDS + 1):
                keys, at = part.keys(n), np.flatnonzero(part.together(n))
                for shift in _MARK_SHIFTS:
                    at = at[in_map(marks.value, keys[at] >> np.uint64(shift) ^ part.sources[at].astype(np.uint64))]
                found, first = np.unique(keys[at], return_index=True)
                new = ~np.isin(found, done)
                if new.any():
                    phrases = part.spelled(at[first[new]], n)
                    yield phrases.append_column("key", pa.array(found[new].view(np.int64)))
                    done = np.union1d(done, found[new])
            if len(done) > _HELD:
                done = done[:0]
    return run


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, n``: the phrases that occur ``min_count`` times, counted by hash."""
    keys = frequent_keys(docs, min_count)
    marks = F.array(*[F.shiftright("key", shift).bitwiseXOR(F.col("source").cast("long")) for shift in _MARK_SHIFTS])
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(keys.select(F.explode(marks).alias("key"))))
    return (docs.mapInArrow(_spelled_at_marks(bits), "lang string, phrase string, key long")
            .join(keys, "key").groupBy("lang", "phrase").agg(F.max("n").alias("n")))


def _sequences(langs: pa.Array, phrases: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The distinct languages and words, and for each phrase the places of its language and
    words in them, from 1 on."""
    langs = langs.dictionary_encode()
    split = pc.split_pattern(pc.if_else(pc.equal(phrases, ""), None, phrases), " ")
    words = split.flatten().dictionary_encode()
    sizes = pc.list_value_length(split).fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    sequences = np.zeros((len(sizes), MAX_WORDS + 1), np.int64)
    sequences[:, 0] = langs.indices.to_numpy() + 1
    sequences[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1] = words.indices.to_numpy() + 1
    return langs.dictionary, words.dictionary, sequences


def _arrivals(trie: DoubleArrayTrie, part: Positions, langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Walk the trie from each position, and count how many walks reach each state."""
    at, states = np.arange(len(words)), trie.step(np.full(len(words), ROOT), langs)
    reached = np.zeros(len(trie.check), np.int64)
    for length in range(MAX_WORDS + 1):
        if length:
            going = at + length <= len(words)
            at, states = at[going], states[going]
            going = part.piece[at + length - 1] == part.piece[at]
            at, states = at[going], states[going]
            states = trie.step(states, words[at + length - 1])
        going = states != LOST
        at, states = at[going], states[going]
        reached += np.bincount(states, minlength=len(reached))
    return reached


def exact_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``lang, phrase, n``: how often each of some distinct phrases occurs. The empty phrase
    counts all words of its language. Every task holds all ``phrases``."""
    wanted = phrases.select("lang", "phrase").toArrow().combine_chunks()
    sent = docs.sparkSession.sparkContext.broadcast(
        [wanted.slice(start, TRIE_PHRASES) for start in range(0, len(wanted), TRIE_PHRASES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = []
        for table in sent.value:
            langs, words, sequences = _sequences(*(column.combine_chunks() for column in table.columns))
            trie = DoubleArrayTrie(sequences)
            tries.append((table, langs, words, trie, np.zeros(len(trie.check), np.int64)))
        for part in _parts(batches):
            for _, langs, words, trie, reached in tries:
                reached += _arrivals(trie, part, *part.symbols(langs, words))
        for table, _, _, trie, reached in tries:
            some = np.flatnonzero(reached[trie.ends])
            yield from table.take(pa.array(some)).append_column("n", pa.array(reached[trie.ends[some]])).to_batches()

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words(phrase: str, start, length):
    return F.concat_ws(" ", F.slice(F.split(phrase, " "), start, length))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the lowest-scoring cut: ``l`` and ``r`` count its parts, ``score`` is twice the
    share of the phrase in them, in millionths."""
    size = F.size(F.split("phrase", " "))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"left": _words("phrase", F.lit(1), F.col("k")), "right": _words("phrase", F.col("k") + 1, size)}))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + r)")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _without_fragments(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    size = F.size(F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: _words("phrase", start, n))))
    longest = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    mostly = F.col("longer").cast("decimal(19)") * 100 >= F.col("a").cast("decimal(19)") * percent
    return (phrases.join(longest, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~mostly)
            .select(*phrases.columns))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, with their rank."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))
    return (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))


def _with_parts(phrases: DataFrame) -> DataFrame:
    """The phrases, all their beginnings and ends, and the empty phrase of each language."""
    size = F.size(F.split("phrase", " "))
    parts = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda k: F.array(
        _words("phrase", F.lit(1), k), _words("phrase", k, size))))
    return phrases.select("lang", F.explode(F.concat(F.array(F.lit("")), parts)).alias("phrase")).distinct()


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """The ``top`` best phrases of two to four words in each language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. Words are separated by
    spaces and tabs, phrases end at ``. , ; : ! ?`` and line breaks, and A-Z count as
    lower case. Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the
    phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language; ``score`` is 2a/(l+r) in millionths. Phrases that occur fewer than
    ``min_count`` times are left out, as are those of which ``percent`` per cent lie in one
    longer phrase. Ties go to the more frequent phrase, then to the first in byte order. A
    null text is empty and a null language is ``und``; repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.hash("text").alias("source"))
    counts = stored(phrase_counts(docs, min_count), "counted-phrases")
    found = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"))
    chosen = stored(_ranked(_scored(_without_fragments(found, percent), counts), top).select("lang", "phrase"), "chosen-phrases")
    exact = stored(exact_counts(docs, _with_parts(chosen)), "exact-counts")
    best = _ranked(_scored(chosen.join(exact, ["lang", "phrase"]).withColumnRenamed("n", "a"), exact), top)
    totals = exact.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
