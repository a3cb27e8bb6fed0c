"""Remove long strings that occur earlier in the corpus, with sorted runs of suffixes.

Sorting every suffix would move a hundred times the text. One suffix per *seed* suffices:
the seed of a 100-byte window is its 32-byte piece with the smallest hash, so equal windows
have equal seeds at equal places. Only suffixes at seeds that occur more than once are
sorted, each with the bytes before it that its windows reach. Slices of the corpus sort
their suffixes and drop repeats of their own, exchange the front-coded runs by seed, and
the runs of a bucket are merged (see :mod:`cardwise.llm.suffix_runs`). Suffixes whose
shared prefix is long enough are neighbours then, and their windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardwise.llm import hashing, slices, suffix_runs

WINDOW = 100
SEED = 32
#: Windows of a seed that occurs more often are exchanged one by one, each under its own
#: hash, so that no bucket has to hold all places of a very frequent string.
CROWDED = 20_000
#: Texts are hashed and windows compared in pieces of about this many bytes.
PIECE_BYTES = 1 << 18

_CODES = hashing.mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0xD1342543DE82EF95


def rolling_hash(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive bytes, built up from powers of two."""
    length = max(0, len(data) - size + 1)
    part, width, out, done = _CODES[data], 1, np.zeros(length, np.uint64), 0
    while length and size:
        factor = np.uint64(pow(_FACTOR, width, 2**64))
        if size & 1:
            out = out * factor + part[done:done + length]
            done += width
        size >>= 1
        if size:
            part = part[:-width] * factor + part[width:]
            width *= 2
    return hashing.mix(out)


def sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:-(size - width)], values[size - width:]) if size > width else values


class Seeds(NamedTuple):
    """Seeds of a slice: their hashes, the rows and places where they start, and the
    first and last window (by start) of each."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _piece_seeds(texts: pa.Array, row: int) -> Seeds:
    data, offsets = hashing.text_bytes(texts)
    at, _ = hashing.gram_starts(offsets, WINDOW)
    if not len(at):
        return Seeds(np.zeros(0, np.uint64), *np.zeros((4, 0), np.int64))
    hashes = rolling_hash(data, SEED)
    span = WINDOW - SEED + 1
    least = np.zeros(len(hashes) + span - 1, np.uint64)
    least[at + span - 1] = sliding(np.minimum, hashes, span)[at]
    chosen = hashes == sliding(np.maximum, least, span)  # the least of some window inside a text
    where = np.flatnonzero(chosen)
    wanted, found = least[at + span - 1], hashes[where]
    seed = (np.cumsum(chosen) - chosen)[at]  # the next chosen place; the window's own may come later
    behind = np.flatnonzero(found[seed] != wanted)
    while len(behind):
        seed[behind] += 1
        behind = behind[found[seed[behind]] != wanted[behind]]
    cuts = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
    text = np.searchsorted(offsets, at[cuts], "right") - 1
    begin = offsets[text]
    return Seeds(found[seed[cuts]], row + text, where[seed[cuts]] - begin, at[cuts] - begin,
                 at[np.r_[cuts[1:], len(at)] - 1] - begin)


def _ordered(table: pa.Table) -> pa.Table:
    """The slice's rows in an order that every pass over it repeats."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _seeds(table: pa.Table) -> Seeds:
    parts, row = [], 0
    for part in slices.pieces(table, PIECE_BYTES):
        parts.append(_piece_seeds(part.column("text"), row))
        row += part.num_rows
    return Seeds(*map(np.concatenate, zip(*parts)))


def _ask_seeds(buckets: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_seeds(table).keys, return_counts=True)
        return slices.to_buckets(key[0].as_py(), keys, buckets, counts=counts.astype(np.int64))
    return run


def _count_seeds(table: pa.Table) -> pa.Table:
    """For each seed: 0 if it occurs once, 1 if more often, 2 if it is crowded."""
    keys, offsets = slices.unpacked_keys(table)
    _, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, slices.unpacked(table["counts"], np.int64)[0])[which]
    return slices.answers(table, ((total > 1) * 1 + (total > CROWDED)).astype(np.uint8), offsets)


RUNS = ("bucket long, slice long, shared binary, sizes binary, rests binary, befores binary, before_sizes binary, "
        "docs binary, rows binary, places binary, settled binary")


def _by_window(texts: list[bytes], crowded: Seeds, others: Seeds) -> Seeds:
    """The other seeds, and every window of the crowded ones as a seed with its own hash."""
    counts = crowded.last - crowded.first + 1
    rows = np.repeat(crowded.rows, counts)
    starts = np.arange(len(rows)) + np.repeat(crowded.first - np.cumsum(counts) + counts, counts)
    hashes = (int.from_bytes(hashlib.blake2b(texts[row][start:start + WINDOW], digest_size=8).digest())
              for row, start in zip(rows, starts))
    own = Seeds(np.fromiter(hashes, np.uint64, len(rows)), rows, starts, starts, starts)
    return Seeds(*map(np.concatenate, zip(others, own)))


def _sort_suffixes(buckets: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        table = _ordered(table)
        seeds = _seeds(table)
        counts = slices.answered(replies, np.uint8)
        level = counts[np.unique(seeds.keys, return_inverse=True)[1]] if len(counts) else np.zeros(0, np.uint8)
        texts, ids = table["text"].cast(pa.large_binary()).to_pylist(), slices.doc_ids(table)
        seeds = _by_window(texts, Seeds(*(x[level > 1] for x in seeds)), Seeds(*(x[level == 1] for x in seeds)))
        order = np.argsort(seeds.keys, kind="stable")
        cuts = slices.bucket_cuts(seeds.keys[order], buckets)
        me, out, settled = key[0].as_py(), [], []
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            # Suffixes are spelled out for one bucket at a time, as they take far more room than the text.
            found = []  # key and suffix, bytes before it, doc_id, place, row
            for hashed, row, place, first, last in zip(*(x[order[cuts[k]:cuts[k + 1]]].tolist() for x in seeds)):
                text = texts[row]
                found.append((hashed.to_bytes(8) + text[place:last + WINDOW], text[first:place], ids[row], place, row))
            found.sort()
            kept = []
            for entry in found:
                if kept and entry[:2] == kept[-1][:2] and entry[2:4] > kept[-1][2:4]:
                    suffix, before, _, place, row = entry
                    settled.append((row, place - len(before), len(suffix) - 8 - WINDOW + len(before) + 1))
                else:
                    kept.append(entry)
            suffixes, befores, docs, places, rows = zip(*kept)
            shared, rests = suffix_runs.front_coded(list(suffixes))
            numbers = {"shared": shared, "sizes": [*map(len, rests)], "before_sizes": [*map(len, befores)],
                       "docs": docs, "rows": rows, "places": places}
            out.append({"bucket": k, "slice": me, "rests": b"".join(rests), "befores": b"".join(befores)}
                       | {name: slices.packed(np.array(values, np.int64)) for name, values in numbers.items()})
        out.append({"bucket": me % buckets, "slice": me, "settled": slices.packed(np.array(settled, np.int64).reshape(-1))})
        names = [column.split()[0] for column in RUNS.split(", ")]
        return pa.Table.from_pylist(out, pa.schema([(n, pa.int64() if n in ("bucket", "slice") else pa.binary()) for n in names]))
    return run


class Run:
    """One slice's sorted suffixes of a bucket, spelled out as they are read."""

    def __init__(self, row: dict):
        self.row = row
        self.numbers = {n: slices.unpacked_value(row[n], np.int64)
                        for n in ("shared", "sizes", "before_sizes", "docs", "rows", "places")}
        self.before_ends = np.cumsum(self.numbers["before_sizes"])

    def before(self, k: int) -> bytes:
        end = int(self.before_ends[k])
        return self.row["befores"][end - int(self.numbers["before_sizes"][k]):end]

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        ends = np.cumsum(self.numbers["sizes"])
        rests = (self.row["rests"][end - size:end] for end, size in zip(map(int, ends), map(int, self.numbers["sizes"])))
        return suffix_runs.decoded(map(int, self.numbers["shared"]), rests)


def _neighbours(runs: list[Run]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Suffixes of one seed after another, as run, place and string, without those that
    share too little with the next on either side to have any window in common."""
    group: list[tuple[int, int, bytes]] = []
    waiting, before_it = None, 0
    places = [0] * len(runs)
    for run, shared, string in chain(suffix_runs.merged([iter(r) for r in runs]), [(-1, 0, b"")]):
        if waiting is not None and max(before_it, shared) >= 8 + WINDOW - int(runs[waiting[0]].numbers["before_sizes"][waiting[1]]):
            group.append(waiting)
        if shared < 8 + SEED and group:
            yield group
            group = []
        if run >= 0:
            waiting, before_it = (run, places[run], string), shared
            places[run] += 1


def _repeats(units: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the units that also start earlier, as runs: unit, start, number."""
    offsets = np.cumsum([0, *map(len, units)])
    at, counts = hashing.gram_starts(offsets, WINDOW)
    keys = rolling_hash(np.frombuffer(b"".join(units), np.uint8), WINDOW)[at]
    unit = np.repeat(np.arange(len(units)), counts)
    start = at - offsets[unit] + starts[unit]
    order = np.lexsort((start, docs[unit], keys))
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(keys), bool)
    later[order] = (docs[unit[order]] > docs[unit[first]]) | (start[order] > start[first])
    hit = np.flatnonzero(later)
    cuts = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (np.diff(unit[hit]) > 0)][:len(hit)])
    return unit[hit[cuts]], start[hit[cuts]], np.diff(np.r_[cuts, len(hit)])


def _merge_runs(table: pa.Table) -> pa.Table:
    forwarded = table.filter(pc.is_valid(table["settled"])).select(["bucket", "slice", "settled"])
    runs = [Run(row) for row in table.filter(pc.is_null(table["settled"])).to_pylist()]
    found: list[np.ndarray] = []
    waiting: list[tuple[int, int, bytes]] = []
    size = 0

    def compare() -> None:
        befores = [runs[r].before(k) for r, k, _ in waiting]
        units = [before + suffix[8:] for before, (_, _, suffix) in zip(befores, waiting)]
        docs = np.array([runs[r].numbers["docs"][k] for r, k, _ in waiting])
        starts = np.array([runs[r].numbers["places"][k] - len(before) for before, (r, k, _) in zip(befores, waiting)])
        unit, start, number = _repeats(units, docs, starts)
        own = np.array([(r, runs[r].numbers["rows"][k]) for r, k, _ in waiting])[unit]
        found.append(np.column_stack([own, start, number]))

    for group in _neighbours(runs):
        waiting += group
        size += sum(len(string) for _, _, string in group)
        if size > PIECE_BYTES:
            compare()
            waiting, size = [], 0
    if waiting:
        compare()
    repeats = np.concatenate(found or [np.zeros((0, 4), np.int64)])
    repeats = repeats[np.argsort(repeats[:, 0], kind="stable")]
    cuts = np.searchsorted(repeats[:, 0], np.arange(len(runs) + 1))
    answers = [slices.packed(repeats[a:b, 1:].reshape(-1)) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.concat_tables([forwarded.rename_columns(["bucket", "slice", "answer"]), pa.table({
        "bucket": pa.array([r.row["bucket"] for r in runs], pa.int64()), "slice": pa.array([r.row["slice"] for r in runs], pa.int64()),
        "answer": pa.array(answers, pa.binary())})])


def _remove(table: pa.Table, replies: pa.Table) -> pa.Table:
    table = _ordered(table)
    rows, starts, numbers = slices.answered(replies, np.int64).reshape(-1, 3).T
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(len(table) + 1))
    sizes, removed, spans, kept = [], [], [], []
    for k, text in enumerate(table["text"].cast(pa.large_binary())):
        data = text.as_py() or b""
        own = order[cuts[k]:cuts[k + 1]]
        pieces, done, gone, runs = [], 0, 0, 0
        for start, end in sorted(zip(starts[own].tolist(), (starts[own] + numbers[own] + WINDOW - 1).tolist())):
            if start > done or not runs:
                pieces.append(data[done:start])
                runs += 1
                done = start
            gone += max(0, end - done)
            done = max(done, end)
        sizes.append(len(data))
        removed.append(gone)
        spans.append(runs)
        kept.append(b"".join([*pieces, data[done:]]))
    return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept_bytes": pa.array(kept, pa.binary())})


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte of a 100-byte string that also starts earlier: in a document
    with a smaller ``doc_id``, or further ahead in the same one.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    a row for each input row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed
    runs) and ``kept_bytes``, what is left of the text in UTF-8; a cut may split a
    character. Strings are judged on the input, may overlap, and never cross texts. A
    null text counts as empty. Rows that repeat a doc_id count as one document, and a null
    doc_id comes after all others.
    """
    texts, buckets = slices.sliced(docs)
    buckets *= 8  # suffixes take more room than hashes
    counts = (texts.groupBy("slice").applyInArrow(_ask_seeds(buckets), "bucket long, slice long, keys binary, counts binary")
              .groupBy("bucket").applyInArrow(_count_seeds, slices.ANSWER))
    repeats = (slices.with_answers(texts, counts, _sort_suffixes(buckets), RUNS)
               .groupBy("bucket").applyInArrow(_merge_runs, slices.ANSWER))
    return slices.with_answers(texts, repeats, _remove,
                               "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
