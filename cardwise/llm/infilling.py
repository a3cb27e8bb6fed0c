"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into prefix, middle and suffix, which trade places behind the marks
``<P>``, ``<S>`` and ``<M>``, so that a left-to-right model learns to fill gaps. Texts
travel as pieces of bounded length, keyed by document and by position in the output. One
shuffle brings a document's pieces together, a sort inside each partition puts them in
order, and a stream over them writes or digests the output. A second sort by original
position, without another shuffle, restores the text. No task holds more of a long text
than a batch of pieces, except the one that cuts it up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points in a piece.
PIECE_CHARS = 1 << 14
#: Pieces are handed on in batches of about this many code points.
BATCH_CHARS = 4 << 20

#: The parts of the text in the order of each form's output, with their marks.
LAYOUTS = {"psm": (("<P>", 0), ("<S>", 2), ("<M>", 1)), "spm": (("<S>", 2), ("<P>", 0), ("<M>", 1)), "plain": (("", 0),)}
MARKS = {mark: part for mark, part in LAYOUTS["psm"]}

#: Names a text among those that share its doc_id.
_KEY = ["doc_id", "text_key"]
_HEAD = "n_chars long, form string, prefix_chars long, middle_chars long"
_PIECES = f"doc_id long, text_key binary, {_HEAD}, position long, piece string"
_PLACED = f"doc_id long, text_key binary, {_HEAD}, copies long, output_sha256 string, part int, position long, piece string"
_DIGESTS = f"doc_id long, {_HEAD}, output_sha256 string, restored_sha256 string"
_TEXTS = f"doc_id long, {_HEAD}, text string"


def with_forms(docs: DataFrame, seed: int = 1, fim_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``doc_id, text`` with each text's form and the lengths of its prefix and middle,
    drawn from a hash of ``seed`` and doc_id. Texts that are empty or contain a mark stay plain."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.contains("text", F.lit("<P>")) | F.contains("text", F.lit("<S>")) | F.contains("text", F.lit("<M>"))
    plain = (F.col("n_chars") == 0) | marked | (draws[2] % 100 >= fim_percent)
    cuts = [draws[k] % (F.col("n_chars") + 1) for k in (0, 1)]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("form", F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm"))
            .withColumns({"prefix_chars": F.when(F.col("form") != "plain", F.least(*cuts)),
                          "middle_chars": F.when(F.col("form") != "plain", F.greatest(*cuts) - F.least(*cuts))}))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                                      schema=schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at] or "") + 64
        if chars >= BATCH_CHARS:
            yield _table(held, schema)
            held, chars = [], 0
    if held:
        yield _table(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns))


def cut_up(text: str, form: str, prefix_chars: int | None, middle_chars: int | None) -> Iterator[str]:
    """The output in pieces. A mark is always the start of a piece."""
    a = prefix_chars or 0
    b = a + (middle_chars or 0)
    bounds = [(0, a), (a, b), (b, len(text))] if form != "plain" else [(0, len(text))]
    for mark, part in LAYOUTS[form]:
        start, stop = bounds[part]
        yield mark + text[start:min(stop, start + PIECE_CHARS)]
        for at in range(start + PIECE_CHARS, stop, PIECE_CHARS):
            yield text[at:min(stop, at + PIECE_CHARS)]


def _pieces(schema: pa.Schema):
    def rows(batches):
        for doc_id, text, *head in _rows(batches):
            key = hashlib.blake2b(text.encode(), digest_size=16).digest()
            for position, piece in enumerate(cut_up(text, *head[1:])):
                yield doc_id, key, *(head if position == 0 else [None] * 4), position, piece
    return lambda batches: _batched(rows(batches), schema, 7)


def output_pieces(docs: DataFrame, **draws: int) -> DataFrame:
    """Pieces of every output, each document's in one partition and in order. Repeated
    rows give repeated pieces; the first piece carries the document's columns."""
    cut = with_forms(docs, **draws)
    return (cut.mapInArrow(_pieces(_arrow(_PIECES)), _PIECES)
            .repartition(*_KEY).sortWithinPartitions(*_KEY, "position"))


def _outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, Iterator[str]]]:
    """Group sorted pieces: ``(key and columns, copies, pieces)`` of each document.
    Copies of a row come as equal pieces side by side, of which one is handed on."""
    rows = _rows(batches)
    row = next(rows, None)
    while row is not None:
        head, copies = row[:6], [0]

        def pieces():
            nonlocal row
            last = -1
            while row is not None and row[:2] == head[:2]:
                copies[0] += row[6] == 0
                if row[6] != last:
                    last = row[6]
                    yield row[7]
                row = next(rows, None)
        yield head, copies, pieces()


def _joined(schema: pa.Schema):
    def rows(batches):
        for head, copies, pieces in _outputs(batches):
            text = "".join(pieces)
            for _ in range(copies[0]):
                yield head[0], *head[2:], text
    return lambda batches: _batched(rows(batches), schema, 5)


def _placed(schema: pa.Schema):
    """Digest each output and tell each piece's place in the original from the marks."""
    def rows(batches):
        for head, copies, pieces in _outputs(batches):
            digest, part = hashlib.sha256(), 0
            for position, piece in enumerate(pieces):
                digest.update(piece.encode())
                if head[3] != "plain" and piece[:3] in MARKS:
                    part, piece = MARKS[piece[:3]], piece[3:]
                yield *head[:2], *[None] * 6, part, position, piece
            yield *head, copies[0], digest.hexdigest(), -1, 0, None
    return lambda batches: _batched(rows(batches), schema, 10)


def _restored(schema: pa.Schema):
    def rows(batches):
        head, digest = None, None
        for row in _rows(batches):
            if row[8] >= 0:
                digest.update(row[10].encode())
                continue
            if head:
                yield from [(head[0], *head[2:6], head[7], digest.hexdigest())] * head[6]
            head, digest = row, hashlib.sha256()
        if head:
            yield from [(head[0], *head[2:6], head[7], digest.hexdigest())] * head[6]
    return lambda batches: _batched(rows(batches), schema, 5)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def fill_in_middle(docs: DataFrame, **draws: int) -> DataFrame:
    """Transform all texts: ``doc_id, n_chars, form, prefix_chars, middle_chars, text``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A null
    text counts as empty, and empty texts stay plain, with null lengths. Rows without a
    doc_id share one draw. Every input row gives one row, repeated rows included.
    ``draws`` are the options of :func:`with_forms`.
    """
    return output_pieces(docs, **draws).mapInArrow(_joined(_arrow(_TEXTS)), _TEXTS)


def round_trip(docs: DataFrame, **draws: int) -> DataFrame:
    """Transform all texts and restore them from their outputs and forms alone, keeping
    digests of both: ``output_sha256`` and ``restored_sha256`` beside the columns of
    :func:`fill_in_middle`, whose rules for odd rows hold here too."""
    placed = output_pieces(docs, **draws).mapInArrow(_placed(_arrow(_PLACED)), _PLACED)
    return placed.sortWithinPartitions(*_KEY, "part", "position").mapInArrow(_restored(_arrow(_DIGESTS)), _DIGESTS)
