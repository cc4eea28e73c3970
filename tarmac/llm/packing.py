"""Best-fit packing of documents into training sequences by the sum-of-squares rule.

A document goes where the squared counts of open sequences per free space add up
to the least afterwards. That keeps a variety of gaps open, so later documents
find one that fits exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import slices, stored, table
from tarmac.llm.tokens import Encoder, tokenizer_path


class SumOfSquares:
    """Places pieces one at a time; memory follows the open sequences, not the pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)  # open sequences per free space
        self.by_gap: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to ``capacity`` tokens."""
        c, n = self.capacity, self.open
        fits = n[length:]
        after = n[: c + 1 - length]
        change = 2 * (after - fits) + 2
        change[0] = 1 - 2 * fits[0]  # an exact fit closes the sequence
        change[fits == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        fresh = 2 * n[c - length] + 1 if length < c else 0
        if change[best] <= fresh:
            gap = best + length
            sequence = self.by_gap[gap].pop()
            n[gap] -= 1
        else:
            gap, sequence = c, self.sequences
            self.sequences += 1
        left = gap - length
        if left:
            self.by_gap[left].append(sequence)
            n[left] += 1
        return sequence, c - gap


def tokenized_pieces(
    docs: DataFrame, path: str, end_id: int, capacity: int, with_ids: bool = False, with_position: bool = False
) -> DataFrame:
    """Documents as token ids ending in ``end_id``, cut only where longer than ``capacity``.

    Per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``
    as little-endian 32-bit integers and the document's ``position``. A null text is an
    empty one: its only id is ``end_id``. Pieces come in the order of the documents.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids + ", position double" * with_position
    end, size = int(end_id).to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in slices(batches):
            rows = []
            for doc, text, *position in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.ids(text or "") + end
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((doc, k, at // 4, len(part) // 4, crc32(part), *[part] * with_ids, *position))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids + [pa.float64()] * with_position
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text", *["position"] * with_position).mapInArrow(run, schema)


def packed_schema(pieces: DataFrame) -> str:
    return f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"


def pack(pieces: DataFrame, capacity: int, task_sequences: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are dealt to tasks by a hash and each task packs its share, longest
    first, so a task that runs again gives the same sequences. A task leaves about
    one sequence partly filled, so each gets enough tokens for ``task_sequences`` of
    them. ``pieces`` is read twice and best a stored table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer, first = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                places = [packer.place(n) for n in batch.column("length").to_pylist()]
                columns = [pa.array([first + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "sequence_id", "offset"])

    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(tokens / (capacity * task_sequences)))
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(run, packed_schema(pieces))


def pack_in_order(pieces: DataFrame, capacity: int, window: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose partitions follow one another in order.

    Every ``window`` consecutive pieces are packed by themselves, longest first, and
    their sequences numbered by the earliest piece in each. So reading sequences by
    number keeps the order of the pieces, but for moves within a window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40

        def packed(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal first
            rows, packer = pa.concat_batches(waiting), SumOfSquares(capacity)
            lengths = rows.column("length").to_numpy()
            places = np.empty((len(lengths), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable"):
                places[i] = packer.place(int(lengths[i]))
            _, earliest, sequence = np.unique(places[:, 0], return_index=True, return_inverse=True)
            number = first + np.argsort(np.argsort(earliest))[sequence]
            first += packer.sequences
            columns = [*rows.columns, pa.array(number), pa.array(places[:, 1])]
            return pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "sequence_id", "offset"])

        waiting, room = [], window
        for batch in batches:
            while batch.num_rows:
                part, batch = batch.slice(0, room), batch.slice(room)
                waiting.append(part)
                room -= part.num_rows
                if not room:
                    yield packed(waiting)
                    waiting, room = [], window
        if waiting:
            yield packed(waiting)

    return pieces.mapInArrow(run, packed_schema(pieces))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    docs = table(spark, tables_dir, "documents")
    pieces = tokenized_pieces(docs, tokenizer_path("word_bpe_49k.json"), 0, 2048)
    return pack(stored(pieces, "packing-pieces"), 2048)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, piece by piece, with their places in sequences of 2048 tokens.

    Sequences are numbered in training order, which ``position`` of the documents gives.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(tasks, "position", "doc_id").sortWithinPartitions("position", "doc_id")
    path = tokenizer_path("word_bpe_49k.json")
    return pack_in_order(tokenized_pieces(ordered, path, 0, 2048, with_ids=True, with_position=True), 2048)
