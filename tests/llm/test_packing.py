"""How full packed sequences are, whatever the session's settings."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tarmac.llm.packing import SumOfSquares, pack, packed_documents
from tests.conftest import data_root


def place_by_hand(lengths: list[int], capacity: int) -> list[int]:
    """Free space that each piece is put into, by trying every choice."""
    bins: dict[int, int] = defaultdict(int)
    chosen = []
    for n in lengths:
        def cost(gap: int) -> int:
            after = dict(bins)
            if gap != capacity or after.get(capacity):
                after[gap] = after.get(gap, 0) - 1
            if gap > n:
                after[gap - n] = after.get(gap - n, 0) + 1
            return sum(c * c for g, c in after.items())

        options = [g for g, c in sorted(bins.items()) if c and g >= n] + [capacity]
        best = min(options, key=lambda g: (cost(g) if g != capacity else sum(c * c for c in bins.values()) + (2 * bins.get(capacity - n, 0) + 1 if n < capacity else 0), g == capacity))
        if best != capacity:
            bins[best] -= 1
        if best > n:
            bins[best - n] += 1
        chosen.append(best)
    return chosen


def test_each_piece_goes_where_squares_grow_least():
    lengths = [7, 3, 5, 2, 8, 1, 4, 4, 6, 9, 10, 2, 3, 3, 7, 1, 1, 5, 2, 6]
    packer = SumOfSquares(10)
    assert [10 - packer.place(n)[1] for n in lengths] == place_by_hand(lengths, 10)


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_sequences_are_nearly_full(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = packed_documents(spark, os.path.join(data_root(), "sf0.01")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    needed = -(-sum(r.length for r in rows) // 2048)
    assert len(filled) <= 1.02 * needed


def test_no_pieces(spark):
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long"), 16).count() == 0
