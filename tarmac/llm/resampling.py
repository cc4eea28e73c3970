"""Importance resampling of documents towards the word distribution of a target text.

Features are runs of words, hashed by CRC-32. A text is scanned once for its running
CRC at every word; the CRC of any run of words then follows from two of these, as
what stands before it can be shifted along and cancelled (CRCs are linear over GF(2)).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tarmac.llm.common import compute_columns, stored, table
from tarmac.llm.ranks import numbered

# Digits, a-z and every byte of other letters stay; A-Z are lowered; the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
SPACED = re.compile(rb" ?[^ ]+")


@dataclass(frozen=True)
class ResamplingSettings:
    """Draw ``percent`` of the documents that have at least ``least_words`` words."""

    most_words: int = 1
    buckets: int = 10_000
    percent: int = 10
    least_words: int = 20
    seed: int = 2024


class CrcShift:
    """What bytes that follow a text make of its CRC, apart from their own."""

    def __init__(self):
        bits = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            bits = np.where(bits & 1, bits >> 1 ^ np.uint32(0xEDB88320), bits >> 1)
        one = np.arange(256, dtype=np.uint32)
        # For 1, 2, 4, ... zero bytes: the share of each of the four bytes of a CRC.
        self.tables = [np.stack([bits, one, one << np.uint32(8), one << np.uint32(16)])]

    @staticmethod
    def through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
        low = np.uint32(255)
        return table[0][crcs & low] ^ table[1][crcs >> 8 & low] ^ table[2][crcs >> 16 & low] ^ table[3][crcs >> 24]

    def __call__(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The part of a text's CRC that its beginning leaves, ``lengths`` bytes before the end."""
        out = crcs.copy()
        for power in range(int(lengths.max(initial=0)).bit_length()):
            if power == len(self.tables):
                self.tables.append(self.through(self.tables[-1], self.tables[-1]))
            chosen = np.flatnonzero(lengths >> power & 1)
            out[chosen] = self.through(self.tables[power], out[chosen])
        return out

    def after_space(self, crcs: np.ndarray) -> np.ndarray:
        """CRCs of the same texts with a space behind them."""
        inverted = ~crcs
        return ~(self.tables[0][0][(inverted ^ np.uint32(32)) & np.uint32(255)] ^ inverted >> np.uint32(8))


def word_run_crcs(text: str | None, most_words: int, shift: CrcShift) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of 1 to ``most_words`` words joined by spaces."""
    joined = b" ".join((text or "").encode("utf-8", "replace").translate(WORD_BYTES).split())
    pieces = SPACED.findall(joined)
    after = np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0), np.uint32, len(pieces) + 1)
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(pieces)]
    # The space before a word belongs to what is cancelled.
    before = np.concatenate([after[:1], shift.after_space(after[1:-1])])[: len(pieces)]
    runs = [np.empty(0, np.uint32)]
    for n in range(min(most_words, len(pieces))):
        stop = len(pieces) - n
        runs.append(after[1 + n :] ^ shift(before[:stop], ends[n:] - starts[:stop]))
    return len(pieces), np.concatenate(runs)


def with_buckets(texts: DataFrame, settings: ResamplingSettings) -> DataFrame:
    """Add ``_words`` and ``_buckets``, the features' buckets as little-endian 32-bit integers."""

    def build():
        shift = CrcShift()

        def one(text: str | None) -> tuple[int, bytes]:
            words, crcs = word_run_crcs(text, settings.most_words, shift)
            return words, (crcs % np.uint32(settings.buckets)).astype("<u4").tobytes()

        return lambda rows: [list(c) for c in zip(*map(one, rows), strict=True)]

    return compute_columns(texts, "text", StructType([StructField("_words", LongType()), StructField("_buckets", BinaryType())]), build)


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``buckets`` bounds what comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in featured.select("_buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share here, each count raised by one."""
    n, all_own, all_target = len(own), int(own.sum()), int(target.sum())
    ratios = (((int(t) + 1) * (all_own + n)) / ((int(s) + 1) * (all_target + n)) for s, t in zip(own, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, settings: ResamplingSettings | None = None) -> DataFrame:
    """Draw documents without replacement, likelier the more their words resemble ``target``.

    One row per row of ``docs``: ``doc_id, n_words, n_features, weight, score, rank``.
    ``weight`` sums the gains of the features; ``score`` adds Gumbel noise that depends
    on the seed and ``doc_id`` alone, so the highest scores are a weighted draw.
    ``rank`` counts the drawn from 1, ties going to the smaller ``doc_id``, and is null
    for the rest. A null text has no words. A row without ``doc_id`` has no score and
    takes no part in the draw. Other columns of ``docs`` are not read.
    """
    s = settings or ResamplingSettings()
    featured = stored(with_buckets(docs.select("doc_id", "text"), s).drop("text"), "resampling-features")
    gains = bucket_gains(bucket_counts(featured, s.buckets), bucket_counts(with_buckets(target.select("text"), s), s.buckets))

    def build():
        def weigh(rows: list[bytes]) -> list[list[int]]:
            return [[len(r) // 4 for r in rows], [int(gains[np.frombuffer(r, "<u4")].sum()) for r in rows]]

        return weigh

    fields = StructType([StructField("n_features", LongType()), StructField("weight", LongType())])
    weighed = compute_columns(featured, "_buckets", fields, build).drop("_buckets")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{s.seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    draw = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    able = scored.filter((F.col("_words") >= s.least_words) & F.col("doc_id").isNotNull())
    drawn = s.percent * able.count() // 100
    ranked = numbered(able.withColumn("_all", F.lit(0)), ["_all"], [F.col("score").desc(), F.col("doc_id")], "_place").drop("_all")
    place = F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank")
    rest = scored.filter((F.col("_words") < s.least_words) | F.col("doc_id").isNull()).withColumn("_place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", F.col("_words").alias("n_words"), "n_features", "weight", "score", place)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts and their rank in the draw."""
    docs, target = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
