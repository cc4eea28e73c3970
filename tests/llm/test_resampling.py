"""Importance resampling against direct CRCs and counts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tarmac.llm.resampling import CrcShift, ResamplingSettings, resample, resampled_documents, word_run_crcs
from tests.conftest import data_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def features_of(text: str | None, most: int) -> list[int]:
    words = words_of(text)
    return [crc32(" ".join(words[i : i + n]).encode()) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def by_hand(docs: list[tuple], target: list[str | None], s: ResamplingSettings) -> list[tuple]:
    own = Counter(c % s.buckets for _, t in docs for c in features_of(t, s.most_words))
    other = Counter(c % s.buckets for t in target for c in features_of(t, s.most_words))
    n_own, n_other = own.total() + s.buckets, other.total() + s.buckets
    rows, able = [], []
    for doc, text in docs:
        found = features_of(text, s.most_words)
        weight = sum(math.floor(1000 * math.log((other[c % s.buckets] + 1) * n_own / ((own[c % s.buckets] + 1) * n_other))) for c in found)
        score = None
        if doc is not None:
            h = int(sha256(f"{s.seed}:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if len(words_of(text)) >= s.least_words:
                able.append((-score, doc, len(rows)))
        rows.append([doc, len(found), weight, score, None])
    for rank, (_, _, i) in enumerate(sorted(able)[: s.percent * len(able) // 100]):
        rows[i][4] = rank + 1
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("text", [None, "", "  ", "one", "Two WORDS", "été à-la 3x. " * 9, "a" * 5000 + " b", "日本 語\x00x ퟿"])
def test_crcs_of_word_runs(text):
    count, crcs = word_run_crcs(text, 4, CrcShift())
    assert count == len(words_of(text))
    assert crcs.tolist() == features_of(text, 4)


def test_made_up_rows(spark):
    s = ResamplingSettings(most_words=2, buckets=50, percent=30, least_words=3)
    docs = [(i, " ".join(f"w{(i * j) % 7}" for j in range(i % 9))) for i in range(60)] + [(None, "w1 w2 w3 w4"), (99, None), (100, "")]
    target = ["w1 w1 w2", None, "w3 w4"]
    frame = spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, score int, _words int")
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), s)
    assert sorted(map(tuple, found.drop("n_words").collect()), key=str) == by_hand(docs, target, s)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(one, none).count() == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, folder):
    tables = os.path.join(data_root(), folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("text").collect()]
    assert sorted(map(tuple, resampled_documents(spark, tables).collect()), key=str) == by_hand(docs, target, ResamplingSettings())
