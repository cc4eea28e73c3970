"""The corpus pipeline from documents to packed sequences on made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tarmac.llm.common import stored
from tarmac.llm.mixing import in_training_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kinds int, n_replaced string, _doc string"


def made_up_tables(spark, folder, n: int) -> list[tuple]:
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sk", "ra", "vel", "to")]
    # "vile" marks the texts that the labels call toxic.
    texts = [" ".join(["vile", "scum"] * 4 * (i % 5 == 0) + rng.choices(words, k=40)) for i in range(n)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), f"own {i}", i, "mine", "d") for i, t in enumerate(texts)]
    if n:
        rows += [(n + i, texts[1], "en", "s1", 1, "own", i, "mine", "d") for i in range(3)]
        rows += [(n + 3, None, None, None, None, None, None, None, None), (n + 4, "", "en", "s0", 0, "own", 0, "mine", "d")]
        rows += [(n + 5, "write to jane.roe@example.org now", "en", "s2", 33, "own", 0, "mine", "d")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(n)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rows = {r[0]: r for r in made_up_tables(spark, tmp_path, 200)}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        found = docs.collect()
        kept.append({r.doc_id for r in found})
        assert docs.columns[:9] == [c.split()[0] for c in SCHEMA.split(", ")]
        assert all((r.score, r.kinds, r.n_replaced, r._doc) == rows[r.doc_id][5:] for r in found)
    clean = {i for i in rows if i >= 200 or i % 5}
    assert kept[0] == clean
    assert kept[1] == kept[2] == clean - {200, 201, 202}
    assert kept[3] <= kept[2]
    packed = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == kept[3]


def test_empty_tables(spark, tmp_path):
    made_up_tables(spark, tmp_path, 0)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mixing_repeats_equal_rows_alike(spark):
    rows = [(1, "a", "one two three"), (1, "a", "one two three"), (None, "a", "four five six"), (2, None, "seven eight nine"), (3, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = Counter((r.doc_id, r.text) for r in in_training_order(spark, docs, "").collect())
    # Of twelve words, weights 1 and 2 ask for 4 of source "a", which has 9, and 8 of the other, which has 3.
    assert (taken[1, "one two three"], taken[None, "four five six"]) in {(2, 0), (0, 1)}
    assert taken[2, "seven eight nine"] == 3
    assert (3, None) not in taken
