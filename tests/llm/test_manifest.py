"""The dataset manifest against a plain recursive computation."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tarmac.llm.manifest import document_manifest, folded, leaf_digest, manifest
from tests.conftest import data_root


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root, and each leaf's siblings (left, right) per level with more than one node."""
    steps: list[list] = [[] for _ in leaves]
    place, nodes = list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, p in enumerate(place):
            start = p - p % fanout
            steps[leaf].append((nodes[start:p], nodes[p + 1 : start + fanout]))
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        place = [p // fanout for p in place]
    return nodes[0], steps


def by_hand(rows: list[tuple], fanout: int) -> list[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, digest(*map(field, row)), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: r[:3])
        trees[name] = climb([r[2] for r in sources[name]], fanout)
    root, tops = climb([trees[n][0] for n in names], fanout)
    out = []
    for name, top in zip(names, tops, strict=True):
        for (_, _, leaf, row), steps in zip(sources[name], trees[name][1], strict=True):
            proof = digest(*[d for left, right in steps + top for d in left + right])
            text = row[4]
            if row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            up = digest(*map(field, (*row[:4], text)))
            for left, right in steps + top:
                up = digest(*left, up, *right)
            out.append((row[0], leaf, trees[name][0], root, proof, up, up == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_odd_rows(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "en", i, f"Text {i} É") for i in range(700)]
    rows += [(800, None, None, None, None), (801, "", "x", 0, ""), (802, "lone", "de", 3, "ABC"), (803, None, "fr", 1, "Q")]
    rows += [(5, "s2", "en", 9, "again"), (5, "s2", "en", 9, "again"), (None, "s1", "en", 2, "no id")]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, document_manifest(spark, str(tmp_path)).collect()), key=str) == by_hand(rows, 16)


@pytest.mark.parametrize("rows", [[], [(1, "a", "en", 1, "X")]])
def test_few_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, document_manifest(spark, str(tmp_path)).collect()), key=str) == (by_hand(rows, 16) if rows else [])


def test_pairs_and_columns_of_the_same_name(spark):
    rows = spark.range(11).select("id", F.lit("g").alias("name"), F.lit("mine").alias("steps"), F.lit(1).alias("n"), leaf_digest([F.col("id")]).alias("leaf"))
    found = manifest(rows, "name", "id", fanout=2)
    assert found.columns == ["id", "name", "n", "leaf", "subroot", "root", "steps"]
    root, _ = climb([digest(field(i)) for i in range(11)], 2)
    assert {r.root for r in found.collect()} == {root}
    assert found.filter(folded(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert sorted(map(tuple, document_manifest(spark, tables).collect()), key=str) == by_hand(rows, 16)
