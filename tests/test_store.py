"""Bucketed tables through crashes and growth."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.sources.store import BucketedTable


def rows(spark, first: int, last: int, value: str):
    return spark.range(first, last).select("id", F.lit(value).alias("value"))


def content(table: BucketedTable) -> dict[int, str]:
    found = table.read().collect()
    assert len({r.id for r in found}) == len(found)
    return {r.id: r.value for r in found}


def test_interrupted_swap_is_finished_by_the_next_use(spark, tmp_path):
    path = str(tmp_path / "t")
    BucketedTable(spark, path, ["id"], buckets=4).upsert(rows(spark, 0, 100, "old"))
    table = BucketedTable(spark, path, ["id"], buckets=4)
    swap = table._overwrite

    def crash_midway(written, target):
        if target == table.data:
            # What a stop between the replacement of two buckets leaves: one of them empty.
            swap(written.filter("bucket = 0").withColumn("_bucket_placeholder", F.lit(True)), target)
            raise OSError("stopped")
        swap(written, target)

    table._overwrite = crash_midway
    with pytest.raises(OSError, match="stopped"):
        table.upsert(rows(spark, 50, 60, "new"))
    expected = {i: "new" if 50 <= i < 60 else "old" for i in range(100)}
    assert content(BucketedTable(spark, path, ["id"], buckets=4)) == expected


def test_write_that_fails_before_its_swap_changes_nothing(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), ["id"], buckets=4)
    table.upsert(rows(spark, 0, 20, "old"))
    broken = rows(spark, 0, 5, "new").withColumn("value", F.when(F.col("id") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="bad row"):
        table.upsert(broken)
    assert content(BucketedTable(spark, str(tmp_path / "t"), ["id"], buckets=4)) == {i: "old" for i in range(20)}


def test_first_write_is_made_once_and_counts_only_when_finished(spark, tmp_path):
    path, base = str(tmp_path / "t"), str(tmp_path / "base")
    rows(spark, 0, 10, "base").write.parquet(base)
    table = BucketedTable(spark, path, ["id"], buckets=8, base=base)
    write = table._overwrite

    def crash_midway(written, target):
        # What a stop between the placing of two buckets leaves.
        write(written.filter("bucket > 4"), target)
        raise OSError("stopped")

    table._overwrite = crash_midway
    with pytest.raises(OSError, match="stopped"):
        table.upsert(rows(spark, 5, 50, "lost"))
    again = BucketedTable(spark, path, ["id"], buckets=2, base=base)
    assert content(again) == {i: "base" for i in range(10)}
    again.upsert(rows(spark, 5, 20, "new"))
    expected = {i: "base" if i < 5 else "new" for i in range(20)}
    assert content(again) == content(BucketedTable(spark, path, ["id"], base=base)) == expected
    assert not (tmp_path / "t" / "stage" / "data").exists()


@pytest.mark.parametrize("staged", [True, False])
def test_growing_table_splits_its_buckets(spark, tmp_path, staged):
    path = str(tmp_path / "t")
    table = BucketedTable(spark, path, ["id"], buckets=2, rows_per_bucket=50, staged=staged)
    table.upsert(rows(spark, 0, 80, "a"))
    assert table.bucket_count() == 2
    table = BucketedTable(spark, path, ["id"], buckets=2, rows_per_bucket=50, staged=staged)
    table.upsert(rows(spark, 60, 300, "b"))
    assert table.bucket_count() == 8
    table.upsert(rows(spark, 10, 12, "c"))
    later = BucketedTable(spark, path, ["id"], buckets=2, staged=staged)
    assert later.bucket_count() == 8
    assert content(later) == {i: "c" if i in (10, 11) else "a" if i < 60 else "b" for i in range(300)}


def test_reading_keys_opens_only_their_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), ["id"], buckets=8)
    assert table.read_keys(rows(spark, 0, 1, "")) is None
    table.upsert(rows(spark, 0, 200, "a"))
    found = table.read_keys(spark.createDataFrame([(7,), (7,), (900,), (None,)], "id long").persist())
    assert [tuple(r) for r in found.collect()] == [(7, "a")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_key_with_most_rows_keeps_them_all(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), ["id"], buckets=4)
    many = spark.range(5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("id"), F.col("id").alias("value"))
    table.replace_keys(many, many)
    table.replace_keys(many.filter("id = 1"), many.filter("id = 1 and value < 3000"))
    assert table.read().count() == 4000
    assert table.read_keys(many.filter("id = 1")).count() == 3000
