"""Mixing sources to target weights along a curriculum.

Each source has a weight at every moment of training. Its integral up to a
moment is the share of its tokens that training has asked for by then, so the
inverse of that integral turns a document's place in its source's token stream
into the moment at which training reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table, without

WORDS = r"[^\x20\x09-\x0D]+"


def capped_targets(sources: DataFrame, most_repeats: float) -> DataFrame:
    """Split the total of ``source_size`` by ``weight``; no target exceeds ``most_repeats`` sizes.

    What a cap frees goes to the other sources by weight until all are within their
    caps. In order of size per weight the capped sources come first, which gives the
    end of that process at once. One row per source: ``source, source_size, weight``.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(most_repeats))
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levelled = sources.withColumn("_cap", cap).withColumn("_level", level)
    capped = F.col("_level") * F.col("weight") > F.col("_cap")
    final = F.max(F.when(~capped, F.col("_level"))).over(everything)
    return levelled.withColumn(
        "target", F.when(capped, F.col("_cap")).otherwise(F.least(final * F.col("weight"), F.col("_cap")))
    ).drop("_cap", "_level")


def moment_of(share: Column, slope: Column) -> Column:
    """When a source has been asked for ``share`` of its tokens (both 0 to 1).

    The weight runs along a line from ``1 - slope`` to ``1 + slope`` times its mean,
    so demand up to ``t`` is ``(1 - slope) t + slope t^2``; this is its inverse,
    written so that a slope of zero needs no special case. ``slope`` is -1 to 1.
    """
    start = 1 - slope
    root = F.sqrt(F.greatest(F.lit(0.0), start * start + 4 * slope * share))
    return F.when(share <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * share / (start + root)))


def mix(
    docs: DataFrame, plan: DataFrame, seed: int = 0, bucket_rows: int = 20_000
) -> DataFrame:
    """Assign every document of ``doc_id, source, size`` its repeats and first position.

    ``plan`` has one row per source: ``source, source_size, n_rows, target, slope``.
    A source is read in a seeded random order, over and over until its target is
    reached; the document that the target falls into is taken once more if at least
    half of it is asked for. Adds ``source_size, target, taken`` (tokens, repeats
    counted), ``repeats``, ``_start`` (tokens before it in a pass) and ``position``
    (0 to 1, null if not taken). Null sources are a source of their own.

    Running sums work in random ranges of about ``bucket_rows`` documents, so a
    source of any size spreads over many tasks.
    """
    known = docs.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    share = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    ranged = known.withColumn("_draw", share).withColumn(
        "_range", F.floor(F.col("_draw") * F.ceil(F.col("n_rows") / bucket_rows))
    )
    ranges = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        F.col("source").alias("_source"), F.col("_range").alias("_r"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("source", "_range").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranged.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
        .withColumn("_start", F.col("_offset") + F.col("_inside"))
    )
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - full * F.col("source_size")
    again = (F.col("size") > 0) & (F.col("_start") + F.col("size") / 2 <= rest)
    repeats = F.when(F.col("size") > 0, full + again.cast("long")).otherwise(0)
    return (
        placed.withColumn("repeats", repeats)
        .withColumn("taken", F.col("repeats") * F.col("size"))
        .withColumn("position", F.when(F.col("repeats") > 0, moment_of(F.col("_start") / F.col("target"), F.col("slope"))))
        .drop("_draw", "_range", "_inside", "_source", "_r", "_offset")
    )


def weight_plan(docs: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Targets for weights 1, 2, 3, 1, ... over the sources by code point, null last.

    The curriculum starts with the light sources and ends with the heavy ones.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))
    return capped_targets(weighted, most_repeats).withColumn("slope", (F.col("weight") - 2) / 2).drop("weight")


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``; a text's size is its words between ASCII white space."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in training order; documents left out come last."""
    docs = stored(sized(table(spark, tables_dir, "documents")), "mixing-sizes")
    return (
        mix(docs, weight_plan(docs))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "position")
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def in_training_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents the mix takes, each as often as it is taken, by training ``position`` (0 to 1).

    Rows equal in id, source and text are placed together, so each is taken equally often.
    Documents without an id are mixed like all others.
    """
    docs = without(docs, ["position"])
    # The plan knows documents by a digest, which gives every row exactly one entry in it.
    digest = F.xxhash64(F.struct("doc_id", "source", "text"))
    each = sized(docs.select(digest.alias("doc_id"), "source", "text"))
    sizes = stored(each.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "mixing-sizes")
    plan = mix(sizes, weight_plan(sizes)).filter("repeats > 0").select(
        F.col("doc_id").alias("_doc"), "_start", "repeats", "source_size", "target", "slope"
    )
    copies = plan.withColumn("_pass", F.explode(F.sequence(F.lit(0), (F.col("repeats") - 1).cast("int"))))
    asked = (F.col("_pass") * F.col("source_size") + F.col("_start")) / F.col("target")
    placed = copies.select("_doc", moment_of(asked, F.col("slope")).alias("_position"))
    order = placed["_position"], placed["_doc"]
    return (
        docs.join(placed, digest == placed["_doc"])
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*[docs[f"`{c}`"] for c in docs.columns], placed["_position"].alias("position"))
    )
