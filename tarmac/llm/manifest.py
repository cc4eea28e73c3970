"""A Merkle manifest of a dataset: digests that prove which rows it holds.

Every row is a leaf. On each level a node in slot zero of its run asks for its
siblings by their computed places, an equi-join, and emits the parent. Each source
has a tree of its own, and the sources' roots are the leaves of the dataset's tree,
so one source can be checked or replaced without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table, without
from tarmac.llm.ranks import numbered

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields in order, each as its byte count, a colon and its text; null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def runs_of(nodes: DataFrame, fanout: int) -> DataFrame:
    """Every run of ``fanout`` neighbouring nodes: ``tree, start, n, digests, parent``.

    ``nodes`` are ``tree, i, n, digest`` with ``n`` nodes in the tree on this level.
    ``digests`` is the members' text in order. A node alone in its tree is its own parent.
    """
    asked = nodes.filter(F.col("i") % fanout == 0).select(
        "tree", F.col("i").alias("start"), "n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.lit(fanout), F.col("n") - F.col("i")) - 1)).alias("slot"),
    )
    siblings = nodes.select("tree", "i", "digest")
    met = asked.withColumn("i", F.col("start") + F.col("slot")).join(siblings, ["tree", "i"])
    members = F.sort_array(F.collect_list(F.struct("slot", "digest")))
    runs = met.groupBy("tree", "start", "n").agg(F.array_join(members["digest"], "").alias("digests"))
    return runs.withColumn("parent", F.when(F.col("n") == 1, F.col("digests")).otherwise(F.sha2("digests", 256)))


def levels_of(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and the root of every tree as ``tree, root``."""
    largest = nodes.agg(F.max("n")).first()[0] or 0
    levels = []
    while not levels or largest > 1:
        runs = stored(runs_of(nodes, fanout), "manifest-runs")
        levels.append(runs)
        nodes = runs.select("tree", (F.col("start") / fanout).cast("long").alias("i"), F.ceil(F.col("n") / fanout).alias("n"), F.col("parent").alias("digest"))
        largest = -(-largest // fanout)
    return levels, nodes.select("tree", F.col("digest").alias("root"))


def step(slot: Column) -> Column:
    """What stands left and right of a slot in its run; ``alone`` if nothing is hashed on this level."""
    left = F.substring("digests", F.lit(1), slot * 64)
    right = F.substring("digests", slot * 64 + 65, F.length("digests"))
    return F.struct(left.alias("left"), right.alias("right"), (F.col("n") == 1).alias("alone"))


def with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The lowest runs with ``above``, the steps from their parent to the top.

    ``above`` gives each tree's own: ``tree``, ``above`` and columns to carry along.
    """
    carried = [c for c in above.columns if c not in ("tree", "above")]
    found = levels[-1].join(above, "tree")
    for runs in reversed(levels[:-1]):
        slots = F.sequence(F.lit(0).cast("long"), (F.length("digests") / 64).cast("long") - 1)
        members = found.select("*", F.explode(slots).alias("slot")).select(
            "tree", ((F.col("start") + F.col("slot")) * fanout).alias("start"),
            F.concat(F.array(step(F.col("slot").cast("int"))), "above").alias("above"), *carried,
        )
        found = runs.join(members, ["tree", "start"])
    return found


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the given siblings."""
    return F.aggregate(steps, leaf, lambda d, s: F.when(s["alone"], d).otherwise(F.sha2(F.concat(s["left"], d, s["right"]), 256)))


def manifest(rows: DataFrame, group: str, order: str, fanout: int = 16) -> DataFrame:
    """Add ``subroot, root, steps`` to rows that have a ``leaf`` digest.

    The leaves of each ``group`` value ascend by ``order``, null first; the groups
    ascend by their bytes, null first. ``steps`` holds the siblings on the way up and
    is the leaf's proof: ``folded(leaf, steps)`` gives ``root``. Rows equal in both
    columns stand in the order of their digests. ``group`` is text. Input columns
    named like the three new ones are replaced.
    """
    empty = F.array().cast("array<struct<left:string,right:string,alone:boolean>>")
    # A letter in front keeps the order and tells an empty name from a null one.
    kept = without(rows, ["subroot", "root", "steps"])
    named = rows.select(
        F.struct(*[rows[f"`{c}`"] for c in kept.columns]).alias("row"), F.col(order).alias("order"), "leaf",
        F.coalesce(F.concat(F.lit("n"), F.col(group)), F.lit("")).alias("tree"),
    )
    leaves = stored(numbered(named, ["tree"], [F.col("order"), F.col("leaf")], "i"), "manifest-leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    levels, subroots = levels_of(leaves.select("tree", "i", F.col("leaf").alias("digest")).join(sizes, "tree"), fanout)

    n_trees = subroots.count()
    tops = stored(numbered(subroots.withColumnRenamed("tree", "name").withColumn("tree", F.lit("")), ["tree"], [F.col("name")], "i"), "manifest-subroots")
    top_levels, roots = levels_of(tops.select("tree", "i", F.lit(n_trees).cast("long").alias("n"), F.col("root").alias("digest")), fanout)
    top_runs = with_paths(top_levels, roots.withColumn("above", empty).withColumnRenamed("root", "top"), fanout)
    slot = (F.col("i") % fanout).cast("int")
    above = (
        tops.withColumn("start", F.col("i") - F.col("i") % fanout)
        .join(top_runs, ["tree", "start"])
        .select(F.col("name").alias("tree"), F.concat(F.array(step(slot)), "above").alias("above"), F.col("root").alias("subroot"), F.col("top").alias("root"))
    )
    runs = with_paths(levels, stored(above, "manifest-tops"), fanout)
    placed = leaves.withColumn("start", F.col("i") - F.col("i") % fanout).join(runs, ["tree", "start"])
    return placed.select("row.*", "subroot", "root", F.concat(F.array(step(slot)), "above").alias("steps"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digests in the manifest, and whether an altered text is noticed.

    One document in five, chosen by its id, is checked with its text in lower case.
    """
    docs = table(spark, tables_dir, "documents")
    altered = F.translate("text", UPPER, LOWER)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = leaf_digest([F.col(c) for c in FIELDS])
    other = leaf_digest([altered if c == "text" else F.col(c) for c in FIELDS])
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(chosen, other).alias("altered"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    found = manifest(rows, "source", "doc_id").withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("steps")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
