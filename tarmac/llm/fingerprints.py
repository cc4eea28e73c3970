"""Document fingerprints as invertible Bloom lookup sketches of paragraphs.

A sketch adds every paragraph digest into one cell of each of three tables. Taking
one version's sketch from another's leaves only the paragraphs that differ, and
cells that hold a single one give it away; taking it out of its other cells uncovers
more. Where that stops short, larger tables are tried. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table

# A paragraph ends at a line break or after a sentence.
BREAKS = r"\n|(?<=[.!?]) +"
SKETCH_CELLS = 8
PEELS = 15


def paragraph_digests(text: Column) -> Column:
    """Distinct 32-bit digests of a text's paragraphs; two paragraphs agree by chance once in 4 billion."""
    parts = F.filter(F.split(text, BREAKS), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.hash(p)))


def check(digest: Column) -> Column:
    return F.hash(digest, F.lit("check"))


def cell_of(digest: Column, table_no: int, cells: Column, salt: int) -> Column:
    return F.pmod(F.hash(digest, F.lit(1000 * salt + table_no)), cells)


def sketch(digests: Column, text_digest: Column) -> Column:
    """A fixed-size sketch as a string: per cell, how many paragraphs it holds and their digests' XOR.

    The text's own digest follows, so texts with the same paragraphs in another order differ.
    """

    def held(t: int, c: Column) -> Column:
        one = F.lit(1 << 32)

        def add(total: Column, d: Column) -> Column:
            mixed = (total + one).bitwiseXOR(d.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
            return F.when(cell_of(d, t, F.lit(SKETCH_CELLS), 0) == c, mixed).otherwise(total)

        return F.hex(F.aggregate(digests, F.lit(0).cast("long"), add))

    cells = F.array(*[F.lit(c) for c in range(SKETCH_CELLS)])
    tables = [F.array_join(F.transform(cells, lambda c, t=t: held(t, c)), "-") for t in range(3)]
    return F.concat_ws("-", *tables, F.hex(text_digest))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``next_text``, the text of the next document by descending id.

    After the last comes the first. Documents are cut into id ranges of about equal
    size; each range also gets the one document that follows it.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select("doc_id").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    inner = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    part = F.size(F.filter(inner, lambda b: b <= F.col("doc_id")))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))

    ends = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id"))  # one row per range
    order = Window.orderBy("part")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = ends.select("doc_id", F.coalesce(F.lead("part").over(order), F.first("part").over(everything)).alias("host"))
    last = ends.agg(F.max("doc_id")).first()[0]
    hosted = placed.join(F.broadcast(guests), "doc_id").select(
        "doc_id", "text", F.col("host").alias("part"), F.lit(True).alias("guest"), (F.col("doc_id") == F.lit(last)).alias("wraps")
    )
    rows = placed.select("doc_id", "text", "part", F.lit(False).alias("guest"), F.lit(False).alias("wraps")).unionByName(hosted)
    follow = Window.partitionBy("part").orderBy("wraps", F.desc("doc_id"), "guest", "text")
    return rows.withColumn("next_text", F.lead("text").over(follow)).filter("not guest").select(
        "doc_id", "text", F.coalesce("next_text", "text").alias("next_text")
    )


def peel(pairs: DataFrame, room: float, salt: int) -> DataFrame:
    """Decode the difference of each pair's sketches: ``pair, differing, left_over``.

    ``pairs`` has ``pair, ours, theirs``. Tables have ``room`` cells per paragraph of the
    two texts. One table is read at a time; a paragraph lies in one cell of it, so none is
    taken out twice. ``left_over`` counts cells that did not come apart.
    """
    cells = F.greatest(F.lit(4), F.ceil((F.size("ours") + F.size("theirs")) * room / 3)).cast("int")
    signed = F.concat(
        F.transform("ours", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))),
        F.transform("theirs", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))),
    )
    single = pairs.select("pair", cells.alias("cells"), F.explode(signed).alias("e")).select("pair", "cells", "e.*")

    def entry(t: Column | int, c: Column, n: Column, d: Column, k: Column) -> Column:
        number = F.lit(t) if isinstance(t, int) else t
        return F.struct(number.cast("int").alias("t"), c.cast("int").alias("c"), n.cast("long").alias("n"), d.alias("d"), k.alias("k"))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pair", "cells", "t", "c").agg(F.sum("n").alias("n"), F.bit_xor("d").alias("d"), F.bit_xor("k").alias("k"))

    d, n = F.col("d"), F.col("n")
    first = F.array(*[entry(t, cell_of(d, t, F.col("cells"), salt), n, d, check(d)) for t in range(3)])
    state = summed(single.select("pair", "cells", F.inline(first)))
    for turn in range(PEELS):
        now = turn % 3
        pure = (F.col("t") == now) & (F.abs("n") == 1) & (F.col("k") == check(d))
        others = [entry(t, cell_of(d, t, F.col("cells"), salt), -n, d, F.col("k")) for t in range(3) if t != now]
        # Table 3 only counts the paragraphs taken out.
        taken = F.array(entry(3, F.lit(0), F.lit(1), F.lit(0), F.lit(0)), *others)
        same = F.array(entry(F.col("t"), F.col("c"), n, d, F.col("k")))
        state = summed(state.select("pair", "cells", F.inline(F.when(pure, taken).otherwise(same))))
    stuck = (F.col("t") < 3) & ((n != 0) | (d != 0) | (F.col("k") != 0))
    return state.groupBy("pair").agg(
        F.sum(F.when(F.col("t") == 3, n).otherwise(0)).alias("differing"), F.sum(stuck.cast("int")).alias("left_over")
    )


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """``pair, differing``: how many paragraphs only one side of each pair has.

    Pairs without any paragraph are left out. The first tables have room for most pairs
    even if all paragraphs differ. Pairs that do not come apart get tables twice as large and other cells, until none is left.
    """
    done, open_pairs, room, salt = None, pairs, 1.6, 1
    while True:
        tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tried = stored(peel(open_pairs.repartition(tasks, "pair"), room, salt), "fingerprint-peels")
        found = tried.filter("left_over = 0").select("pair", "differing")
        done = found if done is None else done.unionByName(found)
        failed = tried.filter("left_over > 0").select("pair")
        if failed.isEmpty():
            return done
        open_pairs = pairs.join(failed, "pair", "left_semi")
        room, salt = 2 * room, salt + 1


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text has its last half replaced by the start of the next document's text.
    Likeness is the share of paragraphs in common among all of both texts: 1 for equal
    texts, also if both are empty. Null texts are empty. Rows that repeat an id are
    compared one by one.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    versions = (
        with_next(docs)
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("ours", paragraph_digests(F.col("text")))
        .withColumn("changed", paragraph_digests(F.col("edited")))
    )
    kept = stored(
        versions.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            F.xxhash64("text").alias("text_digest"),
            F.xxhash64("edited").alias("edited_digest"),
            "ours",
            "changed",
            paragraph_digests(F.col("next_text")).alias("following"),
        ),
        "fingerprints",
    )
    sides = F.array(
        F.struct((2 * F.col("row")).alias("pair"), "ours", F.col("changed").alias("theirs")),
        F.struct((2 * F.col("row") + 1).alias("pair"), "ours", F.col("following").alias("theirs")),
    )
    found = differing_paragraphs(kept.select(F.inline(sides)))
    per_row = found.groupBy(F.shiftright("pair", 1).alias("row")).agg(
        F.max(F.when(F.col("pair") % 2 == 0, F.col("differing"))).alias("edits"),
        F.max(F.when(F.col("pair") % 2 == 1, F.col("differing"))).alias("others"),
    )

    def likeness(theirs: str, differing: str) -> Column:
        total = F.size("ours") + F.size(theirs)
        different = F.coalesce(F.col(differing), F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - different) / (total + different))

    return kept.join(per_row, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        sketch(F.col("ours"), F.col("text_digest")).alias("fingerprint"),
        sketch(F.col("changed"), F.col("edited_digest")).alias("edited_fingerprint"),
        likeness("changed", "edits").alias("near_edited"), likeness("following", "others").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions."""
    return fingerprint_versions(table(spark, tables_dir, "documents"))
