"""Near-duplicate documents by min-max hashing of their word shingles.

One evaluation of a hash function over a document's shingles gives two
signature values, its minimum and its maximum, so a signature of a given length
needs half the hash evaluations. Bands of the signature bring similar documents
together; every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tarmac.llm.common import compute_columns, slices, stored, table
from tarmac.llm.components import connected_components


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``similar_percent`` is the least Jaccard similarity of a link, in percent.

    With 48 bands of 5 values, a pair at 75% similarity shares no band with a
    chance of about 2 in a million. ``estimate_floor`` drops candidate pairs whose
    signatures agree in a smaller share of places, over five standard errors
    below the similarity sought.
    """

    words: int = 5
    similar_percent: int = 75
    hashes: int = 120
    band_size: int = 5
    estimate_floor: float = 0.58


class ShingleHasher:
    """Distinct 64-bit shingle hashes of whole texts.

    A-Z are lower-cased; words are what ASCII white space separates. A text with
    fewer words than a shingle is one shingle; a text without words has none.
    """

    def __init__(self, words: int, limit: int = 100_000):
        self.words, self.limit, self.known = words, limit, {}
        self.factors = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(words)], np.uint64)

    def word_hashes(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").lower().split()
        known = self.known
        if len(known) > self.limit:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = xxh3_64_intdigest(w)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def __call__(self, text: str | None) -> np.ndarray:
        h = self.word_hashes(text or "")
        if not len(h):
            return h
        k = min(self.words, len(h))
        count = len(h) - k + 1
        total = np.full(count, k, np.uint64)
        for i in range(k):
            total += h[i : i + count] * self.factors[i]
        total ^= total >> np.uint64(31)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(29)
        return np.unique(total)


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minimum and maximum of every hash function over a non-empty shingle set."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for start in range(0, len(shingles), 2048):
        hashed = np.multiply.outer(factors, shingles[start : start + 2048])
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.concatenate([low, high])


def signatures(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Per document: set size, a digest of the set, band keys and one byte per signature value."""
    s = settings
    fields = StructType(
        [
            StructField("n_shingles", LongType()),
            StructField("set_digest", LongType()),
            StructField("bands", ArrayType(LongType())),
            StructField("signature", BinaryType()),
        ]
    )

    def build():
        hasher = ShingleHasher(s.words)
        rng = np.random.default_rng(20)
        factors = rng.integers(1, 1 << 63, s.hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        n_bands = 2 * s.hashes // s.band_size
        mix = rng.integers(1, 1 << 63, (n_bands, s.band_size), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        order = rng.permutation(2 * s.hashes)[: n_bands * s.band_size]

        def one(text):
            shingles = hasher(text)
            if not len(shingles):
                return 0, 0, [], b""
            values = min_max_signature(shingles, factors)
            values ^= values >> np.uint64(32)
            keys = (values[order].reshape(mix.shape) * mix).sum(axis=1, dtype=np.uint64)
            keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0x94D049BB133111EB) + np.arange(n_bands, dtype=np.uint64)
            digest = int((shingles * np.uint64(0xD6E8FEB86659FD93) ^ (shingles >> np.uint64(17))).sum(dtype=np.uint64).view(np.int64))
            return len(shingles), digest, keys.view(np.int64), (values & np.uint64(255)).astype(np.uint8).tobytes()

        return lambda texts: [list(x) for x in zip(*map(one, texts), strict=True)]

    return compute_columns(docs.select("doc_id", "text"), "text", fields, build, keep_source=False)


def similar_by_signature(pairs: DataFrame, signed: DataFrame, floor: float) -> DataFrame:
    """Pairs ``a, b`` whose signatures agree in at least ``floor`` of their places."""
    left = signed.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa"), F.col("n_shingles").alias("na"))
    right = signed.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb"), F.col("n_shingles").alias("nb"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3)]
                agree = (sides[0] == sides[1]).reshape(batch.num_rows, -1).mean(axis=1)
                yield batch.select([0, 1]).filter(pa.array(agree >= floor))

    sized = pairs.join(left, "a").join(right, "b").filter("2 * least(na, nb) >= greatest(na, nb)")
    return sized.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets reach the similarity sought."""
    texts = docs.select("doc_id", "text")
    joined = pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").select("a", "b", "ta", "tb")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(settings.words)
        last: dict[int, tuple] = {0: (None, None), 1: (None, None)}

        def shingles(side: int, doc: int, text: str) -> np.ndarray:
            if last[side][0] != doc:
                last[side] = (doc, hasher(text))
            return last[side][1]

        for batch in slices(batches):
            keep = []
            for a, b, ta, tb in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                x, y = shingles(0, a, ta), shingles(1, b, tb)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= settings.similar_percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(run, "a long, b long")


def pairs_with_hubs(shared: DataFrame) -> DataFrame:
    """Each document of ``band, doc_id, n`` with the hub of each of its bands.

    The hub shares bands with the most documents: in a group of edited copies that is
    the text they were copied from, or the copy nearest to it.
    """
    scores = shared.groupBy("doc_id").agg(F.sum("n").alias("score"))
    scored = shared.join(scores, "doc_id")
    hubs = scored.groupBy("band").agg(F.max(F.struct("score", (-F.col("doc_id")).alias("id"))).alias("hub"))
    hub = -F.col("hub.id")
    return scored.join(hubs, "band").filter(F.col("doc_id") != hub).select(
        F.least("doc_id", hub).alias("a"), F.greatest("doc_id", hub).alias("b")
    )


def in_several_components(rows: DataFrame, key: str) -> DataFrame:
    """Rows of those keys whose members belong to more than one component."""
    several = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return rows.join(several.select(key), key, "left_semi")


def exploded_shingles(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """``doc_id, shingle`` with 32 bits of each shingle's hash."""

    def build():
        hasher = ShingleHasher(settings.words)
        return lambda texts: [[np.unique(hasher(t) >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in texts]]

    fields = StructType([StructField("shingles", ArrayType(IntegerType()))])
    each = compute_columns(docs.select("doc_id", "text"), "text", fields, build, keep_source=False)
    return each.select("doc_id", F.explode("shingles").alias("shingle"))


def pairs_across(placed: DataFrame, docs: DataFrame, firsts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs from different components that can still be similar enough.

    Sets of ``x`` and ``y`` shingles with similarity ``p`` have at least
    ``p (x + y) / (1 + p)`` in common. What no other document has is not among them,
    which first rules out copies that were edited too much to link with any other.
    For the rest, put each set in order of rarity: two sets with that much in common
    share one of their rarest ``x - p (x + y) / (1 + p) + 1`` shingles, so only
    documents that do are paired. ``y`` is at least the smallest set in a band of ``x``.
    """
    p = settings.similar_percent

    def texts_of(rows: DataFrame) -> DataFrame:
        return docs.join(rows.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    open_bands = stored(in_several_components(placed, "band"), "near-duplicates-open")
    counted = exploded_shingles(texts_of(open_bands), settings).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    own = counted.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("n_own"))
    sized = open_bands.join(firsts.select("doc_id", "n_shingles"), "doc_id").join(own, "doc_id", "left")
    least = sized.groupBy("band").agg(F.min("n_shingles").alias("least"))
    needed = F.ceil(p * (F.col("n_shingles") + F.greatest("least", F.col("n_shingles") * p / 100)) / (100 + p) - 1e-6)
    able = sized.join(least, "band").withColumn("needed", needed).filter(
        F.col("n_shingles") - F.coalesce("n_own", F.lit(0)) >= F.col("needed")
    )
    rest = stored(in_several_components(able, "band"), "near-duplicates-apart")

    prefixes = rest.groupBy("doc_id").agg(
        F.first("component").alias("component"),
        F.first("n_shingles").alias("n_shingles"),
        F.max(F.col("n_shingles") - F.col("needed") + 1).alias("prefix"),
    )
    shingles = stored(exploded_shingles(texts_of(rest), settings), "near-duplicates-shingles")
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("doc_id").orderBy("n", "shingle")
    ranked = shingles.join(frequencies, "shingle").withColumn("rank", F.row_number().over(rarest))
    keys = ranked.join(prefixes, "doc_id").filter("rank <= prefix and n > 1").select(
        "shingle", "doc_id", "component", "n_shingles", "rank"
    )
    met = stored(in_several_components(keys, "shingle"), "near-duplicates-rare")
    x, y = met.alias("x"), met.alias("y")
    apart = (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component"))
    common = p * (F.col("x.n_shingles") + F.col("y.n_shingles")) / (100 + p) - 1e-6
    early = F.greatest(F.col("x.rank") - F.col("x.n_shingles"), F.col("y.rank") - F.col("y.n_shingles")) <= 1 - common
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & early).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")
    )


def near_duplicate_classes(docs: DataFrame, settings: NearDuplicateSettings | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest ``doc_id`` that links reach; ``kept`` marks
    that document. Documents with equal sets form one class first, and only its
    smallest id goes on. Each band then proposes links between its members and its
    most central one, which joins large groups of copies with one link per copy; only
    members that stay apart afterwards are paired with one another. Null and empty
    texts have no shingles and stand alone. Rows of one ``doc_id`` count as equal
    documents if their texts agree.
    """
    s = settings or NearDuplicateSettings()
    signed = stored(signatures(docs, s), "near-duplicates-signatures")
    filled = signed.filter("n_shingles > 0")
    classes = filled.groupBy("set_digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = stored(
        filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "near-duplicates-classes",
    )
    members = firsts.select("doc_id", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(members.join(groups, "band"), "near-duplicates-bands")
    # Texts move several times from here on; most documents share no band and stay out of it.
    texts = stored(
        docs.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id", "left_semi"),
        "near-duplicates-texts",
    )

    def links(pairs: DataFrame) -> DataFrame:
        likely = similar_by_signature(pairs.distinct(), firsts, s.estimate_floor)
        return stored(confirmed(likely, texts, s), "near-duplicates-links")

    central = links(pairs_with_hubs(shared))
    joined = connected_components(central).withColumnRenamed("node", "doc_id")
    placed = shared.join(joined, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    components = connected_components(central.union(links(pairs_across(placed, texts, firsts, s))))

    to_first = filled.join(classes, ["set_digest", "n_shingles"]).select("doc_id", "first_id").distinct()
    found = (
        to_first.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class, with its columns."""
    dropped = near_duplicate_classes(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
