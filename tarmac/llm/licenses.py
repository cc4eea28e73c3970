"""License tags, and notices and whole texts found by diagonal voting over groups of words.

Each group of neighbouring words (a pair, for short notices) that also stands in a
known notice or paragraph votes for the
place where that notice would begin. Votes for one place, or places a word or two
apart where words were added or left out, make a span, which counts if it covers
enough of the notice and holds the words that name the license unbroken.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Customary wordings of licence notices, lower case, without marks. The words in brackets
# tell a licence from its relatives and must stand in a row.
NOTICES = {
    "released under the [mit license]": "mit",
    "permission is hereby granted free of charge to any person obtaining a [copy of this software]": "mit",
    "licensed under the [apache license version 2 0]": "apache-2.0",
    "this work is licensed under the [gnu general public license version 3]": "gpl-3.0",
    "this work is licensed under the [gnu general public license version 2]": "gpl-2.0",
    "licensed under [cc by 4 0]": "cc-by-4.0",
    "licensed under [cc by sa 4 0]": "cc-by-sa-4.0",
    "licensed under [cc by nc 4 0]": "cc-by-nc-4.0",
    "licensed under [cc by nd 4 0]": "cc-by-nd-4.0",
    "licensed under [cc by nc sa 4 0]": "cc-by-nc-sa-4.0",
    "licensed under [cc by nc nd 4 0]": "cc-by-nc-nd-4.0",
    "this work is licensed under the [gnu lesser general public license version 3]": "lgpl-3.0",
    "this work is licensed under the [gnu lesser general public license version 2 1]": "lgpl-2.1",
    "this work is licensed under the [gnu affero general public license version 3]": "agpl-3.0",
    "under the terms of the [gnu general public license] as published by the free software foundation either [version 2]": "gpl-2.0",
    "under the terms of the [gnu general public license] as published by the free software foundation either [version 3]": "gpl-3.0",
    "under the terms of the [gnu lesser general public license] as published by the free software foundation either [version 2 1]": "lgpl-2.1",
    "under the terms of the [gnu lesser general public license] as published by the free software foundation either [version 3]": "lgpl-3.0",
    "under the terms of the [gnu affero general public license] as published by the free software foundation either [version 3]": "agpl-3.0",
    "subject to the terms of the [mozilla public license v 2 0]": "mpl-2.0",
    "redistribution and use in [source and binary forms] with or without modification are permitted": "bsd",
}


# Whole license texts, one file for each label.
TEXTS = Path(__file__).parent / "license_texts"
PASSAGE_WORDS = 12  # shorter paragraphs are headings and the like
GRAM = 4  # words that vote together for a passage of a whole text; pairs are too common there

# A tag names licenses by identifier, joined by AND, OR or WITH (an exception, not a license).
IDENTIFIER = "[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?[+]?"
TAG = rf"(?i:SPDX-License-Identifier):[ \t]*([( ]*{IDENTIFIER}[) ]*(?:(?<=[ )])(?:AND|OR|WITH) [( ]*{IDENTIFIER}[) ]*)*)"


def passages() -> dict[str, str]:
    """Paragraphs of the whole texts that belong to one license only, with its label."""
    found: dict[str, set[str]] = {}
    for path in sorted(TEXTS.glob("*.txt")):
        for paragraph in re.split(r"\n\s*\n", path.read_text(encoding="utf-8")):
            words = re.findall(WORDS, paragraph.lower())
            # Headers that name a version are among the notices, with the words that matter.
            if len(words) >= PASSAGE_WORDS and "either version" not in " ".join(words):
                found.setdefault(" ".join(words), set()).add(path.stem)
    return {text: min(labels) for text, labels in found.items() if len(labels) == 1}


def notice_grams(spark: SparkSession) -> DataFrame:
    """Every voting group of words of all templates: ``pair``, its place ``at``, and ``name``, the places that must be found."""
    rows = []
    for exact, size, notices in ((True, 2, PHRASES), (False, 2, NOTICES), (False, GRAM, passages())):
        for text, label in notices.items():
            names, at = [], 0
            for i, part in enumerate(re.split(r"[\[\]]", text)):
                count = len(part.split())
                names += range(at, at + count - 1) if i % 2 else []
                at += count
            words = re.sub(r"[\[\]]", "", text).split()
            rows.append({"notice": len(rows), "label": label, "exact": exact, "size": size, "words": words, "name": names})
    kinds = "array<struct<notice: int, label: string, exact: boolean, size: int, words: array<string>, name: array<int>>>"
    templates = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kinds)))
    n_pairs = F.size("words") - F.col("size") + 1
    grams = F.transform(F.sequence(F.lit(1), n_pairs), lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))
    return templates.select("notice", "label", "exact", "name", n_pairs.alias("n_pairs"), F.posexplode(grams).alias("at", "pair"))


def scan_licenses(docs: DataFrame, coverage: float = 0.8) -> DataFrame:
    """One row per document: words, exact phrases with their places, labels and a score.

    A notice counts if at least ``coverage`` of its word pairs stand in one span, with the
    words that name the license in a row among them, and of notices that overlap, only those with the best coverage give labels. ``score`` is
    the best coverage found (1 for an exact phrase or a tag, 0 for no license). A null text is an
    empty one. Only A-Z matter for case.
    """
    spark = docs.sparkSession
    known = stored(notice_grams(spark).withColumn("hash", F.xxhash64("pair")), "license-pairs")
    # As many hashes as the templates have. Longer groups are only built where their first pair is known.
    lead = F.xxhash64(F.substring_index("pair", " ", 2))
    leads, hashes = (",".join(f"{r[0]}L" for r in known.select(h).distinct().collect()) for h in (lead, F.col("hash")))
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORDS), F.lit(0))
    pairs = "transform(words, (w, i) -> struct(i AS start, concat_ws(' ', w, get(words, i + 1)) AS pair))"
    longer = f"transform(led, p -> struct(p.start AS start, array_join(slice(words, p.start + 1, {GRAM}), ' ') AS pair))"
    tags = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TAG), F.lit(1))
    listed = F.regexp_replace(F.array_join(tags, " OR "), rf"\bWITH {IDENTIFIER}|\b(?:AND|OR)\b|[()]", " ")
    tagged = F.transform(
        F.regexp_extract_all(listed, F.lit(IDENTIFIER), F.lit(0)),
        lambda t: F.regexp_replace(F.lower(t), r"^((?:[al]?gpl|gfdl)-[0-9.]+)(?:-only|-or-later|[+])$", "$1"),
    )
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"), tagged.alias("tagged"))
        .withColumn("led", F.expr(f"filter({pairs}, p -> xxhash64(p.pair) IN ({leads}))"))
        .select(
            "row",
            "doc_id",
            "tagged",
            F.size("words").cast("long").alias("n_words"),
            F.expr(f"filter(array_distinct(concat(led, {longer})), p -> xxhash64(p.pair) IN ({hashes}))").alias("hits"),
        ),
        "license-hits",
    )
    hits = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").withColumn("hash", F.xxhash64("pair"))
    votes = (
        hits.join(F.broadcast(known), ["hash", "pair"])
        .withColumn("diagonal", F.col("start") - F.col("at"))
        .groupBy("row", "notice", "label", "exact", "n_pairs", "name", "diagonal")
        .agg(F.collect_set("at").alias("ats"), F.min("start").alias("first"), F.max("start").alias("last"))
        .withColumn("named", F.size(F.array_except("name", "ats")) == 0)
    )
    exact = votes.filter(F.col("exact") & (F.size("ats") == F.col("n_pairs")))
    places = exact.groupBy("row").agg(
        F.count("*").alias("n_base"),
        F.min("diagonal").cast("long").alias("first_word"),
        F.max("diagonal").cast("long").alias("last_word"),
        F.collect_set("label").alias("base"),
    )

    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    near = F.col("diagonal") - F.lag("diagonal").over(along) <= 2
    spans = (
        votes.filter(~F.col("exact"))
        .withColumn("_new", F.when(near, 0).otherwise(1))
        .withColumn("span", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "notice", "label", "n_pairs", "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("named").alias("named"),
        )
        .withColumn("covered", F.size("ats") / F.col("n_pairs"))
        .filter(F.col("named") & (F.col("covered") >= coverage) & (F.col("last") - F.col("first") < 2 * F.col("n_pairs")))
    )
    earlier = Window.partitionBy("row").orderBy("first", "last", "notice")
    apart = F.col("first") > F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    grouped = spans.withColumn("_new", F.when(apart, 1).otherwise(0)).withColumn(
        "place", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    )
    best = grouped.withColumn("best", F.max("covered").over(Window.partitionBy("row", "place"))).filter("covered = best")
    notices = best.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("covered").alias("covered"))

    none = F.array().cast("array<string>")
    base, more = F.coalesce("base", none), F.coalesce("more", none)
    return scanned.join(places, "row", "left").join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(F.array_union(base, more), "tagged")), ",").alias("labels"),
        F.when((F.col("n_base") > 0) | (F.size("tagged") > 0), 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(table(spark, tables_dir, "documents"))
