"""Corpus operators on small tables built here, against brute force or exact round trips.

All texts, ids and personal data below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from zlib import crc32

import numpy as np
import pytest

from tarmac.llm import code_search, fingerprints, licenses, mixing, near_duplicates, packing, pseudonyms, quality, token_counts, toxicity
from tarmac.llm.tokens import Encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, Size int"
WORDS = [a + b + c for a in ("ba", "ko", "mi") for b in ("ra", "tu", "se", "lo") for c in ("n", "s", "ta", "x")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (".\n" if rng.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, equal and near texts, a very long one, null columns, clashing names."""
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [None, "", "  \n ", "one two", "one two", base, base, near, prose(2, 200), prose(3, 40_000), "Ünï 'quoted' <|endoftext|>", "x" * 5000]
    rows = [(i * 3 + 1, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "old", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_near_duplicates_match_brute_force(spark, docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = by_id(near_duplicates.near_duplicate_classes(docs))
    assert {i: (r.component_id, r.n_shingles, r.kept) for i, r in found.items()} == {
        i: (component[i], len(sets[i]), component[i] == i) for i in sets
    }


def test_edited_copies_join_through_the_text_they_share(spark):
    words = prose(5, 150).split()
    rows = [(0, " ".join(words))]
    for i in range(1, 60):
        rng = random.Random(i)
        rows.append((i, " ".join(f"edit{i}" if rng.random() < 0.02 else w for w in words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    hasher = near_duplicates.ShingleHasher(5)
    sets = {i: set(hasher(t).tolist()) for i, t in rows}
    component = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = by_id(near_duplicates.near_duplicate_classes(frame))
    assert {i: r.component_id for i, r in found.items()} == component


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9), ["a", "a", "b", None][i % 4]) for i in range(2000)]
    sizes = mixing.sized(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mixed = mixing.mix(sizes, mixing.weight_plan(sizes)).toPandas()
    assert len(mixed) == 2000 and (mixed.taken <= 3 * mixed["size"]).all()
    for _, part in mixed.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 8
        assert part.target.iloc[0] <= 3 * part["size"].sum() + 1e-6
    taken = mixed[mixed.repeats > 0]
    assert taken.position.between(0, 1).all()


def test_packing_keeps_every_token(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(packing.tokenized_pieces(docs, path, 0, 2048, with_ids=True), 2048).collect()
    encoder = Encoder(path)
    for doc in docs.collect():
        mine = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in mine) == encoder.library_ids(doc.text or "") + bytes(4)
        assert all(crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in mine)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_training_sequences_follow_the_mix(spark):
    rows = [(i, prose(i, 30 + i % 90), f"s{i % 3}") for i in range(9000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.in_training_order(spark, frame, "").checkpoint()
    packed = packing.training_sequences(spark, mixed.orderBy("doc_id"), "").toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.position) == sorted(r.position for r in mixed.select("position").collect())
    sequences = packed.groupby("sequence_id")
    assert (sequences.length.sum() <= 2048).all() and packed.length.sum() / (2048 * len(sequences)) > 0.95
    assert (packed.offset == sequences.length.cumsum() - packed.length).all()
    assert sequences.position.mean().reset_index(drop=True).corr(sequences.ngroup().drop_duplicates().reset_index(drop=True)) > 0.95


def test_token_counts_come_from_the_cache_once_known(spark, docs, tmp_path):
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    encoder = Encoder(path)
    want = {r.doc_id: len(encoder.library_ids(r.text or "")) // 4 for r in docs.collect()}
    assert {i: r.n_tokens for i, r in by_id(token_counts.count_tokens(docs, path, cache)).items()} == want
    stored = spark.read.parquet(cache).count()
    assert stored == docs.fillna("", ["text"]).select("text").distinct().count()
    token_counts.count_tokens(docs, path, cache)
    assert spark.read.parquet(cache).count() == stored


def test_pseudonyms_are_permutations_that_keep_their_format(spark, docs):
    p = pseudonyms.Permuter(b"test")
    assert sorted(p.number(i, 500, "n") for i in range(500)) == list(range(500))
    text = "card 4000 0000 0000 0002, mail jo.doe7@example.org, ip 10.1.2.3, born 1984-02-29, not 4000000000000003 or 1984-02-30"
    changed, kinds = pseudonyms.replace_personal_data(text, p)
    assert kinds == ["card", "email", "ip", "date"]
    digits = re.sub(r"\D", "", re.search(r"card ([\d ]+)", changed)[1])
    assert pseudonyms.checksum_digit(digits[:-1]) == digits[-1]
    assert changed.endswith("not 4000000000000003 or 1984-02-30") and "jo.doe7" not in changed
    assert pseudonyms.replace_personal_data(text, p)[0] == changed
    found = by_id(pseudonyms.pseudonymize(docs, "k"))
    assert {i: r.text for i, r in found.items()} == {r.doc_id: r.text for r in docs.collect()}


@pytest.mark.parametrize(
    ("text", "values", "kinds"),
    [
        # Published test numbers; what stands next to them is made up.
        ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"], ["card"]),
        ("4111-1111-1111-1111 12/25", ["4111-1111-1111-1111"], ["card"]),
        ("3782 822463 10005 1234", ["3782 822463 10005"], ["card"]),
        ("123 4111 1111 1111 1111", ["4111 1111 1111 1111"], ["card"]),
        ("12345 4111 1111 1111 1111", ["4111 1111 1111 1111"], ["card"]),
        ("4111 1111 1111 1111 129.38.82.176", ["4111 1111 1111 1111", "129.38.82.176"], ["card", "ip"]),
        ("4111 1111 1111 1112 129.38.82.176", ["129.38.82.176"], ["ip"]),
        ("AT61 1904 3002 3457 3201 EUR", ["AT61 1904 3002 3457 3201"], ["iban"]),
        ("AT61 1904 3002 3457 3201 BANK jo@example.org", ["AT61 1904 3002 3457 3201", "jo@example.org"], ["iban", "email"]),
        ("AB12 AT61 1904 3002 3457 3201", ["AT61 1904 3002 3457 3201"], ["iban"]),
        ("AT61 1904 3002 3457 3202 or 4111 1111 1111 1112", [], []),
        ("12 15 18 20 33 41 55 60 71", [], []),
    ],
)
def test_values_with_short_groups_beside_them_are_replaced(text, values, kinds):
    p = pseudonyms.Permuter(b"test")
    want = text
    for value, kind in zip(values, kinds, strict=True):
        want = want.replace(value, pseudonyms.pseudonym(kind, value, p))
    assert pseudonyms.replace_personal_data(text, p) == (want, kinds)


def test_fingerprints_recover_differences(spark, docs):
    found = by_id(fingerprints.fingerprint_versions(docs))
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)

    def parts(text):
        return {x for x in re.split(r"\n|(?<=[.!?]) +", text) if x}

    def alike(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    for k, row in enumerate(rows):
        text, following = row.text or "", rows[(k + 1) % len(rows)].text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[row.doc_id].near_edited == pytest.approx(alike(parts(text), parts(edited)))
        assert found[row.doc_id].near_next == pytest.approx(alike(parts(text), parts(following)))
    assert found[16].fingerprint == found[19].fingerprint != found[22].fingerprint


def test_licenses(spark):
    rows = [
        (1, "Under the MIT license. mit License!"),
        (2, "This work is licensed under the very GNU General Public License, version 3."),
        (3, None),
        (4, "public license of the general"),
        (5, "Licensed under CC BY-NC 4.0."),
    ]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 2, 4, "mit")
    assert found[2].labels == "gpl,gpl-3.0"
    assert (found[3].n_words, found[3].n_base, found[3].labels, found[3].score) == (0, 0, "", 0.0)
    assert found[4].labels == "" and found[5].labels == "cc-by-nc-4.0"


def test_licenses_are_told_from_their_relatives(spark):
    texts = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "gpl-3.0",
        "Licensed under CC BY-ND 4.0.": "cc-by-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-4.0",
        "Licensed under CC BY-SA-NC 4.0.": "cc-by-sa-4.0",
    }
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, wrong in enumerate(texts.values()):
        assert wrong not in found[i].labels.split(",")


def test_license_texts_headers_and_tags(spark):
    texts = {
        (licenses.TEXTS / "mit.txt").read_text().split("\n\n")[-1]: "mit",
        "// SPDX-License-Identifier: Apache-2.0\nint main": "apache-2.0",
        "SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0). More": "gpl-2.0,mit",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa-4.0",
        (licenses.TEXTS / "isc.txt").read_text(): "isc",
        (licenses.TEXTS / "bsd.txt").read_text(): "bsd",
        (licenses.TEXTS / "gpl-3.0.txt").read_text().split("TERMS AND CONDITIONS")[1]: "gpl,gpl-3.0",
    }
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())


def test_code_search_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v) for i, v in enumerate(rng.normal(size=(300, 64)).tolist())]
    vectors += [(1000 + i, vectors[0][1]) for i in range(40)] + [(2000, None), (2001, [1.0])]
    codes = code_search.sign_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), 64)
    found = code_search.nearest_codes(codes.filter("vec_id % 20 = 0"), codes, 5, index_rows=64, query_rows=8).collect()
    bits = {r.vec_id: np.frombuffer(r.code, np.uint8) for r in codes.collect()}
    assert len(bits) == 340
    for q in (i for i in bits if i % 20 == 0):
        want = sorted((int(np.bitwise_count(bits[q] ^ b).sum()), i) for i, b in bits.items() if i != q)[:5]
        assert [(r.distance, r.neighbour_id) for r in sorted((r for r in found if r.vec_id == q), key=lambda r: r["rank"])] == want


def test_models_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).toPandas()
    toxic = toxicity.toxicity_scores(spark, tables).toPandas().merge(labels, on="doc_id").query("held_out")
    assert toxic[toxic.toxic == 1].predicted.mean() > 0.8 and toxic[toxic.toxic == 0].predicted.mean() < 0.01
    good = quality.quality_scores(spark, tables).toPandas().merge(labels, on="doc_id").query("held_out")
    assert (good.predicted == good.quality).mean() > 0.97


def test_scores_of_odd_rows(spark, docs):
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        scored = score(docs, fit(docs, empty))
        assert all(0 <= r.score <= 1 for r in by_id(scored).values())
        assert "lang" in scored.columns


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert fingerprints.fingerprint_versions(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    sizes = mixing.sized(none)
    assert mixing.mix(sizes, mixing.weight_plan(sizes)).count() == 0
    assert packing.pack(packing.tokenized_pieces(none, tokenizer_path("word_bpe_49k.json"), 0, 2048), 2048).count() == 0
