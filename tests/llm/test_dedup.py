"""Dedup and sharding against brute-force versions."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from tests.llm.samples import SCHEMA, odd_rows, prose

from shelfline.llm import near_dedup, ngram_join, sharding, substring_dedup
from shelfline.llm.components import components


def variants() -> list[tuple]:
    """Texts that share more and less of three originals."""
    rows = odd_rows()
    for family in range(3):
        base = prose(family + 10, 200)
        for i in range(12):
            words = list(base)
            for k in range(i):
                words[(k * 31 + i * 7) % 200] = f"new{i}x{k}"
            rows.append((100 * family + 20 + i, " ".join(words[i:]), i, "v"))
        rows.append((100 * family + 50, " ".join(base).upper(), 0, "copy"))
    return rows


def sets(text: str | None) -> frozenset:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(rows, percent: int = 75) -> dict:
    own = {key: sets(text) for key, text, *_ in rows if key is not None}
    group = {key: key for key in own}
    for a, b in combinations(sorted(own), 2):
        if own[a] and own[b] and 100 * len(own[a] & own[b]) >= percent * len(own[a] | own[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicate_groups(spark, monkeypatch):
    rows = variants()
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = expected_groups(rows)
    for block in (near_dedup.BLOCK_SHINGLES, 500):  # one block a family, then several
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
        for row in near_dedup.near_duplicates(docs).where("doc_id IS NOT NULL").collect():
            assert row.component_id == groups[row.doc_id] and row.kept == (row.doc_id == row.component_id)
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(groups.values())
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_stay_under_missing_and_repeated_keys(spark):
    x, y, z, near = (prose(seed, 200) for seed in (50, 51, 52, 51))
    near[100] = "other"
    x, y, z, near = map(" ".join, (x, y, z, near))
    rows = [(3, y), (7, x), (7, y), (8, near), (None, y), (None, z), (None, None), (9, near), (9, z + " more")]
    docs = spark.createDataFrame([(key, text, i, "v") for i, (key, text) in enumerate(rows)], SCHEMA)
    assert sorted(r.row for r in near_dedup.keep_one(docs).collect()) == [0, 1, 5, 6, 8]
    near_first = spark.createDataFrame([(3, near, 0, "v"), (7, x, 1, "v"), (7, y, 2, "v")], SCHEMA)
    assert sorted(r.row for r in near_dedup.keep_one(near_first).collect()) == [0, 1]


def band_fillers(words: list[str]) -> list[str]:
    """For each band, a short text with the same minima as ``words``."""
    grams = [" ".join(words[i:i + 5]) for i in range(len(words) - 4)]
    least = np.array([near_dedup.minima(near_dedup.shingles(g.encode())) for g in grams]).argmin(axis=0)
    return [" ".join(grams[i] for i in dict.fromkeys(band)) for band in least.reshape(near_dedup.BANDS, -1).tolist()]


def test_near_duplicates_meet_behind_unlike_documents(spark, monkeypatch):
    first = prose(40, 400)
    second = [w if i % 80 else "other" for i, w in enumerate(first)]
    texts = [*band_fillers(first), " ".join(first), " ".join(second)]
    rows = [(i, text, i, "v") for i, text in enumerate(texts)]
    groups = expected_groups(rows)
    assert groups[len(rows) - 1] == len(rows) - 2
    for block in (near_dedup.BLOCK_SIGNATURES, 1):  # one block a band, then several
        monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", block)
        found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r.doc_id: r.component_id for r in found} == groups


def test_ngram_join_finds_every_link(spark, monkeypatch):
    rows = variants()
    for family, size in enumerate((9, 12, 31, 700), 5):  # texts just above and below the threshold, of all lengths
        base = prose(family, size)
        rows += [(100 * family + i, " ".join([*base[i // 2:], *prose(i, i * size // 40)]), i, "v") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = expected_groups(rows, 80)
    assert 20 < len(set(groups.values())) < len(groups) - 20
    for block in (ngram_join.BLOCK_BYTES, 100):  # one block a list, then several
        monkeypatch.setattr(ngram_join, "BLOCK_BYTES", block)
        found = ngram_join.alike_documents(docs).where("doc_id IS NOT NULL").collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
            (key, len(sets(text)), groups[key]) for key, text, *_ in rows if key is not None}
        assert len(found) == len(rows) - 1
    assert ngram_join.alike_documents(docs.limit(0)).count() == 0


def test_ngram_join_brings_only_recurring_sets_together(spark, monkeypatch):
    copied = " ".join(prose(40, 30))
    docs = spark.createDataFrame([*((i, " ".join(prose(i, 30))) for i in range(20)), (30, copied), (31, copied.replace(" ", "  ")), (32, copied)],
                                 "doc_id long, text string")
    staged, stage = {}, ngram_join.stage

    def watched(df, name):
        staged[name] = stage(df, name)
        return staged[name]

    monkeypatch.setattr(ngram_join, "stage", watched)
    found = {r.doc_id: r.component_id for r in ngram_join.alike_documents(docs).collect()}
    assert found == {i: i for i in range(20)} | {30: 30, 31: 30, 32: 30}
    # Prefixes are written for every document once, then again for sets that recur.
    assert sorted(df.count() for df in staged.values() if "prefix" in df.columns) == [1, 23]


def test_ngram_join_reads_only_texts_that_can_be_linked(spark, monkeypatch):
    # Each two texts have four or five of their six passages in common, which is too few for a link.
    passages = [" ".join(f"p{p}w{i}" for i in range(60)) for p in range(8)]
    texts = [" ".join(some) for some in combinations(passages, 6)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    read = []

    def links_within(data, nodes, percent):
        read.extend(r.doc for r in nodes.groupBy("component").agg(F.collect_list("doc").alias("docs")).where(
            "size(docs) > 1").select(F.explode("docs").alias("doc")).collect())
        return near_dedup.links_within(data, nodes, percent)

    monkeypatch.setattr(ngram_join, "links_within", links_within)
    found = {r.doc_id: r.component_id for r in ngram_join.alike_documents(docs).collect()}
    assert found == {i: i for i in range(28)} | {28: 0}
    assert sorted(read) == [0, 28]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_repeated_passages(spark):
    rows = variants()
    docs = spark.createDataFrame(rows, SCHEMA)
    first: dict = defaultdict(lambda: 10**9)
    for key, text, *_ in rows:
        words = (text or "").split()
        for i in range(len(words) - 49 if key is not None else 0):
            first[tuple(words[i:i + 50])] = min(first[tuple(words[i:i + 50])], key)
    expected = []
    for key, text, *_ in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 49):
            if key is not None and first[tuple(words[i:i + 50])] < key:
                gone |= set(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = [tuple(r) for r in substring_dedup.repeat_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(n for _, _, n, _ in expected) > 3000
    assert substring_dedup.without_repeats(docs).columns == docs.columns


def test_smallest_capacity_is_the_least_that_fits():
    sizes = [5, 1, 9, 3, 3, 8, 2, 7]

    def least(left, shards):
        return sum(left) if shards == 1 else min(
            max(sum(left[:i]), least(left[i:], shards - 1)) for i in range(len(left) + 1))

    for shards in range(1, 6):
        assert sharding.smallest_capacity(sizes, shards) == least(sizes, shards)
        edges = [0, *sharding.cuts(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:], strict=False)) == least(sizes, shards)


def test_shards_keep_equal_texts_together(spark):
    rows = variants() + [(1000 + i, "the same text", i, "s") for i in range(50)]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 5).collect()
    slots, shards, texts = defaultdict(list), defaultdict(set), {r[0]: r[1] for r in rows}
    for row in found:
        slots[row.shard].append(row.slot)
        shards[texts[row.doc_id]].add(row.shard)
        assert row.size == len((texts[row.doc_id] or "").encode()) + 16
    assert len(found) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
