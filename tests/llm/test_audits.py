"""Source divergence against SQL, and the manifest against trees built by hand."""

import hashlib

import pyarrow as pa
from tests.conftest import assert_same_rows, data_dir

from shelfline.llm import divergence, manifest
from shelfline.llm.reference_sql import SOURCE_DIVERGENCE_SQL
from shelfline.sources.tables import read_table

DOCS = "doc_id long, source string, lang string, n_chars long, text string, node string, terms string, now string"


def test_divergence_matches_sql(spark):
    for name in ("odd", "sf0.001"):
        found = divergence.source_divergence(read_table(spark, data_dir(name), "documents"))
        assert_same_rows(found, SOURCE_DIVERGENCE_SQL, data_dir(name), ["documents"])


def test_divergence_of_sources_without_terms(spark):
    rows = [(i, source, lang, 0, text, "x", "y", "z") for i, (source, lang, text) in enumerate(
        [("a", "en", "Néw new NEW"), ("b", "en", "new é-old"), ("c", "en", None), (None, "en", ""), ("a", None, "12"), ("b", None, "old")])]
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.lang, r.source, r.part, r.item): r.value for r in divergence.source_divergence(docs, min_docs=2).collect()}
    # "new" alone counts, so every source's share of it is whole and nothing differs.
    assert found == {(lang, a, "pair", b): 0 for lang, names in (("en", ["a", "b", "c", ""]), ("", ["a", "b"]))
                     for a in names for b in names if a != b}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_runs_of_small_blocks_merge_into_whole_frequencies(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 6)
    texts = [b"b a a", b"c b", b" a d e f g", b"B!", b"a"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 5), pa.array(list("xyxyx")), pa.array(texts)], ["l", "s", "d"])
    runs = list(divergence.sorted_runs(2, iter([batch])))
    assert len(runs) == 3
    rows = sorted((row for run in runs for row in run.to_pylist()), key=lambda row: row["shard"])
    merged = divergence.merged(2, iter([pa.RecordBatch.from_pylist(rows, runs[0].schema)]))
    assert sorted((r["term"], {u["source"]: u["n"] for u in r["uses"]}) for b in merged for r in b.to_pylist()) == [
        ("a", {"x": 4}), ("b", {"x": 1, "y": 2})]


def test_distances_keep_their_sums_in_small_steps(monkeypatch):
    uses = [[{"source": s, "p": 10 * i + t, "z": i} for i, s in enumerate("abc") if (i + t) % 4] for t in range(1, 9)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 8, "uses": uses})

    def sums():
        out = {}
        for part in divergence.corrections(iter([batch])):
            for r in part.to_pylist():
                out[r["source"], r["item"]] = out.get((r["source"], r["item"]), 0) + r["shared"]
        return out

    whole = sums()
    monkeypatch.setattr(divergence, "HELD_PAIRS", 2)
    assert sums() == whole and len(whole) == 9


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def built(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and what stands before and after each of them
    on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in runs:
            run = nodes[i:i + 3]
            for j, leaves in enumerate(below[i:i + 3]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        nodes, below = [digest(*nodes[i:i + 3]) for i in runs], [sum(below[i:i + 3], []) for i in runs]
    return nodes[0], paths


def expected_manifest(rows: list[tuple]):
    def leaf(*values) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))) for s in names]
    trees = [built([leaf(*r[:5]) for r in rs]) for rs in members]
    root, tops = built([subroot for subroot, _ in trees])
    for rs, (subroot, paths), top in zip(members, trees, tops, strict=True):
        for r, path in zip(rs, paths, strict=True):
            now = leaf(*r[:4], r[-1])
            for before, after in path + top:
                now = digest(before, now, after)
            yield (r[0], leaf(*r[:5]), subroot, root, digest(*(s for step in path + top for s in step)), now, now == root)


def test_manifest_matches_trees_built_by_hand(spark):
    rows = [(i, f"s{i % 5}" if i % 7 else None, "en", i, f"text {i}\n", "x", "y", f"text {i}" + "\n" * (i % 3)) for i in range(80)]
    rows += [(99, "älone", None, None, None, "x", "y", None), (100, "", "", 0, "", "x", "y", None), rows[3], (None, "s1", "en", 1, "t", "x", "y", "t")]
    docs = spark.createDataFrame(rows, DOCS)
    for some in (rows, rows[80:81]):
        found = manifest.manifest_check(docs if some is rows else docs.where("doc_id = 99"), "now")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_manifest(some), key=str)
    assert manifest.manifest_check(docs.limit(0), "now").count() == 0
