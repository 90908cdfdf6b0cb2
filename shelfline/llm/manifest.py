"""A manifest of documents as a Merkle tree, and checks against it.

Each document is a leaf with a digest of its fields. The leaves of a source,
in key order, and then the sources form trees in which up to three children
share a parent. Conditional aggregates spread a parent's children into one
column for each slot; the columns together give its digest, and all but a
child's own column are that child's siblings. Siblings up to the root prove
that a document belongs to the manifest without any other document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import stage

FANOUT = 3
PATH = "array<struct<before: string, after: string>>"


def field_text(value: Column) -> Column:
    """``value`` as its length in bytes, a colon and its text; ``-`` if NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, a row's place in its group from 0, and ``n``, the
    group's size. Rows are dealt out in ranges of ``order``, so that no task
    orders a whole group."""
    ranges = stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    counts = ranges.groupBy(group, "part").agg(F.count("*").alias("part_rows"))
    parts = Window.partitionBy(group)
    before = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "part", F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                           F.sum("part_rows").over(parts).alias("n"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return ranges.withColumn("place", place).join(counts, [group, "part"]).withColumn(
        "pos", F.col("rows_before") + F.col("place") - 1).drop("part", "place", "rows_before")


def tree(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes`` (``grp``, ``pos``, ``n``, ``node``, ``own``):
    each group's ``root``, and for every node its ``own`` column with ``path``,
    its siblings from the bottom up."""
    most = nodes.agg(F.max("n")).first()[0] or 0
    slots = [f"slot{i}" for i in range(FANOUT)]
    levels, now = [], nodes
    while most > 1:
        child = F.struct("node", "own") if now is nodes else F.struct("node")
        now = stage(now.where("n > 1").groupBy("grp", F.expr(f"pos DIV {FANOUT}").alias("parent")).agg(
            F.ceil(F.max("n") / FANOUT).alias("n"),
            *(F.max(F.when(F.col("pos") % FANOUT == i, child)).alias(slot) for i, slot in enumerate(slots))).select(
            "grp", F.col("parent").alias("pos"), "n", *slots,
            digest(*(F.coalesce(f"{slot}.node", F.lit("")) for slot in slots)).alias("node")), "tree-level")
        levels.append(now)
        most = -(-most // FANOUT)

    roots = nodes.where("n = 1").select("grp", F.col("node").alias("root"))
    for level in levels:
        roots = roots.union(level.where("n = 1").select("grp", "node"))
    paths = None
    for level in reversed(levels):
        lowest = level is levels[0]
        above = level.withColumn("path", F.array().cast(PATH)) if paths is None else level.join(
            paths, ["grp", "pos"], "left").withColumn("path", F.coalesce("path", F.array().cast(PATH)))
        children = []
        for i, slot in enumerate(slots):
            before, after = (F.concat(F.lit(""), *(F.coalesce(f"{s}.node", F.lit("")) for s in some))
                             for some in (slots[:i], slots[i + 1:]))
            children.append(F.when(F.col(slot).isNotNull(), F.struct(
                (F.col("pos") * FANOUT + i).alias("pos"), *([F.col(f"{slot}.own").alias("own")] if lowest else []),
                F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "path").alias("path"))))
        paths = above.select("grp", F.explode(F.array_compact(F.array(*children))).alias("child")).select("grp", "child.*")
    single = nodes.where("n = 1").select("grp", "own", F.array().cast(PATH).alias("path"))
    return roots, single if paths is None else single.union(paths.select("grp", "own", "path"))


def manifest_check(docs: DataFrame, now: str, key: str = "doc_id", source: str = "source", lang: str = "lang",
                   n_chars: str = "n_chars", text: str = "text") -> DataFrame:
    """The manifest of ``docs``, and whether their present texts, in column
    ``now``, still belong to it.

    One row per document: ``key``, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (a digest of all siblings), ``folded_root`` (what
    the present text gives with these siblings) and ``verified``.

    A NULL differs from an empty value. Documents without a source form a source
    of their own, which comes first. Rows that repeat a key go by their digests."""
    def leaf(body: str) -> Column:
        return digest(*(field_text(F.col(c)) for c in (key, source, lang, n_chars, body)))

    recorded = leaf(text)
    leaves = stage(docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), field_text(F.col(source)).alias("grp"),
        recorded.alias("node"), F.when(F.col(now).eqNullSafe(F.col(text)), recorded).otherwise(leaf(now)).alias("now")),
        "leaves")
    nodes = numbered(leaves, "grp", ["source", "key", "node", "now"])
    subroots, paths = tree(nodes.select("grp", "pos", "n", "node", F.struct("key", "node", "now").alias("own")))

    sources = leaves.select("grp", "source").distinct().join(subroots, "grp").select(
        F.lit(0).alias("grp"), "source", F.col("root").alias("node"), F.col("grp").alias("name"))
    roots, tops = tree(numbered(sources, "grp", ["source"]).select(
        "grp", "pos", "n", "node", F.struct("name", F.col("node").alias("subroot")).alias("own")))
    top = roots.first()
    tops = tops.select(F.col("own.name").alias("grp"), "own.subroot", F.col("path").alias("source_path"))
    whole = F.concat("path", "source_path")
    siblings = F.flatten(F.transform(whole, lambda s: F.array(s["before"], s["after"])))
    folded = F.aggregate(whole, F.col("own.now"), lambda node, s: digest(s["before"], node, s["after"]))
    root = F.lit(top and top.root).cast("string")
    return paths.join(tops, "grp").select(
        F.col("own.key").alias(key), F.col("own.node").alias("leaf"), "subroot", root.alias("root"),
        digest(F.array_join(siblings, "")).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
