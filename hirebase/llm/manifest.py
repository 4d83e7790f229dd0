"""A state of a documents table held fast as a Merkle tree, and proofs of single documents against it.

Every document is a leaf, the digest of its fields.  The leaves of a language, in
order of ``doc_id``, are paired up level by level until one digest is left; the
languages' digests are then paired up likewise, which gives the root.  Whoever has the
root can check a document with nothing but the digests beside its way up.

The tree is stored as rows.  A row is a node of ``STRIP`` levels: a block of up to
``WIDTH`` neighbouring digests, those made from them level by level, and the place in the
row above where the last of them goes on.  So a recursive query climbs a tree of
billions of leaves in a few steps.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebase.llm.common import stored
from hirebase.operators.joins import checked_broadcast

STRIP = 10
WIDTH = 2 ** STRIP
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = ""  # name of the tree over the languages' digests; a language's is "1" and its name, that of NULL is "0"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT doc_id, leaf, language, tree, strip, place, digest, CAST('' AS BINARY) AS proof FROM {starts}
    UNION ALL
    SELECT doc_id, leaf, language, next_tree, next_strip, next_place,
           unhex(aggregate(beside, lower(hex(digest)), (below, pair) ->
               sha2(if(pair.second, concat(pair.other, below), concat(below, pair.other)), 256))),
           concat(proof, unhex(array_join(beside.other, '')))
    FROM (
        SELECT climb.*, next_tree, next_strip, next_place,
               transform(slice(levels, 1, size(levels) - 1), (level, i) -> struct(
                   coalesce(lower(hex(get(level, shiftright(CAST(place % {width} AS INT), i) ^ 1))), '') AS other,
                   shiftright(CAST(place % {width} AS INT), i) & 1 = 1 AS second)) AS beside
        FROM climb JOIN {nodes} AS nodes
          ON climb.tree = nodes.tree AND climb.strip = nodes.strip AND climb.place DIV {width} = nodes.block)
)
SELECT doc_id, leaf, language, lower(hex(digest)) AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256
FROM climb WHERE tree IS NULL
"""


class Manifest(NamedTuple):
    """The stored tree: leaves with their places, node rows, each language's digest, and the root (None without leaves)."""

    leaves: DataFrame
    nodes: DataFrame
    languages: DataFrame
    root: str | None


def leaf(*fields: str) -> Column:
    """Digest of a row's fields, each as its length in bytes, a colon and its value, or ``-`` for NULL."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def with_place(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``count``, without one task for a whole tree.

    Rows are sorted over all tasks and stored; a row's place follows from its place in
    its part and the numbers of rows in the parts before.
    """
    rows = stored(rows.sort("tree", *order).withColumn("_part", F.spark_partition_id())
                  .withColumn("_seq", F.monotonically_increasing_id()), "manifest-rows")
    tree = Window.partitionBy("tree")
    parts = (rows.groupBy("tree", "_part").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .withColumn("count", F.sum("_n").over(tree))
             .withColumn("_upto", F.sum("_n").over(tree.orderBy("_part"))))
    return rows.join(parts, ["tree", "_part"]).select(
        *(name for name in rows.columns if name not in ("_part", "_seq")), "count",
        (F.col("_seq") - F.col("_first") + F.col("_upto") - F.col("_n")).alias("place"))


def _hex(digest: Column) -> Column:
    return F.coalesce(F.lower(F.hex(digest)), F.lit(""))


def _paired(level: Column) -> Column:
    """The level above: each two neighbours' digest, and that of a last one without a neighbour."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(level) / 2).cast("int") - 1), lambda i: F.unhex(F.sha2(
        F.concat(_hex(F.get(level, 2 * i)), _hex(F.get(level, 2 * i + 1))), 256)))


def climb_strip(level: DataFrame, strip: int) -> tuple[DataFrame, DataFrame]:
    """Node rows over the digests ``tree, place, count, digest`` at the foot of a strip, and the digests at its top.

    Pairing ends where the whole tree has one digest left; such trees have ``count`` 1 at the top.
    """
    blocks = (level.groupBy("tree", "count", F.floor(F.col("place") / WIDTH).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("_members"))
              .select("tree", "count", "block", F.col("_members.digest").alias("_0")))
    for i in range(STRIP):
        blocks = blocks.withColumn(f"_{i + 1}", F.when(F.col("count") > 2 ** i, _paired(F.col(f"_{i}"))))
    nodes = stored(blocks.select(
        "tree", F.lit(strip).alias("strip"), "block", "count",
        F.array_compact(F.array(*(f"_{i}" for i in range(STRIP + 1)))).alias("levels"),
        F.when(F.col("count") > WIDTH, F.col("tree")).alias("next_tree"), F.lit(strip + 1).alias("next_strip")), "manifest-nodes")
    top = nodes.select("tree", F.ceil(F.col("count") / WIDTH).alias("count"), F.col("block").alias("place"),
                       F.get(F.element_at("levels", -1), 0).alias("digest"))
    return nodes.drop("count"), top


def build_trees(leaves: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """Node rows of all trees over ``leaves`` (``tree, place, count, digest``), and ``tree, digest`` of their roots."""
    nodes, roots, level, strip = [], [], leaves, 0
    while (most := level.agg(F.max("count")).first()[0]) is not None:
        rows, level = climb_strip(level.select("tree", "place", "count", "digest"), strip)
        nodes.append(rows)
        roots.append(level.where("count = 1").select("tree", "digest"))
        level, strip = level.where("count > 1"), strip + 1
        if most <= WIDTH:
            break
    union = functools.partial(functools.reduce, DataFrame.union)
    return (union(nodes), union(roots)) if nodes else (None, None)


def build_manifest(docs: DataFrame) -> Manifest:
    """The Merkle tree of ``docs``, which have the columns ``doc_id, source, lang, n_chars, text``.

    Rows with one ``doc_id`` are ordered by their leaves; NULL comes first as an id and
    as a language.  Other columns are not part of a leaf.  An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0"))
    leaves = with_place(docs.select("doc_id", tree.alias("tree"), F.unhex(leaf(*LEAF_FIELDS)).alias("digest")), "doc_id", "digest")
    nodes, languages = build_trees(leaves)
    if nodes is None:
        return Manifest(leaves, leaves, leaves.select("tree", "digest"), None)
    languages = stored(languages, "manifest-languages")
    tops = with_place(languages.select(F.lit(TOP).alias("tree"), F.col("tree").alias("language"), "digest"), "language")
    top_nodes, root = build_trees(tops)
    # The way out of a language's tree goes on at its place in the tree over all languages.
    ends = tops.select(F.col("language").alias("tree"), F.lit(TOP).alias("_tree"), F.col("place").alias("_place"))
    leaves_tree = F.col("next_tree").isNull()
    joined = nodes.join(ends, "tree").select(
        "tree", "strip", "block", "levels", F.coalesce("next_tree", "_tree").alias("next_tree"),
        F.when(leaves_tree, 0).otherwise(F.col("next_strip")).alias("next_strip"),
        F.when(leaves_tree, F.col("_place")).otherwise(F.col("block")).alias("next_place"))
    nodes = joined.union(top_nodes.select(*joined.columns[:-1], F.col("block").alias("next_place")))
    return Manifest(leaves, nodes, languages, root.select(_hex(F.col("digest"))).first()[0])


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Each row of ``docs`` climbed up to the root: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is the one that the manifest holds under the row's ``doc_id``, of several the
    one that equals the row's, else the first.  ``folded_root`` is what the row's own leaf
    gives with the digests beside the way up, and ``verified`` tells whether that is the
    root.  A row whose id the manifest lacks has no ``leaf`` and isn't verified.
    """
    if manifest.root is None:
        missing = F.lit(None).cast("string")
        return docs.select("doc_id", *(missing.alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                           F.lit(False).alias("verified"))
    first = F.min(F.struct("tree", "place", "digest"))
    same = manifest.leaves.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(first.alias("_same"))
    known = manifest.leaves.groupBy(F.col("doc_id").alias("_any_id")).agg(first.alias("_known"))
    found = (docs.select("doc_id", F.unhex(leaf(*LEAF_FIELDS)).alias("digest"))
             .join(same, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
             .join(known, F.col("doc_id").eqNullSafe(F.col("_any_id")), "left")
             .withColumn("_at", F.coalesce("_same", "_known")))
    starts = found.select("doc_id", F.col("_at.digest").alias("leaf"), F.col("_at.tree").alias("language"),
                          F.col("_at.tree").alias("tree"), F.lit(0).alias("strip"), F.col("_at.place").alias("place"), "digest")
    spark = docs.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # every document takes part, however many there are
    try:
        climbed = stored(spark.sql(CLIMB, starts=starts, nodes=checked_broadcast(manifest.nodes, 1_000), width=WIDTH), "manifest-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    subroots = manifest.languages.select(F.col("tree").alias("language"), _hex(F.col("digest")).alias("subroot"))
    return climbed.join(subroots, "language", "left").select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == manifest.root).alias("verified"))
