"""Near duplicates: documents whose sets of word shingles overlap by a given share of their union.

1. Each text becomes the set of its shingles, and the set a signature of minima
   under many universal hash functions.  Equal sets form a class; one document
   stands for it from here on, so thousands of copies cost as much as one.
2. Signatures are cut into bands; documents that agree on a band share a bucket.
   A bucket's documents are compared with its most central one, the document
   that shares most buckets with others.  That joins nearly all of a group with
   as many comparisons as it has documents.
3. The signatures rule out most wrong pairs; the rest are confirmed on the full
   sets of the whole texts.
4. Confirmed links are followed by alternating large-star and small-star steps.
5. Where a bucket's documents still lie in different components, those outside
   its largest one are compared with all others, block by block, so that no link
   between documents of a common bucket is lost.  Pairs are never written out;
   only links leave a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import stored, whole_text
from hirebase.llm.pieces import PieceCache
from hirebase.operators.components import star_components
from hirebase.operators.joins import join_small

LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 2_000_000  # mean size of one side of a block comparison
SKETCHED = "doc_id long, n_shingles long, shingle_set binary, bands array<long>, sketch binary"


@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingles of ``words`` words that overlap by ``percent`` of their union.

    With 32 bands of 6 minima a pair at 80 percent misses every common bucket
    about once in 17,000 times; unlike pairs (below 30) meet once in 40.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6

    def least_estimate(self) -> float:
        """Signatures below this share of equal minima belong to pairs under the limit, but for one in 100,000."""
        limit = self.percent / 100
        return limit - 4.3 * (limit * (1 - limit) / (self.bands * self.rows)) ** 0.5


def _odd_numbers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2 ** 63, n, dtype="u8") * np.uint64(2) + np.uint64(1)


class Shingler:
    """Sets of hashed word shingles; words are the text between ASCII white space, A to Z in lower case."""

    def __init__(self, words: int):
        self.words, self.factors = words, _odd_numbers(1, words)
        self.hashes = PieceCache(xxhash.xxh3_64_intdigest, 300_000)

    def shingles(self, text: str) -> np.ndarray:
        """Sorted distinct hashes; a text with fewer words is one shingle, one without words has none."""
        words = text.encode().translate(LOWER_CASE).split()
        if not words:
            return np.zeros(0, "u8")
        hashed = np.fromiter(map(self.hashes.__getitem__, words), "u8", len(words))
        size = min(self.words, len(words))
        n = len(words) - size + 1
        total = np.zeros(n, "u8")
        for i in range(size):
            total += hashed[i:i + n] * self.factors[i]
        total ^= total >> np.uint64(32)
        total *= self.factors[0]
        return np.unique(total ^ (total >> np.uint64(29)))


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function ``factor * x + offset`` over a set."""
    lowest = np.full(len(factors), np.iinfo("u8").max, "u8")
    for start in range(0, len(shingles), 1024):
        values = np.multiply.outer(factors, shingles[start:start + 1024])
        values += offsets[:, None]
        np.minimum(lowest, values.min(1), out=lowest)
    return lowest >> np.uint64(32)


def sketch(docs: DataFrame, near: Similarity) -> DataFrame:
    """``doc_id``, size and digest of the shingle set, bucket keys and a byte of every minimum, per row."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, size = Shingler(near.words), near.bands * near.rows
        factors, offsets, mixers = _odd_numbers(2, size), _odd_numbers(3, size), _odd_numbers(4, near.rows)
        salts = _odd_numbers(5, near.bands)
        for batch in batches:
            sizes, digests, bands, bytes_ = [], [], [], []
            for text in batch.column("text"):
                found = shingler.shingles(text.as_py())
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), bands.append(None), bytes_.append(None)
                    continue
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                lowest = minima(found, factors, offsets)
                keys = (lowest.reshape(near.bands, near.rows) * mixers).sum(1, dtype="u8") ^ salts
                keys ^= keys >> np.uint64(31)
                bands.append((keys * mixers[0]).view("i8"))
                bytes_.append(lowest.astype("u1").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())],
                ["doc_id", "n_shingles", "shingle_set", "bands", "sketch"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(sketched, SKETCHED)


def shared_buckets(representatives: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, bucket, size`` for every document in a bucket of two or more."""
    members = representatives.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(shared, "bucket")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of a document and the most central one of a bucket that both are in."""
    degree = members.groupBy("doc_id").agg(F.sum("size").alias("degree"))
    centres = (members.join(degree, "doc_id").groupBy("bucket")
               .agg(F.max(F.struct("degree", (-F.col("doc_id")).alias("id"))).alias("centre"))
               .select("bucket", (-F.col("centre.id")).alias("b")))
    return (members.join(centres, "bucket").where("doc_id <> b")
            .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct())


def overlaps(a: np.ndarray, b: np.ndarray, near: Similarity) -> bool:
    """Whether two sets of shingles share enough of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= near.percent * (len(a) + len(b) - both)


def likely_pairs(pairs: DataFrame, sketches: DataFrame, near: Similarity) -> DataFrame:
    """The pairs whose signatures agree often enough."""
    least = near.least_estimate()

    @F.arrow_udf("boolean")
    def agree(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = [np.frombuffer(b"".join(side.to_pylist()), "u1").reshape(len(side), -1) for side in (left, right)]
        share = (sides[0] == sides[1]).mean(1)
        return pa.array((share * 256 - 1) / 255 >= least)  # a byte agrees by chance once in 256

    left = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(agree("left", "right")).select("a", "b")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, near: Similarity) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    @F.arrow_udf("boolean")
    def overlap(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingler = Shingler(near.words)
        for left, right in batches:
            results = []
            for texts in zip(left, right, strict=True):
                results.append(overlaps(*(shingler.shingles(text.as_py()) for text in texts), near))
            yield pa.array(results, pa.bool_())

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(join_small(docs.select("doc_id", whole_text().alias("text")), involved, "doc_id", "left_semi"),
                   "near-duplicate-texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(overlap("left", "right")).select("a", "b")


def blocks_across_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Blocks ``bucket, i, j`` of documents to compare where a bucket spans several components.

    Documents outside the bucket's largest component have ``outside`` set and
    meet every other document of the bucket in exactly one block.  Buckets of two
    are left out, as their only pair has been compared.
    """
    labelled = (members.where("size > 2").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("doc_id", "n_shingles", "bucket", "size", F.coalesce("label", "doc_id").alias("label")))
    parts = labelled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    mixed = (parts.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("total"),
                                         F.sum("shingles").alias("shingles")).where("main.n < total"))
    outsiders = F.col("total") - F.col("main.n")
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    rows = labelled.join(mixed.select(
        "bucket", F.col("main.label").alias("main"), blocks.alias("blocks"),
        F.ceil(F.col("blocks") * outsiders / F.col("total")).cast("int").alias("outside_blocks")), "bucket")

    def own(count: str):
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    everyone = rows.select("bucket", own("blocks").alias("i"), every("outside_blocks").alias("j"), "doc_id", "label",
                           (F.col("label") != F.col("main")).alias("outsider"), F.lit(False).alias("outside"))
    outside = rows.where("label <> main").select(
        "bucket", every("blocks").alias("i"), own("outside_blocks").alias("j"), "doc_id", "label",
        F.lit(True).alias("outsider"), F.lit(True).alias("outside"))
    return everyone.union(outside)


def links_across_components(blocks: DataFrame, representatives: DataFrame, docs: DataFrame, near: Similarity) -> DataFrame:
    """Links ``a, b`` between components, found by comparing the two sides of every block on full shingle sets.

    A pair is looked at only in the first bucket that it shares, and only while
    its two components have no link within the block.
    """
    least = near.least_estimate()

    def linked(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        bucket, shingler, sets, found = key[0].as_py(), Shingler(near.words), {}, {}
        ids, labels, sizes = (block[name].to_numpy() for name in ("doc_id", "label", "n_shingles"))
        outsider, outside = (block[name].to_numpy() for name in ("outsider", "outside"))
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), "u1").reshape(len(ids), -1)
        bands = block["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        inside = np.flatnonzero(~outside)

        def shingles(row: int) -> np.ndarray:
            if row not in sets:
                sets[row] = shingler.shingles(block["text"][row].as_py())
            return sets[row]

        for x in np.flatnonzero(outside):
            others = inside[(labels[inside] != labels[x]) & (~outsider[inside] | (ids[inside] < ids[x]))]
            others = others[100 * np.minimum(sizes[others], sizes[x]) >= near.percent * np.maximum(sizes[others], sizes[x])]
            others = others[((sketches[others] == sketches[x]).mean(1) * 256 - 1) / 255 >= least]
            common = bands[others] == bands[x]
            others = others[bands[x][common.argmax(1)] == bucket] if len(others) else others
            for y in others:
                between = (min(labels[x], labels[y]), max(labels[x], labels[y]))
                if between not in found and overlaps(shingles(x), shingles(y), near):
                    found[between] = (ids[x], ids[y])
        return pa.table({"a": pa.array([a for a, _ in found.values()], pa.int64()),
                         "b": pa.array([b for _, b in found.values()], pa.int64())})

    involved = blocks.select("doc_id").distinct()
    texts = join_small(docs.select("doc_id", whole_text().alias("text")), involved, "doc_id", "left_semi")
    return (blocks.join(representatives, "doc_id").join(texts, "doc_id")
            .groupBy("bucket", "i", "j").applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (columns ``doc_id, text``).

    ``component_id`` is the smallest id reachable over links, the document's own
    included; that document is ``kept``.  A text without words, or NULL, is
    linked with nothing.  Rows that share an id are one document and linked with
    what either text is linked with; rows without an id get a component only
    from documents with the same set.  Further columns are ignored.
    """
    sketches = stored(sketch(docs, near), "near-duplicate-sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("shingle_set").agg(F.min("doc_id").alias("first")),
                     "near-duplicate-classes")
    representatives = stored(
        sketches.join(classes.withColumnRenamed("first", "doc_id"), ["shingle_set", "doc_id"], "left_semi")
        .dropDuplicates(["shingle_set"]).select("doc_id", "n_shingles", "bands", "sketch"), "near-duplicate-representatives")
    members = stored(shared_buckets(representatives), "near-duplicate-buckets")
    pairs = stored(likely_pairs(candidate_pairs(members), representatives, near).distinct(), "near-duplicate-pairs")
    labels = star_components(confirmed_pairs(pairs, docs, near))
    blocks = stored(blocks_across_components(members, labels), "near-duplicate-blocks")
    links = stored(links_across_components(blocks, representatives, docs, near), "near-duplicate-links")
    if not links.isEmpty():
        labels = star_components(links.union(labels.select("node", "label")))
    components = (classes.join(labels, classes["first"] == labels["node"], "left")
                  .select("shingle_set", F.coalesce("label", "first").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "shingle_set").join(components, "shingle_set", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def without_near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    Rows that share an id, or have none, are judged each by its own text.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        found = stored(near_duplicates(docs, near).where("not kept").select("doc_id"), "near-duplicates")
        return join_small(docs, found, "doc_id", "left_anti")
    # Numbers in the order of ids take their place, so that of a group the smallest id stays here, too.
    rows = stored(docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id()),
                  "near-duplicate-rows")
    found = stored(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), near).where("not kept")
                   .select(F.col("doc_id").alias("_row")), "near-duplicates")
    return join_small(rows, found, "_row", "left_anti").select(docs.columns)
