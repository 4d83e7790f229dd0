"""Exact and near duplicates against brute force."""

import re

from pyspark.sql import functions as F

from hirebase.llm import near_dedup
from hirebase.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from hirebase.llm.near_dedup import Similarity, near_duplicates, without_near_duplicates
from hirebase.operators.components import star_components
from tests.conftest import rows_of


def plain_duplicates(rows):
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    found = []
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(found, key=repr)


def test_exact_duplicates(spark, odd_docs):
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    expected = plain_duplicates(odd_docs.collect())
    assert rows_of(exact_duplicates(odd_docs).select(columns)) == expected
    # with a digest that most texts share, the texts themselves decide
    assert rows_of(exact_duplicates(odd_docs, lambda text: (F.length(text) % 2).cast("string")).select(columns)) == expected
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_unchanged(spark, odd_docs):
    kept = without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in odd_docs.collect()})


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows, words, percent):
    sets = {row.doc_id: shingles(row.text, words) for row in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, low = len(sets[a] & sets[b]), min(label[a], label[b])
                if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = low
                    changed = True
    return sorted(((i, len(sets[i]), label[i], label[i] == i) for i in sets), key=repr)


def test_near_duplicates(spark):
    # Made-up texts: copies with more and more words changed, so that links form a chain.
    words = [f"w{i}" for i in range(120)]
    texts = [None, "", "one two", "One TWO", "one two three four", "zwei"]
    for changed in range(0, 24, 3):
        texts.append(" ".join([f"new{i}" for i in range(changed)] + words[changed:]))
    texts += [" ".join(reversed(words)), " ".join(words).upper(), " ".join(words)]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    for near in (Similarity(), Similarity(words=4)):
        expected = plain_components(docs.collect(), near.words, near.percent)
        assert rows_of(near_duplicates(docs, near)) == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(row[3] for row in plain_components(docs.collect(), 5, 80))


def test_blocks_find_every_link_by_themselves(spark, monkeypatch):
    """Without any earlier link, and in blocks of two documents, the comparison across components finds all."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 2)
    # Made-up texts: 30 documents in a chain, each with four more words changed than the one before.
    words = [f"w{i}" for i in range(150)]
    docs = spark.createDataFrame([(i, " ".join([f"new{j}" for j in range(4 * i)] + words[4 * i:])) for i in range(30)],
                                 "doc_id long, text string")
    near = Similarity(words=4)
    sketches = near_dedup.sketch(docs, near)
    blocks = near_dedup.blocks_across_components(
        near_dedup.shared_buckets(sketches), spark.createDataFrame([], "node long, label long"))
    outside = blocks.where("outside").select("bucket", "i", "j", F.col("doc_id").alias("x"))
    met = blocks.where("not outside").join(outside, ["bucket", "i", "j"]).where("doc_id <> x")
    assert met.groupBy("bucket", "doc_id", "x").count().where("count > 1").isEmpty()
    links = near_dedup.links_across_components(blocks, sketches, docs, near)
    expected = [(i, label) for i, _, label, _ in plain_components(docs.collect(), 4, 80) if i != label]
    assert len(expected) > 20 and rows_of(star_components(links)) == expected


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_unlike_texts_under_one_id_are_judged_separately(spark):
    # Made-up texts: the first one and ``near`` are near each other, the others like none.
    words = [f"w{i}" for i in range(100)]
    first, unlike, near = " ".join(words), " ".join(reversed(words)), " ".join([*words[:-1], "new"])
    docs = spark.createDataFrame([(1, first), (2, near), (2, unlike), (None, near), (None, "no id")], "doc_id long, text string")
    assert rows_of(without_near_duplicates(docs)) == sorted([(1, first), (2, unlike), (None, "no id")], key=repr)
