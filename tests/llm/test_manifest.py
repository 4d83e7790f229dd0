"""The manifest's root and proofs against a tree built in plain Python; the documents are made up for the test."""

import hashlib

from hirebase.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_and_ways(level):
    """The root over ``level`` and for each digest the pairs (before, after) beside its way up."""
    at, ways = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for way, i in zip(ways, at):
            other = level[i ^ 1] if i ^ 1 < len(level) else ""
            way.append((other, "") if i & 1 else ("", other))
        at = [i >> 1 for i in at]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def folded(start, way):
    for before, after in way:
        start = digest(before, start, after)
    return start


def check(spark, rows):
    """Compare the manifest of ``rows`` with plain Python, then check changed and unknown rows against it."""
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.build_manifest(table)
    languages = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = [sorted((row for row in rows if row[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in languages]
    trees = [root_and_ways([leaf(row) for row in group]) for group in members]
    root, tops = root_and_ways([subroot for subroot, _ in trees])
    assert found.root == root
    expected = {leaf(row): (subroot, digest(*(b + a for b, a in way + top)))
                for group, (subroot, ways), top in zip(members, trees, tops) for row, way in zip(group, ways)}
    same = manifest.check_documents(table, found).collect()
    assert len(same) == len(rows) and all(r.verified and r.folded_root == root for r in same)
    repeated = len(set(map(leaf, rows))) < len(rows)
    assert repeated or all((r.subroot, r.proof_sha256) == expected[r.leaf] for r in same)
    changed = [(*row[:4], "changed", None, None) for row in rows] + [(10**9, None, None, None, "unknown", None, None)]
    for r in manifest.check_documents(spark.createDataFrame(changed, SCHEMA), found).collect():
        assert not r.verified and (r.leaf is None) == (r.doc_id == 10**9)


def test_trees_of_several_strips_and_languages(spark):
    languages = [None, "", "de", "é", "z"]
    sizes = [1, 2, 3, 257, 700]
    check(spark, [(1000 * k + i, f"source {i % 3}", lang, i, f"Text {i}", "x", "y")
                  for k, (lang, size) in enumerate(zip(languages, sizes)) for i in range(size)])


def test_one_document_repeated_rows_and_missing_values(spark):
    check(spark, [(1, None, None, None, None, None, None)])
    check(spark, [(1, "s", "en", 1, "a", None, None)] * 5 + [(1, "s", "en", 1, "b", None, None), (None, "s", "en", 1, "c", None, None)])


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = manifest.build_manifest(empty)
    assert found.root is None and manifest.check_documents(empty, found).count() == 0
