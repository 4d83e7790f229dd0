"""The chain from documents to windows on a small table; all texts, and the secret, are made up for the test."""

import random

import numpy as np

import corpus_pipeline
from hirebase.llm.pieces import load_tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, words=60):
    letters = "abcdefghijklmnop"
    made = ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words)]
    return " ".join(made[:words // 2]).capitalize() + ".\n" + " ".join(made[words // 2:]).capitalize() + "."


def test_stages_drop_mask_and_pack(spark, scratch, tokenizer_json):
    draw = random.Random(4)
    texts = [prose(draw) for _ in range(60)]
    junk = [" ".join("$$ 77 || ##" for _ in range(draw.randint(5, 30))) + f" {i}" for i in range(40)]
    near = texts[0].rsplit(" ", 1)[0] + " end."
    secret = texts[1] + "\npassword: 'abc123xyz'"
    rows = dict(enumerate([*texts, *junk, texts[2], texts[2].replace(" ", "  "), near, secret]))
    docs = spark.createDataFrame([(i, text, None, None, len(text)) for i, text in rows.items()], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    current = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch)
        assert current.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in current.collect()}
    assert set(kept["quality"]) == set(rows) - set(range(60, 100))
    assert set(kept["quality"]) - set(kept["exact duplicates"]) == {100, 101}
    assert set(kept["exact duplicates"]) - set(kept["near duplicates"]) == {102, 103}
    assert set(kept["secrets"]) == set(range(60))

    tokenizer = load_tokenizer(tokenizer_json)
    windows = corpus_pipeline.run(spark, scratch).toPandas()
    decoded = {r.doc_id: tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in windows.itertuples()}
    assert decoded == kept["secrets"]
    assert (windows["offset"] + windows["length"]).max() <= 2048


def test_stages_take_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
