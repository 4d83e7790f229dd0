import os

import pytest

from hirebase.llm.common import tokenizer_file

# Texts made up for the tests: nothing, white space only, several languages, long runs, special strings.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Hello world, it's 42 o'clock.", "  two  spaces\tand \n a tab ", "¿Dónde está el niño?",
    "Größe über alles; ß", "漢字かな交じり文 and 日本", "x" * 5000, "word " * 3000, "<|endoftext|> is text <|endoftext|>",
    "emoji 👩‍👩‍👧 ​ zero width", "line one\nline two\n\nsection two. Yes! No?\n", "\x1c\x85   odd space",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts, one of them twice under one id, one without an id, and columns with clashing names."""
    rows = [(i, text, "kept", i, "x") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id", None, None, None), (100, "Hello  world, it's 42 o'clock.", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_chars long, ids string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_json():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def rank_file():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
