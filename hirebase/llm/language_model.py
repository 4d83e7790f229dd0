"""A language model with latent states, trained on all words of a corpus.

Words are what stands between ASCII white space, A to Z in lower case; every text ends
with one end token.  Each word belongs to a class: the most frequent words are classes
of their own, the others go by their last two bytes.  A hidden Markov model gives the
probability of a text's classes, and the word's count the probability of the word
within its class, so the product is a probability of the text.

Words are counted where the texts lie.  Baum-Welch training reads all texts in every
round: each task adds up expected counts, whose size doesn't grow with the corpus, and
the sums of all tasks give the next model.  For scoring, a bounded list of frequent
words goes to every worker; the counts of all others are joined to the texts by word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebase.llm.common import stored, whole_text
from hirebase.llm.hidden_markov import WINDOW, HiddenMarkov, expected_counts, improved, log_likelihoods, untrained, windows

STATES, ROUNDS = 8, 8
OWN_CLASS, ENDINGS = 4096, 512  # words that are classes, and classes of all other words
LISTED, LISTED_BYTES = 200_000, 64  # words that every worker knows the counts of, and their greatest length
END = b""  # stands for the end of a text, as no word is empty
FLUSH = 200_000
TEXTS = 1024  # handled at a time


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts in a row, each text's end among them, and where each text starts and the last one ends."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, " ", ""))  # what follows the last space is the end
    split = pc.ascii_split_whitespace(texts)
    return split.flatten().cast(pa.binary()), np.concatenate([[0], np.cumsum(pc.list_value_length(split))])


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


class Coder:
    """What every worker knows of the words: the counts of the listed ones, and each word's class as a code.

    The end has code 0, then come the words that are classes, then the endings.
    """

    def __init__(self, own: list[bytes], listed: dict[bytes, int], endings: np.ndarray):
        order = [END, *own, *(listed.keys() - {END, *own})]
        self.listed = pa.array(order, pa.binary())
        self.counts = np.array([listed[word] for word in order], "f8")
        self.first_ending = 1 + len(own)
        self.size = self.first_ending + ENDINGS
        self.codes = np.array([*range(self.first_ending), *(self.first_ending + _ending(word) for word in order[self.first_ending:])], "i4")
        tokens, distinct = endings
        self.log_sizes = np.concatenate([np.zeros(self.first_ending), np.log10(tokens + 0.5 * (distinct + 1))])

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
        """Places in the list (-1: none) and codes of tokens, and those that aren't listed."""
        found = pc.index_in(tokens, self.listed)
        ids = found.fill_null(-1).to_numpy(zero_copy_only=False)
        codes, others = self.codes.take(ids, mode="wrap"), tokens.filter(found.is_null()).dictionary_encode()
        endings = np.array([self.first_ending + _ending(word) for word in others.dictionary.to_pylist()], "i4")
        codes[ids < 0] = endings[others.indices.to_numpy()]
        return ids, codes, others


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` of all training tokens as a table, what workers know of them, and the trained states."""

    counts: DataFrame = field(repr=False)
    coder: Coder = field(repr=False)
    least_listed: int
    tokens: int
    distinct: int
    states: HiddenMarkov = field(repr=False)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word, n`` for all tokens of the texts, added up in each task before words meet."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                tokens, counts = pc.value_counts(words(batch.column(0).slice(at, TEXTS))[0]).flatten()
                for word, n in zip(tokens.to_pylist(), counts.to_pylist()):
                    found[word] += n
                if len(found) >= FLUSH:
                    yield flushed()
        yield flushed()

    return docs.select(whole_text()).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest of a fixed series of limits that at most ``most`` short words of ``counts`` reach."""
    step = F.floor(F.log2("n") * 16).cast("int")
    sizes = counts.where(short()).groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    least, total = 2 ** 62, 0
    for row in sizes.orderBy(F.desc("step")).collect():  # at most 16 rows for each power of two
        total += row["words"]
        if total > most:
            break
        least = row["least"]
    return least


def short() -> Column:
    return F.octet_length("word").between(1, LISTED_BYTES)


def _encoded(docs: DataFrame, coder: Coder) -> DataFrame:
    """The texts' codes in windows, some hundred kilobytes a row."""
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                tokens, bounds = words(batch.column(0).slice(at, 512))
                rows, first = windows(np.split(shared.value.look_up(tokens)[1], bounds[1:-1]), shared.value.size)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([first.tobytes()], pa.binary())],
                                                 ["codes", "first"])

    return docs.select(whole_text()).mapInArrow(encoded, "codes binary, first binary")


def _round(texts: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """Expected counts of all texts under ``model``: a sum for each task, then for groups of tasks, then of those."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    groups = max(1, int(texts.rdd.getNumPartitions() ** 0.5))

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for codes, first in zip(batch.column(0), batch.column(1)):
                rows = np.frombuffer(codes.as_py(), "u2").reshape(-1, WINDOW)
                total = total + expected_counts(shared.value, rows, np.frombuffer(first.as_py(), bool))
        if not np.isscalar(total):
            group = TaskContext.get().partitionId() % groups
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"counts": [sum(np.frombuffer(counts) for counts in rows["counts"]).tobytes()]})

    sums = texts.mapInArrow(expected, "part int, counts binary").groupBy("part").applyInPandas(added, "counts binary")
    return sum(np.frombuffer(row["counts"]) for row in sums.toLocalIterator()).reshape(-1, model.states)


def train(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> LanguageModel:
    """Train on every whole text of ``docs``; a NULL text is empty, repeated rows count each time.

    A table without rows gives a model that knows no word.
    """
    counts = stored(count_tokens(docs), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least_own, least_listed = least_count(counts, OWN_CLASS), least_count(counts, LISTED)
    listed = {bytes(row["word"]): row["n"] for row in counts.where(short() & (F.col("n") >= least_listed)).toLocalIterator()}
    own = sorted((word for word, n in listed.items() if n >= least_own), key=lambda word: (-listed[word], word))
    listed[END] = (counts.where(F.octet_length("word") == 0).first() or {"n": 0})["n"]
    endings = (counts.where(~(short() & (F.col("n") >= least_own)) & (F.octet_length("word") > 0))
               .groupBy((F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int").alias("ending"))
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect())
    sizes = np.zeros((2, ENDINGS))
    for row in endings:
        sizes[:, row["ending"]] = row["n"], row["words"]
    coder = Coder(own, listed, sizes)
    frequencies = np.concatenate([coder.counts[:coder.first_ending], sizes[0]]) + 0.5
    frequencies /= frequencies.sum()
    model = untrained(frequencies, states)
    if tokens:
        texts = stored(_encoded(docs, coder), "coded-texts")
        for _ in range(rounds):
            model = improved(_round(texts, model), frequencies)
    return LanguageModel(counts, coder, least_listed, tokens, distinct, model)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``n_tokens`` counts the end too, ``n_known`` the tokens that training met.  ``score`` is
    the exact log10 probability of the whole text, ``base_score`` that by the tokens'
    smoothed frequencies alone.  A NULL text is empty and repeated rows get a row each.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.coder, model.states))
    log_total = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_tokens long, n_known long, base double, score double").fields])
    schema = T.StructType.fromDDL("row long, word binary, n long").add("text", result)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its listed words give, and one for each of its other words."""
        coder, states = shared.value
        logs = np.append(np.log10(coder.counts + 0.5), 0)  # the last place is for words that aren't listed
        shares = np.append(np.where(coder.codes < coder.first_ending, 0, logs[:-1]), 0)  # words of an ending share its probability
        known = np.append(coder.counts > 0, False)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                row, doc_id, texts = batch.slice(at, TEXTS).columns
                tokens, bounds = words(texts)
                ids, codes, others = coder.look_up(tokens)
                n_tokens = np.diff(bounds)

                def summed(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(values, bounds[:-1])

                of_text = pa.StructArray.from_arrays([
                    doc_id, pa.array(n_tokens), pa.array(summed(known[ids].astype("i8"))), pa.array(summed(logs[ids]) - log_total * n_tokens),
                    pa.array(log_likelihoods(states, np.split(codes, bounds[1:-1])) + summed(shares[ids] - coder.log_sizes[codes]))],
                    ["doc_id", "n_tokens", "n_known", "base", "score"])
                # each text's other words, once each with their number
                text = np.repeat(np.arange(len(texts)), n_tokens)[ids < 0]
                distinct = max(1, len(others.dictionary))
                pairs, n = np.unique(text * distinct + others.indices.to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([row, row.take(pa.array(pairs // distinct))]),
                    pa.concat_arrays([pa.array([b" %d" % i for i in row.to_pylist()], pa.binary()), others.dictionary.take(pa.array(pairs % distinct))]),
                    pa.array(np.append(np.zeros(len(texts), "i8"), n)),
                    pa.concat_arrays([of_text, pa.nulls(len(pairs), of_text.type)])], ["row", "word", "n", "text"])

    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text()).mapInArrow(looked_up, schema)
    others = model.counts.where(~(short() & (F.col("n") >= model.least_listed))).withColumnRenamed("n", "c")
    met = F.coalesce("c", F.lit(0))
    sums = (found.join(others, "word", "left").groupBy("row")
            .agg(F.sum(F.when(met > 0, F.col("n")).otherwise(0)).alias("known"), F.sum(F.col("n") * F.log10(met + 0.5)).alias("logs"),
                 F.first("text", ignorenulls=True).alias("text")))
    return sums.select(
        "text.doc_id", "text.n_tokens", (F.col("text.n_known") + F.col("known")).alias("n_known"),
        (F.col("text.base") + F.col("logs")).alias("base_score"), (F.col("text.score") + F.col("logs")).alias("score"))
