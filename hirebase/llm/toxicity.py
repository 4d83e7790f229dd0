"""Toxicity scores from weak supervision.

Voters are drawn from labelled documents: a lexicon voter looks for one word, a
pattern voter for any word with a given beginning, which catches the inflected
forms of languages that have them.  A voter is kept when its word comes far more
often in toxic documents than chance allows.  A generative label model weighs
the voters against each other without looking at labels, and a linear
classifier over the same signs is taught with the labels that come out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebase.llm.common import stored, whole_text
from hirebase.llm.label_model import fit_linear, posterior_labels

# Labelled documents used for fitting, and voters kept from them; bounded on any corpus.
TRAINING_DOCUMENTS = 12_000
VOTERS = 400

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)  # letters that a pattern voter looks at
EVIDENCE = 12.0  # log-likelihood ratio a voter needs: about one chance voter in 100,000 words


def signs(text: str) -> set[str]:
    """The distinct words of a text in lower case, and their beginnings, marked by a star."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({f"{word[:n]}*" for word in words if len(word) > n} for n in BEGINNINGS))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every word and of every word beginning that speaks for toxicity, and the intercept."""

    words: dict[str, float]
    beginnings: dict[str, float]
    intercept: float

    def score(self, text: str) -> float:
        words = set(WORD.findall(text.lower()))
        total = self.intercept + sum(self.words[word] for word in words & self.words.keys())
        if self.beginnings:
            for n in BEGINNINGS:
                found = {word[:n] for word in words if len(word) > n} & self.beginnings.keys()
                total += sum(self.beginnings[start] for start in found if len(start) == n)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def choose_voters(counts: DataFrame, positive: int, negative: int, voters: int = VOTERS) -> list[str]:
    """The signs with most evidence for toxicity; ``counts`` has ``sign, toxic, clean`` documents."""
    base = positive / (positive + negative)
    total = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / total / base)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - base))).otherwise(0.0))
    return [row.sign for row in counts.where(F.col("toxic") > total * max(0.5, base)).withColumn("evidence", evidence)
            .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "sign").limit(voters).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``max_documents`` documents that ``labels`` (``doc_id, toxic`` of 0 or 1) marks.

    The documents are chosen by a hash of their id.  Signs are counted on the
    executors; the driver receives the chosen voters and which documents they
    vote on.  NULL labels are ignored; without toxic and clean labels every
    score is the neutral prior of 0.1.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = stored(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id"), "toxicity")
    sizes = {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, {}, math.log(0.1 / 0.9))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                (toxic if label else clean).update(signs(text))
        found = sorted(toxic.keys() | clean.keys())
        yield pd.DataFrame({"sign": found, "toxic": [toxic[s] for s in found], "clean": [clean[s] for s in found]})

    counts = (sample.mapInPandas(counted, "sign string, toxic long, clean long")
              .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    voters = choose_voters(counts, sizes[1], sizes[0])
    position = {sign: i for i, sign in enumerate(voters)}

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [[position[s] for s in signs(text) & position.keys()] for text in batch["text"]]})

    rows = sample.mapInPandas(voted, "votes array<int>").limit(2 * max_documents).toPandas()["votes"]
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, list(row)] = 1
    weights = fit_linear(votes, posterior_labels(votes))
    by_sign = dict(zip(voters, weights.tolist(), strict=False))
    return ToxicityModel({s: w for s, w in by_sign.items() if s[-1] != "*"},
                         {s[:-1]: w for s, w in by_sign.items() if s[-1] == "*"}, float(weights[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; higher is likelier toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(value.as_py()) for value in batch], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (columns ``doc_id, text``).

    A NULL text is scored as the empty text; repeated rows get a row each;
    further columns are ignored.  ``predicted`` is 1 from ``threshold`` on.
    """
    scored = docs.select("doc_id", toxicity_score(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
