"""The language model's arithmetic against sums over all paths, and its counts against plain Python."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from hirebase.llm import hidden_markov, language_model
from tests.conftest import rows_of


def sums_over_paths(model, codes):
    """Probability of ``codes`` and expected number of emissions by code and state, over every path of states."""
    total, emitted = 0.0, np.zeros_like(model.emission)
    for path in itertools.product(range(model.states), repeat=len(codes)):
        p = model.start[1][path[0]] * math.prod(model.transition[a, b] for a, b in itertools.pairwise(path))
        p *= math.prod(model.emission[code, state] for code, state in zip(codes, path))
        total += p
        for code, state in zip(codes, path):
            emitted[code, state] += p
    return total, emitted / total


def test_likelihoods_and_counts_are_sums_over_all_paths():
    draw = np.random.default_rng(1)
    model = hidden_markov.untrained(np.full(7, 1 / 7), 3)
    texts = [draw.integers(0, 7, n) for n in (1, 5, 8, 3, 8, 2)]
    expected = [sums_over_paths(model, text) for text in texts]
    for window in (1, 2, 3, 1000):
        assert np.allclose(hidden_markov.log_likelihoods(model, texts, window), [np.log10(p) for p, _ in expected])
    counts = hidden_markov.expected_counts(model, *hidden_markov.windows(texts, 7))
    assert np.allclose(counts[:7], sum(emitted for _, emitted in expected), atol=1e-4)
    assert counts[7:-2].sum() == pytest.approx(sum(len(text) - 1 for text in texts), abs=1e-3)


@pytest.mark.parametrize("listed", [3, 200_000])
def test_every_token_counts_with_or_without_the_list(spark, odd_docs, monkeypatch, listed):
    """A short list of frequent words sends nearly all words through the join; the scores stay the same."""
    monkeypatch.setattr(language_model, "LISTED", listed)
    monkeypatch.setattr(language_model, "OWN_CLASS", 2)
    model = language_model.train(odd_docs.where("doc_id < 12"), rounds=2)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    repeated = [r.text for r in odd_docs.where("doc_id < 12").collect()]
    counts = Counter(w for text in repeated for w in tokens(text))
    n, v = counts.total(), len(counts)
    assert (model.tokens, model.distinct) == (n, v)
    scored = language_model.score(odd_docs, model).collect()
    assert len(scored) == odd_docs.count()
    for r in scored:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r.score < 0


def test_states_learn_what_frequencies_do_not_tell(spark):
    """Texts made up of two sets of words that never mix."""
    draw = random.Random(2)
    sets = [[f"{letter}{i}" for i in range(50)] for letter in "xy"]
    rows = [(i, " ".join(draw.choices(sets[i % 2], k=40))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score(docs.where("doc_id >= 300"), language_model.train(docs.where("doc_id < 300"))).toPandas()
    assert (scored["score"] - scored["base_score"]).mean() > 0.8 * 40 * math.log10(2)


def test_no_documents(spark, odd_docs):
    model = language_model.train(odd_docs.limit(0))
    assert model.tokens == 0 and language_model.score(odd_docs.limit(0), model).count() == 0
    assert len(rows_of(language_model.score(odd_docs, model))) == odd_docs.count()
