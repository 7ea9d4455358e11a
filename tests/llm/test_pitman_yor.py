"""The language model: exact counts, seating like one customer at a time, better than word frequencies."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelstats.llm.pitman_yor import score_texts, seat


def _tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) + [""]


def test_counts_and_scores(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(range(60), 3) for w in range(60)}

    def text() -> str:
        word, out = rng.randrange(60), []
        for _ in range(rng.randrange(5, 60)):
            out.append(rng.choice(["W", "w"]) + str(word))
            word = rng.choice(follows[word])
        return rng.choice([" ", "\n ", "\t"]).join(out)

    texts = [text() for _ in range(300)] + [None, "", " \n", "never seen", "w1 É", "w1 é"]
    rows = [(i, i < 200 or (None if i == 200 else False), t, 1) for i, t in enumerate(texts)] + [(7, True, texts[7], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, learned boolean, text string, words int").repartition(3)
    by_id = lambda df: {r.doc_id: r for r in df.collect()}
    found, in_small_blocks = by_id(score_texts(docs)), by_id(score_texts(docs, block_words=300))
    counts = Counter(t for _, learned, x, _ in rows if learned for t in _tokens(x))
    total = sum(counts.values())
    assert len(found) == len(texts)
    for i, x in enumerate(texts):
        r, tokens = found[i], _tokens(x)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
        assert r.score < 0 and math.isclose(r.score, in_small_blocks[i].score)
    new = [found[i] for i in range(201, 300)]
    # Each word has three followers of sixty, so context makes most of a text predictable.
    assert sum(r.score for r in new) > 0.6 * sum(r.base_score for r in new)


def test_probabilities_add_up(spark):
    words = ["a", "b", "c", "d"]
    learned = [(i, True, " ".join(words[: i % 4 + 1])) for i in range(40)]
    asked = [(100 + i, False, t) for i, t in enumerate(["", "unknown", *words, *(f"{a} {b}" for a in [*words, "?"] for b in [*words, "?"])])]
    scores = score_texts(spark.createDataFrame(learned + asked, "doc_id long, learned boolean, text string"))
    short = scores.where("not learned").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    # All texts of up to two words; some learned ones are longer.
    assert 0.3 < short < 1


def test_seating_agrees_with_one_customer_at_a_time():
    rng = np.random.default_rng(1)
    n, discount = 4000, 0.6
    for customers, opening in ((2, 0.5), (12, 2.0), (400, 3.0), (400, 0.01)):
        expected = np.ones(n)
        for seated in range(1, customers):
            expected += rng.random(n) * (opening + seated - discount * expected) < opening
        keys = rng.integers(0, 2**63, n, dtype=np.uint64)
        tables = seat(keys, np.full(n, customers), np.full(n, opening), discount, 1)
        assert abs(tables.mean() - expected.mean()) < 0.05 * expected.mean()
        assert abs(tables.std() - expected.std()) < 0.1 * expected.std() + 0.02


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, learned boolean, text string")).count() == 0
