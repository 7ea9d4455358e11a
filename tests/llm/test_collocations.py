"""Phrases against a plain count of every one."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelstats.llm.collocations import collocations


def _expected(rows: list[tuple], longest: int, min_count: int, top: int) -> list[tuple]:
    counts, words = Counter(), Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inner = {
        (p[0], *p[i : i + n])
        for p, a in phrases.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1)
        if 100 * a >= 80 * counts[(p[0], *p[i : i + n])]
    }
    out = []
    for lang in {p[0] for p in phrases}:
        best = []
        for p, a in phrases.items():
            if p[0] == lang and p not in inner:
                cuts = [(counts[p[: k + 1]], counts[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                best.append((-score, -a, " ".join(p[1:]).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(5)
    phrases = [[f"w{rng.randrange(12)}" for _ in range(rng.randrange(2, 7))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = [w for _ in range(rng.randrange(12)) for w in (rng.choice(phrases) if rng.random() < 0.6 else [f"É{rng.randrange(30)}"])]
        text = "".join(w.upper() * (rng.random() < 0.1) or w for w in [x + rng.choice([" ", " ", " ", "\t", ", ", "\n", "!"]) for x in words])
        rows.append((i, rng.choice(["de", "en", "en", "en", None, "und"]), text))
    rows += [(900, "en", None), (901, "fr", ""), (902, "fr", " .. "), (903, "en", "a a a a a a a")] + [rows[3]] * 9
    docs = spark.createDataFrame(rows, "state long, lang string, text string").repartition(3)
    for settings in ((4, 5, 2000), (3, 12, 7)):
        found = sorted(map(tuple, collocations(docs, *settings, block_words=200).collect()))
        assert found == _expected(rows, *settings) and len(found) > 10


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
