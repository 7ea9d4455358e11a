"""Duplicate movies, profile history, released ratings and taste groups against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelstats.operators.similar_texts import similar_texts
from reelstats.plans.duplicates import duplicate_movies, duplicate_movies_job
from reelstats.plans.profile_history import profile_history, run_profile_history

FEED = "src_file string, line_no long, arrived_at timestamp, feed string, line string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = set()
    for size in [*range(1, 45), 60, 95] * 3:
        text = "".join(rng.choice("abé") for _ in range(size))
        texts.add(text)
        for _ in range(3):
            changed = list(text)
            for _ in range(rng.randrange(1, size // 10 + 3)):
                at = rng.randrange(len(changed) + 1)
                changed[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
            texts.add("".join(changed))
    texts = sorted(texts - {""})
    expected = set()
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            most = max(len(a), len(b)) // 10
            if abs(len(a) - len(b)) <= most and (n := edits(a, b)) <= most:
                expected.add((frozenset((a, b)), n))
    found = similar_texts(spark.createDataFrame([(t, "") for t in texts], "text string, same string"), "same").collect()
    assert len(expected) > 100 and len(found) == len(expected)
    assert {(frozenset((r.text, r.other_text)), r.n_edits) for r in found} == expected


def test_duplicate_movies_by_hand(spark):
    movies = [
        ("1", "Quiet Harbor, The (1987)", "Drama", "a", 1), ("2", "The old name (1987)", "Drama", "a", 2),
        ("2", "Quiet Harbour The 1987", "Drama", "b", 1), ("10", "QUIET HARBOR THE (1987)", None, "a", 3),
        ("3", "Quiet Harbor, The (1988)", "Drama", "a", 4), ("4", None, None, "a", 5), ("5", "?!", None, "a", 6), ("6", "Other", None, "a", 7),
    ]
    table = spark.createDataFrame(movies, "movie_id string, title string, genres string, src_file string, line_no long")
    feed = spark.createDataFrame([("f", 1, datetime(2024, 1, 1), "movies", "\ufeff6::other!::Drama\r"), ("f", 2, datetime(2024, 1, 1), "movies", "7::Other")], FEED)
    found = {(r.movie_id, r.other_movie_id): (r.title, r.other_title, r.n_edits) for r in duplicate_movies(table, feed).collect()}
    assert found == {
        ("1", "10"): (movies[0][1], movies[3][1], 0),
        ("1", "2"): (movies[0][1], movies[2][1], 1),
        ("10", "2"): (movies[3][1], movies[2][1], 1),
        ("6", "7"): ("other!", "Other", 0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_movies_of_the_catalogue(spark, data_root, scale):
    from reelstats.operators.feed import catalogue_updates
    from reelstats.operators.merges import current_catalogue, upsert_catalogue
    from reelstats.sources import tables

    data_dir = os.path.join(data_root, scale)
    updates, _ = catalogue_updates(tables.load_feed_lines(spark, data_dir))
    titles = {r.movie_id: r.title or "" for r in upsert_catalogue(current_catalogue(tables.load_movies(spark, data_dir)), updates).collect()}
    by_digits = defaultdict(list)
    for movie, title in titles.items():
        if text := "".join(c for c in title.lower() if c.isalpha() or c.isdecimal()):
            by_digits["".join(filter(str.isdecimal, text))].append((movie, text))
    expected = {
        (min(a, b), max(a, b), n)
        for group in by_digits.values() for i, (a, s) in enumerate(group) for b, t in group[i + 1 :]
        if abs(len(s) - len(t)) * 10 <= max(len(s), len(t)) and (n := edits(s, t)) * 10 <= max(len(s), len(t))
    }
    found = duplicate_movies_job(spark, data_dir).collect()
    assert len(found) == len(expected) and {(r.movie_id, r.other_movie_id, r.n_edits) for r in found} == expected


def test_profile_history_by_hand(spark, scratch_dir):
    day = lambda n: datetime(2024, 1, n)
    users = [
        ("1", "F", "18", "3", "z", day(1), "a", 1), ("1", "F", "18", "3", "z", day(3), "a", 2), ("1", "M", "18", "3", None, day(5), "a", 3),
        ("1", "M", "18", "3", None, day(5), "a", 3), ("2", None, None, None, None, day(1), "a", 4), ("3", "F", "1", "1", "1", None, "a", 5),
    ]
    table = spark.createDataFrame(users, "user_id string, gender string, age string, occupation string, zip string, updated_at timestamp, src_file string, line_no long")
    lines = [("f", 1, day(5), "users", "1::F::25"), ("f", 1, day(9), "users", "1::F::25"), ("f", 2, day(6), "users", "UserID::F::25"), ("f", 3, day(7), "users", "2::")]
    feed = spark.createDataFrame(lines, FEED)
    expected = {
        ("1", day(1), day(5), "F", "18", "3", "z"),
        ("1", day(5), None, "F", "25", None, None),
        ("2", day(1), None, None, None, None, None),
    }
    assert set(map(tuple, profile_history(table, feed).collect())) == expected
    saved = run_profile_history(table, feed, f"{scratch_dir}/history", f"{scratch_dir}/undated")
    assert set(map(tuple, saved.collect())) == expected
    assert [r.user_id for r in spark.read.parquet(f"{scratch_dir}/undated").collect()] == ["3"]
    assert profile_history(table.limit(0), feed.limit(0)).isEmpty()


def _released(profiles: dict[str, tuple], k: int) -> dict[str, tuple]:
    """What each rater shows, by the rules in plain Python."""
    threes = Counter(profiles.values())
    twos = Counter(p[:2] for p in profiles.values() if threes[p] < k)
    shown = {u: p if threes[p] >= k else (*p[:2], None) if twos[p[:2]] >= k else (None,) * 3 for u, p in profiles.items()}
    hidden = sum(p == (None,) * 3 for p in shown.values())
    return {u: p for u, p in shown.items() if p != (None,) * 3 or hidden >= k}
