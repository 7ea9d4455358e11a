"""Both classic jobs run from text files to a named result folder."""

from __future__ import annotations

import os

import pytest
from reelstats.plans.analytics import movie_ratings_timeline

# Made-up files in the delivered layouts.
FILES = {
    "ratings": "1::10::5::0\n2::10::4::0\n1::20::3::0\n3::20::5::0\n3::10::x::0\n",
    "users": "\ufeff1::F::25::0::1\n2::M::::0::1\n3::F::18::0::1\r\n",
    "movies": "10::First: a Film::Drama\n20::Second::Drama\n",
}


@pytest.fixture()
def folders(scratch_dir) -> dict[str, str]:
    for name, text in FILES.items():
        os.makedirs(os.path.join(scratch_dir, name))
        with open(os.path.join(scratch_dir, name, "a.dat"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return {name: os.path.join(scratch_dir, name) for name in FILES} | {"out": os.path.join(scratch_dir, "out")}


def saved(spark, folder: str) -> list[str]:
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_a_timestamp_in_microseconds_fails_no_report(spark):
    ratings = spark.createDataFrame(
        [("1", "10", "5", 1_577_836_800, "a", 1), ("1", "10", "1", 1_577_836_800_000_000, "a", 2)],
        "user_id STRING, movie_id STRING, rating STRING, ts BIGINT, src_file STRING, line_no BIGINT",
    )
    rows = movie_ratings_timeline(ratings).collect()
    assert [(str(r.month), r.n_ratings, r.avg_rating) for r in rows] == [("2020-01-01", 1, 5.0)]
