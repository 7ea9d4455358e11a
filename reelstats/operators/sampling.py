"""Reproducible uniform sampling of rating lines.

Each line is kept when a seeded 64-bit hash of its (src_file, line_no) falls
below the fraction.  The decision depends only on the line and the seed, not
on partitioning or task order, so a rerun (or a recomputed task after a lost
executor) draws the same sample, and all copies of a line share one decision;
the copies are then collapsed, which only shuffles the sampled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.lines import distinct_lines

_UNIT_BITS = 53


def line_uniform(seed: int) -> F.Column:
    """A number in [0, 1) drawn from the line key and the seed."""
    h = F.xxhash64(F.lit(int(seed)), F.col("src_file"), F.col("line_no"))
    return F.pmod(h, F.lit(1 << _UNIT_BITS)).cast("double") / float(1 << _UNIT_BITS)


def sample_lines(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each line independently with probability ``fraction``, once per line."""
    return distinct_lines(df.where(line_uniform(seed) < F.lit(float(fraction))))
