"""Scenario components as column expressions over the month index ``t``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_trend(t: Column, intercept: Column, slope: Column) -> Column:
    """Return a trend that equals ``intercept`` at ``t = 0`` and changes by ``slope`` per month."""
    return intercept + slope * t


def annual_seasonality(t: Column) -> Column:
    """Return a 12-month sinusoid that is -1 at ``t = 0`` and +1 six months later."""
    return F.sin(2 * math.pi * t / 12 - math.pi / 2)


def shock_effect(t: Column, start: Column, magnitude: Column, decay: Column) -> Column:
    """Return 0 before ``start``, then ``magnitude`` decaying exponentially (constant if decay=0)."""
    elapsed = t.cast("bigint") - start
    return F.when(elapsed >= 0, magnitude * F.exp(-decay * elapsed)).otherwise(0.0)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic standard normal sample for the given seed and keys.

    ``F.randn`` depends on partitioning. Applying the Box-Muller transform to two hash-based
    uniform samples makes the result reproducible across clusters and task retries.
    """

    def sample_uniform(stream: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), *keys), 12)
        return (bits + 0.5) / 2.0**52

    return F.sqrt(-2 * F.log(sample_uniform(0))) * F.cos(
        2 * math.pi * sample_uniform(1)
    )
