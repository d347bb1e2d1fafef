"""Random dealing with exact totals, and pseudorandom permutations as column expressions."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def hypergeometric(rng: Random, marked: int, total: int, drawn: int) -> int:
    """How many of ``marked`` among ``total`` items are in ``drawn`` items taken at random."""
    low, high = max(0, drawn - total + marked), min(marked, drawn)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    # From the likeliest count outwards, until the drawn share of probability is used up.
    up = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))
    down, left = up, rng.random()
    p_up = p_down = math.exp(log_choose(marked, up) + log_choose(total - marked, drawn - up)
                             - log_choose(total, drawn))
    left -= p_up
    k = up
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (marked - up) * (drawn - up) / ((up + 1) * (total - marked - drawn + up + 1))
            up, k = up + 1, up + 1
            left -= p_up
        if left > 0 and down > low:
            p_down *= down * (total - marked - drawn + down) / ((marked - down + 1) * (drawn - down + 1))
            down, k = down - 1, down - 1
            left -= p_down
    return k


def deal(rng: Random, rows: list[int], columns: list[int]) -> list[list[int]]:
    """A random matrix with the given row and column sums, as dealing shuffled items gives it."""
    free, matrix = list(columns), []
    for row in rows:
        total, counts = sum(free), []
        for i, marked in enumerate(free):
            counts.append(hypergeometric(rng, marked, total, row))
            row, total = row - counts[-1], total - marked
            free[i] -= counts[-1]
        matrix.append(counts)
    return matrix


def running_total(df: DataFrame, group: str, order: list[Column], value: Column, name: str,
                  pieces: int = 256, narrow: DataFrame | None = None) -> DataFrame:
    """``df`` with the sum of ``value`` over earlier rows of the same ``group`` as ``name``.

    Rows stand in the order of a hash of ``order``, so groups are in random order. A group is
    cut into ``pieces`` by that hash: each is summed alone and then moved by the total of the
    pieces before it, so that one large group still spreads over many tasks. These totals are
    read from ``narrow`` if given: the same rows, without columns that are costly to read.
    """
    def cut(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hash", F.xxhash64(F.lit(name), *order)).withColumn(
            "_piece", F.shiftrightunsigned("_hash", 40) % pieces)

    df, narrow = cut(df), cut(df if narrow is None else narrow)
    before = W.partitionBy(group).orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    moved = (narrow.groupBy(group, "_piece").agg(F.sum(value).alias("_sum"))
             .select(group, "_piece", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_moved")))
    inside = (W.partitionBy(group, "_piece").orderBy("_hash", *order)
              .rowsBetween(W.unboundedPreceding, -1))
    return (df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(moved, [group, "_piece"])
            .withColumn(name, (F.col(name) + F.col("_moved")).cast("long"))
            .drop("_hash", "_piece", "_moved"))


def permuted(index: Column, size: Column, *key: Column, rounds: int = 8, back: bool = False) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1 that ``key`` chooses, applied to ``index``.

    Each round pairs every index with a partner and swaps the pair or not, as a hash of the
    pair says. Swaps undo themselves, so the rounds in reverse order lead ``back``.
    """
    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(step, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), step, *key) % 2 == 0, x).otherwise(partner)

    steps = F.sequence(F.lit(rounds), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(rounds))
    return F.aggregate(steps, index.cast("long"), swap)
