"""Members of a table whose readings are the sum of other members' readings.

A national total counts such a member's parts twice. Every series is reduced to a few random
weighted sums of its readings, the same weights for all. Those of a total are the sums of its parts',
so totals are found by equal sums; every match is then checked reading by reading.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import settle

READING = ("period", "fuel_type", "timezone")
#: Sums are taken modulo these primes, so that no product or sum leaves the range of a long.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
SUMS = [f"s{k}" for k in range(len(PRIMES))]
#: About as many pairs of members as a task holds at a time.
PAIRS_AT_A_TIME = 2_000_000
#: Slots that tell which sums occur among the pairs at hand.
SLOTS = 1 << 24
#: Of members with equal readings, so many can be a total and its parts.
ALIKE = 4


def _fingerprints(readings: DataFrame) -> DataFrame:
    """``member`` and its weighted sums, for members with a reading other than 0."""
    weighted = [F.pmod(F.sum(F.expr(f"pmod(xxhash64({k}, {', '.join(READING)}), {p}L) * pmod(units, {p}L) % {p}L")), F.lit(p)).alias(s)
                for k, (p, s) in enumerate(zip(PRIMES, SUMS))]
    return readings.groupBy("member").agg(*weighted)


def _spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place from ``start`` until before ``end`` of each row, with the row's number."""
    size = end - start
    row = np.repeat(np.arange(len(size)), size)
    return row, np.arange(len(row)) + np.repeat(start - np.cumsum(size) + size, size)


def _matches(sums: np.ndarray, low: int, width: int) -> tuple[np.ndarray, ...]:
    """Members ``a``, ``b``, ``total`` and ``third`` with a + b = total - third in all sums, where the first
    of these sums lies in the ``width`` values from ``low``. ``sums`` has a row for each prime and is sorted
    by the first; its last column, the number after the last member, stands for no third."""
    first, n = sums[0, :-1], sums.shape[1] - 1
    around = np.concatenate([first, first + PRIMES[0]])

    def partners(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = wanted % PRIMES[0]
        one, other = _spans(np.searchsorted(around, wanted), np.searchsorted(around, wanted + width))
        return one, np.where(other >= n, other - n, other)

    a, b = partners(low - first)
    third, total = partners(low + sums[0])
    added, less = (sums[1][a] + sums[1][b]) % PRIMES[1], (sums[1][total] - sums[1][third]) % PRIMES[1]
    # Most pairs have no counterpart, which a look at one slot shows.
    seen = np.zeros(SLOTS, bool)
    seen[added % SLOTS] = True
    kept = np.flatnonzero(seen[less % SLOTS])
    third, total, less = third[kept], total[kept], less[kept]
    seen[:] = False
    seen[less % SLOTS] = True
    kept = np.flatnonzero(seen[added % SLOTS])
    a, b, added = a[kept], b[kept], added[kept]
    order = np.argsort(added)
    a, b, added = a[order], b[order], added[order]
    at, pair = _spans(np.searchsorted(added, less), np.searchsorted(added, less, "right"))
    a, b, total, third = a[pair], b[pair], total[at], third[at]
    equal = np.all([(sums[k][a] + sums[k][b] - sums[k][total] + sums[k][third]) % p == 0 for k, p in enumerate(PRIMES)], axis=0)
    return a[equal], b[equal], total[equal], third[equal]


def _possible(members: DataFrame) -> DataFrame:
    """``total`` and its ``parts``, sorted, wherever the sums of two or three members are those of another.

    Pairs of members are compared with pairs of a total and its third part. Each task forms the pairs whose sums
    lie in a range of its own, a few at a time, so no pair is ever written or sent. For that it is given
    the sums of all members, a few numbers for each.
    """
    tasks = 8 * members.sparkSession.sparkContext.defaultParallelism

    def find(group: pa.Table) -> pa.Table:
        group = group.sort_by(SUMS[0])
        names, task = group.column("member").combine_chunks(), group.column("task")[0].as_py()
        sums = np.array([[*group.column(s).to_numpy(), 0] for s in SUMS], np.int64)
        place = np.append(pc.rank(names).to_numpy(), len(names) + 1).astype(np.int64)
        steps = tasks * -(-len(names) ** 2 // (tasks * PAIRS_AT_A_TIME))
        width, found = -(-PRIMES[0] // steps), []
        for low in range(task * width, PRIMES[0], tasks * width):
            a, b, total, third = _matches(sums, low, min(width, PRIMES[0] - low))
            fits = (place[a] < place[b]) & (place[b] < place[third]) & (total != a) & (total != b) & (total != third)
            found.append(np.stack([total, a, b, third])[:, fits])
        total, *parts = (names.take(pa.array(x, mask=x == len(names))) for x in np.concatenate(found, axis=1))
        return pa.table([total, *parts], ["total", "a", "b", "third"])

    each = members.select("member", *SUMS, F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    found = each.repartition(tasks, "task").groupBy("task").applyInArrow(find, "total string, a string, b string, third string")
    return found.select("total", F.array_compact(F.array("a", "b", "third")).alias("parts"))


def subtotals(generation: DataFrame) -> DataFrame:
    """One row per ``total`` and ``part``: respondents that equal the sum of two or three others.

    Readings are compared at every period, fuel type and time zone; missing ones and nulls count as
    0. Respondents without a reading other than 0 are neither totals nor parts. Where several sets
    of parts fit, the first by name is given. Totals of more than three parts are found only if some
    of those parts have a total of their own.
    """
    readings = generation.select(F.col("respondent").alias("member"), *READING, (F.col("value") * 100_000).cast("bigint").alias("units")).where(
        "member is not null and units <> 0")
    members = settle(_fingerprints(readings), "reading_sums")
    alike = F.row_number().over(Window.partitionBy(*SUMS).orderBy("member"))
    found = _possible(members.withColumn("alike", alike).where(F.col("alike") <= ALIKE).drop("alike"))
    # What adds up to a total also adds up to the members that equal it.
    found = (found.withColumnRenamed("total", "member").join(members, "member").drop("member")
             .join(members.withColumnRenamed("member", "total"), SUMS).where("not array_contains(parts, total)").select("total", "parts").distinct())
    found = settle(found, "possible_subtotals")
    sides = found.select("total", "parts", F.explode(F.concat(
        F.transform("parts", lambda part: F.struct(part.alias("member"), F.lit(1).alias("sign"))),
        F.array(F.struct(F.col("total").alias("member"), F.lit(-1).alias("sign"))))).alias("side")).select("total", "parts", "side.*")
    wrong = (readings.join(sides, "member").groupBy("total", "parts", *READING)
             .agg(F.sum(F.col("units").cast("decimal(38,0)") * F.col("sign")).alias("rest")).where("rest <> 0").select("total", "parts").distinct())
    return (found.join(wrong, ["total", "parts"], "left_anti").groupBy("total").agg(F.min("parts").alias("parts"))
            .select("total", F.explode("parts").alias("part")))
