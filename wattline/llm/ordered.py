"""Rows in the order of a key, each task also seeing the neighbours of its first and last row.

A window over a whole table would sort it in one task. Here the key's range is cut at sampled
values, and the first and last row of every range are sent to the adjoining range as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order(df: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """``df`` sorted by ``key`` within ranges, with the columns ``key_range`` and ``guest``.

    ``key`` names a column; rows where it is null are left out. Each range lies within one
    partition, in order. A guest is the row just before or just after a range, owned by another.
    Without ``ranges`` there are four for each shuffle partition; so many keys, twenty times over,
    are sampled by the driver.
    """
    spark = df.sparkSession
    df = df.where(F.col(key).isNotNull())
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(F.col(key).alias("key"))
    rows = keys.count()
    sampled = sorted({r.key for r in keys.sample(min(1.0, 20 * ranges / max(rows, 1)), seed=1).collect()})
    cuts = sorted({sampled[len(sampled) * k // ranges] for k in range(1, ranges)}) if sampled else []
    kind = df.schema[key].dataType
    cut_array = F.array(*map(F.lit, cuts)).cast(f"array<{kind.simpleString()}>")
    own = F.size(F.filter(cut_array, lambda cut: cut <= F.col("key")))
    edges = keys.groupBy(own.alias("key_range")).agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    edges = sorted(tuple(e) for e in edges)
    before = {first: edges[k - 1][0] for k, (_, first, _) in enumerate(edges) if k}
    after = {last: edges[k + 1][0] for k, (_, _, last) in enumerate(edges[:-1])}

    def guests(of: dict) -> F.Column:
        if not of:
            return F.lit(None).cast("int")
        at = F.array_position(F.array(*map(F.lit, of)).cast(f"array<{kind.simpleString()}>"), F.col(key))
        return F.when(at > 0, F.element_at(F.array(*map(F.lit, of.values())), at.cast("int")))

    home = F.size(F.filter(cut_array, lambda cut: cut <= F.col(key)))
    place = F.array(F.struct(home.alias("key_range"), F.lit(False).alias("guest")),
                    *[F.struct(guests(of).alias("key_range"), F.lit(True).alias("guest")) for of in (before, after)])
    return (df.select("*", F.inline(place)).where("key_range is not null").repartition("key_range")
            .sortWithinPartitions("key_range", key))
