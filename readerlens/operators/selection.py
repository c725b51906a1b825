"""Rows and values at given positions of an order, found by counting instead of sorting.

To find the value at a position, rows are counted per value range, and only the range
that holds the position is counted again, more finely. Each pass shrinks it
about a thousand times, so a few scans settle any table, and only counts leave the tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Ranges that one pass counts for each position.
RANGES = 1024
# Rows that a range may hold for its values to be counted one by one.
COUNTED_SINGLY = 20_000
# Copies of one row that are written out at a time.
COPIES = 1_000_000


class Place(NamedTuple):
    """The value at a position, and how many rows of the group have a smaller one."""

    value: float | int
    before: int


class _Range(NamedTuple):
    low: float | int
    high: float | int
    before: int
    rows: int

    def settled(self) -> bool:
        return float(self.low) == float(self.high) or self.rows <= COUNTED_SINGLY


def group_sizes(rows: DataFrame, group: str) -> dict:
    return {g: n for g, n in rows.groupBy(group).agg(F.count(F.lit(1))).collect()}


def _within(values: DataFrame, ranges: list[tuple]) -> DataFrame:
    """The values in each ``(group, low, high)``, with the range's number as ``r``."""
    types = dict(values.dtypes)
    table = values.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(ranges)], f"r int, _of {types['g']}, low {types['v']}, high {types['v']}")
    return values.join(F.broadcast(table), F.col("g").eqNullSafe(F.col("_of")) & F.col("v").between(F.col("low"), F.col("high")))


def values_at(values: DataFrame, wanted: dict) -> dict:
    """The values at the positions (from 1) that ``wanted`` lists for each group.

    ``values`` has the columns ``g``, the group, and ``v``, a number that is not null. Groups and positions are few: they
    are kept by the caller. Returns a :class:`Place` for each ``(group, position)``; positions beyond the group have none.
    """
    asked = [(g, p) for g, positions in wanted.items() for p in set(positions) if p >= 1]
    spans = {g: _Range(low, high, 0, n) for g, low, high, n in values.groupBy("g").agg(
        F.min("v"), F.max("v"), F.count(F.lit(1))).collect()}
    at = {(g, p): spans[g] for g, p in asked if g in spans and p <= spans[g].rows}

    def refine(todo: list[tuple], piece) -> None:
        """Count ``piece`` by ``piece`` the ranges of ``todo``, and move each position to the one it lies in."""
        ranges = sorted({(g, at[g, p].low, at[g, p].high) for g, p in todo}, key=repr)
        counted: dict[tuple, list] = {}
        for r, _, low, high, n in (_within(values, ranges).groupBy("r", piece.alias("piece")).agg(
                F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).orderBy("r", "low").collect()):
            counted.setdefault(ranges[r], []).append((low, high, n))
        for g, p in todo:
            before = at[g, p].before
            for low, high, n in counted[g, at[g, p].low, at[g, p].high]:
                if p <= before + n:
                    at[g, p] = _Range(low, high, before, n)
                    break
                before += n

    while todo := [k for k, r in at.items() if not r.settled()]:
        share = (F.col("v").cast("double") - F.col("low").cast("double")) / (F.col("high").cast("double") - F.col("low").cast("double"))
        refine(todo, F.floor(share * (RANGES - 1)))
    if todo := [k for k, r in at.items() if r.low != r.high]:
        refine(todo, F.col("v"))
    return {k: Place(r.low, r.before) for k, r in at.items()}


def parts_by_position(rows: DataFrame, key, order: list[str], cuts: dict, group: str | None = None, name: str = "part_number") -> DataFrame:
    """Add ``name``: how many of its group's ``cuts`` lie before a row, in the order of ``key``.

    ``key`` is a bigint expression of 0 or more, and ``cuts`` lists positions for each value of ``group`` (for None without
    a group): a row at a cut's position lies before the cut. Rows with one key are ordered by the columns ``order``, then by all others.
    Rows are neither sorted nor stored. Only those with the very key of a cut are gathered, equal ones as one row with their number.
    """
    own = F.col(group) if group else F.lit(None).cast("string")
    keyed = rows.withColumn("_key", key).withColumn("_group", own)
    places = values_at(keyed.select(F.col("_group").alias("g"), F.col("_key").alias("v")), cuts)
    sizes = {g: sorted(positions) for g, positions in cuts.items()}
    # A cut before the first row lies below every key, one after the last row above.
    edges = [(g, [(places[g, p].value, places[g, p].before, p) if (g, p) in places else (-1 if p < 1 else (1 << 63) - 1, 0, p) for p in positions])
             for g, positions in sizes.items()]
    table = F.broadcast(rows.sparkSession.createDataFrame(
        edges, f"_of {dict(keyed.dtypes)['_group']}, _edges array<struct<key:bigint,before:bigint,position:bigint>>"))
    placed = keyed.join(table, F.col("_group").eqNullSafe(F.col("_of"))).drop("_of")
    at_cut = F.exists("_edges", lambda e: e["key"] == F.col("_key"))
    plain = placed.where(~at_cut).withColumn(name, F.size(F.filter("_edges", lambda e: e["key"] < F.col("_key"))))

    counted = placed.where(at_cut).groupBy(*rows.columns, "_group", "_key", "_edges").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("_group", "_key").orderBy(*order, *[c for c in rows.columns if c not in order])
               .rowsBetween(Window.unboundedPreceding, -1))
    begin = F.get(F.filter("_edges", lambda e: e["key"] == F.col("_key")), F.lit(0))["before"] + F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    # The copies begin+1 .. begin+n fall into the stretches between the cuts.
    stretch = F.posexplode(F.concat(F.array(F.lit(0).cast("bigint")), F.col("_edges.position"))).alias(name, "_from")
    to = F.coalesce(F.get(F.col("_edges.position"), F.col(name)), F.lit((1 << 63) - 1))
    copies = F.least(to, F.col("_begin") + F.col("_n")) - F.greatest("_from", "_begin")
    split = (counted.withColumn("_begin", begin).select("*", stretch).withColumn("_copies", copies).where("_copies > 0")
             .withColumn("_lot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / COPIES))))
             .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(COPIES), F.col("_copies") - F.col("_lot") * COPIES)))))
    return plain.select(*rows.columns, name).unionByName(split.select(*rows.columns, name))
