"""Latest values of a changing neighbourhood, as known before each reading.

For a reading of avenue ``A`` at position ``p`` (in ``(timestamp,
reading_id)`` order), the neighbourhood value is a sum, over the members
``m`` of ``reach(A)``, of ``m``'s latest value strictly before ``p``.

Readings are cut into time slices, and every slice is worked on as a whole in
one task, so a reading is sent once, however many avenues have it in their
reach.  A slice starts from each avenue's latest value of the slices before it;
those states hold one row per avenue and slice.  Within a slice the latest value
of a member is looked up in its own sorted positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.session import work_root

ORDER = ["timestamp", "reading_id"]
LOOKUPS = 1 << 20  # latest values that are looked up at once


def even_slices(df: DataFrame, times: DataFrame, slices: int, out: str) -> DataFrame:
    """Append the time slice ``out``; slices are cut so that each holds about as many ``times`` as any other.

    ``times`` has one numeric column, named as the column of ``df`` that is cut.
    """
    [time] = times.columns
    shares = [k / slices for k in range(1, slices)]
    cuts = times.select(F.col(time).cast("double")).approxQuantile(time, shares, 0.1 / slices) if shares else []
    cuts = sorted({c for c in cuts if np.isfinite(c)})
    if not cuts:
        return df.withColumn(out, F.lit(0.0))
    cut = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="_time", outputCol=out, handleInvalid="keep")
    return cut.transform(df.withColumn("_time", F.col(time).cast("double"))).drop("_time")


def slice_states(readings: DataFrame, reach: DataFrame, bucket: str, order=ORDER) -> DataFrame:
    """What each time slice must know of every avenue that was read: one row per avenue and slice.

    Avenues are numbered from 0.  ``_latest`` is the avenue's last value before the
    slice (null if it has none), ``_members`` and ``_hops`` its reach, given only
    where the slice has readings of the avenue.  An avenue without a reach has itself.
    """
    work_root(readings.sparkSession)
    last = (readings.groupBy("avenue", bucket)
                    .agg(F.max_by("congestion_index", F.struct(*order)).alias("_value")).checkpoint())
    # One row per avenue: this window runs over the list of avenues only.
    numbers = (last.select("avenue").distinct()
                   .withColumn("_number", F.row_number().over(Window.orderBy("avenue")) - 1).checkpoint())
    members = (reach.join(numbers.select(F.col("avenue").alias("member"), F.col("_number").alias("_m")), "member")
                    .groupBy("avenue").agg(F.collect_list(F.struct("_m", "hop")).alias("_reach")))
    known = numbers.join(members, "avenue", "left").select(
        "avenue", "_number", F.coalesce(F.col("_reach._m"), F.array("_number")).alias("_members"),
        F.coalesce(F.col("_reach.hop"), F.array(F.lit(0))).alias("_hops"))
    before = Window.partitionBy("avenue").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    states = (numbers.select("avenue").crossJoin(last.select(bucket).distinct()).join(last, ["avenue", bucket], "left")
                     .select("avenue", bucket, F.col("_value").isNotNull().alias("_read"),
                             F.last("_value", ignorenulls=True).over(before).alias("_latest")))
    # Renamed, as the readings that meet these rows may hold the very same columns.
    return states.join(known, "avenue").select(
        F.col("avenue").alias("_avenue"), F.col(bucket).alias("_of"), "_number", "_latest",
        *[F.when(F.col("_read"), F.col(c)).alias(c) for c in ("_members", "_hops")])


def _earlier(rows: pa.Table, order: list[str]) -> np.ndarray:
    """How many of the sorted rows come strictly before each one."""
    new = np.ones(len(rows), bool)
    if len(rows) > 1:
        new[1:] = False
        for name in order:
            column = rows[name].combine_chunks()
            new[1:] |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
    return np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))


def _ten_decimals(x: np.ndarray) -> np.ndarray:
    return np.where(np.abs(x) < 1e5, np.round(x, 10), x)


def _steady(sums: np.ndarray) -> np.ndarray:
    """Sums of such values to nine decimals, halves away from zero: the order of adding up leaves no trace."""
    nine = np.copysign(np.floor(np.rint(np.abs(sums) * 1e10) / 10 + 0.5) / 1e9, sums)
    return np.where(np.abs(sums) < 1e5, nine, sums)


def _add_up(rows: pa.Table, states: pa.Table, order: list[str], hops: tuple, probe: str | None):
    """The rows of one slice that want a result, and the sum and number of latest values by hop for each."""
    rows = rows.sort_by([(name, "ascending") for name in order])
    states = states.sort_by("_number")
    n, width = len(rows), len(rows) + 1
    avenue = pc.index_in(rows["avenue"], states["_avenue"].combine_chunks()).to_numpy().astype(np.int64)
    earlier = _earlier(rows, order)

    # Every avenue's values in order, led by its state; places are numbered through all avenues.
    place = np.concatenate([np.arange(len(states)) * width, avenue * width + np.arange(1, width)])
    value = np.concatenate([states["_latest"].to_numpy(), rows["congestion_index"].to_numpy()]).astype(float)
    there = np.concatenate([states["_latest"].is_valid().to_numpy(), np.ones(n, bool)])
    by_place = np.argsort(place)
    place, value, there = place[by_place], _ten_decimals(np.where(there, value, 0.0))[by_place], there[by_place]

    sizes = pc.fill_null(pc.list_value_length(states["_members"]), 0).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    member, hop = (pc.list_flatten(states[c]).to_numpy().astype(np.int64) for c in ("_members", "_hops"))

    wanted = np.flatnonzero(rows[probe].to_numpy()) if probe else np.arange(n)
    wanted = wanted[np.argsort(avenue[wanted], kind="stable")]
    sums, seen = np.zeros((max(hops) + 1, len(wanted))), np.zeros((max(hops) + 1, len(wanted)), np.int64)
    firsts = np.flatnonzero(np.diff(avenue[wanted], prepend=-1))
    for a, end in zip(firsts.tolist(), [*firsts[1:].tolist(), len(wanted)]):
        reach = slice(starts[avenue[wanted[a]]], starts[avenue[wanted[a]]] + sizes[avenue[wanted[a]]])
        near = np.argsort(member[reach])  # lookups in ascending order are much faster
        base, level = member[reach][near, None] * width, hop[reach][near]
        while a < end:
            b = min(end, a + max(1, LOOKUPS // len(near)))
            found = np.searchsorted(place, (base + earlier[wanted[a:b]]).ravel(), "right") - 1
            values, known = value[found].reshape(len(near), -1), there[found].reshape(len(near), -1)
            for h in hops:
                sums[h, a:b], seen[h, a:b] = values[level == h].sum(axis=0), known[level == h].sum(axis=0)
            a = b
    return rows.take(pa.array(wanted)), _steady(sums), seen


def reach_sums(readings: DataFrame, reach: DataFrame, bucket: str, hops=(0, 1, 2), order=ORDER,
               key: str = "reading_id", probe: str | None = None, keep=(), tasks: int | None = None) -> DataFrame:
    """Per reading: sum and count of the latest values of its reach, by hop.

    ``readings``: the id column ``key``, avenue, the ``order`` columns (a total
    order), congestion_index (never null) and ``bucket``, a time slice that doesn't
    decrease along ``order`` and is small enough for one task (see
    :func:`even_slices`).  ``reach``: (avenue, member, hop).  Returns ``key``, avenue,
    the order columns, those to ``keep`` and ``sum_<h>``, ``seen_<h>`` for each hop
    ``h``: the sum of the members' latest values strictly before the reading, and
    how many members have one.

    ``probe``, when given, names a boolean column: only those readings get a
    result, the others only count as observations (for example a carried-in
    state).  ``tasks`` is how many tasks share the slices; Spark chooses if it is not given.
    """
    order, hops = list(order), tuple(hops)
    states = slice_states(readings, reach, bucket, order)
    names = list(dict.fromkeys([key, "avenue", *keep, *order]))
    rows = readings.select(*dict.fromkeys([*names, "congestion_index", bucket, *([probe] if probe else [])]))
    if tasks:
        rows = rows.repartition(tasks, bucket)
    schema = T.StructType([*(T.StructField(c, rows.schema[c].dataType) for c in names),
                           *(T.StructField(f"{what}_{h}", kind) for h in hops
                             for what, kind in (("sum", T.DoubleType()), ("seen", T.LongType())))])

    def add_up(rows: pa.Table, states: pa.Table) -> pa.Table:
        found, sums, seen = _add_up(rows, states, order, hops, probe)
        out = found.select(names)
        for h in hops:
            out = out.append_column(f"sum_{h}", pa.array(sums[h])).append_column(f"seen_{h}", pa.array(seen[h]))
        return out

    return rows.groupBy(bucket).cogroup(states.groupBy("_of")).applyInArrow(add_up, schema)


def mean_latest() -> Column:
    """Mean of the latest values of the two-hop reach, from the columns of :func:`reach_sums`; the avenue itself counts as 0 until it was seen."""
    total = F.col("sum_0") + F.col("sum_1") + F.col("sum_2")
    seen = F.col("seen_0") + F.col("seen_1") + F.col("seen_2")
    return total / (seen + F.when(F.col("seen_0") == 0, F.lit(1)).otherwise(F.lit(0)))
