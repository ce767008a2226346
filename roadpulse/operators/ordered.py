"""Order-dependent operators that stay parallel on hot series.

A series (one avenue's readings, or the whole topic in arrival order) can be
far too large for one task: a single avenue may carry a third of all rows.
These operators therefore partition every series by ``(key, bucket)``, where
``bucket`` is a coarse time slice, and compute each slice in its own task.
What a slice needs from before its start (the last ``k`` rows, or the last
observed value) is gathered into a small per-slice *carry* and joined only
onto the first rows of each slice.  The full data is shuffled once (all
branches share that shuffle); the carry holds at most ``k`` rows per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(seconds: Column, width_seconds: int) -> Column:
    """Coarse slice number of an epoch-seconds time."""
    return F.floor(seconds / F.lit(float(width_seconds))).cast("long")


def carry_before(df: DataFrame, key: list[str], bucket: str, order: list[str],
                 payload: list[str], k: int) -> DataFrame:
    """The last ``k`` rows of each series before every non-empty slice.

    Returns ``(key..., bucket, _carry)`` where ``_carry`` is an array of
    ``struct(order..., payload..., _rest)``, most recent first, holding up to
    ``k`` rows that precede the slice in ``order`` within the same key.  Those
    rows all lie in the ``k`` preceding non-empty slices, within each slice's
    last ``k`` rows, so only those tails are moved.

    Everything is derived in one chain from ``df``'s slice tails (no second
    pass over ``df``), and every column of ``df`` stays referenced (in
    ``_rest``), so the scan and shuffle under this branch are identical to the
    caller's and Spark reuses them instead of shuffling the data again.
    """
    rest = [c for c in df.columns if c not in (*key, bucket, *order, *payload)]
    w_desc = Window.partitionBy(*key, bucket).orderBy(*[F.col(c).desc() for c in order])
    tails = df.withColumn("_rn", F.row_number().over(w_desc)).filter(F.col("_rn") <= k)
    # Number the non-empty slices of each key; only tail rows are ranked here.
    w_seq = Window.partitionBy(*key).orderBy(bucket) if key else Window.orderBy(bucket)
    tails = tails.withColumn("_seq", F.dense_rank().over(w_seq))
    # Offset 0 marks the slice itself (it names the target slice); offsets
    # 1..k send the tail rows to the k following non-empty slices.
    spread = (tails.withColumn("_off", F.explode(F.sequence(F.lit(0), F.lit(k))))
                   .withColumn("_tseq", F.col("_seq") + F.col("_off")))
    item = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload],
                    F.struct(*[F.col(c) for c in rest]).alias("_rest"))
    moved = F.when(F.col("_off") > 0, item)
    return (spread.groupBy(*key, "_tseq")
                  .agg(F.max(F.when(F.col("_off") == 0, F.col(bucket))).alias(bucket),
                       F.slice(F.sort_array(F.collect_list(moved), asc=False), 1, k).alias("_carry"))
                  .filter(F.col(bucket).isNotNull())
                  .drop("_tseq"))


def series_lags(df: DataFrame, key: list[str], order: list[str], bucket: str,
                values: list[str], k: int) -> DataFrame:
    """Append ``<value>_lag_<i>`` for i in 1..k: the value ``i`` rows earlier in the series.

    Null where the series has no such row.  Rows are ordered by ``order``
    (which must be a total order within a key); ``bucket`` must be non-decreasing
    along ``order``.  Repartition ``df`` by ``(key, bucket)`` first: that one shuffle
    then feeds the windows and the slice tails, with as many tasks as the caller chose.
    """
    w = Window.partitionBy(*key, bucket).orderBy(*order)
    base = df.withColumns({"_rn": F.row_number().over(w),
                           **{f"{v}_lag_{i}": F.lag(v, i).over(w)
                              for v in values for i in range(1, k + 1)}})

    carry = carry_before(df, key, bucket, order, values, k)
    heads = base.filter(F.col("_rn") <= k).join(carry, [*key, bucket], "left")
    heads = heads.withColumns({
        f"{v}_lag_{i}": F.when(F.col("_rn") > i, F.col(f"{v}_lag_{i}")).otherwise(
            F.get(F.col("_carry"), F.lit(i) - F.col("_rn")).getField(v))
        for v in values for i in range(1, k + 1)}).drop("_carry")
    return base.filter(F.col("_rn") > k).unionByName(heads).drop("_rn")


def rolling_sums(df: DataFrame, key: list[str], order: list[str], bucket: str,
                 values: list[str], n: int) -> DataFrame:
    """Append ``<value>_sum`` over each row and the ``n - 1`` rows before it, and ``window_rows``.

    ``values`` are numeric columns with no nulls (use 0/1 indicators for
    counts).  Partitioned as in :func:`series_lags`.
    """
    k = n - 1
    # One shuffle by (key, slice) feeds the windows and the slice tails.
    df = df.repartition(*key, bucket)
    w = Window.partitionBy(*key, bucket).orderBy(*order)
    frame = w.rowsBetween(-k, Window.currentRow)
    base = df.withColumn("_rn", F.row_number().over(w))
    for v in values:
        base = base.withColumn(f"{v}_sum", F.sum(v).over(frame))
    base = base.withColumn("window_rows", F.least(F.col("_rn"), F.lit(n)).cast("int"))
    if k == 0:
        return base.drop("_rn")

    carry = carry_before(df, key, bucket, order, values, k)
    heads = base.filter(F.col("_rn") <= k).join(carry, [*key, bucket], "left")
    extra = F.slice(F.coalesce(F.col("_carry"), F.array()), F.lit(1), F.lit(n) - F.col("_rn"))
    heads = heads.withColumn("_extra", extra)
    for v in values:
        added = F.aggregate(F.col("_extra"), F.lit(0).cast(df.schema[v].dataType),
                            lambda acc, x: acc + x.getField(v))
        heads = heads.withColumn(f"{v}_sum", F.col(f"{v}_sum") + added)
    heads = (heads.withColumn("window_rows", (F.col("_rn") + F.size("_extra")).cast("int"))
                  .drop("_carry", "_extra"))
    return base.filter(F.col("_rn") > k).unionByName(heads).drop("_rn")


def last_value_before(probes: DataFrame, observations: DataFrame, key: list[str],
                      order: list[str], bucket: str, value: str, out: str) -> DataFrame:
    """As-of lookup: for each probe, the last observed ``value`` strictly before it.

    ``probes`` and ``observations`` share ``key``, ``order`` and ``bucket``
    columns; an observation with the same order values as a probe does not
    count (it is not strictly earlier).  Observation values must be non-null.
    Returns the probes with ``out`` appended (null if nothing was observed).
    Cost is one sort of probes plus observations per (key, bucket) slice;
    no pairs of rows are formed.
    """
    value_type = observations.schema[value].dataType
    probe_cols = probes.columns
    p = probes.withColumn("_kind", F.lit(0)).withColumn("_v", F.lit(None).cast(value_type))
    o = (observations.select(*key, *order, bucket, F.col(value).alias("_v"))
                     .withColumn("_kind", F.lit(1)))
    extra = [c for c in probe_cols if c not in o.columns]
    for c in extra:
        o = o.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    u = p.unionByName(o.select(*p.columns))
    w = (Window.partitionBy(*key, bucket).orderBy(*order, "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_last", F.last("_v", ignorenulls=True).over(w))

    per_bucket = (observations.groupBy(*key, bucket)
                              .agg(F.max_by(F.col(value), F.struct(*order)).alias("_bl")))
    groups = (probes.select(*key, bucket).distinct()
                    .join(per_bucket, [*key, bucket], "full"))
    wb = (Window.partitionBy(*key).orderBy(bucket) if key else Window.orderBy(bucket))
    carry = groups.withColumn(
        "_carry", F.last("_bl", ignorenulls=True).over(
            wb.rowsBetween(Window.unboundedPreceding, -1))).select(*key, bucket, "_carry")

    return (u.filter(F.col("_kind") == 0)
             .join(carry, [*key, bucket], "left")
             .withColumn(out, F.coalesce(F.col("_last"), F.col("_carry")))
             .select(*probe_cols, out))


def walk_slices(u: DataFrame, key: list[str], order: list[str], bucket: str, out: str) -> DataFrame:
    """Append ``out``: the first observation at or after each row within its slice (see :func:`walk_forward`)."""
    # Walk each slice backwards: the running last observation is the first at or after.
    w = (Window.partitionBy(*key, bucket)
               .orderBy(*[F.col(c).desc() for c in order], F.col("_kind").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return u.withColumn(out, F.last("_obs", ignorenulls=True).over(w))


def walk_forward(u: DataFrame, key: list[str], order: list[str], bucket: str,
                 out: str) -> DataFrame:
    """Forward as-of walk over probes and observations already in one DataFrame.

    ``u`` holds ``key``, ``order``, ``bucket``, ``_kind`` (1 probe, 0
    observation) and ``_obs`` (a struct, null on probes).  Returns the probe
    rows with ``out``: the first observation at or after each probe in
    ``order`` within its key.  ``u`` is shuffled once by (key, slice); the
    per-slice first observations that seed earlier slices are aggregated from
    that same shuffled data.
    """
    u = u.repartition(*key, bucket)
    walked = walk_slices(u, key, order, bucket, "_walk")

    # First observation of each slice (the count keeps every column referenced,
    # so this branch reads the same shuffled data as the walk above).
    first = F.min(F.when(F.col("_kind") == 0, F.struct(*[F.col(c) for c in order],
                                                        F.col("_obs").alias("_o"))))
    per_bucket = u.groupBy(*key, bucket).agg(
        first.getField("_o").alias("_bf"),
        F.count(F.struct(*[F.col(c) for c in u.columns])).alias("_rows"))
    wb = (Window.partitionBy(*key).orderBy(F.col(bucket).desc()) if key
          else Window.orderBy(F.col(bucket).desc()))
    carry = per_bucket.withColumn(
        "_carry", F.last("_bf", ignorenulls=True).over(
            wb.rowsBetween(Window.unboundedPreceding, -1))).select(*key, bucket, "_carry")

    return (walked.filter(F.col("_kind") == 1)
                  .join(carry, [*key, bucket], "left")
                  .withColumn(out, F.coalesce(F.col("_walk"), F.col("_carry")))
                  .drop("_walk", "_carry"))


def first_value_from(probes: DataFrame, observations: DataFrame, key: list[str],
                     order: list[str], bucket: str, payload: list[str], out: str) -> DataFrame:
    """Forward as-of lookup: for each probe, the first observation at or after it.

    Probes carry ``key``, ``order`` (the probe position) and ``bucket``;
    an observation whose order values equal the probe's counts.  Returns the
    probes with ``out``, a struct of the observation's ``order`` and
    ``payload`` columns (null when none follows).
    """
    probe_cols = probes.columns
    item = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    p = probes.withColumn("_kind", F.lit(1)).withColumn("_obs", F.lit(None).cast(
        observations.select(item.alias("x")).schema["x"].dataType))
    o = observations.select(*key, *order, bucket, item.alias("_obs")).withColumn("_kind", F.lit(0))
    for c in probe_cols:
        if c not in o.columns:
            o = o.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    u = p.unionByName(o.select(*p.columns))
    return walk_forward(u, key, order, bucket, out).select(*probe_cols, out)
