"""Outputs of the reading archive that are kept day by day.

The archive only grows, so most of its days never change again.  Each refresh
counts the rows of every day (a scan of the poll times alone), works on the days
whose count differs from the last one, late readings included, and writes them
as a new version.  Readers take each day from the newest finished version that
holds it: they see the old state until the new one is complete, and a refresh
that broke off leaves no trace.  Days are UTC dates of the poll time.

Two outputs are kept this way: the compacted archive, with few files per day,
and small summaries from which congestion over any range of days is answered.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import timefeatures as T
from roadpulse.functions.congestion import EMBOUTEILLAGE, classify_status, congestion_index, is_missing
from roadpulse.session import finished_versions, fresh_path, new_version
from roadpulse.sources import tables

DAY_PARTS = ["year", "month", "day"]
QUANTILE_K = 2000  # ranks are off by about 0.25 % of the readings
DISTINCT_LOG_K = 14  # distinct counts are off by about 0.8 %, and exact for a few hundred


def day_counts(rows: DataFrame) -> DataFrame:
    """Archived rows of every day, replayed copies included; those without a poll time have a null date."""
    return (rows.groupBy(T.calendar_date("timestamp").alias("reading_date"))
                .agg(F.count(F.lit(1)).alias("archived_rows")))


def current_days(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest row of every day below ``base``, with its version ``v``; None before the first refresh."""
    versions = finished_versions(spark, base)
    if not versions:
        return None
    rows = spark.read.option("basePath", base).parquet(*versions)
    return rows.groupBy("reading_date").agg(F.max_by(F.struct(*rows.columns), "v").alias("r")).select("r.*")


def changed_days(counts: DataFrame, known: DataFrame | None) -> DataFrame:
    """Days that are new or have gained rows since they were last written."""
    if known is None:
        return counts
    known = known.select(F.col("reading_date").alias("_date"), F.col("archived_rows").alias("_rows"))
    return counts.join(known, F.col("reading_date").eqNullSafe(F.col("_date"))
                       & (F.col("archived_rows") == F.col("_rows")), "left_anti")


def readings_of(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The readings of the given days, each once.

    The range of the days is passed on to the scan, which then skips all older files.
    """
    first, last, undated = days.agg(F.min(F.unix_date("reading_date")), F.max(F.unix_date("reading_date")),
                                    F.count_if(F.col("reading_date").isNull())).first()
    inside = F.col("timestamp").isNull() if undated else F.lit(False)
    if first is not None:
        # A poll time of NaN counts as the first day of 1970, but lies in no range.
        inside |= F.lit(True) if first <= 0 else ((F.col("timestamp") >= float(first * T.SECONDS_PER_DAY))
                                                  & (F.col("timestamp") < float((last + 1) * T.SECONDS_PER_DAY)))
    wanted = days.select(F.col("reading_date").alias("_date"))
    return (rows.where(inside).join(wanted, T.calendar_date("timestamp").eqNullSafe(F.col("_date")), "left_semi")
                .dropDuplicates(["reading_id"]))


# ------------------------------------------------------------ compacted archive

def compact_archive(rows: DataFrame, base: str) -> None:
    """Bring the compacted archive below ``base`` up to date with the archived ``rows``.

    A changed day is written again from all its rows, without replayed copies and
    otherwise unchanged.  Small days share a task and large ones are split, so a
    day has as many files as its size calls for.
    """
    spark = rows.sparkSession
    known = current_days(spark, f"{base}/days")
    changed = changed_days(day_counts(rows), known).persist(StorageLevel.MEMORY_AND_DISK)
    if known is None or not changed.isEmpty():
        readings = new_version(f"{base}/readings")
        (T.date_parts(readings_of(rows, changed)).hint("rebalance", *DAY_PARTS)
          .write.partitionBy(*DAY_PARTS).parquet(readings))
        written = (spark.read.schema(rows.schema).parquet(readings)
                        .groupBy(T.calendar_date("timestamp").alias("_date")).agg(F.count(F.lit(1)).alias("readings")))
        # The list of days comes last: only what it names is read.
        (changed.join(written, F.col("reading_date").eqNullSafe(F.col("_date")))
                .select("reading_date", "archived_rows", "readings")
                .write.parquet(f"{base}/days/{readings.rsplit('/', 1)[1]}"))
    changed.unpersist()


def read_compacted(spark: SparkSession, base: str) -> DataFrame:
    """The compacted archive: every reading once, with the partition columns year, month and day."""
    days = current_days(spark, f"{base}/days")
    part = lambda name, value: F.concat(F.lit(f"/{name}="), F.coalesce(value.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    date = F.col("reading_date")
    folder = F.concat(F.lit(f"{base}/readings/v="), "v", part("year", F.year(date)), part("month", F.month(date)),
                      part("day", F.dayofmonth(date)))
    folders = [] if days is None else [r.folder for r in days.select(folder.alias("folder")).collect()]  # one per day
    if not folders:
        raise FileNotFoundError(f"no readings below {base}")
    found = spark.read.option("basePath", f"{base}/readings").parquet(*folders).drop("v")
    return found.withColumns({name: F.col(name).cast("int") for name in DAY_PARTS})


def archive_compaction(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Compact the archive; per day, its archived rows and the readings left without copies.

    ``base`` names a compacted archive to bring up to date; without it a new one is made.
    """
    base = base or fresh_path(spark, "archive", "compacted")
    compact_archive(tables.read_table(spark, root, "speed_history"), base)
    return current_days(spark, f"{base}/days").select("reading_date", "archived_rows", "readings")


# ------------------------------------------------------------ summaries of days

def summarise(readings: DataFrame) -> DataFrame:
    """One row per day: exact count, quantile sketch of the index, and sketch of the distinct jammed avenues."""
    scored = readings.withColumn("congestion_index", congestion_index())
    index = F.when(~is_missing("congestion_index"), F.col("congestion_index"))
    # The sketch passes over empty texts, so every avenue gets a letter in front.
    jammed = F.when(classify_status("congestion_index") == EMBOUTEILLAGE, F.concat(F.lit("a"), F.col("avenue")))
    return (scored.groupBy(T.calendar_date("timestamp").alias("reading_date"))
                  .agg(F.count(F.lit(1)).alias("readings"), F.count(index).alias("indexes"),
                       F.kll_sketch_agg_double(index, QUANTILE_K).alias("index_sketch"),
                       F.hll_sketch_agg(jammed, DISTINCT_LOG_K).alias("jam_sketch")))


def refresh_summaries(rows: DataFrame, base: str) -> None:
    """Renew the summaries below ``base`` of those days that have gained rows."""
    known = current_days(rows.sparkSession, base)
    counts = day_counts(rows.where(F.col("timestamp").isNotNull()))
    changed = changed_days(counts, known).persist(StorageLevel.MEMORY_AND_DISK)
    if known is None or not changed.isEmpty():
        summarise(readings_of(rows, changed)).join(changed, "reading_date").write.parquet(new_version(base))
    changed.unpersist()


def calendar_months(days: DataFrame) -> DataFrame:
    """Every month with readings, from its first to its last day."""
    first = F.trunc("reading_date", "month")
    return days.select(first.alias("from_date"), F.last_day("reading_date").alias("to_date")).distinct()


def congestion_of(ranges: DataFrame, days: DataFrame) -> DataFrame:
    """Congestion over each range of days (from_date, to_date, both included) from the summaries alone.

    Ranges may overlap; those without readings are left out.  p50 and p85 are null
    where no reading has an index.
    """
    first, last = days.agg(F.min("reading_date"), F.max("reading_date")).first()
    begin, end = F.greatest("from_date", F.lit(first).cast("date")), F.least("to_date", F.lit(last).cast("date"))
    each = (ranges.select("from_date", "to_date").distinct().where(begin <= end)
                  .withColumn("reading_date", F.explode(F.sequence(begin, end))))
    quantile = lambda q: F.when(F.col("indexes") > 0, F.kll_sketch_get_quantile_double("index_sketch", F.lit(q)))
    return (each.join(days, "reading_date").groupBy("from_date", "to_date")
                .agg(F.sum("readings").alias("readings"), F.sum("indexes").alias("indexes"),
                     F.kll_merge_agg_double("index_sketch", QUANTILE_K).alias("index_sketch"),
                     F.hll_sketch_estimate(F.hll_union_agg("jam_sketch")).alias("jammed_avenues"))
                .select("from_date", "to_date", "readings", quantile(0.5).alias("p50"), quantile(0.85).alias("p85"),
                        "jammed_avenues"))


def period_congestion(spark: SparkSession, root: str, ranges: DataFrame | None = None, base: str | None = None) -> DataFrame:
    """Congestion and jammed avenues over ranges of days; every calendar month by default.

    ``base`` names stored summaries to bring up to date; without it new ones are made.
    """
    base = base or fresh_path(spark, "archive", "day-summaries")
    columns = ["reading_id", "avenue", "timestamp", "current_speed", "free_flow_speed"]
    refresh_summaries(tables.read_table(spark, root, "speed_history", columns), base)
    days = current_days(spark, base)
    return congestion_of(calendar_months(days) if ranges is None else ranges, days)
