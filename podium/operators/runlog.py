"""Questions over the run log of the loading flows and the file arrivals.

The run log has one row per started run with the list of years it covered.
Lists are exploded to (run, year) rows and aggregated per year; "latest run"
questions use ``max_by`` on a (started_at, run_id) ordering key instead of a
window, so they stay plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.quantiles import exact_quantile

SOURCE_TO_LAKE = "source_to_lake"
LAKE_TO_WAREHOUSE = "lake_to_warehouse"
BUILD_SERVING = "build_serving"
COMPLETED = "COMPLETED"


def _run_years(runs: DataFrame, flow: str, completed: bool | None) -> DataFrame:
    """One row per (run, listed year occurrence) of a flow."""
    df = runs.where(F.col("flow") == flow)
    if completed is True:
        df = df.where(F.col("state") == COMPLETED)
    elif completed is False:
        df = df.where(F.col("state") != COMPLETED)
    return df.select("run_id", "mode", "state", "attempts", "started_at", F.explode("years").alias("year"))


def ingests_and_loads(runs: DataFrame) -> DataFrame:
    """(year, last_ingest, last_load): when the last completed run of each kind began, for every ingested year.

    A year is pending where ``last_load < last_ingest``. One that was never loaded has the
    start of 1900 for its last load.
    """
    last = lambda flow, name: _run_years(runs, flow, True).groupBy("year").agg(F.max("started_at").alias(name))
    both = last(SOURCE_TO_LAKE, "last_ingest").join(last(LAKE_TO_WAREHOUSE, "last_load"), "year", "left")
    return both.withColumn("last_load", F.coalesce("last_load", F.lit("1900-01-01").cast("timestamp")))


def double_loaded_years(runs: DataFrame) -> DataFrame:
    """Years the completed warehouse loads left with more than one copy.

    Replaying the loads in (started_at, run_id) order: a replace run sets a
    year's copies to 1 and an append run adds one copy per listing.
    """
    occ = _run_years(runs, LAKE_TO_WAREHOUSE, True).withColumn("at", F.struct("started_at", "run_id"))
    last_replace = occ.where(F.col("mode") == "replace").groupBy("year").agg(F.max("at").alias("last_replace"))
    joined = occ.join(last_replace, "year", "left")
    after = F.col("last_replace").isNull() | (F.col("at") > F.col("last_replace"))
    per_year = joined.groupBy("year").agg(
        F.count_if((F.col("mode") == "append") & after).alias("appends"),
        F.max("last_replace").isNotNull().alias("replaced"),
        F.max_by("run_id", "at").alias("last_run_id"),
    )
    copies = F.col("appends") + F.when(F.col("replaced"), F.lit(1)).otherwise(F.lit(0))
    return (
        per_year.withColumn("copies", copies.cast("bigint"))
        .where(F.col("copies") > 1)
        .select("year", "copies", "appends", "last_run_id")
    )


DOUBLE_LOADED_YEARS_SQL = """
WITH occ AS (SELECT run_id, mode, started_at, unnest(years) AS year FROM flow_runs
             WHERE flow = 'lake_to_warehouse' AND state = 'COMPLETED'),
lr AS (SELECT year, max((started_at, run_id)) AS last_replace FROM occ WHERE mode = 'replace' GROUP BY year),
agg AS (SELECT o.year,
          count(*) FILTER (WHERE o.mode = 'append' AND (lr.last_replace IS NULL OR (o.started_at, o.run_id) > lr.last_replace)) AS appends,
          max(lr.last_replace) IS NOT NULL AS replaced,
          arg_max(o.run_id, (o.started_at, o.run_id)) AS last_run_id
        FROM occ o LEFT JOIN lr ON lr.year = o.year GROUP BY o.year)
SELECT year, (appends + CASE WHEN replaced THEN 1 ELSE 0 END)::BIGINT AS copies, appends::BIGINT AS appends, last_run_id
FROM agg WHERE appends + CASE WHEN replaced THEN 1 ELSE 0 END > 1
"""


def latest_completed_load_by_year(runs: DataFrame) -> DataFrame:
    """The last completed warehouse load of each year, its mode and start."""
    occ = _run_years(runs, LAKE_TO_WAREHOUSE, True)
    latest = F.max_by(F.struct("run_id", "mode", "started_at"), F.struct("started_at", "run_id"))
    return occ.groupBy("year").agg(latest.alias("r")).select("year", "r.run_id", "r.mode", "r.started_at")


LATEST_COMPLETED_LOAD_BY_YEAR_SQL = """
SELECT year, arg_max(run_id, (started_at, run_id)) AS run_id, arg_max(mode, (started_at, run_id)) AS mode,
       max(started_at) AS started_at
FROM (SELECT run_id, mode, started_at, unnest(years) AS year FROM flow_runs
      WHERE flow = 'lake_to_warehouse' AND state = 'COMPLETED')
GROUP BY year
"""


def years_never_loaded(runs: DataFrame, lo: int = 1999, hi: int = 2021) -> DataFrame:
    """Years in ``[lo, hi]`` no completed warehouse load covered, with attempts."""
    spark = runs.sparkSession
    wanted = spark.range(lo, hi + 1).select(F.col("id").alias("year"))
    done = _run_years(runs, LAKE_TO_WAREHOUSE, True).select("year")
    tried = (
        _run_years(runs, LAKE_TO_WAREHOUSE, False)
        .select("run_id", "year", "attempts")
        .dropDuplicates(["run_id", "year"])
        .groupBy("year")
        .agg(F.sum("attempts").cast("bigint").alias("attempts"))
    )
    return (
        wanted.join(done, "year", "left_anti")
        .join(tried, "year", "left")
        .select(
            "year",
            F.col("attempts").isNotNull().alias("attempted"),
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        )
    )


YEARS_NEVER_LOADED_SQL = """
WITH occ AS (SELECT DISTINCT run_id, state, attempts, unnest(years) AS year FROM flow_runs WHERE flow = 'lake_to_warehouse')
SELECT y.year, count(o.run_id) > 0 AS attempted, coalesce(sum(o.attempts), 0)::BIGINT AS attempts
FROM (SELECT range::BIGINT AS year FROM range(1999, 2022)) y
LEFT JOIN occ o ON o.year = y.year AND o.state <> 'COMPLETED'
WHERE y.year NOT IN (SELECT year FROM occ WHERE state = 'COMPLETED')
GROUP BY y.year
"""


def run_duration_by_flow(runs: DataFrame) -> DataFrame:
    """Runs, timed runs, exact median and maximum duration, retries per flow and state.

    Durations are almost all distinct, so the median uses ``exact_quantile``,
    which never gathers a group's durations in one task.
    """
    timed = runs.withColumn("seconds", (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6))
    totals = timed.groupBy("flow", "state").agg(
        F.count("*").alias("runs"),
        F.count("ended_at").alias("timed"),
        F.max("seconds").alias("max_seconds"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
    )
    medians = exact_quantile(timed, ["flow", "state"], "seconds", 0.5, "median_seconds")
    return totals.join(medians, ["flow", "state"], "left").select(
        "flow", "state", "runs", "timed", "median_seconds", "max_seconds", "retried"
    )


RUN_DURATION_BY_FLOW_SQL = """
SELECT flow, state, count(*)::BIGINT AS runs, count(ended_at)::BIGINT AS timed,
       quantile_cont((epoch_us(ended_at) - epoch_us(started_at)) / 1e6, 0.5) AS median_seconds,
       max((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS max_seconds,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried
FROM flow_runs GROUP BY flow, state
"""


def failed_runs_by_flow_and_month(runs: DataFrame) -> DataFrame:
    """Runs, failures, retries and failure rate per flow and UTC month of start."""
    tz = runs.sparkSession.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp("started_at", tz), "yyyy-MM")
    return (
        runs.groupBy("flow", month.alias("month"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("state") != COMPLETED).alias("failed"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("runs"))
    )


FAILED_RUNS_BY_FLOW_AND_MONTH_SQL = """
SELECT flow, strftime(timezone('UTC', started_at), '%Y-%m') AS month, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE state <> 'COMPLETED')::BIGINT AS failed, count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried,
       count(*) FILTER (WHERE state <> 'COMPLETED') / count(*) AS failure_rate
FROM flow_runs GROUP BY ALL
"""


def file_arrivals_by_year(source_files: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Files, first and last arrival and records carried, per file year."""
    records = source_rows.groupBy("file_id").agg(F.count("*").alias("records"))
    return (
        source_files.join(records, "file_id", "left")
        .groupBy("source_year")
        .agg(
            F.count("*").alias("files"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
            F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        )
    )


FILE_ARRIVALS_BY_YEAR_SQL = """
SELECT f.source_year, count(*)::BIGINT AS files, min(published_at) AS first_published,
       max(published_at) AS last_published, coalesce(sum(r.n), 0)::BIGINT AS records
FROM source_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM source_rows GROUP BY file_id) r USING (file_id)
GROUP BY f.source_year
"""


def stale_years_to_reingest(source_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Years with a file published after the last completed ingest covering them began."""
    ingests = (
        _run_years(runs, SOURCE_TO_LAKE, True)
        .groupBy(F.col("year").alias("source_year"))
        .agg(F.max("started_at").alias("last_ingest"))
    )
    late = F.col("last_ingest").isNull() | (F.col("published_at") > F.col("last_ingest"))
    return (
        source_files.join(ingests, "source_year", "left")
        .groupBy("source_year")
        .agg(
            F.max("published_at").alias("last_published"),
            F.max("last_ingest").alias("last_ingest"),
            F.count_if(late).alias("late_files"),
        )
        .where(F.col("last_ingest").isNull() | (F.col("last_published") > F.col("last_ingest")))
    )


STALE_YEARS_TO_REINGEST_SQL = """
WITH i AS (SELECT year AS source_year, max(started_at) AS last_ingest
           FROM (SELECT started_at, unnest(years) AS year FROM flow_runs
                 WHERE flow = 'source_to_lake' AND state = 'COMPLETED') GROUP BY year)
SELECT f.source_year, max(f.published_at) AS last_published, max(i.last_ingest) AS last_ingest,
       count(*) FILTER (WHERE i.last_ingest IS NULL OR f.published_at > i.last_ingest)::BIGINT AS late_files
FROM source_files f LEFT JOIN i USING (source_year)
GROUP BY f.source_year
HAVING max(i.last_ingest) IS NULL OR max(f.published_at) > max(i.last_ingest)
"""


def year_load_status(source_files: DataFrame, lake: DataFrame, warehouse: DataFrame, runs: DataFrame) -> DataFrame:
    """One line per year on how far its data got: files, lake rows, warehouse rows,
    last completed ingest and load, and a status.

    Status, first that applies: ``not ingested`` (files but no completed
    ingest covers the year), ``stale`` (a file published after the last
    ingest began), ``not loaded`` (lake rows but no warehouse rows),
    ``excess`` (more warehouse than lake rows: repeated appends), else ``ok``.
    Lake and warehouse rows are counted by their own year, so stray rows match.
    Every input is reduced to one row per year before the joins.
    """
    files = source_files.groupBy(F.col("source_year").alias("year")).agg(
        F.count("*").alias("files"), F.max("published_at").alias("last_published")
    )
    lake_rows = lake.groupBy("year").agg(F.count("*").alias("lake_rows"))
    wh_rows = warehouse.where(F.col("year").isNotNull()).groupBy("year").agg(F.count("*").alias("warehouse_rows"))
    ingests = _run_years(runs, SOURCE_TO_LAKE, True).groupBy("year").agg(F.max("started_at").alias("last_ingest"))
    loads = _run_years(runs, LAKE_TO_WAREHOUSE, True).groupBy("year").agg(F.max("started_at").alias("last_load"))
    joined = (
        files.join(lake_rows, "year", "full")
        .join(wh_rows, "year", "full")
        .join(ingests, "year", "left")
        .join(loads, "year", "left")
        .where(F.col("year").isNotNull())
        .fillna(0, ["files", "lake_rows", "warehouse_rows"])
    )
    status = (
        F.when((F.col("files") > 0) & F.col("last_ingest").isNull(), F.lit("not ingested"))
        .when(F.col("last_published") > F.col("last_ingest"), F.lit("stale"))
        .when((F.col("lake_rows") > 0) & (F.col("warehouse_rows") == 0), F.lit("not loaded"))
        .when(F.col("warehouse_rows") > F.col("lake_rows"), F.lit("excess"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "year", "files", "lake_rows", "warehouse_rows", "last_ingest", "last_load", status.alias("status")
    )
