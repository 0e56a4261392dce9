"""Load exactly the years that were ingested again after their last load.

The run log tells which these are. They stay a table: the lake is joined to it, and Spark
prunes the lake's folders by the years found there when it runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.runlog import LAKE_TO_WAREHOUSE, ingests_and_loads
from podium.plans.load import conform_lake_rows, split_loadable
from podium.plans.refresh import Layout, log_runs
from podium.schemas import FLOW_RUNS, WAREHOUSE
from podium.session import materialize
from podium.sources.tables import read_typed, replace_partitions


def rows_of_years(lake: DataFrame, years: DataFrame) -> DataFrame:
    """The rows of a partitioned lake whose file year is in the ``year`` column of another table.

    Where ``years`` is a small table with a condition on it, only the folders of the years that fulfil it are read.
    """
    return lake.join(years.select(F.col("year").alias("_year")), F.col("source_year") == F.col("_year"), "left_semi")


def load_pending_years(spark: SparkSession, lake: DataFrame, layout: Layout) -> DataFrame:
    """Replace the pending years in the warehouse under ``layout`` and return it.

    A pending year without lake rows keeps what the warehouse has. Rows are quarantined
    as in a replacing load. The run is logged last, with the time it began: a stopped run
    is repeated whole, and a year that is ingested meanwhile is pending again.
    """
    started = datetime.now(timezone.utc)
    runs = read_typed(spark, layout.runs, FLOW_RUNS)
    years = materialize(ingests_and_loads(runs), "pending_years").where("last_load < last_ingest")
    pending = [r.year for r in years.select("year").collect()]
    if pending:
        rows = rows_of_years(lake, years)
        present = [r[0] for r in rows.select("source_year").distinct().collect()]
        good, bad = split_loadable(rows, check_year=True)
        replace_partitions(bad, layout.warehouse_quarantine, present, "source_year")
        replace_partitions(conform_lake_rows(good), layout.warehouse, present)
        log_runs(runs, layout.runs, [(LAKE_TO_WAREHOUSE, sorted(pending), "replace")], started)
    return read_typed(spark, layout.warehouse, WAREHOUSE)
