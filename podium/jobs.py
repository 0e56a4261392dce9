"""Ready-to-run reports and jobs over a folder of standings tables.

Each function takes a session and a folder holding the Parquet tables
``source_files``, ``source_rows``, ``lake_rows``, ``warehouse_rows``,
``flow_runs``, ``report_periods`` and ``csv_files`` (as ``<name>.parquet``), and returns a
DataFrame. Reports only read. Jobs that write (the serving rebuilds, the
loads, the refresh) write into a fresh run folder under the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
Only the columns a report needs are read, so scans stay narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import (
    approx,
    cube,
    headers,
    history,
    labels,
    names,
    periods,
    profile,
    quality,
    rating,
    reports,
    rowdiff,
    runlog,
    serving,
    summaries,
    wordlinks,
)
from podium.plans import bucketed, extras, ingest, load, pending, publish, refresh, spelling, undeclared, upkeep
from podium.plans import serving as serving_plan
from podium.plans.load import conform_lake_rows
from podium.session import materialize, new_run_dir
from podium.sources.tables import append_table, overwrite_table, read_table, read_typed, write_lake

W = "warehouse_rows"
L = "lake_rows"


def _wh(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, W, list(cols) or None)


def _lake(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, L, list(cols) or None)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_rows")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_runs")


# ---- serving tables and dashboard views -------------------------------------

def build_hosts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hosts table: distinct (year, city) pairs of the warehouse."""
    return serving_plan.build_table(_wh(spark, data_dir), "hosts", new_run_dir(spark, "hosts"))


def build_countries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the countries table: (year, country) of every warehouse row."""
    return serving_plan.build_table(_wh(spark, data_dir), "countries", new_run_dir(spark, "countries"))


def build_teams_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the teams table: warehouse rows per year."""
    return serving_plan.build_table(_wh(spark, data_dir), "teams", new_run_dir(spark, "teams"))


def build_languages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the languages table: (year, language) of every warehouse row."""
    return serving_plan.build_table(_wh(spark, data_dir), "languages", new_run_dir(spark, "languages"))


def build_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_plan.build_serving_tables(_wh(spark, data_dir), new_run_dir(spark, "serving"))


def teams_by_country(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return reports.teams_by_country(serving.countries_dimension(_wh(spark, data_dir, "year", "country")), lo, hi)


def top_countries_in_range(spark: SparkSession, data_dir: str, lo: int = 1999, hi: int = 2021, k: int = 10) -> DataFrame:
    return reports.top_countries_in_range(serving.countries_dimension(_wh(spark, data_dir, "year", "country")), lo, hi, k)


def language_share(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return reports.language_share(serving.languages_dimension(_wh(spark, data_dir, "year", "language")), lo, hi)


def editions_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.editions_by_city(serving.hosts_dimension(_wh(spark, data_dir, "year", "city")))


def teams_over_time(spark: SparkSession, data_dir: str, lo: int = 1999, hi: int = 2021) -> DataFrame:
    wh = reports.in_year_range(_wh(spark, data_dir, "year"), lo, hi)
    return reports.teams_over_time(serving.teams_dimension(wh), lo, hi)


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compare_periods(_wh(spark, data_dir, "year"), read_table(spark, data_dir, "report_periods"))


def medals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medals_by_period(
        _wh(spark, data_dir, "year", "country", "gold", "silver", "bronze"), read_table(spark, data_dir, "report_periods")
    )


# ---- standings reports ------------------------------------------------------

def medal_table_by_country(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return reports.medal_table_by_country(
        _wh(spark, data_dir, "year", "country", "gold", "silver", "bronze", "honorable"), lo, hi
    )


def gold_medal_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gold_medal_countries(_wh(spark, data_dir, "year", "country", "gold"))


def medal_table_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medal_table_by_university(_wh(spark, data_dir, "university", "gold", "silver", "bronze"))


def score_distribution_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_distribution_by_year(_wh(spark, data_dir, "year", "score"))


def penalty_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.penalty_stats_by_year(_wh(spark, data_dir, "year", "penalty"))


def first_appearance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.first_appearance_by_country(_wh(spark, data_dir, "year", "country"))


def new_countries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.new_countries_by_year(_wh(spark, data_dir, "year", "country"))


def country_participation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.country_participation_streaks(_wh(spark, data_dir, "year", "country"))


def university_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.university_appearances(_wh(spark, data_dir, "year", "university"))


def top_universities_by_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_universities_by_year(_wh(spark, data_dir, "year", "university"), k)


def champions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.champions_by_year(_lake(spark, data_dir, "year", "rank", "university"))


def language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_share_by_year(_wh(spark, data_dir, "year", "language"))


def language_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_counts_pivot(_wh(spark, data_dir, "year", "language"))


def editions_by_host_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.editions_by_host_country(_wh(spark, data_dir, "year", "host"))


def country_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_share_by_year(_wh(spark, data_dir, "year", "country"))


def teams_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.teams_growth_by_year(_wh(spark, data_dir, "year"))


def host_country_entries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_country_entries_by_year(_wh(spark, data_dir, "year", "host", "country"))


def universities_per_country_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.universities_per_country_by_year(_wh(spark, data_dir, "year", "country", "university"))


def score_penalty_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_penalty_correlation_by_year(_wh(spark, data_dir, "year", "score", "penalty"))


def medal_cutoffs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medal_cutoffs_by_year(_wh(spark, data_dir, "year", "gold", "silver", "bronze", "score"))


def cumulative_entries_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.cumulative_entries_by_country(_wh(spark, data_dir, "year", "country"))


def returning_contestants_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.returning_contestants_by_year(_lake(spark, data_dir, "year", *history.CONTESTANTS, "score"))


def rolling_teams_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_teams_average(_wh(spark, data_dir, "year"))


def bucket_years_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bucket_years_by_range(_wh(spark, data_dir, "year"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.dashboard_cube(_wh(spark, data_dir, "year", "country", "language", "city"))


def find_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steady periods of every country, as many as there are report periods."""
    return periods.find_periods(_wh(spark, data_dir, "year", "country"), read_table(spark, data_dir, "report_periods").count())


# ---- quality ----------------------------------------------------------------

def deduplicate_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.deduplicate_warehouse_rows(_wh(spark, data_dir))


def repeated_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rows_by_year(_wh(spark, data_dir))


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile_by_year(_wh(spark, data_dir, "year", *quality.NULL_PROFILE_COLUMNS))


def check_medal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_medal_flags(_wh(spark, data_dir, "year", "gold", "silver", "bronze", "honorable"))


def detect_stray_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.detect_stray_year_rows(_lake(spark, data_dir, "source_year", "year"))


def duplicate_team_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_team_keys(_lake(spark, data_dir, "year", "team", "university"))


def lake_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lake_year_summary(_lake(spark, data_dir, "source_year", "year", "team"))


def parse_edition_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_edition_dates(_lake(spark, data_dir, "date"))


def reconcile_lake_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_lake_and_warehouse(_lake(spark, data_dir, "year"), _wh(spark, data_dir, "year"))


def conform_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conform_penalty(read_table(spark, data_dir, "source_rows", ["penalty"]))


def repeated_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_source_records(_rows(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_bad_records(_files(spark, data_dir), _rows(spark, data_dir))


def quarantine_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary_by_year(_files(spark, data_dir), _rows(spark, data_dir))


def check_score_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_score_percentage(_files(spark, data_dir), _rows(spark, data_dir))


def check_rank_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rank_order(_files(spark, data_dir), _rows(spark, data_dir))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.check_file_headers(_files(spark, data_dir))


def header_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.header_variants_report(_files(spark, data_dir))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_source_columns(_files(spark, data_dir), _rows(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.infer_column_types(_files(spark, data_dir), _rows(spark, data_dir))


def assign_language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.assign_language_labels(_lake(spark, data_dir, "year", "team"))


# ---- run log ----------------------------------------------------------------

def double_loaded_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.double_loaded_years(_runs(spark, data_dir))


def latest_completed_load_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.latest_completed_load_by_year(_runs(spark, data_dir))


def years_never_loaded(spark: SparkSession, data_dir: str, lo: int = 1999, hi: int = 2021) -> DataFrame:
    return runlog.years_never_loaded(_runs(spark, data_dir), lo, hi)


def run_duration_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_duration_by_flow(_runs(spark, data_dir))


def failed_runs_by_flow_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.failed_runs_by_flow_and_month(_runs(spark, data_dir))


def file_arrivals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.file_arrivals_by_year(_files(spark, data_dir), read_table(spark, data_dir, "source_rows", ["file_id"]))


def year_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.year_load_status(
        _files(spark, data_dir), _lake(spark, data_dir, "year"), _wh(spark, data_dir, "year"),
        _runs(spark, data_dir),
    )


def stale_years_to_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.stale_years_to_reingest(_files(spark, data_dir), _runs(spark, data_dir))


# ---- estimates, names, rating -----------------------------------------------

def approx_distinct_universities_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_universities_by_year(_wh(spark, data_dir, "year", "university"))


def approx_penalty_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_penalty_quantiles_by_year(_wh(spark, data_dir, "year", "penalty"))


def approx_top_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_universities(_wh(spark, data_dir, "university"))


def approx_distinct_teams_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_teams_by_country(_lake(spark, data_dir, "country", "team"))


def normalize_university_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.normalize_university_names(_wh(spark, data_dir, "university"))


def normalize_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.normalize_country_names(_wh(spark, data_dir, "country"))


def university_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.university_name_clusters(_wh(spark, data_dir, "university"))


def link_universities_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordlinks.link_universities_by_tokens(_wh(spark, data_dir, "university"))


def approx_overlap_of_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    yearly = materialize(summaries.summarise_years(_wh(spark, data_dir, "year", "university", "penalty")), "summaries")
    return summaries.overlap_of_periods(yearly, read_table(spark, data_dir, "report_periods"))


def university_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating.university_strength_rating(_lake(spark, data_dir, "year", "university", "rank"))


# ---- loading jobs -----------------------------------------------------------

def ingest_source_to_lake(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    run = refresh.Layout(new_run_dir(spark, "ingest"))
    return ingest.ingest_source_to_lake(_files(spark, data_dir), _rows(spark, data_dir), run.lake,
                                        run.lake_quarantine, years)


def _seeded_warehouse(spark: SparkSession, data_dir: str, name: str) -> refresh.Layout:
    """A run folder whose warehouse table starts as the given warehouse rows."""
    run = refresh.Layout(new_run_dir(spark, name))
    append_table(_wh(spark, data_dir), run.warehouse)
    return run


def load_lake_to_warehouse(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    run = _seeded_warehouse(spark, data_dir, "load")
    return load.load_lake_to_warehouse(_lake(spark, data_dir), run.warehouse, run.warehouse_quarantine, years)


def reload_years_replace(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    run = _seeded_warehouse(spark, data_dir, "reload")
    return load.reload_years_replace(_lake(spark, data_dir), run.warehouse, run.warehouse_quarantine, years)


def diff_lake_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the warehouse lost, doubled or has on its own after a reload of all years."""
    lake = materialize(conform_lake_rows(_lake(spark, data_dir)), "conformed_lake")
    found = rowdiff.row_differences(lake, reload_years_replace(spark, data_dir))
    return found.withColumnsRenamed({"left_copies": "lake_copies", "right_copies": "warehouse_copies"})


def refresh_from_source(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    run = refresh.Layout(new_run_dir(spark, "refresh"))
    return refresh.refresh_from_source(spark, _files(spark, data_dir), _rows(spark, data_dir), run, years)


def ingest_csv_files(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    run = refresh.Layout(new_run_dir(spark, "ingest_csv"))
    files = read_table(spark, data_dir, "csv_files", ["file_id", "source_year", "text"])
    return ingest.ingest_csv_files(files, run.lake, run.lake_quarantine, years)


def keep_extra_columns(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    run = refresh.Layout(new_run_dir(spark, "ingest_extras"))
    files = read_table(spark, data_dir, "csv_files", ["file_id", "source_year", "text"])
    return extras.ingest_csv_with_extras(files, run.lake, run.lake_quarantine, years).drop("extra")


def load_files_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "without_schema")
    files = read_table(spark, data_dir, "csv_files", ["file_id", "source_year", "text"])
    return undeclared.load_without_schema(files, f"{run}/table", f"{run}/quarantine")


def refresh_stale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _seeded_warehouse(spark, data_dir, "refresh_stale")
    overwrite_table(_runs(spark, data_dir), run.runs, None)
    return refresh.refresh_stale_years(spark, _files(spark, data_dir), _rows(spark, data_dir), run)


def load_pending_years(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _seeded_warehouse(spark, data_dir, "load_pending")
    overwrite_table(_runs(spark, data_dir), run.runs, None)
    lake = _lake(spark, data_dir)
    write_lake(lake, run.lake)
    return pending.load_pending_years(spark, read_typed(spark, run.lake, lake.schema), run)


def bucketed_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "bucketed")
    name = f"standings_by_university_{run.rsplit('/', 1)[1]}"
    return bucketed.results_between_appearances(bucketed.store_by_range_and_university(_wh(spark, data_dir), name, run))


def unify_names_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "unify_names")
    return spelling.unify_names_in_warehouse(_wh(spark, data_dir), f"{run}/warehouse", f"{run}/replaced")


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_named_tables(_wh(spark, data_dir), new_run_dir(spark, "named_tables"))


def maintain_serving_tables(spark: SparkSession, data_dir: str, loads=upkeep.DEFAULT_LOADS) -> DataFrame:
    run = new_run_dir(spark, "upkeep")
    tables = upkeep.MaintainedTables(spark, f"standings_{run.rsplit('/', 1)[1]}", f"{run}/tables")
    return upkeep.maintain_serving_tables(tables, _wh(spark, data_dir), _lake(spark, data_dir), f"{run}/quarantine", loads)
