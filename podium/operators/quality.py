"""Data-quality checks over the source records, the lake and the warehouse.

Checks that compare records (repeats, rank order) avoid per-file windows over
raw records, since a single file may be very large: they use equi-joins on
(file, record number) or rank over aggregated (score, penalty) tallies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.convert import integer_value
from podium.functions.dates import parse_edition_date
from podium.functions.tokens import MISSING_TOKENS
from podium.operators.records import typed_records
from podium.schemas import SOURCE_FIELDS, WAREHOUSE_COLUMNS

# ---- warehouse -------------------------------------------------------------


def deduplicate_warehouse_rows(warehouse: DataFrame) -> DataFrame:
    """One row per distinct warehouse row (nulls equal) with its number of copies."""
    return warehouse.groupBy(*WAREHOUSE_COLUMNS).agg(F.count("*").alias("copies"))


DEDUPLICATE_WAREHOUSE_ROWS_SQL = f"""
SELECT {', '.join(WAREHOUSE_COLUMNS)}, count(*)::BIGINT AS copies FROM warehouse_rows
GROUP BY ALL
"""


def repeated_rows_by_year(warehouse: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats per year."""
    return (
        deduplicate_warehouse_rows(warehouse)
        .groupBy("year")
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


REPEATED_ROWS_BY_YEAR_SQL = f"""
SELECT year, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated
FROM (SELECT {', '.join(WAREHOUSE_COLUMNS)}, count(*) AS copies FROM warehouse_rows GROUP BY ALL)
GROUP BY year
"""

NULL_PROFILE_COLUMNS = ["month", "city", "country", "university", "penalty"]


def null_profile_by_year(warehouse: DataFrame, columns=NULL_PROFILE_COLUMNS) -> DataFrame:
    """Rows and null count of each listed column, per year."""
    return warehouse.groupBy("year").agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )


NULL_PROFILE_BY_YEAR_SQL = """
SELECT year, count(*)::BIGINT AS rows, count(*) FILTER (WHERE month IS NULL)::BIGINT AS month,
       count(*) FILTER (WHERE city IS NULL)::BIGINT AS city, count(*) FILTER (WHERE country IS NULL)::BIGINT AS country,
       count(*) FILTER (WHERE university IS NULL)::BIGINT AS university, count(*) FILTER (WHERE penalty IS NULL)::BIGINT AS penalty
FROM warehouse_rows GROUP BY year
"""


def check_medal_flags(warehouse: DataFrame) -> DataFrame:
    """Rows with several flags set, with a null flag, and with a medal, per year."""
    flags = ["gold", "silver", "bronze", "honorable"]
    n_true = sum(F.coalesce(F.col(f), F.lit(False)).cast("int") for f in flags)
    any_null = F.lit(False)
    for f in flags:
        any_null = any_null | F.col(f).isNull()
    medal = F.coalesce(F.col("gold"), F.lit(False)) | F.coalesce(F.col("silver"), F.lit(False)) | F.coalesce(
        F.col("bronze"), F.lit(False)
    )
    return warehouse.groupBy("year").agg(
        F.count("*").alias("rows"),
        F.count_if(n_true > 1).alias("multi_flag"),
        F.count_if(any_null).alias("null_flag"),
        F.count_if(medal).alias("medals"),
    )


CHECK_MEDAL_FLAGS_SQL = """
SELECT year, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE coalesce(gold::INT, 0) + coalesce(silver::INT, 0) + coalesce(bronze::INT, 0) + coalesce(honorable::INT, 0) > 1)::BIGINT AS multi_flag,
  count(*) FILTER (WHERE gold IS NULL OR silver IS NULL OR bronze IS NULL OR honorable IS NULL)::BIGINT AS null_flag,
  count(*) FILTER (WHERE coalesce(gold, false) OR coalesce(silver, false) OR coalesce(bronze, false))::BIGINT AS medals
FROM warehouse_rows GROUP BY year
"""

# ---- lake ------------------------------------------------------------------


def detect_stray_year_rows(lake: DataFrame) -> DataFrame:
    """(file year, own year) pairs of lake rows whose year differs or is missing."""
    return (
        lake.where(F.col("year").isNull() | (F.col("year") != F.col("source_year")))
        .groupBy("source_year", "year")
        .agg(F.count("*").alias("rows"))
    )


DETECT_STRAY_YEAR_ROWS_SQL = """
SELECT source_year, year, count(*)::BIGINT AS rows FROM lake_rows
WHERE year IS NULL OR year <> source_year GROUP BY source_year, year
"""


def duplicate_team_keys(lake: DataFrame) -> DataFrame:
    """(year, team) keys carried by more than one lake row."""
    return (
        lake.groupBy("year", "team")
        .agg(F.count("*").alias("rows"), F.countDistinct("university").alias("distinct_universities"))
        .where(F.col("rows") > 1)
    )


DUPLICATE_TEAM_KEYS_SQL = """
SELECT year, team, count(*)::BIGINT AS rows, count(DISTINCT university)::BIGINT AS distinct_universities
FROM lake_rows GROUP BY year, team HAVING count(*) > 1
"""


def lake_year_summary(lake: DataFrame) -> DataFrame:
    """Rows, stray rows, null-year rows and distinct teams per file year."""
    return lake.groupBy("source_year").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("year").isNotNull() & (F.col("year") != F.col("source_year"))).alias("stray_rows"),
        F.count_if(F.col("year").isNull()).alias("null_year_rows"),
        F.countDistinct("team").alias("distinct_teams"),
    )


LAKE_YEAR_SUMMARY_SQL = """
SELECT source_year, count(*)::BIGINT AS rows, count(*) FILTER (WHERE year IS NOT NULL AND year <> source_year)::BIGINT AS stray_rows,
       count(*) FILTER (WHERE year IS NULL)::BIGINT AS null_year_rows, count(DISTINCT team)::BIGINT AS distinct_teams
FROM lake_rows GROUP BY source_year
"""


def parse_edition_dates(lake: DataFrame) -> DataFrame:
    """Each distinct date text with its reading, month and validity."""
    counts = lake.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("date_text")).agg(
        F.count("*").alias("rows")
    )
    parsed = parse_edition_date(F.col("date_text"))
    return counts.select(
        "date_text",
        parsed.alias("parsed"),
        F.month(parsed).cast("bigint").alias("month"),
        parsed.isNotNull().alias("valid"),
        "rows",
    )


def reconcile_lake_and_warehouse(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Lake and warehouse rows per own year (null included), difference and ratio."""
    lk = lake.groupBy("year").agg(F.count("*").alias("lake"))
    wh = warehouse.groupBy("year").agg(F.count("*").alias("warehouse"))
    joined = lk.alias("l").join(wh.alias("w"), F.col("l.year").eqNullSafe(F.col("w.year")), "full")
    return joined.select(
        F.coalesce(F.col("l.year"), F.col("w.year")).alias("year"),
        F.coalesce(F.col("lake"), F.lit(0)).alias("lake"),
        F.coalesce(F.col("warehouse"), F.lit(0)).alias("warehouse"),
    ).select(
        "year", "lake", "warehouse",
        (F.col("warehouse") - F.col("lake")).alias("difference"),
        F.when(F.col("lake") > 0, F.col("warehouse") / F.col("lake")).alias("ratio"),
    )


RECONCILE_LAKE_AND_WAREHOUSE_SQL = """
WITH l AS (SELECT year, count(*) AS n FROM lake_rows GROUP BY year),
     w AS (SELECT year, count(*) AS n FROM warehouse_rows GROUP BY year)
SELECT coalesce(l.year, w.year) AS year, coalesce(l.n, 0)::BIGINT AS lake, coalesce(w.n, 0)::BIGINT AS warehouse,
       (coalesce(w.n, 0) - coalesce(l.n, 0))::BIGINT AS difference,
       CASE WHEN coalesce(l.n, 0) > 0 THEN coalesce(w.n, 0) / l.n END AS ratio
FROM l FULL JOIN w ON l.year IS NOT DISTINCT FROM w.year
"""

# ---- source records --------------------------------------------------------


def conform_penalty(source_rows: DataFrame) -> DataFrame:
    """Each distinct penalty text, its integer value and whether it converts."""
    counts = source_rows.groupBy(F.col("penalty").alias("penalty_text")).agg(F.count("*").alias("rows"))
    t = F.col("penalty_text")
    missing = t.isNull() | t.isin(*MISSING_TOKENS)
    value = integer_value(t)
    return counts.select(
        "penalty_text",
        F.when(~missing, value).alias("penalty"),
        (missing | value.isNotNull()).alias("valid"),
        "rows",
    )


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

CONFORM_PENALTY_SQL = f"""
SELECT penalty AS penalty_text,
       CASE WHEN penalty IS NULL OR penalty IN ({_TOKENS_SQL}) THEN NULL
            WHEN regexp_full_match(penalty, '[+-]?[0-9]+(\\.0*)?')
            THEN TRY_CAST(regexp_extract(penalty, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS penalty,
       (penalty IS NULL OR penalty IN ({_TOKENS_SQL})
        OR (regexp_full_match(penalty, '[+-]?[0-9]+(\\.0*)?')
            AND TRY_CAST(regexp_extract(penalty, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)) AS valid,
       count(*)::BIGINT AS rows
FROM source_rows GROUP BY penalty
"""

PARSE_EDITION_DATES_SQL = """
WITH d AS (SELECT date AS date_text, count(*)::BIGINT AS rows FROM lake_rows WHERE date IS NOT NULL GROUP BY date),
p AS (SELECT date_text, rows, coalesce(
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_text, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_text, '%m/%d/%Y') END,
        CASE WHEN regexp_full_match(date_text, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date_text, '%B %d, %Y') END
      )::DATE AS parsed FROM d)
SELECT date_text, parsed, month(parsed)::BIGINT AS month, parsed IS NOT NULL AS valid, rows FROM p
"""


def repeated_source_records(source_rows: DataFrame) -> DataFrame:
    """Records equal in all 21 fields (nulls equal) to the record just before them.

    Records are first matched to their predecessor on narrow rows (file,
    record number, a 64-bit hash of the fields), so the shuffle carries three
    numbers per record instead of every field. Only hash matches, the true
    repeats and rare collisions, are then compared field by field.
    """
    row_hash = F.xxhash64(*[F.coalesce(F.col(f), F.lit("\u0000null")) for f in SOURCE_FIELDS])
    narrow = source_rows.select("file_id", "record_no", row_hash.alias("h"))
    prev = narrow.select("file_id", (F.col("record_no") + 1).alias("record_no"), F.col("h").alias("ph"))
    candidates = narrow.join(prev, ["file_id", "record_no"]).where(F.col("h") == F.col("ph")).select(
        "file_id", "record_no"
    )
    cur = source_rows.join(candidates, ["file_id", "record_no"], "left_semi")
    before = source_rows.join(
        candidates.select("file_id", (F.col("record_no") - 1).alias("record_no")), ["file_id", "record_no"], "left_semi"
    ).select("file_id", (F.col("record_no") + 1).alias("record_no"), *[F.col(f).alias(f"p_{f}") for f in SOURCE_FIELDS])
    same = F.lit(True)
    for f in SOURCE_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"p_{f}"))
    return cur.join(before, ["file_id", "record_no"]).where(same).select("file_id", "record_no").distinct()


REPEATED_SOURCE_RECORDS_SQL = f"""
SELECT DISTINCT r.file_id, r.record_no FROM source_rows r JOIN source_rows p
  ON p.file_id = r.file_id AND p.record_no = r.record_no - 1
WHERE {' AND '.join(f'r.{f} IS NOT DISTINCT FROM p.{f}' for f in SOURCE_FIELDS)}
"""


def quarantine_bad_records(source_files: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Records a full load rejects, with the first reason that applies."""
    return (
        typed_records(source_files, source_rows)
        .where(F.col("reason").isNotNull())
        .select("file_id", "record_no", "reason")
    )


def check_score_percentage(source_files: DataFrame, source_rows: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Records whose score percentage differs from score / total."""
    t = typed_records(source_files, source_rows)
    expected = F.col("score") / F.col("total")
    return (
        t.where(
            F.col("score").isNotNull() & F.col("total").isNotNull() & F.col("score_percentage").isNotNull()
            & (F.col("total") > 0)
        )
        .where(F.abs(expected - F.col("score_percentage")) > tolerance)
        .select("file_id", "record_no", "score_percentage", expected.alias("expected"))
    )


def check_rank_order(source_files: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Records whose stated rank differs from the competition rank by score and penalty.

    Competition rank = 1 + records of the file with a strictly better (score,
    penalty); an unknown penalty comes after every known one. Records are
    tallied per (file, score, penalty) first and ranks computed over those
    tallies, so a huge file never becomes one window over its records.
    """
    t = typed_records(source_files, source_rows).where(F.col("rank").isNotNull() & F.col("score").isNotNull())
    tallies = t.groupBy("file_id", "score", "penalty").agg(F.count("*").alias("n"))
    w = (
        Window.partitionBy("file_id")
        .orderBy(F.col("score").desc(), F.col("penalty").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = tallies.withColumn("computed", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("bigint"))
    cond = (
        (F.col("r.file_id") == F.col("k.file_id"))
        & (F.col("r.score") == F.col("k.score"))
        & F.col("r.penalty").eqNullSafe(F.col("k.penalty"))
    )
    return (
        t.alias("r")
        .join(ranked.alias("k"), cond)
        .where(F.col("r.rank") != F.col("k.computed"))
        .select(F.col("r.file_id").alias("file_id"), "r.record_no", "r.rank", "k.computed")
    )


def quarantine_summary_by_year(source_files: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Rejected records per file year and reason, with the year's record count and share.

    An operations view of ``quarantine_bad_records``: which yearly loads lose
    rows, and why.
    """
    t = typed_records(source_files, source_rows)
    per_year = t.groupBy("source_year").agg(F.count("*").alias("records"))
    rejected = t.where(F.col("reason").isNotNull()).groupBy("source_year", "reason").agg(
        F.count("*").alias("rejected")
    )
    return rejected.join(per_year, "source_year").select(
        "source_year", "reason", "rejected", "records", (F.col("rejected") / F.col("records")).alias("share")
    )
