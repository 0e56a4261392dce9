"""CSV files to one typed table when nobody has declared its columns.

Names come from the headers, types from all values: a column is typed as a default CSV
reader would type it if all files were one. Only the headers' names and a few numbers
per column pass through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.convert import boolean_value, double_value, integer_value
from podium.functions.tokens import null_if_missing
from podium.operators.profile import column_types
from podium.session import materialize
from podium.sources.csvtext import csv_headers, csv_text_values
from podium.sources.tables import spread

VALUE = {"bigint": integer_value, "double": double_value, "boolean": boolean_value, "string": lambda c: c}


def load_without_schema(csv_files: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the records of ``csv_files`` (file_id, source_year, text) as one typed table, and describe its columns.

    The table has every header name in lower case. Missing-value tokens are null, as are
    columns that a header or a short record lacks. Records longer than their header, and
    all records of a file whose names collide ignoring case, go to the quarantine with
    their reason. Returns (column_name, data_type, files, non_null, distinct_values).
    """
    headers = materialize(csv_headers(csv_files), "headers").where(~F.col("header_collision"))
    named = headers.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("files"))
    files = dict(sorted(named.collect()))  # one entry per column of the table
    names = list(files)
    places = F.transform(F.array(*map(F.lit, names)).cast("array<string>"), lambda n: F.array_position("names", n).cast("int"))
    records = materialize(csv_text_values(spread(csv_files, "file_id"), places.alias("places")).drop("names"), "undeclared")
    reason = F.when(F.col("header_collision"), "header_collision").when(F.col("extra_fields"), "extra_fields")
    records.select("file_id", "record_no", "source_year", reason.alias("reason")).where(
        "reason IS NOT NULL").write.mode("overwrite").parquet(quarantine_path)
    accepted = records.where(reason.isNull())

    # Columns by number, as a header may name them anything.
    place = [F.get("places", F.lit(i)) for i in range(len(names))]
    texts = accepted.select(
        *[F.get("values", p - 1).alias(f"c{i}") for i, p in enumerate(place)],
        *[(p > 0).alias(f"has{i}") for i, p in enumerate(place)])
    types = column_types(texts, [f"c{i}" for i in range(len(names))], {f"c{i}": F.col(f"has{i}") for i in range(len(names))})
    typed = texts.select(*[VALUE[types[f"c{i}"]](null_if_missing(F.col(f"c{i}"))).alias(n) for i, n in enumerate(names)])
    typed.write.mode("overwrite").parquet(table_path)

    spark = csv_files.sparkSession
    described = spark.createDataFrame([], "column_name string, data_type string, files long, non_null long, distinct_values long")
    written = spark.read.schema(typed.schema).parquet(table_path)
    # A scan of one column each, instead of one that repeats every record for every column.
    return reduce(DataFrame.union, [
        written.select(F.col(_quoted(n)).alias("v")).agg(F.count("v").alias("non_null"), F.count_distinct("v").alias("distinct_values"))
        .select(F.lit(n), F.lit(types[f"c{i}"]), F.lit(files[n]), "non_null", "distinct_values")
        for i, n in enumerate(names)], described)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
