"""podium: yearly contest standings on Spark.

The package ingests per-year standings files into a partitioned lake, conforms
them into a typed warehouse table, derives the serving tables a dashboard reads
and answers reporting, data-quality and run-log questions over them. Everything
is expressed with the DataFrame API so that the same code runs on a laptop or on
a large cluster.

Layout:
    functions/  column expressions (missing tokens, conversions, dates, labels, names)
    sources/    reading and writing tables, lake and CSV files
    operators/  DataFrame -> DataFrame transforms, aggregations and reports
    plans/      the table-to-table jobs: source to lake, lake to warehouse, serving
    streaming/  incremental versions of ingest and the teams-per-year table
    jobs.py     one ready-to-run function per report or job over a data folder
"""

__version__ = "0.1.0"
