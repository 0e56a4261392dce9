"""Generic column and table operations on small frames built here."""

import pytest
from pyspark.sql import types as T
from podium.sources.tables import load_table, partition_by_range, read_typed


def test_range_partitions_keep_every_row(spark, scratch):
    df = spark.createDataFrame([(y,) for y in [None, 1998, 1999, 2003, 2004, 2021, 2022]], "year bigint")
    bucketed, col = partition_by_range(df, "year", 1999, 2022, 5)
    bucketed.write.partitionBy(col).parquet(f"{scratch}/t")
    back = load_table(spark, f"{scratch}/t")
    got = sorted(((r.year, r.year_bucket) for r in back.collect()), key=str)
    assert got == sorted([(None, None), (1998, None), (1999, 1999), (2003, 1999), (2004, 2004), (2021, 2019),
                          (2022, None)], key=str)
    same, name = partition_by_range(df, "year", 1999, 2022, 1)
    assert name == "year" and same is df
    assert read_typed(spark, f"{scratch}/t", T.StructType([T.StructField("year", T.LongType())])).count() == 7
