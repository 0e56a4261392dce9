"""The shared work folder: taken from the session, fresh per run."""

from podium.session import new_run_dir, table_path, work_root


def test_work_root_comes_from_the_session(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/") or root == spark.conf.get("spark.checkpoint.dir")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_table_path():
    assert table_path("/data/standings", "warehouse_rows") == "/data/standings/warehouse_rows.parquet"
