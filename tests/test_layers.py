"""Where jobs keep their tables when the session does or does not name a shared folder."""

from __future__ import annotations

import os
import subprocess
import sys

from salesmart.sources.layers import fresh_dir, job_dir, shared_dir, unused_folders, write_layer

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert shared_dir(spark) == configured.rstrip("/")
    assert job_dir(spark, "warehouse").startswith(shared_dir(spark))
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_private_folder_only_when_none_is_named(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    script = (
        "from pyspark.sql import SparkSession\n"
        "from salesmart.sources.layers import shared_dir\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert spark.sparkContext.getCheckpointDir() is None\n"
        "first = shared_dir(spark)\n"
        "assert shared_dir(spark) == first\n"
        "print(first)\n"
    )
    env = {**os.environ, "SPARK_CONF_DIR": str(conf_dir), "PYTHONPATH": REPO}
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "salesmart-" in done.stdout.strip().splitlines()[-1]


def test_a_view_of_the_same_name_does_not_hide_the_table(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("layer_under_view")
    written = write_layer({"layer_under_view": spark.range(5)}, str(tmp_path))
    assert written["layer_under_view"].count() == 5


def test_folders_of_earlier_runs_are_listed(spark, tmp_path):
    for n in (2, 3):
        write_layer({"written_twice": spark.range(n)}, str(tmp_path))
    assert unused_folders(spark, str(tmp_path)).count() == 0
    [old] = unused_folders(spark, str(tmp_path), days=0).collect()
    assert spark.read.parquet(old.folder).count() == 2
