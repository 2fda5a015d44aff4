"""The folder for intermediate tables."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SCRIPT = """
from pyspark.sql import SparkSession
from allplay.session import checkpoint_dir, materialize
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert checkpoint_dir(spark) == checkpoint_dir(spark)
assert materialize(spark, spark.range(3), "rows").count() == 3
"""


def test_local_session_without_a_checkpoint_folder(workdir):
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_GATEWAY_PORT"}
    env |= {"SPARK_CONF_DIR": workdir, "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
