"""A session without any settings of its own can run jobs that write tables."""

import os
import subprocess
import sys

JOB = """
from editsurge.session import local_session, materialize
spark = local_session(cores=1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(materialize(spark.range(3), "numbers"), "numbers").count() == 3
"""


def test_tables_are_written_without_a_configured_folder(tmp_path):
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_CONF") and k != "PYSPARK_SUBMIT_ARGS"}
    done = subprocess.run([sys.executable, "-c", JOB], env={**env, "SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
