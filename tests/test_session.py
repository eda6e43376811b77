"""The scratch root when the session names no checkpoint folder."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from tablescope.session import build_session, shared_root, scratch_path
spark = build_session(master="local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = shared_root(spark)
assert root and shared_root(spark) == root
assert scratch_path(spark, "x").startswith(root + "/x-")
assert spark.range(10).checkpoint(eager=True).count() == 10
print("ROOT", root)
spark.stop()
"""


def test_shared_root_without_a_configured_folder():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tempfile.mkdtemp(prefix="no-spark-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], env=env, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ROOT " in done.stdout
