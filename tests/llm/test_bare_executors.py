"""Task code is serialized with the job, so every query must run when only the driver can import the package."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import millbook

SCRIPT = """
import importlib.util, sys
from concurrent.futures import ThreadPoolExecutor

root, folder = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from millbook import create_session
from millbook.llm.__main__ import QUERIES

spark = create_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "checkpoints"})
print("installed", *spark.range(1).rdd.map(lambda _: importlib.util.find_spec("millbook") is not None).collect())
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda query: query(spark, folder).collect(), [corpus_pipeline.run, *QUERIES.values()]))
"""


def test_all_queries_run_without_package_on_executors(data_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(millbook.__file__).parents[1]),
        str(data_dir / "sf0.001"),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
    if "installed True" in result.stdout:
        pytest.skip("the package is installed, so tasks can import it")
