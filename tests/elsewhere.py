"""Run queries in a Spark session whose Python workers cannot import this package, as on most clusters."""

from __future__ import annotations

import os
import subprocess
import sys
from collections.abc import Callable, Iterable
from pathlib import Path

_RUNNER_SCRIPT = """
import importlib.util, pkgutil, sys

root, data_dir, *names = sys.argv[1:]
sys.path.insert(0, root)
from facetframe.session import build_session

spark = build_session(4, {"spark.checkpoint.dir": "shared"})
assert not spark.sparkContext.range(1).map(lambda _: bool(importlib.util.find_spec("facetframe"))).first()
for name in names:
    pkgutil.resolve_name(name)(spark, data_dir).write.format("noop").mode("append").save()
"""


def assert_runs_without_package(
    queries: Iterable[Callable], data_dir: str, work_dir: Path
) -> None:
    query_names = [f"{query.__module__}:{query.__name__}" for query in queries]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        _RUNNER_SCRIPT,
        str(Path(__file__).resolve().parents[1]),
        data_dir,
        *query_names,
    ]
    result = subprocess.run(
        command, cwd=work_dir, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-4_000:]
