"""Tests that the Python examples in the README run as written."""

import re
from pathlib import Path

README = Path(__file__).resolve().parents[1] / "README.md"


def test_readme_examples_run(spark, odd_dir, tmp_path):
    namespace = {"spark": spark, "data_dir": odd_dir, "out_dir": str(tmp_path)}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert not namespace["response"].page.isEmpty()
    assert namespace["store"].read().where("message_type = 'heartbeat'").isEmpty()
