"""Tests that the Python examples in the package README run as written."""

import os
import re
from pathlib import Path

import facetframe.llm


def test_readme_examples_run(spark, odd_corpus_dir):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    namespace = {
        "spark": spark,
        "data_dir": odd_corpus_dir,
        "tokenizer_file": tokenizer_file,
    }
    readme = Path(facetframe.llm.__file__).with_name("README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert max(sum(row.lengths) for row in namespace["sequences"].collect()) == 2048
    assert 0 < namespace["clean"].count() < namespace["docs"].count()
