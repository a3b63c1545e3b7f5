"""Test that corpus queries running Python on executors do not require the package to be installed there."""

import corpus_pipeline
from facetframe.llm import queries
from tests.elsewhere import assert_runs_without_package


def test_queries_run_without_package_on_executors(sample_dir, tmp_path):
    python_queries = [
        queries.page_texts,
        queries.repeated_passages,
        queries.personal_data,
        queries.benchmark_contamination,
    ]
    python_queries += [
        queries.infilling_examples,
        queries.packed_sequences,
        queries.top_collocations,
    ]
    assert_runs_without_package(
        [corpus_pipeline.run, *python_queries], sample_dir, tmp_path
    )
