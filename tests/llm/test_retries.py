"""Test that results are unchanged when tasks fail just before completion and Spark retries them."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from ovenbird.llm import embedding_dedup, jobs, licenses, token_files
from ovenbird.llm.segments import get_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, make_df, generate_text
from tests.llm.test_warc import (
    HTTP_HEADER,
    make_arc_file,
    convert_archives,
    make_arc_record,
)

pytestmark = pytest.mark.side_by_side

# When this local property is set to a path, a task's first attempt creates a marker file there and fails.
FAILURE_MARKER_KEY = "tests.proof_of_loss"

TEXTS = [
    generate_text(400, seed=n % 25) + " Released under the MIT License." * (n % 7 == 0)
    for n in range(60)
]


@pytest.fixture(scope="module")
def lossy_tasks(spark):
    """Patch mapInArrow to inject a failure on demand, after a task has written its files and yielded all its rows."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    marker_key = FAILURE_MARKER_KEY

    def patched_map_in_arrow(df, func, schema):
        def run_with_injected_failure(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0 and (
                marker_path := task_context.getLocalProperty(marker_key)
            ):
                Path(marker_path).touch()
                raise ConnectionError("a loss that is made up for the test")

        return original_map_in_arrow(df, run_with_injected_failure, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
        yield


def make_documents(spark):
    """Build documents with an identity mapInArrow so that failures also reach operators without a Python UDF."""
    docs_df = make_df(
        spark,
        [(n, text, "xx", "abc"[n % 3]) for n, text in enumerate(TEXTS)],
        DOCUMENT_SCHEMA,
    )
    return docs_df.mapInArrow(lambda batches: batches, docs_df.schema)


def scanned(spark, folder):
    return licenses.scan_licenses(make_documents(spark)).collect()


def linked_vectors(spark, folder):
    rng = np.random.default_rng(0)
    vectors = np.tile(
        rng.standard_normal((20, 16)), (3, 1)
    ) + 0.1 * rng.standard_normal((60, 16))
    embeddings_df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    return embedding_dedup.find_near_duplicate_vectors(embeddings_df).collect()


def stored_tokens(spark, folder):
    token_files.tokenize_to_files(
        make_documents(spark),
        str(folder),
        get_tokenizer_path(jobs.WORD_TOKENIZER),
        end_id=2,
    )
    return token_files.read_token_files(spark, str(folder)).collect()


def converted_archives(spark, folder):
    arc_bytes = make_arc_file(
        1,
        *(
            make_arc_record(1, f"http://{n}.example/", HTTP_HEADER + text.encode())
            for n, text in enumerate(TEXTS)
        ),
    )
    report, records = convert_archives(
        spark, folder, {"a.arc": arc_bytes, "b.arc": arc_bytes}
    )
    return report + records


def make_stage_workload(stage):
    return lambda spark, folder: stage(
        spark, make_documents(spark), str(folder)
    ).collect()


WORKLOADS = {
    workload.__name__: workload
    for workload in (scanned, linked_vectors, stored_tokens, converted_archives)
}
WORKLOADS |= {
    name: make_stage_workload(stage) for name, stage in corpus_pipeline.STAGES
}


@pytest.mark.parametrize("name", WORKLOADS)
def test_task_retries_do_not_change_results(spark, lossy_tasks, tmp_path, name):
    baseline_rows = WORKLOADS[name](spark, tmp_path / "undisturbed")
    spark.sparkContext.setLocalProperty(FAILURE_MARKER_KEY, str(tmp_path / "lost"))
    try:
        retried_rows = WORKLOADS[name](spark, tmp_path / "retried")
    finally:
        spark.sparkContext.setLocalProperty(FAILURE_MARKER_KEY, None)
    assert (tmp_path / "lost").exists()
    assert baseline_rows and sorted(retried_rows, key=repr) == sorted(
        baseline_rows, key=repr
    )
