"""Test that every corpus query with a shuffle returns the same rows when its stages are recomputed."""

import numpy as np
import pytest
from pyspark.sql.functions import md5, struct, to_json

from salesmill.llm import queries
from salesmill.session import temporary_settings
from salesmill.sources.scratch import scratch_scope
from tests.llm.corpus import table
from tests.llm.failures import losing_shuffle_output
from tests.support import collect_rows

# Use more tasks than cores, so some tasks read the original shuffle output and others read the recomputed output.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, data_dir, tmp_path_factory):
    """Write documents and clustered embeddings as multi-file Parquet tables and return their directory."""
    directory = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(100, 16)), 5, axis=0) + rng.normal(
        scale=0.25, size=(500, 16)
    )
    vectors = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    tables = {
        "documents": queries.read_table(spark, data_dir, "documents"),
        "embeddings": table(
            spark, vectors, "vec_id bigint, embedding array<double>, label int"
        ),
    }
    for name, df in tables.items():
        df.repartition(4).write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.packed_pieces,
        queries.predicted_languages,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.temperature_mix,
        queries.deduplicated_lines,
        queries.exact_duplicates,
        queries.near_duplicate_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_dir, query):
    def collect_row_hashes():
        with scratch_scope(), temporary_settings(spark, MANY_PARTITIONS_SETTINGS):
            return sorted(
                collect_rows(query(spark, corpus_dir).select(md5(to_json(struct("*")))))
            )

    expected = collect_row_hashes()
    with losing_shuffle_output(spark, mean_seconds=0.1) as affected_jobs:
        actual = collect_row_hashes()
    assert affected_jobs and actual == expected
