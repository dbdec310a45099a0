"""Test materialization of intermediate tables."""

from salesmill.sources.scratch import materialize
from tests.support import get_compression_codecs


def test_scratch_tables_use_zstd_compression(spark):
    assert get_compression_codecs(materialize(spark.range(10))) == {"ZSTD"}
