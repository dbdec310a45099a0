"""Small synthetic corpora and helpers for the tests."""

import random
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 345 !?",
    "x",
    "ÉCOLE İstanbul ΟΔΟΣ. J\N{COMBINING CARON}a e\N{COMBINING ACUTE ACCENT}. 漢字かな 🙂 a\N{NO-BREAK SPACE}b \0 end",
    "It's O'Neil's... wait,'s (Really)! <|endoftext|> <|ENDOFTEXT|> Word<|startoftext|>.",
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id group weight kind key start length ids n_tokens score label2 text_hash component component_id rank block "
    "position epoch rest row locator digest removed_lines removed_spans kept_bytes bytes lines no _findings _row _draw "
    "_prediction _salt _bucket"
).split() + ["a.b", "with space"]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns, to_arrow_schema(struct))).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column to ``df`` for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(
    seed: object, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate ``count`` random words. Different seeds produce independent sequences."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(
    seed: object, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a single line of space-separated :func:`words`."""
    return " ".join(words(seed, count, alphabet))


def unpack_ids(packed_ids: bytes) -> list[int]:
    """Decode little-endian unsigned 32-bit integers into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
