"""Table size estimation for broadcast and partitioning decisions."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from salesmill.functions.quoting import quote_name

_SIZE_UNITS = "kmgtp"
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")

# A DataFrame's file listing is fixed at creation, so one reused across joins only needs to be measured once.
_measured_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting such as ``10MB``, ``100k`` or ``-1`` into a number of bytes."""
    setting = spark.conf.get(key).strip().lower().removesuffix("b")
    return int(setting.rstrip(_SIZE_UNITS)) * 1024 ** (
        _SIZE_UNITS.find(setting[-1]) + 1
    )


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate. It uses compressed file sizes, so the in-memory size can be far larger."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_bytes(small_df: DataFrame) -> int:
    """Measure the in-memory size of the rows: eight bytes per field plus the contents of variable-width fields."""
    fields = small_df.dtypes
    variable_width_columns = (
        quote_name(name) for name, dtype in fields if dtype.startswith(_VARIABLE_WIDTH)
    )
    length_exprs = (
        f"zeroifnull(octet_length(string({name})))" for name in variable_width_columns
    )
    row_size_expr = " + ".join([f"{8 * (len(fields) + 1)}L", *length_exprs])
    return (
        small_df.coalesce(1)
        .selectExpr(f"zeroifnull(sum({row_size_expr}))")
        .collect()[0][0]
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the in-memory size of ``table`` is within the session's broadcast threshold.

    The table is only measured if its size on disk is within the threshold, so the check never reads more than that.
    """
    threshold = _get_conf_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if table not in _measured_bytes_cache and estimated_bytes(table) <= threshold:
        _measured_bytes_cache[table] = _measure_bytes(table)
    return table in _measured_bytes_cache and _measured_bytes_cache[table] <= threshold


def worth_sifting(table: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``table`` is large enough to benefit from a broadcast prefilter."""
    return (
        0
        <= _get_conf_bytes(table.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
        < estimated_bytes(table)
    )


def choose_num_partitions(table: DataFrame) -> int:
    """Choose a partition count from the table size and default parallelism, capped at the shuffle partition count."""
    spark = table.sparkSession
    n_splits = estimated_bytes(table) // _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(n_splits, spark.sparkContext.defaultParallelism),
    )
