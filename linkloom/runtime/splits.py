"""Helpers for estimating input size, choosing partition counts and planning compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

MIN_ROWS_PER_TASK = 4000
FOLDERS_PER_TIER = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for scans and is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly prevents Spark from coalescing partitions that are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_compaction_start(sizes: Sequence[int]) -> int | None:
    """Return the index of the oldest folder eligible for size-tiered compaction, or None.

    A folder is eligible if it and all newer folders total at least ``FOLDERS_PER_TIER`` times its size.
    Folders thus grow geometrically, which keeps both the rewrites per row and the folders per table logarithmic.
    """
    starts = range(len(sizes) - FOLDERS_PER_TIER + 1)
    return next(
        (
            start
            for start in starts
            if FOLDERS_PER_TIER * sizes[start] <= sum(sizes[start:])
        ),
        None,
    )


def suggest_partition_count(df: DataFrame) -> int | None:
    """Suggest a partition count for expensive per-row work on a Parquet scan, or None if no repartition is needed.

    Each row group is read by one task, so a file with a single row group would be parsed on a single
    core. Only inputs whose file count is at most half the core count are inspected.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > cores:
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    n_row_groups = n_rows = 0
    for file in files:
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
        )
        try:
            n_row_groups += reader.getRowGroups().size()
            n_rows += reader.getRecordCount()
        finally:
            reader.close()
    n_partitions = min(cores, n_rows // MIN_ROWS_PER_TASK)
    return n_partitions if n_partitions >= 2 * n_row_groups > 0 else None
