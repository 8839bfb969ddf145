"""Compaction of the small files that incremental loads leave in a table partitioned by year."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    pmod,
    when,
    xxhash64,
)

from worktrail.sources.scratch import materialize
from worktrail.sources.stored import YearTable, source_folder_column

TARGET_ROWS = 1_000_000


def compact(table: YearTable, target_rows: int = TARGET_ROWS) -> list[str]:
    """Rewrite the year partitions that have an oversized file or too many files.

    A partition is rewritten if any file exceeds ``target_rows``, or if it has more files than it
    would need at half that size. The data is unchanged, and an interrupted run is safe to retry.
    Superseded files are removed if this run wrote them. Superseded folders from earlier runs are
    returned for their owner to delete.
    """
    n_rows = F.sum("count")
    is_due = (F.max("count") > target_rows) | (
        F.count("*") > ceil(2 * n_rows / target_rows)
    )
    file_stats = (
        table.read().groupBy("year", source_folder_column(), input_file_name()).count()
    )
    partition_stats = file_stats.groupBy("year").agg(
        collect_set("folder").alias("folders"),
        n_rows.alias("n_rows"),
        is_due.alias("is_due"),
    )
    if to_compact := partition_stats.where("is_due").collect():
        folders = [folder for stats in to_compact for folder in stats.folders]
        n_buckets = lit(1)
        for stats in to_compact:
            if stats.n_rows > target_rows:
                count = math.ceil(stats.n_rows / target_rows)
                n_buckets = when(col("year").eqNullSafe(stats.year), count).otherwise(
                    n_buckets
                )
        df = table.read(folders)
        # Even with skewed buckets, each year gets fewer than twice as many files as buckets.
        bucket = pmod(xxhash64(*df.columns, "_metadata.file_path"), n_buckets)
        repartitioned = (
            df.withColumn("_share", bucket).repartition("year", "_share").drop("_share")
        )
        table.replace(folders, repartitioned, rows_per_file=target_rows)
    table.remove_superseded(retained_versions=0)
    return table.unused_folders()


def compact_and_summarise(
    table: YearTable, target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Compact a flat jobs table and return yearly totals with file counts before and after."""
    files_before = materialize(
        table.stored_files().select("year", lit("before").alias("moment"))
    )
    compact(table, target_rows)
    files = files_before.union(table.stored_files().select("year", lit("after")))
    phase = col("moment")
    return (
        table.read()
        .unionByName(files, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            count_if(phase.isNull()).alias("n_jobs"),
            count_distinct("id").alias("n_people"),
            F.sum(col("salary").cast("decimal(38,0)")).alias("total_salary"),
            count_if(phase == "before").alias("files_before"),
            count_if(phase == "after").alias("files_after"),
        )
        .where(col("n_jobs") > 0)
    )
