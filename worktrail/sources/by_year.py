"""Snappy Parquet tables partitioned by ``year``, with null years in the default partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from worktrail.schemas import BEST_PAID_JOB
from worktrail.sources.files import require_path_absent


def write_by_year(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by year. Fails without writing if ``path`` exists, even if empty.

    Rebalancing gives a small partition one file and splits a large one across several tasks.
    """
    require_path_absent(df.sparkSession, path)
    rebalanced = df.hint("rebalance", "year")
    rebalanced.write.parquet(
        path, mode="errorifexists", partitionBy="year", compression="snappy"
    )


def read_by_year(
    spark: SparkSession, path: str, schema: StructType = BEST_PAID_JOB
) -> DataFrame:
    """Read a year-partitioned table. Filters on ``year`` use partition pruning.

    The schema is explicit because it cannot be inferred if the table is empty or all years are null.
    """
    return spark.read.schema(schema).parquet(path)
