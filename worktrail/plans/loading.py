"""Incremental load of new JSON files into a flat jobs table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from worktrail.functions.columns import all_not_null
from worktrail.functions.json_text import is_blank
from worktrail.profiles.records import flatten_jobs
from worktrail.sources.json_lines import parse_lines, stream_lines
from worktrail.sources.stored import AppendTable
from worktrail.streaming.running import run
from worktrail.streaming.sinks import build_foreach_batch_writer


def _jobs(lines: DataFrame) -> DataFrame:
    return flatten_jobs(parse_lines(lines).drop("line"))


def _files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        count_if(~is_blank(col("line"))).alias("n_records")
    )


class JobsWarehouse:
    """A directory containing the jobs table and a log of the ingested source files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.jobs = AppendTable(spark, f"{path}/jobs")
        self.files = AppendTable(spark, f"{path}/files")

    def load_new_files(self, input_dir: str) -> None:
        """Append the jobs from all unprocessed files in ``input_dir``, then return.

        Spark's file source checkpoints the file list before reading. After a failure, the next
        run replays the same list, and each table skips the batch if it has already committed it.
        """
        lines = stream_lines(self._spark, input_dir)
        self.jobs.create_if_missing(_jobs(lines).schema)
        self.files.create_if_missing(_files(lines).schema)
        run(self._spark, build_foreach_batch_writer(lines, self._path, self._store))

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        self.jobs.append(_jobs(lines), batch_id)
        self.files.append(_files(lines), batch_id)

    def summary(self) -> DataFrame:
        """Return the record count, job count and total salary for each loaded file."""
        jobs = self.jobs.read().select("file_name", "salary")
        return (
            jobs.unionByName(self.files.read(), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.sum("n_records").alias("n_records"),
                count_if(~all_not_null("n_records")).alias("n_jobs"),
                F.sum(col("salary").cast("decimal(38,0)")).alias("total_salary"),
            )
        )
