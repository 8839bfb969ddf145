"""Erase people who deleted their profile from every table that contains their data."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from worktrail.operators.skew import SkewedGroups
from worktrail.pay.earners import best_paid_jobs
from worktrail.profiles.feed import get_latest_updates
from worktrail.profiles.records import flatten_jobs
from worktrail.sources.scratch import materialize, scratch_scope
from worktrail.sources.stored import AppendTable, YearTable, source_folder_column

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Erased row counts per table, and superseded folders that their owner must still delete."""

    n_erased: dict[str, int]
    left_to_delete: list[str]


def erase_ids(table: AppendTable, ids: DataFrame) -> int:
    """Delete rows matching ``ids`` by rewriting the affected folders; return the number deleted."""
    df = table.read().select("id", source_folder_column())
    by_person = SkewedGroups.probe(df, "id")
    folder_counts = dict(
        by_person.lookup(df, ids, "left_semi").groupBy("folder").count().collect()
    )
    if folder_counts:
        df = table.read(list(folder_counts))
        table.replace(
            folder_counts, by_person.lookup(df, ids, "left_anti").select(*df.columns)
        )
    table.remove_superseded(retained_versions=0)
    return sum(folder_counts.values())


class PeopleTables:
    """The profiles table, its derived jobs and best-paid tables, and the update feed archive."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = {
            "profiles": AppendTable(spark, f"{path}/profiles"),
            "jobs": AppendTable(spark, f"{path}/jobs"),
            "best_paid": YearTable(spark, f"{path}/best_paid"),
            "updates": AppendTable(spark, f"{path}/updates"),
        }

    def create(self, records: DataFrame, updates: DataFrame) -> None:
        """Create and load any of the four tables that do not exist yet."""
        jobs = flatten_jobs(records)
        for table, df in zip(
            self.tables.values(), (records, jobs, best_paid_jobs(jobs), updates)
        ):
            if not table.exists():
                table.append(df, batch_id=0)

    @scratch_scope()
    def erase_deleted(self) -> ErasureResult:
        """Remove all rows for the ids whose latest update is a delete.

        The update archive is rewritten last, so retrying an interrupted run finds the same ids.
        Superseded files are removed if this run wrote them. Superseded folders from earlier runs
        are returned, and the erasure is not complete until they have been deleted too.
        """
        latest_updates = get_latest_updates(self.tables["updates"].read())
        deleted_ids = materialize(latest_updates.where("deleted").select("id"))
        n_erased = {
            name: erase_ids(table, deleted_ids) for name, table in self.tables.items()
        }
        _log.info("rows erased: %s", n_erased)
        superseded = [
            folder
            for table in self.tables.values()
            for folder in table.unused_folders()
        ]
        if superseded:
            _log.warning(
                "erased people may remain in these superseded folders: %s", superseded
            )
        return ErasureResult(n_erased, superseded)

    def rows_per_id(self) -> DataFrame:
        """Count the rows per id in each table, including null ids."""
        id_dfs = (
            table.read().select("id", lit(name).alias("table"))
            for name, table in self.tables.items()
        )
        counts = (
            count_if(col("table") == name).alias(f"n_{name}") for name in self.tables
        )
        return reduce(DataFrame.union, id_dfs).groupBy("id").agg(*counts)
