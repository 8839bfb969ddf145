"""Tables maintained incrementally from the change feed, one batch of updates at a time.

Both stores track the latest edit applied to each id, including deletes. Replays are therefore
idempotent, a late update never overwrites a newer one, and batch boundaries do not affect results.
Each batch looks up only its own ids and writes only the changed rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, isnull, struct

from worktrail.functions.columns import all_not_null
from worktrail.operators.ranking import first_per_group
from worktrail.pay.earners import best_paid_jobs
from worktrail.profiles.feed import EDIT_ORDER, filter_newer_edits, get_latest_updates
from worktrail.profiles.records import flatten_jobs
from worktrail.sources.scratch import materialize, scratch_scope
from worktrail.sources.stored import REMOVED, KeyedTable, SortedTable, StoredTable


def _require_new(table: StoredTable) -> None:
    if table.exists():
        raise FileExistsError("the table has already been created")


@contextmanager
def _track_pending_edits(
    updates: DataFrame, applied: SortedTable
) -> Iterator[DataFrame]:
    """Yield the edits newer than those in ``applied``, and record them there on success.

    If the job fails before they are recorded, the next run reapplies them, which is idempotent.
    """
    with scratch_scope():
        edits = materialize(get_latest_updates(updates))
        if applied.exists():
            edits = materialize(filter_newer_edits(edits, applied.rows_for(edits)))
        yield edits
        applied.upsert(edits.select("id", *EDIT_ORDER))


class ProfileStore:
    """The nested profile table, plus a quarantine table for updates with a null id."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/profiles", "id", skewed=True)
        self.quarantine = SortedTable(spark, f"{path}/quarantine", "update_id")
        self.applied = SortedTable(spark, f"{path}/applied_edits", "id")

    def create(self, records: DataFrame) -> None:
        """Load the initial records, keeping duplicates and null ids. Any update supersedes them."""
        _require_new(self.table)
        self.table.upsert(records.select("id", "profile"))

    def merge(self, updates: DataFrame) -> None:
        """Replace all records for each updated id with its new profile, or delete them."""
        rejected = first_per_group(
            updates.where(~all_not_null("id")), ["update_id"], ["received_at"]
        )
        if self.quarantine.exists():
            rejected = rejected.join(
                self.quarantine.rows_for(rejected), "update_id", "left_anti"
            )
        self.quarantine.upsert(rejected)
        with _track_pending_edits(updates, self.applied) as edits:
            changes = edits.select("id", "profile", col("deleted").alias(REMOVED))
            self.table.upsert(changes, remove=col(REMOVED))

    def read(self) -> DataFrame:
        """Return the current records."""
        return self.table.read()


class BestPaidStore:
    """A table of each person's best-paid job, partitioned by start year."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SortedTable(spark, f"{path}/best_paid", "id", partition="year")
        self.applied = SortedTable(spark, f"{path}/applied_edits", "id")

    def create(self, records: DataFrame) -> None:
        """Build the table from the initial nested records. Any update supersedes them."""
        _require_new(self.table)
        self.table.upsert(best_paid_jobs(flatten_jobs(records.select("id", "profile"))))

    def refresh(self, updates: DataFrame) -> None:
        """Upsert or delete the rows changed by ``updates`` in their year partitions."""
        with _track_pending_edits(updates, self.applied) as edits:
            profiles = edits.where(~col("deleted")).select("id", "profile")
            new_rows = best_paid_jobs(flatten_jobs(profiles))
            old_rows = self.table.rows_for(edits)
            row_struct = struct(*new_rows.columns)
            changes = (
                new_rows.select("id", row_struct.alias("new"))
                .join(old_rows.select("id", row_struct.alias("old")), "id", "full")
                .where(~col("new").eqNullSafe(col("old")))
                .select(
                    inline(array(coalesce("new", "old"))), isnull("new").alias(REMOVED)
                )
            )
            self.table.upsert(changes, remove=col(REMOVED))

    def read(self) -> DataFrame:
        """Return one row per person with jobs; a ``year`` filter prunes most other years' data."""
        return self.table.read()
