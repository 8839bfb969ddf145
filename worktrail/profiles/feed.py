"""Processing for the profile change feed.

Updates can be late, out of order or duplicated. They are ordered by event time (``updated_at``),
with ``update_id`` as the tiebreaker. Updates with a null id are not applied to any profile.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    desc,
    explode,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from worktrail.functions.columns import all_not_null
from worktrail.operators.ranking import first_per_group
from worktrail.operators.sequences import Sequences, lead, lag, sum_before
from worktrail.operators.skew import SkewedGroups
from worktrail.profiles.records import history_length
from worktrail.schemas import JOB_FIELDS

EDIT_ORDER = ("updated_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null id."""
    return first_per_group(
        updates.where(all_not_null("id")), ["id"], [*map(desc, EDIT_ORDER)]
    )


def supersedes(stored_col: str) -> Column:
    """Return true if the row's edit is newer than that in struct ``stored_col``, or it has none."""
    stored_edit = struct(*(col(stored_col)[name].alias(name) for name in EDIT_ORDER))
    return struct(*EDIT_ORDER) > stored_edit


def filter_newer_edits(edits: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the ``edits`` newer than those ``applied``. Both must have at most one row per id."""
    stored_edits = applied.select("id", struct(*EDIT_ORDER).alias("stored"))
    return (
        edits.join(stored_edits, "id", "left")
        .where(supersedes("stored"))
        .drop("stored")
    )


def batch_by_arrival(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split updates into batches covering equal ``received_at`` intervals, earliest first."""
    received_micros = unix_micros("received_at")
    min_ts, max_ts = updates.agg(F.min(received_micros), F.max(received_micros)).first()
    if min_ts is None:
        return []
    bounds = (
        min_ts + (max_ts + 1 - min_ts) * i // n_batches for i in range(n_batches + 1)
    )
    return [
        updates.where((col("received_at") >= start) & (col("received_at") < end))
        for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds)
    ]


def profile_versions(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 profile history (``valid_from`` inclusive, ``valid_to`` exclusive).

    No-op updates create no version, and a delete closes the current version without opening a
    new one. If several edits to an id share a timestamp, only the highest ``update_id`` is kept.
    """
    edits = first_per_group(
        updates.where(all_not_null("id")).select(
            "id", *EDIT_ORDER, "deleted", "profile"
        ),
        ["id", "updated_at"],
        [desc("update_id")],
    )
    tracked_cols = ("deleted", "profile")
    is_active = ~col("deleted")
    return (
        Sequences.of(edits, SkewedGroups.probe(updates, "id"), ["updated_at"])
        .annotate(before=lag(*tracked_cols))
        .where(~struct(*tracked_cols).eqNullSafe(col("before")))
        .annotate(n_earlier=sum_before(is_active.cast("int")), after=lead("updated_at"))
        .rows()
        .where(is_active)
        .select(
            "id",
            (col("n_earlier") + 1).cast("int").alias("version"),
            "update_id",
            col("updated_at").alias("valid_from"),
            col("after.updated_at").alias("valid_to"),
            "profile.lastName",
            history_length().alias("n_jobs"),
            "profile",
        )
    )


def profiles_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the records valid at ``as_of`` from a ``profile_versions`` table."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return versions.where((col("valid_from") <= as_of) & not_expired).select(
        "id", "profile"
    )


def profile_change_log(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the jobs that each update ``added`` or ``removed``; a modified job appears as both.

    An id's first update is compared with the jobs in all its stored ``records``. Each job is tagged
    as new for its own update and old for the next; a job with only one tag in an update changed.
    """
    edits = updates.where(all_not_null("id")).select(
        "id",
        *EDIT_ORDER,
        when(~col("deleted"), col("profile.jobHistory")).alias("jobs")
    )
    update_tags = stack(lit(2), "update_id", lit(True), "after.update_id", lit(False))
    feed_jobs = (
        Sequences.of(edits, SkewedGroups.probe(edits, "id"), EDIT_ORDER, distinct=True)
        .annotate(after=lead("update_id"))
        .rows()
        .select("id", "jobs", update_tags.alias("update_id", "is_new"))
    )
    first_edits = first_per_group(edits, ["id"], EDIT_ORDER).select("id", "update_id")
    baseline_jobs = (
        SkewedGroups.probe(records, "id")
        .lookup(
            records.select("id", col("profile.jobHistory").alias("jobs")), first_edits
        )
        .withColumn("is_new", lit(False))
    )
    return (
        feed_jobs.unionByName(baseline_jobs)
        .withColumn("job", explode("jobs"))
        .where(all_not_null("update_id", "job"))
        .groupBy(
            "update_id", "id", *(col("job")[name].alias(name) for name in JOB_FIELDS)
        )
        .agg(
            bool_and("is_new").alias("added"), bool_and(~col("is_new")).alias("removed")
        )
        .where(col("added") | col("removed"))
        .withColumn("change", when(col("added"), "added").otherwise("removed"))
        .select("update_id", "id", "change", *JOB_FIELDS)
    )
