"""Current employment status, maintained incrementally from the change feed.

The latest update for each id is retained even if it is a delete, so replayed or out-of-order
updates cannot restore stale state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from worktrail.employment import status
from worktrail.functions.columns import all_not_null
from worktrail.functions.preferences import latest_history_entry
from worktrail.profiles.feed import EDIT_ORDER, supersedes, get_latest_updates
from worktrail.profiles.records import flatten_jobs, history_length
from worktrail.sources.scratch import Relay
from worktrail.sources.stored import KeyedTable, SortedTable, TotalsTable
from worktrail.streaming.sinks import build_foreach_batch_writer, build_upsert_writer


def _extract_latest_jobs(updates: DataFrame) -> DataFrame:
    """Extract the person's names, latest job and a ``working`` flag from each update."""
    has_jobs = coalesce(history_length() > 0, lit(False))
    return (
        updates.where(all_not_null("id"))
        .withColumn("job", latest_history_entry(col("profile.jobHistory")))
        .select(
            "id",
            *EDIT_ORDER,
            (~col("deleted") & has_jobs & col("job.toDate").isNull()).alias("working"),
            "profile.firstName",
            "profile.lastName",
            *(f"job.{name}" for name in ("title", "location", "salary", "fromDate")),
        )
    )


def current_jobs(updates: DataFrame, path: str) -> DataStreamWriter:
    """Maintain each person's latest job, if it is still open, in a table keyed by ``id``."""
    latest_jobs = _extract_latest_jobs(updates)
    # The EDIT_ORDER columns come first in the struct, so max() selects the latest update.
    latest_update = F.max(struct(*latest_jobs.drop("id").columns)).alias("edit")
    people = latest_jobs.groupBy("id").agg(latest_update).select("id", "edit.*")
    return build_upsert_writer(people, path, "id", remove=~col("working"))


def read_current_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``current_jobs``."""
    return KeyedTable(spark, path, "id").read().drop("updated_at", "working")


def _location_totals_delta(person: Column, sign: int) -> Column:
    """Return a person's signed contribution to their location's totals, or null if not working."""
    delta = struct(
        person.location.alias("location"),
        lit(sign).alias("n_working"),
        when(person.salary.isNotNull(), sign).otherwise(0).alias("n_salaries"),
        (person.salary.cast("decimal(38,0)") * sign).alias("total_salary"),
    )
    return when(person.working, delta)


def working_by_location(
    updates: DataFrame, records: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain the headcount and mean salary of employed people per location.

    The first run bootstraps the totals from the stored ``records``. Each batch then retracts every
    updated person's previous contribution and adds the new one. Totals are committed before the
    people table, so a batch that fails between the writes still has the previous state on retry.
    """
    spark = updates.sparkSession
    people = SortedTable(spark, f"{path}/people", "id")
    totals = TotalsTable(spark, f"{path}/totals")
    state_cols = [*EDIT_ORDER, "working", "location", "salary"]
    person = struct(*state_cols)

    def explode_deltas(df: DataFrame, *delta_cols: Column) -> DataFrame:
        return df.select(inline(array_compact(array(*delta_cols))))

    if not people.exists():
        employed = status.current_jobs(flatten_jobs(records.where(all_not_null("id"))))
        null_order_cols = {
            n: lit(None).cast(updates.schema[n].dataType) for n in EDIT_ORDER
        }
        initial_state = employed.withColumns({**null_order_cols, "working": lit(True)})
        people.upsert(initial_state.select("id", *state_cols))
    if not totals.exists():
        totals.add(
            explode_deltas(people.read(), _location_totals_delta(person, 1)), "location"
        )

    latest_edits_relay = Relay()
    effective_edits_relay = Relay()

    def apply_updates(batch: DataFrame, batch_id: int) -> None:
        edits = latest_edits_relay.advance(get_latest_updates(batch))
        stored_state = people.rows_for(edits).select("id", person.alias("stored"))
        joined = edits.join(stored_state, "id", "left")
        edits = effective_edits_relay.advance(joined.where(supersedes("stored")))
        deltas = explode_deltas(
            edits,
            _location_totals_delta(person, 1),
            _location_totals_delta(col("stored"), -1),
        )
        totals.add(deltas, "location", batch_id)
        people.upsert(edits.drop("stored"))

    return build_foreach_batch_writer(
        _extract_latest_jobs(updates).select("id", *state_cols), path, apply_updates
    )


def read_working_by_location(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``working_by_location`` aggregates for locations with a positive headcount."""
    avg_salary = try_divide(col("total_salary").cast("double"), "n_salaries")
    return (
        TotalsTable(spark, f"{path}/totals")
        .read()
        .where(col("n_working") > 0)
        .select("location", "n_working", avg_salary.alias("avg_salary"))
    )
