"""Change feed monitoring: update volume, edit sessions and salary outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    lit,
    posexplode,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from worktrail.functions.columns import all_not_null
from worktrail.operators.distributions import distribution, medians
from worktrail.operators.skew import lookup
from worktrail.pay.spread import filter_paid_jobs
from worktrail.sources.scratch import Relay, materialize
from worktrail.sources.stored import AppendTable, SortedTable, TotalsTable
from worktrail.streaming.sinks import build_idempotent_batch_writer

_MICROS_PER_MINUTE = 60_000_000


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first micro-batch, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. The timestamp is constant within a batch and is preserved on replay.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .select(*stream.columns)
    )


def update_activity(
    updates: DataFrame, path: str, late_minutes: int = 60
) -> DataStreamWriter:
    """Count updates, deletes and late arrivals in a ``TotalsTable`` keyed by ``window_start``.

    Uses 24-hour event-time windows that slide every 6 hours, aligned to midnight UTC. Windows are
    never finalized, so late updates correct previously published counts.
    """
    table = TotalsTable(updates.sparkSession, path)
    delay = unix_micros("received_at") - unix_micros("updated_at")

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(window("updated_at", "24 hours", "6 hours")).agg(
            count("*").alias("n_updates"),
            count_if("deleted").alias("n_deletes"),
            count_if(delay > late_minutes * _MICROS_PER_MINUTE).alias("n_late"),
        )
        deltas = counts.select(col("window.start").alias("window_start"), "*").drop(
            "window"
        )
        table.add(deltas, "window_start", batch_id)

    events = updates.select("update_id", "updated_at", "received_at", "deleted")
    return build_idempotent_batch_writer(
        deduplicate_stream(events), path, update_counts
    )


def _merge_sessions(partial_sessions: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each id's partial sessions that are at most ``max_gap_micros`` apart.

    Partial sessions that start in the same time bucket of that width always merge. Pre-aggregating
    them limits the window's input to one row per id and bucket, regardless of edit volume.
    """
    start = unix_micros("session_start")
    end = unix_micros("session_end")
    last_edit = struct("session_end", "last_update_id")
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_updates").alias("n_updates"),
        F.max(last_edit).last_update_id.alias("last_update_id"),
    ]
    id_window = Window.partitionBy("id").orderBy("session_start")
    gap = start - F.max(end).over(id_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        partial_sessions.groupBy("id", floor(start / max_gap_micros))
        .agg(*agg_exprs)
        .withColumn("pause", gap)
        .withColumn(
            "session_no", count_if(col("pause") > max_gap_micros).over(id_window)
        )
        .groupBy("id", "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )


def edit_sessions(
    updates: DataFrame, path: str, max_pause_minutes: int = 30
) -> DataStreamWriter:
    """Sessionize edits into a table keyed by ``id``, recording the last update of each session.

    Each batch recomputes sessions for the affected ids from their stored sessions and new edits,
    so a late update can extend a session or merge two sessions.
    """
    table = SortedTable(updates.sparkSession, path, "id")
    edits_relay = Relay()

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = edits_relay.advance(batch).select(
            "id",
            col("updated_at").alias("session_start"),
            col("updated_at").alias("session_end"),
            lit(1).alias("n_updates"),
            col("update_id").alias("last_update_id"),
        )
        if table.exists():
            partial_sessions = table.rows_for(partial_sessions).unionByName(
                partial_sessions
            )
        sessions = _merge_sessions(
            partial_sessions, max_pause_minutes * _MICROS_PER_MINUTE
        )
        table.upsert(sessions, batch_id=batch_id)

    edits = updates.where(all_not_null("id")).select("update_id", "id", "updated_at")
    return build_idempotent_batch_writer(
        deduplicate_stream(edits), path, upsert_sessions
    )


def salary_alerts(
    updates: DataFrame,
    jobs: DataFrame,
    path: str,
    factor: float = 3,
    min_salaries: int = 10,
) -> DataStreamWriter:
    """Append open jobs whose reported salary is an outlier for their title to an ``AppendTable``.

    An outlier is more than ``factor`` times above or below the title's median in ``jobs``. Medians
    are computed once at startup for titles with at least ``min_salaries`` positive salaries.
    """
    table = AppendTable(updates.sparkSession, path)
    benchmarks = materialize(
        medians(
            distribution(filter_paid_jobs(jobs, "title"), ["title"], "salary"),
            ["title"],
            "salary",
        )
        .where(col("n_total") >= min_salaries)
        .select("title", col("median").alias("median_salary"))
    )
    open_jobs = (
        updates.where(~col("deleted"))
        .select(
            "update_id", "id", posexplode("profile.jobHistory").alias("index", "job")
        )
        .where(col("job.toDate").isNull() & all_not_null("job.title", "job.salary"))
        .select(
            "update_id",
            (col("index") + 1).alias("job_no"),
            "id",
            "job.title",
            "job.salary",
        )
    )
    salary = col("salary").cast("double")
    median = col("median_salary")
    open_jobs_relay = Relay()

    def append_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts = (
            lookup(open_jobs_relay.advance(batch), benchmarks, "title")
            .where((salary > factor * median) | (factor * salary < median))
            .select(*open_jobs.columns, median)
        )
        table.append(alerts, batch_id)

    return build_idempotent_batch_writer(
        deduplicate_stream(open_jobs), path, append_alerts
    )
