"""Transitions between each person's consecutive jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    stack,
    when,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import start_year
from worktrail.operators.distributions import distribution, percentile
from worktrail.operators.ranking import ranked_top
from worktrail.operators.sequences import Sequences, lead, lag, rows_before
from worktrail.operators.skew import SkewedGroups, with_group_totals
from worktrail.schemas import JOB_FIELDS
from worktrail.sources.scratch import materialize


def build_job_sequences(jobs: DataFrame, field: str) -> Sequences:
    """Build a sorted sequence of distinct (``fromDate``, ``field``) pairs per non-null id.

    Jobs with a null in either column are skipped without breaking the sequence.
    """
    columns = ["id", "fromDate", field]
    pairs = jobs.where(all_not_null(*columns)).select(*columns)
    return Sequences.of(
        pairs, SkewedGroups.probe(pairs, "id"), ["fromDate", field], distinct=True
    )


def get_transitions(jobs: DataFrame, field: str) -> DataFrame:
    """Return one row per pair of consecutive entries from ``build_job_sequences``.

    The columns are ``id``, ``fromDate``, ``source`` and ``target``. ``fromDate`` is the start date
    of the target job. Source and target can be equal.
    """
    return (
        build_job_sequences(jobs, field)
        .annotate(before=lag(field))
        .rows()
        .where(all_not_null("before"))
        .select("id", "fromDate", col("before")[field].alias("source"), field)
        .withColumnRenamed(field, "target")
    )


def get_value_changes(jobs: DataFrame, field: str) -> DataFrame:
    """Return the rows of ``get_transitions`` where source and target differ."""
    return get_transitions(jobs, field).where(col("source") != col("target"))


def _with_previous_job(jobs: DataFrame, *lag_columns: str) -> DataFrame:
    """Add a ``before`` struct with the previous job's salary and ``lag_columns``.

    Jobs are deduplicated. Undated jobs and each person's first job are dropped.
    """
    dated_jobs = jobs.where(all_not_null("id", "fromDate")).select(
        "id", *JOB_FIELDS, col("toDate").isNull().alias("open")
    )
    sort_keys = ["fromDate", "open", "toDate", "salary", "title", "location"]
    salary = col("salary")
    prev_salary = col("before.salary")
    return (
        Sequences.of(
            dated_jobs, SkewedGroups.probe(dated_jobs, "id"), sort_keys, distinct=True
        )
        .annotate(move_no=rows_before(), before=lag("salary", *lag_columns))
        .rows()
        .where(all_not_null("before"))
        .withColumn(
            "salary_ratio", when((salary > 0) & (prev_salary > 0), salary / prev_salary)
        )
    )


def job_moves(jobs: DataFrame) -> DataFrame:
    """Return each transition between a person's distinct dated jobs, with salary ratio and gap.

    ``gap_days`` is 0 for back-to-back jobs, negative for an overlap and null after an open job.
    """
    return _with_previous_job(jobs, "title", "toDate").select(
        "id",
        col("move_no").cast("int"),
        col("before.title").alias("from_title"),
        col("title").alias("to_title"),
        col("fromDate").alias("move_date"),
        "salary_ratio",
        (datediff("fromDate", "before.toDate") - 1).alias("gap_days"),
    )


def pay_change_by_move(jobs: DataFrame) -> DataFrame:
    """Aggregate salary changes between jobs by year and by whether title and location changed.

    Returns the median ratio of new to previous salary and the share of transitions with a raise.
    Both jobs must have a title, a location and a positive salary for a transition to be included.
    """
    fields = ("title", "location")
    transitions = _with_previous_job(jobs, *fields).select(
        start_year(),
        *((col(name) != col("before")[name]).alias(f"new_{name}") for name in fields),
        "salary_ratio",
    )
    group_keys = ["year", "new_title", "new_location"]
    n_raises = F.sum(when(col("salary_ratio") > 1, col("n_equal")).otherwise(0))
    return (
        distribution(transitions.dropna(), group_keys, "salary_ratio")
        .groupBy(*group_keys)
        .agg(
            F.max("n_total").alias("n_moves"),
            percentile("salary_ratio", 50).alias("median_ratio"),
            (n_raises / F.max("n_total")).alias("raise_share"),
        )
    )


def title_transitions(jobs: DataFrame) -> DataFrame:
    """Count transitions per title pair, with their share of all transitions from the source."""
    transitions = materialize(
        get_transitions(jobs, "title")
        .groupBy(col("source").alias("from_title"), col("target").alias("to_title"))
        .agg(count("*").alias("n_moves"), count_distinct("id").alias("n_people"))
    )
    return with_group_totals(transitions, "from_title", n_out=F.sum("n_moves")).select(
        *transitions.columns, (col("n_moves") / col("n_out")).alias("share")
    )


def location_flows(jobs: DataFrame) -> DataFrame:
    """Count worker arrivals, departures and net gain per location and year."""
    endpoints = stack(lit(2), "source", lit(False), "target", lit(True))
    return (
        get_value_changes(jobs, "location")
        .select(start_year(), endpoints.alias("location", "arrives"))
        .groupBy("location", "year")
        .agg(
            count_if("arrives").alias("n_arrivals"),
            count_if(~col("arrives")).alias("n_departures"),
        )
        .withColumn("net_gain", col("n_arrivals") - col("n_departures"))
    )


def common_career_paths(jobs: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` three-title sequences by number of distinct people.

    Consecutive jobs with the same title are collapsed into one.
    """
    title_columns = ["title_1", "title_2", "title_3"]
    paths = (
        build_job_sequences(jobs, "title")
        .annotate(before=lag("title"))
        .where(col("before.title") != col("title"))
        .annotate(after=lead("title"))
        .rows()
        .where(all_not_null("after"))
        .select("id", "before.title", "title", "after.title")
        .toDF("id", *title_columns)
    )
    path_counts = paths.groupBy(*title_columns).agg(
        count_distinct("id").alias("n_people")
    )
    return ranked_top(path_counts, [desc("n_people"), *title_columns], k)
