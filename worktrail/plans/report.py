"""Profile report: salary and employment metrics and the best-paid table, built from raw JSON."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, substring_index, when
from pyspark.sql.types import StructType

from worktrail.employment.status import top_k_by_name, latest_jobs, filter_open_jobs
from worktrail.functions.columns import all_not_null
from worktrail.operators.ranking import ranked_top
from worktrail.pay import averages
from worktrail.pay.earners import best_paid_jobs, top_earners
from worktrail.profiles.records import flatten_jobs, numbered_jobs, record_count
from worktrail.sources.by_year import read_by_year, write_by_year
from worktrail.sources.files import require_path_absent
from worktrail.sources.json_lines import read_profiles
from worktrail.sources.scratch import materialize, scratch_scope
from worktrail.titles.popularity import get_popular_titles

_LISTED_PEOPLE = 10
_RANKED_TITLES = 5
# All other metrics are integers.
_MEANS = ("mean_salary", "top_title", "bottom_title")


@dataclass(frozen=True)
class ProfileReport:
    """The results of one report run.

    ``answers`` holds the summary metrics in columns ``answer``, ``rank``, ``label`` and ``value``.
    ``best_paid`` is the full stored table; the other DataFrames have at most ten rows.
    """

    nested_schema: StructType
    flat_schema: StructType
    answers: DataFrame
    top_earner: DataFrame
    mean_salary_by_person: DataFrame
    latest_jobs: DataFrame
    best_paid: DataFrame

    def show(self) -> None:
        """Print the report."""
        print("Schema of the records", self.nested_schema.treeString(), sep="\n")
        print("Schema of the jobs", self.flat_schema.treeString(), sep="\n")
        is_mean = col("answer").isin(*_MEANS)
        decimal_str = format_string("%.2f", "value")
        display_value = when(is_mean, decimal_str).otherwise(
            substring_index(decimal_str, ".", 1)
        )
        metrics = self.answers.withColumn(
            "value", when(all_not_null("value"), display_value)
        )
        sections = {
            "Headline figures": metrics.orderBy("answer", "rank"),
            "Best-paid working person": self.top_earner,
            "Mean salary per person, by last name descending": self.mean_salary_by_person,
            "Latest job per person, by last name descending": self.latest_jobs,
            "Some of the stored best-paid jobs": self.best_paid.limit(_LISTED_PEOPLE),
        }
        for heading, df in sections.items():
            print(heading)
            df.show(truncate=False)


def store_best_paid(jobs: DataFrame, output_path: str) -> DataFrame:
    """Write each person's best-paid job to a new table partitioned by start year and return it."""
    best_paid = best_paid_jobs(jobs)
    write_by_year(best_paid, output_path)
    return read_by_year(jobs.sparkSession, output_path, best_paid.schema)


def export_best_paid(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the best-paid table from JSON profiles without running the report."""
    return store_best_paid(flatten_jobs(read_profiles(spark, input_path)), output_path)


def summarise_years(best_paid: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return headcount, mean and max salary per year of ``best_paid`` in an inclusive range."""
    return (
        best_paid.where(col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(
            count("*").alias("n_people"),
            averages.avg_salary(),
            F.max("salary").alias("max_salary"),
        )
    )


def _format_answer(
    name: str, df: DataFrame, value_col: str, label_col: str | None = None
) -> DataFrame:
    return df.select(
        lit(name).alias("answer"),
        (col("rank") if "rank" in df.columns else lit(1)).alias("rank"),
        (col(label_col) if label_col else lit(None)).cast("string").alias("label"),
        col(value_col).cast("double").alias("value"),
    )


def _materialise_result(small_df: DataFrame) -> DataFrame:
    """Collect a small result into a new DataFrame that outlives its source tables."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


@scratch_scope()
def report_on(
    records: DataFrame, output_path: str, popular_year: int = 2019
) -> ProfileReport:
    """Compute all report metrics for nested ``records`` and write the best-paid jobs.

    The records are read once into a columnar scratch table, so each metric scans only the columns
    it needs. The scratch table is deleted whether the job succeeds or fails. If ``output_path``
    exists, the job fails before reading any data.
    """
    require_path_absent(records.sparkSession, output_path)
    exploded_jobs = materialize(numbered_jobs(records))
    one_per_record = exploded_jobs.where(~all_not_null("job_no") | (col("job_no") == 1))
    jobs = exploded_jobs.where(all_not_null("job_no")).drop("n_jobs", "job_no")
    best_paid = store_best_paid(jobs, output_path)
    latest_per_person = materialize(latest_jobs(jobs))
    current_jobs = filter_open_jobs(latest_per_person)
    top_earner = _materialise_result(top_earners(current_jobs))

    def rank_titles(descending: bool) -> DataFrame:
        title_means = averages.mean_salary_by_title(jobs)
        return ranked_top(
            title_means, averages.mean_pay_order(descending), _RANKED_TITLES
        )

    metrics = [
        _format_answer("records", record_count(one_per_record), "n_records"),
        _format_answer("mean_salary", averages.mean_salary(jobs), "avg_salary"),
        _format_answer("working", record_count(current_jobs), "n_records"),
        _format_answer("written", record_count(best_paid), "n_records"),
        _format_answer(
            "top_title", rank_titles(descending=True), "avg_salary", "title"
        ),
        _format_answer(
            "bottom_title", rank_titles(descending=False), "avg_salary", "title"
        ),
        _format_answer("top_earner", top_earner, "salary", "id"),
        _format_answer(
            f"popular_{popular_year}",
            get_popular_titles(jobs, popular_year),
            "popularity",
            "title",
        ),
    ]
    person_means = averages.mean_salary_by_person(jobs)
    return ProfileReport(
        nested_schema=records.schema,
        flat_schema=jobs.schema,
        answers=_materialise_result(reduce(DataFrame.union, metrics)),
        top_earner=top_earner,
        mean_salary_by_person=_materialise_result(
            top_k_by_name(person_means, _LISTED_PEOPLE)
        ),
        latest_jobs=_materialise_result(
            top_k_by_name(latest_per_person, _LISTED_PEOPLE)
        ),
        best_paid=best_paid,
    )


def run_report(spark: SparkSession, input_path: str, output_path: str) -> ProfileReport:
    """Run the full report on a file or directory of JSON Lines profiles."""
    return report_on(read_profiles(spark, input_path), output_path)
