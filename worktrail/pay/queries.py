"""Predefined salary queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from worktrail.employment.status import top_k_by_name
from worktrail.pay import averages, earners, effects, inflation, spread, trends
from worktrail.profiles.records import flatten_jobs
from worktrail.sources.tables import (
    SNAPSHOT_DATE,
    job_entries,
    person_profiles,
    price_index,
)


def mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary over all jobs."""
    return averages.mean_salary(job_entries(spark, data_dir))


def mean_salary_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary for each of the first ten people by last name descending."""
    return top_k_by_name(averages.mean_salary_by_person(job_entries(spark, data_dir)))


def top_paying_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles with the highest mean salary."""
    return averages.top_paying_titles(job_entries(spark, data_dir))


def bottom_paying_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles with the lowest mean salary, null means first."""
    return averages.bottom_paying_titles(job_entries(spark, data_dir))


def title_location_pay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five (title, location) pairs by mean salary."""
    return averages.title_location_pay_extremes(job_entries(spark, data_dir))


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of job count, headcount and mean salary by title, location and start year."""
    return averages.salary_cube(job_entries(spark, data_dir))


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid jobs, past or current."""
    return earners.top_earners(job_entries(spark, data_dir), k=10)


def top_current_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid currently employed person from the nested profiles."""
    return earners.top_current_earners(flatten_jobs(person_profiles(spark, data_dir)))


def top_current_earners_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-paid currently employed people per location, including ties."""
    return earners.top_current_earners_by_location(job_entries(spark, data_dir))


def best_paid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's highest-paid job and its start year."""
    return earners.best_paid_jobs(job_entries(spark, data_dir))


def best_salary_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every year in which each person earned their highest salary."""
    return earners.best_salary_years(job_entries(spark, data_dir), SNAPSHOT_DATE)


def best_real_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's highest-paid job, adjusted for inflation to the latest quarter."""
    return inflation.best_real_salary(
        job_entries(spark, data_dir), price_index(spark, data_dir)
    )


def salary_bands_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact salary percentiles per title."""
    return spread.salary_bands_by_title(job_entries(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles per location and start year."""
    return spread.approx_salary_quantiles(job_entries(spark, data_dir))


def current_pay_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employed person's salary percentile among people with the same current title."""
    return spread.current_pay_percentile(job_entries(spark, data_dir))


def pay_inequality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gini coefficient and top-decile share of salaries per start year."""
    return spread.pay_inequality_by_year(job_entries(spark, data_dir))


def pay_quintile_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between pay quintiles from mid-2014 to mid-2019."""
    jobs = job_entries(spark, data_dir)
    return spread.pay_quintile_mobility(jobs, date(2014, 6, 30), date(2019, 6, 30))


def title_pay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year trend in starting salary per title."""
    return trends.title_pay_trend(job_entries(spark, data_dir))


def location_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's pay premium, controlling for title and start year."""
    return trends.location_pay_premium(job_entries(spark, data_dir))


def pay_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salary by entry decade and years since a person's first job."""
    return trends.pay_by_experience(job_entries(spark, data_dir))


def person_title_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's effect on salary, controlling for person effects."""
    return effects.title_pay_effects(job_entries(spark, data_dir))
