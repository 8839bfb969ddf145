"""Effect of job title on salary, controlling for person effects.

Centred log salary is modelled as a person effect plus a title effect, with a ridge penalty of 1 on
both. Given the title effects, the person effects have a closed form. Eliminating them leaves a
linear system with one unknown per title, which is solved by conjugate gradients. The solver is
matrix-free: each matrix-vector product joins title values to people and aggregates back by title.
People with a single title only contribute to the diagonal and are excluded from that join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from worktrail.operators.skew import SkewedGroups
from worktrail.pay.spread import filter_paid_jobs
from worktrail.sources.scratch import Relay, materialize, scratch_scope


def _holdings(paid: DataFrame) -> DataFrame:
    """Aggregate the job count (``n``) and sum of log salaries (``pay``) per person and title."""
    log_salary_sum = F.sum(log("salary"))
    return paid.groupBy("id", "title").agg(
        count("*").alias("n"), log_salary_sum.alias("pay")
    )


class _TitleSystem:
    """Linear system for the title effects, with titles keyed by the surrogate key ``number``."""

    def __init__(self, jobs: DataFrame):
        paid = filter_paid_jobs(jobs, "id", "title").withColumn("id", xxhash64("id"))
        self._by_person = SkewedGroups.probe(paid, "id")
        person_titles = self._by_person.condense(paid, _holdings)
        person_titles = materialize(
            self._by_person.with_totals(
                person_titles, person_n=F.sum("n"), person_pay=F.sum("pay")
            )
        )
        self.titles = materialize(self._titles(person_titles))
        multi_title_rows = person_titles.where(col("n") < col("person_n"))
        by_title = SkewedGroups.from_counts(self.titles, "title", size="n_jobs")
        indexed = by_title.lookup(
            multi_title_rows, self.titles.select("title", "number")
        )
        self._holdings = materialize(indexed.select("id", "number", "n", "person_n"))
        self._by_title = SkewedGroups.from_counts(self.titles, "number", size="n_jobs")

    @staticmethod
    def _net_of_person(value: Column, person_total: Column) -> Column:
        """Sum ``value`` over a title's rows after subtracting each person's fitted effect."""
        return F.sum(value - col("n") / (col("person_n") + 1) * person_total)

    def _titles(self, person_titles: DataFrame) -> DataFrame:
        """Compute ``n_jobs``, the matrix's ``diagonal`` and ``row_sum``, and ``target`` per title.

        ``target`` is the right-hand side of the system. ``settled`` is the part of the diagonal
        contributed by the ridge penalty and by people with a single title.
        """
        n = col("n")
        mean_log_pay = person_titles.select(F.sum("pay") / F.sum(n)).scalar()
        n_single_title = when(n == col("person_n"), n).otherwise(0)
        net_count = self._net_of_person(n, col("person_n"))
        net_log_pay = self._net_of_person(col("pay"), col("person_pay"))
        titles = person_titles.groupBy("title").agg(
            F.sum(n).alias("n_jobs"),
            (1 + self._net_of_person(n, n)).alias("diagonal"),
            (1 + self._net_of_person(n_single_title, n_single_title)).alias("settled"),
            (1 + net_count).alias("row_sum"),
            (net_log_pay - mean_log_pay * net_count).alias("target"),
        )
        return titles.withColumn("number", monotonically_increasing_id())

    def with_product(self, titles: DataFrame) -> DataFrame:
        """Add ``product``: the system matrix multiplied by the ``direction`` vector."""
        value = col("n") * col("direction")
        joined = self._by_title.lookup(
            self._holdings, titles.select("number", "direction")
        )
        partial_products = (
            self._by_person.with_totals(joined, person_value=F.sum(value))
            .groupBy("number")
            .agg(self._net_of_person(value, col("person_value")).alias("product"))
        )
        return titles.join(partial_products, "number", "left").withColumn(
            "product", zeroifnull("product") + col("settled") * col("direction")
        )


def _solve(system: _TitleSystem, tolerance: float) -> DataFrame:
    """Solve for each title's ``effect`` by preconditioned conjugate gradients.

    The matrix is diagonally dominant, so the largest ratio of absolute residual to row sum bounds
    every title's error.
    """
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    diagonal = col("diagonal")
    checkpointer = Relay()
    state = (
        system.titles.drop("title", "n_jobs")
        .withColumnRenamed("target", "residual")
        .withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    )
    while not state.where(F.abs(residual) > tolerance * col("row_sum")).isEmpty():
        state = checkpointer.advance(system.with_product(state))
        curvature, norm, cross_term, product_norm = state.select(
            F.sum(direction * product),
            F.sum(residual * residual / diagonal),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        step_size = norm / curvature
        next_norm = norm - 2 * step_size * cross_term + step_size**2 * product_norm
        state = (
            state.withColumn("effect", col("effect") + step_size * direction)
            .withColumn("residual", residual - step_size * product)
            .withColumn("direction", residual / diagonal + next_norm / norm * direction)
            .drop("product")
        )
    return state


def title_pay_effects(jobs: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Return each title's ``n_jobs`` and ``pay_factor``, its multiplicative effect on salary.

    The factor's logarithm is within ``tolerance`` of the optimum.
    """
    result_checkpointer = Relay()
    with scratch_scope():
        system = _TitleSystem(jobs)
        factors = _solve(system, tolerance).select(
            "number", exp("effect").alias("pay_factor")
        )
        title_factors = system.titles.join(factors, "number")
        return result_checkpointer.advance(
            title_factors.select("title", "n_jobs", "pay_factor")
        )
