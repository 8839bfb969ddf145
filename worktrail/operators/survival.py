"""Survival analysis of durations that may be right-censored (ongoing when observation ended)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    product,
    when,
)


def kaplan_meier(
    durations: DataFrame, keys: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Estimate survival beyond each horizon, from rows with ``length`` in days and ``ended``.

    Returns the keys, ``horizon_days``, ``n_observed``, ``n_ended`` and ``survival``. Censored rows
    count as at risk for as long as they were observed. Rows are counted by length first, and all
    lengths beyond the last horizon share one bucket, which bounds each window partition's size.
    """
    capped_length = least("length", lit(max(horizons) + 1))
    at_risk_window = Window.partitionBy(*keys).orderBy(desc("length"))
    events_within_horizon = when(
        col("length") <= col("horizon_days"), col("n_ended")
    ).otherwise(0)
    return (
        durations.groupBy(*keys, capped_length.alias("length"))
        .agg(count("*").alias("n_observed"), count_if("ended").alias("n_ended"))
        .withColumn("at_risk", F.sum("n_observed").over(at_risk_window))
        .withColumn("horizon_days", explode(lit(sorted(set(horizons)))))
        .groupBy(*keys, "horizon_days")
        .agg(
            F.sum("n_observed").alias("n_observed"),
            F.sum(events_within_horizon).alias("n_ended"),
            product(1 - events_within_horizon / col("at_risk")).alias("survival"),
        )
    )
