"""Forecast the daily number of new jobs on each job board.

The daily count is modelled as a weekday factor times a linear trend. Boards share the same weekly
seasonality, so the factors are pooled across all boards, which also helps those with few jobs.
The trend is fitted per board by weighted least squares, with more weight on busier weekdays.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, weekday, when

from jobsieve.functions.times import LOCAL_ZONE
from jobsieve.operators.trends import count_jobs_per_day
from jobsieve.sources.scratch import materialize

HORIZON_DAYS = 14
# Ridge penalty that shrinks the slope towards zero: by half with five weeks of history, negligibly with months.
SLOPE_REGULARIZATION = 35**3 / 12


def forecast_new_jobs(
    jobs: DataFrame,
    first_day: date,
    horizon_days: int = HORIZON_DAYS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Forecast new jobs per source and day from `first_day`, training only on earlier days.

    Returns the `actual` count so far, the `baseline` (the source's historical daily mean) and the `forecast`.
    Sources with no history are omitted.
    """
    last_day = first_day + timedelta(horizon_days - 1)
    daily_counts = materialize(
        count_jobs_per_day(jobs, zone, until=last_day)
        .where(col("day") <= last_day)
        .withColumns(
            {"weekday": weekday("day"), "elapsed": datediff("day", lit(first_day))}
        )
        .withColumn(
            "baseline", _sum_source_history(col("n_jobs")) / _sum_source_history(lit(1))
        )
        .where(col("baseline").isNotNull())
    )
    # Add-one smoothing keeps each factor positive, and equal to 1 for a weekday with no history.
    observed, expected = (
        F.sum(_mask_to_history(col(name)).otherwise(0)) + 1
        for name in ("n_jobs", "baseline")
    )
    weekday_factors = daily_counts.groupBy("weekday").agg(
        (observed / expected).alias("factor")
    )

    n_jobs, factor, elapsed, centred = map(
        col, ("n_jobs", "factor", "elapsed", "centred")
    )
    level = _sum_source_history(n_jobs) / _sum_source_history(factor)
    slope = _sum_source_history(n_jobs * centred) / (
        _sum_source_history(factor * centred * centred) + SLOPE_REGULARIZATION
    )
    return (
        daily_counts.join(weekday_factors, "weekday")
        .withColumn(
            "centred",
            elapsed
            - _sum_source_history(factor * elapsed) / _sum_source_history(factor),
        )
        .withColumn("forecast", factor * greatest(level + slope * centred, lit(0.0)))
        .where(elapsed >= 0)
        .select("source", "day", n_jobs.alias("actual"), "baseline", "forecast")
    )


def _mask_to_history(value: Column) -> Column:
    return when(col("elapsed") < 0, value)


def _sum_source_history(value: Column) -> Column:
    """Sum `value` over the training period, in a window partitioned by source."""
    return F.sum(_mask_to_history(value)).over(Window.partitionBy("source"))
