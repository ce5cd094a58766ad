"""Forecast issue arrivals and backlog clearance dates."""

from datetime import date, timedelta
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.attributes import PROJECT, STATUS
from issuetrail.functions.dates import date_spine, day_of
from issuetrail.plans.history import History, Source, open_history
from issuetrail.sources.scratch import materialize

# Weekly exponential decay factors. A project's share of arrivals is noisy and drifts slowly, so it
# uses a slow decay. The total is stable and follows trends, so it uses a faster one.
SHARE_DECAY = 0.95
TOTAL_DECAY = 0.7

# Search grid for the age, in days, at which an issue's closing hazard has halved.
HALVING_AGES = (1, 2, 4, 8, 16, 32, 64, 256, 1024)
# Prior strength: a project's own closing rate gets half the weight at this many expected closings.
PRIOR_CLOSINGS = 10
# Forecast horizons in days: daily at first, then 10% apart up to ten years.
HORIZONS = sorted({int(1.1**step) for step in range(87)})
CLEARANCE_QUANTILES = {
    "cleared_earliest": 0.1,
    "cleared_likely": 0.5,
    "cleared_latest": 0.9,
}


def forecast_arrivals(
    spark: SparkSession, source: Source, start: date | None = None, n_days: int = 14
) -> DataFrame:
    """Forecast daily new issues per project from `start`, alongside the `actual` count.

    The forecast is the project's share of arrivals times the expected total for that weekday, both
    estimated from data before `start`. By default it backtests on the last complete days; set
    `start` to the history's `as_of` to forecast future days.
    """
    history = open_history(spark, source)
    start = start or history.as_of - timedelta(days=n_days)
    end = start + timedelta(days=n_days - 1)
    arrivals = materialize(
        history.issues([PROJECT])
        .groupBy("project", day_of("created_on").alias("day"))
        .count()
    )
    weeks_back = F.when(
        F.col("day") < start, F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    )

    def sum_with_decay(decay: float) -> Column:
        return F.sum(F.col("count") * F.pow(decay, weeks_back))

    weekday_stats = (
        arrivals.filter(F.col("day") < start)
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(
            sum_with_decay(TOTAL_DECAY).alias("recent"),
            sum_with_decay(SHARE_DECAY).alias("weight"),
            F.max(weeks_back + 1).alias("n_weeks"),
        )
        .collect()
    )
    n_weeks = max((row.n_weeks for row in weekday_stats), default=0)
    scale = sum(TOTAL_DECAY**week for week in range(n_weeks)) * sum(
        row.weight for row in weekday_stats
    )
    factors = {row.weekday: row.recent / scale for row in weekday_stats}
    weekday_factor = F.lit([factors.get(weekday, 0.0) for weekday in range(7)])[
        F.weekday("date")
    ]

    actuals = F.collect_list(
        F.when(F.col("day").between(start, end), F.struct("day", "count"))
    )
    return (
        arrivals.groupBy("project")
        .agg(
            sum_with_decay(SHARE_DECAY).alias("weight"),
            F.map_from_entries(actuals).alias("seen"),
        )
        .filter(F.col("weight").isNotNull())
        .withColumn("date", F.explode(date_spine(F.lit(start), F.lit(end))))
        .select(
            "project",
            "date",
            (F.col("weight") * weekday_factor).alias("forecast"),
            F.zeroifnull(F.try_element_at("seen", "date")).alias("actual"),
        )
    )


def forecast_backlog_clearance(
    spark: SparkSession, source: Source, soon_days: int = 14
) -> DataFrame:
    """Forecast when each project's open issues will be closed, with a prediction interval.

    `n_closing_soon` issues are expected to close within `soon_days`, and half by `half_closed`.
    `cleared_earliest`, `cleared_likely` and `cleared_latest` are the 10%, 50% and 90% quantiles of
    the date by which all are closed. Dates more than ten years away are null.

    The closing hazard decreases with issue age and is modelled as rate / (halving age + age), with
    each project's rate shrunk towards the global rate. Open issues are included as right-censored
    observations, so slow projects do not look faster than they are.
    """
    history = open_history(spark, source)
    open_spans = materialize(_aggregate_open_spans(history))
    halving_age, global_rate = _fit_closing_curve(open_spans)
    expected_closings = _exposure(halving_age) * global_rate
    rate = (
        global_rate
        * (F.sum("n_closed") + PRIOR_CLOSINGS)
        / (expected_closings + PRIOR_CLOSINGS)
    )
    project_rates = open_spans.groupBy("home").agg(rate.alias("pace"))
    cohorts = (
        open_spans.filter("n_open > 0")
        .groupBy("home", "last_age")
        .agg(F.sum("n_open").alias("n"))
    )

    age_ratio = 1 + F.col("horizon") / (halving_age + F.col("last_age"))
    close_probability = 1 - F.pow(age_ratio, -F.col("pace"))
    horizon_stats = (
        cohorts.join(project_rates, "home")
        .withColumn("horizon", F.explode(F.lit(sorted({*HORIZONS, soon_days}))))
        .groupBy("home", "horizon")
        .agg(
            F.sum("n").alias("n_open"),
            F.sum(F.col("n") * close_probability).alias("n_closing"),
            F.product(F.pow(close_probability, F.col("n"))).alias("all_close"),
        )
    )

    def find_first_date(condition: Column) -> Column:
        return F.date_add(
            F.lit(history.last_day), F.min(F.when(condition, F.col("horizon")))
        )

    forecast = horizon_stats.groupBy("home", "n_open").agg(
        F.max(F.when(F.col("horizon") == soon_days, F.col("n_closing"))).alias(
            "n_closing_soon"
        ),
        find_first_date(F.col("n_closing") >= F.col("n_open") / 2).alias("half_closed"),
        *[
            find_first_date(F.col("all_close") >= quantile).alias(name)
            for name, quantile in CLEARANCE_QUANTILES.items()
        ],
    )
    return forecast.select("home.project", *forecast.columns[1:])


def _aggregate_open_spans(history: History) -> DataFrame:
    """Count open spans by project (`home`) and age range: total, ended by closing, and ongoing."""
    is_current = F.col("valid_to") == history.as_of
    closes_next = F.lead(history.is_closed()).over(
        Window.partitionBy("id").orderBy("valid_from")
    )
    created_date = day_of("created_on")
    return (
        history.spans([PROJECT, STATUS])
        .withColumn("closes_next", closes_next)
        .filter(~history.is_closed())
        .groupBy(
            F.struct("project").alias("home"),
            F.datediff("valid_from", created_date).alias("first_age"),
            F.datediff(
                F.least("valid_to", F.lit(history.last_day)), created_date
            ).alias("last_age"),
        )
        .agg(
            F.count("*").alias("n_spans"),
            F.count_if("closes_next").alias("n_closed"),
            F.count_if(is_current).alias("n_open"),
        )
    )


def _exposure(halving_age: int) -> Column:
    """Return an aggregate expression for the expected closings over open spans at a rate of 1.

    Closed issues are assumed to have closed halfway through their last day.
    """
    start = halving_age + F.col("first_age")
    end = halving_age + F.col("last_age")
    half_day_correction = F.col("n_closed") * F.log(end / (end - 0.5))
    return F.sum(F.col("n_spans") * F.log(end / start) - half_day_correction)


def _fit_closing_curve(open_spans: DataFrame) -> tuple[int, float]:
    """Return the maximum likelihood estimates of the halving age and global closing rate."""
    likelihood_terms = [
        F.array(
            _exposure(age),
            F.sum(F.col("n_closed") * F.log(age + F.col("last_age") - 0.5)),
        )
        for age in HALVING_AGES
    ]
    n_closed, *sums = open_spans.agg(F.sum("n_closed"), *likelihood_terms).first()
    if not n_closed:
        return HALVING_AGES[0], 0.0
    _, halving_age, exposure = min(
        (n_closed * log(exposure) + log_age_sum, age, exposure)
        for age, (exposure, log_age_sum) in zip(HALVING_AGES, sums)
    )
    return halving_age, n_closed / exposure
