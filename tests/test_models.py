"""Models beat simple baselines on holdout data and handle edge-case or empty input."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from issuetrail.definitions import build_query
from issuetrail.models import assignment, closing, forecasts, patterns
from issuetrail.plans.history import History
from issuetrail.sources.tracker import Tracker
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.extracts import write_extract
from tests.support.story import make_detail, make_journal, make_example_tables

SPLIT_TIME = datetime(2024, 4, 1)
OUTCOMES_SQL = f"""
    SELECT *, coalesce(closed_on <= created_on + INTERVAL 168 HOUR, false) AS in_time,
           if(closed_on < created_on, 0, date_diff('second', created_on, closed_on) / 3600) AS hours
    FROM ({build_query("issue_outcomes")})"""

MODELS = [
    closing.predict_timely_close,
    closing.predict_lead_time,
    assignment.recommend_assignees,
    forecasts.forecast_arrivals,
    forecasts.forecast_backlog_clearance,
    patterns.cluster_projects,
    patterns.unusual_editing,
]


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def outcomes(large):
    return run_sql(large, OUTCOMES_SQL).to_pandas().set_index("id").sort_index()


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_timely_close_beats_training_base_rate(spark, large, outcomes):
    predictions = (
        to_pandas(closing.predict_timely_close(spark, large))
        .set_index("id")
        .sort_index()
    )
    holdout = outcomes[outcomes.created_on >= SPLIT_TIME]
    labels = holdout[holdout.created_on < "2024-04-24"].in_time
    assert list(predictions.index) == list(holdout.index)
    assert predictions.timely.dropna().to_dict() == labels.to_dict()
    assert predictions.probability.between(0, 1).all() and len(labels) >= 1000
    base_rate = outcomes[outcomes.created_on < "2024-03-25"].in_time.mean()
    assert ((predictions.probability - labels) ** 2).mean() <= 0.9 * (
        (base_rate - labels) ** 2
    ).mean()


def test_lead_time_beats_training_median(spark, large, outcomes):
    predictions = (
        to_pandas(closing.predict_lead_time(spark, large)).set_index("id").sort_index()
    )
    np.testing.assert_allclose(
        predictions.actual_hours, outcomes[outcomes.created_on >= SPLIT_TIME].hours
    )
    assert (
        predictions.predicted_hours >= 0
    ).all() and predictions.actual_hours.count() >= 1000
    median = outcomes[
        (outcomes.created_on < SPLIT_TIME) & (outcomes.closed_on < SPLIT_TIME)
    ].hours.median()

    def mean_absolute_log_error(predicted):
        return (np.log1p(predicted) - np.log1p(predictions.actual_hours)).abs().mean()

    assert mean_absolute_log_error(
        predictions.predicted_hours
    ) <= 0.95 * mean_absolute_log_error(median)


def test_assignee_recommendations_beat_popularity_baseline(spark, large, outcomes):
    assignments_sql = f"""
        SELECT issue_id, value, greatest(c.created_on, i.created_on) < '{SPLIT_TIME}' AS is_past
        FROM ({build_query("tracked_changes")}) AS c JOIN ({OUTCOMES_SQL}) AS i ON i.id = issue_id
        WHERE prop_key = 'assigned_to' AND value IS NOT NULL ORDER BY c.id, detail_id"""
    assignments = run_sql(large, assignments_sql).to_pandas()
    training_counts = Counter(assignments[assignments.is_past].value)
    recommendations = (
        to_pandas(assignment.recommend_assignees(spark, large)).groupby("id").agg(set)
    )
    assert list(recommendations.index) == list(
        outcomes[outcomes.created_on >= SPLIT_TIME].index
    )
    assert all(ranks == {1, 2, 3} for ranks in recommendations.place)
    assert all(
        len(assignees) == 3 and assignees <= training_counts.keys()
        for assignees in recommendations.assignee
    )

    labeled = recommendations.join(
        assignments.groupby("issue_id").value.first(), how="inner"
    )
    hits = sum(
        first_assignee in assignees
        for first_assignee, assignees in zip(labeled.value, labeled.assignee)
    )
    assert (
        hits
        >= 3
        * labeled.value.isin([name for name, _ in training_counts.most_common(3)]).sum()
        > 0
    )


def test_arrival_forecast_beats_recent_daily_mean(spark, large, outcomes):
    forecast = to_pandas(forecasts.forecast_arrivals(spark, large)).fillna(
        {"project": "(none)"}
    )
    issues = outcomes.fillna({"project": "(none)"})
    training = issues[issues.created_on < "2024-04-17"]
    arrivals = Counter(zip(issues.project, issues.created_on.dt.date))
    assert Counter(forecast.project) == dict.fromkeys(training.project, 14)
    assert list(forecast.actual) == [
        arrivals[key] for key in zip(forecast.project, forecast.date)
    ]
    recent_counts = forecast.project.map(
        Counter(training[training.created_on >= "2024-03-20"].project)
    )
    squared_error = ((forecast.forecast - forecast.actual) ** 2).sum()
    assert squared_error <= 0.95 * ((recent_counts / 28 - forecast.actual) ** 2).sum()


def test_clearance_forecast_is_accurate_in_two_week_backtest(spark, large):
    history = History(Tracker(spark, large), as_of=date(2024, 4, 16))
    forecast = to_pandas(forecasts.forecast_backlog_clearance(spark, history))
    actuals_sql = f"""
        SELECT project, count(*) AS were_open, count(*) FILTER (n_days < 15) AS did_close
        FROM (SELECT first(project ORDER BY date) AS project, count(*) AS n_days
              FROM ({build_query("open_issue_days")})
              WHERE date BETWEEN '2024-04-15' AND '2024-04-29'
              GROUP BY id HAVING min(date) = '2024-04-15')
        GROUP BY project"""
    joined = forecast.merge(
        run_sql(large, actuals_sql).to_pandas(), on="project", how="outer"
    )
    assert list(joined.n_open) == list(joined.were_open)
    assert joined.n_closing_soon.sum() == pytest.approx(
        joined.did_close.sum(), rel=0.15
    )
    assert joined.n_closing_soon.corr(joined.did_close) > 0.95
    quantiles = forecast[list(forecasts.CLEARANCE_QUANTILES)].fillna(date.max)
    assert all(
        history.as_of <= lower <= middle <= upper
        for lower, middle, upper in quantiles.values
    )


@pytest.mark.parametrize("extract", ["awkward", "large"])
def test_clusters_explain_substantial_variance(spark, request, extract):
    source = request.getfixturevalue(extract)
    issue_days_sql = f"""
        SELECT project, coalesce(status, '(none)') AS status, count(*) AS n
        FROM ({build_query("open_issue_days")}) WHERE project IS NOT NULL GROUP BY ALL"""
    counts = (
        run_sql(source, issue_days_sql)
        .to_pandas()
        .set_index(["project", "status"])
        .n.unstack()
    )
    profiles = counts.div(counts.sum(axis=1), axis=0).fillna(0)
    clusters = (
        to_pandas(patterns.cluster_projects(spark, source))
        .set_index("project")
        .sort_index()
    )
    assert clusters.n_issue_days.to_dict() == counts.sum(axis=1).to_dict()
    assert set(clusters.cluster_no) <= set(range(5))
    residuals = profiles - profiles.groupby(clusters.cluster_no).transform("mean")
    np.testing.assert_allclose(
        clusters.distance, np.linalg.norm(residuals, axis=1), atol=1e-9
    )
    assert (clusters.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_unusual_editing_flags_bulk_close_but_not_steady_bot_activity(spark, tmp_path):
    person = 1
    bot = 2
    first_day = datetime(2024, 2, 1, 9)
    journals, details = [], []

    def add_journal(user, timestamp):
        journals.append(
            make_journal(len(journals) + 1, len(journals) % 90, timestamp, user_id=user)
        )

    for day in range(40):
        for user, n_edits in ((person, 2 + day % 3), (bot, 80 + day % 7)):
            for i in range(n_edits):
                add_journal(user, first_day + timedelta(days=day, minutes=5 * i))
    for i in range(40):
        add_journal(person, first_day + timedelta(days=20, hours=3, minutes=i))
        details.append(make_detail(len(journals), len(journals), "status_id", "1", "5"))

    tables = {**make_example_tables(), "journals": journals, "journal_details": details}
    flagged_df = patterns.unusual_editing(
        spark, write_extract(tmp_path, **tables)
    ).where("is_unusual")
    actual = collect_sorted_rows(flagged_df.select("user", "day", "reason"))
    assert actual == [("ann", date(2024, 2, 21), "closing")]


def test_unusual_editing_features_match_reference_sql(spark, awkward):
    closed_sql = f"({build_query('closed_names')})"
    features_sql = f"""
        SELECT "user", CAST(created_on AS DATE) AS day, count(*) AS n_journals,
               count(DISTINCT issue_id) AS n_issues, count(*) FILTER (closes) AS n_closings,
               max(in_minute) AS peak_per_minute
        FROM (SELECT id, "user", issue_id, created_on,
                     bool_or(property = 'attr' AND prop_key = 'status' AND value IN {closed_sql}
                             AND (old_value IN {closed_sql}) IS NOT TRUE) AS closes,
                     count(*) OVER (PARTITION BY "user", date_trunc('minute', created_on))
                       AS in_minute
              FROM ({build_query("published_changes")}) GROUP BY 1, 2, 3, 4)
        GROUP BY ALL"""
    scored_df = patterns.unusual_editing(spark, awkward)
    assert_matches_sql(
        scored_df.drop("score", "reason", "is_unusual"), awkward, features_sql
    )


@pytest.mark.parametrize(
    "model, output",
    [
        (closing.predict_timely_close, ["id", "probability"]),
        (closing.predict_lead_time, ["id", "predicted_hours"]),
        (assignment.recommend_assignees, ["id", "place", "assignee"]),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward, tmp_path, model, output
):
    tables = make_edge_case_tables(seed=1)
    holdout_ids = {
        issue["id"]
        for issue in tables["issues"]
        if (issue["created_on"] or SPLIT_TIME) >= SPLIT_TIME
    }
    holdout_journal_ids = {
        journal["id"]
        for journal in tables["journals"]
        if journal["journalized_id"] in holdout_ids
    }
    for detail in tables["journal_details"]:
        if detail["journal_id"] in holdout_journal_ids:
            detail["value"] = "4"
    scores = collect_sorted_rows(
        model(spark, write_extract(tmp_path, **tables)).select(*output)
    )
    assert scores and all(None not in row for row in scores)
    assert scores == [
        pytest.approx(row)
        for row in collect_sorted_rows(model(spark, awkward).select(*output))
    ]


def test_future_issues_do_not_leak_into_arrival_forecast(spark, awkward):
    start = date(2024, 4, 17)
    columns = ["project", "date", "forecast"]
    point_in_time_df = forecasts.forecast_arrivals(
        spark, History(Tracker(spark, awkward), start), start
    )
    full_history_df = forecasts.forecast_arrivals(spark, awkward).select(*columns)
    assert collect_sorted_rows(point_in_time_df.select(*columns)) == [
        pytest.approx(row) for row in collect_sorted_rows(full_history_df)
    ]


@pytest.mark.parametrize("model", MODELS)
def test_insufficient_history_yields_finite_or_no_results(
    spark, tmp_path, empty, model
):
    tracker = Tracker(spark, write_extract(tmp_path, **make_example_tables()))
    for row in collect_sorted_rows(model(spark, History(tracker, date(2024, 1, 3)))):
        assert all(np.isfinite(value) for value in row if isinstance(value, float))
    assert model(spark, empty).isEmpty()
