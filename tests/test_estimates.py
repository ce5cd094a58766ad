"""Sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from issuetrail.definitions import build_query
from issuetrail.reports import estimates
from tests.support.compare import collect_sorted_rows, run_sql

JOURNALS_SQL = "(FROM journals WHERE journalized_type = 'Issue')"


@pytest.fixture(params=["awkward", "largest sample"])
def source(request, awkward, samples):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def test_active_users(spark, source):
    exact_sql = f"""
        SELECT project_id, CAST(date_trunc('month', j.created_on) AS DATE) AS month,
               count(*), count(DISTINCT user_id)
        FROM {JOURNALS_SQL} AS j JOIN issues ON issues.id = journalized_id
        GROUP BY GROUPING SETS ((project_id, month), (project_id))"""
    assert collect_sorted_rows(estimates.approx_active_users(spark, source)) == [
        (*row, pytest.approx(n_users, rel=0.05, abs=2))
        for *row, n_users in collect_sorted_rows(run_sql(source, exact_sql))
    ]


def test_rolling_activity_reads_from_stored_summaries(spark, source, target):
    exact_sql = f"""
        SELECT date, n_days, count(*), count(DISTINCT journalized_id), count(DISTINCT user_id)
        FROM (SELECT DISTINCT CAST(created_on AS DATE) AS date, unnest([7, 28]) AS n_days
              FROM {JOURNALS_SQL})
        JOIN {JOURNALS_SQL} ON CAST(created_on AS DATE) BETWEEN date - n_days + 1 AND date
        GROUP BY ALL"""
    result_df = estimates.approx_rolling_activity(spark, source, target)
    assert all(target in path for path in result_df.inputFiles())
    assert collect_sorted_rows(result_df) == [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=3) for n in row[3:]))
        for row in collect_sorted_rows(run_sql(source, exact_sql))
    ]


def test_status_duration_quantiles(spark, source):
    exact_sql = f"""
        SELECT status, list(seconds ORDER BY seconds)
        FROM ({build_query("status_spells")}) WHERE has_ended GROUP BY status"""
    durations = dict(collect_sorted_rows(run_sql(source, exact_sql)))
    actual = collect_sorted_rows(
        estimates.approx_status_duration_quantiles(spark, source)
    )
    assert [row[:2] for row in actual] == [
        (status, len(values)) for status, values in durations.items()
    ]
    for status, n_intervals, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(durations[status], estimate)
                <= (probability + 0.01) * n_intervals + 1
            )
            assert (
                bisect_right(durations[status], estimate)
                >= (probability - 0.01) * n_intervals - 1
            )


def test_heavy_hitters(spark, source):
    exact_sql = f"""
        SELECT kind, id, count(*)
        FROM (SELECT unnest(['issue', 'user']) AS kind, unnest([journalized_id, user_id]) AS id
              FROM {JOURNALS_SQL})
        GROUP BY ALL"""
    counts = {
        (kind, key): n
        for kind, key, n in collect_sorted_rows(run_sql(source, exact_sql))
    }
    total = sum(counts.values()) // 2
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_hitters(spark, source))
    }
    assert (
        actual.keys() >= {key for key, n in counts.items() if n >= total / 100} > set()
    )
    for key, (estimate, reported_total) in actual.items():
        assert total / 200 <= counts[key] <= estimate <= counts[key] + total / 200
        assert reported_total == total
