"""Validate sketches against exact results and models against holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.functions.predicates import in_window, loaded_by
from metricroll.models.anomalies import find_anomalies
from metricroll.models.baseline import compare_with_baseline, fit_baseline
from metricroll.models.nowcast import nowcast
from metricroll.models.profiles import cluster_profiles
from metricroll.models.running_baseline import compare_with_running_baseline
from metricroll.operators.counts import PLACEMENT_FLAGS
from metricroll.queries import estimates
from metricroll.queries.common import JANUARY, offers
from metricroll.queries.common_sql import (
    COUNTABLE_EVENT_FILTER,
    HOUR_EXPR,
    KNOWN_SERIES_FILTER,
    SERIES_COLUMNS_SQL,
    between,
    null_safe_join_condition,
    seen_at,
)
from metricroll.reports.sketches import heavy_hitter_series
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import HOUR as ONE_HOUR
from tests.helpers import ts, connect_duckdb, event, make_events_df, collect_sorted

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir", "empty_dir"]
)


@pytest.fixture
def ask(request, spark, tables):
    """Yield a function that runs a query, registers its output in DuckDB as ``result`` and returns a SQL runner."""
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:

        def run_query(query):
            connection.register("result", query(spark, data_dir).toArrow())
            return lambda sql: connection.execute(sql).fetchall()

        yield run_query


def is_close(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(2, rel_tol * exact) and (
        exact > 0 or estimate == 0
    )


@parametrize_datasets
def test_grid_sizes_are_within_five_percent(ask):
    run_sql = ask(estimates.approx_grid_size)
    flags = ", ".join(
        f"if({column} > 1, 1, 0) AS {flag}" for flag, column in PLACEMENT_FLAGS.items()
    )
    assert [row[0] for row in run_sql("FROM result")] == [
        "short",
        "standard",
        "wide",
        "offer",
    ]
    for layout, n_series, n_points in run_sql("FROM result"):
        columns = ", ".join(estimates.LAYOUTS[layout].series)
        exact = len(
            run_sql(
                f"SELECT DISTINCT {columns} FROM (SELECT *, {flags} FROM offers_served WHERE {KNOWN_SERIES_FILTER})"
            )
        )
        assert is_close(n_series, exact, 0.05) and n_points == 24 * n_series


@parametrize_datasets
def test_weekly_distinct_counts_are_within_five_percent(ask):
    rows = ask(estimates.approx_distinct_events)(f"""
        SELECT value, n, approx_events, events, approx_offers, offers FROM result FULL JOIN (
            SELECT institution_id, date_trunc('week', served_ts)::DATE AS week_start, count(served_id) AS n,
                   count(DISTINCT served_id) AS events, count(DISTINCT offer_id) AS offers
            FROM offers_served WHERE served_ts IS NOT NULL GROUP BY ALL
        ) exact ON {null_safe_join_condition("institution_id, week_start", "result", "exact")}
    """)
    assert all(
        row[0] == row[1] and is_close(*row[2:4], 0.05) and is_close(*row[4:], 0.05)
        for row in rows
    )


@parametrize_datasets
def test_delay_quantiles_are_observed_values_within_rank_tolerance(ask):
    rows = ask(estimates.approx_delay_quantiles)("""
        SELECT delays, n_rows, max_seconds, p50_seconds, p95_seconds, p99_seconds FROM result FULL JOIN (
            SELECT updated_ts::DATE AS load_day,
                   list(floor((epoch_us(updated_ts) - epoch_us(served_ts)) / 1e6)) AS delays
            FROM offers_served WHERE served_ts IS NOT NULL AND updated_ts IS NOT NULL GROUP BY ALL
        ) USING (load_day)
    """)
    for delays, n_rows, max_delay, *quantiles in rows:
        assert (n_rows, max_delay) == (len(delays), max(delays))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in delays
            assert np.mean(np.less_equal(delays, value)) >= probability - 0.005
            assert np.mean(np.less(delays, value)) <= probability + 0.005


@parametrize_datasets
def test_heavy_hitters_include_all_frequent_series_and_exclude_rare_ones(ask):
    rows = ask(estimates.approx_heavy_series)(f"""
        SELECT n, sum(n) OVER (), approx_value, n_events FROM result FULL JOIN (
            SELECT {SERIES_COLUMNS_SQL}, count(*) AS n FROM offers_served WHERE served_id IS NOT NULL GROUP BY ALL
        ) exact ON {null_safe_join_condition(SERIES_COLUMNS_SQL, "result", "exact")}
    """)
    for count, total, estimate, n_events in rows:
        if estimate is None:
            assert count < 0.005 * total
        else:
            assert (
                count >= 0.004 * total
                and abs(estimate - count) <= 0.001 * total
                and n_events == total
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    institution_id = (
        F.when(F.col("id") % 200 == 0, -1)
        .when(F.col("id") % 300 == 1, -2)
        .otherwise(F.col("id"))
    )
    series_columns = dict.fromkeys(STANDARD_METRIC.series, institution_id)
    events_df = spark.range(300_000).withColumns(
        {"served_id": F.col("id"), **series_columns}
    )
    ((heavy_hitter_id, estimate),) = collect_sorted(
        heavy_hitter_series(events_df, STANDARD_METRIC),
        "institution_id",
        "approx_value",
    )
    assert heavy_hitter_id == -1 and abs(estimate - 1500) <= 150


@pytest.mark.parametrize(
    ("tables", "error_ratio"),
    [("small_dir", 1), ("medium_dir", 0.7), ("odd_dir", None), ("empty_dir", None)],
)
def test_nowcast_outperforms_partial_counts(ask, error_ratio):
    run_sql = ask(estimates.open_hours_nowcast)
    as_of_filter = seen_at("2024-01-28 11:00")
    expected_sql = f"""
        SELECT known.institution_id, hour, count(served_id) FILTER ({as_of_filter}), count(served_id)
        FROM (SELECT DISTINCT institution_id FROM offers_served WHERE {COUNTABLE_EVENT_FILTER} AND {as_of_filter}) known
        JOIN range(TIMESTAMP '2024-01-24 11:00', TIMESTAMP '2024-01-28 11:00', INTERVAL 1 HOUR) hours(hour) ON true
        LEFT JOIN offers_served o ON {HOUR_EXPR} = hour AND {null_safe_join_condition("institution_id", "o", "known")}
        GROUP BY ALL ORDER BY ALL
    """
    assert run_sql("SELECT * EXCLUDE (estimate) FROM result ORDER BY ALL") == run_sql(
        expected_sql
    )
    assert (
        run_sql(
            "FROM result WHERE (isfinite(estimate) AND estimate >= seen_value) IS NOT TRUE"
        )
        == []
    )
    if error_ratio:
        (errors,) = run_sql(
            "SELECT sum((estimate - final_value) ** 2), sum((seen_value - final_value) ** 2) FROM result"
        )
        assert errors[0] < error_ratio * errors[1]


@pytest.mark.parametrize(
    ("tables", "has_rhythm"),
    [
        ("small_dir", True),
        ("medium_dir", True),
        ("odd_dir", False),
        ("empty_dir", False),
    ],
)
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(ask, has_rhythm):
    run_sql = ask(estimates.hourly_volume_forecast)
    training_filter = between("2024-01-01", "2024-01-24")
    run_sql(f"""
        CREATE TABLE expected AS
        WITH counts AS (SELECT {HOUR_EXPR} AS own, {SERIES_COLUMNS_SQL}, count(served_id) AS n FROM offers_served GROUP BY ALL)
        SELECT hour, known.*, coalesce(now.n, 0) AS value, coalesce(earlier.n, 0) AS last_week
        FROM (
            SELECT {SERIES_COLUMNS_SQL}, count(*) / 552 AS mean FROM offers_served WHERE {COUNTABLE_EVENT_FILTER} AND {training_filter} GROUP BY ALL
        ) known
        JOIN range(TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) hours(hour) ON true
        LEFT JOIN counts now ON now.own = hour AND {null_safe_join_condition(SERIES_COLUMNS_SQL, "now", "known")}
        LEFT JOIN counts earlier ON earlier.own = hour - INTERVAL 168 HOUR AND {null_safe_join_condition(SERIES_COLUMNS_SQL, "earlier", "known")}
    """)
    actual = run_sql(
        f"SELECT hour, {SERIES_COLUMNS_SQL}, value, forecast FROM result ORDER BY ALL"
    )
    assert [row[:-1] for row in actual] == run_sql(
        f"SELECT hour, {SERIES_COLUMNS_SQL}, value FROM expected ORDER BY ALL"
    )
    assert all(0 <= row[-1] < np.inf for row in actual)
    if has_rhythm:
        (baseline_errors,) = run_sql(
            "SELECT sum((mean - value) ** 2), sum((last_week - value) ** 2) FROM expected"
        )
        assert sum((forecast - value) ** 2 for *_, value, forecast in actual) < min(
            baseline_errors
        )


def test_models_do_not_leak_future_data(spark, small_dir):
    events_df = offers(spark, small_dir)
    as_of = estimates.NOWCAST_TIME

    def collect_nowcast(df):
        return collect_sorted(nowcast(df, STANDARD_METRIC, "institution_id", as_of))

    def collect_baseline(df):
        return collect_sorted(
            fit_baseline(df, STANDARD_METRIC, estimates.TRAINING_WINDOW)
        )

    assert collect_nowcast(events_df) == collect_nowcast(
        events_df.filter(loaded_by(as_of)).repartition(3)
    )
    assert collect_baseline(events_df) == collect_baseline(
        events_df.filter(in_window("served_ts", estimates.TRAINING_WINDOW)).repartition(
            3
        )
    )


@pytest.mark.parametrize(
    ("tables", "spread_ratio"),
    [("small_dir", 0.7), ("medium_dir", 0.7), ("odd_dir", 1), ("empty_dir", None)],
)
def test_clusters_are_compact_and_series_are_assigned_to_nearest_centroid(
    ask, spread_ratio
):
    rows = ask(estimates.series_profile_clusters)(f"""
        SELECT hours, n_events, cluster_no, distance FROM result FULL JOIN (
            SELECT {SERIES_COLUMNS_SQL}, list(hour(served_ts)) AS hours FROM offers_served WHERE {COUNTABLE_EVENT_FILTER}
            GROUP BY ALL HAVING count(*) >= 24
        ) exact ON {null_safe_join_condition(SERIES_COLUMNS_SQL, "result", "exact")}
    """)
    if spread_ratio is None:
        assert rows == []
        return
    hours, n_events, clusters, distances = zip(*rows)
    assert list(n_events) == list(map(len, hours)) and set(clusters) == {0, 1, 2, 3}
    profiles = np.array(
        [
            np.bincount(series_hours, minlength=24) / len(series_hours)
            for series_hours in hours
        ]
    )
    centroids = np.array(
        [profiles[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1)) == list(clusters)
    assert np.allclose(centroid_distances.min(axis=1), distances)
    assert (
        np.square(distances).sum()
        <= spread_ratio * np.square(profiles - profiles.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("n_shapes", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, n_shapes):
    peaks = [0] * 200 + list(range(n_shapes))
    rows = [{"peak": peak, "profile": list(np.eye(24)[peak])} for peak in peaks]
    profiles_df = create_small_df(spark, rows, "peak int, profile array<double>")
    assignments = cluster_profiles(profiles_df).distinct().collect()
    assert len(assignments) == len({row.cluster_no for row in assignments}) == n_shapes
    assert all(row.distance == 0 for row in assignments)


def test_only_injected_drop_and_burst_raise_alerts(spark):
    # Synthetic traffic with daily seasonality. Series 0 drops to zero for a day, and series 1 bursts for two hours.
    rates = np.tile(3 + 2 * np.sin(np.arange(JANUARY.hours) * np.pi / 12), (12, 1))
    rates[0, 600:624] = 0
    rates[1, 650:652] *= 10
    counts = np.random.default_rng(4).poisson(rates)
    times = [JANUARY.start + hour * ONE_HOUR for hour in range(JANUARY.hours)]
    rows = [
        event(times[hour], series)
        for (series, hour), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    events_df = make_events_df(spark, rows)

    baseline_df = fit_baseline(events_df, STANDARD_METRIC, estimates.TRAINING_WINDOW)
    comparison_df = compare_with_baseline(
        events_df, STANDARD_METRIC, baseline_df, estimates.HOLDOUT_WINDOW
    )
    drop, burst = (
        find_anomalies(comparison_df, STANDARD_METRIC)
        .orderBy("institution_id")
        .collect()
    )
    assert [(drop.institution_id, drop.kind), (burst.institution_id, burst.kind)] == [
        (0, "drop"),
        (1, "burst"),
    ]
    assert abs(
        drop.first_hour - ts("2024-01-26")
    ) <= 3 * ONE_HOUR and drop.raised_hour <= ts("2024-01-26 06:00")
    assert abs(drop.last_hour - ts("2024-01-26 23:00")) <= 3 * ONE_HOUR
    assert (burst.raised_hour, burst.last_hour) == (
        ts("2024-01-28 02:00"),
        ts("2024-01-28 03:00"),
    )


def test_running_baseline_detects_early_drop_and_new_series_burst_without_leakage(
    spark,
):
    # Synthetic traffic with daily seasonality. Series 0 is zero on 10 January; series 1 starts on the 25th and bursts.
    rates = np.tile(3 + 2 * np.sin(np.arange(JANUARY.hours) * np.pi / 12), (12, 1))
    rates[0, 216:240] = rates[1, :576] = 0
    rates[1, 610:613] *= 15
    counts = np.random.default_rng(4).poisson(rates)
    times = [JANUARY.start + hour * ONE_HOUR for hour in range(JANUARY.hours)]
    rows = [
        event(times[hour], series)
        for (series, hour), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    events_df = make_events_df(spark, [*rows, event("2019-05-01", 2)])

    comparison_df = compare_with_running_baseline(events_df, STANDARD_METRIC)
    drop, burst = (
        find_anomalies(comparison_df, STANDARD_METRIC)
        .orderBy("institution_id")
        .collect()
    )
    assert [(drop.institution_id, drop.kind), (burst.institution_id, burst.kind)] == [
        (0, "drop"),
        (1, "burst"),
    ]
    assert ts("2024-01-10") <= drop.raised_hour <= ts("2024-01-10 06:00")
    assert ts("2024-01-26 10:00") <= burst.raised_hour <= ts("2024-01-26 12:00")

    truncated_df = compare_with_running_baseline(
        events_df.filter("served_ts < '2024-01-05'"), STANDARD_METRIC
    )
    forecasts = [
        collect_sorted(df, "hour", "institution_id", F.round("forecast", 6))
        for df in (truncated_df, comparison_df)
    ]
    assert forecasts[0] == forecasts[1][: len(forecasts[0])]


def test_clustering_logs_non_convergence(spark, caplog):
    rows = [
        {"profile": list(profile)}
        for profile in np.random.default_rng(0).dirichlet(np.ones(24), 200)
    ]
    cluster_profiles(
        create_small_df(spark, rows, "profile array<double>"),
        starts=1,
        max_iterations=1,
    )
    assert "had not settled" in caplog.text


@parametrize_datasets
def test_alerts_are_internally_consistent(ask):
    assert ask(estimates.series_anomaly_alerts)("""
        FROM result
        WHERE (raised_hour BETWEEN first_hour AND last_hour AND (kind = 'drop') = (value < expected)) IS NOT TRUE
    """) == []
