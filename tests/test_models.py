"""Tests for fitted models against brute-force results, synthetic patterns and holdout months."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from platebook.models import adoption, weekdays
from platebook.models.adoption import fit_adoption_curves
from platebook.models.anomalies import detect_daily_anomalies
from platebook.models.forecast import backtest_forecasts, forecast_ahead
from platebook.models.fuel import impute_fuel_mix, predict_fuels
from platebook.models.segments import regional_segments
from platebook.models.spelling import spelling_groups
from platebook.models.weekdays import weekday_adjusted_volumes
from platebook.queries import estimates
from platebook.queries.sql_parts import CLEANED_SQL, VOLUME_SQL, star_join_sql
from platebook.schema import FACT_TABLE
from platebook.sources.tables import read_star
from tests.support import (
    make_registration,
    date_range,
    feed,
    rows,
    run_sql,
    fetch_sql_rows,
    make_star,
)

WEEKDAY_PATTERN = (3, 2, 2, 2, 4, 1, 0)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(5)
    # Synthetic names unaffected by cleaning: random names, a long edit chain and very long names.
    names = ["".join(rng.choices("01型😀", k=rng.randint(4, 7))) for _ in range(300)]
    names += ["7" * length for length in range(3, 90)]
    names += ["8" * 999 + suffix for suffix in ("", "1", "22")]
    volumes = Counter(names + rng.choices(names, k=200))

    components = {name: {name} for name in volumes}
    for left, right in combinations([name for name in volumes if len(name) >= 5], 2):
        if is_one_edit_apart(left, right):
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    expected = [
        (
            name,
            volumes[name],
            min(members, key=lambda member: (-volumes[member], member)),
            len(members),
            sum(volumes[member] for member in members),
        )
        for name, members in sorted(components.items())
    ]
    raw_df = feed(
        spark,
        [make_registration("2020-01-01", maker=name) for name in volumes.elements()],
    )
    assert rows(spelling_groups(raw_df)) == expected


def test_weekday_adjustment_recovers_known_levels(spark):
    days = date_range(date(2014, 12, 30), date(2015, 6, 3))
    records = [(day, day.month * WEEKDAY_PATTERN[day.weekday()], {}) for day in days]
    single_observation = (date(2015, 3, 2), 10, {"state": ""})
    adjusted_df = weekday_adjusted_volumes(
        make_star(spark, [*records, single_observation])
    )

    days_per_month = Counter(day.year * 100 + day.month for day in days)
    expected = {
        ("Caldrith", month): 2 * (month % 100) * num_days
        for month, num_days in days_per_month.items()
    }
    expected["", 201503] = 10 / (5 * 7) * 31
    assert {row[:2]: row[3] for row in rows(adjusted_df)} == pytest.approx(
        expected, rel=1e-9
    )


def test_adoption_curves_satisfy_likelihood_equations(spark, data_dir):
    observations_by_state = defaultdict(list)
    for state, *observation in fetch_sql_rows(
        data_dir,
        f"""SELECT state, year(date_reg) - 2019 + (month(date_reg) - 1) / 12, count(*),
                   count(*) FILTER (fuel = 'Electric')
            FROM {CLEANED_SQL} WHERE state <> 'Dealer Portal' GROUP BY ALL""",
    ):
        observations_by_state[state].append(observation)
    curves = estimates.electric_adoption_curve(spark, data_dir).collect()
    assert sorted(curve.state for curve in curves) == sorted(observations_by_state)
    for curve in curves:
        time, total, electric = np.array(observations_by_state[curve.state]).T
        assert curve[1:3] == (total.sum(), electric.sum())
        time_diffs = np.subtract.outer(time[electric > 0], time[electric < total])
        assert (curve.start_share is not None) == (
            (time_diffs < 0).any() and (time_diffs > 0).any()
        )
        if curve.start_share is not None:
            odds = (
                curve.start_share
                / (1 - curve.start_share)
                * curve.yearly_odds_ratio**time
            )
            residual = electric - total * odds / (1 + odds)
            assert [residual.sum(), residual @ time] == pytest.approx([0, 0], abs=1e-7)


def test_adoption_curve_is_exact_for_nearly_separated_data(spark):
    fuels_by_day = {
        "2019-01-15": ["petrol"] * 500 + ["electric"],
        "2019-02-15": [None] + ["ELECTRIC"] * 500,
    }
    records = [
        make_registration(day, fuel=fuel)
        for day, fuels in fuels_by_day.items()
        for fuel in fuels
    ]
    separated_records = [
        make_registration("2019-01-15", state=""),
        make_registration("2020-01-15", state="", fuel="electric"),
    ]
    no_fit, steep_fit = rows(
        fit_adoption_curves(feed(spark, records + separated_records))
    )
    assert no_fit == ("", 2, 1, None, None)
    assert steep_fit[3:] == pytest.approx((1 / 501, 500.0**24), rel=1e-8)


def test_forecasts_outperform_monthly_mean_baseline(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    forecasts = estimates.forecast_maker_volume(spark, dataset_dir).collect()
    months = sorted({row.month_year_sort for row in forecasts})
    baseline = dict(
        fetch_sql_rows(
            dataset_dir,
            f"""WITH wh_date AS (FROM main.wh_date WHERE month_year_sort < {months[0]})
                SELECT maker, {VOLUME_SQL} / (SELECT count(DISTINCT month_year_sort) FROM wh_date)
                FROM {star_join_sql("date", "model")} GROUP BY maker""",
        )
    )
    assert len(months) == 12
    assert Counter(row.maker for row in forecasts) == dict.fromkeys(baseline, 12)
    total_abs_error = sum(abs(row.actual - row.forecast) for row in forecasts)
    assert total_abs_error < 0.7 * sum(
        abs(row.actual - baseline[row.maker]) for row in forecasts
    )


def test_holdout_months_do_not_leak_into_forecasts(spark, data_dir):
    star = read_star(spark, data_dir)
    forecasts = rows(backtest_forecasts(star))
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in forecasts)
    is_holdout = F.col("month_year_sort") >= min(row[1] for row in forecasts)
    inflated_df = star.fact.join(star.calendar, "date_key").withColumn(
        "registration_count",
        F.col("registration_count") * F.when(is_holdout, 100).otherwise(1),
    )
    rerun_forecasts = rows(
        backtest_forecasts(
            star.with_table(FACT_TABLE, inflated_df.select(star.fact.columns))
        )
    )
    assert [row[3] for row in rerun_forecasts] == pytest.approx(
        [row[3] for row in forecasts]
    )
    assert [row[2] for row in rerun_forecasts] == [100 * row[2] for row in forecasts]


def test_forecasts_preserve_seasonality_and_ignore_outlier_months(spark):
    months = [
        date(year, month, 1) for year in range(2012, 2018) for month in range(1, 13)
    ]
    records = [(day, 2_000 if day.month == 12 else 1_000, {}) for day in months]
    records[-3] = (months[-3], 0, {})
    records[-5] = (months[-5], 50_000, {})
    forecasts = rows(forecast_ahead(make_star(spark, records), horizon=2))
    assert [row[:2] for row in forecasts] == [("Tavrino", 201712), ("Tavrino", 201801)]
    assert [row[2] for row in forecasts] == pytest.approx([2_000, 1_000], rel=0.05)
    assert rows(backtest_forecasts(make_star(spark, records[:13]))) == []


def test_forecast_starts_after_last_complete_month(small_market):
    assert set(
        rows(forecast_ahead(small_market.star, horizon=1), "month_year_sort")
    ) == {(202103,)}


def test_fit_raises_when_it_does_not_converge(monkeypatch):
    for module in (adoption, weekdays):
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        adoption._fit_logistic(np.arange(3.0), np.full(3, 100), np.array([1, 20, 90]))
    with pytest.raises(ArithmeticError, match="not settled"):
        weekdays._fit_levels(np.arange(14.0).reshape(2, 7), np.full((2, 7), 4))


def test_fuel_predictions_use_backoff_and_hold_out_latest_year(spark):
    records = [make_registration("2024-01-01")] * 70 + [
        make_registration("2024-01-01", type="van", fuel="diesel")
    ] * 30
    records += [
        make_registration("2024-01-01", type="coupe", fuel="diesel"),
        make_registration("2024-01-01", fuel=None),
    ]
    records += [make_registration("2025-01-01", maker="OKKARO", fuel="electric")] * 5
    records += [
        make_registration("2026-01-01", maker="OKKARO", model="NEW", fuel="electric")
    ]
    records += [make_registration("2026-01-01", maker="OKKARO", model="NEW", fuel=" ")]
    records += [make_registration("2026-01-01", maker="NEW", fuel="hydrogen")] * 200
    assert rows(predict_fuels(feed(spark, records))) == [
        ("New", "Quillo", "Saloon", 0, 200, "Petrol", 0),
        ("Okkaro", "New", "Saloon", 1, 1, "Electric", 1),
        ("Okkaro", "Quillo", "Saloon", 0, 0, "Electric", 0),
        ("Tavrino", "Quillo", "Coupe", 0, 0, "Petrol", 0),
        ("Tavrino", "Quillo", "Saloon", 1, 0, "Petrol", 0),
        ("Tavrino", "Quillo", "Van", 0, 0, "Diesel", 0),
    ]
    untrained_df = predict_fuels(feed(spark, records[-1:]))
    assert rows(untrained_df) == [("New", "Quillo", "Saloon", 0, 1, None, 0)]


def test_imputation_replaces_only_unknown_fuels_and_preserves_total(spark):
    records = [
        make_registration("2025-01-01"),
        make_registration("2025-01-01", fuel="diesel"),
        make_registration("2025-01-01", fuel="diesel"),
    ]
    records += [
        make_registration("2025-01-01", fuel=" "),
        make_registration("2025-01-01", model="NEW", fuel=None),
    ]
    records += [make_registration("2026-01-01", model="NEW", fuel="electric")]
    assert rows(impute_fuel_mix(feed(spark, records))) == [
        (2025, "Diesel", 3, 1, 60.0),
        (2025, "Electric", 1, 1, 20.0),
        (2025, "Petrol", 1, 0, 20.0),
        (2026, "Electric", 1, 0, 100.0),
    ]
    assert rows(impute_fuel_mix(feed(spark, records[4:5]))) == [
        (2025, "Unknown", 1, 0, 100.0)
    ]


def test_fuel_accuracy_is_comparable_to_mode_baseline_on_holdout_year(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    ((holdout_count, baseline_hits),) = fetch_sql_rows(
        dataset_dir,
        f"""WITH known AS (FROM {CLEANED_SQL} WHERE fuel NOT IN ('Unknown', '')),
                 training AS (FROM known WHERE year(date_reg) < 2026),
                 usual AS (SELECT maker, model, mode(fuel) AS guess FROM training GROUP BY ALL)
            SELECT count(*),
                   count(*) FILTER (fuel = coalesce(guess, (SELECT mode(fuel) FROM training)))
            FROM known LEFT JOIN usual USING (maker, model) WHERE year(date_reg) = 2026""",
    )
    predictions = estimates.infer_unknown_fuel(spark, dataset_dir).collect()
    assert sum(row.test_rows for row in predictions) == holdout_count
    assert sum(row.test_hits for row in predictions) >= 0.99 * baseline_hits


def test_each_model_is_assigned_to_nearest_weighted_centroid(spark, data_dir):
    volumes = run_sql(
        data_dir,
        f"FROM {star_join_sql('model', 'state')} WHERE state <> 'Dealer Portal'",
    ).to_pandas()
    pivot = volumes.pivot_table(
        "registration_count", ["maker", "model"], "state", "sum", 0
    )
    segments = (
        estimates.segment_models(spark, data_dir)
        .toPandas()
        .set_index(["maker", "model"])
    )
    assert sorted(segments.index) == sorted(pivot.index)
    segments = segments.loc[pivot.index]
    assert set(segments.segment) == {1, 2, 3, 4, 5}
    assert list(segments.registrations) == list(pivot.sum(axis=1))

    segment_totals = pivot.groupby(segments.segment).sum()
    centroids, profiles = (
        counts.div(counts.sum(axis=1), axis=0).to_numpy()
        for counts in (segment_totals, pivot)
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(pivot)), segments.segment - 1]
    assert list(segments.distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


def test_identical_profiles_share_a_segment_with_fewer_profiles_than_clusters(spark):
    volumes_by_model = {"A": (1, 2), "B": (300, 600), "C": (5, 0), "D": (1, 0)}
    records = [
        (date(2020, 1, 1), volume, {"model": model, "state": state})
        for model, state_volumes in volumes_by_model.items()
        for state, volume in zip(
            ("North", "South", "Dealer Portal"), (*state_volumes, 7)
        )
    ]
    segments = rows(
        regional_segments(make_star(spark, records)), "model", "segment", "distance"
    )
    assert [row[:2] for row in segments] == [("A", 1), ("B", 1), ("C", 2), ("D", 2)]
    assert [row[2] for row in segments] == pytest.approx([0] * 4, abs=1e-12)


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda _: [np.array([9.0, 9.0])] * 5
    )
    records = [
        (date(2020, 1, 1), volume, {"model": str(north_volume), "state": state})
        for north_volume in range(5)
        for state, volume in (("North", north_volume), ("South", 10**north_volume))
    ]
    segments = rows(regional_segments(make_star(spark, records)), "model", "segment")
    assert segments == [
        (str(north_volume), 5 - north_volume) for north_volume in range(5)
    ]


def test_flags_injected_anomalies_without_false_positives(spark):
    rng = np.random.default_rng(2)
    days = date_range(date(2015, 1, 1), date(2017, 12, 20))
    outage_days = date_range(date(2016, 4, 4), date(2016, 5, 6)) + days[-2:]
    anomaly_factors = {date(2015, 6, 10): 3.0, date(2017, 3, 9): 0.2} | dict.fromkeys(
        outage_days, 0.0
    )

    def baseline_rate(day):
        seasonality = (1.4 if day.month == 12 else 1) * (
            1.5 if pd.Timestamp(day).is_month_end else 1
        )
        return (
            (WEEKDAY_PATTERN[day.weekday()] + 0.5) * seasonality * (day.year - 2010) / 5
        )

    records = [
        (day, rng.poisson(200 * baseline_rate(day)) * anomaly_factors.get(day, 1), {})
        for day in days
    ]
    sparse_attributes = {"maker": "", "state": ""}
    records += [
        (day, rng.poisson(baseline_rate(day) / 9), sparse_attributes) for day in days
    ]
    records += [(days[-1], 1, {"maker": "Once", "state": ""})]
    anomalies_df = detect_daily_anomalies(make_star(spark, records))

    findings = {
        day: {3.0: "spike", 0.2: "dip", 0.0: "silent"}[factor]
        for day, factor in anomaly_factors.items()
    }
    partial_outages = {
        day: "dip" for day, volume, _ in records if volume and day in outage_days
    }
    expected = {
        ("maker", "Tavrino"): findings,
        ("market", "All"): findings | partial_outages,
        ("state", "Caldrith"): findings,
    }
    assert rows(anomalies_df, "subject", "member", "full_date", "finding") == sorted(
        (*series, *finding)
        for series, series_findings in expected.items()
        for finding in series_findings.items()
    )


def test_duplicated_day_is_flagged_as_market_anomaly(spark, data_root):
    star = read_star(spark, str(data_root / "sf0.1"))
    day = date(2017, 10, 11)
    duplicates_df = star.fact.join(
        star.calendar.where(F.col("full_date") == day), "date_key", "left_semi"
    )
    anomalies_df = detect_daily_anomalies(
        star.with_table(FACT_TABLE, star.fact.unionByName(duplicates_df))
    )
    assert rows(
        anomalies_df.where("subject = 'market' AND score > 0"), "full_date"
    ) == [(day,)]


def test_extreme_spike_in_sparse_series_does_not_cause_false_outages(spark):
    days = date_range(date(2015, 1, 1), date(2017, 12, 31))
    volumes = np.random.default_rng(3).poisson(0.05, len(days))
    volumes[500] = 150_000
    anomalies_df = detect_daily_anomalies(
        make_star(spark, [(*observation, {}) for observation in zip(days, volumes)])
    )
    assert set(rows(anomalies_df, "full_date", "finding")) == {(days[500], "spike")}
