"""Validate fitted models against brute-force references or by their accuracy on held-out data."""

from __future__ import annotations

import tracemalloc
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthline.errors import NotConvergedError
from hearthline.models import (
    air_baseline,
    anomalies,
    day_profiles,
    forecasts,
    occupancy,
    office_load,
    virtual_probe,
    visits,
)
from hearthline.operators import clustering
from hearthline.operators.nearest import CELL_SIZE
from hearthline.operators.vectors import k_means
from hearthline.schema import MEASURES
from hearthline.sources import tables
from hearthline.sql_fragments import MEASURE_DOUBLES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    reading,
    collect_sorted,
)


@pytest.fixture(scope="module")
def large_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def sample_readings(spark, sample_data):
    return tables.READINGS.read(spark, str(sample_data / "sf0.01"))


def load_readings_as_pandas(data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(f"""
        SELECT home_id, ts, {MEASURE_DOUBLES},
               (stored.temperature_bureau - stored.temperature_salon)::DOUBLE AS x,
               (stored.humidity_bureau - stored.humidity_salon)::DOUBLE AS y
        FROM sensor_readings AS stored""").df()


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    expected = []
    for home_id, rows in load_readings_as_pandas(data_dir).dropna().groupby("home_id"):
        values = rows[
            [name for name in MEASURES if rows[name].nunique() > 1]
        ].to_numpy()
        if len(rows) >= 20 and values.size:
            z = (values - values.mean(axis=0)) / values.std(axis=0)
            precision = np.linalg.inv(z.T @ z / len(z) + 0.01 * np.eye(z.shape[1]))
            scores = np.einsum("ni,ij,nj->n", z, precision, z).tolist()
            times = [ts.to_pydatetime() for ts in rows.ts]
            expected += [
                (home_id, ts, score) for ts, score in zip(times, scores) if score > 12
            ]
    anomalies_df = anomalies.detect_anomalous_readings(
        tables.READINGS.read(spark, data_dir), 12, 20
    )
    assert expected
    assert_same_rows(collect_sorted(anomalies_df), expected)


def reference_clipping(readings_pdf: pd.DataFrame) -> list[tuple]:
    expected = []
    for home_id, air in (
        readings_pdf.dropna(subset="air_salon").groupby("home_id").air_salon
    ):
        inliers, rounds = air.to_numpy(float), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers, rounds = inliers[~is_outlier], rounds + 1
        stats = (float(inliers.mean()), float(inliers.std()))
        expected.append(
            (home_id, rounds, len(inliers), len(air) - len(inliers), *stats)
        )
    return expected


def test_clipping_iterates_until_no_outliers_remain(spark, data_dir):
    result = air_baseline.query_clipped_air_baseline(spark, data_dir)
    assert_same_rows(
        collect_sorted(result), reference_clipping(load_readings_as_pandas(data_dir))
    )


def test_clipping_keeps_value_exactly_at_threshold(spark):
    homes = {1: [*range(40), 150, 1000, -20_000], 2: [400.1] * 9 + [5000.7], 3: [7]}
    rows = [
        reading(n, home, air_salon=v)
        for home, air in homes.items()
        for n, v in enumerate(air)
    ]
    result = air_baseline.compute_clipped_air_baseline(
        make_df(spark, "sensor_readings", rows)
    )
    assert_same_rows(collect_sorted(result), reference_clipping(pd.DataFrame(rows)))
    assert collect_sorted(result, "home_id", "rounds") == [(1, 3), (2, 0), (3, 0)]


@pytest.mark.parametrize(("base", "step"), [("1e9", "1e-5"), ("800", "1e-13")])
def test_clipping_is_numerically_stable_for_many_close_values(spark, base, step):
    sizes = (200_000, 200_002)
    air = f"cast(if(id < 0, -1e11BD, {base}BD + id * {step}BD) AS decimal(30,18)) AS air_salon"
    first, second = (
        spark.range(-1, size).selectExpr(f"{size}L AS home_id", air) for size in sizes
    )
    for size, *counts, baseline, stddev in collect_sorted(
        air_baseline.compute_clipped_air_baseline(first.union(second))
    ):
        assert counts == [1, size, 1]
        assert baseline == pytest.approx(
            float(base) + float(step) * (size - 1) / 2, rel=1e-15
        )
        assert stddev / float(step) == pytest.approx(
            ((size**2 - 1) / 12) ** 0.5, rel=1e-9
        )


def test_huber_regression_converges_to_zero_gradient(spark, data_dir):
    pdf = load_readings_as_pandas(data_dir).dropna(subset=["x", "y"])
    months = {m: rows for m, rows in pdf.groupby(pdf.ts.dt.month) if len(rows) >= 100}
    fits = collect_sorted(office_load.query_robust_drying_slope(spark, data_dir))
    assert [fit[0] for fit in fits] == [
        m for m, rows in months.items() if rows.x.nunique() > 1
    ]
    for month_no, row_count, intercept, slope in fits:
        x, y = months[month_no].x, months[month_no].y
        clipped_resid = np.clip(y - intercept - slope * x, -1, 1)
        assert row_count == len(x)
        assert (
            abs(clipped_resid.mean()) < 1e-7
            and abs((clipped_resid * x).mean()) < 1e-7 * x.std()
        )


def test_gaussian_mixture_matches_reference_em(spark, sample_data):
    x = load_readings_as_pandas(sample_data / "sf0.01").x.dropna().to_numpy()
    x = x[np.abs(x) <= 10]
    weights = np.full(2, 0.5)
    means = x.mean() + x.std() * np.array([-1, 1])
    variances = x.var()
    for _ in range(1000):
        resp = (
            weights
            * np.exp(-((x[:, None] - means) ** 2) / 2 / variances)
            / np.sqrt(variances)
        )
        resp /= resp.sum(axis=1, keepdims=True)
        weights = resp.mean(axis=0)
        means = x @ resp / resp.sum(axis=0)
        variances = (resp * (x[:, None] - means) ** 2).sum(axis=0) / resp.sum(axis=0)
    busy, idle = collect_sorted(
        office_load.query_office_load_regimes(spark, str(sample_data / "sf0.01"))
    )
    assert (idle[:2], busy[:2]) == (("idle", len(x)), ("busy", len(x)))
    assert np.allclose(
        [idle[2:], busy[2:]], np.column_stack([weights, means, np.sqrt(variances)])
    )


@pytest.mark.parametrize("excesses", [range(99), [0.1] * 200, [0.1, 0.1, 3.3] * 70])
def test_insufficient_or_degenerate_data_yields_no_regimes(spark, excesses):
    rows = [
        reading(n, temperature_bureau=1 + excess / 20)
        for n, excess in enumerate(excesses)
    ]
    assert office_load.fit_office_load_regimes(
        make_df(spark, "sensor_readings", rows)
    ).isEmpty()


def load_daily_profiles(data_dir: str) -> pd.DataFrame:
    pdf = load_readings_as_pandas(data_dir)
    group_keys = [pdf.home_id, pdf.ts.dt.date.rename("reading_date"), pdf.ts.dt.hour]
    return pdf.groupby(group_keys).air_salon.mean().unstack().dropna()


def test_similar_days_match_exact_nearest_neighbours(spark, data_dir):
    profiles = load_daily_profiles(data_dir)
    rows = collect_sorted(day_profiles.query_similar_days(spark, data_dir))
    assert len(rows) == len(profiles) * min(5, len(profiles) - 1)
    for home_id, day, rank, *neighbour, distance in rows:
        diffs = profiles.drop((home_id, day)) - profiles.loc[home_id, day]
        distances = np.sqrt((diffs**2).sum(axis=1))
        assert distance == pytest.approx(distances[tuple(neighbour)], abs=1e-6)
        assert distance == pytest.approx(sorted(distances)[rank - 1], abs=1e-6)


def test_similar_days_tree_search_has_high_recall(spark, large_dir):
    profiles = load_daily_profiles(large_dir)
    vectors = profiles.to_numpy()
    kth_distances = {
        day: np.sort(np.linalg.norm(vectors - v, axis=1))[5]
        for day, v in zip(profiles.index, vectors)
    }
    rows = collect_sorted(day_profiles.query_similar_days(spark, large_dir))
    assert len(rows) == 5 * len(profiles) > 5 * CELL_SIZE
    assert np.mean([row[-1] <= kth_distances[row[:2]] + 1e-6 for row in rows]) >= 0.95


@pytest.mark.parametrize(
    ("module", "guard", "fit"),
    [
        (office_load, "_MAX_PASSES", office_load.query_robust_drying_slope),
        (office_load, "_MAX_EM_CYCLES", office_load.query_office_load_regimes),
        (occupancy, "_MAX_PASSES", occupancy.query_occupancy_states),
        (clustering, "_MAX_PASSES", day_profiles.query_cluster_day_profiles),
    ],
)
def test_fit_raises_when_not_converged(
    spark, sample_data, monkeypatch, module, guard, fit
):
    monkeypatch.setattr(module, guard, 1)
    with pytest.raises(NotConvergedError):
        fit(spark, str(sample_data / "sf0.01"))


def test_day_cluster_inertia_is_close_to_best_k_means_restart(
    spark, large_dir, tmp_path
):
    profiles = load_daily_profiles(large_dir)
    readings = tables.READINGS.read(spark, large_dir)
    result = day_profiles.cluster_day_profiles(readings, str(tmp_path))
    members = (
        result.toPandas().set_index(["home_id", "reading_date"]).loc[profiles.index]
    )
    vectors = profiles.to_numpy()
    centroids = profiles.groupby(members.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)

    assert np.allclose(
        [air for _, air in collect_sorted(spark.read.parquet(str(tmp_path)))], centroids
    )
    assert np.allclose(
        members.distance, distances[range(len(vectors)), members.cluster_no - 1]
    )
    assert (distances.argmin(axis=1) == members.cluster_no - 1).mean() >= 0.98
    best_inertia = min(
        k_means(vectors, np.ones(len(vectors)), 4, seed, 300)[1] for seed in range(20)
    )
    assert len(centroids) == 4 and (members.distance**2).sum() <= 1.05 * best_inertia


def test_office_forecast_beats_persistence(spark, large_dir):
    pdf = forecasts.query_forecast_office_temperature(spark, large_dir).toPandas()
    mae, naive_mae = (
        pdf[["predicted", "current_temperature"]].sub(pdf.actual, axis=0).abs().mean()
    )
    assert pdf.predicted.notna().all() and mae <= 0.8 * naive_mae


def test_hot_hours_forecast_beats_persistence(spark, large_dir):
    pdf = forecasts.query_forecast_hot_hours(spark, large_dir).toPandas()
    rmse, naive_rmse = (
        pdf[["predicted", "hot_hours"]].sub(pdf.actual, axis=0).pow(2).mean() ** 0.5
    )
    assert pdf.predicted.between(0, 24).all() and rmse <= 0.95 * naive_rmse


def test_forecast_current_and_actual_values_match_reference_sql(spark, data_dir):
    def query_expected(period_exprs: str, horizon: str) -> list[tuple]:
        return connect_duckdb(data_dir).sql(f"""
            WITH office AS (FROM sensor_readings WHERE temperature_bureau IS NOT NULL),
            periods(home_id, start, figure) AS (SELECT home_id, {period_exprs} FROM office GROUP BY 1, 2)
            SELECT now.*, later.figure FROM periods now LEFT JOIN periods later
              ON later.home_id = now.home_id AND later.start = now.start + INTERVAL {horizon}
            WHERE now.start >= '2025-04-01'""").fetchall()

    hourly_df = forecasts.query_forecast_office_temperature(spark, data_dir).drop(
        "predicted"
    )
    hourly_means = "date_trunc('hour', ts), avg(temperature_bureau)"
    assert_same_rows(collect_sorted(hourly_df), query_expected(hourly_means, "3 HOUR"))
    hot_slots = (
        "count(DISTINCT epoch_us(ts) // 900000000) FILTER (temperature_bureau >= 27)"
    )
    daily_df = forecasts.query_forecast_hot_hours(spark, data_dir).drop("predicted")
    assert_same_rows(
        collect_sorted(daily_df), query_expected(f"ts::DATE, {hot_slots} / 4", "1 DAY")
    )


@pytest.mark.parametrize(
    ("forecast", "time", "figure"),
    [
        (forecasts.forecast_office_temperature, "hour_start", "current_temperature"),
        (forecasts.forecast_hot_hours, "reading_date", "hot_hours"),
    ],
)
def test_forecasts_have_no_lookahead_and_fall_back_to_persistence(
    sample_readings, forecast, time, figure
):
    cutoff = "TIMESTAMP_NTZ '2025-07-28 00:00:00'"
    truncated_df = forecast(sample_readings.where(f"ts < {cutoff}"))
    assert not truncated_df.isEmpty()
    assert_same_rows(
        collect_sorted(
            forecast(sample_readings).where(f"{time} < {cutoff}"),
            "home_id",
            time,
            "predicted",
        ),
        collect_sorted(truncated_df, "home_id", time, "predicted"),
    )
    untrained_df = forecast(sample_readings, train_before=date(2000, 1, 1))
    assert untrained_df.where(f"NOT predicted <=> {figure}").isEmpty()


def test_saved_model_is_reused_without_training_data(sample_readings, tmp_path):
    model_path = str(tmp_path / "model")
    recent_df = sample_readings.where("ts >= '2025-04-01'")
    trained = collect_sorted(
        forecasts.forecast_hot_hours(sample_readings, model_location=model_path)
    )
    assert any(hot_hours != predicted for _, _, hot_hours, _, predicted in trained)
    reloaded = collect_sorted(
        forecasts.forecast_hot_hours(recent_df, model_location=model_path)
    )
    assert_same_rows(reloaded, trained)


def test_visit_classifier_meets_minimum_auc(spark, large_dir):
    pdf = visits.query_classify_visit_days(spark, large_dir).toPandas()
    negatives, positives = (
        probs.to_numpy() for _, probs in pdf.groupby("had_visitors").probability
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert pdf.probability.between(0, 1).all() and auc >= 0.75


def test_visit_classifier_trains_only_on_past_labels_and_needs_both_classes(
    spark, sample_data, sample_readings
):
    diary = tables.VISIT_DIARY.read(spark, str(sample_data / "sf0.01"))
    flipped = diary.withColumn(
        "had_visitors", F.expr("had_visitors = (diary_date < '2025-04-01')")
    )
    original_preds, flipped_preds, single_class_preds = (
        collect_sorted(
            visits.classify_visit_days(sample_readings, entries).drop("had_visitors")
        )
        for entries in (diary, flipped, diary.where("had_visitors"))
    )
    assert_same_rows(original_preds, flipped_preds)
    assert {probability for *_, probability in single_class_preds} == {0.5}


def test_visit_labels_require_consistent_diary_entries(spark):
    entries = {1: [True, True, None], 2: [True, False], 3: [None], 4: [False]}
    rows = [
        (home, date(2025, 1, 1), flag)
        for home, flags in entries.items()
        for flag in flags
    ]
    labels = collect_sorted(
        visits.build_visit_labels(make_df(spark, "visit_diary", rows))
    )
    assert [label for *_, label in labels] == [True, None, None, False]


def test_virtual_probe_beats_living_room_baseline(spark, large_dir):
    estimates = virtual_probe.query_estimate_missing_temperature(
        spark, large_dir
    ).toPandas()
    pdf = load_readings_as_pandas(large_dir)
    assert (
        len(estimates)
        == ((pdf.ts >= "2025-04-01") | pdf.temperature_bureau.isna()).sum()
    )
    assert estimates.estimate.notna().all()
    joined = estimates.merge(pdf).dropna(subset="x")
    assert (joined.estimate - joined.actual).abs().mean() <= 0.7 * joined.x.abs().mean()


def test_virtual_probe_has_no_target_leakage(spark, data_dir):
    readings = tables.READINGS.read(spark, data_dir)
    masked_target = F.expr("if(date(ts) < '2025-04-01', temperature_bureau, NULL)")
    unmasked_preds, masked_preds = (
        collect_sorted(virtual_probe.estimate_missing_temperature(df).drop("actual"))
        for df in (readings, readings.withColumn("temperature_bureau", masked_target))
    )
    assert unmasked_preds and all(
        estimate is not None for *_, estimate in unmasked_preds
    )
    assert_same_rows(unmasked_preds, masked_preds)
    assert virtual_probe.estimate_missing_temperature(
        readings, date(1900, 1, 1)
    ).isEmpty()


def test_occupancy_recovers_known_routine(spark):
    # Synthetic household: asleep, away, then at home, with guests every fourth evening.
    air = {
        "asleep": (620, 1200),
        "away": (600, 500),
        "at_home": (820, 520),
        "crowded": (1700, 540),
    }
    rng = np.random.default_rng(0)
    rows = []
    true_states = {}
    for slot in range(96 * 16):
        day, hour = divmod(slot // 4, 24)
        evening = "crowded" if day % 4 == 0 and hour >= 19 else "at_home"
        state = "asleep" if hour < 7 or hour == 23 else "away" if hour < 17 else evening
        salon, bedroom = np.round(air[state] * rng.normal(1, 0.05, 2))
        with_spikes = {"air_salon": 5000} if slot % 97 == 0 else {"air_salon": salon}
        rows.append(
            reading(
                15 * slot,
                default=None,
                air_chambre=bedroom,
                air_bureau=550,
                **with_spikes,
            )
        )
        true_states[rows[-1]["ts"]] = state
    segments = collect_sorted(
        occupancy.infer_occupancy_states(make_df(spark, "sensor_readings", rows))
    )

    assert all(prev[2] == curr[1] for prev, curr in zip(segments, segments[1:]))
    assert sum(slots for *_, slots in segments) == len(rows)
    num_correct = sum(
        start <= ts < end and true_states[ts] == state
        for _, start, end, state, _ in segments
        for ts in true_states
    )
    assert num_correct / len(rows) >= 0.97


def test_trained_occupancy_model_beats_rules_using_bedroom_temperature(spark):
    # Synthetic late riser: bedroom CO2 is a weak signal, but the temperature rises during sleep.
    rng = np.random.default_rng(0)
    rows = []
    true_states = {}
    for slot in range(96 * 16):
        hour = slot // 4 % 24
        state = "asleep" if 1 <= hour < 11 else "away" if 11 <= hour < 19 else "at_home"
        salon = 820 if state == "at_home" else 600
        bedroom = 560 if state == "asleep" else 520
        air = dict(
            zip(
                ("air_salon", "air_chambre"),
                np.round((salon, bedroom) * rng.normal(1, 0.05, 2)),
            )
        )
        bedroom_temp = round(19 + 1.5 * (state == "asleep") + rng.normal(0, 0.1), 2)
        rows.append(
            reading(
                15 * slot,
                1,
                None,
                temperature_salon=20,
                temperature_chambre=bedroom_temp,
                **air,
            )
        )
        true_states[rows[-1]["ts"]] = state

    def compute_accuracy(train: bool) -> float:
        segments = collect_sorted(
            occupancy.infer_occupancy_states(
                make_df(spark, "sensor_readings", rows), train
            )
        )
        matches = (
            a <= ts < b and true_states[ts] == state
            for _, a, b, state, _ in segments
            for ts in true_states
        )
        return sum(matches) / len(rows)

    assert compute_accuracy(train=False) < 0.85 and compute_accuracy(train=True) > 0.98


def test_occupancy_labelling_has_bounded_peak_memory(spark, monkeypatch):
    original_label, num_homes = occupancy._label, 3000

    def label_with_memory_check(batch, model):
        tracemalloc.start()
        labels = original_label(batch, model)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if peak > 30e6:
            raise MemoryError(f"Labelling took {peak} bytes.")
        return labels

    monkeypatch.setattr(occupancy, "_label", label_with_memory_check)
    levels = enumerate([600, 600, 600, 1700])
    rows = [reading(15 * slot, default=None, air_salon=level) for slot, level in levels]
    day_df = make_df(spark, "sensor_readings", rows).drop("home_id")
    segments = occupancy.infer_occupancy_states(
        spark.range(num_homes).toDF("home_id").crossJoin(day_df)
    )
    expected = [
        (home, *run)
        for home in range(num_homes)
        for run in (("away", 3), ("crowded", 1))
    ]
    assert collect_sorted(segments, "home_id", "state", "slots") == expected


def test_crowded_segments_align_with_diary_visit_days(spark, large_dir):
    segments = occupancy.query_occupancy_states(spark, large_dir).toPandas()
    crowded = segments[segments.state == "crowded"]
    crowded_days = set(zip(crowded.home_id, crowded.segment_start.dt.date))
    labels = (
        visits.build_visit_labels(tables.VISIT_DIARY.read(spark, large_dir))
        .dropna()
        .toPandas()
    )
    labels["crowded"] = [
        day in crowded_days for day in zip(labels.home_id, labels.reading_date)
    ]
    crowded_rate = labels.groupby("had_visitors").crowded.mean()
    assert set(segments.state) == set(occupancy.STATES)
    assert crowded_rate[True] >= 0.6 and crowded_rate[False] <= 0.25
