"""Test the ML models against exact solutions, held-out days and synthetic data with known effects."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from linkledger.functions.labels import TARGET_KINDS
from linkledger.journeys.paths import journey_touches
from linkledger.learning import (
    intervals,
    link_weights,
    maturity,
    propensity,
    queries,
    segments,
)
from linkledger.learning.activity import session_activity
from linkledger.learning.convergence import ConvergenceError
from linkledger.learning.recommendations import recommend_targets
from linkledger.plans.run import Run
from linkledger.settings import PINNED_SETTINGS
from linkledger.sources.readers import Sources
from tests.compare import expected_rows
from tests.rows import NOON, hit, order, session, track, write_tables

FIRST_HELD_OUT_DAY = date(2018, 11, 9)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def test_link_weights_match_newtons_method(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    journeys = expected_rows("visitor_journeys", data_dir)
    labels = [None, *{label for journey in journeys for label in journey["path"]}]
    features = np.array(
        [
            [label in (None, *journey["path"]) for label in labels]
            for journey in journeys
        ],
        dtype=float,
    )
    converted = np.array([journey["converted"] for journey in journeys])
    penalty = np.diag([0.0] + [1.0] * (len(labels) - 1))
    weights = np.zeros(len(labels))
    for _ in range(10):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - converted) + penalty @ weights
        )

    model_path = str(tmp_path / "model")
    weights_df = link_weights.learned_link_weights(
        journey_touches(*Run.open(spark, data_dir, PINNED_SETTINGS).sides), model_path
    )
    expected = zip(features.sum(axis=0), converted @ features, weights)
    assert {row[0]: row[1:] for row in weights_df.collect()} == {
        label: pytest.approx(stats, abs=0.005) for label, stats in zip(labels, expected)
    }
    assert LogisticRegressionModel.load(
        f"{model_path}/regression"
    ).intercept == pytest.approx(weights[0], abs=0.005)


def test_fit_raises_when_not_converged(spark, tangle_dir, tmp_path):
    tracked_df, touches_df = Run.open(spark, tangle_dir, PINNED_SETTINGS).sides
    with pytest.raises(ConvergenceError):
        link_weights.learned_link_weights(
            journey_touches(tracked_df, touches_df),
            str(tmp_path / "fit"),
            max_iterations=2,
        )
    with pytest.raises(ConvergenceError):
        segments.visitor_segments(
            touches_df, str(tmp_path / "centres"), max_iterations=1
        )


def test_propensity_scores_are_predictive_and_calibrated_without_label_leakage(
    spark, sample, tmp_path
):
    sources = Sources.in_folder(spark, sample)

    def score_sessions(tracks_df, name):
        activity_df = session_activity(sources.sessions, tracks_df, PINNED_SETTINGS)
        scored_df = propensity.purchase_propensity(
            activity_df, FIRST_HELD_OUT_DAY, str(tmp_path / name)
        )
        return (
            scored_df,
            scored_df.orderBy("full_visitor_id", "visit_start_time").toPandas(),
        )

    scored_df, scored_pdf = score_sessions(sources.tracks, "all")
    num_positives = scored_pdf["purchased"].sum()
    auc = (
        scored_pdf["score"].rank()[scored_pdf["purchased"]].mean()
        - (num_positives + 1) / 2
    ) / (len(scored_pdf) - num_positives)
    assert auc >= 0.7
    assert scored_pdf["score"].mean() == pytest.approx(
        scored_pdf["purchased"].mean(), rel=0.25
    )
    assert spark.read.parquet(
        str(tmp_path / "all/quality")
    ).first().roc_area == pytest.approx(auc)
    assert LogisticRegressionModel.load(str(tmp_path / "all/model")).coefficients[0] > 0

    scored_ids_df = scored_df.selectExpr(
        "concat(full_visitor_id, visit_start_time) AS session_id"
    )
    _, masked_pdf = score_sessions(
        sources.tracks.join(scored_ids_df, "session_id", "left_anti"), "blind"
    )
    assert (
        masked_pdf["score"].equals(scored_pdf["score"])
        and not masked_pdf["purchased"].any()
    )


def test_forecast_beats_first_day_baseline_on_held_out_days(spark, sample):
    forecast_pdf = queries.credit_maturity_forecast(spark, sample).toPandas()
    assert (forecast_pdf["event_date"].min(), forecast_pdf["event_date"].max()) == (
        date(2018, 11, 2),
        date(2018, 11, 8),
    )
    assert (forecast_pdf["predicted"] >= forecast_pdf["early"]).all()
    assert forecast_pdf["predicted"].sum() == pytest.approx(
        forecast_pdf["actual"].sum(), rel=0.25
    )
    assert ((forecast_pdf["predicted"] - forecast_pdf["actual"]) ** 2).sum() < (
        (forecast_pdf["early"] - forecast_pdf["actual"]) ** 2
    ).sum()


def test_forecast_falls_back_from_link_to_site_to_global_rate(spark):
    schema = "site STRING, event_label STRING, sessions LONG, early LONG, actual LONG"
    rates = maturity.late_rates(
        spark.createDataFrame([("A", "x", 100, 5, 25), ("B", "x", 100, 5, 5)], schema)
    )
    daily_df = spark.createDataFrame(
        [("A", "x", 10, 1, None), ("A", "new", 10, 1, None), ("C", "x", 10, 1, None)],
        schema,
    )
    predicted = {
        row[:2]: row.predicted for row in maturity.predict(daily_df, rates).collect()
    }
    assert (
        3
        > predicted["A", "x"]
        > predicted["A", "new"]
        > predicted["C", "x"]
        == pytest.approx(2)
    )


def test_segments_are_compact_and_converged(spark, sample, tmp_path):
    centroids_path = str(tmp_path / "centres")
    visitors_pdf = segments.visitor_segments(
        Run.open(spark, sample, PINNED_SETTINGS).touches, centroids_path
    ).toPandas()
    points = visitors_pdf[segments.SHARE_COLUMNS].to_numpy()
    centroids = (
        visitors_pdf.groupby("segment")[segments.SHARE_COLUMNS].mean().to_numpy()
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5
        and (distances.argmin(axis=1) == visitors_pdf["segment"]).all()
    )
    assert (
        distances.min(axis=1).sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert np.allclose(
        spark.read.parquet(centroids_path)
        .orderBy("segment")
        .select(*segments.SHARE_COLUMNS)
        .collect(),
        centroids,
    )


@pytest.mark.parametrize("points", [2, 5])
def test_nearby_points_get_distinct_segments_when_enough_are_available(
    spark, tmp_path, points
):
    clicks = [
        (str(visitor_id), kind)
        for visitor_id in range(points)
        for kind in ["L1"] + ["DEAL"] * (20 + visitor_id)
    ]
    touches_df = spark.createDataFrame(
        [*clicks, ("odd", None), ("odd", "L9")], "visitor_id STRING, kind STRING"
    )
    assignments = segments.visitor_segments(
        touches_df, str(tmp_path / "centres")
    ).collect()
    assert len(assignments) == len({row.segment for row in assignments}) == points


def test_recommendations_beat_popularity_baseline_on_held_out_days(spark, sample):
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    for row in (
        Run.open(spark, sample, PINNED_SETTINGS)
        .touches.where("kind = 'L3' AND target_id IS NOT NULL")
        .collect()
    ):
        (train if row.event_date < FIRST_HELD_OUT_DAY else held_out)[
            row.visitor_id
        ].add(row.target_id)
    for row in queries.link_recommendations(spark, sample).collect():
        recommended[row.visitor_id].add(row.target_id)
    visitor_counts = Counter(target for targets in train.values() for target in targets)
    popular = {target for target, _ in visitor_counts.most_common(5)}
    assert recommended.keys() == train.keys() and {
        len(targets) for targets in recommended.values()
    } == {5}
    successes = sum(
        bool(recommended[visitor_id] & held_out[visitor_id]) for visitor_id in train
    )
    assert successes > sum(bool(popular & held_out[visitor_id]) for visitor_id in train)


def test_recommends_all_targets_with_clicked_first_when_fewer_than_top_k(spark):
    clicks = [("a", "L3", 2), ("b", "L3", 1), ("b", "L3", None), ("c", "L2", 3)]
    recommendations_df = recommend_targets(
        spark.createDataFrame(clicks, "visitor_id STRING, kind STRING, target_id LONG")
    )
    assert sorted(recommendations_df.collect()) == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 1),
        ("b", 2, 2),
    ]


def test_bootstrap_intervals_match_naive_resampling_and_are_deterministic(spark):
    rng = np.random.default_rng(6)
    groups = {
        "skewed": [0] * 300 + rng.lognormal(6, 1.5, 100).astype(int).tolist(),
        "one buyer": [0] * 99 + [5000],
        "alone": [700],
    }
    rows = [
        ("MLA", kind, cents) for kind, amounts in groups.items() for cents in amounts
    ]
    values_df = spark.createDataFrame(rows, "site STRING, kind STRING, cents LONG")
    actual = sorted(
        intervals.bootstrap_value_intervals(values_df, bucket_amounts=10).collect()
    )
    assert actual == sorted(
        intervals.bootstrap_value_intervals(
            values_df.repartition(3), bucket_amounts=10
        ).collect()
    )
    assert len(actual) == len(groups)
    for row in actual:
        amounts = np.array(groups[row.kind])
        means = (
            rng.choice(amounts, (20_000, len(amounts))).sum(axis=1) / len(amounts) / 100
        )
        quantiles = np.quantile(means, [0.005, 0.06, 0.94, 0.995])
        assert (row.visitors, row.mean_usd) == (
            len(amounts),
            pytest.approx(amounts.mean() / 100),
        )
        assert (
            quantiles[0] <= row.low_usd <= quantiles[1]
            and quantiles[2] <= row.high_usd <= quantiles[3]
        )


def test_value_per_visitor_includes_uncredited_visitors_and_excludes_bots(
    spark, tangle_dir
):
    bot_ids = {row["visitor_id"] for row in expected_rows("bot_visitors", tangle_dir)}
    values_by_group = defaultdict(Counter)
    for row in expected_rows("landing_touches", tangle_dir) + expected_rows(
        "single_credit_orders", tangle_dir
    ):
        if row["kind"] in TARGET_KINDS and row["visitor_id"] not in bot_ids:
            values_by_group[row["site"], row["kind"]][row["visitor_id"]] += float(
                row.get("value_usd", 0)
            )
    assert bot_ids
    assert {
        row[:2]: row[2:4]
        for row in queries.link_value_intervals(spark, tangle_dir).collect()
    } == {
        group: (len(visitors), pytest.approx(visitors.total() / len(visitors)))
        for group, visitors in values_by_group.items()
    }


def test_matching_recovers_known_lift_that_naive_comparison_overestimates(
    spark, tmp_path
):
    # (visits, exposed, visitors, buyers). Exposure adds 10 points of conversion rate; high-intent visitors click more.
    population = [
        (1, False, 400, 40),
        (1, True, 100, 20),
        (4, False, 100, 50),
        (4, True, 400, 240),
        (9, True, 7, 7),
    ]
    sessions, orders, tracks = [], [], []
    for group, (visits, exposed, visitors, buyers) in enumerate(population):
        for i in range(visitors):
            visitor_id, landing_hit = f"{group}-{i}", hit(
                "HOME_L1=1" if exposed else None
            )
            sessions += [
                session(visitor_id, NOON - timedelta(days=day), landing_hit)
                for day in range(visits)
            ]
            if i < buyers:
                orders.append(order(len(orders)))
                tracks.append(track(len(tracks), visitor_id))
    data_dir = write_tables(
        tmp_path, web_sessions=sessions, shop_orders=orders, purchase_tracks=tracks
    )
    (result,) = queries.incremental_lift(spark, data_dir).collect()
    assert (
        result.exposed_visitors,
        result.matched_visitors,
        result.credited_orders,
    ) == (507, 500, 260)
    assert result.incremental_orders == pytest.approx(50)
    assert 0 < result.incremental_low < 50 < result.incremental_high < 100
    assert result.lift == pytest.approx(50 / 210) and result.unmatched_lift > 1


def test_automation_scores_detect_bots_below_session_limit(spark, tmp_path):
    rng = np.random.default_rng(7)

    def make_human_session(visitor_id, start_time):
        times = (
            np.cumsum(rng.exponential(30_000, rng.integers(2, 10))).astype(int).tolist()
        )
        categories = rng.choice(
            ["LANDINGS", "PRODUCT", "SEARCH", "CART"],
            len(times),
            p=[0.25, 0.4, 0.25, 0.1],
        )
        return session(
            visitor_id,
            start_time,
            *(
                hit(None, time, category=str(name))
                for time, name in zip(times, categories)
            ),
        )

    human_sessions = [
        make_human_session(
            f"person {i}", NOON + timedelta(days=-day, hours=int(rng.integers(-3, 10)))
        )
        for i in range(300)
        for day in range(rng.geometric(0.25))
    ]
    bot_hits = [hit(None, 500 * step) for step in range(30)]
    bot_sessions = [
        session("script", NOON + timedelta(hours=6 * i), *bot_hits) for i in range(3)
    ]
    edge_cases = [
        session("no hits", NOON, hits=None),
        session("no times", NOON, hit(None, None), None),
    ]
    data_dir = write_tables(
        tmp_path, web_sessions=human_sessions + bot_sessions + edge_cases
    )
    scores_pdf = pd.DataFrame(
        row.asDict()
        for row in queries.automated_traffic_scores(spark, data_dir).collect()
    )
    assert (
        len(scores_pdf) == 303
        and scores_pdf["score"].between(0, 1).all()
        and not scores_pdf["over_session_limit"].any()
    )
    assert list(scores_pdf[scores_pdf["automated"]]["visitor_id"]) == ["script"]
