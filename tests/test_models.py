from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    at,
    make_candle,
    write_input_tables,
    make_tick,
    collect_sorted_tuples,
)
from trendlake.operators import features, learning
from trendlake.plans import models
from trendlake.settings import DEFAULT_AS_OF, DEFAULT_TRAIN_UNTIL, PRODUCTION
from trendlake.sources.landing import read_input

pytestmark = pytest.mark.concurrent


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_beats_baseline(predictions, expected: pa.Table, label_col: str) -> None:
    predictions = predictions.toArrow()
    assert_same_rows(predictions.drop("probability"), expected.drop("baseline"))
    pdf = predictions.to_pandas().merge(expected.to_pandas())
    assert pdf["probability"].between(0, 1).all()
    assert abs(pdf["probability"].mean() - pdf[label_col].mean()) < 0.1
    assert area_under_curve(pdf[label_col], pdf["probability"]) >= area_under_curve(
        pdf[label_col], pdf["baseline"]
    )


def test_direction_model_beats_short_moving_average_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    query = f"""
        WITH priced AS (
            SELECT *, average / avg(average) OVER (series ROWS 5 PRECEDING) AS baseline, row_number() OVER series AS n
            FROM candles
            WHERE base = 'USDT' AND period = 900 AND average > 0
            WINDOW series AS (PARTITION BY quote ORDER BY timestamp)
        )
        SELECT c.quote, c.timestamp, later.average > c.average AS rose, c.baseline
        FROM priced c JOIN priced later ON later.quote = c.quote AND later.timestamp = c.timestamp + INTERVAL 1 HOUR
        WHERE c.n > 30 AND c.timestamp >= '{DEFAULT_TRAIN_UNTIL}'
    """
    assert_beats_baseline(
        models.direction_model(spark, sample_dir, str(tmp_path)),
        run_sql(sample_dir, query),
        "rose",
    )
    assert list(tmp_path.glob("models/direction/*/metadata"))


def test_trade_win_model_beats_entry_slippage_baseline_on_holdout(spark, sample_dir):
    query = f"""
        SELECT id, close > open AS won, open / open_average AS baseline
        FROM trades
        WHERE base = 'USDT' AND close_at IS NOT NULL AND open > 0 AND close > 0 AND open_average > 0
          AND open_at >= '{DEFAULT_TRAIN_UNTIL}'
    """
    assert_beats_baseline(
        models.trade_win_model(spark, sample_dir), run_sql(sample_dir, query), "won"
    )


def test_features_do_not_leak_future_candles(spark, awkward_dir):
    candles, trades = (
        read_input(spark, awkward_dir, name) for name in ("candles", "trades")
    )
    perturbed = candles.withColumn(
        "average",
        F.when(F.col("timestamp") >= at(-900), 3).otherwise(1) * F.col("average"),
    )

    def collect_features_before_cutoff(history):
        direction_examples = features.build_direction_examples(
            history, timedelta(hours=1), PRODUCTION
        ).filter(F.col("known_at") < at(-900))
        trade_examples = features.build_trade_examples(
            trades, history, PRODUCTION
        ).filter(F.col("known_at") < at())
        return collect_sorted_tuples(
            direction_examples, "quote", "timestamp", "features"
        ), collect_sorted_tuples(trade_examples, "id", "features")

    assert collect_features_before_cutoff(perturbed) == collect_features_before_cutoff(
        candles
    )


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "sample_dir"), ("sliced_spark", "awkward_dir")]
)
def test_range_forecast_matches_least_squares_fit(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT quote, timestamp, (high - low) / low AS actual, 1 AS one, lag(actual) OVER series AS x1,
               avg(actual) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS x6,
               avg(actual) OVER (series ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING) AS x31
        FROM candles
        WHERE base = 'USDT' AND period = 900 AND low > 0 AND high >= low
        WINDOW series AS (PARTITION BY quote ORDER BY timestamp)
        QUALIFY row_number() OVER series > 31
    """
    examples = run_sql(data_dir, query)
    pdf = examples.to_pandas()
    design_matrix = pdf[["one", "x1", "x6", "x31"]].to_numpy()
    train_mask = (pdf["timestamp"] < DEFAULT_TRAIN_UNTIL).to_numpy()
    forecast = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], pdf["actual"][train_mask])[0]
    )
    expected = (
        examples.select(["quote", "timestamp", "actual"])
        .append_column("forecast", [forecast])
        .filter(~train_mask)
    )
    assert_same_rows(models.range_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "sample_dir"), ("sliced_spark", "awkward_dir")]
)
def test_bid_move_model_matches_maximum_likelihood_fit(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT market, seq, msg_idx, lead(bid) OVER feed > bid AS rose, ts, lead(ts) OVER feed AS next_ts, 1 AS one,
               (bid_size - ask_size) / (bid_size + ask_size) AS imbalance, if((ask - bid) / bid > 0.0025, 1, 0) AS wide
        FROM (SELECT DISTINCT * FROM ticks WHERE bid > 0 AND ask > 0 AND bid_size > 0 AND ask_size > 0)
        WINDOW feed AS (PARTITION BY market ORDER BY seq, msg_idx)
        QUALIFY abs(lead(bid) OVER feed - bid) > 1e-10
        ORDER BY market, seq, msg_idx
    """
    pdf = run_sql(data_dir, query).to_pandas()
    train = pdf[pdf[["ts", "next_ts"]].max(axis=1) < DEFAULT_AS_OF]
    holdout = pdf[pdf["ts"] >= DEFAULT_AS_OF]
    design_matrix = train[["one", "imbalance", "wide"]].to_numpy()
    weights = np.zeros(3)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        weights += np.linalg.solve(
            design_matrix.T * probs * (1 - probs) @ design_matrix,
            design_matrix.T @ (train["rose"] - probs),
        )

    key_cols = ["market", "seq", "msg_idx", "rose"]
    predictions = collect_sorted_tuples(
        models.bid_move_model(spark, data_dir), *key_cols, "probability"
    )
    assert [row[:-1] for row in predictions] == list(
        holdout[key_cols].itertuples(index=False)
    )
    expected = 1 / (
        1 + np.exp(-holdout[["one", "imbalance", "wide"]].to_numpy() @ weights)
    )
    assert [row[-1] for row in predictions] == pytest.approx(expected, abs=1e-8)


def test_models_handle_single_class_labels_and_constant_features(spark, tmp_path):
    candles = [make_candle("AAA", -900 * age, 10, high=11.0) for age in range(120)]
    ticks = [make_tick("AAA", seq, 100 + seq, ts=at(seq - 5)) for seq in range(10)]
    data_dir = write_input_tables(tmp_path, {"candles": candles, "ticks": ticks})
    assert all(
        prob < 0.01
        for (prob,) in collect_sorted_tuples(
            models.direction_model(spark, data_dir), "probability"
        )
    )
    assert all(
        0.99 < prob <= 1
        for (prob,) in collect_sorted_tuples(
            models.bid_move_model(spark, data_dir), "probability"
        )
    )
    assert (
        collect_sorted_tuples(models.range_forecast(spark, data_dir), "forecast")
        == [pytest.approx((0.1,))] * 49
    )
    assert collect_sorted_tuples(
        models.market_segments(spark, data_dir), "segment"
    ) == [(0,)]


@pytest.mark.parametrize(
    "training",
    [
        pytest.param([([0.5, 0.0], True)], id="one example"),
        pytest.param(
            [
                ([-0.5, 0.0], False),
                ([0.1, 1.0], False),
                ([0.2, 0.0], True),
                ([0.9, 1.0], True),
            ],
            id="separable",
        ),
        pytest.param(
            [([0.1, 0.0], False), ([0.1, 0.0], True), ([0.1, 1.0], True)],
            id="partly separable",
        ),
        pytest.param(
            [
                ([0.0, 0.0], False),
                ([0.0, 0.0], True),
                ([1.0, 1.0], True),
                ([1.0, 1.0], False),
            ],
            id="collinear",
        ),
    ],
)
def test_degenerate_training_data_yields_finite_predictions(spark, tmp_path, training):
    rows = [
        (*example, at(seconds), at(seconds))
        for example in training
        for seconds in (-1, 0)
    ]
    examples = spark.createDataFrame(
        rows, ["features", "rose", "known_at", "settled_at"]
    )
    probs = collect_sorted_tuples(
        learning.probabilities(examples, "rose", at(), str(tmp_path / "logistic")),
        "probability",
    )
    assert len(probs) == len(training) and all(0 <= prob <= 1 for (prob,) in probs)
    assert np.isfinite(
        collect_sorted_tuples(
            learning.fit_and_forecast(examples, "rose", at(), str(tmp_path / "linear")),
            "forecast",
        )
    ).all()


def test_market_segment_inertia_does_not_exceed_quadrant_baseline(spark, sample_dir):
    pdf = models.market_segments(spark, sample_dir).toArrow().to_pandas()
    points = (
        pdf[["log_turnover", "log_range"]] / pdf[["log_turnover", "log_range"]].std()
    )

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(pdf["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    nearest_segment = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_segment == pdf["segment"]).mean() >= 0.95
    assert compute_inertia(pdf["segment"]) <= compute_inertia(
        (points > points.median()) @ [1, 2]
    )


def test_bad_print_detector_flags_exactly_the_injected_anomalies(spark, tmp_path):
    rng, rows = np.random.default_rng(0), {}
    for quote, noise, count in (
        ("CALM", 0.001, 300),
        ("WILD", 0.03, 300),
        ("FLAT", 0, 300),
        ("NEW", 0.001, 6),
    ):
        for step, price in enumerate(
            100 * np.exp(rng.normal(0, noise, count).cumsum())
        ):
            rows[quote, step] = make_candle(
                quote, 900 * step, price, high=price * (1 + 2 * noise * rng.random())
            )
    anomalies = {
        ("CALM", 50): ("range_spike", {"high": rows["CALM", 50]["low"] * 1.06}),
        ("CALM", 90): ("price_jump", make_candle("CALM", 900 * 90, 500.0)),
        ("WILD", 70): ("volume_spike", {"volume": 1e5}),
        ("WILD", 80): ("inverted", {"high": 1.0}),
        ("NEW", 4): ("range_spike", {"high": 150.0}),
    }
    for key, (_, overrides) in anomalies.items():
        rows[key] |= overrides
    flagged = models.bad_print_detector(
        spark, write_input_tables(tmp_path, {"candles": list(rows.values())})
    )
    expected = sorted(
        (quote, at(900 * step), reason)
        for (quote, step), (reason, _) in anomalies.items()
    )
    assert collect_sorted_tuples(flagged, "quote", "timestamp", "reason") == expected
