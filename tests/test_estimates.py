"""Test that sketches and hash-based searches stay within their error bounds."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_reference_query, run_sql
from tests.rows import collect_dicts, collect_sorted_tuples
from trendlake.operators import comovement
from trendlake.operators.slices import SLICE_ROWS_SETTING
from trendlake.plain_sql import load_plain_sql
from trendlake.plans import books, research


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def grouped_values(table, *keys: str) -> dict[tuple, np.ndarray]:
    groups = table.group_by(keys).aggregate([("value", "list")]).to_pylist()
    return {
        tuple(group[key] for key in keys): np.array(group["value_list"])
        for group in groups
    }


def assert_quantiles(
    row: dict, values: np.ndarray, probabilities: dict[str, float], rank_error: float
) -> None:
    for column, probability in probabilities.items():
        matches_estimate = np.isclose(values, row[column], rtol=1e-12, atol=0)
        assert matches_estimate.any()
        assert (
            np.mean((values < row[column]) & ~matches_estimate)
            <= probability + rank_error
        )
        assert (
            np.mean((values < row[column]) | matches_estimate)
            >= probability - rank_error
        )


def test_spread_quantiles(spark, data_dir):
    ticks_query = load_plain_sql("tradable_ticks")
    query = f"SELECT unnest([market, NULL]) AS market, (ask - bid) / bid AS value FROM ({ticks_query})"
    groups = grouped_values(run_sql(data_dir, query), "market")
    for row in collect_dicts(books.spread_quantiles(spark, data_dir)):
        values = groups.pop((row["market"],))
        assert row["scope"] == ("market" if row["market"] else "all")
        assert (row["n_ticks"], row["n_wide"]) == (len(values), (values > 0.0025).sum())
        assert_quantiles(row, values, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005)
    assert not groups


def test_gate_quantiles(spark, data_dir):
    groups = grouped_values(
        run_reference_query(data_dir, "gate_values"), "day", "measure"
    )
    for row in collect_dicts(research.gate_quantiles(spark, data_dir)):
        values = groups.pop((row["day"], row["measure"]))
        passes_threshold = (
            values > 6000 if row["measure"] == "turnover" else values < 0.02
        )
        assert (row["n_values"], row["n_passing"]) == (
            len(values),
            passes_threshold.sum(),
        )
        assert_quantiles(row, values, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, 0.01)
    assert not groups


def test_feed_delay_quantiles(spark, data_dir):
    groups = grouped_values(run_reference_query(data_dir, "message_delays"), "bucket")
    for row in collect_dicts(books.feed_delay_quantiles(spark, data_dir)):
        values = groups.pop((row["bucket"],))
        assert (row["n_messages"], row["max_ms"]) == (len(values), values.max())
        assert_quantiles(
            row, values, {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}, 0.002
        )
    assert not groups


def test_distinct_levels(spark, data_dir):
    def get_counts_by_market_hour(rows: list[dict]) -> dict:
        return {(row["market"], row["hour_start"]): row["n_levels"] for row in rows}

    exact_counts = get_counts_by_market_hour(
        run_reference_query(data_dir, "exact_level_counts").to_pylist()
    )
    assert get_counts_by_market_hour(
        collect_dicts(books.distinct_levels(spark, data_dir))
    ) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_correlated_pairs_are_exact_for_small_input(spark, data_dir):
    expected = run_sql(
        data_dir, f"FROM ({load_plain_sql('true_pairs')}) WHERE quote_a < quote_b"
    )
    assert len(expected)
    assert_same_rows(research.correlated_pairs(spark, data_dir), expected)


def test_finds_correlated_pairs_and_groups_across_tiles(spark):
    rng = np.random.default_rng(3)
    independent = rng.standard_normal((150, 96))
    noisy_copies = (
        independent[:60]
        + rng.standard_normal((60, 96)) * np.linspace(0.05, 0.6, 60)[:, None]
    )
    correlated_chain = [
        np.cos(angle) * independent[-1] + np.sin(angle) * independent[-2]
        for angle in np.arange(0.3, 3, 0.3)
    ]
    returns = np.vstack(
        [independent, noisy_copies, correlated_chain, [independent[70]] * 110]
    )
    quotes = [f"Q{index:03d}" for index in range(len(returns))]
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "1500")
    vectors_df = session.createDataFrame(
        zip(quotes, returns.tolist()), "quote string, returns array<double>"
    )

    correlation = np.corrcoef(returns)
    expected_pairs = {
        (quotes[a], quotes[b]): correlation[a, b]
        for a, b in np.argwhere(np.triu(correlation >= 0.9, 1))
    }
    pairs = collect_sorted_tuples(
        comovement.find_correlated_pairs(vectors_df, 0.9),
        "quote_a",
        "quote_b",
        "correlation",
    )
    assert len(pairs) == len(expected_pairs)
    assert {(a, b): value for a, b, value in pairs} == pytest.approx(expected_pairs)

    reachability = np.linalg.matrix_power(correlation >= 0.9, 32)
    expected_groups = [
        (quote, quotes[row.argmax()], row.sum())
        for quote, row in zip(quotes, reachability)
    ]
    assert (
        collect_sorted_tuples(
            comovement.find_correlated_groups(vectors_df, 0.9),
            "quote",
            "group_quote",
            "group_size",
        )
        == expected_groups
    )
