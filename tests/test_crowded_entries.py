from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_reference_query
from tests.rows import at, make_entry, make_dataframe, write_input_tables, make_tick
from trendlake.operators.trade_ticks import count_entry_opportunities
from trendlake.settings import PRODUCTION


@pytest.mark.concurrent
@pytest.mark.parametrize("is_cut", [False, True])
def test_opportunity_counts_for_overlapping_entries_match_reference_join(
    spark, sliced_spark, tmp_path, is_cut
):
    rng = Random(0)
    targets = [0.0, -1.0, *(99 + rng.random() for _ in range(12))]
    # Cover the boundaries: bids equal to each target, and the doubles nearest the maximum entry bid.
    bids = [
        bid
        for target in targets
        for bid in (target, *(target * 1.015 + np.spacing(100.0) * np.arange(-2, 3)))
    ]
    entries = [
        make_entry("AAA", seconds, rng.choice(targets))
        for seconds in (*range(-240, 130, 5), 900)
    ]
    ticks = []
    for seq in range(400):
        bid, timestamp = rng.choice(bids), at(
            5 * rng.randrange(-60, 60) - rng.choice((0, 1e-6))
        )
        ticks.append(
            make_tick(
                "AAA", seq, bid, bid + rng.choice((0.125, 0.25, 0.5)), ts=timestamp
            )
        )
    tables = {"shortlist_entries": entries, "ticks": ticks}
    session = sliced_spark if is_cut else spark
    actual_df = count_entry_opportunities(
        *(make_dataframe(session, *table) for table in tables.items()), PRODUCTION
    )
    assert_same_rows(
        actual_df,
        run_reference_query(
            write_input_tables(tmp_path, tables), "stream_signal_quotes"
        ),
    )
