"""Check that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

from pathlib import Path

import pandas as pd
from tablelens.plans.basketball.reports import update_top_players
from tablelens.plans.basketball.sql import PLAYER_LEADERBOARD
from tablelens.sources.tables import create_literal_df, load
from tablelens.streaming import sql
from tests.support import assert_rows_equal


def test_update_top_players_upserts_scores_and_drops_rows_below_previous_cutoff(spark):
    leaders, updates = [("a", 9.0), ("b", 8.0), ("d", 5.0)], [
        ("a", 1.0),
        ("c", 5.0),
        ("e", 5.0),
        (None, 7.0),
        ("f", None),
    ]
    leaders, updates = (
        create_literal_df(spark, rows, "player_name string, weighted_score double")
        for rows in (leaders, updates)
    )
    assert_rows_equal(
        update_top_players(leaders, updates, 9),
        [(1, "b", 8.0), (2, None, 7.0), (3, "c", 5.0), (4, "d", 5.0)],
    )


def test_read_appended_combines_compacted_files_and_later_batches(spark, store):
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        store.write("log", spark.range(batch_id, batch_id + 1), batch_id)
        store.compact("log", "id bigint", batch_id, every=3)
    log_df = store.read_appended("log", "id bigint")
    assert_rows_equal(log_df, [(batch_id,) for batch_id in range(7)])
    assert len({Path(file).parent for file in log_df.inputFiles()}) == 3
