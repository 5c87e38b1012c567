"""Tests that a pair with no hot item in common is written once, even if other pairs need updating."""

from playlore import scratch
from playlore.operators import hits, overlaps
from tests.support import assert_rows
from tests.test_overlaps import entries


def test_only_pairs_sharing_a_hot_item_are_rewritten(spark, monkeypatch):
    values = {(peer, hot_link): 1.0 for peer in range(1, 6) for hot_link in (1, 2)}
    values |= {(1, 3): 2.0, (2, 3): 2.0} | {
        (peer, link): 3.0 for peer in (6, 7) for link in (4, 5)
    }
    original_write, written_pairs = scratch._write, []

    def spy_write(session, df, location):
        stored_df = original_write(session, df, location)
        if "a" in df.columns:
            written_pairs.extend(map(tuple, stored_df.select("a", "b").collect()))
        return stored_df

    monkeypatch.setattr(hits, "MAX_PAIRED", 3)
    monkeypatch.setattr(scratch, "_write", spy_write)
    result = hits.compute_bounded_overlaps(
        overlaps.with_anchors(entries(spark, values)), ["n_common", "xy"]
    )
    assert_rows(result.pairs, [(1, 2, 3, 6.0), (6, 7, 2, 18.0)])
    assert written_pairs.count((6, 7)) == 1
