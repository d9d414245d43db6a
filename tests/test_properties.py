"""Invariants that hold regardless of input batching or manual intervention between runs."""

import random
from contextlib import suppress
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall import CuratedZone, EntitySpec, Lookback, load_batch
from landfall.functions.times import EPOCH
from landfall.jobs.recovery import roll_back
from tests.support import MICROSECOND, BASIC_SCHEMA, Lake, assert_rows, day


@settings(max_examples=3, deadline=None, database=None)
@given(
    offsets=st.lists(st.integers(0, 9), min_size=1, max_size=30),
    cuts=st.sets(st.integers(1, 9), max_size=2),
)
def test_batch_and_stream_load_in_order_rows_exactly_once(
    spark, tmp_path_factory, offsets, cuts
):
    batch_lake, stream_lake = (
        Lake(spark, tmp_path_factory.mktemp("lake")) for _ in range(2)
    )
    bounds = [0, *sorted(cuts), 10]
    for start, end in zip(bounds, bounds[1:]):
        rows = [
            (n, day(1) + offset * MICROSECOND)
            for n, offset in enumerate(offsets)
            if start <= offset < end
        ]
        batch_lake.land("e", rows)
        batch_lake.batch()
        stream_lake.land("e", rows)
        stream_lake.stream(day(2))

    assert batch_lake.batch()["e"].n_rows == stream_lake.stream(day(3))["e"].n_rows == 0
    assert batch_lake.ids("e") == stream_lake.ids("e") == list(range(len(offsets)))


class ReferenceBatchLoader:
    """Pure-Python reference implementation of the batch job that scans all raw rows on every run."""

    def __init__(self, lookback):
        self.lookback = lookback
        self.raw = []
        self.table = []
        self.watermark = EPOCH
        self.before_runs = []

    def run(self):
        lookback_window = self.lookback.window if self.lookback else timedelta(0)
        lower_bound = max(EPOCH, self.watermark - lookback_window)
        new_rows = [row for row in self.raw if row[1] and row[1] > lower_bound]
        if self.lookback:
            earliest_by_id = dict(sorted(new_rows, reverse=True))
            new_rows = [
                row for row in earliest_by_id.items() if row[0] not in dict(self.table)
            ]
        if new_rows:
            self.before_runs.append((self.table, self.watermark))
            self.table = self.table + new_rows
            self.watermark = max(self.watermark, *(ts for _, ts in new_rows))

    def roll_back(self):
        self.table, self.watermark = self.before_runs.pop()


def crash_before_watermark_update(lake, spec):
    def simulate_crash(_):
        raise InterruptedError

    zone = CuratedZone(lake.spark, lake.zone.root)
    zone.watermarks.catch_up = simulate_crash
    with suppress(InterruptedError):
        load_batch(lake.raw, zone, [spec])


@pytest.mark.parametrize("seed", [0, 1])
def test_skipping_processed_files_matches_full_scan(lake, seed):
    rng = random.Random(seed)
    lookback = Lookback(timedelta(days=3), ["id"], "modified_at") if seed % 2 else None
    spec = EntitySpec("e", lookback=lookback)
    reference = ReferenceBatchLoader(lookback)
    for run_day in range(1, 13):
        timestamps = [None, *(day(run_day + rng.randrange(-5, 2)) for _ in range(3))]
        rows = [(rng.randrange(30), ts) for ts in timestamps]
        lake.land("e", rows)
        reference.raw += rows

        scenario = rng.choice(["none", "none", "set", "roll back", "crash"])
        if scenario == "set":
            reference.watermark = day(run_day + rng.randrange(-8, 3))
            lake.zone.watermarks.set({"e": reference.watermark})
        elif scenario == "roll back" and reference.before_runs:
            roll_back(lake.zone, "e")
            reference.roll_back()
        elif scenario == "crash":
            crash_before_watermark_update(lake, spec)
            reference.run()
        else:
            lake.batch(spec)
            reference.run()

        assert_rows(lake.zone.table("e").read(like=BASIC_SCHEMA), reference.table)
        assert (
            scenario == "crash"
            or lake.watermarks().get("e", EPOCH) == reference.watermark
        )
