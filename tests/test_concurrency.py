"""Tests for background tasks that run concurrently with a ``with`` block."""

from threading import Event

import pytest

from landfall.concurrency import meanwhile
from landfall.jobs.intake import IngestResult
from tests.support import day


def test_background_task_runs_concurrently_with_block(spark):
    started = Event()
    with meanwhile(spark, Event.set, started):
        assert started.wait(30)


def test_failing_block_waits_for_background_task_and_raises_own_error(spark):
    block_failing, completed = Event(), []

    def run_failing_task(item):
        block_failing.wait(30)
        completed.append(item)
        raise OSError

    with pytest.raises(KeyError), meanwhile(spark, run_failing_task, 1):
        block_failing.set()
        raise KeyError
    assert completed == [1]


def test_load_commits_nothing_when_recording_processed_files_fails(lake, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is full")

    lake.land("e", [(1, day(1))])
    with monkeypatch.context() as patch:
        patch.setattr(IngestResult, "note_files_read", raise_storage_error)
        assert lake.batch()["e"].status == "failed"
    assert not list(lake.curated_path.glob("e/rows/*"))
    lake.batch()
    assert lake.ids("e") == [1]
