"""Best epoch, keep-best checkpoints and early stopping on hand-built training histories."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import history

SCHEMA = (
    "history_id bigint, run_id bigint, model string, trial int, written_at timestamp, "
    "loss array<double>, val_loss array<double>, mae array<double>, val_mae array<double>"
)
T = dt.datetime(2024, 1, 1)


def _curve(best: int, length: int) -> list[float]:
    """Falls to its minimum at epoch ``best`` and rises after it."""
    return [1.0 / e if e <= best else 1.0 / best + 0.01 * (e - best) for e in range(1, length + 1)]


@pytest.fixture(scope="module")
def histories(spark):
    rows = [
        (1, 1, "lstm", 1, T, [0.5] * 11, _curve(1, 11), [0.1] * 11, [0.2] * 11),
        (2, 1, "gru", 1, T, [0.5] * 14, _curve(4, 14), [0.1] * 14, [float(e) for e in range(14)]),
        (3, 1, "tcn", 1, T, [0.5] * 44, _curve(34, 44), [0.1] * 44, [0.2] * 44),
        (4, 1, "tft", 1, T, [0.5] * 20, _curve(16, 20), [0.1] * 20, [0.2] * 20),  # stopped before patience ran out
        (5, 1, "tft", 2, T, [0.5] * 3, None, [0.1] * 3, None),  # no validation
        (6, 1, "gru", 3, T, [0.5] * 5, [0.3, 0.2, 0.2, 0.1, 0.1], [0.1] * 4, [0.5, 0.4, 0.3, 0.2, 0.1]),  # ties, short mae
        (7, 2, "lstm", 1, T, [0.5] * 4, [0.4, 0.5, 0.6, 0.7], [0.1] * 4, [0.2] * 3),  # short val_mae
    ]
    hist = spark.createDataFrame(rows, SCHEMA)
    rc = spark.createDataFrame([(1, 10), (2, 3)], "run_id bigint, patience int")
    return hist, rc


def test_best_epoch(histories):
    hist, _ = histories
    got = {r.history_id: r for r in history.best_epoch(hist).collect()}
    assert [got[i].best_epoch for i in (1, 2, 3, 4)] == [1, 4, 34, 16]
    assert got[2].best_val_mae == 3.0
    assert got[5].epochs is None and got[5].best_epoch is None
    assert got[6].best_epoch == 4 and got[6].best_val_loss == 0.1


def test_early_stop_matches_patience_rule(histories):
    hist, rc = histories
    got = {r.history_id: r for r in history.early_stop_epoch(hist, rc).collect()}
    assert 5 not in got
    assert [(got[i].best_epoch, got[i].stop_epoch, got[i].ends_at_stop) for i in (1, 2, 3)] == [
        (1, 11, True), (4, 14, True), (34, 44, True),
    ]
    assert (got[4].best_epoch, got[4].stop_epoch, got[4].ends_at_stop) == (16, None, False)
    assert (got[7].best_epoch, got[7].stop_epoch, got[7].patience) == (1, 4, 3)


def test_checkpoints_are_strict_improvements(histories):
    hist, _ = histories
    got = sorted((r.history_id, r.epoch) for r in history.checkpoint_epochs(hist).collect())
    assert [e for h, e in got if h == 6] == [1, 2, 4]
    assert [e for h, e in got if h == 2] == [1, 2, 3, 4]


def test_epoch_rows_pad_short_arrays(histories):
    hist, _ = histories
    rows = sorted((r for r in history.history_epochs(hist).collect() if r.history_id == 6), key=lambda r: r.epoch)
    assert [r.epoch for r in rows] == [1, 2, 3, 4, 5]
    assert rows[-1].mae is None and rows[-1].val_loss == 0.1
