import numpy as np
import pytest

from clicktable.operators.networks import Trial
from clicktable.plans import points


@pytest.mark.parametrize("hidden", [3, 5])
def test_steps_follow_the_slope_of_the_loss(hidden):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20, 2)), rng.integers(0, 2, 20).astype(float)
    trial = Trial("sgd", 1.0, hidden=hidden)
    state = trial.start()
    loss = lambda s: np.mean((trial.score(s, x)[1] - y) ** 2 / 2)
    slope = np.zeros(trial.size)
    for i in range(trial.size):
        up, down = state.copy(), state.copy()
        up[i] += 1e-6
        down[i] -= 1e-6
        slope[i] = (loss(up) - loss(down)) / 2e-6
    after = state.copy()
    trial.step(after, x, y)
    assert np.allclose((state - after)[: trial.size], slope, atol=1e-7)


def test_trials_stop_after_five_epochs_without_gain(spark, data_root):
    rows = points.tune_early_stopping(spark, f"{data_root}/sf0.1", epochs=12).collect()
    trials = {}
    for r in sorted(rows, key=lambda r: r.epoch):
        trials.setdefault((r.optimizer, r.lr, r.batch), []).append(r)
    assert len(trials) == 8 and len({tuple(r.train_loss for r in t) for t in trials.values()}) == 8
    for epochs in trials.values():
        assert [r.epoch for r in epochs] == list(range(len(epochs)))
        last = 0
        for r in epochs[1:]:
            last = r.epoch if r.valid_auc > epochs[last].valid_auc + 0.001 else last
        assert [r.epoch for r in epochs if r.kept] == [last] and len(epochs) in (last + 6, 12)
    assert max(r.valid_auc for r in rows if r.kept) >= 0.95


def test_settings_change_the_fit(spark, data_root):
    rows = points.tune_grid(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 12 and len({r.auc for r in rows}) > 8
    assert [r.auc for r in rows if r.best] == [max(r.auc for r in rows)] and max(r.auc for r in rows) >= 0.95
    assert points.train_points_trial(spark, f"{data_root}/sf0.1").first().auc >= 0.95
