"""Partners of sets: what a task returns stays small, however many sets have members in common."""

import numpy as np

from meridian.operators import partners


def test_a_task_returns_only_the_best_partners(monkeypatch):
    monkeypatch.setattr(partners, "CELLS", 50)      # a few sets at a time
    # Made-up sets: all hold member 0, so every two have something in common.
    draw = np.random.default_rng(5)
    sets = {i: {0, *draw.integers(1, 30, size=i % 7).tolist()} for i in range(40)}
    pairs = [(i, m) for i, held in sets.items() for m in held]
    side = tuple(np.array(column) for column in zip(*pairs))
    found = partners.best_partners(side, side, 3).to_pylist()
    expected = []
    for i, a in sets.items():
        ranked = sorted((-len(a & b) / len(a | b), -len(a & b), j) for j, b in sets.items() if j != i)
        expected += [{"id": i, "other": j, "common": -n, "similarity": -share} for share, n, j in ranked[:3]]
    assert found == expected
