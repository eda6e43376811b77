"""Laws of the model jobs: split sizes, accuracy floor, importances, attributions, segments."""

import math

import numpy as np
import pytest

import oracle
from tablescope.operators import attribution


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_attributions_of_deep_trees_equal_the_definition():
    """Shapley values by their definition, over all sets of features, for a made-up tree that uses features repeatedly."""
    from itertools import combinations

    rng = np.random.default_rng(4)
    nodes = []

    def grow(depth, cover):
        at = len(nodes)
        nodes.append([-1, 0.0, -1, -1, rng.normal(), cover])
        if depth and cover > 2:
            left = int(rng.integers(1, cover))
            nodes[at][:2] = int(rng.integers(4)), float(rng.random())
            nodes[at][2], nodes[at][3] = grow(depth - 1, left), grow(depth - 1, cover - left)
        return at
    grow(8, 400)
    table = np.array(nodes)
    tree = attribution.Tree(table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4], table[:, 5])

    def expected(x, known, node=0):
        f = tree.feature[node]
        if f < 0:
            return tree.value[node]
        a, b = tree.children[node]
        if f in known:
            return expected(x, known, a if x[f] <= tree.threshold[node] else b)
        return (tree.cover[a] * expected(x, known, a) + tree.cover[b] * expected(x, known, b)) / tree.cover[node]
    x = rng.random((6, 4))
    phi = attribution.attributions([tree], x, 4)
    for row, found in zip(x, phi):
        for f in range(4):
            rest = [k for k in range(4) if k != f]
            want = sum(math.factorial(n) * math.factorial(3 - n) / 24 * (expected(row, {*s, f}) - expected(row, set(s)))
                       for n in range(4) for s in combinations(rest, n))
            assert found[f] == pytest.approx(want, abs=1e-9)
