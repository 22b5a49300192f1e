import numpy as np
import pytest


def assert_gradient_matches(loss_fn, parameter, gradient, num_samples=25, step=1e-6):
    """Check the largest gradient entries and a random sample against central differences."""
    largest_indices = np.argsort(-np.abs(gradient), axis=None)[:num_samples]
    random_indices = np.random.default_rng(0).integers(parameter.size, size=num_samples)
    for index in {*largest_indices, *random_indices}:
        original, losses = parameter.flat[index], []
        for delta in (step, -step):
            parameter.flat[index] = original + delta
            losses.append(loss_fn())
        parameter.flat[index] = original
        assert gradient.flat[index] == pytest.approx(
            (losses[0] - losses[1]) / (2 * step), abs=1e-6
        )
