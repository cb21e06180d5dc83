"""Balanced sampling with the cube method: round inclusion probabilities to 0 or 1 while preserving expected totals.

Samples are balanced on unit count and total size. See Deville and Tillé, "Efficient balanced sampling: the cube
method" (Biometrika 2004), and Chauvet and Tillé, "A fast algorithm for balanced sampling" (2006).
"""

import numpy as np

_EPSILON = 1e-9
_RESERVED_UNITS = 12
# In the landing phase, a count error of one unit costs as much as a size error of this fraction of the mean unit size.
_SIZE_TOLERANCE = 0.05
_IMBALANCE_PENALTY = 8
_ACCEPTED_IMBALANCE, _MOST_ATTEMPTS = 2, 4


def run_flight_phase(
    inclusion_probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two probabilities to 0 or 1, preserving both totals and each unit's expected value.

    Any three undecided units have a direction that changes neither total. Each step moves forward or backward along
    it at random, with zero expected change, until one of the three probabilities reaches 0 or 1.
    """
    probs = inclusion_probs.tolist()
    unit_sizes = sizes.tolist()
    draws = rng.random(len(inclusion_probs)).tolist()
    active_units: list[int] = []
    for unit in np.flatnonzero(is_undecided(inclusion_probs)).tolist():
        active_units.append(unit)
        if len(active_units) < 3:
            continue
        a, b, c = (unit_sizes[i] for i in active_units)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        updates = [(i, delta) for i, delta in zip(active_units, direction) if delta]
        max_forward = min(((delta > 0) - probs[i]) / delta for i, delta in updates)
        max_backward = min((probs[i] - (delta < 0)) / delta for i, delta in updates)
        step = (
            max_forward
            if draws[unit] * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, delta in updates:
            new_prob = probs[i] + step * delta
            probs[i] = (
                new_prob
                if _EPSILON < new_prob < 1 - _EPSILON
                else float(round(new_prob))
            )
        active_units = [i for i in active_units if 0 < probs[i] < 1]
    return np.array(probs)


def draw_balanced_sample(
    inclusion_probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Draw a balanced sample and return a 0/1 inclusion indicator for every unit.

    The flight phase tends to leave the largest units undecided, and rounding only those would cause a large error in
    total size. About a dozen units of varying sizes are therefore reserved for the landing phase, which samples from
    all roundings of the undecided units, favouring balanced ones. These units' inclusion probabilities are approximate.

    In rare cases the flight phase leaves no balanced rounding. The draw is then retried and the best attempt is kept,
    which biases other units' inclusion probabilities by at most the probability of a retry. A unit that accounts for a
    quarter of the total size may be impossible to balance; the unit count can then be off by a few.
    """
    samples = []
    for _ in range(_MOST_ATTEMPTS):
        samples.append(_draw_candidate_sample(inclusion_probs, sizes, rng))
        if (
            _imbalance(samples[-1] - inclusion_probs, sizes, sizes.mean())
            <= _ACCEPTED_IMBALANCE
        ):
            break
    return min(
        samples,
        key=lambda sample: _imbalance(sample - inclusion_probs, sizes, sizes.mean()),
    )


def _draw_candidate_sample(
    inclusion_probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    reserved_ranks = (
        np.unique(np.geomspace(1, len(sizes), _RESERVED_UNITS).round().astype(int)) - 1
    )
    flight_mask = np.ones(len(sizes), bool)
    flight_mask[np.argsort(-sizes, kind="stable")[reserved_ranks]] = False
    inclusion_probs = inclusion_probs.copy()
    inclusion_probs[flight_mask] = run_flight_phase(
        inclusion_probs[flight_mask], sizes[flight_mask], rng
    )

    landing_units = np.flatnonzero(is_undecided(inclusion_probs))
    landing_probs = inclusion_probs[landing_units]
    roundings = (
        np.arange(1 << len(landing_units))[:, None] >> np.arange(len(landing_units)) & 1
    )
    imbalance = _imbalance(
        roundings - landing_probs, sizes[landing_units], sizes.mean()
    )
    log_odds = (
        roundings @ np.log(landing_probs / (1 - landing_probs))
        - _IMBALANCE_PENALTY * imbalance
    )
    inclusion_probs[landing_units] = roundings[
        np.argmax(log_odds + rng.gumbel(size=len(roundings)))
    ]
    return inclusion_probs


def _imbalance(errors: np.ndarray, sizes: np.ndarray, mean_size: float) -> np.ndarray:
    return abs(errors.sum(axis=-1)) + abs(errors @ sizes) / max(
        1, _SIZE_TOLERANCE * mean_size
    )


def is_undecided(inclusion_probs: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (inclusion_probs > 0) & (inclusion_probs < 1)
