"""Student's t distribution, for significance tests on regression coefficients."""

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def two_sided_p_value(t: float, dof: int) -> float:
    """Return P(|T| > |t|) by integrating over the angle arctan(t / sqrt(dof)), whose density is a power of cosine."""

    def integrate_density(angle: float) -> float:
        tangents = np.tan((_NODES + 1) * angle / 2)
        return angle * (_WEIGHTS @ np.exp(np.log1p(tangents**2) * (1 - dof) / 2))

    max_angle = min(np.pi / 2, 12 / np.sqrt(dof))
    angle = min(np.arctan(abs(t) / np.sqrt(dof)), max_angle)
    return max(float(1 - integrate_density(angle) / integrate_density(max_angle)), 0.0)


def critical_t(confidence: float, dof: int) -> float:
    """Return the two-sided critical value for the given confidence level."""
    low, high = 0.0, 1e6
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if two_sided_p_value(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return high
