"""Statistics of whole NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np


def t_two_sided_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Two-sided p-values of Student's t for whole degrees of freedom, 1 or more.

    With ``t = sqrt(freedom) tan(a)`` the density becomes a power of ``cos(a)``, whose
    integral is a finite sum: each power follows from the one two below it. NaN stays NaN.
    """
    freedom = np.asarray(freedom, int)
    angle = np.arctan(np.abs(t) / np.sqrt(freedom))
    cosine, odd = np.cos(angle), freedom % 2 == 1
    term = np.where(odd, cosine, 1.0)
    total = np.where(freedom == 1, 0.0, term)
    for step in range(2, int(freedom.max(initial=0)) - 1, 2):
        power = step + odd
        term = term * cosine ** 2 * (power - 1) / power
        total = total + np.where(power <= freedom - 2, term, 0.0)
    inside = np.sin(angle) * total
    return np.clip(1 - np.where(odd, (angle + inside) * 2 / np.pi, inside), 0, 1)
