"""Small linear programs, solved inside tasks: one per date, with one variable per index member.

Bounds of single stocks are no rows of the problem: a weight rests at one of its bounds or is
worked out from the others. So there are as many equations as groups, whatever the number of
members, and memory grows with members times groups.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-9


class Vertex:
    """A corner of ``rows @ x = right`` within ``lower <= x <= upper``.

    The variables in ``basis``, one per row, follow from the others, which rest at a bound.
    """

    def __init__(self, rows: np.ndarray, right: np.ndarray, lower: np.ndarray, upper: np.ndarray):
        # One more variable per row takes up what the others miss while they rest at their lower bounds.
        missing = right - rows @ lower
        self.rows = np.hstack([rows, np.diag(np.where(missing < 0, -1.0, 1.0))])
        self.right, self.given = right, rows.shape[1]
        self.lower = np.concatenate([lower, np.zeros(len(rows))])
        self.upper = np.concatenate([upper, np.full(len(rows), np.inf)])
        self.x = np.concatenate([lower, np.abs(missing)])
        self.basis = np.arange(self.given, self.rows.shape[1])

    def climb(self, gain: np.ndarray) -> None:
        """Go from corner to corner until no step makes ``gain @ x`` larger."""
        steps, patience = 0, 20 * (len(self.right) + 10)
        while True:
            base = self.rows[:, self.basis]
            slope = gain - np.linalg.solve(base.T, gain[self.basis]) @ self.rows
            slope[self.basis] = 0
            up, down = self.x < self.upper - CLOSE, self.x > self.lower + CLOSE
            useful = np.flatnonzero((slope > CLOSE) & up | (slope < -CLOSE) & down)
            if not len(useful):
                return
            # The steepest variable is quick; the first one, taken once steps stop to help, cannot cycle.
            enter = useful[0] if steps > patience else useful[np.argmax(np.abs(slope[useful]))]
            way = np.sign(slope[enter])
            change = -way * np.linalg.solve(base, self.rows[:, enter])
            held = self.x[self.basis]
            room = np.full(len(held), np.inf)
            falls, rises = change < -CLOSE, change > CLOSE
            room[falls] = (self.lower[self.basis][falls] - held[falls]) / change[falls]
            room[rises] = (self.upper[self.basis][rises] - held[rises]) / change[rises]
            room = np.maximum(room, 0)
            step, own = room.min(), self.upper[enter] - self.lower[enter]
            if np.isinf(min(step, own)):
                raise ValueError("the objective has no bound")
            steps = steps + 1 if min(step, own) <= CLOSE else 0
            if own <= step:
                self.x[enter] = self.upper[enter] if way > 0 else self.lower[enter]
            else:
                tied = np.flatnonzero(room <= step + 1e-12)
                leave = tied[np.argmin(self.basis[tied])]
                gone = self.basis[leave]
                self.x[gone] = (self.lower if change[leave] < 0 else self.upper)[gone]
                self.basis[leave] = enter
            # Worked out anew each time, so rounding does not add up over the steps.
            self.x[self.basis] = 0
            self.x[self.basis] = np.linalg.solve(self.rows[:, self.basis], self.right - self.rows @ self.x)


def best_weights(score: np.ndarray, lower: np.ndarray, upper: np.ndarray, total: float,
                 groups: list[tuple[np.ndarray, float, float]]) -> np.ndarray | None:
    """The w with the largest sum of ``score * w`` for lower <= w <= upper and sum(w) = total, or None if none is feasible.

    Each of ``groups`` is (members as booleans, least sum, largest sum).
    """
    n, least, most = len(score), np.array([g[1] for g in groups]), np.array([g[2] for g in groups])
    if (upper < lower - CLOSE).any() or (most < least - CLOSE).any():
        return None
    # After the weights come the groups' sums, as variables with the groups' limits.
    rows = np.zeros((len(groups) + 1, n + len(groups)))
    rows[0, :n] = 1
    for row, (members, _, _) in enumerate(groups, start=1):
        rows[row, :n], rows[row, n + row - 1] = members, -1
    low = np.concatenate([lower, least])
    corner = Vertex(rows, np.array([total] + [0.0] * len(groups)), low, np.maximum(np.concatenate([upper, most]), low))
    miss = np.arange(corner.rows.shape[1]) >= corner.given
    corner.climb(-miss.astype(float))
    if corner.x[miss].sum() > 1e-7:
        return None
    corner.upper[miss] = corner.x[miss] = 0
    corner.climb(np.concatenate([score, np.zeros(len(corner.x) - n)]))
    return corner.x[:n]
