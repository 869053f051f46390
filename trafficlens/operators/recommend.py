"""Best further courses of many buyers at once, from a table of similar courses.

A buyer's score for a course is a sum over the bought courses, so there are far
more scores than purchases.  They are made, added up and cut to the best ones
inside the task that has the buyer, and never shuffled.  Similarities come as
whole billionths and the billionths of those, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BILLION = 1_000_000_000
SCORED_AT_ONCE = 2_000_000  # scores that a task holds before it adds them up
CANDIDATES = "userid string, courseid string, billionths long, rest long"


def _codes(column: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    return pc.index_in(column, value_set=values).to_numpy().astype(np.int64)


def _sums(users: np.ndarray, first: np.ndarray, count: np.ndarray, similar: list[np.ndarray], width: int) -> list[np.ndarray]:
    """(user, course) as one number and the two exact sums, from each purchase's run of similar courses."""
    at = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
    key = np.repeat(users, count) * width + similar[0][at]
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    high, low = (np.add.reduceat(part[at][order], starts) for part in similar[1:])
    return [key[starts], high + low // BILLION, low % BILLION]


def best_courses(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Candidates for the ``k`` best courses of each buyer that the buyer has not bought.

    The function takes purchases (userid, courseid) and similar courses
    (courseid, other, billionths, rest).  Scores that could be equal to the
    k-th best when rounded to billionths are candidates too.
    """

    def best(bought: pa.Table, similar: pa.Table) -> pa.Table:
        names = pc.unique(pa.chunked_array([*bought["courseid"].chunks, *similar["courseid"].chunks, *similar["other"].chunks], pa.string()))
        buyers = pc.unique(bought["userid"])
        course = _codes(similar["courseid"], names)
        order = np.argsort(course, kind="stable")
        others = [_codes(similar["other"], names)[order], *(similar[c].to_numpy()[order] for c in ("billionths", "rest"))]
        runs = np.searchsorted(course[order], np.arange(len(names) + 1))

        user, has = _codes(bought["userid"], buyers), _codes(bought["courseid"], names)
        order = np.argsort(user, kind="stable")
        user, has = user[order], has[order]
        count = runs[has + 1] - runs[has]
        upto = np.cumsum(count)
        found = [(np.zeros(0, np.int64),) * 3]
        start = 0
        while start < len(user):
            # As many whole buyers as fit, and one at least.
            room = np.searchsorted(upto, (upto[start - 1] if start else 0) + SCORED_AT_ONCE, "right")
            end = len(user) if room >= len(user) else np.searchsorted(user, user[room])
            if end <= start:
                end = np.searchsorted(user, user[start], "right")
            part = slice(start, end)
            start = end
            if not count[part].any():
                continue
            key, high, low = _sums(user[part], runs[has[part]], count[part], others, len(names))
            new = ~np.isin(key, user[part] * len(names) + has[part])
            key, high, low = key[new], high[new], low[new]
            owner = key // len(names)
            order = np.lexsort((-high, owner))
            key, high, low, owner = key[order], high[order], low[order], owner[order]
            first = np.searchsorted(owner, owner)
            last = np.minimum(first + k, np.searchsorted(owner, owner, "right")) - 1
            keep = high >= high[last] - 1
            found.append((key[keep], high[keep], low[keep]))
        key, high, low = (np.concatenate(part) for part in zip(*found, strict=True))
        columns = [buyers.take(pa.array(key // len(names))), names.take(pa.array(key % len(names))), pa.array(high), pa.array(low)]
        return pa.table(columns, names=["userid", "courseid", "billionths", "rest"])

    return best
