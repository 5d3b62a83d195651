"""Values of many documents packed into one row for each receiving task.

Shuffling hundreds of values for each document as rows of their own would cost far more than the
values; packed, a batch of documents sends each task one row of byte arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def dealt(part: np.ndarray, parts: int, owner: np.ndarray, facts: tuple[np.ndarray, ...],
          *values: np.ndarray) -> Iterator[tuple]:
    """Rows (part, facts of the owners that have values there, how many each has, the values).

    ``part`` and ``owner`` (ascending indexes into each of ``facts``) belong to the values.
    """
    order = np.argsort(part, kind="stable")
    part, owner, values = part[order], owner[order], [v[order] for v in values]
    edge = np.searchsorted(part, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(edge)).tolist():
        a, b = edge[p], edge[p + 1]
        here, counts = np.unique(owner[a:b], return_counts=True)
        yield (p, *(f[here].tobytes() for f in facts), counts.astype(np.int32).tobytes(),
               *(v[a:b].tobytes() for v in values))


def packed_rows(rows: Iterable[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows))], names=names)


def gathered(batches: Iterator[pa.RecordBatch], kinds: tuple) -> list[np.ndarray]:
    """The packed columns of all batches, each as one array."""
    found = [[] for _ in kinds]
    for batch in batches:
        for k in range(len(kinds)):
            found[k] += batch.column(k + 1).to_pylist()
    return [np.frombuffer(b"".join(f), kind) for f, kind in zip(found, kinds)]
