"""Gathering very many small rows by a key, packed into few.

A corpus has nearly as many hashed word runs as words.  Here they travel as arrays, many in one
row and laid out so that they compress well, and each task works on whole buckets at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pairmatch.llm.wordcodes import mix

Arrays = dict[str, np.ndarray]
PACKED = "bucket long, data binary"
#: Small rows that a task packs together.
PACKED_TOGETHER = 500_000


def packed(parts: Iterable[Arrays], key: str, fields: dict[str, str], buckets: int) -> Iterator[pd.DataFrame]:
    """Rows of ``PACKED``: equal values of ``key`` are in one bucket."""
    def pack(held):
        part = {name: np.concatenate([h[name] for h in held]).astype(kind, copy=False) for name, kind in fields.items()}
        bucket = (mix(part[key].view(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edge))
        # All first bytes, then all second ones and so on: those that hardly differ take no room.
        planes = [part[name][order].view(np.uint8).reshape(len(order), -1) for name in fields]
        return pd.DataFrame({"bucket": used, "data": [
            b"".join(p[edge[i]:edge[i + 1]].T.tobytes() for p in planes) for i in used]})

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[key])
        if size >= PACKED_TOGETHER:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def unpacked(batches: Iterator[pd.DataFrame], fields: dict[str, str]) -> Iterator[Arrays]:
    """The small rows of one bucket after the other."""
    kinds = [np.dtype(kind) for kind in fields.values()]
    width = sum(kind.itemsize for kind in kinds)

    def unpack(held):
        columns = [[] for _ in kinds]
        for data in held:
            n, at = len(data) // width, 0
            for column, kind in zip(columns, kinds):
                planes = np.frombuffer(data, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
                column.append(np.ascontiguousarray(planes.T).view(kind).ravel())
                at += planes.size
        return dict(zip(fields, map(np.concatenate, columns)))

    current, held = None, []
    for batch in batches:
        for bucket, data in zip(batch.bucket, batch.data):
            if bucket != current and held:
                yield unpack(held)
                held = []
            current = bucket
            held.append(data)
    if held:
        yield unpack(held)


def gathered(rows: DataFrame, places: Callable[[Iterator[pd.DataFrame]], Iterator[Arrays]], key: str,
             fields: dict[str, str]) -> DataFrame:
    """What ``places`` makes of ``rows``, packed; ``unpacked`` gives it back with equal keys together.

    ``fields`` names the arrays and their NumPy types; the key takes eight bytes.  There are as
    many buckets as shuffle partitions, and a task holds one at a time.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return together(rows.mapInPandas(lambda batches: packed(places(batches), key, fields, buckets), PACKED))


def together(rows: DataFrame) -> DataFrame:
    """Bring the packed rows of each bucket to one task, one bucket after the other."""
    return rows.repartition("bucket").sortWithinPartitions("bucket")
