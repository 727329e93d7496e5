"""Sums over all blocks of texts of the counts that each block holds by key.

A block sends its keys in sorted order and packed, each part of the key space
to the task that adds up that part, and gets the sums back in the same order.
So a key takes about three bytes on its way instead of a row.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_work_dir

#: Keys, repeated in other blocks or not, that one task adds up at once.
PART_KEYS = 1_000_000
ASKED = "block long, part int, keys binary, counts binary"
_SUMS = "block long, part int, sums binary, first long, once long, twice long"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in few bytes: equal bytes of all numbers side by side, compressed."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return np.int64(len(values)).tobytes() + pa.Codec("zstd", compression_level=3).compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    planes = pa.Codec("zstd").decompress(data[8:], 8 * n, asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(np.int64).ravel()


def parts_for(keys: int) -> int:
    """Parts of the key space, so that none has many more than PART_KEYS of so many keys."""
    return math.ceil(keys / PART_KEYS) or 1


def ask(block: int, keys: np.ndarray, bits: int, counts: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """What a block sends: ``keys`` of so many ``bits``, sorted and different, and rows of ``counts``."""
    edges = np.array([-(-(i << bits) // parts) for i in range(parts + 1)], np.uint64)
    at = np.searchsorted(keys, edges)
    full = np.flatnonzero(np.diff(at))
    cut = [(at[i], at[i + 1]) for i in full]
    if len(full):
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * len(full), pa.int64()), pa.array(full, pa.int32()),
            pa.array([pack(np.diff(keys[a:b], prepend=edges[i])) for i, (a, b) in zip(full, cut)], pa.binary()),
            pa.array([pack(counts[:, a:b].ravel()) for a, b in cut], pa.binary())], ["block", "part", "keys", "counts"])


def _add_up(asked: pa.Table) -> pa.Table:
    """Sums for one part of the key space.

    The first block that counts a key, in the order of blocks, is told so by
    the last bit of the first sum; so each key can be counted once.
    """
    asked = asked.sort_by("block")
    keys = [np.cumsum(unpack(k.as_py())) for k in asked["keys"]]
    counts = np.concatenate([unpack(c.as_py()).reshape(-1, len(k)) for c, k in zip(asked["counts"], keys)], axis=1)
    ends = np.cumsum([len(k) for k in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.stack([np.bincount(place, row, len(distinct)).astype(np.int64)[place] for row in counts])
    counted = np.flatnonzero(counts[0])[::-1]
    first = np.full(len(distinct), -1)
    first[place[counted]] = counted  # the last one written stays, which is the first in order
    mine = first[place] == np.arange(len(place))
    tally = [np.add.reduceat(kind, ends - [len(k) for k in keys], dtype=np.int64) for kind in (mine, mine & (sums[0] == 1), mine & (sums[0] == 2))]
    sums[0] = 2 * sums[0] + mine
    return pa.table([asked["block"], asked["part"], pa.array([pack(s.ravel()) for s in np.split(sums, ends[:-1], axis=1)], pa.binary()), *map(pa.array, tally)],
                    ["block", "part", "sums", "first", "once", "twice"])


def add_up(asked: DataFrame) -> DataFrame:
    """For each block the packed sums of all parts, and how many keys it counts first.

    Of the latter, ``once`` and ``twice`` have a first sum of 1 and 2.
    """
    return (asked.groupBy("part").applyInArrow(_add_up, _SUMS)
            .groupBy("block").agg(F.collect_list(F.struct("part", "sums")).alias("sums"),
                                  *(F.sum(name).alias(name) for name in ("first", "once", "twice"))))


def sums_of(answer: list | None, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums in the order of the keys asked for, and which keys the block counts first."""
    parts = [unpack(part["sums"]).reshape(rows, -1) for part in sorted(answer or [], key=lambda part: part["part"])]
    sums = np.concatenate(parts, axis=1) if parts else np.zeros((rows, 0), np.int64)
    mine = sums[0] % 2 == 1
    sums[0] //= 2
    return sums, mine


class BlockTables:
    """Tables with one row per ``block`` that are joined without moving their rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._names: list[str] = []

    def store(self, table: DataFrame, name: str) -> DataFrame:
        unique = f"{name}_{uuid.uuid4().hex}"
        (table.write.bucketBy(self.buckets, "block").option("compression", "zstd")
         .option("path", new_work_dir(self.spark, name)).saveAsTable(unique))
        self._names.append(unique)
        return self.spark.table(unique)

    def close(self) -> None:
        """Take the tables out of the catalog."""
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._names.clear()
