"""Joins between a table of keyed values and texts that hold the keys many times.

Texts are gathered in blocks.  A block lists each of its distinct keys once,
so a value is shuffled once per block and not once per occurrence, and the
rows of one block never exceed what fits in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import words

#: A block: its documents, the keys of their items as places in ``keys``, and
#: in how many training items each key occurs.
BLOCK = ("block long, doc_ids array<{id}>, trained array<boolean>, lengths binary, "
         "places binary, keys array<long>, counts array<long>, notes array<long>")
_TYPES = {"block": pa.int64(), "doc_ids": None, "trained": pa.list_(pa.bool_()), "lengths": pa.binary(), "places": pa.binary(),
          "keys": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "notes": pa.list_(pa.int64())}


def items_in_order(lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where the items of documents of these ``lengths`` lie once the documents are in ``order``."""
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def encode_blocks(docs: DataFrame, items: Callable, most_items: int) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text, trained); a doc_id may be of any type.

    ``items(text, offsets)`` gives for a slice of texts the 64-bit keys of all
    items, a note per item that depends on its key alone, and each document's
    first item.  A block closes at ``most_items`` items; a longer document is
    a block of its own.  Within a block the training documents come first, and
    of each kind the longest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held: list[tuple] = []

        def close(id_type: pa.DataType):
            nonlocal number
            types = _TYPES | {"doc_ids": pa.list_(id_type)}
            keys, notes = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
            lengths = np.concatenate([h[2] for h in held])
            trained = np.concatenate([h[4] for h in held])
            distinct, first, places = np.unique(keys, return_index=True, return_inverse=True)
            counts = np.bincount(places[np.repeat(trained, lengths)], minlength=len(distinct))
            # Frequent keys first: their places are small numbers, which compress well.
            rank = np.argsort(-np.bincount(places, minlength=len(distinct)), kind="stable")
            renamed = np.empty(len(rank), np.int32)
            renamed[rank] = np.arange(len(rank))
            distinct, first, counts = distinct[rank], first[rank], counts[rank]
            order = np.lexsort((-lengths, ~trained))
            places = renamed[places[items_in_order(lengths, order)]]
            lengths, trained = lengths[order], trained[order]
            ids = [i for h in held for i in h[3]]
            row = {"block": number, "doc_ids": [ids[i] for i in order],
                   "trained": trained,
                   "lengths": lengths.astype(np.int64).tobytes(), "places": places.astype(np.int32).tobytes(),
                   "keys": distinct.view(np.int64), "counts": counts, "notes": notes[first]}
            number += 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([row[n]], t) for n, t in types.items()], list(types))

        size = 0
        for batch in batches:
            text, offsets = words.buffers(batch["text"])
            ids = batch["doc_id"].to_pylist()
            trained = np.array(batch["trained"].to_pylist(), bool)
            for a, b in words.slices(offsets):
                keys, notes, first = items(text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if held and size + len(keys) > most_items:
                    yield close(batch["doc_id"].type)
                    size = 0
                held.append((keys, notes, np.diff(first), ids[a:b], trained[a:b]))
                size += len(keys)
        if held:
            yield close(batch["doc_id"].type)

    return docs.select("doc_id", "text", "trained").mapInArrow(run, BLOCK.format(id=docs.schema["doc_id"].dataType.simpleString()))


def attach(blocks: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """``blocks`` with an array ``values``: for each key its value, or null.

    ``values`` has one row per ``key`` and a column ``value``.  Both sides are
    shuffled by key, then what belongs to a block is brought back to it.
    """
    asked = blocks.select("block", F.posexplode("keys").alias("place", "key"))
    found = (asked.join(values.select("key", F.col(value).alias("value")), "key")
             .groupBy("block").agg(F.collect_list(F.struct("place", "value")).alias("found")))
    return (blocks.join(found, "block", "left")
            .withColumn("found_places", F.col("found.place")).withColumn("found_values", F.col("found.value"))
            .drop("found", "keys"))

