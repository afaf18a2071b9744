"""Best-fit packing of documents into training sequences of several lengths.

Documents are packed next to where they are read: a task fills a buffer with
texts, packs it and goes on, so nothing is shuffled and a task holds one buffer,
whatever the table holds.  Only the last few sequences of a buffer can stay
partly empty, and those are closed at the smallest permitted length that holds them.

Length is counted in UTF-8 bytes, the tokens of a byte-level vocabulary, plus one
end mark for each piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

#: Ends each piece inside a packed sequence; one byte in UTF-8.
END = "\x00"


@dataclass
class Bin:
    capacity: int
    room: int
    pieces: list[int] = field(default_factory=list)


def sequence_cost(capacity: int, attention_span: int = 8192) -> float:
    """Training cost of one sequence: linear in its length plus a quadratic attention part."""
    return capacity * (1 + capacity / attention_span)


def best_fit(sizes: list[int], capacities: tuple[int, ...]) -> list[Bin]:
    """Pack pieces of the given sizes, each at most the largest capacity.

    Pieces go by falling size into the open bin they fill best.  Where none has
    room, the bin size is opened that costs least for each byte it can expect to
    hold: the piece itself, and of the smaller pieces still to come what the
    open bins have no room for.  In the end each bin shrinks to the smallest
    capacity that holds its contents.
    """
    capacities = tuple(sorted(capacities))
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    to_come, free = sum(sizes), 0
    bins: list[Bin] = []
    rooms: list[tuple[int, int]] = []  # (room, bin number), ascending
    for i in order:
        size = sizes[i]
        to_come -= size
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            _, number = rooms.pop(at)
        else:
            unplaced = max(0, to_come - free)
            capacity = min(
                (c for c in capacities if c >= size), key=lambda c: (sequence_cost(c) / (size + min(c - size, unplaced)), c)
            )
            number = len(bins)
            bins.append(Bin(capacity, capacity))
            free += capacity
        chosen = bins[number]
        chosen.room -= size
        chosen.pieces.append(i)
        free -= size
        if chosen.room:
            insort(rooms, (chosen.room, number))
    for done in bins:
        used = done.capacity - done.room
        done.capacity = next(c for c in capacities if c >= used)
        done.room = done.capacity - used
    return bins


def cut(text: str, most: int) -> list[tuple[int, int, str]]:
    """``text`` as (first byte, bytes, part) with parts of at most ``most`` bytes, never inside a character."""
    data = text.encode("utf-8", "surrogatepass")
    parts, start = [], 0
    while len(data) - start > most:
        end = start + most
        while data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append((start, end - start, data[start:end].decode("utf-8", "surrogatepass")))
        start = end
    parts.append((start, len(data) - start, data[start:].decode("utf-8", "surrogatepass")))
    return parts


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = (2048, 4096, 8192), buffer_bytes: int = 16_000_000) -> DataFrame:
    """Training sequences that hold every text of ``docs`` (doc_id, text) exactly once.

    Returns one row per sequence: ``sequence_id`` (document and first byte of its
    first piece), ``capacity``, ``n_bytes`` in use, and for its pieces, in
    order, ``doc_ids``, ``starts`` and ``lengths`` in bytes of the document's
    text.  ``text`` is the pieces, each followed by the end mark.

    A text longer than the largest capacity is cut into pieces between
    characters; its pieces can fall into different sequences.  A null or empty text has nothing to train on and is left out.  Ids of any type
    come back unchanged in ``doc_ids``, null ones too; repeated rows are packed as often as they occur.
    """
    most = max(capacities) - 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"sequence_id string, capacity int, n_bytes int, doc_ids array<{id_type}>, starts array<long>, lengths array<int>, text string"

    def pack(held: list[tuple[Any, int, int, str]], ids_as: pa.DataType) -> pa.RecordBatch:
        rows = []
        for done in best_fit([length + 1 for _, _, length, _ in held], capacities):
            ids, starts, lengths, parts = zip(*(held[i] for i in done.pieces), strict=True)
            text = END.join(parts) + END
            rows.append((f"{ids[0]}:{starts[0]}", done.capacity, done.capacity - done.room, ids, starts, lengths, text))
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.list_(ids_as), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.string()]
        names = ["sequence_id", "capacity", "n_bytes", "doc_ids", "starts", "lengths", "text"]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[Any, int, int, str]] = []
        size, ids_as = 0, pa.null()
        for batch in batches:
            ids_as = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                for start, length, part in cut(text.as_py(), most):
                    held.append((doc_id, start, length, part))
                    size += length
                    if size >= buffer_bytes:
                        yield pack(held, ids_as)
                        held, size = [], 0
        if held:
            yield pack(held, ids_as)

    return docs.select("doc_id", "text").where("text is not null and text <> ''").mapInArrow(run, schema)
