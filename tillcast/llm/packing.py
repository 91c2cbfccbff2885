"""Packs token sequences of documents into training sequences of several permitted lengths.

Best fit with bins of variable size: a piece goes to the open bin that it fills best, a new bin
is opened in the size that is expected to cost least for each token it will hold, and a closed
bin is cut down to the smallest permitted length that takes its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: doc_id, the piece's [start, end) in the document and the place where it begins in the bin.
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("at", pa.int64())])
BINS = ("bin_id long, capacity long, used long, "
        "pieces array<struct<doc_id: long, start: long, end: long, at: long>>, content binary")
BINS_ARROW = pa.schema([("bin_id", pa.int64()), ("capacity", pa.int64()), ("used", pa.int64()),
                        ("pieces", pa.list_(PIECE)), ("content", pa.binary())])


def quadratic_cost(length: int) -> float:
    """Cost of training on one sequence: a linear part and attention's quadratic part."""
    return length + length * length / 16384


class BestFitPacker:
    """Packs pieces one after the other, holding at most ``most_open`` unfinished bins."""

    def __init__(self, capacities: Sequence[int], cost: Callable[[int], float], most_open: int):
        self.capacities, self.cost, self.most_open = sorted(capacities), cost, most_open
        self.rooms: list[tuple[int, int]] = []  # (free room, number) of the open bins, sorted
        self.bins: dict[int, tuple[int, list]] = {}
        self.opened = 0
        # How full the closed bins of each capacity got, beginning with one full bin each.
        self.fill = {c: [c, c] for c in self.capacities}

    def _cheapest(self, size: int) -> int:
        """The capacity of least cost for each token that a bin opened for this piece will hold."""
        fitting = self.capacities[bisect_left(self.capacities, size):]
        expected = {c: max(size, c * self.fill[c][0] / self.fill[c][1]) for c in fitting}
        return min(fitting, key=lambda c: (self.cost(c) / expected[c], c))

    def add(self, size: int, piece: tuple) -> Iterator[tuple[int, int, list]]:
        """Place a piece; yields the bins that this closes."""
        found = bisect_left(self.rooms, (size, -1))
        if found < len(self.rooms):
            room, number = self.rooms.pop(found)
        else:
            if len(self.rooms) >= self.most_open:
                yield self._close(self.rooms.pop(0)[1])
            number, room = self.opened, self._cheapest(size)
            self.opened += 1
            self.bins[number] = (room, [])
        self.bins[number][1].append((size, piece))
        if room > size:
            insort(self.rooms, (room - size, number))
        else:
            yield self._close(number)

    def _close(self, number: int) -> tuple[int, int, list]:
        capacity, pieces = self.bins.pop(number)
        used = sum(size for size, _ in pieces)
        self.fill[capacity][0] += used
        self.fill[capacity][1] += capacity
        return number, self.capacities[bisect_left(self.capacities, used)], pieces

    def finish(self) -> Iterator[tuple[int, int, list]]:
        for _, number in self.rooms:
            yield self._close(number)
        self.rooms = []


def utf8_bytes(text: str) -> bytes:
    """The tokens of a byte-level model."""
    return text.encode()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   capacities: Sequence[int] = (1024, 2048, 4096, 8192, 16384),
                   encode: Callable[[str], bytes] = utf8_bytes, token_bytes: int = 1,
                   cost: Callable[[int], float] = quadratic_cost, most_open: int = 512,
                   sort_rows: int = 2048) -> DataFrame:
    """Pack whole documents into bins; returns one row per bin.

    Columns: ``bin_id``; ``capacity``, the permitted length the bin was given in the end; ``used``;
    ``pieces``, which tokens of which document begin where; ``content``, the tokens themselves.
    ``encode`` turns a text into tokens of ``token_bytes`` bytes each. Documents longer than the
    largest capacity are cut into pieces of that length and a rest. Null and empty texts take no
    room and are in no bin; a null id is kept as null; repeated rows are packed each on their own.

    Every partition packs its own rows, with up to ``most_open`` bins open, and takes
    ``sort_rows`` documents at a time in order of falling length, so memory stays bounded and
    nothing is shuffled.
    """
    largest = max(capacities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacities, cost, most_open)
        base = TaskContext.get().partitionId() << 36

        def rows(closed) -> Iterator[dict]:
            for number, capacity, pieces in closed:
                at, listed = 0, []
                for size, (doc_id, start, _) in pieces:
                    listed.append({"doc_id": doc_id, "start": start, "end": start + size, "at": at})
                    at += size
                yield {"bin_id": base + number, "capacity": capacity, "used": at, "pieces": listed,
                       "content": b"".join(tokens for *_, tokens in (piece for _, piece in pieces))}

        def pieces_of(part: pa.RecordBatch) -> list[tuple[int, tuple]]:
            found = []
            for doc_id, text in zip(part.column("id"), part.column("text"), strict=True):
                tokens = encode(text.as_py())
                size = len(tokens) // token_bytes
                for start in range(0, size, largest):
                    end = min(size, start + largest)
                    found.append((end - start, (doc_id.as_py(), start,
                                                tokens[start * token_bytes:end * token_bytes])))
            return sorted(found, key=lambda piece: -piece[0])

        for batch in batches:
            for first in range(0, len(batch), sort_rows):
                closed = [row for size, piece in pieces_of(batch.slice(first, sort_rows))
                          for row in rows(packer.add(size, piece))]
                if closed:
                    yield pa.RecordBatch.from_pylist(closed, schema=BINS_ARROW)
        yield pa.RecordBatch.from_pylist(list(rows(packer.finish())), schema=BINS_ARROW)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .where(F.length("text") > 0).mapInArrow(pack, BINS)
