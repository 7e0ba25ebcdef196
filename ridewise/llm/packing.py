"""Packing tokens into training sequences by multiway differencing.

Each task collects the tokens of its documents until they fill a batch of windows.
Whole windows are cut off long documents first.  The rest is dealt by the differencing
method of Karmarkar and Karp: every document starts as a partial partition of its own,
and the two most uneven partitions are merged so that the fullest windows of one meet
the emptiest of the other, until one near-equal partition is left.  What still exceeds
the capacity of a window is cut off and moved to windows with room; where that room is
too small, the number of windows rises and the batch is dealt again.

No tokens cross tasks, so packing needs no shuffle, and a task that is run again gives
the same sequences.  A task holds one batch and the tokens of one text.

A null or empty text gives the end token alone.  Repeated rows are packed as often as
they occur, an empty table gives no rows, and extra columns are left out.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.tables import read
from ridewise.llm.token_ids import shared

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 2048
END_TOKEN = 1
#: Windows that a task fills together.  More of them leave less padding and take longer.
BATCH_WINDOWS = 256
#: Documents that a task packs together at most, which bounds the partitions to merge.
BATCH_DOCUMENTS = 8192
#: No cut leaves a piece shorter than this.
LEAST_PIECE = 16
PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

Piece = tuple[int, int, int]  # document, start, length


def differenced(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, with near-equal sums of lengths."""
    # A partition: sums in falling order.  A merge: both sides, and where its sums went.
    heap, merges = [], []
    for item, length in enumerate(lengths.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = length
        heap.append((-length, item, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heap[0]
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((left, right, order))
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), len(lengths) + len(merges) - 1, sums))
    places = {heap[0][1]: np.arange(windows)} if heap else {}
    for node in range(len(lengths) + len(merges) - 1, len(lengths) - 1, -1):
        left, right, order = merges[node - len(lengths)]
        before = np.empty(windows, np.int64)
        before[order] = places.pop(node)
        places[left], places[right] = before, before[::-1]
    return np.array([places[item][0] for item in range(len(lengths))], np.int64)


def _trimmed(windows: list[list[Piece]], capacity: int, least: int) -> bool:
    """Moves what exceeds the capacity to windows with room; false if some finds none."""
    loose: list[Piece] = []
    rooms = []
    for w, window in enumerate(windows):
        window.sort(key=lambda piece: -piece[2])
        room = capacity
        kept = []
        for document, start, length in window:
            fits = min(length, room)
            if fits < length:
                fits = min(fits, length - least)
                fits = fits if fits >= least else 0
                loose.append((document, start + fits, length - fits))
            if fits:
                kept.append((document, start, fits))
                room -= fits
        window[:] = kept
        if room:
            rooms.append((-room, w))
    heapq.heapify(rooms)
    loose = [(-length, document, start) for document, start, length in loose]
    heapq.heapify(loose)
    while loose:
        if not rooms:
            return False
        length, document, start = heapq.heappop(loose)
        room, w = heapq.heappop(rooms)
        length, room = -length, -room
        fits = length if length <= room else min(room, length - least)
        if fits < min(least, length):
            return False
        windows[w].append((document, start, fits))
        if fits < length:
            heapq.heappush(loose, (fits - length, document, start + fits))
        if room > fits:
            heapq.heappush(rooms, (fits - room, w))
    return True


def packed_windows(lengths: list[int], capacity: int = CAPACITY,
                   least: int = LEAST_PIECE) -> list[list[Piece]]:
    """Windows of (document, start, length) that hold every token of every document once."""
    full, items = [], []
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        full += [[(document, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            items.append((document, whole, length - whole))
    sizes = np.array([length for *_, length in items], np.int64)
    count = -(-int(sizes.sum()) // capacity)
    while items:
        windows: list[list[Piece]] = [[] for _ in range(count)]
        for piece, w in zip(items, differenced(sizes, count).tolist()):
            windows[w].append(piece)
        if _trimmed(windows, capacity, least):
            return full + [w for w in windows if w]
        count += 1
    return full


def _rows(documents: list[tuple[int, np.ndarray]], first: int, capacity: int) -> pa.RecordBatch:
    """The pieces of one batch of documents; sequences are numbered from ``first``."""
    rows = []
    for sequence, window in enumerate(packed_windows([len(ids) for _, ids in documents], capacity)):
        offset = 0
        for document, start, length in window:
            doc_id, ids = documents[document]
            rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                         first + sequence, offset))
            offset += length
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def packed(documents: DataFrame, path: str | None = None, capacity: int = CAPACITY,
           end_token: int = END_TOKEN, batch_windows: int = BATCH_WINDOWS) -> DataFrame:
    """One row per piece of a document: where it starts there, its token ids as
    little-endian 32-bit numbers, and its sequence and offset in that sequence.

    ``path`` names a byte-level tokenizer's definition file.  Each document ends with
    ``end_token``.  Sequence numbers are unique and may have gaps.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(definition.value)
        # Each task has numbers of its own.
        first = TaskContext.get().partitionId() << 33
        held, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.text(text.as_py() or ""), end_token).astype("<u4")
                held.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= batch_windows * capacity or len(held) == BATCH_DOCUMENTS:
                    yield (rows := _rows(held, first, capacity))
                    first = rows["sequence_id"][-1].as_py() + 1
                    held, tokens = [], 0
        if held:
            yield _rows(held, first, capacity)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, PACKED)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every token of ``documents`` packed into sequences, with a checksum for each piece."""
    return packed(read(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
