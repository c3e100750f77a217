"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.memory import release_memory
from meterflow.llm.subset_sum import best_fill
from meterflow.llm.tokens import word_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: Tokens of waiting pieces at which a task packs, and at which it goes on reading.
POOL_TOKENS, POOL_KEPT = 4_000_000, 500_000

#: Documents whose new words are looked up together.
ENCODED_TOGETHER = 1_000

_SCHEMA = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


class SequencePacker:
    """Fills windows of `window` tokens from a pool of document pieces.

    Each window starts with the longest piece that waits; a subset-sum search
    over the lengths of the others then leaves the least slack.  What slack
    remains is filled by cutting a piece, so that only the last, too small rest
    ends in shorter sequences, whose lengths are powers of two.
    """

    def __init__(self, window: int, first_sequence: int):
        self.window, self.next_sequence = window, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.longest: list[int] = []
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            self._write([(doc_id, start, total, ids[4 * start : 4 * (start + self.window)])])
            start += self.window
        if start < total:
            self._wait((doc_id, start, total, ids[4 * start :]))

    def pack(self, keep: int) -> None:
        """Write whole windows while more than `keep` tokens wait."""
        while self.waiting >= max(self.window, keep):
            self._fill(self.window)

    def finish(self) -> None:
        self.pack(0)
        while self.waiting:
            self._fill(1 << (self.waiting.bit_length() - 1))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[3]) // 4
        if not self.pool[length]:
            heapq.heappush(self.longest, -length)
        self.pool[length].append(piece)
        self.waiting += length

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        self.waiting -= length
        return piece

    def _longest(self) -> int:
        while not self.pool[-self.longest[0]]:
            del self.pool[-heapq.heappop(self.longest)]
        return -self.longest[0]

    def _fill(self, size: int) -> None:
        """One sequence of exactly `size` tokens; at least as many must wait."""
        pieces, room = [], size
        if (longest := self._longest()) <= size:
            pieces.append(self._take(longest))
            room -= longest
        lengths = sorted((n for n, waiting in self.pool.items() if waiting), reverse=True)
        for length, count in best_fill(((n, len(self.pool[n])) for n in lengths), room).items():
            pieces += [self._take(length) for _ in range(count)]
            room -= length * count
        if room:
            doc_id, start, total, ids = self._take(self._longest())
            pieces.append((doc_id, start, total, ids[: 4 * room]))
            self._wait((doc_id, start + room, total, ids[4 * room :]))
        self._write(pieces)

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, total, self.next_sequence, offset, ids))
            offset += len(ids) // 4
        self.next_sequence += 1

    def written(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.rows), 2_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*self.rows[at : at + 2_000]), _SCHEMA)], schema=_SCHEMA)
        self.rows = []


def pack_documents(
    docs: DataFrame, vocabulary: str, window: int = 4096, end_id: int = 2, doc_id: str | Column = "doc_id", text: str | Column = "text"
) -> DataFrame:
    """Sequences of at most `window` tokens that hold every token of `docs` once.

    A document is its text's ids by the vocabulary file followed by `end_id`.
    Returns one row per piece: the document, the piece's `start` in it and
    `length`, the document's `doc_tokens`, the sequence, the `offset` there and
    the `ids` as little-endian unsigned 32-bit integers.  Nothing is shuffled:
    each task reads its documents as a stream and keeps a bounded pool of pieces.
    Sequence ids are unique; with the same files split alike, reruns agree.

    A NULL text counts as empty, so it yields `end_id` alone.  A NULL doc_id
    stays NULL; repeated rows are packed as often as they occur.  Other columns
    are ignored, and an empty table gives no sequences.  `docs` should come from
    a table, so that a task that runs again reads the same rows.
    """
    end = end_id.to_bytes(4, "little")
    column = lambda c: F.col(c) if isinstance(c, str) else c

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        packer = SequencePacker(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in (batch.slice(at, ENCODED_TOGETHER) for at in range(0, batch.num_rows, ENCODED_TOGETHER)):
                numbers, texts = (column.to_pylist() for column in part.columns)
                for number, ids in zip(numbers, encoder.encode([text or "" for text in texts])):
                    packer.add(number, ids + end)
                if packer.waiting > POOL_TOKENS:
                    packer.pack(POOL_KEPT)
                if len(packer.rows) >= 2_000:
                    yield from packer.written()
        encoder.forget()
        packer.finish()
        yield from packer.written()
        release_memory()

    return docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").alias("text")).mapInArrow(tasks, PIECES)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
