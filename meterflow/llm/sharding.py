"""Deal documents to shards of nearly equal size, copies of a text together."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.numbering import number_rows
from meterflow.llm.storage import materialize

#: Lots per shard to which small groups are dealt before the lots are packed.
LOTS_PER_SHARD = 256


@dataclass
class _Node:
    key: tuple[int, int]
    weight: int
    left: _Node | None = None
    right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The nodes below `key` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.weight > high.weight:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


class OpenBins:
    """Bins by remaining room in a search tree balanced by hashed weights."""

    def __init__(self) -> None:
        self.root: _Node | None = None

    def add(self, room: int, number: int) -> None:
        low, high = _split(self.root, (room, number))
        self.root = _merge(_merge(low, _Node((room, number), zlib.crc32(b"%d/%d" % (room, number)))), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the fullest bin with room for `size`."""
        low, high = _split(self.root, (size, -1))
        found = high
        while found is not None and found.left is not None:
            found = found.left
        if found is None:
            self.root = low
            return None
        _, rest = _split(high, (found.key[0], found.key[1] + 1))
        self.root = _merge(low, rest)
        return found.key


def pack_groups(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, by best-fit decreasing; a size over `capacity` gets its own bin."""
    bins, opened, placed = OpenBins(), 0, [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, number = bins.take_tightest(sizes[at]) or (capacity, opened)
        opened += number == opened
        placed[at] = number
        if room > sizes[at]:
            bins.add(room - sizes[at], number)
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, with the smallest capacity that `shards` bins allow.

    A size beyond an even share takes a shard for itself, and the others share the rest.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    placed, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(len(order), shards - 1) and sizes[order[alone]] * (shards - alone) >= left:
        placed[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    if not rest:
        return placed
    low, bins = max(rest[0], -(-left // (shards - alone))), shards - alone
    high, best = low, pack_groups(rest, low)
    while max(best) >= bins:
        low, high = high + 1, high + max(1, high // 256)
        best = pack_groups(rest, high)
    while low < high - left // (bins * 4096):
        middle = (low + high) // 2
        tried = pack_groups(rest, middle)
        low, high, best = (low, middle, tried) if max(tried) < bins else (middle + 1, high, best)
    for i, shard in zip(order[alone:], best):
        placed[i] = alone + shard
    return placed


def shard_evenly(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Deal every row of `docs` to one of `shards` shards of nearly equal bytes.

    A row's size is its text's UTF-8 bytes (NULL: none) plus `overhead`.  Rows with
    equal texts form a group, which stays in one shard; only a group larger than
    a shard's even share is cut, by document id.  Groups under a 256th of a share
    are first dealt to lots by hash, so that at most 512 items per shard have to be
    packed whatever the number of documents.

    Returns doc_id, size, text_crc32, shard and slot, a gapless number in the shard.
    Rows with a NULL or repeated doc_id are dealt like any others; an empty table
    gives no rows; columns other than the two named are ignored.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("group"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    share, lots = max(1, total // shards), shards * LOTS_PER_SHARD
    large = (
        rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * LOTS_PER_SHARD > share)
        .select("group", F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * 16 / share)).otherwise(1).alias("parts"))
    )
    large = materialize(large, "shard-groups")
    # At most `lots` groups are that large, because their sizes add up to at most the total.
    items = rows.join(F.broadcast(large), "group", "left").withColumns({
        "item": F.when(F.col("parts").isNull(), F.pmod("group", F.lit(lots))).otherwise(F.col("group")),
        "part": F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(-1)),
    })
    packed = items.groupBy("item", "part").agg(F.sum("size").alias("bytes")).orderBy("item", "part").collect()
    placed = pack_evenly([r.bytes for r in packed], shards)
    shard_of = docs.sparkSession.createDataFrame([(r.item, r.part, s) for r, s in zip(packed, placed)], "item long, part long, shard int")
    dealt = items.join(F.broadcast(shard_of), ["item", "part"]).select("doc_id", "size", "text_crc32", "shard")
    return number_rows(materialize(dealt, "shards"), ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_evenly(spark.read.parquet(f"{sf_dir}/documents.parquet"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
