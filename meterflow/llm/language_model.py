"""An n-gram language model of the corpus that scores the corpus, in shards."""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.memory import release_memory
from meterflow.llm.storage import materialize

#: Tokens after which a task begins its next block of documents.
BLOCK_TOKENS = 1_000_000

#: Words that make up this share of the tokens are frequent contexts, whose followers are spread over SPREAD shards.
FREQUENT, SPREAD = 0.001, 16

#: Count taken from each pair of words that was seen, for words that never followed.
DISCOUNT = 0.75

#: Steps per power of ten of the quantised probabilities.
STEPS = 25

END = xxhash.xxh64_intdigest(b"\n")


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped file without a name, which ends with its last use."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), values.dtype)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers with their first bytes together, then their second ones and so on, so that small ones compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def select_bits(words: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The place of each word's set bit with this number, both counted from 0."""
    pairs = words - ((words >> np.uint64(1)) & np.uint64(0x5555555555555555))
    fours = (pairs & np.uint64(0x3333333333333333)) + ((pairs >> np.uint64(2)) & np.uint64(0x3333333333333333))
    # Each byte of `upto` counts the bits up to its end; bytes that reach at most `number` lie before the bit.
    upto = ((fours + (fours >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _ONES
    number = number.astype(np.uint64)
    byte = np.bitwise_count(((number * _ONES | _HIGH) - upto) & _HIGH).astype(np.uint64) * np.uint64(8)
    before = ((upto << np.uint64(8)) >> byte) & np.uint64(0xFF)
    return byte.astype(np.int64) + _SELECT[((words >> byte) & np.uint64(0xFF)).astype(np.int64), (number - before).astype(np.int64)]


_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: The place of each set bit of every byte.
_SELECT = np.array([([bit for bit in range(8) if byte >> bit & 1] + [0] * 8)[:8] for byte in range(256)], np.int64)


class EliasFano:
    """A sorted sequence of numbers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.shift = np.uint64(min(32, max(0, (top // max(1, self.size)).bit_length() - 1)))
        self.low = mapped((values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32))
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros((self.size + (top >> int(self.shift)) + 65) // 64 * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.gaps = mapped(~np.packbits(bits, bitorder="little").view("<u8"))
        self.zeros = mapped(np.append(0, np.cumsum(np.bitwise_count(self.gaps), dtype=np.int64)))

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """Place of the zero bit with each number, counted from 1; -1 for number 0."""
        word = (np.searchsorted(self.zeros, number, side="left") - 1).clip(0, len(self.gaps) - 1)
        return np.where(number == 0, -1, 64 * word + select_bits(self.gaps[word], np.maximum(number - self.zeros[word] - 1, 0)))

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """The place of the first value of at least each wanted one's, within its high bits."""
        high = np.minimum((wanted >> self.shift).astype(np.int64), self.zeros[-1] - 1)
        low = (wanted & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32)
        at, end = self._zero(high) + 1 - high, self._zero(high + 1) - high
        going = np.flatnonzero(at < end)
        while len(going):
            going = going[self.low[at[going]] < low[going]]
            at[going] += 1
            going = going[at[going] < end[going]]
        found = at < end
        found[found] = self.low[at[found]] == low[found]
        return np.where(found, at, -1)


class ContextTrie:
    """Words, and after each the words that followed it, with quantised probabilities.

    Followers are 32-bit hashes; adding the place of their context makes all followers
    one rising sequence, in which a search moves only among its own context's.
    """

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, owner: np.ndarray, followers: np.ndarray, counts: np.ndarray):
        """`contexts` are sorted; `owner` and `followers` are the sorted pairs seen `counts` times."""
        self.contexts, self.totals = mapped(contexts), mapped(totals)
        self.followers = EliasFano((owner.astype(np.uint64) << np.uint64(32)) | followers)
        self.distinct = mapped(np.bincount(owner, minlength=len(contexts)).astype(np.uint32))
        share = (counts - DISCOUNT) / totals[owner]
        # Rounded down, so that a context's probabilities never sum to more than one.
        self.codes = mapped(np.maximum(1, np.floor(255 + STEPS * np.log10(share))).astype(np.uint8))

    def code(self, owner: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The quantised probability of each follower, 0 where it never followed."""
        codes = np.zeros(len(owner), np.uint8)
        for start in range(0, len(owner) if self.followers.size else 0, 100_000):
            part = slice(start, start + 100_000)
            at = self.followers.successor((owner[part].astype(np.uint64) << np.uint64(32)) | followers[part])
            codes[part] = np.where(at >= 0, self.codes[at], 0)
        return codes


def tokenize(text: str | None) -> list[bytes]:
    """Words between white space, letters A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), b"\n"]


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Blocks of documents: hashed words, each token's place among them, and the documents' lengths."""
    number = TaskContext.get().partitionId() << 32
    places: dict[bytes, int] = {b"\n": 0}
    tokens, docs, total = [], [], 0

    def block() -> pd.DataFrame:
        words = np.array([xxhash.xxh64_intdigest(w) for w in places], np.uint64)
        every = np.concatenate(tokens)
        counts = np.bincount(every, minlength=len(words))
        often = np.flatnonzero(counts >= max(2, FREQUENT * total))  # at most 1 / FREQUENT words
        ids, lengths, held = zip(*docs)
        return pd.DataFrame({"block": [number], "words": [words.tobytes()], "often": [dict(zip(words[often].view(np.int64).tolist(), counts[often].tolist()))], "tokens": [packed(every)],
                             "doc_ids": [list(ids)], "lengths": [list(lengths)], "held_out": [list(held)]})

    for batch in batches:
        for doc_id, held, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
            found = tokenize(text.as_py())
            tokens.append(np.fromiter((places.setdefault(w, len(places)) for w in found), np.uint32, len(found)))
            docs.append((doc_id, len(found), bool(held)))
            total += len(found)
            if total > BLOCK_TOKENS:
                yield block()
                number, places, tokens, docs, total = number + 1, {b"\n": 0}, [], [], 0
    if docs:
        yield block()


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


class Grams:
    """A block's distinct sequences of `order` words: contexts by name, and the words that follow them.

    Contexts are sorted by a hash, whose range belongs to a shard.  One that ends in a
    frequent word and is that word alone has SPREAD entries, which share its followers.
    """

    def __init__(self, row, frequent: np.ndarray, order: int):
        self.words, tokens = np.frombuffer(row.words, np.uint64), unpacked(row.tokens, np.uint32).astype(np.int64)
        self.tokens, width, lengths = tokens, len(self.words), np.array(row.lengths)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        context, names = np.zeros(len(tokens), np.int64), np.zeros(1, np.uint64)
        for back in range(1, order):  # before its first word, a document holds ends
            earlier = np.where(place >= back, np.roll(tokens, back), 0)
            known, context = np.unique(context * width + earlier, return_inverse=True)
            names = _mix(names[known // width] * np.uint64(31) + self.words[known % width])
        self.context_words = known % width if order == 2 else None
        grams, self.gram_of = np.unique(context * width + tokens, return_inverse=True)
        owner, follower = np.divmod(grams, width)
        train = np.repeat(~np.array(row.held_out, bool), lengths)
        count = np.bincount(self.gram_of, train, len(grams)).astype(np.uint32)
        total = np.bincount(context, train, len(names)).astype(np.uint32)
        # Contexts of several words are never that frequent.
        wide = np.flatnonzero(np.isin(names, _mix(frequent))) if order == 2 else np.zeros(0, np.int64)
        copies = np.arange(1, SPREAD, dtype=np.uint64)
        entry = np.concatenate([np.arange(len(names)), np.repeat(wide, SPREAD - 1)])
        copy = np.concatenate([np.zeros(len(names), np.uint64), np.tile(copies, len(wide))])
        named = np.where(copy > 0, _mix(names[entry] + copy), names[entry])
        sort = np.argsort(named, kind="stable")
        self.names, self.entry, self.first, self.total = named[sort], entry[sort], copy[sort] == 0, total[entry[sort]]
        at = np.empty(len(sort), np.int64)
        at[sort] = np.arange(len(sort))
        slot = at[owner]
        if len(wide):
            number = np.full(len(names), -1)
            number[wide] = np.arange(len(wide))
            part = (self.words[follower] % np.uint64(SPREAD)).astype(np.int64)
            moved = np.flatnonzero((number[owner] >= 0) & (part > 0))
            slot[moved] = at[len(names) + number[owner[moved]] * (SPREAD - 1) + part[moved] - 1]
        self.order = np.argsort(slot, kind="stable")
        self.slot, self.count, self.context_of = slot[self.order], count[self.order], context
        self.follower = (self.words[follower[self.order]] >> np.uint64(32)).astype(np.uint32)

    def asked(self, block: int, shards: int) -> Iterator[dict]:
        """One message per shard that owns any of the contexts, so at most one per context."""
        shard = (self.names >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        grams = np.searchsorted(self.slot, np.append(starts, len(shard)))
        per = np.bincount(self.slot, minlength=len(self.names)).astype(np.uint32)
        for start, end, g, h in zip(starts, np.append(starts[1:], len(shard)), grams, grams[1:]):
            yield {"shard": int(shard[start]), "block": block, "contexts": packed(np.diff(self.names[start:end] >> np.uint64(16), prepend=np.uint64(0))), "totals": packed(self.total[start:end]),
                   "first": packed(self.first[start:end]), "per_context": packed(per[start:end]), "followers": packed(self.follower[g:h]), "counts": packed(self.count[g:h])}


def answer_shard(asked: pd.DataFrame) -> pd.DataFrame:
    """Count one shard's sequences over all blocks, build its trie, and answer each block from it."""
    asked = asked.sort_values("block")
    read = lambda column, kind: [unpacked(value, kind) for value in asked[column]]
    contexts, totals, first = [np.cumsum(d) for d in read("contexts", np.uint64)], read("totals", np.uint32), read("first", np.bool_)
    followers, counts, per = read("followers", np.uint32), read("counts", np.uint32), read("per_context", np.uint32)
    known, place = np.unique(np.concatenate(contexts), return_inverse=True)
    total = np.bincount(place, np.concatenate(totals), len(known)).astype(np.uint64)
    places = np.split(place, np.cumsum([len(c) for c in contexts])[:-1])
    owners = [np.repeat(p, n) for p, n in zip(places, per)]
    seen = np.concatenate(counts) > 0
    key = ((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | np.concatenate(followers))[seen]
    order = np.argsort(key)
    key, number = key[order], np.concatenate(counts)[seen][order].astype(np.uint64)
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    number = np.add.reduceat(number, new) if len(key) else number
    key = key[new]
    trie = ContextTrie(known, total, (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.uint32), number)
    home = np.zeros(len(known), bool)
    home[place[np.concatenate(first)]] = True
    rows = [(int(b), packed(trie.totals[p]), packed(trie.distinct[p]), trie.code(o, f).tobytes(), 0, 0) for b, p, o, f in zip(asked.block, places, owners, followers)]
    rows[0] = (*rows[0][:4], int(total[home].sum()), int((home & (total > 0)).sum()))
    release_memory()
    return pd.DataFrame(rows, columns=["block", "totals", "distinct", "codes", "tokens", "words"]).assign(shard=asked.shard.iloc[0])


def score_documents(docs: DataFrame, order: int = 2) -> DataFrame:
    """Score each text by a model of sequences of up to `order` words of the rows that are not `held_out`.

    `docs` has doc_id, text and held_out.  A text's words and its end are tokens.  A
    token's probability is its discounted share among what followed the words before it,
    plus its probability after one word less, weighed by how many different words
    followed; single tokens have half a count added.

    Blocks of documents send their distinct sequences to shards by context, those of very
    frequent words spread by the next word; a shard counts them over all blocks, keeps
    them in a compact trie and answers each block from it, and the blocks add up their
    documents.  The number of shards grows with the corpus, and what is sent with the
    order: a third word more than doubles it.  Returns doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score (of single tokens) and score, both log10.

    NULL texts count as empty and hold the end alone; a NULL held_out counts as false;
    repeated rows count each; an empty table gives no rows; other columns are ignored;
    texts of any length are scored whole.
    """
    rows = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    encode = lambda batches: (pa.RecordBatch.from_pandas(b, schema=schema) for b in encode_blocks(batches))
    schema = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("words", "tokens")), ("often", pa.map_(pa.int64(), pa.int64())), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))])
    blocks = materialize(rows.mapInArrow(encode, "block long, words binary, tokens binary, often map<long, long>, doc_ids array<long>, lengths array<long>, held_out array<boolean>"), "token-blocks")
    shards = blocks.count() + 1
    # Few words make up so much of the corpus, whatever its size.
    often = blocks.select(F.explode("often").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n"))
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    frequent = np.array([r.word for r in often.where(F.col("n") >= FREQUENT * tokens).collect()], np.int64).view(np.uint64)

    def answers(level: int) -> DataFrame:
        def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    yield pd.DataFrame(Grams(row, frequent, level).asked(row.block, shards))
                    release_memory()

        asked = blocks.drop("doc_ids", "often").mapInPandas(ask, "shard int, block long, contexts binary, totals binary, first binary, per_context binary, followers binary, counts binary")
        found = asked.groupBy("shard").applyInPandas(answer_shard, "block long, totals binary, distinct binary, codes binary, tokens long, words long, shard int")
        return materialize(found.withColumn("level", F.lit(level)), "trie-answers")

    levels = [answers(level) for level in range(2, order + 1)]
    n_train, n_words = levels[0].agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, found = block.iloc[0], found.sort_values(["level", "shard"])
        for level, answer in found.groupby("level"):
            grams = Grams(row, frequent, level)
            join = lambda column, kind: np.concatenate([unpacked(value, kind) for value in answer[column]])
            size = int(grams.entry.max()) + 1
            count, distinct = np.zeros(size), np.bincount(grams.entry, join("distinct", np.uint32), size)
            count[grams.entry] = join("totals", np.uint64)
            if level == 2:
                # Every word is followed by another or an end, so contexts of one word tell its count.
                word = np.zeros(len(grams.words))
                word[grams.context_words] = count
                single = (word + 0.5) / (n_train + 0.5 * (n_words + 1))
                known, base = (word > 0)[grams.tokens], single[grams.tokens]
                likely = base
            code = np.empty(len(grams.order))
            code[grams.order] = join("codes", np.uint8)
            share = np.where(code > 0, 10 ** ((code - 255) / STEPS), 0)
            rest = np.where(count > 0, DISCOUNT * distinct / np.maximum(count, 1), 1.0)
            likely = share[grams.gram_of] + rest[grams.context_of] * likely
            del grams
            release_memory()
        starts = np.append(0, np.cumsum(row.lengths)[:-1]).astype(np.int64)
        add = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame({"doc_id": row.doc_ids, "held_out": row.held_out, "n_tokens": row.lengths, "n_known": add(known.astype(np.int64)), "train_tokens": n_train,
                             "base_score": add(np.log10(base)), "score": add(np.log10(likely))})

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    every = reduce(DataFrame.union, levels)
    return blocks.drop("often").groupBy("block").cogroup(every.groupBy("block")).applyInPandas(score, result)


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """All documents, scored by a model of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1))
