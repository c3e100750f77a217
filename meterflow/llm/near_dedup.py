"""Near-duplicate documents by weighted MinHash signatures made of darts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from meterflow.llm.components import connected_components
from meterflow.llm.memory import releasing
from meterflow.llm.storage import materialize

#: Words per shingle.
WORDS = 5

#: Bands of a signature and coordinates per band: two texts of similarity 0.8 share no band once in 300,000 times.
BANDS, ROWS = 32, 5

#: Signature agreement from which a pair is compared exactly; 0.8 less nearly five standard deviations.
LEAST_AGREEMENT = 0.65

#: Texts of a bucket that all others are compared with; the rest of larger buckets meet by rare shingles.
HUBS = 8

#: Texts whose darts are thrown in the same array operations.
SIGNED_TOGETHER = 50

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    """64-bit hashes of words; the first ones, which are the most frequent, are remembered."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < 100_000:
            self[word] = found
        return found


_hashes = WordHashes()


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's five-word shingles, how often each occurs, and the texts' places.

    Words are what white space separates, letters A-Z in lower case.  A shorter text
    is one shingle, and a text without words is the empty shingle.
    """
    found = []
    for text in texts:
        words = (text or "").encode().lower().split()
        ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(ids))
        shingles = np.full(max(1, len(ids) - size + 1), size, np.uint64)
        for at in range(size):
            shingles *= _STEP
            shingles ^= shingles >> np.uint64(29)
            shingles += ids[at : len(ids) - size + 1 + at]
        found.append(shingles)
    owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    every = _mix(np.concatenate(found))
    order = np.lexsort((every, owner))
    every, owner = every[order], owner[order]
    new = np.flatnonzero(np.append(True, (every[1:] != every[:-1]) | (owner[1:] != owner[:-1])))
    return every[new], np.diff(np.append(new, len(every))), owner[new]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, coordinates: int) -> np.ndarray:
    """For each owner's weighted set, the dart that hits each coordinate first, as 16 bits of its hash.

    An element of weight w owns a region [0, w), cut into cells of width one.  Darts
    arrive in a cell at hashed times, one per unit of time on average, at a hashed
    place and for a hashed coordinate; those beyond w miss.  The darts depend on the
    element alone, so two weighted sets share a coordinate's first dart as often as
    their weighted Jaccard similarity says.  About k ln k + 2 k darts hit all k
    coordinates; for sets where one stays empty, time runs on.  Owners are numbered
    from 0, and each has an element of positive weight.
    """
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), cells)
    number = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    start, owner_of = _mix(elements[element] + number.astype(np.uint64) * _STEP), owner[element]
    inside = np.minimum(1.0, weights[element] - number)
    whole = bool((inside >= 1.0).all())
    until = (coordinates * math.log(coordinates) + 2 * coordinates) / np.bincount(owner, weights)
    first = np.full((len(until), coordinates), -1, np.int64)
    alive = np.arange(len(start))
    while len(alive):
        dart, time, cell = start[alive], np.zeros(len(alive)), alive
        times, darts, owners = [], [], []
        while len(dart):
            dart = _mix(dart + _STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            early = np.flatnonzero(time < until[owner_of[cell]])
            dart, time, cell = dart[early], time[early], cell[early]
            hit = slice(None) if whole else (_mix(dart ^ _STEP) >> np.uint64(11)).astype(np.float64) * 2.0**-53 < inside[cell]
            times.append(time[hit])
            darts.append(dart[hit])
            owners.append(owner_of[cell[hit]])
        order = np.argsort(-np.concatenate(times), kind="stable")  # of several darts for a coordinate the last written, earliest one stays
        thrown = _mix(np.concatenate(darts)[order] + np.uint64(1))
        first[np.concatenate(owners)[order], (thrown % np.uint64(coordinates)).astype(np.int64)] = (thrown >> np.uint64(48)).astype(np.int64)
        until *= 2
        alive = np.flatnonzero((first.min(axis=1) < 0)[owner_of])
    return first.astype("<u2")


def set_similarity(a: np.ndarray, many_a: np.ndarray, b: np.ndarray, many_b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted sets with their counts."""
    at = np.searchsorted(b, a).clip(max=len(b) - 1)
    shared = int(np.minimum(many_a, many_b[at])[b[at] == a].sum())
    return shared / (int(many_a.sum()) + int(many_b.sum()) - shared)


def similarity(one: str | None, other: str | None) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    return set_similarity(*weighted_shingles([one])[:2], *weighted_shingles([other])[:2])


@F.arrow_udf(BinaryType())
@releasing
def signatures(texts: pa.Array) -> pa.Array:
    found: list[bytes] = []
    for at in range(0, len(texts), SIGNED_TOGETHER):
        part = texts.slice(at, SIGNED_TOGETHER).to_pylist()
        found += [row.tobytes() for row in dart_signatures(*weighted_shingles(part), BANDS * ROWS)]
    return pa.array(found, pa.binary())


@F.arrow_udf(DoubleType())
def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    both = (np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(len(side), -1) for side in (one, other))
    return pa.array((next(both) == next(both)).mean(axis=1) if len(one) else [], pa.float64())


@F.arrow_udf(DoubleType())
@releasing
def exact_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    pairs = list(zip(one.to_pylist(), other.to_pylist()))
    shingles = {text: weighted_shingles([text])[:2] for text in {text for pair in pairs for text in pair}}
    return pa.array([set_similarity(*shingles[a], *shingles[b]) for a, b in pairs], pa.float64())


@F.arrow_udf(ArrayType(LongType()))
@releasing
def numbered_shingles(texts: pa.Array) -> pa.Array:
    """Each text's shingles, repeated ones told apart by their number, so that weighted sets become plain ones."""
    found = []
    for text in texts.to_pylist():
        shingles, weights, _ = weighted_shingles([text])
        number = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        found.append((np.repeat(shingles, weights) + number.astype(np.uint64) * _STEP).view(np.int64))
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found) if found else [], pa.int64()))


def verified_links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of text ids whose texts are at least `least` similar."""
    side = lambda column, node: texts.select(F.col("text_id").alias(node), F.col(column).alias(f"{column}_{node}"))
    close = pairs.join(side("signature", "a"), "a").join(side("signature", "b"), "b")
    close = close.where(agreement("signature_a", "signature_b") >= min(LEAST_AGREEMENT, least)).select("a", "b")
    return close.join(side("text", "a"), "a").join(side("text", "b"), "b").where(exact_similarity("text_a", "text_b") >= least).select("a", "b")


def outsiders(keyed: DataFrame, key: str) -> DataFrame:
    """The rows of `keyed` outside their key's largest group (`root`): of two texts of a key in different groups, one is here."""
    sizes = keyed.groupBy(key, "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy(key).agg(F.max(F.struct("n", "root")).root.alias("main"), F.count("*").alias("groups")).where("groups > 1")
    # A table of its own, so that it can go to the rows, or Spark can split those of a frequent key.
    main = materialize(main.select(key, "main"), "main-groups")
    return keyed.join(main, key).where("root <> main").drop("main")


def rare_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts in different groups that may be at least `least` similar, found by their rare shingles.

    `texts` has text_id, text and root.  With every text's shingles in one order, the
    rarest first, two similar texts share one within the first 1 - `least` of both, and
    what follows the first shared one is long enough for the overlap that they need.  So
    no similar pair is missed, while texts that share only a common passage do not meet.
    """
    shingles = materialize(texts.select("text_id", "root", F.explode(numbered_shingles("text")).alias("shingle")), "shingles")
    # A table of its own, so that Spark can split the rows of a frequent shingle in the join.
    counts = materialize(shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle-counts")
    own = Window.partitionBy("text_id")
    place = F.row_number().over(own.orderBy("texts", "shingle")) - 1
    counted = shingles.join(counts, "shingle", "left").withColumn("texts", F.coalesce("texts", F.lit(1)))
    placed = counted.select("text_id", "root", "shingle", "texts", place.alias("place"), F.count("*").over(own).alias("size"))
    rare = placed.where((F.col("place") <= (1 - least) * F.col("size") + 1e-6) & (F.col("texts") > 1))
    rare = materialize(rare.select("shingle", "text_id", "root", "size", (F.col("size") - F.col("place")).alias("rest")), "rare-shingles")
    one, other = outsiders(rare, "shingle").alias("one"), rare.alias("other")
    enough = F.least("one.rest", "other.rest") * (1 + least) >= least * (F.col("one.size") + F.col("other.size")) - 1e-6
    met = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.root") != F.col("other.root")) & enough)
    return met.select(F.greatest("one.text_id", "other.text_id").alias("a"), F.least("one.text_id", "other.text_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose texts are linked by a similarity of at least `least`.

    Returns doc_id, text_id (a hash of the text), class_id (the smallest doc_id of the
    group), group_id (a number of the group), and class_size, one row per row of `docs`.

    Equal texts are one node from the start.  Texts that share a band of their
    signatures are candidates: in each band's bucket, all are compared with the text that
    meets most others, and those found similar are joined.  Where a bucket still holds
    texts of different groups, those outside its largest group are compared with the next
    7 texts, and in larger buckets with all texts that share rare shingles with them, so
    that no link is lost and no group of copies is ever expanded into all its pairs.

    NULL texts count as empty, and texts without words are copies of each other.  Rows
    with a NULL doc_id belong to groups like others; repeated rows share a group; an
    empty table gives no rows; other columns are ignored.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select("doc_id", F.xxhash64(content).alias("text_id"), signatures(content).alias("signature")), "signatures")
    signed = materialize(rows.groupBy("text_id").agg(F.any_value("signature").alias("signature")), "signed-texts")
    bands = signed.select("text_id", F.posexplode(F.array(*(F.substring("signature", 2 * ROWS * i + 1, 2 * ROWS) for i in range(BANDS)))).alias("band", "part"))
    bands = bands.select("text_id", F.xxhash64("band", "part").alias("bucket"))
    several = bands.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = materialize(bands.join(several, "bucket"), "shared-buckets")
    met = materialize(shared.groupBy("text_id").agg(F.sum("texts").alias("met")), "met-texts")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "text_id"))
    hubs = materialize(shared.join(met, "text_id").select("bucket", F.col("text_id").alias("hub"), place.alias("place")).where(F.col("place") <= HUBS), "hubs")
    # The texts that share a bucket are set apart once; the join is the same at every size.
    texts = docs.select(F.xxhash64(content).alias("text_id"), content.alias("text")).join(met.select("text_id").hint("merge"), "text_id")
    texts = texts.groupBy("text_id").agg(F.any_value("text").alias("text")).join(signed.hint("merge"), "text_id")
    texts = materialize(texts, "compared-texts")

    def pair(one: str, other: str) -> list:
        return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]

    def grouped(nodes: DataFrame, node: str, root: str) -> DataFrame:
        return nodes.join(roots, nodes[node] == roots.node, "left").select(*nodes.columns, F.coalesce("root", node).alias(root))

    def joined(groups: DataFrame | None, pairs: DataFrame) -> DataFrame:
        links = materialize(verified_links(pairs, texts, least), "near-links")
        known = links if groups is None else links.union(groups.select("node", "root"))
        return materialize(connected_components(known), "near-groups")

    pairs = shared.join(hubs.where("place = 1"), "bucket").where("text_id <> hub").select(*pair("text_id", "hub")).distinct()
    roots = joined(None, pairs)
    apart = outsiders(grouped(shared, "text_id", "root"), "bucket")
    pairs = apart.join(grouped(hubs.where("place > 1"), "hub", "hub_root"), "bucket").where("root <> hub_root").select(*pair("text_id", "hub")).distinct()
    roots = joined(roots, pairs)
    large = grouped(shared.where(F.col("texts") > HUBS), "text_id", "root")
    mixed = large.join(outsiders(large, "bucket").select("bucket").distinct(), "bucket", "left_semi").select("text_id").distinct()
    pairs = rare_pairs(grouped(texts.join(mixed, "text_id").select("text_id", "text"), "text_id", "root"), least)
    roots = joined(roots, pairs)
    placed = grouped(rows.select("doc_id", "text_id"), "text_id", "group_id")
    classes = placed.groupBy("group_id").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "group_id").select("doc_id", "text_id", "class_id", "group_id", "class_size")


def keep_one_of_each_group(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of each near-duplicate group, one row per group.

    A group without any doc_id keeps one of its rows.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    kept = near_duplicates(docs, least).groupBy("group_id").agg(first).select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_id").alias("_text_id"))
    hashed = docs.withColumn("_text_id", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    found = hashed.join(kept.withColumnRenamed("_text_id", "_kept_text"), F.col("_text_id").eqNullSafe(F.col("_kept_text")) & F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
    return found.dropDuplicates(["_text_id", "doc_id"]).select(*docs.columns)


def document_classes(spark, sf_dir: str) -> DataFrame:
    """All documents with the class of near-duplicates that each belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id", "class_size")
