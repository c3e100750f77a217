"""Ranked word search of all documents for many items at once, term owner by term owner."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import materialize

#: A term belongs to the first owner whose share of the documents it does not exceed, so rare terms are added first.
OWNERS = (0.001, 0.01, 0.1, 1.0)

#: Occurrences of searched terms that one task adds up, and items that share them.
RANGE_POSTINGS, BUNDLE_ITEMS = 200_000, 500

#: What one unit of a term's weight adds to a score at most.
SATURATED = 1_000_000

#: Texts whose terms are Python objects at the same time.
COUNTED_TOGETHER = 200

#: Stands for a NULL doc_id while scores are added; it sorts before all others.
NO_ID = -(1 << 63)

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_TO_TERMS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

_FOUND = "range int, bundle int, item long, terms array<long>, owners array<int>, bounds array<long>, places array<long>, doc_ids array<long>, scores array<long>"


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct terms with their counts, a few texts at a time."""
    for batch in batches:
        for part in (batch.slice(at, COUNTED_TOGETHER) for at in range(0, batch.num_rows, COUNTED_TOGETHER)):
            terms, counts, sizes, rows = [], [], [], []
            for text in part.column(2).cast(pa.large_binary()).to_pylist():
                found = (text or b"").translate(_TO_TERMS).split()
                counter = Counter(found)
                if found:
                    terms += [b"", *counter]
                    counts += [len(found), *counter.values()]
                rows.append(len(counter) + bool(found))
                sizes.append(len(found))
            row = np.repeat(np.arange(part.num_rows), rows)
            columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), np.array(sizes, np.int64)[row], pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["place", "id", "n", "term", "tf"])


def listed_terms(texts: DataFrame, name: str) -> DataFrame:
    """place (a number of the row), the column `name`, `n` (terms in the text) and every distinct `term` with its count `tf`.

    The empty term stands for the text as a whole, with all its terms as count.
    """
    numbered = texts.select(F.monotonically_increasing_id().alias("place"), F.col(name).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return numbered.mapInArrow(_listed, "place long, id long, n long, term string, tf long").withColumnRenamed("id", name)


def _owner_stage(owner: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Adds what the owner's terms contribute to the items' accumulators of one range of documents."""
    last = owner == len(OWNERS) - 1

    def add(items: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("term", kind="stable")
        held = [np.concatenate([*items[column], postings[name].to_numpy()]).astype(np.int64) for column, name in (("places", "place"), ("doc_ids", "doc_id"))]
        documents, first, at = np.unique(held[0], return_index=True, return_inverse=True)
        doc_ids, at_posting, adds = held[1][first], at[len(at) - len(postings) :], postings.adds.to_numpy()
        terms, start = postings.term.to_numpy(), 0
        rows = []
        for item in items.itertuples(index=False):
            total = np.zeros(len(documents), np.int64)
            total[at[start : start + len(item.places)]] = item.scores
            start += len(item.places)
            mine = item.terms[item.owners == owner]
            for low, high in zip(np.searchsorted(terms, mine), np.searchsorted(terms, mine, side="right")):
                total[at_posting[low:high]] += adds[low:high]
            scored = np.flatnonzero(total)
            if len(scored) > k:
                # What lies below the kth score by more than later terms can add never rises into the first k.
                open_ = 0 if last else int(item.bounds[item.owners > owner].sum())
                scored = scored[total[scored] + open_ >= np.partition(total[scored], -k)[-k]]
            if last:
                scored = scored[np.lexsort((doc_ids[scored], -total[scored]))][:k]
            rows.append((*item[:6], documents[scored], doc_ids[scored], total[scored]))
        return pd.DataFrame(rows, columns=items.columns)

    return add


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents that score highest for each item's text, in whole numbers.

    Terms are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased.
    A term weighs more the fewer documents hold it; its occurrences count less the more
    there are and the longer the document is.  An item's repeated terms count each time.

    Every term has an owner, by how common it is.  Documents are dealt to ranges, and in
    each range bundles of items visit one owner after the other, which adds its terms to
    the items' sparse scores.  Only documents that can still be among the first k move on.

    `docs` has doc_id and text, `items` item_id and text; other columns play no part.
    Returns item_id, `rank` from 1, doc_id and `score` above 0; of equal scores the
    smaller doc_id comes first, NULL before all.  A NULL text has no terms.  Repeated rows
    are documents, or items, of their own.  Empty tables give no rows, and texts of any
    length are searched whole.
    """
    asked = materialize(listed_terms(items, "item_id").withColumnRenamed("place", "item"), "items")
    # As a table of known size, the searched terms can go to the documents instead of all terms to a shuffle.
    searched = materialize(asked.select("term").union(asked.sparkSession.createDataFrame([("",)], "term string")).distinct(), "searched-terms")
    listed = listed_terms(docs, "doc_id").withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    postings = materialize(listed.join(searched, "term", "left_semi"), "postings")
    frequency = postings.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("all"))
    whole = frequency.where("term = ''").first()
    documents, length = (whole.df, whole["all"]) if whole else (0, 1)

    share = F.col("df") / max(1, documents)
    owner = sum((share > most).cast("int") for most in OWNERS[:-1])
    weight = F.floor(1000 * F.log((F.lit(2.0 * documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    terms = frequency.where("term <> ''").select(F.col("term").alias("name"), F.monotonically_increasing_id().alias("term"), owner.alias("owner"), weight.alias("weight"))
    terms = materialize(terms.where("weight > 0"), "terms")

    ranges, bundles = postings.count() // RANGE_POSTINGS + 1, items.count() // BUNDLE_ITEMS + 1
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle")
    wanted = asked.select("item", bundle, F.col("term").alias("name"), "tf").where("name <> ''").join(terms, "name")
    repeated = wanted.withColumn("again", F.explode(F.sequence(F.lit(1), F.col("tf"))))
    bound = (F.col("weight") * SATURATED).alias("bound")
    lists = repeated.groupBy("item", "bundle").agg(F.collect_list(F.struct("term", "owner", bound)).alias("t"))
    none = F.array().cast("array<long>")
    every_range = F.explode(F.sequence(F.lit(0), F.lit(ranges - 1)))
    found = lists.select(every_range.alias("range"), F.col("bundle").alias("bundle"), "item", F.col("t.term").alias("terms"), F.col("t.owner").alias("owners"), F.col("t.bound").alias("bounds"), none.alias("places"), none.alias("doc_ids"), none.alias("scores"))

    norm = f"({100 - 75} + (75 * n * {documents}L) div {length}L)"
    adds = F.expr(f"weight * ((1000000000L * tf) div (1000 * tf + 8 * {norm}))").alias("adds")
    dealt = F.pmod(F.xxhash64("place"), F.lit(ranges)).cast("int").alias("range")
    priced = postings.withColumnRenamed("term", "name").join(terms, "name").select(dealt, "term", "owner", "place", "doc_id", adds)
    priced = priced.join(wanted.select("term", "bundle").distinct(), "term")
    key = ["range", "bundle"]
    for at in range(len(OWNERS)):
        owned = priced.where(F.col("owner") == at).select(*key, "term", "place", "doc_id", "adds")
        found = found.groupBy(*key).cogroup(owned.groupBy(*key)).applyInPandas(_owner_stage(at, k), _FOUND)
    best = found.select("item", F.inline(F.arrays_zip("doc_ids", "scores"))).toDF("item", "doc_id", "score")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(asked.where("term = ''").select("item", "item_id"), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
