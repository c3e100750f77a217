"""Mix sources to target weights by choosing and repeating whole documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.numbering import number_in_order, number_rows
from meterflow.llm.storage import materialize
from meterflow.llm.subset_sum import best_fill

#: Words of a source's budget that the subset-sum search fills.
SEARCHED_WORDS = 65_536

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add `target`: all sizes together, shared by `weight`, at most `max_repeats` times a source's size.

    `sources` has one row per source with source_size and weight, and comes from files.
    What lies above a limit is shared again among the others until none is above.
    """
    limit = F.col("source_size") * max_repeats
    level, budget = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        fixed, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        raised = (budget - fixed) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))
        level = raised


def fit_counts(lengths: pd.DataFrame) -> pd.DataFrame:
    """How often the documents of each length of one source are taken.

    `lengths` has columns size, documents, source_size and target.  All documents
    are taken `repeats` times, and `extra` of each length once more: first in
    proportion to the length's documents, then one by one, and the last words by
    bounded-knapsack search over the lengths' remaining documents.
    """
    lengths = lengths.sort_values("size", ascending=False)
    total, target = int(lengths.source_size.iloc[0]), float(lengths.target.iloc[0])
    repeats = int(target // total) if total else 0
    rest = round(target - repeats * total)
    sizes, documents = lengths["size"].tolist(), lengths.documents.tolist()
    extra = [n * rest // total if size else 0 for size, n in zip(sizes, documents)] if total else [0] * len(sizes)
    rest -= sum(size * n for size, n in zip(sizes, extra))
    for i, size in enumerate(sizes):
        if 0 < size <= rest - SEARCHED_WORDS and extra[i] < documents[i]:
            extra[i] += 1
            rest -= size
    left = [(size, n - taken) for size, n, taken in zip(sizes, documents, extra) if size]
    chosen = best_fill(left, rest) if rest > 0 else {}
    extra = [taken + chosen.get(size, 0) for size, taken in zip(sizes, extra)]
    return lengths.assign(repeats=repeats, extra=extra)[["source_key", "size", "repeats", "extra"]]


def mix_sources(docs: DataFrame, weights: list[int], max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many copies of each document bring every source near its target.

    A document's size is its number of words (NULL text: none).  Sources in code
    point order, NULL last, get `weights` in turn and share as many words as all
    documents have; no source gets more than `max_repeats` times its size.  Which
    documents of a length are taken depends on `seed` and doc_id, so reruns agree.

    Returns doc_id, source, size, source_size, target, copies and taken (words), one
    row per row of `docs`.  Documents without words have copies 0 unless their whole
    source is repeated.  Repeated rows count each; an empty table gives no rows;
    other columns are ignored.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source"))).alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        ),
        "mix-rows",
    )
    lengths = materialize(rows.groupBy("source_key", "source", "size").agg(F.count("*").alias("documents")), "mix-lengths")
    sources = lengths.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    placed = number_in_order(sources, "source", "place")
    sources = placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))).drop("place")
    targets = source_targets(materialize(sources, "mix-sources"), max_repeats).drop("source", "weight")
    fitted = lengths.join(targets, "source_key").groupBy("source_key").applyInPandas(fit_counts, "source_key string, size long, repeats int, extra long")
    plan = fitted.join(targets, "source_key")
    copies = F.col("repeats") + F.when(F.col("drawn") < F.col("extra"), 1).otherwise(0)
    return (
        number_rows(rows, ["source_key", "size"], ["draw", "doc_id"], "drawn")
        .join(plan, ["source_key", "size"])
        .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))
    )


def repeat_documents(docs: DataFrame, weights: list[int], max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: each row of `docs` as often as `mix_sources` takes it.

    Rows that share a doc_id are taken alike.
    """
    copies = mix_sources(docs, weights, max_repeats, seed).groupBy("doc_id").agg(F.max("copies").alias("_copies")).withColumnRenamed("doc_id", "_taken_id")
    taken = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_taken_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with the words that a mix of sources weighted 1, 2, 3 takes of each."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), [1, 2, 3]).select("doc_id", "size", "source_size", "target", "taken")
