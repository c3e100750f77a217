"""From crawled documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.columns import unused_name
from meterflow.llm.cotraining import score_quality, train_quality_model
from meterflow.llm.host_rules import apply_quality_rules
from meterflow.llm.mixing import repeat_documents
from meterflow.llm.near_dedup import keep_one_of_each_group
from meterflow.llm.packing import pack_documents
from meterflow.llm.storage import shared_folder


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as does their host."""
    rules = unused_name(docs, "rules")
    return apply_quality_rules(docs, into=rules).where(f"{rules}.kept").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, takes for good and not toxic."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    quality = unused_name(docs, "quality")
    return score_quality(docs, model, into=quality).where(f"{quality}.accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen and repeated so that sources weigh 1, 2, 3 in turn."""
    return repeat_documents(docs, [1, 2, 3])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result to shared storage for the next.

    Each stage works on all that its predecessor kept.  Documents without text fail the
    first stage; those without a doc_id pass like others; of repeated rows one stays; texts
    of any length are used whole; an empty table gives no sequences.  Columns that the
    stages do not know keep their names and values until packing.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
