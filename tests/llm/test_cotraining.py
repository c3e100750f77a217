"""Co-training: what one view finds anywhere in the corpus reaches the other."""

from zlib import crc32

from pyspark.sql import functions as F

from meterflow.llm.cotraining import FEATURES, train_quality_model


def test_rare_unlabelled_documents_teach_the_other_view(spark):
    # Made-up documents: all of the source "farm" are bad, and only unlabelled ones of it say "zyx".
    labelled = F.col("doc_id") < 800
    farm = F.when(labelled, F.col("doc_id") % 2 == 0).otherwise(F.col("doc_id") % 1500 == 0)
    good = F.when(farm, 0).otherwise((F.col("doc_id") % 20 != 1).cast("int"))
    words = F.when(farm & ~labelled, "zyx").when(good == 1, "river").otherwise("casino")
    docs = spark.range(13_000).withColumnRenamed("id", "doc_id").select(
        "doc_id", words.alias("text"), F.lit("en").alias("lang"), F.when(farm, "farm").otherwise("blog").alias("source"), F.lit(100).alias("n_chars")
    )
    labels = docs.where(labelled).select("doc_id", good.alias("quality"), F.lit(0).alias("toxic"))
    model = train_quality_model(docs, labels)
    assert model.text.weights[crc32(b"zyx") % FEATURES] < 0 < model.text.weights[crc32(b"river") % FEATURES]
