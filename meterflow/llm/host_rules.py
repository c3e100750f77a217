"""Quality rules on documents, judged together with the host they come from."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterflow.llm.columns import unused_name
from meterflow.llm.memory import releasing
from meterflow.llm.storage import materialize

#: Words in a window; a window found again in its text marks all its words as repeated.
WINDOW = 5

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "dup_line_chars"]
_TYPE = StructType([StructField(name, LongType()) for name in _MEASURES])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    windows = ids[: 1 - WINDOW]
    for at in range(1, WINDOW):
        following = ids[at : len(ids) - WINDOW + 1 + at]
        if len(numbers) ** WINDOW >= 1 << 64:  # number the distinct beginnings anew, so that the code stays exact
            windows = np.unique(windows, return_inverse=True)[1].astype(np.uint64)
        windows = windows * np.uint64(len(numbers)) + following
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(again)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


def repeated_line_chars(lines: list[bytes]) -> int:
    """Characters, without white space, in lines that repeat an earlier one."""
    return sum((times - 1) * len(b"".join(line.split()).decode()) for line, times in Counter(lines).items() if times > 1)


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of the result's fields."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    letters = len(text or "") - (len(data) - len(data.translate(None, b" \t\n\v\f\r")))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    return len(words), letters, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines), repeated_line_chars(lines)


@F.arrow_udf(_TYPE)
@releasing
def measures(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure(text.as_py()) for text in texts)) if len(texts) else [[]] * len(_MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _MEASURES)


def host_failure_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Each host's documents, failures and failure rate, shrunk by a beta prior.

    The prior is fitted to the hosts' own rates by their mean and variance: hosts
    with few documents are pulled towards the rate that all hosts share.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        (F.sum(F.col("documents") * rate * rate) / F.sum("documents")).alias("square"),
        (F.count("*") / F.sum("documents")).alias("noise"),
    )
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("square") - F.col("mean") * F.col("mean") - spread * F.col("noise"), spread / 1000)
    prior = moments.select("mean", F.when(spread > 0, F.greatest(spread / between - 1, F.lit(1.0))).otherwise(1.0).alias("strength"))
    # One row of prior parameters goes to every host.
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select(host, "documents", "failures", shrunk.alias("host_rate"))


def apply_quality_rules(
    docs: DataFrame, host: str = "source", text: str = "text", max_symbols: float = 0.3, max_duplicate_lines: float = 0.3, max_host_rate: float = 0.5,
    into: str = "rules",
) -> DataFrame:
    """Add a struct named `into` to each row: its measures, its failures and the verdict `kept`.

    A document fails the basic rules with under 10 words or over 20% of its words in
    repeated windows, and the others with more than `max_symbols` symbols per word or
    over `max_duplicate_lines` of its characters in repeated lines, so that a short line
    found twice does not count against a long text of few lines.  Failures are counted by
    host, and a document is kept if it fails nothing and its host's shrunk failure rate
    is at most `max_host_rate`.

    The text is measured twice, so that nothing but counts per host is shuffled.
    NULL texts count as empty and fail; rows with a NULL host form one host; repeated
    rows count each; an empty table gives no rows; texts of any length are measured whole.
    Other columns stay as they are, but for one that is already named `into`.
    """
    found = unused_name(docs, "host_found")
    m = lambda name: F.col(f"{into}.{name}")
    base = (m("n_words") < 10) | (100 * m("n_repeat_words") > 20 * m("n_words"))
    other = (m("n_symbols") > max_symbols * m("n_words")) | (m("dup_line_chars") > max_duplicate_lines * m("word_chars"))
    key = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    measured = docs.withColumn(into, measures(F.col(text).cast("string"))).withColumn(
        into, F.struct(f"{into}.*", base.alias("base_failed"), (base | other).alias("failed"), key.alias("host"))
    )
    rates = host_failure_rates(measured.select(f"{into}.host", f"{into}.failed"), "host", "failed").select(F.struct("host", "host_rate").alias(found))
    # As a table of known size, the rates can go to the documents instead of all texts to their host.
    rates = materialize(rates, "host-rates")
    joined = measured.join(rates, m("host") == F.col(f"{found}.host"))
    kept = ~m("failed") & (F.col(f"{found}.host_rate") <= max_host_rate)
    return joined.withColumn(into, F.struct(f"{into}.*", F.col(f"{found}.host_rate"), kept.alias("kept"))).drop(found)


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with their measures and the verdict of the quality rules."""
    return apply_quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", *(f"rules.{name}" for name in [*_MEASURES[:5], "base_failed", "kept", "n_lines", "host_rate", "dup_line_chars"])
    )
