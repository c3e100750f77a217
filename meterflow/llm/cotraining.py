"""A quality classifier from two views of a document that teach each other."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from meterflow.llm.memory import releasing
from meterflow.llm.storage import materialize

#: Hashed features of a view.
FEATURES = 1 << 18

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c != 39)
_TO_SPACE = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def text_features(text: str | None) -> list[int]:
    """Hashed words of a text and of its shape: capitals, symbols, repeats, line length."""
    data = (text or "").encode()
    plain = data.lower().translate(_TO_SPACE).split()
    words, total = set(plain), max(1, len(plain))
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(data) - len(data.translate(None, _MARKS))
    shape = (b"capitals %d" % (10 * capitals // max(1, len(data))), b"marks %d" % min(9, 4 * marks // total), b"distinct %d" % (10 * len(words) // total),
             b"words %d" % total.bit_length(), b"line %d" % (total // (data.count(b"\n") + 1)).bit_length())
    return list({crc32(word) % FEATURES for word in (*words, *shape)})


def page_features(lang: str | None, source: str | None, n_chars: int | None) -> list[int]:
    """Hashed metadata of a page: its language, source, length and the pairs of these."""
    parts = [f"lang {lang}", f"source {source}", f"chars {None if n_chars is None else int(n_chars).bit_length()}"]
    return list({crc32(word.encode()) % FEATURES for word in (*parts, parts[0] + parts[1], parts[0] + parts[2])})


@dataclass
class View:
    """A logistic model over hashed features, with the line that calibrates it."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, features: list[int]) -> float:
        return self.slope * float(self.weights[features].sum() + self.weights[-1]) + self.offset


def fit(features: list[np.ndarray], good: np.ndarray, steps: int = 40, rarest: int = 5) -> View:
    """Logistic regression by adaptive gradient steps; features of fewer than `rarest` rows are left out."""
    weights = np.zeros(FEATURES + 1, np.float32)
    flat, lengths = np.concatenate(features), np.array([len(f) for f in features])
    row = np.repeat(np.arange(len(features)), lengths)
    common = np.bincount(flat, minlength=FEATURES)[flat] >= rarest
    flat, row = flat[common], row[common]
    # One gradient step's size per feature, from the gradients seen so far.
    seen = np.full(FEATURES + 1, 1e-6)
    for _ in range(steps):
        z = np.bincount(row, weights[flat], len(features)) + weights[-1]
        error = 1 / (1 + np.exp(-z.clip(-30, 30))) - good
        gradient = np.append(np.bincount(flat, error[row], FEATURES), error.sum()) / len(features) + 1e-5 * weights
        seen += gradient**2
        weights -= (0.5 * gradient / np.sqrt(seen)).astype(np.float32)
    return View(weights)


def calibrate(view: View, features: list[np.ndarray], good: np.ndarray) -> None:
    """Fit the line that turns the view's scores on unseen rows into log-odds."""
    z = np.array([view.log_odds(f) for f in features])
    scale, line = max(1e-9, float(np.abs(z).max())), np.zeros(2)
    inputs = np.stack([z / scale, np.ones(len(z))], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(inputs @ line).clip(-30, 30)))
        curve = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        line -= np.linalg.solve(curve, inputs.T @ (p - good) + 1e-2 * line)
    view.slope, view.offset = max(0.0, line[0] / scale), line[1]


@dataclass
class QualityModel:
    """Two calibrated views and the log-odds of a good document before either is seen."""

    text: View
    page: View
    prior: float


#: What a view learns from the other: features and verdict by doc_id.
Lessons = dict[int, tuple[np.ndarray, float]]


def co_train(views: list[list[np.ndarray]], good: np.ndarray, teach: Callable[[View, View], list[Lessons]], rounds: int = 3) -> QualityModel:
    """Train both views on labelled rows, of which `good` is 1 or 0, and on each other's verdicts.

    After each round but the last, `teach` gets both views and returns what each learns
    from the other in its next training.  A quarter of the labelled rows calibrates the
    views and is never trained on.
    """
    held, train = np.arange(len(good))[::4], np.delete(np.arange(len(good)), np.s_[::4])
    given: list[Lessons] = [{}, {}]
    for at in range(rounds):
        models = []
        for features, extra in zip(views, given):
            model = fit([*(features[i] for i in train), *(f for f, _ in extra.values())], np.array([*good[train], *(verdict for _, verdict in extra.values())]))
            calibrate(model, [features[i] for i in held], good[held])
            models.append(model)
        if at < rounds - 1:
            for known, new in zip(given, teach(*models)):
                known.update(new)
    mean = (good.sum() + 1) / (len(good) + 2)
    return QualityModel(models[0], models[1], float(np.log(mean / (1 - mean))))


def view_scores(text_view: View, page_view: View):
    """A function of the view columns that gives both views' log-odds."""

    @F.arrow_udf(StructType([StructField("by_text", DoubleType()), StructField("by_page", DoubleType())]))
    @releasing
    def scores(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        by_text = [text_view.log_odds(text_features(t.as_py())) for t in text]
        by_page = [page_view.log_odds(page_features(*row)) for row in zip(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(by_text, pa.float64()), pa.array(by_page, pa.float64())], ["by_text", "by_page"])

    return scores


def surest_documents(scored: DataFrame, score: str, most: int, sure: float) -> DataFrame:
    """The `most` documents whose `score` is furthest from even odds, of those at least `sure`, with the verdict `good`."""
    certainty = F.abs(score)
    rows = scored.where(certainty >= float(np.log(sure / (1 - sure)))).orderBy(certainty.desc(), F.xxhash64("doc_id"), "doc_id").limit(most)
    return rows.select("doc_id", (F.col(score) > 0).cast("double").alias("good"))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 8_000, exchange: int = 2_000, share: float = 0.1, sure: float = 0.95) -> QualityModel | None:
    """Train on at most `sample` labelled documents, chosen by a hash of doc_id, and on the surest unlabelled ones.

    In each round both views score all unlabelled documents, and each passes those it is
    surest of on to the other: at least `sure`, and at most a `share` of all and
    `exchange` documents, as the models are fitted in one process.

    A document is good if its label says quality 1 and not toxic 1.  Labels without
    quality or doc_id are ignored.  Returns None where fewer than 8 good or bad labelled
    documents exist.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1), 1.0).otherwise(0.0)).alias("good")
    )
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    chosen = ids.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf(StructType([StructField("text", ArrayType(IntegerType())), StructField("page", ArrayType(IntegerType()))]))
    @releasing
    def features(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        pages = [page_features(*row) for row in zip(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([text_features(t.as_py()) for t in text], pa.list_(pa.int32())), pa.array(pages, pa.list_(pa.int32()))], ["text", "page"])

    def fetch(wanted: DataFrame) -> pa.Table:
        # The wanted ids are at most `sample` or twice `exchange` rows.
        rows = docs.join(F.broadcast(wanted), "doc_id").select(*wanted.columns, features(*_view_columns()).alias("f"))
        return rows.select(*wanted.columns, "f.text", "f.page").toArrow().sort_by("doc_id")

    def teach(*views: View) -> list[Lessons]:
        scores = docs.where("doc_id is not null").select("doc_id", view_scores(*views)(*_view_columns()).alias("z")).select("doc_id", "z.*")
        scored = materialize(scores, "view-scores").join(known, "doc_id", "left_anti")
        most = min(exchange, int(share * scored.count()))
        # The page view learns from the text view, and the reverse.
        by_text, by_page = (surest_documents(scored, score, most, sure).withColumn("learner", F.lit(learner)) for score, learner in (("by_text", 1), ("by_page", 0)))
        lessons: list[Lessons] = [{}, {}]
        for row in fetch(by_text.union(by_page)).to_pylist():
            lessons[row["learner"]][row["doc_id"]] = (np.array(row["page" if row["learner"] else "text"], np.int32), row["good"])
        return lessons

    rows = fetch(chosen)
    good = rows["good"].to_numpy(zero_copy_only=False).astype(float)
    if min(np.sum(good == 1), np.sum(good == 0)) < 8:
        return None
    return co_train([[f.values.to_numpy() for f in rows[c]] for c in ("text", "page")], good, teach)


def _view_columns():
    return [F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("n_chars").cast("long")]


def score_quality(docs: DataFrame, model: QualityModel | None, into: str = "quality") -> DataFrame:
    """Add a struct named `into`: log-odds by text and by page, the probability that the document is good, and `accepted`.

    The two views' log-odds add up, less the prior that both contain.  Without a model
    nothing is known against any document: the probability is NULL and all are accepted.
    NULL columns are features of their own, repeated rows are scored alike, texts of any
    length are read whole, and an empty table gives no rows.  Other columns stay as they
    are, but for one that is already named `into`.
    """
    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.withColumn(into, F.struct(nothing.alias("by_text"), nothing.alias("by_page"), nothing.alias("probability"), F.lit(True).alias("accepted")))

    both = 1 / (1 + F.exp(-(F.col(f"{into}.by_text") + F.col(f"{into}.by_page") - F.lit(model.prior))))
    scored = docs.withColumn(into, view_scores(model.text, model.page)(*_view_columns())).withColumn(into, F.struct(f"{into}.*", both.alias("probability")))
    return scored.withColumn(into, F.struct(f"{into}.*", (F.col(f"{into}.probability") >= 0.5).alias("accepted")))


def classified_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with the probability that they are of good quality and not toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", "quality.*")
