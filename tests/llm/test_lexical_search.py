"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from meterflow.llm import lexical_search
from meterflow.llm.lexical_search import benchmark_matches, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, k=10):
    counted = [(name, Counter(terms(text))) for name, text in docs]
    counted = [(name, c, sum(c.values())) for name, c in counted if c]
    size, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) for t in df}
    found = []
    for item, text in items:
        scores = []
        for name, c, n in counted:
            m = 100 - 75 + (75 * n * size) // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, -1 if name is None else name, name))
        found += [(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(scores, key=lambda s: s[:2])[:k], 1)]
    return found


@pytest.mark.parametrize("postings, items_together", [(lexical_search.RANGE_POSTINGS, lexical_search.BUNDLE_ITEMS), (150, 3)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, postings, items_together):
    monkeypatch.setattr(lexical_search, "RANGE_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", items_together)
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(4000)] + ["Ääni", "ääni", "É", "x1", "X1"]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 40]))) for i in range(300)]
    docs += [(900 + i, docs[5][1]) for i in range(15)] + [docs[7], docs[7], (None, docs[5][1]), (400, None), (401, ""), (402, "--- !"), (403, "x1 " * 20_000)]
    items = [(i, text(draw.choice([1, 6, 30]))) for i in range(11)] + [(50, docs[5][1]), (50, docs[5][1]), (None, "x1 x1 É"), (51, None), (52, "unknown")]
    tables = [spark.createDataFrame([(*row, 1, "s") for row in rows], f"{name} long, text string, term int, score string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert sorted(map(tuple, search_documents(*tables).collect()), key=repr) == sorted(brute(docs, items), key=repr)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0


def test_whole_table(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = brute([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted(map(tuple, benchmark_matches(spark, small_dir).collect())) == sorted(expected)
