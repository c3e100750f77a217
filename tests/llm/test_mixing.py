"""Mixing: targets by hand, words taken near them, whole documents, reruns."""

import random
from collections import defaultdict

from meterflow.llm import numbering
from meterflow.llm.mixing import mix_sources


def test_sources_meet_their_targets_with_whole_documents(spark):
    draw = random.Random(4)
    sizes = {"a": 400, "b": 300, "c": 40, None: 10}
    rows = [(i, s, " \t".join(["w\u00a0w"] * draw.randint(1, 30)), 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(9000, "a", None, 1), (9001, "b", " \n ", 1), (None, "b", "odd row", 1), (9002, "empty", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target long")
    mixed = mix_sources(docs, [1, 2, 3]).collect()
    assert sorted((str(r.doc_id), r.size) for r in mixed) == sorted((str(i), len((t or "").encode().split())) for i, _, t, _ in rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.copies * r.size and r.copies <= 3
    total = sum(size.values())
    # Weights: a 1, b 2, c 3, empty 1, NULL 2; c, empty and NULL reach three times their size.
    open_words = total - 3 * (size["c"] + size[None])
    assert target["c"] == 3 * size["c"] and target[None] == 3 * size[None] and target["empty"] == 0
    assert abs(target["a"] - open_words / 3) < 1e-6 and abs(target["b"] - 2 * open_words / 3) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mix_sources(docs.repartition(3), [1, 2, 3]).collect()
    assert sorted((str(r.doc_id), r.copies) for r in again) == sorted((str(r.doc_id), r.copies) for r in mixed)
    assert mix_sources(docs.limit(0), [1, 2, 3]).count() == 0


def test_rows_are_numbered_in_order_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 7)
    names = [f"s{i}" for i in range(60)] + ["ä", "Z", "", None]
    rows = spark.createDataFrame([(n, 1) for n in random.Random(1).sample(names, len(names))], "name string, x int")
    found = {r.place: r.name for r in numbering.number_in_order(rows, "name", "place").collect()}
    assert [found[i] for i in range(len(names))] == sorted(names[:-1]) + [None]
