"""Language model: scores against plain dictionaries, the compact sequence against a list."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import language_model
from meterflow.llm.language_model import DISCOUNT, EliasFano, score_documents, select_bits, tokenize


def test_every_set_bit_is_found():
    for word in np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64) | np.uint64(1 << 63):
        places = [bit for bit in range(64) if int(word) >> bit & 1]
        assert select_bits(np.full(len(places), word), np.arange(len(places))).tolist() == places


def test_compact_sequence_finds_its_values_only():
    draw = np.random.default_rng(2)
    for top in (40, 10**6, 2**45):
        values = np.unique(draw.integers(0, top, 500).astype(np.uint64))
        wanted = np.unique(np.concatenate([values, draw.integers(0, top, 500).astype(np.uint64)]))
        places = {int(v): i for i, v in enumerate(values)}
        assert EliasFano(values).successor(wanted).tolist() == [places.get(int(w), -1) for w in wanted]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_counting_in_dictionaries(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 700)
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["the", "River", "of", "stones", "bridge", f"odd{i}"], k=draw.randint(0, 40))) for i in range(200)] + [None, ""]
    texts += texts[3:6] * 2
    rows = [(i, t, i % 5 == 1, 0.0) for i, t in enumerate(texts)] + [(None, "the river", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score double").repartition(4)
    seen, followers = Counter(), Counter()

    def contexts(tokens):
        """Each token with the words before it, the longest context first; a text begins after ends."""
        before = [b"\n"] * (order - 1) + tokens
        return [(tuple(before[i : i + order - 1]), token) for i, token in enumerate(tokens)]

    for _, text, held, _ in rows:
        if not held:
            for context, token in contexts(tokenize(text)):
                seen[token,] += 1
                for start in range(order - 1):
                    seen[context[start:], token] += 1
                    seen[context[start:], None] += 1
    for key in seen:
        if len(key) == 2 and key[1]:
            followers[key[0]] += 1
    words = [key for key in seen if len(key) == 1]
    total = sum(seen[w] for w in words)
    single = lambda w: (seen[w,] + 0.5) / (total + 0.5 * (len(words) + 1))

    def likely(context, token):
        shorter = likely(context[1:], token) if len(context) > 1 else single(token)
        if not seen[context, None]:
            return shorter
        return max(seen[context, token] - DISCOUNT, 0) / seen[context, None] + DISCOUNT * followers[context] / seen[context, None] * shorter

    got = {r.doc_id: r for r in score_documents(docs, order).collect()}
    assert len(got) == len(rows)
    for doc_id, text, held, _ in rows:
        tokens, r = tokenize(text), got[doc_id]
        score = sum(math.log10(likely(*pair)) for pair in contexts(tokens))
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (bool(held), len(tokens), sum(seen[t,] > 0 for t in tokens), total)
        assert abs(r.base_score - sum(math.log10(single(t)) for t in tokens)) < 1e-6
        assert score - 0.041 * len(tokens) <= r.score <= score + 1e-6
    assert score_documents(docs.limit(0), order).count() == 0
