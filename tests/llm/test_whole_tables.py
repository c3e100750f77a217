"""The queries over whole tables, with the parameters they run with, against plain Python."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm import cotraining, host_rules, language_model, main_text, mixing, near_dedup, packing, sharding, top_k, web_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if not (data_root / request.param / "documents.parquet").exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, column="doc_id"):
    rows = df.collect()
    found = {r[column]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_pieces_hold_every_token_once(spark, folder, docs):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(docs)
    for doc_id, found in pieces.items():
        ids = np.array(encode(docs[doc_id].text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    held = 0
    for found in sequences.values():
        size = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == size
            size += r.length
        held += size if size & (size - 1) == 0 else 4096
        assert size <= 4096
    assert held <= 1.02 * sum(r.length for found in pieces.values() for r in found)


def test_single_tokens_are_scored_from_four_fifths(spark, folder, docs):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    tokens = {i: [*WORD.findall(lower(r.text)), None] for i, r in docs.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in docs}
    seen = Counter(t for i, found in tokens.items() if not held[i] for t in found)
    total = sum(seen.values())
    for i, r in by_id(language_model.scored_documents(spark, folder)).items():
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens[i]), sum(seen[t] > 0 for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and (held[i] or r.score > r.base_score)


def test_shards_are_even_and_keep_copies_together(spark, folder, docs):
    found = by_id(sharding.document_shards(spark, folder))
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for i, r in found.items():
        data = (docs[i].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[data].add(r.shard)
    assert set(found) == set(docs) and set(sizes) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share, alone = sum(sizes.values()) / 40, max(r.size for r in found.values())
    assert max(sizes.values()) <= max(1.02 * share, alone)
    assert all(len(shards) == 1 for data, shards in groups.items() if sum((r.text or "").encode() == data for r in docs.values()) * (len(data) + 16) <= share)


def test_best_matches_equal_scoring_all_vectors(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    vectors = np.floor(256 * np.array([r.embedding for r in rows])).astype(np.int64)
    ids, expected = np.array([r.vec_id for r in rows]), []
    for at in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        expected += [(ids[at], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.similar_embeddings(spark, folder).collect())) == sorted(expected)


def test_archives_hold_each_payload_once(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p]))) for i, p in pages.items()}
    assert {tuple(r) for r in web_archive.archived_pages(spark, folder).collect()} == expected


def test_mix_takes_words_near_each_target(spark, folder, docs):
    found, taken, size, target = by_id(mixing.mixed_documents(spark, folder)), Counter(), Counter(), {}
    for i, r in found.items():
        assert r.size == len(WORD.findall(docs[i].text or "")) and r.taken <= 3 * r.size
        taken[docs[i].source] += r.taken
        size[docs[i].source] += r.size
        target[docs[i].source] = r.target
    names = sorted(size, key=lambda s: (s is None, s))
    weights, open_, left, expected = {s: i % 3 + 1 for i, s in enumerate(names)}, set(names), float(sum(size.values())), {}
    while full := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * size[s]}:
        expected |= {s: 3 * size[s] for s in full}
        open_ -= full
        left -= sum(3 * size[s] for s in full)
    expected |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert target == pytest.approx(expected) and all(abs(taken[s] - target[s]) <= max(2, 0.02 * target[s]) for s in names)


def test_measures_of_every_text(spark, folder, docs):
    for i, r in by_id(host_rules.judged_documents(spark, folder)).items():
        text = docs[i].text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))
        repeated = {at + step for at in range(len(words) - 4) if windows[tuple(words[at : at + 5])] > 1 for step in range(5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(r)[1:7] == (*expected, failed) and not (failed and r.kept)


def test_copies_share_a_class(spark, folder, docs):
    found, texts = by_id(near_dedup.document_classes(spark, folder)), defaultdict(set)
    for i, r in found.items():
        texts[" ".join((docs[i].text or "").lower().split())].add(r.class_id)
    members = Counter(r.class_id for r in found.values())
    assert set(found) == set(docs) and all(len(classes) == 1 for classes in texts.values())
    assert all(r.class_size == members[r.class_id] and r.class_id <= i for i, r in found.items())


def test_every_document_is_classified_and_every_page_read(spark, folder, docs):
    assert set(by_id(cotraining.classified_documents(spark, folder))) == set(docs)
    pages = by_id(spark.read.parquet(f"{folder}/pages.parquet"), "page_id")
    for i, r in by_id(main_text.page_texts(spark, folder), "page_id").items():
        assert (r.url, r.n_chars) == (pages[i].url, len(r.text)) and "<script" not in r.text
