"""Cut documents against plain Python slicing, with odd texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm.fill_in_middle import cut_places, fill_in_middle, rearranged_documents, restored_text

UNITS = {"line": re.compile(r"[^\n]*\n|[^\n]+"), "character": re.compile(".", re.S)}
ODD = [None, "", "\n", "\n\n\n", "one line", "a\nb", "ä\nö\n", "😀😀\n😀", "x" * 5000 + "\n" + "é" * 3000, "\u0085 no line end \r\n here", "has <S> inside\nand more", "<P\n>", "a <S\nb"]


def expected(doc_id, text, unit, percent, suffix_first, seed):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    units = UNITS[unit].findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", text, None, None
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["line", "character"])
def test_cuts_equal_slicing_at_every_unit(unit):
    draw = random.Random(2)
    texts = ["".join(draw.choice("\n\nab é€😀\x7f\x80\x8a") for _ in range(draw.randrange(40))) for _ in range(400)]
    first, second = (np.array([draw.randrange(1 << 32) for _ in texts]) for _ in range(2))
    everything = pa.array(["skipped é\n", *texts, None])
    n, prefix, middle = cut_places(everything.slice(1, len(texts)), first, second, unit)
    for at, text in enumerate(texts):
        units = UNITS[unit].findall(text)
        a, b = sorted((first[at] % (len(units) + 1), second[at] % (len(units) + 1)))
        assert (n[at], prefix[at], middle[at]) == (len(units), len("".join(units[:a])), len("".join(units[a:b])))


@pytest.mark.parametrize("unit, percent, suffix_first", [("line", 100, 50), ("character", 60, 0)])
def test_documents_are_cut_as_drawn_and_restored(spark, unit, percent, suffix_first):
    rows = [(i, text, "kept out", 0) for i, text in enumerate(ODD * 3)] + [(None, "no\nid\n", "", 1), (3, "one\nmore\n3", "", 1), (3, "one\nmore\n3", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, cut int")
    found = fill_in_middle(docs, unit, percent, suffix_first, seed=5)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((expected(r[0], r[1], unit, percent, suffix_first, 5) for r in rows), key=repr)
    again = found.select("doc_id", restored_text(found.output, found.form)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(((r[0], r[1] or "") for r in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_whole_table_gives_checksums_of_output_and_text(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in texts.items():
        _, n, form, output, prefix, middle = expected(doc_id, text, "line", 100, 50, 7)
        want.append((doc_id, n, form, prefix, middle, sha(output), sha(text or "")))
    assert sorted(map(tuple, rearranged_documents(spark, small_dir).collect())) == sorted(want)
