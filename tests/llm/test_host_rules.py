"""Quality rules: measures against plain loops, host verdicts, odd rows."""

import random

from meterflow.llm.host_rules import apply_quality_rules, measure, repeated_words


def plain_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_repeated_words_equal_a_search_of_all_windows():
    draw = random.Random(7)
    for _ in range(200):
        words = [b"%d" % draw.randint(0, draw.choice([0, 1, 3, 50])) for _ in range(draw.randint(0, 60))]
        assert repeated_words(words) == plain_repeats(words)
    many = [b"%d" % i for i in range(9000)]
    assert repeated_words(many + many[100:107]) == 14


def test_measures_of_one_text():
    assert measure("é# a\u00a0b\n  \nx y\nx y\nx y ") == (8, 11, 1, 1, 0, 4, 2)
    assert measure(None) == measure("") == (0, 0, 0, 0, 0, 0, 0)


def test_host_of_failing_documents_is_rejected_and_small_hosts_are_spared(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "# " * 40
    rows = [(i, "spam", bad, 0) for i in range(90)] + [(100 + i, "spam", good, 0) for i in range(10)]
    rows += [(200 + i, None, good + f" {i}", 0) for i in range(300)] + [(900, "tiny", bad, 0), (901, "tiny", good, 0), (None, "blog", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, host long")
    kept = {(r.doc_id, r.source, r.rules.kept) for r in apply_quality_rules(docs).collect()}
    assert len(kept) == len(rows)
    assert {i for i, _, k in kept if k} == {901, *range(200, 500)}
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_repeated_lines_weigh_by_the_text_they_hold(spark):
    prose = " ".join(f"word{i}" for i in range(100))
    short_line_twice = f"Read more\n{prose}\nRead more"
    mostly_one_line = "\n".join(f"{'long' * 9} line\n{i}a {i}b" for i in range(9))
    rows = [(1, short_line_twice), (2, mostly_one_line), *((i, f"{prose} {i}") for i in range(3, 40))]
    docs = spark.createDataFrame([(i, "blog", text) for i, text in rows], "doc_id long, source string, text string")
    assert {r.doc_id for r in apply_quality_rules(docs).where("not rules.kept").collect()} == {2}
