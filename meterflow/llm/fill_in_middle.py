"""Cut documents into prefix, middle and suffix, and put the middle last."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What marks the prefix, the suffix and the middle in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES, _LOW, _HIGH = (np.uint64(0x0101010101010101 * byte) for byte in (0x01, 0x7F, 0x80))


def line_feeds(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed, in eight bytes at a time."""
    other = words ^ (_ONES * np.uint64(10))
    return ~(((other & _LOW) + _LOW) | other) & _HIGH


def character_starts(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that does not continue a UTF-8 character, in eight bytes at a time."""
    return (~words | (words << np.uint64(1))) & _HIGH


class MarkedBytes:
    """Counts and finds marked bytes through the number of marks in each 64-bit word."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """How many marks lie before each byte."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        earlier = self.marks[np.minimum(word, len(self.marks) - 1)] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(earlier)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The byte of each mark, counted from 0."""
        word = np.searchsorted(self.before, number, side="right") - 1
        left = (number - self.before[word]).astype(np.uint64)
        # Each byte of `upto` counts the word's marks up to that byte; bytes that reach at most `left` lie before the mark.
        upto = (self.marks[word] >> np.uint64(7)) * _ONES
        passed = ((left * _ONES | _HIGH) - upto) & _HIGH
        return 8 * word + np.bitwise_count(passed)


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of units, and the characters of its prefix and of its middle.

    The prefix ends after the smaller of `first % (n + 1)` and `second % (n + 1)` units,
    the middle after the larger.  A unit is a `line` with its line feed, or a `character`.
    All texts are read where they lie in the array, eight bytes at a time.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return (np.zeros(0, np.int64),) * 3
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start, end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    words = np.zeros(end[-1] // 8 + 1, "<u8")
    words.view(np.uint8)[: end[-1]] = np.frombuffer(data or b"", np.uint8, end[-1], bounds[0])
    # The bytes behind the last text are no characters.
    characters = MarkedBytes(character_starts(words))
    units = MarkedBytes(line_feeds(words)) if unit == "line" else characters
    skipped = units.rank(start)
    count = units.rank(end) - skipped
    if unit == "line":
        closed = words.view(np.uint8)[np.maximum(end - 1, 0)] == 10
        count = count + ((end > start) & ~closed)
    places = []
    for chosen in np.sort(np.stack([first % (count + 1), second % (count + 1)]), axis=0):
        inner = (chosen > 0) & (chosen < count)
        place = np.where(chosen > 0, end, start)
        # A line ends behind its line feed, a character where the next one starts.
        number = (skipped + chosen)[inner]
        place[inner] = units.select(number - 1) + 1 if unit == "line" else units.select(number)
        places.append(characters.rank(place))
    return count, places[0] - characters.rank(start), places[1] - places[0]


def _drawn(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * at, 8), 16, 10).cast("long") for at in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 0) -> DataFrame:
    """Each document with a drawn middle moved behind its prefix and suffix.

    `percent` of the documents are cut, of which `suffix_first` percent put the suffix
    before the prefix (form `spm`) and the others the prefix first (`psm`).  Documents
    not drawn, empty ones, and those that hold a marker keep their text (`plain`).  The
    draw depends on doc_id and `seed`, so reruns agree and repeated rows are cut alike.

    Returns doc_id, `n` (units of `unit`: `line` or `character`), `form`, `output`,
    `prefix_chars` and `middle_chars` (NULL for plain documents).  Other columns of
    `docs`, whatever their names, are left out.  A NULL text counts as empty and a NULL
    doc_id draws like an empty one.  Texts of any length are cut whole; an empty table
    gives no rows.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit!r}")

    @F.arrow_udf("struct<n: long, prefix: long, middle: long>")
    def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = cut_places(text, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False), unit)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in found], ["n", "prefix", "middle"])

    first, second, third, fourth = _drawn(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), first.alias("h1"), second.alias("h2"), (third % 100).alias("h3"), (fourth % 100).alias("h4"))
    cut = drawn.withColumn("cut", cuts("text", "h1", "h2"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | (F.col("h3") >= percent), "plain").when(F.col("h4") < suffix_first, "spm").otherwise("psm")
    prefix, middle = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    parts = {
        PREFIX: F.substring("text", F.lit(1), prefix),
        SUFFIX: F.substring("text", prefix + middle + 1, F.length("text")),
        MIDDLE: F.substring("text", prefix + 1, middle),
    }
    joined = lambda *order: F.concat(*(part for marker in order for part in (F.lit(marker), parts[marker])))
    shaped = cut.withColumn("form", form)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", joined(SUFFIX, PREFIX, MIDDLE)).otherwise(joined(PREFIX, SUFFIX, MIDDLE))
    moved = F.col("form") != "plain"
    return shaped.select(
        "doc_id", "cut.n", "form", output.alias("output"), F.when(moved, F.col("cut.prefix")).alias("prefix_chars"), F.when(moved, F.col("cut.middle")).alias("middle_chars")
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` had before it was cut."""
    # Only cut texts are split, and these hold no marker of their own.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))


def rearranged_documents(spark, sf_dir: str) -> DataFrame:
    """All documents cut at line ends, with checksums of the output and of the text rebuilt from it."""
    cut = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"), seed=7)
    restored = restored_text(F.col("output"), F.col("form"))
    digest = lambda text, name: F.sha2(text, 256).alias(name)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output"), "output_sha256"), digest(restored, "restored_sha256"))
