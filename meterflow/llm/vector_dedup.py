"""Near-duplicate vectors, found by counting collisions in sorted projections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from meterflow.llm.components import connected_components
from meterflow.llm.storage import materialize

#: Projections of one route, in which vectors with the same outermost projection meet.
DIRECTIONS = 64

#: Sorted projections whose collisions are counted, and their windows' half width in standard deviations of a linked pair.
LISTS, WINDOW = 24, 2.5

#: Distinct vectors that one route's cell should hold, and those above which it is searched in parts.
CELL, PART = 4_000, 2_000

#: Vectors whose windows are counted together.
COUNTED = 256


def collisions_needed(chance: float, recall: float, lists: int = LISTS) -> int:
    """The largest count that a pair colliding with `chance` in each list reaches with probability `recall`."""
    reached = 0.0
    for count in range(lists, 0, -1):
        reached += math.comb(lists, count) * chance**count * (1 - chance) ** (lists - count)
        if reached >= recall:
            return count
    return 0


def routes_needed(similarity: float, recall: float, steps: int) -> int:
    """How many routes bring together a pair of this cosine with probability `recall`.

    How often both vectors of such a pair lie outermost in the same projection is
    measured on drawn projections, which depend on the cosine alone.
    """
    draw = np.random.default_rng(0)
    one, other = draw.standard_normal((2, 20_000, DIRECTIONS))
    other = similarity * one + math.sqrt(max(0.0, 1 - similarity**2)) * other
    together = float((outermost(one) == outermost(other)).mean()) ** steps
    return 1 if together >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def outermost(projected: np.ndarray) -> np.ndarray:
    """Of each row's last axis, the projection that is largest in size, and its sign."""
    at = np.abs(projected).argmax(-1)
    return 2 * at + (np.take_along_axis(projected, at[..., None], -1)[..., 0] > 0)


def directions(width: int, number: int, seed: int) -> np.ndarray:
    """Drawn projections of vectors of this width, the same in every task."""
    return np.random.default_rng([seed, width]).standard_normal((width, number))


def route_cells(unit: np.ndarray, routes: int, steps: int) -> np.ndarray:
    """Each vector's cell in every route, named by its outermost projections of all steps."""
    cells = np.zeros((len(unit), routes), np.int64)
    for route in range(routes):
        for step in range(steps):
            outer = outermost(unit @ directions(unit.shape[1], DIRECTIONS, 1 + route * steps + step))
            cells[:, route] = cells[:, route] * 2 * DIRECTIONS + outer
    return cells


def linked_pairs(unit: np.ndarray, similarity: float, recall: float, allowed=None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine is at least `similarity`, the smaller row first.

    The vectors are sorted by each of many projections.  A vector's window in a list
    reaches as far as a linked vector usually lies; pairs that meet in so many windows
    as all but 1 - `recall` of the linked pairs do are compared exactly.  `allowed` may
    rule out pairs by their rows.
    """
    n, reach = len(unit), WINDOW * math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-9
    needed = collisions_needed(math.erf(WINDOW / math.sqrt(2)), recall)
    projected = unit @ directions(unit.shape[1], LISTS, 0)
    order = np.argsort(projected, axis=0, kind="stable")
    place, first, size = (np.empty((LISTS, n), np.uint16) for _ in range(3))
    for at in range(LISTS):
        values = projected[:, at]
        ordered = values[order[:, at]]
        place[at, order[:, at]] = np.arange(n)
        first[at] = np.searchsorted(ordered, values - reach)
        size[at] = np.searchsorted(ordered, values + reach, side="right") - first[at]
    found = []
    for start in range(0, n, COUNTED):
        asked = np.arange(start, min(n, start + COUNTED))
        met = np.zeros((len(asked), n - start), np.uint8)
        for at in range(LISTS):
            # Places before the window wrap around to large numbers.
            met += place[at, start:] - first[at, asked, None] < size[at, asked, None]
        met = (met >= needed) & (np.arange(start, n) > asked[:, None])
        others = np.flatnonzero(met.any(axis=0))
        linked = met[:, others] & (unit[asked] @ unit[start + others].T >= similarity)
        if allowed is not None:
            linked &= allowed(asked[:, None], start + others)
        one, other = np.nonzero(linked)
        found.append((asked[one].astype(np.int32), (start + others[other]).astype(np.int32)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int32),) * 2


def smallest_reached(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of `n` rows, the smallest row that the pairs lead to."""
    root = np.arange(n)
    while len(one):
        least = np.minimum(root[one], root[other])
        before = root.copy()
        np.minimum.at(root, one, least)
        np.minimum.at(root, other, least)
        root = root[root]
        if (root == before).all():
            break
    return root


def _unpacked(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; the largest component goes first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(rows: DataFrame, similarity: float = 0.95, recall: float = 0.995, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """How many others each vector resembles, and the group that it belongs to.

    Two vectors are linked if their cosine is at least `similarity`; every link reported
    is exact, and a linked pair is found with a probability of at least about `recall`.
    Returns one row per row of `rows`: vec_id, `n_links` (other rows linked directly),
    `component_id` (the smallest vec_id reachable by links) and `kept` (whether that is
    its own vec_id).

    Equal vectors are searched once.  Vectors that are outermost in the same projection
    of a route meet in one of its cells, where collisions in sorted projections are
    counted; cells that hold many vectors are searched in parts, pair of parts by pair.
    Each task returns counts and one link per vector, never all pairs.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component are linked
    with nothing, and those of different length are not compared.  Repeated rows count
    as vectors of their own, also under one vec_id; a NULL vec_id gives a NULL component
    unless it is linked with others, and is kept if nothing smaller is known.  Other
    columns are left out, and an empty table gives no rows.
    """
    kind = "f4" if rows.schema[vector].dataType.elementType == FloatType() else "f8"
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(sound, F.lit(False))
    classes = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()), "vectors")
    steps = max(1, round(math.log(max(1, classes.count()) / CELL, 2 * DIRECTIONS)))
    routes = routes_needed(similarity, recall, steps)

    @F.arrow_udf("struct<packed: binary, cells: array<long>>")
    def routed(vectors: pa.Array) -> pa.Array:
        flat, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        cells, packed = np.zeros((len(lengths), routes), np.int64), np.empty(len(lengths), object)
        for width in np.unique(lengths):
            same = np.flatnonzero(lengths == width)
            values = flat[(ends[same] - width)[:, None] + np.arange(width)]
            cells[same] = route_cells(_unit(values), routes, steps)
            packed[same] = [row.tobytes() for row in values.astype(kind)]
        listed = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, routes, dtype=np.int32), cells.ravel())
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), listed], ["packed", "cells"])

    found = materialize(classes.select("class", "copies", F.size("vector").alias("width"), routed("vector").alias("at")), "routed")
    meeting = found.select("class", "copies", "width", "at.packed", "at.cells", F.posexplode("at.cells").alias("route", "cell"))
    cell = ["width", "route", "cell"]
    large = meeting.groupBy(*cell).count().where(F.col("count") > 2 * PART).select(*cell, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    parted = meeting.join(materialize(large, "large-cells"), cell, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("class"), "parts"), F.lit(0)).cast("int"))
    with_part = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    pairs = parted.withColumn("other", with_part).withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    def search(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        route, within = key[1], key[3] == key[4]
        if len(members) < 2:
            return pd.DataFrame({"class": [], "links": [], "root": []}, dtype="int64")
        unit, cells, part = _unit(_unpacked(members.packed, kind)), np.stack(members.cells), members.part.to_numpy()

        def first_meeting(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            new = part[one] != part[other] if not within else np.ones((len(one), len(other)), bool)
            for earlier in range(route):
                new &= cells[one, earlier] != cells[other, earlier]
            return new

        one, other = linked_pairs(unit, similarity, 0.9999, first_meeting)
        copies, names = members.copies.to_numpy(), members["class"].to_numpy()
        links = np.bincount(one, copies[other], len(names)) + np.bincount(other, copies[one], len(names))
        root, linked = smallest_reached(len(names), one, other), np.flatnonzero(links)
        return pd.DataFrame({"class": names[linked], "links": links[linked].astype(np.int64), "root": names[root[linked]]})

    links = pairs.select(*cell, "low", "high", "part", "class", "copies", "packed", "cells").groupBy(*cell, "low", "high")
    links = materialize(links.applyInPandas(search, "class long, links long, root long"), "links")
    grouped = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    rooted = classes.select("class", "least", "copies", "vector").join(grouped.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    counted = rooted.join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
    named = counted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root")
    named = named.select("vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    joined = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(named, "vector", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"))


def embedding_groups(spark, sf_dir: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.95 and their groups."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
