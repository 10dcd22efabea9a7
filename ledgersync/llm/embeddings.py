"""Near-duplicate vectors by range search on proximity graphs built over overlapping shards."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import checkpointed, read_table, written

#: Vectors that one graph holds, and vectors that are searched for at once.
SHARD = 2000
SAMPLE = 20_000
#: Sampled vectors for each centre, at least.
PER_CENTRE = 20
DEGREE = 16
BEAM = 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return _unit(np.stack([np.asarray(v, np.float64) for v in column]))


def centres(sample: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Cluster centres by a few rounds of spherical k-means."""
    rng = np.random.default_rng(11)
    found = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ found.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), found)
    return found


def _assign(centre: np.ndarray, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likeness = _matrix(batch.column(1).to_pylist()) @ centre.T
                kept = min(overlap, len(centre))
                shards = np.argpartition(-likeness, kept - 1, axis=1)[:, :kept].ravel()
                rows = pa.array(np.repeat(np.arange(len(batch)), kept))
                yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *(c.take(rows) for c in batch.columns)], ["shard", "node", "vector"])

    return run


def robust_prune(units: np.ndarray, degree: int = DEGREE, slack: float = 1.2) -> np.ndarray:
    """Out-neighbours of each vector: near ones first, none that a kept neighbour lies much closer to.

    Each neighbour also points back. Returns one row of places per vector, -1 where
    fewer are kept.
    """
    count = len(units)
    width = min(count - 1, 3 * degree)
    out = np.full((count, degree), -1, np.int64)
    for at in range(0, count, 256):
        likeness = units[at : at + 256] @ units.T
        rows = np.arange(len(likeness))
        likeness[rows, at + rows] = -np.inf
        if width < 1:
            break
        near = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1), 1)
        away = 1 - np.take_along_axis(likeness, near, 1)
        between = 1 - units[near] @ units[near].transpose(0, 2, 1)
        open_ = np.ones_like(away, bool)
        for place in range(degree):
            first = open_.argmax(axis=1)
            some = open_[rows, first]
            out[at + rows[some], place] = near[rows, first][some]
            open_ &= slack * between[rows, first] > away
            open_[rows, first] = False
            if not open_.any():
                break
    return np.hstack([out, _returning(units, out), *_far_edges(count)])


def _far_edges(count: int, pairs: int = 4) -> Iterator[np.ndarray]:
    """Random edges both ways, so that a dense group larger than any neighbour list is reached from outside."""
    rng = np.random.default_rng(count)
    for _ in range(pairs):
        there = rng.permutation(count)
        yield from (there[:, None], np.argsort(there)[:, None])


def _returning(units: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """The nearest vectors that point to each one, in as many places as the graph has."""
    source, place = np.nonzero(graph >= 0)
    target = graph[source, place]
    order = np.lexsort((-np.einsum("nd,nd->n", units[source], units[target]), target))
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    out = np.full_like(graph, -1)
    kept = nth < graph.shape[1]
    out[target[kept], nth[kept]] = source[kept]
    return out


def range_search(units: np.ndarray, graph: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``units`` that are at least ``threshold`` alike.

    A greedy search from the medoid closes in on each query; from what it finds
    within range, the search spreads to all neighbours until none is in range.
    """
    count, asked = len(units), np.arange(len(queries))
    seen = np.zeros((len(queries), count + 1), bool)
    seen[:, count] = True
    medoid = int((units @ units.mean(axis=0)).argmax())
    beam = np.full((len(queries), BEAM), count)
    score = np.full((len(queries), BEAM), -np.inf)
    done = np.zeros((len(queries), BEAM), bool)
    beam[:, 0], score[:, 0] = medoid, queries @ units[medoid]
    seen[:, medoid] = True
    padded = np.vstack([np.where(graph < 0, count, graph), np.full(graph.shape[1], count)])
    vectors = np.vstack([units, np.zeros(units.shape[1])])
    found_query, found_unit = [asked[score[:, 0] >= threshold]], [beam[score[:, 0] >= threshold, 0]]
    active = asked
    while len(active):
        waiting = np.where(done[active] | (beam[active] == count), -np.inf, score[active])
        best = waiting.argmax(axis=1)
        going = waiting[np.arange(len(active)), best] > -np.inf
        active, best = active[going], best[going]
        if not len(active):
            break
        done[active, best] = True
        fresh = padded[beam[active, best]]
        fresh = np.where(seen[active[:, None], fresh], count, fresh)
        seen[active[:, None], fresh] = True
        alike = (vectors[fresh] @ queries[active][:, :, None])[..., 0]
        alike[fresh == count] = -np.inf
        row, column = np.nonzero(alike >= threshold)
        found_query.append(active[row])
        found_unit.append(fresh[row, column])
        nodes, scores = np.hstack([beam[active], fresh]), np.hstack([score[active], alike])
        flags = np.hstack([done[active], np.zeros_like(fresh, bool)])
        top = np.argpartition(-scores, BEAM - 1, axis=1)[:, :BEAM]
        beam[active], score[active], done[active] = (np.take_along_axis(x, top, 1) for x in (nodes, scores, flags))
    query, unit = np.concatenate(found_query), np.concatenate(found_unit)
    edge_query, edge_unit = query, unit
    while len(edge_query):
        spread = []
        for at in range(0, len(edge_query), 4096):
            near = padded[edge_unit[at : at + 4096]]
            pairs = np.unique(np.repeat(edge_query[at : at + 4096], near.shape[1]) * (count + 1) + near.ravel())
            q, u = pairs // (count + 1), pairs % (count + 1)
            new = ~seen[q, u]
            q, u = q[new], u[new]
            seen[q, u] = True
            close = np.einsum("nd,nd->n", queries[q], units[u]) >= threshold
            spread.append((q[close], u[close]))
        edge_query, edge_unit = (np.concatenate(x) for x in zip(*spread, strict=True))
        query, unit = np.append(query, edge_query), np.append(unit, edge_unit)
    return query, unit


def _build(group: pd.DataFrame) -> pd.DataFrame:
    nodes = group["node"].to_numpy()
    graph = robust_prune(_matrix(group["vector"]))
    return pd.DataFrame({"node": nodes, "near": [nodes[row[row >= 0]] for row in graph]})


def _search(threshold: float):
    def run(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if index.empty or asked.empty:
            return pd.DataFrame({"a": [], "b": []})
        nodes = index["node"].to_numpy()
        order = np.argsort(nodes)
        size = max(len(x) for x in index["near"])
        graph = np.full((len(nodes), max(1, size)), -1)
        for row, near in enumerate(index["near"]):
            place = np.minimum(np.searchsorted(nodes, near, sorter=order), len(nodes) - 1)
            inside = order[place][nodes[order[place]] == near]
            graph[row, : len(inside)] = inside
        units, out = _matrix(index["vector"]), []
        for at in range(0, len(asked), SHARD):
            part = asked.iloc[at : at + SHARD]
            query, unit = range_search(units, graph, _matrix(part["vector"]), threshold)
            pairs = np.stack([part["node"].to_numpy()[query], nodes[unit]])
            out.append(pairs[:, pairs[0] != pairs[1]])
        a, b = np.concatenate(out, axis=1)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    return run


def _links(nodes: DataFrame, centre: np.ndarray, overlap: int, threshold: float) -> DataFrame:
    """Pairs of nodes found alike.

    A shard over SHARD vectors is dealt into parts by a hash, one graph each, and
    its vectors are searched for in every part, SHARD * 4 of them in one task.
    """
    placed = written(nodes.select("node", "vector").mapInArrow(_assign(centre, overlap), "shard int, node long, vector array<float>"), "shards")
    parts = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("parts"))
    placed = placed.join(parts, "shard").withColumn("part", F.pmod(F.hash("node"), F.col("parts")))
    graphs = placed.groupBy("shard", "part").applyInPandas(_build, "node long, near array<long>")
    union = written(graphs.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
    groups = F.ceil(F.col("parts") / 4).cast("int")
    index = placed.join(union, "node").withColumn("asking", F.explode(F.sequence(F.lit(0), groups - 1)))
    # New names for the same columns keep the two sides of the cogroup apart.
    asked = placed.select(*(F.col(c).alias(c) for c in placed.columns))
    asked = asked.withColumn("asking", F.pmod(F.hash("node", F.lit(1)), groups)).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = ["shard", "part", "asking"]
    pairs = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(threshold), "a long, b long")
    return written(pairs.distinct(), "links")


def _compare(names: np.ndarray, units: np.ndarray, threshold: float):
    """All true links of some vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                there = part.column(0).to_numpy()
                row, column = np.nonzero(_matrix(part.column(1).to_pylist()) @ units.T >= threshold)
                other, asked = there[row], names[column]
                other, asked = other[other != asked], asked[other != asked]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asked, np.minimum(other, asked), np.maximum(other, asked))], ["asked", "a", "b"])

    return run


def audit_recall(nodes: DataFrame, links: DataFrame, threshold: float, linked: int = 100, most: int = 12_800) -> float:
    """Share of a vector's true links that were found, on average over sampled vectors that have any.

    The sample is compared with all vectors. It grows until ``linked`` of its
    vectors have links, or to ``most`` vectors, so that the work stays in proportion
    to the table where hardly any vector has links. Every vector counts alike, so a
    dense group doesn't hide what is lost elsewhere.
    """
    known = links.withColumn("found", F.lit(1))
    seen, asked, total, recalls = 0, 2 * linked, 0, 0.0
    while seen < asked and total < linked:
        sample = nodes.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(asked).collect()[seen:]
        if not sample:
            break
        names, units = np.array([r["node"] for r in sample]), _matrix([r["vector"] for r in sample])
        true = nodes.select("node", "vector").mapInArrow(_compare(names, units, threshold), "asked long, a long, b long")
        each = true.join(known, ["a", "b"], "left").groupBy("asked").agg((F.count("found") / F.count(F.lit(1))).alias("recall"))
        vectors, found = each.agg(F.count(F.lit(1)), F.coalesce(F.sum("recall"), F.lit(0.0))).first()
        seen, total, recalls = seen + len(sample), total + vectors, recalls + found
        asked = min(4 * asked, most)
    return recalls / total if total else 1.0


def link_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.97) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold``.

    Reads ``vec_id`` and ``embedding``. Returns one row per input row: vec_id,
    n_links, component_id (the smallest vec_id reachable) and kept, true for that
    one. Vectors that are null, empty or zero, or hold null or non-finite parts, link with
    nothing. Repeated ids count as rows of their own.

    Equal vectors are one node. When the audited recall is too low, every vector
    joins more shards and the search is repeated.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    sound = F.size("vector") > 0
    sound &= F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    equal = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    nodes = written(equal.withColumn("node", F.monotonically_increasing_id()), "vectors")
    count = nodes.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    shards = math.ceil(2 * count / SHARD)
    wanted = max(SAMPLE, PER_CENTRE * shards)
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < math.ceil(wanted / count * 1_000_003)).limit(2 * wanted)
    centre = centres(_matrix([r["vector"] for r in sample.select("vector").collect()] or [nodes.first()["vector"]]), shards)
    overlap = 2
    links = _links(nodes, centre, overlap, threshold)
    while overlap < len(centre) and audit_recall(nodes, links, threshold) < recall:
        overlap = min(2 * overlap, len(centre))
        links = _links(nodes, centre, overlap, threshold)
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = nodes.select(F.col("node").alias("b"), "copies")
    others = ends.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    roots = connected_components(links)
    named = nodes.join(others, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(checkpointed(named), "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))
