"""Nearest neighbours by learned partitions.

A sample's neighbour graph is cut into balanced parts that keep neighbours
together, and a small classifier learns which part a vector belongs to.  Every
vector is stored in its most probable part; a query is compared with all
vectors of its several most probable parts, exactly.  How many parts those are
is measured on vectors that the classifier hasn't seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors drawn to learn the parts from; every vector is stored.
SAMPLE_ROWS = 6_000
PARTS = 16
#: A query visits as many parts as hold this share of near neighbours in the sample.
RECALL = 0.96
#: Parts are not made smaller than this in the sample.
SAMPLE_PER_PART = 200
NEIGHBOURS = 10
#: Vectors and queries travel in blocks of so many rows.
BLOCK_ROWS, QUERY_ROWS = 4_096, 512
#: The blocks of each part are dealt to groups of about so many vectors, and at least to so many groups.
DEAL_ROWS, LEAST_DEALS = 250_000, 8


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Positions of each unit vector's nearest others in the sample."""
    count = min(NEIGHBOURS, len(vectors) - 1)
    found = []
    for at in range(0, len(vectors), 1000):
        near = vectors[at:at + 1000] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        found.append(np.argsort(-near, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Halves the graph again and again where few neighbours are separated.

    Averaging over neighbours leaves values that differ most between loosely
    linked regions; the cut at their median makes equal halves.
    """
    part = np.zeros(len(graph), int)
    random = np.random.default_rng(0)
    for _ in range(parts.bit_length() - 1):
        halves = np.zeros(len(graph), int)
        for own in np.unique(part):
            rows = np.flatnonzero(part == own)
            place = np.full(len(graph), -1)
            place[rows] = np.arange(len(rows))
            near = place[graph[rows]]
            start, end = np.nonzero(near >= 0)[0], near[near >= 0]
            degree = np.bincount(start, minlength=len(rows)) + np.bincount(end, minlength=len(rows)) + 1
            value = random.standard_normal(len(rows))
            for _ in range(100):
                total = (np.bincount(start, value[end], len(rows)) + np.bincount(end, value[start], len(rows)) + value)
                value = total / degree
                value -= np.average(value, weights=degree)
                value /= np.abs(value).max() + 1e-300
            halves[rows[np.argsort(value, kind="stable")[len(rows) // 2:]]] = 1
        part = 2 * part + halves
    return part


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 64) -> list[np.ndarray]:
    """A network with one hidden layer that tells a unit vector's part."""
    random = np.random.default_rng(1)
    weights = [random.standard_normal((vectors.shape[1] + 1, hidden)) * 0.3,
               random.standard_normal((hidden + 1, parts)) * 0.1]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(40):
        order = random.permutation(len(vectors))
        for at in range(0, len(order), 256):
            rows = order[at:at + 256]
            x = np.column_stack([vectors[rows], np.ones(len(rows))])
            h = np.column_stack([np.tanh(x @ weights[0]), np.ones(len(rows))])
            p = _softmax(h @ weights[1])
            p[np.arange(len(rows)), part[rows]] -= 1
            back = (p @ weights[1].T)[:, :-1] * (1 - h[:, :-1] ** 2)
            step += 1
            for i, g in enumerate([x.T @ back / len(rows), h.T @ p / len(rows)]):
                means[i] = 0.9 * means[i] + 0.1 * g
                squares[i] = 0.999 * squares[i] + 0.001 * g * g
                weights[i] -= 0.01 * means[i] / (1 - 0.9 ** step) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def ranked_parts(weights: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """All parts for each vector, the most probable first."""
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    h = np.tanh(x @ weights[0][:-1] + weights[0][-1])
    return np.argsort(-(h @ weights[1][:-1] + weights[1][-1]), axis=1, kind="stable")


def needed_probes(weights: list[np.ndarray], vectors: np.ndarray, graph: np.ndarray, held: np.ndarray) -> int:
    """How many parts held-out vectors must visit to meet ``RECALL`` of their neighbours."""
    routes = ranked_parts(weights, vectors)
    place = np.argsort(routes[held], axis=1)
    visits = np.sort(np.take_along_axis(place, routes[graph[held][:, :5], 0], axis=1).ravel())
    return int(visits[min(len(visits) - 1, int(RECALL * len(visits)))]) + 1


def usable(vectors: DataFrame, key: str, column: str, size: int | None = None) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of ``size`` components if given."""
    df = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("v"))
    df = df.where("id is not null and forall(v, x -> x is not null and abs(x) < double('inf')) and exists(v, x -> x <> 0)")
    return df if size is None else df.where(F.size("v") == size)


def rescaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, its largest component between 0.5 and 1.

    Cosines stay the same to the last bit, and squares of very large or very small
    components stay in range.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0))
    return np.ldexp(vectors, -exponents[:, None])


def _matrix(batch) -> tuple[np.ndarray, np.ndarray]:
    lists = batch.column("v")
    return batch.column("id").to_numpy(), rescaled(lists.flatten().to_numpy().reshape(len(lists), -1))


def _blocks(rows: DataFrame, weights: list[np.ndarray], probes: int, most: int) -> DataFrame:
    """Vectors in blocks by part: each in its ``probes`` most probable parts."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = _matrix(batch)
            routes = ranked_parts(weights, vectors)[:, :probes]
            for part in np.unique(routes):
                chosen = np.flatnonzero((routes == part).any(axis=1))
                for at in range(0, len(chosen), most):
                    own = chosen[at:at + most]
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "ids": [ids[own].tobytes()],
                                                      "vectors": [vectors[own].tobytes()]})

    return rows.mapInArrow(run, "part int, ids binary, vectors binary")


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
    """Each query's nearest rows of a block by cosine, ties to smaller ids, never itself.

    The matrix product only preselects; scores come from one formula whose
    result doesn't depend on a row's place, so equal vectors tie exactly.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    rough = queries @ vectors.T / lengths
    for query, own, near in zip(queries, query_ids, rough):
        length = np.sqrt((query * query).sum())
        near = np.where(ids == own, -np.inf, near / length)
        limit = np.partition(near, -count)[-count] if len(near) > count else -2
        chosen = np.flatnonzero(near >= max(limit - 1e-9, -2))
        scores = (vectors[chosen] * query).sum(axis=1) / (lengths[chosen] * length)
        for at in np.lexsort((ids[chosen], -scores))[:count]:
            yield int(own), int(ids[chosen[at]]), float(scores[at])


def search(vectors: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id",
           column: str = "embedding") -> DataFrame:
    """Each query's nearest vectors: query_id, rank from 1, the vector's id, and score.

    Missing and zero vectors, those with missing or infinite components, and
    those of another length than most of the sample take no part.  Of rows that
    share an id, each is a candidate; as queries, they have one ranking of what all find.
    """
    drawn = usable(vectors, key, column).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()
    lists = drawn.column("v").combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    size = int(np.bincount(sizes).argmax()) if len(sizes) else 1
    sample = rescaled(np.array([v for v in lists.to_pylist() if len(v) == size]).reshape(-1, size))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    parts = 1 << max(0, min(PARTS, len(sample) // SAMPLE_PER_PART).bit_length() - 1)
    weights, probes = [np.zeros((size + 1, 1)), np.zeros((2, 1))], 1
    if parts > 1:
        graph, held = neighbour_graph(sample), np.arange(len(sample)) % 6 == 0
        part = balanced_parts(graph, parts)
        weights = fit_router(sample[~held], part[~held], parts)
        probes = needed_probes(weights, sample, graph, held)
    # A part is compared by as many tasks as its vectors need, at any size.
    deals = max(LEAST_DEALS, -(-vectors.count() // (parts * DEAL_ROWS)))
    stored = _blocks(usable(vectors, key, column, size), weights, 1, BLOCK_ROWS).withColumn(
        "deal", F.pmod(F.xxhash64("ids"), F.lit(deals)))
    asked = _blocks(usable(queries, key, column, size), weights, probes, QUERY_ROWS).select(
        "part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(deals - 1).cast("long"))).alias("deal"))

    def compare(batches):
        import pyarrow as pa
        for batch in batches:
            for row in batch.to_pylist():
                found = list(nearest_in_block(
                    np.frombuffer(row["queries"]).reshape(-1, size), np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["vectors"]).reshape(-1, size), np.frombuffer(row["ids"], np.int64), count))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", key, "score"])

    found = stored.join(asked, ["part", "deal"]).select("ids", "vectors", "query_ids", "queries").mapInArrow(
        compare, f"query_id long, `{key}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", key, "score"))
