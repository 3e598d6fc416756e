"""Clusters vectors around centroids, looking again only at vectors that may have changed sides.

A vector stays with its centroid as long as the gap between its distances to the nearest and the second
nearest centroid is wider than the centroids' moves since it was measured. Each cluster keeps a heap of
these gaps, offset by the drift that had added up when they were pushed. A round thus pops only gaps
that the drift has reached, measures those vectors exactly, and pushes them again (Hamerly and Drake,
2015). All arithmetic on components, sums and distances is in whole numbers, so results are exact.

Vectors are packed into blocks once, in a table bucketed by block; a round writes just the heaps, about
12 bytes for each vector, and joins them with the blocks where they lie.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.llm.common import read_table
from viewdelta.session import discard_run_dir, new_run_dir

BLOCK = 2_048
#: Whole components beyond this would overflow a distance, so they count as this.
LARGEST = 2**27
#: Up to this size, distances are exact in floating point, which is faster.
EXACT_AS_FLOAT = 2**22
#: Relative error allowed for in bounds, far more than rounding can add up to.
SLACK = 1e-9

HEAPS = "block long, owner binary, gap binary, heap binary, change array<long>"


@dataclass
class Centroids:
    """Where the centroids are, and how far gaps pushed into each heap have been used up."""

    place: np.ndarray  # k x dims, whole numbers
    total: np.ndarray  # the same for the sums of their vectors, as Python integers
    count: np.ndarray
    drift: np.ndarray  # added up over all rounds

    def moved(self) -> tuple["Centroids", bool]:
        """The centroids after their vectors' means were taken; one without vectors stays."""
        place = self.place.copy()
        for i in np.flatnonzero(self.count):
            place[i] = self.total[i] // self.count[i]
        steps = np.sqrt(((place - self.place).astype(float) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        return Centroids(place, self.total, self.count, self.drift + steps + others), bool(steps.any())


def whole_vectors(column: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dims`` finite components, and these times ``scale``, rounded down."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(sizes == dims)
    values = column.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    return right[finite], np.floor(np.clip(values[finite] * scale, -LARGEST, LARGEST)).astype(np.int32)


def squared_distances(vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(places).max(initial=0))
    kind = np.float64 if largest <= EXACT_AS_FLOAT and vectors.shape[1] <= 128 else np.int64
    a, b = vectors.astype(kind), places.astype(kind)
    if kind is np.int64:
        return np.stack([((a - c) ** 2).sum(axis=1) for c in b], axis=1)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def reassign(vectors: np.ndarray, owner: np.ndarray, gap: np.ndarray, heap: np.ndarray,
             now: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New owners, gaps and heaps of a block, and which vectors changed sides.

    ``heap`` holds the vectors' numbers, one cluster after another, each in the order of its gaps. A
    sorted array is a heap, so all that is to be popped stands at its front.
    """
    ends = np.searchsorted(owner[heap], np.arange(len(now.place) + 1))
    popped = [heap[a:a + np.searchsorted(gap[heap[a:b]], drift, side="right")]
              for a, b, drift in zip(ends[:-1], ends[1:], now.drift)]
    popped = np.concatenate([heap[:ends[0]], *popped])  # those without a cluster come first
    if not len(popped):
        return owner, gap, heap, popped
    near = squared_distances(vectors[popped], now.place)
    new = near.argmin(axis=1)  # of equal ones the first
    ordered = np.sqrt(np.partition(near, 1, axis=1)[:, :2].astype(float)) if near.shape[1] > 1 \
        else np.stack([np.zeros(len(popped)), np.full(len(popped), np.inf)], axis=1)
    offset = now.drift[new]
    with np.errstate(invalid="ignore"):
        pushed = ordered[:, 1] - ordered[:, 0] + offset
        pushed -= np.where(np.isinf(pushed), 0, SLACK * (ordered.sum(axis=1) + offset + 1))
    changed = popped[new != owner[popped]]
    owner, gap = owner.copy(), gap.copy()
    owner[popped], gap[popped] = new, pushed
    return owner, gap, np.lexsort((gap, owner)).astype(np.int32), changed


def _sums(vectors: np.ndarray, owner: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the sum of its vectors and their number; -1 is no cluster."""
    out = np.zeros((k, vectors.shape[1] + 1), np.int64)
    for i in range(k):
        mine = vectors[owner == i]
        out[i, :-1], out[i, -1] = mine.sum(axis=0, dtype=np.int64), len(mine)
    return out


def _blocks_with_heaps(batches, dims: int):
    for batch in batches:
        for row in batch.to_pylist():
            vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, dims)
            if row.get("owner") is None:
                n = len(vectors)
                yield row, vectors, np.full(n, -1, np.int32), np.zeros(n), np.arange(n, dtype=np.int32)
            else:
                yield (row, vectors, np.frombuffer(row["owner"], np.int32), np.frombuffer(row["gap"], np.float64),
                       np.frombuffer(row["heap"], np.int32))


class PackedVectors:
    """The usable vectors of a table in blocks, written once; call :meth:`drop` when done."""

    def __init__(self, vectors: DataFrame, key: str, vector: str, dims: int, scale: float, k: int, seed: str):
        self.spark, self.dims = vectors.sparkSession, dims
        self.path, self.table = new_run_dir(self.spark, "vector-blocks"), f"viewdelta_vectors_{uuid.uuid4().hex[:12]}"
        kind = vectors.schema[key].dataType.simpleString()

        def pack(batches):
            part, number, first = TaskContext.get().partitionId(), 0, []
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    piece = batch.slice(at, BLOCK)
                    rows, whole = whole_vectors(piece.column(1), dims, scale)
                    if not len(rows):
                        continue
                    keys = piece.column(0).take(pa.array(rows))
                    marks = [hashlib.sha256(f"{seed}:{x}".encode()).hexdigest() for x in keys.to_pylist()]
                    first = sorted([*first, *((m, whole[i].tolist()) for i, m in enumerate(marks))])[:k]
                    yield pa.RecordBatch.from_pylist([{
                        "block": (part << 32) + number, "keys": keys.to_pylist(), "vectors": whole.tobytes()}], schema=target)
                    number += 1
            yield pa.RecordBatch.from_pylist([{"mark": m, "start": v} for m, v in first], schema=target)

        from pyspark.sql.pandas.types import to_arrow_schema
        columns = f"block long, keys array<{kind}>, vectors binary, mark string, start array<long>"
        target = to_arrow_schema(self.spark.createDataFrame([], columns).schema)
        packed = vectors.select(key, vector).mapInArrow(pack, columns)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        packed.repartition(buckets, "block").write.bucketBy(buckets, "block").option("path", self.path).saveAsTable(self.table)
        rows = self.spark.table(self.table).where("block IS NULL").orderBy("mark", "start").limit(k).select("start").collect()
        self.start = np.array([r.start for r in rows], np.int64).reshape(-1, dims)
        self.blocks = self.spark.table(self.table).where("block IS NOT NULL").select("block", "keys", "vectors")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        discard_run_dir(self.spark, self.path)

    def next_heaps(self, heaps: DataFrame | None, now: Centroids, path: str) -> np.ndarray:
        """Write every block's heaps after measuring what ``now`` asks for; returns how the clusters'
        sums and numbers of vectors changed."""
        dims, k = self.dims, len(now.place)

        def run(batches):
            total = np.zeros((k, dims + 1), np.int64)
            for row, vectors, owner, gap, heap in _blocks_with_heaps(batches, dims):
                before = owner
                owner, gap, heap, changed = reassign(vectors, owner, gap, heap, now)
                total += _sums(vectors[changed], owner[changed], k) - _sums(vectors[changed], before[changed], k)
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "owner": owner.tobytes(), "gap": gap.tobytes(),
                                                   "heap": heap.tobytes(), "change": None}], schema=target)
            yield pa.RecordBatch.from_pylist([{"change": total.ravel().tolist()}], schema=target)

        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(self.spark.createDataFrame([], HEAPS).schema)
        self.joined(heaps).drop("keys").mapInArrow(run, HEAPS).write.parquet(path)
        change = np.zeros(k * (dims + 1), object)
        for r in self.spark.read.schema(HEAPS).parquet(path).select(F.posexplode("change").alias("at", "n")) \
                .groupBy("at").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect():
            change[r["at"]] = int(r["n"])
        return change.reshape(k, dims + 1)

    def joined(self, heaps: DataFrame | None) -> DataFrame:
        return self.blocks if heaps is None else self.blocks.join(heaps.select("block", "owner", "gap", "heap"), "block")

    def measured(self, heaps: DataFrame | None, now: Centroids, key: str) -> DataFrame:
        """``key, cluster, distance`` of every vector."""
        dims = self.dims

        def run(batches):
            for row, vectors, owner, gap, heap in _blocks_with_heaps(batches, dims):
                owner = reassign(vectors, owner, gap, heap, now)[0]
                distance = np.zeros(len(owner), np.int64)
                for i in np.unique(owner):
                    mine = owner == i
                    distance[mine] = squared_distances(vectors[mine], now.place[i:i + 1])[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(row["keys"], kind), pa.array(owner), pa.array(distance)],
                                                 names=[key, "cluster", "distance"])

        from pyspark.sql.pandas.types import to_arrow_type
        element = self.blocks.schema["keys"].dataType.elementType
        kind = to_arrow_type(element)
        return self.joined(heaps).mapInArrow(run, f"`{key}` {element.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: float = 1024, seed: str = "3",
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector with its cluster after ``rounds`` rounds of k-means.

    Gives ``key, cluster, distance, cluster_inertia, inertia, centroid``: the squared distance to the
    centroid, its sums over the cluster and over all, and the centroid's components. Components count
    as whole numbers after multiplying by ``scale``; centroids start at the ``k`` vectors whose hash
    comes first, and ties go to the smaller cluster number. Vectors with another number of components
    than ``dims``, or with a null or infinite one, are left out; repeated rows count each time. Fewer than
    ``k`` vectors make as many clusters, and an empty table gives no rows. A component beyond 2^27
    counts as that.
    """
    spark = vectors.sparkSession
    packed = PackedVectors(vectors, key, vector, dims, scale, k, seed)
    folders, heaps, k = [], None, len(packed.start)
    now = Centroids(packed.start, np.zeros((k, dims), object), np.zeros(k, object), np.zeros(k))
    for _ in range(rounds if k else 0):
        folders.append(new_run_dir(spark, "cluster-heaps"))
        change = packed.next_heaps(heaps, now, folders[-1])
        now.total, now.count = now.total + change[:, :-1], now.count + change[:, -1]
        heaps = spark.read.schema(HEAPS).parquet(folders[-1]).where("block IS NOT NULL")
        if len(folders) > 1:
            discard_run_dir(spark, folders.pop(0))
        now, moved = now.moved()
        if not moved:  # so no later round would change anything
            break
    path = new_run_dir(spark, "clustered-vectors")
    found = packed.measured(heaps, now, key)
    found.write.parquet(path)
    packed.drop()
    for folder in folders:
        discard_run_dir(spark, folder)
    found = spark.read.schema(found.schema).parquet(path)
    sums = {r["cluster"]: r["inertia"] for r in  # one row for each of the k clusters
            found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(i, n, sum(sums.values()), now.place[i].tolist()) for i, n in sums.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster of eight, and a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda c: c.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
