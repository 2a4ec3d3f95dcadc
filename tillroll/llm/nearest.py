"""Approximate nearest neighbours by largest inner product.

Vectors are lifted onto a sphere, where the largest inner product is the
smallest distance, and hashed by random projections cut into steps of equal
width (a p-stable hash).  A query also visits neighbouring buckets, those
first that a small shift of its projections would lead to.  All vectors met
are compared exactly.  Vectors are hashed in bands of similar length, and a
query that meets too few of them is compared with all.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, written

#: Vectors of a bucket that one task compares at once; larger buckets are split.
BUCKET_PART = 4096


def probes(position: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` buckets most likely to hold a neighbour, best first.

    ``position`` is a query's place on each projection in steps.  A bucket's
    cost is the squared distance to its edges; sets of shifts are built from
    cheaper ones, so they come out in order.
    """
    home = np.floor(position)
    down = position - home
    shifts = sorted([(d, k, -1) for k, d in enumerate(down)] + [(1 - d, k, 1) for k, d in enumerate(down)])
    cost = [d * d for d, _, _ in shifts]
    found, queue = [home], [(cost[0], (0,))]
    while queue and len(found) < count:
        total, chosen = heapq.heappop(queue)
        last = chosen[-1]
        if last + 1 < len(shifts):
            heapq.heappush(queue, (total + cost[last + 1], (*chosen, last + 1)))
            heapq.heappush(queue, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
        if len({shifts[i][1] for i in chosen}) == len(chosen):
            bucket = home.copy()
            for i in chosen:
                bucket[shifts[i][1]] += shifts[i][2]
            found.append(bucket)
    return np.array(found)


def nearest(
    df: DataFrame, queries: DataFrame, k: int = 20, tables: int = 5, hashes: int = 3, width: float = 1.0, visits: int = 20, seed: int = 11,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``df`` by inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller id, and a row is no neighbour of
    its own id.  Rows whose id or vector is null, or whose vector is empty,
    zero, of another length than most or holds null or non-finite numbers, take
    no part.  Of rows with equal ids and vectors one is reported.  A query has
    fewer than ``k`` rows only where ``df`` holds no more.
    """
    vector = F.col(vector_col).cast("array<double>")
    good = F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    clean = lambda rows: rows.where(F.coalesce(good, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    data, asked = clean(df), clean(queries)
    empty = df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = data.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").limit(1).collect()
    if not sizes:
        return empty
    size = sizes[0]["n"]
    fits = F.size("vector") == size
    # The longest vector of each band, ascending; those of a band are over half as long.
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    steps = data.where(fits).select(square.alias("square")).groupBy(F.floor(2 * F.log2("square"))).agg(F.max("square").alias("most")).collect()
    tops: list[float] = []
    for top in sorted((float(x["most"]) ** 0.5 for x in steps), reverse=True):
        if top > 0 and (not tops or top <= tops[-1] / 2):
            tops.append(top)
    bands = np.array(tops[::-1] or [1.0])
    rng = np.random.default_rng(seed)
    lines, offsets = rng.normal(size=(size + 1, tables * hashes)), rng.random(tables * hashes)
    signature = rng.integers(1, 2**62, (hashes, 1), dtype=np.int64) | 1
    apart = rng.integers(1, 2**62, dtype=np.int64) | 1

    def buckets(query: bool):
        def work(batch):
            ids, vectors = batch.column("id").to_numpy(), batch.column("vector")
            flat = vectors.values.slice(vectors.offsets[0].as_py(), len(ids) * size).cast(pa.float64()).to_numpy().reshape(-1, size)
            norms = np.sqrt((flat**2).sum(axis=1))
            band = np.minimum(np.searchsorted(bands * (1 + 1e-9), norms), len(bands) - 1)
            scale = norms if query else bands[band]
            lifted = np.column_stack([flat / scale[:, None], np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))])
            places = (lifted @ lines / width + offsets).reshape(len(ids), tables, hashes)
            row, key = [], []
            for table in range(tables):
                if query:
                    found = [probes(place, visits) for place in places[:, table]]
                    asking, cells = np.repeat(np.arange(len(ids)), [len(x) for x in found]), np.concatenate(found)
                    row.append(np.tile(asking, len(bands)))
                    cells, within = np.tile(cells, (len(bands), 1)), np.repeat(np.arange(len(bands)), len(cells))
                else:
                    row.append(np.arange(len(ids)))
                    cells, within = np.floor(places[:, table]), band
                key.append(((cells.astype(np.int64) @ signature).ravel() + within * apart) * tables + table)
            row = np.concatenate(row)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(key)), pa.array(ids[row]), pa.array([x.tobytes() for x in flat], pa.binary()).take(pa.array(row))], ["bucket", "id", "vector"])

        return lambda: work

    schema = "bucket long, id long, vector binary"
    stored = written(map_batches(data.where(fits), buckets(False), schema), "buckets")
    parts = stored.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_PART).alias("parts"))
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    group = F.pmod(F.xxhash64("bucket", "part"), F.lit(groups)).alias("group")
    held = stored.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(group, "bucket", "part", F.lit(False).alias("asks"), "id", "vector")
    visiting = map_batches(asked.where(fits), buckets(True), schema).join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def compare(table: pa.Table) -> pa.Table:
        key = table.column("bucket").to_numpy() * 1_000_003 + table.column("part").to_numpy()
        asks, ids = table.column("asks").to_numpy(), table.column("id").to_numpy()
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(-1, size)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        best: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for rows in np.split(order, cuts):
            left, right = rows[asks[rows]], rows[~asks[rows]]
            for at in range(0, len(left) if len(right) else 0, 256):
                some = left[at : at + 256]
                score = np.zeros((len(some), len(right)))
                for axis in range(size):  # in one order, so that equal vectors have equal scores
                    score += vectors[some, axis][:, None] * vectors[right, axis]
                score[ids[some][:, None] == ids[right]] = -np.inf
                for query, line in zip(ids[some].tolist(), score, strict=True):
                    near = np.flatnonzero(line >= np.partition(line, -k)[-k]) if len(line) > k else np.arange(len(line))
                    near = near[np.lexsort((ids[right][near], -line[near]))][:k]
                    best.setdefault(query, []).append((line[near], ids[right][near]))
        out: list[tuple[np.ndarray, ...]] = []
        for query, lists in best.items():
            score, found = (np.concatenate(x) for x in zip(*lists, strict=True))
            order = np.lexsort((found, -score))
            score, found = score[order], found[order]
            fresh = np.concatenate([[True], (found[1:] != found[:-1]) | (score[1:] != score[:-1])]) & (score > -np.inf)
            out.append((np.full(min(k, fresh.sum()), query), found[fresh][:k], score[fresh][:k]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    met = held.unionByName(visiting.select(group, "bucket", "part", F.lit(True).alias("asks"), "id", "vector")).groupBy("group")
    result = "query_id long, vec_id long, score double"
    found = written(met.applyInArrow(compare, result).distinct(), "met")

    # Queries that met fewer than k vectors are compared with all, in blocks of both.
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = written(asked.where(fits).join(enough, "id", "left_anti"), "short")
    if few := short.count():
        pack = lambda: lambda batch: pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([np.array(x, np.float64).tobytes() for x in batch.column("vector").to_pylist()], pa.binary())], ["id", "vector"]
        )
        across, down = -(-few // BUCKET_PART), -(-data.where(fits).count() // BUCKET_PART)
        own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("long")
        each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
        block = lambda rows, part, bucket, asks: map_batches(rows, pack, "id long, vector binary").withColumn("part", part).withColumn("bucket", bucket).withColumn("asks", F.lit(asks))
        blocks = block(data.where(fits), own(down), each(across), False).unionByName(block(short, each(down), own(across), True))
        found = found.unionByName(blocks.groupBy("bucket", "part").applyInArrow(compare, result)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
