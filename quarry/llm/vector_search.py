"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are put into lists around centroids, and a query scans the lists nearest to it. Within a
list, vectors are randomly rotated, so that any few of their dimensions give an estimate of the
whole distance. They are read in blocks of columns; after each, a hypothesis test drops those
whose distance so far shows that they can't be among the best. What is left is scored exactly.

The largest inner product is the smallest distance once each vector has one more dimension that
lifts all of them to the same length, and queries have a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import stored

COLUMNS = 16
#: The test's width in standard errors: a true neighbour is dropped with a chance well below 1 in 1000.
WIDTH = 2.1
#: A task compares at most this many vectors with this many queries.
VECTORS_PER_TASK, QUERIES_PER_TASK = 8192, 2048
ROWS_PER_RUN, QUERIES_PER_SCAN = 4096, 256
ROWS_PER_ASSIGN = 1024


def _nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each point, in any order."""
    far = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(centres) else np.tile(np.arange(n), (len(points), 1))


def fit_centres(sample: np.ndarray, lists: int, seed: int, rounds: int = 8) -> np.ndarray:
    """k-means over the sample; a centre that loses all its points stays where it is."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(sample, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:lists]].copy()
    for _ in range(rounds):
        own = _nearest(sample, centres, 1)[:, 0]
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def scan(queries: np.ndarray, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, row)`` numbers of pairs that may be among each query's ``wanted`` nearest rotated vectors.

    Vectors are read in runs of doubling length; a run is held against the best of those before.
    While most pairs of a run are in play, a block of columns is one matrix product for all; once
    few are left, it is computed for these alone.
    """
    n, dims, start = len(queries), vectors.shape[1], 0
    near = np.full((n, wanted), np.inf, np.float32)
    pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while start < len(vectors):
        run = vectors[start : start + min(max(start, 4 * wanted), ROWS_PER_RUN)]
        # Ties and rounding stay in: exact scores decide.
        limit = near.max(axis=1) * (1 + 1e-4) + 1e-5
        so_far, alive = np.zeros((n, len(run)), np.float32), np.ones((n, len(run)), bool)
        for done in range(0, dims, COLUMNS):
            end = min(done + COLUMNS, dims)
            q, v = queries[:, done:end], run[:, done:end]
            if alive.mean() > 0.1:
                so_far += (q**2).sum(axis=1)[:, None] + (v**2).sum(axis=1) - 2 * (q @ v.T)
            else:
                i, j = np.nonzero(alive)
                so_far[i, j] += ((q[i] - v[j]) ** 2).sum(axis=1)
            bound = limit if end == dims else limit * end / dims * (1 + WIDTH / np.sqrt(end)) ** 2
            alive &= so_far <= bound[:, None]
        i, j = np.nonzero(alive)
        pairs.append((i, j + start, so_far[i, j]))
        so_far[~alive] = np.inf
        near = np.partition(np.concatenate([near, so_far], axis=1), wanted - 1, axis=1)[:, :wanted]
        start += len(run)
    i, j, far = (np.concatenate(x) for x in zip(*pairs, strict=True))
    last = far <= (near.max(axis=1) * (1 + 1e-4) + 1e-5)[i]
    return i[last], j[last]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    probe_share: float = 0.8,
    sample: int = 20_000,
    seed: int = 11,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries``, its ``k`` nearest in ``vectors``.

    Both tables have ``key`` and ``vector``. Nearest means the largest inner product, computed in
    double precision; ties go to the smaller key. A row never finds its own key. Null and zero
    vectors, vectors that hold a null or a number that isn't finite, rows without a key, and
    vectors of another length than most take no part. Rows that repeat a key count once, with the
    best score. The index is fitted on about ``sample`` vectors; all are put into it. A query scans
    the nearest ``probe_share`` of the lists: with unrelated vectors, 0.8 finds about 97% of the
    true neighbours; clustered ones need far less.
    """
    spark = vectors.sparkSession
    parts = 1_000_000

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    good = usable(vectors)
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    stats = good.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"), F.max(squares).alias("most"))
    top = stats.orderBy(F.desc("n"), "dims").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if top is None:
        return spark.createDataFrame([], schema)
    dims, count, most = top["dims"], top["n"], top["most"]
    good = good.filter(F.size("v") == dims)
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims + 1, dims + 1)))[0]

    def lifted(rows: pd.Series, query: bool) -> np.ndarray:
        plain = np.stack(rows.to_numpy()).astype(float)
        more = np.zeros(len(plain)) if query else np.sqrt(np.maximum(0, most - (plain**2).sum(axis=1)))
        return np.column_stack([plain, more]) @ turn

    picked = good.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) < int(min(1.0, sample / count) * parts) + 1)
    drawn = picked.select("v").toPandas()["v"]
    lists = max(1, min(int(np.sqrt(count) / 2), len(drawn) // 4))
    centres = fit_centres(lifted(drawn, False), lists, seed) if len(drawn) else np.zeros((1, dims + 1))

    def put(query: bool, n: int):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first in range(0, len(batch), ROWS_PER_ASSIGN):
                    some = batch.iloc[first : first + ROWS_PER_ASSIGN]
                    yield some.assign(lists=list(_nearest(lifted(some["v"], query), centres, min(n, len(centres)))))

        return assign

    # A vector is held once, whatever the number of its lists.
    placed = f"id long, v {good.schema['v'].dataType.simpleString()}, lists array<long>"
    index = stored(good.mapInPandas(put(False, 1), placed), "vector-lists")
    asked = stored(usable(queries).filter(F.size("v") == dims).mapInPandas(put(True, int(np.ceil(probe_share * lists))), placed), "vector-queries")
    index, asked = (rows.select("id", "v", F.explode("lists").alias("list")) for rows in (index, asked))
    # Long lists and lists that many queries probe are cut, and each part meets each part.
    sizes = index.groupBy("list").agg(F.ceil(F.count("*") / VECTORS_PER_TASK).alias("rows"))
    loads = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_PER_TASK).alias("loads"))
    cuts = F.broadcast(sizes.join(loads, "list"))  # a row per list, at most sample / 4

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        at = F.pmod(F.xxhash64("id"), F.col(own))
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        both = rows.join(cuts, "list").select("id", "v", "list", at.alias("mine"), each.alias("theirs"))
        row, load = ("theirs", "mine") if asks else ("mine", "theirs")
        return both.select("list", F.col(row).alias("row"), F.col(load).alias("load"), F.lit(asks).alias("asks"), "id", "v")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks, held = rows[rows["asks"]], rows[~rows["asks"]]
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asks) and len(held):
            held = held.sample(frac=1, random_state=seed)
            ids, plain = held["id"].to_numpy(), np.stack(held["v"].to_numpy()).astype(float)
            turned = lifted(held["v"], False).astype(np.float32)
            for first in range(0, len(asks), QUERIES_PER_SCAN):
                some = asks.iloc[first : first + QUERIES_PER_SCAN]
                own, names = np.stack(some["v"].to_numpy()).astype(float), some["id"].to_numpy()
                # One more than asked for, as a query may find itself.
                i, j = scan(lifted(some["v"], True).astype(np.float32), turned, k + 1)
                found = pd.DataFrame({"query_id": names[i], "vec_id": ids[j], "score": (own[i] * plain[j]).sum(axis=1)})
                found = found[found["query_id"] != found["vec_id"]]
                found = found.sort_values(["score", "vec_id"], ascending=[False, True])
                found = found.drop_duplicates(["query_id", "vec_id"])
                out.append(found.groupby("query_id").head(k))
        return pd.concat(out)

    pairs = dealt(index, "rows", "loads", False).union(dealt(asked, "loads", "rows", True))
    found = pairs.groupBy("list", "row", "load").applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
