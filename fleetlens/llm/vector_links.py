"""Near-duplicate vectors by product quantisation.

Coarse centroids split the space into inverted lists. Of each vector, a list keeps the
residual to its centroid as one code per subspace. In each list that a query looks into,
one table of distances per subspace gives its distance to every coded member. The length
of what a code leaves out bounds the error, so no close member is ruled out there; the
rest are compared by exact cosine.

Two vectors of different lists lie on either side of the plane halfway between the two
centroids. When they are linked, one of them is within half the link distance of that
plane. Each vector looks into every list whose plane is so near, so no link is lost.

The centroids are fitted on a bounded sample; every vector is indexed and is a query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shared import components, reached, settled

#: Vectors for each coarse centroid, most centroids, centroids per subspace, and subspaces.
PER_LIST, MOST_LISTS, CODES, SUBSPACES = 2_000, 4_096, 64, 8
#: Members, and queries, that are compared in one task at once.
BLOCK = 4_096


@dataclass(frozen=True)
class Quantiser:
    coarse: np.ndarray  # (lists, dimensions)
    fine: list[np.ndarray]  # per subspace: (codes, its dimensions)
    cuts: np.ndarray  # first dimension of each subspace, and the end


def _kmeans(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    random = np.random.default_rng(0)
    centres = rows[random.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = _nearest(rows, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, rows)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each row; distances are held for some rows at a time."""
    square = (centres**2).sum(1) / 2
    return np.concatenate([(rows[a : a + 1_024] @ centres.T - square).argmax(1) for a in range(0, max(len(rows), 1), 1_024)])


def fit_quantiser(sample: np.ndarray, lists: int) -> Quantiser:
    coarse = _kmeans(sample, lists)
    rest = sample - coarse[_nearest(sample, coarse)]
    cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
    return Quantiser(coarse, [_kmeans(rest[:, a:b], CODES) for a, b in zip(cuts, cuts[1:])], cuts)


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _link_distance(least: float) -> float:
    """The greatest distance of two unit vectors whose cosine is at least ``least``."""
    return np.sqrt(2 - 2 * least) + 1e-9


def _lists(rows: np.ndarray, coarse: np.ndarray, far: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(own list of each row, number of lists it looks into, those lists)."""
    homes, counts, lists = [], [], []
    square = (coarse**2).sum(1)
    for a in range(0, len(rows), 1_024):
        distance = square - 2 * rows[a : a + 1_024] @ coarse.T
        home = distance.argmin(1)
        apart = np.sqrt(np.maximum(square + square[home][:, None] - 2 * coarse[home] @ coarse.T, 0))
        near = distance - distance.min(1, keepdims=True) <= far * apart + 1e-6
        homes.append(home)
        counts.append(near.sum(1))
        lists.append(np.nonzero(near)[1])
    return np.concatenate(homes), np.concatenate(counts), np.concatenate(lists)


def _encode(model: Quantiser, least: float):
    far = _link_distance(least)

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            rows = _unit(batch.column(3))
            home, counts, lists = _lists(rows, model.coarse, far)
            rest = rows - model.coarse[home]
            parts = list(zip(model.fine, model.cuts, model.cuts[1:]))
            codes = np.stack([_nearest(rest[:, a:b], fine) for fine, a, b in parts], axis=1).astype(np.uint8)
            left = np.sqrt(sum(((rest[:, a:b] - fine[codes[:, s]]) ** 2).sum(1) for s, (fine, a, b) in enumerate(parts)))
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(lists.astype(np.int32))),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(left)],
                names=["id", "label", "copies", "vector", "home", "lists", "codes", "left"])
    return run


def _compare(model: Quantiser, least: float):
    """Rows (id, links, low): vectors linked with ``id`` here, and the smallest id it reaches through them."""
    far = _link_distance(least)

    def run(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy(zero_copy_only=False)
        inside, asking = table.filter(pa.array(member)), table.filter(pa.array(~member))
        if not len(inside) or not len(asking):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        here = table["list"][0].as_py()
        ids, askers = inside["id"].to_numpy(), asking["id"].to_numpy()
        rows, queries = _unit(inside["vector"].combine_chunks()), _unit(asking["vector"].combine_chunks())
        codes = np.frombuffer(b"".join(inside["codes"].to_pylist()), np.uint8).reshape(len(ids), -1)
        reach = far + inside["left"].to_numpy()
        weight, weight_of_asker = inside["copies"].to_numpy(), asking["copies"].to_numpy()
        # A member that looks into the query's own list finds the link itself.
        lists = inside["lists"].combine_chunks()
        looks = np.zeros((len(ids), len(model.coarse)), bool)
        looks[np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = True
        home = asking["home"].to_numpy()
        every, place = np.unique(np.concatenate([askers, ids]), return_inverse=True)
        found, back = np.zeros(len(askers), np.int64), np.zeros(len(ids), np.int64)
        pairs = []
        for a in range(0, len(askers), 256):
            query = queries[a : a + 256]
            rest = query - model.coarse[here]
            distance = np.zeros((len(query), len(ids)))
            for s, (fine, low, high) in enumerate(zip(model.fine, model.cuts, model.cuts[1:])):
                table_of = ((rest[:, None, low:high] - fine[None]) ** 2).sum(2)
                distance += table_of[:, codes[:, s]]
            close = np.sqrt(distance) <= reach
            some = np.flatnonzero(close.any(0))
            linked = np.zeros_like(close)
            linked[:, some] = (query @ rows[some].T >= least) & close[:, some]
            linked &= askers[a : a + 256, None] != ids
            found[a : a + 256] = linked @ weight
            q, m = np.nonzero(linked)
            alone = ~looks[m, home[a + q]]
            np.add.at(back, m[alone], weight_of_asker[a + q[alone]])
            # Of many links, those to the first vector reached join the same ones.
            first = reached(len(every), place[a + q], place[len(askers) + m])
            some = np.flatnonzero(first < np.arange(len(every)))
            pairs.append(np.stack([some, first[some]]))
        low = every[reached(len(every), *np.concatenate(pairs, axis=1))]
        links = np.bincount(place, np.concatenate([found, back]), len(every)).astype(np.int64)
        some = links + (low < every) > 0
        return pa.table({"id": every[some], "links": links[some], "low": low[some]})
    return run


def vector_links(vectors: DataFrame, least: float = 0.93, sample: int = 20_000,
                 id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """(id, n_links, component_id) for every vector.

    Vectors of equal label and length are linked when their cosine is at least ``least``. Without a
    label, and for vectors that are null, zero or not finite, there are no links. Equal vectors
    are compared once. An id that comes more than once is one vector: its first by label and
    values. Rows without an id are left out.
    """
    v = F.col("vector")
    every = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                           F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    repeated = settled(every.groupBy("id").count().where("count > 1").select("id"))
    if not repeated.isEmpty():
        once = every.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        every = settled(every.join(repeated, "id", "left_anti").unionByName(once.select("id", "row.*")))
    good = every.where(F.col("label").isNotNull() & finite)
    # Zeros at the end change no cosine. Lengths that differ by less than twice are compared by one quantiser.
    longest = good.groupBy(F.floor(F.log2(F.size(v))).alias("step")).agg(F.max(F.size(v)).alias("n")).collect()
    linked = [_linked(good.where(F.floor(F.log2(F.size(v))) == r["step"]).select(
        "id", F.concat(F.size(v).cast("string"), F.lit(":"), "label").alias("label"), F.concat(v, F.array_repeat(F.lit(0.0), r["n"] - F.size(v))).alias("vector")),
        least, sample) for r in longest]
    linked = reduce(DataFrame.unionByName, linked, every.limit(0).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return every.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _linked(good: DataFrame, least: float, sample: int) -> DataFrame:
    """(id, n_links, component_id) of vectors (id, label, vector) of one length, none of them zero."""
    good = good.withColumn("key", F.xxhash64("vector"))
    classes = settled(good.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    drawn = classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    lists = min(MOST_LISTS, max(1, -(-classes.count() // PER_LIST)))
    model = fit_quantiser(_unit(drawn), lists)

    coded = settled(classes.select("id", "label", "copies", "vector").mapInArrow(
        _encode(model, least), "id long, label string, copies long, vector array<double>, home int, lists array<int>, codes binary, left double"))
    asked = coded.withColumn("list", F.explode("lists"))
    blocks = (asked.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("askers"),
                                                 F.ceil(F.count_if(F.col("list") == F.col("home")) / BLOCK).cast("int").alias("members"))
              .where("members > 0"))

    def block(of: str):
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    def others(of: str):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    asked = asked.join(blocks, ["label", "list"])
    queries = asked.withColumns({"lists": F.lit(None).cast("array<int>"), "member": F.lit(False), "q": block("askers")}).withColumn("m", others("members"))
    members = (asked.where(F.col("list") == F.col("home")).withColumns({"member": F.lit(True), "m": block("members")}).withColumn("q", others("askers")))
    found = settled(queries.unionByName(members).groupBy("label", "list", "q", "m").applyInArrow(_compare(model, least), "id long, links long, low long"))

    reachable = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = (classes.select("label", "key", "id", "copies").join(counted, "id", "left").join(reachable, F.col("id") == F.col("node"), "left")
                .select("label", "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return good.select("id", "label", "key").join(by_class, ["label", "key"]).select("id", "n_links", "component_id")
