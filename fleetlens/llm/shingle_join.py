"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The shingles of all texts have one global order, that of their hashes. It is cut
into fragments, and each fragment is counted on its own:

1. Texts with equal shingle sets form one class; the rest works on classes.
2. Each class sends the first part of its shingles to their fragments. A fragment
   counts, per class, how many of them another class has too. The sums over the
   fragments rule out every class that no other can match; most end here.
3. The classes left are ordered by how rare their shingles are. Classes that share
   one of their rarest shingles meet under the most typical of them. In a large group, those
   similar to that one are linked to it at once, and only the others are compared with
   all members, in blocks of bounded size. A block counts the overlaps of its pairs fragment by fragment, sums
   them per pair, and returns only links that join its members.

Each pair that is similar enough meets in some block, so no link between classes is
lost, while no step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words
from fleetlens.llm.shared import components, reached, settled, written

#: Shingles are kept as 48 bits; the other 16 number the texts of a chunk.
BITS = np.uint64(48)
#: Share of a class's shingles sent to the fragments, above what two similar sets may differ in.
EXTRA = 0.3
#: Shingles that one fragment counts, and that one block compares, on average.
FRAGMENT_ENTRIES = 2_000_000
BLOCK_ENTRIES = 1_000_000
#: Sets in one block, on average: two blocks that meet have a table of all their pairs.
BLOCK_MEMBERS = 2_000
#: Cells of one fragment's membership table in a block.
CELLS = 8_000_000


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, counts, shingles): each text's distinct shingles in ascending order."""
    for start in range(0, len(texts), 1 << 16):
        for first, end, found in words.chunks(texts.slice(start, 1 << 16)):
            owners, sizes = found.owners().astype(np.uint64), np.diff(found.first)
            grams = words.ngrams(found.hashes, n)
            inside = owners[: len(grams)] == owners[n - 1 :] if len(grams) else np.zeros(0, bool)
            keys = (owners[: len(grams)][inside] << BITS) | (grams[inside] >> np.uint64(16))
            short = np.flatnonzero((sizes > 0) & (sizes < n))
            total = np.zeros(len(short), np.uint64)
            for k in range(n - 1):
                more = sizes[short] > k
                total[more] = words.mix(total[more] + found.hashes[found.first[short[more]] + k] + np.uint64(k + 1))
            keys = np.concatenate([keys, (short.astype(np.uint64) << BITS) | (total >> np.uint64(16))])
            keys.sort()
            keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
            counts = np.bincount((keys >> BITS).astype(np.int64), minlength=end - first)
            yield start + first, counts, keys & np.uint64((1 << 48) - 1)


def _set_keys(counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set."""
    total = np.append(np.uint64(0), np.cumsum(words.mix(shingles + np.uint64(1)), dtype=np.uint64))
    ends = np.cumsum(counts)
    return words.mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _sizes(n: int):
    def run(batches):
        for batch in batches:
            for first, counts, shingles in shingle_sets(words.texts_of(batch.column(1)), n):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts), pa.array(_set_keys(counts, shingles))],
                    names=["id", "n", "key"])
    return run


def _to_fragments(n: int, share: float, fragments: int):
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, counts, shingles in shingle_sets(words.texts_of(batch.column(1)), n):
                keys = _set_keys(counts, shingles)
                fresh = np.zeros(len(keys), bool)
                fresh[np.unique(keys, return_index=True)[1]] = True
                fresh &= (counts > 0) & np.array([k not in seen for k in keys.tolist()], bool)
                seen.update(keys[fresh].tolist())
                starts = np.cumsum(counts) - counts
                owner = np.repeat(np.arange(len(counts)), counts)
                sent = (np.arange(len(shingles)) - starts[owner] < np.ceil(share * counts)[owner]) & fresh[owner]
                shingles, owner = words.mix(shingles[sent]), owner[sent]
                fragment = ((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                fragment, low, owner = fragment[order], shingles[order].astype(np.uint32), owner[order]
                cuts = np.searchsorted(fragment, np.arange(fragments + 1))
                rows = []
                for f in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[f], cuts[f + 1]
                    own, many = np.unique(owner[a:b], return_counts=True)
                    rows.append((int(f), keys[own].tobytes(), counts[own].astype(np.int32).tobytes(),
                                 many.astype(np.int32).tobytes(), low[a:b].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _FRAGMENT_TYPES)], names=_FRAGMENT_NAMES)
    return run


_FRAGMENT_NAMES = ["fragment", "keys", "sizes", "many", "low"]
_FRAGMENT_TYPES = [pa.int32(), *[pa.binary()] * 4]


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _count_shared(table: pa.Table) -> pa.Table:
    """Per class, how many of its shingles in this fragment some other class has too."""
    keys, sizes = _joined(table, "keys", np.int64), _joined(table, "sizes", np.int32)
    many, low = _joined(table, "many", np.int32), _joined(table, "low", np.uint32)
    _, first, cls = np.unique(keys, return_index=True, return_inverse=True)
    entries = (low.astype(np.uint64) << np.uint64(32)) | np.repeat(cls, many).astype(np.uint64)
    entries.sort()
    entries = entries[np.append(True, entries[1:] != entries[:-1])]
    low = entries >> np.uint64(32)
    same = low[1:] == low[:-1]
    shared = np.append(same, False) | np.append(False, same)
    count = np.bincount((entries[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(first))
    some = np.flatnonzero(count)
    return pa.table({"key": keys[first[some]], "n": sizes[first[some]].astype(np.int64), "shared": count[some]})


def _full_sets(n: int):
    def run(batches):
        for batch in batches:
            for first, counts, shingles in shingle_sets(words.texts_of(batch.column(1)), n):
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts),
                     pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))], names=["id", "n", "shingles"])
    return run


def _overlaps(owner: np.ndarray, shingles: np.ndarray, m: int) -> np.ndarray:
    """Common shingles of each pair among ``m`` sets: counted by fragment of the order, then summed."""
    total = np.zeros((m, m), np.int32)
    order = np.argsort(shingles, kind="stable")
    owner, shingles = owner[order], shingles[order]
    new = np.append(True, shingles[1:] != shingles[:-1])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    width = max(1, CELLS // m)
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((m, int(column[b - 1]) - low + 1), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        np.add(total, part @ part.T, out=total, casting="unsafe")
    return total


def _beside_head(percent: int):
    """For each set of a block, whether it is similar to the one set that its group meets at."""
    def run(table: pa.Table) -> pa.Table:
        heads = table["head"].to_numpy(zero_copy_only=False)
        head, table = table.filter(pa.array(heads)), table.filter(pa.array(~heads))
        known, n = np.sort(head["shingles"].combine_chunks()[0].values.to_numpy()), table["n"].to_numpy()
        shingles = table["shingles"].combine_chunks().flatten().to_numpy()
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        common = np.bincount(np.repeat(np.arange(len(n)), n), known[at] == shingles, len(n)).astype(np.int64)
        return pa.table({"meet": table["meet"], "id": table["id"], "similar": 100 * common >= percent * (n + len(known) - common)})
    return run


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        ids, first = np.unique(ids, return_index=True)
        table, n = table.take(pa.array(first)), n[first]
        shingles = table["shingles"].combine_chunks()
        overlap = _overlaps(np.repeat(np.arange(len(ids)), n), shingles.flatten().to_numpy(), len(ids))
        low = np.arange(len(ids))
        for a in range(0, len(ids), 256):
            common = overlap[a : a + 256].astype(np.int64)
            one, other = np.nonzero(100 * common >= percent * (n[a : a + 256, None] + n - common))
            # The links found so far are kept as one link from each set to the first it reaches.
            low = reached(len(ids), np.append(np.arange(len(ids)), a + one), np.append(low, other))
        found = np.flatnonzero(low < np.arange(len(ids)))
        return pa.table({"a": ids[found], "b": ids[low[found]]})
    return run


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every text: the smallest id reachable over similar texts.

    Two texts are linked when their common shingles are at least ``percent`` of all
    shingles of both. Texts of fewer than ``shingle`` words have one shingle, the
    whole; null and empty texts have none and are linked with nothing. Ids are unique
    integers; rows without an id are left out. Case counts for nothing in A to Z.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    every = settled(texts.mapInArrow(_sizes(shingle), "id long, n long, key long"))
    differ = 1 - percent / 100
    entries = every.agg(F.sum("n")).first()[0] or 0
    fragments = max(64, -(-int((differ + EXTRA) * entries) // FRAGMENT_ENTRIES))
    classes = every.where("n > 0").groupBy("key").agg(F.min("id").alias("first_id"))

    shared = (texts.mapInArrow(_to_fragments(shingle, differ + EXTRA, fragments),
                               "fragment int, keys binary, sizes binary, many binary, low binary")
              .groupBy("fragment").applyInArrow(_count_shared, "key long, n long, shared long"))
    possible = (shared.groupBy("key", "n").agg(F.sum("shared").alias("shared"))
                .where(F.col("shared") >= EXTRA * F.col("n") - 1e-6).select("key"))
    possible = written(classes.join(possible, "key").select(F.col("first_id").alias("id")))
    sets = settled(texts.join(possible, "id", "left_semi").mapInArrow(_full_sets(shingle), "id long, n long, shingles array<long>"))

    links = _class_links(sets, differ, percent)
    labels = components(links)
    grouped = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(
        "key", F.coalesce("component", "first_id").alias("component_id"))
    return (every.join(grouped, (every.key == grouped.key) & (every.n > 0), "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def _class_links(sets: DataFrame, differ: float, percent: int) -> DataFrame:
    """Links (a, b) that join the same sets as all links between similar ``sets`` would."""
    entries = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    # Shingles that no other set has come first in the order of rarity, and can't be shared.
    rarest = (entries.join(common, "shingle").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
              .withColumn("own", F.col("n") - F.size("common"))
              .withColumn("left", (F.floor(differ * F.col("n") + 1e-6) + 1 - F.col("own")).cast("int"))
              .where("left > 0")
              .select("id", "n", (F.col("own") / F.col("n")).alias("own"), F.explode(F.slice("common", F.lit(1), F.col("left"))).alias("at"))
              .select("id", "n", "own", F.col("at.shingle").alias("shingle")))
    rarest = settled(rarest)
    typical = (rarest.groupBy("shingle").agg(F.min(F.struct("own", "id")).alias("low"), F.count("*").alias("sets"))
               .where("sets > 1").select("shingle", F.col("low.id").alias("meet")))
    members = settled(rarest.join(typical, "shingle").select("meet", "id", "n").distinct())
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_ENTRIES, F.count("*") / BLOCK_MEMBERS)).cast("int")
    sizes = members.groupBy("meet").agg(blocks.alias("blocks"), F.count("*").alias("members")).where("members > 1")
    members = settled(members.join(sizes.drop("members"), "meet").withColumn("i", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    small, large = members.where("blocks = 1"), members.where("blocks > 1")

    # In a large group, those that are similar to the one they meet at are joined by that. Only the others meet all members.
    heads = large.select("meet", "i").distinct().select(F.col("meet").alias("id"), "meet", "i", F.lit(True).alias("head"))
    beside = settled(large.select("id", "meet", "i", F.lit(False).alias("head")).unionByName(heads).join(sets, "id")
                     .groupBy("meet", "i").applyInArrow(_beside_head(percent), "meet long, id long, similar boolean"))
    others = beside.where("not similar").join(large.select("meet", "id", "n", "blocks"), ["meet", "id"])
    asking = others.groupBy("meet").agg(blocks.alias("askers"))
    others = others.join(asking, "meet").select("id", "meet", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"),
                                                F.pmod(F.xxhash64("id"), F.col("askers")).cast("int").alias("j"))
    met = large.join(asking, "meet").select("id", "meet", "i", F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("j"))
    dealt = small.select("id", "meet", "i", F.lit(0).alias("j")).unionByName(others).unionByName(met)
    found = dealt.join(sets, "id").groupBy("meet", "i", "j").applyInArrow(_links(percent), "a long, b long")
    return found.unionByName(beside.where("similar").select(F.col("id").alias("a"), F.col("meet").alias("b")))
