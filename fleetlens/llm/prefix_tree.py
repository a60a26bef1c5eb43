"""The tree of prefixes that chats share, from one sort of all chats.

Spark sorts the chats by their turns, which puts chats with a common beginning side by side.
In each sorted range, a table of range minima over the lengths of common prefixes lets
every prefix search for the first and the last chat that has it, independently of all others.
Prefixes that go on past the end of a range are added up afterwards: a few for each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.shared import joined_digests, settled, written

#: Turns that one task holds, at about 500 bytes each.
RANGE_TURNS = 500_000
#: Bytes that stand for a turn.
DIGEST = 16

_NODES = ("owner long, part long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends string, parent_owner long, parent_conv_id long")


def _sequences(turns: DataFrame, conversations: DataFrame | None, tokens: Column) -> DataFrame:
    """(conv_id, path, sizes) for each chat: the digests of its turns in a row, and their tokens."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), F.coalesce(tokens, F.lit(0)).cast("long").alias("size")).alias("row"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["row"].dataType)))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return rows.select("conv_id", F.unhex(F.array_join("rows.digest", "")).alias("path"), F.col("rows.size").alias("sizes"))


class _Range:
    """One sorted range of chats as arrays: ``first[i]:first[i + 1]`` are the turns of chat ``i``."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        paths = table["path"].cast(pa.large_binary()).combine_chunks()
        self.ids = table["conv_id"].to_numpy()
        self.first = np.concatenate([[0], np.cumsum(pc.binary_length(paths).to_numpy() // DIGEST)])
        self.digests = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2)
        if "sizes" in table.column_names:
            self.tokens = np.concatenate([[0], np.cumsum(pc.list_flatten(table["sizes"]).to_numpy())]).astype(np.int64)
        self.common = self._common()

    def _common(self) -> np.ndarray:
        """For each chat, the turns it begins with like the one before; -1 for the first."""
        lengths = np.diff(self.first)
        both = np.minimum(lengths[1:], lengths[:-1])
        start = np.cumsum(both) - both
        k = np.arange(both.sum()) - np.repeat(start, both)
        same = (self.digests[np.repeat(self.first[1:-1], both) + k] == self.digests[np.repeat(self.first[:-2], both) + k]).all(axis=1)
        common = both.copy()
        some = both > 0
        if some.any():
            common[some] = np.minimum.reduceat(np.where(same, np.repeat(both, both), k), start[some])
        return np.concatenate([[-1], common])

    def path(self, i: int) -> bytes:
        return self.digests[self.first[i] : self.first[i + 1]].tobytes()


def _ends(batches) -> Iterator[pa.RecordBatch]:
    """The first and last chat of a range, and the fewest turns that two neighbours share."""
    batches = [b for b in batches if len(b)]
    if batches:
        chats = _Range(batches)
        low = int(chats.common[1:].min()) if len(chats.ids) > 1 else None
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "head": [chats.path(0)], "tail": [chats.path(len(chats.ids) - 1)],
                                          "low": pa.array([low], pa.int64())})


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // DIGEST
    same = (np.frombuffer(a, np.uint64, 2 * n) == np.frombuffer(b, np.uint64, 2 * n)).reshape(-1, 2).all(axis=1)
    return n if same.all() else int(same.argmin())


def _joints(ends: DataFrame) -> dict[int, tuple[list[int], int]]:
    """For each range, where its open prefixes began and the turns shared with the next range.

    The prefix of ``d`` turns that the range's first chat shares with the chat before began in range ``began[d]``.
    """
    found: dict[int, tuple[list[int], int]] = {}
    last, tail, owners = None, b"", []
    for row in ends.orderBy("part").toLocalIterator():  # two chats for each range, read one range at a time
        shared = -1 if last is None else _shared_turns(tail, row["head"])
        if last is not None:
            found[last] = (found[last][0], shared)
        found[row["part"]] = (owners[: shared + 1], -1)
        low = shared if row["low"] is None else min(shared, row["low"])
        last, tail = row["part"], bytes(row["tail"])
        owners = owners[: low + 1] + [last] * (len(tail) // DIGEST - low)
    return found


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the least of each 2^k values in a row."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` for each pair, from the two blocks that cover it."""
    found, level = np.empty(len(low), values.dtype), np.log2(high - low).astype(np.int64)
    for k, block in enumerate(_minima(values)):
        at = np.flatnonzero(level == k)
        found[at] = np.minimum(block[low[at]], block[high[at] - 2**k])
    return found


def _nodes(chats: _Range, part: int, began: list[int], after: int) -> pa.RecordBatch:
    """One row for each prefix that some chat of the range has, with what the range holds of it."""
    common, first, n = chats.common, chats.first, len(chats.ids)
    lengths = np.diff(first)
    before = len(began) - 1
    # Chat i is the first of the range with each of its prefixes longer than what it shares with the chat before.
    many = lengths - common
    start = np.concatenate([[0], np.cumsum(many)])
    row = np.repeat(np.arange(n), many)
    depth = np.arange(start[-1]) - start[row] + common[row] + 1

    levels = _minima(common)
    right, left = row + 1, row.copy()  # left: the first chat with the prefix that is one turn shorter
    for k in reversed(range(len(levels))):
        block, size = levels[k], 2**k
        right += size * ((right + size <= n) & (block[np.minimum(right, n - size)] >= depth))
        at = left - size + 1
        left -= size * ((at > 0) & (block[np.maximum(at, 0)] >= depth - 1))
    parent = start[left] + depth - 2 - common[left]
    inner = depth > 0

    tokens = chats.tokens
    above = tokens[first[row] + np.maximum(depth - 1, 0)] - tokens[first[row]]  # of the turns before the prefix's last
    total = tokens[first[1:]] - tokens[first[:-1]]
    shared = common.copy()
    shared[0] = before
    fresh = total - (tokens[first[:-1] + np.maximum(shared, 0)] - tokens[first[:-1]])
    sum_total, sum_fresh = (np.concatenate([[0], np.cumsum(v)]) for v in (total, fresh))
    new = (row > 0) | (depth > before)
    once = sum_fresh[right] - sum_fresh[row] + np.where(new, total[row] - above - fresh[row], 0)
    leaves = np.concatenate([[0], np.cumsum(np.append(common[1:], after) < lengths)])

    owner = np.where(new, part, np.array([*began, part])[np.minimum(depth, before + 1)])
    is_open = ~new | ((right == n) & (depth <= after))
    least = _least(chats.ids, row, right)

    # Equal chats stand in a row; the first of them has the prefix they all end with.
    runs = np.flatnonzero(np.append(True, (common[1:] < lengths[1:]) | (lengths[1:] != lengths[:-1])))
    ids = pa.LargeListArray.from_arrays(pa.array(np.append(runs, n), pa.int64()), pa.array(chats.ids).cast(pa.large_string()))
    place = np.zeros(len(row), np.int64)
    at_end = np.zeros(len(row), bool)
    place[start[runs + 1] - 1], at_end[start[runs + 1] - 1] = np.arange(len(runs)), True
    ends = pc.binary_join(ids, pa.scalar(",", pa.large_string())).take(pa.array(place, mask=~at_end))

    def known(values: np.ndarray, where: np.ndarray) -> pa.Array:
        return pa.array(values.astype(np.int64), mask=~where)

    return pa.RecordBatch.from_arrays([
        known(owner, is_open), pa.array(np.full(len(row), part)), pa.array(depth), pa.array(least), pa.array(right - row),
        pa.array(np.bincount(parent[inner & new], minlength=len(row))), pa.array(leaves[right] - leaves[row]),
        pa.array(sum_total[right] - sum_total[row] - (right - row) * above - once), ends.cast(pa.string()),
        known(owner[parent * inner], inner & is_open[parent * inner]), known(least[parent * inner], inner & ~is_open[parent * inner]),
    ], names=[field.split()[0] for field in _NODES.split(", ")])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None) -> DataFrame:
    """One row for each different beginning of the chats in ``turns`` (conv_id, turn, role, text).

    A node is the first ``depth`` turns of chat ``conv_id``, the smallest of the ``n_convs`` chats
    that begin with them; the root has depth 0 and holds all chats. ``parent_conv_id`` with depth - 1 is
    the node above. ``n_leaves`` and ``saved_tokens`` cover the node and all below it: the tokens that needn't be
    computed again when every node is computed once. ``tokens`` measures a turn, by default its characters.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of the chats that end here.

    Turns are ordered by number, null first, equal numbers by content. Null roles and texts count as empty.
    Chats that have no turns are known only if ``conversations`` (conv_id) lists them. Rows without a conv_id are left out.
    """
    tokens = F.length("text") if tokens is None else tokens
    chats = written(_sequences(turns, conversations, tokens))
    size = chats.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(size // RANGE_TURNS, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A checkpoint keeps the ranges and the order in them.
    chats = settled(chats.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    joints = _joints(chats.select("conv_id", "path").mapInArrow(_ends, "part long, head binary, tail binary, low long"))

    def nodes(batches):
        batches = [b for b in batches if len(b)]
        if batches:
            part = TaskContext.get().partitionId()
            yield _nodes(_Range(batches), part, *joints[part])

    found = written(chats.mapInArrow(nodes, _NODES))
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    closed = found.where("owner is null").withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")), 256))
    over = found.where("owner is not null")
    digests = joined_digests(over, ["owner", "depth"], "part", "ends", ",").withColumnRenamed("sha256", "ends_sha256")
    over = over.groupBy("owner", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in numbers),
                                              F.min("parent_owner").alias("parent_owner"), F.lit(None).cast("long").alias("parent_conv_id"))
    over = written(over.join(digests, ["owner", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    columns = ["depth", "conv_id", *numbers, "ends_sha256", "parent_owner", "parent_conv_id"]
    # At most one row for each range and each turn of its last chat.
    above = F.broadcast(over.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    return closed.select(columns).unionByName(over.select(columns)).join(above, ["parent_owner", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *numbers, "ends_sha256")
