"""Damaged chats, repaired with the cheapest edits.

A legal chat is empty or has pairs of a user's and an assistant's turn, after at most one
system turn. Keeping, changing, deleting and inserting turns are arcs of a lattice: its nodes are the rows
read so far and what the repaired chat may go on with. An auction finds the shortest path: a
path grows along arcs that fit the nodes' prices and shrinks where a price has to rise. The final
prices are distances, so the arcs that fit them make up every cheapest repair.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.shared import joined_digests, written

#: What an edit costs, and what a cut-off turn adds if it stays.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_OFF = 1
#: What a repaired chat holds so far: nothing, a system turn, an open pair, whole pairs.
EMPTY, SYSTEM, OPEN, WHOLE = range(4)
#: Where a kept turn leads, by the initial of its role.
_NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (WHOLE, "u"): OPEN, (OPEN, "a"): WHOLE}


def _arcs(codes: str, row: int, state: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, row, state) of the arcs that leave a node, in the order of the edits' letters."""
    paired = WHOLE if state == OPEN else OPEN
    if row == len(codes):
        return [("I", COSTS["I"], row, paired)]
    code = codes[row]
    arcs = [("D", COSTS["D"], row + 1, state), ("I", COSTS["I"], row, paired)]
    if code != "x":
        extra = CUT_OFF if code.isupper() or code == "!" else 0
        if (state, code.lower()) in _NEXT:
            arcs.append(("K", COSTS["K"] + extra, row + 1, _NEXT[state, code.lower()]))
        arcs.append(("R", COSTS["R"] + extra, row + 1, paired))
    return arcs


def _prices(codes: str) -> list[list[int]]:
    """For each row and state, the least cost of the edits from there to a legal end.

    One auction for each node, from the last row back. Prices are kept from one to the next, so a path ends as soon
    as it reaches a node whose price is final. A row's prices start at the least of the row after.
    """
    prices = [[0] * 4 for _ in range(len(codes) + 1)]
    final = {(len(codes), EMPTY), (len(codes), WHOLE)}
    for row in reversed(range(len(codes) + 1)):
        if row < len(codes):
            prices[row] = [min(prices[row + 1])] * 4
            final = {(row + 1, state) for state in range(4)}
        for state in range(4):
            path = [(row, state)]
            while path[-1] not in final:
                at, now = path[-1]
                cost, *following = min((cost + prices[r][s], r, s) for _, cost, r, s in _arcs(codes, at, now))
                if prices[at][now] == cost:
                    path.append(tuple(following))
                else:
                    prices[at][now] = cost
                    if len(path) > 1:
                        path.pop()
            final.update(path)
    return prices


def cheapest_edits(codes: str) -> tuple[str, int, list[int | None], list[str | None]]:
    """(edits, cost, rows, roles) for a chat given by one character for each row.

    ``x`` has to go; ``s``, ``u``, ``a`` and ``?`` stand for the roles system, user, assistant and any other,
    ``S``, ``U``, ``A`` and ``!`` for the same with a text that is cut off. Of equally cheap edits, those whose letters
    come first are taken. ``rows`` and ``roles`` describe the repaired chat: the row that a turn comes
    from, None if it is inserted, and its new role, None if it keeps its own.
    """
    prices = _prices(codes)
    row, state, edits, rows, roles = 0, EMPTY, [], [], []
    while row < len(codes) or prices[row][state]:
        edit, _, after, following = next(a for a in _arcs(codes, row, state) if prices[row][state] == a[1] + prices[a[2]][a[3]])
        edits.append(edit)
        if edit != "D":
            rows.append(None if edit == "I" else row)
            roles.append(None if edit == "K" else "assistant" if state == OPEN else "user")
        row, state = after, following
    return "".join(edits), prices[0][EMPTY], rows, roles


@lru_cache(20_000)
def _short_edits(codes: str) -> tuple[str, int, list[int | None], list[str | None]]:
    """``cheapest_edits`` for short chats: many have the same faults."""
    return cheapest_edits(codes)


def _marked(turns: DataFrame) -> DataFrame:
    """The rows in order, without their texts: (conv_id, turn, row, role, digest, fault, code, fresh, illegal)."""
    text, initial = F.col("text"), F.substring("role", 1, 1)
    rows = turns.select("conv_id", "turn", "role", F.md5(text).alias("digest"), ~text.rlike(r"[^\x20\x09-\x0D]"), ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).toDF(
        "conv_id", "turn", "role", "digest", "blank", "cut_off")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate").when(F.col("cut_off"), "truncated")
    rows = rows.withColumn("fault", fault)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.translate(known, "sua?", "SUA!")).otherwise(known)
    before = F.lag(initial).over(order)
    return rows.select("conv_id", "turn", F.row_number().over(order).alias("row"), "role", "digest", "fault", code.alias("code"),
                       (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("fresh"),
                       (~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"))


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each chat of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text were there before) or ``truncated`` (the text
    doesn't end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles can't follow each other, ``gaps`` the
    numbers missing between the turns. ``edits`` has a letter for each step: K keeps a turn, R gives it another role,
    D deletes it, I inserts an empty one; ``cost`` is their sum. ``repaired`` lists the turns afterwards by the role and
    text digest they had and their new role.

    Turns are ordered by number, null first, equal numbers by content. Null roles and texts count as empty; an empty
    role can't be kept. Chats without turns are known only if ``conversations`` (conv_id) lists them; rows without a conv_id
    are left out. A task holds about 60 bytes for each turn of a chat, not its texts.
    """
    rows = _marked(_filled(turns)).where("conv_id is not null")

    def count(condition: Column | str) -> Column:
        return F.count_if(F.expr(condition) if isinstance(condition, str) else condition)

    chats = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count("fresh"), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")), count("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("row", "code", "role", "digest"))).alias("rows"))
    chats = chats.withColumn("codes", F.array_join("rows.code", ""))

    def planned(batches):
        for batch in batches:
            plans = [(_short_edits if len(c) < 50 else cheapest_edits)(c) for c in batch["codes"].to_pylist()]
            types = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())]
            columns = [pa.array([p[i] for p in plans], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "edits", "cost", "places", "roles"])

    schema = chats.select("*", F.lit("").alias("edits"), F.lit(0).cast("long").alias("cost"), F.lit(None).cast("array<int>").alias("places"),
                          F.lit(None).cast("array<string>").alias("roles")).schema
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    plans = chats.mapInArrow(planned, schema).select("conv_id", *numbers, "edits", F.zip_with("places", "roles", lambda place, role: F.struct(
        F.get("rows", place)["role"].alias("old_role"), F.get("rows", place)["digest"].alias("digest"),
        F.coalesce(role, F.get("rows", place)["role"]).alias("role"))).alias("repaired"))
    if conversations is None:
        return plans
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    empty = F.array().cast(plans.schema["repaired"].dataType)
    return ids.join(plans, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("edits", F.lit("")).alias("edits"),
                                                     F.coalesce("repaired", empty).alias("repaired"))


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the chats in ``turns`` after the repairs in ``plans``; turns are numbered from 0."""
    texts = _filled(turns).select("conv_id", F.col("role").alias("old_role"), F.md5("text").alias("digest"), "text")
    texts = texts.groupBy("conv_id", "old_role", "digest").agg(F.first("text").alias("text"))
    steps = plans.select("conv_id", F.posexplode("repaired").alias("turn", "to")).select("conv_id", F.col("turn").cast("long").alias("turn"), "to.*")
    return steps.join(texts, ["conv_id", "old_role", "digest"], "left").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` without the turns, and the digest of each repaired chat: a line ``role:text`` for every turn."""
    plans = written(repair_plans(turns, conversations))
    lines = repaired_turns(turns, plans).select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_digests(lines, ["conv_id"], "turn", "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    return plans.drop("repaired").join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
