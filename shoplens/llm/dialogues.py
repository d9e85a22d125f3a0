"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn. What it costs to get there from each place is found backward, by Viterbi. Conversations
may be of any length, so they are cut into chunks that are searched at the same time: each starts
from a guess of the costs behind it. Cost vectors that differ by a constant lead to the same
edits, and after a few turns most guesses do so. Where a guess was wrong, a fix-up pass searches
the chunk again from the right costs, until all chunks fit together. The stitched costs then show
the cheapest edits, and of equally cheap ones the list that comes first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.work import written
from shoplens.session import ship_package

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: the states are the start, after a system turn, after a user's and after an
#: assistant's. Each has the role wanted next and the state it leads to.
WANTED = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
#: Costs of each state at the end of a conversation.
END = (0, 2 * INSERT, INSERT, 0)
BLANK = r"\A[\x20\x09-\x0D]*\z"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"


def _kept(state: int, role: str) -> int | None:
    """The state after keeping a turn, if its role may stand there."""
    wanted, then = WANTED[state]
    return then if role == wanted else 1 if state == 0 and role == "s" else None


@cache
def _costs(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """Costs of each state before a turn: its role's initial, upper case if it is truncated,
    or ``-`` if it has to go."""
    out = []
    for state, (_, then) in enumerate(WANTED):
        options = [DELETE + after[state]]
        if turn != "-":
            more = TRUNCATED * turn.isupper()
            kept = _kept(state, turn.lower())
            options.append(REROLE + more + after[then])
            if kept is not None:
                options.append(more + after[kept])
        out.append(min(options))
    for _ in range(2):  # turns may be inserted before this one
        out = [min(cost, INSERT + out[then]) for cost, (_, then) in zip(out, WANTED)]
    return tuple(out)


@cache
def before_turn(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """The costs before a turn, less their minimum."""
    costs = _costs(after, turn)
    return tuple(cost - min(costs) for cost in costs)


@cache
def edits(after: tuple[int, ...], turn: str, state: int) -> tuple[str, str, int]:
    """The first of the cheapest edits at a turn, the roles they leave, and the next state.

    Roles are initials: ``=`` for a turn that keeps its role, ``-`` for a deleted one.
    """
    costs, done, roles = _costs(after, turn), "", ""
    while True:
        wanted, then = WANTED[state]
        if costs[state] == DELETE + after[state]:
            return done + "D", roles + "-", state
        if costs[state] == INSERT + costs[then]:
            done, roles, state = done + "I", roles + wanted, then
            continue
        kept = _kept(state, turn.lower())
        if kept is not None and costs[state] == TRUNCATED * turn.isupper() + after[kept]:
            return done + "K", roles + "=", kept
        return done + "R", roles + wanted, then


def _behind(turns: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs behind each turn of a chunk, and last those before its first turn."""
    out = [after]
    for turn in reversed(turns):
        out.append(before_turn(out[-1], turn))
    return [*out[-2::-1], out[-1]]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with the costs behind them -> also the costs before them, and where each state
    before them leads."""
    for batch in batches:
        before, exits = [], []
        for turns, after in zip(batch["turns"].to_pylist(), batch["after"].to_pylist()):
            *behind, first = _behind(turns, tuple(after))
            before.append(first)
            states = list(range(len(WANTED)))
            for turn, costs in zip(turns, behind):
                states = [edits(costs, turn, state)[2] for state in states]
            exits.append(states)
        numbers = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["conversation"], batch["chunk"], batch["after"], pa.array(before, numbers),
             pa.array(exits, numbers)], ["conversation", "chunk", "after", "before", "exits"])


def _stitch(found: pd.DataFrame) -> pd.DataFrame:
    """All searches of one conversation's chunks -> what stands behind and before each chunk.

    ``sure`` is false where a chunk was not yet searched from the costs that turn out to be
    behind it. What lies before it then goes by an earlier search.
    """
    known: dict = {}
    for row in found.itertuples():
        known.setdefault(row.chunk, {})[tuple(row.after)] = tuple(row.before), row.exits
    after, rows = END, []
    for chunk in sorted(known, reverse=True):
        sure = after in known[chunk]
        before, exits = known[chunk][after if sure else next(iter(known[chunk]))]
        rows.append([found.conversation.iloc[0], chunk, list(after), exits, sure])
        after = before
    state, out = 0, []
    for conversation, chunk, after, exits, sure in reversed(rows):
        out.append((conversation, chunk, after, state, sure))
        state = int(exits[state])
    return pd.DataFrame(out, columns=["conversation", "chunk", "after", "state", "sure"])


def stitched(chunks: DataFrame) -> DataFrame:
    """What stands behind and before each chunk of the conversations that have several.

    (conversation, chunk, turns) -> conversation, chunk, after, state

    A group holds one row for each chunk and search. There are few different cost vectors, so few
    passes are needed, also where guesses never converge.
    """
    searched = "conversation long, chunk long, after array<int>, before array<int>, exits array<int>"
    guess = chunks.withColumn("after", F.array(*map(F.lit, END)))
    found = written(guess.mapInArrow(_search, searched), "dialogue-chunks")
    while True:
        fitted = written(found.groupBy("conversation").applyInPandas(
            _stitch, "conversation long, chunk long, after array<int>, state int, sure boolean"),
            "dialogue-chunks")
        again = fitted.where("not sure").select("conversation", "chunk", "after")
        if again.isEmpty():
            return fitted.drop("sure")
        more = chunks.join(again, ["conversation", "chunk"]).mapInArrow(_search, searched)
        found = written(found.unionByName(more), "dialogue-chunks")


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks between known costs and states -> the edits at each turn."""
    for batch in batches:
        done, roles, places = [], [], []
        for row in batch.to_pylist():
            *behind, _ = _behind(row["turns"], tuple(row["after"]))
            state = row["state"]
            for turn, costs in zip(row["turns"], behind):
                letters, initials, state = edits(costs, turn, state)
                done.append(letters)
                roles.append(initials)
            while row["last"] and END[state]:
                wanted, state = WANTED[state]
                done[-1] += "I"
                roles[-1] += wanted
            places += row["places"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(places, pa.int64()), pa.array(done, pa.string()), pa.array(roles, pa.string())],
            ["place", "edits", "roles"])


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text",
                 chunk_rows: int = 1 << 16) -> DataFrame:
    """The turns of all conversations with the edits that repair them.

    -> conv_id, place, turn, role, text, fault, edits, repaired

    ``place`` orders the turns of the whole table by conversation and turn, NULL first; turns with
    the same number are put in order of role and text. ``fault`` is ``blank``, ``duplicate`` (role
    and text seen earlier in the conversation), ``truncated`` (no full stop, exclamation or
    question mark at the end) or NULL. ``edits`` has a letter for each edit: K keeps the turn, R
    gives it the role of user or assistant, D deletes it, I inserts an empty turn before it (or
    after it, at the end). Blank and duplicate turns are deleted. ``repaired`` holds the turns
    that take its place, as role and text.

    Roles are told apart by their first letter. NULL roles and texts count as empty, and rows
    with a NULL id form one conversation. Columns other than the four are ignored; no rows give no
    rows. Chunks have up to ``chunk_rows`` turns.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text", "tie"]
    rows = written(
        turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                     F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .drop("tie").withColumn("place", F.monotonically_increasing_id()), "dialogue-turns")
    # A conversation goes by the place of its first turn from here on, which is never NULL.
    key = ["conv_id", F.md5(F.concat_ws(":", "role", "text")).alias("content")]
    firsts = rows.groupBy(*key).agg(F.min("place").alias("place"))
    starts = rows.groupBy("conv_id").agg(F.min("place").alias("conversation"))
    first = firsts.select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(COMPLETE), "truncated"))
    judged = rows.join(first, "place", "left").withColumn("fault", fault).drop("first")
    judged = written(judged, "dialogue-turns")

    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    chunk = F.expr(f"place div {chunk_rows}")
    parts = (judged.groupBy("conv_id", chunk.alias("chunk"))
             .agg(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("rows"))
             .join(starts.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")))
             .select("conversation", "chunk", F.array_join("rows.code", "").alias("turns"),
                     F.col("rows.place").alias("places")))
    chunks = written(parts, "dialogue-chunks")
    whole = Window.partitionBy("conversation")
    ends = chunks.select("conversation", "chunk").withColumn(
        "last", F.col("chunk") == F.max("chunk").over(whole)).withColumn(
        "several", F.count("*").over(whole) > 1)
    chunks = written(chunks.join(ends, ["conversation", "chunk"]), "dialogue-chunks")
    between = stitched(chunks.where("several").select("conversation", "chunk", "turns"))
    traced = chunks.join(between, ["conversation", "chunk"], "left").select(
        "turns", "places", "last", F.coalesce("after", F.array(*map(F.lit, END))).alias("after"),
        F.coalesce("state", F.lit(0)).alias("state")).mapInArrow(
        _trace, "place long, edits string, roles string")

    def turn(initial: Column) -> Column:
        role = F.when(initial == "u", ROLES["u"]).when(initial == "a", ROLES["a"])
        return F.coalesce(role, F.col("role"))

    left = F.filter(F.zip_with(F.split("edits", ""), F.split("roles", ""), lambda edit, role: F.when(
        edit != "D", F.struct(turn(role).alias("role"), F.when(edit == "I", "").otherwise(
            F.col("text")).alias("text")))), lambda t: t.isNotNull())
    return judged.join(traced, "place").select(
        "conv_id", "place", "turn", "role", "text", "fault", "edits", left.alias("repaired"))


class _Report:
    """Figures of one conversation, gathered turn by turn in order."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.distinct = conv_id, [], 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.initial, self.audit = 0, 0, None, []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, row: dict) -> None:
        turn, initial = row["turn"], row["role"][:1]
        if turn is not None and (not self.turns or turn != self.turns[1]):
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.distinct += 1
        if row["fault"]:
            self.faults[row["fault"]] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        done = row["edits"]
        self.audit.append(done)
        self.cost += (DELETE * done.count("D") + INSERT * done.count("I") + REROLE * done.count("R")
                      + TRUNCATED * (row["fault"] == "truncated" and "D" not in done))
        for turn in row["repaired"]:
            self.digest.update(b"\n" * (self.lines > 0) + f"{turn['role']}:{turn['text']}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """What ``repair_turns`` found and did, one row per conversation.

    -> conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles don't follow
    each other, ``audit`` lists all edits in order. The checksum covers the repaired conversation,
    a line ``role:text`` for each turn. It has to read a conversation in order, so one task streams
    through each, keeping figures and audit only.
    """
    columns = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(),
               "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64(),
               "audit": pa.string(), "repaired_sha256": pa.string()}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Report(row["conv_id"])
                now.add(row)
            kind = batch.schema.field("conv_id").type
            if done:
                yield table(done, kind)
        if now:
            yield table([now.row()], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *columns.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, k) for values, k in zip(zip(*rows), kinds)], ["conv_id", *columns])

    schema = repaired.select("conv_id").schema
    for name, kind in columns.items():
        schema = schema.add(name, "long" if kind == pa.int64() else "string")
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(report, schema))
