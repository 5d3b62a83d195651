"""Repair the roles of conversations at least cost and render them for training.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, user first.  Delivered turns may repeat a role, lack one or come in the wrong
place.  Dynamic programming over the automaton of legal turns picks the cheapest mix of
merging a turn into the one before, changing its role, or inserting an empty turn.

Costs of consecutive turns combine like matrix products, so a conversation of any length is
cut into parts of ``PART_TURNS`` turn numbers: each part tells the cost from every role before
it to every role at its end, the cheapest way through all parts is found from these small
tables, and then each part is repaired and rendered by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.session import read_table, stored

PART_TURNS = 1024
ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; otherwise the state is the role of the last turn
MERGE, INSERT, RELABEL, NAME_UNKNOWN, NEVER = 1, 2, 3, 1, 10**9

# Cost of a turn of role (column) after a state (row), and what is done: keep, merge, or insert an empty turn before.
STEP = {(0, 0): (MERGE, "merge"), (0, 1): (0, "keep"), (0, 2): (INSERT, "insert"),
        (1, 1): (MERGE, "merge"), (1, 2): (0, "keep"), (2, 1): (0, "keep"), (2, 2): (MERGE, "merge"),
        (START, 0): (0, "keep"), (START, 1): (0, "keep"), (START, 2): (INSERT, "insert")}


def role_cost(given: str | None, role: int) -> int:
    """Cost of reading a delivered role as ``role``; any letter case and outer spaces are accepted."""
    given = (given or "").strip().lower()
    return 0 if given == ROLES[role] else RELABEL if given in ROLES else NAME_UNKNOWN


def cheapest(roles: list[str | None], state: int) -> list[list[tuple[int, int]]]:
    """Per turn and role: the least cost up to there from ``state``, and the state before that turn."""
    costs, table = {state: 0}, []
    for given in roles:
        row = []
        for role in range(len(ROLES)):
            ways = [(cost + STEP[before, role][0], before) for before, cost in costs.items() if (before, role) in STEP]
            least, before = min(ways, default=(NEVER, START))
            row.append((min(NEVER, least + role_cost(given, role)), before))
        costs = {role: cost for role, (cost, _) in enumerate(row) if cost < NEVER}
        table.append(row)
    return table


def repaired(roles: list[str | None], state: int, end: int) -> list[tuple[int, str]]:
    """Role and action of each turn on the cheapest way from ``state`` to a last turn of role ``end``."""
    table, out, role = cheapest(roles, state), [], end
    for row in reversed(table):
        before = row[role][1]
        out.append((role, STEP[before, role][1]))
        role = before
    return out[::-1]


def _way_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part, the least cost from every state before it to every role at its end."""
    for batch in batches:
        costs = [[cost for state in range(START + 1) for cost, _ in cheapest([t["role"] for t in turns], state)[-1]]
                 for turns in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.int64()))],
                                         names=["conv_id", "part", "costs"])


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states between the parts of each conversation on its cheapest way."""
    for batch in batches:
        rows = []
        for conv, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            best, steps = {START: 0}, []
            for part in parts:
                ways = {role: min((cost + part["costs"][state * len(ROLES) + role], state) for state, cost in best.items())
                        for role in range(len(ROLES))}
                steps.append({role: state for role, (_, state) in ways.items()})
                best = {role: cost for role, (cost, _) in ways.items() if cost < NEVER}
            end = min(best, key=lambda role: (best[role], role))
            cost = best[end]
            for k in range(len(parts) - 1, -1, -1):
                state = steps[k][end]
                rows.append((conv, parts[k]["part"], state, end, k == len(parts) - 1, cost))
                end = state
        kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["conv_id", "part", "state", "end", "last", "cost"])


def render(turns: list[dict], state: int, end: int, last: bool) -> tuple[str, dict[str, int]]:
    """Text of one part, and how many turns were kept, merged, relabelled and preceded by an empty turn."""
    out, done = [], {"keep": 0, "merge": 0, "relabel": 0, "insert": 0}
    for turn, (role, action) in zip(turns, repaired([t["role"] for t in turns], state, end)):
        text = (turn["text"] or "").replace("<|", "< |")  # a text can't end its own turn
        done[action] += 1
        done["relabel"] += role_cost(turn["role"], role) > 0
        if action == "merge":
            out.append("\n" + text)
        else:
            if state != START:
                out.append("<|end|>\n")
            if action == "insert":
                out.append("<|user|>\n<|end|>\n")
            out.append(f"<|{ROLES[role]}|>\n{text}")
        state = role
    return "".join(out) + ("<|end|>\n" if last else ""), done


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, part, turns, state, end, last, cost in zip(*(c.to_pylist() for c in batch.columns)):
            text, done = render(turns, state, end, last)
            rows.append((conv, part, text, cost, done["merge"], done["relabel"], done["insert"]))
        kinds = pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["conv_id", "part", "rendered", "cost", "merged", "relabelled", "inserted"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render conversations given as rows of conv_id, turn, role and text.

    Returns a row for each conversation and part: conv_id, part (0 unless it has over a thousand turns; the parts'
    texts in order make up the conversation), rendered, cost (of the whole repair), merged, relabelled and
    inserted turns.  Repeated rows count once; turns of the same number are ordered by role and text; a turn without
    a number comes first.  Rows without a conv_id form one conversation.  An unknown role becomes whatever is cheapest.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    part = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part")
    parts = stored(rows.distinct().groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")), "conversation-parts")
    costs = parts.mapInArrow(_way_costs, "conv_id long, part long, costs array<long>")
    ways = (costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
            .mapInArrow(_ways, "conv_id long, part long, state int, end int, last boolean, cost long"))
    same = F.col("p.conv_id").eqNullSafe(F.col("w.conv_id")) & (F.col("p.part") == F.col("w.part"))
    return (parts.alias("p").join(ways.alias("w"), same).select("p.conv_id", "p.part", "turns", "state", "end", "last", "cost")
            .mapInArrow(_rendered, "conv_id long, part long, rendered string, cost long, merged long, relabelled long, "
                                   "inserted long"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with repaired roles, rendered for training."""
    return format_conversations(read_table(spark, root, "conversations"))
