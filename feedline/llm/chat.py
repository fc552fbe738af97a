"""Format conversations for training, repairing their roles at the least cost.

A legal conversation may open with one system turn, goes on with a user turn, and then
alternates between assistant and user.  Where the given roles break this, dynamic programming
over the automaton of legal turns chooses the cheapest repair: merge a turn into the one before,
relabel it, or put an empty turn before it.

The cost of a run of turns is a small matrix (from each role before it to each role after it), and
such matrices multiply, so a conversation of any length is worked on in parts: first each
part's matrix, then the roles at its borders, then its turns.

Turns are ordered by turn, role and text, null first.  Repeated rows of a conversation count
once.  A null or unknown role must be relabelled, a null text is empty, rows with a null
conversation id form one conversation, and an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.sources.landed import read_table

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 2.0, 3.0, 5.0
PART_TURNS = 1024
RENDERED = T.StructType(
    [T.StructField(name, T.IntegerType()) for name in ("merged", "relabelled", "inserted")]
    + [T.StructField("cost", T.DoubleType()), T.StructField("text", T.StringType())]
)


def turn_step(before: int, role: int, given: int) -> tuple[float, str, int]:
    """Cheapest way to give a turn ``role`` after a turn of role ``before``: its cost, the kind
    of step, and the role of an inserted empty turn (0: none)."""
    relabel = RELABEL * (role != given)
    if role in NEXT[before]:
        return relabel, "next", 0
    if role == before:
        return relabel + MERGE, "merge", 0
    between = [r for r in NEXT[before] if role in NEXT[r]]
    return (relabel + INSERT, "insert", between[0]) if between else (np.inf, "", 0)


#: For each given role (0: unknown): the cost from each role before to each role after.
STEP_COSTS = np.array(
    [[[turn_step(b, r, g)[0] if r else np.inf for r in range(4)] for b in range(4)] for g in range(4)]
)


def part_costs(roles: np.ndarray) -> np.ndarray:
    """Least cost from each role before a run of turns to each role after it."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for given in roles:
        total = (total[:, :, None] + STEP_COSTS[given][None]).min(axis=1)
    return total


def best_path(steps: list[np.ndarray], before: int, after: int | None = None) -> list[int]:
    """Roles after each of the steps on the cheapest way from ``before`` (to ``after``)."""
    cost = np.full(4, np.inf)
    cost[before] = 0
    came = []
    for step in steps:
        ways = cost[:, None] + step
        came.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    at = int(cost.argmin()) if after is None else after
    path = []
    for origin in reversed(came):
        path.append(at)
        at = int(origin[at])
    return path[::-1]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def costs_of_part(roles: pd.Series) -> pd.Series:
    return roles.map(lambda given: part_costs(np.asarray(given, int)).ravel())


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def roles_at_borders(costs: pd.Series) -> pd.Series:
    """The role after each part of a conversation, from its parts' cost matrices in order."""
    return costs.map(lambda parts: best_path([np.asarray(p, float).reshape(4, 4) for p in parts], START))


@F.pandas_udf(RENDERED)
def render_part(roles: pd.Series, texts: pd.Series, before: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Repair and render one part of each conversation; parts joined in order give the whole."""
    out = []
    for given, said, role, end, is_last in zip(roles, texts, before, after, last, strict=True):
        counts = {"merge": 0, "insert": 0, "next": 0}
        relabelled, total, pieces = 0, 0.0, []
        for got, text, new in zip(given, said, best_path([STEP_COSTS[g] for g in given], role, end), strict=True):
            cost, kind, empty = turn_step(role, new, got)
            counts[kind] += 1
            relabelled += new != got
            total += cost
            close = "" if role == START else "<|end|>\n"
            if kind == "merge":
                pieces.append("\n")
            else:
                if empty:
                    pieces.append(f"{close}<|{ROLES[empty - 1]}|>\n")
                    close = "<|end|>\n"
                pieces.append(f"{close}<|{ROLES[new - 1]}|>\n")
            pieces.append(text)
            role = new
        pieces.append("<|end|>\n" if is_last else "")
        out.append((counts["merge"], relabelled, counts["insert"], total, "".join(pieces)))
    return pd.DataFrame(out, columns=["merged", "relabelled", "inserted", "cost", "text"])


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair and render ``conv_id, turn, role, text``.

    Returns ``conv_id, part, turns, merged, relabelled, inserted, cost, text``: one row per
    conversation, or per ``part_turns`` turn numbers of a longer one, whose texts joined by part
    are the conversation.  Marks like ``<|user|>`` inside a text are broken by a space."""
    code = F.coalesce(*[F.when(F.lower(F.trim("role")) == name, i + 1) for i, name in enumerate(ROLES)], F.lit(0))
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 40))).alias("part"),
        F.struct(
            "turn",
            code.alias("role"),
            F.xxhash64("text").alias("text_hash"),
            F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
        ).alias("said"),
    )
    narrow = rows.select("conv", "part", F.struct("said.turn", "said.role", "said.text_hash").alias("said"))
    in_order = F.sort_array(F.collect_set("said"))
    parts = narrow.groupBy("conv", "part").agg(in_order.alias("said"))
    costs = parts.select("conv", F.struct("part", costs_of_part(F.col("said.role")).alias("costs")).alias("p"))
    borders = (
        costs.groupBy("conv")
        .agg(F.sort_array(F.collect_list("p")).alias("p"))
        .withColumn("after", roles_at_borders(F.col("p.costs")))
        .withColumn("before", F.concat(F.array(F.lit(START)), "after"))
        .select("conv", F.size("p").alias("n"), F.posexplode(F.arrays_zip(F.col("p.part").alias("part"), "after", "before")))
        .where("pos < n")
        .select("conv", "col.*", (F.col("pos") == F.col("n") - 1).alias("last"))
    )
    whole = rows.groupBy("conv", "part").agg(in_order.alias("said")).alias("w")
    same = F.col("w.conv").eqNullSafe(F.col("b.conv")) & (F.col("w.part") == F.col("b.part"))
    made = render_part(F.col("said.role"), F.col("said.text"), F.col("before"), F.col("after"), F.col("last"))
    return (
        whole.join(borders.alias("b"), same)
        .select(F.col("w.conv").alias("conv_id"), "w.part", F.size("said").alias("turns"), made.alias("made"))
        .select("conv_id", "part", "turns", "made.*")
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``conversations``, repaired and rendered."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
