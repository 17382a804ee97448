"""Cheapest repair of damaged conversations.

A whole conversation is an optional system turn and then turns of user and
assistant in alternation, an assistant's last. Blank, repeated and truncated
turns and turns out of order are repaired by keeping, rerolling, deleting and
inserting turns at the least cost.

The repair grammar is in Chomsky normal form: a symbol stands for the way from
one place in that pattern to another, and splits into two such ways. Every span
of turns has a cell with the cheapest edits for each symbol, inserted turns
included. Since a symbol may split at any turn, spans are built in
lengths 1, 2, 4 and so on, which makes a long conversation's work grow in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

# Places in the pattern: 0 start, 1 after the system turn, 2 after a user's, 3 after an assistant's. 0 and 3 may end it.
PLACES = range(4)
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What a turn is to the grammar: the initial of its role, in capitals if truncated, or that it must go.
MUST_GO, OTHER_ROLE = "x", "o"
LONG = 64

Cell = tuple  # [from][to]: None or (cost, audit); the audit is the initials of the edits


class Repaired(NamedTuple):
    """``report``: faults, cost and edits per conversation. ``turns``: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _join(a: Cell, b: Cell) -> Cell:
    """The cell of two neighbouring spans."""

    def cheapest(p, q):
        ways = [(a[p][r][0] + b[r][q][0], a[p][r][1] + b[r][q][1]) for r in PLACES if a[p][r] and b[r][q]]
        return min(ways, default=None)

    return tuple(tuple(cheapest(p, q) for q in PLACES) for p in PLACES)


def _closure() -> Cell:
    """Inserted turns alone."""
    cell = tuple(tuple((0, "") if p == q else None for q in PLACES) for p in PLACES)
    one = tuple(tuple((0, "") if p == q else (INSERT, "I") if q in (STEPS["u"].get(p), STEPS["a"].get(p)) else None
                      for q in PLACES) for p in PLACES)
    for _ in PLACES:
        cell = _join(cell, one)
    return cell


INSERTED = _closure()


def _turn_cell(code: str) -> Cell:
    edits = {(p, p): [(DELETE, "D")] for p in PLACES}
    if code != MUST_GO:
        extra = TRUNCATED if code.isupper() else 0
        for role, cost, name in [(code.lower(), 0, "K"), ("u", REROLE, "R"), ("a", REROLE, "R")]:
            for p, q in STEPS.get(role, {}).items():
                edits.setdefault((p, q), []).append((cost + extra, name))
    cell = tuple(tuple(min(edits.get((p, q), []), default=None) for q in PLACES) for p in PLACES)
    return _join(_join(INSERTED, cell), INSERTED)


TURN_CELLS = {code: _turn_cell(code) for code in "suaoSUAO" + MUST_GO}


def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of turns with these codes; of equal cost, the audit that is least in ASCII."""
    cells = [TURN_CELLS[code] for code in codes]
    while len(cells) > 1:
        cells = [_join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(way for way in (cells[0][0][0], cells[0][0][3]) if way) if cells else (0, "")


def repaired_turns(codes: str, audit: str) -> tuple[list[int], list[str | None]]:
    """Of each turn of the repaired conversation, its place in the old one (0 if inserted) and its new role, if any."""
    places, roles, at, last = [], [], 0, ""
    for edit in audit:
        at += edit != "I"
        if edit == "D":
            continue
        last = "s" if not last and edit == "K" and codes[at - 1] in "sS" else "a" if last == "u" else "u"
        places.append(0 if edit == "I" else at)
        roles.append(None if edit == "K" else {"u": "user", "a": "assistant"}[last])
    return places, roles


def _plan(codes: str) -> tuple[int, str, list[int], list[str | None]]:
    cost, audit = cheapest_edits(codes)
    return cost, audit, *repaired_turns(codes, audit)


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest edits of each conversation, from rows sorted by conversation and place."""
    known = lru_cache(maxsize=1 << 14)(_plan)  # short conversations have few patterns

    def plans(done):
        return pd.DataFrame([(conv, *(known if len(codes) < LONG else _plan)(codes)) for conv, codes in done],
                            columns=["conv", "cost", "audit", "places", "roles"])

    conv, begun = None, []
    for batch in batches:
        if batch.empty:
            continue
        convs, codes, done = batch["conv"].to_numpy(), "".join(batch["code"]), []
        starts = np.flatnonzero(np.r_[True, convs[1:] != convs[:-1]])
        for s, e in zip(starts, np.r_[starts[1:], len(convs)]):
            if begun and convs[s] != conv:
                done.append((conv, "".join(begun)))
                begun = []
            conv = convs[s]
            begun.append(codes[s:e])
        yield plans(done)
    if begun:
        yield plans([(conv, "".join(begun))])


def _in_order(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, *columns: str) -> DataFrame:
    """``columns`` of the turns, ``said`` (a hash of role and text) and ``place``, the turn's number from 1 in its conversation."""
    said = [F.coalesce(c, F.lit("")) for c in (role_col, text_col)]
    end = F.substring(F.rtrim(said[1], F.lit(" \t\n\x0b\f\r")), -1, 1)
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), said[0].alias("role"), said[1].alias("text"),
        F.substring(said[0], 1, 1).alias("initial"), end.alias("end"), F.xxhash64(*said).alias("said"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "said")
    return rows.select("conv", "turn", "said", *columns).withColumn("place", F.row_number().over(order))


def _judged(turns: DataFrame, *cols: str) -> DataFrame:
    """Turns with their first ``fault``, whether the roles of a turn and the one before are ``illegal``, and their ``code``."""
    rows = _in_order(turns, *cols, "initial", "end")
    order = Window.partitionBy("conv").orderBy("place")
    before = F.lag("initial").over(order)
    again = F.row_number().over(Window.partitionBy("conv", "said").orderBy("place")) > 1
    fault = F.when(F.col("end") == "", "blank").when(again, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", fault).withColumn("illegal", ~F.concat(before, "initial").isin("su", "ua", "au"))
    rows = rows.withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
    code = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER_ROLE)
    code = F.when(F.col("fault") == "truncated", F.upper(code)).when(F.col("fault").isNotNull(), MUST_GO).otherwise(code)
    return rows.select("conv", "turn", "place", "fault", "illegal", "new_turn", code.alias("code"))


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repaired:
    """Faults and the cheapest repair of every conversation in ``turns``.

    A turn's fault is the first that holds: ``blank`` (white space only), ``duplicate`` (role
    and text of an earlier turn) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    Keeping a turn is free, another role costs 3, deletion 4 (blank and repeated
    turns must go) and an inserted empty turn of user or assistant 3; a truncated
    turn that stays adds 3. Of equally cheap repairs the one with the least audit is taken.

    The report has, per conversation, ``gaps`` (turn numbers missing between the first and the
    last), the number of turns with each fault, ``illegal`` (neighbours whose roles may
    not follow each other), ``cost`` and ``audit``, the initials of the edits in order.
    The repaired turns have ``position`` from 1, ``role``, ``text`` and ``edit``.

    Turns run by number, nulls first, ties by a hash of role and text. Null roles and texts
    count as empty; a turn of another role gets a new one or goes. Rows without a conversation
    are left out. An empty table gives two empty ones. Besides the edits of one
    conversation, a task holds a character for each of its turns.
    """
    cols = (conv_col, turn_col, role_col, text_col)
    judged = stored(_judged(turns, *cols), "judged-turns")
    conv = f"conv {judged.schema['conv'].dataType.simpleString()}"
    codes = judged.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "code")
    edits = stored(codes.mapInPandas(_edit, f"{conv}, cost long, audit string, places array<int>, roles array<string>"), "turn-edits")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    report = judged.groupBy("conv").agg(gaps, *faults, F.count_if("illegal").alias("illegal")).join(edits.drop("places", "roles"), "conv")

    steps = edits.select("conv", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "step")).select(
        "conv", (F.col("position") + 1).alias("position"), F.col("step.places").alias("place"), F.col("step.roles").alias("new_role"))
    old = _in_order(turns, *cols, "role", "text").select("conv", "place", "role", "text")
    edit = F.when(F.col("place") == 0, "insert").when(F.col("new_role").isNotNull(), "rerole").otherwise("keep").alias("edit")
    repaired = steps.join(old, ["conv", "place"], "left").select(
        F.col("conv").alias(conv_col), "position", F.coalesce("new_role", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col), edit)
    return Repaired(report.withColumnRenamed("conv", conv_col), repaired)
