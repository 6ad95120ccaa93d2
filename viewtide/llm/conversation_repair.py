"""Repair chat conversations whose turns are lost, empty, repeated, cut off or misattributed.

Turns are sorted over the whole cluster and cut into pieces of bounded size, so
a conversation of any length is worked on by many tasks.  Most conversations are
one piece and repaired on the spot.  Of the others, tasks first exchange which
turns were seen in an earlier piece, then the costs of a piece between all
states before and after it (sixteen numbers), and last the edited lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.edit_paths import END_COST, END_EDITS, INITIALS, EditPaths, choose_states, edited
from viewtide.session import materialize

#: Turns of a conversation that are worked on together.
PIECE_TURNS = 4096
#: Turns handed on together between Spark and Python.
BATCH_TURNS = 10_000
LEGAL = {b"su", b"ua", b"au"}
FAULTS = ("blank", "duplicate", "truncated")
TURN = "struct<turn:long,role:binary,text:binary>"
LINES = (
    "first_role binary, last_role binary, first_turn long, last_turn long, turns long, "
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, lines binary"
)


def _batches(rows: Iterable[dict[str, Any]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + len(row.get("rows", ()))
        if size >= BATCH_TURNS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def conversation_pieces(turns: DataFrame, piece_turns: int) -> DataFrame:
    """(conv_id, part, whole, rows): up to ``piece_turns`` turns in order; ``part`` counts pieces in order.

    ``whole`` pieces hold a conversation that surely has no other piece.
    """
    kind = dict(turns.dtypes)["conv_id"]
    ddl = f"conv_id {kind}, part long, whole boolean, rows array<{TURN}>"
    schema = _arrow(ddl)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns_of() -> Iterator[tuple[Any, dict[str, Any]]]:
            for batch in batches:
                yield from zip(batch.column("conv_id").to_pylist(), batch.column("row").to_pylist(), strict=True)

        def pieces() -> Iterator[dict[str, Any]]:
            part, waiting = TaskContext.get().partitionId() << 32, None
            for n, (conv_id, rows) in enumerate(groupby(turns_of(), key=lambda t: t[0])):
                held, cuts = [], 0
                for _, row in rows:
                    if len(held) == piece_turns:
                        if waiting:
                            yield waiting
                        waiting = {"conv_id": conv_id, "part": part, "whole": False, "rows": held}
                        held, cuts, part = [], cuts + 1, part + 1
                    held.append(row)
                if waiting:
                    yield waiting
                # The first and the last conversation of a partition may go on in another one.
                waiting = {"conv_id": conv_id, "part": part, "whole": n > 0 and not cuts, "rows": held}
                part += 1
            if waiting:
                yield waiting | {"whole": False}

        yield from _batches(pieces(), schema)

    row = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c) for c in ("role", "text")))
    # Equal turns are spread by where they were read; their order doesn't matter.
    order = ["conv_id", "row.turn", "row.role", "head", "code"]
    rows = turns.select(
        "conv_id", row.alias("row"), F.left(F.col("text").cast("string"), F.lit(32)).alias("head"),
        F.xxhash64("text").alias("code"), F.monotonically_increasing_id().alias("spread"))
    return rows.repartitionByRange(*order, "spread").sortWithinPartitions(*order).select("conv_id", "row").mapInArrow(cut, ddl)


def _seen_before(pieces: DataFrame) -> DataFrame:
    """(part, seen): places of turns whose role and text an earlier piece of the conversation has."""
    said = F.transform("rows", lambda r: F.sha2(F.concat(F.sha2(r["role"], 256).cast("binary"), r["text"]), 256))
    firsts = pieces.select("conv_id", "part", F.posexplode(said).alias("place", "said")).groupBy(
        "conv_id", "said", "part").agg(F.min("place").alias("place"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("part"))
    return firsts.withColumn("nth", nth).where("nth > 1").groupBy("part").agg(F.collect_list("place").alias("seen"))


class _Turns:
    """The turns of some pieces, with their faults, and the cheapest edits of each."""

    def __init__(self, pieces: list[dict[str, Any]]) -> None:
        self.pieces = pieces
        self.faults, initials = [], []
        for piece in pieces:
            again, seen, faults = set(piece.get("seen") or ()), set(), []
            for place, row in enumerate(piece["rows"]):
                said, text = (row["role"], row["text"]), row["text"].rstrip()
                faults.append(0 if not text else 1 if place in again or said in seen else 2 if text[-1:] not in b".!?" else 3)
                seen.add(said)
                initials.append(INITIALS.get(row["role"][:1], 3))
            self.faults.append(faults)
        faults = np.array([f for piece in self.faults for f in piece], np.int64)
        self.paths = EditPaths(np.array(initials, np.int64), faults < 2, faults == 2, np.array([len(p["rows"]) for p in pieces], np.int64))

    def lines(self, piece: int, before: int, after: int) -> dict[str, Any]:
        """The edited lines of a piece that leads from one state to another, with its counts."""
        rows = self.pieces[piece]["rows"]
        letters = self.paths.letters(piece, before, after)
        roles, places = [r["role"] for r in rows], [r["turn"] for r in rows if r["turn"] is not None]
        lines = edited(roles, [r["text"] for r in rows], letters, before)
        return {
            "conv_id": self.pieces[piece]["conv_id"], "part": self.pieces[piece]["part"], "audit": letters,
            "first_role": roles[0][:1], "last_role": roles[-1][:1],
            "first_turn": places[0] if places else None, "last_turn": places[-1] if places else None, "turns": len(set(places)),
            **{name: self.faults[piece].count(code) for code, name in enumerate(FAULTS)},
            "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:], strict=False)),
            "cost": int(self.paths.cost[piece, before, after]), "lines": b"\n".join(lines) if lines else None,
        }


def _joined(pieces: Iterable[dict[str, Any]], keep_text: bool) -> Iterator[dict[str, Any]]:
    """One row per conversation from its pieces in order; the text passes through."""
    for conv_id, parts in groupby(pieces, key=lambda p: p["conv_id"]):
        total, audit, digest, texts, last = dict.fromkeys((*FAULTS, "illegal", "cost"), 0), [], hashlib.sha256(), [], None
        turns, first, lines = 0, None, 0
        for piece in parts:
            for name in total:
                total[name] += piece[name]
            if last:
                total["illegal"] += last["last_role"] + piece["first_role"] not in LEGAL
            turns += piece["turns"] - (last is not None and piece["first_turn"] is not None and last["last_turn"] == piece["first_turn"])
            first = piece["first_turn"] if first is None else first
            audit.append(piece["audit"])
            if piece["lines"] is not None:
                for text in ((b"\n", piece["lines"]) if lines else (piece["lines"],)):
                    digest.update(text)
                    if keep_text:
                        texts.append(text)
                lines += 1
            last = piece
        gaps = last["last_turn"] - first + 1 - turns if first is not None else 0
        yield {"conv_id": conv_id, "gaps": gaps, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(),
               "repaired": b"".join(texts) if keep_text else None}


def _ended(piece: dict[str, Any], state: int) -> dict[str, Any]:
    """The last piece of a conversation with the turns put in at its end."""
    edits = END_EDITS[state]
    added = edited([], [], edits, state)
    lines = b"\n".join(([] if piece["lines"] is None else [piece["lines"]]) + added) if added else piece["lines"]
    return piece | {"audit": piece["audit"] + edits, "lines": lines, "cost": piece["cost"] + int(END_COST[state])}


def repair_conversations(turns: DataFrame, keep_text: bool = True, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest repair.

    The columns: ``gaps`` (turn numbers missing in between), the turns that are
    ``blank``, else ``duplicate`` (role and text came before), else ``truncated``
    (no full stop, exclamation or question mark at the end), ``illegal`` (neighbours whose roles don't follow each
    other), ``cost`` and ``audit`` of the repair, one letter per edit: Keep,
    Rerole, Delete or Insert a turn without text.  ``repaired`` has the lines
    ``role:text`` that remain (null unless ``keep_text``), ``repaired_sha256``
    their digest.

    Turns are taken by turn number, null first, then role and text.  Null roles
    and texts count as empty, a null conv_id as one conversation; no rows give
    no rows.  A digest needs a conversation's text in order, so the last step
    streams it through one task, which keeps it only if ``keep_text`` is set.
    """
    kind = dict(turns.dtypes)["conv_id"]
    pieces = materialize(conversation_pieces(turns, piece_turns), "conversation-pieces")
    result = (f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string, repaired binary")
    result_schema, lines_ddl = _arrow(result), f"conv_id {kind}, part long, {LINES}"
    lines_schema = _arrow(lines_ddl)

    def on_the_spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict[str, Any]]:
            for batch in batches:
                found = _Turns(batch.to_pylist())
                for i in range(len(found.pieces)):
                    states = choose_states(found.paths.cost[i:i + 1], found.paths.order[i:i + 1])
                    yield _ended(found.lines(i, *states), states[-1])

        yield from _batches(_joined(rows(), keep_text), result_schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = _Turns(batch.to_pylist()).paths
            yield pa.record_batch(
                [batch.column("conv_id"), batch.column("part"), *(pa.array(x.reshape(-1, 16).tolist(), pa.list_(pa.int64())) for x in (paths.cost, paths.order))],
                ["conv_id", "part", "costs", "ranks"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        states = choose_states(*(np.stack(group[c].to_list()).reshape(-1, 4, 4) for c in ("costs", "ranks")))
        last = np.arange(len(group)) == len(group) - 1
        return pd.DataFrame({"part": group["part"], "before": states[:-1], "after": states[1:], "last": last})

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict[str, Any]]:
            for batch in batches:
                found = _Turns(batch.to_pylist())
                for i, piece in enumerate(found.pieces):
                    lines = found.lines(i, piece["before"], piece["after"])
                    yield _ended(lines, piece["after"]) if piece["last"] else lines

        yield from _batches(rows(), lines_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_joined((row for batch in batches for row in batch.to_pylist()), keep_text), result_schema)

    parts = pieces.where("not whole")
    parts = parts.join(_seen_before(parts), "part", "left")
    summaries = parts.select("conv_id", "part", "rows", "seen").mapInArrow(
        summarise, f"conv_id {kind}, part long, costs array<long>, ranks array<long>")
    plan = summaries.groupBy("conv_id").applyInPandas(choose, "part long, before int, after int, last boolean")
    lines = parts.join(plan, "part").select("conv_id", "part", "rows", "seen", "before", "after", "last").mapInArrow(edit, lines_ddl)
    long = lines.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(join, result)
    short = pieces.where("whole").mapInArrow(on_the_spot, result)
    return short.unionByName(long).withColumn("repaired", F.col("repaired").cast("string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repairs of ``turns``, with a row of zeros for each of ``conversations`` (conv_id) that has none."""
    repairs = repair_conversations(turns, keep_text=False).drop("repaired")
    empty = {name: 0 for name in ("gaps", *FAULTS, "illegal", "cost")} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = conversations.select(F.col("conv_id").alias("id")).distinct().join(repairs, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return found.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(v)).alias(c) for c, v in empty.items()))
