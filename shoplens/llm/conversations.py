"""Find faults in conversations and repair their structure at the least cost.

Turns are put in order within their conversation: by ``turn``, nulls first, then by role
and text. Each turn has at most one fault: ``blank`` (nothing but white space),
``duplicate`` (role and text were there before) or ``truncated`` (it does not end in
``.``, ``!`` or ``?``). :mod:`shoplens.llm.turn_edits` finds the cheapest edits.

A conversation streams through one task in order, as its repaired text must anyway. The
task keeps a few bytes for each turn, never texts. A null role or text counts as empty,
rows without a ``conv_id`` form one conversation, repeated rows are duplicates, and an
empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.llm.batches import slices
from shoplens.llm.turn_edits import CUT_OFF, NEXT, SOUND, START, SYSTEM, USELESS, cheapest_edits, symbol

WHITE_SPACE = " \t\n\v\f\r"
FAULTS = {None: SOUND, "truncated": CUT_OFF, "blank": USELESS, "duplicate": USELESS}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LEGAL = {"su", "ua", "au"}
ROLES = (None, "system", "user", "assistant")  # by the state that they lead to


def _with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, with all rows of a conversation in one partition."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return filled.repartition("conv_id").withColumn("fault", fault)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """The first of several equal turns is the one that is no duplicate."""
    repeated = F.coalesce(F.col("fault") == "duplicate", F.lit(False))
    return rows.sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text", repeated)


def _rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple]:
    for batch in slices(batches, column):
        yield from zip(*(values.to_pylist() for values in batch.columns))


def _batches(rows: Iterator[tuple], schema: StructType, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters."""
    arrow, held, characters = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        characters += 100 + sum(len(value) for value in row if isinstance(value, str))
        if characters >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)


def _plan(batches: Iterator[pa.RecordBatch], schema: StructType) -> Iterator[pa.RecordBatch]:
    def plans() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches, "role"), key=lambda row: row[0]):
            counts, symbols = dict.fromkeys(COUNTS, 0), bytearray()
            first = last = before = None
            for _, turn, role, fault in turns:
                if turn is not None:
                    first = turn if first is None else first
                    counts["gaps"] += 0 if last is None or turn == last else turn - last - 1
                    last = turn
                if fault:
                    counts[fault] += 1
                counts["illegal"] += before is not None and before + role[:1] not in LEGAL
                before = role[:1]
                symbols.append(symbol(before, FAULTS[fault]))
            counts["cost"], edits = cheapest_edits(bytes(symbols))
            yield conv_id, *counts.values(), edits

    yield from _batches(plans(), schema)


def repair_plans(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    Columns: ``conv_id``; ``gaps``, the numbers missing between its turns; ``blank``, ``duplicate`` and
    ``truncated``, its faults; ``illegal``, neighbours whose roles must not follow one another; ``cost``;
    and ``edits``, one letter each: D(elete), I(nsert an empty turn), K(eep) or R(erole).
    """
    fields = [turns.schema["conv_id"], *(StructField(name, LongType()) for name in COUNTS), StructField("edits", StringType())]
    schema = StructType(fields)
    ordered = _in_order(_with_faults(turns)).select("conv_id", "turn", "role", "fault")
    return ordered.mapInArrow(partial(_plan, schema=schema), schema)


def _apply(batches: Iterator[pa.RecordBatch], schema: StructType) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches, "text"), key=lambda row: row[0]):
            edits, at, position, state = next(rows)[1], 0, 0, START
            for _, _, role, text in rows:
                while edits[at] == "I":
                    at, position, state = at + 1, position + 1, NEXT[state]
                    yield conv_id, position, ROLES[state], ""
                edit, at = edits[at], at + 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
                    position += 1
                    yield conv_id, position, role if edit == "K" else ROLES[state], text
            for _ in edits[at:]:
                position, state = position + 1, NEXT[state]
                yield conv_id, position, ROLES[state], ""

    yield from _batches(repaired(), schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns after the edits of ``plans``, in order within each partition.

    All turns of a conversation are in one partition, so a reader of partitions sees it whole.
    """
    schema = StructType(
        [turns.schema["conv_id"], StructField("position", LongType()), StructField("role", StringType()), StructField("text", StringType())]
    )
    both = _with_faults(turns).unionByName(plans.select("conv_id", "edits"), allowMissingColumns=True)
    # The edits of a conversation come before its turns.
    ordered = _in_order(both.repartition("conv_id").withColumn("is_turn", F.col("edits").isNull()), "is_turn")
    return ordered.select("conv_id", "edits", "role", "text").mapInArrow(partial(_apply, schema=schema), schema)


def _digest(batches: Iterator[pa.RecordBatch], schema: StructType) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches, "text"), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, position, role, text in rows:
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    yield from _batches(digests(), schema)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each transcript of :func:`repaired_turns`: lines of ``role:text``."""
    schema = StructType([repaired.schema["conv_id"], StructField("sha256", StringType())])
    return repaired.mapInArrow(partial(_digest, schema=schema), schema)
