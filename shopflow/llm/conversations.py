"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. A
repair keeps, deletes or gives another role to each turn and inserts empty ones; the cheapest one is
found by parsing. The grammar is in Chomsky normal form: a nonterminal ``(p, q)`` derives turns that
lead from state p of a conversation to state q, by ``(p, q) -> (p, r) (r, q)`` or by one edit. A
cell of the parse holds, for each nonterminal over a span, the least cost and of equally cheap
repairs the first list of edits. The binary rule exists for every r, so whatever a span derives can
be split at any place: one split per span is enough, and spans double in length from single turns to
the whole conversation. Cells of short spans are remembered, as most conversations look alike.

Turns that carry no text apart from their fault and role go through the parser: a few bytes each.
Texts are joined to their edits afterwards, spread over all tasks, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopflow.session import work_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: States of a sound conversation: nothing yet, after the system's, a user's, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
         (USER, "a"): ASSISTANT}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: Spans of this many turns are cut first, and their cells remembered.
SPAN = 8

Cell = dict[tuple[int, int], tuple[int, str]]


def cheapest(cells: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    """Of each nonterminal's derivations the one of least cost, then the first in ASCII order.

    Equally cheap edits of the same turns never begin with one another (the longer one would have
    more insertions, and cost more), so the order holds whatever follows.
    """
    best: Cell = {}
    for key, value in cells:
        if key not in best or value < best[key]:
            best[key] = value
    return best


def combine(left: Cell, right: Cell) -> Cell:
    return cheapest(((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items()
                    for (s, q), (b, y) in right.items() if r == s)


def insertions() -> Cell:
    """What insertions alone derive: from each state to every state they can reach."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    step: Cell = {(p, q): (COSTS[INSERT], INSERT) for (p, role), q in STEPS.items() if role != "s"}
    for _ in range(4):
        cell = cheapest([*cell.items(), *combine(cell, step).items()])
    return cell


INSERTIONS = insertions()


def edits(turn: str) -> Cell:
    """The edits of one turn: ``D`` must go; else the role's initial, a capital if truncated."""
    found = [((p, p), (COSTS[DELETE], DELETE)) for p in range(4)]
    if turn != "D":
        extra = TRUNCATED_COST if turn.isupper() else 0
        found += [((p, q), (extra, KEEP)) for (p, role), q in STEPS.items()
                  if role == turn.lower()]
        found += [((p, q), (extra + COSTS[REROLE], REROLE)) for (p, role), q in STEPS.items()
                  if role != "s"]
    return combine(combine(INSERTIONS, cheapest(found)), INSERTIONS)


@lru_cache(maxsize=50_000)
def short_span(turns: str) -> Cell:
    if len(turns) == 1:
        return edits(turns)
    return combine(short_span(turns[:len(turns) // 2]), short_span(turns[len(turns) // 2:]))


def parse(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits."""
    cells = [short_span(turns[i:i + SPAN]) for i in range(0, len(turns), SPAN)]
    while len(cells) > 1:  # spans of twice the length, bottom up
        cells = [combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i]
                 for i in range(0, len(cells), 2)]
    whole = cells[0] if cells else INSERTIONS
    return min(whole[START, end] for end in ENDS if (START, end) in whole)


def repaired_turns(audit: str, digests: list[bytes]) -> list[tuple[bytes | None, str | None]]:
    """The turns that the edits leave: the source (None if inserted) and the new role, if any.

    An even number of turns starts with the user's, an odd one with the system's.
    """
    odd = (len(audit) - audit.count(DELETE)) % 2
    turns, source = [], iter(digests)
    for edit in audit:
        digest = None if edit == INSERT else next(source)
        if edit != DELETE:
            role = "user" if len(turns) % 2 == odd else "assistant"
            turns.append((digest, None if edit == KEEP else role))
    return turns


ROW = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
       "cost long, audit string, repaired array<struct<digest: binary, role: string>>")


def find_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse conversations given as sorted lists of turns."""
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            rows = []
            for turns in batch.column("turns").to_pylist():
                seen, symbols, faults, initials = set(), [], {"b": 0, "d": 0, "t": 0}, []
                for turn in turns:
                    fault = turn["fault"] if turn["fault"] == "b" else (
                        "d" if turn["digest"] in seen else turn["fault"])
                    seen.add(turn["digest"])
                    initials.append(turn["initial"])
                    known = turn["initial"] if turn["initial"] in ("s", "u", "a") else "x"
                    symbols.append("D" if fault in ("b", "d") else
                                   known.upper() if fault == "t" else known)
                    if fault:
                        faults[fault] += 1
                cost, audit = parse("".join(symbols))
                numbers = {t["turn"] for t in turns if t["turn"] is not None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u"))
                              for pair in zip(initials, initials[1:]))
                repaired = repaired_turns(audit, [t["digest"] for t in turns])
                rows.append((gaps, *faults.values(), illegal, cost, audit,
                             [{"digest": d, "role": r} for d, r in repaired]))
            columns = list(zip(*rows))
            kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(
                pa.struct([("digest", pa.binary()), ("role", pa.string())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                       "audit", "repaired"])


def turn_digest() -> Column:
    """Tells turns of different role or text apart."""
    return F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))


def repair(spark: SparkSession, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge and repair conversations (``conv_id, turn, role, text``).

    Returns one row per conversation (its faults, the ``cost`` of the repair and its ``audit``, one
    letter per edit) and the repaired turns (``conv_id, position, role, text``). Turns are taken in
    the order of ``turn``, nulls first, then of role and content; a null role or text counts as one
    space. A turn has one fault at most: blank, a duplicate of an earlier one, or truncated (its
    text ends without a full stop, question mark or exclamation mark). Roles with other initials
    than system, user and assistant can't stay. Turns without a ``conv_id`` belong to no
    conversation and are left out. An empty table gives no rows; other columns are not looked at.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t")
    small = turns.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), "role", turn_digest().alias("digest"),
        F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")).alias("one"))
    path = work_path(spark, "conversations")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    (small.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
     .mapInArrow(find_repairs, ROW.format(kind)).write.parquet(path))
    found = spark.read.parquet(path)

    edited = found.select("conv_id", F.posexplode("repaired").alias("position", "one")).select(
        "conv_id", "position", "one.digest", F.col("one.role").alias("new_role"))
    # Duplicates are always deleted, so role and text tell the turns of a repaired one apart.
    texts = turns.select("conv_id", turn_digest().alias("digest"), "role", "text").dropDuplicates(
        ["conv_id", "digest"])
    repaired = edited.join(texts, ["conv_id", "digest"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return found.drop("repaired"), repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines.

    A digest needs its lines in order, so a conversation streams through one task, which holds no
    more of it than a batch.
    """
    kind = repaired.schema["conv_id"].dataType
    types = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values, last, state = [], [], None, None
        for batch in batches:
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if state:
                        names.append(last)
                        values.append(state.hexdigest())
                    last, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, types), pa.array(values, pa.string())],
                                             names=["conv_id", "repaired_sha256"])
            names, values = [], []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], types), pa.array([state.hexdigest()])],
                                             names=["conv_id", "repaired_sha256"])

    return (repaired.select("conv_id", "position", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position")
            .mapInArrow(run, f"conv_id {kind.simpleString()}, repaired_sha256 string"))


def repair_report(spark: SparkSession, conversations: DataFrame,
                  conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cost, audit and digest of each conversation.

    ``conv_ids`` may list conversations of which no turn is left; they get a row of zeros.
    """
    found, repaired = repair(spark, conversations)
    ids = found.select("conv_id") if conv_ids is None else conv_ids.select("conv_id").distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(found, "conv_id", "left").join(conversation_digests(repaired), "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
                    .alias("repaired_sha256")))
