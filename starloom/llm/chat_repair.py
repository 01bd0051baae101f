"""Repairing the turn order of conversations at the least cost, however long a conversation is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import WORD, stored

# A chunk ends after so many rows of a sorted partition, as a power of two.
CHUNK_BITS = 16
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5

# What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that must come next, and so what an inserted or renamed turn becomes.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAME = {USER: "user", ASSISTANT: "assistant"}
# Which turns may stay as they are, by the first letter of their role.
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

# Cost of what is left to do, from each of the four situations.
Costs = tuple[int, int, int, int]
# A conversation may end after nothing or an assistant turn; otherwise turns are missing.
END: Costs = (0, 2 * INSERT, INSERT, 0)


@cache
def step_back(after: Costs, role: str, fault: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a row from those after it, less a constant, and each situation's best edits.

    The edits are the row's letter, with an I for a turn inserted before it,
    and lead to the next situation. Of equally cheap edits the first in ASCII order counts.
    """
    if fault in "bd":
        return after, tuple(("D", now) for now in range(4))
    extra = CUT_OFF if fault == "t" else 0
    best = []
    for now in range(4):
        ways = [(DELETE + after[now], "D", now), (REROLE + extra + after[NEXT[now]], "R", NEXT[now])]
        if now in KEEP.get(role, {}):
            ways.append((extra + after[KEEP[role][now]], "K", KEEP[role][now]))
        best.append(min(ways))
    for _ in range(2):
        best = [min(way, (INSERT + best[NEXT[now]][0], "I" + best[NEXT[now]][1], best[NEXT[now]][2])) for now, way in enumerate(best)]
    least = min(cost for cost, *_ in best)
    return tuple(cost - least for cost, *_ in best), tuple((edits, then) for _, edits, then in best)


def rerun(roles: str, faults: str, after: Costs, last_after: Costs | None, last_before: Costs | None) -> Costs:
    """Costs before a chunk. Stops where they differ from those of the last run by a constant only."""
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        after = step_back(after, role, fault)[0]
        if last_after is not None:
            last_after = step_back(last_after, role, fault)[0]
            if after == last_after:
                return last_before
    return after


def edit_letters(roles: str, faults: str, after: Costs, starts: Sequence[int]) -> list[str]:
    """The cheapest edits of a chunk from each of the situations it may start in."""
    moves = []
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        after, own = step_back(after, role, fault)
        moves.append(own)
    moves.reverse()
    found = []
    for now in starts:
        letters = []
        for own in moves:
            edits, now = own[now]
            letters.append(edits)
        found.append("".join(letters))
    return found


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns in order of conversation and turn, numbered by ``place``; a long conversation spans several tasks.

    Where a turn number repeats, rows go by role and text.
    """
    filled = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        # Splits even a conversation whose rows are all alike.
        F.monotonically_increasing_id().alias("at"),
    )
    order = ["conv_id", "turn", "role", "text", "at"]
    placed = filled.repartitionByRange(*order).sortWithinPartitions(*order).drop("at")
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "turns")


def chunks_of(turns: DataFrame, chunk_bits: int) -> DataFrame:
    """One row per chunk of a conversation: conv_id, place, and a letter per row for its role and fault.

    Faults: b(lank), d(uplicate), t(runcated) or a dot.
    """
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    firsts = turns.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    kinds = turns.select(
        "conv_id",
        "place",
        F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o").alias("role"),
        F.when(~F.col("text").rlike(WORD), "b").when(~ending.isin(".", "!", "?"), "t").otherwise(".").alias("fault"),
    ).join(firsts, "place", "left")
    fault = F.when((F.col("fault") != "b") & F.col("is_first").isNull(), "d").otherwise(F.col("fault"))
    rows = F.sort_array(F.collect_list(F.struct("place", "role", fault.alias("fault"))))
    return (
        kinds.groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk"))
        .agg(rows.alias("rows"))
        .select(
            "conv_id",
            F.col("rows")[0]["place"].alias("place"),
            F.array_join("rows.role", "").alias("roles"),
            F.array_join("rows.fault", "").alias("faults"),
        )
    )


def settled_ends(chunks: DataFrame) -> DataFrame:
    """place and ``after``, the costs at the end, of every chunk that other chunks of its conversation follow or precede.

    All chunks first run back from the same guess, side by side. Then each runs
    again from what the chunk behind it found, until its costs differ from its
    last run by a constant only, which mostly takes a few rows. Passes go on
    while any chunk's end disagrees with its successor. A pass carries costs
    through twice as many chunks as the one before, so even conversations whose
    costs never meet take a number of passes that grows with the logarithm of
    their length.
    """
    # Chunks that are deleted as a whole leave all costs as they are.
    live = chunks.filter(F.col("faults").rlike("[.t]"))
    own = Window.partitionBy("conv_id")
    numbered = live.withColumns(
        {"nth": F.row_number().over(own.orderBy(F.desc("place"))) - 1, "several": F.count(F.lit(1)).over(own) > 1}
    ).filter("several")
    guess = F.array(*map(F.lit, END))
    unknown = F.lit(None).cast("array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, before = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                after = before if group == (row["conv_id"], row["span"]) else tuple(row["behind"])
                last = row["after"] and tuple(row["after"])
                if after != last:
                    row["before"] = rerun(row["roles"], row["faults"], after, last, row["before"] and tuple(row["before"]))
                    row["after"] = after
                group, before = (row["conv_id"], row["span"]), tuple(row["before"])
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    def one_pass(table: DataFrame, reach: int) -> DataFrame:
        spans = table.withColumn("span", F.floor(F.col("nth") / reach)).repartition("conv_id", "span")
        return stored(spans.sortWithinPartitions("conv_id", "span", "nth").mapInArrow(run, spans.schema), "costs")

    table = numbered.select("conv_id", "place", "roles", "faults", "nth", unknown.alias("after"), unknown.alias("before"))
    table, reach = one_pass(table.withColumn("behind", guess), 1), 1
    while True:
        behind = F.coalesce(F.lag("before").over(own.orderBy("nth")), guess)
        table = table.drop("span").withColumn("behind", behind)
        if table.filter("behind <> after").isEmpty():
            return table.select("place", "after")
        table, reach = one_pass(table, reach), 2 * reach


def traced(chunks: DataFrame) -> DataFrame:
    """Add ``edits`` to every chunk: its cheapest edits, from each situation if other chunks come before."""
    names = chunks.columns

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [
                edit_letters(roles, faults, tuple(after or END), range(4) if after else [START])
                for roles, faults, after in zip(*[batch[x].to_pylist() for x in ("roles", "faults", "after")], strict=True)
            ]
            columns = [*[batch[x] for x in names], pa.array(edits, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "edits"])

    ended = chunks.join(settled_ends(chunks), "place", "left").select(*names, "after")
    id_type = chunks.schema["conv_id"].dataType.simpleString()
    return ended.mapInArrow(trace, f"conv_id {id_type}, place long, roles string, faults string, edits array<string>")


class Repair:
    """Walks through one conversation in order and keeps only running figures of it."""

    def __init__(self, conv_id):
        self.conv_id, self.now, self.last_role = conv_id, START, ""
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys("bdt", 0)
        self.audit: list[str] = []
        self.edits: Iterator[str] = iter("")
        self.text, self.said = hashlib.sha256(), False

    def enter(self, roles: str, faults: str, edits: list[str]) -> None:
        """The next chunk's letters come ahead of its turns."""
        chosen = edits[self.now if len(edits) > 1 else 0]
        self.audit.append(chosen)
        self.edits = iter(chosen)
        of_rows = chosen.replace("I", "")
        self.cost += CUT_OFF * sum(fault == "t" and edit != "D" for fault, edit in zip(faults, of_rows, strict=True))
        for fault in self.faults:
            self.faults[fault] += faults.count(fault)
        pairs = self.last_role + roles
        self.illegal += len(pairs) - 1 - sum(map(pairs.count, ("su", "ua", "au")))
        self.last_role = roles[-1]

    def say(self, role: str, text: str) -> None:
        self.text.update(f"{chr(10) if self.said else ''}{role}:{text}".encode())
        self.said = True

    def insert(self) -> None:
        self.now = NEXT[self.now]
        self.say(NAME[self.now], "")

    def turn(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.last_turn:
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = number, self.turns + 1
        for edit in self.edits:
            if edit == "I":
                self.insert()
                continue
            if edit == "K":
                self.now = KEEP[role[0]][self.now]
                self.say(role, text)
            elif edit == "R":
                self.now = NEXT[self.now]
                self.say(NAME[self.now], text)
            return

    def row(self) -> tuple:
        while END[self.now]:
            self.audit.append("I")
            self.insert()
        audit = "".join(self.audit)
        cost = self.cost + DELETE * audit.count("D") + REROLE * audit.count("R") + INSERT * audit.count("I")
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit, self.text.hexdigest()


FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Find the faults of each conversation in ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    A repaired conversation is empty or has an optional system turn and then
    user and assistant turns in alternation, told by the first letters of their
    roles. Keeping a row is free, renaming its role costs 1, deleting it 2 and
    inserting an empty turn 5. Blank rows and rows that repeat role and text of
    an earlier one must go; a row that does not end in ``.``, ``!`` or ``?``
    costs 5 if it stays.

    Returns one row per conversation: gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbouring turns in no proper order), cost,
    audit (the edits K, R, D and I in order; of equally cheap ones the first in
    ASCII order) and repaired_sha256 of the repaired ``role:text`` lines.

    Long conversations are cut into chunks whose costs are found side by side.
    Only the last step goes through a conversation in order, as its hash
    demands; it reads a stream and holds no conversation's texts. A null role
    or text counts as one space, a null turn comes first and leaves no gap, and
    rows without conv_id are one conversation. Ids that only ``conversations``
    (conv_id) holds have zeros and an empty repair. Other columns are not read.
    An empty table gives an empty result.
    """
    laid = ordered_turns(turns)
    chunks = traced(stored(chunks_of(laid, chunk_bits), "chunks"))
    both = laid.withColumn("is_row", F.lit(True)).unionByName(chunks.withColumn("is_row", F.lit(False)), allowMissingColumns=True)
    order = ["conv_id", "place", "is_row"]
    streamed = both.repartition("conv_id").sortWithinPartitions(*order)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, result = None, None
        for batch in batches:
            result, done = result_schema(batch.schema.field("conv_id").type), []
            names = ["conv_id", "is_row", "turn", "role", "text", "roles", "faults", "edits"]
            for conv_id, is_row, *row in zip(*[batch[x].to_pylist() for x in names], strict=True):
                if repair is None or conv_id != repair.conv_id:
                    if repair is not None:
                        done.append(repair.row())
                    repair = Repair(conv_id)
                if is_row:
                    repair.turn(*row[:3])
                else:
                    repair.enter(*row[3:])
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, row, strict=True)) for row in done], result)
        if repair is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, repair.row(), strict=True))], result)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, " + ", ".join(f"{x} long" for x in FIGURES) + ", audit string, repaired_sha256 string"
    repaired = streamed.mapInArrow(walk, schema)
    if conversations is None:
        return repaired
    every = conversations.select(F.col("conv_id").alias("every_id")).distinct()
    return every.join(repaired, F.col("every_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every_id").alias("conv_id"),
        *[F.coalesce(x, F.lit(0)).alias(x) for x in FIGURES],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def result_schema(id_type: pa.DataType) -> pa.Schema:
    figures = [(name, pa.int64()) for name in FIGURES]
    return pa.schema([("conv_id", id_type), *figures, ("audit", pa.string()), ("repaired_sha256", pa.string())])
