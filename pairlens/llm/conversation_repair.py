"""Repairing conversations whose rows were lost, cut, repeated or given the wrong role.

A sound conversation is an optional system row followed by turns of user and
assistant; an empty one is sound too. Edits make it so: every row is kept (K),
given the role of user or assistant (R), or deleted (D), and empty rows can be
inserted (I). The cheapest edits are taken; of equally cheap ones, those whose
letters come first in the alphabet.

Both rules are one number. Its high digits hold the cost; below them every row has
a slot of fixed width for its letters, padded with zeros at the end. A shortest path
over the roles a conversation can stand at, with ordinary integers as weights, then
decides everything. Numbers stay short in conversations of any length: after every
``BLOCK`` rows the letters so far are set aside and one digit keeps their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from pairlens.llm.storage import stored

LETTERS = "DIKR"
BLOCK = 128
SLOT_DIGITS = 3  # two insertions and the edit of the row; more insertions would only go round in a circle
SLOT = 3 * SLOT_DIGITS  # bits: a letter is an octal digit from 1 to 4
COST = SLOT * (BLOCK + 1)

# The last row that stands, by the initial of its role; each may be followed by these.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWERS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED, END = "blank", "duplicate", "truncated", "end"
VISIBLE = r"[^\x20\x09-\x0D]"
# Rows handed back to Spark at once, and characters of text after which fewer are.
BATCH_ROWS, BATCH_CHARS = 5000, 4_000_000


@dataclass(frozen=True)
class Costs:
    """What an edit costs; ``truncated`` is added for a truncated row that stays."""
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _next_role(last: str) -> str:
    """The role that a row of free choice takes after ``last``."""
    return ASSISTANT if last == USER else USER


@cache
def _moves(initial: str, fault: str | None, costs: Costs) -> list[tuple[str, str, int]]:
    """(last row before, last row after, weight) of the cheapest edits at a row, its slot standing at the lowest digits."""
    found: dict[tuple[str, str], int] = {}
    for start in FOLLOWERS:
        last = start
        for inserted in range(SLOT_DIGITS):
            if fault == END:
                options = [(END, "", 0)] if last in COMPLETE else []
            else:
                options = [(last, "D", costs.delete)]
                if fault not in (BLANK, DUPLICATE):
                    stays = costs.truncated if fault == TRUNCATED else 0
                    options.append((_next_role(last), "R", costs.rerole + stays))
                    if initial in FOLLOWERS[last]:
                        options.append((initial, "K", stays))
            for end, letter, cost in options:
                digits = "".join(str(LETTERS.index(x) + 1) for x in "I" * inserted + letter).ljust(SLOT_DIGITS, "0")
                weight = (inserted * costs.insert + cost << COST) + int(digits, 8)
                found[start, end] = min(weight, found.get((start, end), weight))
            last = _next_role(last)
    return [(start, end, weight) for (start, end), weight in found.items()]


def cheapest_edits(rows: Iterable[tuple[str, str | None]], costs: Costs = Costs()) -> tuple[int, str]:
    """(cost, letters) of the cheapest repair of rows given as (initial of the role, fault or None)."""
    best, told = {NOTHING: 0}, []
    letters_of = (1 << COST) - 1
    for block in batched(chain(rows, [("", END)]), BLOCK):
        for place, (initial, fault) in enumerate(block):
            shift, reached = SLOT * (BLOCK - 1 - place), {}
            for start, end, weight in _moves(initial, fault, costs):
                if start in best:
                    total = best[start] + (weight >> COST << COST) + ((weight & letters_of) << shift)
                    if end not in reached or total < reached[end]:
                        reached[end] = total
            best = reached
        # The letters of a path, the order of its start among them, are replaced by their own order.
        told.append(sorted(total & letters_of for total in best.values()))
        best = {end: (total >> COST << COST) + (told[-1].index(total & letters_of) << SLOT * BLOCK) for end, total in best.items()}
    weight, parts = best[END], []
    order = (weight & letters_of) >> SLOT * BLOCK
    for block in reversed(told):
        order, letters = divmod(block[order], 1 << SLOT * BLOCK)
        parts.append(format(letters, "o").zfill(SLOT_DIGITS * BLOCK).replace("0", ""))
    return weight >> COST, "".join(reversed(parts)).translate(str.maketrans("1234", LETTERS))


def _narrow(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, turn, role, text, digest) with nulls of role and text as one space."""
    def words(name: str) -> Column:
        return F.coalesce(conversations[name].cast("string"), F.lit(" "))

    return conversations.select(conversations[conv_id].alias("conv_id"), conversations[turn].cast("bigint").alias("turn"),
                                words(role).alias("role"), words(text).alias("text"), F.md5(words(text)).alias("digest"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Sorted rows by conversation, read one after the other."""
    rows = (row for batch in batches for i in range(0, batch.num_rows, 1000) for row in batch.slice(i, 1000).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _audit(rows: Iterator[dict], costs: Costs) -> dict:
    """Faults and cheapest edits of one conversation, whose rows are read once."""
    seen = {"gaps": 0, BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0}
    first_turn = last_turn = None
    last_initial = None

    def faults() -> Iterator[tuple[str, str | None]]:
        nonlocal first_turn, last_turn, last_initial
        turns = 0
        for row in rows:
            if row["turn"] is not None:
                first_turn = row["turn"] if first_turn is None else first_turn
                turns += row["turn"] != last_turn
                last_turn = row["turn"]
                seen["gaps"] = last_turn - first_turn + 1 - turns
            if last_initial is not None:
                seen["illegal"] += last_initial + row["initial"] not in ("su", "ua", "au")
            last_initial = row["initial"]
            if row["fault"]:
                seen[row["fault"]] += 1
            yield row["initial"], row["fault"]

    cost, audit = cheapest_edits(faults(), costs)
    return seen | {"cost": cost, "audit": audit}


def audits(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    A conversation's rows stand by turn, nulls first; rows of one turn by role, then
    by a digest of their text. ``gaps`` counts turns missing between the first and the
    last. Each row's first fault counts: blank (nothing visible), duplicate (role and
    text seen earlier), truncated (the last visible character ends no sentence).
    ``illegal`` counts neighbours whose roles may not follow each other. ``audit`` has
    the letters of the cheapest edits, for which blank and duplicate rows must go.
    Null roles and texts count as one space, and a null id is a conversation like others.

    Texts stay where they are. The rest of a conversation passes through one task row
    by row, which holds one letter per row.
    """
    rows = _narrow(conversations, conv_id, turn, role, text)
    fault = (F.when(~F.col("text").rlike(VISIBLE), BLANK)
             .when(~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    short = rows.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    # One shuffle by conversation serves the search for equal rows and the order of rows.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marked = short.repartition("conv_id").withColumn("fault", F.when(earlier & ~F.col("fault").eqNullSafe(BLANK), DUPLICATE).otherwise(F.col("fault")))
    in_order = marked.sortWithinPartitions("conv_id", "turn", "role", "digest", F.col("fault") == DUPLICATE)
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = _schema(rows, ", ".join(f"{c} bigint" for c in counts) + ", audit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"conv_id": name} | _audit(group, costs) for name, group in _groups(batches))
        yield from _record_batches(found, schema, "audit")

    return in_order.select("conv_id", "turn", "initial", "fault").mapInArrow(run, schema)


def _schema(rows: DataFrame, others: str) -> T.StructType:
    return T.StructType([rows.schema["conv_id"], *T._parse_datatype_string(others).fields])


def _record_batches(rows: Iterator[dict], schema: T.StructType, text: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches that end when their texts grow long."""
    arrow, held, chars = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text])
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=arrow)


def repair(conversations: DataFrame, found: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired rows (conv_id, turn, role, text, edit), every conversation together and in order.

    ``found`` is what ``audits`` returns for the same table. An inserted row has no turn and
    an empty text. A conversation whose rows are all deleted has none here. Rows are read
    and passed on one by one, so the length of a conversation does not matter.
    """
    rows = _narrow(conversations, conv_id, turn, role, text)
    plans = found.select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role")),
                         F.col("audit").alias("text"), F.lit(None).cast("string").alias("digest"), F.lit(0).alias("kind"))
    together = plans.unionByName(rows.withColumn("kind", F.lit(1))).repartition("conv_id")
    in_order = together.sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").select("conv_id", "kind", "turn", "role", "text")
    schema = _schema(rows, "turn bigint, role string, text string, edit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _record_batches((row for _, group in _groups(batches) for row in _edited(group)), schema, "text")

    return in_order.mapInArrow(run, schema)


def _edited(rows: Iterator[dict]) -> Iterator[dict]:
    """The rows of one conversation after the edits that its first row, the audit, lists."""
    last = NOTHING
    audit = next(rows)
    for letter in audit["text"]:
        row = {"conv_id": audit["conv_id"], "turn": None, "text": ""} if letter == "I" else next(rows)
        if letter == "D":
            continue
        last = row["role"][:1] if letter == "K" else _next_role(last)
        yield row | {"role": row["role"] if letter == "K" else ROLES[last], "edit": letter}


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of ``role:text``, joined by line breaks, of rows that stand as ``repair`` returns them."""
    schema = _schema(repaired, "repaired_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(rows: Iterator[dict]) -> str:
            state, between = hashlib.sha256(), ""
            for row in rows:
                state.update(f"{between}{row['role']}:{row['text']}".encode("utf-8", "surrogatepass"))
                between = "\n"
            return state.hexdigest()

        found = ({"conv_id": name, "repaired_sha256": digest(group)} for name, group in _groups(batches))
        yield from _record_batches(found, schema, "repaired_sha256")

    return repaired.mapInArrow(run, schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What ``audits`` finds in every conversation, with the digest of its repaired rows."""
    found = stored(audits(conversations), "audits")
    nothing = F.sha2(F.lit(""), 256)
    whole = digests(repair(conversations, found)).select(F.struct("conv_id").alias("id"), "repaired_sha256")
    joined = found.join(whole, F.struct(found["conv_id"]) == F.col("id"), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
