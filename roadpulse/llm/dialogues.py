"""Repair of conversation structure with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Rows are kept (cost 0), given another role (3) or
deleted (4), and turns without text may be inserted (3).  Blank rows and rows that
repeat an earlier role and text have to go; a row that is kept although its text
breaks off costs 3 more.  Of equally cheap edits the ones whose initials (D, I, K,
R) come first in ASCII order win.

Each row becomes one letter for its role and fault, so a conversation is a short
string.  Re-Pair replaces the commonest pairs of letters in all conversations by
new letters.  For every letter a min-plus matrix holds the cheapest edits between
any two states of the pattern; that of a pair is the product of its parts, worked
out once and shared by all conversations.

Rows are ordered by turn (nulls first), then role and text.  Sorting by ranges
spreads a long conversation over many tasks; only its letters, one for each row as
in the audit, come together.  Null roles and texts count as one space.  A role
other than system, user and assistant can't be kept.
"""

from __future__ import annotations

import hashlib
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import saved

BLANKS = " \t\n\x0b\x0c\r"
# Letters of a row by its fault, for the roles system, user, assistant and any other.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "0123", "4567"
LETTERS = SOUND + TRUNCATED + BLANK + DUPLICATE
RULES = 64
RULE_LETTERS = 0x4E00  # letters of pairs start here

# ------------------------------------------------------------------ cheapest edits

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
INSERTS = {(START, USER): (3, "I"), (START, ASSISTANT): (6, "II"), (SYSTEM, USER): (3, "I"), (SYSTEM, ASSISTANT): (6, "II"),
           (USER, ASSISTANT): (3, "I"), (ASSISTANT, USER): (3, "I"), **{(k, k): (0, "") for k in range(4)}}
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}


def then(a: dict, b: dict) -> dict:
    """Min-plus product of two matrices {(from, to): (cost, initials)}."""
    cells: dict = {}
    for ((i, k), (x, left)), ((m, j), (y, right)) in product(a.items(), b.items()):
        if k == m:
            edit = (x + y, left + right)
            cells[i, j] = min(cells.get((i, j), edit), edit)
    return cells


def row_matrix(letter: str) -> dict:
    """Edits of one row, with what may be inserted before it."""
    edits = {(k, k): (4, "D") for k in range(4)}
    if letter in SOUND + TRUNCATED:
        extra = 3 * (letter in TRUNCATED)
        moves = [(NEXT["u"], 3, "R"), (NEXT["a"], 3, "R"), (NEXT[letter.lower()], 0, "K")]
        for steps, cost, initial in moves:
            for move in steps.items():
                edits[move] = min(edits.get(move, (99, "")), (cost + extra, initial))
    return then(INSERTS, edits)


def matrices(rules: list[str]) -> dict[str, dict]:
    """The matrix of every letter, those of pairs from their parts upwards."""
    found = {letter: row_matrix(letter) for letter in LETTERS}
    for k, pair in enumerate(rules):
        found[chr(RULE_LETTERS + k)] = then(found[pair[0]], found[pair[1]])
    return found


def packed(letters, rules: list[str], replace):
    for k, pair in enumerate(rules):
        letters = replace(letters, pair, chr(RULE_LETTERS + k))
    return letters


def initials(rope: tuple | None, until: tuple | None = None) -> str:
    parts = []
    while rope is not until:
        parts.append(rope[1])
        rope = rope[0]
    return "".join(reversed(parts))


def comes_first(a: tuple, b: tuple) -> bool:
    """Compare two ropes of equally many parts from where they part ways."""
    x, y = a, b
    while x is not y:
        x, y = x[0], y[0]
    return initials(a, x) < initials(b, x)


def cheapest(letters: str, known: dict[str, dict]) -> tuple[int, str]:
    """Cost and initials of the best edits for a packed conversation."""
    best = {START: (0, None)}
    for matrix in [*map(known.__getitem__, letters), INSERTS]:
        after: dict = {}
        for (i, j), (cost, part) in matrix.items():
            if i in best:
                edit = (best[i][0] + cost, (best[i][1], part))
                if j not in after or edit[0] < after[j][0] or edit[0] == after[j][0] and comes_first(edit[1], after[j][1]):
                    after[j] = edit
        best = after
    ends = sorted((best[k][0], initials(best[k][1])) for k in (START, ASSISTANT) if k in best)
    return ends[0]


def steps(letters: str, audit: str, sizes: list[int]) -> list[str]:
    """The edits of each piece of a conversation.

    K and D stand for themselves, U and A give a row that role, and u and a insert a
    turn.  Inserted turns go with the row after them, or with the last piece.
    """
    out, row, role, left = [[]], 0, "u", iter(sizes)
    end = next(left)
    for edit in audit:
        if edit != "I" and row == end:
            tail = len(out[-1])
            while tail and out[-1][tail - 1] in "ua":
                tail -= 1
            out.append(out[-1][tail:])
            del out[-2][tail:]
            end += next(left)
        out[-1].append({"R": role.upper(), "I": role}.get(edit, edit))
        if edit != "I":
            row += 1
        if edit != "D" and not (edit == "K" and letters[row - 1] in "sS"):
            role = "a" if role == "u" else "u"
    return ["".join(part) for part in out]


# ------------------------------------------------------------------ on Spark

def learned_pairs(pieces: DataFrame, most: int = RULES) -> list[str]:
    """Re-Pair rules for the ``letters`` of all pieces, commonest pairs first.

    Pairs without a letter in common don't change each other's counts, so each
    pass over the strings takes several.
    """
    strings = saved(pieces.groupBy("letters").count(), "dialogue-letters")
    rules: list[str] = []
    while len(rules) < most:
        now = packed(F.col("letters"), rules, lambda c, pair, new: F.replace(c, F.lit(pair), F.lit(new)))
        pairs = (strings.select(F.explode(F.regexp_extract_all(now, F.lit("(?=(..))"), F.lit(1))).alias("pair"), "count")
                 .groupBy("pair").agg(F.sum("count").alias("n")).where("n > 1").collect())
        used: set[str] = set()
        for r in sorted(pairs, key=lambda r: (-r.n, r.pair)):
            if not used & set(r.pair) and len(rules) < most:
                rules.append(r.pair)
                used |= set(r.pair)
        if not used:
            break
    return rules


def copies_counted(batches):
    """Rows with the number of their copies in the batch, so that many copies travel as one row."""
    for batch in batches:
        names = batch.schema.names
        yield from pa.Table.from_batches([batch]).group_by(names).aggregate([([], "count_all")]).select(
            [*names, "count_all"]).rename_columns([*names, "copies"]).to_batches()


def gathered(batches):
    """The rows of each conversation in a batch as one piece; a further copy of a row has no role or text."""
    from pyspark import TaskContext

    part, block, last = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        pieces: list[tuple] = []
        for conv, turn, role, text, letter, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if not pieces or pieces[-1][0] != conv:
                pieces.append((conv, [], [], []))
            _, letters, roles, said = pieces[-1]
            again = copies - ((conv, turn, role, text) != last)
            last = (conv, turn, role, text)
            if again < copies:
                letters.append(letter)
            letters.append((letter if letter in BLANK else DUPLICATE[LETTERS.index(letter) % 4]) * again)
            roles += [role] * (again < copies) + [None] * again
            said += [text] * (again < copies) + [None] * again
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array([p[0] for p in pieces], batch.schema.field(0).type), "part": [part] * len(pieces),
            "block": range(block, block + len(pieces)), "letters": ["".join(p[1]) for p in pieces],
            "roles": pa.array([p[2] for p in pieces], pa.list_(pa.string())),
            "texts": pa.array([p[3] for p in pieces], pa.list_(pa.string()))})
        block += len(pieces)


def row_letter(again: Column) -> Column:
    """One letter for a row's role and its first fault."""
    role = F.position(F.substring("role", 1, 1), F.lit("sua"))
    role = F.when((role > 0) & (F.col("role") != ""), role).otherwise(4)
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(end == "", F.lit(BLANK)).when(again, F.lit(DUPLICATE))
             .when(~end.isin(".", "!", "?"), F.lit(TRUNCATED)).otherwise(F.lit(SOUND)))
    return F.substr(fault, role, F.lit(1))


def solved(rules: list[str]):
    """Column function: letters and piece sizes of a conversation to cost, audit and the edits of each piece."""
    known = matrices(rules)

    @F.arrow_udf("struct<cost:bigint,audit:string,edits:array<string>>")
    def solve(letters: pa.Array, sizes: pa.Array) -> pa.Array:
        seen, out = {}, []
        for text, parts in zip(letters.to_pylist(), sizes.to_pylist()):
            if text not in seen:
                seen[text] = cheapest(packed(text, rules, str.replace), known)
            cost, audit = seen[text]
            out.append({"cost": cost, "audit": audit, "edits": steps(text, audit, parts)})
        return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.string()))]))

    return solve


def edited(roles: pa.Array, texts: pa.Array, edits: pa.Array) -> pa.Array:
    """The repaired turns of each piece."""
    out = []
    for names, said, todo in zip(roles.to_pylist(), texts.to_pylist(), edits.to_pylist()):
        turns, rows = [], zip(names, said)
        for edit in todo:
            role, text = (None, "") if edit in "ua" else next(rows)
            if edit != "D":
                turns.append({"role": {"u": "user", "a": "assistant"}.get(edit.lower(), role), "text": text})
        out.append(turns)
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations of (conv_id, turn, role, text).

    Returns a report with one row per conversation and the repaired turns.  The
    report has gaps (turn numbers missing between the least and the greatest),
    blank, duplicate and truncated (rows by first fault), illegal (neighbours whose
    roles don't alternate), cost and audit.  The turns come in ``pieces`` per
    conversation, ordered by part and block.
    """
    rows = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    said = ["conv_id", "role", F.md5("text").alias("said")]
    # Only what is said in several turns is matched with the rows.
    first = (rows.groupBy(*said).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
             .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "said", "first"))
    counted = rows.mapInArrow(copies_counted, rows.select("*", F.lit(0).cast("long").alias("copies")).schema)
    known = counted.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
                         & (F.md5("text") == F.col("said")), "left")
    order = ["conv_id", "turn", "role", "text"]
    sorted_ = (known.select(*order, row_letter(F.coalesce(place > F.col("first"), F.lit(False))).alias("letter"), "copies")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    conv = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    pieces = saved(sorted_.mapInArrow(gathered, f"{conv}, part long, block long, letters string, roles array<string>, "
                                                "texts array<string>"), "dialogue-pieces")

    whole = (pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "block", "letters"))).alias("pieces"))
             .withColumn("letters", F.array_join("pieces.letters", "")))
    sizes = F.transform("pieces.letters", lambda letters: F.length(letters))
    solution = saved(whole.withColumn("solution", solved(learned_pairs(pieces))("letters", sizes)), "dialogue-edits")

    roles = F.translate("letters", LETTERS, SOUND * 4)
    having = lambda signs: F.length("letters") - F.length(F.translate("letters", signs, ""))
    legal = sum((F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit("")))) / 2 for pair in ("su", "ua", "au"))
    turns = rows.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = solution.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", *(having(signs).cast("long").alias(name) for name, signs in
                             [("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)]),
        (F.length("letters") - 1 - legal).cast("long").alias("illegal"), "solution.cost", "solution.audit")

    edits = (solution.select(F.size("pieces").alias("pieces"), F.explode(F.arrays_zip("pieces", "solution.edits")).alias("e"))
             .select("pieces", "e.pieces.part", "e.pieces.block", "e.edits"))
    repaired = pieces.join(edits, ["part", "block"]).select(
        "conv_id", "pieces", "part", "block",
        F.arrow_udf(edited, "array<struct<role:string,text:string>>")("roles", "texts", "edits").alias("turns"))
    return report, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the hash of each conversation's lines ``role:text``.

    A conversation in one piece is hashed where it is.  The pieces of a longer one are
    read in order by one task, which holds one of them at a time.
    """
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    lines = (repaired.select("conv_id", "pieces", "part", "block", text.alias("text"))
             .select("conv_id", "part", "block", F.when(F.col("pieces") == 1, F.sha2("text", 256)).alias("hash"),
                     F.when(F.col("pieces") > 1, F.col("text")).alias("text")))

    def hashed(batches):
        conv, state, empty = None, None, True
        for batch in batches:
            done = []
            for now, whole, piece in zip(*(batch[c].to_pylist() for c in ("conv_id", "hash", "text"))):
                if state and (whole or now != conv):
                    done.append((conv, state.hexdigest()))
                    state = None
                if whole:
                    done.append((now, whole))
                    continue
                if not state:
                    conv, state, empty = now, hashlib.sha256(), True
                if piece:
                    state.update(("" if empty else "\n").encode() + piece.encode())
                    empty = False
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([d[0] for d in done], batch.schema.field(0).type),
                                              "repaired_sha256": pa.array([d[1] for d in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], batch.schema.field(0).type),
                                              "repaired_sha256": [state.hexdigest()]})

    conv = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}"
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
            .mapInArrow(hashed, f"{conv}, repaired_sha256 string"))
