"""Conversation repair against a plain search over all edits."""
import hashlib
import heapq
import random
import re

import pytest

from roadpulse.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, letters string"
# Conversation turns made up for the test.
SAID = ["Yes.", "Yes.", "No", "Why?", "So it is! ", " \n", "", None, "a.b", "Well...", "Fine"]


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """Cheapest (cost, audit, turns) by searching edits in order of cost and initials."""
    found, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, shape, turns = heapq.heappop(heap)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, audit, [f"{role}:{text}" for role, text in turns]
        state = (k, shape[-1:])
        if state in done:
            continue
        done.add(state)
        options = [("I", 3, 0, r, "") for r in ("user", "assistant")]
        if k < len(rows):
            role, text = rows[k]
            options.append(("D", 4, 1, None, None))
            if found[k] not in ("blank", "duplicate"):
                extra = 3 * (found[k] == "truncated")
                options += [("K", extra, 1, role, text), *(("R", 3 + extra, 1, r, text) for r in ("user", "assistant"))]
        for initial, more, used, role, text in options:
            new = shape + (role[:1] or "?" if role is not None else "")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, audit + initial, k + used, new, turns + (((role, text),) if role is not None else ())))


def check(spark, rows, **settings):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    report, repaired = dialogues.repair(frame)
    got = {r.conv_id: r for r in report.collect()}
    hashes = {r.conv_id: r.repaired_sha256 for r in dialogues.digests(repaired).collect()}
    assert set(got) == set(hashes) == {r[0] for r in rows}
    for conv in got:
        own = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if s is None else s) for c, t, r, s in rows if c == conv))
        talk, numbers = [(r, s) for _, _, r, s in own], {t for known, t, _, _ in own if known}
        found, r = faults(talk), got[conv]
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        shape = [role[:1] for role, _ in talk]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(shape, shape[1:]))
        cost, audit, lines = plain_repair(talk)
        assert (r.cost, r.audit) == (cost, audit), talk
        assert hashes[conv] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("batch", [10_000, 3])  # small batches cut conversations into pieces
def test_repair_equals_search(spark, batch):
    rng = random.Random(batch)
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(rng.randint(1, 9)):
            row = (conv, rng.choice([turn, turn, turn, None, turn + 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                   rng.choice(SAID) if rng.random() < 0.5 else f"Line {rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 1, 3])
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        check(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_a_long_conversation(spark):
    rows = [(7, k, "assistant" if k % 2 else "user", f"Line {k}.") for k in range(30_000) if k % 1000]
    report, repaired = dialogues.repair(spark.createDataFrame([(*r, "x") for r in rows] + [(7, 1, "user", "same", "x")] * 20_000, SCHEMA))
    r = report.first()
    assert (r.gaps, r.duplicate, r.truncated) == (29, 19_999, 1) and len(r.audit.replace("I", "")) == len(rows) + 20_000
    assert dialogues.digests(repaired).count() == 1


def test_no_rows(spark):
    report, repaired = dialogues.repair(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and dialogues.digests(repaired).collect() == []
