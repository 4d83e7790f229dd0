"""Repair of conversations against all possible repairs; the conversations are made up for the test."""

import functools
import hashlib
import random

from hirebase.llm import conversations as C

STATES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(rows):
    """Least (cost, letters) over every sequence of edits, each row tried with every edit, three inserts at most in a row."""
    @functools.cache
    def rest(i, state, inserts):
        found = [(0, "")] if i == len(rows) and state in (0, 3) else []

        def edit(cost, letter, role, i, inserts):
            after = STATES.get((state, role)) if role else state
            if after is not None and (tail := rest(i, after, inserts)):
                found.append((cost + tail[0], letter + tail[1]))

        if i < len(rows):
            edit(2, "D", "", i + 1, 0)
            if rows[i].fault not in ("blank", "duplicate"):
                more = 5 if rows[i].fault == "truncated" else 0
                edit(more, "K", rows[i].role[:1], i + 1, 0)
                edit(more + 1, "R", "u", i + 1, 0)
                edit(more + 1, "R", "a", i + 1, 0)
        if inserts < 3:
            edit(5, "I", "u", i, inserts + 1)
            edit(5, "I", "a", i, inserts + 1)
        return min(found, default=None)

    return rest(0, 0, 0)


def test_repair_is_the_cheapest_of_all_for_any_block_size():
    draw = random.Random(1)
    for _ in range(300):
        rows = [C.Row(i, draw.choice(["user", "assistant", "system", " "]), f"Text {i}.",
                      draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for i in range(draw.randrange(12))]
        expected = cheapest(tuple(rows))
        for block in (1, 2, 5, 256):
            repaired = list(C.repair(rows, block))
            assert (sum(map(C.row_cost, repaired)), "".join(row.edit for row in repaired)) == expected
            roles = "".join(row.role[0] for row in repaired if row.edit != "D")
            assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"


def test_rows_after_the_repair(spark):
    rows = [
        (1, 0, "system", "Be brief.", 7), (1, 1, "user", "Why?", 7), (1, 1, "user", "Why?", 7), (1, 3, "user", "So.", 7),
        (2, None, None, "Cut off", 7), (3, 5, "assistant", None, 7), (None, 1, "user", "Hi!", 7), (None, 2, "assistant", "Hi.", 7),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(3)
    repaired = C.repaired_conversations(table).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in repaired] == [
        (None, "K", "user", "Hi!"), (None, "K", "assistant", "Hi."),
        (1, "K", "system", "Be brief."), (1, "K", "user", "Why?"), (1, "D", "user", "Why?"), (1, "R", "assistant", "So."),
        (2, "D", " ", "Cut off"), (3, "D", "assistant", " ")]
    reports = {r.conv_id: r for r in C.repair_reports(table).collect()}
    first = reports[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (
        1, 0, 1, 0, 2, 3, "KKDR")
    assert first.repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Why?\nassistant:So.").hexdigest()
    assert (reports[2].truncated, reports[2].audit, reports[3].blank, reports[3].gaps) == (1, "D", 1, 0)
    assert C.repair_reports(table.limit(0)).count() == 0
