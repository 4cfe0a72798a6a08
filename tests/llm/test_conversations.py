"""All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np

from tagwatch.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, ID string, edits string, number long"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 7) for row in rows], SCHEMA)


def brute_force(rows):
    """Cheapest edits of (initial, fault) rows by trying every choice in turn."""
    best = {"": {"": 0}}  # audits by the initials they give

    def grown(states, letter, cost, initials):
        for text, audits in states.items():
            for audit, total in audits.items():
                for initial in initials:
                    yield text + initial, audit + letter, total + cost

    def merged(found):
        kept = {}
        for text, audit, total in found:
            if re.fullmatch(r"(s?(ua)*u?)?", text):
                place = "s" if text == "s" else "" if not text else text[-1]
                if (total, audit) < kept.get(place, ((99, ""), ""))[0]:
                    kept[place] = ((total, audit), text)
        return kept

    def inserted(states):
        for _ in range(3):
            more = merged([(t, a, c) for t, audits in states.items() for a, c in audits.items()]
                          + list(grown(states, "I", 5, "ua")))
            states = {text: {audit: total} for (total, audit), text in more.values()}
        return states

    for initial, fault in rows:
        best = inserted(best)
        found = list(grown(best, "D", 2, [""]))
        if fault in (C.CLEAN, C.CUT):
            stay = 5 if fault == C.CUT else 0
            found += list(grown(best, "K", stay, [initial])) + list(grown(best, "R", 1 + stay, "ua"))
        best = {text: {audit: total} for (total, audit), text in merged(found).values()}
    return min((total, audit) for text, audits in inserted(best).items() for audit, total in audits.items()
               if re.fullmatch(r"(s?(ua)+)?", text))


def test_edits_equal_brute_force():
    kinds = [(i, f) for i in "sua " for f in (C.CLEAN, C.CUT)] + [("u", C.BLANK), ("a", C.REPEATED)]
    random.seed(1)
    cases = [c for n in range(4) for c in itertools.product(kinds, repeat=n)]
    cases += [random.choices(kinds[::2] * 3 + kinds, k=random.randint(4, 23)) for _ in range(1500)]
    for rows in cases:
        symbols = np.array([(C.INITIALS + " ").index(i) + 4 * f for i, f in rows], np.int64)
        edits, cost = C.cheapest_edits(symbols)
        assert (cost, edits) == brute_force(rows), rows


def test_only_few_vectors_exist():
    assert len(C.tables()[0]) < 200


def test_plans_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, None, "user", "What is it? \n"), (2, 5, "assistant", None), (2, 7, "assistant", "A thing."),
            (2, 7, "assistant", "A thing."), (2, 9, "user", "What is it? \n"),
            (3, 1, "user", "Cut off in the"), (4, 2, None, "Who?"), (4, 2, "tool", " \t\x0b"),
            (None, 1, "user", "Nobody's."), (None, 1, "user", "Nobody's.")]
    plans = C.plan_repairs(table(spark, rows))
    got = {r.id: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: ("KKK", 0, 0, 0, 0, 0, 0), 2: ("KDKDD", 6, 2, 1, 2, 0, 2), 3: ("D", 2, 0, 0, 0, 1, 0),
                   4: ("DD", 4, 0, 1, 0, 0, 1), None: ("DD", 4, 0, 0, 1, 0, 1)}
    turns = C.repaired_turns(table(spark, rows), plans)
    assert {tuple(r) for r in turns.collect()} == {
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hello?"), (1, 3, "K", "assistant", "Hi!"),
        (2, 1, "K", "user", "What is it? \n"), (2, 2, "K", "assistant", "A thing.")}
    digests = {r.id: r.sha256 for r in C.conversation_digests(turns).collect()}
    assert digests == {1: hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi!").hexdigest(),
                       2: hashlib.sha256(b"user:What is it? \n\nassistant:A thing.").hexdigest()}


def test_inserted_turns(spark):
    rows = [(9, i, role, f"Line {i}.") for i, role in enumerate(
        ["system", "user", "assistant", "assistant", "user", "user"] * 3)]
    plans = C.plan_repairs(table(spark, rows))
    turns = sorted(C.repaired_turns(table(spark, rows), plans).collect(), key=lambda r: r.number)
    assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in turns))
    assert [r.edit for r in turns] == [e for e in plans.first().edits if e != "D"]


def test_a_conversation_longer_than_a_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(40)] + [(2, 0, "user", "So?")]
        plans = C.plan_repairs(table(spark, rows))
        assert {r.id: r.edits for r in plans.collect()} == {1: "K" * 40, 2: "D"}
        assert C.repaired_turns(table(spark, rows), plans).count() == 40
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    plans = C.plan_repairs(table(spark, []))
    assert plans.count() == 0
    assert C.conversation_digests(C.repaired_turns(table(spark, []), plans)).count() == 0
