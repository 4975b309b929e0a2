import hashlib
import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm import conversations as c

SOUND = re.compile(r"(s?(ua)+)?")
PREFIX = re.compile(r"s?(ua)*u?")


def every_repair(turns):
    """All repairs no dearer than deleting everything, by trying every edit at every place."""
    bound, found = 3 * len(turns), []

    def go(i, roles, audit, cost):
        if cost > bound or not PREFIX.fullmatch(roles):
            return
        if i == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        for role in "ua":
            go(i, roles + role, audit + "I", cost + 2)
        if i < len(turns):
            turn = turns[i]
            go(i + 1, roles, audit + "D", cost + 3)
            if turn != "D":
                go(i + 1, roles + turn.lower(), audit + "K", cost + turn.isupper())
                for role in "ua":
                    go(i + 1, roles + role, audit + "R", cost + 2 + turn.isupper())

    go(0, "", "", 0)
    return found


def test_parse_finds_the_cheapest_and_first_of_all_repairs():
    for n in range(4):
        for turns in itertools.product("suaxSUAXD", repeat=n):
            assert c.parse("".join(turns)) == min(every_repair(turns)), turns


@settings(max_examples=100, deadline=None)
@given(st.text("suaxSUAXD", min_size=4, max_size=6))
def test_parse_of_longer_conversations(turns):
    assert c.parse(turns) == min(every_repair(turns))


@settings(max_examples=60, deadline=None)
@given(st.text("suaxSUAXD", min_size=8, max_size=60), st.integers(1, 20))
def test_spans_may_be_cut_anywhere(turns, span):
    cell = c.short_span(turns[:span])
    for turn in turns[span:]:
        cell = c.combine(cell, c.edits(turn))
    assert c.parse(turns) == min(cell[c.START, e] for e in c.ENDS if (c.START, e) in cell)


def test_long_conversation():
    cost, audit = c.parse("s" + "ua" * 50_000 + "u")
    assert (cost, len(audit)) == (2, 100_003) and audit.endswith("KI")


# Made-up turns: blank, repeated, cut off, of unknown or no role, without number or text.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"),
    (2, 3, "assistant", "It is cut"), (2, 4, "assistant", " \t"),
    (3, None, "user", "First."), (3, 7, "tool", "x?"), (3, 9, None, None),
    (4, 5, "assistant", "Long. " * 40_000),
    (None, 0, "user", "Nobody's."),
]


def result(spark, turns, ids=None):
    frame = spark.createDataFrame([(*t, "x", 0) for t in turns],
                                  "conv_id long, turn long, role string, text string, "
                                  "audit string, position int")
    return {r.conv_id: r for r in c.repair_report(spark, frame, ids).collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    got = result(spark, TURNS, ids)
    assert set(got) == {1, 2, 3, 4, 5}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello!"))
    # system, user, the user's copy, a cut answer, a blank turn
    assert tuple(got[2])[1:] == (
        1, 1, 1, 1, 2, 7, "KKDKD", sha("system:Be kind.\nuser:Why?\nassistant:It is cut"))
    assert tuple(got[3])[1:] == (1, 1, 0, 0, 2, 5, "KRD", sha("user:First.\nassistant:x?"))
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:" + TURNS[-2][3]))
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))


def test_repaired_turns_are_rows(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    _, repaired = c.repair(spark, frame)
    rows = sorted((r.conv_id, r.position, r.role, r.text) for r in repaired.collect())
    assert rows[:2] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!")]
    assert len(rows) == 9


def test_empty_table(spark):
    assert result(spark, []) == {}
