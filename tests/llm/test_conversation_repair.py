"""Cheapest repairs against an exhaustive search, and repaired texts against their audit."""

import hashlib
import itertools
import random
import re

import pytest

from mercurio.llm import conversation_repair as cr

LEGAL = re.compile(r"(s?(ua)+)?")


NEVER = (10 ** 9, "")


def least_repair(turns):
    """Least (cost, audit), by trying all edits turn by turn for each role that may come last."""
    def may_follow(last, role):
        return (last or "^") + role in ("^s", "^u", "su", "au", "ua")

    def with_insertions(ways):
        for _ in range(3):
            for last, (cost, audit) in list(ways.items()):
                for role in "ua":
                    if may_follow(last, role):
                        ways[role] = min((cost + cr.INSERT, audit + "I"), ways.get(role, NEVER))
        return ways

    ways = with_insertions({"": (0, "")})
    for initial, fault in turns:
        reached = {}
        for last, (cost, audit) in ways.items():
            options = [(last, cost + cr.DELETE, audit + "D")]
            if fault in (cr.CUT, cr.SOUND):
                extra = cost + cr.TRUNCATED * (fault == cr.CUT)
                options += [(initial, extra, audit + "K")] * may_follow(last, initial)
                options += [(role, extra + cr.REROLE, audit + "R") for role in "ua" if may_follow(last, role)]
            for role, *way in options:
                reached[role] = min(tuple(way), reached.get(role, NEVER))
        ways = with_insertions(reached)
    return min(way for last, way in ways.items() if last in ("", "a"))


def test_all_short_conversations():
    kinds = [*itertools.product("sua ", [cr.SOUND]), ("u", cr.CUT), ("a", cr.CUT), ("u", cr.BLANK)]
    for n in range(5):
        for turns in itertools.product(kinds, repeat=n):
            assert cr.cheapest_edits(list(turns), {cr.START: (0, "")}, cr.COMPLETE) == least_repair(turns), turns


@pytest.mark.parametrize("segment", [1, 2, 7, 1000])
def test_segments_change_nothing(segment, monkeypatch):
    monkeypatch.setattr(cr, "SEGMENT", segment)
    rng = random.Random(segment)
    for n in [0, 1, 2, 3, 20, 150] * 3:
        turns = [(rng.choice("suuaaa "), rng.choice([cr.SOUND] * 5 + [cr.CUT, cr.BLANK, cr.DUPLICATE])) for _ in range(n)]
        search = cr._Search()
        for i, turn in enumerate(turns):
            search.add(i, *turn)
        assert search.result()[-2:] == least_repair(turns)


def test_repaired_conversations(spark):
    # Chat turns made up for the test, with turns missing, repeated, blank, cut off and in the wrong role.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (3, "user", "Hi!"), (4, "assistant", " \n"), (5, "assistant", "Yes and then")],
        3: [(None, "assistant", "Well."), (1, "assistant", "So?")],
        4: [(7, "tool", "x."), (9, None, None)],
        None: [(0, "user", "Who?"), (1, "assistant", "Me.")],
        5: [(i, "ua"[i % 2] + "ser assistant"[4 * (i % 2):][:3], f"{i}.") for i in range(600)],
    }
    rows = [(text, key, role, turn, "x") for key, turns in chats.items() for turn, role, text in turns]
    df = spark.createDataFrame(rows, "text string, conv_id long, role string, turn int, audit string")
    plans = cr.plan_repairs(df)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2] == (2, 1, 1, 1, 2, 11, "KDDK")
    assert got[3] == (0, 0, 0, 0, 1, 3, "RK")
    assert got[4] == (1, 1, 0, 0, 1, 8, "DD")
    assert got[None][-1] == "KK" and got[5][-2:] == (0, "K" * 600)
    repaired = cr.apply_repairs(df, plans)
    texts = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[2] == [("user", "Hi!"), ("assistant", "Yes and then")] and texts[3][0] == ("user", "Well.")
    assert 4 not in texts and all(LEGAL.fullmatch("".join(role[0] for role, _ in t)) for t in texts.values())
    digests = {r.conv_id: r.sha256 for r in cr.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v).encode()).hexdigest() for k, v in texts.items()}
    none = df.limit(0)
    assert cr.apply_repairs(none, cr.plan_repairs(none)).collect() == []
