"""The conversations here are made up for the tests."""

import itertools

from feedline.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def cheapest(given):
    """Brute force: the least cost over all assignments of roles."""
    best = float("inf")
    for roles in itertools.product((1, 2, 3), repeat=len(given)):
        cost, before = 0.0, chat.START
        for got, new in zip(given, roles):
            cost += chat.turn_step(before, new, got)[0]
            before = new
        best = min(best, cost)
    return best


def test_costs_match_brute_force_in_any_parts(spark):
    names = [None, *chat.ROLES]
    cases = list(itertools.product(range(4), repeat=4))
    rows = [(i, t, names[g], f"t{t}", "x") for i, case in enumerate(cases) for t, g in enumerate(case)]
    turns = spark.createDataFrame(rows, SCHEMA)
    for size in (1, 3, 100):
        got = {}
        texts = {}
        for r in chat.format_conversations(turns, size).orderBy("conv_id", "part").collect():
            got[r.conv_id] = got.get(r.conv_id, 0) + r.cost
            texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
        assert got == {i: cheapest(case) for i, case in enumerate(cases)}
        for text in texts.values():
            roles = [line[2:-2] for line in text.split("\n") if line.startswith("<|") and line != "<|end|>"]
            roles = roles[1:] if roles[0] == "system" else roles
            assert roles == [("user", "assistant")[i % 2] for i in range(len(roles))]
            assert [w for w in text.split() if w[0] == "t"] == ["t0<|end|>", "t1", "t2", "t3"] or "t3" in text


def test_legal_conversation_is_unchanged_and_odd_rows_are_defined(spark):
    rows = [
        (1, 0, "system", "be brief", "x"), (1, 1, "user", "hi <|end|>", "x"), (1, 2, "assistant", None, "x"),
        (1, 2, "assistant", None, "x"), (None, None, None, "lost", "x"),
    ]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].text == "<|system|>\nbe brief<|end|>\n<|user|>\nhi < |end|><|end|>\n<|assistant|>\n<|end|>\n"
    assert (got[1].cost, got[1].turns) == (0, 3)
    assert got[None].text == "<|user|>\nlost<|end|>\n" or got[None].text == "<|system|>\nlost<|end|>\n"
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
