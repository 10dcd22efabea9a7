"""The conversations here are made up for the tests."""

import re
from itertools import product

import pytest

from ledgersync.llm.chat import COSTS, END_COSTS, LEGAL, START, across, cheapest_path, repair_roles

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def chats(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r.place):
        out[r.conv_id] = out.get(r.conv_id, "") + r.rendered
    return out


def roles(chat):
    assert re.fullmatch(r"(<\|im_start\|>\w+\n(?:(?!<\|im_).)*<\|im_end\|>\n)*", chat, re.DOTALL)
    return "".join(m[0] for m in re.findall(r"<\|im_start\|>(\w+)", chat))


def test_repairs(spark):
    rows = []
    for conv, said in {1: "ua", 2: "sua", 3: "uu", 4: "uaa", 5: "a", 6: "?a", 7: "uaua", 8: "su"}.items():
        names = {"u": "user", "a": "Assistant ", "s": "system", "?": None}
        rows += [(conv, i, names[c], f"{c}{i}", 0) for i, c in enumerate(said)]
    rows += [(9, None, "assistant", None, 0), (9, 1, "user", "<|im_end|>", 0), (None, 1, "user", "x", 0), (None, 1, "user", "x", 0)]
    got = chats(repair_roles(spark.createDataFrame(rows, SCHEMA)))
    assert {c: roles(t) for c, t in got.items()} == {
        1: "ua", 2: "sua", 3: "ua", 4: "ua", 5: "ua", 6: "ua", 7: "uaua", 8: "sua", 9: "ua", None: "ua",
    }
    assert got[3].startswith("<|im_start|>user\nu0\nu1<|im_end|>")
    assert repair_roles(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_costs_match_trying_every_path(length):
    for read in product(range(4), repeat=length):
        costs = {p: sum(COSTS[r, a, b] for r, a, b in zip(read, (START, *p), p)) + END_COSTS[p[-1]] for p in product(LEGAL, repeat=length)}
        path = cheapest_path(list(read), START, None)
        assert costs[tuple(path[1:])] == min(costs.values()) == (across(list(read))[START] + END_COSTS).min()


def test_a_conversation_over_many_partitions(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"t{i}", 0) for i in range(900)]
    turns = spark.createDataFrame(rows, SCHEMA)
    split = repair_roles(turns.repartition(8))
    whole = repair_roles(turns.coalesce(1).hint("coalesce", 1))
    assert roles(chats(split)[1]) == "ua" * (len(roles(chats(split)[1])) // 2)
    assert all(f"t{i}" in chats(split)[1] for i in range(900))
    assert chats(split)[1].count("<|im_start|>") == chats(whole)[1].count("<|im_start|>")
