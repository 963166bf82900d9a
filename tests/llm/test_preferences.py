from streamgauge.llm.preferences import preference_pairs

TURNS = "pair_id int, side string, turn int, role string, text string, part string"


def said(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def sides(spark, pairs):
    """Rows of made-up conversations: ``{pair_id: (chosen, rejected)}``, each a list of (role, text)."""
    return spark.createDataFrame([(p, side, i, role, text, "x") for p, both in pairs.items() for side, turns in zip(("chosen", "rejected"), both)
                                  for i, (role, text) in enumerate(turns)], TURNS)


def test_common_turns_are_the_prompt(spark):
    ask, good, bad, more = ("user", "Why is tea green?"), ("assistant", "It is steamed."), ("assistant", "Nö."), ("user", "Thanks")
    turns = sides(spark, {1: ([ask, good], [ask, bad]), 2: ([ask, good, more, good], [ask, good, more, bad, more]), 3: ([ask, good], [ask, good]),
                          4: ([ask, good], []), 5: ([ask, good], [ask])})
    found = {r.pair_id: r for r in preference_pairs(turns.unionByName(turns)).collect()}
    assert {k: (r.part, r.prompt, r.chosen, r.rejected) for k, r in found.items()} == {
        1: (0, said(*ask), said(*good), said(*bad)), 2: (0, said(*ask) + said(*good) + said(*more), said(*good), said(*bad) + said(*more)),
        3: (0, said(*ask) + said(*good), "", ""), 4: (0, "", said(*ask) + said(*good), ""), 5: (0, said(*ask), said(*good), "")}
    assert [r.chosen[a:b] for r in found.values() for a, b in r.chosen_loss] == ["It is steamed.<|im_end|>\n"] * 4
    assert [r.rejected[a:b] for r in found.values() for a, b in r.rejected_loss] == ["Nö.<|im_end|>\n"] * 2


def test_long_conversations_go_on_in_further_rows(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(95)]
    other = turns[:33] + [("assistant", "else")] + turns[34:50]
    rows = sorted(preference_pairs(sides(spark, {1: (turns, other)}), row_turns=10).collect(), key=lambda r: r.part)
    assert [r.part for r in rows] == list(range(10))
    for place, want in (("prompt", turns[:33]), ("chosen", turns[33:]), ("rejected", other[33:])):
        assert "".join(r[place] for r in rows) == "".join(said(*t) for t in want)


def test_odd_rows(spark):
    rows = [(1, "chosen", 0, None, None, "x"), (1, "rejected", 0, None, None, "x"), (1, "chosen", 1, "assistant", None, "x"), (1, "rejected", 1, "assistant", "", "x"),
            (None, "chosen", 0, "user", "a", "x"), (2, None, 0, "user", "a", "x"), (3, "chosen", None, "user", "a", "x"), (3, "rejected", 1, "user", "a", "x")]
    found = {r.pair_id: (r.prompt, r.chosen, r.rejected) for r in preference_pairs(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: (said("", ""), said("assistant", ""), said("assistant", "")), 3: ("", said("user", "a"), said("user", "a"))}
    assert preference_pairs(spark.createDataFrame([], TURNS)).collect() == []
