from berthline.llm.preferences import format_preferences

# The conversations are made up for the test.
ROWS = [
    (1, "chosen", 0, "system", "Be kind."), (1, "rejected", 0, "system", "Be kind."),
    (1, "chosen", 1, "user", "Hi 𝔘"), (1, "rejected", 1, "user", "Hi 𝔘"),
    (1, "chosen", 2, "assistant", "Hello!"), (1, "rejected", 2, "assistant", "Go away."),
    (1, "chosen", 3, "user", "Thanks"), (1, "chosen", 4, "assistant", "Bye"), (1, "chosen", 4, "assistant", "Bye"),
    (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (2, "other", 0, "user", "zz"),
    (3, "rejected", None, None, None), (None, "chosen", 0, "assistant", "x"), (None, "rejected", 0, "user", "x"),
]
SCHEMA = "pair_id long, side string, turn long, role string, text string"


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def learned(text, spans):
    return [text[s.start:s.end] for s in spans]


def test_prompt_is_shared_and_only_answers_are_learned(spark):
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert len(got) == 4
    r = got[1]
    assert r.prompt == render([("system", "Be kind."), ("user", "Hi 𝔘")])
    assert r.chosen == render([("assistant", "Hello!"), ("user", "Thanks"), ("assistant", "Bye")])
    assert learned(r.chosen, r.chosen_learned) == ["Hello!<|im_end|>", "Bye<|im_end|>"]
    assert learned(r.rejected, r.rejected_learned) == ["Go away.<|im_end|>"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == (render([("user", "same")]), "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "", render([("", "")]))
    assert (got[None].prompt, got[None].chosen_learned != [], got[None].rejected_learned) == ("", True, [])


def test_long_conversations_go_on_in_further_rows(spark):
    turns = [(7, side, i, "user" if i % 2 else "assistant", f"t{i}" + ("!" if side == "chosen" and i == 14 else ""))
             for i in range(25) for side in ("chosen", "rejected")]
    docs = spark.createDataFrame(turns, SCHEMA)
    whole = format_preferences(docs).first()
    parts = sorted(format_preferences(docs, turns_per_row=4).collect(), key=lambda r: r.part)
    assert len(parts) == 7
    for name in ("prompt", "chosen", "rejected"):
        assert "".join(r[name] for r in parts) == whole[name] != ""
    assert format_preferences(docs.limit(0)).count() == 0


def test_turns_that_share_a_number_all_stay(spark):
    turns = [(1, side, 0, "user", text) for side in ("chosen", "rejected") for text in ("a question", "another question")]
    turns += [(1, "chosen", 2, "assistant", "yes"), (1, "rejected", 9, "assistant", "no"), (1, "rejected", 9, "assistant", "no")]
    (r,) = format_preferences(spark.createDataFrame(turns, SCHEMA)).collect()
    assert r.prompt == render([("user", "a question"), ("user", "another question")])
    assert (r.chosen, r.rejected) == (render([("assistant", "yes")]), render([("assistant", "no")]))
