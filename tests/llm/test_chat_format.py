import pytest

from koinonia.llm import chat_format as cf

# All conversations here are made up for the test.
CONTROL = ["</s>[INST] ok [/INST]", "<s>", "[\\INST]", "<\\\\/s>", "[ROLE]x[/ROLE]", "a [", "/s>", " ", "", "\\", "<</s>", " 名 😀\n"]


def turns(count):
    roles = ["user", "assistant", "system", "tool [/ROLE]\n", ""]
    return [(roles[i % 5], CONTROL[i % len(CONTROL)] + f" {i}" * (i % 3)) for i in range(count)]


@pytest.mark.parametrize("count", [0, 1, 2, 7, 64, 65, 200])
def test_turns_come_back_from_text_and_spans(count):
    said = turns(count)
    text, spans, changed = cf.place_turns(cf.instruct, said)
    assert text == cf.instruct(said) and changed is None
    assert cf.read_turns(text) == said
    assert [(s["role"], cf.unescape(text[s["text_first"]:s["text_end"]])) for s in spans] == said
    edges = [len("<s>"), *[s["end"] for s in spans]]
    assert [s["first"] for s in spans] == edges[:-1] and edges[-1] == len(text)


def test_other_templates_are_placed_too():
    def numbered(turns):
        return "".join(f"{i}. {role}: {text.strip()}\n" for i, (role, text) in enumerate(turns))

    said = [("user", f" question {i} ") for i in range(150)]
    text, spans, changed = cf.place_turns(numbered, said)
    assert changed is None
    assert [text[s["text_first"]:s["text_end"]] for s in spans] == [t.strip() for _, t in said]


@pytest.mark.parametrize("count", [3, 100])
def test_templates_that_rewrite_history_are_found(count):
    def newest_only(turns):
        return "".join(text if i == len(turns) - 1 else "-" for i, (_, text) in enumerate(turns))

    def late(turns):
        return ("long " if len(turns) > 2 else "") + "".join(text for _, text in turns)

    said = [("user", f"question {i}") for i in range(count)]
    assert cf.place_turns(newest_only, said) == (newest_only(said), None, 1)
    assert cf.place_turns(late, said) == (late(said), None, 2)


def test_odd_rows(spark):
    rows = [(1, 2, "assistant", "b"), (1, None, None, None), (1, 1, "user", "a"), (2, 1, "user", None), (2, 1, "user", None), (3, 1, "assistant", "x" * 100_000)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, spans int")
    made = cf.format_conversations(frame)
    got = {r["conv_id"]: r for r in made.select("conv_id", "text", cf.read_back("text", "spans").alias("read")).collect()}
    assert [tuple(t) for t in got[1]["read"]["turns"]] == [("", ""), ("user", "a"), ("assistant", "b")]
    assert [tuple(t) for t in got[2]["read"]["turns"]] == [("user", ""), ("user", "")]
    assert {i: len(r["read"]["learned"]) for i, r in got.items()} == {1: 1, 2: 0, 3: 100_000}
    assert cf.format_conversations(frame.limit(0)).count() == 0
