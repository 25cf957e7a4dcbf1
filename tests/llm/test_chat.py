"""The template language, and formatting as an exact round trip."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbwatch.llm import chat


def render(template, turns):
    return "".join(x[0] for x in chat.compile_template(template)(iter(turns)) if x)


TURNS = [{"role": "user", "text": " Hi ", "first": True}, {"role": "assistant", "text": "Yo", "first": False}]


@pytest.mark.parametrize("template, want", [
    ("", ""), ("plain { text }", "plain { text }"), ("{{ 'a' + 'b' | trim }}", "ab"),
    ("{% for turn in turns %}{% if turn.first %}>{% endif %}{{ turn.text | trim | lower }};{% endfor %}!", ">hi;yo;!"),
    ("{% for turn in turns %}{% if not (turn.role == 'user' or turn.first) %}A{% else %}B{% endif %}{% endfor %}", "BA"),
    ("{% if 'a' == 'a' and 'x' %}yes{% else %}no{% endif %}", "yes")])
def test_templates(template, want):
    assert render(template, TURNS) == want


@pytest.mark.parametrize("template", [
    "{% for turn in turns %}", "{% endif %}", "{{ turn.__class__ }}", "{{ open }}", "{{ 'a' | eval }}", "{{ 'a' 'b' }}", "{{ ( 'a' }}",
    "{% import os %}", "{% if 'a' %}{% endfor %}", "{{ turn.text() }}", "{{ }}"])
def test_what_the_language_has_not(template):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(template)


def test_constants_are_folded():
    tree = chat.fold(chat.parse("a{{ 'b' + 'c' }}{% if 'x' != 'x' %}{{ turn.text }}{% else %}d{% endif %}"))
    assert tree == [("text", "abcd")]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "|", "<\\|end|>", "a", " ", "é"])).map("".join))
def test_escape_round_trip(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROLS)


def test_conversations_read_back(spark, monkeypatch):
    # Made-up chat turns, some with control strings.
    said = {1: [("system", "Be kind."), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>\\<\\|end|>"), ("assistant", "é\n")],
            2: [("user", None), (None, "")], 3: [("assistant", f"turn {k} " + "x" * 3000) for k in range(60)]}
    rows = [(c, k, r, t, k) for c, turns in said.items() for k, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, piece int")
    pieces = chat.format_conversations(frame)
    assert pieces.where("conv_id = 3").count() > 1
    got = {r.conv_id: r for r in chat.read_back(pieces).collect()}
    assert set(got) == set(said)
    for c, turns in said.items():
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns) and got[c].loss_chars == len(learnt)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.read_back(chat.format_conversations(frame.limit(0))).collect() == []
