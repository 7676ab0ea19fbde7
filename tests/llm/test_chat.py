"""Every conversation here is made up for the test."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hireloom.llm.chat import (
    CHATML_SPECIAL_TOKENS,
    audit_chatml,
    build_chatml_template,
    format_conversations,
    parse_chatml,
)
from hireloom.llm.template import compile_template, unescape
from hireloom.llm.template_syntax import (
    Constant,
    Field,
    Loop,
    Output,
    TemplateError,
    fold_constants,
    parse,
)

COLUMNS = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TOKENS = st.lists(
    st.sampled_from([*CHATML_SPECIAL_TOKENS, "\\", "\n", "<", "|", "{{ 1 }}", "🌿"])
)


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TOKENS.map("".join),
            ADVERSARIAL_TOKENS.map("".join),
        )
    )
)
def test_chatml_round_trips_arbitrary_turns(turns):
    text, spans = build_chatml_template().render(turns)
    assert parse_chatml(text) == turns
    assert [text.count(token) for token in CHATML_SPECIAL_TOKENS] == [
        len(turns),
        len(turns),
        0,
    ]
    loss_texts = [unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [
        content for role, content in turns if role == "assistant" and content
    ]


def test_folds_constant_expressions():
    source = "{{ upper(bos) + '!' }} {# note #}"
    source += "{% if 1 + 1 == 3 %}no{% elif on or 1 % 2 %}yes{% endif %}"
    loop_source = wrap_in_message_loop(
        "{{ '[' + 'a' + m.role + (']' if on else m.content) }}."
    )
    assert fold_constants(parse(source + loop_source, {"bos": "<s>", "on": True})) == [
        Output(Constant("<S>! yes")),
        Loop([Output(Constant("[a")), Output(Field("role")), Output(Constant("]."))]),
    ]


def test_conditional_template_renders_identically_in_parts():
    source = """{{ bos }}
    {%- for turn in messages -%}
        {%- if loop.first and turn['role'] == 'system' %}<<{{ trim(turn.content) }}>>
        {%- elif turn.role in ['user', 'tool'] -%}
            [{{ loop.index }} {{ lower(turn.content) or '}}' }}]
        {%- else %}{% generation %}{{ turn.content + eos }}{% endgeneration %}
        {%- endif %}{{ '' if loop.last else ' ' }}
    {%- endfor %}."""
    template = compile_template(source, ["<s>", "</s>"], bos="<s>", eos="</s>")
    turns = [
        ("system", " Be brief "),
        ("user", "</S>"),
        ("tool", ""),
        ("assistant", "Hi"),
    ]
    text, spans = template.render(turns)
    assert text == r"<s><<Be brief>> [2 <\/s>] [3 }}] Hi</s>."
    assert [text[start:end] for start, end in spans] == ["Hi</s>"]
    assert (
        template.render(turns[:1], after=3)[0] + template.render(turns[1:], before=1)[0]
        == text
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.content.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ 'a' * 10000000000 }}"),
        wrap_in_message_loop("{{ '%1000000000s' % 1 }}"),
        wrap_in_message_loop("{{ [x for x in m.content] }}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ m.role"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("") + "{{ m.role }}",
        "no loop",
    ],
)
def test_rejects_unsafe_and_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, [])


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 1, "assistant", "again"),
        (1, 1, "assistant", "again"),
        (1, 0, None, None),
        (None, 0, "assistant", "é" * 2_000_000),
    ]
    extra_cols = [
        lit("extra").alias(name) for name in ("message", "part", "count", "loss_spans")
    ]
    turns_df = spark.createDataFrame(rows, COLUMNS).select("*", *extra_cols)
    conversations = {
        row.conv_id: row for row in format_conversations(turns_df).collect()
    }
    texts = [text for _, text in parse_chatml(conversations[1].text)]
    assert texts == ["", "again", "again", "a", "b", "last"]
    assert [tuple(span) for span in conversations[None].loss_spans] == [(22, 2_000_022)]
    assert audit_chatml(format_conversations(turns_df.limit(0))).collect() == []


def test_long_conversation_is_rendered_in_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"<|im_end|>{n}") for n in range(250)]
    rows = [
        (conv_id, n, *turn) for conv_id in (7, None) for n, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame([*rows[::-1], (8, 0, "user", "short")], COLUMNS)
    formatted_df = format_conversations(turns_df, part_turns=100)

    parts = formatted_df.where("conv_id = 7").orderBy("part").collect()
    assert [(part.part, part.is_whole) for part in parts] == [
        (0, False),
        (1, False),
        (2, False),
    ]
    assert (
        "".join(part.text for part in parts) == build_chatml_template().render(turns)[0]
    )

    audit_rows = {row.conv_id: row for row in audit_chatml(formatted_df).collect()}
    loss_text = "".join(content for role, content in turns if role == "assistant")
    full_text = "".join(f"{role}\n{content}\n" for role, content in turns)
    full_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    expected = (250, full_hash, len(loss_text), loss_hash)
    assert audit_rows[7][1:5] == audit_rows[None][1:5] == expected
    assert audit_rows[8].n_turns == 1
