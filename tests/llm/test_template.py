"""The template compiler against a plain interpreter. Every conversation is made up for the test."""

from types import SimpleNamespace

from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.template import compile_template
from hireloom.llm.template_syntax import FUNCTIONS

CONSTANTS = {"bos": "^", "on": True, "off": False}


def filled(format_string: str, *strategies: st.SearchStrategy) -> st.SearchStrategy:
    return st.builds(format_string.format, *strategies)


FLAGS = st.sampled_from(
    [
        "on",
        "off",
        "loop.first",
        "not loop.last",
        "loop.index % 2",
        "loop.index0 < loop.length - 2",
    ]
)
TEXTS = st.recursive(
    st.sampled_from(["m.role", "m.content", "bos", "''", "' a'", "'user'"]),
    lambda text: filled("({} + {})", text, text)
    | filled("({} or {})", text, text)
    | filled("({} and {})", text, text)
    | filled("({} if {} else {})", text, FLAGS | text, text)
    | filled("{}({})", st.sampled_from(["trim", "upper", "capitalize"]), text),
    max_leaves=5,
)
VALUES = (
    FLAGS
    | TEXTS
    | filled("length({})", TEXTS)
    | filled(
        "{} {} {}", TEXTS, st.sampled_from(["==", "!=", "<", "in", "not in"]), TEXTS
    )
)
BLOCKS = st.recursive(
    st.lists(
        st.tuples(st.just("text"), st.text("ab \n", max_size=2))
        | st.tuples(st.just("output"), VALUES),
        max_size=3,
    ),
    lambda block: st.builds(list.__add__, block, block)
    | st.builds(lambda *parts: [("if", *parts)], VALUES, block, block)
    | st.builds(lambda body: [("generation", body)], block),
    max_leaves=6,
)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant"]), st.text("aB 🌿", max_size=3)),
    max_size=4,
)


def source_of(block: list) -> str:
    def unparse_statement(kind: str, operand, *branches: list) -> str:
        if kind == "if":
            then_source, else_source = map(source_of, branches)
            return (
                "{% if "
                + operand
                + " %}"
                + then_source
                + "{% else %}"
                + else_source
                + "{% endif %}"
            )
        if kind == "generation":
            return "{% generation %}" + source_of(operand) + "{% endgeneration %}"
        return operand if kind == "text" else "{{ " + operand + " }}"

    return "".join(unparse_statement(*statement) for statement in block)


def reference_render(
    block: list, context: dict, in_generation: bool = False
) -> list[tuple[str, bool]]:
    """Return each rendered character paired with whether it is inside a generation block."""
    output = []
    for kind, operand, *branches in block:
        if kind == "if":
            output += reference_render(
                branches[not eval(operand, context)], context, in_generation
            )
        elif kind == "generation":
            output += reference_render(operand, context, True)
        else:
            text = operand if kind == "text" else str(eval(operand, context))
            output += [(char, in_generation) for char in text]
    return output


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(BLOCKS, TURNS)
def test_compiled_templates_match_reference_interpreter(block, turns):
    expected, n_turns = [], len(turns)
    for i, (role, content) in enumerate(turns):
        loop_vars = {
            "index": i + 1,
            "index0": i,
            "first": i == 0,
            "last": i == n_turns - 1,
        }
        loop = SimpleNamespace(**loop_vars, length=n_turns)
        message = SimpleNamespace(role=role, content=content)
        expected += reference_render(
            block, FUNCTIONS | CONSTANTS | {"loop": loop, "m": message}
        )

    source = "{% for m in messages %}" + source_of(block) + "{% endfor %}"
    text, spans = compile_template(source, ["<s>"], **CONSTANTS).render(turns)
    generation_positions = {pos for span in spans for pos in range(*span)}
    assert [
        (char, pos in generation_positions) for pos, char in enumerate(text)
    ] == expected
