"""Compile a chat template into Python closures that render conversations and their loss masks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

from hireloom.llm.template_syntax import (
    Call,
    Conditional,
    Constant,
    Expression,
    Field,
    Generation,
    If,
    Loop,
    Output,
    Statement,
    TemplateError,
    to_text,
    fold_constants,
    parse,
)


@dataclass
class _RenderBuffer:
    """Accumulates rendered text and the spans the model is trained to generate."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


_Scope = Mapping[str, object]
_Renderer = Callable[[_Scope, _RenderBuffer], None]


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template, with renderers for the header, a single turn and the footer."""

    opening: _Renderer
    turn: _Renderer
    closing: _Renderer

    def render(
        self, turns: Sequence[tuple[str, str]], before: int = 0, after: int = 0
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs, returning the text and its generation spans in code points.

        To render a conversation in chunks, pass the number of turns ``before`` and ``after`` each
        chunk. Concatenating the rendered chunks gives the text of the full conversation.
        """
        buffer = _RenderBuffer()
        total_turns = before + len(turns) + after
        if not before:
            self.opening({}, buffer)
        for index, (role, content) in enumerate(turns, before):
            scope = {
                "role": role,
                "content": content,
                "index": index + 1,
                "index0": index,
                "first": index == 0,
                "last": index == total_turns - 1,
                "length": total_turns,
            }
            self.turn(scope, buffer)
        if not after:
            self.closing({}, buffer)
        return "".join(buffer.parts), buffer.spans


def compile_template(
    source: str, control_strings: Iterable[str], **constants: str | int | bool | None
) -> ChatTemplate:
    """Compile a template (see ``template_syntax``) with exactly one loop over the messages.

    Literal template text is emitted verbatim. Values from messages are escaped so that they cannot
    inject any of the ``control_strings``; :func:`unescape` restores them.
    """
    statements = fold_constants(parse(source, constants))
    loop_indices = [
        index
        for index, statement in enumerate(statements)
        if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError("A template needs exactly one loop over the messages")
    sections = (
        statements[: loop_indices[0]],
        statements[loop_indices[0]].body,
        statements[loop_indices[0] + 1 :],
    )
    escape = make_escaper(control_strings)
    return ChatTemplate(*(_compile_block(section, escape) for section in sections))


def make_escaper(control_strings: Iterable[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control strings.

    It doubles each backslash and inserts one after the first character of each control string.
    """
    controls = list(control_strings)
    if any(len(control) < 2 or "\\" in control for control in controls):
        raise TemplateError(
            "A control string needs two characters or more, and no backslash"
        )
    start_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    ]
    pattern = re.compile("|".join([r"\\", *start_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Replace each backslash escape sequence with the character it escapes."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _compile_block(
    statements: Sequence[Statement], escape: Callable[[str], str]
) -> _Renderer:
    renderers = [_compile_statement(statement, escape) for statement in statements]

    def render_block(scope: _Scope, buffer: _RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, buffer)

    return renderers[0] if len(renderers) == 1 else render_block


def _compile_statement(statement: Statement, escape: Callable[[str], str]) -> _Renderer:
    match statement:
        case Output(Constant(text)):
            return lambda scope, buffer: buffer.write(text)
        case Output(Field("role")):
            # Templates often terminate the role with a newline, so escape embedded newlines too.
            return lambda scope, buffer: buffer.write(
                escape(scope["role"]).replace("\n", "\\\n")
            )
        case Output(expression):
            evaluate = _compile_expression(expression)
            return lambda scope, buffer: buffer.write(escape(to_text(evaluate(scope))))
        case If(expression, then, otherwise):
            test = _compile_expression(expression)
            render_then = _compile_block(then, escape)
            render_else = _compile_block(otherwise, escape)
            return lambda scope, buffer: (render_then if test(scope) else render_else)(
                scope, buffer
            )
        case Generation(statements):
            render_body = _compile_block(statements, escape)

            def render_generation(scope: _Scope, buffer: _RenderBuffer) -> None:
                start = buffer.length
                num_prior_spans = len(buffer.spans)
                render_body(scope, buffer)
                buffer.spans[num_prior_spans:] = (
                    [(start, buffer.length)] if buffer.length > start else []
                )

            return render_generation
    raise TemplateError(f"Cannot compile {statement}")


def _compile_expression(expression: Expression) -> Callable[[_Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Field(name):
            return itemgetter(name)
        case Call(function, expressions):
            arguments = [_compile_expression(argument) for argument in expressions]
            return lambda scope: function(*[argument(scope) for argument in arguments])
        case Conditional(condition, then, otherwise):
            test = _compile_expression(condition)
            evaluate_then, evaluate_else = (
                branch and _compile_expression(branch) for branch in (then, otherwise)
            )

            def evaluate_conditional(scope: _Scope) -> object:
                branch = evaluate_then if (value := test(scope)) else evaluate_else
                return branch(scope) if branch else value

            return evaluate_conditional
    raise TemplateError(f"Cannot compile {expression}")
