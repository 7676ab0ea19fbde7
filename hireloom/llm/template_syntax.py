"""Chat template AST, with parsing, sandboxing and constant folding.

The language is a small subset of Jinja::

    {{ expression }}                    {# comment #}
    {% for message in messages %} ... {% endfor %}
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} text the model is trained on {% endgeneration %}

A ``-`` inside either tag delimiter strips whitespace on that side. Expressions support literals,
caller-supplied constants, ``+``, ``-``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if b else c`` and the ``FUNCTIONS``. Inside the loop they can also access the message's ``role``
and ``content``, and the ``LOOP_FIELDS`` of ``loop``.

Nothing else can be referenced or called, and ``eval`` is never used. With a single loop and no
assignment, render time and output size are linear in the conversation length.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "startswith": str.startswith,
    "endswith": str.endswith,
    "length": len,
}
MESSAGE_FIELDS = ("role", "content")
LOOP_FIELDS = ("index", "index0", "first", "last", "length")

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_QUOTED = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_CODE = rf"""(?:{_QUOTED}|[^"'])*?"""
_TAG = re.compile(
    rf"\{{\{{-?(?P<output>{_CODE})-?\}}\}}|\{{%-?(?P<statement>{_CODE})-?%\}}|\{{#.*?#\}}",
    re.DOTALL,
)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """``then if test else otherwise``. A None branch evaluates to the value of ``test``."""

    test: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Sequence[Statement]
    otherwise: Sequence[Statement]


@dataclass(frozen=True)
class Generation:
    body: Sequence[Statement]


@dataclass(frozen=True)
class Loop:
    body: Sequence[Statement]


Expression = Constant | Field | Call | Conditional
Statement = Output | If | Generation | Loop


def parse(
    source: str, constants: Mapping[str, str | int | bool | None]
) -> list[Statement]:
    """Parse a template into statements, substituting ``constants`` by name."""
    if not all(isinstance(value, str | int | None) for value in constants.values()):
        raise TemplateError("Constants must be strings, integers, booleans or None")
    values = {"true": True, "false": False, "none": None, **constants}
    return _parse_block(
        _tokenize(source), {name: Constant(value) for name, value in values.items()}
    )[0]


def fold_constants(statements: Sequence[Statement]) -> list[Statement]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for statement in (
        part for original in statements for part in _fold_statement(original)
    ):
        match folded[-1:], statement:
            case [Output(Constant(previous_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return folded


def to_text(value: object) -> str:
    """Convert a value to output text, rendering None as an empty string."""
    return "" if value is None else str(value)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens, where kind is ``{text}``, ``{output}`` or a statement keyword."""
    position, strip_start = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if strip_start else text
        yield "{text}", text.rstrip() if tag and tag[0][2] == "-" else text
        if tag:
            position = tag.end()
            strip_start = tag[0][-3] == "-"
            if tag["output"] is not None:
                yield "{output}", tag["output"]
            elif tag["statement"] is not None:
                yield re.fullmatch(
                    r"\s*(\w*)\s*(.*?)\s*", tag["statement"], re.DOTALL
                ).groups()


def _parse_block(
    tokens: Iterator[tuple[str, str]], symbols: Mapping[str, Expression], *end_tags: str
) -> tuple[list[Statement], str, str]:
    """Parse up to one of ``end_tags``, returning the statements and that tag's keyword and content."""
    body = []
    for kind, content in tokens:
        if kind in end_tags and (kind == "elif" or not content):
            return body, kind, content
        if kind == "{text}":
            body.append(Output(Constant(content)))
        elif kind == "{output}":
            body.append(Output(_parse_expression(content, symbols)))
        elif kind == "if":
            body.append(_parse_if(tokens, symbols, content))
        elif kind == "generation" and not content:
            body.append(Generation(_parse_block(tokens, symbols, "endgeneration")[0]))
        elif (
            kind == "for"
            and not end_tags
            and (loop_match := re.fullmatch(r"(\w+) in messages", content))
        ):
            fields = {f"{loop_match[1]}.{name}": Field(name) for name in MESSAGE_FIELDS}
            fields |= {f"loop.{name}": Field(name) for name in LOOP_FIELDS}
            body.append(Loop(_parse_block(tokens, {**symbols, **fields}, "endfor")[0]))
        else:
            raise TemplateError(f"'{kind} {content}' is not allowed here")
    if end_tags:
        raise TemplateError(f"'{end_tags[-1]}' is missing")
    return body, "", ""


def _parse_if(
    tokens: Iterator[tuple[str, str]], symbols: Mapping[str, Expression], test: str
) -> If:
    then, end_tag, content = _parse_block(tokens, symbols, "elif", "else", "endif")
    otherwise = []
    if end_tag == "elif":
        otherwise = [_parse_if(tokens, symbols, content)]
    elif end_tag == "else":
        otherwise = _parse_block(tokens, symbols, "endif")[0]
    return If(_parse_expression(test, symbols), then, otherwise)


def _parse_expression(code: str, symbols: Mapping[str, Expression]) -> Expression:
    def convert(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name) if name in symbols:
                return symbols[name]
            case ast.Attribute(ast.Name(owner), name) | ast.Subscript(
                ast.Name(owner), ast.Constant(name)
            ) if (f"{owner}.{name}" in symbols):
                return symbols[f"{owner}.{name}"]
            case ast.List(items) | ast.Tuple(items):
                return build_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), arguments, []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], *arguments)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], left, right)
            case ast.BoolOp(op, [first, *others]):
                rest = convert(ast.BoolOp(op, others) if len(others) > 1 else others[0])
                branches = (rest, None) if isinstance(op, ast.And) else (None, rest)
                return Conditional(convert(first), *branches)
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
        raise TemplateError(f"'{ast.unparse(node)}' is not available in templates")

    def build_call(function: Callable, *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(convert, arguments)))

    single_line = re.sub(
        _QUOTED, lambda literal: literal[0].replace("\n", r"\n"), code
    ).replace("\n", " ")
    try:
        return convert(ast.parse(single_line.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Cannot read the expression {code!r}") from error


def _fold_statement(statement: Statement) -> list[Statement]:
    match statement:
        case Loop(body) | Generation(body):
            return [type(statement)(fold_constants(body))]
        case If(test, then, otherwise):
            match _fold_expression(test):
                case Constant(value):
                    return fold_constants(then if value else otherwise)
                case dynamic_test:
                    return [
                        If(
                            dynamic_test,
                            fold_constants(then),
                            fold_constants(otherwise),
                        )
                    ]
    # Split concatenations and conditionals into separate outputs so literal text is not escaped.
    match _fold_expression(statement.value):
        case Constant(value):
            return [Output(Constant(text))] if (text := to_text(value)) else []
        case Call(operator.add, parts) as concatenation if _is_string_constant(
            concatenation
        ):
            return fold_constants([Output(part) for part in parts])
        case Conditional(test, then, otherwise):
            return [
                If(
                    test,
                    fold_constants([Output(then or test)]),
                    fold_constants([Output(otherwise or test)]),
                )
            ]
        case value:
            return [Output(value)]


def _fold_expression(expression: Expression | None) -> Expression | None:
    match expression:
        case Call(function, arguments):
            arguments = tuple(map(_fold_expression, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            test = _fold_expression(test)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise) or test
            return Conditional(
                test, _fold_expression(then), _fold_expression(otherwise)
            )
    return expression


def _is_string_constant(expression: Expression | None) -> bool:
    match expression:
        case Call(operator.add, parts):
            return any(map(_is_string_constant, parts))
        case Conditional(_, then, otherwise):
            return _is_string_constant(then) or _is_string_constant(otherwise)
    return isinstance(expression, Constant) and isinstance(expression.value, str)
