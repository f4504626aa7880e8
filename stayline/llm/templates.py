"""A small, sandboxed language for chat templates, compiled to Python closures.

``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. The supported blocks are ``{% if %}`` with
``elif`` and ``else``, a single ``{% for message in messages %}``, and ``{% generation %}``, which marks its
output for the loss mask. Each closes with ``{% end... %}``; a dash inside a tag strips adjacent whitespace.

Expressions support literals, the template's constants, ``message.role``, ``message.content``,
``loop.index``, ``index0``, ``first``, ``last`` and ``length``, ``+ - %``, comparisons, ``in``, ``and``, ``or``,
``not``, ``a if b else c``, a few string methods, and filters such as ``| trim``. They are translated into
this module's own AST and never passed to ``eval``, so a template cannot access anything else, and
rendering time is linear in the number of turns.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    condition: Expression
    chosen: Expression
    otherwise: Expression


@dataclass(frozen=True)
class BooleanOp:
    """A short-circuiting boolean operator: ``or`` if ``stops_at`` is true, ``and`` if it is false."""

    stops_at: bool
    left: Expression
    right: Expression


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class Branch:
    condition: Expression
    chosen: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass(frozen=True)
class MessageLoop:
    body: Block


Expression = Constant | Variable | Apply | Conditional | BooleanOp
Statement = Write | Branch | Generation | MessageLoop
Block = tuple[Statement, ...]
Scope = Mapping[str, object]

_STRING_PATTERN = r"'(?:\\.|[^'\\])*'" + r'|"(?:\\.|[^"\\])*"'
# A tag ends at the first matching closing delimiter outside a string literal.
_CODE_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    r"(\{\{" + _CODE_PATTERN + r"\}\}|\{%" + _CODE_PATTERN + r"%\}|\{#.*?#\})",
    re.DOTALL,
)
_STRING_OR_FILTER_PATTERN = re.compile(_STRING_PATTERN + r"|\|\s*(\w+)", re.DOTALL)
# Maps each filter to the equivalent string method.
_FILTERS = {
    "trim": "strip",
    "lower": "lower",
    "upper": "upper",
    "title": "title",
    "capitalize": "capitalize",
}
_LITERALS = {"true": True, "false": False, "none": None}
_TURN_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")
_METHODS = {
    name: getattr(str, name)
    for name in (
        "strip",
        "lstrip",
        "rstrip",
        "lower",
        "upper",
        "title",
        "capitalize",
        "startswith",
        "endswith",
    )
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Avoid operator.mod, which would allow string formatting.
    ast.Mod: lambda left, right: operator.index(left) % right,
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


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the spans, as code point offsets, written by generation blocks."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Sequence[tuple[str, str]], int, int], RenderBuffer]


def compile_template(source: str, constants: Scope | None = None) -> Renderer:
    """Compile a template to a function of ``(turns, offset, total_turns)`` that renders a conversation chunk.

    ``turns`` are (role, content) pairs, and ``offset`` is the number of turns that precede them. Text before
    the loop is written with the first turn and text after it with the last, so the chunks of a
    conversation can be rendered independently.
    """
    block = fold(parse(source), _LITERALS | dict(constants or {}))
    loop_idxs = [
        i for i, statement in enumerate(block) if isinstance(statement, MessageLoop)
    ]
    if len(loop_idxs) != 1:
        raise TemplateError("a template needs exactly one loop over the messages")
    head, body, tail = map(
        _compile_block,
        (block[: loop_idxs[0]], block[loop_idxs[0]].body, block[loop_idxs[0] + 1 :]),
    )

    def render(
        turns: Sequence[tuple[str, str]], offset: int, total_turns: int
    ) -> RenderBuffer:
        out = RenderBuffer()
        if offset == 0:
            head({}, out)
        for index, (role, content) in enumerate(turns, offset + 1):
            scope = {
                "turn.role": role,
                "turn.content": content,
                "loop.index": index,
                "loop.index0": index - 1,
            }
            body(
                scope
                | {
                    "loop.first": index == 1,
                    "loop.last": index == total_turns,
                    "loop.length": total_turns,
                },
                out,
            )
        if offset + len(turns) == total_turns:
            tail({}, out)
        return out

    return render


def parse(source: str) -> Block:
    """Parse a template into a syntax tree."""
    return _parse_block(_tokenize(source), None, ("",))[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, text) tokens. The kind is ``text``, ``write``, ``%<keyword>``, or empty at the end of input."""
    parts = _TAG_PATTERN.split(source)
    texts, tags = parts[::2], parts[1::2]
    for prev_tag, text, tag in zip(["", *tags], texts, [*tags, ""], strict=True):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "text", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "write", tag_body
        elif tag.startswith("{%"):
            keyword = re.match(r"\w*", tag_body)[0]
            yield f"%{keyword}", tag_body[len(keyword) :].strip()
    yield "", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], loop_var: str | None, end_kinds: Sequence[str]
) -> tuple[Block, str, str]:
    """Parse up to a token in ``end_kinds`` and return the statements with that token's kind and text."""
    statements = []
    while True:
        kind, text = next(tokens)
        if kind in end_kinds:
            return tuple(statements), kind, text
        if kind == "text":
            statements.append(Write(Constant(text)))
        elif kind == "write":
            statements.append(Write(_parse_expression(text, loop_var)))
        elif kind == "%if":
            statements.append(_parse_branch(tokens, loop_var, text))
        elif kind == "%generation":
            statements.append(
                Generation(_parse_block(tokens, loop_var, ("%endgeneration",))[0])
            )
        elif (
            kind == "%for"
            and not loop_var
            and (loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", text))
        ):
            statements.append(
                MessageLoop(_parse_block(tokens, loop_match[1], ("%endfor",))[0])
            )
        else:
            raise TemplateError(
                f"unexpected {{{kind} {text} %}}"
                if kind
                else f"missing {{{end_kinds[-1]} %}}"
            )


def _parse_branch(
    tokens: Iterator[tuple[str, str]], loop_var: str | None, condition: str
) -> Branch:
    then_block, end_kind, text = _parse_block(
        tokens, loop_var, ("%elif", "%else", "%endif")
    )
    else_block = ()
    if end_kind == "%elif":
        else_block = (_parse_branch(tokens, loop_var, text),)
    elif end_kind == "%else":
        else_block = _parse_block(tokens, loop_var, ("%endif",))[0]
    return Branch(_parse_expression(condition, loop_var), then_block, else_block)


def _parse_expression(text: str, loop_var: str | None) -> Expression:
    def resolve_attribute(obj: str, name: object) -> Variable:
        if obj == loop_var and name in _TURN_FIELDS:
            return Variable(f"turn.{name}")
        if loop_var and obj == "loop" and name in _LOOP_FIELDS:
            return Variable(f"loop.{name}")
        raise TemplateError(f"{obj}.{name} is not available")

    def translate(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name):
                return Variable(name)
            case ast.Attribute(ast.Name(obj), name) | ast.Subscript(
                ast.Name(obj), ast.Constant(name)
            ):
                return resolve_attribute(obj, name)
            case ast.Tuple(items) | ast.List(items):
                return Apply(lambda *values: values, tuple(map(translate, items)))
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Apply(_OPERATORS[type(op)], (translate(operand),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Apply(_OPERATORS[type(op)], (translate(left), translate(right)))
            case ast.BoolOp(op, [first, *others]):
                rest = ast.BoolOp(op, others) if others[1:] else others[0]
                return BooleanOp(
                    isinstance(op, ast.Or), translate(first), translate(rest)
                )
            case ast.IfExp(condition, then_expr, else_expr):
                return Conditional(
                    translate(condition), translate(then_expr), translate(else_expr)
                )
            case ast.Call(ast.Attribute(obj, name), arguments, []) if name in _METHODS:
                return Apply(_METHODS[name], tuple(map(translate, (obj, *arguments))))
        raise TemplateError(f"{ast.unparse(node)} is not allowed in a template")

    code = _STRING_OR_FILTER_PATTERN.sub(_to_python_syntax, text)
    try:
        return translate(ast.parse(f"({code}\n)" if code else "", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"malformed expression {text!r}") from error


def _to_python_syntax(found: re.Match) -> str:
    """Escape newlines in a string literal, or rewrite a filter as a method call, which has the same precedence."""
    if not found[1]:
        return found[0].replace("\n", "\\n")
    if found[1] not in _FILTERS:
        raise TemplateError(f"unknown filter {found[1]}")
    return f".{_FILTERS[found[1]]}()"


def fold(block: Block, constants: Scope) -> Block:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant writes."""
    folded: list[Statement] = []
    for statement in (
        result for original in block for result in _fold_statement(original, constants)
    ):
        match folded[-1:], statement:
            case _, Write(Constant("")):
                pass
            case [Write(Constant(previous))], Write(Constant(current)):
                folded[-1] = Write(Constant(f"{previous}{current}"))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: Statement, constants: Scope) -> Block:
    match statement:
        case Write(value):
            return (Write(_fold_expression(value, constants)),)
        case Branch(cond, then_block, else_block):
            cond = _fold_expression(cond, constants)
            if isinstance(cond, Constant):
                return fold(then_block if cond.value else else_block, constants)
            return (
                Branch(cond, fold(then_block, constants), fold(else_block, constants)),
            )
    return (type(statement)(fold(statement.body, constants)),)


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Variable(name) if "." not in name:
            if name not in constants:
                raise TemplateError(f"unknown name {name}")
            return Constant(constants[name])
        case Conditional(cond, then_expr, else_expr):
            cond = _fold_expression(cond, constants)
            if isinstance(cond, Constant):
                return _fold_expression(
                    then_expr if cond.value else else_expr, constants
                )
            return Conditional(
                cond,
                _fold_expression(then_expr, constants),
                _fold_expression(else_expr, constants),
            )
        case BooleanOp(stops_at, left, right):
            left = _fold_expression(left, constants)
            if isinstance(left, Constant):
                return (
                    left
                    if bool(left.value) == stops_at
                    else _fold_expression(right, constants)
                )
            return BooleanOp(stops_at, left, _fold_expression(right, constants))
        case Apply(function, arguments):
            arguments = tuple(_fold_expression(arg, constants) for arg in arguments)
            if not all(isinstance(arg, Constant) for arg in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(arg.value for arg in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
    return expression


def _compile_block(block: Block) -> Callable[[Scope, RenderBuffer], None]:
    steps = [_compile_statement(statement) for statement in block]

    def render_block(scope: Scope, out: RenderBuffer) -> None:
        for step in steps:
            step(scope, out)

    return render_block


def _compile_statement(statement: Statement) -> Callable[[Scope, RenderBuffer], None]:
    match statement:
        case Write(value):
            value_fn = _compile_expression(value)
            return lambda scope, out: out.write(str(value_fn(scope)))
        case Branch(cond, then_body, else_body):
            cond_fn = _compile_expression(cond)
            then_fn = _compile_block(then_body)
            else_fn = _compile_block(else_body)
            return lambda scope, out: (then_fn if cond_fn(scope) else else_fn)(
                scope, out
            )
        case Generation(body):
            body_fn = _compile_block(body)

            def render_generation(scope: Scope, out: RenderBuffer) -> None:
                start, n_prior_spans = out.length, len(out.spans)
                body_fn(scope, out)
                out.spans[n_prior_spans:] = [(start, out.length)]

            return render_generation
    raise TemplateError(
        "the loop over the messages cannot stand inside a generation block"
    )


def _compile_expression(expression: Expression) -> Callable[[Scope], object]:
    match expression:
        case Variable(name):
            return operator.itemgetter(name)
        case Conditional(cond, then_expr, else_expr):
            cond_fn, then_fn, else_fn = map(
                _compile_expression, (cond, then_expr, else_expr)
            )
            return lambda scope: then_fn(scope) if cond_fn(scope) else else_fn(scope)
        case BooleanOp(stops_at, left, right):
            left_fn = _compile_expression(left)
            right_fn = _compile_expression(right)
            return lambda scope: (
                left_value
                if bool(left_value := left_fn(scope)) == stops_at
                else right_fn(scope)
            )
        case Apply(function, arguments):
            arg_fns = [_compile_expression(arg) for arg in arguments]
            return lambda scope: function(*(arg_fn(scope) for arg_fn in arg_fns))
    value = expression.value
    return lambda scope: value
