"""A small sandboxed template language for chat formats.

Templates hold literal text and

* ``{{ expression }}`` - writes the value (null writes nothing),
* ``{% for name in expression %} ... {% endfor %}`` - with ``loop.index`` (from 1),
  ``loop.first`` and ``loop.last`` inside,
* ``{% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}``,
* ``{% generation %} ... {% endgeneration %}`` - marks what the model has to produce.

Expressions have string and whole-number literals, names, ``value.key``, ``+``, ``==``,
``!=``, ``not``, ``and``, ``or``, brackets and filters (``value | trim``).  Keys are looked
up in dictionaries only and filters come from a fixed table, so a template reaches
nothing beyond the values it is given.

:func:`compile_template` parses the source into a tree, folds constant parts and returns
a generator function built from nested closures.  Rendering streams: a loop reads its
values one ahead, so a conversation of any length is rendered in the memory of one turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

ESCAPED = re.compile(r"[\\<>]")
ESCAPE_PAIR = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Puts a backslash before every backslash and angle bracket, so no text can spell a control mark."""
    return ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return ESCAPE_PAIR.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower,
}


class TemplateError(ValueError):
    """The template source is not valid."""


class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Key(NamedTuple):
    of: Any
    key: str


class Call(NamedTuple):
    """An operation on values: an operator sign or ``|filter``."""
    op: str
    args: tuple


class Write(NamedTuple):
    value: Any


class If(NamedTuple):
    test: Any
    then: list
    other: list


class For(NamedTuple):
    name: str
    over: Any
    body: list


class Generation(NamedTuple):
    body: list


def _text(value: Any) -> str:
    return "" if value is None else str(value)


OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    **{f"|{name}": (lambda f: lambda a: f(_text(a)))(f) for name, f in FILTERS.items()},
}

TOKEN = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<word>[A-Za-z_]\w*)|(?P<sign>==|!=|[-+.|()]))""")


class _Expression:
    """Recursive-descent parser: or < and < not < comparison < plus < filter < key < atom."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("word", "sign") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def parse(self) -> Any:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def chain(self, below: Callable, *signs: str) -> Any:
        tree = below()
        while sign := self.take(*signs):
            tree = Call(sign, (tree, below()))
        return tree

    def either(self) -> Any:
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self) -> Any:
        if self.take("not"):
            return Call("not", (self.negated(),))
        return self.chain(lambda: self.chain(self.filtered, "+"), "==", "!=")

    def filtered(self) -> Any:
        tree = self.atom()
        while sign := self.take(".", "|"):
            kind, word = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "word" or sign == "|" and word not in FILTERS:
                raise TemplateError(f"unknown name after {sign!r}: {word!r}")
            tree = Key(tree, word) if sign == "." else Call(f"|{word}", (tree,))
        return tree

    def atom(self) -> Any:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        kind, value = self.tokens.pop(0) if self.tokens else ("", "")
        if kind == "string":
            return Const(value[1:-1])
        if kind == "number":
            return Const(int(value))
        if kind == "word":
            return Name(value)
        raise TemplateError(f"expected a value, found {value!r}")


TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)


def parse_template(source: str) -> list:
    """The syntax tree of a template: a list of Write, If, For and Generation nodes."""
    body: list = []
    stack: list[tuple[str, list]] = [("", body)]  # closing tag awaited, statements so far
    at = 0
    for tag in TAG.finditer(source):
        if tag.start() > at:
            stack[-1][1].append(Write(Const(source[at:tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            stack[-1][1].append(Write(_Expression(tag[1]).parse()))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            name, _, over = rest.strip().partition(" in ")
            if not name.strip().isidentifier() or not over.strip():
                raise TemplateError(f"expected 'for name in values': {rest!r}")
            node: Any = For(name.strip(), _Expression(over).parse(), [])
            stack[-1][1].append(node)
            stack.append(("endfor", node.body))
        elif word == "if":
            node = If(_Expression(rest).parse(), [], [])
            stack[-1][1].append(node)
            stack.append(("endif", node.then))
        elif word in ("elif", "else") and stack[-1][0] == "endif":
            stack.pop()
            holder = next(s for s in reversed(stack[-1][1]) if isinstance(s, If))
            while holder.other and isinstance(holder.other[-1], If):
                holder = holder.other[-1]
            if word == "elif":
                holder.other.append(If(_Expression(rest).parse(), [], []))
                stack.append(("endif", holder.other[-1].then))
            else:
                stack.append(("endif", holder.other))
        elif word == "generation":
            node = Generation([])
            stack[-1][1].append(node)
            stack.append(("endgeneration", node.body))
        elif len(stack) > 1 and word == stack[-1][0]:
            stack.pop()
        else:
            raise TemplateError(f"unexpected tag {word!r}")
    if len(stack) > 1:
        raise TemplateError(f"missing {stack[-1][0]!r}")
    if at < len(source):
        body.append(Write(Const(source[at:])))
    return body


def fold(node: Any) -> Any:
    """Evaluates constant operations, drops branches that cannot run and joins adjacent literal text."""
    if isinstance(node, Call):
        args = tuple(fold(a) for a in node.args)
        if all(isinstance(a, Const) for a in args):
            return Const(OPERATIONS[node.op](*(a.value for a in args)))
        return Call(node.op, args)
    if isinstance(node, Key):
        return Key(fold(node.of), node.key)
    if isinstance(node, Write):
        value = fold(node.value)
        return Write(Const(_text(value.value)) if isinstance(value, Const) else value)
    if isinstance(node, For):
        return For(node.name, fold(node.over), fold(node.body))
    if isinstance(node, Generation):
        return Generation(fold(node.body))
    if isinstance(node, If):
        return If(fold(node.test), fold(node.then), fold(node.other))
    if not isinstance(node, list):
        return node
    out: list = []
    for part in map(fold, node):
        chosen = (part.then if part.test.value else part.other) if isinstance(part, If) and isinstance(part.test, Const) else [part]
        for p in chosen:
            if out and isinstance(p, Write) and isinstance(p.value, Const) and isinstance(out[-1], Write) and isinstance(out[-1].value, Const):
                out[-1] = Write(Const(out[-1].value.value + p.value.value))
            else:
                out.append(p)
    return out


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    if isinstance(node, Key):
        def lookup(scope, of=_value(node.of), key=node.key):
            held = of(scope)
            return held.get(key) if isinstance(held, dict) else None
        return lookup
    args = [_value(a) for a in node.args]
    if node.op in ("and", "or"):
        left, right = args
        return (lambda scope: left(scope) and right(scope)) if node.op == "and" else (lambda scope: left(scope) or right(scope))
    operation = OPERATIONS[node.op]
    if len(args) == 1:
        return lambda scope, a=args[0]: operation(a(scope))
    return lambda scope, a=args[0], b=args[1]: operation(a(scope), b(scope))


Piece = tuple[str, bool]


def _run(body: list, marked: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_statement(node, marked) for node in body]

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return run


def _statement(node: Any, marked: bool) -> Callable[[dict], Iterable[Piece]]:
    if isinstance(node, Write):
        if isinstance(node.value, Const):
            piece = [(node.value.value, marked)]
            return lambda scope: piece
        value = _value(node.value)
        return lambda scope: [(_text(value(scope)), marked)]
    if isinstance(node, Generation):
        return _run(node.body, True)
    if isinstance(node, If):
        test, then, other = _value(node.test), _run(node.then, marked), _run(node.other, marked)
        return lambda scope: then(scope) if test(scope) else other(scope)
    over, body, name = _value(node.over), _run(node.body, marked), node.name

    def loop(scope: dict) -> Iterator[Piece]:
        values, end = iter(over(scope) or ()), object()
        index, value = 1, next(values, end)
        while value is not end:
            following = next(values, end)
            yield from body({**scope, name: value, "loop": {"index": index, "first": index == 1, "last": following is end}})
            index, value = index + 1, following
    return loop


def compile_template(source: str) -> Callable[[dict], Iterator[Piece]]:
    """The renderer of ``source``: given the values by name, it yields (text, is generated) in order."""
    return _run(fold(parse_template(source)), False)
