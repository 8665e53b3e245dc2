"""A small template language for chat formats, compiled to Python closures.

A template has plain text, ``{{ expression }}``, and blocks: ``{% for x in list %}``,
``{% if %}`` with ``{% elif %}`` and ``{% else %}``, and ``{% generation %}``, which marks what
a model should learn to write.  Each block ends with ``{% end... %}``.  Expressions know texts, whole
numbers, names, ``item.key``, ``==``, ``!=``, ``~`` (join as text), ``and``, ``or``, ``not``, brackets
and ``value | filter``.  In a loop ``loop.first``, ``loop.last`` and ``loop.index`` (from 1) are known.

A template can reach only the values and filters it is given: there are no calls,
no attributes of Python objects and no assignments.  Parts that don't depend on the
values are worked out when the template is compiled.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[.()|~]))""")
WORDS = {"and", "or", "not", "in"}

Filters = Mapping[str, Callable[[str], str]]


class TemplateError(ValueError):
    """The template isn't written in this language, or names something it wasn't given."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Item:
    of: object
    key: str


@dataclass(frozen=True)
class Apply:
    filter: str
    to: object


@dataclass(frozen=True)
class Operation:
    sign: str
    left: object
    right: object = None


@dataclass(frozen=True)
class Print:
    value: object


@dataclass(frozen=True)
class Branch:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Output:
    """What a template has written so far, and the spans to learn from, in characters."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def as_text(value: object) -> str:
    return "" if value is None else str(value)


class Expression:
    """Parses the text of one expression."""

    def __init__(self, text: str) -> None:
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            found = TOKENS.match(text, at)
            if not found:
                raise TemplateError(f"can't read {text[at:]!r}")
            self.tokens.append(found.group(0).strip())
            at = found.end()
        self.at = 0

    def next(self) -> str:
        return self.tokens[self.at] if self.at < len(self.tokens) else ""

    def take(self, *wanted: str) -> str:
        token = self.next()
        if not token or (wanted and token not in wanted):
            raise TemplateError(f"expected {' or '.join(wanted) or 'a value'}, found {token or 'the end'!r}")
        self.at += 1
        return token

    def name(self) -> str:
        token = self.take()
        if not token.isidentifier() or token in WORDS:
            raise TemplateError(f"{token!r} isn't a name")
        return token

    def whole(self) -> object:
        found = self.binary(0)
        if self.next():
            raise TemplateError(f"can't use {self.next()!r} here")
        return found

    def binary(self, level: int) -> object:
        """``or`` binds least, then ``and``, ``not``, comparisons and ``~``."""
        signs = (("or",), ("and",), (), ("==", "!="), ("~",))
        if level == len(signs):
            return self.filtered()
        if level == 2:
            return Operation(self.take(), self.binary(2)) if self.next() == "not" else self.binary(3)
        found = self.binary(level + 1)
        while self.next() in signs[level]:
            found = Operation(self.take(), found, self.binary(level + 1))
        return found

    def filtered(self) -> object:
        token = self.take()
        if token == "(":
            found = self.binary(0)
            self.take(")")
        elif token[0] in "\"'":
            found = Constant(ast.literal_eval(token))
        elif token.isdigit():
            found = Constant(int(token))
        else:
            self.at -= 1
            found = Name(self.name())
        while self.next() in (".", "|"):
            found = Item(found, self.name()) if self.take() == "." else Apply(self.name(), found)
        return found


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for tag in TAGS.finditer(template):
        pieces += [("text", template[at : tag.start()]), ("print", tag[1]) if tag[1] is not None else ("block", tag[2])]
        at = tag.end()
    pieces.append(("text", template[at:]))
    pieces.reverse()
    tree, end = _body(pieces)
    if end:
        raise TemplateError(f"{end!r} closes nothing")
    return tree


def _body(pieces: list[tuple[str, str]]) -> tuple[tuple, str]:
    """Nodes up to the block that ends or splits this body, and what that block says."""
    nodes = []
    while pieces:
        kind, text = pieces.pop()
        if kind == "text":
            nodes.append(Print(Constant(text)))
            continue
        if kind == "print":
            nodes.append(Print(Expression(text).whole()))
            continue
        word, _, rest = text.strip().partition(" ")
        if word == "if":
            nodes.append(_branch(rest, pieces))
        elif word == "for":
            parts = Expression(rest)
            name = parts.name()
            parts.take("in")
            nodes.append(Loop(name, parts.whole(), _closed(pieces, "endfor")))
        elif word == "generation" and not rest:
            nodes.append(Generation(_closed(pieces, "endgeneration")))
        else:
            return tuple(nodes), text.strip()
    return tuple(nodes), ""


def _closed(pieces: list[tuple[str, str]], end: str) -> tuple:
    body, found = _body(pieces)
    if found != end:
        raise TemplateError(f"expected {end}, found {found or 'the end'!r}")
    return body


def _branch(condition: str, pieces: list[tuple[str, str]]) -> Branch:
    then, end = _body(pieces)
    word, _, rest = end.partition(" ")
    if word == "elif":
        otherwise = (_branch(rest, pieces),)
    elif end == "else":
        otherwise = _closed(pieces, "endif")
    elif end == "endif":
        otherwise = ()
    else:
        raise TemplateError(f"expected endif, found {end or 'the end'!r}")
    return Branch(Expression(condition).whole(), then, otherwise)


OPERATIONS = {
    "==": lambda a, b: a() == b(), "!=": lambda a, b: a() != b(), "~": lambda a, b: as_text(a()) + as_text(b()),
    "and": lambda a, b: a() and b(), "or": lambda a, b: a() or b(), "not": lambda a, _: not a(),
}


def fold(node: object, filters: Filters) -> object:
    """An expression with everything worked out that no value can change."""
    if isinstance(node, Item):
        return Item(fold(node.of, filters), node.key)
    if isinstance(node, Apply):
        if node.filter not in filters:
            raise TemplateError(f"there is no filter {node.filter!r}")
        to = fold(node.to, filters)
        return Constant(filters[node.filter](as_text(to.value))) if isinstance(to, Constant) else Apply(node.filter, to)
    if isinstance(node, Operation):
        left, right = fold(node.left, filters), fold(node.right, filters)
        if isinstance(left, Constant) and (right is None or isinstance(right, Constant)):
            return Constant(OPERATIONS[node.sign](lambda: left.value, lambda: right.value))
        return Operation(node.sign, left, right)
    return node


def fold_body(nodes: tuple, filters: Filters) -> tuple:
    """Statements with constant branches chosen and neighbouring texts joined."""
    found: list[object] = []
    for node in nodes:
        if isinstance(node, Branch):
            condition = fold(node.condition, filters)
            then, otherwise = fold_body(node.then, filters), fold_body(node.otherwise, filters)
            new = (then if condition.value else otherwise) if isinstance(condition, Constant) else (Branch(condition, then, otherwise),)
        elif isinstance(node, Loop):
            new = (Loop(node.name, fold(node.over, filters), fold_body(node.body, filters)),)
        elif isinstance(node, Generation):
            new = (Generation(fold_body(node.body, filters)),)
        else:
            value = fold(node.value, filters)
            new = (Print(Constant(as_text(value.value)) if isinstance(value, Constant) else value),)
        for one in new:
            constant = isinstance(one, Print) and isinstance(one.value, Constant)
            if constant and found and isinstance(found[-1], Print) and isinstance(found[-1].value, Constant):
                found[-1] = Print(Constant(found[-1].value.value + one.value.value))
            elif not constant or one.value.value:
                found.append(one)
    return tuple(found)


def _value(node: object, known: frozenset[str], filters: Filters) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda _: node.value
    if isinstance(node, Name):
        if node.name not in known:
            raise TemplateError(f"there is no value {node.name!r}")
        return lambda values: values[node.name]
    if isinstance(node, Item):
        of = _value(node.of, known, filters)

        def item(values: dict) -> object:
            found = of(values)
            if not isinstance(found, dict):
                raise TemplateError(f"{node.key!r} is asked of something without keys")
            return found.get(node.key)

        return item
    if isinstance(node, Apply):
        use, to = filters[node.filter], _value(node.to, known, filters)
        return lambda values: use(as_text(to(values)))
    operation, left = OPERATIONS[node.sign], _value(node.left, known, filters)
    right = _value(node.right, known, filters) if node.right else None
    return lambda values: operation(lambda: left(values), lambda: right(values))


def _statement(node: object, known: frozenset[str], filters: Filters) -> Callable[[dict, Output], None]:
    if isinstance(node, Print):
        if isinstance(node.value, Constant):
            return lambda _, out: out.write(node.value.value)
        value = _value(node.value, known, filters)
        return lambda values, out: out.write(as_text(value(values)))
    if isinstance(node, Branch):
        condition = _value(node.condition, known, filters)
        then, otherwise = _sequence(node.then, known, filters), _sequence(node.otherwise, known, filters)
        return lambda values, out: (then if condition(values) else otherwise)(values, out)
    if isinstance(node, Generation):
        body = _sequence(node.body, known, filters)

        def generation(values: dict, out: Output) -> None:
            start = out.length
            body(values, out)
            out.spans.append((start, out.length))

        return generation
    over, body = _value(node.over, known, filters), _sequence(node.body, known | {node.name, "loop"}, filters)

    def loop(values: dict, out: Output) -> None:
        items = over(values)
        if not isinstance(items, list):
            raise TemplateError(f"{node.name!r} can't go through something that isn't a list")
        for at, item in enumerate(items, 1):
            body(values | {node.name: item, "loop": {"first": at == 1, "last": at == len(items), "index": at}}, out)

    return loop


def _sequence(nodes: tuple, known: frozenset[str], filters: Filters) -> Callable[[dict, Output], None]:
    steps = [_statement(node, known, filters) for node in nodes]

    def run(values: dict, out: Output) -> None:
        for step in steps:
            step(values, out)

    return run


def compile_template(template: str, names: set[str], filters: Filters) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the values of ``names`` to the text and its spans to learn from."""
    run = _sequence(fold_body(parse(template), filters), frozenset(names), filters)

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(values, out)
        return "".join(out.parts), out.spans

    return render
