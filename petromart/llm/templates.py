"""A small sandboxed template language for rendering conversations.

Templates hold text, ``{{ expressions }}`` and the blocks ``for``, ``if`` /
``elif`` / ``else``, ``set`` and ``generation`` (text the model is to learn).
A template sees only the values passed to it: names, the keys of mappings,
items by number (``messages[0]``, ``messages[1:]``), literals, comparisons,
``and`` / ``or`` (which stop at the first deciding value) / ``not``, ``+`` on
texts and numbers, ``%`` on numbers, ``is defined`` and ``is none``, and the
filters handed to the compiler.  Of calls there are ``text.strip()`` and
``raise_exception(text)``; there are no Python attributes.

As chat templates expect, a line break right after a block tag and spaces
before one that begins its line are left out.

A template is parsed into a syntax tree, constant parts are folded, and the
rest becomes nested Python closures.  Rendering is lazy: it pulls messages one
at a time, so a conversation of any length needs the memory of a few turns
(see ``OnePass``).
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice

Filters = Mapping[str, Callable[[str], str]]
Piece = tuple[bool, str]  # whether the text is under a generation marker, and the text

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[-+%|.:()\[\]=]))""", re.S)
_CONSTANTS = {name: value for word, value in (("true", True), ("false", False), ("none", None)) for name in (word, word.capitalize())}
_ESCAPED = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template breaks the rules of the language, refuses its input, or asks for a value that is not there."""


class MissingValue(TemplateError):
    """A name, key or item that is not there."""


class OnePass:
    """Items that are read one at a time and looped over once; the first ``held`` can also be had by number at any time."""

    def __init__(self, items: Iterable, held: int = 2):
        self._items, self._held, self._head, self._looped = iter(items), held, [], False

    def __getitem__(self, at: int) -> object:
        if at >= self._held:
            raise TemplateError(f"only the first {self._held} items can be had by number")
        self._head.extend(islice(self._items, max(0, at + 1 - len(self._head))))
        return self._head[at]

    def __iter__(self) -> Iterator:
        if self._looped:
            raise TemplateError("these items can be looped over only once")
        self._looped = True
        for at in range(self._held):
            try:
                yield self[at]
            except IndexError:
                return
        yield from self._items


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A pure function of other expressions."""

    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Decide:
    """``left`` if its truth is ``stop``, else ``right``: ``or`` stops at a true value, ``and`` at a false one."""

    left: object
    right: object
    stop: bool


@dataclass(frozen=True)
class Defined:
    value: object


@dataclass(frozen=True)
class Emit:
    value: object


@dataclass(frozen=True)
class Assign:
    name: str
    value: object


@dataclass(frozen=True)
class Branch:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _key_of(value: object, key: object) -> object:
    if isinstance(value, Mapping) and key in value:
        return value[key]
    if isinstance(value, (list, tuple, OnePass)) and type(key) is int:
        try:
            return value[key]
        except IndexError:
            pass
    raise MissingValue(f"no key {key!r}")


def _from_item(value: object, start: object) -> Iterator:
    """The items of ``value`` from number ``start`` on."""
    if not isinstance(value, (list, tuple, OnePass)) or type(start) is not int:
        raise TemplateError("only lists can be cut, and only at a number")
    return islice(value, start, None)


def _remainder(a: object, b: object) -> int:
    if not isinstance(a, int) or not isinstance(b, int) or not b:
        raise TemplateError("% needs two numbers, the second not 0")
    return a % b


def _refuse(message: object) -> None:
    raise TemplateError(str(message))


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, token = self.tokens[0]
        if kind != "text" and token in wanted:
            self.tokens.pop(0)
            return token
        return None

    def need(self, kind: str, token: str | None = None) -> str:
        found = self.tokens.pop(0)
        if found[0] != kind or token not in (None, found[1]):
            raise TemplateError(f"expected {token or kind}, found {found[1]!r}")
        return found[1]

    def whole(self) -> object:
        value = self.either()
        self.need("end")
        return value

    def either(self) -> object:
        left = self.both()
        while self.take("or"):
            left = Decide(left, self.both(), True)
        return left

    def both(self) -> object:
        left = self.negation()
        while self.take("and"):
            left = Decide(left, self.negation(), False)
        return left

    def negation(self) -> object:
        return Apply(operator.not_, (self.negation(),)) if self.take("not") else self.comparison()

    def comparison(self) -> object:
        left = self.total()
        if self.take("is"):
            negated, test = self.take("not"), self.need("name")
            if test not in ("defined", "none"):
                raise TemplateError(f"unknown test {test!r}")
            found = Defined(left) if test == "defined" else Apply(lambda value: value is None, (left,))
            return Apply(operator.not_, (found,)) if negated else found
        sign = self.take("==", "!=")
        return Apply(operator.eq if sign == "==" else operator.ne, (left, self.total())) if sign else left

    def total(self) -> object:
        left = self.product()
        while self.take("+"):
            left = Apply(operator.add, (left, self.product()))
        return left

    def product(self) -> object:
        left = self.filtered()
        while self.take("%"):
            left = Apply(_remainder, (left, self.filtered()))
        return left

    def filtered(self) -> object:
        value = self.primary()
        while self.take("|"):
            name = self.need("name")
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(self.filters[name], (value,))
        return value

    def primary(self) -> object:
        if self.take("("):
            value = self.either()
            self.need("sign", ")")
        else:
            kind, token = self.tokens.pop(0)
            if kind == "text":
                value = Const(re.sub(r"\\(.)", lambda m: _ESCAPED.get(m[1], m[1]), token[1:-1], flags=re.S))
            elif kind == "number":
                value = Const(int(token))
            elif token == "raise_exception" and self.take("("):
                value = Apply(_refuse, (self.either(),))
                self.need("sign", ")")
            elif kind == "name":
                value = Const(_CONSTANTS[token]) if token in _CONSTANTS else Name(token)
            else:
                raise TemplateError(f"expected a value, found {token!r}")
        while sign := self.take(".", "["):
            if sign == ".":
                name = self.need("name")
                if name == "strip" and self.take("("):
                    self.need("sign", ")")
                    value = Apply(str.strip, (value,))
                else:
                    value = Apply(_key_of, (value, Const(name)))
            else:
                key = self.either()
                value = Apply(_from_item if self.take(":") else _key_of, (value, key))
                self.need("sign", "]")
        return value


class _Template:
    """Parser of the blocks of a template."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.parts = filters, []
        trim, line_starts, after_block = False, True, False
        for part in _TAGS.split(source):
            is_tag = part.startswith(("{{", "{%"))
            if is_tag:
                if self.parts and self.parts[-1][0] == "text":
                    before = self.parts[-1][1]
                    if part[2] == "-":
                        before = before.rstrip()
                    elif part[1] == "%":
                        before = re.sub(r"(\A|\n)[ \t]+\Z" if line_starts else r"(\n)[ \t]+\Z", r"\1", before)
                    self.parts[-1] = ("text", before)
                trim, after_block = part[-3] == "-", part[1] == "%"
                self.parts.append((part[:2], part[2:-2].strip("-").strip()))
            else:
                line_starts = not self.parts or after_block and part.startswith("\n")
                self.parts.append(("text", part.lstrip() if trim else part.removeprefix("\n") if after_block else part))

    def value(self, source: str) -> object:
        return _Expression(source, self.filters).whole()

    def body(self, *ends: str) -> tuple[tuple, str]:
        """The statements up to one of the tags in ``ends``, and that tag."""
        out = []
        while self.parts:
            kind, inside = self.parts.pop(0)
            word, _, rest = inside.partition(" ")
            if kind == "text":
                out.append(Emit(Const(inside)))
            elif kind == "{{":
                out.append(Emit(self.value(inside)))
            elif word in ends:
                return tuple(out), inside
            elif word == "if":
                out.append(self.branch(rest))
            elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
                out.append(Loop(m[1], self.value(m[2]), self.body("endfor")[0]))
            elif word == "set" and (m := re.fullmatch(r"(\w+)\s*=\s*(.+)", rest, re.S)):
                out.append(Assign(m[1], self.value(m[2])))
            elif word == "generation":
                out.append(Generation(self.body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {inside!r}")
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return tuple(out), ""

    def branch(self, test: str) -> Branch:
        then, end = self.body("elif", "else", "endif")
        if end.startswith("elif"):
            return Branch(self.value(test), then, (self.branch(end[4:]),))
        return Branch(self.value(test), then, self.body("endif")[0] if end == "else" else ())


def _text(value: object) -> str:
    return "" if value is None else str(value)


def fold(node: object) -> object:
    """The expression with every part that holds only constants computed."""
    if isinstance(node, Decide):
        left, right = fold(node.left), fold(node.right)
        if isinstance(left, Const):
            return left if bool(left.value) == node.stop else right
        return Decide(left, right, node.stop)
    if not isinstance(node, Apply):
        return node
    arguments = tuple(map(fold, node.arguments))
    if node.function is not _refuse and all(isinstance(a, Const) for a in arguments):
        return Const(node.function(*(a.value for a in arguments)))
    return Apply(node.function, arguments)


def fold_body(body: tuple) -> tuple:
    """The statements with constants folded, known branches chosen and adjacent texts joined."""
    out: list = []
    for s in body:
        if isinstance(s, Emit):
            value = fold(s.value)
            out.append(Emit(Const(_text(value.value)) if isinstance(value, Const) else value))
        elif isinstance(s, Assign):
            out.append(Assign(s.name, fold(s.value)))
        elif isinstance(s, Loop):
            out.append(Loop(s.name, fold(s.items), fold_body(s.body)))
        elif isinstance(s, Generation):
            out.append(Generation(fold_body(s.body)))
        else:
            test = fold(s.test)
            if isinstance(test, Const):
                out.extend(fold_body(s.then if test.value else s.otherwise))
            else:
                out.append(Branch(test, fold_body(s.then), fold_body(s.otherwise)))
    joined: list = []
    for constant, group in groupby(out, lambda s: isinstance(s, Emit) and isinstance(s.value, Const)):
        joined.extend([Emit(Const("".join(s.value.value for s in group)))] if constant else group)
    return tuple(s for s in joined if s != Emit(Const("")))


def _is_there(value: Callable[[dict], object]) -> Callable[[dict], bool]:
    def run(names: dict) -> bool:
        try:
            value(names)
        except MissingValue:
            return False
        return True

    return run


def _value(node: object) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda names: node.value
    if isinstance(node, Name):
        return lambda names: _key_of(names, node.name)
    if isinstance(node, Decide):
        left, right = _value(node.left), _value(node.right)
        return lambda names: right(names) if bool(first := left(names)) != node.stop else first
    if isinstance(node, Defined):
        return _is_there(_value(node.value))
    function, arguments = node.function, tuple(map(_value, node.arguments))
    return lambda names: function(*(a(names) for a in arguments))


def _with_last(items: Iterable) -> Iterator[tuple[object, bool]]:
    """Each item and whether it is the last, looking one item ahead."""
    items = iter(items)
    for item in items:
        for following in items:
            yield item, False
            item = following
        yield item, True


def _closure(s: object) -> Callable[[dict, bool], Iterator[Piece]]:
    if isinstance(s, Emit):
        value = _value(s.value)

        def run(names: dict, generated: bool) -> Iterator[Piece]:
            yield generated, _text(value(names))
    elif isinstance(s, Assign):
        value = _value(s.value)

        def run(names: dict, generated: bool) -> Iterator[Piece]:
            names[s.name] = value(names)
            yield from ()
    elif isinstance(s, Generation):
        body = _body(s.body)

        def run(names: dict, generated: bool) -> Iterator[Piece]:
            yield from body(names, True)
    elif isinstance(s, Branch):
        test, then, otherwise = _value(s.test), _body(s.then), _body(s.otherwise)

        def run(names: dict, generated: bool) -> Iterator[Piece]:
            yield from (then if test(names) else otherwise)(names, generated)
    else:
        items, body = _value(s.items), _body(s.body)

        def run(names: dict, generated: bool) -> Iterator[Piece]:
            for i, (item, last) in enumerate(_with_last(items(names))):
                inner = names | {s.name: item, "loop": {"index0": i, "index": i + 1, "first": not i, "last": last}}
                yield from body(inner, generated)
    return run


def _body(body: tuple) -> Callable[[dict, bool], Iterator[Piece]]:
    closures = tuple(map(_closure, body))

    def run(names: dict, generated: bool) -> Iterator[Piece]:
        for closure in closures:
            yield from closure(names, generated)

    return run


def compile_template(source: str, filters: Filters) -> Callable[..., Iterator[Piece]]:
    """A function that renders ``source`` for the names it is given, piece by piece."""
    run = _body(fold_body(_Template(source, filters).body()[0]))
    return lambda **names: run(names, False)
