"""Chat templates: a small, sandboxed template language, compiled to Python closures.

The language has ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}``, ``{% generation %}`` and ``{# comments #}``.  Expressions have strings,
whole numbers, names, fields (``m.role``), ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``,
brackets, and the filters a template is compiled with (``m.text | escape``).  There are no
calls and no attributes of Python objects, so a template can only read what it is given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}", re.S)
_TOKENS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[|+().]))""", re.S)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

#: A node of an expression: its kind and parts.  ``("text", value)`` is a constant.
Node = tuple
#: Renders with the variables' values, and appends text to the output.
Step = Callable[[dict, "Output"], None]


class TemplateError(ValueError):
    """A template that the language doesn't allow."""


class Output:
    """Rendered text, and the spans of it that a model is to generate."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


class _Expression:
    """Parses one expression; constant parts are worked out at once."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.tokens: list[tuple[str, str]] = []
        self.filters = filters
        at = 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 20]!r}")
            self.tokens.append((("text", "number", "name", "mark")[found.lastindex - 1], found[found.lastindex]))
            at = found.end()

    def parse(self) -> Node:
        node = self.any_of()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("mark", "name") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def any_of(self) -> Node:
        node = self.all_of()
        while self.take("or"):
            node = fold(("or", node, self.all_of()))
        return node

    def all_of(self) -> Node:
        node = self.negation()
        while self.take("and"):
            node = fold(("and", node, self.negation()))
        return node

    def negation(self) -> Node:
        return fold(("not", self.negation())) if self.take("not") else self.comparison()

    def comparison(self) -> Node:
        node = self.total()
        while mark := self.take("==", "!="):
            node = fold((mark, node, self.total()))
        return node

    def total(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = fold(("+", node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name" or name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            node = fold(("filter", node, self.filters[name]))
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.any_of()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
            return node
        kind, token = self.tokens.pop(0) if self.tokens else ("", "")
        if kind == "text":
            return "text", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S)
        if kind == "number":
            return "text", int(token)
        if kind != "name":
            raise TemplateError(f"a value is missing before {token!r}")
        node: Node = ("name", token)
        while self.take("."):
            kind, field = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name":
                raise TemplateError("a field's name is missing")
            node = ("field", node, field)
        return node


def fold(node: Node) -> Node:
    """The node's value as a constant, if all that it depends on is constant."""
    parts = [p for p in node[1:] if isinstance(p, tuple)]
    return ("text", evaluator(node)({})) if all(p[0] == "text" for p in parts) else node


def evaluator(node: Node) -> Callable[[dict], object]:
    """A closure that gives an expression's value for variables; unknown ones are None."""
    kind = node[0]
    if kind == "text":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, name=node[1]: names.get(name)
    left = evaluator(node[1])
    if kind == "field":
        return lambda names, name=node[2]: found.get(name) if isinstance(found := left(names), dict) else None
    if kind == "filter":
        return lambda names, apply=node[2]: apply(as_text(left(names)))
    if kind == "not":
        return lambda names: not left(names)
    right = evaluator(node[2])
    return {
        "or": lambda names: left(names) or right(names),
        "and": lambda names: left(names) and right(names),
        "==": lambda names: left(names) == right(names),
        "!=": lambda names: left(names) != right(names),
        "+": lambda names: as_text(left(names)) + as_text(right(names)),
    }[kind]


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def parse(source: str, filters: dict[str, Callable[[str], str]]) -> list[Node]:
    """The template's syntax tree, with constant text joined and constant branches chosen."""
    root: list[Node] = []
    open_blocks: list[tuple[str, list[Node]]] = [("", root)]
    at = 0
    expression = lambda text: _Expression(text, filters).parse()
    for tag in _TAGS.finditer(source):
        body = open_blocks[-1][1]
        add_text(body, source[at:tag.start()])
        at = tag.end()
        if tag[1] is not None:
            node = expression(tag[1])
            add_text(body, as_text(node[1])) if node[0] == "text" else body.append(("print", node))
        if tag[2] is None:
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            loop = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not loop:
                raise TemplateError(f"not a loop: {rest!r}")
            open_blocks.append(("endfor", inner := []))
            body.append(("for", loop[1], expression(loop[2]), inner))
        elif word == "if":
            open_blocks.append(("endif", inner := []))
            body.append(("if", [(expression(rest), inner)]))
        elif word in ("elif", "else") and open_blocks[-1][0] == "endif":
            open_blocks[-1] = ("endif", inner := [])
            open_blocks[-2][1][-1][1].append((expression(rest) if word == "elif" else ("text", True), inner))
        elif word == "generation":
            if any(end == "endgeneration" for end, _ in open_blocks):
                raise TemplateError("a generation block within another")
            open_blocks.append(("endgeneration", inner := []))
            body.append(("generation", inner))
        elif word == open_blocks[-1][0]:
            open_blocks.pop()
            outer = open_blocks[-1][1]
            if word == "endif":
                choose(outer)
        else:
            raise TemplateError(f"unexpected {word!r}")
    add_text(open_blocks[-1][1], source[at:])
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]!r} is missing")
    return root


def add_text(body: list[Node], text: str) -> None:
    """Append constant text, to the constant text before it if there is any."""
    if body and body[-1][0] == "text":
        text = body.pop()[1] + text
    if text:
        body.append(("text", text))


def choose(body: list[Node]) -> None:
    """Drop branches of the last node that can't be taken, and the choice if one always is."""
    branches = [b for b in body.pop()[1] if b[0][0] != "text" or b[0][1]]
    sure = next((k for k, b in enumerate(branches) if b[0][0] == "text"), None)
    if sure == 0:
        for node in branches[0][1]:
            add_text(body, node[1]) if node[0] == "text" else body.append(node)
    elif branches:
        body.append(("if", branches if sure is None else branches[:sure + 1]))


def compile_body(body: list[Node]) -> Step:
    """One closure for a list of nodes."""
    steps = [compile_node(node) for node in body]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return steps[0] if len(steps) == 1 else run


def compile_node(node: Node) -> Step:
    kind = node[0]
    if kind == "text":
        return lambda names, out, text=node[1]: out.add(text)
    if kind == "print":
        value = evaluator(node[1])
        return lambda names, out: out.add(as_text(value(names)))
    if kind == "generation":
        inner = compile_body(node[1])

        def generation(names: dict, out: Output) -> None:
            start = out.size
            inner(names, out)
            out.spans.append((start, out.size))

        return generation
    if kind == "if":
        branches = [(evaluator(test), compile_body(inner)) for test, inner in node[1]]

        def choice(names: dict, out: Output) -> None:
            for test, inner in branches:
                if test(names):
                    return inner(names, out)

        return choice
    items, inner, name = evaluator(node[2]), compile_body(node[3]), node[1]

    def loop(names: dict, out: Output) -> None:
        for item in items(names) or ():
            inner(names | {name: item}, out)

    return loop


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's variables that returns text and its generated spans."""
    run = compile_body(parse(source, filters))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(names, out)
        return "".join(out.parts), out.spans

    return render


class Escaper:
    """Keeps control strings out of texts: a backslash after their first character.

    A control string that has backslashes there already gets one more, so that
    :meth:`undo` gives back every text.  First characters must not occur further on in any
    control string.
    """

    def __init__(self, controls: Iterable[str]):
        controls = list(controls)
        if any(len(c) < 2 or c[1] == "\\" or first in c[1:] for c in controls for first in {x[0] for x in controls}):
            raise ValueError("control strings need two characters, the first in no other place")
        of = lambda least: re.compile("|".join(rf"(?<={re.escape(c[0])})\\{least}(?=\\*{re.escape(c[1:])})" for c in controls))
        self._add = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in controls))
        self._drop = of("")

    def apply(self, text: str) -> str:
        return self._add.sub(r"\\", text)

    def undo(self, text: str) -> str:
        return self._drop.sub("", text)
