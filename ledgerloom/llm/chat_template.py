"""Render conversations through templates compiled to Python closures.

The language has text, ``{{ expression }}``, ``{% if %}`` / ``{% else %}`` / ``{% endif %}``, ``{% for x in xs %}`` /
``{% endfor %}`` and ``{% generation %}`` / ``{% endgeneration %}``, which marks what a model learns to write.
Expressions are strings, names, fields of dictionaries, ``loop.first`` and ``loop.last``, ``==``, ``!=``, ``+``,
``and``, ``or``, ``not``, parentheses and the filters below. There are no calls, attributes of Python objects or
imports, so a template can only read what it is given. It is parsed into a syntax tree, constant parts are folded, and each node becomes a closure.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)


class TemplateError(ValueError):
    """The template is not valid in this language."""


def escape(text: str) -> str:
    """Text in which no control string can begin; ``unescape`` gives it back exactly."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    return escape(text).replace("\n", "\\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass
class Output:
    """Rendered parts and the spans of the text that a model learns to write."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# Syntax tree: expressions are ("const", value), ("name", n), ("field", e, n), ("filter", e, n), ("not", e) and
# (operator, left, right); statements are ("text", s), ("print", e), ("if", e, then, else), ("for", n, e, body), ("generation", body).
Node = tuple

_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[+.|()]))", re.DOTALL)


class _Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append(("string" if m[1] else "name" if m[2] else "sign", m[1] or m[2] or m[3]))
            at = m.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "string" and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "name":
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def whole(self) -> Node:
        node = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def binary(self, level: int) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.unary()
        left = self.binary(level + 1)
        while sign := self.take(*levels[level]):
            left = fold((sign, left, self.binary(level + 1)))
        return left

    def unary(self) -> Node:
        if self.take("not"):
            return fold(("not", self.unary()))
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] == "string":
            node = ("const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), self.tokens[self.at][1][1:-1], flags=re.DOTALL))
            self.at += 1
        else:
            name = self.name()
            node = ("const", {"true": True, "false": False, "none": None}[name]) if name in ("true", "false", "none") else ("name", name)
        while sign := self.take(".", "|"):
            name = self.name()
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            node = fold(("field" if sign == "." else "filter", node, name))
        return node


_BINARY: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: _text(a) + _text(b),
}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Node) -> Node:
    """``node`` worked out already if all it needs is constant."""
    if node[0] != "field" and all(x[0] == "const" for x in node[1:] if isinstance(x, tuple)):
        return "const", evaluator(node)({})
    return node


def evaluator(node: Node) -> Callable[[dict], Any]:
    """A closure that works an expression out from the names it is given."""
    kind = node[0]
    if kind == "const":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, n=node[1]: names.get(n)
    inner = evaluator(node[1])
    if kind == "field":
        return lambda names, n=node[2]: value.get(n) if isinstance(value := inner(names), dict) else None
    if kind == "filter":
        return lambda names, f=FILTERS[node[2]]: f(_text(inner(names)))
    if kind == "not":
        return lambda names: not inner(names)
    other = evaluator(node[2])
    if kind == "and":
        return lambda names: inner(names) and other(names)
    if kind == "or":
        return lambda names: inner(names) or other(names)
    return lambda names, f=_BINARY[kind]: f(inner(names), other(names))


def parse(source: str) -> list[Node]:
    """The syntax tree of a template, with constant parts folded into text."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)
    return _block(pieces, 0, ())[0]


def _block(pieces: list[str], at: int, ends: tuple[str, ...]) -> tuple[list[Node], int]:
    """Statements up to one of ``ends``, and the place of that tag."""
    nodes: list[Node] = []

    def add(node: Node) -> None:
        if node[0] == "print" and node[1][0] == "const":
            node = "text", _text(node[1][1])
        if node[0] == "text" and nodes and nodes[-1][0] == "text":
            nodes[-1] = "text", nodes[-1][1] + node[1]
        elif node != ("text", ""):
            nodes.append(node)

    while at < len(pieces):
        piece = pieces[at]
        if piece.startswith("{{"):
            add(("print", _Expression(piece[2:-2]).whole()))
        elif piece.startswith("{%"):
            tag, _, rest = piece[2:-2].strip().partition(" ")
            if tag in ends and not rest:
                return nodes, at
            if tag == "if":
                test = _Expression(rest).whole()
                then, at = _block(pieces, at + 1, ("else", "endif"))
                otherwise: list[Node] = []
                if pieces[at][2:-2].strip() == "else":
                    otherwise, at = _block(pieces, at + 1, ("endif",))
                if test[0] == "const":
                    for node in then if test[1] else otherwise:
                        add(node)
                else:
                    add(("if", test, then, otherwise))
            elif tag == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
                body, at = _block(pieces, at + 1, ("endfor",))
                add(("for", m[1], _Expression(m[2]).whole(), body))
            elif tag == "generation" and not rest:
                body, at = _block(pieces, at + 1, ("endgeneration",))
                add(("generation", body))
            else:
                raise TemplateError(f"unexpected tag {piece!r}")
        else:
            add(("text", piece))
        at += 1
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return nodes, at


def _renderer(nodes: list[Node]) -> Callable[[dict, Output], None]:
    """One closure that runs those of all statements."""
    steps = [_step(node) for node in nodes]

    def render(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return render


def _step(node: Node) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out, text=node[1]: out.write(text)
    if kind == "generation":
        body = _renderer(node[1])

        def mark(names: dict, out: Output) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

        return mark
    value = evaluator(node[2] if kind == "for" else node[1])
    if kind == "print":
        return lambda names, out: out.write(_text(value(names)))
    if kind == "if":
        then, otherwise = _renderer(node[2]), _renderer(node[3])
        return lambda names, out: (then if value(names) else otherwise)(names, out)
    body = _renderer(node[3])

    def repeat(names: dict, out: Output) -> None:
        items = list(value(names) or ())
        for i, item in enumerate(items):
            body({**names, node[1]: item, "loop": {"first": i == 0, "last": i == len(items) - 1}}, out)

    return repeat


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names to the rendered text and the spans, in characters, that a model learns to write."""
    render = _renderer(parse(source))

    def run(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render(names, out)
        return "".join(out.parts), out.spans

    return run


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``spans`` (``start``, ``stop`` in characters) for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; the template sees ``messages`` with ``role`` and ``text``, in
    order of ``turn``, then role and text. Null roles and texts are empty, null turns come first, repeated rows are
    repeated turns, and rows without a ``conv_id`` make one conversation. Other columns are ignored.
    """
    compile_template(template)
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    @F.pandas_udf("formatted string, spans array<struct<start: int, stop: int>>")
    def render(messages: pd.Series) -> pd.DataFrame:
        run = compile_template(template)
        rows = [run({"messages": [dict(m) for m in own]}) for own in messages]
        return pd.DataFrame({"formatted": [t for t, _ in rows], "spans": [[{"start": a, "stop": b} for a, b in s] for _, s in rows]})

    return grouped.select("conv_id", render("messages").alias("r")).select("conv_id", "r.*")


_TURN = re.compile(
    rf"{re.escape(TURN_START)}((?:\\.|[^\\\n])*)\n((?:\\.|[^\\])*?){re.escape(TURN_END)}\n", re.DOTALL
)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts as they were before ``CHAT_TEMPLATE`` formatted them."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def describe_formatted(formatted: Column | str, spans: Column | str) -> Column:
    """Figures and digests read back from formatted conversations, to compare with what went in.

    ``turns_sha256`` digests role, newline, text, newline of every turn; ``loss_sha256`` all text within the spans.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def describe(texts: pd.Series, marked: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, marked):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["stop"]]) for s in own)
            rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return describe(formatted, spans)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe each from its formatted text."""
    formatted = format_conversations(turns)
    return formatted.select("conv_id", describe_formatted("formatted", "spans").alias("d")).select("conv_id", "d.*")
