"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` outputs and ``{% %}`` statements:
``for x in messages``, ``if`` / ``elif`` / ``else``, and ``generation``, which
marks what a model is trained to produce.  It is parsed to a syntax tree, constant
parts are folded, and the tree becomes nested Python closures, so rendering a
conversation parses nothing.  Expressions are a closed subset (names, fields, text,
comparisons, ``and``, ``or``, ``not``, ``+``); a template can neither call nor import.

Whatever comes from a conversation is escaped on output, so a text that spells a
control string cannot end its own turn, and the escape can be undone.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that tokenizers of chat models read as control tokens.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: Word joiner: invisible, without width, and rare in text.  It splits control strings.
GUARD = "⁠"

TEMPLATE = (
    "{% for message in messages %}" + START + "{{ message.role }}" + MIDDLE
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    + "{% else %}{{ message.text }}{% endif %}" + END + "{% endfor %}"
)

_ESCAPED = re.compile("|".join(map(re.escape, (*CONTROL, GUARD))))
_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_COMPARE = {ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b}


def escape(text: str) -> str:
    """``text`` with a guard inside every control string, and every guard of its own doubled."""
    return _ESCAPED.sub(lambda found: found[0][0] + GUARD + found[0][1:], text)


def unescape(text: Column) -> Column:
    """Undo ``escape``: of each run of guards every second one stays."""
    return F.regexp_replace(text, f"{GUARD}({GUARD}?)", "$1")


class Page:
    """Rendered parts, their length, and the spans inside generation blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Step = Callable[[dict[str, Any], Page], None]


def _expression(source: str) -> tuple[Callable[[dict[str, Any]], Any], bool]:
    """A closure that evaluates ``source``, and whether it is constant."""

    def build(node: ast.expr) -> tuple[Callable[[dict[str, Any]], Any], bool]:
        match node:
            case ast.Constant(value=str() | int() | bool() as value):
                return (lambda names: value), True
            case ast.Name(id=name):
                return (lambda names: names[name]), False
            case ast.Attribute(value=ast.Name(id=name), attr=field):
                return (lambda names: names[name][field]), False
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                (a, fixed_a), (b, fixed_b) = build(left), build(right)
                made = lambda names: a(names) + b(names)
                fixed = fixed_a and fixed_b
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
                (a, fixed_a), (b, fixed_b), test = build(left), build(right), _COMPARE[type(op)]
                made = lambda names: test(a(names), b(names))
                fixed = fixed_a and fixed_b
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                a, fixed = build(inner)
                made = lambda names: not a(names)
            case ast.BoolOp(op=op, values=values):
                built = [build(value) for value in values]
                join = all if isinstance(op, ast.And) else any
                made = lambda names: join(f(names) for f, _ in built)
                fixed = all(constant for _, constant in built)
            case _:
                raise ValueError(f"not allowed in a template expression: {ast.unparse(node)}")
        if fixed:
            value = made({})
            return (lambda names: value), True
        return made, False

    return build(ast.parse(source.strip(), mode="eval").body)


def parse(source: str) -> list[tuple]:
    """Syntax tree of a template: ``text``, ``output``, ``for``, ``if`` and ``generation`` nodes."""
    root: list[tuple] = []
    open_blocks: list[tuple[str, list[tuple]]] = [("", root)]
    for piece in filter(None, _TAGS.split(source)):
        body = open_blocks[-1][1]
        if piece.startswith("{{"):
            body.append(("output", piece[2:-2]))
            continue
        if not piece.startswith("{%"):
            body.append(("text", piece))
            continue
        word, _, rest = piece[2:-2].strip().partition(" ")
        if word == "for":
            name, _, items = rest.partition(" in ")
            node = ("for", name.strip(), items, [])
            body.append(node)
            open_blocks.append((word, node[3]))
        elif word == "if":
            node = ("if", [(rest, [])])
            body.append(node)
            open_blocks.append((word, node[1][0][1]))
        elif word in ("elif", "else") and open_blocks[-1][0] == "if":
            open_blocks.pop()
            branches = open_blocks[-1][1][-1][1]
            branches.append((rest if word == "elif" else "True", []))
            open_blocks.append(("if", branches[-1][1]))
        elif word == "generation":
            node = ("generation", [])
            body.append(node)
            open_blocks.append((word, node[1]))
        elif word == f"end{open_blocks[-1][0]}" and len(open_blocks) > 1:
            open_blocks.pop()
        else:
            raise ValueError(f"unexpected template statement: {piece}")
    if len(open_blocks) > 1:
        raise ValueError(f"template block is not closed: {open_blocks[-1][0]}")
    return root


def _fold(nodes: list[tuple]) -> list[tuple]:
    """Turn constant outputs to text, drop branches that cannot be taken, join neighbouring text."""
    folded: list[tuple] = []

    def add(node: tuple) -> None:
        if node[0] == "text" and folded and folded[-1][0] == "text":
            node = ("text", folded.pop()[1] + node[1])
        folded.append(node)

    for node in nodes:
        if node[0] == "output":
            value, constant = _expression(node[1])
            add(("text", str(value({}))) if constant else ("output", value))
        elif node[0] == "if":
            branches = []
            for condition, body in node[1]:
                test, constant = _expression(condition)
                if not constant or test({}):
                    branches.append((test, constant, _fold(body)))
                if constant and test({}):
                    break
            if branches and branches[0][1]:
                for inner in branches[0][2]:
                    add(inner)
            elif branches:
                add(("if", [(test, body) for test, _, body in branches]))
        elif node[0] == "for":
            add(("for", node[1], _expression(node[2])[0], _fold(node[3])))
        elif node[0] == "generation":
            add(("generation", _fold(node[1])))
        else:
            add(node)
    return folded


def _closures(nodes: list[tuple]) -> Step:
    steps: list[Step] = []
    for node in nodes:
        match node:
            case ("text", text):
                steps.append(lambda names, page, text=text: page.write(text))
            case ("output", value):
                steps.append(lambda names, page, value=value: page.write(escape(str(value(names)))))
            case ("if", branches):
                built = [(test, _closures(body)) for test, body in branches]

                def choose(names: dict[str, Any], page: Page, built=built) -> None:
                    for test, body in built:
                        if test(names):
                            return body(names, page)

                steps.append(choose)
            case ("for", name, items, body):
                inner = _closures(body)

                def loop(names: dict[str, Any], page: Page, name=name, items=items, inner=inner) -> None:
                    found = items(names)
                    for i, item in enumerate(found):
                        inner({**names, name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(found) - 1}}, page)

                steps.append(loop)
            case ("generation", body):
                inner = _closures(body)

                def mark(names: dict[str, Any], page: Page, inner=inner) -> None:
                    start = page.length
                    inner(names, page)
                    page.spans.append((start, page.length))

                steps.append(mark)

    def run(names: dict[str, Any], page: Page) -> None:
        for step in steps:
            step(names, page)

    return run


def compile_template(source: str) -> Callable[[list[dict[str, str]]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (``role``, ``text``) to the rendered text and its generation spans, in code points."""
    run = _closures(_fold(parse(source)))

    def render(messages: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        page = Page()
        run({"messages": messages}, page)
        return "".join(page.parts), page.spans

    return render


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One training text per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the ``(start, end)`` code
    points to train on.  Turns go by ``turn``, nulls first; turns with equal numbers go by role and text, and repeated rows are repeated
    turns.  A null role or text is empty.  Rows with a null ``conv_id`` make one conversation; no rows give no rows.
    """

    @pandas_udf("struct<formatted:string,loss_spans:array<struct<start:int,end:int>>>")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for batch in batches:
            rows = [render([{"role": m["role"], "text": m["text"]} for m in messages]) for messages in batch]
            yield pd.DataFrame(
                {"formatted": [text for text, _ in rows], "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in rows]}
            )

    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("_messages"))
        .select("conv_id", rendered("_messages").alias("_out")).select("conv_id", "_out.*")
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a text rendered by the default template, as they were."""
    turn = "(?s)" + "(.*?)".join(rf"\Q{mark}\E" for mark in (START, MIDDLE, END))
    roles, texts = (F.regexp_extract_all(formatted, F.lit(turn), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, as it was."""
    marked = F.transform(loss_spans, lambda span: F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))
    return F.array_join(F.transform(marked, unescape), "")
