"""Chat templates compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``for``, ``if``/``elif``/``else`` and
``generation``, which marks what a model learns to write. It is parsed into a syntax tree, constant
parts are evaluated once, and the rest becomes closures. Expressions know names, constants,
``a.b`` and ``a['b']`` as items of mappings, comparisons, ``and``/``or``/``not``, ``+``, choices and
the filters below, which apply to all that stands before them; nothing in a template can reach Python attributes or functions.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Strings that must not occur in a message: this template's own and those of common others.
CONTROLS = (START, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = ("{% for m in messages %}" + START + "{{ m.role | escape }}" + TEXT
            + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
              "{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}")

Output = list[str | bool]
Block = Callable[[dict, Output], None]

# A control string starts with a character that no control string has further on, so two never overlap.
INTACT = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, or one more."""
    return INTACT.sub(r"\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub("", text)


FILTERS: dict[str, Callable] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
OPERATORS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
             ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class Constant:
    """An expression whose value is known when the template is compiled."""

    def __init__(self, value):
        self.value = value

    def __call__(self, names: dict):
        return self.value


def _folded(make: Callable, *parts: Callable) -> Callable:
    """A closure over ``parts``, or its value at once if they are constant."""
    run = lambda names: make(*(part(names) for part in parts))
    return Constant(run({})) if all(isinstance(part, Constant) for part in parts) else run


def _expression(node: ast.expr) -> Callable:
    match node:
        case ast.Constant(value=value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=of, attr=key) | ast.Subscript(value=of, slice=ast.Constant(value=key)):
            return _folded(lambda x: x[key], _expression(of))
        case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _folded(FILTERS[name], _expression(value))
        case ast.BinOp(left=a, op=ast.Add(), right=b):
            return _folded(operator.add, _expression(a), _expression(b))
        case ast.UnaryOp(op=ast.Not(), operand=a):
            return _folded(operator.not_, _expression(a))
        case ast.Compare(left=a, ops=[op], comparators=[b]) if type(op) in OPERATORS:
            return _folded(OPERATORS[type(op)], _expression(a), _expression(b))
        case ast.BoolOp(op=op, values=values):
            parts, stop = [_expression(v) for v in values], isinstance(op, ast.Or)

            def run(names: dict):
                for part in parts:
                    if bool(value := part(names)) == stop:
                        break
                return value

            return Constant(run({})) if all(isinstance(p, Constant) for p in parts) else run
        case ast.IfExp(test=test, body=a, orelse=b):
            test, a, b = map(_expression, (test, a, b))
            if isinstance(test, Constant):
                return a if test.value else b
            return lambda names: a(names) if test(names) else b(names)
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _parse(source: str) -> Callable:
    return _expression(ast.parse(source.strip(), mode="eval").body)


def _sequence(blocks: list[Block | str]) -> Block:
    """One closure for several, neighbouring texts joined."""
    joined: list[Block | str] = []
    for block in blocks:
        if isinstance(block, str) and joined and isinstance(joined[-1], str):
            joined[-1] += block
        else:
            joined.append(block)
    steps = [(lambda names, out, text=b: out.append(text)) if isinstance(b, str) else b for b in joined if b != ""]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return steps[0] if len(steps) == 1 else run


def _blocks(parts: Iterator[str], *ends: str) -> tuple[Block, str]:
    """What comes up to one of the tags ``ends``, and that tag."""
    blocks: list[Block | str] = []
    for part in parts:
        if part.startswith("{{"):
            value = _parse(part[2:-2])
            blocks.append(str(value.value) if isinstance(value, Constant)
                          else lambda names, out, value=value: out.append(str(value(names))))
        elif not part.startswith("{%"):
            blocks.append(part)
        else:
            tag, _, rest = part[2:-2].strip().partition(" ")
            if tag in ends:
                return _sequence(blocks), f"{tag} {rest}"
            if tag == "for" and (loop := re.fullmatch(r"([a-z_]\w*) in (.+)", rest.strip())):
                blocks.append(_loop(loop[1], _parse(loop[2]), _blocks(parts, "endfor")[0]))
            elif tag == "if":
                blocks.append(_choice(_parse(rest), parts))
            elif tag == "generation":
                body = _blocks(parts, "endgeneration")[0]
                blocks += [lambda names, out: out.append(True), body, lambda names, out: out.append(False)]
            else:
                raise ValueError(f"unexpected tag: {part}")
    if ends:
        raise ValueError(f"missing {ends[0]}")
    return _sequence(blocks), ""


def _loop(name: str, items: Callable, body: Block) -> Block:
    def run(names: dict, out: Output) -> None:
        for item in items(names):
            body({**names, name: item}, out)

    return run


def _choice(test: Callable, parts: Iterator[str]) -> Block:
    then, tag = _blocks(parts, "elif", "else", "endif")
    other = _sequence([])
    if tag.startswith("elif"):
        other = _choice(_parse(tag[4:]), parts)
    elif tag.startswith("else"):
        other = _blocks(parts, "endif")[0]
    if isinstance(test, Constant):
        return then if test.value else other
    return lambda names, out: (then if test(names) else other)(names, out)


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to their text and the spans, in characters, of generated parts."""
    body, _ = _blocks(iter([p for p in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S) if p]))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out: Output = []
        body({"messages": messages}, out)
        text, spans, at = [], [], 0
        for part in out:
            if part is True:
                start = at
            elif part is False:
                spans.append((start, at))
            else:
                text.append(part)
                at += len(part)
        return "".join(text), spans

    return render


def read_back(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation in the default template."""
    return [tuple(unescape(x) for x in turn.split(TEXT)) for turn in text.removeprefix(START).removesuffix(END).split(END + START) if text]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``text`` and ``generated`` (start and end of each generated part) per conversation.

    ``turns`` has a row for each message: ``conv_id``, ``turn``, ``role`` and ``text``. Messages are
    ordered by turn, null first, then role and text; repeated rows stay. Null roles and texts are
    empty. Rows without a ``conv_id`` form a conversation.
    """
    compile_template(template)
    message = F.struct("turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    whole = (turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(message)).alias("messages")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [render(messages) for messages in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], span)], ["conv_id", "text", "generated"])

    return whole.mapInArrow(run, "conv_id bigint, text string, generated array<struct<start: bigint, end: bigint>>")
