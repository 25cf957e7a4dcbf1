r"""Chat formatting with a small, sandboxed template language.

A template is text with `{{ value }}` outputs and `{% ... %}` tags:

    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == 'assistant' %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that training learns to write

Values are 'literals', turn.role, turn.text and turn.first, joined with `+`,
compared with == or !=, combined with `not`, `and`, `or`, and passed through
the filters `| escape`, `| trim` and `| lower`.  Nothing else can be reached.

Compiling parses the text into a syntax tree, folds constant parts, and turns
each node into a Python closure.  Rendering streams: a conversation of any
length is written turn by turn, never held whole."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Marks of the default template and of other common chat formats.  Inside texts they are escaped.
CONTROLS = ("<|start|>", "<|text|>", "<|end|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TEMPLATE = ("{% for turn in turns %}<|start|>{{ turn.role | escape }}<|text|>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}")
PIECE_CHARS = 1 << 16
PIECES = "conv_id long, piece int, formatted string, loss array<struct<start: int, end: int>>"

_PATHS = {"turn.role": "role", "turn.text": "text", "turn.first": "first"}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:'([^']*)'|([A-Za-z_][\w.]*)|(==|!=|[|+()]))")


def _between(controls: tuple[str, ...], slashes: str) -> re.Pattern:
    return re.compile("|".join(f"(?<={re.escape(c[0])}){slashes}(?={re.escape(c[1:])})" for c in controls))


_MARK, _MARKED = _between(CONTROLS, r"\\*"), _between(CONTROLS, r"\\+")


def escape(text: str) -> str:
    r"""`text` with a backslash after the first character of each control string
    (one more where there are some), so that none is left."""
    return _MARK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _MARKED.sub(lambda m: m[0][1:], text)


_FILTERS = {"escape": escape, "trim": str.strip, "lower": str.lower}


class TemplateError(ValueError):
    """The template isn't in the language."""


def _parse_value(source: str) -> tuple:
    """Syntax tree of an expression: ('const', x), ('path', key) or (operator, operands...)."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        if not (m := _TOKEN.match(source, at)):
            raise TemplateError(f"can't read {source[at:]!r}")
        tokens.append(("const", m[1]) if m[1] is not None else ("name", m[2]) if m[2] else ("sign", m[3]))
        at = m.end()
    tokens.append(("end", ""))

    def take(*wanted: str) -> str | None:
        return tokens.pop(0)[1] if tokens[0][0] != "const" and tokens[0][1] in wanted else None

    def binary(operand: Callable, *signs: str) -> tuple:
        left = operand()
        while sign := take(*signs):
            left = (sign, left, operand())
        return left

    def atom() -> tuple:
        if take("("):
            inner = either()
            if not take(")"):
                raise TemplateError("missing )")
        else:
            kind, x = tokens.pop(0)
            if kind == "const":
                inner = ("const", x)
            elif x in _PATHS:
                inner = ("path", _PATHS[x])
            else:
                raise TemplateError(f"unknown name {x!r}")
        while take("|"):
            name = tokens.pop(0)[1]
            if name not in _FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            inner = ("filter", inner, ("const", name))
        return inner

    def negated() -> tuple:
        return ("not", negated()) if take("not") else binary(lambda: binary(atom, "+"), "==", "!=")

    def either() -> tuple:
        return binary(lambda: binary(negated, "and"), "or")

    tree = either()
    if tokens[0][0] != "end":
        raise TemplateError(f"can't read {tokens[0][1]!r}")
    return tree


def parse(template: str) -> list[tuple]:
    """Syntax tree: a list of ('text', s), ('value', tree), ('for', body),
    ('generation', body) and ('if', condition, body, other)."""
    root: list[tuple] = []
    open_tags: list[tuple[str, list[tuple]]] = [("", root)]
    at = 0
    for m in _TAG.finditer(template):
        open_tags[-1][1].append(("text", template[at:m.start()]))
        at = m.end()
        tag = (m[2] or "").strip()
        word, _, rest = tag.partition(" ")
        body: list[tuple] = []
        if m[1] is not None:
            open_tags[-1][1].append(("value", _parse_value(m[1])))
        elif tag == "for turn in turns" or tag == "generation":
            open_tags[-1][1].append((word, body))
            open_tags.append((word, body))
        elif word == "if":
            other: list[tuple] = []
            open_tags[-1][1].append(("if", _parse_value(rest), body, other))
            open_tags += [("else", other), ("if", body)]
        elif tag == "else" and open_tags[-1][0] == "if":
            open_tags.pop()
        elif tag == "endif" and open_tags[-1][0] in ("if", "else"):
            if open_tags.pop()[0] == "if":
                open_tags.pop()
        elif tag in ("endfor", "endgeneration") and open_tags[-1][0] == tag[3:]:
            open_tags.pop()
        else:
            raise TemplateError(f"unexpected tag {tag!r}")
    if len(open_tags) > 1:
        raise TemplateError(f"{open_tags[-1][0]} isn't closed")
    return [*root, ("text", template[at:])]


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
    "filter": lambda x, name: _FILTERS[name](str(x)),
}


def _fold_value(tree: tuple) -> tuple:
    if tree[0] in ("const", "path"):
        return tree
    operands = [_fold_value(x) for x in tree[1:]]
    if all(x[0] == "const" for x in operands):
        return ("const", _OPERATORS[tree[0]](*[x[1] for x in operands]))
    return (tree[0], *operands)


def fold(body: list[tuple]) -> list[tuple]:
    """The same template with constant values computed, dead branches dropped
    and neighbouring texts joined."""
    out: list[tuple] = []
    for kind, *rest in body:
        nodes = [(kind, *rest)]
        if kind == "value" and (value := _fold_value(rest[0])):
            nodes = [("text", str(value[1]))] if value[0] == "const" else [("value", value)]
        elif kind in ("for", "generation"):
            nodes = [(kind, fold(rest[0]))]
        elif kind == "if":
            condition = _fold_value(rest[0])
            nodes = (fold(rest[1] if condition[1] else rest[2]) if condition[0] == "const"
                     else [("if", condition, fold(rest[1]), fold(rest[2]))])
        for node in nodes:
            if node[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + node[1])
            elif node != ("text", ""):
                out.append(node)
    return out


Turn = dict[str, object]
# What a template writes: text, and whether training learns it.  None ends a turn.
Written = Iterator[tuple[str, bool] | None]


def _value(tree: tuple) -> Callable[[Turn], object]:
    if tree[0] == "const":
        return lambda turn, x=tree[1]: x
    if tree[0] == "path":
        return lambda turn, key=tree[1]: turn.get(key, "")
    operate, operands = _OPERATORS[tree[0]], [_value(x) for x in tree[1:]]
    return lambda turn: operate(*[f(turn) for f in operands])


def _closure(body: list[tuple], loss: bool = False) -> Callable[[Turn, Iterator[Turn]], Written]:
    parts = []
    for kind, *rest in body:
        if kind == "text":
            parts.append(lambda turn, turns, x=(rest[0], loss): iter((x,)))
        elif kind == "value":
            parts.append(lambda turn, turns, f=_value(rest[0]): iter(((str(f(turn)), loss),)))
        elif kind == "generation":
            parts.append(_closure(rest[0], True))
        elif kind == "if":
            test, yes, no = _value(rest[0]), _closure(rest[1], loss), _closure(rest[2], loss)
            parts.append(lambda turn, turns, test=test, yes=yes, no=no: (yes if test(turn) else no)(turn, turns))
        else:
            inner = _closure(rest[0], loss)

            def loop(turn: Turn, turns: Iterator[Turn], inner=inner) -> Written:
                for each in turns:
                    yield from inner(each, iter(()))
                    yield None
            parts.append(loop)

    def run(turn: Turn, turns: Iterator[Turn]) -> Written:
        for part in parts:
            yield from part(turn, turns)
    return run


def compile_template(template: str = TEMPLATE) -> Callable[[Iterator[Turn]], Written]:
    """A function from turns (role, text, first) to what the template writes."""
    run = _closure(fold(parse(template)))
    return lambda turns: run({}, turns)


def _pieces(written: Written) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """Joins what is written into texts of whole turns with their loss spans."""
    parts, spans, n = [], [], 0
    for item in written:
        if item is None:
            if n >= PIECE_CHARS:
                yield "".join(parts), spans
                parts, spans, n = [], [], 0
            continue
        text, loss = item
        if loss:
            spans.append({"start": n, "end": n + len(text)})
        parts.append(text)
        n += len(text)
    yield "".join(parts), spans


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render `turns` (conv_id, turn, role, text) with `template`.

    Returns each conversation's text in pieces of whole turns, in order within
    their partition, with the spans (in characters of the piece) that training
    learns.  Nearly every conversation is one piece; a very long one streams
    through its task, which holds one piece at a time.  Null roles and texts are
    empty; rows with a null conv_id are one conversation; rows of equal turn are
    ordered by role and text.  Other columns are ignored."""
    compile_template(template)  # report mistakes before any task starts

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        out: list[dict] = []
        schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("formatted", pa.string()),
                            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

        def conversation(conv_id: int | None) -> Iterator[Turn]:
            nonlocal row
            first = True
            while row is not None and row["conv_id"] == conv_id:
                yield {"role": row["role"] or "", "text": row["text"] or "", "first": first}
                first, row = False, next(rows, None)

        size = 0
        while row is not None:
            conv_id = row["conv_id"]
            for piece, (text, loss) in enumerate(_pieces(run(conversation(conv_id)))):
                out.append({"conv_id": conv_id, "piece": piece, "formatted": text, "loss": loss})
                size += len(text)
                if size >= 64 * PIECE_CHARS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(render, PIECES)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in text of the default template."""
    for turn in formatted.split("<|end|>")[:-1]:
        role, _, text = turn.removeprefix("<|start|>").partition("<|text|>")
        yield unescape(role), unescape(text)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_TYPE = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in DIGESTS.split(", ")])


def read_back(pieces: DataFrame) -> DataFrame:
    r"""Digests of what the formatted texts say, one row per conversation.

    turns_sha256 covers role, \n, text, \n of every turn; loss_sha256 the texts
    that training learns.  `pieces` comes from `format_conversations` with the
    default template and is read in the order in which it was written."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out, row = [], next(rows, None)
        while row is not None:
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            conv_id, n_turns, n_learnt, n_chars = row["conv_id"], 0, 0, 0
            while row is not None and (not n_chars or row["piece"]):
                for role, text in read_turns(row["formatted"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["loss"]:
                    text = unescape(row["formatted"][span["start"]:span["end"]])
                    learnt.update(text.encode())
                    n_learnt += len(text)
                n_chars += len(row["formatted"])
                row = next(rows, None)
            out.append({"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": n_learnt,
                        "loss_sha256": learnt.hexdigest(), "formatted_chars": n_chars})
            if row is None or len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, _DIGEST_TYPE)
                out = []

    return pieces.mapInArrow(digest, DIGESTS)
