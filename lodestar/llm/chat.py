"""Chat formatting: renders conversations through a template and marks what the model must produce."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.template import compile_template, unescape

TURN_END = "</turn>\n"
#: Every turn between marks; role and text escaped, so neither can spell a mark.
TURN_TEMPLATE = (
    "{% for message in messages %}<turn {{ message.role | escape }}>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
#: Characters after which a run of equally marked text is handed on.
PART_CHARS = 1 << 16
ROWS_PER_BATCH = 2000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "")
        if len(held) >= ROWS_PER_BATCH or chars >= 64 * PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Formats each conversation of ``turns`` (conv_id, turn, role, text) with ``template``.

    Returns ``conv_id, part, text, generated``: the parts of a conversation in order make its
    formatted text, and ``generated`` is the loss mask.  The rows of a conversation follow one
    another inside a partition.

    The template sees ``messages``, each with ``role`` and ``text``, by turn (ties by role, then
    text; a null turn first).  Null roles and texts are empty; rows with a null conv_id form one
    conversation; repeated rows are turns of their own; an empty table gives no rows; columns
    beyond the four are ignored.

    The order of a conversation's turns is part of its result, so its rows stream through one
    task - sorted by Spark, which spills, and rendered one turn at a time - whatever its length.
    """
    render = compile_template(template)
    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", pa.int64() if id_type.typeName() in ("long", "integer") else pa.string()),
                        ("part", pa.int64()), ("text", pa.string()), ("generated", pa.bool_())])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            number, held, chars, mark = 0, [], 0, False
            for text, generated in render({"messages": rows}):
                if held and (generated != mark or chars >= PART_CHARS):
                    yield {"conv_id": conv, "part": number, "text": "".join(held), "generated": mark}
                    number, held, chars = number + 1, [], 0
                held.append(text)
                chars, mark = chars + len(text), generated
            if held:
                yield {"conv_id": conv, "part": number, "text": "".join(held), "generated": mark}

    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(lambda batches: _batches(parts(batches), schema),
                              f"conv_id {id_type.simpleString()}, part long, text string, generated boolean")


def _read_back(parts: Iterator[dict], on_turn: Callable[[str, str], None], on_loss: Callable[[str], None]) -> int:
    """Reads formatted parts in order: calls ``on_turn`` with each role and text and ``on_loss`` with
    each generated text, and returns the number of formatted characters."""
    rest, chars = [], 0
    for part in parts:
        chars += len(part["text"])
        if part["generated"]:
            on_loss(unescape(part["text"]))
        rest.append(part["text"])
        if TURN_END in part["text"]:
            *turns, tail = "".join(rest).split(TURN_END)
            rest = [tail]
            for turn in turns:
                role, _, text = turn.removeprefix("<turn ").partition(">") if "\\>" not in turn else _split_head(turn)
                on_turn(unescape(role), unescape(text))
    return chars


def _split_head(turn: str) -> tuple[str, str, str]:
    """As ``partition('>')``, at the first bracket that no backslash escapes."""
    at = len("<turn ")
    while turn[at] != ">":
        at += 2 if turn[at] == "\\" else 1
    return turn[len("<turn "):at], ">", turn[at + 1:]


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Reads conversations formatted with :data:`TURN_TEMPLATE` back and sums each up in one row.

    ``n_turns``, ``turns_sha256`` (role, newline, text, newline of every turn), ``loss_chars`` and
    ``loss_sha256`` (the text under the loss mask, unescaped) and ``formatted_chars``.  A changed
    digest shows that a template or its escaping lost something.  ``parts`` must come straight
    from :func:`format_conversations`, whose row order it relies on.
    """
    id_type = parts.schema["conv_id"].dataType

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            turns, loss, count, chars = hashlib.sha256(), hashlib.sha256(), [0], [0]

            def on_turn(role: str, text: str) -> None:
                turns.update(f"{role}\n{text}\n".encode())
                count[0] += 1

            def on_loss(text: str) -> None:
                loss.update(text.encode())
                chars[0] += len(text)

            formatted = _read_back(rows, on_turn, on_loss)
            yield {"conv_id": conv, "n_turns": count[0], "turns_sha256": turns.hexdigest(), "loss_chars": chars[0],
                   "loss_sha256": loss.hexdigest(), "formatted_chars": formatted}

    schema = pa.schema([("conv_id", pa.int64() if id_type.typeName() in ("long", "integer") else pa.string()),
                        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return parts.mapInArrow(lambda batches: _batches(digests(batches), schema),
                            f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                            "loss_sha256 string, formatted_chars long")
