r"""Chat template with a reversible grammar.

A conversation is the sequence of its turns, each written as ::

    ### Assistant: text
    </turn>

``### `` and ``</turn>`` are control strings. ``parse`` reads a formatted
conversation back: a control string counts only if no backslash precedes it,
and inside a text one backslash before a control string is an escape.
Formatting checks every turn against that parser: a text that does not come
back as it went in gets one backslash before each of its control strings (and
before their backslashes), which always does. The whole conversation is then
parsed again and compared with its source.

Turns are ordered by number, null first, then role and text, so repeated turn
numbers give a fixed order. Null texts and roles count as empty; a null
conversation id is a conversation of its own. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex.llm.text import let

#: Roles written as words of their own; other roles are URL-encoded after "=".
ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}

_OPEN, _CLOSE = "### ", "\n</turn>\n"
_CONTROL = "(### |</turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)(\\*+)" + _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+)" + _CONTROL, "$1$2")


def _label(role: Column) -> Column:
    label = F.concat(F.lit("="), F.url_encode(role))
    for name, written in ROLE_LABELS.items():
        label = F.when(role == name, written).otherwise(label)
    return label


def _role(label: Column) -> Column:
    role = F.when(label.startswith("="), F.url_decode(F.substr(label, F.lit(2))))
    for name, written in ROLE_LABELS.items():
        role = F.when(label == written, name).otherwise(role)
    return role


def _frame(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), _label(role), F.lit(": "), text, F.lit(_CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``.

    A turn that breaks the grammar has a null role or text.
    """
    def turn(written: Column) -> Column:
        label = F.regexp_extract(written, "^### ([^: ]+): ", 1)
        text = F.substr(written, F.length(label) + len(_OPEN) + 3)
        return F.struct(_role(label).alias("role"), F.when(
            ~text.rlike(r"(?<!\\)" + _CONTROL), unescape(text)).alias("text"))

    pieces = F.split(formatted, _CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``formatted`` is the text to train on; ``loss_mask`` marks the texts of
    role ``learn_from`` in it as spans of UTF-8 bytes; ``round_trips`` says
    whether parsing gives back the source.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"))
    plain = turns.select("conv_id", "turn", source.alias("source"))
    role, text = F.col("source.role"), F.col("source.text")
    survives = parse(_frame(role, text)) == F.array("source")
    written = plain.withColumn(
        "text", F.when(F.coalesce(survives, F.lit(False)), text).otherwise(escape(text)))
    framed = written.withColumn("piece", _frame(role, F.col("text")))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "source").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = framed.withColumns({
        "position": F.row_number().over(so_far),
        "end": F.sum(F.octet_length("piece")).over(so_far)})
    size = F.octet_length("text")
    span = F.struct((F.col("end") - size - len(_CLOSE)).cast("int").alias("start"),
                    size.alias("length"))
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "position", "source", "piece", F.when(role == learn_from, span).alias("span")
    ))).alias("turns"))
    formatted = gathered.select(
        "conv_id", F.col("turns.source").alias("source"),
        F.array_join("turns.piece", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_mask"))
    return formatted.select("conv_id", "formatted", "loss_mask", F.coalesce(
        parse(F.col("formatted")) == F.col("source"), F.lit(False)).alias("round_trips"))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return let(formatted.cast("binary"), lambda whole: F.array_join(F.transform(
        loss_mask, lambda s: unescape(F.substring(
            whole, s["start"] + 1, s["length"]).cast("string"))), ""))
