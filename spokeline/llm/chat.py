"""Chat formatting checked by reading the result back.

Turns are written as `<|im_start|>role`, a line break, the text and `<|im_end|>`, another
line break. Each turn is parsed as written; if its text doesn't come back as it was, because
it holds a mark or something that looks escaped, a backslash goes into every `<|` of it. The
parser takes one backslash out again, so that the second form always comes back whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What a written text stood for."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    for plain, written in (("\\", "\\b"), ("\n", "\\n"), ("<", "\\l")):
        role = F.replace(role, F.lit(plain), F.lit(written))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, written in (("<", "\\l"), ("\n", "\\n"), ("\\", "\\b")):
        role = F.replace(role, F.lit(written), F.lit(plain))
    return role


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda p, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.regexp_replace(F.substr(piece, F.char_length(role) + 2), r"<\|im_end\|>\n\z", "")
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start, length in characters).

    turns: conv_id, turn, role, text. A null role or text is an empty one; turns with equal
    numbers follow each other by role, then text; repeated rows are turns of their own; a null
    conv_id is a conversation too. The spans cover the texts of the role to learn from, as
    written, without the marks. A conversation is one string and has to fit into one.
    """
    raw = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    written = lambda text: F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"), text, F.lit(END + "\n"))
    back = parse_turns(written(F.col("text")))
    same = (F.size(back) == 1) & (F.try_element_at(back, F.lit(1))["text"] == F.col("text")) & ~F.contains("text", F.lit(END))
    body = raw.withColumn("body", F.when(same, F.col("text")).otherwise(_escape(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (body.withColumn("written", written(F.col("body"))).withColumn("place", F.row_number().over(order))
              .withColumn("until", F.sum(F.char_length("written").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    length = F.char_length("body").cast("long")
    span = F.struct((F.col("until") - len(END) - 1 - length).alias("start"), length.alias("length"))
    parts = F.sort_array(F.collect_list(F.struct("place", "written")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(parts, lambda p: p["written"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"))
