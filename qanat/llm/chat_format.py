r"""Format conversations as training text that reads back exactly.

A turn is written as ``<turn>role<say>text</turn>`` and a line feed. Most texts can stand
there as they are. To find those that cannot, every conversation is parsed again after it is
written, and the turns found are compared with the source. In each turn that differs, control
strings get a backslash (``<\say>``; one that has some already gets one more), and the whole
is written and parsed again, until both are identical. The first turn that differs cannot have
been escaped yet, so each pass settles at least one, and there are never more passes than turns.

All of it is Spark expressions on one row for each conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAY, END = "<turn>", "<say>", "</turn>\n"
_CONTROL = r"(\\*(?:turn|say|/turn)>)"

TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """Control strings in ``text`` with one more backslash."""
    return F.regexp_replace(text, "<" + _CONTROL, r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given; a text without escapes stays as it is."""
    return F.regexp_replace(text, r"<\\" + _CONTROL, "<$1")


def render(written: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(written, lambda w: F.concat(
        F.lit(START), w["role"], F.lit(SAY), w["text"], F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation; a turn that does not begin as one has a null role."""
    pieces = F.split(formatted, END)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, SAY, 1)
        role = F.when(F.startswith(piece, F.lit(START)), unescape(F.substring(head, F.lit(len(START) + 1), F.length(head))))
        text = F.substring(piece, F.length(head) + len(SAY) + 1, F.length(piece))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)  # nothing follows the last end


def write_until_identical(turns: Column) -> Column:
    """The turns as they are written: escaped where they would not read back otherwise."""
    def state(written: Column) -> Column:
        return F.struct(written.cast(TURNS).alias("written"), (parse(render(written)) == turns).alias("same"))

    def next_pass(s: Column) -> Column:
        found = parse(render(s["written"]))

        def settle(turn: Column, i: Column) -> Column:
            escaped = F.struct(escape(turn["role"]).alias("role"), escape(turn["text"]).alias("text"))
            return F.when(F.get(found, i).eqNullSafe(turn), F.get(s["written"], i)).otherwise(escaped)

        return state(F.transform(turns, settle))

    return F.aggregate(turns, state(turns), lambda s, _: F.when(s["same"], s).otherwise(next_pass(s)), lambda s: s["written"])


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, segments) of each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. The text of all segments, joined, is the formatted
    conversation; a model learns from those whose ``loss`` is true, which hold the texts of the role
    ``learn_from``. Turns are ordered by ``turn``, null first, then by role and text; repeated rows are
    turns of their own. A null role or text counts as empty, and rows without a conv_id are left out.
    Each conversation is one row and must fit into memory.
    """
    def segments(w: Column) -> Column:
        def segment(text: Column, loss: bool) -> Column:
            return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

        head = F.concat(F.lit(START), w["role"], F.lit(SAY))
        return (F.when(w["role"] == learn_from, F.array(segment(head, False), segment(w["text"], True), segment(F.lit(END), False)))
                .otherwise(F.array(segment(F.concat(head, w["text"], F.lit(END)), False))))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (turns.filter("conv_id is not null").groupBy("conv_id").agg(in_order.alias("turns"))
            .withColumn("written", write_until_identical(F.col("turns")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten(F.transform("written", segments)).alias("segments")))


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, loss_text) from nothing but the segments: what a model sees and learns."""
    learned = F.filter("segments", lambda s: s["loss"])
    return (formatted.withColumn("formatted", F.array_join("segments.text", ""))
            .select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                    F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "").alias("loss_text")))
