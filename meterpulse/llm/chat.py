"""Chat formatting that can be read back exactly, as DataFrame expressions only.

A turn is ``### role: text </turn>`` and a line break. A backslash before a control
string, a colon of a role or another backslash makes it ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterpulse.llm.common import prepare

END = " </turn>\n"


def _escaped(text: Column) -> Column:
    for control in ("\\", "</turn>", "### "):
        text = F.replace(text, F.lit(control), F.lit("\\" + control))
    return text


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<#:])", "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), F.replace(_escaped(role), F.lit(":"), F.lit("\\:")), F.lit(": "), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of formatted text: an array of ``role`` and ``text``."""
    turns = F.split(formatted, END, -1)
    role = r"(?s)^### ((?:[^\\:]|\\.)*+): "
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        _plain(F.regexp_extract(turn, role, 1)).alias("role"),
        _plain(F.regexp_replace(turn, role, "")).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``formatted`` text and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every turn is rendered as it is
    and parsed again; where that does not give the same single turn, or where a
    control string would show, its text is escaped. ``loss_spans`` are start (from 1)
    and length of each assistant text. ``round_trip`` says that the whole text parses
    to the source.

    Null roles and texts are empty; turns are ordered by ``turn``, nulls first, then role
    and text; repeated rows are turns of their own; a null ``conv_id`` is one
    conversation. Other columns are ignored.
    """
    prepare(turns.sparkSession)
    role, text, raw = F.col("role"), F.col("text"), F.col("raw")
    same = parse(raw) == F.array(F.struct(role.alias("role"), text.alias("text")))
    shown = text.contains("</turn>") | text.contains("### ")
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("raw", render(role, text))
            .withColumn("line", F.when(same & ~shown, raw).otherwise(render(role, _escaped(text))))
            .withColumn("body", F.length(F.when(same & ~shown, text).otherwise(_escaped(text))))
            .withColumn("place", F.row_number().over(before))
            .withColumn("end", F.sum(F.length("line")).over(before.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.struct((F.col("end") - len(END) - F.col("body") + 1).cast("int").alias("start"),
                    F.col("body").alias("length"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("place", "line", "role", "text", F.when(role == "assistant", span).alias("span")))).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.line", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        F.transform("turns", lambda x: F.struct(x.role.alias("role"), x.text.alias("text"))).alias("source")
    ).select("conv_id", "formatted", "loss_spans", (parse(F.col("formatted")) == F.col("source")).alias("round_trip"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns, loss text and their digests, from the formatted text and its loss spans alone."""
    turns = F.transform("parsed", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n")))
    loss = F.transform("loss_spans", lambda x: _plain(F.substr(F.col("formatted"), x.start, x.length)))
    return (formatted.withColumn("parsed", parse(F.col("formatted"))).withColumn("loss", F.array_join(loss, ""))
            .select("conv_id", F.size("parsed").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "round_trip"))
