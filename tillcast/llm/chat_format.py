"""Formats conversations as chat-template windows of a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns. Every span
becomes one window: the conversation's system turn, a limited repetition of the turns before the
span, and the span itself. Only assistant texts that a window shows for the first time are
training targets. All of it is built from DataFrame expressions.

The template writes a turn as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. A backslash is put before the bar of every ``<|`` in a text (and one more where there
are some already), so that no text can open or close a turn, and reading back restores it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_written(role: Column) -> Column:
    """A role ends at the line break, so line breaks in it are written as %0A and % as %25."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_read(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def quarter_of_bytes(turn: Column) -> Column:
    """About one token for four bytes of UTF-8."""
    return F.ceil(F.octet_length(turn) / 4)


def format_windows(turns: DataFrame, budget: int = 2048, history_tokens: int = 256,
                   history_turns: int = 2,
                   tokens: Callable[[Column], Column] = quarter_of_bytes) -> DataFrame:
    """Turn ``conv_id, turn, role, text`` rows into formatted windows.

    Returns ``conv_id``, ``window`` (from 1), ``text``, ``n_repeated`` (turns shown before, which
    come first) and ``targets``: the [start, length] in code points of each text under the loss.

    A window holds at most ``budget`` tokens, counted by ``tokens`` over the written turn, but a
    turn is never cut: one that does not fit beside the system turn gets a window of its own.
    Turns go by ``turn`` (null last), then role and text; repeated rows are turns of their own. Null roles and
    texts count as empty, and rows with a null ``conv_id`` as one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    written = F.concat(F.lit(START), _role_written(role), F.lit("\n"), escaped(text), F.lit(END))
    conversation = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), written.alias("piece"))
    rows = rows.select(
        "*", F.row_number().over(conversation).alias("place"),
        F.first(F.when(F.col("role") == "system", F.col("piece"))).over(conversation).alias("system"))
    leads = (F.col("place") == 1) & F.col("system").isNotNull()
    rows = rows.select("conv_id", "role", "piece", "place", "system", leads.alias("leads"),
                       F.when(leads, 0).otherwise(tokens(F.col("piece"))).cast("long").alias("size"))

    # Cells of the room that the system turn and the history leave; a turn over a cell's edge
    # stays with the cell's other turns if they still fit together.
    order = Window.partitionBy("conv_id").orderBy("place")
    taken = F.coalesce(tokens(F.col("system")), F.lit(0))
    room = F.greatest(F.lit(budget - history_tokens) - taken, F.lit(1)).cast("long")
    end = F.sum("size").over(order)
    rows = rows.select("*", end.alias("end"), (end - F.col("size")).alias("begin"), room.alias("room"))
    rows = rows.withColumn("cell", F.expr("begin div room"))
    first = F.min(F.when(~F.col("leads"), F.col("begin"))).over(
        Window.partitionBy("conv_id", "cell").orderBy("place"))
    apart = (F.col("end") - first > F.col("room")) & (F.col("begin") > first)
    rows = rows.withColumn("span", F.col("cell") * 2 + F.coalesce(apart, F.lit(False)).cast("int"))
    rows = rows.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("span")))

    # The last turns of a span are repeated in the next window, if its own turns leave room for them.
    backwards = Window.partitionBy("conv_id", "window").orderBy(F.desc("place"))
    history = F.sum("size").over(backwards)
    following = F.sum("size").over(Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1))
    recent = (F.row_number().over(backwards) <= history_turns) & (history <= history_tokens) & ~F.col("leads") \
        & (history + following + taken <= budget)
    last = F.max("window").over(Window.partitionBy("conv_id"))
    rows = rows.select("*", (recent & (F.col("window") < last)).alias("again"))
    shown = rows.select("conv_id", "role", "piece", "place", "system", F.col("window").alias("own"), F.explode(
        F.when(F.col("again"), F.array("window", F.col("window") + 1)).otherwise(F.array("window"))).alias("window"))

    lead = F.when(F.col("window") > 1, F.coalesce("system", F.lit(""))).otherwise("")
    in_window = Window.partitionBy("conv_id", "window").orderBy("place")
    piece_end = F.length(lead) + F.sum(F.length("piece")).over(in_window)
    text_start = F.instr("piece", "\n")
    target = F.when((F.col("role") == "assistant") & (F.col("own") == F.col("window")), F.struct(
        (piece_end - F.length("piece") + text_start).cast("long").alias("start"),
        (F.length("piece") - text_start - len(END)).cast("long").alias("length")))
    placed = shown.select("conv_id", "window", "place", "piece", lead.alias("lead"), target.alias("target"),
                          (F.col("own") < F.col("window")).cast("int").alias("repeated"))
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece", "target")))
    return placed.groupBy("conv_id", "window").agg(
        F.first("lead").alias("lead"), F.sum("repeated").alias("repeated"), pieces.alias("pieces")).select(
        "conv_id", "window", F.concat("lead", F.array_join("pieces.piece", "")).alias("text"),
        (F.col("repeated") + (F.col("lead") != "").cast("int")).alias("n_repeated"),
        F.filter("pieces.target", lambda t: t.isNotNull()).alias("targets"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns`` (role, text), the turns each window is the first to show, and
    ``learned``, the texts under its loss mask, both parsed from the formatted text."""
    written = F.split("text", r"<\|im_end\|>\n")
    fresh = F.slice(written, F.col("n_repeated") + 1, F.size(written) - 1 - F.col("n_repeated"))
    turn = lambda t: F.struct(
        _role_read(F.substring_index(F.substring(t, len(START) + 1, F.length(t)), "\n", 1)).alias("role"),
        unescaped(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text"))
    learned = lambda t: unescaped(F.substring(F.col("text"), t["start"].cast("int") + 1, t["length"].cast("int")))
    return windows.select("*", F.transform(fresh, turn).alias("turns"),
                          F.transform("targets", learned).alias("learned"))


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations, read the windows back and sum up each conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn, and
    ``loss_sha256`` the texts under the loss masks, in order.
    """
    back = read_turns(format_windows(turns, **options))
    each = back.select(
        "conv_id", "window", F.length("text").alias("chars"), F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
        .alias("said"), F.array_join("learned", "").alias("learned"))
    parts = F.sort_array(F.collect_list(F.struct("window", "said", "learned")))
    whole = each.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.count("*").alias("n_windows"), parts.alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")
