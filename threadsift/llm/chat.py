"""Chats as training windows: whole turns within a token budget, with a mask of what to learn.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Control strings inside a text get a backslash after their opening bracket, and one
more where there are some, so they can't end a turn and can be restored.  All of it
is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: The rest of a control string after its opening bracket: of this template, and of others that a model may know.
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def estimated_tokens(rendered: Column) -> Column:
    """Three bytes a token, rounded up."""
    return F.ceil(F.octet_length(rendered) / 3)


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=estimated_tokens) -> DataFrame:
    """Training windows of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Prefix sums of the turns' tokens choose the windows: each takes whole turns
    that lie within one stretch of the sums, and a turn across two stretches has a
    window to itself.  A first turn by ``system`` opens every window; then come
    the turns of the last ``history`` tokens before the window, and then its own.
    An answer to a longer question in another window comes with that question
    instead, in a window to itself, if both fit the budget.
    A window exceeds ``budget`` only where a single turn, with the system turn,
    leaves no room for less.

    Columns: ``conv_id``; ``window`` (its place in the conversation); ``text``;
    ``n_context``, how many of its turns are repeated; ``loss``, the stretches of
    ``text`` (``start``, ``end`` in characters) that hold its own assistant texts.
    Every assistant text is in one window's ``loss``.  A null text or role counts
    as empty; rows that agree on ``turn`` are ordered by role and text.
    """
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = turns.withColumn("n", F.row_number().over(in_order))
    rendered = numbered.select(
        "conv_id",
        "n",
        ((F.col("n") == 1) & (F.col("role") == "system")).alias("system"),
        (F.col("role") == "assistant").alias("learn"),
        F.concat(F.lit(BEGIN), F.url_encode("role"), F.lit("\n")).alias("head"),
        F.concat(escape(F.col("text")), F.lit(END)).alias("body"),
    )
    sized = rendered.withColumn("size", tokens(F.concat("head", "body")).cast("long"))
    own_size = F.when(F.col("system"), 0).otherwise(F.col("size"))
    placed = sized.select(
        "*",
        (F.sum(own_size).over(conversation.orderBy("n")) - own_size).alias("start"),
        F.max(F.when(F.col("system"), F.struct(F.concat("head", "body").alias("text"), "size"))).over(conversation).alias("opening"),
    )
    stretch = F.greatest(F.lit(budget - history) - F.coalesce("opening.size", F.lit(0)), F.lit(1))
    cell = F.floor(F.col("start") / stretch)
    crossing = ~F.col("system") & (F.floor((F.col("start") + F.col("size") - 1) / stretch) != cell)
    just_before = conversation.orderBy("start").rangeBetween(-history, -1)
    repeated = F.collect_list(F.when(~F.col("system"), F.concat("head", "body"))).over(just_before)
    by_number = conversation.orderBy("n")
    before = F.struct(F.concat("head", "body").alias("text"), "size", "system", "cell", "crossing")
    celled = placed.select("*", cell.alias("cell"), crossing.alias("crossing"), repeated.alias("repeated")).withColumn("asked", F.lag(before).over(by_number))
    # An answer whose question is too long for the history, and in another window, gets a window to itself, where the question fits.
    apart = F.col("learn") & ~F.col("asked.system") & (F.col("asked.size") > history) & (F.col("crossing") | F.col("asked.crossing") | (F.col("asked.cell") != F.col("cell")))
    fits = F.col("asked.size") + F.col("size") + F.coalesce("opening.size", F.lit(0)) <= budget
    answered = celled.withColumn("alone", F.coalesce(apart & fits, F.lit(False)))
    part = 2 * F.sum(F.col("alone").cast("int")).over(by_number) - F.col("alone").cast("int")
    chosen = answered.withColumn("part", part).select(
        *["conv_id", "n", "system", "learn", "head", "body", "opening"],
        F.struct("cell", "part", "crossing").alias("window"),
        F.when(F.col("alone"), F.array("asked.text")).otherwise(F.col("repeated")).alias("repeated"),
    )
    windows = chosen.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("n", "system", "learn", "head", "body"))).alias("own"),
        F.min_by("repeated", "n").alias("repeated"),
        F.first("opening.text").alias("opening"),
    )
    opening = F.when(F.col("opening").isNull() | F.get("own", F.lit(0))["system"], F.array().cast("array<string>")).otherwise(F.array("opening"))
    context = windows.select("conv_id", "window", "own", F.concat(opening, "repeated").alias("context"))
    before = F.array_join("context", "")
    own = F.array_join(F.transform("own", lambda turn: F.concat(turn["head"], turn["body"])), "")

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.char_length(turn["head"])
        end = start + F.char_length(turn["body"])
        span = F.array(F.struct(start.alias("start"), (end - len(END)).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["learn"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    begin = F.struct(F.char_length(before).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return context.select(
        "conv_id",
        "window",
        F.concat(before, own).alias("text"),
        F.size("context").alias("n_context"),
        F.aggregate("own", begin, step, lambda done: done["loss"]).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """What windows hold, restored from their text: ``turns`` (``role``, ``text``) without the repeated ones, and the ``learned`` text."""
    parts = F.split("text", r"<\|im_end\|>\n")
    own = F.slice(parts, F.col("n_context") + 1, F.greatest(F.size(parts) - 1 - F.col("n_context"), F.lit(0)))
    turn = lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, r"\A<\|im_start\|>([^\n]*)", 1)).alias("role"), unescape(F.regexp_replace(part, r"\A[^\n]*\n", "")).alias("text")
    )
    learned = F.transform("loss", lambda span: unescape(F.substring("text", span["start"] + 1, span["end"] - span["start"])))
    return windows.select("conv_id", "window", F.transform(own, turn).alias("turns"), F.array_join(learned, "").alias("learned"), F.char_length("text").alias("n_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of what is learned from it, read back from its windows.

    A digest spans a conversation, so a conversation's windows meet in one row,
    which holds up to 2 GB of text.
    """
    spelled = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    read = read_windows(format_windows(conversations)).select("conv_id", F.struct("window", spelled.alias("turns"), "learned").alias("part"), F.size("turns").alias("n"), "n_chars")
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"))
    joined = whole.select("conv_id", "n_turns", "formatted_chars", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.learned", "").alias("learned"))
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
