"""Formats conversations as training texts: windows of whole turns within a token budget.

Running sums of the turns' tokens say in which window each turn is learnt, so no window waits
for the one before. A window repeats the conversation's system turn and, as far as they fit, the
last turns of the window before; the loss mask leaves repeated turns out, so each assistant text
is learnt once. Everything runs as built-in column functions. Long conversations are worked on
in sections, so one of any length is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metermart.llm.common import text_of

#: Turn numbers of a section, and how many of them the next section sees again as history.
SECTION, SHARED = 10_000, 100
_KEYS = ["conv_id", "section"]


@dataclass(frozen=True)
class Template:
    """A turn is written as opening, role, body, text, closing.

    The first character of each mark may not recur in it, so that marks never overlap a text's end.
    """

    opening: str = "[INST]"
    body: str = "[/INST]"
    closing: str = "</s>"

    def __post_init__(self):
        if any(len(mark) < 2 or mark[0] in mark[1:] or "\\" in mark for mark in self.marks):
            raise ValueError("a mark needs two characters or more, the first only once, and no backslash")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.opening, self.body, self.closing

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash after the first character of each mark, also of marks escaped before."""
        inside = "|".join(rf"{_quoted(m[0])}(?=\\*+{_quoted(m[1:])})" for m in self.marks)
        return F.regexp_replace(text, inside, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Takes back ``escape``, for every text."""
        added = "|".join(rf"(?<={_quoted(m[0])})\\(?=\\*+{_quoted(m[1:])})" for m in self.marks)
        return F.regexp_replace(text, added, "")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def text_pieces(text: Column) -> Column:
    """Words, numbers and runs of signs or spaces, which byte-pair vocabularies encode separately."""
    return F.regexp_count(text, F.lit(r"\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++|\s\s++"))


def in_sections(turns: DataFrame) -> DataFrame:
    """The turns with the section that learns them, and copies (``carried``) that later sections only repeat."""
    number = F.col("turn").cast("long")
    rows = turns.select("conv_id", number.alias("turn"), text_of("role").alias("role"), text_of("text").alias("text"),
                        F.floor(number / SECTION).alias("section"), F.lit(False).alias("carried"))
    next_one = F.floor((F.col("turn") + SHARED) / SECTION)
    history = rows.where((F.col("turn") >= SECTION - SHARED) & (next_one > F.col("section"))).withColumns(
        {"section": next_one, "carried": F.lit(True)})
    last = rows.where(F.col("turn") >= SECTION).groupBy("conv_id").agg(F.max("section").alias("last"))
    first = F.min(F.struct("turn", "role", "text")).alias("first")
    system = rows.where("role = 'system' and turn is not null").join(last, "conv_id", "left_semi").groupBy("conv_id").agg(first)
    later = F.sequence(F.floor((F.col("first.turn") + SHARED) / SECTION) + 1, F.col("last"))
    repeated = (system.join(last, "conv_id").where(F.floor((F.col("first.turn") + SHARED) / SECTION) < F.col("last"))
                .select("conv_id", "first.*", F.explode(later).alias("section"), F.lit(True).alias("carried")))
    return rows.unionByName(history).unionByName(repeated)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512, template: Template = Template(),
                         tokens: Callable[[Column], Column] = text_pieces, whole: bool = False) -> DataFrame:
    """One row per window of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, section and window (which order a conversation's windows), text, n_repeated
    (turns at the front that earlier windows taught), n_turns (the turns after them) and loss, an
    array of (start, end): the places of the assistant texts to learn, in characters, ends exclusive.

    A window holds at most ``budget`` tokens, as ``tokens`` counts them, each mark being one more; at
    most ``history`` of them repeat turns other than the system turn. No turn is ever cut: one that
    is too long for the budget gets a window of its own. Turns follow their numbers, equal ones by role
    and text. Those without a number come last, in windows that repeat no turn from before. A null
    role or text is empty, a null conv_id is a conversation too, and other columns are not read.
    ``whole`` keeps a conversation's windows in one partition, which saves a shuffle where they are
    put together again.
    """
    rows = in_sections(turns)
    by = Window.partitionBy(*_KEYS).orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = F.concat(F.lit(template.opening), template.escape(F.col("role")), F.lit(template.body))
    sized = (rows.repartition("conv_id") if whole else rows).select(
        *_KEYS, "turn", "role", "text", "carried", before.alias("before"), template.escape(F.col("text")).alias("body"),
        (tokens(F.col("text")) + len(template.marks)).alias("tokens"))
    placed = sized.withColumns({
        "end": F.sum("tokens").over(by),
        "system": (F.col("role") == "system") & (F.count_if(F.col("role") == "system").over(by) == 1)})
    room = F.lit(budget) - F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(Window.partitionBy(*_KEYS)), F.lit(0))
    # A stretch of half the room takes the turns that end in it, so at most a turn of that size juts out.
    half = F.greatest(F.floor(room / 2), F.lit(1))
    alone = F.col("tokens") > F.col("half")
    cut = placed.withColumns({"room": room, "half": half}).withColumn("window", F.struct(
        (~F.col("carried")).alias("own"), F.count_if(alone).over(by).alias("nr"), (~alone).alias("after"),
        F.when(~alone, F.floor((F.col("end") - 1) / F.col("half"))).alias("stretch")))
    turn = F.struct("end", "tokens", "system", (F.col("role") == "assistant").alias("learnt"), "before", "body")
    windows = cut.groupBy(*_KEYS, "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.first("room").alias("room"))

    order = Window.partitionBy(*_KEYS).orderBy("window")
    system = F.first(F.get(F.filter("turns", lambda t: t["system"]), F.lit(0)), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    spent = F.col("turns")[F.size("turns") - 1]["end"] - F.col("start")
    fits = F.least(F.lit(history), F.col("room") - spent)
    recent = F.filter("last", lambda t: (F.col("start") - t["end"] + t["tokens"] <= fits) & ~t["system"])
    written = lambda t: F.concat(t["before"], t["body"], F.lit(template.closing))
    length = lambda turns, upto: F.char_length(F.array_join(F.transform(F.slice(turns, 1, upto), written), ""))
    full = (windows.withColumns({"systems": F.when(system.isNotNull(), F.array(system)).otherwise(F.slice("turns", 1, 0)),
                                 "last": F.coalesce(F.lag("turns").over(order), F.slice("turns", 1, 0)),
                                 "start": F.col("turns")[0]["end"] - F.col("turns")[0]["tokens"],
                                 "nr": F.row_number().over(order)})
            .where("window.own").withColumn("repeated", F.concat("systems", recent))
            .withColumn("front", length(F.col("repeated"), F.size("repeated"))))
    # Running sums of the lengths place each text in the window.
    sizes = F.transform("turns", lambda t: F.char_length(written(t)))
    starts = F.aggregate(sizes, F.array(F.col("front")), lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size)))
    span = lambda t, i: F.when(t["learnt"], F.struct(
        (F.get("starts", i) + F.char_length(t["before"])).alias("start"),
        (F.get("starts", i) + F.char_length(t["before"]) + F.char_length(t["body"])).alias("end")))
    return full.withColumn("starts", starts).select(
        *_KEYS, F.col("nr").alias("window"),
        F.array_join(F.transform(F.concat("repeated", "turns"), written), "").alias("text"),
        F.size("repeated").alias("n_repeated"), F.size("turns").alias("n_turns"),
        F.filter(F.transform("turns", span), lambda s: s.isNotNull()).alias("loss"))


def read_conversations(windows: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads formatted windows back, one row per conversation.

    Returns conv_id, turns (an array of role and text), learnt (the texts under the loss mask) and
    chars, the length of all windows. A conversation has to fit into one row here.
    """
    marks = {m: re.escape(m) for m in template.marks}
    pieces = F.split("text", marks[template.closing], -1)
    own = F.slice(pieces, F.col("n_repeated") + 1, F.col("n_turns"))
    inner = lambda p: F.split(F.substring(p, F.lit(len(template.opening) + 1), F.char_length(p)), marks[template.body], 2)
    turn = lambda p: F.struct(template.unescape(F.get(inner(p), 0)).alias("role"), template.unescape(F.get(inner(p), 1)).alias("text"))
    learnt = F.transform("loss", lambda s: template.unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    part = F.struct(F.col("section").isNull().alias("last"), "section", "window", F.transform(own, turn).alias("turns"), learnt.alias("learnt"))
    return windows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.sum(F.char_length("text")).alias("chars")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learnt").alias("learnt"), "chars")
