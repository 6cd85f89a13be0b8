"""Chat logs to training texts: replay each conversation's events, then render its final messages.

A log has one row per event: `conv_id`; `seq`, the order in which things
happened; `turn`, the place of the message that the event is about; `kind`,
`role` and `text`. What happens to a message:

- `delta` appends a streamed piece of text;
- `edit` replaces the text so far;
- `regenerate` starts the message anew and takes back all later messages.

Rendered conversations mark each turn and say which parts a model should learn
from (the loss mask). Control strings inside roles and texts are escaped, so
`read_turns` gets back exactly what was written.

Events that a log holds twice count once. At an equal `seq`, regenerations come
first, then edits, then deltas, each by text. A null text is empty. A message's
role is the last one that was named for its turn, or empty. Other kinds of
events are ignored. Null ids, turns and sequence numbers are values of their
own, before all others. A conversation is one row of the result, so it has to
fit in memory; all steps before that are Spark's sorts and groups, which spill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["regenerate", "edit", "delta"]
START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Strings with a meaning of their own to common chat templates and tokenizers.
CONTROL = r"([<\[])(\\*)(\|(?:im_start|im_end|im_sep|endoftext)\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    r"""Put one more backslash behind the first character of every control string: `</s>` becomes `<\/s>`, and that `<\\/s>`."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the messages that stand at the end of each conversation."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    happened = F.struct("seq", rank.alias("rank"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.where(F.col("kind").isin(KINDS)).select("conv_id", "turn", happened.alias("event"))
    # All steps are grouped by conversation or more narrowly, so the log is shuffled once.
    upto = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    message = Window.partitionBy("conv_id", "turn")
    of_kind = lambda kind: F.when(F.col("event.rank") == KINDS.index(kind) + 1, F.col("event"))
    named = F.when(F.col("event.role").isNotNull(), F.struct("event.seq", "event.rank", "event.role"))
    standing = (log.withColumn("role", F.max(named).over(message)["role"])
                .withColumn("restart", F.max(of_kind("regenerate")).over(upto))
                .where(F.col("restart").isNull() | (F.col("event") >= F.col("restart")))
                .withColumn("edited", F.max(of_kind("edit")).over(message))
                .withColumn("in_text", (F.col("event.rank") > 1) & (F.col("edited").isNull() | (F.col("event") >= F.col("edited")))))
    pieces = F.array_sort(F.collect_set(F.when(F.col("in_text"), F.col("event"))))
    return (standing.groupBy("conv_id", "turn").agg(pieces.alias("pieces"), F.max("role").alias("role"))
            .where(F.size("pieces") > 0)
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.col("pieces.text"), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, parts) from (conv_id, turn, role, text): the conversation's text in parts, each with `learned`, its loss mask.

    A role is percent-encoded if it has other characters than a plain name.
    """
    turn = F.struct("turn", F.url_encode("role").alias("role"), escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    parts = lambda t: F.array(part(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)), part(t["text"], t["learned"]), part(F.lit(END + "\n"), F.lit(False)))
    turns = F.array_sort(F.collect_list(turn))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.flatten(F.transform("turns", parts)).alias("parts"))


def format_chats(events: DataFrame) -> DataFrame:
    """(conv_id, parts) for every conversation of a log; see `render`."""
    return render(final_messages(events))


def formatted_text(parts: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a conversation's whole text."""
    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        text = F.substr(written, F.length(role) + 2, F.length(written) - F.length(role) - 2 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    # Nothing stands before the first turn, and no turn is empty.
    return F.transform(F.filter(F.split(formatted, START.replace("|", r"\|")), lambda written: written != ""), turn)


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["learned"]), lambda p: unescape(p["text"])), "")
