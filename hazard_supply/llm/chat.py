"""Training text from chat logs: fold events into final messages, then render them.

A log records what happened: streamed deltas, edits, regenerated answers.  The
final messages follow from replaying it in order.  Everything is expressed in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.session import configure

#: Marks of the template: a conversation starts, a turn names its role, a turn ends.
BEGIN, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
_CONTROL = r"(\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Put a backslash into every control string; one that has some gets one more."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Replay a chat log into its final messages.

    ``events`` needs ``conv_id``, ``message`` (place in the conversation),
    ``seq`` (order of events), ``action``, ``role`` and ``text``; other columns are
    ignored.  A ``delta`` adds its text to the message; ``edit`` and ``regenerate``
    drop what the message held and start it again with theirs.  Null texts and
    roles are empty; the first event of a message names its role.  Returns
    ``conv_id``, ``message``, ``role`` and ``text``.
    """
    told = F.struct("seq", "action", "role", "text")
    folded = (events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(told)).alias("log"))
              .withColumn("start", F.expr(
                  "array_max(transform(log, (e, i) -> if(e.action IN ('edit', 'regenerate'), i, 0))) + 1")))
    return folded.select("conv_id", "message", F.expr("coalesce(log[0].role, '')").alias("role"),
                         F.expr("array_join(transform(slice(log, start, size(log)), e -> coalesce(e.text, '')), '')").alias("text"))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """Write each conversation as one text and mark what a model learns from.

    ``messages`` as :func:`fold_events` returns them.  Returns ``conv_id``,
    ``formatted`` and ``loss_spans``: the places ``(start, length)``, in code
    points, of the texts of the role ``learned``.
    """
    body = escape(F.col("text"))
    head = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    so_far = Window.partitionBy("conv_id").orderBy("message")
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(so_far) + len(BEGIN) - len(END)
    placed = turns.select("conv_id", F.struct(
        "message", F.concat("head", "body", F.lit(END)).alias("turn"),
        (F.col("role") == learned).alias("learned"),
        (end - F.length("body")).cast("int").alias("start"), F.length("body").alias("length")).alias("t"))
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.concat(F.lit(BEGIN), F.array_join("t.turn", "")).alias("formatted"),
                    F.expr("transform(filter(t, x -> x.learned), x -> struct(x.start, x.length))").alias("loss_spans")))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold a chat log and render its conversations; see the two steps."""
    configure(events.sparkSession)
    return render(fold_events(events))


def read_back(chats: DataFrame) -> DataFrame:
    """Recover roles and texts from rendered conversations.

    Adds ``turns``, an array of ``(role, text)``, and ``learned``, the texts under the
    loss mask.
    """
    parts = F.split(F.expr(f"substring(formatted, {len(BEGIN) + 1})"), END)
    whole = r"(?s)^\[INST\](.*?)\[/INST\](.*)$"
    return chats.withColumns({
        "turns": F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
            unescape(F.regexp_extract(p, whole, 1)).alias("role"), unescape(F.regexp_extract(p, whole, 2)).alias("text"))),
        "learned": F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))),
    })
