"""Turns conversations into training examples, one for each assistant reply.

Each example holds all turns up to one reply; only that reply is trained on.
Everything is built from SQL expressions.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Strings inside a role
or text that a chat template could take for control, such as ``<|end|>``,
``</s>`` or ``[INST]``, get a ``~`` after their first character; where one is
there already, one more. Taking one away gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(~*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])~(~*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """One example for each reply, and one without a reply for turns that none follows.

    Returns the conversation's id, ``example`` (from 0), ``formatted`` and
    ``loss_start``, ``loss_length``: the reply's code points in it, the only ones
    to train on (length null where the example has no reply). Turns are put in
    order of ``turn``, then role and text; repeated rows stay repeated turns. A
    null role or text counts as empty, null turns come first, and rows with a
    null id form one conversation. Extra columns are ignored.
    """
    blank = F.lit("")
    rows = turns.select(F.col(conversation).alias("_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text")).alias("t"))
    talks = rows.groupBy("_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    # All turns are formatted once; an example is the part up to the end of its reply.
    talks = talks.select("_id", "t", F.transform("t", lambda t: F.struct(
        F.concat(F.lit("<|turn|>"), escape(t.role), F.lit("<|text|>")).alias("head"), escape(t.text).alias("body"),
        (t.role == reply_role).alias("reply"))).alias("p"))
    piece = lambda p: F.concat(p.head, p.body, F.lit("<|end|>"))
    sizes = F.aggregate("p", F.array(F.lit(0)), lambda done, p: F.concat(
        done, F.array(F.element_at(done, -1) + F.length(piece(p)).cast("int"))))
    talks = talks.select("_id", "p", F.concat_ws("", F.transform("p", piece)).alias("whole"), sizes.alias("at"))
    replies = F.filter(F.sequence(F.lit(1), F.size("p")), lambda i: F.element_at("p", i).reply)
    last = F.when(F.element_at("p", -1).reply, F.array().cast("array<int>")).otherwise(F.array(F.size("p")))
    ends = talks.select("_id", "p", "whole", "at", F.posexplode(F.concat(replies, last)).alias("example", "i"))
    final = F.element_at("p", F.col("i"))
    return ends.select(
        F.col("_id").alias(conversation), "example",
        F.substring("whole", F.lit(1), F.element_at("at", F.col("i") + 1)).alias("formatted"),
        F.when(final.reply, F.element_at("at", F.col("i")) + F.length(final["head"])).alias("loss_start"),
        F.when(final.reply, F.length(final["body"])).alias("loss_length"))


def read_back(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Reads conversations back from their examples, to show that nothing was lost.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text and
    line feed of every turn; ``loss_chars`` and ``loss_sha256`` of all trained
    text; ``formatted_chars`` of all examples.
    """
    trained = F.when(F.col("loss_length").isNotNull(),
                     unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))))
    found = examples.groupBy(conversation).agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = F.filter(F.split("longest", r"<\|end\|>"), lambda t: t != "")
    body = lambda t: F.concat(unescape(F.regexp_replace(F.split(t, r"<\|text\|>", 2)[0], r"^<\|turn\|>", "")), F.lit("\n"),
                              unescape(F.split(t, r"<\|text\|>", 2)[1]), F.lit("\n"))
    loss = F.concat_ws("", F.transform("trained", lambda t: t.text))
    return found.select(
        conversation, F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.transform(turns, body)), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
