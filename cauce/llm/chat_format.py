"""Turn logs of chat events into formatted training text with a loss mask.

A log holds what happened: streamed pieces of a message, edits and
regenerations.  Logs are partitioned by conversation, sorted by sequence number
and folded into final messages.  Each message becomes one row of formatted
text, so a conversation of any length never has to fit into one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>\n"


def turn_events(turns: DataFrame) -> DataFrame:
    """A log for conversations that are stored by turn: one event for each row.

    Rows are ordered by turn, then role and text; a null turn comes first.
    Repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("seq"), "role", "text").select(
        "conv_id", F.col("seq").alias("message"), "seq", F.lit("delta").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log with conv_id, message, seq, kind, role and text.

    A ``delta`` adds its text to the message.  An ``edit`` or ``regenerate``
    replaces all that the message had; later deltas add to it.  Null texts and
    roles count as empty; the first role that isn't null holds.  Events with
    equal numbers are taken in the order of kind and text.
    """
    step = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(step)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    kept = F.slice("log", F.col("last") + 1, F.size("log"))
    return (log.withColumn("last", F.array_max(resets))
            .select("conv_id", "message", F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
                    F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")))


def _escape(text: Column, control: str) -> Column:
    return F.regexp_replace(text, rf"([\\{control}])", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """One formatted row for each message: ``### role: text</turn>``.

    ``formatted`` joined in the order of ``message`` is the conversation.
    Control strings inside a text are escaped by backslashes, reversibly.
    ``loss_from`` and ``loss_chars`` mark the code points to train on: the text
    of assistant messages; elsewhere ``loss_chars`` is 0.
    """
    head = F.concat(F.lit(START), _escape(F.col("role"), "#<:"), F.lit(MIDDLE))
    body = _escape(F.col("text"), "#<")
    return messages.select("conv_id", "message", head.alias("head"), body.alias("body"), "role").select(
        "conv_id", "message", F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.char_length("head").alias("loss_from"),
        F.when(F.col("role") == "assistant", F.char_length("body")).otherwise(0).alias("loss_chars"))


def parse(rendered: DataFrame) -> DataFrame:
    """Read formatted rows back: conv_id, message, role, text, the text under the loss mask, and the formatted length."""
    role = F.regexp_extract("formatted", r"(?s)^### ((?:[^\\:]|\\.)*+): ", 1)
    masked = F.substring(F.col("formatted"), F.col("loss_from") + 1, F.col("loss_chars"))
    start = F.char_length(F.lit(START)) + F.char_length(role) + F.char_length(F.lit(MIDDLE))
    text = F.substring(F.col("formatted"), start + 1, F.char_length("formatted") - start - len(END))
    return rendered.select("conv_id", "message", _unescape(role).alias("role"), _unescape(text).alias("text"),
                           _unescape(masked).alias("loss"), F.char_length("formatted").alias("chars"))


def digests(rendered: DataFrame) -> DataFrame:
    """Checksums of each conversation, read back from its formatted rows.

    Rows stream through in order; only running digests are held, never a whole
    conversation.  Rows without a conv_id form one conversation.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, role, text, loss, chars in batch[["conv_id", "role", "text", "loss", "chars"]].itertuples(index=False):
                if state is None or conv != current:
                    if state is not None:
                        done.append(close(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += chars
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([close(current, state)], columns=names)

    def close(conv: str | None, state: list) -> tuple:
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    # As text, a null conv_id equals itself and whole numbers keep all their digits in pandas.
    ordered = (parse(rendered).withColumn("conv_id", F.col("conv_id").cast("string"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "message"))
    found = ordered.mapInPandas(run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(rendered.schema["conv_id"].dataType))
