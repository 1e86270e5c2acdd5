"""Bot API poll responses: declared update fields and the unnesting scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.json_text import json_type_is, with_whole_json
from switchyard.functions.timefn import epoch_seconds_to_ntz

UPDATE_COLUMNS = ("update_id", "message_id", "user_id", "first_name", "chat_id", "sent_at", "text")


# Declared fields of a text message update: (column, JSON path, type).
UPDATE_FIELDS = (
    ("update_id", "$.update_id", "bigint"),
    ("message_id", "$.message.message_id", "bigint"),
    ("user_id", "$.message.from.id", "bigint"),
    ("first_name", "$.message.from.first_name", "string"),
    ("chat_id", "$.message.chat.id", "bigint"),
    ("date", "$.message.date", "bigint"),
    ("text", "$.message.text", "string"),
)


def read_polls(polls: DataFrame) -> DataFrame:
    """Each poll with its ``state`` and the ``result`` list it brought.

    A response that is not valid JSON as a whole is ``malformed``, one whose
    ``ok`` is not the JSON value true is ``failed``; both bring NULL.
    """
    parsed = with_whole_json(polls, "response", "v").drop("response")
    ok = F.try_variant_get("v", "$.ok", "variant")
    good = json_type_is(ok, "BOOLEAN") & F.coalesce(F.try_variant_get("v", "$.ok", "boolean"), F.lit(False))
    state = F.when(F.col("v").isNull(), "malformed").when(good, "ok").otherwise("failed")
    return parsed.withColumn("state", state).withColumn(
        "result", F.when(F.col("state") == "ok", F.try_variant_get("v", "$.result", "array<variant>"))).drop("v")


def chat_update_scan(polls: DataFrame) -> DataFrame:
    """One row per text message update of every well-formed, successful poll.

    Fields are read with the declared types above, and an
    update counts only when its ``message`` holds a JSON string ``text``
    (edited messages and non-text messages are skipped).  Updates repeated
    across polls are not merged here.
    """
    updates = read_polls(polls.select("poll_id", "response")).select("poll_id", F.explode("result").alias("u"))
    text = F.try_variant_get("u", "$.message.text", "variant")
    fields = {name: F.try_variant_get("u", path, dtype) for name, path, dtype in UPDATE_FIELDS}
    return (updates.where(json_type_is(text, "STRING"))
            .select("poll_id", *[fields[c].alias(c) for c in UPDATE_COLUMNS if c != "sent_at"],
                    epoch_seconds_to_ntz(fields["date"]).alias("sent_at"))
            .select("poll_id", *UPDATE_COLUMNS))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: the copy from the earliest poll.

    ``min_by`` is a partial aggregate, so repeated updates collapse on the
    map side before the shuffle.
    """
    cols = [c for c in UPDATE_COLUMNS if c != "update_id"]
    picked = updates.groupBy("update_id").agg(
        F.min_by(F.struct(*cols), F.col("poll_id")).alias("m"))
    return picked.select("update_id", *[F.col(f"m.{c}").alias(c) for c in cols])
