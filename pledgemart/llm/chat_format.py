"""Rebuild conversations from an event log and format them for training with Spark functions.

The log has one row per event: `conv_id`, `seq`, `turn`, `message_id`, `kind`, `role` and `text`.
A `message` event creates a message, a `delta` appends streamed text to it, an `edit` replaces its
text, a `regenerate` restarts it and a `delete` removes it.

A turn is rendered as `<turn>role`, a newline, the text, `</turn>` and a newline. Those markers are
escaped as character entities in roles and texts, so message content cannot inject a turn.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.operators.joins import join_lookup

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

TURNS_PER_RECORD = 256

_OPEN, _CLOSE = "<turn>", "</turn>\n"
_FIRST, _LAST = -(2**63), 2**63 - 1


def format_chats(
    events: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Build training records with `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans`.

    Long conversations are split into parts of `turns_per_record` turn numbers, each built
    independently. Loss spans give the zero-based start and length, in code points, of each text
    whose role is in `loss_roles`.

    Events are applied in `seq` order, nulls first. Events with the same message and `seq` are
    deduplicated by keeping the greatest, so redelivery is idempotent. Messages are sorted by turn,
    role and text; those with a null turn form a final part. Null roles and texts are treated as
    empty. Events with a null `conv_id` or unknown `kind` are ignored, as are other columns. An
    empty log produces no records.
    """
    messages = assemble_messages(events, turns_per_record)

    def build_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(_OPEN), _replace(_escape(message.role), "\n", "&#10;"), F.lit("\n")
        )
        is_loss_role = message.role.isin(*loss_roles).alias("on")
        return F.struct(
            header.alias("head"), _escape(message.text).alias("body"), is_loss_role
        )

    def build_loss_span(turn: Column, offset: Column) -> Column:
        return F.when(turn.on, _span(offset + F.length(turn.head), F.length(turn.body)))

    rendered = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(_CLOSE))
    )
    return (
        messages.withColumn("turns", F.transform("messages", build_turn))
        .withColumn("rendered", rendered)
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("rendered", "").alias("formatted"),
            F.array_compact(
                F.zip_with("turns", _offsets("rendered"), build_loss_span)
            ).alias("loss_spans"),
        )
    )


def assemble_messages(
    events: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Build the final `messages` (turn, role, text) per `conv_id` and `part` for `format_chats`.

    Superseded events are identified by sequence number and dropped before any text is collected,
    so a task holds only a record's current text, however often it was edited.
    """
    is_known_kind = F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    valid_events = events.filter(F.col("conv_id").isNotNull() & is_known_kind).select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_record), F.lit(_LAST)).alias(
            "part"
        ),
        F.struct("turn", "message_id").alias("message"),
        F.coalesce("seq", F.lit(_FIRST)).alias("seq"),
        "kind",
        "role",
        "text",
    )
    revision = F.try_element_at("restarts", F.col("message"))
    role = F.coalesce(revision.role, "role").alias("role")
    sorted_events = F.sort_array(
        F.collect_set(F.struct("message", "seq", "kind", role, "text"))
    )
    current_events = (
        join_lookup(
            valid_events,
            _find_latest_revisions(valid_events),
            ["conv_id", "part"],
            "left",
        )
        .filter(F.coalesce(F.col("seq") >= revision.seq, F.lit(True)))
        .groupBy("conv_id", "part")
        .agg(sorted_events.alias("events"))
    )

    def is_last_for_seq(event: Column, index: Column) -> Column:
        next_event = F.get("events", index + 1)
        return ~(
            next_event.message.eqNullSafe(event.message)
            & next_event.seq.eqNullSafe(event.seq)
        )

    def mark_message_start(event: Column, index: Column) -> Column:
        return F.when(
            ~F.get("events", index - 1).message.eqNullSafe(event.message), index
        )

    def slice_events(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size("events"))
        return F.slice("events", start + 1, end - start)

    def build_message(message_events: Column) -> Column:
        role = F.coalesce(
            F.try_element_at(F.array_compact(message_events.role), F.lit(-1)), F.lit("")
        )
        turn = message_events[0].message.turn
        text = F.array_join(message_events.text, "")
        message = F.struct(turn.alias("turn"), role.alias("role"), text.alias("text"))
        return F.when(message_events[0].kind != DELETE, message)

    messages = F.array_compact(
        F.transform(F.transform("starts", slice_events), build_message)
    )
    return (
        current_events.withColumn("events", F.filter("events", is_last_for_seq))
        .withColumn(
            "starts", F.array_compact(F.transform("events", mark_message_start))
        )
        .select("conv_id", "part", F.sort_array(messages).alias("messages"))
    )


def concat_conversation_parts(records: DataFrame) -> DataFrame:
    """Concatenate each conversation's parts into one record, which must fit in a single row."""

    def shift_spans(spans: Column, offset: Column) -> Column:
        return F.transform(spans, lambda span: _span(span.start + offset, span.length))

    parts = F.sort_array(
        F.collect_list(F.struct("part", "formatted", "loss_spans"))
    ).alias("parts")
    conversations = records.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), parts
    )
    spans = F.array_compact(
        F.zip_with("parts.loss_spans", _offsets("parts.formatted"), shift_spans)
    )
    return conversations.select(
        "conv_id",
        F.col("parts")[0].part.alias("part"),
        "n_turns",
        F.array_join("parts.formatted", "").alias("formatted"),
        F.flatten(spans).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into its original (role, text) turns."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substr(segment, F.length(role) + 2)
        role = F.substr(role, F.lit(len(_OPEN) + 1))
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract the original text of each loss span in a rendered conversation."""
    return F.transform(
        spans, lambda span: _unescape(F.substr(formatted, span.start + 1, span.length))
    )


def _find_latest_revisions(events: DataFrame) -> DataFrame:
    """Map each record's revised messages to their latest role and latest revision's first `seq`."""
    latest_role = F.max(
        F.when(F.col("role").isNotNull(), F.struct("seq", "kind", "role"))
    ).role
    messages = events.groupBy("conv_id", "part", "message").agg(
        F.min("seq").alias("opened"),
        F.max(F.when(F.col("kind") != DELTA, F.col("seq"))).alias("seq"),
        latest_role.alias("role"),
    )
    entries = F.collect_list(F.struct("message", F.struct("seq", "role")))
    revised = messages.filter(F.col("seq") > F.col("opened")).groupBy("conv_id", "part")
    return revised.agg(F.map_from_entries(entries).alias("restarts"))


def _offsets(texts_col: str) -> Column:
    """Return each text's start offset after concatenation, followed by the final end offset."""

    def append_offset(offsets: Column, text: Column) -> Column:
        return F.array_append(offsets, F.element_at(offsets, -1) + F.length(text))

    return F.aggregate(texts_col, F.array(F.lit(0)).cast("array<int>"), append_offset)


def _span(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escape(text: Column) -> Column:
    """Escape only turn markers and ampersands that would be parsed as an escape sequence."""
    escaped = F.regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;")
    return F.regexp_replace(escaped, "<(?=/?turn>)", "&lt;")


def _unescape(text: Column) -> Column:
    return _replace(_replace(_replace(text, "&lt;", "<"), "&#10;", "\n"), "&amp;", "&")
