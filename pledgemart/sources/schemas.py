"""Explicit schemas for the raw tables. The library never uses schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
USD = DecimalType(10, 2)

LOADED_AT = "_loaded_at"


@dataclass(frozen=True)
class Field:
    """A column definition."""

    name: str
    type: DataType
    comment: str
    required: bool = False
    default: object = None


LOADED_AT_FIELD = Field(LOADED_AT, TIME, "When the row was loaded")


@dataclass(frozen=True)
class RawTable:
    """A raw table definition; `fields` are the source columns, and ingestion adds a load timestamp.

    An append log may contain duplicate keys. `month_of` names the timestamp column used to
    partition the stored table by month.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    append_log: bool = False
    month_of: str | None = None

    @property
    def key(self) -> str:
        """The name of the record key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The names of the source columns."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The schema of the stored table, including column comments.

        Spark reads every file column as nullable, so `required` is enforced on load instead.
        """
        return StructType(
            [
                StructField(field.name, field.type, metadata={"comment": field.comment})
                for field in (*self.fields, LOADED_AT_FIELD)
            ]
        )


CREATORS = RawTable(
    "creators",
    "One row per creator account",
    (
        Field("creator_id", TEXT, "Identifies the creator", required=True),
        Field("creator_name", TEXT, "Public name; not unique", required=True),
        Field("email", TEXT, "Contact address"),
        Field("category", TEXT, "Main kind of content"),
        Field("subcategory", TEXT, "Niche within the category"),
        Field("country_code", TEXT, "Two-letter country"),
        Field("currency_code", TEXT, "Currency of payouts", default="USD"),
        Field("plan_type", TEXT, "Plan that sets the platform fee", default="pro"),
        Field("is_nsfw", FLAG, "Whether the content is for adults only", default=False),
        Field("is_verified", FLAG, "Whether the identity was checked", default=False),
        Field("created_at", TIME, "When the account was opened", required=True),
        Field("first_pledge_received_at", TIME, "When the first pledge came in"),
        Field("last_post_at", TIME, "When the creator last published"),
        Field("status", TEXT, "State of the account", default="active"),
    ),
)

PATRONS = RawTable(
    "patrons",
    "One row per patron account",
    (
        Field("patron_id", TEXT, "Identifies the patron", required=True),
        Field("patron_name", TEXT, "Public name"),
        Field("email", TEXT, "Contact address"),
        Field("country_code", TEXT, "Two-letter country"),
        Field("created_at", TIME, "When the account was opened", required=True),
        Field("first_pledge_at", TIME, "When the patron first pledged to anyone"),
        Field(
            "lifetime_spend_usd",
            DecimalType(12, 2),
            "The account's own total",
            default=0,
        ),
        Field("status", TEXT, "State of the account", default="active"),
    ),
)

TIERS = RawTable(
    "tiers",
    "One row per membership level that a creator offers",
    (
        Field("tier_id", TEXT, "Identifies the tier", required=True),
        Field("creator_id", TEXT, "Creator who offers it", required=True),
        Field("tier_name", TEXT, "Public name", required=True),
        Field("tier_rank", IntegerType(), "Level, 1 being the lowest", required=True),
        Field("price_usd", USD, "Price per month", required=True),
        Field("description", TEXT, "What members get"),
        Field("is_active", FLAG, "Whether it is on offer", default=True),
        Field("created_at", TIME, "When it was set up", required=True),
        Field("archived_at", TIME, "When it was withdrawn"),
    ),
)

PLEDGES = RawTable(
    "pledges",
    "One row per monthly pledge of a patron to a creator, in its latest state",
    (
        Field("pledge_id", TEXT, "Identifies the pledge", required=True),
        Field("patron_id", TEXT, "Patron who pays", required=True),
        Field("creator_id", TEXT, "Creator who is paid", required=True),
        Field("tier_id", TEXT, "Chosen tier; null for a custom amount"),
        Field("pledge_amount_usd", USD, "Amount per month", required=True),
        Field("pledge_status", TEXT, "State of the pledge", required=True),
        Field(
            "is_first_pledge",
            FLAG,
            "Whether the pair had no earlier pledge",
            default=False,
        ),
        Field("started_at", TIME, "When it began", required=True),
        Field("ended_at", TIME, "When it ended; null while it runs"),
        Field("pause_started_at", TIME, "When the present pause began"),
        Field("churn_reason", TEXT, "Why it ended"),
    ),
    month_of="started_at",
)

TRANSACTIONS = RawTable(
    "payment_transactions",
    "Log of payments, retries, refunds and chargebacks",
    (
        Field("transaction_id", TEXT, "Identifies the transaction", required=True),
        Field("pledge_id", TEXT, "Pledge that was billed", required=True),
        Field("patron_id", TEXT, "Patron, copied from the pledge", required=True),
        Field("creator_id", TEXT, "Creator, copied from the pledge", required=True),
        Field("transaction_type", TEXT, "Payment, refund or chargeback", required=True),
        Field("transaction_status", TEXT, "Outcome", required=True),
        Field("gross_amount_usd", USD, "Amount charged", required=True),
        Field("platform_fee_usd", USD, "The platform's share"),
        Field("processing_fee_usd", USD, "The payment processor's share"),
        Field("net_amount_usd", USD, "The creator's share"),
        Field("payment_method", TEXT, "How the patron pays"),
        Field("failure_reason", TEXT, "Why it failed"),
        Field("transaction_at", TIME, "When it happened", required=True),
    ),
    append_log=True,
    month_of="transaction_at",
)

POSTS = RawTable(
    "posts",
    "Log of what creators publish, edits included",
    (
        Field("post_id", TEXT, "Identifies the post", required=True),
        Field("creator_id", TEXT, "Author", required=True),
        Field("title", TEXT, "Headline"),
        Field("post_type", TEXT, "Medium"),
        Field("access_level", TEXT, "Who may see it"),
        Field("minimum_tier_id", TEXT, "Lowest tier that may see it"),
        Field("published_at", TIME, "When it came out; null for a draft"),
        Field("is_pinned", FLAG, "Whether it stays on top of the page", default=False),
    ),
    append_log=True,
)

EVENTS = RawTable(
    "engagement_events",
    "Log of what patrons do with posts",
    (
        Field("event_id", TEXT, "Identifies the event", required=True),
        Field("patron_id", TEXT, "Patron who acted", required=True),
        Field("creator_id", TEXT, "Creator whose content it was", required=True),
        Field("post_id", TEXT, "Post concerned, if any"),
        Field("event_type", TEXT, "What the patron did", required=True),
        Field("event_at", TIME, "When it happened", required=True),
    ),
    append_log=True,
    month_of="event_at",
)

PLEDGE_UPDATES = RawTable(
    "pledge_updates",
    "Feed of pledge changes, each as a full row",
    (
        Field(
            "update_id", LongType(), "Position in the feed, by arrival", required=True
        ),
        *PLEDGES.fields,
        Field("changed_at", TIME, "When the change took effect", required=True),
    ),
)

RAW_TABLES = (CREATORS, PATRONS, TIERS, PLEDGES, TRANSACTIONS, POSTS, EVENTS)
TABLES_BY_NAME = {table.name: table for table in (*RAW_TABLES, PLEDGE_UPDATES)}
