"""Generate a small export dense in edge cases. All data is synthetic, including corrupt CSV lines.

IDs come from small pools, so keys repeat, pledges overlap and each entity has a hot key. Timestamps
cluster at month starts, midnights, the session gap and the recovery deadline, to the microsecond.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pledgemart.periods import month_start_utc
from pledgemart.sources.schemas import RAW_TABLES
from tests.support import Record, at

_AMOUNTS = [
    "-5",
    "0",
    "0.01",
    "0.10",
    "3.33",
    "5",
    "5.01",
    "8",
    "15",
    "30",
    "30.01",
    "999",
    "9000",
]
_STEPS = [
    *(timedelta(minutes=minutes) for minutes in (0, 0, 20, 30, 60, 360)),
    *(timedelta(days=days) for days in (-7, -3, 1, 4, 7, 13, 14, 30)),
]
_NAMES = [
    "Ann",
    "Ann",
    "ann",
    "Ann ",
    'Bo "B", Jr',
    "back\\slash",
    "Ünï",
    "\U0001f3b8",
    "Ａ",
]
_CORRUPT_FIELDS = [
    *[
        "",
        '""',
        " ",
        "$5.00",
        '"12,50"',
        "1.234",
        "123456789",
        "1e3",
        "+1",
        "TRUE",
        "yes",
        "1",
    ],
    *[
        "2024-02-30 10:00:00",
        "2024-02-29 23:59:59",
        "2024-01-01",
        "2024-01-01 24:00:00",
    ],
    *[
        '"open',
        'in"side',
        '"closed"early',
        '"a ""quoted"" word"',
        "one,more",
        "99999999999",
    ],
]


class _RandomValues(random.Random):
    def pick(self, *options: object) -> object:
        return self.choice(options)

    def maybe(self, value: object, probability: float = 0.8) -> object:
        return value if self.random() < probability else None

    def id(self, prefix: str, count: int) -> str:
        """Return a skewed random ID: about a third are the first ID, and some are orphan keys."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + 2)}"

    def amount(self) -> Decimal:
        return Decimal(self.choice(_AMOUNTS))

    def near(self, timestamp: datetime) -> datetime:
        return (
            timestamp
            + self.choice(_STEPS)
            + timedelta(microseconds=self.pick(0, 0, 0, -1, 1))
        )

    def time(self, *month_offsets: int) -> datetime:
        """Return a random timestamp near a month start, with offsets relative to January 2024."""
        return self.near(
            month_start_utc(2024 * 12 + self.choice(month_offsets or range(-28, 14)))
        )

    def loaded(self) -> datetime | None:
        return self.maybe(self.time(3, 10, 11, 12), 0.93)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate records for every table, deterministically for a given seed."""
    rng = _RandomValues(seed)
    pledges = [_make_pledge(rng, f"pl{index}") for index in range(260)]
    tables = {
        "creators": [_make_creator(rng, index) for index in range(30)],
        "patrons": [_make_patron(rng, index) for index in range(60)],
        "tiers": [_make_tier(rng, index) for index in range(40)],
        "pledges": pledges,
        "payment_transactions": _with_duplicates(
            rng, [_make_payment(rng, pledges) for _ in range(1500)]
        ),
        "posts": _with_duplicates(rng, [_make_post(rng) for _ in range(300)]),
        "engagement_events": _with_duplicates(
            rng, [_make_event(rng, pledges) for _ in range(1500)]
        ),
        "pledge_updates": [_make_update(rng, index, pledges) for index in range(300)],
    }
    return tables | {"csv_lines": _make_csv_lines(rng, tables)}


def _make_creator(rng: _RandomValues, index: int) -> Record:
    return {
        "creator_id": f"cr{index}",
        "creator_name": rng.choice([*_NAMES, *(f"name {n}" for n in range(60))]),
        "category": rng.pick("games", "games", "music", "Music", "", None),
        "country_code": rng.pick("US", "NA", None),
        "currency_code": rng.pick("EUR", "", None),
        "plan_type": rng.pick("lite", "pro", "premium", "Pro", None),
        "is_nsfw": rng.pick(True, False, None),
        "created_at": rng.time(),
        "first_pledge_received_at": (
            rng.maybe(rng.time()) if index else at("2023-01-31")
        ),
        "last_post_at": rng.maybe(rng.time()),
        "status": rng.pick("active", "deleted", "gone", None),
        "_loaded_at": rng.loaded(),
    }


def _make_patron(rng: _RandomValues, index: int) -> Record:
    return {
        "patron_id": f"pa{index}",
        "patron_name": rng.maybe(rng.choice(_NAMES)),
        "created_at": rng.time(),
        "first_pledge_at": rng.maybe(rng.time()),
        "lifetime_spend_usd": rng.pick("-5", "0", "99.99", "100", "500", "1000", None),
        "status": rng.pick("active", None),
    }


def _make_tier(rng: _RandomValues, index: int) -> Record:
    return {
        "tier_id": f"ti{index}",
        "creator_id": rng.id("cr", 30),
        "tier_name": rng.choice(_NAMES),
        "tier_rank": rng.pick(-1, 0, 1, 1, 2, 3, 4, 9),
        "price_usd": rng.amount(),
        "description": rng.maybe('a "long", long text ' * 600, 0.1),
        "is_active": rng.pick(True, False, None),
        "created_at": rng.time(),
        "archived_at": rng.maybe(rng.time(), 0.3),
        "_loaded_at": rng.maybe(at("2024-12-31")),
    }


def _make_pledge(rng: _RandomValues, pledge_id: str) -> Record:
    start = rng.time()
    end = rng.near(start + timedelta(days=30 * rng.randrange(8)))
    return {
        "pledge_id": pledge_id,
        "patron_id": rng.id("pa", 60),
        "creator_id": rng.id("cr", 30),
        "tier_id": rng.maybe(rng.id("ti", 40)),
        "pledge_amount_usd": rng.amount(),
        "pledge_status": rng.pick(
            "active", "active", "churned", "churned", "paused", "Active"
        ),
        "is_first_pledge": rng.pick(True, False, None),
        "started_at": start,
        "ended_at": rng.pick(None, end, end, rng.near(start), rng.time()),
        "pause_started_at": rng.maybe(rng.time(), 0.25),
        "churn_reason": rng.pick("voluntary", "payment_failed", "moved", None),
        "_loaded_at": rng.loaded(),
    }


def _make_payment(rng: _RandomValues, pledges: list[Record]) -> Record:
    pledge = rng.pick(pledges[0], rng.choice(pledges), rng.choice(pledges))
    gross = rng.amount()
    fee = round(gross * Decimal("0.08"), 2) + Decimal(
        rng.pick("0", "0.01", "-0.02", "0.02")
    )
    return {
        "transaction_id": rng.id("tx", 2000),
        "pledge_id": rng.maybe(pledge["pledge_id"], 0.95) or "unknown",
        "patron_id": rng.maybe(pledge["patron_id"]) or rng.id("pa", 60),
        "creator_id": rng.maybe(pledge["creator_id"]) or rng.id("cr", 30),
        "transaction_type": rng.maybe("pledge_payment")
        or rng.pick("refund", "Pledge_payment"),
        "transaction_status": rng.pick(
            "succeeded", "succeeded", "failed", "pending", "failed "
        ),
        "gross_amount_usd": gross,
        "platform_fee_usd": rng.maybe(fee),
        "processing_fee_usd": rng.maybe("0.30"),
        "net_amount_usd": rng.maybe(
            gross - fee - Decimal(rng.pick("0.30", "0.31", "0.28"))
        ),
        "payment_method": rng.pick("card", "paypal", None),
        "failure_reason": rng.pick("card_expired", "insufficient_funds", None),
        "transaction_at": rng.time(-12, -11, -5, 0, 1, 2, 6, 10, 11, 12),
        "_loaded_at": rng.loaded(),
    }


def _make_post(rng: _RandomValues) -> Record:
    return {
        "post_id": rng.id("po", 200),
        "creator_id": rng.id("cr", 30),
        "title": rng.maybe(rng.choice(_NAMES)),
        "post_type": rng.pick("video", "text", None),
        "access_level": rng.pick(
            "public", "patrons_only", "patron_only", "tier_specific", None
        ),
        "minimum_tier_id": rng.maybe(rng.id("ti", 40), 0.3),
        "published_at": rng.maybe(rng.time(-13, -12, 0, 1, 9, 10, 11, 12)),
        "is_pinned": rng.pick(True, None),
        "_loaded_at": rng.loaded(),
    }


def _make_event(rng: _RandomValues, pledges: list[Record]) -> Record:
    pledge = rng.choice(pledges)
    boundary = rng.pick(pledge["started_at"], pledge["ended_at"], None)
    base_time = boundary or rng.time(0, 1, 11, 12, 20)
    return {
        "event_id": rng.id("ev", 2000),
        "patron_id": rng.maybe(pledge["patron_id"], 0.9) or rng.id("pa", 60),
        "creator_id": pledge["creator_id"],
        "post_id": rng.maybe(rng.id("po", 200)),
        "event_type": rng.pick(
            "view", "view", "like", "unlike", "comment", "share", "Like"
        ),
        "event_at": rng.near(base_time),
        "_loaded_at": rng.loaded(),
    }


def _make_update(rng: _RandomValues, index: int, pledges: list[Record]) -> Record:
    pledge = rng.pick(pledges[0], rng.choice(pledges[:60]), rng.choice(pledges[:60]))
    state = rng.pick(
        pledge,
        pledge,
        {**pledge, "pledge_status": "churned"},
        {**pledge, "tier_id": None},
        _make_pledge(rng, pledge["pledge_id"]),
        _make_pledge(rng, rng.id("new", 10)),
    )
    return {**state, "update_id": 3 * index - 5, "changed_at": rng.time(12)}


def _with_duplicates(rng: _RandomValues, records: list[Record]) -> list[Record]:
    duplicates = rng.sample(records, len(records) // 10)
    records = [
        *records,
        *duplicates,
        *({**record, "_loaded_at": rng.loaded()} for record in duplicates),
    ]
    return rng.sample(records, len(records))


def _make_csv_lines(
    rng: _RandomValues, tables: dict[str, list[Record]]
) -> list[Record]:
    lines = [("notes.csv", "not,a,table")]
    for table in RAW_TABLES:
        records = tables[table.name][:300]
        key_conflicts = [
            {**rng.choice(records), table.key: record[table.key]}
            for record in records[:9]
        ]
        file_lines = [",".join(table.columns), ""]
        for record in records + key_conflicts:
            fields = [_format_csv_field(record.get(name)) for name in table.columns]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(_CORRUPT_FIELDS)
            file_lines.append(",".join(fields[: rng.maybe(-1, 0.03)]))
        lines += [
            (f"{table.name}.csv", text)
            for text in rng.sample(file_lines, len(file_lines))
        ]
    return [
        {"line_id": index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ]


def _format_csv_field(value: object) -> str:
    if value is None:
        return ""
    buffer = io.StringIO()
    field = f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
    csv.writer(buffer, lineterminator="").writerow([field])
    return buffer.getvalue()
