"""Generate a small synthetic dataset with many ties, nulls, duplicates and malformed strings."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapledger.schemas import (
    CAMPAIGN_HOLDOUT_SCHEMA,
    CAMPAIGN_SPEND_SCHEMA,
    DELIVERED_EVENTS_SCHEMA,
    DELIVERED_PURCHASES_SCHEMA,
    EVENTS_SCHEMA,
    PURCHASE_UPDATES_SCHEMA,
    PURCHASES_SCHEMA,
)
from tapledger.sources.tables import ARCHIVED_LINES_SCHEMA

FIRST_DAY = datetime(2025, 4, 7, tzinfo=UTC)

USERS = ["guest"] * 8 + [
    None,
    None,
    "",
    "Guest",
    "ann",
    "ann ",
    "bo",
    "é",
    "\U0001f600",
    "～",
]
EVENT_TYPES = (
    ["app_open"] * 6
    + ["app_close"] * 6
    + ["purchase"] * 4
    + ["search_product", "view_product_details"] * 3
)
INVALID_EVENT_TYPES = [None, "PURCHASE", "app_open ", "push_received"]
CAMPAIGNS = (
    ["spring"] * 5
    + [f"c{i}" for i in range(12)]
    + ["Spring", " a,b ", 'say "hi"\\', 41, None]
)
CHANNELS = ["email"] * 3 + [
    "push",
    "start",
    "won",
    "métro",
    "métro",
    "\U0001f600",
    "～",
    None,
]
COSTS = [
    10.0,
    10.0,
    0.1,
    0.2,
    0.3,
    0.0,
    -5.5,
    0.0000005,
    1234567.891,
    None,
    float("nan"),
    float("inf"),
]

# Offsets exactly on, just inside and just outside the minute, visit, hour and day boundaries.
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0,
    0.000001,
    0.5,
    1,
    59,
    60,
    61,
    1800,
    1861,
    3600,
    3661,
    5461.000001,
    86399.999999,
]
ARRIVAL_DELAYS_SECONDS = [0] * 8 + [
    1,
    -1,
    600,
    86400,
    -86400,
    86400.000001,
    -90000,
    20 * 86400,
]


def write_table(
    data_dir: Path, name: str, schema: StructType, rows: list[tuple]
) -> None:
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        data_dir / f"{name}.parquet",
    )


def write_messy_tables(data_dir: Path, seed: int, size: int = 1200) -> str:
    """Write all tables, with about ``size`` events, and return the data directory."""
    rng = random.Random(seed)
    order_ids = [f"p{i}" for i in range(size // 8)]
    events = _add_duplicates(
        rng,
        [_random_event(rng, order_ids) for _ in range(size)]
        + _generate_bot_events(size),
    )
    purchases = _add_duplicates(rng, _generate_ledger_rows(rng, events, order_ids))
    updates = [
        _random_order_update(rng, i, order_ids + ["new1", "new2"])
        for i in range(size // 6)
    ]
    write_table(data_dir, "clickstream", DELIVERED_EVENTS_SCHEMA, events)
    write_table(data_dir, "purchases", DELIVERED_PURCHASES_SCHEMA, purchases)
    write_table(
        data_dir, "purchase_updates", PURCHASE_UPDATES_SCHEMA, updates + updates[::7]
    )
    write_table(
        data_dir,
        "clickstream_csv",
        ARCHIVED_LINES_SCHEMA,
        _to_csv_lines(rng, EVENTS_SCHEMA, events),
    )
    write_table(
        data_dir,
        "purchases_csv",
        ARCHIVED_LINES_SCHEMA,
        _to_csv_lines(rng, PURCHASES_SCHEMA, purchases),
    )
    charges = [_random_charge(rng, i) for i in range(size // 4)]
    write_table(
        data_dir, "campaign_spend", CAMPAIGN_SPEND_SCHEMA, charges + charges[::7]
    )
    write_table(
        data_dir,
        "campaign_holdout",
        CAMPAIGN_HOLDOUT_SCHEMA,
        [_random_enrolment(rng) for _ in range(size // 5)] * 2,
    )
    return str(data_dir)


def _random_charge(rng: random.Random, charge_id: int) -> tuple:
    campaign = rng.choice(CAMPAIGNS)
    day = _maybe_inject_anomaly(rng, _time(rng).date(), None)
    return (
        charge_id,
        campaign and str(campaign),
        rng.choice(CHANNELS),
        day,
        rng.choice(COSTS),
    )


def _random_enrolment(rng: random.Random) -> tuple:
    campaign = rng.choice(CAMPAIGNS)
    return (
        rng.choice(USERS[7:]),
        campaign and str(campaign),
        _maybe_inject_anomaly(rng, rng.random() < 0.5, None),
        _time(rng),
    )


def _time(rng: random.Random) -> datetime:
    day = rng.choice([*range(10), 6, 6, 7, 13, 13, 13, 13, 14, 27, 28, 29])
    return FIRST_DAY + timedelta(days=day, seconds=rng.choice(TIME_OFFSETS_SECONDS))


def _maybe_inject_anomaly(
    rng: random.Random, value: object, *anomalies: object
) -> object:
    return rng.choice(anomalies) if rng.random() < 0.06 else value


def _random_event(rng: random.Random, order_ids: list[str]) -> tuple:
    event_type = _maybe_inject_anomaly(
        rng, rng.choice(EVENT_TYPES), *INVALID_EVENT_TYPES
    )
    event_time = _time(rng)
    open_fields = {
        "campaign_id": rng.choice(CAMPAIGNS),
        "channel_id": rng.choice(CHANNELS),
    }
    fields_by_type = {
        "app_open": open_fields,
        "purchase": {
            "purchase_id": _maybe_inject_anomaly(rng, rng.choice(order_ids), None, 7)
        },
    }
    fields = _maybe_inject_anomaly(
        rng,
        fields_by_type.get(event_type),
        open_fields,
        {},
        {"old": open_fields, "Campaign_Id": "x", "n": [1, None]},
    )
    payload = (
        None if fields is None else json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    )
    attributes = payload and _maybe_inject_anomaly(
        rng,
        f"{{{payload}}}",
        payload,
        f"  {{{payload}}} ",
        f"{{{payload[:-3]}",
        "",
        "-",
        f"[[{payload}]]",
    )
    event_id = _maybe_inject_anomaly(rng, f"e{rng.randrange(400)}", None)
    received_at = event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS))
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    return (
        rng.choice(USERS),
        event_id,
        _maybe_inject_anomaly(rng, event_time, None, None, pre_epoch_time),
        event_type,
        attributes,
        received_at,
    )


def _generate_bot_events(size: int) -> list[tuple]:
    event_times = [FIRST_DAY + timedelta(seconds=2 * i) for i in range(size // 30)]
    return [
        ("robot", f"r{event_time:%M%S}", event_time, "search_product", None, event_time)
        for event_time in event_times
    ]


def _generate_ledger_rows(
    rng: random.Random, events: list[tuple], order_ids: list[str]
) -> list[tuple]:
    event_time_by_order = {
        order_id: event[2]
        for event in events
        for order_id in order_ids
        if f'"{order_id}"' in (event[4] or "")
    }
    rows = []
    for order_id in order_ids + order_ids[::4]:
        lag = timedelta(seconds=rng.choice([0, 5, -0.5, 3600, -3600, 3600.000001]))
        purchase_time = (event_time_by_order.get(order_id) or _time(rng)) + lag
        received_at = max(purchase_time, FIRST_DAY) + timedelta(
            seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)
        )
        cost = rng.choice(COSTS)
        is_confirmed = rng.choice([True, True, True, False, None])
        rows.append(
            (
                _maybe_inject_anomaly(rng, order_id, None, order_id.upper()),
                _maybe_inject_anomaly(rng, purchase_time, None),
                cost,
                is_confirmed,
                received_at,
            )
        )
    return rows


def _random_order_update(
    rng: random.Random, sequence_number: int, order_ids: list[str]
) -> tuple:
    values = (
        rng.choice([FIRST_DAY, None]),
        rng.choice(COSTS[:3] + [None]),
        rng.choice([True, True, False]),
    )
    updated_at = FIRST_DAY + timedelta(days=rng.choice([0, 60, 60, 61, 70]))
    return (
        rng.choice(order_ids[-60:]),
        *values,
        rng.random() < 0.25,
        updated_at,
        sequence_number,
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicates = [
        (*row[:-1], row[-1] + timedelta(days=rng.choice([0, 0, 1, 9])))
        for row in rows[::9]
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _to_csv_lines(
    rng: random.Random, schema: StructType, rows: list[tuple]
) -> list[tuple]:
    header, lines_by_file = ",".join(schema.names), {}
    for row in rows:
        fields = [_format_csv_field(rng, value) for value in row[:-1]]
        line = _maybe_inject_anomaly(
            rng,
            ",".join(fields),
            ",".join(fields[:-2]),
            ",".join(fields + ["surplus"]),
            "",
            header,
        )
        lines_by_file.setdefault(
            rng.choice(["a.csv", "_b 100%.csv", "day=1/[c].csv"]), [header]
        ).append(line)
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", '""'])
    if isinstance(value, datetime):
        invalid_timestamps = [
            "2025-02-30 1:00:00",
            "2025-04-07 24:00:00",
            "2025-04-07T1:00:00",
            "2025-4-7 1:00:00",
            "now",
        ]
        return _maybe_inject_anomaly(
            rng,
            f"{value:%F} {value.hour}:{value:%M:%S}",
            f"{value:%F %T}",
            f"{value:%F %T} ",
            *invalid_timestamps,
        )
    if isinstance(value, bool):
        return _maybe_inject_anomaly(
            rng, str(value).upper(), "true", "False", "yes", "1", " TRUE"
        )
    if isinstance(value, float):
        return _maybe_inject_anomaly(
            rng, str(value), "35", "+1.250E1", '"12,50"', "1.", ".5", "1d", "١"
        )
    needs_quotes = "," in value or rng.random() < 0.5
    return '"' + value.replace('"', '""') + '"' if needs_quotes else value
