"""Boundary tests for each query, using small synthetic datasets and hand-computed expected results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pytest

from tapledger.operators.attribution import queries as attribution
from tapledger.operators.audiences import queries as audiences
from tapledger.operators.audits import queries as audits
from tapledger.operators.journeys import queries as journeys
from tapledger.operators.ledger import queries as ledger
from tapledger.operators.reports import queries as reports
from tapledger.operators.sessions import queries as sessions
from tapledger.schemas import (
    CAMPAIGN_HOLDOUT_SCHEMA,
    CAMPAIGN_SPEND_SCHEMA,
    DELIVERED_EVENTS_SCHEMA,
    DELIVERED_PURCHASES_SCHEMA,
    PURCHASE_UPDATES_SCHEMA,
)
from tests.compare import assert_rows_equal
from tests.messy import write_table
from tests.stories import START, time_at, encode_attributes, make_event, parse_events

MONDAY = START.date()
NEXT_MONDAY = time_at(days=7).date()
END_OF_WEEK = time_at(days=7, microseconds=-1)
AFTER_A_WEEK = time_at(days=7, microseconds=1)
AFTER_AN_HOUR = time_at(hours=1, microseconds=1)
WITHIN_A_MINUTE = time_at(minutes=1, microseconds=-1)
O1 = ("campaign O1", "channel O1")
O2 = ("campaign O2", "channel O2")


class Case(NamedTuple):
    query: Callable
    expected: list[tuple]
    clickstream: Sequence[tuple] = ()
    purchases: Sequence[tuple] = ()
    purchase_updates: Sequence[tuple] = ()
    campaign_spend: Sequence[tuple] = ()
    campaign_holdout: Sequence[tuple] = ()


def parse_user_events(**specs_by_user: str) -> list[tuple]:
    return [
        row
        for user_id, spec in specs_by_user.items()
        for row in parse_events(spec, user_id)
    ]


def make_purchase_session(
    campaign_id: str | None, purchase_id: str, user_id: str | None = None, time=START
) -> list[tuple]:
    """Build a session's open, purchase and close events, all with the same timestamp."""
    attributes_by_event = {
        "O1": {"campaign_id": campaign_id},
        "P2": {"purchase_id": purchase_id},
        "C3": {},
    }
    return [
        make_event(user_id or purchase_id, name, time, **attributes)
        for name, attributes in attributes_by_event.items()
    ]


def make_ledger_row(
    purchase_id: str, cost: float | None, time=START, confirmed=True, received=START
) -> tuple:
    return purchase_id, time, cost, confirmed, received


def make_raw_event(event_type: str | None, attributes: str) -> tuple:
    return "ann", "1", START, event_type, attributes, START


CASES = [
    Case(
        sessions.campaign_funnel,
        [(*O1, 3, 2, 1, 1, 2, 2 / 3)],
        parse_user_events(
            ann="O1 S2=V3=P4 C5", bo="O1 V2 S3 P4 C5", cy="O1 C2", di="O7 S8"
        ),
    ),
    Case(
        sessions.time_to_purchase,
        [("channel O1", 2, 10.5, 1, 20)],
        [
            *parse_user_events(ann="O1 P3 C4", bo="O1 P2 C3", cy="O1 C2"),
            make_event("ann", "P2", time_at(seconds=1.9)),
        ],
    ),
    Case(
        sessions.concurrent_sessions,
        [(START, 1, 1, START), (time_at(hours=1), 2, 2, time_at(hours=1))],
        [make_event("ann", "O1", START), make_event("ann", "C2", time_at(hours=1))]
        + make_purchase_session("a", "bo", time=time_at(hours=1))
        + make_purchase_session("a", "cy", time=time_at(hours=1.5)),
    ),
    Case(
        sessions.inactivity_sessions,
        [
            ("ann", START, time_at(minutes=30), 2, 1, 0, *O2),
            ("ann", AFTER_AN_HOUR, AFTER_AN_HOUR, 1, 0, 1, None, None),
        ],
        [
            make_event("ann", "S1", START),
            make_event("ann", "O2", time_at(minutes=30)),
            make_event("ann", "P3", AFTER_AN_HOUR),
        ],
    ),
    Case(
        sessions.event_transitions,
        [
            ("app_open", "search_product", 1, 0.5, 20.0),
            ("app_open", "app_close", 1, 0.5, 20.0),
            ("search_product", "app_close", 1, 1.0, 20.0),
            ("app_close", "app_open", 1, 1.0, 20.0),
        ],
        parse_events("O1 S2 C3 O4 C5") * 2 + parse_events("O1 C2", None),
    ),
    Case(
        attribution.transactions_to_projection,
        [("P1", START, 1.0, False, START, "1", None, None)]
        + [("P3", START, 3.0, True, START, "2", *O2)] * 2,
        parse_user_events(ann="P1 O2 P3", bo="O1 C2"),
        [
            make_ledger_row("P1", 1.0, confirmed=False),
            make_ledger_row("P3", 3.0),
            make_ledger_row("P3", 3.0),
            make_ledger_row("P9", 9.0),
        ],
    ),
    Case(
        attribution.user_transactions,
        [
            ("ann", [("P3", "2", *O2), ("P1", "1", None, None)]),
            ("bo", []),
            ("cy", []),
            ("di", []),
        ],
        [
            *parse_user_events(ann="P1 O2 P3", bo="O1 O2", cy="C1 C2"),
            make_event("di", "P1", START, purchase_id=None),
        ],
    ),
    Case(
        reports.campaign_revenue_rank,
        [
            ("a", 1, 4.0, 1, 0.4, 0.8),
            (None, 1, 4.0, 1, 0.4, 0.8),
            ("b", 1, 2.0, 3, 0.2, 1.0),
        ]
        + [("c", 1, None, 4, None, None)],
        make_purchase_session("a", "w")
        + make_purchase_session(None, "x")
        + make_purchase_session("b", "y")
        + make_purchase_session("c", "z"),
        [
            make_ledger_row("w", 4.0),
            make_ledger_row("x", 4.0),
            make_ledger_row("y", 2.0),
            make_ledger_row("z", None),
        ],
    ),
    Case(
        reports.weekly_top_campaigns,
        [
            (MONDAY, "a", 2.0, 1, None),
            (MONDAY, None, 1.0, 2, None),
            (NEXT_MONDAY, None, 1.0, 1, 2),
        ]
        + [(time_at(days=14).date(), "a", 3.0, 1, None)],
        make_purchase_session("a", "w")
        + make_purchase_session(None, "x")
        + make_purchase_session(None, "y")
        + make_purchase_session("a", "z"),
        [
            make_ledger_row("w", 2.0),
            make_ledger_row("x", 1.0, END_OF_WEEK),
            make_ledger_row("y", 1.0, time_at(days=7)),
            make_ledger_row("z", 3.0, time_at(days=14)),
        ],
    ),
    Case(
        reports.campaign_return_on_spend,
        [(None, O1[1], MONDAY, 1, 0.3, 0.6, 2.0), ("a", None, None, 0, 0.0, 0.0, None)]
        + [
            ("b", None, MONDAY, 0, 5.0, 0.0, 0.0),
            ("b", O1[1], None, 1, 0.0, 7.0, None),
        ],
        make_purchase_session(None, "x") + make_purchase_session("b", "y"),
        [
            make_ledger_row("x", 0.6),
            make_ledger_row("x", 9.0, confirmed=False),
            make_ledger_row("y", 7.0, None),
        ],
        campaign_spend=[(1, None, O1[1], MONDAY, 0.1), (2, None, O1[1], MONDAY, 0.2)]
        * 2
        + [
            (3, "a", None, None, 4.0),
            (4, "a", None, None, -4.0),
            (5, "b", None, MONDAY, 5.0),
        ],
    ),
    Case(
        ledger.purchase_history,
        [
            ("a", 1, START, 1.0, True, False, START, time_at(days=2)),
            ("a", 2, None, None, None, True, time_at(days=2), time_at(days=2)),
            ("a", 3, START, 2.0, True, False, time_at(days=2), None),
            ("z", 1, None, None, None, True, time_at(days=1), None),
        ],
        purchases=[make_ledger_row("a", 1.0)],
        purchase_updates=[
            ("a", START, 1.0, True, False, time_at(days=1), 1),
            ("a", None, None, None, True, time_at(days=2), 2),
            ("a", START, 2.0, True, False, time_at(days=2), 3),
            ("z", None, None, None, True, time_at(days=1), 4),
        ],
    ),
    Case(
        ledger.restated_campaign_revenue,
        [(None, 0.6, 1, 0.3, 1, -0.3), ("a", 0.5, 2, None, None, -0.5)],
        make_purchase_session(None, "x") + make_purchase_session("a", "y"),
        [
            make_ledger_row("x", 0.3),
            make_ledger_row("x", 0.3),
            make_ledger_row("y", 0.5),
        ],
        [("y", None, None, None, True, time_at(days=1), 1)],
    ),
    Case(
        audits.session_boundary_audit,
        [("ann", 2, 1, 1, 0, 1, False), (None, 1, 1, 0, 1, 1, True)],
        parse_user_events(ann="O1 O2 C3", bo="O1 C2") + parse_events("C1 O2", None),
    ),
    Case(
        audits.arrival_order_audit,
        [(time_at(days=1).date(), 5, 1, 2, 1, 86_402, 1)],
        [
            make_event("ann", "S1", START, time_at(days=1)),
            make_event("ann", "S2", time_at(seconds=-1), time_at(days=1)),
            make_event("ann", "S3", time_at(seconds=-1), time_at(days=1, seconds=1.5)),
            make_event("bo", "S4", time_at(days=1, seconds=1), time_at(days=1)),
            make_event("bo", "S5", None, time_at(days=1)),
        ],
    ),
    Case(
        audits.event_id_conflicts,
        [("1", 3, 2, 1, START, START)],
        [
            *parse_events("O1 S2") * 2,
            make_event("bo", "S1", None),
            make_event("ann", "S2", time_at(seconds=20), time_at(days=1)),
        ],
    ),
    Case(
        audits.attribute_quality,
        [
            (MONDAY, "app_open", status, 1, 0.2)
            for status in ("absent", "single_braces", "malformed", "missing_id", "ok")
        ],
        [
            *(
                make_raw_event("app_open", payload)
                for payload in (
                    "  ",
                    '{"a": 1}',
                    '{{"a"',
                    encode_attributes(campaign_id="c"),
                )
            ),
            *parse_events("O1 S2"),
        ],
    ),
    Case(
        audits.attribute_key_profile,
        [
            ("app_open", "campaign_id", 1, 1, START, START, True),
            ("app_open", "old", 1, 0, START, START, False),
            (None, "campaign_id", 1, 0, START, START, False),
        ],
        [
            make_raw_event(
                "app_open", encode_attributes(campaign_id=None, old={"nested": 1})
            ),
            make_raw_event(None, encode_attributes(campaign_id="c")),
        ],
    ),
    Case(
        audits.purchase_reconciliation,
        [
            ("P2", 1, 1, 1, "ok", -1),
            ("P3", 2, 1, 1, "multiplied", -40),
            ("P4", 0, 1, 1, "no_ledger_row", None),
        ]
        + [("P6", 1, 1, 0, "no_session", -100), ("P9", 1, 0, 0, "no_event", None)],
        parse_events("O1 P2 P3 P4 C5 P6"),
        [
            make_ledger_row("P2", 1.0, time_at(seconds=19.5)),
            *(
                make_ledger_row(purchase_id, 1.0)
                for purchase_id in ("P3", "P3", "P6", "P9")
            ),
        ],
    ),
    Case(
        audits.double_counted_revenue,
        [("a", 0.3, 0.2, 0.1), (None, 0.3, 0.0, 0.3)],
        make_purchase_session(None, "x", "ann") + make_purchase_session("a", "x", "bo"),
        [
            make_ledger_row("x", 0.1),
            make_ledger_row("x", 0.2, received=time_at(days=1)),
        ],
    ),
    Case(
        audits.policy_disagreements,
        [
            ("ann", time_at(seconds=20), "P2", "sequence_only", 0, "1", O1[0]),
            ("bo", START, "P2", "interval_only", 1, None, None),
            ("cy", time_at(seconds=20), "P2", "repeated", 2, "1", O1[0]),
            ("di", time_at(seconds=20), "P2", "other_session", 2, "1", O1[0]),
        ],
        parse_user_events(
            ann="O1 P2",
            bo="O1=P2 C3",
            cy="O1 P2=P2 C3",
            di="O1 P2=C3=O4 C5",
            ed="O1 P2 C3",
        ),
    ),
    Case(
        audits.attribution_coverage,
        [(MONDAY, 3, 7.0, 1.0, 3.0), (None, 1, 8.0, 0.0, 0.0)],
        parse_user_events(ann="O1 P2 C3 P4", bo="P5"),
        [
            make_ledger_row("P2", 1.0),
            make_ledger_row("P2", 1.0),
            make_ledger_row("P4", 2.0),
            make_ledger_row("P5", 4.0),
            make_ledger_row("P9", 8.0, None),
        ],
    ),
    Case(
        audits.workload_profile,
        [(8, 2, 3, 1, 1, 1.5, 4 / 3, 0.5, 5 / 8)],
        parse_user_events(ann="O1 S2 P3 P3 C4", bo="O1 O2 V3")
        + parse_events("P9", None),
    ),
    Case(
        audits.automated_users,
        [("fast", 30, WITHIN_A_MINUTE, 30, 1)],
        [
            make_event(user_id, f"S{i}", START)
            for user_id in ("fast", "slow")
            for i in range(29)
        ]
        * 2
        + [
            make_event("fast", "P1", WITHIN_A_MINUTE),
            make_event("slow", "P1", time_at(minutes=1)),
        ],
    ),
    Case(
        audits.holdout_audit,
        # Pre-period values are 4 and 0 in the treatment group, and both 0 in the holdout group.
        [("a", 2, 1, 4, 1, 1.0), (None, 1, 0, 0, 0, None)],
        make_purchase_session("b", "x", "ann", time_at(hours=-672))
        + make_purchase_session("a", "y", "cy")
        + [
            make_event("di", "O1", time_at(hours=672), campaign_id="a"),
            make_event("bo", "O1", START, campaign_id="a"),
        ],
        [make_ledger_row("x", 4.0), make_ledger_row("y", 9.0)],
        campaign_holdout=[
            (user_id, "a", user_id in ("cy", "di"), START)
            for user_id in ("ann", "bo", "cy", "di", "ed")
        ]
        * 2
        + [
            ("di", "a", True, time_at(days=3)),
            ("ed", "a", True, START),
            ("ann", None, True, START),
        ]
        + [("ann", "a", None, START)] * 2,
    ),
    Case(
        audiences.acquisition_cohorts,
        [(MONDAY, None, 0, 2, 2, 1.0), (MONDAY, None, 1, 2, 1, 0.5)],
        [
            make_event("ann", "O1", END_OF_WEEK, channel_id=None),
            make_event("ann", "O2", time_at(days=7)),
        ]
        + [make_event("bo", "O1", START, channel_id=None)] * 2,
    ),
    Case(
        audiences.acquisition_value,
        [(O1[0], 2, 1, 1, 3.0, 1.5)],
        parse_user_events(ann="O1 C2 O3 P4 P5 C6", bo="O1"),
        [make_ledger_row("P4", 3.0), make_ledger_row("P5", None)],
    ),
    Case(
        audiences.user_value_scores,
        [
            ("ann", time_at(seconds=40), 2, 0.3, 4, 4, 1),
            ("bo", time_at(seconds=20), 1, 0.3, 1, 1, 1),
        ]
        + [("cy", time_at(seconds=20), 1, 1e40, 1, 1, 4)],
        parse_user_events(ann="O1 P2 P3 C4", bo="O1 P5 C6", cy="O1 P7 C8"),
        [
            make_ledger_row("P2", 0.1),
            make_ledger_row("P3", 0.2),
            make_ledger_row("P5", 0.3),
            make_ledger_row("P7", 1e40),
        ],
    ),
    Case(
        journeys.last_touch_attribution,
        [
            ("ann", time_at(hours=168), "P3", "1", *O1, START),
            ("ann", AFTER_A_WEEK, "P4", None, None, None, None),
        ],
        [
            make_event("ann", "O1", START),
            make_event("ann", "O2", time_at(hours=1), campaign_id=None),
        ]
        + [
            make_event("ann", "P3", time_at(hours=168)),
            make_event("ann", "P4", AFTER_A_WEEK),
        ],
    ),
    Case(
        journeys.conversion_paths,
        [("channel O1 > channel O2", 2, 1, 0.5, 2.5)],
        parse_events("O1 O1 O2 P3 P4 O1 O2"),
    ),
    Case(
        journeys.channel_assists,
        [(O1[1], 1, 1, 1, 1.0), (O2[1], 0, 1, 0, None)],
        parse_events("O1 O2 O1 P3 O2"),
    ),
    Case(
        journeys.multi_touch_attribution,
        [(*O1, 6.0, 0.0, 3.0, 2.0), (None, O2[1], 0.0, 6.0, 3.0, 4.0)],
        [
            make_event("ann", "O1", START),
            make_event("ann", "O2", time_at(days=7), campaign_id=None),
            make_event("ann", "P3", time_at(days=7)),
        ],
        [make_ledger_row("P3", 6.0)],
    ),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.query.__name__)
def test_query_returns_expected_rows(spark, tmp_path, case):
    schemas = (
        DELIVERED_EVENTS_SCHEMA,
        DELIVERED_PURCHASES_SCHEMA,
        PURCHASE_UPDATES_SCHEMA,
        CAMPAIGN_SPEND_SCHEMA,
        CAMPAIGN_HOLDOUT_SCHEMA,
    )
    for table_name, schema in zip(Case._fields[2:], schemas):
        write_table(tmp_path, table_name, schema, getattr(case, table_name))
    assert_rows_equal(case.query(spark, str(tmp_path)), case.expected)
