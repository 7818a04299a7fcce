"""Tests for schema conformance, attribute repair and ID extraction. The malformed payloads are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tapledger.operators.events.prepare import (
    collapse_simultaneous_events,
    prepare_clicks,
    repair_attributes,
)
from tapledger.schemas import (
    EVENTS_SCHEMA,
    PURCHASES_SCHEMA,
    MissingColumnError,
    conform_to_schema,
)
from tests.compare import assert_rows_equal
from tests.stories import START, make_event, create_events_df, parse_events, table

ATTRIBUTE_REPAIR_CASES = {
    None: None,
    "": "",
    " x ": "",
    "{}": "",
    "abc": "b",
    '  {{"a": 1}} ': '{"a": 1}',
    '\t{{"a": 1}}\t': '{{"a": 1}}',
    '{"a": 1}': '"a": 1',
    "\U0001f600é\U0001f600": "é",
}

CAMPAIGN_ID_CASES = {
    '{{"campaign_id": " Spring "}}': " Spring ",
    '{{"campaign_id": "gr\\u00fcn \\"x\\""}}': 'grün "x"',
    '{{"campaign\\u005fid": "escaped key"}}': "escaped key",
    '{{"campaign_id": ""}}': "",
    '{{"campaign_id": "null"}}': "null",
    '{{"campaign_id": 41}}': "41",
    '{{"campaign_id": true}}': "true",
    '{{"campaign_id": { "b": [1, 2], "a": null }}}': '{"b":[1,2],"a":null}',
    '{{"old": {"campaign_id": "inner"}, "campaign_id": "outer"}}': "outer",
    '{{"campaign_id": "kept", "_broken": "yes"}}': "kept",
    '{{"referrer": "' + "x" * 50_000 + '", "campaign_id": "far"}}': "far",
    '{{"campaign_id": null}}': None,
    '{{"Campaign_Id": "other case"}}': None,
    '{{"old": {"campaign_id": "inner"}}}': None,
    '{"campaign_id": "single braces"}': None,
    '{{"campaign_id": "cut", "channel_id": "em}': None,
    '{{"campaign_id": "bad escape", "channel_id": "a\\q}}': None,
    '[[{"campaign_id": "in a list"}]]': None,
}


def test_repair_trims_spaces_then_strips_first_and_last_character(spark):
    raw_df = table(
        spark,
        "sent string, attributes string",
        [(text, text) for text in ATTRIBUTE_REPAIR_CASES],
    )
    assert_rows_equal(repair_attributes(raw_df), ATTRIBUTE_REPAIR_CASES.items())


def test_extracts_id_only_from_exact_top_level_key_in_valid_json(spark):
    opens_df = table(
        spark,
        EVENTS_SCHEMA,
        [("ann", text, START, "app_open", text) for text in CAMPAIGN_ID_CASES],
    )
    assert_rows_equal(
        prepare_clicks(opens_df).select("eventId", "campaignId"),
        CAMPAIGN_ID_CASES.items(),
    )


def test_extracts_ids_only_for_matching_event_type(spark):
    payload = '{{"campaign_id": "c", "channel_id": "h", "purchase_id": "p"}}'
    other_types = ["app_close", "APP_OPEN", None]
    event_types = ["app_open", "purchase", *other_types]
    clicks_df = prepare_clicks(
        table(
            spark,
            EVENTS_SCHEMA,
            [("ann", "e", START, event_type, payload) for event_type in event_types],
        )
    )
    assert_rows_equal(
        clicks_df.select("eventType", "campaignId", "channelId", "purchaseId"),
        [
            ("app_open", "c", "h", None),
            ("purchase", None, None, "p"),
            *((event_type, None, None, None) for event_type in other_types),
        ],
    )


def test_parses_valid_json_when_repair_is_disabled(spark):
    events_df = table(
        spark, EVENTS_SCHEMA, [("ann", "e", START, "purchase", '{"purchase_id": "p"}')]
    )
    assert_rows_equal(
        prepare_clicks(events_df, repair=False).select("purchaseId"), [("p",)]
    )


def test_conform_to_schema_resolves_by_name_widens_types_and_reads_ntz_as_utc(spark):
    schema = "`shop.name` string, isConfirmed boolean, BILLINGCOST int, purchaseTime timestamp_ntz, purchaseId int"
    ledger_df = table(spark, schema, [("north", True, 200, datetime(2025, 3, 3), 7)])
    assert (
        conform_to_schema(ledger_df, PURCHASES_SCHEMA).schema.simpleString()
        == PURCHASES_SCHEMA.simpleString()
    )
    assert_rows_equal(
        conform_to_schema(ledger_df, PURCHASES_SCHEMA, keep_extra=True),
        [("7", START, 200.0, True, "north")],
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="eventType"):
        prepare_clicks(create_events_df(spark, parse_events("O1")).drop("eventType"))


def test_collapse_keeps_first_event_per_timestamp_and_is_idempotent(spark):
    rows = parse_events("S0=P2=O1=O1 C3") + [make_event("ann", "O4", None)]
    deduplicated_df = collapse_simultaneous_events(
        prepare_clicks(create_events_df(spark, rows))
    )
    assert_rows_equal(deduplicated_df.select("eventId"), [("1",), ("3",)])
    assert_rows_equal(collapse_simultaneous_events(deduplicated_df), deduplicated_df)
