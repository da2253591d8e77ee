"""Tests for parsing JSON scoring requests. Malformed payloads are synthetic."""

import json

from taskloom.sources.deliveries import deduplicate_deliveries
from taskloom.sources.requests import parse_requests
from taskloom.sources.tables import create_small_table

VALID_REQUESTS = {
    ' {"Task_ID": "\\u00e9 ", "Cost_Per_Task": 1.50}\n': ("é ", 1.5),
    '{"Task_ID": 123456789012345678901234567890, "Cost_Per_Task": " 7\\t"}': (
        "123456789012345678901234567890",
        7,
    ),
    '{"Task_ID": "N/A", "Cost_Per_Task": "1d"}': ("N/A", None),
    '{"Task_ID": "", "Cost_Per_Task": 1e999}': ("", None),
    '{"Task_ID": null, "Cost_Per_Task": true}': (None, None),
    '{"task_id": "wrong case", "Cost_Per_Task": [1], "extra": {"Task_ID": "nested"}}': (
        None,
        None,
    ),
    "{}": (None, None),
}
INVALID_REQUESTS = [
    None,
    "",
    "null",
    "3",
    '"text"',
    '[{"Task_ID": "T"}]',
    '{"Task_ID": "T"',
    '{"Task_ID": "T", "x": {"y": 1}',
]
INVALID_REQUESTS += ["{} x", "{}{}", "{},{}", "{}]", '{}],"x":[1', "{'Task_ID': 1}"]
INVALID_REQUESTS += ['{"x": NaN}', '{"x": 1,}', '{"x": 01}', '{"x" 1}']
INVALID_REQUESTS += [
    '{"Task_ID": "T",, "x": 1}',
    '{"Task_ID": tru}',
    '{"Task_ID": "a\tb"}',
]
INVALID_REQUESTS += ['{"x": [1,]}', '{"Task_ID": {"a":}}']


def test_validity_of_mutated_payloads_matches_strict_json_parser(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_payload = '{"Task_ID": "T\\"1", "x": {"y": [1, null]}, "Start_Hour": -1.5e1, "Department": true}'
    splits = [
        (valid_payload[:index], valid_payload[index:])
        for index in range(len(valid_payload) + 1)
    ]
    insertions = ("", *'{}[],:"\\0x')
    mutated_payloads = {
        head + insertion + tail[skip:]
        for head, tail in splits
        for insertion in insertions
        for skip in (0, 1, 99)
    }
    rows = parse_requests(
        create_small_table(
            spark, [(text,) for text in mutated_payloads], "payload STRING"
        ).repartition(4)
    ).collect()
    assert [
        row.payload for row in rows if row.is_valid != is_json_object(row.payload)
    ] == []


def test_payload_must_be_single_json_object_and_invalid_numbers_become_null(spark):
    deliveries = create_small_table(
        spark,
        list(enumerate([*VALID_REQUESTS, *INVALID_REQUESTS])) * 2,
        "request_id BIGINT, payload STRING",
    )
    rows = parse_requests(deduplicate_deliveries(deliveries, "request_id")).collect()
    assert len(rows) == len(VALID_REQUESTS) + len(INVALID_REQUESTS)
    expected = {payload: (True, *values) for payload, values in VALID_REQUESTS.items()}
    expected |= dict.fromkeys(INVALID_REQUESTS, (False, None, None))
    assert {
        row.payload: (row.is_valid, row.task_id, row.cost_per_task) for row in rows
    } == expected
