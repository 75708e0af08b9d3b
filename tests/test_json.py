"""Tests for parsing JSON fields from model replies and message payloads. All data is synthetic."""

from __future__ import annotations

import base64

from auditloom.operators.messages import decode
from auditloom.operators.replies import get_latest_replies, parse_reply_fields
from auditloom.sources.tables import MODEL_REPLIES, SERVICE_MESSAGES
from tests.builders import at, make_df, values

UNPARSEABLE_RESULT = (False, None, None)

REPLY_CASES = {
    '{"name": "a", "score": 0.5}': (True, "a", 0.5),
    'Sure!\n```json\n{"name": "b } \\" \\u00e9"}\n``` or {"name": "c"}': (
        True,
        'b } " é',
        None,
    ),
    '{"name": 7, "score": "97.5"}': (True, None, 97.5),
    '{"name": null, "score": "high"}': (True, None, None),
    '{"NAME": "a", "inner": {"name": "b", "score": 1}}': (True, None, None),
    '{"name": ["a"], "score": true}': (True, None, None),
    '{"name": "", "score": 1e2}': (True, "", 100.0),
    "{}": (True, None, None),
    '{"name": "a", "score": 0.5': UNPARSEABLE_RESULT,
    "{'name': 'a'}": UNPARSEABLE_RESULT,
    '{"name": "a",}': UNPARSEABLE_RESULT,
    '{"name": "a", "other": NaN}': UNPARSEABLE_RESULT,
    '{"name": "line\nbreak"}': UNPARSEABLE_RESULT,
    'Use {braces} like {"name": "a"}': UNPARSEABLE_RESULT,
    "no object": UNPARSEABLE_RESULT,
    None: UNPARSEABLE_RESULT,
}


def encode_base64(text: str, encoding: str = "utf-8") -> str:
    return base64.b64encode(text.encode(encoding)).decode()


PAYLOAD_CASES = {
    encode_base64(' {"name": " é ", "count": 3}\n'): (True, " é ", 3),
    encode_base64('{"name": 3, "count": 3.0}'): (True, None, None),
    encode_base64('{"count": "3"}'): (True, None, None),
    encode_base64('{"name": "a"} trailing'): UNPARSEABLE_RESULT,
    encode_base64('{"name": "a"}{"name": "b"}'): UNPARSEABLE_RESULT,
    encode_base64('{"name": "a"}]'): UNPARSEABLE_RESULT,
    encode_base64('{"name": "a"}}'): UNPARSEABLE_RESULT,
    encode_base64('[{"name": "a"}]'): UNPARSEABLE_RESULT,
    encode_base64('{"name": "é"}', "latin-1"): UNPARSEABLE_RESULT,
    encode_base64('{"name": "a"}').rstrip("="): UNPARSEABLE_RESULT,
    "not base64!": UNPARSEABLE_RESULT,
    "": UNPARSEABLE_RESULT,
    None: UNPARSEABLE_RESULT,
}


def test_parses_fields_from_strict_json_object_at_first_brace(spark):
    rows = (dict(reply_id=i, reply_text=text) for i, text in enumerate(REPLY_CASES))
    parsed_df = parse_reply_fields(
        make_df(spark, MODEL_REPLIES, *rows), ["name"], ["score"]
    )
    actual = values(parsed_df, "reply_id", "parsed", "name", "score")
    assert {text: row[1:] for text, row in zip(REPLY_CASES, actual)} == REPLY_CASES


def test_decode_requires_single_base64_encoded_json_object(spark):
    rows = [
        dict(message_id=i, payload=payload) for i, payload in enumerate(PAYLOAD_CASES)
    ]
    decoded_df = decode(
        make_df(spark, SERVICE_MESSAGES, *rows, *rows), ["name"], integers=["count"]
    )
    actual = values(decoded_df, "message_id", "decoded", "name", "count")
    assert {
        payload: row[1:] for payload, row in zip(PAYLOAD_CASES, actual, strict=True)
    } == PAYLOAD_CASES


def test_keeps_latest_reply_even_if_model_call_failed(spark):
    common_fields = dict(run_id="r1", task="failure_pattern")
    replies_df = make_df(
        spark,
        MODEL_REPLIES,
        common_fields | dict(reply_id=9, replied_at=at(1), reply_text="{}"),
        common_fields | dict(reply_id=1, replied_at=at(2), reply_text="{}"),
        common_fields | dict(reply_id=2, replied_at=at(2)),
        common_fields | dict(reply_id=3, replied_at=at(0), subject=""),
    )
    assert values(get_latest_replies(replies_df, "failure_pattern"), "reply_id") == [
        2,
        3,
    ]


def test_duplicate_key_in_nested_json_does_not_drop_fields(spark):
    tests_json = '[{"a":1,"a":2}]'
    reply_df = make_df(
        spark, MODEL_REPLIES, dict(reply_text=f'{{"name": "n", "tests": {tests_json}}}')
    )
    parsed_df = parse_reply_fields(reply_df, texts=["name"], documents=["tests"])
    assert values(parsed_df, "parsed", "name", "tests") == [(True, "n", tests_json)]
