"""Tests for decoding and publishing messages. All payloads, including the malformed ones, are synthetic."""

import json
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staylens.functions.payloads import message_key
from staylens.operators import messages
from staylens.plans import messages as queries
from staylens.plans import messages_sql
from staylens.plans.common_sql import RATED_CTE
from staylens.sources.dataset import load
from tests import brute_force
from tests.support import (
    UUID,
    at,
    make_envelope_df,
    get_physical_plan,
    records,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
)

VALID_PAYLOADS = {
    b'{"review":"ok","extra":{"review":1}}': "ok",
    b' {"review":""}\n': "",
    b'{"review":7}': "7",
    b'{"review":{"title":"Quiet"}}': '{"title":"Quiet"}',
    b'{"review":"draft","review":" \\u00e9\\n"}': " é\n",
}
REJECTED_PAYLOADS = {
    None: "empty",
    b"": "empty",
    b"{}": "no_review",
    b'{"Review":"ok"}': "no_review",
    b'{"review":"draft","review":null}': "no_review",
    b" ": "not_an_object",
    b"null": "not_an_object",
    b'[{"review":"ok"}]': "not_an_object",
    b"{'review':'ok'}": "not_an_object",
    b'{"review":"ok"': "not_an_object",
    b'{"review":"ok"} and more': "not_an_object",
    b'{"review":"ok"},{"review":"two"}': "not_an_object",
    b'{"review":"x"},{}] junk': "not_an_object",
    b'{"review":"x"},null]': "not_an_object",
    b'{"review":"x"},{"_seal":"0"}]': "not_an_object",
    b'{"review":"a "b" c"}': "not_an_object",
    b'{"review":"a\tb"}': "not_an_object",
    b'{"review":"\xff"}': "not_an_object",
}


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_review_messages_are_decoded_or_rejected_with_reason(spark):
    topic_df = make_envelope_df(spark, [*VALID_PAYLOADS, *REJECTED_PAYLOADS])
    assert to_sorted_tuples(
        messages.decode_reviews(topic_df).select("msg_offset", "review")
    ) == list(enumerate(VALID_PAYLOADS.values()))
    rejected_df = messages.get_rejected_reviews(topic_df).select("msg_offset", "reason")
    assert to_sorted_tuples(rejected_df) == list(
        enumerate(REJECTED_PAYLOADS.values(), len(VALID_PAYLOADS))
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    payloads = [
        {"review": "😍 ", "rating": 3, "sensor_time": "2024-06-15T02:00:00.0509+02:00"},
        {"review": "ab", "rating": "4", "sensor_time": "2004-06-15T00:00:00Z"},
        {"rating": 2.5, "sensor_time": 1718409600},
        {"review": True, "rating": [1], "sensor_time": "2024-06-15"},
        {"rating": "NaN", "sensor_time": "2024-02-30T00:00:00Z"},
    ]
    decoded_df = messages.decode_rated(make_envelope_df(spark, payloads))
    assert to_sorted_tuples(
        decoded_df.select("msg_offset", "review_length", "rating", "time_diff_ms")
    ) == [
        (0, 2, 3.0, -50),
        (1, 2, None, (at(0) - at(0).replace(year=2004)).days * 86_400_000),
        (2, None, 2.5, None),
        (3, 4, None, None),
        (4, None, None, None),
    ]


def test_filter_on_decoded_field_parses_payload_once(spark, data_dir):
    reviews_df = messages.decode_reviews(load(spark, data_dir, "review_topic"))
    assert (
        get_physical_plan(reviews_df.filter(F.length("review") > 3)).count("from_json")
        == 1
    )


def test_derived_keys_are_deterministic_and_random_keys_are_unique(spark):
    keys_df = spark.range(200).select(
        message_key(F.col("id") % 100).cast("string").alias("derived"),
        message_key().cast("string").alias("random"),
    )
    derived_keys, random_keys = zip(*to_sorted_tuples(keys_df), strict=True)
    assert (len(set(derived_keys)), len(set(random_keys))) == (100, 200)
    assert all(map(UUID.fullmatch, derived_keys + random_keys))
    assert {uuid.UUID(key).version for key in derived_keys} == {3}


def test_bulk_publish_sends_all_reviews_unchanged(spark, dataset):
    rows = records(queries.review_bulk_publish_job(spark, dataset))
    assert Counter(row["review"] for row in rows) == Counter(
        row["review"] for row in read_table_rows(dataset, "test_reviews")
    )
    offsets_by_partition = defaultdict(list)
    for row in rows:
        assert (row["topic"], row["msg_key"], json.loads(row["msg_value"])) == (
            "hotel-reviews",
            None,
            {"review": row["review"]},
        )
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_chat_ingest_serializes_reviews_as_valid_json(spark, dataset):
    rows = to_sorted_tuples(queries.chat_ingest_job(spark, dataset))
    assert [
        (update_id, time, review) for update_id, _, time, review, _ in rows
    ] == brute_force.expected_chat_reviews(dataset)
    assert all(
        topic == "hotel-reviews" and json.loads(value) == {"review": review}
        for _, topic, _, review, value in rows
    )


def test_unescaped_review_is_extracted_verbatim(spark):
    expected = {
        b'{"review": "a "b" \\n\n\\ "}': 'a "b" \\n\n\\ ',
        b'{"review": ""} "}': '"} ',
        b'{"review": "no "space""}': None,
        b'{"review":"a "b" "}': None,
        b'{"review": "a "b" "}\n': None,
        b'{"review": "\xff "}': None,
        None: None,
    }
    extracted_df = make_envelope_df(spark, expected).select(
        "msg_offset", messages.extract_unescaped_review()
    )
    assert to_sorted_tuples(extracted_df) == list(enumerate(expected.values()))


def test_recovery_job_marks_each_invalid_record_recovered_or_lost(spark, dataset):
    payloads = {
        (row["msg_partition"], row["msg_offset"]): row["msg_value"]
        for row in read_table_rows(dataset, "review_topic")
    }
    rows = to_sorted_tuples(queries.review_recovery_job(spark, dataset))
    invalid_rows = to_sorted_tuples(
        run_sql(dataset, messages_sql.REJECTED_REVIEW_MESSAGES)
    )
    assert [row[:3] for row in rows] == [row[:3] for row in invalid_rows]
    for partition, offset, _, status, review, new_value in rows:
        assert review == brute_force.pasted_review(payloads[partition, offset])
        assert status == ("recovered" if review else "lost")
        assert json.loads(new_value or "null") == (review and {"review": review})


def test_republished_messages_contain_only_parsed_fields(spark, dataset):
    reference_sql = f"""
        WITH {RATED_CTE} SELECT concat_ws(':', topic, msg_partition, msg_offset), review, rating, sensor_time FROM rated
        WHERE review IS NOT NULL OR rating IS NOT NULL OR sensor_time IS NOT NULL"""
    result = queries.republish_rated_messages(spark, dataset).toArrow()
    assert to_sorted_tuples(
        result.select(["msg_key", *messages.RATED_FIELDS])
    ) == to_sorted_tuples(run_sql(dataset, reference_sql))
    for row in records(result):
        payload = json.loads(row["msg_value"])
        non_null_fields = [
            name for name in messages.RATED_FIELDS if row[name] is not None
        ]
        assert list(payload) == row["field_names"].split(",") == non_null_fields
        assert payload.get("sensor_time", "Z").endswith("Z")
