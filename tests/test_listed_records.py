"""Tests for parsing listing responses into typed records."""

from candlemill.operators import listings
from tests.support import (
    executed_plan,
    make_df,
    instrument,
    listing_record,
    listing_response,
)


def test_known_instruments_are_filtered_before_field_extraction(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_responses = [
        listing_response(1, [listing_record(1, strike=1), listing_record(2, strike=2)]),
        listing_response(2, [listing_record("2", strike="3")]),
    ]
    responses_df = listings.read_listings(
        make_df(spark, "raw_instruments", raw_responses)
    )
    known_df = make_df(spark, "instruments", [instrument("1"), instrument("1")])
    latest_df = listings.get_latest_records(responses_df, known=known_df).select(
        "instrument_id", "strike"
    )
    above_join, below_join = executed_plan(latest_df).split("LeftAnti")
    assert "$.strike" in above_join and "$.strike" not in below_join
    assert latest_df.collect() == [("2", 3.0)]
