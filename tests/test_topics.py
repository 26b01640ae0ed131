"""Broker records and options, without a broker. All records are made up for the test."""

from __future__ import annotations

from tidecast.sources import topics


def test_records_survive_the_round_trip(spark):
    rows = [(1, "u1", '{"price": 2}'), (2, None, "naïve"), (3, "", None), (None, "u4", "")]
    records = spark.createDataFrame(rows, "seq long, key string, value string")
    sent = topics.encode_records(records)
    assert [t for _, t in sent.dtypes] == ["binary", "binary", "array<struct<key:string,value:binary>>"]
    back = topics.decode_records(sent.selectExpr("*", "timestamp'2020-05-01' as timestamp"))
    assert [tuple(r) for r in back.drop("arrived_at").collect()] == rows


def test_messages_of_other_writers_have_no_record_id(spark):
    messages = spark.sql("""
        select cast('k' as binary) key, cast('v' as binary) value, current_timestamp() timestamp,
               cast(headers as array<struct<key: string, value: binary>>) headers
        from values (null), (array()), (array(struct('trace', cast('7' as binary)))),
                    (array(struct('seq', cast('seven' as binary)))) t(headers)""")
    assert [tuple(r) for r in topics.decode_records(messages).drop("arrived_at").collect()] == [(None, "k", "v")] * 4


def test_options():
    read = topics.reader_options("a:9092,b:9092", "actions", start="latest", max_records=500)
    assert (read["subscribe"], read["startingOffsets"], read["maxOffsetsPerTrigger"]) == ("actions", "latest", "500")
    assert "maxOffsetsPerTrigger" not in topics.reader_options("a:9092", "actions")
    assert topics.writer_options("a:9092", "actions", "/shared/cp")["checkpointLocation"] == "/shared/cp"
