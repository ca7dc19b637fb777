"""Tests for the Kafka connector's options and record formats. The connector itself needs a broker and is not run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from depotwatch.config import HUMIDITY, TEMPERATURE
from depotwatch.operators.readings import decode
from depotwatch.plans.ingest.publishing import build_outbox_messages
from depotwatch.sources.broker import KafkaTopics, from_kafka_records, to_kafka_records
from depotwatch.sources.tables import SCHEMAS
from tests.builders import at, make_df, make_payload, rows


def test_subscription_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    topics = KafkaTopics(
        spark, ["one:9092", "two:9092"], options={"minPartitions": "64"}
    )
    assert topics.reader_options(HUMIDITY) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "sensor-kelembaban-gudang",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "250000",
        "minPartitions": "64",
    }


def test_decodes_kafka_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark,
        schema,
        [
            (
                None,
                make_payload(TEMPERATURE, "G1", 85, at(0)),
                TEMPERATURE.topic,
                2,
                40,
                at(1),
            )
        ],
    )
    readings_df = decode(from_kafka_records(records_df), TEMPERATURE).drop(
        "payload", "well_formed"
    )
    assert list(rows(readings_df)) == [("temperature", 2, 40, at(1), "G1", 85, at(0))]


def test_outgoing_records_have_a_topic_and_no_key(spark):
    outbox_df = make_df(
        spark,
        SCHEMAS["reading_outbox"],
        [(7, "humidity", "Gé", 60, None), (8, "Humidity", "G1", 60, None)],
    )
    (record,) = (
        to_kafka_records(build_outbox_messages(outbox_df.union(outbox_df)))
        .toArrow()
        .to_pylist()
    )
    assert json.loads(record.pop("value").decode()) == {
        "gudang_id": "Gé",
        "kelembaban": 60,
        "timestamp": None,
    }
    assert record == {
        "topic": HUMIDITY.topic,
        "headers": [{"key": "record_id", "value": b"7"}],
    }


def test_reads_and_writes_use_kafka_connector(spark, monkeypatch):
    records_df = make_df(
        spark,
        "value binary, partition int, offset bigint, timestamp timestamp",
        [(b"x", 2, 40, at(1))],
    )
    calls = []
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **options: calls.append(options) or records_df,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **options: calls.append(options)
    )
    monkeypatch.setattr(
        DataStreamWriter, "format", lambda writer, name: calls.append(name) or writer
    )
    monkeypatch.setattr(
        DataStreamWriter,
        "options",
        lambda writer, **options: calls.append(options) or writer,
    )
    monkeypatch.setattr(
        type(records_df),
        "writeStream",
        property(lambda df: object.__new__(DataStreamWriter)),
    )

    topics = KafkaTopics(spark, ["one:9092"])
    message_df = spark.sql("select 't' as topic, 'p' as payload")
    assert list(rows(topics.subscribe(TEMPERATURE))) == [(2, 40, at(1), b"x")]
    topics.publish(message_df)
    topics.publisher(message_df)
    format_option = {"format": "kafka"}
    server_option = {"kafka.bootstrap.servers": "one:9092"}
    assert calls == [
        format_option | topics.reader_options(TEMPERATURE),
        format_option | server_option,
        "kafka",
        server_option,
    ]
