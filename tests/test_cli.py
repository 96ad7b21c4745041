"""Tests for the command-line interface."""

import json
import logging
import struct
from datetime import timedelta

import pytest

from millrace import cli
from millrace.plans.catalog import all_jobs
from millrace.plans.processors.logic import PRICE_TREND
from tests.support.compare import assert_rows_equal
from tests.support.expected import expected_rows
from tests.support.logs import MINUTE, START_TIME_MS, log, order


@pytest.fixture
def millrace(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda cmd: cli.main(cmd.split())


def test_every_job_has_subcommand():
    usage = cli.build_parser().format_help()
    assert all(name.replace("_", "-") in usage for name in all_jobs())


def test_parses_options_by_type():
    cmd = "fold-prices --source a --output b --checkpoint c --every 2s --fold {}:PRICE_TREND"
    options = cli.build_parser().parse_args(
        cmd.format("millrace.plans.processors.logic").split()
    )
    assert (options.every, options.fold) == (timedelta(seconds=2), PRICE_TREND)


def test_streaming_job_applies_options_and_logs_counters(
    millrace, deliver, work, caplog
):
    source = deliver(
        "electronic_orders", log([(0, "tv", order()), (3 * MINUTE, "tv", order())])
    )
    path_args = (
        f"--source {source} --output {work.output} --checkpoint {work.run.checkpoint}"
    )
    with caplog.at_level(logging.INFO, "millrace"):
        millrace(f"total-by-window {path_args} --size 2m --grace 30s")
    assert_rows_equal(
        work.rows(), [(0, "tv", START_TIME_MS, START_TIME_MS + 2 * MINUTE, 1.0)]
    )
    assert '"records_in": 2' in caplog.text


def test_topic_and_schemas_are_configurable(millrace, deliver, work, tmp_path):
    avro_schema = {
        "name": "ElectronicOrder",
        "fields": [{"name": "price", "type": "double"}],
    }
    schemas_path = tmp_path / "schemas.json"
    schemas_path.write_text(json.dumps({"70000": avro_schema}))
    value = struct.pack(">bi", 0, 70000) + struct.pack("<d", 2.5)
    record = dict(
        seq=1, topic="sales", partition_no=0, ts=0, key_bytes=b"tv", value_bytes=value
    )

    millrace(
        f"total-encoded-prices --source {deliver('wire_records', [record])} --output {work.output} "
        f"--quarantine {work.quarantine} --checkpoint {work.run.checkpoint} "
        f"--topic sales --schemas {schemas_path}"
    )
    assert_rows_equal(work.rows(), [(b"tv", struct.pack(">d", 2.5))])


def test_query_command_writes_result(millrace, awkward, work):
    millrace(f"query table_source --data {awkward} --output {work.output}")
    assert_rows_equal(work.rows(), expected_rows("table_source", awkward))
