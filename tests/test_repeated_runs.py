"""Runs that stop and are repeated: database appends, topic loads, landed files."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import UTC

import pytest
from shelfline.plans import topic_loads
from shelfline.session import jdbc_url
from tests import brute
from tests.conftest import data_dir, rows_of


def expected_load(folder: str) -> Counter:
    messages = [m for m in brute.table(folder, "topic_messages") if m["topic"] == "retail_feed_json"]
    days = {id(m): m["timestamp"].astimezone(UTC).date() if m["timestamp"].tzinfo else m["timestamp"].date() for m in messages}
    out, first = Counter(), min(days.values())
    for p in {m["partition"] for m in messages}:
        day = first
        for m in sorted((m for m in messages if m["partition"] == p), key=lambda m: m["offset"]):
            day = max(day, days[id(m)])
            row = brute.json_fields(brute.decode_bytes(m["value"]))
            out[(p, m["offset"], day.isoformat(), *row, brute.reason(row))] += 1
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_daily_loads_read_each_message_once(spark, name):
    assert rows_of(topic_loads.topic_daily_load(spark, data_dir(name))) == expected_load(data_dir(name))
