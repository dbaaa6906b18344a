"""Word and message jobs: SQL checks, brute-force checks and built edge rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from verdant.plans import relay


def _fixture_lines(spark):
    # text lines made up for the test
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0, "To be, or not to BE"), (2, t0 + dt.timedelta(seconds=5), "--"),
            (3, t0 + dt.timedelta(seconds=9, microseconds=999000), "be"),
            (4, t0 + dt.timedelta(seconds=10), "be snake_case it's"),
            (5, t0 + dt.timedelta(seconds=35), "Café 3.14"), (6, t0 + dt.timedelta(seconds=36), "  ")]
    return spark.createDataFrame(rows, "line_id bigint, arrived_at timestamp, value string")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payload_text_round_trip(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = relay.payload_text_job(spark, sf001).toPandas()
    src = pd.read_parquet(os.path.join(sf001, "relay_messages.parquet"))
    src = src[src.value.notna()]
    assert len(got) == len(src)
    exp = {(t, p, o): bytes(v).decode("utf-8", "replace") for t, p, o, v in
           zip(src.topic, src.partition, src.offset, src.value)}
    for t, p, o, text, data in got.itertuples(index=False):
        assert text == exp[(t, p, o)] and bytes(data) == text.encode("utf-8")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invalid_payloads(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = {(r.topic, r.partition, r.offset): (r.n_bytes, r.replacements)
           for r in relay.invalid_utf8_payloads_job(spark, sf001).collect()}
    src = pd.read_parquet(os.path.join(sf001, "relay_messages.parquet"))
    exp = {}
    for t, p, o, v in zip(src.topic, src.partition, src.offset, src.value):
        if v is None:
            continue
        b = bytes(v)
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            exp[(t, p, o)] = (len(b), b.decode("utf-8", "replace").count("\ufffd") - b.count(b"\xef\xbf\xbd"))
    assert got == exp and len(got) > 0


def test_utf8_edge_payloads(spark):
    # made-up payload bytes for the test: invalid, truncated and already-replaced sequences
    cases = ["61FF", "C3", "EDA080", "C0AF", "F4908080", "E282", "EFBFBD", "F09F9880E2", "EFBFBDFF", "6162"]
    df = spark.createDataFrame([("t", 0, i, bytes.fromhex(h)) for i, h in enumerate(cases)],
                               "topic string, partition int, offset bigint, value binary")
    got = {r.offset: (r.n_bytes, r.replacements) for r in relay.invalid_utf8_payloads(df).collect()}
    for i, h in enumerate(cases):
        b = bytes.fromhex(h)
        try:
            b.decode("utf-8")
            assert i not in got
        except UnicodeDecodeError:
            assert got[i] == (len(b), b.decode("utf-8", "replace").count("\ufffd") - b.count(b"\xef\xbf\xbd")), h
    texts = {r.offset: bytes(r.data) for r in relay.payload_texts(df).collect()}
    assert texts[0] == bytes.fromhex("61EFBFBD")
