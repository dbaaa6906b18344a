"""Relay, running-total and capture stream jobs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_matches_sql, rows_of
from verdant.plans import relay as relay_batch
from verdant.plans import sales, scores, trees
from verdant.sources.tables import CSV_FILES, RELAY_MESSAGES, read_table, read_table_stream
from verdant.streaming import capture, history, latest, relay, running, tree_lines


def _delivered_expected(folder, topic="tree_updates"):
    src = pd.read_parquet(os.path.join(folder, "relay_messages.parquet"))
    src = src[(src.topic == topic) & src.value.notna()]
    return sorted(bytes(v).decode("utf-8", "replace").encode("utf-8") for v in src.value)


def test_stream_relay_delivers_each_payload(spark, sf001):
    got = relay.stream_relay_job(spark, sf001).collect()
    assert {r.partition_key for r in got} == {"0"}
    assert sorted(bytes(r.data) for r in got) == _delivered_expected(sf001)


def test_route_picks_named_endpoints(spark, sf001, scratch):
    settings = relay.table_settings(sf001, f"{scratch}/t", f"{scratch}/ck")
    settings["targets"].insert(0, {"name": "Other", "format": "parquet", "path": f"{scratch}/other"})
    settings["sources"][0]["options"] = {"secret.key": "made-up credential for the test"}
    assert "made-up" not in json.dumps(relay.redacted(settings))
    relay.route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True).awaitTermination()
    assert not os.path.exists(f"{scratch}/other")
    assert spark.read.parquet(f"{scratch}/t").count() == len(_delivered_expected(sf001))
    with pytest.raises(KeyError):
        relay.endpoint(settings, "targets", "Missing")


def test_relay_to_folder_exactly_once_across_restarts(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "relay_messages").orderBy("timestamp")
    parts = f"{scratch}/parts"
    msgs.where("offset % 2 = 0").coalesce(1).write.parquet(parts)
    stream = spark.readStream.schema(RELAY_MESSAGES).parquet(parts)
    relay.relay_to_folder(spark, stream, f"{scratch}/out", f"{scratch}/ck")
    msgs.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(parts)
    relay.relay_to_folder(spark, stream, f"{scratch}/out", f"{scratch}/ck")
    got = relay.relay_to_folder(spark, stream, f"{scratch}/out", f"{scratch}/ck")  # no new input
    keys = [(r.topic, r.partition, r.offset) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(bytes(r.data) for r in got.collect()) == _delivered_expected(sf001)


def test_rehearsed_failure_still_delivers_every_payload(spark, sf001, monkeypatch):
    restarts = []
    run = relay.run_with_recovery
    monkeypatch.setattr(relay, "run_with_recovery", lambda start: restarts.append(run(start)))
    got = relay.relay_restart_recovery_job(spark, sf001).collect()
    assert restarts == [1]
    assert sorted(bytes(r.data) for r in got) == _delivered_expected(sf001)


def test_settings_choose_the_partition_key(spark, sf001, scratch):
    settings = relay.table_settings(sf001, f"{scratch}/t", f"{scratch}/ck")
    settings["targets"][0]["partition_key"] = "payload_hash"
    relay.route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{scratch}/t")
    assert got.select("partition_key").distinct().count() > 0.9 * got.select("data").distinct().count()


def test_kinesis_options_reach_the_client():
    # a made-up profile and address for the test
    session, client, config = relay.client_arguments(
        {"region": "eu-west-1", "profile": "made-up", "endpoint": "https://kinesis.invalid", "stream": "s",
         "connect_timeout": "7", "tcp_keepalive": "true"})
    assert config == {"connect_timeout": 7, "tcp_keepalive": True}
    assert session == {"region_name": "eu-west-1", "profile_name": "made-up"}
    assert client == {"endpoint_url": "https://kinesis.invalid"}


def _stub_factory(folder, fail_first_calls=0, always_reject=False):
    """A stand-in Kinesis client for the test: records land in files of ``folder``."""
    def factory(options):
        import os as _os
        import uuid as _uuid

        class Client:
            def put_records(self, StreamName, Records):
                calls = _os.path.join(folder, "calls")
                _os.makedirs(calls, exist_ok=True)
                mark = _os.path.join(calls, _uuid.uuid4().hex)
                open(mark, "w").close()
                if len(_os.listdir(calls)) <= fail_first_calls:
                    raise RuntimeError("service unavailable (made up for the test)")
                with open(_os.path.join(folder, f"{StreamName}-{_uuid.uuid4().hex}.bin"), "wb") as fh:
                    for rec in Records:
                        fh.write(len(rec["Data"]).to_bytes(4, "big") + rec["Data"])
                return {"FailedRecordCount": 0, "Records": [{} for _ in Records]}

        class Rejecting:
            def put_records(self, StreamName, Records):
                return {"FailedRecordCount": len(Records),
                        "Records": [{"ErrorCode": "ProvisionedThroughputExceededException"} for _ in Records]}

        return Rejecting() if always_reject else Client()
    return factory


def _read_stub(folder, stream):
    out = []
    for path in glob.glob(os.path.join(folder, f"{stream}-*.bin")):
        data = open(path, "rb").read()
        i = 0
        while i < len(data):
            n = int.from_bytes(data[i:i + 4], "big")
            out.append(data[i + 4:i + 4 + n])
            i += 4 + n
    return sorted(out)


def _kinesis_settings(sf001, scratch, factory):
    settings = relay.table_settings(sf001, "", f"{scratch}/ck")
    settings["targets"] = [{"name": "TreesProducer", "format": "kinesis", "stream": "trees",
                            "client_factory": factory, "options": {"max_attempts": "2"}}]
    return settings


def test_kinesis_relay_recovers_after_failed_write(spark, sf001, scratch):
    sink = f"{scratch}/sink"
    os.makedirs(sink)
    settings = _kinesis_settings(sf001, scratch, _stub_factory(sink, fail_first_calls=1))
    restarts = relay.run_with_recovery(
        lambda: relay.route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True))
    assert restarts == 1
    expected = _delivered_expected(sf001)
    got = _read_stub(sink, "trees")
    assert set(got) == set(expected) and len(got) >= len(expected)
    before = len(got)
    relay.route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True).awaitTermination()
    assert len(_read_stub(sink, "trees")) == before


def test_kinesis_rejection_fails_the_query(spark, sf001, scratch):
    settings = _kinesis_settings(sf001, scratch, _stub_factory(scratch, always_reject=True))
    with pytest.raises(StreamingQueryException):
        relay.route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True).awaitTermination()


@pytest.mark.parametrize("job,batch,keys", [
    (running.streaming_vendor_quantities_job,
     lambda s, f: sales.vendor_quantities_job(s, f), ["customer", "vendor"]),
    (running.streaming_student_averages_job,
     lambda s, f: scores.student_averages_job(s, f), ["student"]),
    (running.streaming_tree_count_job,
     lambda s, f: trees.row_count(read_table(s, f, "trees")), []),
])
def test_running_totals_equal_batch(spark, sf001, job, batch, keys):
    got = job(spark, sf001)
    exp = batch(spark, sf001)
    cols = exp.columns
    a = sorted(rows_of(got.select(*cols).toPandas(), cols), key=repr)
    e = sorted(rows_of(exp.toPandas(), cols), key=repr)
    assert len(a) == len(e) > 0
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) < 1e-9)


def test_running_totals_resume_without_double_counting(spark, sf001, scratch):
    rows = read_table(spark, sf001, "student_scores")
    parts = f"{scratch}/parts"
    rows.limit(3000).coalesce(1).write.parquet(parts)
    from verdant.sources.tables import STUDENT_SCORES
    stream = spark.readStream.schema(STUDENT_SCORES).parquet(parts)
    totals = scores.student_averages(stream)
    running.run_running_total(spark, totals, ["student"], f"{scratch}/t", f"{scratch}/ck")
    rows.exceptAll(rows.limit(3000)).coalesce(1).write.mode("append").parquet(parts)
    got = running.run_running_total(spark, totals, ["student"], f"{scratch}/t", f"{scratch}/ck")
    exp = {r.student: r.n_scores for r in scores.student_averages(spark.read.parquet(parts)).collect()}
    assert {r.student: r.n_scores for r in got.collect()} == exp


def _position(message):
    return message.timestamp, message.partition, message.offset


def test_latest_updates_do_not_depend_on_arrival(spark, sf001, scratch):
    messages = read_table(spark, sf001, "relay_messages")
    newest = {}
    for m in messages.where("topic = 'tree_updates' and key is not null").collect():
        if bytes(m.key) not in newest or _position(m) > _position(newest[bytes(m.key)]):
            newest[bytes(m.key)] = m
    want = {(k, bytes(m.value), *_position(m)) for k, m in newest.items() if m.value is not None}
    assert len(want) < len(newest)
    parts = f"{scratch}/parts"
    spark.createDataFrame([], RELAY_MESSAGES).write.parquet(parts)
    stream = spark.readStream.schema(RELAY_MESSAGES).option("maxFilesPerTrigger", "1").parquet(parts)
    # the newest messages come first, and the job stops in between
    for at_least, below in ((0.5, 2), (0, 0.5)):
        part = messages.withColumn("share", F.percent_rank().over(Window.orderBy("timestamp")))
        part.where(f"share >= {at_least} and share < {below}").drop("share").repartition(3).write.mode("append").parquet(parts)
        got = latest.keep_latest(spark, stream, f"{scratch}/trees", f"{scratch}/ck")
    assert {(bytes(r.key), bytes(r.value), *_position(r)) for r in got.collect()} == want


def test_latest_updates_match_sql(spark, sf001):
    assert assert_matches_sql(latest.latest_tree_updates_job(spark, sf001), latest.LATEST_TREE_UPDATES_SQL, sf001) > 0


def test_history_matches_sql(spark, sf001):
    assert assert_matches_sql(history.tree_update_history_job(spark, sf001), history.TREE_UPDATE_HISTORY_SQL, sf001) > 0


def test_history_is_corrected_by_late_messages(spark, scratch):
    # made-up updates of two trees over some hours: repeats, deletions, equal times, and one file for each few messages
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    values = [b"a", b"a", None, b"b", b"b", b"a", None, None, b"c", b"c", b"d", b"c"]
    rows = [(k, v, "tree_updates", i % 2, i, start + dt.timedelta(minutes=25 * (i // 2)), 0)
            for k in (b"1", b"2") for i, v in enumerate(values, 0 if k == b"1" else 100)]
    want, last = set(), {}
    for k, v, _, p, o, t, _ in sorted(rows, key=lambda r: (r[0], r[5], r[3], r[4])):
        if k not in last or last[k][1] != v:
            if k in last and last[k][1] is not None:
                want.add((*last[k], t))
            last[k] = (k, v, t, p, o)
    want |= {(*s, None) for s in last.values() if s[1] is not None}
    random.Random(3).shuffle(rows)
    os.makedirs(f"{scratch}/in")
    for n in range(6):
        spark.createDataFrame(rows[4 * n:4 * n + 4], RELAY_MESSAGES).coalesce(1).write.parquet(f"{scratch}/in/relay_messages.parquet/n={n}")
        # each run goes on where the one before stopped
        stream = (spark.readStream.schema(RELAY_MESSAGES).option("recursiveFileLookup", True)
                  .parquet(f"{scratch}/in/relay_messages.parquet"))
        got = history.keep_history(spark, stream, f"{scratch}/history", f"{scratch}/checkpoint").collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert {(bytes(r.key), bytes(r.value), utc(r.valid_from), r.partition, r.offset, utc(r.valid_to)) for r in got} == want


def test_equal_delivered_bytes_share_a_key(spark, sf001):
    # 0xff and the replacement character are the same once invalid bytes are repaired
    rows = [(None, v, "tree_updates", 0, i, None, 0) for i, v in enumerate([b"a\xff", "a\ufffd".encode(), b"b", None])]
    got = relay.relay_rows(spark.createDataFrame(rows, RELAY_MESSAGES), partition_key=relay.spread_key()).collect()
    assert len(got) == 3 and len({r.partition_key for r in got}) == 2
    spread = relay.relay_spread_over_shards_job(spark, sf001)
    assert sorted(bytes(r.data) for r in spread.collect()) == _delivered_expected(sf001)


def _csv_line(fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


def test_tree_records_give_their_fields_back(spark, sf001, scratch):
    control = "".join(map(chr, range(1, 32)))
    # made-up lines: every control character, quotes, a carriage return at the end, and two that are no record
    fields = [["1", 'a "b", c', "\\ / \x7f", control, "é漢🙂"] + [""] * 9, [str(i) for i in range(14)]]
    lines = [_csv_line(fields[0]), _csv_line(fields[1]) + "\r", "", "only,three,fields"]
    rows = spark.createDataFrame([("landing/trees/a.csv", i, line) for i, line in enumerate(lines)], CSV_FILES)
    got = {r.line_no: r for r in tree_lines.tree_records(rows).collect()}
    names = ["treeId", "address", "town", "species", "speciesDesc", "commonName", "ageDesc", "height", "spread", "trunk",
             "actualTrunk", "condition", "lat", "long"]
    for i, own in enumerate(fields):
        assert json.loads(got[i].record) == dict(zip(names, own)) and list(json.loads(got[i].record)) == names
    assert [got[2].fault, got[3].fault] == ["blank", "field_count"] and got[2].record is None
    escapes = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    text = "".join(escapes.get(c, f"\\u00{c:02X}") for c in range(1, 32))
    assert f'"species":"{text}","speciesDesc":"é漢🙂"' in got[0].record and "\\\\ / \x7f" in got[0].record

    # every line ends up in one of the two places, also after a failed delivery
    sink = f"{scratch}/sink"
    os.makedirs(sink)
    target = {"format": "kinesis", "stream": "trees", "client_factory": _stub_factory(sink, fail_first_calls=1)}
    run = lambda: tree_lines.stream_records(read_table_stream(spark, sf001, "csv_files"), tree_lines.to_target(spark, target),
                                            f"{scratch}/quarantine", f"{scratch}/ck")
    with pytest.raises(StreamingQueryException):
        run()
    run()
    landed = tree_lines.tree_records(read_table(spark, sf001, "csv_files"))
    assert set(_read_stub(sink, "trees")) == {r.record.encode() for r in landed.where("record is not null").collect()}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == landed.where("record is null").count() > 0


def test_tree_lines_job_delivers_all_records(spark, sf001):
    got = tree_lines.tree_lines_to_json_job(spark, sf001)
    want = tree_lines.tree_records(read_table(spark, sf001, "csv_files")).where("record is not null").select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
