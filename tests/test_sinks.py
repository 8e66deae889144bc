"""Writers: exact bytes, read-back checks, partitioned tables, hashes and upserts."""

import datetime as dt
import glob
import json
import os
import tempfile
import uuid

import pytest
from telemetra.sinks import files, reports
from telemetra.streaming import queries

READING = "seq bigint, id string, ts bigint, temperature double"


def _part_bytes(folder):
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{folder}/part-*")))


def test_text_lines_exact_bytes(spark):
    out = tempfile.mkdtemp(prefix="lines-") + "/o"
    df = spark.createDataFrame([("a,1,2.0",), (" b ,x,",)], "line string").coalesce(1)
    files.write_lines(df, "line", out, line_sep="\r\n")
    assert _part_bytes(out) == b"a,1,2.0\r\n b ,x,\r\n"
    back = files.read_lines(spark, out, "\r\n")
    assert sorted(r.value for r in back.collect()) == [" b ,x,", "a,1,2.0"]


def test_confirm_written_raises_for_a_group_that_differs(spark):
    expected = spark.createDataFrame([("f1", 1, "x"), ("f1", 2, "x"), ("f2", 3, "y")],
                                     "file string, seq bigint, line string")
    good = spark.createDataFrame([("f1", "x"), ("f1", "x"), ("f2", "y")], "file string, value string")
    assert files.confirm_written(expected, good, ["file"]).count() == 3
    missing = spark.createDataFrame([("f1", "x"), ("f2", "y")], "file string, value string")
    with pytest.raises(ValueError, match="file=f1: 2 expected, 1 found"):
        files.confirm_written(expected, missing, ["file"])
    altered = spark.createDataFrame([("f1", "x"), ("f1", "x"), ("f2", "z")], "file string, value string")
    with pytest.raises(ValueError, match="file=f2: 1 expected, 1 found"):
        files.confirm_written(expected, altered, ["file"])
    with pytest.raises(ValueError, match="the output: 3 expected, 3 found"):
        files.confirm_written(expected.drop("file"), altered.drop("file"), [])


def test_fanout_writes_empty_reports(spark):
    base = tempfile.mkdtemp(prefix="reports-") + "/2026-03-02"
    records = spark.createDataFrame([(1, "a", "r1"), (2, "b", "r2"), (3, "a", "r3")],
                                    "seq bigint, id string, line string")
    tags = spark.createDataFrame([("a",), ("z",)], "tag string")
    reports.write_fanout(records, tags, base)
    back = files.read_lines(spark, base, "\n", ["file"])
    got = sorted((r.file, r.value) for r in back.collect())
    assert got == [("86.txt", "r1"), ("86.txt", "r2"), ("86.txt", "r3"), ("a.txt", "r1"), ("a.txt", "r3")]
    assert os.path.isdir(f"{base}/file=z.txt")
    assert _part_bytes(f"{base}/file=z.txt") == b""


class FileHash:
    """A key-value client that appends each write to a JSON-lines file (stands in for a server)."""

    def __init__(self, folder):
        self.path = f"{folder}/{uuid.uuid4().hex}.jsonl"

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")


def _hash_state(folder, name):
    state = {}
    for path in sorted(glob.glob(f"{folder}/*.jsonl")):
        for line in open(path):
            rec = json.loads(line)
            if rec["name"] == name:
                state.update(rec["mapping"])
    return state


def test_named_files_take_each_batch_once(spark, tmp_path, monkeypatch):
    from telemetra.sinks.rolling import RollingFiles

    made = RollingFiles(spark, f"{tmp_path}/files", "hourly", ".log", max_lines=2)
    batches = [[("h1", "a"), ("h1", "b"), ("h1", "c"), ("h2", "a")], [("h2", "")], []]
    frames = [spark.createDataFrame(b, "bucket string, value string").coalesce(1) for b in batches]

    def lines():
        return sorted(map(tuple, made.read().collect()))

    made.append(frames[0], 0)
    # The second batch breaks off just before its commit; then both are delivered again.
    with monkeypatch.context() as broken:
        broken.setattr(RollingFiles, "_commit", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            made.append(frames[1], 1)
    assert lines() == sorted(batches[0])
    for _ in range(2):
        for number, frame in enumerate(frames):
            made.append(frame, number)
    assert lines() == sorted(sum(batches, []))
    names = [p.name for p in (tmp_path / "files").glob("bucket=h1/*") if not p.name.startswith(".")]
    assert len(names) == 2 and all(n.startswith("hourly-000000-") and n.endswith(".log") for n in names)


def test_lines_in_another_charset(spark, tmp_path):
    rows = spark.createDataFrame([("é\u0080|ÿ\r",)], "line string")
    files.write_lines(rows, "line", f"{tmp_path}/out", charset="ISO-8859-1")
    assert b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*")) == b"\xe9\x80|\xff\r\n"
    with pytest.raises(Exception, match="ISO-8859-1|encod|MALFORMED"):
        files.write_lines(spark.createDataFrame([("漢",)], "line string"), "line", f"{tmp_path}/no", charset="ISO-8859-1")


def _files_by_value(spark, rows, schema, ingest, tmp_path):
    rows = spark.createDataFrame(rows, schema)
    rows.coalesce(1).write.parquet(f"{tmp_path}/in")
    query = ingest(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/table",
                   f"{tmp_path}/checkpoint", available_now=True)
    assert query.awaitTermination(180)
    return [len(list(folder.glob("*.csv"))) for folder in (tmp_path / "table").glob("*=*")]
