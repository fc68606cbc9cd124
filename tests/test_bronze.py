"""Bronze feed files: fixed schema, skipped report files, failing malformed files."""

import json
import os

import pytest
from py4j.protocol import Py4JJavaError

from wardwatch.sources import bronze, tables


def _write(root, feed, name, content):
    os.makedirs(os.path.join(root, feed), exist_ok=True)
    with open(os.path.join(root, feed, name), "w", encoding="utf-8") as out:
        out.write(content)


def test_reads_every_feed_as_text_and_skips_reports(spark, scratch):
    # Made-up report objects for the test.
    _write(scratch, "feed_a", bronze.DATA_FILE, json.dumps(
        [
            {"id": "1", "timestamp": "5/4/2026 8:05", "latitude": 16.07, "longitude": "108.2", "confidence": 0.5},
            {"id": "1", "timestamp": "5/4/2026 8:05", "latitude": 16.07, "longitude": "108.2", "confidence": 0.5},
            {"id": "2", "city": " Quận 1 "},
        ],
        ensure_ascii=False, indent=2,
    ))
    _write(scratch, "feed_b", bronze.DATA_FILE, json.dumps([{"id": 7, "title": "x"}]))
    _write(scratch, "feed_a", "report.json", json.dumps({"rows": 3}))
    df = bronze.read_bronze(spark, scratch)
    assert df.columns == bronze.REPORT_FIELDS + ["feed_folder"]
    rows = sorted(df.collect(), key=lambda r: (r.id, r.feed_folder))
    assert len(rows) == 4
    assert rows[0].latitude == "16.07" and rows[0].confidence == "0.5"
    assert rows[2].city == " Quận 1 " and rows[2].timestamp is None
    assert rows[3].id == "7" and rows[3].feed_folder == "feed_b"
    assert {r.feed_folder for r in rows} == {"feed_a", "feed_b"}


def test_malformed_file_fails_instead_of_a_null_row(spark, scratch):
    _write(scratch, "feed_a", bronze.DATA_FILE, '[{"id": "1", "title": "cut off')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING|FAILED_READ_FILE"):
        bronze.read_bronze(spark, scratch).collect()


def test_columnar_round_trip(spark, scratch):
    _write(scratch, "src/feed_a", bronze.DATA_FILE, json.dumps([{"id": "1", "url": "u"}, {"id": "1", "url": "u"}]))
    stored = bronze.bronze_to_columnar(spark, f"{scratch}/src", f"{scratch}/out")
    again = tables.read_table(spark, f"{scratch}/out")
    assert stored.count() == 2
    assert stored.schema == again.schema
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in bronze.read_bronze(spark, f"{scratch}/src").collect()]


def test_json_lines_feeds_read_the_same_rows(spark, scratch):
    # Made-up report objects for the test.
    objects = [{"id": str(i), "title": f"t{i}", "latitude": 16.0 + i} for i in range(50)] + [{"id": "x"}]
    _write(scratch, "arr/feed_a", bronze.DATA_FILE, json.dumps(objects))
    _write(scratch, "lines/feed_a", bronze.DATA_FILE, "\n".join(json.dumps(o) for o in objects) + "\n")
    arrays = bronze.read_bronze(spark, f"{scratch}/arr")
    lines = bronze.read_bronze(spark, f"{scratch}/lines", json_lines=True)
    assert sorted(map(tuple, arrays.collect()), key=str) == sorted(map(tuple, lines.collect()), key=str)
    _write(scratch, "bad/feed_a", bronze.DATA_FILE, '{"id": "1"}\n{"id": "2", "title": \n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING|FAILED_READ_FILE"):
        bronze.read_bronze(spark, f"{scratch}/bad", json_lines=True).collect()


def test_data_files_written_as_folders_keep_the_feed_name(spark, scratch):
    # Made-up report objects for the test; each line is a JSON array.
    lines = spark.createDataFrame([('[{"id": "1"}, {"id": "2"}]',), ('[{"id": "3"}]',)], "value string")
    lines.write.text(f"{scratch}/feed a+b/{bronze.DATA_FILE}")
    rows = bronze.read_bronze(spark, scratch, json_lines=True).collect()
    assert sorted((r.id, r.feed_folder) for r in rows) == [("1", "feed a+b"), ("2", "feed a+b"), ("3", "feed a+b")]
