"""Parsing raw review files (content made up for the test, dirty on purpose)."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import ingest_jobs
from reviewlens.sources import store, tsv

# A made-up file: quoted fields, a Latin-1 byte, blank and CRLF lines, wide and short rows.
CONTENT = (
    b"1\ta\tb\tc\tgood\n"
    b"-1\ta\tb\n"
    b"1\ta\tb\tc\tx\textra\n"
    b"1\ta\tb\tc\tcaf\xe9\n"
    b"\n"
    b'1\ta\tb\tc\t"say ""hi"" ok"\n'
    b"0\ta\tb\tc\tNA\r\n"
    b'1\ta\tb\tc\t"two\nlines"\n'
    b"1\t\tb\tc\t  spaced  "
)


def test_parse_records():
    rows = list(tsv.parse_file("f.tsv", CONTENT, width=None))
    kept = [(r[1], r[4], r[8]) for r in rows if r[3] == "kept"]
    assert kept == [
        (1, "1", "good"), (2, "-1", None), (4, "1", "caf�"), (6, "1", 'say "hi" ok'),
        (7, "0", None), (8, "1", "two\nlines"), (10, "1", "  spaced  "),
    ]
    skipped = [(r[1], r[2]) for r in rows if r[3] == "skipped"]
    assert skipped == [(3, 6)]
    last = [r for r in rows if r[1] == 10][0]
    assert last[5] is None


def test_each_bad_byte_becomes_one_replacement():
    assert tsv.decode(b"\xe9\xb0x")[0] == "��x"


def test_width_set_by_first_record():
    rows = list(tsv.parse_file("f", b"a\tb\tc\na\tb\tc\td\na\n", width=None))
    assert [r[3] for r in rows] == ["kept", "skipped", "kept"]


def test_read_and_report(spark):
    files = spark.createDataFrame(
        [("one.tsv", CONTENT), ("two.tsv", b"1\tp\tr\td\tfine\n1\tp\tr\td\tNULL\n")],
        "path string, content binary",
    )
    records = tsv.parse_review_files(files)
    report = {r["path"]: (r["rows_kept"], r["rows_skipped"], r["null_text"])
              for r in tsv.per_file_counts(records).collect()}
    assert report == {"one.tsv": (7, 1, 2), "two.tsv": (2, 0, 1)}
    alone = tsv.parse_review_files(files.filter(F.col("path") == "two.tsv"))
    assert alone.filter(F.col("status") == "kept").count() == 2


def test_file_without_records_fails(spark):
    files = spark.createDataFrame([("blank.tsv", b"\n\n\r\n")], "path string, content binary")
    with pytest.raises(Exception, match="no records"):
        tsv.per_file_counts(tsv.parse_review_files(files)).collect()


def test_read_from_storage(spark, scratch_dir):
    path = f"{scratch_dir}/landing"
    import os

    os.makedirs(path)
    with open(f"{path}/a.tsv", "wb") as fh:
        fh.write(CONTENT)
    files = tsv.read_review_files(spark, path)
    assert tsv.kept_records(tsv.parse_review_files(files)).count() == 7


def test_carriage_return_inside_quotes_is_kept():
    fields = [f for _, f, _ in tsv.parse_records('1\t"text\r"\n0\t"text"\r\n-1\ttext\r\n')]
    assert fields == [["1", "text\r"], ["0", "text"], ["-1", "text"]]


def test_each_record_gets_the_first_encoding_that_fits():
    # Made-up lines: UTF-8, Latin-1, and a quoted field with bytes that are valid in neither place alone.
    content = "1\ta\tb\tc\tcafé\n".encode() + b'1\ta\tb\tc\tcaf\xe9\n1\ta\tb\tc\t"x\xc3"\xa9\n1\ta\tb\tc\tplain\n'
    both = [(r[1], r[8], r[9]) for r in tsv.parse_file("f", content, encodings=("utf-8", "latin-1"))]
    assert both == [(1, "café", "utf-8"), (2, "café", "latin-1"), (3, "xÃ©", "latin-1"), (4, "plain", "utf-8")]
    one = [(r[1], r[8]) for r in tsv.parse_file("f", content)]
    assert one == [(1, "café"), (2, "caf\ufffd"), (3, "x\ufffd\ufffd"), (4, "plain")]


def test_ingest_writes_landed_and_quarantined_records(spark, scratch_dir):
    files = spark.createDataFrame([("one.tsv", CONTENT)], "path string, content binary")
    files.write.parquet(f"{scratch_dir}/tables/review_files.parquet")
    report = ingest_jobs.ingest_review_tsv(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out")
    assert [tuple(r) for r in report.collect()] == [("one.tsv", 7, 1, 2)]
    landed = store.read_table(spark, f"{scratch_dir}/out/landed", "landed")
    assert {r["line_no"] for r in landed.collect()} == {1, 2, 4, 6, 7, 8, 10}
    quarantine = store.read_table(spark, f"{scratch_dir}/out/quarantine", "quarantine")
    assert [tuple(r) for r in quarantine.collect()] == [("one.tsv", 3, 6)]


def made_up_file(seed: int) -> bytes:
    """Random fields with quotes, tabs and line ends in all positions (made up for the test)."""
    draw = random.Random(seed)
    pieces = [b"a", b"b c", b'"', b'""', b"\t", b"\n", b"\r\n", b"\xe9", "é".encode(), b'"x\ny"', b'\t"', b'"\t', b'"\n', b"NA"]
    return b"1\tp\tr\td\tx\n" + b"".join(draw.choices(pieces, k=draw.randrange(400)))


def test_long_files_parsed_in_ranges_give_the_same_rows(spark):
    contents = {f"{i}.tsv": made_up_file(i) for i in range(60)}
    contents |= {"quoted start.tsv": b'"a\n\n' + b"b\n" * 90 + b'"\tb\tc\n1\t2\t3\t4\n', "blank start.tsv": b"\n" * 200 + b"1\t2\n1\t2\t3\n"}
    contents |= {"never closed.tsv": b'1\t2\n1\t"x\n' + b'say ""hi""\n' * 30, "short.tsv": b"1\t2"}
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary")
    expected = [row for path, content in contents.items() for row in tsv.parse_file(path, content, width=None)]
    for range_bytes in (7, 64, 500):
        found = [tuple(r) for r in tsv.parse_review_files(files, range_bytes=range_bytes).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_many_tasks_parse_one_file(spark):
    draw = random.Random(1)
    rows = [b'1\tp\tr\td\t"%s\nend"\n' % draw.randbytes(40).hex().encode() for _ in range(100_000)]
    files = spark.createDataFrame([("big.tsv", bytearray(b"".join(rows)))], "path string, content binary")
    parsed = tsv.parse_review_files(files, range_bytes=200_000).select("line_no", F.spark_partition_id().alias("task"))
    found = parsed.agg(F.count("*"), F.max("line_no"), F.countDistinct("line_no"), F.countDistinct("task")).first()
    assert found[:3] == (100_000, 199_999, 100_000) and found[3] >= 3


def test_no_task_holds_all_short_files(spark):
    content = bytearray(b"1\tp\tr\td\t%s\n" % (b"word " * 200) * 400)
    files = spark.createDataFrame([(f"{i}.tsv", content) for i in range(40)], "path string, content binary").coalesce(1)
    parsed = tsv.parse_review_files(files).groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("path").alias("files"), F.count("*").alias("n"))
    found = parsed.collect()
    assert sum(r["n"] for r in found) == 16_000 and sum(r["files"] for r in found) == 40
    assert max(r["files"] for r in found) * len(content) < 3 * tsv.TASK_BYTES


def test_long_file_without_records_fails(spark):
    files = spark.createDataFrame([("blank.tsv", bytearray(b"\n" * 100))], "path string, content binary")
    with pytest.raises(Exception, match="no records"):
        tsv.parse_review_files(files, range_bytes=10).count()
