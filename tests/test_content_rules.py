"""Content checksums, oversized bodies, exports, workbook dates and the end-to-end selection."""

import datetime as dt
import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from statvault.functions import payloads, values
from statvault.operators import metrics
from statvault.operators.status import status_columns
from statvault.plans import jobs
from statvault.plans.store import Run
from statvault.plans.tables import Tables

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def checksums(spark, bodies):
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    rows = frame.select("i", payloads.payload_checksum(F.col("body")).alias("c")).orderBy("i")
    return [r.c for r in rows.collect()]


def test_checksum_compares_numbers_by_value(spark):
    same = checksums(spark, ['{"a":1,"b":-20}', '{ "b": -2e1, "a": 1.0 }', '{"a":1e0,"b":-20.00}',
                             '{"a":10E-1,"b":-0.2e+2}'])
    assert len(set(same)) == 1 and same[0]
    digits = "1234567890" * 4
    different = checksums(spark, [f'{{"a":{digits}1}}', f'{{"a":{digits}2}}', '{"a":0}', '{"a":"0"}',
                                  '{"a":"1"}', '{"a":1}', '{"a":-1}', '{"a":"x 1.0, \\" 2"}',
                                  '{"a":"x 1, \\" 2"}', "[0.1]", "[0.01]", "[null]"])
    assert len(set(different)) == len(different) and None not in different


def test_times_in_strings_are_no_open_numbers(spark):
    found = spark.createDataFrame([(b,) for b in ('{"t":"12:30:00.123"}', '{"t":"1","n":17}', '{"t" : 1.5}', "[0, 2e1]")], "b string")
    assert [r.x for r in found.select(F.col("b").rlike(payloads._OPEN_NUMBER).alias("x")).collect()] == [False, False, True, True]


def test_strings_never_equal_numbers(spark):
    bodies = ["1", "1.5", '"1"', '"\\u00011"', '"\\u000115e-1"', '"\\u0001\\u000115e-1"', "15"]
    assert len(set(checksums(spark, [f'{{"a":{b}}}' for b in bodies]))) == len(bodies)
    same = ['{"a":[1.5,100000000000000000000]}', '{"a" : [ 15e-1, 1e20]}', '{"a":[1.50,1.0E+20]}']
    assert len(set(checksums(spark, same))) == 1
    assert len(set(checksums(spark, ["100", "1e2", " 100.0 "]))) == 1


def test_invalid_bodies_have_no_checksum(spark):
    # An object that repeats a key says two things at once and counts as invalid.
    assert set(checksums(spark, ['{"a":1,"a":2}', "{1:2}", '{"a":01}', '{"a":1.}', '{"a":1', "", None])) == {None}


def test_oversized_body_is_recorded_as_such(spark):
    # Valid JSON of more bytes than Spark can hold as one value; made up for this test.
    body = F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), payloads.LARGEST_BODY), F.lit('"}'))
    status, message = status_columns(F.col("body"), F.lit("fred"))
    row = spark.range(1).select(body.alias("body")).select(status.alias("s"), message.alias("m")).first()
    assert (row.s, row.m) == ("too_large", None)


def test_value_with_line_break_is_no_number(spark):
    frame = spark.createDataFrame([("5\n",), ("5",)], "raw string")
    assert [r[0] for r in frame.select(values.to_value(F.col("raw")).cast("string")).collect()] == [None, "5.0000"]


def test_export_keeps_microseconds(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    exported = jobs.replay_export(t, Run(spark, "export", str(tmp_path)))
    stored = t.responses.select(F.col("response_id").cast("string").alias("ref"), "load_at").union(
        t.file_registry.select("file_path", "load_at")).distinct()
    assert exported.count() > 0
    assert exported.join(stored.where("load_at is not null"), ["ref", "load_at"], "left_anti").where(
        "load_at is not null").count() == 0
    assert exported.where("unix_micros(load_at) % 1000 > 0").count() > 0


def test_end_to_end_keeps_series_without_code(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    body = '{"observations":[{"date":"2024-01-01","value":"1.5"},{"date":"2024-02-01","value":"2"}]}'
    later = body.replace('"2"', '"3"')
    times = [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 9)]
    rows = [(i, "norland", "Nameless", "fred", "p", b, at)
            for i, (b, at) in enumerate(zip([body, body, later], times, strict=True))]
    landed = spark.createDataFrame(rows, t.responses.schema)
    status, message = status_columns(F.col("body"), F.col("source"))
    stored = landed.select("*", F.lit(None).cast("string").alias("code_name"), F.lit("c").alias("category"),
                           payloads.payload_checksum(F.col("body")).alias("checksum"), status.alias("status"))
    kept = jobs.first_bodies_per_series(stored).collect()
    assert sorted(r.response_id for r in kept) == [0, 2]


def test_mart_is_ordered_and_a_date_can_be_split(spark):
    rows = spark.range(2000).select("id", F.expr("date'2024-01-01' + cast(id % 2 as int)").alias("date"))
    ordered = metrics.order_mart(rows.repartition(8))
    assert [tuple(r) for r in ordered.select("date", "id").collect()] == sorted(
        (tuple(r) for r in rows.select("date", "id").collect()), key=lambda r: (-r[0].toordinal(), r[1]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = {(r.date, r.part) for r in ordered.withColumn("part", F.spark_partition_id()).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 4  # of two dates


def workbook(cells, formats="", settings=""):
    """A small .xlsx file, made up for these tests; style 1 is a built-in date, 2 a custom one."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{RELS}">{settings}<sheets><sheet name="S" '
                                         'sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        book.writestr("xl/styles.xml",
                      f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="{formats}"/></numFmts>'
                      '<cellXfs><xf numFmtId="0"/><xf numFmtId="17"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        book.writestr("xl/worksheets/s.xml", f'<worksheet {NS}><sheetData><row r="1">{cells}</row></sheetData></worksheet>')
    return buffer.getvalue()
