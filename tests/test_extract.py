"""Extraction rules on made-up raw pick-log rows."""

import datetime as dt

from pickkpi import schemas
from pickkpi.operators.extract import counted_pick_lines, extract_pick_lines

T0 = dt.datetime(2025, 3, 5, 9, 0)


def raw(pick_id, **kw):
    row = {
        "pick_id": pick_id, "company": "002", "corp_group": "999", "site": "GSL", "storage_zone": "A1",
        "status": "OK", "date_key": "20250305", "time_key": "93015", "rack": "1", "slot": "2",
        "level_code": "E0000002", "article_id": "100000001", "quantity": 4.0, "container_id": "B1",
        "pick_list_id": "L1", "package_id": "P1", "stop_id": "K1", "order_id": "O1", "route": "0101",
        "logged_at": T0,
    }
    row.update(kw)
    return tuple(row[f.name] for f in schemas.PICK_LOG.fields)


def master(spark, rows):
    return spark.createDataFrame(rows, schemas.ARTICLE_MASTER)


MASTER = [("100000001", "002", "999", "Schraube", "ST", 10.0, 100.0, 10.0),
          ("100000001", "001", "999", "other company", "ST", 1.0, 1.0, 1.0)]


def test_copies_and_second_scans_collapse(spark):
    log = spark.createDataFrame([
        raw(1), raw(1),  # a re-delivered row
        raw(2, time_key="93048", logged_at=T0 + dt.timedelta(days=2)),  # second scan, same minute, logged late
        raw(3, time_key="93115"),  # next minute: its own line
    ], schemas.PICK_LOG)
    lines = extract_pick_lines(log, master(spark, MASTER))
    assert lines.count() == 2
    counted = {r.pick_minute: r.copies for r in counted_pick_lines(log, master(spark, MASTER)).collect()}
    assert counted == {"30": 3, "31": 1}
    first = lines.where("pick_minute = '30'").first()
    assert (first.pick_date, first.pick_hour, first.description, first.pack_size) == (
        dt.date(2025, 3, 5), 9, "Schraube", 10.0)


def test_scope_is_exact(spark):
    log = spark.createDataFrame([
        raw(1, status="ok"), raw(2, storage_zone=None), raw(3, storage_zone="V1"), raw(4, storage_zone="v1"),
        raw(5, site="EXT"), raw(6, company="001"), raw(7, date_key="202503"), raw(8, date_key="0"),
        raw(9, storage_zone=" A1"),
    ], schemas.PICK_LOG)
    zones = sorted(r.storage_zone for r in extract_pick_lines(log, master(spark, MASTER)).collect())
    assert zones == [" A1", "v1"]


def test_repeated_master_key_multiplies_lines_and_unmatched_stays(spark):
    twice = MASTER + [("100000001", "002", "999", "Schraube", "ST", 10.0, 100.0, 12.0)]
    log = spark.createDataFrame([raw(1), raw(2, article_id="999999999")], schemas.PICK_LOG)
    lines = extract_pick_lines(log, master(spark, twice)).collect()
    assert sorted((r.article_id, r.pack_size) for r in lines) == [
        ("100000001", 10.0), ("100000001", 12.0), ("999999999", None)]
    assert [r.description for r in lines if r.article_id == "999999999"] == [""]


def test_null_and_empty_text_stay_two_lines(spark):
    log = spark.createDataFrame([raw(1, container_id=None), raw(2, container_id="")], schemas.PICK_LOG)
    lines = extract_pick_lines(log, master(spark, MASTER)).collect()
    assert [r.container_id for r in lines] == ["", ""]


def test_null_time_key_keeps_the_line_without_hour(spark):
    log = spark.createDataFrame([raw(1, time_key=None), raw(2, time_key="5")], schemas.PICK_LOG)
    got = sorted((r.pick_hour is None, r.pick_minute) for r in extract_pick_lines(log, master(spark, MASTER)).collect())
    assert got == [(False, "00"), (True, "")]
