"""A six-line report day worked out by hand, and the report's edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.operators import kpis
from pickkpi.operators.enrich import enrich_pick_lines
from pickkpi.sources.route_lookup import validate_route_lookup

DAY = dt.date(2024, 3, 5)

# hour, container, pick list, stop, quantity, pack size, piece cm3, pack cm3, level code, route
LINES = [
    (8, "B1", "L1", "K1", 4.0, 10.0, 500.0, 6000.0, "E0000001", "1001"),
    (8, "B1", "L1", "K1", 20.0, 10.0, 500.0, 6000.0, "E0000010", "1001"),
    (8, "B2", "L2", "K1", 6.0, 6.0, 250.0, 2000.0, "E0000002", "2001"),
    (8, "", "L2", "K2", 5.0, None, None, None, "E0000001", "9901"),
    (9, "B2", "L3", "K2", 3.0, 6.0, 250.0, 2000.0, "X", "3001"),
    (23, "B3", "L4", "K3", 10.0, 10.0, 500.0, 6000.0, "E0000000", "1001"),
]


def lines_frame(spark, rows=LINES, day=DAY):
    full = []
    for i, (h, c, pl, st, q, p, pc, pk, lvl, route) in enumerate(rows):
        full.append({
            "pick_date": day, "pick_hour": h, "pick_minute": f"{i:02d}", "site": "GSL", "storage_zone": "A1",
            "rack": "1", "slot": str(i), "level_code": lvl, "article_id": f"10000000{i}", "description": "",
            "quantity": q, "piece_cm3": pc, "pack_cm3": pk, "container_id": c, "pick_list_id": pl,
            "package_id": "P1", "stop_id": st, "order_id": f"O{i}", "pack_size": p, "route": route,
            "order_unit": "ST",
        })
    schema = ", ".join(
        f"{c} {'date' if c == 'pick_date' else 'int' if c == 'pick_hour' else 'double' if c in ('quantity', 'piece_cm3', 'pack_cm3', 'pack_size') else 'string'}"
        for c in schemas.PICK_LINE_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in schemas.PICK_LINE_COLUMNS) for r in full], schema)


def lookup_frame(spark):
    raw = spark.createDataFrame([("10", 100.0, "GK"), ("20", 200.0, "P"), ("30", 300.0, "N")],
                                "route_key string, shelf_metres double, route_category string")
    return validate_route_lookup(raw)


@pytest.fixture()
def enriched(spark):
    return enrich_pick_lines(lines_frame(spark), lookup_frame(spark))


def test_enrich_columns(enriched):
    rows = enriched.orderBy("pick_minute").collect()
    assert [r.volume_l for r in rows][:3] == pytest.approx([2.0, 12.0, 2.0])
    assert rows[3].volume_l is None and rows[4].volume_l == pytest.approx(0.75) and rows[5].volume_l == pytest.approx(6.0)
    assert [r.picks for r in rows] == [4.0, 2.0, 6.0, None, None, 10.0]
    assert [r.unpacked for r in rows] == ["ja", "nein", "ja", None, None, "ja"]
    assert [r.route_category for r in rows] == ["GK", "GK", "P", None, "N", "GK"]
    assert [r.container_order_key for r in rows][:1] == ["B1_O0_1"]
    assert enriched.columns == list(schemas.PICK_LINE_COLUMNS + schemas.ENRICHED_EXTRA_COLUMNS)


def test_daily_summary(enriched):
    got = {r.metric: r.value for r in kpis.daily_summary(enriched).collect()}
    assert got == pytest.approx({
        "line_count": 6, "volume_per_line": 4.55, "picks_per_line": 5.5, "lines_per_container": 1.5,
        "lines_per_stop": 2.0, "volume_per_container": 22.75 / 3, "utilisation": 22.75 / 3 / 62.5,
        "unpacked_share": 0.75,
    })
    ordinals = [r.ordinal for r in kpis.daily_summary(enriched).orderBy("ordinal").collect()]
    assert ordinals == list(range(1, 9))


def test_hourly_matrix(enriched):
    rows = {r.hour_from: r for r in kpis.hourly_matrix(enriched).collect()}
    assert sorted(rows) == list(range(23))
    h8, h9 = rows[8], rows[9]
    assert (h8.volume_per_line, h8.picks_per_line, h8.lines_per_pick_list, h8.lines_per_stop) == (5.33, 4.0, 2.0, 2.0)
    assert (h8.utilisation, h8.unpacked_share, h8.key_account_share, h8.shuttle_share, h8.straggler_share) == (
        0.128, 0.6667, 0.6667, 0.3333, 0.0)
    assert (h9.volume_per_line, h9.picks_per_line, h9.lines_per_pick_list, h9.lines_per_stop) == (0.75, None, 1.0, 1.0)
    assert (h9.utilisation, h9.unpacked_share, h9.key_account_share, h9.straggler_share) == (0.012, None, 0.0, 1.0)
    assert h8.hist_id == "2024-03-05_MOK_8_9" and h8.hour_to == 9
    quiet = rows[3]
    assert all(getattr(quiet, k) is None for k in schemas.HOURLY_KPIS)


def history_rows(spark, values):
    """Hourly history rows with only volume_per_line set."""
    written = dt.datetime(2024, 3, 5, 6, 0)
    rows = []
    for i, (day, value) in enumerate(values):
        row = {f.name: None for f in schemas.KPI_HISTORY.fields}
        row.update(hist_id=f"{day:%Y-%m-%d}_MOK_{i}_{i + 1}", hour_from=i, hour_to=i + 1, pick_date=day, area="MOK",
                   written_at=written, volume_per_line=value)
        rows.append(tuple(row[f.name] for f in schemas.KPI_HISTORY.fields))
    return spark.createDataFrame(rows, schemas.KPI_HISTORY)


def test_requested_day_without_lines(spark, enriched):
    empty_day = dt.date(2024, 3, 6)
    summary = kpis.daily_summary(enriched, [DAY, empty_day]).where(F.col("pick_date") == empty_day).collect()
    assert {r.metric: r.value for r in summary} == {
        "line_count": 0.0, **{k: None for k in schemas.DAILY_KPIS if k != "line_count"}}
    hourly = kpis.hourly_matrix(enriched, [empty_day]).collect()
    assert len(hourly) == 23 and all(r.volume_per_line is None for r in hourly)


def test_rounding_is_half_even_on_scaled_doubles(spark):
    # Two lines whose volumes average to 0.125 litres: shown as 0.12.
    rows = [(8, "B1", "L1", "K1", 1.0, 10.0, 100.0, 1.0, "E0000001", "1001"),
            (8, "B1", "L1", "K1", 1.0, 10.0, 150.0, 1.0, "E0000001", "1001")]
    lines = enrich_pick_lines(lines_frame(spark, rows), lookup_frame(spark))
    h8 = [r for r in kpis.hourly_matrix(lines).collect() if r.hour_from == 8][0]
    assert h8.volume_per_line == 0.12


def test_route_metres_daily_counts_each_route_once_per_day(spark):
    rows = [
        (8, "B1", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", "1001"),
        (8, "B1", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", "1001"),
        (9, "B2", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", "1002"),
        (9, "B2", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", "4001"),
        (9, "B2", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", ""),
        (9, "B3", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", "5001"),
    ]
    lookup = validate_route_lookup(spark.createDataFrame(
        [("10", 100.0, "GK"), ("40", 400.0, None), ("50", None, None)],
        "route_key string, shelf_metres double, route_category string"))
    got = {r.route_category: r for r in kpis.route_metres_daily(enrich_pick_lines(lines_frame(spark, rows), lookup))
           .collect()}
    assert set(got) == {"GK", None}
    gk, unknown = got["GK"], got[None]
    # Routes 1001 and 1002 share key 10: two routes, 100 m each.
    assert (gk.routes, gk.line_count, gk.shelf_metres, gk.metres_per_line) == (2, 3, 200.0, pytest.approx(200 / 3))
    # 4001 has metres, '' and 5001 have none: 400 m over the one measured line.
    assert (unknown.routes, unknown.line_count, unknown.shelf_metres, unknown.metres_per_line) == (3, 3, 400.0, 400.0)
