"""CSV files under German headings: headings, order in the file and values that have to stay as they are."""

import pytest

from pickkpi.sources import german_csv
from pickkpi.sources.route_lookup import RouteLookupError

ROW = "{von};{bis};{vol};;1.5;2.0;0.1234;;1.0E-4;0.0;;2025-01-02;MOK;{id}"


def history_file(folder, *rows):
    path = folder / "history.csv"
    path.write_text("\n".join([";".join(german_csv.HISTORY_HEADINGS), *rows]) + "\n")
    return str(path)


def test_last_row_of_an_id_stands_and_a_written_file_reads_the_same(spark, tmp_path):
    rows = [ROW.format(von=i % 23, bis=i % 23 + 1, vol=i, id=f"x{i % 500}") for i in range(3000)]
    path = history_file(tmp_path, *rows)
    # Small stretches, so that several tasks read the file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = german_csv.read_history(spark, path)
        assert got.columns == list(german_csv.HISTORY_HEADINGS.values())
        assert {r.hist_id: r.volume_per_line for r in got.collect()} == {f"x{i % 500}": float(i) for i in range(2500, 3000)}
        before = sorted(map(str, got.collect()))
        german_csv.write_history(got.checkpoint(), path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(str, german_csv.read_history(spark, path).collect())) == before
    assert (tmp_path / "history.csv").read_text().startswith("von;bis;Vol/POS;")
    assert not list(tmp_path.glob("_staging*"))


def test_lookup_headings_are_required_and_keys_stay_text(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text("TOUR_KEY,Laufmeter_in_Regalen,Tour_Kategorie\n01,12.5,GK\n7,,\n")
    assert sorted(map(tuple, german_csv.read_lookup(spark, str(path)).collect())) == [("01", 12.5, "GK"), ("7", None, None)]
    for heading in ("TOUR_KEY", "Laufmeter_in_Regalen"):
        path.write_text(f"{heading},Tour_Kategorie\n1,GK\n")
        with pytest.raises(RouteLookupError, match="TOUR_KEY|Laufmeter"):
            german_csv.read_lookup(spark, str(path))
    for read in (german_csv.read_lookup, german_csv.read_history):
        with pytest.raises(ValueError, match="Unsupported"):
            read(spark, str(tmp_path / "lookup.xlsx"))
