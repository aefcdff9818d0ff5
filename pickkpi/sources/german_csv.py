"""Route lookup and KPI history as CSV files under German headings, for users who keep them that way.

The lookup is separated by commas and the history by semicolons. An empty field
is NULL, and text such as ``01`` stays text. A history file may hold an id more
than once; the last row in the file stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.sources.files import FileMoves
from pickkpi.sources.route_lookup import REQUIRED, RouteLookupError, validate_route_lookup

#: Headings of the route lookup and the columns they stand for.
LOOKUP_HEADINGS = {"TOUR_KEY": "route_key", "Laufmeter_in_Regalen": "shelf_metres", "Tour_Kategorie": "route_category"}
#: Headings of the history, in the order of the file.
HISTORY_HEADINGS = {
    "von": "hour_from", "bis": "hour_to", "Vol/POS": "volume_per_line", "Picks/POS": "picks_per_line",
    "POS pro Komm.liste": "lines_per_pick_list", "POS/Haltepunkt": "lines_per_stop", "Volumenauslastung": "utilisation",
    "Anteil BE ungleich OVE": "unpacked_share", "Großkunden": "key_account_share", "Pendel": "shuttle_share",
    "Nachzügler": "straggler_share", "KOMMDATUM": "pick_date", "Bereich": "area", "HIST_ID": "hist_id",
}
SUFFIX = ".csv"


def _check_suffix(path: str) -> None:
    if not path.lower().endswith(SUFFIX):
        raise ValueError(f"Unsupported file format, {SUFFIX} expected: {path}")


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The checked route lookup; fails if a required heading is missing or a key is repeated."""
    _check_suffix(path)
    raw = spark.read.option("header", True).csv(path)
    missing = [heading for heading, column in LOOKUP_HEADINGS.items() if column in REQUIRED and heading not in raw.columns]
    if missing:
        raise RouteLookupError(f"Lookup file missing columns: {', '.join(missing)}")
    known = [heading for heading in LOOKUP_HEADINGS if heading in raw.columns]
    return validate_route_lookup(raw.select(*[F.col(f"`{h}`").alias(LOOKUP_HEADINGS[h]) for h in known]))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The last row of every history id, under the names of the history's columns."""
    _check_suffix(path)
    raw = spark.read.option("header", True).option("sep", ";").csv(path)
    missing = [heading for heading in HISTORY_HEADINGS if heading not in raw.columns]
    if missing:
        raise ValueError(f"History file missing columns: {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in schemas.KPI_HISTORY.fields}
    values = [F.col(f"`{heading}`").cast(kinds[column]).alias(column) for heading, column in HISTORY_HEADINGS.items()]
    # The place in the file: rows of one stretch that a task reads keep their order.
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("nth"))
    last = raw.select(place.alias("place"), F.struct(*values).alias("row")).groupBy(F.col("row.hist_id").alias("id"))
    return last.agg(F.max_by("row", "place").alias("row")).select("row.*")


def write_history(rows: DataFrame, path: str) -> None:
    """Write the history as one file at ``path``; a file that was there moves to ``_earlier`` beside it.

    One task writes all rows: there are 23 a day, however many lines the days have.
    """
    _check_suffix(path)
    folder, _, name = path.rpartition("/")
    files = FileMoves(rows.sparkSession, folder)
    named = rows.select(*[F.col(column).alias(heading) for heading, column in HISTORY_HEADINGS.items()])
    named.coalesce(1).sortWithinPartitions("KOMMDATUM", "Bereich", "von").write.option("header", True).option("sep", ";").csv(files.staging)
    files.put(files.part_files(files.staging)[0], name)
    files.drop_staging()
