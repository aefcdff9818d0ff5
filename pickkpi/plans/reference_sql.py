"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a standalone statement over the snapshot tables registered
as views under their own names (``pick_log``, ``article_master``,
``route_lookup``, ``kpi_history``, ``report_runs``). The statements follow
the definitions literally, without any of the plan choices the Spark jobs
make, so tests can compare the two. They share CTE fragments, defined first.
"""

from __future__ import annotations

# Rows of the reported scope; exact text comparisons.
SCOPED = """
scoped AS (
  SELECT * FROM pick_log
  WHERE company = '002' AND corp_group = '999' AND site = 'GSL' AND status = 'OK'
    AND storage_zone IS NOT NULL AND NOT starts_with(storage_zone, 'V')
)"""

# Business dates of the report runs, with the latest run of each.
RUN_DAYS = """
run_days AS (
  SELECT CAST(timezone('UTC', run_at) AS DATE)
           - CASE WHEN isodow(CAST(timezone('UTC', run_at) AS DATE)) = 1 THEN 3 ELSE 1 END AS report_date,
         max(run_at) AS last_run_at
  FROM report_runs GROUP BY 1
)"""


def _lines(source: str, name: str) -> str:
    """Extracted pick lines of the scoped rows in ``source``, as CTE ``name``."""
    return f"""
{name}_raw AS (
  SELECT DISTINCT
    CAST(try_strptime(l.date_key, '%Y%m%d') AS DATE) AS pick_date,
    CASE WHEN regexp_full_match(l.time_key, '[0-9]+')
         THEN CAST(substr(lpad(l.time_key, 6, '0'), 1, 2) AS INTEGER) END AS pick_hour,
    CASE WHEN regexp_full_match(l.time_key, '[0-9]+') THEN substr(lpad(l.time_key, 6, '0'), 3, 2) END AS pick_minute,
    l.site, l.storage_zone, l.rack, l.slot, l.level_code, l.article_id, m.description, l.quantity,
    m.piece_cm3, m.pack_cm3, l.container_id, l.pick_list_id, l.package_id, l.stop_id, l.order_id,
    m.pack_size, l.route, m.order_unit
  FROM {source} l
  LEFT JOIN article_master m
    ON l.article_id = m.article_id AND l.company = m.company AND l.corp_group = m.corp_group
  WHERE regexp_full_match(l.date_key, '[0-9]{{8}}') AND try_strptime(l.date_key, '%Y%m%d') IS NOT NULL
),
{name} AS (
  SELECT pick_date, pick_hour, coalesce(pick_minute, '') AS pick_minute, coalesce(site, '') AS site,
    coalesce(storage_zone, '') AS storage_zone, coalesce(rack, '') AS rack, coalesce(slot, '') AS slot,
    coalesce(level_code, '') AS level_code, coalesce(article_id, '') AS article_id,
    coalesce(description, '') AS description, quantity, piece_cm3, pack_cm3,
    coalesce(container_id, '') AS container_id, coalesce(pick_list_id, '') AS pick_list_id,
    coalesce(package_id, '') AS package_id, coalesce(stop_id, '') AS stop_id,
    coalesce(order_id, '') AS order_id, pack_size, coalesce(route, '') AS route,
    coalesce(order_unit, '') AS order_unit
  FROM {name}_raw
)"""


def _enriched(lines: str, name: str) -> str:
    """The ten business columns on top of CTE ``lines``, as CTE ``name``."""
    return f"""
{name}_lv AS (
  SELECT *, CASE WHEN regexp_full_match(right(level_code, 7), '[+-]?[0-9]+(\\.[0-9]+)?')
                 THEN CAST(right(level_code, 7) AS DOUBLE) END AS level_value
  FROM {lines}
),
{name} AS (
  SELECT x.*, 'MOK' AS area, 1 AS area_no,
    container_id || '_' || order_id || '_1' AS container_order_key,
    stop_id || '_' || pick_list_id AS stop_list_key,
    CASE WHEN quantity < pack_size THEN piece_cm3 * quantity / 1000
         WHEN quantity >= pack_size AND pack_size <> 0 THEN quantity / pack_size * pack_cm3 / 1000 END AS volume_l,
    CASE WHEN level_value < pack_size THEN quantity
         WHEN level_value >= pack_size AND level_value <> 0 THEN quantity / level_value END AS picks,
    CASE WHEN level_value IS NULL OR pack_size IS NULL THEN NULL
         WHEN (level_value <> 0 AND pack_size / level_value > 1) OR (level_value = 0 AND pack_size > 0) THEN 'ja'
         ELSE 'nein' END AS unpacked,
    r.shelf_metres, r.route_category
  FROM {name}_lv x LEFT JOIN route_lookup r ON r.route_key = left(x.route, 2)
)"""


ENRICHED_COLUMNS = """pick_date, pick_hour, pick_minute, site, storage_zone, rack, slot, level_code, article_id,
  description, quantity, piece_cm3, pack_cm3, container_id, pick_list_id, package_id, stop_id, order_id,
  pack_size, route, order_unit, area, area_no, container_order_key, stop_list_key, volume_l, level_value,
  picks, unpacked, shelf_metres, route_category"""

LINE_COLUMNS = """pick_date, pick_hour, pick_minute, site, storage_zone, rack, slot, level_code, article_id,
  description, quantity, piece_cm3, pack_cm3, container_id, pick_list_id, package_id, stop_id, order_id,
  pack_size, route, order_unit"""

WITH_ENRICHED = "WITH " + SCOPED + "," + _lines("scoped", "lines") + "," + _enriched("lines", "enriched")


def _daily(enriched: str, dates: str, name: str) -> str:
    """Wide daily KPIs of each ``report_date`` in CTE ``dates`` over CTE ``enriched``."""
    return f"""
{name}_agg AS (
  SELECT pick_date, count(*) AS n, avg(volume_l) AS vpl, avg(picks) AS ppl,
    count(DISTINCT container_id) AS containers, count(DISTINCT stop_id) AS stops,
    sum(volume_l) AS vol, count(DISTINCT CASE WHEN volume_l IS NOT NULL THEN container_id END) AS vol_containers,
    count(*) FILTER (WHERE unpacked = 'ja') AS yes, count(unpacked) AS known
  FROM {enriched} GROUP BY pick_date
),
{name} AS (
  SELECT d.report_date AS pick_date, 'MOK' AS area, CAST(coalesce(a.n, 0) AS BIGINT) AS line_count,
    a.vpl AS volume_per_line, a.ppl AS picks_per_line,
    CAST(a.n AS DOUBLE) / NULLIF(a.containers, 0) AS lines_per_container,
    CAST(a.n AS DOUBLE) / NULLIF(a.stops, 0) AS lines_per_stop,
    a.vol / NULLIF(a.vol_containers, 0) AS volume_per_container,
    a.vol / NULLIF(a.vol_containers, 0) / 62.5 AS utilisation,
    CAST(a.yes AS DOUBLE) / NULLIF(a.known, 0) AS unpacked_share
  FROM {dates} d LEFT JOIN {name}_agg a ON a.pick_date = d.report_date
)"""


def _daily_long(daily: str) -> str:
    metrics = ["line_count", "volume_per_line", "picks_per_line", "lines_per_container", "lines_per_stop",
               "volume_per_container", "utilisation", "unpacked_share"]
    parts = [f"SELECT pick_date, area, {i} AS ordinal, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM {daily}"
             for i, m in enumerate(metrics, start=1)]
    return "\nUNION ALL\n".join(parts)


def _hourly(enriched: str, dates: str, name: str) -> str:
    """Rounded hourly matrix of each ``report_date`` in CTE ``dates`` over CTE ``enriched``."""
    return f"""
{name}_agg AS (
  SELECT pick_date, pick_hour, count(*) AS n, avg(volume_l) AS vpl, avg(picks) AS ppl,
    count(DISTINCT pick_list_id) AS lists, count(DISTINCT stop_id) AS stops, sum(volume_l) AS vol,
    count(DISTINCT CASE WHEN volume_l IS NOT NULL THEN container_id END) AS vol_containers,
    count(*) FILTER (WHERE unpacked = 'ja') AS yes, count(unpacked) AS known,
    count(*) FILTER (WHERE route_category = 'GK') AS gk, count(*) FILTER (WHERE route_category = 'P') AS p,
    count(*) FILTER (WHERE route_category = 'N') AS nz, count(route_category) AS cats
  FROM {enriched} WHERE pick_hour BETWEEN 0 AND 22 GROUP BY pick_date, pick_hour
),
{name} AS (
  SELECT strftime(d.report_date, '%Y-%m-%d') || '_MOK_' || CAST(h.hour AS VARCHAR) || '_' || CAST(h.hour + 1 AS VARCHAR) AS hist_id,
    CAST(h.hour AS INTEGER) AS hour_from, CAST(h.hour + 1 AS INTEGER) AS hour_to,
    round_even(a.vpl * 100, 0) / 100 AS volume_per_line,
    round_even(a.ppl * 100, 0) / 100 AS picks_per_line,
    round_even(CAST(a.n AS DOUBLE) / NULLIF(a.lists, 0) * 100, 0) / 100 AS lines_per_pick_list,
    round_even(CAST(a.n AS DOUBLE) / NULLIF(a.stops, 0) * 100, 0) / 100 AS lines_per_stop,
    round_even(a.vol / NULLIF(a.vol_containers, 0) / 62.5 * 10000, 0) / 10000 AS utilisation,
    round_even(CAST(a.yes AS DOUBLE) / NULLIF(a.known, 0) * 10000, 0) / 10000 AS unpacked_share,
    round_even(CAST(a.gk AS DOUBLE) / NULLIF(a.cats, 0) * 10000, 0) / 10000 AS key_account_share,
    round_even(CAST(a.p AS DOUBLE) / NULLIF(a.cats, 0) * 10000, 0) / 10000 AS shuttle_share,
    round_even(CAST(a.nz AS DOUBLE) / NULLIF(a.cats, 0) * 10000, 0) / 10000 AS straggler_share,
    d.report_date AS pick_date, 'MOK' AS area
  FROM {dates} d CROSS JOIN (SELECT range AS hour FROM range(0, 23)) h
  LEFT JOIN {name}_agg a ON a.pick_date = d.report_date AND a.pick_hour = h.hour
)"""


LINE_DATES = """
line_dates AS (SELECT DISTINCT pick_date AS report_date FROM enriched WHERE pick_date IS NOT NULL)"""

HISTORY_COLUMNS = """hist_id, hour_from, hour_to, volume_per_line, picks_per_line, lines_per_pick_list,
  lines_per_stop, utilisation, unpacked_share, key_account_share, shuttle_share, straggler_share,
  pick_date, area, written_at"""

HOURLY_KPIS = ["volume_per_line", "picks_per_line", "lines_per_pick_list", "lines_per_stop", "utilisation",
               "unpacked_share", "key_account_share", "shuttle_share", "straggler_share"]

DEDUP = f"""
dedup AS (
  SELECT {HISTORY_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY hist_id ORDER BY written_at DESC) AS rn FROM kpi_history
  ) WHERE rn = 1
)"""


def _upserted(new_rows: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT {HISTORY_COLUMNS} FROM dedup WHERE hist_id NOT IN (SELECT hist_id FROM {new_rows})
  UNION ALL
  SELECT {HISTORY_COLUMNS} FROM {new_rows}
)"""


def _comparison(daily: str, history: str, name: str) -> str:
    """Six comparison rows per day of wide CTE ``daily`` against history CTE ``history``."""
    compared = ["volume_per_line", "picks_per_line", "lines_per_stop", "utilisation", "unpacked_share"]
    hist_long = "\nUNION ALL\n".join(
        f"SELECT pick_date AS hist_date, '{m}' AS metric, {m} AS value FROM {name}_hd WHERE {m} IS NOT NULL"
        for m in compared)
    metrics = ["volume_per_line", "picks_per_line", "lines_per_container", "lines_per_stop", "utilisation",
               "unpacked_share"]
    current = "\nUNION ALL\n".join(f"SELECT pick_date, '{m}' AS metric, {m} AS cur FROM {daily}" for m in metrics)
    return f"""
{name}_hd AS (
  SELECT pick_date, area, {", ".join(f"avg({m}) AS {m}" for m in compared)}
  FROM {history} WHERE pick_date IS NOT NULL AND area = 'MOK' GROUP BY pick_date, area
),
{name}_hl AS ({hist_long}),
{name}_cur AS ({current}),
{name}_base AS (
  SELECT c.pick_date, c.metric, c.cur,
    (SELECT max(value) FROM {name}_hl h WHERE h.metric = c.metric AND h.hist_date = c.pick_date - 1) AS prev_day,
    (SELECT avg(value) FROM {name}_hl h WHERE h.metric = c.metric
       AND h.hist_date BETWEEN CAST(date_trunc('month', c.pick_date) AS DATE) AND c.pick_date - 1) AS mtd,
    (SELECT avg(value) FROM {name}_hl h WHERE h.metric = c.metric
       AND h.hist_date BETWEEN CAST(date_trunc('year', c.pick_date) AS DATE) AND c.pick_date - 1) AS ytd,
    (SELECT avg(value) FROM {name}_hl h WHERE h.metric = c.metric
       AND h.hist_date BETWEEN make_date(year(c.pick_date) - 1, 1, 1)
                           AND CAST(c.pick_date - INTERVAL 1 YEAR AS DATE)
       AND h.hist_date < c.pick_date) AS prev_ytd
  FROM {name}_cur c
),
{name} AS (
  SELECT pick_date, 'MOK' AS area, metric,
    prev_day, cur / NULLIF(prev_day, 0) - 1 AS prev_day_delta,
    mtd, cur / NULLIF(mtd, 0) - 1 AS mtd_delta,
    ytd, cur / NULLIF(ytd, 0) - 1 AS ytd_delta,
    prev_ytd, cur / NULLIF(prev_ytd, 0) - 1 AS prev_ytd_delta
  FROM {name}_base
)"""


COMPARISON_COLUMNS = """pick_date, area, metric, prev_day, prev_day_delta, mtd, mtd_delta, ytd, ytd_delta,
  prev_ytd, prev_ytd_delta"""

PICK_LOG_COLUMNS = """pick_id, company, corp_group, site, storage_zone, status, date_key, time_key, rack, slot,
  level_code, article_id, quantity, container_id, pick_list_id, package_id, stop_id, order_id, route, logged_at"""


# Raw log ----------------------------------------------------------------------

FILTER_SCOPE_SQL = "WITH " + SCOPED + f"\nSELECT {PICK_LOG_COLUMNS} FROM scoped"

FILTER_PICK_DAY_SQL = "WITH " + RUN_DAYS + f"""
SELECT {PICK_LOG_COLUMNS} FROM pick_log
WHERE date_key IN (SELECT strftime(report_date, '%Y%m%d') FROM run_days)"""

DECODE_PICK_DATE_SQL = """
SELECT pick_id, date_key,
  CASE WHEN length(date_key) <= 8 AND regexp_full_match(rpad(date_key, 8, '0'), '[0-9]{8}')
       THEN CAST(try_strptime(rpad(date_key, 8, '0'), '%Y%m%d') AS DATE) END AS pick_date
FROM pick_log"""

DECODE_PICK_TIME_SQL = """
SELECT pick_id, time_key,
  CASE WHEN regexp_full_match(time_key, '[0-9]+') THEN CAST(substr(lpad(time_key, 6, '0'), 1, 2) AS INTEGER) END AS pick_hour,
  CASE WHEN regexp_full_match(time_key, '[0-9]+') THEN substr(lpad(time_key, 6, '0'), 3, 2) END AS pick_minute
FROM pick_log"""

PICK_LOG_AS_STORED_SQL = f"SELECT {PICK_LOG_COLUMNS} FROM pick_log"

ROUTE_LOOKUP_AS_STORED_SQL = "SELECT route_key, shelf_metres, route_category FROM route_lookup"

# Pick lines -------------------------------------------------------------------

JOIN_ARTICLE_MASTER_SQL = "WITH " + SCOPED + """
SELECT l.pick_id, l.article_id, l.company, l.corp_group, m.description, m.order_unit, m.piece_cm3,
  m.pack_cm3, m.pack_size
FROM scoped l LEFT JOIN article_master m
  ON l.article_id = m.article_id AND l.company = m.company AND l.corp_group = m.corp_group"""

PICK_LINES_SQL = "WITH " + SCOPED + "," + _lines("scoped", "lines") + f"\nSELECT {LINE_COLUMNS} FROM lines"

DISTINCT_PICK_LINES_SQL = "WITH " + SCOPED + f"""
, joined AS (
  SELECT
    CAST(try_strptime(l.date_key, '%Y%m%d') AS DATE) AS pick_date,
    CASE WHEN regexp_full_match(l.time_key, '[0-9]+')
         THEN CAST(substr(lpad(l.time_key, 6, '0'), 1, 2) AS INTEGER) END AS pick_hour,
    CASE WHEN regexp_full_match(l.time_key, '[0-9]+') THEN substr(lpad(l.time_key, 6, '0'), 3, 2) END AS pick_minute,
    l.site, l.storage_zone, l.rack, l.slot, l.level_code, l.article_id, m.description, l.quantity,
    m.piece_cm3, m.pack_cm3, l.container_id, l.pick_list_id, l.package_id, l.stop_id, l.order_id,
    m.pack_size, l.route, m.order_unit
  FROM scoped l
  LEFT JOIN article_master m
    ON l.article_id = m.article_id AND l.company = m.company AND l.corp_group = m.corp_group
  WHERE regexp_full_match(l.date_key, '[0-9]{{8}}') AND try_strptime(l.date_key, '%Y%m%d') IS NOT NULL
), grouped AS (
  SELECT {LINE_COLUMNS}, count(*) AS copies FROM joined GROUP BY ALL
)
SELECT pick_date, pick_hour, coalesce(pick_minute, '') AS pick_minute, coalesce(site, '') AS site,
  coalesce(storage_zone, '') AS storage_zone, coalesce(rack, '') AS rack, coalesce(slot, '') AS slot,
  coalesce(level_code, '') AS level_code, coalesce(article_id, '') AS article_id,
  coalesce(description, '') AS description, quantity, piece_cm3, pack_cm3,
  coalesce(container_id, '') AS container_id, coalesce(pick_list_id, '') AS pick_list_id,
  coalesce(package_id, '') AS package_id, coalesce(stop_id, '') AS stop_id, coalesce(order_id, '') AS order_id,
  pack_size, coalesce(route, '') AS route, coalesce(order_unit, '') AS order_unit, CAST(copies AS BIGINT) AS copies
FROM grouped"""

PICK_LINES_ENRICHED_SQL = WITH_ENRICHED + f"\nSELECT {ENRICHED_COLUMNS} FROM enriched"

JOIN_ROUTE_LOOKUP_SQL = WITH_ENRICHED + "\nSELECT route, left(route, 2) AS route_key, shelf_metres, route_category FROM enriched"

PICK_LINE_KEYS_SQL = WITH_ENRICHED + """
SELECT container_id, order_id, stop_id, pick_list_id, container_order_key, stop_list_key FROM enriched"""

LINE_VOLUME_SQL = WITH_ENRICHED + "\nSELECT quantity, pack_size, piece_cm3, pack_cm3, volume_l FROM enriched"

LEVEL_VALUE_SQL = WITH_ENRICHED + "\nSELECT level_code, level_value FROM enriched"

LINE_PICKS_SQL = WITH_ENRICHED + "\nSELECT quantity, pack_size, level_value, picks FROM enriched"

UNPACKED_FLAG_SQL = WITH_ENRICHED + "\nSELECT pack_size, level_value, unpacked FROM enriched"

# Data quality -----------------------------------------------------------------

UNMATCHED_ARTICLES_SQL = WITH_ENRICHED + """
SELECT article_id, count(*) AS lines FROM lines
WHERE article_id NOT IN (SELECT article_id FROM article_master WHERE company = '002' AND corp_group = '999')
GROUP BY article_id"""

UNMATCHED_ROUTES_SQL = WITH_ENRICHED + """
SELECT left(route, 2) AS route_key, count(*) AS lines FROM lines
WHERE left(route, 2) NOT IN (SELECT route_key FROM route_lookup)
GROUP BY 1"""

LEVEL_CODE_REJECTS_SQL = WITH_ENRICHED + """
SELECT level_code, count(*) AS lines FROM enriched WHERE level_value IS NULL GROUP BY level_code"""

ARTICLE_MASTER_CONFLICTS_SQL = """
SELECT article_id, company, corp_group, count(*) AS master_rows, count(DISTINCT pack_size) AS pack_sizes
FROM article_master GROUP BY article_id, company, corp_group HAVING count(*) > 1"""

# KPIs -------------------------------------------------------------------------

DAILY_SUMMARY_SQL = WITH_ENRICHED + "," + LINE_DATES + "," + _daily("enriched", "line_dates", "daily") + "\n" + _daily_long("daily")

KPI_TREND_DAILY_SQL = WITH_ENRICHED + "," + LINE_DATES + "," + _daily("enriched", "line_dates", "daily") + """
SELECT pick_date, area, line_count, volume_per_line, picks_per_line, lines_per_container, lines_per_stop,
  volume_per_container, utilisation, unpacked_share FROM daily"""

HOURLY_MATRIX_SQL = WITH_ENRICHED + "," + LINE_DATES + "," + _hourly("enriched", "line_dates", "hourly") + """
SELECT hist_id, hour_from, hour_to, volume_per_line, picks_per_line, lines_per_pick_list, lines_per_stop,
  utilisation, unpacked_share, key_account_share, shuttle_share, straggler_share, pick_date, area FROM hourly"""

TOTALS_BY_HOUR_SQL = WITH_ENRICHED + """
SELECT pick_date, pick_hour, count(*) AS line_count, coalesce(sum(quantity), 0) AS total_quantity,
  coalesce(sum(volume_l), 0) AS total_volume_l, count(DISTINCT container_id) AS container_count,
  count(DISTINCT order_id) AS order_count
FROM enriched WHERE pick_date IS NOT NULL AND pick_hour IS NOT NULL GROUP BY pick_date, pick_hour"""

TOTALS_BY_ZONE_SQL = WITH_ENRICHED + """
SELECT pick_date, storage_zone, count(*) AS line_count, coalesce(sum(quantity), 0) AS total_quantity,
  coalesce(sum(picks), 0) AS total_picks, coalesce(sum(volume_l), 0) AS total_volume_l
FROM enriched WHERE pick_date IS NOT NULL GROUP BY pick_date, storage_zone"""

AVG_LINES_PER_GROUP_SQL = WITH_ENRICHED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT pick_date, '{c}' AS group_column, count(*) AS lines, count(DISTINCT {c}) AS groups,
  CAST(count(*) AS DOUBLE) / count(DISTINCT {c}) AS lines_per_group FROM lines GROUP BY pick_date"""
    for c in ("container_id", "stop_id", "pick_list_id"))

CONTAINER_VOLUMES_SQL = WITH_ENRICHED + """
SELECT pick_date, container_id, count(*) AS lines, sum(volume_l) AS volume_l, sum(volume_l) / 62.5 AS utilisation
FROM enriched GROUP BY pick_date, container_id"""

ROUTE_CATEGORY_SHARES_SQL = WITH_ENRICHED + """
SELECT pick_date, count(route_category) AS categorised_lines,
  CAST(count(*) FILTER (WHERE route_category = 'GK') AS DOUBLE) / NULLIF(count(route_category), 0) AS key_account_share,
  CAST(count(*) FILTER (WHERE route_category = 'P') AS DOUBLE) / NULLIF(count(route_category), 0) AS shuttle_share,
  CAST(count(*) FILTER (WHERE route_category = 'N') AS DOUBLE) / NULLIF(count(route_category), 0) AS straggler_share
FROM enriched GROUP BY pick_date"""

# Shelf metres walked per pick day, area and route category: each route served
# on a day counts its lookup row's metres once.
ROUTE_METRES_DAILY_SQL = WITH_ENRICHED + """,
per_route AS (
  SELECT pick_date, area, route_category, route, count(*) AS n, max(shelf_metres) AS metres
  FROM enriched WHERE pick_date IS NOT NULL GROUP BY pick_date, area, route_category, route
)
SELECT pick_date, area, route_category, count(*) AS routes, sum(n) AS line_count,
  CAST(sum(metres) AS DOUBLE) AS shelf_metres,
  CAST(sum(metres) AS DOUBLE) / NULLIF(sum(n) FILTER (WHERE metres IS NOT NULL), 0) AS metres_per_line
FROM per_route GROUP BY pick_date, area, route_category"""

ARTICLE_ABC_SQL = WITH_ENRICHED + """,
zones AS (
  SELECT article_id, storage_zone, count(*) AS n FROM enriched WHERE article_id <> '' GROUP BY ALL
),
main_zones AS (
  SELECT article_id, storage_zone AS main_zone FROM zones
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY n DESC, storage_zone) = 1
),
articles AS (
  SELECT article_id, count(*) AS line_count, coalesce(sum(picks), 0) AS total_picks,
    coalesce(sum(volume_l), 0) AS total_volume_l
  FROM enriched WHERE article_id <> '' GROUP BY article_id
),
shares AS (
  SELECT a.*, coalesce((SELECT sum(b.line_count) FROM articles b WHERE b.line_count > a.line_count), 0)
    / CAST((SELECT sum(line_count) FROM articles) AS DOUBLE) AS share_before
  FROM articles a
)
SELECT article_id, line_count, total_picks, total_volume_l, main_zone, share_before,
  CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares JOIN main_zones USING (article_id)"""

KPI_CHANGE_CAUSES_SQL = WITH_ENRICHED + """,
by_dimension AS (
  SELECT CAST(date_trunc('month', pick_date) AS DATE) AS month, volume_l, picks, unpacked, unnest([
    {'name': 'storage_zone', 'member': coalesce(storage_zone, '')},
    {'name': 'route_category', 'member': coalesce(route_category, '')},
    {'name': 'article_id', 'member': coalesce(article_id, '')}]) AS d
  FROM enriched WHERE pick_date IS NOT NULL
),
by_metric AS (
  SELECT month, d.name AS dimension, d.member AS member, unnest([
    {'name': 'volume_per_line', 'v': CAST(volume_l AS DOUBLE)},
    {'name': 'picks_per_line', 'v': CAST(picks AS DOUBLE)},
    {'name': 'unpacked_share', 'v': CASE unpacked WHEN 'ja' THEN 1.0::DOUBLE WHEN 'nein' THEN 0.0::DOUBLE END}]) AS m
  FROM by_dimension
),
means AS (
  SELECT month, m.name AS metric, dimension, member, CAST(count(*) AS DOUBLE) AS n, avg(m.v) AS mean
  FROM by_metric WHERE m.v IS NOT NULL GROUP BY ALL
),
totals AS (SELECT month, metric, dimension, sum(n) AS n, sum(n * mean) / sum(n) AS mean FROM means GROUP BY ALL),
changes AS (
  SELECT t.month, p.month AS month_before, metric, dimension, t.n AS n1, p.n AS n0, p.mean AS a0
  FROM totals t JOIN totals p USING (metric, dimension) WHERE p.month = t.month - INTERVAL 1 MONTH
),
members AS (
  SELECT DISTINCT c.*, m.member FROM changes c JOIN means m USING (metric, dimension) WHERE m.month IN (c.month, c.month_before)
)
SELECT c.month, c.metric, c.dimension, c.member,
  (coalesce(b.n, 0) / n1 - coalesce(a.n, 0) / n0) * (coalesce(a.mean, a0) - a0) AS mix_effect,
  coalesce(b.n / n1 * (b.mean - coalesce(a.mean, a0)), 0) AS rate_effect
FROM members c
LEFT JOIN means a ON (a.month, a.metric, a.dimension, a.member) = (c.month_before, c.metric, c.dimension, c.member)
LEFT JOIN means b ON (b.month, b.metric, b.dimension, b.member) = (c.month, c.metric, c.dimension, c.member)"""

UNUSUAL_DAYS_SQL = "WITH trend AS (" + KPI_TREND_DAILY_SQL + """),
long AS (
  UNPIVOT (SELECT * EXCLUDE (area) REPLACE (CAST(line_count AS DOUBLE) AS line_count) FROM trend)
  ON COLUMNS(* EXCLUDE (pick_date)) INTO NAME metric VALUE value
),
judged AS (
  SELECT *, list(value) OVER (PARTITION BY metric, dayofweek(pick_date) ORDER BY pick_date
    ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS earlier FROM long
),
medians AS (SELECT *, list_aggregate(earlier, 'median') AS usual FROM judged WHERE len(earlier) = 8),
spreads AS (SELECT *, list_aggregate([abs(x - usual) for x in earlier], 'median') AS spread FROM medians)
SELECT pick_date, metric, value, usual, spread FROM spreads WHERE abs(value - usual) > 5 * spread + 1e-9"""

ARTICLES_ORDERED_TOGETHER_SQL = "WITH " + SCOPED + "," + _lines("scoped", "lines") + """,
baskets AS (SELECT DISTINCT order_id, article_id FROM lines WHERE order_id <> ''),
articles AS (SELECT article_id, count(*) AS orders FROM baskets WHERE article_id <> '' GROUP BY article_id),
pairs AS (
  SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS shared_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.article_id < b.article_id
  WHERE a.article_id <> '' GROUP BY ALL HAVING count(*) >= 2
)
SELECT article_a, article_b, shared_orders, a.orders AS orders_a, b.orders AS orders_b,
  CAST(shared_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN articles a ON article_a = a.article_id JOIN articles b ON article_b = b.article_id"""

DISPATCH_GROUPS_SQL = "WITH RECURSIVE " + SCOPED + "," + _lines("scoped", "lines") + """,
used AS (SELECT DISTINCT pick_date, order_id, container_id FROM lines WHERE order_id <> ''),
links AS (
  SELECT DISTINCT a.pick_date, a.order_id AS a, b.order_id AS b FROM used a
  JOIN used b ON a.pick_date = b.pick_date AND a.container_id = b.container_id AND a.container_id <> ''
),
reached AS (
  SELECT DISTINCT pick_date, order_id, order_id AS other FROM used
  UNION SELECT r.pick_date, r.order_id, l.b FROM reached r JOIN links l ON l.pick_date = r.pick_date AND l.a = r.other
),
groups AS (SELECT pick_date, order_id, min(other) AS group_id, count(*) AS group_orders FROM reached GROUP BY ALL),
held AS (
  SELECT pick_date, group_id, count(DISTINCT container_id) FILTER (container_id <> '') AS group_containers
  FROM groups JOIN used USING (pick_date, order_id) GROUP BY ALL
)
SELECT pick_date, order_id, group_id, group_orders, group_containers FROM groups JOIN held USING (pick_date, group_id)"""

PICK_LOG_QUARANTINE_SQL = "WITH " + SCOPED + r""",
checked AS (
  SELECT pick_id, date_key, concat_ws(',',
    CASE WHEN NOT coalesce(regexp_full_match(date_key, '[0-9]{8}') AND try_strptime(date_key, '%Y%m%d') IS NOT NULL, false)
         THEN 'date' END,
    CASE WHEN NOT coalesce(regexp_full_match(time_key, '[0-9]{1,6}')
           AND regexp_full_match(lpad(time_key, 6, '0'), '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]'), false) THEN 'time' END,
    CASE WHEN quantity IS NULL THEN 'quantity' END,
    CASE WHEN NOT coalesce(regexp_full_match(right(level_code, 7), '[+-]?[0-9]+([.][0-9]+)?'), false) THEN 'level' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM article_master m WHERE m.article_id = scoped.article_id
           AND m.company = scoped.company AND m.corp_group = scoped.corp_group) THEN 'article' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM route_lookup r WHERE r.route_key = left(scoped.route, 2)) THEN 'route' END) AS faults
  FROM scoped
)
SELECT pick_id, date_key, faults FROM checked WHERE faults <> ''"""

# History ----------------------------------------------------------------------

HISTORY_AS_STORED_SQL = f"SELECT {HISTORY_COLUMNS} FROM kpi_history"

HISTORY_DEDUP_SQL = "WITH " + DEDUP + f"\nSELECT {HISTORY_COLUMNS} FROM dedup"

HISTORY_DAILY_SQL = "WITH " + DEDUP + """
SELECT pick_date, area, avg(volume_per_line) AS volume_per_line, avg(picks_per_line) AS picks_per_line,
  avg(lines_per_stop) AS lines_per_stop, avg(utilisation) AS utilisation, avg(unpacked_share) AS unpacked_share
FROM dedup WHERE pick_date IS NOT NULL AND area IS NOT NULL GROUP BY pick_date, area"""

HISTORY_OVERVIEW_SQL = "WITH " + DEDUP + f"""
SELECT pick_date, area, {", ".join(f"avg({k}) AS {k}" for k in HOURLY_KPIS)}
FROM dedup WHERE pick_date IS NOT NULL AND area IS NOT NULL GROUP BY pick_date, area"""


def _hourly_long(table: str, value: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT hist_id, '{k}' AS metric, {k} AS {value} FROM {table}" for k in HOURLY_KPIS)


def _differs(a: str, b: str) -> str:
    return f"(({a} IS NULL) <> ({b} IS NULL) OR abs({a} - {b}) > 1e-9)"


HISTORY_RECONCILE_SQL = (WITH_ENRICHED + "," + LINE_DATES + "," + _hourly("enriched", "line_dates", "hourly") + ","
                         + DEDUP + f"""
, s AS ({_hourly_long("dedup", "stored")}),
r AS ({_hourly_long("hourly", "recomputed")})
SELECT s.hist_id, s.metric, s.stored, r.recomputed FROM s JOIN r ON s.hist_id = r.hist_id AND s.metric = r.metric
WHERE {_differs("s.stored", "r.recomputed")}""")

PERIOD_COMPARISON_SQL = (WITH_ENRICHED + "," + LINE_DATES + "," + _daily("enriched", "line_dates", "daily") + ","
                         + DEDUP + "," + _comparison("daily", "dedup", "cmp") + f"\nSELECT {COMPARISON_COLUMNS} FROM cmp")

HISTORY_UPSERT_SQL = (WITH_ENRICHED + "," + LINE_DATES + "," + _hourly("enriched", "line_dates", "hourly") + ","
                      + DEDUP + """
, new_rows AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS written_at FROM hourly),""" + _upserted("new_rows", "merged")
                      + f"\nSELECT {HISTORY_COLUMNS} FROM merged")

# Report runs ------------------------------------------------------------------

BUSINESS_DATE_SQL = """
SELECT run_id, run_at, CAST(timezone('UTC', run_at) AS DATE) AS run_date,
  CAST(timezone('UTC', run_at) AS DATE)
    - CASE WHEN isodow(CAST(timezone('UTC', run_at) AS DATE)) = 1 THEN 3 ELSE 1 END AS business_date
FROM report_runs"""

PERIOD_BOUNDS_SQL = "WITH " + RUN_DAYS + """
SELECT report_date, report_date - 1 AS prev_day, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
  CAST(date_trunc('year', report_date) AS DATE) AS year_start, make_date(year(report_date) - 1, 1, 1) AS prev_year_start,
  CAST(report_date - INTERVAL 1 YEAR AS DATE) AS prev_year_same_day
FROM run_days"""

STALE_REPORT_DAYS_SQL = "WITH " + SCOPED + "," + RUN_DAYS + """
SELECT d.report_date, d.last_run_at, count(*) AS late_rows
FROM scoped s JOIN run_days d ON s.date_key = strftime(d.report_date, '%Y%m%d')
WHERE s.logged_at > d.last_run_at
GROUP BY d.report_date, d.last_run_at"""

UNREPORTED_DAYS_SQL = WITH_ENRICHED + "," + RUN_DAYS + """
SELECT pick_date, count(*) AS line_count FROM lines
WHERE pick_date IS NOT NULL AND pick_date NOT IN (SELECT report_date FROM run_days)
GROUP BY pick_date"""

LATE_ROWS_IMPACT_SQL = ("WITH " + RUN_DAYS + """,
before_log AS (
  SELECT p.* FROM pick_log p JOIN run_days d ON p.date_key = strftime(d.report_date, '%Y%m%d')
  WHERE p.logged_at <= d.last_run_at
),
day_log AS (SELECT p.* FROM pick_log p WHERE p.date_key IN (SELECT strftime(report_date, '%Y%m%d') FROM run_days)),
before_scoped AS (
  SELECT * FROM before_log WHERE company = '002' AND corp_group = '999' AND site = 'GSL' AND status = 'OK'
    AND storage_zone IS NOT NULL AND NOT starts_with(storage_zone, 'V')
),
after_scoped AS (
  SELECT * FROM day_log WHERE company = '002' AND corp_group = '999' AND site = 'GSL' AND status = 'OK'
    AND storage_zone IS NOT NULL AND NOT starts_with(storage_zone, 'V')
),""" + _lines("before_scoped", "before_lines") + "," + _enriched("before_lines", "before_enriched") + ","
    + _lines("after_scoped", "after_lines") + "," + _enriched("after_lines", "after_enriched") + ","
    + _hourly("before_enriched", "run_days", "before_hourly") + "," + _hourly("after_enriched", "run_days", "after_hourly")
    + f"""
, b AS ({_hourly_long("before_hourly", "before")}),
a AS ({_hourly_long("after_hourly", "after")})
SELECT h.pick_date AS report_date, b.hist_id, b.metric, b.before, a.after
FROM b JOIN a ON a.hist_id = b.hist_id AND a.metric = b.metric JOIN after_hourly h ON h.hist_id = b.hist_id
WHERE {_differs("b.before", "a.after")}""")

# Runs over history ---------------------------------------------------------------

def _given_or_hourly(given: str | None, dates: str, name: str) -> str:
    """The hourly matrix of ``dates``, or the rows of table ``given`` when one is named."""
    if given:
        return f"\n{name} AS (SELECT * FROM {given})"
    return _hourly("enriched", dates, name)


def run_history_sql(given_hourly: str | None = None) -> str:
    """CTEs up to ``run_history``: stored history upserted with every business date's hourly rows."""
    return (WITH_ENRICHED + "," + RUN_DAYS + "," + _given_or_hourly(given_hourly, "run_days", "run_hourly") + ","
            + DEDUP + """
, run_new AS (
  SELECT h.*, d.last_run_at AS written_at FROM run_hourly h JOIN run_days d ON d.report_date = h.pick_date
),""" + _upserted("run_new", "run_history"))


def run_comparisons_sql(given_hourly: str | None = None) -> str:
    """Comparisons of every business date; ``given_hourly`` replaces the recomputed hourly rows."""
    return (run_history_sql(given_hourly) + "," + _daily("enriched", "run_days", "run_daily") + ","
            + _comparison("run_daily", "run_history", "cmp") + f"\nSELECT {COMPARISON_COLUMNS} FROM cmp")


def backfill_sql(given_hourly: str | None = None) -> str:
    """Comparisons of every pick day against history upserted with all backfilled days."""
    return (WITH_ENRICHED + "," + LINE_DATES + "," + _given_or_hourly(given_hourly, "line_dates", "fill_hourly") + ","
            + DEDUP + """
, fill_new AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS written_at FROM fill_hourly),""" + _upserted("fill_new", "fill_history")
            + "," + _daily("enriched", "line_dates", "fill_daily") + ","
            + _comparison("fill_daily", "fill_history", "cmp") + f"\nSELECT {COMPARISON_COLUMNS} FROM cmp")


DAILY_REPORT_HISTORY_SQL = run_history_sql() + f"\nSELECT {HISTORY_COLUMNS} FROM run_history"

RUN_COMPARISONS_SQL = run_comparisons_sql()

HISTORY_BACKFILL_SQL = backfill_sql()

REPORT_BUNDLE_COUNTS_SQL = WITH_ENRICHED + "," + RUN_DAYS + """
SELECT d.report_date, x.dataset,
  CAST(CASE x.dataset WHEN 'detail' THEN (SELECT count(*) FROM enriched e WHERE e.pick_date = d.report_date)
                      WHEN 'summary' THEN 8 WHEN 'hourly' THEN 23 ELSE 6 END AS BIGINT) AS row_count
FROM run_days d CROSS JOIN (VALUES ('detail'), ('summary'), ('hourly'), ('comparison')) x(dataset)"""

EXTENDED_REPORT_COUNTS_SQL = WITH_ENRICHED + "," + LINE_DATES + "," + DEDUP + """
SELECT 'detail' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL SELECT 'summary', 8 * count(*) FROM line_dates
UNION ALL SELECT 'hourly', 23 * count(*) FROM line_dates
UNION ALL SELECT 'hour_totals', count(*) FROM (
  SELECT DISTINCT pick_date, pick_hour FROM enriched WHERE pick_date IS NOT NULL AND pick_hour IS NOT NULL)
UNION ALL SELECT 'zone_totals', count(*) FROM (
  SELECT DISTINCT pick_date, storage_zone FROM enriched WHERE pick_date IS NOT NULL)
UNION ALL SELECT 'history', count(*) FROM dedup
UNION ALL SELECT 'history_overview', count(*) FROM (
  SELECT DISTINCT pick_date, area FROM dedup WHERE pick_date IS NOT NULL AND area IS NOT NULL)"""
