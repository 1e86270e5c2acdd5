"""Workbook sheet loading: header detection, layout classification, line
cleaning, rejects, replacement scopes, and the loaded call-statistics and
timesheet tables with their daily views.

Sheets arrive as a cell grid (file, sheet, row_no, cells).  Headers are
matched as values, never as column names, because they carry dots, double
and trailing spaces.  Every step is a column expression over the grid or an
aggregate per sheet; no sheet is handled on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.arith import ratio_or_null, safe_ratio, sum_when_all
from switchyard.operators.tables import publish_version, read_current, replace_parts, scope_match, scope_months
from switchyard.sources.tables import read_table

READ_SHEETS = ("источник", "ФВР_new")
ANCHOR = "Площадка"          # the site header, present in both layouts
DATE_HEADER = "Дата"
PROJECT_HEADER = "Проект"
TOTAL_LABEL = "ИТОГО:"        # label of the closing total line
FALLBACK_HEADER_ROW = 2       # header line when a title block precedes it

# Call-statistics sheet headers in source order, with the column each becomes.
CALL_STATS_LAYOUT = (
    ("МРФ", "region"), ("Площадка", "site"), ("Служба", "service"),
    ("Служба_групп", "service_group"), ("Дата", "date"),
    ("Прогноз нагрузки", "load_forecast"), ("ФВО план.", "work_time_plan"),
    ("ФВО базовое", "work_time_base"), ("Поставлено в очередь", "queued"),
    ("Обслужено операторами", "handled"), ("Обслужено в пределах TST", "handled_in_target"),
    ("Среднее t ожидания", "avg_wait"), ("Макс. t ожидания", "max_wait"),
    ("Среднее t обработки обращения (AHT) вход.", "aht_in"),
    ("Среднее время диалога вход.", "avg_talk_in"),
    ("Среднее t поствызова вход.", "avg_acw_in"), ("ФВО вход.", "work_time_in"),
    ("ФВО не оплачиваемое", "work_time_unpaid"), ("FCR", "fcr"),
    ("Кол-во исходящих", "outbound_calls"),
    ("Среднее t обслуживания (AHT) исх.", "aht_out"), ("ФВО исх.", "work_time_out"),
    ("кол-во платных справок", "paid_enquiries"),
    ("кол-во обработанных эл. обращений", "e_contacts"),
    ("кол-во тлг и объявлений, в т.ч. служебные", "telegrams_and_notices"),
    ("МД", "md"), ("Вызовов пропущено", "missed_calls"),
)

# Timesheet sheet headers in source order (trailing and double spaces are
# part of the headers), with the column each becomes.
TIMESHEET_LAYOUT = (
    ("Площадка", "site"), ("Дата", "date"), ("Проект", "project"),
    ("Категория персонала", "staff_category"),
    ("Время по табелю + СУ и РВД", "timesheet_with_overtime"),
    ("Время по табелю", "timesheet"), ("СУ и РВД", "overtime"),
    ("Время в системе ", "logged_in"), ("Ring Time ", "ring"),
    ("Время разговора (Talk Time)", "talk"), ("Время удержания (Hold)", "hold"),
    ("Wrap up time", "wrap_up"), ("Время ожидания вызова", "idle"), ("Перерыв", "break"),
    ("Тренинг", "training"), ("Коучинг", "coaching"), ("Наставничество", "mentoring"),
    ("Вызов к руководителю ", "manager_call"),
    ("Прочие оплачиваемые перерывы", "other_paid_breaks"),
    ("Wrap up time не оплачиваемое", "wrap_up_unpaid"), ("Исходящий обзвон", "outbound"),
    ("Дискретные контакты  (e-mail, МПЗ, ЕЛК и прочие), системное время", "offline_system"),
    ("Дискретные контакты  (e-mail, МПЗ, ЕЛК и прочие),  актируемое время", "offline_billed"),
    ("Обед", "lunch"), ("Оплачиваемое заказчиком обучение", "client_paid_training"),
    ("Оплата статуса Ring", "paid_ring"),
)

LAYOUTS = {
    "timesheet": {"headers": TIMESHEET_LAYOUT,
                  "keys": ("site", "project", "staff_category"),
                  "sets": ("sites", "projects", "categories")},
    "call_stats": {"headers": CALL_STATS_LAYOUT,
                   "keys": ("site", "region", "service", "service_group"),
                   "sets": ("sites", "regions", "services", "service_groups")},
}
SCOPE_SETS = ("sites", "regions", "services", "service_groups", "projects", "categories")

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_DOTTED_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$"


def parse_sheet_date(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy`` as TIMESTAMP_NTZ; NULL for
    anything else, including impossible dates such as 31.02."""
    def part(pattern, i):
        return F.regexp_extract(text, pattern, i).try_cast("int")
    iso = F.when(text.rlike(_ISO_DATETIME), F.try_make_timestamp_ntz(
        part(_ISO_DATETIME, 1), part(_ISO_DATETIME, 2), part(_ISO_DATETIME, 3),
        part(_ISO_DATETIME, 4), part(_ISO_DATETIME, 5), part(_ISO_DATETIME, 6)))
    dotted = F.when(text.rlike(_DOTTED_DATE), F.try_make_timestamp_ntz(
        part(_DOTTED_DATE, 3), part(_DOTTED_DATE, 2), part(_DOTTED_DATE, 1),
        F.lit(0), F.lit(0), F.lit(0)))
    return F.coalesce(iso, dotted)


def parse_decimal(text: Column) -> Column:
    """Plain decimal text as a double, else NULL (``-``, ``1 234,5``, junk)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def read_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells").where(F.col("sheet").isin(list(READ_SHEETS)))


def sheet_headers_from(grid: DataFrame) -> DataFrame:
    """Header line of each sheet: line 0 if it holds the anchor, else line 2.

    Only lines 0 and 2 are aggregated (the filter reaches the scan); the
    list of sheets comes from a cheap distinct, so a sheet lacking both lines
    still gets a row with a NULL header.
    """
    sheets = grid.select("file", "sheet").distinct()
    heads = (grid.where(F.col("row_no").isin(0, FALLBACK_HEADER_ROW))
             .groupBy("file", "sheet").agg(
                 F.max(F.when(F.col("row_no") == 0, F.col("cells"))).alias("l0"),
                 F.max(F.when(F.col("row_no") == FALLBACK_HEADER_ROW, F.col("cells"))).alias("l2")))
    lines = sheets.join(heads, ["file", "sheet"], "left")
    top = F.coalesce(F.array_contains(F.col("l0"), ANCHOR), F.lit(False))
    return lines.select(
        "file", "sheet",
        F.when(top, F.lit(0)).otherwise(F.lit(FALLBACK_HEADER_ROW)).alias("header_row"),
        F.when(top, F.col("l0")).otherwise(F.col("l2")).alias("header"))


def _missing(headers, header: Column) -> Column:
    required = F.array(*[F.lit(h) for h, _ in headers])
    return F.size(F.array_except(required, F.coalesce(header, F.array().cast("array<string>"))))


def classify_layouts(headers: DataFrame) -> DataFrame:
    """Timesheet if every timesheet header is present, else call statistics if
    every call header is, else rejected; ``missing`` counts the closest
    layout's absent headers for a rejected sheet."""
    ts = _missing(TIMESHEET_LAYOUT, F.col("header"))
    cs = _missing(CALL_STATS_LAYOUT, F.col("header"))
    with_miss = headers.withColumn("_ts", ts).withColumn("_cs", cs)
    layout = (F.when(F.col("_ts") == 0, F.lit("timesheet"))
              .when(F.col("_cs") == 0, F.lit("call_stats")).otherwise(F.lit("rejected")))
    return (with_miss.withColumn("layout", layout)
            .withColumn("missing", F.when(F.col("layout") == "rejected",
                                          F.least("_ts", "_cs")).otherwise(F.lit(0)).cast("int"))
            .drop("_ts", "_cs"))


def sheet_headers(spark: SparkSession, root: str) -> DataFrame:
    return sheet_headers_from(read_grid(spark, root))


def sheet_layouts(spark: SparkSession, root: str) -> DataFrame:
    return classify_layouts(sheet_headers_from(read_grid(spark, root))).select(
        "file", "sheet", "layout", "missing")


_ALL_HEADERS = tuple(dict.fromkeys(h for h, _ in CALL_STATS_LAYOUT + TIMESHEET_LAYOUT))
_POSITION = {h: f"_pos{i}" for i, h in enumerate(_ALL_HEADERS)}


def cell(name: str) -> Column:
    """The data cell under header ``name`` (NULL when the header is absent)."""
    return F.get(F.col("cells"), F.col(_POSITION[name]))


def sheet_lines(grid: DataFrame) -> DataFrame:
    """Data lines of every sheet with its layout and the cell position of
    every known header, total and site-less lines removed.  Positions are
    found once per sheet; the per-sheet table is small and joins back by the
    planner's size check."""
    info = classify_layouts(sheet_headers_from(grid)).select(
        "file", "sheet", "header_row", "layout",
        *[(F.array_position(F.col("header"), F.lit(h)) - 1).cast("int").alias(c)
          for h, c in _POSITION.items()])
    lines = grid.join(info, ["file", "sheet"], "inner")
    lines = lines.where((F.col("row_no") != 0) & (F.col("row_no") != F.col("header_row")))
    site = cell(ANCHOR)
    return lines.where(site.isNotNull() & (site != TOTAL_LABEL))


def typed_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Lines of one accepted layout with typed columns and a reject reason.

    NULL-date lines (and, for timesheets, NULL-project lines) drop first.
    A line with a NULL key is a ``null_key`` reject; else an unparsed date
    is a ``bad_date`` reject.
    """
    spec = LAYOUTS[layout]
    kept = lines.where((F.col("layout") == layout) & cell(DATE_HEADER).isNotNull())
    if layout == "timesheet":
        kept = kept.where(cell(PROJECT_HEADER).isNotNull())
    cols = []
    for header, name in spec["headers"]:
        if name == "date":
            cols.append(parse_sheet_date(cell(header)).alias("date"))
        elif name in spec["keys"]:
            cols.append(cell(header).alias(name))
        else:
            cols.append(parse_decimal(cell(header)).alias(name))
    typed = kept.select("file", "sheet", "row_no", *cols)
    null_key = F.lit(False)
    for k in spec["keys"]:
        null_key = null_key | F.col(k).isNull()
    reason = (F.when(null_key, F.lit("null_key"))
              .when(F.col("date").isNull(), F.lit("bad_date")))
    return typed.withColumn("reason", reason)


def batch_scopes(loaded: DataFrame, layout: str) -> DataFrame:
    """Replacement scope of each sheet: date bounds and distinct key values."""
    spec = LAYOUTS[layout]
    return loaded.groupBy("file", "sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        *[F.array_sort(F.collect_set(k)).alias(s) for k, s in zip(spec["keys"], spec["sets"])])


def _covering(rows: DataFrame, scopes: DataFrame, layout: str, later: bool = True) -> tuple:
    """``rows``, the scopes prepared for a join, and the condition that a
    scope covers a row (and was loaded after it, if ``later``)."""
    spec = LAYOUTS[layout]
    # Of equal scopes only the last can matter: it covers the same rows after every one that the others cover.
    last = scopes.groupBy("min_date", "max_date", *spec["sets"]).agg(F.max("loaded").alias("replaced_at"))
    rows, exploded, covered = scope_match(rows, last, spec["keys"], spec["sets"], "date")
    return rows, exploded, covered & (exploded["replaced_at"] > rows["loaded"]) if later else covered


def replay_loads(grid: DataFrame, layout: str, loads: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All lines that sheets of ``layout`` load, those still stored after the
    last load, and every sheet's scope.

    ``loads(load, file)`` orders the files; files load in text order without
    it, and sheets of a file always do.  A file may load several times: its
    last load deletes and appends all that the earlier ones did, so only that
    one counts.  Deleting each sheet's scope and appending its lines in turn
    then leaves the lines that no later scope covers, which one anti-join finds.
    """
    loaded = typed_lines(sheet_lines(grid), layout).where(F.col("reason").isNull()).drop("reason")
    if loads is None:
        loaded = loaded.withColumn("loaded", F.struct("file", "sheet"))
    else:
        last = loads.groupBy("file").agg(F.max("load").alias("load"))
        loaded = loaded.join(last, "file").withColumn("loaded", F.struct("load", "sheet")).drop("load")
    order = loaded.groupBy("file", "sheet").agg(F.max("loaded").alias("loaded"))
    scopes = batch_scopes(loaded, layout).drop("rows").join(order, ["file", "sheet"])
    rows, exploded, covered = _covering(loaded, scopes, layout)
    return loaded, rows.join(exploded, covered, "left_anti"), scopes


def load_layout(grid: DataFrame, layout: str) -> DataFrame:
    """The table that the sheets of ``layout`` leave when they load one after
    the other into an empty table."""
    _, survivors, _ = replay_loads(grid, layout)
    return survivors.select(*[name for _, name in LAYOUTS[layout]["headers"]])


ORIGIN = ("file", "sheet", "row_no")


def store_loads(grid: DataFrame, table_dir: str, layout: str, loads: DataFrame | None = None,
                origin: bool = False, version: int | None = None) -> str:
    """Load the sheets of ``layout`` into the stored table, as one new version.

    Stored rows that a sheet covers are replaced, all others stay.  The table
    is kept in parts by month, and months that no sheet covers are neither
    read nor written again.  With ``origin`` rows keep their file, sheet and line.
    """
    spec = LAYOUTS[layout]
    columns = [*(ORIGIN if origin else ()), *[name for _, name in spec["headers"]]]
    _, table, scopes = replay_loads(grid, layout, loads)
    table = table.select(*columns)
    months = {r.month for r in scope_months(scopes).select(
        F.date_format("scope_month", "yyyy-MM").alias("month")).distinct().collect()}
    stored = read_current(grid.sparkSession, table_dir, before=version, parts=months.__contains__)
    if stored is not None:
        rows, exploded, covered = _covering(stored, scopes, layout, later=False)
        table = rows.join(exploded, covered, "left_anti").select(*columns).unionByName(table)
    return replace_parts(table, table_dir, F.date_format("date", "yyyy-MM"), months.__contains__, version)


def sheet_load_call_stats(spark: SparkSession, root: str) -> DataFrame:
    return load_layout(read_grid(spark, root), "call_stats")


def sheet_load_timesheets(spark: SparkSession, root: str) -> DataFrame:
    return load_layout(read_grid(spark, root), "timesheet")


def sheet_replacement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted sheet: lines it loaded, how many are still in the loaded
    table and how many later deliveries replaced, to audit re-deliveries."""
    grid = read_grid(spark, root)
    parts = []
    for layout in LAYOUTS:
        loaded, survivors, _ = replay_loads(grid, layout)
        counts = (loaded.groupBy("file", "sheet").agg(F.count(F.lit(1)).alias("loaded"))
                  .join(survivors.groupBy("file", "sheet").agg(F.count(F.lit(1)).alias("kept")),
                        ["file", "sheet"], "left"))
        parts.append(counts.select("file", "sheet", F.lit(layout).alias("layout"), "loaded",
                                   F.coalesce(F.col("kept"), F.lit(0)).alias("kept")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("replaced", F.col("loaded") - F.col("kept"))


def _header_of(layout: str, name: str) -> str:
    return next(h for h, n in LAYOUTS[layout]["headers"] if n == name)


def _reason_for(layout: str) -> Column:
    """Reject reason of a line of ``layout``: a NULL key, else a bad date."""
    null_key = F.lit(False)
    for k in LAYOUTS[layout]["keys"]:
        null_key = null_key | cell(_header_of(layout, k)).isNull()
    return (F.when(null_key, F.lit("null_key"))
            .when(parse_sheet_date(cell(DATE_HEADER)).isNull(), F.lit("bad_date")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines of accepted sheets that pass the NULL-date (and, for timesheets,
    NULL-project) filters, with their reject reason, both layouts in one pass."""
    is_ts = F.col("layout") == "timesheet"
    kept = lines.where(F.col("layout").isin(list(LAYOUTS)) & cell(DATE_HEADER).isNotNull()
                       & (~is_ts | cell(PROJECT_HEADER).isNotNull()))
    reason = F.when(is_ts, _reason_for("timesheet")).otherwise(_reason_for("call_stats"))
    return kept.withColumn("reason", reason)


def sheet_rejects_from(grid: DataFrame) -> DataFrame:
    headers = classify_layouts(sheet_headers_from(grid))
    bad_header = headers.where(F.col("layout") == "rejected").select(
        "file", "sheet", F.lit(None).cast("int").alias("row_no"), F.lit("bad_header").alias("reason"))
    bad_lines = (checked_lines(sheet_lines(grid)).where(F.col("reason").isNotNull())
                 .select("file", "sheet", "row_no", "reason"))
    return bad_header.unionByName(bad_lines)


def sheet_rejects(spark: SparkSession, root: str) -> DataFrame:
    return sheet_rejects_from(read_grid(spark, root))


_SET_HEADERS = {"sites": ("Площадка", None), "regions": ("МРФ", "call_stats"),
                "services": ("Служба", "call_stats"),
                "service_groups": ("Служба_групп", "call_stats"),
                "projects": ("Проект", "timesheet"),
                "categories": ("Категория персонала", "timesheet")}


def sheet_batch_scope(spark: SparkSession, root: str) -> DataFrame:
    """Scope of every accepted sheet; a sheet with no loadable line has
    ``rows`` 0 and NULL bounds and arrays.  Both layouts in one pass."""
    grid = read_grid(spark, root)
    accepted = classify_layouts(sheet_headers_from(grid)).where(F.col("layout") != "rejected")
    loaded = (checked_lines(sheet_lines(grid)).where(F.col("reason").isNull())
              .select("file", "sheet", parse_sheet_date(cell(DATE_HEADER)).alias("date"),
                      *[cell(h).alias(name) for name, (h, _) in _SET_HEADERS.items()]))
    scopes = loaded.groupBy("file", "sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        *[F.array_sort(F.collect_set(name)).alias(name) for name in _SET_HEADERS])
    out = accepted.select("file", "sheet", "layout").join(scopes, ["file", "sheet"], "left")
    def scoped(name, only):
        present = F.col("rows").isNotNull()
        if only is not None:
            present = present & (F.col("layout") == only)
        return F.when(present, F.col(name)).alias(name)

    sets = [scoped(name, only) for name, (_, only) in _SET_HEADERS.items()]
    return out.select("file", "sheet", "layout",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      "min_date", "max_date", *sets)


def site_daily_service(spark: SparkSession, root: str) -> DataFrame:
    rows = sheet_load_call_stats(spark, root)
    sums = rows.groupBy("region", "site", F.to_date("date").alias("date")).agg(
        F.sum("queued").alias("queued"), F.sum("handled").alias("handled"),
        F.sum("handled_in_target").alias("handled_in_target"))
    return sums.withColumn("service_level", safe_ratio(F.col("handled_in_target"), F.col("queued")))


def site_daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    rows = sheet_load_timesheets(spark, root)
    sums = rows.groupBy("site", F.to_date("date").alias("date")).agg(
        F.sum("logged_in").alias("logged_in"),
        F.sum(sum_when_all(F.col("talk"), F.col("hold"), F.col("wrap_up"))).alias("handling"))
    return sums.withColumn("occupancy", ratio_or_null(F.col("handling"), F.col("logged_in")))


def publish_sheet_load(spark: SparkSession, root: str, table_dir: str, layout: str,
                       rejects_dir: str | None = None, strict: bool = False) -> str:
    """Load every sheet of ``layout`` into the stored table and publish it as
    a new version (readers never see half a table).  Stored rows that the new
    sheets cover are replaced, all others stay; rejects go to their own table.
    Reloading the same files publishes the same rows.  With ``strict`` a
    load with any rejected sheet or line raises instead of publishing."""
    grid = read_grid(spark, root)
    if strict and sheet_rejects_from(grid).limit(1).count() > 0:
        raise ValueError("sheet load has rejected sheets or lines; see sheet_rejects")
    path = store_loads(grid, table_dir, layout)
    if rejects_dir:
        publish_version(sheet_rejects_from(grid), rejects_dir)
    return path


# Reference SQL (DuckDB).  Header and layout tests use the same lists.

def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_TS_LIST = _sql_list([h for h, _ in TIMESHEET_LAYOUT])
_CS_LIST = _sql_list([h for h, _ in CALL_STATS_LAYOUT])

_HEADERS_SQL = """
  WITH g AS (SELECT * FROM sheet_cells WHERE sheet IN ('источник', 'ФВР_new')),
  h AS (SELECT file, sheet, max(CASE WHEN row_no = 0 THEN cells END) AS l0,
          max(CASE WHEN row_no = 2 THEN cells END) AS l2 FROM g GROUP BY ALL)
  SELECT file, sheet, CASE WHEN COALESCE(list_contains(l0, 'Площадка'), FALSE) THEN 0 ELSE 2 END AS header_row,
    CASE WHEN COALESCE(list_contains(l0, 'Площадка'), FALSE) THEN l0 ELSE l2 END AS header FROM h"""

SHEET_HEADERS_SQL = _HEADERS_SQL

_LAYOUTS_SQL = f"""
  WITH hh AS ({_HEADERS_SQL}),
  m AS (SELECT *, len(list_filter({_TS_LIST}, lambda x: NOT COALESCE(list_contains(header, x), FALSE))) AS mts,
          len(list_filter({_CS_LIST}, lambda x: NOT COALESCE(list_contains(header, x), FALSE))) AS mcs FROM hh)
  SELECT *, CASE WHEN mts = 0 THEN 'timesheet' WHEN mcs = 0 THEN 'call_stats' ELSE 'rejected' END AS layout
  FROM m"""

SHEET_LAYOUTS_SQL = f"""
SELECT file, sheet, layout, CAST(CASE WHEN layout = 'rejected' THEN least(mts, mcs) ELSE 0 END AS INTEGER) AS missing
FROM ({_LAYOUTS_SQL})
"""


def _cell_sql(header: str) -> str:
    h = header.replace("'", "''")
    return f"g.cells[list_position(l.header, '{h}')]"


def _date_sql(expr: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_matches({expr}, '^[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}$') "
            f"THEN try_strptime({expr}, '%d.%m.%Y') END)")


def _typed_sql(layout: str) -> str:
    spec = LAYOUTS[layout]
    cols = []
    for header, name in spec["headers"]:
        c = _cell_sql(header)
        if name == "date":
            cols.append(f"{_date_sql(c)} AS date")
        elif name in spec["keys"]:
            cols.append(f"{c} AS {name}")
        else:
            cols.append(f"CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST({c} AS DOUBLE) END AS \"{name}\"")
    extra = f" AND {_cell_sql('Проект')} IS NOT NULL" if layout == "timesheet" else ""
    null_key = " OR ".join(f"{k} IS NULL" for k in spec["keys"])
    return f"""
  WITH l AS ({_LAYOUTS_SQL}),
  t AS (SELECT g.file, g.sheet, g.row_no, {", ".join(cols)}
        FROM sheet_cells g JOIN l USING (file, sheet)
        WHERE l.layout = '{layout}' AND g.row_no <> 0 AND g.row_no <> l.header_row
          AND {_cell_sql('Площадка')} IS NOT NULL AND {_cell_sql('Площадка')} <> 'ИТОГО:'
          AND {_cell_sql('Дата')} IS NOT NULL{extra})
  SELECT *, CASE WHEN {null_key} THEN 'null_key' WHEN date IS NULL THEN 'bad_date' END AS reason FROM t"""


def _load_sql(layout: str) -> str:
    spec = LAYOUTS[layout]
    names = [f'"{n}"' for _, n in spec["headers"]]
    sets = ", ".join(f"list_sort(list_distinct(list({k}))) AS {s}" for k, s in zip(spec["keys"], spec["sets"]))
    covered = " AND ".join(f"list_contains(s.{s}, x.{k})" for k, s in zip(spec["keys"], spec["sets"]))
    return f"""
WITH x AS (SELECT * FROM ({_typed_sql(layout)}) WHERE reason IS NULL),
s AS (SELECT file, sheet, min(date) AS min_date, max(date) AS max_date, {sets} FROM x GROUP BY ALL)
SELECT {", ".join("x." + n for n in names)} FROM x
WHERE NOT EXISTS (SELECT 1 FROM s WHERE (s.file > x.file OR (s.file = x.file AND s.sheet > x.sheet))
  AND x.date BETWEEN s.min_date AND s.max_date AND {covered})
"""


def _audit_sql(layout: str) -> str:
    spec = LAYOUTS[layout]
    sets = ", ".join(f"list_sort(list_distinct(list({k}))) AS {s}" for k, s in zip(spec["keys"], spec["sets"]))
    covered = " AND ".join(f"list_contains(s.{s}, x.{k})" for k, s in zip(spec["keys"], spec["sets"]))
    return f"""
  SELECT file, sheet, '{layout}' AS layout, COUNT(*) AS loaded,
    COUNT(*) FILTER (WHERE NOT covered) AS kept, COUNT(*) FILTER (WHERE covered) AS replaced
  FROM (WITH x AS (SELECT * FROM ({_typed_sql(layout)}) WHERE reason IS NULL),
        s AS (SELECT file, sheet, min(date) AS min_date, max(date) AS max_date, {sets}
              FROM x GROUP BY ALL)
        SELECT x.file, x.sheet, EXISTS (SELECT 1 FROM s
          WHERE (s.file > x.file OR (s.file = x.file AND s.sheet > x.sheet))
            AND x.date BETWEEN s.min_date AND s.max_date AND {covered}) AS covered
        FROM x) q
  GROUP BY ALL"""


SHEET_LOAD_CALL_STATS_SQL = _load_sql("call_stats")
SHEET_LOAD_TIMESHEETS_SQL = _load_sql("timesheet")

SHEET_REPLACEMENT_AUDIT_SQL = _audit_sql("call_stats") + "\nUNION ALL\n" + _audit_sql("timesheet")

SHEET_REJECTS_SQL = f"""
SELECT file, sheet, CAST(NULL AS INTEGER) AS row_no, 'bad_header' AS reason
FROM ({_LAYOUTS_SQL}) WHERE layout = 'rejected'
UNION ALL SELECT file, sheet, row_no, reason FROM ({_typed_sql('call_stats')}) WHERE reason IS NOT NULL
UNION ALL SELECT file, sheet, row_no, reason FROM ({_typed_sql('timesheet')}) WHERE reason IS NOT NULL
"""

SHEET_BATCH_SCOPE_SQL = f"""
WITH c AS (SELECT file, sheet, COUNT(*) AS rows, min(date) AS min_date, max(date) AS max_date,
      list_sort(list_distinct(list(site))) AS sites, list_sort(list_distinct(list(region))) AS regions,
      list_sort(list_distinct(list(service))) AS services,
      list_sort(list_distinct(list(service_group))) AS service_groups,
      CAST(NULL AS VARCHAR[]) AS projects, CAST(NULL AS VARCHAR[]) AS categories
    FROM ({_typed_sql('call_stats')}) WHERE reason IS NULL GROUP BY ALL),
t AS (SELECT file, sheet, COUNT(*) AS rows, min(date) AS min_date, max(date) AS max_date,
      list_sort(list_distinct(list(site))) AS sites, CAST(NULL AS VARCHAR[]) AS regions,
      CAST(NULL AS VARCHAR[]) AS services, CAST(NULL AS VARCHAR[]) AS service_groups,
      list_sort(list_distinct(list(project))) AS projects,
      list_sort(list_distinct(list(staff_category))) AS categories
    FROM ({_typed_sql('timesheet')}) WHERE reason IS NULL GROUP BY ALL),
a AS (SELECT file, sheet, layout FROM ({_LAYOUTS_SQL}) WHERE layout <> 'rejected')
SELECT a.file, a.sheet, a.layout, COALESCE(u.rows, 0) AS rows, u.min_date, u.max_date,
  u.sites, u.regions, u.services, u.service_groups, u.projects, u.categories
FROM a LEFT JOIN (SELECT * FROM c UNION ALL SELECT * FROM t) u USING (file, sheet)
"""

SITE_DAILY_SERVICE_SQL = f"""
SELECT region, site, CAST(date AS DATE) AS date, SUM(queued) AS queued, SUM(handled) AS handled,
  SUM(handled_in_target) AS handled_in_target,
  COALESCE(SUM(handled_in_target) / NULLIF(SUM(queued), 0), 0) AS service_level
FROM ({SHEET_LOAD_CALL_STATS_SQL}) GROUP BY ALL
"""

SITE_DAILY_OCCUPANCY_SQL = f"""
SELECT site, CAST(date AS DATE) AS date, SUM(logged_in) AS logged_in,
  SUM(talk + hold + wrap_up) AS handling,
  SUM(talk + hold + wrap_up) / NULLIF(SUM(logged_in), 0) AS occupancy
FROM ({SHEET_LOAD_TIMESHEETS_SQL}) GROUP BY ALL
"""
