"""Workbook jobs: ingest to a month-partitioned readings table, catalogue, unit mix, conflicts
and an incremental, restartable loader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.functions.text import norm_code
from tablekit.functions.time import month_label
from tablekit.operators.joins import filter_by_keys
from tablekit.operators.positions import with_positions
from tablekit.operators.sets import membership
from tablekit.plans.common import USABLE_MESSAGES_SQL, messages
from tablekit.plans.exports import EXPORT_ROWS_SQL, exports
from tablekit.session import new_work_dir
from tablekit.sources.tables import read_or_empty, read_table, write_table
from tablekit.sources.workbooks import (
    READING_COLUMNS, header_cells, header_rows, quarantined_rows, unreadable_files, workbook_readings,
)


def cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_cells", ["file_id", "sheet", "row_num", "col_num", "cell_type", "raw"])


def files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_files", ["file_id", "uploaded_at", "date_system"])


def readings(spark: SparkSession, base: str) -> DataFrame:
    return workbook_readings(cells(spark, base), files(spark, base))


def workbook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed meter-reading rows of every workbook sheet, with file, sheet and row lineage."""
    return readings(spark, base)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_label(F.col("read_at")))


def write_readings(spark: SparkSession, base: str, path: str) -> None:
    """Write the readings table partitioned by month of read_at (rows without a time go to the
    default partition)."""
    write_table(with_month(readings(spark, base)), path, partition_by=["month"])


def run_workbook_ingest(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the readings table partitioned by month of read_at, the quarantine of incomplete
    rows and the list of unreadable files under ``out``; return their locations."""
    c, f = cells(spark, base), files(spark, base)
    paths = {"readings": os.path.join(out, "readings"), "quarantine": os.path.join(out, "quarantine"),
             "unreadable": os.path.join(out, "unreadable")}
    write_table(with_month(workbook_readings(c, f)), paths["readings"], partition_by=["month"])
    write_table(quarantined_rows(c, f), paths["quarantine"])
    write_table(unreadable_files(c, f), paths["unreadable"])
    return paths


def readings_month_scan(spark: SparkSession, base: str, month: str = "2023-05") -> DataFrame:
    """One month read back from the month-partitioned readings table (partition pruning)."""
    path = os.path.join(new_work_dir(spark, "workbook-readings"), "readings")
    write_readings(spark, base, path)
    table = spark.read.parquet(path)
    return table.where(F.col("month") == month).select(*READING_COLUMNS)


def workbook_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every file and sheet with cell count, header row, header text and an odd-header flag."""
    c = cells(spark, base).join(files(spark, base).select("file_id"), "file_id", "left_semi")
    sizes = c.groupBy("file_id", "sheet").agg(F.count(F.lit(1)).alias("n_cells"))
    headers = header_rows(c)
    texts = header_cells(c, headers).groupBy("file_id", "sheet", "header_row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("col_num", "key"))), lambda s: s["key"]), "|")
        .alias("header"))
    sheets = sizes.join(texts, ["file_id", "sheet"], "left")
    common = texts.groupBy("header").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.min_by("header", F.struct(-F.col("_n"), F.col("header"))).alias("_common"))
    f = files(spark, base).select("file_id")
    out = f.join(sheets, "file_id", "left").crossJoin(common)
    return out.select("file_id", "sheet", F.coalesce("n_cells", F.lit(0)).alias("n_cells"), "header_row", "header",
                      F.coalesce(F.col("header").isNotNull() & (F.col("header") != F.col("_common")), F.lit(False))
                      .alias("odd_header"),
                      F.col("sheet").isNotNull().alias("readable"))


def workbook_unit_mix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each raw unit spelling per file, from the unit columns below the header."""
    c = cells(spark, base)
    headers = header_rows(c)
    unit_cols = header_cells(c, headers).where(F.col("key").startswith("unit")).select("file_id", "sheet", "col_num", "header_row")
    units = c.join(unit_cols, ["file_id", "sheet", "col_num"]).where(F.col("row_num") > F.col("header_row"))
    return units.groupBy("file_id", F.col("raw").alias("raw_unit")).agg(F.count(F.lit(1)).alias("n_cells")) \
        .select("file_id", "raw_unit", F.lower(F.trim("raw_unit")).alias("unit_norm"), "n_cells")


def workbook_reading_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Readings reported more than once for the same site, meter and time, and how they differ."""
    r = readings(spark, base).where(F.col("site_code").isNotNull() & F.col("meter").isNotNull()
                                    & F.col("read_at").isNotNull())
    g = r.groupBy("site_code", "meter", "read_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("reading_kwh").alias("n_values"),
        F.min("reading_kwh").alias("min_kwh"), F.max("reading_kwh").alias("max_kwh"),
        F.count_distinct("file_id").alias("n_files"))
    return g.where(F.col("n_rows") > 1).withColumn("conflict", F.col("n_values") > 1)


def site_code_set_compare(spark: SparkSession, base: str) -> DataFrame:
    """Site codes seen in workbooks, in device messages, or both."""
    wb = readings(spark, base).select(norm_code(F.col("site_code")).alias("site_code"))
    dv = messages(spark, base).select("site_code")
    return membership(wb, dv, "site_code", "both", "workbook_only", "device_only")


def orphan_site_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes used by readings of each source that the site master does not know."""
    known = read_table(spark, base, "sites", ["site_code"]).select(norm_code(F.col("site_code")).alias("site_code"))
    srcs = [("workbook", readings(spark, base)), ("export", exports(spark, base)), ("device", messages(spark, base))]
    used = None
    for name, df in srcs:
        part = df.select(F.lit(name).alias("source"), norm_code(F.col("site_code")).alias("site_code"))
        used = part if used is None else used.unionByName(part)
    used = used.where(F.col("site_code").isNotNull() & (F.col("site_code") != ""))
    counts = used.groupBy("source", "site_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return filter_by_keys(counts, known, ["site_code"], negate=True).select("source", "site_code", "n_rows")


def meter_reading_gaps_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Which sources report each meter on each day, and the only source of meters that have just one."""
    sources = {"workbook": readings(spark, base).select("site_code", "meter", F.col("read_at").alias("at"), F.col("reading_kwh").alias("kwh")),
               "export": exports(spark, base).select("site_code", "meter", F.col("period_start").alias("at"), "kwh"),
               "device": messages(spark, base).select("site_code", "meter", F.col("ts").alias("at"), "kwh")}
    seen = None
    for name, df in sources.items():
        complete = df.where("site_code != '' and meter != '' and at is not null and kwh is not null")
        part = complete.select("site_code", "meter", F.to_date("at").alias("day"), *[F.lit(name == s).alias(f"in_{s}") for s in sources])
        seen = part if seen is None else seen.unionAll(part)
    days = seen.groupBy("site_code", "meter", "day").agg(*[F.bool_or(f"in_{s}").alias(f"in_{s}") for s in sources])
    meter = Window.partitionBy("site_code", "meter")  # at most one row per day
    names = F.array_compact(F.array(*[F.when(F.bool_or(f"in_{s}").over(meter), F.lit(s)) for s in sources]))
    return days.withColumn("_names", names).withColumn("sole_source", F.when(F.size("_names") == 1, F.get("_names", F.lit(0)))).drop("_names")


def workbook_current_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every workbook reading with its standing among those for the same site, meter and time.

    The latest upload is ``current``; others are a ``repeat`` of its value or ``superseded`` by it.
    Rows without a site, meter, time or value are ``incomplete``.
    """
    key, place = ["site_code", "meter", "read_at"], ["file_id", "sheet", "row_num"]
    rows = readings(spark, base).select(*place, *key, "reading_kwh").join(files(spark, base).select("file_id", "uploaded_at"), "file_id", "left")
    complete = F.coalesce(F.expr("site_code != '' and meter != '' and read_at is not null and reading_kwh is not null"), F.lit(False))
    latest = rows.where(complete).groupBy(*key).agg(F.max(F.struct("uploaded_at", *place, "reading_kwh")).alias("_latest"))
    status = F.when(~complete, "incomplete") \
        .when(F.struct(*place) == F.struct(*[F.col(f"_latest.{c}") for c in place]), "current") \
        .when(F.abs(F.col("reading_kwh") - F.col("_latest.reading_kwh")) <= 0.0005, "repeat").otherwise("superseded")
    return rows.join(latest, key, "left").select(*place, *key, "reading_kwh", status.alias("status"))


class IncrementalWorkbookLoader:
    """Loads workbook files batch by batch into a month-partitioned readings table.

    Commit protocol (append-only, so a stop at any point is safe):

    1. a batch's rows are written to a new folder ``batches/batch=<id>/month=<yyyy-MM>``;
    2. only then is (file_id, batch) appended to the ``loaded`` manifest.

    The readings table is the union of batch folders restricted, per file, to the latest batch
    recorded in the manifest.  Rows of a batch whose manifest entry was never written are
    invisible, so a restart simply loads those files again; loading a file again replaces its
    earlier rows.  Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.batches = os.path.join(root, "batches")
        self.manifest = os.path.join(root, "loaded")

    def loaded(self) -> DataFrame:
        return read_or_empty(self.spark, self.manifest, "file_id bigint, batch long")

    def _next_batch(self) -> int:
        row = self.loaded().agg(F.max("batch")).first()
        return int(row[0]) + 1 if row and row[0] is not None else 0

    def pending(self, files_df: DataFrame) -> DataFrame:
        return files_df.join(self.loaded().select("file_id").distinct(), "file_id", "left_anti")

    def load_batch(self, cells_df: DataFrame, files_df: DataFrame, batch_files: DataFrame, commit: bool = True) -> int:
        """Decode and write the files of ``batch_files`` (file_id); ``commit=False`` stops before the manifest entry.

        Ids mostly grow with time, so their range, which reaches the parquet scan, spares reading other files."""
        batch = self._next_batch()
        ids = batch_files.select("file_id")
        first, last = ids.agg(F.min("file_id"), F.max("file_id")).first()

        def chosen(df: DataFrame) -> DataFrame:
            return filter_by_keys(df.where(F.col("file_id").between(first, last)), ids, ["file_id"])

        rows = with_month(workbook_readings(chosen(cells_df), chosen(files_df)))
        write_table(rows, os.path.join(self.batches, f"batch={batch}"), mode="overwrite", partition_by=["month"])
        if commit:
            write_table(ids.withColumn("batch", F.lit(batch).cast("long")), self.manifest, mode="append")
        return batch

    def run(self, cells_df: DataFrame, files_df: DataFrame, batch_files: int | None = None, n_batches: int = 3,
            reload: bool = False) -> None:
        """Load every pending file (all files with ``reload``) in uploaded_at order, in batches of
        ``batch_files`` files (default: the pending files split into ``n_batches``)."""
        todo = files_df if reload else self.pending(files_df)
        ordered = with_positions(todo.select("file_id", "uploaded_at"), [], ["uploaded_at", "file_id"])
        n = ordered.count()
        batch_files = batch_files or max(1, -(-n // n_batches))
        for i in range(0, n, batch_files):
            self.load_batch(cells_df, files_df, ordered.where(F.col("_pos").between(i, i + batch_files - 1)))

    def table(self) -> DataFrame:
        latest = self.loaded().groupBy("file_id").agg(F.max("batch").alias("batch"))
        if latest.isEmpty():
            return self.spark.createDataFrame([], workbook_readings_schema(self.spark))
        data = self.spark.read.parquet(self.batches)
        return data.join(latest, ["file_id", "batch"], "left_semi").select(*READING_COLUMNS)


def workbook_readings_schema(spark: SparkSession):
    return "file_id bigint, sheet string, row_num int, site_code string, meter string, read_at timestamp_ntz, " \
           "reading_kwh double, note string"


def workbook_incremental_load(spark: SparkSession, base: str, batch_files: int | None = None) -> DataFrame:
    """Readings table after loading all uploaded files in batches into a fresh table folder."""
    loader = IncrementalWorkbookLoader(spark, new_work_dir(spark, "workbook-load"))
    loader.run(cells(spark, base), files(spark, base), batch_files=batch_files)
    return loader.table()


# Workbook readings in DuckDB SQL, an independent statement of the header and cell rules.
WORKBOOK_READINGS_SQL = r"""
WITH c AS (SELECT *, lower(trim(raw)) AS k FROM sheet_cells),
h AS (SELECT file_id, sheet, min(row_num) AS header_row FROM c WHERE col_num = 1 AND starts_with(k, 'site') GROUP BY 1, 2),
hc AS (SELECT c.file_id, c.sheet, c.col_num,
              CASE WHEN starts_with(k, 'site') THEN 'site' WHEN starts_with(k, 'meter') THEN 'meter'
                   WHEN starts_with(k, 'reading') THEN 'reading' WHEN starts_with(k, 'unit') THEN 'unit'
                   WHEN k IN ('read at', 'timestamp', 'date/time') THEN 'read_at' WHEN k = 'value' THEN 'reading'
                   WHEN k IN ('note', 'comment', 'remarks') THEN 'note' END AS role
       FROM c JOIN h ON c.file_id = h.file_id AND c.sheet = h.sheet AND c.row_num = h.header_row),
r AS (SELECT file_id, sheet, role, min(col_num) AS col_num FROM hc WHERE role IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT c.file_id, c.sheet, c.row_num,
             max(raw) FILTER (WHERE role = 'site') AS site, max(raw) FILTER (WHERE role = 'meter') AS meter,
             max(raw) FILTER (WHERE role = 'read_at') AS t_raw, max(cell_type) FILTER (WHERE role = 'read_at') AS t_type,
             max(raw) FILTER (WHERE role = 'reading') AS r_raw, max(cell_type) FILTER (WHERE role = 'reading') AS r_type,
             max(raw) FILTER (WHERE role = 'unit') AS unit, max(raw) FILTER (WHERE role = 'note') AS note
      FROM c JOIN h USING (file_id, sheet) JOIN r USING (file_id, sheet, col_num)
      WHERE c.row_num > h.header_row GROUP BY 1, 2, 3),
v AS (SELECT d.*, f.date_system,
             CASE WHEN r_type = 'n' THEN TRY_CAST(r_raw AS DOUBLE)
                  WHEN r_type IN ('s', 'str') AND regexp_full_match(replace(trim(r_raw), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN CAST(replace(trim(r_raw), ',', '.') AS DOUBLE) END AS val
      FROM d LEFT JOIN sheet_files f USING (file_id) WHERE trim(site) <> '')
SELECT file_id, sheet, row_num, upper(trim(site)) AS site_code, upper(trim(meter)) AS meter,
       CASE WHEN t_type = 'n' THEN (CASE WHEN date_system = 1904 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END)
                                   + to_seconds(CAST(round(CAST(t_raw AS DOUBLE) * 86400) AS BIGINT))
            WHEN t_type <> 'e' AND regexp_full_match(trim(t_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(t_raw), '%Y-%m-%d %H:%M') END AS read_at,
       CASE WHEN unit IS NULL THEN val WHEN lower(trim(unit)) = 'kwh' THEN val WHEN lower(trim(unit)) = 'wh' THEN val / 1000.0
            WHEN lower(trim(unit)) = 'mwh' THEN val * 1000.0 END AS reading_kwh,
       note
FROM v"""

WORKBOOK_INGEST_SQL = WORKBOOK_READINGS_SQL
WORKBOOK_INCREMENTAL_LOAD_SQL = WORKBOOK_READINGS_SQL

READINGS_MONTH_SCAN_SQL = f"""SELECT * FROM ({WORKBOOK_READINGS_SQL}) WHERE strftime(read_at, '%Y-%m') = '2023-05'"""

WORKBOOK_CATALOG_SQL = """
WITH c AS (SELECT *, lower(trim(raw)) AS k FROM sheet_cells WHERE file_id IN (SELECT file_id FROM sheet_files)),
s AS (SELECT file_id, sheet, count(*) AS n_cells FROM c GROUP BY 1, 2),
h AS (SELECT file_id, sheet, min(row_num) AS header_row FROM c WHERE col_num = 1 AND starts_with(k, 'site') GROUP BY 1, 2),
t AS (SELECT h.file_id, h.sheet, h.header_row, string_agg(c.k, '|' ORDER BY c.col_num) AS header
      FROM h JOIN c ON c.file_id = h.file_id AND c.sheet = h.sheet AND c.row_num = h.header_row GROUP BY 1, 2, 3),
m AS (SELECT header FROM t GROUP BY header ORDER BY count(*) DESC, header LIMIT 1)
SELECT f.file_id, s.sheet, coalesce(s.n_cells, 0) AS n_cells, t.header_row, t.header,
       coalesce(t.header IS NOT NULL AND t.header <> (SELECT header FROM m), false) AS odd_header,
       s.sheet IS NOT NULL AS readable
FROM sheet_files f LEFT JOIN s ON f.file_id = s.file_id LEFT JOIN t ON s.file_id = t.file_id AND s.sheet = t.sheet"""

WORKBOOK_UNIT_MIX_SQL = """
WITH c AS (SELECT *, lower(trim(raw)) AS k FROM sheet_cells),
h AS (SELECT file_id, sheet, min(row_num) AS header_row FROM c WHERE col_num = 1 AND starts_with(k, 'site') GROUP BY 1, 2),
u AS (SELECT c.file_id, c.sheet, c.col_num, h.header_row FROM c JOIN h ON c.file_id = h.file_id AND c.sheet = h.sheet
      AND c.row_num = h.header_row WHERE starts_with(c.k, 'unit'))
SELECT c.file_id, c.raw AS raw_unit, lower(trim(c.raw)) AS unit_norm, count(*) AS n_cells
FROM c JOIN u ON c.file_id = u.file_id AND c.sheet = u.sheet AND c.col_num = u.col_num AND c.row_num > u.header_row
GROUP BY 1, 2"""

WORKBOOK_READING_CONFLICTS_SQL = f"""WITH r AS ({WORKBOOK_READINGS_SQL})
SELECT site_code, meter, read_at, count(*) AS n_rows, count(DISTINCT reading_kwh) AS n_values,
       min(reading_kwh) AS min_kwh, max(reading_kwh) AS max_kwh, count(DISTINCT file_id) AS n_files,
       count(DISTINCT reading_kwh) > 1 AS conflict
FROM r WHERE site_code IS NOT NULL AND meter IS NOT NULL AND read_at IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

SITE_CODE_SET_COMPARE_SQL = f"""WITH r AS ({WORKBOOK_READINGS_SQL}), m AS ({USABLE_MESSAGES_SQL}),
w AS (SELECT DISTINCT upper(trim(site_code)) AS site_code FROM r WHERE site_code IS NOT NULL),
d AS (SELECT DISTINCT site_code FROM m WHERE site_code IS NOT NULL)
SELECT coalesce(w.site_code, d.site_code) AS site_code,
       CASE WHEN w.site_code IS NOT NULL AND d.site_code IS NOT NULL THEN 'both'
            WHEN w.site_code IS NOT NULL THEN 'workbook_only' ELSE 'device_only' END AS membership
FROM w FULL JOIN d ON w.site_code = d.site_code"""

ORPHAN_SITE_CODES_SQL = f"""WITH r AS ({WORKBOOK_READINGS_SQL}), e AS ({EXPORT_ROWS_SQL}), m AS ({USABLE_MESSAGES_SQL}),
u AS (SELECT 'workbook' AS source, upper(trim(site_code)) AS site_code FROM r
      UNION ALL SELECT 'export', upper(trim(site_code)) FROM e
      UNION ALL SELECT 'device', upper(trim(site_code)) FROM m)
SELECT source, site_code, count(*) AS n_rows FROM u
WHERE site_code IS NOT NULL AND site_code <> '' AND site_code NOT IN (SELECT upper(trim(site_code)) FROM sites)
GROUP BY 1, 2"""

METER_READING_GAPS_BY_SOURCE_SQL = f"""WITH u AS (
  SELECT 'workbook' AS source, site_code, meter, read_at AS taken, reading_kwh AS kwh FROM ({WORKBOOK_READINGS_SQL})
  UNION ALL SELECT 'export', site_code, meter, period_start, kwh FROM ({EXPORT_ROWS_SQL})
  UNION ALL SELECT 'device', site_code, meter, ts, kwh FROM ({USABLE_MESSAGES_SQL})),
c AS (SELECT * FROM u WHERE site_code <> '' AND meter <> '' AND taken IS NOT NULL AND kwh IS NOT NULL),
s AS (SELECT site_code, meter, CASE WHEN count(DISTINCT source) = 1 THEN min(source) END AS sole_source FROM c GROUP BY 1, 2)
SELECT site_code, meter, CAST(taken AS DATE) AS day, bool_or(source = 'workbook') AS in_workbook, bool_or(source = 'export') AS in_export,
       bool_or(source = 'device') AS in_device, any_value(sole_source) AS sole_source
FROM c JOIN s USING (site_code, meter) GROUP BY 1, 2, 3"""

WORKBOOK_CURRENT_READINGS_SQL = f"""WITH r AS (
  SELECT r.*, uploaded_at, coalesce(site_code <> '' AND meter <> '' AND read_at IS NOT NULL AND reading_kwh IS NOT NULL, false) AS complete
  FROM ({WORKBOOK_READINGS_SQL}) r JOIN sheet_files USING (file_id)),
o AS (SELECT *, row_number() OVER w AS nth, first_value(reading_kwh) OVER w AS latest FROM r
      WINDOW w AS (PARTITION BY complete, site_code, meter, read_at ORDER BY uploaded_at DESC, file_id DESC, sheet DESC, row_num DESC))
SELECT file_id, sheet, row_num, site_code, meter, read_at, reading_kwh,
       CASE WHEN NOT complete THEN 'incomplete' WHEN nth = 1 THEN 'current'
            WHEN abs(reading_kwh - latest) <= 0.0005 THEN 'repeat' ELSE 'superseded' END AS status
FROM o"""
