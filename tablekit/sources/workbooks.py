"""Decoder for workbook cells (one row per non-blank cell of every decoded sheet).

Each data sheet has an optional title, a header row and data rows.  The header row is the
lowest row whose column-1 text starts with 'site'; header texts name the columns.  Rows below
it with a non-blank site cell are data rows.  Cells meet their sheet's layout in blocks of rows and
are pivoted to typed rows there, so even a workbook holding a large share of all cells is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tablekit.functions.numbers import DECIMAL_TEXT
from tablekit.functions.text import casefold, norm_code, strip_ws

READING_COLUMNS = ["file_id", "sheet", "row_num", "site_code", "meter", "read_at", "reading_kwh", "note"]

# Header texts (trimmed, case-folded) naming each column: prefixes and exact words.
ROLE_PREFIXES = {"site_code": ["site"], "meter": ["meter"], "reading": ["reading"], "unit": ["unit"]}
ROLE_WORDS = {"read_at": ["read at", "timestamp", "date/time"], "reading": ["value"],
              "note": ["note", "comment", "remarks"]}

ROLES = [*ROLE_PREFIXES, "read_at", "note"]

ROWS_PER_BLOCK = 10_000  # rows of a sheet that are decoded together

# Day-serial origins of the two workbook date systems.
DATE_ORIGINS = {1900: "1899-12-30 00:00:00", 1904: "1904-01-01 00:00:00"}

# Energy units (trimmed, case-insensitive) and their factor to kWh; no unit means kWh.
UNIT_TO_KWH = {"wh": 0.001, "kwh": 1.0, "mwh": 1000.0}


def header_key(raw: Column) -> Column:
    return casefold(strip_ws(raw))


def header_rows(cells: DataFrame) -> DataFrame:
    """(file_id, sheet, header_row): the lowest row whose column-1 text starts with 'site'."""
    first = cells.where((F.col("col_num") == 1) & header_key(F.col("raw")).startswith("site"))
    return first.groupBy("file_id", "sheet").agg(F.min("row_num").alias("header_row"))


def role_of(key: Column) -> Column:
    role = None
    for name, prefixes in ROLE_PREFIXES.items():
        for p in prefixes:
            cond = key.startswith(p)
            role = F.when(cond, F.lit(name)) if role is None else role.when(cond, F.lit(name))
    for name, words in ROLE_WORDS.items():
        role = role.when(key.isin(words), F.lit(name))
    return role


def header_cells(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Cells of each header row with their header key and column role."""
    h = cells.join(headers.withColumn("row_num", F.col("header_row")), ["file_id", "sheet", "row_num"])
    return h.select("file_id", "sheet", "header_row", "col_num", header_key(F.col("raw")).alias("key"),
                    role_of(header_key(F.col("raw"))).alias("role"))


def _serial_to_ntz(days: Column, date_system: Column) -> Column:
    # Serials beyond the year 9999 of either date system, or before year 1, are no dates.
    seconds = F.round(F.when(days.between(-690_000, 2_957_000), days) * F.lit(86400.0)).cast("long")
    origin = F.when(date_system == 1904, F.lit(DATE_ORIGINS[1904])).otherwise(F.lit(DATE_ORIGINS[1900])) \
        .cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, origin)


def _text_time(text: Column) -> Column:
    rx = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
    t = strip_ws(text)

    def part(i):
        return F.regexp_extract(t, rx, i).cast("int")

    return F.when(t.rlike(rx), F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)))


def _block(row: str) -> Column:
    return F.floor(F.col(row) / ROWS_PER_BLOCK)


def _layouts(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Of each sheet with a header: its header row, last row, date system and the column of each role."""
    headers = header_rows(cells)
    last = cells.groupBy("file_id", "sheet").agg(F.max("row_num").alias("last_row"))
    columns = header_cells(cells, headers).groupBy("file_id", "sheet", "header_row").agg(
        *[F.min(F.when(F.col("role") == r, F.col("col_num"))).alias(f"_{r}_col") for r in ROLES])
    return columns.join(last, ["file_id", "sheet"]).join(files.select("file_id", "date_system"), "file_id", "left")


def decode_workbook_rows(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows of every data row, with a quarantine ``reason`` (NULL when complete)."""
    layouts = _layouts(cells, files).withColumn("_block", F.explode(F.sequence(_block("header_row"), _block("last_row"))))
    # Layouts are few beside the cells, which a hash join need not sort.
    role = F.coalesce(*[F.when(F.col("col_num") == F.col(f"_{r}_col"), r) for r in ROLES])
    tagged = cells.withColumn("_block", _block("row_num")).join(layouts.hint("shuffle_hash"), ["file_id", "sheet", "_block"]) \
        .where(F.col("row_num") > F.col("header_row")) \
        .select("file_id", "sheet", "_block", "row_num", "date_system", role.alias("role"), "cell_type", "raw")

    def pick(role, what):
        return F.max(F.when(F.col("role") == role, F.col(what)))

    # The block is a key here too, so that rows are put together where their cells met the layout.
    rows = tagged.groupBy("file_id", "sheet", "_block", "row_num", "date_system").agg(
        pick("site_code", "raw").alias("_site"), pick("meter", "raw").alias("_meter"),
        pick("read_at", "raw").alias("_t_raw"), pick("read_at", "cell_type").alias("_t_type"),
        pick("reading", "raw").alias("_r_raw"), pick("reading", "cell_type").alias("_r_type"),
        pick("unit", "raw").alias("_unit"), pick("note", "raw").alias("note"))
    rows = rows.where(strip_ws(F.col("_site")) != "")
    read_at = F.when(F.col("_t_type") == "n", _serial_to_ntz(F.col("_t_raw").try_cast("double"), F.col("date_system"))) \
        .when(F.col("_t_type") != "e", _text_time(F.col("_t_raw")))
    text_value = F.regexp_replace(F.trim(F.col("_r_raw")), ",", ".")
    value = F.when(F.col("_r_type") == "n", F.col("_r_raw").try_cast("double")) \
        .when(F.col("_r_type").isin("s", "str") & text_value.rlike(DECIMAL_TEXT), text_value.try_cast("double"))
    unit = F.lower(strip_ws(F.col("_unit")))
    kwh = F.when(F.col("_unit").isNull(), value)
    for name, factor in UNIT_TO_KWH.items():
        kwh = kwh.when(unit == name, value / F.lit(1000.0) if factor < 1 else value * F.lit(factor))
    typed = rows.select("file_id", "sheet", "row_num", norm_code(F.col("_site")).alias("site_code"),
                        norm_code(F.col("_meter")).alias("meter"), read_at.alias("read_at"), kwh.alias("reading_kwh"),
                        "note")
    reason = F.when(F.col("read_at").isNull() & F.col("reading_kwh").isNull(), "missing read_at and reading") \
        .when(F.col("read_at").isNull(), "missing read_at").when(F.col("reading_kwh").isNull(), "missing reading")
    return typed.withColumn("reason", reason)


def workbook_readings(cells: DataFrame, files: DataFrame) -> DataFrame:
    """One typed reading row per data row of every sheet with a header."""
    return decode_workbook_rows(cells, files).select(*READING_COLUMNS)


def quarantined_rows(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Rows with a NULL read_at or reading, with file, sheet, row and reason."""
    return decode_workbook_rows(cells, files).where(F.col("reason").isNotNull()) \
        .select("file_id", "sheet", "row_num", "reason")


def unreadable_files(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Files of the upload list that decoded to no cells."""
    return files.join(cells.select("file_id").distinct(), "file_id", "left_anti")
