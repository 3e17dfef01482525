"""Site master data jobs: cleaning, parsing, reshaping, sampling and change-feed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.functions.text import collapse_ws, norm_code, split_words, strip_ws
from tablekit.operators.aggregates import missing_report
from tablekit.operators.cleaning import sample_by_key
from tablekit.operators.reshape import bin_table, category_codes, cut, explode_with_position, one_hot
from tablekit.operators.joins import compare_cells
from tablekit.plans.common import canonical_region, tariff_regions
from tablekit.sources.tables import read_table

SITE_COLUMNS = ["site_id", "site_code", "site_name", "region", "station_id", "opened_on", "capacity_kw", "tags", "attrs"]
CHANGED_COLUMNS = ["site_code", "site_name", "region", "capacity_kw"]

# Known site tags and the indicator column each one gets.
KNOWN_TAGS = {"solar": "tag_solar", "ev": "tag_ev", "hvac": "tag_hvac", "cold-store": "tag_cold_store",
              "24h": "tag_24h", "leased": "tag_leased"}

# Capacity bands in kW, right-closed: (0, 50], (50, 100], ..., (1000, 5000].
CAPACITY_EDGES = [0, 50, 100, 250, 500, 1000, 5000]


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites", SITE_COLUMNS)


def clean_tags(col):
    """Tags trimmed and lower-cased, empty ones dropped, distinct and sorted; NULL gives []."""
    cleaned = F.transform(F.coalesce(col, F.array().cast("array<string>")), lambda t: F.lower(strip_ws(t)))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda t: t.isNotNull() & (t != ""))))


def sites_clean(spark: SparkSession, base: str) -> DataFrame:
    """Standardised site master data (idempotent)."""
    s = canonical_region(sites(spark, base), tariff_regions(spark, base))
    cap = F.col("capacity_kw")
    return s.select("site_id", norm_code(F.col("site_code")).alias("site_code"),
                    collapse_ws(F.col("site_name")).alias("site_name"), "region", "station_id", "opened_on",
                    F.when(cap > 0, cap).alias("capacity_kw"), clean_tags(F.col("tags")).alias("tags"), "attrs")


def site_attrs_flatten(spark: SparkSession, base: str) -> DataFrame:
    """JSON attribute text as typed columns, with a flag for text that does not parse as an object."""
    a = F.col("attrs")
    v = F.try_parse_json(a)
    is_obj = v.isNotNull() & F.ltrim(a).startswith("{")

    def typed(path, kinds, target):
        kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
        return F.when(is_obj & kind.rlike(kinds), F.try_variant_get(v, path, target))

    ints = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
    return sites(spark, base).select(
        "site_id", typed("$.floor_m2", ints, "bigint").alias("floor_m2"),
        typed("$.heating", "^STRING$", "string").alias("heating"),
        typed("$.meters", ints, "int").alias("meters"),
        F.when(a.isNotNull(), is_obj).alias("attrs_ok"))


def site_tags_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per tag with its position; sites without tags give one NULL row."""
    return explode_with_position(sites(spark, base), ["site_id"], "tags", "pos", "tag")


def site_tag_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """0/1 indicator columns for the known tags."""
    tags = F.transform(F.col("tags"), lambda t: F.lower(strip_ws(t)))
    return one_hot(sites(spark, base), ["site_id"], tags, KNOWN_TAGS)


def region_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Dense 0-based codes of the normalised regions in code-point order; NULL is -1.

    The category table has one row per distinct region, so its ranking window is small.
    """
    s = sites(spark, base).select("site_id", F.lower(strip_ws(F.col("region"))).alias("region"))
    return category_codes(s, "region", "region_code").select("site_id", "region", "region_code")


def sites_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample of sites that does not depend on partitioning."""
    return sample_by_key(sites(spark, base), "site_id", fraction, seed).select("site_id", "site_code")


def site_name_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Words of each site name: count, first and last word, and a case- and space-insensitive key."""
    s = sites(spark, base).where(F.col("site_name").isNotNull()).select("site_id", split_words(F.col("site_name")).alias("w"))
    return s.select("site_id", F.size("w").alias("n_words"), F.get("w", 0).alias("first_word"),
                    F.get("w", F.size("w") - 1).alias("last_word"),
                    F.array_join(F.transform("w", lambda x: F.lower(x)), " ").alias("name_key"))


def sites_missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Type, present count and missing share of every column of the sites table."""
    return missing_report(sites(spark, base))


def capacity_bins(spark: SparkSession, base: str) -> DataFrame:
    """Sites per fixed capacity band (right-closed), empty bands included."""
    band = cut(F.col("capacity_kw"), CAPACITY_EDGES)
    counts = sites(spark, base).select(band.alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").count()
    return bin_table(spark, CAPACITY_EDGES).join(counts, "bin", "left").select(
        "bin", "lo", "hi", "label", F.coalesce("count", F.lit(0)).cast("long").alias("n_sites"))


def distinct_changes(spark: SparkSession, base: str) -> DataFrame:
    """The change feed with repeated deliveries counted once."""
    return read_table(spark, base, "site_changes").dropDuplicates()


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per site, the change with the latest changed_at (ties to the higher change_id)."""
    return changes.groupBy("site_id").agg(
        F.max_by(F.struct(*changes.columns), F.struct("changed_at", "change_id")).alias("_c")).select("_c.*")


def upsert_sites(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the winning change of each site: I and U set the changed columns, D removes."""
    win = winning_changes(changes).select("site_id", "op", *[F.col(c).alias(f"_new_{c}") for c in CHANGED_COLUMNS])
    j = old.join(win, "site_id", "full")
    changed = F.col("op").isin("I", "U")
    cols = []
    for c in SITE_COLUMNS[1:]:
        cols.append(F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in CHANGED_COLUMNS
                    else F.col(c))
    return j.where(F.col("op").isNull() | changed).select("site_id", *cols)


def sites_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned site history with validity intervals.

    Versions per site are ordered by a window over (site_id): a site's history is one row per
    change plus its initial row, so each group is as large as that site's change count.
    """
    s = sites(spark, base).select("site_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                  F.lit(None).cast("long").alias("_cid"), *CHANGED_COLUMNS,
                                  F.lit(False).alias("is_deleted"), F.lit(0).alias("_rank"))
    ch = distinct_changes(spark, base).select(
        "site_id", F.col("changed_at").alias("valid_from"), F.col("change_id").alias("_cid"),
        *[F.when(F.col("op") != "D", F.col(c)).alias(c) for c in CHANGED_COLUMNS],
        (F.col("op") == "D").alias("is_deleted"), F.lit(1).alias("_rank"))
    both = s.unionByName(ch)
    w = Window.partitionBy("site_id").orderBy("_rank", "valid_from", "_cid")
    v = both.select("*", F.row_number().over(w).cast("int").alias("version"),
                    F.lead("valid_from").over(w).alias("valid_to"),
                    F.lead("_rank").over(w).isNull().alias("is_current"))
    return v.select("site_id", "version", "valid_from", "valid_to", *CHANGED_COLUMNS, "is_deleted", "is_current")


def site_change_diff(spark: SparkSession, base: str) -> DataFrame:
    """One row per cell the change feed alters: site, column, old and new value, status."""
    old = sites(spark, base)
    new = upsert_sites(old, distinct_changes(spark, base))
    return compare_cells(old, new, "site_id", CHANGED_COLUMNS)


def sites_from_database(spark: SparkSession, base: str, url: str | None = None, n: int = 4) -> DataFrame:
    """The site master read back from an operational database in ``n`` parallel key ranges.

    Without a ``url`` the table is first copied into an embedded Derby database private to this
    process (Spark ships the Derby JDBC driver), then read over JDBC in key ranges of site_id.
    """
    from tablekit.sources.tables import read_sql
    from tablekit.sources.database import embedded_copy

    src = sites(spark, base)
    flat = src.withColumn("tags", F.to_json("tags"))
    if url is None:
        url = embedded_copy(spark, flat, "SITES")
    lo, hi = flat.agg(F.min("site_id"), F.max("site_id")).first()
    back = read_sql(spark, url, "SITES", "SITE_ID", (int(lo or 0), int(hi or 0)), n)
    lower = back.select(*[F.col(c).alias(c.lower()) for c in back.columns])
    return lower.select(*[F.from_json("tags", "array<string>").alias("tags") if c == "tags" else F.col(c).cast(src.schema[c].dataType)
                          for c in SITE_COLUMNS])


# Reference statements in DuckDB SQL.
SITES_CLEAN_SQL = r"""
SELECT s.site_id, upper(trim(s.site_code)) AS site_code,
       regexp_replace(trim(s.site_name), '\s+', ' ', 'g') AS site_name, r.region, s.station_id, s.opened_on,
       CASE WHEN s.capacity_kw > 0 THEN s.capacity_kw END AS capacity_kw,
       list_sort(list_distinct(list_filter(list_transform(coalesce(s.tags, []), lambda t: lower(trim(t))), lambda t: t <> ''))) AS tags,
       s.attrs
FROM sites s LEFT JOIN (SELECT DISTINCT region FROM tariffs) r ON lower(trim(s.region)) = lower(r.region)"""

SITE_TAGS_EXPLODE_SQL = """
SELECT site_id, CAST(pos - 1 AS INT) AS pos, tags[pos] AS tag FROM sites, range(1, len(tags) + 1) t(pos) WHERE len(tags) > 0
UNION ALL SELECT site_id, NULL, NULL FROM sites WHERE tags IS NULL OR len(tags) = 0"""

SITE_TAG_ONE_HOT_SQL = """
WITH t AS (SELECT site_id, list_transform(coalesce(tags, []), lambda x: lower(trim(x))) AS tg FROM sites)
SELECT site_id, CAST(list_contains(tg, 'solar') AS INT) AS tag_solar, CAST(list_contains(tg, 'ev') AS INT) AS tag_ev,
       CAST(list_contains(tg, 'hvac') AS INT) AS tag_hvac, CAST(list_contains(tg, 'cold-store') AS INT) AS tag_cold_store,
       CAST(list_contains(tg, '24h') AS INT) AS tag_24h, CAST(list_contains(tg, 'leased') AS INT) AS tag_leased
FROM t"""

REGION_CATEGORY_CODES_SQL = """
WITH s AS (SELECT site_id, lower(trim(region)) AS region FROM sites),
c AS (SELECT region, CAST(row_number() OVER (ORDER BY region) - 1 AS INT) AS code
      FROM (SELECT DISTINCT region FROM s WHERE region IS NOT NULL))
SELECT site_id, region, coalesce(code, -1) AS region_code FROM s LEFT JOIN c USING (region)"""

SITES_SAMPLE_SQL = """
SELECT site_id, site_code FROM sites
WHERE CAST('0x' || substr(md5('42:' || CAST(site_id AS VARCHAR)), 1, 16) AS UBIGINT) < 1844674407370955162"""

SITE_NAME_TOKENS_SQL = r"""
WITH w AS (SELECT site_id, string_split_regex(trim(site_name), '\s+') AS w FROM sites WHERE site_name IS NOT NULL)
SELECT site_id, CAST(len(w) AS INT) AS n_words, w[1] AS first_word, w[len(w)] AS last_word,
       array_to_string(list_transform(w, lambda x: lower(x)), ' ') AS name_key FROM w"""

CAPACITY_BINS_SQL = """
WITH b AS (SELECT * FROM (VALUES (0, 0.0, 50.0, '(0, 50]'), (1, 50.0, 100.0, '(50, 100]'), (2, 100.0, 250.0, '(100, 250]'),
  (3, 250.0, 500.0, '(250, 500]'), (4, 500.0, 1000.0, '(500, 1000]'), (5, 1000.0, 5000.0, '(1000, 5000]')) v(bin, lo, hi, label))
SELECT CAST(bin AS INT) AS bin, lo, hi, label,
       (SELECT count(*) FROM sites WHERE capacity_kw > lo AND capacity_kw <= hi) AS n_sites FROM b"""

_WIN = """w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM (SELECT DISTINCT * FROM site_changes)) WHERE rn = 1)"""

SITES_UPSERT_SQL = f"""WITH {_WIN}
SELECT coalesce(s.site_id, w.site_id) AS site_id,
       CASE WHEN w.op IN ('I', 'U') THEN w.site_code ELSE s.site_code END AS site_code,
       CASE WHEN w.op IN ('I', 'U') THEN w.site_name ELSE s.site_name END AS site_name,
       CASE WHEN w.op IN ('I', 'U') THEN w.region ELSE s.region END AS region,
       s.station_id, s.opened_on,
       CASE WHEN w.op IN ('I', 'U') THEN w.capacity_kw ELSE s.capacity_kw END AS capacity_kw, s.tags, s.attrs
FROM sites s FULL JOIN w ON s.site_id = w.site_id WHERE w.op IS NULL OR w.op <> 'D'"""

SITES_HISTORY_SQL = """WITH v AS (
  SELECT site_id, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS cid, site_code, site_name, region, capacity_kw,
         false AS is_deleted, 0 AS rk FROM sites
  UNION ALL
  SELECT site_id, changed_at, change_id, CASE WHEN op <> 'D' THEN site_code END, CASE WHEN op <> 'D' THEN site_name END,
         CASE WHEN op <> 'D' THEN region END, CASE WHEN op <> 'D' THEN capacity_kw END, op = 'D', 1
  FROM (SELECT DISTINCT * FROM site_changes))
SELECT site_id, CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       site_code, site_name, region, capacity_kw, is_deleted, lead(rk) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY site_id ORDER BY rk, valid_from, cid)"""

SITE_CHANGE_DIFF_SQL = f"""WITH n AS ({SITES_UPSERT_SQL}),
j AS (SELECT coalesce(o.site_id, n.site_id) AS site_id,
             CASE WHEN o.site_id IS NULL THEN 'added' WHEN n.site_id IS NULL THEN 'deleted' ELSE 'changed' END AS status,
             o.site_code AS o1, n.site_code AS n1, o.site_name AS o2, n.site_name AS n2, o.region AS o3, n.region AS n3,
             CAST(o.capacity_kw AS VARCHAR) AS o4, CAST(n.capacity_kw AS VARCHAR) AS n4
      FROM sites o FULL JOIN n ON o.site_id = n.site_id),
c AS (SELECT site_id, status, 'site_code' AS "column", o1 AS old_value, n1 AS new_value FROM j
      UNION ALL SELECT site_id, status, 'site_name', o2, n2 FROM j
      UNION ALL SELECT site_id, status, 'region', o3, n3 FROM j
      UNION ALL SELECT site_id, status, 'capacity_kw', o4, n4 FROM j)
SELECT site_id, "column", old_value, new_value, status FROM c
WHERE status <> 'changed' OR old_value IS DISTINCT FROM new_value"""

SITE_ATTRS_FLATTEN_SQL = """
WITH a AS (SELECT site_id, attrs, json_valid(attrs) AND ltrim(attrs) LIKE '{%' AS ok FROM sites)
SELECT site_id,
       CASE WHEN ok AND json_type(attrs, '$.floor_m2') IN ('UBIGINT', 'BIGINT') THEN CAST(attrs->>'$.floor_m2' AS BIGINT) END AS floor_m2,
       CASE WHEN ok AND json_type(attrs, '$.heating') = 'VARCHAR' THEN attrs->>'$.heating' END AS heating,
       CASE WHEN ok AND json_type(attrs, '$.meters') IN ('UBIGINT', 'BIGINT') THEN CAST(attrs->>'$.meters' AS INT) END AS meters,
       CASE WHEN attrs IS NOT NULL THEN ok END AS attrs_ok
FROM a"""

SITES_MISSING_REPORT_SQL = """
WITH v(position, "column", type, n_present) AS (VALUES
  (1, 'site_id', 'bigint', (SELECT count(site_id) FROM sites)),
  (2, 'site_code', 'string', (SELECT count(site_code) FROM sites)),
  (3, 'site_name', 'string', (SELECT count(site_name) FROM sites)),
  (4, 'region', 'string', (SELECT count(region) FROM sites)),
  (5, 'station_id', 'bigint', (SELECT count(station_id) FROM sites)),
  (6, 'opened_on', 'date', (SELECT count(opened_on) FROM sites)),
  (7, 'capacity_kw', 'double', (SELECT count(capacity_kw) FILTER (WHERE NOT isnan(capacity_kw)) FROM sites)),
  (8, 'tags', 'array<string>', (SELECT count(tags) FROM sites)),
  (9, 'attrs', 'string', (SELECT count(attrs) FROM sites)))
SELECT CAST(position AS INT) AS position, "column", type, CAST(n_present AS BIGINT) AS n_present,
       ((SELECT count(*) FROM sites) - n_present) / (SELECT count(*) FROM sites) AS missing_share FROM v"""
