"""The customer dimension: current records, version history, conflicts and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.keys import email_key, name_key, phone_key
from landfall.operators.components import connected_components
from landfall.operators.joins import skew_safe_join
from landfall.operators.newrows import rows_not_in
from landfall.operators.rows import ROW, pack, row_fields
from landfall.operators.sequences import ordered_sequence
from landfall.sources.scratch import materialize
from landfall.plans.staging import CUSTOMER_COLUMNS, CUSTOMER_HISTORY, CUSTOMER_LANDING, as_date, on_day
from landfall.sources.tables import Lake

ATTRIBUTES = [c for c in CUSTOMER_COLUMNS if c != "id"]


def latest_records(lake: Lake) -> DataFrame:
    """One row per delivered customer id: its latest delivered record, with ``as_of``.

    Latest means the newest drop_date, then the greatest file_path, then the
    highest record_no.  A max over a struct led by those three columns is an
    ordinary aggregate with map-side partial aggregation, so an id with very
    many records does not load one task.
    """
    records = lake.landing(CUSTOMER_LANDING).filter(F.col("id").isNotNull())
    order = F.struct("drop_date", "file_path", "record_no", *ATTRIBUTES)
    latest = records.groupBy("id").agg(F.max(order).alias("_latest"))
    return latest.select("id", *[F.col(f"_latest.{c}").alias(c) for c in ATTRIBUTES],
                         F.col("_latest.drop_date").alias("as_of"))


def current_customers(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """The current customer dimension; on a writable lake it replaces ``current_customers``."""
    lake = Lake(spark, root, warehouse)
    current = latest_records(lake)
    if lake.writable:
        lake.overwrite("current_customers", current)
        return lake.table("current_customers")
    return current


RECORD_ORDER = ["drop_date", "file_path", "record_no"]
VERSION_COLUMNS = CUSTOMER_COLUMNS + ["valid_from", "valid_to", "version_no"]
VERSIONS = "customer_versions"
VERSION_DAYS = "customer_version_days"
#: Partitions of the stored version table, by the hash of the customer id.
VERSION_BUCKETS = 64


def version_timeline(records: DataFrame, order=RECORD_ORDER) -> DataFrame:
    """Dated versions of each id from its records in delivery order.

    A version starts at an id's first record and wherever the seven columns
    differ from the previous record's (NULL equal to NULL); ``valid_to`` is the
    next version's start.  Ordering within an id goes through
    :func:`ordered_sequence`, so an id with a very large number of records is
    split over several tasks; the next version is found by an equi-join on
    (id, version number), whose keys are unique.
    """
    order = list(order)
    packed = pack(records.filter(F.col("id").isNotNull()), CUSTOMER_COLUMNS, keep=["id", *order])
    seq = ordered_sequence(packed, "id", order, ROW, previous="_prev", position="_pos")
    starts = seq.filter(F.col("_prev").isNull() | ~F.col(ROW).eqNullSafe(F.col("_prev"))).drop("_prev", "_pos")
    # Version starts are far fewer than records; fixing them once keeps the second
    # ordering from recomputing the first.
    starts = materialize(starts)
    numbered = ordered_sequence(starts, "id", order, "drop_date", previous="_p", position="version_no")
    following = numbered.select("id", (F.col("version_no") - 1).alias("version_no"),
                                F.col("drop_date").alias("valid_to"))
    versions = numbered.join(following, ["id", "version_no"], "left")
    return versions.select(*row_fields(records.schema, CUSTOMER_COLUMNS),
                           F.col("drop_date").alias("valid_from"), "valid_to",
                           F.col("version_no").cast("int").alias("version_no"))


def merge_versions(current: DataFrame, records: DataFrame, applied: DataFrame) -> DataFrame:
    """The versioned customer table after applying delivered ``records`` to it.

    ``applied`` has the records of every delivery applied so far, these ones
    included.  The timeline of each id that receives a record is rebuilt from
    all of its applied records, so deliveries may come in any order and more
    than once; the versions of other ids are kept as they are.
    """
    touched = materialize(records.filter(F.col("id").isNotNull()).select("id").distinct())
    rebuilt = version_timeline(applied.join(touched, "id", "left_semi"))
    return current.join(touched, "id", "left_anti").select(*VERSION_COLUMNS).unionByName(rebuilt)


def store_versions(lake: Lake, versions: DataFrame, day_records: DataFrame) -> None:
    """Store the version table, rewriting only buckets that change, then list the days of ``day_records`` as applied."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(VERSION_BUCKETS)).cast("int").alias("bucket")
    lake.partitioning.setdefault(VERSIONS, ["bucket"])
    lake.update(VERSIONS, versions.select(*VERSION_COLUMNS, bucket))
    days = day_records.select("drop_date").distinct()
    new_days = materialize(days.join(lake.table(VERSION_DAYS, like=days), "drop_date", "left_anti"))
    if not new_days.isEmpty():
        lake.append(VERSION_DAYS, new_days)


def customer_versions_merge(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Merge one day's customer records (default: the newest day) into the version table; returns the changed versions.

    A changed version is one that the table did not have before in all its columns:
    a new one, or one that now ends.  Only the timelines of customers with a record
    that day are built again, from all days applied, so the days may come in any
    order.  Read-only, the table before holds all other days.  On a writable lake it
    is the stored ``customer_versions``; merging a day again changes nothing.
    """
    lake = Lake(spark, root, warehouse)
    landed = lake.landing(CUSTOMER_LANDING)
    day = as_date(run_date) if run_date is not None else landed.agg(F.max("drop_date")).first()[0]
    records = on_day(landed, day)
    touched = materialize(records.where("id IS NOT NULL").select("id").distinct())
    others = landed.where(F.col("drop_date") != F.lit(day))
    if lake.writable:
        days = records.select("drop_date").distinct()
        others = others.join(F.broadcast(lake.table(VERSION_DAYS, like=days)), "drop_date", "left_semi")
    before = others.join(touched, "id", "left_semi")
    after = materialize(version_timeline(before.unionByName(records)))
    stored = lake.table(VERSIONS, like=after).select(*VERSION_COLUMNS) if lake.writable else None
    earlier = version_timeline(before) if stored is None else stored.join(touched, "id", "left_semi")
    changed = rows_not_in(after, earlier)
    if stored is not None:
        store_versions(lake, stored.join(touched, "id", "left_anti").unionByName(after), records)
    return changed


def customer_versions_timeline(spark, root: str, warehouse: str | None = None,
                               run_date=None) -> DataFrame:
    """Version history of each customer from the drops (valid_from, valid_to, version_no).

    Read-only, the whole history is built from every delivered record.  On a
    writable lake the delivered records (those of ``run_date`` when given) are
    merged into the ``customer_versions`` table with :func:`merge_versions`; a
    first run builds the table.  ``customer_version_days`` lists the days
    applied.  A day is listed after the table holds it, so a run that stopped in
    between is repaired by running it again.  Only buckets that change are
    rewritten, and none is ever partial.
    """
    lake = Lake(spark, root, warehouse)
    landed = lake.landing(CUSTOMER_LANDING)
    if not lake.writable:
        return version_timeline(landed)
    records = landed if run_date is None else on_day(landed, run_date)
    days = records.select("drop_date").distinct()
    listed = lake.table(VERSION_DAYS, like=days)
    applied = landed.join(F.broadcast(listed.union(days).distinct()), "drop_date", "left_semi")
    empty = version_timeline(landed.limit(0))
    store_versions(lake, merge_versions(lake.table(VERSIONS, like=empty), records, applied), records)
    return lake.table(VERSIONS).select(*VERSION_COLUMNS)


def customer_version_conflicts(spark, root: str) -> DataFrame:
    """Customer ids stored in at least two distinct versions, with the columns that differ."""
    lake = Lake(spark, root)
    history = lake.table(CUSTOMER_HISTORY).filter(F.col("id").isNotNull())
    per_row = pack(history, CUSTOMER_COLUMNS, keep=["id"]).groupBy("id", ROW).agg(
        F.count(F.lit(1)).alias("n"))
    # A column differs among an id's rows when two non-NULL values differ (min < max) or
    # when it is NULL in some rows and not in others; min, max and counts all aggregate
    # partially, so a customer with very many rows is cheap.
    def differs(c: str):
        value = F.col(f"{ROW}.{c}")
        mixed_null = (F.count(value) > 0) & (F.count(value) < F.count(F.lit(1)))
        return ((F.min(value) != F.max(value)) | mixed_null).alias(f"_d_{c}")

    grouped = per_row.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.sum("n").cast("long").alias("n_rows"),
        *[differs(c) for c in ATTRIBUTES],
    ).filter(F.col("n_versions") >= 2)
    names = sorted(ATTRIBUTES)
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in names]), lambda x: x.isNotNull())
    return grouped.select("id", "n_versions", "n_rows", changed.alias("changed"))


def customer_identity_clusters(spark, root: str) -> DataFrame:
    """Customer ids linked by a shared normalised email or phone, grouped transitively.

    ``cluster_id`` is the smallest id of the cluster, ``cluster_size`` its ids.
    Ids without links are clusters of one.
    """
    lake = Lake(spark, root)
    cols = ["id", "email", "phone"]
    rows = lake.table(CUSTOMER_HISTORY).select(*cols).unionByName(
        lake.landing(CUSTOMER_LANDING).select(*cols)).filter(F.col("id").isNotNull())
    keys = rows.select("id", F.concat(F.lit("e:"), email_key("email")).alias("key")).unionByName(
        rows.select("id", F.concat(F.lit("p:"), phone_key("phone")).alias("key")))
    memberships = keys.filter(F.col("key").isNotNull()).distinct()
    nodes = rows.select("id").distinct()
    labels = connected_components(nodes, memberships, node="id", group="key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    # One cluster may hold a large share of all ids; the salted join spreads it.
    sized = skew_safe_join(labels, sizes, "component", "inner")
    return sized.select("id", F.col("component").alias("cluster_id"), "cluster_size")


def near_duplicate_customers(spark, root: str) -> DataFrame:
    """Pairs of different ids whose names and cities match ignoring case, spacing and accents.

    Rows are grouped by (name key, city key); pairs are formed only inside a
    group among its distinct ids, so the work is the number of real matches,
    not all pairs of customers.
    """
    lake = Lake(spark, root)
    cols = ["id", "customername", "city"]
    rows = lake.table(CUSTOMER_HISTORY).select(*cols).unionByName(
        lake.landing(CUSTOMER_LANDING).select(*cols))
    rows = rows.filter(F.col("id").isNotNull() & F.col("customername").isNotNull()
                       & F.col("city").isNotNull()).distinct()
    # Keys are computed once per distinct (id, name, city); the accent step runs in Python.
    keyed = rows.select("id", name_key("customername").alias("name_key"),
                        name_key("city").alias("city_key")).distinct()
    a = keyed.alias("a")
    b = keyed.alias("b")
    pairs = a.join(b, (F.col("a.name_key") == F.col("b.name_key"))
                   & (F.col("a.city_key") == F.col("b.city_key"))
                   & (F.col("a.id") < F.col("b.id")), "inner")
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                        F.col("a.name_key").alias("name_key"), F.col("a.city_key").alias("city_key"))


# Reference SQL (DuckDB) for the customer jobs.
CURRENT_CUSTOMERS_SQL = """
SELECT id, customername, gender, age, email, phone, city, drop_date AS as_of
FROM customer_landing WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_date DESC, file_path DESC, record_no DESC) = 1"""

CUSTOMER_VERSIONS_TIMELINE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         (customername IS DISTINCT FROM lag(customername) OVER w) OR (gender IS DISTINCT FROM lag(gender) OVER w)
         OR (age IS DISTINCT FROM lag(age) OVER w) OR (email IS DISTINCT FROM lag(email) OVER w)
         OR (phone IS DISTINCT FROM lag(phone) OVER w) OR (city IS DISTINCT FROM lag(city) OVER w) AS changed
  FROM customer_landing WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY drop_date, file_path, record_no)),
s AS (SELECT * FROM r WHERE rn = 1 OR changed)
SELECT id, customername, gender, age, email, phone, city, drop_date AS valid_from,
       lead(drop_date) OVER v AS valid_to, CAST(row_number() OVER v AS INTEGER) AS version_no
FROM s WINDOW v AS (PARTITION BY id ORDER BY drop_date, file_path, record_no)"""

CUSTOMER_VERSIONS_MERGE_SQL = f"""
{CUSTOMER_VERSIONS_TIMELINE_SQL}
EXCEPT ({CUSTOMER_VERSIONS_TIMELINE_SQL.replace("id IS NOT NULL", "id IS NOT NULL AND drop_date < (SELECT max(drop_date) FROM customer_landing)")})"""

CUSTOMER_VERSION_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT id, customername, gender, age, email, phone, city FROM customer_history
           WHERE id IS NOT NULL),
n AS (SELECT id, count(*) AS n_rows FROM customer_history WHERE id IS NOT NULL GROUP BY id),
v AS (SELECT id, count(*) AS n_versions,
        count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) > 1 AS d_age,
        count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 AS d_city,
        count(DISTINCT customername) + max(CASE WHEN customername IS NULL THEN 1 ELSE 0 END) > 1 AS d_customername,
        count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) > 1 AS d_email,
        count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) > 1 AS d_gender,
        count(DISTINCT phone) + max(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) > 1 AS d_phone
      FROM d GROUP BY id HAVING count(*) >= 2)
SELECT v.id, v.n_versions, n.n_rows,
       list_filter([CASE WHEN d_age THEN 'age' END, CASE WHEN d_city THEN 'city' END,
                    CASE WHEN d_customername THEN 'customername' END, CASE WHEN d_email THEN 'email' END,
                    CASE WHEN d_gender THEN 'gender' END, CASE WHEN d_phone THEN 'phone' END],
                   lambda x: x IS NOT NULL) AS changed
FROM v JOIN n USING (id)"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE rows AS (
  SELECT id, email, phone FROM customer_history WHERE id IS NOT NULL
  UNION ALL SELECT id, email, phone FROM customer_landing WHERE id IS NOT NULL),
keys AS (
  SELECT DISTINCT id, 'e:' || lower(trim(email)) AS k FROM rows WHERE strpos(lower(trim(email)), '@') > 0
  UNION SELECT DISTINCT id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM rows
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (
  SELECT DISTINCT id, id FROM rows
  UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
lab AS (SELECT src AS id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab"""

NEAR_DUPLICATE_CUSTOMERS_SQL = r"""
WITH rows AS (
  SELECT id, customername, city FROM customer_history
  UNION ALL SELECT id, customername, city FROM customer_landing),
k AS (SELECT DISTINCT id, trim(regexp_replace(lower(strip_accents(customername)), '\s+', ' ', 'g')) AS name_key,
             trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g')) AS city_key
      FROM rows WHERE id IS NOT NULL AND customername IS NOT NULL AND city IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, a.name_key, a.city_key
FROM k a JOIN k b ON a.name_key = b.name_key AND a.city_key = b.city_key AND a.id < b.id"""
