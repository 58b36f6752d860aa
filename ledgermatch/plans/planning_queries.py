"""Capacity planning, renamed servers and misfiled sheets, over the exported row tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.text import strip
from ledgermatch.operators import sizing as S
from ledgermatch.plans import inventory as I
from ledgermatch.plans.inventory_queries import CONFORM_SHEET_ROWS_SQL, DEDUP_PASSPORT_SQL, DEDUP_SIZING_SQL, RECONCILE_INVENTORIES_SQL, key_sql, strip_sql
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

CAPACITIES = ("cpu", "ram", "system_disk", "app_disk")
KEY = ["scope", "server_key"]


def capacities(sizing: Column) -> Column:
    """The four numbers of a text such as ``4 / 16GB / 50 / 100``, or null if it isn't one."""
    parts = F.transform(F.split(sizing, "/"), lambda p, i: F.when(i == 0, strip(p)).otherwise(strip(F.regexp_replace(strip(p), "(?i)GB$", ""))))
    readable = (F.size(parts) == len(CAPACITIES)) & F.forall(parts, lambda p: F.regexp_like(p, F.lit(r"\A[0-9]{1,9}\z")))
    return F.when(readable, F.transform(parts, lambda p: p.try_cast("bigint")))


def capacity_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processors, memory and disk of each system's current servers, as either side states them."""
    passport = I.passport_winners(read_table(spark, data_dir, "passport_rows")).select("scope", F.lit("passport").alias("side"), "sizing")
    sheet = I.sizing_winners(read_table(spark, data_dir, "sheet_rows")).select("scope", F.lit("sizing").alias("side"), "sizing")
    stated = passport.unionByName(sheet).select("scope", "side", capacities(F.col("sizing")).alias("stated"))
    totals = [F.coalesce(F.sum(F.get("stated", i)), F.lit(0)).alias(c) for i, c in enumerate(CAPACITIES)]
    return stated.groupBy("scope", "side").agg(F.count("*").alias("servers"), F.count_if(F.col("stated").isNull()).alias("unreadable"), *totals)


def probable_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers missing on either side that share an address or a host name with just one of the other side."""
    report = I.reconcile_inventories(read_table(spark, data_dir, "passport_rows"), read_table(spark, data_dir, "sheet_rows"))
    in_passport = F.col("status") == "missing_in_sizing"
    ip = strip(F.when(in_passport, F.col("passport_ip")).otherwise(F.col("sheet_ip")))
    clues = F.explode(F.array(F.struct(F.lit("ip").alias("clue"), ip.alias("value")), F.struct(F.lit("host").alias("clue"), F.substring_index("server_key", ".", 1).alias("value"))))
    found = report.where(F.col("status") != "matched").select(*KEY, in_passport.alias("in_passport"), clues.alias("c")).select(*KEY, "in_passport", "c.*")
    # Counting decides which values are a clue, so a placeholder address never pairs anything.
    sides = [F.count_if("in_passport").alias("p"), F.count_if(~F.col("in_passport")).alias("s")]
    keys = [F.max(F.when(F.col("in_passport"), F.col("server_key"))).alias("passport_key"), F.max(F.when(~F.col("in_passport"), F.col("server_key"))).alias("sheet_key")]
    pairs = found.where("value <> ''").groupBy("scope", "clue", "value").agg(*sides, *keys).where("p = 1 and s = 1")
    return pairs.groupBy("scope", "passport_key", "sheet_key").agg(F.bool_or(F.col("clue") == "ip").alias("by_ip"), F.bool_or(F.col("clue") == "host").alias("by_host"))


def pair_sheets_with_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sizing sheet the system whose passports name most of its servers, to catch misfiled sheets.

    Servers that the same systems know are counted together, so that a name which many
    systems use isn't paired with each of them for every sheet it is in.
    """
    known = I.passport_key_rows(read_table(spark, data_dir, "passport_rows")).distinct()
    systems = F.struct(F.count("*"), F.bit_xor(F.xxhash64("scope")), F.bit_xor(F.xxhash64(F.lit("system"), "scope")))
    alike = materialize(known.groupBy("server_key").agg(systems.alias("systems")), "servers_by_systems")
    holders = known.join(alike, "server_key").select("systems", F.col("scope").alias("holder")).distinct()

    sheet = ["scope", "doc_idx"]
    listed = S.sheet_keys(S.conform_sheet_rows(read_table(spark, data_dir, "sheet_rows"))).select(*sheet, "server_key").distinct()
    counted = materialize(listed.join(alike, "server_key", "left").groupBy(*sheet, "systems").agg(F.count("*").alias("n")), "sheet_servers")
    shared = counted.join(holders, "systems").groupBy(*sheet, "holder").agg(F.sum("n").alias("shared"))
    own = F.col("holder") == F.col("scope")
    best = F.min(F.struct((-F.col("shared")).alias("less"), (~own).alias("other"), "holder")).alias("best")
    found = shared.groupBy(*sheet).agg(F.sum(F.when(own, F.col("shared"))).alias("own_shared"), best)
    return counted.groupBy(*sheet).agg(F.sum("n").alias("servers")).join(found, sheet, "left").select(
        *sheet, "servers", F.coalesce("own_shared", F.lit(0)).cast("bigint").alias("own_shared"),
        F.col("best.holder").alias("best_scope"), F.coalesce(-F.col("best.less"), F.lit(0)).cast("bigint").alias("best_shared"))


CAPACITY_BY_SCOPE_SQL = f"""
WITH stated AS (
  SELECT scope, 'passport' AS side, sizing FROM ({DEDUP_PASSPORT_SQL}) p
  UNION ALL SELECT scope, 'sizing', sizing FROM ({DEDUP_SIZING_SQL}) s),
parts AS (SELECT scope, side, list_transform(string_split(sizing, '/'), lambda x: {strip_sql('x')}) AS p FROM stated),
readable AS (
  SELECT scope, side, len(p) = 4 AND regexp_full_match(p[1], '[0-9]{{1,9}}')
    AND len(list_filter(p[2:4], lambda x: regexp_full_match(x, '[0-9]{{1,9}}\\s*([Gg][Bb])?'))) = 3 AS ok,
    list_transform(p, lambda x: TRY_CAST(regexp_extract(x, '^[0-9]+') AS BIGINT)) AS n FROM parts)
SELECT scope, side, count(*)::BIGINT AS servers, count(*) FILTER (WHERE ok IS NOT TRUE)::BIGINT AS unreadable,
  coalesce(sum(n[1]) FILTER (WHERE ok), 0)::BIGINT AS cpu, coalesce(sum(n[2]) FILTER (WHERE ok), 0)::BIGINT AS ram,
  coalesce(sum(n[3]) FILTER (WHERE ok), 0)::BIGINT AS system_disk, coalesce(sum(n[4]) FILTER (WHERE ok), 0)::BIGINT AS app_disk
FROM readable GROUP BY scope, side
"""

PROBABLE_RENAMES_SQL = f"""
WITH r AS (SELECT * FROM ({RECONCILE_INVENTORIES_SQL}) t),
p AS (SELECT scope, server_key, {strip_sql('passport_ip')} AS ip, split_part(server_key, '.', 1) AS host FROM r WHERE status = 'missing_in_sizing'),
s AS (SELECT scope, server_key, {strip_sql('sheet_ip')} AS ip, split_part(server_key, '.', 1) AS host FROM r WHERE status = 'missing_in_passport'),
pc AS (SELECT *, count(*) OVER (PARTITION BY scope, ip) AS n_ip, count(*) OVER (PARTITION BY scope, host) AS n_host FROM p),
sc AS (SELECT *, count(*) OVER (PARTITION BY scope, ip) AS n_ip, count(*) OVER (PARTITION BY scope, host) AS n_host FROM s)
SELECT pc.scope, pc.server_key AS passport_key, sc.server_key AS sheet_key,
  pc.ip = sc.ip AND pc.ip <> '' AND pc.n_ip = 1 AND sc.n_ip = 1 AS by_ip,
  pc.host = sc.host AND pc.host <> '' AND pc.n_host = 1 AND sc.n_host = 1 AS by_host
FROM pc JOIN sc ON pc.scope = sc.scope AND (pc.ip = sc.ip OR pc.host = sc.host)
WHERE by_ip OR by_host
"""

PAIR_SHEETS_WITH_PASSPORTS_SQL = f"""
WITH k AS (SELECT DISTINCT scope, doc_idx, {key_sql('server_name')} AS server_key FROM ({CONFORM_SHEET_ROWS_SQL}) c WHERE {key_sql('server_name')} <> ''),
p AS (SELECT scope AS holder, server_key FROM ({DEDUP_PASSPORT_SQL}) d),
shared AS (SELECT scope, doc_idx, holder, count(*) AS n FROM k JOIN p USING (server_key) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope, doc_idx ORDER BY n DESC, holder <> scope, holder) AS place FROM shared),
sheets AS (SELECT scope, doc_idx, count(*) AS servers FROM k GROUP BY ALL)
SELECT s.scope, s.doc_idx, s.servers::BIGINT AS servers,
  coalesce((SELECT n FROM shared o WHERE o.scope = s.scope AND o.doc_idx = s.doc_idx AND o.holder = s.scope), 0)::BIGINT AS own_shared,
  r.holder AS best_scope, coalesce(r.n, 0)::BIGINT AS best_shared
FROM sheets s LEFT JOIN ranked r ON r.scope = s.scope AND r.doc_idx = s.doc_idx AND r.place = 1
"""
