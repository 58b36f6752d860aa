"""Data-quality audits over the two inventories and their source documents.

All are aggregations with map-side partial combine; distinct counts over a hot key are
taken in two levels, so no key's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.text import is_blank, normalize_key, strip
from ledgermatch.operators.ranking import max_before


def _repeated_servers(places: DataFrame, positions: DataFrame, value: str, n_values: str) -> DataFrame:
    """Keys of ``places`` with several occurrences, and how many different values their positions have.

    Each distinct count is an aggregation of its own: several in one make a copy of every
    position for each of them, which a task then has to hold.
    """
    key = ["scope", "server_key"]
    values = positions.select(*key, value).distinct().groupBy(*key).agg(F.count(value).alias(n_values))
    both = places.unionByName(values, allowMissingColumns=True)
    counts = [c for c in both.columns if c not in key]
    return both.groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts]).where(F.col("occurrences") > 1)


def duplicate_passport_servers(vms: DataFrame) -> DataFrame:
    """Keys named at more than one passport position of a scope."""
    k = vms.withColumn("server_key", normalize_key("server_name")).where(F.col("server_key") != "")
    pos = k.groupBy("scope", "server_key", "doc_idx", "section_idx", "row_idx").agg(F.max(strip("ip")).alias("ip"))
    sections = pos.groupBy("scope", "server_key", "doc_idx", "section_idx").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("doc_idx").isNotNull() & F.col("section_idx").isNotNull()
    docs = sections.groupBy("scope", "server_key", "doc_idx").agg(F.sum("n").alias("n"), F.count_if(known).alias("n_sections"))
    places = docs.groupBy("scope", "server_key").agg(
        F.sum("n").alias("occurrences"), F.count("doc_idx").alias("n_docs"), F.sum("n_sections").alias("n_sections"))
    return _repeated_servers(places, pos, "ip", "distinct_ips")


def duplicate_sizing_servers(conformed: DataFrame) -> DataFrame:
    """Keys listed at more than one sheet position of a scope."""
    k = conformed.withColumn("server_key", normalize_key("server_name")).where(F.col("server_key") != "")
    pos = k.groupBy("scope", "server_key", "doc_idx", "row_idx").agg(F.max(strip("sizing")).alias("sizing"))
    docs = pos.groupBy("scope", "server_key", "doc_idx").agg(F.count(F.lit(1)).alias("n"))
    places = docs.groupBy("scope", "server_key").agg(F.sum("n").alias("occurrences"), F.count("doc_idx").alias("n_docs"))
    return _repeated_servers(places, pos, "sizing", "distinct_sizings")


def repeated_export_rows(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Positions exported more than once, with their row ids in ascending order."""
    p = passport_rows.select(F.lit("passport").alias("kind"), "scope", "doc_idx", F.col("section_idx").alias("_sec"),
                             "row_idx", "row_id")
    s = sheet_rows.select(F.lit("sheet").alias("kind"), "scope", "doc_idx", F.lit(-1).alias("_sec"), "row_idx", "row_id")
    keys = ["kind", "scope", "doc_idx", "_sec", "row_idx"]
    both = p.unionByName(s)
    # Count first (partial aggregation), then gather ids only for positions that repeat.
    repeated = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return (
        both.join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("row_id")).alias("row_ids"))
        .select("kind", "scope", "doc_idx",
                F.when(F.col("kind") == "passport", F.col("_sec")).cast("int").alias("section_idx"),
                "row_idx", "copies", "row_ids")
    )


def ip_conflicts(passport_winners: DataFrame) -> DataFrame:
    """IP addresses held by two or more current passport servers of a scope."""
    w = passport_winners.select("scope", "server_key", strip("ip").alias("ip_key")).where(F.col("ip_key") != "")
    return (
        w.groupBy("scope", "ip_key")
        .agg(F.array_sort(F.collect_set("server_key")).alias("server_keys"))
        .withColumn("n_servers", F.size("server_keys").cast("bigint"))
        .where(F.col("n_servers") >= 2)
        .select("scope", "ip_key", "n_servers", "server_keys")
    )


def servers_in_many_scopes(passport_winners: DataFrame) -> DataFrame:
    """Server keys present in the passports of more than one scope."""
    return (
        passport_winners.groupBy("server_key")
        .agg(F.array_sort(F.collect_set("scope")).alias("scopes"))
        .withColumn("n_scopes", F.size("scopes").cast("bigint"))
        .where(F.col("n_scopes") >= 2)
        .select("server_key", "n_scopes", "scopes")
    )


def blank_field_audit(passport_winners: DataFrame, sizing_winners: DataFrame) -> DataFrame:
    """Per scope and side: current records and how many lack an IP or a sizing value."""
    sides = passport_winners.select("scope", F.lit("passport").alias("side"), "ip", "sizing").unionByName(
        sizing_winners.select("scope", F.lit("sizing").alias("side"), "ip", "sizing"))
    return sides.groupBy("scope", "side").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_blank("ip")).cast("bigint").alias("blank_ip"),
        F.count_if(is_blank("sizing")).cast("bigint").alias("blank_sizing"),
    )


def sizing_value_distribution(passport_winners: DataFrame, sizing_winners: DataFrame) -> DataFrame:
    sides = passport_winners.select(F.lit("passport").alias("side"), strip("sizing").alias("sizing_value")).unionByName(
        sizing_winners.select(F.lit("sizing").alias("side"), strip("sizing").alias("sizing_value")))
    return sides.groupBy("side", "sizing_value").agg(F.count(F.lit(1)).alias("servers"))


def left_out_scopes(pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Scopes whose servers would wrongly be reported missing, with the reason.

    A failed page may have named any server, so one is enough; a failed workbook only
    matters if its scope has workbooks and none of them could be loaded. Both inputs have
    a row per document with ``scope`` and ``error``.
    """
    counts = F.count("*").alias("documents"), F.count("error").alias("failed")
    failed_page = pages.groupBy("scope").agg(*counts).where("failed > 0").withColumn("reason", F.lit("failed_page"))
    no_workbook = workbooks.groupBy("scope").agg(*counts).where("failed = documents").withColumn("reason", F.lit("no_loadable_workbook"))
    return failed_page.unionByName(no_workbook).select("scope", "reason", "documents", "failed")


def server_name_variants(passport_names: DataFrame, sheet_names: DataFrame) -> DataFrame:
    """Distinct raw spellings per (scope, server_key) on each side."""
    p = passport_names.select("scope", "server_name", F.lit("p").alias("side"))
    s = sheet_names.select("scope", "server_name", F.lit("s").alias("side"))
    distinct = (
        p.unionByName(s)
        .withColumn("server_key", normalize_key("server_name")).where(F.col("server_key") != "")
        .dropDuplicates(["scope", "server_key", "side", "server_name"])
    )
    empty = F.array().cast("array<string>")
    return (
        distinct.groupBy("scope", "server_key")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("side") == "p", F.col("server_name")))).alias("passport_names"),
            F.array_sort(F.collect_list(F.when(F.col("side") == "s", F.col("server_name")))).alias("sheet_names"),
        )
        .select(
            "scope", "server_key",
            F.coalesce("passport_names", empty).alias("passport_names"),
            F.coalesce("sheet_names", empty).alias("sheet_names"),
            F.size(F.array_union("passport_names", "sheet_names")).cast("int").alias("n_variants"),
        )
    )


def passport_structure_summary(passport_rows: DataFrame, groups: DataFrame, vms: DataFrame) -> DataFrame:
    """Per passport document: sections, untitled sections, groups, named VMs and nameless rows."""
    doc = ["scope", "doc_idx"]
    sections = (
        passport_rows.groupBy(*doc, "section_idx").agg(F.max("section").alias("section"),
                                                         F.count_if(F.col("server_name") == "").alias("nameless"))
        .groupBy(*doc)
        .agg(F.count(F.lit(1)).alias("sections"), F.count_if(F.col("section") == "").cast("bigint").alias("untitled"),
             F.sum("nameless").cast("bigint").alias("nameless_rows"))
    )
    g = groups.groupBy(*doc).agg(F.count(F.lit(1)).alias("groups"))
    v = vms.groupBy(*doc).agg(F.count(F.lit(1)).alias("named_vms"))
    return (
        sections.join(g, doc, "left").join(v, doc, "left")
        .select(*doc, "sections", "untitled", F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
                F.coalesce("named_vms", F.lit(0)).cast("bigint").alias("named_vms"), "nameless_rows")
    )


def version_diff(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Keys added or removed between consecutive documents of a scope.

    ``keys`` holds distinct (scope, doc_idx, server_key); ``docs`` every (scope, doc_idx)
    that counts as a version, with or without keys. Each version's predecessor is the
    greatest earlier doc_idx of the scope (``max_before``, blocked so that a scope with
    very many versions still spreads over tasks); the key sets are then compared with
    two anti joins on (scope, doc_idx, server_key), which partition by key rather than
    by scope.
    """
    versions = docs.select("scope", "doc_idx").distinct()
    chain = max_before(versions, ["scope"], "doc_idx", "doc_idx", "prev_doc_idx") \
        .where(F.col("prev_doc_idx").isNotNull())
    cur = keys.join(chain, ["scope", "doc_idx"], "inner")
    earlier = keys.select("scope", F.col("doc_idx").alias("prev_doc_idx"), "server_key")
    added = cur.join(earlier, ["scope", "prev_doc_idx", "server_key"], "left_anti") \
        .select("scope", "doc_idx", "server_key", F.lit("added").alias("change"), "prev_doc_idx")
    prior = earlier.join(chain, ["scope", "prev_doc_idx"], "inner")
    removed = prior.join(keys, ["scope", "doc_idx", "server_key"], "left_anti") \
        .select("scope", "doc_idx", "server_key", F.lit("removed").alias("change"), "prev_doc_idx")
    return added.unionByName(removed)


def freshness_gap_by_scope(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    p = passport_rows.groupBy("scope").agg(F.max("exported_at").alias("last_passport_at"))
    s = sheet_rows.groupBy("scope").agg(F.max("exported_at").alias("last_sheet_at"))
    gap = (F.unix_micros("last_passport_at") - F.unix_micros("last_sheet_at")) / F.lit(86_400_000_000.0)
    return p.join(s, "scope", "inner").select("scope", "last_passport_at", "last_sheet_at", gap.cast("double").alias("gap_days"))


def out_of_order_documents(docs: DataFrame) -> DataFrame:
    """Documents older than the newest earlier-ordered document of the same kind and scope.

    ``docs`` has kind, doc_id, scope, doc_idx, ts. The newest earlier timestamp comes
    from ``max_before``, so a scope holding a large share of all documents is not
    ordered in one task.
    """
    lag = (F.unix_micros("_newest") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        max_before(docs, ["kind", "scope"], "doc_idx", "ts", "_newest")
        .where(F.col("ts") < F.col("_newest"))
        .select("kind", "doc_id", "scope", "doc_idx", lag.cast("double").alias("lag_seconds"))
    )


def duplicate_page_bodies(pages: DataFrame) -> DataFrame:
    """Groups of pages with byte-identical HTML.

    Pages are grouped by a 256-bit digest of the body plus its length, so whole pages
    are never shuffled; only ids and digests move.
    """
    digest = F.sha2(F.col("html"), 256)
    return (
        pages.where(F.col("html").isNotNull())
        .select("page_id", "scope", digest.alias("_d"), F.length("html").alias("_n"))
        .groupBy("_d", "_n")
        .agg(F.array_sort(F.collect_list("page_id")).alias("page_ids"),
             F.array_sort(F.collect_set("scope")).alias("scopes"))
        .where(F.size("page_ids") >= 2)
        .select(F.col("page_ids")[0].alias("first_page_id"), F.size("page_ids").cast("bigint").alias("n_pages"),
                "page_ids", "scopes")
    )
