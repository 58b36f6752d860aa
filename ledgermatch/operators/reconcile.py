"""Reconciliation: match two keyed inventories and classify every server key.

Both inputs are unique on ``(scope, server_key)`` because they come out of a
last-record-wins aggregation on exactly those columns. The aggregations leave both
sides hash-partitioned on the key, so the full outer join adds no exchange of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.text import comparison_text, squeeze_lower
from ledgermatch.profile import (
    DEFAULT_NULL_TEXT, MATCHED, MISSING_IN_PASSPORT, MISSING_IN_PASSPORT_COLOR, MISSING_IN_SIZING,
    MISSING_IN_SIZING_COLOR, REPORT_BLOCK_TITLES, REPORT_COLUMN_LABELS, SECTION_SOURCE_PREFIX,
)

KEY = ("scope", "server_key")
REPORT_COLUMNS = (
    "scope", "server_key", "sheet_ip", "passport_ip", "sheet_sizing", "passport_sizing", "passport_source",
    "status", "status_rank", "ip_mismatch", "sizing_mismatch", "mismatched_fields", "row_color",
)


def full_outer_match(passport: DataFrame, sizing: DataFrame) -> DataFrame:
    """Both sides' winners side by side for every key on either side, with presence flags."""
    p = passport.select(
        *KEY, F.col("server_name").alias("p_server_name"), F.col("ip").alias("p_ip"),
        F.col("sizing").alias("p_sizing"), F.col("section").alias("p_section"), F.lit(True).alias("in_passport"),
    )
    s = sizing.select(
        *KEY, F.col("server_name").alias("s_server_name"), F.col("ip").alias("s_ip"),
        F.col("sizing").alias("s_sizing"), F.lit(True).alias("in_sizing"),
    )
    return (
        p.join(s, list(KEY), "full_outer")
        .withColumn("in_passport", F.coalesce("in_passport", F.lit(False)))
        .withColumn("in_sizing", F.coalesce("in_sizing", F.lit(False)))
    )


def report(matched: DataFrame, null_text: str = DEFAULT_NULL_TEXT, carry=()) -> DataFrame:
    """Classify the output of full_outer_match into report rows, with its columns ``carry`` unchanged.

    Shown values are raw ('' for an absent side or a missing sheet value). On keys
    present on both sides each field is compared as stripped, case-sensitive text, a
    missing sheet value reading as ``null_text``.
    """
    both = F.col("in_passport") & F.col("in_sizing")
    ip_mm = both & (comparison_text("s_ip", null_text) != comparison_text("p_ip", null_text))
    sz_mm = both & (comparison_text("s_sizing", null_text) != comparison_text("p_sizing", null_text))
    status = (F.when(both, F.lit(MATCHED))
              .when(F.col("in_sizing"), F.lit(MISSING_IN_PASSPORT))
              .otherwise(F.lit(MISSING_IN_SIZING)))
    rank = F.when(both, 0).when(F.col("in_sizing"), 1).otherwise(2).cast("int")
    color = (F.when(both, F.lit(None).cast("string"))
             .when(F.col("in_sizing"), F.lit(MISSING_IN_PASSPORT_COLOR))
             .otherwise(F.lit(MISSING_IN_SIZING_COLOR)))
    return matched.select(
        *KEY,
        F.coalesce("s_ip", F.lit("")).alias("sheet_ip"),
        F.coalesce("p_ip", F.lit("")).alias("passport_ip"),
        F.coalesce("s_sizing", F.lit("")).alias("sheet_sizing"),
        F.coalesce("p_sizing", F.lit("")).alias("passport_sizing"),
        F.coalesce(F.concat(F.lit(SECTION_SOURCE_PREFIX), "p_section"), F.lit("")).alias("passport_source"),
        status.alias("status"),
        rank.alias("status_rank"),
        ip_mm.alias("ip_mismatch"),
        sz_mm.alias("sizing_mismatch"),
        F.array_compact(F.array(F.when(ip_mm, F.lit("ip")), F.when(sz_mm, F.lit("sizing")))).alias("mismatched_fields"),
        color.alias("row_color"),
        F.col("p_section").alias("_section"),
        *carry,
    )


def reconcile(passport: DataFrame, sizing: DataFrame, null_text: str = DEFAULT_NULL_TEXT,
              keep_section: bool = False) -> DataFrame:
    """Report rows for two keyed inventories (winners of the two dedup operators)."""
    out = report(full_outer_match(passport, sizing), null_text)
    return out if keep_section else out.select(*REPORT_COLUMNS)


def all_server_keys(passport_keys: DataFrame, sizing_keys: DataFrame) -> DataFrame:
    """Distinct (scope, server_key) over both sides with the side flags."""
    p = passport_keys.select(*KEY, F.lit(True).alias("p"))
    s = sizing_keys.select(*KEY, F.lit(True).alias("s"))
    return (
        p.unionByName(s, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(F.coalesce(F.max("p"), F.lit(False)).alias("in_passport"), F.coalesce(F.max("s"), F.lit(False)).alias("in_sizing"))
    )


def matched_servers(rep: DataFrame) -> DataFrame:
    return rep.where(F.col("status") == MATCHED).select(
        *KEY, "sheet_ip", "passport_ip", "sheet_sizing", "passport_sizing", "passport_source", "ip_mismatch", "sizing_mismatch")


def missing_in_passport(rep: DataFrame) -> DataFrame:
    return rep.where(F.col("status") == MISSING_IN_PASSPORT).select(*KEY, "sheet_ip", "sheet_sizing")


def missing_in_sizing(rep: DataFrame) -> DataFrame:
    return rep.where(F.col("status") == MISSING_IN_SIZING).select(*KEY, "passport_ip", "passport_sizing", "passport_source")


def field_mismatches(rep: DataFrame) -> DataFrame:
    """One row per matched key and differing field, with both shown values."""
    pairs = F.explode(F.array(
        F.struct(F.lit("ip").alias("field"), F.col("ip_mismatch").alias("flag"),
                 F.col("sheet_ip").alias("sheet_value"), F.col("passport_ip").alias("passport_value")),
        F.struct(F.lit("sizing").alias("field"), F.col("sizing_mismatch").alias("flag"),
                 F.col("sheet_sizing").alias("sheet_value"), F.col("passport_sizing").alias("passport_value")),
    )).alias("m")
    return (
        rep.where(F.col("status") == MATCHED).select(*KEY, pairs)
        .where(F.col("m.flag"))
        .select(*KEY, "m.field", "m.sheet_value", "m.passport_value")
    )


def cosmetic_mismatches(mismatches: DataFrame) -> DataFrame:
    """Field mismatches whose two values agree after lowercasing and removing all whitespace; blank ones never do."""
    return mismatches.where((F.col("sheet_value") != "") & (F.col("passport_value") != "")
                            & (squeeze_lower("sheet_value") == squeeze_lower("passport_value")))


def server_counts(keys: DataFrame) -> DataFrame:
    """Per scope: keys per side, overall, and on one side or both, from ``all_server_keys``."""
    p, z = F.col("in_passport"), F.col("in_sizing")
    counts = {"passport_keys": p, "sizing_keys": z, "total_keys": F.lit(True), "matched": p & z, "missing_in_passport": ~p, "missing_in_sizing": ~z}
    return keys.groupBy("scope").agg(*(F.count_if(c).cast("bigint").alias(name) for name, c in counts.items()))


def approx_server_counts(passport_keys: DataFrame, sizing_keys: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct-key counts per scope from HLL sketches; no per-key shuffle.

    Spark's DataSketches HLL keeps exact coupon lists while a sketch is small, so scopes
    with few servers are counted practically exactly (one collision would already be a
    large relative error there); large scopes get about 0.8% relative error at
    ``lg_config_k=14``. The sketches aggregate partially on the map side, so only one
    sketch per scope and task is shuffled.
    """
    p = passport_keys.select("scope", F.col("server_key").alias("pk"), F.lit(None).cast("string").alias("sk"))
    s = sizing_keys.select("scope", F.lit(None).cast("string").alias("pk"), F.col("server_key").alias("sk"))

    def estimate(c):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)), F.lit(0)).cast("double")

    return (
        p.unionByName(s)
        .groupBy("scope")
        .agg(estimate("pk").alias("passport_keys"), estimate("sk").alias("sizing_keys"),
             estimate(F.coalesce("pk", "sk")).alias("total_keys"))
    )


def mismatch_summary_by_scope(rep: DataFrame) -> DataFrame:
    m = F.col("status") == MATCHED
    return rep.groupBy("scope").agg(
        F.count_if(m).cast("bigint").alias("matched"),
        F.count_if(F.col("ip_mismatch")).cast("bigint").alias("ip_mismatches"),
        F.count_if(F.col("sizing_mismatch")).cast("bigint").alias("sizing_mismatches"),
        F.count_if(F.col("ip_mismatch") & F.col("sizing_mismatch")).cast("bigint").alias("both_mismatch"),
        (F.count_if(~m | F.col("ip_mismatch") | F.col("sizing_mismatch")) / F.count(F.lit(1))).cast("double").alias("problem_share"),
    )


def mismatches_by_section(rep_with_section: DataFrame) -> DataFrame:
    return (
        rep_with_section.where(F.col("status") == MATCHED)
        .groupBy("scope", F.col("_section").alias("section"))
        .agg(
            F.count(F.lit(1)).alias("matched"),
            F.count_if(F.col("ip_mismatch")).cast("bigint").alias("ip_mismatches"),
            F.count_if(F.col("sizing_mismatch")).cast("bigint").alias("sizing_mismatches"),
            F.count_if(F.col("ip_mismatch") | F.col("sizing_mismatch")).cast("bigint").alias("any_mismatch"),
        )
    )


def scope_status_counts(rep: DataFrame) -> DataFrame:
    """Estate totals per status. Scopes are counted after a per-(status, scope) pre-aggregation."""
    per_scope = rep.groupBy("status", "scope").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ip_mismatch")).cast("bigint").alias("ip"),
        F.count_if(F.col("sizing_mismatch")).cast("bigint").alias("sz"),
    )
    return per_scope.groupBy("status").agg(
        F.count(F.lit(1)).alias("scopes"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("ip").cast("bigint").alias("ip_mismatches"),
        F.sum("sz").cast("bigint").alias("sizing_mismatches"),
    )


def ordered_report(rep: DataFrame) -> DataFrame:
    """Report rows with their display position within the scope.

    The position is a rank in (status_rank, server_key) order: each scope counts the
    rows that sort before a row, which is computed with a global range-partitioned sort
    rather than a window per scope, so a scope with a third of the rows is still spread
    over many tasks.
    """
    from ledgermatch.operators.ranking import dense_position
    return dense_position(rep.select(*KEY, "status", "status_rank"), ["scope"], ["status_rank", "server_key"]) \
        .select(*KEY, "status", F.col("position").cast("int").alias("position"))


def report_column_widths(rep: DataFrame) -> DataFrame:
    """Widest text per displayed report column (values, label, block titles) plus two."""
    aggs = [F.max(F.length(c)).alias(c) for c, _ in REPORT_COLUMN_LABELS]
    widest = rep.agg(*aggs)
    rows = []
    for pos, (c, label) in enumerate(REPORT_COLUMN_LABELS, start=1):
        extra = [len(label)] + ([len(t) for t in REPORT_BLOCK_TITLES] if pos == 1 else [])
        w = F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(max(extra))) + 2
        rows.append(F.struct(F.lit(pos).alias("position"), F.lit(c).alias("column_name"), w.cast("int").alias("width")))
    return widest.select(F.explode(F.array(*rows)).alias("w")).select("w.*")
