"""Compositions over the exported row tables (``passport_rows`` and ``sheet_rows``).

These are the reconciliation pipelines with no document decoding: everything is
built-in Spark expressions, so each plan runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators import passport as P
from ledgermatch.operators import reconcile as R
from ledgermatch.operators import sizing as S
from ledgermatch.profile import DEFAULT_NULL_TEXT


def passport_winners(passport_rows: DataFrame) -> DataFrame:
    return P.dedup_passport(passport_rows)


def sizing_winners(sheet_rows: DataFrame) -> DataFrame:
    return S.dedup_sizing(S.conform_sheet_rows(sheet_rows))


def reconcile_inventories(passport_rows: DataFrame, sheet_rows: DataFrame, null_text: str = DEFAULT_NULL_TEXT,
                          keep_section: bool = False) -> DataFrame:
    """The reconciliation report of every scope: one row per server key on either side."""
    return R.reconcile(passport_winners(passport_rows), sizing_winners(sheet_rows), null_text, keep_section)


def reconcile_as_of(passport_rows: DataFrame, sheet_rows: DataFrame, as_of) -> DataFrame:
    """The report as it stood at ``as_of``: only exports made up to then are used."""
    t = F.lit(as_of).cast("timestamp")
    return reconcile_inventories(passport_rows.where(F.col("exported_at") <= t), sheet_rows.where(F.col("exported_at") <= t))


def full_outer_match(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    return R.full_outer_match(passport_winners(passport_rows), sizing_winners(sheet_rows)).select(
        "scope", "server_key", "p_server_name", "p_ip", "p_sizing", "p_section", "s_server_name", "s_ip", "s_sizing")


def passport_key_rows(passport_rows: DataFrame) -> DataFrame:
    """(scope, server_key) of every named passport row; labels play no part, so nothing is filled down."""
    return P.keyed(passport_rows).select("scope", "server_key")


def sizing_key_rows(sheet_rows: DataFrame) -> DataFrame:
    return S.sheet_keys(S.conform_sheet_rows(sheet_rows)).select("scope", "server_key")


def all_server_keys(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    return R.all_server_keys(passport_key_rows(passport_rows), sizing_key_rows(sheet_rows))


def missing_in_passport(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Current sizing records of servers that no passport row names."""
    missing = sizing_winners(sheet_rows).join(passport_key_rows(passport_rows), ["scope", "server_key"], "left_anti")
    return missing.select("scope", "server_key", F.coalesce("ip", F.lit("")).alias("sheet_ip"), F.coalesce("sizing", F.lit("")).alias("sheet_sizing"))
