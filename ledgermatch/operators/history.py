"""How inventories and their comparison changed from document to document.

Both operators start from *document records*: the record that a document, taken alone,
states for each server. Rows are reduced to these before anything is ordered, so a
server's windows hold one row for each document that names it, however often its rows
were exported, and no report is ever computed for a moment as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.text import strip
from ledgermatch.operators import passport as P
from ledgermatch.operators import reconcile as R
from ledgermatch.operators import sizing as S
from ledgermatch.profile import DEFAULT_NULL_TEXT, SECTION_SOURCE_PREFIX, SHEET_SOURCE

DOCUMENT = ("scope", "doc_idx")
STATE = ("status", "ip_mismatch", "sizing_mismatch")


def with_arrival(records: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``exported_at``: a document arrives whole, with the last of its rows."""
    return records.join(rows.groupBy(*DOCUMENT).agg(F.max("exported_at").alias("exported_at")), list(DOCUMENT))


def document_records(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """For each side, document and server: the record that wins within the document, and where it is from."""
    key = [*R.KEY, "doc_idx"]
    passport = P.last_record(P.keyed(P.named_positions(passport_rows)), key, ["section_idx", "group_idx", "row_idx"], ["ip", "sizing", "section"])
    passport = passport.withColumn("source", F.concat(F.lit(SECTION_SOURCE_PREFIX), "section")).drop("section")
    sheets = P.last_record(P.keyed(S.conform_sheet_rows(sheet_rows)), key, ["row_idx"], ["ip", "sizing"]).withColumn("source", F.lit(SHEET_SOURCE))
    return with_arrival(passport, passport_rows).withColumn("side", F.lit("passport")).unionByName(
        with_arrival(sheets, sheet_rows).withColumn("side", F.lit("sizing")))


def report_history(passport_rows: DataFrame, sheet_rows: DataFrame, null_text: str = DEFAULT_NULL_TEXT) -> DataFrame:
    """The periods in which each server's comparison stayed the same.

    A document counts from the moment it has arrived, unless a later one (by ``doc_idx``)
    naming the server was there before. So each side changes at few moments; these are put in one
    order, and moments that don't change status or mismatches are merged into the period
    before. ``valid_to`` is null for the period that lasts.
    """
    records = document_records(passport_rows, sheet_rows).repartition(*R.KEY)  # all that follows stays within a server
    of_side = Window.partitionBy(*R.KEY, "side").orderBy("exported_at", "doc_idx")
    before = F.max("doc_idx").over(of_side.rowsBetween(Window.unboundedPreceding, -1))
    next_at = F.lead("exported_at").over(of_side)
    wins = (before.isNull() | (F.col("doc_idx") > before)) & (next_at.isNull() | (next_at > F.col("exported_at")))
    changes = records.withColumn("wins", wins).where("wins")

    def of(side: str) -> F.Column:
        return F.max(F.when(F.col("side") == side, F.struct("ip", "sizing"))).alias(side)

    in_time = Window.partitionBy(*R.KEY).orderBy("exported_at")
    moments = changes.groupBy(*R.KEY, "exported_at").agg(of("passport"), of("sizing"))
    current = moments.select(*R.KEY, "exported_at", *(F.last(side, ignorenulls=True).over(in_time).alias(side) for side in ("passport", "sizing")))
    matched = current.select(
        *R.KEY, "exported_at", F.col("passport.ip").alias("p_ip"), F.col("passport.sizing").alias("p_sizing"), F.lit(None).cast("string").alias("p_section"),
        F.col("sizing.ip").alias("s_ip"), F.col("sizing.sizing").alias("s_sizing"),
        F.col("passport").isNotNull().alias("in_passport"), F.col("sizing").isNotNull().alias("in_sizing"))
    states = R.report(matched, null_text, carry=("exported_at",)).select(*R.KEY, "exported_at", F.struct(*STATE).alias("state"))
    begins = states.withColumn("last", F.lag("state").over(in_time)).where(F.col("last").isNull() | (F.col("last") != F.col("state")))
    return begins.select(*R.KEY, F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(in_time).alias("valid_to"), "state.*")


def server_record_history(passport_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every address and sizing that either side stated for a server, with the document that brought it.

    Documents follow each other by ``doc_idx``, whenever they came. One that repeats what the
    last one naming the server said adds nothing. Values are stripped, a missing one is ''.
    """
    said = [F.coalesce(strip(c), F.lit("")).alias(c) for c in ("ip", "sizing")]
    records = document_records(passport_rows, sheet_rows).select("scope", "side", "server_key", "doc_idx", "exported_at", "source", *said)
    in_order = Window.partitionBy("scope", "side", "server_key").orderBy("doc_idx")
    value = F.struct("ip", "sizing")
    new = records.withColumn("last", F.lag(value).over(in_order)).where(F.col("last").isNull() | (F.col("last") != value))
    return new.select("scope", "side", "server_key", "doc_idx", F.lead("doc_idx").over(in_order).alias("next_doc_idx"), "exported_at", "ip", "sizing", "source")
