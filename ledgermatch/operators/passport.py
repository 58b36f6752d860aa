"""Passport-side operators: fill down, VM records, grouping, nesting and last-record-wins.

Input is a table of passport table rows (one row per exported table row, before fill
down), with columns ``scope, doc_idx, section_idx, section, row_idx, component, role,
server_name, ip, sizing`` and optionally ``row_id``. A section is ``SEC`` =
``(scope, doc_idx, section_idx)``; its rows are ordered by ``row_idx``.

Rows exported more than once at the same position carry equal values, so the ordered
work (fill down, group order) runs on *positions*: the rows collapsed per
``(SEC, row_idx)`` by a map-side-combined aggregation. A position repeated a billion
times therefore costs one row in every window. Row-level outputs join back to the
positions on ``(SEC, row_idx)``; adaptive skew-join splitting handles hot positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.text import normalize_key
from ledgermatch.session import materialize

SEC = ("scope", "doc_idx", "section_idx")
PAYLOAD = ("section", "component", "role", "server_name", "ip", "sizing")
VM_FIELDS = ("server_name", "ip", "sizing")

# Rows per block of the blocked fill down; bounds the size of every window partition.
DEFAULT_BLOCK_ROWS = 4096


def positions(rows: DataFrame, keys=SEC, order: str = "row_idx", payload=PAYLOAD) -> DataFrame:
    """One row per distinct (keys, order) position; copies share values, so max picks them."""
    return rows.groupBy(*keys, order).agg(*[F.max(c).alias(c) for c in payload if c in rows.columns])


def block_carry(rows: DataFrame, columns=("component", "role"), keys=SEC, order: str = "row_idx",
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per (keys, block): the last non-empty value of each column in the blocks before it.

    Works on raw rows as well as on positions: copies of a row share its position, and
    the greatest (order, value) pair of a block is the same either way, so the
    aggregation combines copies on the map side instead of waiting for the positions.
    Only blocks that receive a value are returned; a table of one block per section
    (the common case) gives no rows at all. The statistics in its files usually tell so
    without reading a row, and the plan then leaves out the aggregation and its join.
    """
    keys = list(keys)
    blk = F.floor(F.col(order) / F.lit(block_rows)).alias("_fill_block")
    last_aggs = [F.max(F.when(F.col(c) != "", F.struct(F.col(order).alias("o"), F.col(c).alias("v")))).alias(f"_last_{c}")
                 for c in columns]
    before = Window.partitionBy(*keys).orderBy("_fill_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys, blk).agg(*last_aggs)
        .select(*keys, "_fill_block",
                *[F.last(F.col(f"_last_{c}")["v"], ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns])
    )
    beyond_first = (F.col(order) < 0) | (F.col(order) >= block_rows) | F.col(order).isNull()
    if rows.where(beyond_first).isEmpty():
        return carried.where(F.lit(False))
    return carried.where(F.coalesce(*[F.col(f"_in_{c}") for c in columns]).isNotNull())


def fill_down(df: DataFrame, columns=("component", "role"), keys=SEC, order: str = "row_idx",
              block_rows: int = DEFAULT_BLOCK_ROWS, carry_source: DataFrame | None = None) -> DataFrame:
    """Carry the last non-empty value of each column down its partition, '' before the first.

    ``df`` must hold one row per (keys, order). The scan is split into blocks of
    ``block_rows`` consecutive order values: a small aggregation finds what each block
    inherits from the blocks before it (``block_carry``, over ``carry_source`` when
    given, e.g. the raw rows ``df`` was collapsed from), and a window bounded by the
    block finishes the rows. No window partition ever holds more than ``block_rows``
    rows of a section.
    """
    keys = list(keys)
    blk = "_fill_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_rows)))
    carried = block_carry(df if carry_source is None else carry_source, columns, keys, order, block_rows)
    upto = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = d.join(carried, [*keys, blk], "left")
    for c in columns:
        out = out.withColumn(
            c, F.coalesce(F.last(F.nullif(F.col(c), F.lit("")), ignorenulls=True).over(upto), F.col(f"_in_{c}"), F.lit(""))
        )
    return out.drop(blk, *[f"_in_{c}" for c in columns])


def filled_positions(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, sec=SEC) -> DataFrame:
    """Positions of every section with component and role filled down."""
    return fill_down(positions(rows, keys=sec), keys=sec, block_rows=block_rows,
                     carry_source=rows.select(*sec, "row_idx", "component", "role"))


def named_positions(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, sec=SEC) -> DataFrame:
    """Filled positions with a server name, each with its group_idx.

    group_idx is the smallest row_idx among the named positions of the same section,
    component and role (labels compared exactly; non-adjacent rows share a group).
    The named positions feed both the group aggregation and the records it is joined
    back to, so they are written once to the shared checkpoint folder: reading that
    copy twice is cheaper than running the fill down (a scan and three exchanges)
    twice, and it cuts the lineage in the middle of the passport pipeline.
    """
    named = materialize(filled_positions(rows, block_rows, sec).where(F.col("server_name") != ""))
    gkeys = [*sec, "component", "role"]
    groups = named.groupBy(*gkeys).agg(F.min("row_idx").alias("group_idx"))
    return named.join(groups, gkeys, "inner")


def fill_down_labels(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every input row with its effective (filled-down) component and role."""
    filled = filled_positions(rows, block_rows).select(*SEC, "row_idx", "component", "role")
    return (
        rows.select("row_id", *SEC, "row_idx")
        .join(filled, [*SEC, "row_idx"], "inner")
        .select("row_id", *SEC, "row_idx", "component", "role")
    )


def passport_vms(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Named VM records, one per input row (copies kept), with filled labels and group_idx."""
    named = named_positions(rows, block_rows)
    return (
        rows.select("row_id", *SEC, "row_idx")
        .join(named, [*SEC, "row_idx"], "inner")
        .select("row_id", *SEC, "section", "group_idx", "row_idx", "component", "role", *VM_FIELDS)
    )


def group_vms(vms: DataFrame, sec=SEC) -> DataFrame:
    """Group VM records by section, component and role, VMs in row order, copies kept."""
    vm = F.struct("row_idx", *(["row_id"] if "row_id" in vms.columns else []), *VM_FIELDS)
    return (
        vms.groupBy(*sec, "component", "role")
        .agg(F.min("group_idx").alias("group_idx"), F.array_sort(F.collect_list(vm)).alias("_vms"))
        .select(
            *sec, "component", "role", "group_idx",
            F.size("_vms").cast("bigint").alias("n_vms"),
            F.transform("_vms", lambda v: F.struct(*[v[f].alias(f) for f in VM_FIELDS])).alias("vms"),
        )
    )


def sections_of(rows: DataFrame) -> DataFrame:
    """Distinct sections (SEC with its title) of a passport row table."""
    return rows.groupBy(*SEC).agg(F.max("section").alias("section"))


def nest_passports(sections: DataFrame, groups: DataFrame, sec=SEC) -> DataFrame:
    """One row per section with its groups in first-appearance order; sections without VMs keep []."""
    g = F.struct("group_idx", "component", "role", "vms")
    nested = groups.groupBy(*sec).agg(F.array_sort(F.collect_list(g)).alias("_groups"))
    return (
        sections.select(*sec, "section").join(nested, list(sec), "left")
        .select(
            *sec, "section",
            F.coalesce(
                F.transform("_groups", lambda x: F.struct(x["component"].alias("component"), x["role"].alias("role"), x["vms"].alias("vms"))),
                F.array().cast("array<struct<component:string,role:string,vms:array<struct<server_name:string,ip:string,sizing:string>>>>"),
            ).alias("groups"),
        )
    )


def keyed(df: DataFrame, name: str = "server_name") -> DataFrame:
    """Add server_key and drop records whose key is empty or null."""
    return df.withColumn("server_key", normalize_key(name)).where(F.col("server_key") != "")


def last_record(df: DataFrame, keys, order, values) -> DataFrame:
    """One row per key: the record greatest by the order columns wins whole.

    max_by aggregates partially on the map side, so a key holding a third of the
    rows still shuffles one record per map task.
    """
    rec = F.max_by(F.struct(*values), F.struct(*order)).alias("_win")
    return df.groupBy(*keys).agg(rec).select(*keys, *[F.col("_win")[v].alias(v) for v in values])


def dedup_passport(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, sec=SEC) -> DataFrame:
    """Latest passport record per (scope, server_key) by (doc_idx, section_idx, group_idx, row_idx).

    With a wider section key (e.g. a page id between doc_idx and section_idx) the extra
    columns order documents that share a doc_idx.
    """
    named = keyed(named_positions(rows, block_rows, sec))
    order = [c for c in sec if c != "scope"] + ["group_idx", "row_idx"]
    values = ["server_name", "ip", "sizing", "section", "component", "role", *order]
    return last_record(named, ["scope", "server_key"], order, values)


PAGE_SEC = ("scope", "doc_idx", "page_id", "section_idx")


def fill_pages(rows: DataFrame) -> DataFrame:
    """Rows of decoded pages with labels filled down and ``group_idx``, after one shuffle.

    A page was decoded by one task, so its sections fit one as well, and everything that
    follows within a section (group order, grouping, nesting) needs no further shuffle.
    Rows without a name, and those that stand for an empty section or page, stay.
    """
    section = Window.partitionBy("page_id", "section_idx")
    upto = section.orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labels = {c: F.coalesce(F.last(F.nullif(F.col(c), F.lit("")), ignorenulls=True).over(upto), F.lit("")) for c in ("component", "role")}
    of_group = Window.partitionBy("page_id", "section_idx", "component", "role")
    return rows.withColumns(labels).withColumn("group_idx", F.min(F.when(F.col("server_name") != "", F.col("row_idx"))).over(of_group))


def page_vms(filled: DataFrame) -> DataFrame:
    """Named VM records of filled pages."""
    return filled.where(F.col("server_name") != "").select(
        "page_id", "scope", "doc_idx", "section_idx", "section", "group_idx", "row_idx", "component", "role", *VM_FIELDS)


def dedup_pages(filled: DataFrame) -> DataFrame:
    """Latest record per (scope, server_key) of filled pages; page ids order pages that share a ``doc_idx``."""
    order = ["doc_idx", "page_id", "section_idx", "group_idx", "row_idx"]
    return last_record(keyed(page_vms(filled)), ["scope", "server_key"], order, ["section", *VM_FIELDS])


def nest_pages(filled: DataFrame) -> DataFrame:
    """One row per section of filled pages with its groups, as ``nest_passports`` gives them."""
    vm = F.when(F.col("server_name") != "", F.struct("row_idx", *VM_FIELDS))
    vms = F.transform(F.array_sort(F.collect_list(vm)), lambda v: F.struct(*[v[f].alias(f) for f in VM_FIELDS])).alias("vms")
    groups = filled.groupBy(*PAGE_SEC, "section", "component", "role").agg(F.min("group_idx").alias("group_idx"), vms)
    group = F.when(F.col("group_idx").isNotNull(), F.struct("group_idx", "component", "role", "vms"))
    nested = F.transform(F.array_sort(F.collect_list(group)), lambda g: F.struct(*[g[f].alias(f) for f in ("component", "role", "vms")]))
    return groups.groupBy(*PAGE_SEC, "section").agg(nested.alias("groups"))
