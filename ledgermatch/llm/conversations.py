"""Training texts from logged conversations, each kept once at its full length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

TURN_OPENING = "<|im_start|>"
TURN_CLOSING = "<|im_end|>\n"


def format_conversations(turns: DataFrame, opening: str = TURN_OPENING, closing: str = TURN_CLOSING) -> DataFrame:
    """Render every conversation that isn't the beginning of a longer one.

    Chat logs are often written after each reply, so one conversation appears as many
    snapshots. A hash over each conversation's first 1, 2, ... turns shows which whole
    conversations equal the beginning of a longer one; these are left out. Of equal ones
    the smallest id stays.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by number, those without a number last, those with equal numbers by
    content. Repeated rows count once, a null role or text as an empty one, and turns
    without a conversation id are left out. Returns ``conv_id``, ``n_turns``, ``n_logged``
    (conversations with exactly these turns) and ``text``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    content = [F.xxhash64("role", "text").alias("content"), F.xxhash64("text", "role").alias("check")]

    # Only hashes are shuffled here; texts move once, to be rendered.
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "content", "check")
    numbered = turns.select("conv_id", "turn", *content).distinct().withColumn("n_turns", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beginning = ["n_turns", "hash", "hash2"]
    beginnings = materialize(
        numbered.select(
            "conv_id",
            "n_turns",
            F.bit_xor(F.xxhash64("n_turns", "content", "check")).over(so_far).alias("hash"),
            F.bit_xor(F.xxhash64("check", "content", "n_turns")).over(so_far).alias("hash2"),
            F.lead("n_turns").over(order).isNull().alias("whole"),
        ),
        "conversation_beginnings",
    )
    whole = beginnings.where("whole").groupBy(beginning).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    continued = beginnings.where("not whole").select(beginning).distinct()
    kept = whole.join(continued, beginning, "left_anti").select("conv_id", F.col("n_turns").cast("long"), "n_logged")

    line = F.concat(F.lit(opening), "role", F.lit("\n"), "text", F.lit(closing))
    place = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", *content, line.alias("line"))
    rendered = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_logged").agg(F.array_sort(F.collect_set(place)).alias("lines"))
    return rendered.select("conv_id", "n_turns", "n_logged", F.array_join("lines.line", "").alias("text"))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one text with role markers."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
