"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request stores a conversation once per exchange. A rolling
hash over the turns identifies every prefix, so a single anti join removes these partial snapshots. The
comparison uses only digests, and running aggregates are computed in blocks of turns, so that even a very
long conversation, or many turns sharing one turn number, is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.frames import named_struct, sanitize_text
from playledger.operators.joins import join_skewed
from playledger.session import materialize

BLOCK_TURNS = 512
HASH_HALVES = ("high", "low")
PREFIX_KEY = ["position", *HASH_HALVES]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``, ``n_turns``,
    ``n_copies``, ``text`` and ``trained_spans``: the zero-based, half-open code point ranges covering each
    message of the trained role and its closing delimiter. Conversations are compared by their sequence of
    roles and texts, regardless of turn numbers. Among ``n_copies`` duplicates, the lowest id is kept.
    Each conversation yields one row with ``part`` 0, unless it exceeds ``part_turns`` turns: then it is
    split into parts of roughly that size, which concatenate in order to the full text. No text is truncated.

    Input rows are deduplicated. Ties on turn number are broken by role, then by digest, and null turn
    numbers sort first. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input produces no rows.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turns = turns.withColumns(
        {
            "stretch": F.expr(f"turn div {BLOCK_TURNS}"),
            "digest": F.expr("unhex(sha2(concat(length(role), ':', role, text), 256))"),
        }
    )
    digests = materialize(turns.drop("text").distinct())
    skewed_ranges = materialize(_find_skewed_ranges(digests))
    prefixes = materialize(_prefix_hashes(_assign_blocks(digests, skewed_ranges)))
    block_parts = prefixes.groupBy("conv_id", "block").agg(
        F.expr(f"int((min(position) - 1) div {part_turns}) AS part")
    )
    # Group and join on the same non-null key so the texts are shuffled only once.
    join_key = F.concat_ws("/", "part", "conv_id").alias("key")
    parts = (
        join_skewed(
            _assign_blocks(turns, skewed_ranges),
            materialize(block_parts.filter("part > 0")),
            ["conv_id", "block"],
            "left",
        )
        .fillna({"part": 0})
        .groupBy(join_key)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "role", "digest", "text"))
            ).alias("turns")
        )
    )
    retained_parts = join_skewed(
        block_parts.select("conv_id", "part").distinct(),
        _find_maximal_conversations(prefixes),
        ["conv_id"],
    )
    return parts.join(retained_parts.select("*", join_key), "key").select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _loss_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _find_skewed_ranges(digests: DataFrame) -> DataFrame:
    """Find turn ranges with too many tied turns for one block, and the ``slices`` needed to split the largest tie."""
    tie_counts = (
        digests.groupBy("conv_id", "stretch", "turn")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
    )
    range_stats = tie_counts.groupBy("conv_id", "stretch").agg(
        F.sum("n").alias("n_tied"), F.ceil(F.max("n") / BLOCK_TURNS).alias("slices")
    )
    return range_stats.filter(F.col("n_tied") > BLOCK_TURNS).drop("n_tied")


def _assign_blocks(turns: DataFrame, skewed_ranges: DataFrame) -> DataFrame:
    """Add an order-preserving ``block`` key: the turn range, split by turn number, role and digest if skewed."""
    digest_fraction = (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("double") / 2**32
    )
    sub_block = F.struct(
        "turn", "role", F.floor(digest_fraction * F.col("slices")).alias("slice")
    )
    block = F.struct(
        "stretch", F.when(F.isnotnull("slices"), sub_block).alias("within")
    )
    turns_with_slices = join_skewed(
        turns, skewed_ranges, ["conv_id", "stretch"], "left"
    )
    return turns_with_slices.withColumn("block", block).drop("stretch", "slices")


def _with_running_totals(
    rows: DataFrame, total: Callable, combine: Callable, **columns: Column
) -> DataFrame:
    """Add running totals per conversation by combining within-block totals with those of all preceding blocks."""
    rows = rows.withColumns(columns)
    prior_blocks_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = rows.groupBy("conv_id", "block").agg(
        *(total(name).alias(name) for name in columns)
    )
    block_totals = block_totals.withColumns(
        {f"{name}_before": total(name).over(prior_blocks_window) for name in columns}
    ).drop(*columns)
    in_block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "digest"
    )
    running_totals = {
        name: combine(total(name).over(in_block_window), F.zeroifnull(f"{name}_before"))
        for name in columns
    }
    return (
        join_skewed(rows, block_totals, ["conv_id", "block"])
        .withColumns(running_totals)
        .select(*rows.columns)
    )


def _prefix_hashes(digests: DataFrame) -> DataFrame:
    """Return each turn's 1-based ``position`` and a 128-bit hash of the conversation prefix ending at that turn."""
    numbered = _with_running_totals(
        digests, F.sum, lambda current, prior: current + prior, position=F.lit(1)
    )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "position", "digest") for half in HASH_HALVES
    }
    hashed = _with_running_totals(
        numbered,
        F.bit_xor,
        lambda current, prior: current.bitwiseXOR(prior),
        **turn_hashes,
    )
    return hashed.select("conv_id", "block", *PREFIX_KEY)


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for each distinct conversation that is not a proper prefix of another."""
    full_hashes = (
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct(*PREFIX_KEY)).alias("whole"))
        .select("conv_id", "whole.*")
    )
    proper_prefixes = join_skewed(
        prefixes,
        full_hashes.select("conv_id", "position"),
        ["conv_id", "position"],
        "left_anti",
    )
    deduplicated = full_hashes.groupBy(*PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return deduplicated.join(
        proper_prefixes.select(*PREFIX_KEY).distinct(), PREFIX_KEY, "left_anti"
    ).select("conv_id", "n_copies")


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    opening, after_role, closing = map(
        F.lit, (template.opening, template.after_role, template.closing)
    )
    return F.concat(opening, turn["role"], after_role, turn["text"], closing)


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["length"] + F.length(_render_turn(turn, template))
        span = named_struct(
            {"start": end - F.length(turn["text"]) - len(template.closing), "end": end}
        )
        spans = F.when(
            turn["role"] == template.trained_role, F.array_append(acc["spans"], span)
        )
        return named_struct({"length": end, "spans": spans.otherwise(acc["spans"])})

    initial_state = {
        "length": F.lit(0).cast("long"),
        "spans": F.array().cast("array<struct<start: long, end: long>>"),
    }
    return F.aggregate(turns, named_struct(initial_state), accumulate_spans)["spans"]
