"""Select stored rows by key without shuffling the full rows.

Only the keys are joined. Matches are encoded as a bitmap with one bit per row of each data file,
which is then used to filter the files as they are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from aidlake.scratch import stage_with_metrics

# Broadcast threshold: about 60 MB, covering 300 million rows. Larger bitmaps use a shuffle join.
BROADCAST_BLOCKS = 150_000

_WORDS_PER_BLOCK = 32
_BLOCK_INDEX_EXPR = f"row_no div {64 * _WORDS_PER_BLOCK}"
_WORD_INDEX_EXPR = f"int(row_no div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_EXPR = "shiftleft(1L, int(row_no % 64))"


@dataclass(frozen=True)
class RowBitmap:
    """A bitmap of selected rows in a stored table. All methods take rows from ``Store.located``.

    ``blocks`` includes anno, file and the ``marked`` row count for each non-empty bitmap block.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, located_df: DataFrame, keys_df: DataFrame) -> RowBitmap:
        """Build a bitmap of rows that match ``keys_df`` on all its columns. Nulls never match."""
        word_exprs = [
            f"bit_or(if(word = {word}, bit, 0))" for word in range(_WORDS_PER_BLOCK)
        ]
        blocks_df = (
            located_df.join(keys_df, keys_df.columns, "left_semi")
            .selectExpr(
                "anno",
                "file",
                f"{_BLOCK_INDEX_EXPR} AS block",
                f"{_WORD_INDEX_EXPR} AS word",
                f"{_BIT_MASK_EXPR} AS bit",
            )
            .groupBy("anno", "file", "block")
            .agg(
                count("*").alias("marked"),
                expr(f"array({', '.join(word_exprs)})").alias("bits"),
            )
        )
        blocks_df, metrics = stage_with_metrics(
            blocks_df, "marks", count("*").alias("blocks")
        )
        return cls(blocks_df, metrics["blocks"])

    def flagged(self, located_df: DataFrame) -> DataFrame:
        """Return the table's columns plus a boolean ``is_marked`` column."""
        bitmap_df = self.blocks.select("file", "block", "bits")
        if self.block_count <= BROADCAST_BLOCKS:
            bitmap_df = broadcast(bitmap_df)
        return (
            located_df.withColumn("block", expr(_BLOCK_INDEX_EXPR))
            .join(bitmap_df, ["file", "block"], "left")
            .withColumn(
                "is_marked",
                expr(f"coalesce(bits[{_WORD_INDEX_EXPR}] & {_BIT_MASK_EXPR}, 0) <> 0"),
            )
            .drop("file", "row_no", "block", "bits")
        )

    def marked(self, located_df: DataFrame) -> DataFrame:
        return self.flagged(located_df).filter("is_marked").drop("is_marked")

    def unmarked(self, located_df: DataFrame) -> DataFrame:
        return self.flagged(located_df).filter("NOT is_marked").drop("is_marked")
