"""Telling which rows of a large table can share a key with a smaller set of rows, without dealing the table out by key.

The keys of the smaller side are hashed to single bits of a bitmap, which every task gets.  A row whose bit is not
set certainly has no partner and can stay where it is.  Some rows without a partner are taken along (about one in
ten), so an exact step by key has to follow for those that are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.sources.tables import materialize

BITS_PER_ROW = 8
# The bitmap takes 64 MB at most.  With many more keys than that has bits for, more rows are taken along.
MAX_BITS = 2**29
# Bits of one bitmap made by ``bitmap_construct_agg``, and of the pieces it is cut into, so that a lookup copies little.
_MAP_BITS, _PIECE_BITS = 2**15, 2**10


class KeyBits:
    """A bitmap of the ``key`` values in ``rows``.

    Small ones (up to 4,096 rows) are a constant of the plan, larger ones a broadcast table of pieces.
    """

    def __init__(self, rows: DataFrame, key: str, max_bits: int = MAX_BITS):
        self.key = key
        self.size = min(max(rows.count() * BITS_PER_ROW, _MAP_BITS), max_bits)
        bits = rows.filter(F.col(key).isNotNull()).select(self._bit().alias("_bit"))
        made = F.bitmap_construct_agg(F.col("_bit") % _MAP_BITS).alias("_bits")
        self.pieces: DataFrame | None = None
        if self.size == _MAP_BITS:
            self.only = bytes(bits.agg(made).first()[0])
            return
        maps, parts = bits.groupBy(F.floor(F.col("_bit") / _MAP_BITS).alias("_map")).agg(made), _MAP_BITS // _PIECE_BITS
        cut = maps.select("_map", "_bits", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
        piece = F.col("_bits").substr(F.col("_part") * (_PIECE_BITS // 8) + 1, F.lit(_PIECE_BITS // 8))
        self.pieces = materialize(cut.select((F.col("_map") * parts + F.col("_part")).alias("_piece"), piece.alias("_bits")), "key-bits")

    def _bit(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.size).cast("long"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows of ``df`` that may have a key of the bitmap, and those that have none for certain (such as NULL keys)."""
        bit, cols = self._bit(), df.columns
        if self.pieces is None:
            bits, place = F.lit(self.only), bit
        else:
            df = df.withColumn("_piece", F.floor(bit / _PIECE_BITS)).join(F.broadcast(self.pieces), "_piece", "left")
            bits, place = F.col("_bits"), bit % _PIECE_BITS
        byte = bits.substr((F.floor(place / 8) + 1).cast("int"), F.lit(1))
        is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
        found = F.col(self.key).isNotNull() & F.coalesce(is_set, F.lit(False))
        return df.filter(found).select(*cols), df.filter(~found).select(*cols)
