"""Pack documents into shards of near equal bytes without parting equal texts.

Groups of equal texts are the items. Each large group is an item of its own; the many small ones
are first bundled by hash. The items then go, largest first, into the shard with the least room
that still takes them (best-fit decreasing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scale import chunk_count, running_total, settled

ITEMS_PER_SHARD = 2048  # no item but one large group holds much more than this part of a shard


class RoomTree:
    """Shards by remaining room in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self.root: list | None = None
        self.state = 1

    def add(self, room: int, shard: int) -> None:
        self.state = self.state * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        low, high = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(low, [(room, shard), self.state >> 11, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self.root = self._merge(low, rest)
        return first[0]

    def take_roomiest(self) -> tuple[int, int]:
        last = self.root
        while last[3] is not None:
            last = last[3]
        self.root, _ = self._split(self.root, last[0])
        return last[0]

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Nodes below ``key``, and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """The shard of each item.

    Without ``shards`` a new one opens when no open one has room, which keeps their number low.
    With it, all are open from the start, and an item that fits nowhere goes where most room is
    left.
    """
    tree, opened = RoomTree(), shards or 0
    for shard in range(opened):
        tree.add(capacity, shard)
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        spot = tree.take_tightest(sizes[item])
        if spot is None and shards:
            spot = tree.take_roomiest()
        elif spot is None:
            spot, opened = (capacity, opened), opened + 1
        placed[item] = spot[1]
        tree.add(spot[0] - sizes[item], spot[1])
    return placed


def pack_shards(
    docs: DataFrame, shards: int | None = None, capacity: int | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Give ``shards`` for a fixed number of shards of near equal bytes, or ``capacity`` (bytes) for as
    few shards of that capacity as best-fit decreasing needs; a group of equal texts larger than
    the capacity has a shard to itself. ``size`` is the text's UTF-8 bytes plus one, ``slot`` counts
    from 0 within the shard without gaps. A null text counts as an empty one; repeated rows are
    packed each; other columns are left out. Only the items' sizes reach the driver: a few
    thousand for each shard, however many documents there are.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    narrow = settled(
        docs.select(
            F.col(key),
            (F.octet_length(content).cast("long") + 1).alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("_group"),
        )
    )
    rows, total = narrow.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if shards is None and capacity is None:
        raise ValueError("give the number of shards or their capacity")
    expected = shards or max(1, -(-total // capacity))
    items = expected * ITEMS_PER_SHARD
    groups = narrow.groupBy("_group").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * items > F.lit(total)  # fewer than `items` groups can be
    bundle = F.pmod("_group", F.lit(items))
    found = (
        groups.groupBy(large.alias("alone"), F.when(large, F.col("_group")).otherwise(bundle).alias("item"))
        .agg(F.sum("bytes").alias("bytes"))
        .toPandas()
        .sort_values(["bytes", "alone", "item"], ascending=False)
    )
    found["shard"] = best_fit_decreasing(found["bytes"].tolist(), capacity or -(-total // shards), shards)

    def places(alone: bool, item: str, name: str) -> DataFrame:
        part = found.loc[found["alone"] == alone, ["item", "shard"]]
        return F.broadcast(docs.sparkSession.createDataFrame(part, "item long, shard int").toDF(item, name))

    placed = (
        narrow.withColumn("_bundle", bundle)
        .join(places(True, "_group", "_own"), "_group", "left")
        .join(places(False, "_bundle", "_shared"), "_bundle", "left")
        .select(key, "size", "text_crc32", "_group", F.coalesce("_own", "_shared").alias("shard"), F.lit(1).alias("_one"))
    )
    # Equal rows are told apart by nothing, so either may have either slot.
    numbered = running_total(placed, "shard", "_one", [key, "_group"], "slot", chunk_count(rows))
    return numbered.select(key, "size", "text_crc32", "shard", "slot")
