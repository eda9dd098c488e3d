"""Weighted rendezvous hashing over a tree of regions, racks and shards, in pure Spark SQL.

At each level, every child draws an exponential waiting time from a hash of the key and the child's
name, divided by its weight. The key is routed to the child with the smallest draw (based on Weil et
al., 2006). Siblings draw independently, so a weight change moves keys only into subtrees that
gained weight or out of those that lost weight, never between two unchanged subtrees.

A vacant shard takes part in the draw but receives no keys. Because the exponential distribution is
memoryless, a branch whose winning shard is vacant simply adds the delay until its first open shard.
Filling a vacancy thus moves keys only into that shard, and vacating a shard moves only its keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import column, pack_row, uniform, unpack_row
from panelcast.llm.prefix_sums import (
    hash_range,
    range_offsets,
    split_crowded_ranges,
    with_amount_before,
)


@dataclass(frozen=True)
class Shard:
    """Leaf node that receives a weighted share of its parent's keys, unless ``vacant``."""

    number: int
    weight: float = 1.0
    vacant: bool = False

    @property
    def name(self) -> str:
        """The shard name, used to seed its hash draws."""
        return f"shard-{self.number}"

    @property
    def is_open(self) -> bool:
        """Whether the shard accepts keys."""
        return self.weight > 0 and not self.vacant


@dataclass(frozen=True)
class Branch:
    """Internal node (region, rack or root) with the total weight of its children by default.

    Setting ``pinned`` fixes the weight, so changes within the subtree move no keys in or out of it.
    """

    name: str
    children: Sequence["Branch | Shard"]
    pinned: float | None = None

    @property
    def weight(self) -> float:
        """The weight relative to sibling nodes, or 0 if no child has positive weight."""
        total = sum(max(child.weight, 0) for child in self.children)
        return total if self.pinned is None or not total else self.pinned

    @property
    def is_open(self) -> bool:
        """Whether any shard in this subtree accepts keys."""
        return self.weight > 0 and any(child.is_open for child in self.children)

    def nodes(self) -> Iterator["Branch | Shard"]:
        """Yield this branch and all of its descendants."""
        yield self
        for child in self.children:
            yield from child.nodes() if isinstance(child, Branch) else [child]


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> Branch:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order.

    The last region is padded with vacant shards. At any shard count, a new shard therefore takes an
    equal share of keys from every existing shard, and no other keys move.
    """

    def group_nodes(level: str, nodes: list, size: int) -> list[Branch]:
        starts = range(0, len(nodes), size)
        return [Branch(f"{level}-{i // size}", nodes[i : i + size]) for i in starts]

    n_vacant = -n_shards % (shards_per_rack * racks_per_region)
    leaves = [Shard(i, vacant=i >= n_shards) for i in range(n_shards + n_vacant)]
    racks = group_nodes("rack", leaves, shards_per_rack)
    return Branch("root", group_nodes("region", racks, racks_per_region))


def shard_of(key: Column, tree: Branch) -> Column:
    """Return the shard number for a key. Null keys are routed like any other value.

    Each tree level is a single constant array, so routing a key costs one draw per child along its
    path, plus one per child of a branch with vacancies.
    """
    names = [node.name for node in tree.nodes()]
    if len(set(names)) < len(names) or not tree.is_open:
        raise ValueError("a tree needs distinct names and a shard of positive weight")

    level, node_idx = [tree], F.lit(0)
    while any(isinstance(node, Branch) for node in level):
        next_level, choices = [], []
        for node in level:
            children = node.children if isinstance(node, Branch) else [node]
            children = [child for child in children if child.is_open]
            choices.append(
                F.array(
                    *(
                        _child_struct(c, i)
                        for i, c in enumerate(children, len(next_level))
                    )
                )
            )
            next_level += children
        level, node_idx = next_level, _select_child_index(
            key, F.array(*choices)[node_idx], next_level
        )
    return F.lit([shard.number for shard in level])[node_idx]


def assign_shards(documents: DataFrame, tree: Branch, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard in key-hash order.

    The shard depends only on the key and the tree. No other column is read, so null, empty or long
    text has no effect. Rows with equal or null keys share a shard and get adjacent slots. Slots are
    computed per hash range, so no task holds an entire shard or all rows of a hot key. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input gives empty output.
    """
    key_hash = F.xxhash64(column(key), F.lit("slot"))
    sharded_df = documents.select(
        pack_row(),
        F.struct(shard_of(column(key), tree).alias("shard")).alias("group"),
        hash_range(documents.sparkSession, key_hash).alias("range"),
        key_hash.alias("position"),
        F.lit(1).alias("amount"),
    )
    sharded_df = split_crowded_ranges(sharded_df, "position")
    indexed_df = with_amount_before(
        sharded_df, range_offsets(sharded_df), "position", F.col("row").getField(key)
    )
    return unpack_row(
        indexed_df, {"shard": F.col("group.shard"), "slot": F.col("before")}
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    partitioned_df = sharded_df.repartition(
        "shard", F.expr(f"slot DIV {int(rows_per_file)}")
    )
    writer = partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _select_child_index(
    key: Column, children: Column, level: Sequence[Branch | Shard]
) -> Column:
    """Return the index in ``level`` of the child with the shortest wait for an open shard."""

    def score_child(child: Column) -> Column:
        name = child["name"]
        delays = [
            F.when(name == node.name, _open_shard_delay(key, node))
            for node in level
            if _redistributes_vacancy(node)
        ]
        wait_time = _exponential_draw(key, name, child["weight"]) + F.coalesce(
            *delays, F.lit(0.0)
        )
        return F.struct(wait_time, child["place"])

    return F.array_min(F.transform(children, score_child))["place"]


def _exponential_draw(key: Column, name: Column, weight: Column | float) -> Column:
    return -F.log(uniform(key, name)) / weight


def _redistributes_vacancy(node: Branch | Shard) -> bool:
    """Return whether a node is an open branch that redistributes a vacancy's keys tree-wide."""
    if isinstance(node, Shard) or node.pinned is not None or not node.is_open:
        return False
    return any(
        _redistributes_vacancy(child) or (child.weight > 0 and not child.is_open)
        for child in node.children
    )


def _open_shard_delay(key: Column, branch: Branch) -> Column:
    """Return the waiting time between a branch's earliest shard and its earliest open shard."""
    draws, open_times = [], []
    for child in branch.children:
        if child.weight > 0:
            draws.append(_exponential_draw(key, F.lit(child.name), child.weight))
        if child.is_open:
            open_times.append(
                draws[-1] + _open_shard_delay(key, child)
                if _redistributes_vacancy(child)
                else draws[-1]
            )
    return F.array_min(F.array(*open_times)) - F.array_min(F.array(*draws))


def _child_struct(node: Branch | Shard, place: int) -> Column:
    return F.struct(
        F.lit(node.name).alias("name"),
        F.lit(float(node.weight)).alias("weight"),
        F.lit(place).alias("place"),
    )
