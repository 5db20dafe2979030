"""Sharding by weighted rendezvous hashing over regions, racks and shards, after Weil et al., "CRUSH", SC 2006.

At each level of the tree, every child gets an exponential draw from a hash of the row's key and the child's
name, divided by the child's weight. The child with the lowest draw is selected, with probability proportional
to its weight. Changing a weight moves rows only into or out of the subtrees that contain it.

Locations can be reserved for future shards. A subtree with vacancies adds a delay to its draw: the gap between
the earliest arrival of an occupied location and that of any location. Exponential draws are memoryless, so
occupied shards still get exactly their shares, and filling a location moves rows only into the new shard.
"""

import itertools
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from pricelens.llm.numbering import with_row_number

_LEVELS = 3
_NODE_FIELDS = "name: string, weight: double, vacancies: boolean"
_TREE_SCHEMA = f"array<struct<{_NODE_FIELDS}, below: array<struct<{_NODE_FIELDS}, below: array<struct<{_NODE_FIELDS}, shard: int>>>>>>"


@dataclass(frozen=True)
class ShardLocation:
    """A named location in a rack. `shard` is its shard id, or None if the location is only reserved."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0


def even_layout(
    shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[ShardLocation]:
    """Build a layout of equally weighted shards 0 to `shards - 1`, reserving the rest of the last region.

    For any shard count, adding one shard moves rows only into the new shard.
    """
    per_region = shards_per_rack * racks_per_region
    return [
        ShardLocation(
            f"region{n // per_region}",
            f"rack{n // shards_per_rack}",
            f"place{n}",
            n if n < shards else None,
        )
        for n in range(math.ceil(shards / per_region) * per_region)
    ]


def _build_nodes(locations: Sequence[ShardLocation], level: int = 1) -> list[dict]:
    def get_path(location: ShardLocation) -> tuple[str, ...]:
        return (location.region, location.rack, location.name)[:level]

    nodes = []
    for path, group in itertools.groupby(sorted(locations, key=get_path), get_path):
        leaves = list(group)
        node = {
            "name": json.dumps(path),
            "weight": math.fsum(location.weight for location in leaves),
            "vacancies": any(location.shard is None for location in leaves),
        }
        nodes.append(
            node
            | (
                {"shard": leaves[0].shard}
                if level == _LEVELS
                else {"below": _build_nodes(leaves, level + 1)}
            )
        )
    return nodes


def _weighted_draw(key: Column, node: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key, node["name"]), 12) + 0.5) / float(
        1 << 52
    )
    return -log(uniform) / node["weight"]


def _arrival_time(key: Column, node: Column, level: int) -> Column:
    """Return the node's draw plus the delay from its vacant locations, or infinity if it has no shard."""
    if level == _LEVELS:
        delay = lit(math.inf)
    else:
        min_arrival = array_min(
            transform(node["below"], lambda child: _arrival_time(key, child, level + 1))
        )
        delay = min_arrival - array_min(
            transform(node["below"], lambda child: _weighted_draw(key, child))
        )
    return _weighted_draw(key, node) + when(node["vacancies"], delay).otherwise(0.0)


def _select_shard(key: Column, nodes: Column, level: int) -> Column:
    arrivals = transform(
        nodes,
        lambda node, index: struct(
            _arrival_time(key, node, level), index.alias("index")
        ),
    )
    selected = get(nodes, array_min(arrivals)["index"])
    if level == _LEVELS:
        return selected["shard"]
    # Binding to a lambda argument evaluates the selection once, however often the next level references it.
    return transform(
        array(selected["below"]),
        lambda children: _select_shard(key, children, level + 1),
    )[0]


def shard_of(key: Column | str, layout: Sequence[ShardLocation]) -> Column:
    """Return the shard id for `key`, determined only by the key's string value and the layout."""
    if all(location.shard is None for location in layout):
        raise ValueError("The layout holds no shard")
    if not all(0 < location.weight < math.inf for location in layout):
        raise ValueError(
            "Weights must be positive; to drain a shard, leave its place reserved"
        )
    if len(
        {(location.region, location.rack, location.name) for location in layout}
    ) < len(layout):
        raise ValueError("Two places in one rack have the same name")
    key = col(key) if isinstance(key, str) else key
    return _select_shard(
        key.cast("string"),
        from_json(lit(json.dumps(_build_nodes(layout))), _TREE_SCHEMA),
        1,
    )


def assign_shards(
    df: DataFrame, layout: Sequence[ShardLocation], key: str = "doc_id"
) -> DataFrame:
    """Add or replace the `shard` column, without a shuffle.

    Only the key is read, so null, empty and long texts have no effect. Rows with equal keys go to the same
    shard, as do all rows with a null key. Empty input gives empty output.
    """
    return df.withColumn("shard", shard_of(key, layout))


def with_slots(
    sharded_df: DataFrame, keys: Sequence[str] = ("doc_id",), lanes: int = 4096
) -> DataFrame:
    """Add or replace `slot`, a contiguous zero-based row number within each shard, ordered by a hash of `keys`.

    Duplicate rows get separate slots. Up to `lanes` tasks process each shard, even under heavy key skew.
    """
    return with_row_number(sharded_df, "slot", "shard", keys, lanes)


def write_shards(
    df: DataFrame, layout: Sequence[ShardLocation], path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new Parquet table partitioned by shard, in evenly sized files."""
    assign_shards(df, layout, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
