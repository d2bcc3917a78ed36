"""Deal rows to shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` from a hash of the row's key and the child's
path, and the least draw wins. A child's share follows its weight, and a change of weights moves
rows only within and into the subtrees that changed. A new region takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from harmonia.llm.tables import with_positions

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 3) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, filling one rack and region after the other.

    One more shard takes rows only into itself if it opens a new region, as each 12th does by
    default. Otherwise its region gains weight and its neighbours there get new rows too.
    """
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(rack // racks, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _drawn(key: Column, children: dict, path: str) -> Column:
    """The child with the least weighted draw, then the winner within it."""
    heavy = {name: node for name, node in children.items() if _weight(node) > 0}
    draws = []
    for name, node in heavy.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / _weight(node)).alias("draw"), F.lit(name).alias("name")))
    won = F.array_min(F.array(*draws))["name"] if len(draws) > 1 else draws[0]["name"]
    if not isinstance(next(iter(heavy.values())), dict):
        return won
    result = None
    for name, node in heavy.items():
        inner = _drawn(key, node, f"{path}/{name}")
        result = F.when(won == name, inner) if result is None else result.when(won == name, inner)
    return result


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key. A NULL key has a shard too. Shards without weight get nothing."""
    return _drawn(key, tree, "").cast("int")


def with_shards(rows: DataFrame, tree: Tree, id_col: str = "doc_id", spread: int = 256) -> DataFrame:
    """Add ``shard`` and ``slot``, a number from 0 without gaps within the shard.

    ``rows`` is read twice: pass a stored table of few columns. Rows that repeat an id share its
    shard and have slots of their own. Columns of these two names are replaced.
    """
    return with_positions(rows.withColumn("shard", shard_of(F.col(id_col), tree)), ["shard"],
                          F.pmod(F.xxhash64(F.lit("slot"), F.col(id_col)), F.lit(spread)), [F.col(id_col)], "slot")
