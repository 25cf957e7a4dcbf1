"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbwatch.session import shared_dir


_MOST_HELD = 1 << 18


def _contracted(edges: DataFrame, most_held: int = _MOST_HELD) -> DataFrame:
    """Links that connect the same nodes as `edges`: within each partition, every
    node points to the smallest one it reaches there.

    A task holds about `most_held` nodes; if it meets more, it starts afresh and
    may give a node several links."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smaller = {}

        def smallest(node):
            while node in smaller:
                up = smaller[node]
                smaller[node] = smaller.get(up, up)
                node = up
            return node

        def links(schema: pa.Schema) -> pa.RecordBatch:
            nodes = list(smaller)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((nodes, map(smallest, nodes)), schema)], schema=schema)

        for batch in batches:
            for a, b in zip(*[c.to_pylist() for c in batch.columns]):
                a, b = smallest(a), smallest(b)
                if a != b:
                    smaller[max(a, b)] = min(a, b)
            if len(smaller) > most_held:
                yield links(batch.schema)
                smaller.clear()
        if smaller:
            yield links(batch.schema)

    return edges.mapInArrow(contract, edges.schema)


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """For each node, all `other`s and itself point to the smallest of them."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def _digest(edges: DataFrame) -> Row:
    return edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "other"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """`links` has two columns of comparable values.  Returns (node, root), one
    row per linked node except roots; root is the smallest node it reaches.

    Tasks first contract the links they hold, which settles a table of a few
    partitions.  Then each round points every node's larger neighbours, then its
    smaller ones, at the smallest neighbour, until nothing changes.  The table never
    grows, rounds grow with the logarithm of a component's size, and each is written
    to the shared checkpoint folder, so a lost executor costs one round at most."""
    shared_dir(links.sparkSession)
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges = _contracted(_contracted(edges).distinct()).distinct().checkpoint()
    before, now = None, _digest(edges)
    while now != before and now.n:
        both = edges.union(edges.select("other", "node"))
        large = (_toward_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _toward_smallest(large)
        edges = (small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .union(small.select("node", F.col("least").alias("other")))
                 .where("node != other").distinct().checkpoint())
        before, now = now, _digest(edges)
    return edges.select("node", F.col("other").alias("root"))
