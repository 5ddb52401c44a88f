"""Connected components of a table of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.session import ScratchTables


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_smallest_neighbour(both), "a").where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (every link has b < a)."""
    low = _smallest_neighbour(links)
    return (
        links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(low.select("a", F.col("low").alias("b"))).distinct()
    )


def connected_components(links: DataFrame, tables: ScratchTables, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node but the smallest.

    ``links`` has two columns of ids; loops and nulls are ignored.  Alternates
    the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until the links stop
    changing: then each one leads from a node to the smallest node of its
    component.  Every round is written to the shared folder.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current, before, step = tables.write(links, f"{name}-0"), None, 0
    while True:
        state = current.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        current = tables.write(_small_star(_large_star(current)), f"{name}-{step}")
        tables.drop(f"{name}-{step - 1}")
