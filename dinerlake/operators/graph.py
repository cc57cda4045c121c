"""Connected components of records linked in pairs or through shared values.

Records that share an attribute value (an email, a phone) are linked, and
links chain. Instead of every pair of records that share a value, which
grows with the square of a popular value's records, each record is linked to
the smallest record of its value.

Links are then turned into stars, in alternating steps. A large step links
each record's larger neighbours to its smallest neighbour; a small step links
its smaller neighbours, and itself, to that one. Neither parts a component,
and together they shorten every chain by a factor in each round, so the
number of rounds grows with the logarithm of the longest chain. Lineage is
cut each round with ``DataFrame.checkpoint`` into the session's checkpoint
folder, so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame) -> DataFrame:
    """Label linked ids with the smallest id that links reach.

    ``links`` has two columns of ids, in any order and direction. Returns
    ``id`` and ``component`` for every id in a link to another one.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to"))
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("_least"))
        large = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("_least").alias("to"))
        large = large.where("id != to").distinct()
        least = large.groupBy("id").agg(F.min("to").alias("_least"))
        small = large.join(least, "id")
        small = small.where("to != _least").select(F.col("to").alias("id"), F.col("_least").alias("to"))
        pairs = small.unionByName(least.select("id", F.col("_least").alias("to"))).distinct().checkpoint()
        # Stars stay as they are, so an unchanged set of links is the end.
        row = F.xxhash64("id", "to").cast("decimal(38,0)")
        now = pairs.agg(F.count("id"), F.sum(row), F.sum(F.pmod(row, F.lit(1_000_003)))).first()
        if now == before:
            return pairs.select("id", F.col("to").alias("component"))
        before = now


def connected_components(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each record with the smallest record id of its component.

    ``records`` has one column ``id``; ``edges`` has ``id`` and ``value``
    (records without edges form their own component). Returns ``id`` and
    ``component``.
    """
    edges = edges.select("id", "value").where("value is not null").distinct()
    first = edges.groupBy("value").agg(F.min("id").alias("_first"))
    labels = component_labels(edges.join(first, "value").select("id", "_first"))
    labelled = records.select("id").distinct().join(labels, "id", "left")
    return labelled.select("id", F.coalesce("component", "id").alias("component"))
