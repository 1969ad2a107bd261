"""Distributed union-find over 64-bit items, in joins and aggregates. No link ever leaves the cluster."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.llm.joins import Lookup

# Lookups in a broadcast table take no shuffle, so one job can climb several generations.
_JUMPS_PER_BROADCAST = 3


@dataclass(frozen=True)
class Forest:
    """Disjoint sets, each named by its smallest item. ``parents`` has ``item, parent`` for all the other items.

    Every step is stored in shared scratch space, so a lost executor repeats at most a part of one step.
    """

    parents: Lookup | None = None

    def find(
        self, rows: DataFrame, item: str, root: str, spread_by: str | None = None
    ) -> DataFrame:
        """Set the column ``root`` to the set that holds ``item``. See ``Lookup.join`` for ``spread_by``."""
        if self.parents is None:
            return rows.withColumn(root, F.col(item))
        found = self.parents.join(rows, item, "left", spread_by, parent="found")
        return found.withColumn(root, F.coalesce("found", item)).drop("found")

    def union(self, links: DataFrame, at_most: int | None = None) -> "Forest":
        """Join the sets of ``a`` and ``b`` in every row, of which there may be known to be ``at_most`` so many.

        In each round, every root hooks onto its smallest smaller neighbour, and the trees are flattened. Within two
        rounds each set that has a link joins another, so the number of rounds is logarithmic.
        """
        forest = self
        open_links = self._between_sets(links, at_most)
        while open_links.n_rows:
            smallest = open_links.rows.groupBy(F.col("b").alias("item")).agg(
                F.min("a").alias("parent")
            )
            hooks = _materialize_forest(smallest, open_links.n_rows)._flattened()
            forest = hooks if forest.parents is None else forest._followed_by(hooks)
            open_links = hooks._between_sets(open_links.rows, open_links.n_rows)
        return forest

    def _between_sets(self, links: DataFrame, at_most: int | None) -> Lookup:
        roots = self.find(
            self.find(links, "a", "root_a", spread_by="b"), "b", "root_b", spread_by="a"
        )
        return Lookup(distinct_pairs(roots, "root_a", "root_b"), "links", at_most)

    def _flattened(self) -> "Forest":
        """Jump pointers until every parent is a root. Each step at least halves the height of the trees."""
        if self.parents.join(
            self.parents.rows, "parent", "semi", spread_by="item", parent="above"
        ).isEmpty():
            return self
        ancestors = self.parents.rows
        for _ in range(_JUMPS_PER_BROADCAST if self.parents.is_small else 1):
            ancestors = self._grandparents(ancestors)
        return _materialize_forest(ancestors, self.parents.at_most)._flattened()

    def _followed_by(self, hooks: "Forest") -> "Forest":
        moved = hooks._grandparents(self.parents.rows)
        return _materialize_forest(
            moved.unionByName(hooks.parents.rows),
            self.parents.at_most + hooks.parents.at_most,
        )

    def _grandparents(self, parents: DataFrame) -> DataFrame:
        return self.find(parents, "parent", "parent", spread_by="item")


def distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """``a < b`` for each pair of different values in the two columns."""
    different = rows.filter(F.col(one) != F.col(other))
    return different.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    ).distinct()


def _materialize_forest(parents: DataFrame, at_most: int) -> Forest:
    return Forest(Lookup(parents.select("item", "parent"), "parents", at_most))
