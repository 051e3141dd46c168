"""Exact k-nearest-neighbour join between rows with missing values and a donor table, without a cross join.

Donors are partitioned into *regions* of similar rows, and each region's bounding box is recorded. A *query* (a
point and its missing column) is then resolved in two shuffles:

1. Probe one nearby *home* region. The distance to the k-th nearest donor there bounds the search radius.
2. Probe every other region whose bounding box lies within that radius, usually only a few.

The top k of all candidates are the exact neighbours. Both sides are deduplicated beforehand, and a skewed region
with many donors or many queries is split across several tasks, which keeps task size bounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode_outer,
    expr,
    flatten,
    lit,
    sort_array,
    xxhash64,
)

from churnworks.functions.values import array_of, int_array, with_sql_columns
from churnworks.operators.local_search import find_nearest_donors
from churnworks.operators.matrices import from_matrix, to_matrix
from churnworks.operators.regions import RegionMap
from churnworks.runtime import materialize
from churnworks.sources.store import Store

# Target donors per region, and bounds on the region count. The upper bound also caps the size of the sample used
# to build the regions and of the broadcast tree; beyond it, regions grow and are sharded.
REGION_DONORS = 100_000
MIN_REGIONS = 6
MAX_REGIONS = 16_384
SAMPLE_PER_REGION = 48

# Maximum donors and queries per task, subject to hash skew.
TASK_DONORS = 500_000
TASK_GAPS = 50_000

# Queries per batch when routing them to additional regions.
ROUTED_GAPS = 2_500

# A probe: one query routed to one region. Only donors within radius ``reach`` can still be among its nearest.
VISIT_SCHEMA = "point array<double>, wanted int, region int, reach double"


class SearchBudget(NamedTuple):
    """Limits for approximate search; the defaults give exact results.

    A query probes at most ``probes`` regions, and only those that could contain a donor nearer by a factor of
    ``1 + slack`` than its current k-th nearest.
    """

    probes: float = math.inf
    slack: float = 0.0


def _sample_regions(points_df: DataFrame, rows: int, width: int) -> RegionMap:
    """Derive region boundaries from a sample, as in range partitioning. The sample does not affect exact results."""
    sample_size = SAMPLE_PER_REGION * min(
        max(rows // REGION_DONORS, MIN_REGIONS), MAX_REGIONS
    )
    donor_hash = xxhash64("donor")
    sample_df = (
        points_df.where(donor_hash / 2.0**64 + 0.5 <= sample_size / max(rows, 1))
        .orderBy(donor_hash)
        .limit(2 * sample_size)
    )
    distinct_pdf = pd.DataFrame(
        to_matrix(sample_df.toArrow()["point"], width)
    ).drop_duplicates()
    return RegionMap.draw(distinct_pdf.to_numpy(), SAMPLE_PER_REGION)


def _update_leaf_stats(donors_df: DataFrame, regions: RegionMap, width: int) -> None:
    """Record each leaf's exact counts and bounding box in the tree."""
    agg_names = ("count", "min", "max")
    agg_exprs = [
        expr(f"{array_of(f'{agg}(point[{i}])' for i in range(width))} AS {agg}")
        for agg in agg_names
    ]
    leaf_stats = (
        donors_df.groupBy("leaf").agg(F.count("*").alias("size"), *agg_exprs).toArrow()
    )
    matrices = [to_matrix(leaf_stats[agg], width) for agg in agg_names]
    regions.tree.add_boxes(
        leaf_stats["leaf"].to_numpy(), leaf_stats["size"].to_numpy(), *matrices
    )


def _search_task(
    probes: pa.Table, donors: pa.Table, width: int, k: int, slack: float
) -> pa.Table:
    """Find each probe's ``nearest`` donors in this task, and tighten its ``reach`` if k are found."""
    donors = donors.sort_by("donor")
    donor_matrix = to_matrix(donors["point"], width)
    target_cols = probes["wanted"].to_numpy()
    points = to_matrix(probes["point"], width)
    reach = probes["reach"].to_numpy().copy()
    rows, donor_idx, distances = find_nearest_donors(
        donor_matrix, points, target_cols, reach, k, slack
    )

    offsets = np.searchsorted(rows, np.arange(len(points) + 1)).astype(np.int32)
    has_k_neighbours = np.diff(offsets) == k
    reach[has_k_neighbours] = distances[offsets[1:][has_k_neighbours] - 1]
    neighbours = pa.StructArray.from_arrays(
        [
            distances,
            donors["donor"].combine_chunks().take(donor_idx),
            donor_matrix[donor_idx, target_cols[rows]],
        ],
        names=["distance", "donor", "value"],
    )
    passthrough_cols = {
        name: probes[name] for name in ("point", "wanted", "region", "shard")
    }
    return pa.table(
        {
            **passthrough_cols,
            "reach": reach,
            "nearest": pa.ListArray.from_arrays(offsets, neighbours),
        }
    )


class _TaskGrid(NamedTuple):
    """Splits each region's donors into ``shards`` and its probes into ``lanes``, with one task per shard-lane pair."""

    shards: np.ndarray
    lanes: np.ndarray

    def deal(
        self, df: DataFrame, by: str, split_into: str, copied_to: str
    ) -> GroupedData:
        """Hash-partition rows on ``by`` into shards or lanes, replicating each to all tasks that process it."""
        task_counts = self.shards * self.lanes
        per_region = {
            "shards": self.shards,
            "lanes": self.lanes,
            "first_task": np.cumsum(task_counts) - task_counts,
        }
        # A literal IN list is pushed down to the scan, so a small batch of queries reads few of the saved donors.
        filtered_df = df.where(
            f"region IN ({', '.join(map(str, np.flatnonzero(task_counts))) or 'NULL'})"
        )
        grid_df = with_sql_columns(
            filtered_df,
            {
                name: f"{int_array(values)}[region]"
                for name, values in per_region.items()
            },
        )
        replicated_df = grid_df.selectExpr(
            "*",
            f"int(pmod(xxhash64({by}), {split_into}s)) AS {split_into}",
            f"explode(sequence(0, {copied_to}s - 1)) AS {copied_to}",
        )
        assigned_df = replicated_df.selectExpr(
            *df.columns, "shard", "first_task + shard * lanes + lane AS task"
        )
        return assigned_df.repartitionById(
            max(int(task_counts.sum()), 1), "task"
        ).groupBy("task")


@dataclass(frozen=True)
class DonorIndex:
    """Nearest-neighbour index. ``donors`` has one ``donor, point, region`` row per donor and view of ``regions``."""

    donors: DataFrame
    regions: RegionMap
    k: int

    @property
    def width(self) -> int:
        return self.regions.tree.known.shape[1]

    @classmethod
    def build(cls, points_df: DataFrame, rows: int, width: int, k: int) -> Self:
        """Index ``rows`` rows of ``donor, point``, where each point has ``width`` nullable numeric values."""
        regions = _sample_regions(points_df, rows, width)
        regions_bc = points_df.sparkSession.sparkContext.broadcast(regions.to_table())

        @arrow_udf("array<int>")
        def find_leaves(point: pa.Array) -> pa.Array:
            return from_matrix(
                RegionMap.from_table(regions_bc.value).leaves(to_matrix(point, width))
            )

        # Ties go to the lowest keys, so only the first k donors with the same point can ever be selected.
        # Leading with the hash lets Spark sort by a scalar instead of comparing arrays.
        duplicate_rank = (
            "row_number() OVER (PARTITION BY xxhash64(point), point ORDER BY donor)"
        )
        ranked_df = points_df.selectExpr("*", f"{duplicate_rank} AS copy")
        leaf = explode_outer(find_leaves("point")).alias("leaf")
        assigned_df = ranked_df.where(f"copy <= {k}").select("donor", "point", leaf)
        assigned_df = materialize(
            assigned_df.selectExpr("*", f"{int_array(regions.region)}[leaf] AS region")
        )
        _update_leaf_stats(assigned_df, regions, width)
        return cls(assigned_df.drop("leaf"), regions, k)

    def save(self, store: Store) -> None:
        """Save the index with donors clustered by region, so small batches read only the probed regions' files."""
        regions_df = (
            store.spark.createDataFrame(self.regions.to_table())
            .withColumn("k", lit(self.k))
            .coalesce(1)
        )
        donors_df = self.donors.repartitionByRange(
            "region", "donor"
        ).sortWithinPartitions("region")
        store.write_all({"saved_regions": regions_df, "saved_donors": donors_df})

    @classmethod
    def load(cls, store: Store) -> Self:
        nodes = store.read("saved_regions").toArrow().sort_by("node")
        return cls(
            store.read("saved_donors"),
            RegionMap.from_table(nodes),
            nodes["k"][0].as_py(),
        )

    def search(
        self, queries_df: DataFrame, effort: SearchBudget = SearchBudget()
    ) -> DataFrame:
        """Find up to k ``nearest`` donors (distance, donor, value) for each distinct query (``point, wanted``)."""
        home_results_df = materialize(
            self._visit(materialize(self._home_visits(queries_df)), effort.slack)
        )
        # Every shard's bound is valid, and using just one avoids probing a region twice.
        extra_probes_df = materialize(
            self._further_visits(home_results_df.where("shard = 0"), effort)
        )
        candidates_df = home_results_df.unionByName(
            self._visit(extra_probes_df, effort.slack).where("size(nearest) > 0")
        )
        # Each task contributes at most k candidates per query.
        top_k = F.slice(sort_array(flatten(collect_list("nearest"))), 1, self.k)
        return candidates_df.groupBy("point", "wanted").agg(top_k.alias("nearest"))

    @cached_property
    def _shared_regions(self) -> Broadcast:
        return self.donors.sparkSession.sparkContext.broadcast(self.regions.to_table())

    def _home_visits(self, queries_df: DataFrame) -> DataFrame:
        regions_bc = self._shared_regions
        width = self.width
        k = self.k

        @arrow_udf("int")
        def find_home_region(point: pa.Array, target_cols: pa.Array) -> pa.Array:
            return pa.array(
                RegionMap.from_table(regions_bc.value).home(
                    to_matrix(point, width), target_cols.to_numpy(), k
                )
            )

        return queries_df.withColumns(
            {"region": find_home_region("point", "wanted"), "reach": lit(float("inf"))}
        )

    def _further_visits(
        self, home_results_df: DataFrame, effort: SearchBudget
    ) -> DataFrame:
        regions_bc = self._shared_regions
        width = self.width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            regions = RegionMap.from_table(regions_bc.value)
            for queries in (
                batch.slice(start, ROUTED_GAPS)
                for batch in batches
                for start in range(0, len(batch), ROUTED_GAPS)
            ):
                query_fields = [
                    queries[name].to_numpy() for name in ("wanted", "region", "reach")
                ]
                points = to_matrix(queries["point"], width)
                rows, region_ids = regions.further(
                    points, *query_fields, effort.slack, effort.probes - 1
                )
                yield queries.take(rows).set_column(2, "region", pa.array(region_ids))

        return home_results_df.select("point", "wanted", "region", "reach").mapInArrow(
            route_queries, VISIT_SCHEMA
        )

    def _visit(self, probes_df: DataFrame, slack: float) -> DataFrame:
        """Cogroup the probes with their region's donors and run the local search."""
        width, k = self.width, self.k
        shard_counts = (self.regions.sizes // TASK_DONORS + 1).astype(int)
        grid = _TaskGrid(shard_counts, np.zeros_like(shard_counts))
        for region, count in probes_df.groupBy("region").count().collect():
            grid.lanes[region] = count // TASK_GAPS + 1

        grouped_probes = grid.deal(
            probes_df, by="point", split_into="lane", copied_to="shard"
        )
        grouped_donors = grid.deal(
            self.donors, by="donor", split_into="shard", copied_to="lane"
        )
        donor_type = self.donors.schema["donor"].dataType.simpleString()
        nearest_ddl = f"nearest array<struct<distance: double, donor: {donor_type}, value: double>>"
        return grouped_probes.cogroup(grouped_donors).applyInArrow(
            lambda left, right: _search_task(left, right, width, k, slack),
            f"{VISIT_SCHEMA}, shard int, {nearest_ddl}",
        )
