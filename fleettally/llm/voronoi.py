"""Exact set similarity join using Voronoi partitioning under Jaccard distance.

A *region* contains *home* sets, which are assigned to it, and *guest* sets, which are replicas. It
covers the home-home and home-guest pairs. Pivots partition a region into Voronoi cells, with each
home set assigned to its nearest pivot. By the triangle inequality, a set within the join radius of
one of a cell's home sets is at most twice that radius farther from the cell's pivot than from its
own, so sets within that margin are replicated to the cell as guests. Home sets are replicated only
to lower-numbered cells, so each pair is compared once.

Each cell becomes a region. Spark partitions regions recursively until each fits in a task, where
partitioning continues in memory. A region so dense that its cells retain nearly all of its sets is
split into tiles (pairs of blocks) instead.

The distance between two sets depends only on their sizes and their symmetric difference. Each set
is therefore delta-encoded against the elements found in most of its region's pivots, which leaves
little to shuffle for near-duplicates. The sets with the smallest deltas form a *core*: they all
match each other, so their links (matches) are counted without comparing them.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleettally.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from fleettally.llm.frames import materialize
from fleettally.session import get_parallelism
from fleettally.sources.folder import Folder

PIVOTS = 5
SMALLEST_DIVIDED = 48
# A cell that retains more than this fraction of its region's sets is not worth partitioning again.
STUCK_SHARE = 0.75
# Fixed overhead added to each set's element count, which also bounds the number of sets per region.
SET_WEIGHT = 256

_ROUNDING = 1e-9
_SET = ["size", "elements"]
_MEMBER = ["node", "copies", *_SET]


def join_regions(
    members: DataFrame, threshold: Fraction, region_weight: int, scratch_folder: Folder
) -> DataFrame:
    """Run a similarity self-join within each region, without materializing the pairs.

    ``members`` has ``region``, a unique ``node``, its distinct ``elements`` and the number of
    ``copies`` it represents. Each set with a match gets one or more result rows with its ``node``,
    a ``root`` in the same connected component, and ``links``, which sum to its matches' copies.
    """
    initial_columns = {"size": F.size("elements"), "home": lit(True), "above": lit(0)}
    current_level = members.withColumns(initial_columns).select(
        "region", *_MEMBER, "home", "above"
    )
    leaves, core_links = [], []
    while True:
        current_level = materialize(current_level, scratch_folder).withColumn(
            "guests_only", lit(False)
        )
        oversized = materialize(
            _find_oversized_regions(current_level, threshold, region_weight),
            scratch_folder,
        )
        if oversized.isEmpty():
            leaves.append(current_level)
            break
        dense_members = current_level.join(oversized.filter("stuck"), "region")
        leaves += [
            current_level.join(oversized, "region", "anti"),
            _partition_into_tiles(dense_members, _in_core(threshold)),
        ]
        core_links.append(_core_links(dense_members.filter(_in_core(threshold))))
        splittable = oversized.filter("NOT stuck")
        if splittable.isEmpty():
            break
        current_level = _partition_into_cells(
            current_level.join(splittable, "region"), float(1 - threshold)
        )

    def join_region(region: pa.Table) -> pa.Table:
        return _join_in_memory(region, threshold)

    leaf_links = (
        reduce(DataFrame.unionByName, (leaf.drop("above") for leaf in leaves))
        .repartition(get_parallelism(members.sparkSession), "region")
        .groupBy("region")
        .applyInArrow(join_region, "node long, root long, links long")
    )
    return reduce(DataFrame.union, core_links, leaf_links)


def assign_cells(
    distances: np.ndarray, home: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's set indices and home mask, given a pivot-by-set distance matrix."""
    nearest_pivot = distances.argmin(axis=0)
    max_distance = distances.min(axis=0) + 2 * radius + _ROUNDING
    for cell, distance in enumerate(distances):
        indices = np.flatnonzero(
            (distance <= max_distance) & (~home | (nearest_pivot >= cell))
        )
        yield indices, (home & (nearest_pivot == cell))[indices]


def _in_core(threshold: Fraction) -> Column:
    """Return whether a set has few enough stored elements to match every other such set."""
    numerator, denominator = threshold.as_integer_ratio()
    stored_size = F.size("elements").cast("long")
    size = col("size").cast("long")
    return stored_size * (denominator + numerator) <= size * (denominator - numerator)


def _find_oversized_regions(
    members: DataFrame, threshold: Fraction, region_weight: int
) -> DataFrame:
    """Return statistics for the regions that need multiple task-sized ``blocks``."""
    in_core = _in_core(threshold)
    home = col("home")
    weight = F.size("elements") + SET_WEIGHT

    def count_blocks(condition: Column) -> Column:
        required_blocks = ceil(F.sum(when(condition, weight)) / region_weight)
        return least(required_blocks, count_if(condition)).cast("int")

    region_stats = members.groupBy("region").agg(
        count("*").alias("sets"),
        count_blocks(lit(True)).alias("blocks"),
        count_blocks(~in_core).alias("outer_blocks"),
        count_blocks(in_core).alias("core_blocks"),
        F.max("above").between(1, count("*") / STUCK_SHARE).alias("stuck"),
        bool_or(~home).alias("has_guests"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.sum(when(in_core & home, col("copies"))).alias("core_home_copies"),
        F.min(when(in_core & home, col("node"))).alias("core_root"),
    )
    return region_stats.filter("blocks > 1")


def _hash_to_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col)).cast("int")


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(when(num_blocks > 0, sequence(lit(0), num_blocks - 1)))


def _partition_into_cells(members: DataFrame, radius: float) -> DataFrame:
    """Partition regions of any size into Voronoi cells, replicating the pivots to each block."""
    sample_hash = xxhash64("node", "region")
    pivots = (
        members.groupBy(
            "region", "blocks", pmod(sample_hash, lit(PIVOTS)).alias("number")
        )
        .agg(min_by(struct(_SET), sample_hash).alias("pivot"))
        .withColumn("for", _explode_blocks(col("blocks")))
        .select(col("region").alias("of"), "for", "number", "pivot.*")
    )
    blocks = members.select(
        "region", "sets", *_MEMBER, "home", _hash_to_block("blocks").alias("block")
    )

    def partition_block(block: pa.Table, block_pivots: pa.Table) -> pa.Table:
        block_pivots = block_pivots.sort_by("number").select(_SET)
        sets = _Sets.of(
            pa.concat_tables(
                [block_pivots, block.select(_SET)], promote_options="default"
            )
        )
        distances = sets.distances_from(range(len(block_pivots)), radius)[
            :, len(block_pivots) :
        ]
        cells = assign_cells(distances, block["home"].to_numpy(), radius)
        output_rows = block.drop_columns(["elements", "home", "block"])
        output_rows = output_rows.append_column(
            "elements", _diff_from_pivot_majority(block, block_pivots)
        )
        return pa.concat_tables(
            output_rows.take(indices)
            .append_column("home", pa.array(home))
            .append_column("cell", pa.array(np.full(len(indices), cell)))
            for cell, (indices, home) in enumerate(cells)
        )

    return (
        blocks.groupBy("region", "block")
        .cogroup(pivots.groupBy("of", "for"))
        .applyInArrow(
            partition_block,
            blocks.drop("block").schema.toNullable().add("cell", "long"),
        )
        .withColumns({"region": concat_ws("/", "region", "cell"), "above": col("sets")})
        .drop("cell", "sets")
    )


def _diff_from_pivot_majority(sets: pa.Table, pivots: pa.Table) -> pa.Array:
    """Return each set's symmetric difference with the elements in most pivots (at least two)."""
    values, pivot_counts = np.unique(
        flatten_lists(pivots["elements"])[0], return_counts=True
    )
    majority_elements = values[2 * pivot_counts > max(len(pivots), 2)]
    elements, offsets = flatten_lists(sets["elements"])
    deltas = [
        np.setxor1d(row, majority_elements, True)
        for row in np.split(elements, offsets[1:-1])
    ]
    return pa.array(deltas[: len(sets)], pa.list_(pa.int64()))


def _core_links(core_members: DataFrame) -> DataFrame:
    """Count links within each core: home sets link to all others, guests only to home sets."""
    home_links = when(col("home"), col("core_copies") - col("copies"))
    link_counts = core_members.select(
        "node", "core_root", coalesce(home_links, "core_home_copies").alias("links")
    )
    return link_counts.filter("links > 0")


def _partition_into_tiles(members: DataFrame, in_core: Column) -> DataFrame:
    """Split regions into tiles: one small region per pair of a home block and a guest block.

    A block's home sets are compared with each other in only one tile; its other tiles are marked
    ``guests_only``. Core sets get separate blocks, numbered last and never paired with each other.
    """
    outer_blocks = col("outer_blocks")
    other_block = col("other")
    home = col("home")
    block = when(in_core, outer_blocks + _hash_to_block("core_blocks")).otherwise(
        _hash_to_block("outer_blocks")
    )
    num_paired_blocks = when(in_core, outer_blocks).otherwise(
        outer_blocks + col("core_blocks")
    )

    def make_tile_key(home_block: Column, guest_block: Column) -> Column:
        return struct(home_block.alias("host"), guest_block.alias("visitor"))

    home_tile = when(
        home & ((other_block >= block) | col("has_guests")),
        make_tile_key(block, other_block),
    )
    guest_tile = when(~home | (other_block < block), make_tile_key(other_block, block))
    return (
        members.withColumn("other", _explode_blocks(num_paired_blocks))
        .select(
            "region",
            *_MEMBER,
            posexplode(array(home_tile, guest_tile)).alias("role", "tile"),
        )
        .filter(col("tile").isNotNull())
        .select(
            concat_ws(":", "region", "tile.host", "tile.visitor").alias("region"),
            *_MEMBER,
            (col("role") == 0).alias("home"),
            (col("tile.host") != col("tile.visitor")).alias("guests_only"),
        )
    )


class _Sets:
    """Selected ``rows`` of a region, with original set ``sizes`` and stored element ``codes``."""

    def __init__(
        self,
        rows: np.ndarray,
        sizes: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self.rows = rows
        self._sizes = sizes
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        # Append an unused sentinel code so ``reduceat`` in ``compare`` handles an empty last set.
        self._codes = np.append(codes, codes.max(initial=0) + 1)
        self._marks = np.zeros(self._codes[-1] + 1, np.int32)

    @classmethod
    def of(cls, table: pa.Table) -> "_Sets":
        elements, offsets = flatten_lists(table["elements"])
        codes = (
            pa.array(elements).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        return cls(
            np.arange(len(table)),
            table["size"].to_numpy().astype(np.int64),
            codes,
            offsets,
        )

    def take(self, indices: np.ndarray) -> "_Sets":
        lengths = self._lengths[indices]
        codes = self._codes[concat_ranges(self._offsets[indices], lengths)]
        return _Sets(
            self.rows[indices], self._sizes[indices], codes, lengths_to_offsets(lengths)
        )

    def compare(self, index: int, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union sizes of set ``index`` with each set from ``first`` on."""
        query_codes = self._codes[self._offsets[index] : self._offsets[index + 1]]
        start = self._offsets[first]
        self._marks[query_codes] = 1
        hits = self._marks.take(self._codes[start:])
        self._marks[query_codes] = 0
        overlaps = np.add.reduceat(
            hits, self._offsets[first:-1] - start, dtype=np.int32
        )
        lengths = self._lengths[first:]
        size_sums = self._sizes[first:] + self._sizes[index]
        diff_sizes = lengths + len(query_codes) - 2 * np.minimum(overlaps, lengths)
        return (size_sums - diff_sizes) >> 1, (size_sums + diff_sizes) >> 1

    def distances_from(self, pivots: Sequence[int], radius: float) -> np.ndarray:
        """Return a distance row per pivot, skipping any too near an earlier one to split sets."""
        distances = []
        for pivot in pivots:
            if all(previous_row[pivot] > 2 * radius for previous_row in distances):
                distances.append(1 - np.divide(*self.compare(pivot)))
        return np.array(distances)


def _find_links_directly(
    sets: _Sets, home: np.ndarray, threshold: Fraction, guests_only: bool = False
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, matching rows)`` by brute-force comparison, reporting each link once."""
    sets = sets.take(np.argsort(~home, kind="stable"))
    num_home_sets = home.sum()
    for index in range(num_home_sets):
        if (first := num_home_sets if guests_only else index + 1) < len(home):
            intersection, union = sets.compare(index, first)
            is_match = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield sets.rows[index], sets.rows[first:][is_match]


def _find_links_by_cell(
    sets: _Sets, home: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """Yield the same links as ``_find_links_directly`` by recursively partitioning into cells."""
    num_sets, radius = len(home), float(1 - threshold)
    if num_sets < SMALLEST_DIVIDED or home.sum() <= PIVOTS:
        yield from _find_links_directly(sets, home, threshold)
        return
    pivots = np.random.default_rng(num_sets).choice(
        np.flatnonzero(home), PIVOTS, replace=False
    )
    for indices, home_mask in assign_cells(
        sets.distances_from(pivots, radius), home, radius
    ):
        find_links = (
            _find_links_directly
            if len(indices) > STUCK_SHARE * num_sets
            else _find_links_by_cell
        )
        yield from find_links(sets.take(indices), home_mask, threshold)


def _join_in_memory(region: pa.Table, threshold: Fraction) -> pa.Table:
    nodes = region["node"].to_numpy()
    copies = region["copies"].to_numpy()
    find_links = (
        partial(_find_links_directly, guests_only=True)
        if region["guests_only"][0].as_py()
        else _find_links_by_cell
    )
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for row, matches in find_links(
        _Sets.of(region), region["home"].to_numpy(), threshold
    ):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.union1d(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
