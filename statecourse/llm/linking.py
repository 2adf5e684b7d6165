"""Find the connected components within each group without enumerating all of its pairs.

Each group is partitioned into tiles of bounded size. Within a tile, a flood fill compares each visited member only
with the unvisited ones, so a tile of near-duplicates needs one comparison and one link per member.

A few anchors are replicated to every tile of a large group. Members that end up with the dominant label form the
group's core and need no further comparison with each other. A second pass of tiles compares each non-core member
with all other members. No link is missed, and runtime is linear in group size for a large group of duplicates.

The second pass would be quadratic for a scattered group, i.e. one with more than a tile of non-core members. Callers
can handle those groups with a callback specific to their link predicate.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from statecourse.llm.batches import offsets_to_segment_ids
from statecourse.operators.joins import join_on, salted_join
from statecourse.sources.scratch import materialise

# Takes the rows of a batch of tiles and returns a function that tests one row against others in its tile, by index.
LinkPredicate = Callable[[pa.StructArray], Callable[[int, np.ndarray], np.ndarray]]

_NUM_ANCHORS = 8
# Expected sample size per full tile, used to detect groups that need more than one tile.
_SAMPLES_PER_TILE = 32
_MAX_BROADCAST_GROUPS = 100_000


def link_within_groups(
    members: DataFrame,
    predicate: LinkPredicate,
    payloads: DataFrame | None = None,
    link_scattered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (doc_id, label) with the same connected components as all matching pairs within the groups.

    ``members`` is a materialised table of ``group``, ``doc_id``, ``load`` (the fraction of a tile that the member
    occupies, at most 1) and the columns that ``predicate`` reads. If most groups are singletons, pass those
    columns as ``payloads`` keyed by ``doc_id`` instead, so that the join skips the singletons. Members
    flagged in the optional ``leads`` column are always anchors.

    ``link_scattered`` receives the members of any scattered groups, with a ``core`` column holding the id of a
    document in their group's core. It must return the links for those groups.
    """
    sample_rate = least(col("load") * _SAMPLES_PER_TILE, lit(1.0))
    sample = members.filter(_hash_fraction("size") < sample_rate)
    block_counts = sample.groupBy("group").agg(
        _num_blocks(F.sum(col("load") / sample_rate)).alias("blocks")
    )
    is_split = col("blocks").isNotNull()
    primary_tile = zeroifnull(_assign_block("blocks"))
    is_leader = col("leads") if "leads" in members.columns else lit(False)
    is_anchor = is_split & (
        is_leader
        | (_hash_fraction("anchor") < _NUM_ANCHORS * col("load") / col("blocks"))
    )
    tiled = (
        _join_group_stats(members, block_counts.filter("blocks > 1"), "left")
        .withColumn(
            "tile",
            explode(
                when(is_anchor, _index_range(col("blocks"))).otherwise(
                    array(primary_tile)
                )
            ),
        )
        .withColumns(
            {"follows": ~is_anchor, "again": is_split & (col("tile") == primary_tile)}
        )
        .drop("blocks", "leads")
    )
    if payloads is not None:
        has_peers = F.count("*").over(Window.partitionBy("group", "tile")) > 1
        candidates = (
            tiled.withColumn("company", has_peers)
            .filter("company OR again")
            .drop("company")
        )
        tiled = join_on(candidates, payloads, ["doc_id"])
    labels = materialise(_label_tile_components(tiled, predicate))
    links = labels.select("doc_id", "label")

    split_members = labels.filter("member IS NOT NULL").select(
        "group", "label", "member.*"
    )
    cores = materialise(
        _find_core_components(split_members).withColumn(
            "scattered", (col("loose") > 1) & bool(link_scattered)
        )
    )
    for (is_scattered,) in cores.select("scattered").distinct().collect():
        unresolved = _join_group_stats(
            split_members,
            cores.filter(col("scattered") == is_scattered).drop("scattered"),
            "inner",
        )
        if is_scattered:
            links = links.union(
                link_scattered(unresolved.drop("label", "firm", "loose"))
            )
        else:
            links = links.union(
                _label_tile_components(
                    _build_second_pass_tiles(unresolved), predicate
                ).select("doc_id", "label")
            )
    return links.filter("doc_id != label")


def _hash_fraction(salt: str) -> Column:
    """Hash ``doc_id``, ``group`` and ``salt`` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64("doc_id", "group", lit(salt)), 12) / 2.0**52


def _num_blocks(load: Column) -> Column:
    # Round first so that the count does not depend on floating-point summation order.
    return greatest(ceil(F.round(load, 3)), lit(1))


def _assign_block(num_blocks_col: str) -> Column:
    return floor(_hash_fraction("block") * col(num_blocks_col))


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _join_group_stats(
    members: DataFrame, group_stats: DataFrame, how: str
) -> DataFrame:
    """Join per-group statistics, using a broadcast join if there are few groups and a salted join otherwise."""
    collected_stats = group_stats.limit(_MAX_BROADCAST_GROUPS + 1).toArrow()
    if len(collected_stats) > _MAX_BROADCAST_GROUPS:
        return salted_join(members, materialise(group_stats), ["group"], how)
    return members.join(
        broadcast(group_stats.sparkSession.createDataFrame(collected_stats)),
        "group",
        how,
    )


def _find_core_components(labelled: DataFrame) -> DataFrame:
    """Return each multi-label group's ``core`` label and its core (``firm``) and non-core (``loose``) block counts."""
    label_loads = labelled.groupBy("group", "label").agg(F.sum("load").alias("load"))
    cores = label_loads.groupBy("group").agg(
        F.count("*").alias("n_labels"),
        max_by("label", "load").alias("core"),
        _num_blocks(F.max("load")).alias("firm"),
        _num_blocks(F.sum("load") - F.max("load")).alias("loose"),
    )
    return cores.filter("n_labels > 1").drop("n_labels")


def _build_second_pass_tiles(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block in its group. Core blocks are numbered last."""
    in_core = col("label") == col("core")
    block = when(in_core, col("loose") + _assign_block("firm")).otherwise(
        _assign_block("loose")
    )
    partner_blocks = _index_range(
        col("loose") + when(in_core, 0).otherwise(col("firm"))
    )
    tile = shiftleft(least(block, "partner"), 32) + greatest(block, "partner")
    paired = members.withColumn("partner", explode(partner_blocks))
    tiled = paired.withColumns({"tile": tile, "follows": in_core, "again": lit(False)})
    return tiled.drop("label", "core", "firm", "loose", "partner")


def _label_tile_components(tiled: DataFrame, predicate: LinkPredicate) -> DataFrame:
    """Label each member with the first ``doc_id`` of its component in the tile, sorting ``follows`` rows last.

    Rows flagged ``again`` are returned in full in the ``member`` struct. Other self-labelled rows are omitted.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["rows"].values
            offsets = batch["rows"].offsets.to_numpy()
            is_linked = predicate(rows)
            roots = np.arange(len(rows))
            for start, end in pairwise(offsets.tolist()):
                _flood_fill(np.arange(start, end), is_linked, roots)
            ids = rows.field("doc_id")
            emit_member = rows.field("again").to_numpy(zero_copy_only=False)
            output_indices = np.flatnonzero(
                emit_member | (roots != np.arange(len(rows)))
            )
            yield pa.record_batch(
                {
                    "group": batch["group"].take(
                        offsets_to_segment_ids(offsets)[output_indices]
                    ),
                    "doc_id": ids.take(output_indices),
                    "label": ids.take(roots[output_indices]),
                    "member": rows.take(
                        pa.array(output_indices, mask=~emit_member[output_indices])
                    ),
                }
            )

    member_struct = struct(
        "follows", "doc_id", *tiled.drop("follows", "doc_id", "group", "tile").columns
    )
    tiles = tiled.groupBy("group", "tile").agg(
        sort_array(collect_list(member_struct)).alias("rows")
    )
    member_schema = tiles.schema["rows"].dataType.elementType.simpleString()
    return tiles.mapInArrow(
        label_batches,
        f"group bigint, doc_id bigint, label bigint, member {member_schema}",
    )


def _flood_fill(
    unvisited: np.ndarray,
    is_linked: Callable[[int, np.ndarray], np.ndarray],
    roots: np.ndarray,
) -> None:
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            mask = is_linked(stack.pop(), unvisited)
            neighbours = unvisited[mask]
            unvisited = unvisited[~mask]
            roots[neighbours] = root
            stack += neighbours.tolist()
