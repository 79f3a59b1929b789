"""Exact Jaccard join of word n-gram sets over a prefix tree, and its connected components.

Two documents link when the Jaccard similarity of their n-gram sets reaches the
threshold. The join is whole: every link between different sets is found, or
its two ends are already known to be connected.

1. Equal sets become one vertex, so exact copies cost one row each.
2. Each set is cut by hash range into more segments than two similar sets can
   differ in, so any linked pair has an equal segment. Segments hold several
   n-grams, so a passage that many documents share makes no large group. Empty
   segments give no key; the few sets with so many of them that an equal pair
   could be missed also meet in their first n-grams in hash order.
3. Sets with an equal segment meet in the group of the least of them. Linked
   sets have many equal segments, so a set leaves the groups where it has too few.
   Large groups are dealt into cells of bounded size that all hold that least set.
4. In a cell, the sets, ordered by n-gram frequency, form a prefix tree. One walk
   carries the overlap with every other set along the branches, so shared
   prefixes count once, and leaves a subtree when the remaining lengths cannot
   reach the threshold or only connected sets are left.
5. Sets that did not connect to their group's least set also meet the group's
   other cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.shingles import mix, shingle_sets
from landfall.operators.joins import bounded_broadcast
from landfall.plans.common import table_path
from landfall.session import ensure_checkpoint_dir, ship_package

# n-grams that the sets in one cell of a large group hold together, about 2 MB.
CELL_SHINGLES = 1 << 18
# Two linked sets that differ in fewer n-grams than this meet in their first n-grams instead of in segments.
FEW_DIFFERENCES = 3
# The part of a key that is shuffled. Chance meetings stay rare, and the zeros take no room when compressed.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def _vertex(grams: np.ndarray) -> int:
    total = mix(grams).sum(keepdims=True) + np.uint64(len(grams))
    return int(mix(total).view(np.int64)[0]) if len(grams) else 0


def _bands(grams: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``band, cuts, equal`` of an ascending set for each size band in which the larger of two linked sets can lie.

    Segment ``i`` holds the n-grams ``cuts[i]`` to ``cuts[i + 1]``. With any linked
    set at least ``equal`` segments that are not empty are equal. Bands with few
    differences have no segments.
    """
    n = len(grams)
    for b in count(int(np.log2(n) * 2 + 1e-9)):
        low, high = (int(np.ceil(2 ** (x / 2) - 1e-9)) for x in (b, b + 1))
        if n * 100 < low * percent:
            break
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        if differ < FEW_DIFFERENCES:
            if differ > 0:
                yield b, np.zeros(1, np.int64), 0
            continue
        segments = differ + differ // 8 + 2
        where = (grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        cuts = np.searchsorted(where, np.arange(segments + 1))
        unequal = (n + min(high - 1, n * 100 // percent)) * (100 - percent) // (100 + percent)
        yield b, cuts, int(np.count_nonzero(cuts[1:] > cuts[:-1])) - unequal


def set_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of an ascending set; two different sets at ``percent`` or more similarity share one.

    Sizes fall into bands a factor of sqrt(2) apart. Two linked sets, the larger
    in a given band, have more segments than n-grams in which they differ, so
    some are equal. They can only miss each other if all of these may be empty
    in both. Such sets, and those of bands with few differences, also use the
    n-grams that come first: as many as any similar set must share one of. A set
    that can be similar to sets of higher bands has keys there too.
    """
    n, out, first = len(grams), [], False
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    for b, cuts, equal in _bands(grams, percent):
        held = cuts[1:] > cuts[:-1]
        salt = mix(np.arange(len(held), dtype=np.uint64) + np.uint64(b << 40))
        out.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + salt)[held])
        first |= equal < 1
    if first:
        out.append(grams[: n - (-(-percent * n // 100)) + 1])
    return np.concatenate(out) if out else grams[:0]


def keys_needed(grams: np.ndarray, percent: int) -> int:
    """How many of its :func:`set_keys` a set shares at least with any other set it is linked to."""
    return max(1, min((equal for _, _, equal in _bands(grams, percent)), default=1)) if len(grams) else 1


def overlap_groups(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None) -> np.ndarray:
    """Group numbers of ``sets`` under their links at ``percent`` or more Jaccard similarity.

    Sets with equal numbers in ``group``, if given, are already connected.
    """
    n = len(sets)
    group = np.arange(n) if group is None else group.copy()
    size = np.array([len(s) for s in sets])
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(-seen, kind="stable")] = np.arange(len(seen))
    owner = np.repeat(np.arange(n), size)
    held = seen[code] > 1  # the others add to no overlap
    code, owner = rank[code[held]], owner[held]
    by_gram = np.lexsort((owner, code))
    first = np.searchsorted(code[by_gram], np.arange(code.max() + 2 if len(code) else 1))
    with_gram = owner[by_gram]
    by_set = np.lexsort((code, owner))
    paths = np.split(code[by_set], np.cumsum(np.bincount(owner, minlength=n))[:-1])
    length = np.array([len(p) for p in paths])
    order = sorted(range(n), key=lambda i: paths[i].astype(">i8").tobytes())
    ordered = np.array(order)
    stack = [(0, n, 0, np.zeros(n, np.int64))]
    while stack:
        lo, hi, depth, overlap = stack.pop()
        a, b = paths[order[lo]], paths[order[hi - 1]]
        m = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:m] != b[depth:m])
        common = depth + int(differ[0]) if len(differ) else m
        members = ordered[lo:hi]
        shared = a[depth:common]
        held = first[shared + 1] - first[shared]
        places = np.repeat(first[shared + 1] - np.cumsum(held), held) + np.arange(held.sum())
        overlap += np.bincount(with_gram[places], minlength=n)
        rest = length[members].max() - common
        reach = overlap + np.minimum(length - overlap, rest)
        alive = reach * (100 + percent) >= percent * (size + size[members].min())
        if not alive.any() or len(np.unique(np.concatenate([group[alive], group[members]]))) == 1:
            continue
        ends = lo
        while ends < hi and length[order[ends]] == common:
            i = order[ends]
            linked = overlap * (100 + percent) >= percent * (size + size[i])
            linked[i] = True
            found = np.unique(group[linked])
            if len(found) > 1:
                group[np.isin(group, found)] = found[0]
            ends += 1
        if ends < hi:
            branch = np.array([paths[i][common] for i in order[ends:hi]])
            cuts = [ends, *(ends + 1 + np.flatnonzero(branch[1:] != branch[:-1])).tolist(), hi]
            for k in range(len(cuts) - 1):
                stack.append((cuts[k], cuts[k + 1], common, overlap.copy()))
    return group


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def _profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, n_shingles, vertex, needed`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _vertex(s), keys_needed(s, percent)) for s in shingle_sets(batch.column(1), width)]
            columns = [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "vertex", "needed"])

    return texts.mapInArrow(run, "id long, n_shingles long, vertex long, needed long")


def _keys(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``key, vertex`` for each key of each set; a task gives those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                keys, vertex = [np.empty(0, np.uint64)], []
                for grams in shingle_sets(batch.column(1).slice(at, 500), width):
                    v = _vertex(grams)
                    if len(grams) and v not in given:
                        given.add(v)
                        keys.append(set_keys(grams, percent))
                        vertex.append(v)
                owner = np.repeat(np.array(vertex, np.int64), [len(k) for k in keys[1:]])
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys) & KEY_BITS), pa.array(owner)], ["key", "vertex"])

    return texts.select("id", "text").mapInArrow(run, "key long, vertex long")


def _sets(texts: DataFrame, width: int, ids: DataFrame) -> DataFrame:
    """``vertex, grams`` (the set as bytes) of the documents in ``ids``; a task gives each set once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                new = {}
                for grams in shingle_sets(batch.column(0).slice(at, 500), width):
                    v = _vertex(grams)
                    if v not in given:
                        given.add(v)
                        new[v] = grams.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(new.keys(), pa.int64()), pa.array(new.values(), pa.binary())], ["vertex", "grams"])

    wanted = texts.join(ids, texts["id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    return wanted.mapInArrow(run, "vertex long, grams binary")


def _regrouped(met: DataFrame) -> DataFrame:
    """``center, vertex, keys, needed`` of the groups in ``met``, each around the least set left in it; none of one set."""
    left = met.withColumnRenamed("center", "group")
    centers = left.groupBy("group").agg(F.min("vertex").alias("center"), F.max("vertex").alias("last")).where("center <> last")
    return left.join(centers, "group").groupBy("center", "vertex").agg(F.sum("keys").alias("keys"), F.first("needed").alias("needed"))


def _possible_members(met: DataFrame, sizes: DataFrame) -> DataFrame:
    """``center, vertex`` of the groups in ``met`` without the sets that share too few keys there to be linked.

    A set is linked to none if all keys it shares are fewer than it needs. Of
    the groups that two linked sets have in common, one holds at least an equal
    part of the keys they share, so each set can leave the groups with less.
    """
    shared = met.groupBy("vertex").agg(F.sum("keys").alias("shared")).join(sizes, "vertex").where("shared >= needed")
    groups = _regrouped(met.join(shared.select("vertex", "needed"), "vertex")).checkpoint()
    places = groups.groupBy("vertex").agg(F.count("*").alias("places"))
    return _regrouped(groups.join(places, "vertex").where("keys * places >= needed").drop("places")).select("center", "vertex")


def _joined_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Walk each cell's prefix tree: ``center, cell, vertex, root`` with the least vertex connected to each.

    ``cells`` holds ``center, cell, other, vertex, known, grams``; sets of a cell whose ``known`` is true are connected.
    """

    def run(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        center = key[0].as_py()
        vertex, first = np.unique(cell.column("vertex").to_numpy(), return_index=True)
        grams = cell.column("grams").combine_chunks()
        group = np.arange(len(vertex))
        group[cell.column("known").to_numpy()[first]] = len(vertex)
        group = overlap_groups([np.frombuffer(grams[i].as_buffer(), np.uint64) for i in first.tolist()], percent, group)
        _, least, member = np.unique(group, return_index=True, return_inverse=True)  # vertices ascend, so the first is the least
        at = np.searchsorted(vertex, center)
        central = group == group[at] if at < len(vertex) and vertex[at] == center else np.zeros(len(vertex), bool)
        columns = [np.full(len(vertex), center), np.full(len(vertex), key[1].as_py(), np.int32), vertex, vertex[least][member], central]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["center", "cell", "vertex", "root", "central"])

    return cells.groupBy("center", "cell", "other").applyInArrow(
        run, "center long, cell int, vertex long, root long, central boolean"
    )


def similar_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for each row of ``docs``.

    ``n_shingles`` is the number of distinct ``width``-word n-grams (a shorter
    text is one n-gram), and ``component_id`` the least id that can be reached
    over links of at least ``percent`` hundredths Jaccard similarity, itself
    included. A null text, or one without words, has no n-grams and no links.
    Repeated ids are separate rows that share their component. A row whose id is
    null takes part like any other. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = _texts(docs, id_col, text_col)
    profiles = _profiles(texts, width, percent).checkpoint()
    # Dealt out once, for finding the keys that several sets have and for joining the sets to them.
    keys = _keys(texts, width, percent).repartition("key")
    shared = keys.groupBy("key").agg(F.min("vertex").alias("center"), F.max("vertex").alias("last"))
    shared = shared.where("center <> last").select("key", "center")
    met = keys.join(shared.hint("merge"), "key").groupBy("center", "vertex").agg(F.count("*").alias("keys")).checkpoint()

    sizes = profiles.groupBy("vertex").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("needed").alias("needed")
    )
    members = _possible_members(met, sizes).checkpoint()
    cells = bounded_broadcast(members.join(sizes, "vertex").groupBy("center").agg(
        F.ceil(F.sum("n") / F.lit(CELL_SHINGLES)).cast("int").alias("cells")
    ))
    ids = members.select("vertex").distinct().join(sizes, "vertex").select("id")
    sets = _sets(texts, width, bounded_broadcast(ids)).checkpoint()
    dealt = members.join(cells, "center").withColumn("cell", F.pmod(F.xxhash64("vertex"), "cells").cast("int"))
    dealt = dealt.where("vertex <> center").unionByName(
        cells.select("center", F.col("center").alias("vertex"), "cells", F.explode(F.expr("sequence(0, cells - 1)")).alias("cell"))
    )
    dealt = dealt.withColumn("other", F.col("cell")).withColumn("known", F.lit(False))
    # The places go to the sets, so that a set is only shuffled into its cells.
    walked = _joined_cells(sets.join(bounded_broadcast(dealt), "vertex"), percent).checkpoint()
    links = walked.select(F.col("vertex").alias("a"), F.col("root").alias("b"))

    # Sets apart from their group's least set meet the group's other cells as well.
    apart = walked.where("NOT central").join(cells.where("cells > 1"), "center").select("center", "cell", "vertex", "cells")
    if not apart.isEmpty():
        visits = apart.withColumn("other", F.explode(F.expr("sequence(0, cells - 1)"))).where("other <> cell")
        hosts = apart.select("center", "cell").distinct().join(
            walked.select("center", F.col("cell").alias("other"), "vertex", F.col("central").alias("known")), "center"
        )
        met = visits.select("center", "cell", "other", "vertex", F.lit(False).alias("known")).unionByName(
            hosts.where("other <> cell").select("center", "cell", "other", "vertex", "known")
        )
        more = _joined_cells(sets.join(bounded_broadcast(met), "vertex"), percent).checkpoint()
        links = links.unionByName(more.select(F.col("vertex").alias("a"), F.col("root").alias("b")))

    component = connected_components(links.where("a <> b")).withColumnRenamed("component", "root")
    by_vertex = sizes.join(component, "vertex", "left").select("vertex", "id", F.coalesce("root", "vertex").alias("root"))
    least = by_vertex.groupBy("root").agg(F.min("id").alias("component_id"))
    found = by_vertex.join(least, "root").select("vertex", "component_id")
    whole = profiles.select("id", "n_shingles", "vertex").join(found, "vertex", "left")
    return whole.select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    return similar_components(spark.read.parquet(table_path(source_dir, "documents")))
