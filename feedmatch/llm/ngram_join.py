"""Exact Jaccard join of documents on word shingles, by grouped prefix filtering.

Two sets that are similar enough share an element among the first few of each, in any
order that holds for all sets. The order used puts shingles last that many documents share.
Documents whose first shingles and size are the same form one group; only groups are
compared, on the shingles they share, and what remains is expanded to its members and
verified on whole sets.

The work runs in two passes. In the first each group tries one other group at a time, which
gathers sets of near copies without listing their pairs. The second compares only what the
first left apart, so that no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.components import components
from feedmatch.llm.shingles import mix, shingle_hashes, shingle_sets, text_chunks, word_hashes
from feedmatch.llm.stored import sent_if_small, stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

SIMILARITY_PERCENT = 75
#: Shingle frequencies are counted in this many cells, whatever the input's size.
CELL_BITS, PART_BITS = 20, 14
#: First shingles that one task compares.
BLOCK_ROWS = 200_000
#: Pairs of groups that a task looks at together, and those that it holds before it passes them on.
PAIR_ROWS, HELD_PAIRS = 1 << 17, 1 << 18
#: The groups on a shingle that more groups hold are compared in parts of this size, each two parts in one task.
CROWD = 4_000
#: Times that each group tries the likeliest of a few others before all that remain are compared.
TURNS = 2
PARTNERS = 16
#: Groups on a shingle that more groups hold are looked at in the second pass only.
FEW_HOLDERS = 8
SALTS = 64
#: Columns of 64 bits that outline a whole set where pairs are looked for.
OUTLINE = [f"outline_{k}" for k in range(8)]
#: Bits of the finer sketch of a whole set that pairs are checked by afterwards.
SKETCH_BITS = 2048
#: Stands for a null id.
NO_ID = -(1 << 63)

_SET = [("doc_id", "<i8"), ("n", "<i8"), ("set_id", "<i8"), ("group_id", "<i8"), ("last", "<i8"), ("outline", "<i8", len(OUTLINE))]


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _sum_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(1 << PART_BITS, np.int64)
    for counts in table["counts"]:
        total += np.frombuffer(counts.as_buffer(), np.int64)
    return pa.table({"part": table["part"][:1], "salt": table["salt"][:1], "counts": [total.tobytes()]})


def shingle_levels(documents: DataFrame) -> tuple[np.ndarray, int]:
    """How common the shingles of each cell are, as steps above the mean, and their total.

    Counts cover all texts. They are summed in tables of a fixed size, first per salt.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, salt = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                hashes, _ = shingle_hashes(*word_hashes(data, offsets))
                np.add.at(total, _cells(hashes), 1)
                salt = (salt + len(data)) % SALTS
        if total.any():
            parts = total.reshape(-1, 1 << PART_BITS)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()),
                                              "salt": pa.array([salt] * len(parts), pa.int32()),
                                              "counts": [p.tobytes() for p in parts]})

    schema = "part int, salt int, counts binary"
    sums = (documents.select("text").mapInArrow(count, schema)
            .groupBy("part", "salt").applyInArrow(_sum_counts, schema)
            .groupBy("part").applyInArrow(_sum_counts, schema))
    total = np.zeros((1 << CELL_BITS - PART_BITS, 1 << PART_BITS), np.int64)
    for row in sums.collect():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    total = total.ravel()
    steps = np.log2(np.maximum(total / (2 * max(1.0, total.mean())), 0.5)) + 1
    return np.minimum(np.ceil(steps), 31).astype(np.uint8), int(total.sum())


def _ranked(levels: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Turns hashes into positive numbers that sort common shingles last."""
    return lambda h: (levels[_cells(h)].astype(np.uint64) << np.uint64(58)) | (h & np.uint64((1 << 58) - 1))


def _names(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Ids of sets by their elements up to ``end``, from running sums of mixed hashes."""
    return mix(mix(sums[end] - sums[begin[:-1]]) + np.diff(begin).astype(np.uint64)).view(np.int64)


def _sketches(hashes: np.ndarray, begin: np.ndarray, bits: int) -> np.ndarray:
    """One row of 64-bit words per set, in which every element flips one of ``bits`` bits."""
    n = np.diff(begin)
    bit = np.repeat(np.arange(len(n)) * bits, n) + (hashes % np.uint64(bits)).astype(np.int64)
    flipped = np.bincount(bit, minlength=len(n) * bits).astype(np.uint8) & 1
    return np.packbits(flipped).view(np.int64).reshape(len(n), bits // 64)


def _prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many first elements of a set of ``n`` must hold one of any partner's."""
    return np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)


def _blocks(levels: np.ndarray, blocks: int, percent: int):
    """Per batch: one row per block of first shingles, and one of what each document's set is."""
    names = ["block", "shingles", "groups", "places", "sets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            sets, shingles, groups, places = [], [], [], []
            for first, hashes, begin in shingle_sets(batch["text"], _ranked(levels)):
                n = np.diff(begin)
                took = _prefix(n, percent)
                sums = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mix(hashes), out=sums[1:])
                rows = np.zeros(len(n), _SET)
                rows["doc_id"], rows["n"] = ids[first:first + len(n)], n
                rows["set_id"], rows["group_id"] = _names(sums, begin, begin[1:]), _names(sums, begin, begin[:-1] + took)
                if len(hashes):
                    rows["last"] = np.where(n > 0, hashes[np.maximum(begin[:-1] + took - 1, 0)], 0)
                rows["outline"] = _sketches(hashes, begin, 64 * len(OUTLINE))
                sets.append(rows)
                place = np.arange(took.sum()) - np.repeat(np.cumsum(took) - took, took)
                shingles.append(hashes[np.repeat(begin[:-1], took) + place])
                groups.append(np.repeat(rows["group_id"], took))
                places.append(place.astype(np.int32))
            if not sets:
                continue
            rows = np.concatenate(sets)
            shingles, groups, places = map(np.concatenate, (shingles, groups, places))
            _, one = np.unique(rows["group_id"], return_index=True)
            lengths = _prefix(rows["n"], percent)
            once = np.zeros(len(rows), bool)
            once[one] = True
            keep = np.repeat(once, lengths)
            shingles, groups, places = shingles[keep], groups[keep], places[keep]
            block = (shingles % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            cut = np.searchsorted(block[order], np.arange(blocks + 1))
            used = np.flatnonzero(np.diff(cut))
            part = lambda x, cut=cut, order=order, used=used: [
                x[order[cut[b]:cut[b + 1]]].tobytes() for b in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*used, int(rows["set_id"][0] % blocks)], pa.int32()),
                 pa.array([*part(shingles), None], pa.binary()), pa.array([*part(groups), None], pa.binary()),
                 pa.array([*part(places), None], pa.binary()),
                 pa.array([*[None] * len(used), rows.tobytes()], pa.binary())], names)
    return run


_SHARED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()), ("group_id", pa.int64()),
                     ("last", pa.int64()), ("shingle", pa.int64()), ("place", pa.int32()), ("holders", pa.int64()),
                     *[(c, pa.int64()) for c in OUTLINE]])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind)
                                                for x in column if x.is_valid)])


def _shared(table: pa.Table) -> pa.Table:
    """Of one block: the shingles that two groups or more have among their first, and the sets."""
    shingles, groups = _joined(table["shingles"], np.int64), _joined(table["groups"], np.int64)
    places = _joined(table["places"], np.int32)
    order = np.lexsort((groups, shingles))
    shingles, groups, places = shingles[order], groups[order], places[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (groups[1:] != groups[:-1])
    shingles, groups, places = shingles[new], groups[new], places[new]
    _, count = np.unique(shingles, return_counts=True)
    keep = np.repeat(count > 1, count)
    sets = _joined(table["sets"], _SET)
    n, m = int(keep.sum()), len(sets)
    pad = lambda name, kind: pa.concat_arrays([pa.array(sets[name], kind), pa.nulls(n, kind)])
    tail = lambda x, kind: pa.concat_arrays([pa.nulls(m, kind), pa.array(x, kind)])
    return pa.Table.from_arrays(
        [pad("doc_id", pa.int64()), pad("n", pa.int64()), pad("set_id", pa.int64()),
         pa.concat_arrays([pa.array(sets["group_id"]), pa.array(groups[keep])]), pad("last", pa.int64()),
         tail(shingles[keep], pa.int64()), tail(places[keep], pa.int32()),
         tail(np.repeat(count, count)[keep], pa.int64()),
         *[pa.concat_arrays([pa.array(sets["outline"][:, k]), pa.nulls(n, pa.int64())]) for k in range(len(OUTLINE))]], schema=_SHARED)


def _partners(turn: int) -> Callable[[pa.Table], pa.Table]:
    """Of one block: for each group, a few of other components that it shares shingles with.

    All groups on a shingle look to the same few, which ``turn`` draws, so that rows grow with
    the groups and not with their pairs. Also gives on how many shingles they were shared.
    """
    def run(table: pa.Table) -> pa.Table:
        shingle, group, component = (table[c].to_numpy() for c in ("shingle", "group_id", "component"))
        component = np.where(component == 0, group, component)
        order = np.lexsort((mix(group.view(np.uint64) + np.uint64(turn)), shingle))
        shingle, group, component = shingle[order], group[order], component[order]
        start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        size = np.diff(np.append(start, len(shingle)))
        first, size = np.repeat(start, size), np.repeat(size, size)
        found = []
        for i in range(min(PARTNERS, int(size.max(initial=0)))):
            to = first + np.minimum(i, size - 1)
            has = (size > i) & (component[to] != component)
            found.append(pa.table({"group_id": group[has], "partner": group[to[has]]}))
        return (pa.concat_tables(found).group_by(["group_id", "partner"]).aggregate([([], "count_all")])
                .rename_columns(["group_id", "partner", "shared"]))
    return run


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shared", pa.int64()), ("bound", pa.int64()),
                    ("at_a", pa.int64()), ("at_b", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                    ("last_a", pa.int64()), ("last_b", pa.int64())])


def _apart(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of one block: pairs of groups of fitting sizes that share a shingle across components.

    With each pair come the number of shared first shingles, the most that the sets can
    have in common from the first of them on, and the places of the last of them. Pairs
    whose outlines differ too much for similar sets are left out; every block agrees on these.
    Memory is bounded by the block and by pairs held, which are passed on as they are found, so
    that a pair may come in several rows.
    """
    fixed = ["n_a", "n_b", "last_a", "last_b"]

    def may_fit(t: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        # Each shingle that only one of two sets has flips one bit at most.
        differ = sum(np.bitwise_count((t[c][i] ^ t[c][j]).view(np.uint64)).astype(np.int64) for c in OUTLINE)
        return (100 + percent) * (differ - t["slack"][i] - t["slack"][j]) <= (100 - percent) * (t["n"][i] + t["n"][j])

    def summed(found: list[pa.Table]) -> pa.Table:
        return (pa.concat_tables(found).group_by(["a", "b", *fixed])
                .aggregate([("shared", "sum"), *[(c, "max") for c in ("bound", "at_a", "at_b")]])
                .rename_columns(["a", "b", *fixed, "shared", "bound", "at_a", "at_b"]).select(_PAIRS.names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("shingle", "group_id", "component", "n", "last", "place", "slack", "part", "low", "high", *OUTLINE)
        table = pa.Table.from_batches(batches)
        order = np.lexsort([table[c].to_numpy() for c in ("component", "high", "low", "shingle")])
        t = {c: table[c].to_numpy()[order] for c in names}
        del table
        rows = len(order)
        new = np.ones(rows, bool)
        new[1:] = np.any([t[c][1:] != t[c][:-1] for c in ("shingle", "low", "high")], axis=0)
        edge = new.copy()
        edge[1:] |= t["component"][1:] != t["component"][:-1]
        edge |= t["component"] == 0
        ends = lambda first: np.repeat(np.append(np.flatnonzero(first)[1:], rows),
                                       np.diff(np.append(np.flatnonzero(first), rows)))
        begin, count = ends(edge), ends(new) - ends(edge)
        found, held, at, sums = [], 0, 0, np.cumsum(count)
        while at < rows:
            to = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + PAIR_ROWS, "right")))
            many = count[at:to]
            i = np.repeat(np.arange(at, to), many)
            j = np.repeat(begin[at:to], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            at = to
            n, m = t["n"][i], t["n"][j]
            fits = 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
            fits &= (t["part"][i] != t["part"][j]) | (t["low"][i] == t["high"][i])
            i, j = i[fits], j[fits]
            fits = may_fit(t, i, j)
            i, j = i[fits], j[fits]
            swap = t["group_id"][i] > t["group_id"][j]
            i, j = np.where(swap, j, i), np.where(swap, i, j)
            left = np.minimum(t["n"][i] - t["place"][i], t["n"][j] - t["place"][j])
            found.append(summed([pa.table({
                "a": t["group_id"][i], "b": t["group_id"][j], "shared": np.ones(len(i), np.int64), "bound": left,
                "at_a": t["place"][i].astype(np.int64), "at_b": t["place"][j].astype(np.int64), "n_a": t["n"][i], "n_b": t["n"][j],
                "last_a": t["last"][i], "last_b": t["last"][j]})]))
            held += len(found[-1])
            if held > HELD_PAIRS:
                yield from summed(found).to_batches(max_chunksize=HELD_PAIRS)
                found, held = [], 0
        if held:
            yield from summed(found).to_batches()
    return run


def _whole_sets(levels: np.ndarray):
    """Per batch: each set's id, size, shingles and sketch, in which every shingle flips one bit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, begin in shingle_sets(batch["text"], _ranked(levels)):
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
                sketches = _sketches(hashes, begin, SKETCH_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_names(sums, begin, begin[1:])), pa.array(np.diff(begin)),
                     pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(hashes.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sketches) + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(sketches.ravel()))],
                    ["set_id", "n", "shingles", "sketch"])
    return run


def _verified(pairs: DataFrame, whole: DataFrame, percent: int, folder: str, name: str) -> DataFrame:
    """Those of ``pairs`` (``a, b``: set ids) whose whole sets are similar enough, stored as ``name``.

    Sketches drop most others first: they differ in no more bits than the sets do in shingles.
    """
    side = lambda s, of: of.select(F.col("set_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in of.columns[1:]])
    sketches = whole.select("set_id", "n", "sketch")
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    likely = stored(pairs.join(side("a", sketches), "a").join(side("b", sketches), "b")
                    .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b"), folder, f"likely-{name}")
    ends = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = whole.join(sent_if_small(ends), "set_id", "left_semi").select("set_id", "shingles")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return stored(likely.join(side("a", sets), "a").join(side("b", sets), "b")
                  .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both)).select("a", "b"), folder, name)


def _fitting(first: DataFrame, groups: DataFrame, blocks: int, percent: int) -> DataFrame:
    """Pairs of groups in different components whose sets may be similar enough.

    ``first`` lists the first shingles of each group, ``groups`` its size, last first
    shingle, component (0: several) and outline. Beyond the shared first shingles, two sets can have
    no more in common than what the smaller rest of them holds. The outline of whole sets
    goes with every row, so that pairs of unlike sets are dropped where they are found.
    """
    fixed = ["n_a", "n_b", "last_a", "last_b"]
    crowds = (first.groupBy("shingle").agg(F.ceil(F.count("*") / CROWD).alias("parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("group_id"), F.coalesce("parts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    pairs = (first.join(groups, "group_id").join(crowds, "shingle", "left")
             .withColumn("part", part).withColumn("other", other)
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .select(F.pmod(F.when(F.col("parts").isNull(), F.col("shingle")).otherwise(F.xxhash64("shingle", "low", "high")), F.lit(blocks)).alias("block"),
                     "shingle", "group_id", "component", "n", "last", "place", "part", "low", "high", "slack", *OUTLINE)
             .groupBy("block").applyInArrow(_apart(percent), ", ".join(f"{c} long" for c in _PAIRS.names))
             .groupBy("a", "b", *fixed).agg(F.sum("shared").alias("shared"), F.max("bound").alias("bound"),
                                            F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b")))
    took = lambda s: F.expr(f"n_{s} - ({percent} * n_{s} + 99) div 100 + 1")
    seen = lambda s, o: F.when(F.col(f"last_{s}") <= F.col(f"last_{o}"), took(s)).otherwise(F.col(f"at_{s}") + 1)
    most = F.col("shared") + F.least(F.col("n_a") - seen("a", "b"), F.col("n_b") - seen("b", "a"))
    enough = lambda common: (100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))
    return (pairs.where(enough(F.col("bound")) & enough(most))
            .select(F.col("a").alias("group_a"), F.col("b").alias("group_b")))


def _outlined() -> list[Column]:
    """Aggregates of a group: the bits that the outlines of all its sets have, and how many only some have."""
    differ = sum((F.bit_count(F.bit_or(c).bitwiseXOR(F.bit_and(c))) for c in OUTLINE), F.lit(0).cast("long"))
    return [*(F.bit_and(c).alias(c) for c in OUTLINE), differ.alias("slack")]


def _placed(wanted: DataFrame, links: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The component of each set so far, and of each group: 0 if its sets are in several."""
    roots = components(links, f"{folder}/components")
    placed = stored(wanted.join(roots.toDF("set_id", "root"), "set_id", "left")
                    .withColumn("root", F.coalesce("root", "set_id")), folder, "placed")
    groups = stored(placed.groupBy("group_id").agg(
        F.min("n").alias("n"), F.min("last").alias("last"),
        F.when(F.min("root") == F.max("root"), F.min("root")).otherwise(0).alias("component"), *_outlined()), folder, "groups")
    return placed, groups


def similar_documents(documents: DataFrame, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row of ``documents`` (``doc_id, text``): ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of distinct 5-word shingles have a Jaccard similarity
    of at least ``similarity_percent``; ``component_id`` is the smallest ``doc_id`` that links
    reach. A text of fewer words is one shingle. Null texts and those without words have no
    shingles and link with nothing. Repeated rows each give a row; a null ``doc_id`` sorts
    before all others; other columns are ignored.
    """
    spark, percent = documents.sparkSession, similarity_percent
    folder = work_dir(spark, "ngram-join")
    documents = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    levels, total = shingle_levels(documents)
    blocks = 1 + total * (100 - percent) // (100 * BLOCK_ROWS)
    found = stored(
        documents.mapInArrow(_blocks(levels, blocks, percent),
                             "block int, shingles binary, groups binary, places binary, sets binary")
        .groupBy("block").applyInArrow(_shared, "doc_id long, n long, set_id long, group_id long, last long, "
                                                "shingle long, place int, holders long, " + ", ".join(f"{c} long" for c in OUTLINE)), folder, "found")
    sets, first = found.where("n is not null"), found.where("shingle is not null").drop("n", "last", *OUTLINE)
    members = stored(sets.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("group_id", "n", "last", *OUTLINE))), folder, "members")
    groups = stored(members.groupBy("group_id").agg(
        F.min("n").alias("n"), F.min("last").alias("last"), F.min("set_id").alias("first_set"),
        F.count("*").alias("sets"), *_outlined()), folder, "groups")

    # Whole sets are needed only of groups that may have a partner, inside or outside.
    alone = groups.select("group_id", "n", "last", F.lit(0).cast("long").alias("component"), "slack", *OUTLINE)
    near = _fitting(first.where(F.col("holders") <= FEW_HOLDERS), alone, blocks, percent)
    wanted = (near.select(F.explode(F.array("group_a", "group_b")).alias("group_id"))
              .unionByName(first.where(F.col("holders") > FEW_HOLDERS).select("group_id"))
              .unionByName(groups.where("sets > 1").select("group_id")).distinct())
    wanted = stored(members.join(groups.select("group_id", "first_set"), "group_id").join(wanted, "group_id"), folder, "wanted")
    # Other texts may have the same ids, so sets are told apart by what they hold.
    whole = stored(documents.join(sent_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
                   .select("text").mapInArrow(_whole_sets(levels), "set_id long, n long, shingles array<long>, sketch array<long>")
                   .join(sent_if_small(wanted.select("set_id")), "set_id", "left_semi")
                   .dropDuplicates(["set_id"]), folder, "whole")
    lead = wanted.select("group_id", "first_set").distinct()
    first = stored(first.join(lead, "group_id").select("group_id", "shingle", "place"), folder, "first")
    blocks = 1 + first.count() // BLOCK_ROWS

    # Each group tries one other at a time, which soon gathers most near copies.
    inner = wanted.where("set_id <> first_set").select(F.col("set_id").alias("a"), F.col("first_set").alias("b"))
    links = _verified(inner, whole, percent, folder, "links-inside")
    for turn in range(TURNS):
        placed, whose = _placed(wanted, links, f"{folder}/{turn}")
        nearest = (first.join(whose, "group_id").select(F.pmod("shingle", F.lit(blocks)).alias("block"), "shingle", "group_id", "component")
                   .groupBy("block").applyInArrow(_partners(turn), "group_id long, partner long, shared long")
                   .groupBy("group_id", "partner").agg(F.sum("shared").alias("shared"))
                   .groupBy("group_id").agg(F.max_by("partner", F.struct("shared", "partner")).alias("partner")))
        tried = nearest.join(lead.toDF("group_id", "a"), "group_id").join(lead.toDF("partner", "b"), "partner").select("a", "b")
        new = _verified(tried, whole, percent, folder, f"links-{turn}")
        if new.isEmpty():
            break
        links = links.unionByName(new)

    # What is still in different components is compared in full.
    placed, whose = _placed(wanted, links, f"{folder}/rest")
    inside = whose.where("component = 0").select(F.col("group_id").alias("group_a"), F.col("group_id").alias("group_b"))
    ends = lambda s: placed.select(F.col("group_id").alias(f"group_{s}"), F.col("set_id").alias(s), F.col("root").alias(f"root_{s}"))
    rest = (_fitting(first, whose, blocks, percent).unionByName(inside)
            .join(ends("a"), "group_a").join(ends("b"), "group_b")
            .where("root_a <> root_b and (group_a <> group_b or a < b)").select("a", "b"))
    more = _verified(rest, whole, percent, folder, "more-links")

    roots = components(links.unionByName(more), f"{folder}/all").toDF("set_id", "root")
    of_set = stored(members.select("set_id", "doc_id").join(roots, "set_id", "left")
                    .withColumn("root", F.coalesce("root", "set_id")), folder, "roots")
    least = of_set.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    label = stored(of_set.join(least, "root").select("set_id", "component_id"), folder, "labels")
    own = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return (sets.where("n > 0").join(label, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"),
                                                   F.col("doc_id").alias("component_id")))
            .select(own("doc_id"), "n_shingles", own("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy components of all stored documents."""
    return similar_documents(read_table(spark, folder, "documents"))
