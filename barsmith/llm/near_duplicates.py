"""Group near-duplicate texts with an LSH forest.

A text's signature holds, for each of several trees, a short row of MinHash values. Sorting all texts
by a tree's rows puts those with the longest common prefix side by side, however crowded the region
is, so every text meets its nearest neighbours at the depth that fits its region. Neighbours are
confirmed on their full shingle sets, and confirmed links are joined into components. Texts of different
components that share a region, however crowded, are then all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scale import KeyFilter, free_name, settled
from barsmith.llm.words import LOWER, SpanHasher, blocks, mix, shingles, split_words

TREES = 24
DEPTH = 8  # hash values in a tree's row
LEAST_DEPTH = 4  # of them that neighbours have in common
REACH = 64  # next texts of an order whose sketches each one is compared with
NEIGHBOURS = 8  # of them, the nearest alike ones are confirmed
SKETCH_MARGIN = 0.11  # share of a sketch's bits by which alike texts may fall short, five deviations
FILTER_BITS = 24
BLOCK_WEIGHT = 1 << 19  # shingles of a region's texts that one comparison holds on each side
TEXT_WEIGHT = 256  # what a text counts besides its shingles
COLUMNS = 2048  # shingles multiplied at once


def distinct_shingles(column: pa.Array, hasher: SpanHasher, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each text of a block, one after the other, and their bounds."""
    for block in blocks(column):
        words = split_words(block.data, block.bounds)
        hashes, first = shingles(hasher(block.data, words.starts, words.ends), words.first, width, True)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for i in range(len(first) - 1):
            hashes[first[i] : first[i + 1]].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[fresh], np.concatenate(([0], np.cumsum(np.bincount(owner[fresh], minlength=len(first) - 1))))


def signatures(texts: DataFrame, width: int) -> DataFrame:
    """``_id``, ``n_shingles``, ``digest`` of the shingle set, ``trees``: all rows of the signature, ``sketch``: one bit of each value.

    ``digest`` is null for texts without shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(LOWER)
        factors = (mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            row = 0
            for sets, first in distinct_shingles(batch.column(1), hasher, width):
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                values = np.zeros((len(counts), TREES * DEPTH), np.uint16)
                digest = np.zeros(len(counts), np.uint64)
                if len(full):
                    starts = first[:-1][full]
                    short = (sets >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat((short ^ (factor >> np.uint32(7))) * factor, starts)
                        values[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
                    digest[full] = np.add.reduceat(mix(sets), starts)
                size = 2 * TREES * DEPTH
                trees = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(counts), [None, pa.py_buffer(values.byteswap().tobytes())])
                packed = pa.py_buffer(np.packbits((values & 1).astype(bool), axis=1).tobytes())
                bits = pa.FixedSizeBinaryArray.from_buffers(pa.binary(TREES * DEPTH // 8), len(counts), [None, packed])
                columns = [
                    batch.column(0)[row : row + len(counts)],
                    pa.array(counts, pa.int64()),
                    pa.array(digest.view(np.int64), mask=counts == 0),
                    trees.cast(pa.binary()),
                    bits.cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["_id", "n_shingles", "digest", "trees", "sketch"])
                row += len(counts)

    kind = texts.schema["_id"].dataType.simpleString()
    return texts.select("_id", "_text").mapInArrow(sign, f"_id {kind}, n_shingles long, digest long, trees binary, sketch binary")


def neighbour_pairs(signed: DataFrame, least: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, of texts that are near in some tree's order and may be ``least`` alike.

    Sizes and sketches travel with the orders, so most unlike texts in between neither crowd out a
    relative nor cost a pair.
    """
    row = F.expr(f"substring(trees, {2 * DEPTH} * _tree + 1, {2 * DEPTH})")
    rows = signed.select("_id", "trees", "sketch", "n_shingles", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("_tree"))
    rows = rows.select("_tree", row.alias("_row"), "_id", "n_shingles", "sketch")
    ordered = rows.repartitionByRange("_tree", "_row", "_id").sortWithinPartitions("_tree", "_row", "_id")
    most_unlike = (1 - (1 + least) / 2 + SKETCH_MARGIN) * TREES * DEPTH

    def whole(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last rows of the batches before: keys, ids, sizes, sketches, relatives met
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = batch.column(0).to_numpy().astype(np.uint64)
            keys = np.column_stack((tree, whole(batch.column(1))[:, : LEAST_DEPTH // 4]))
            numbers = [batch.column(c).to_numpy() for c in (2, 3)]
            rows = [keys, *numbers, whole(batch.column(4)), np.zeros(len(keys), np.int64)]
            fresh = len(kept[0]) if kept else 0
            keys, ids, sizes, sketches, met = [np.concatenate(x) for x in zip(kept, rows, strict=True)] if kept else rows
            pairs = [np.zeros((2, 0), np.int64)]
            for ahead in range(1, min(REACH, len(ids) - 1) + 1):
                close = (keys[ahead:] == keys[:-ahead]).all(1)
                if not close.any():
                    break  # rows are in order, so none further ahead can be close
                close[: max(0, fresh - ahead)] = False  # met in the batch before
                at = np.flatnonzero(close & (met[:-ahead] < NEIGHBOURS))
                x, y = sizes[at], sizes[at + ahead]
                at = at[np.minimum(x, y) >= least * np.maximum(x, y)]
                at = at[np.bitwise_count(sketches[at] ^ sketches[at + ahead]).sum(1) <= most_unlike]
                met[at] += 1
                pairs.append(np.sort((ids[at], ids[at + ahead]), axis=0))
            kept = [x[-REACH:] for x in (keys, ids, sizes, sketches, met)]
            low, high = np.concatenate(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["a", "b"])

    return ordered.mapInArrow(meet, "a long, b long").distinct()


def shingle_sets(ends: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``_id`` and ``_set``, the packed full shingle set, of the texts named in ``ends``."""
    wanted = KeyFilter(ends.select(F.xxhash64("_id").alias("hash")), "hash", FILTER_BITS)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(LOWER)
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column(2).to_numpy())))
            row = 0
            for sets, first in distinct_shingles(batch.column(1), hasher, width):
                offsets = pa.py_buffer((first * 8).astype(np.int32).tobytes())
                packed = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer(sets.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + len(packed)], packed], names=["_id", "_set"])
                row += len(packed)

    sets = texts.select("_id", "_text", F.xxhash64("_id").alias("_hash")).mapInArrow(pick, "_id long, _set binary")
    return sets.join(ends, "_id", "left_semi")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with 100 * shared shingles >= ``percent`` * all their shingles, by their full sets."""
    left, right = sets.toDF("a", "_left"), sets.toDF("b", "_right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                kept[i] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "_left", "_right").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``_id`` and ``root``, the smallest id it is linked to over any number of links.

    Links are pulled towards the smallest neighbour, in turn among each node's larger and smaller
    ones, until only stars are left; that takes few rounds even for long chains.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("_id"), F.col("v").alias("root"))
        before = state
        # Larger neighbours of every node go to the smallest node it knows.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = settled(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Then each node's smaller neighbours go to the smallest of them.
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        joined = wide.join(least, "u")
        pulled = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(pulled.union(least.select("u", F.col("m").alias("v"))).distinct())


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each one of ``right``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])) for sets in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    shared = np.zeros((len(left), len(right)), np.float32)
    if not len(common):
        return shared
    places = []
    for hashes, owner in sides:
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        found = common[at] == hashes
        order = np.argsort(at[found], kind="stable")
        places.append((at[found][order], owner[found][order]))
    for start in range(0, len(common), COLUMNS):
        tables = []
        for (at, owner), sets in zip(places, (left, right), strict=True):
            part = slice(*np.searchsorted(at, (start, start + COLUMNS)))
            table = np.zeros((len(sets), min(COLUMNS, len(common) - start)), np.float32)
            table[owner[part], at[part] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def links_between_groups(first: DataFrame, roots: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of groups of which two texts in a common region are linked.

    A region is made of the texts whose rows of a tree start with the same ``LEAST_DEPTH`` values. All
    its texts are compared with those outside its largest group, in blocks of bounded size, so
    neither a crowded region nor a large group falls to one task.
    """
    prefix = f"substring(trees, {2 * DEPTH} * t + 1, {2 * LEAST_DEPTH})"
    regions = F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> xxhash64(t, {prefix}))")).alias("_region")
    group = F.coalesce("root", "_id").alias("_group")
    places = first.join(roots, "_id", "left").select("_id", group, (F.col("n_shingles") + TEXT_WEIGHT).alias("_weight"), regions)
    # In a region of at most NEIGHBOURS + 1 texts, each one has met all others among its nearest.
    span = [F.count("*").alias("_texts"), F.min("_group").alias("_low"), F.max("_group").alias("_high")]
    mixed = places.groupBy("_region").agg(*span).where((F.col("_low") != F.col("_high")) & (F.col("_texts") > NEIGHBOURS + 1))
    members = settled(places.join(mixed.select("_region"), "_region"))
    shares = members.groupBy("_region", "_group").agg(F.sum("_weight").alias("_share"))
    plan = shares.groupBy("_region").agg(F.sum("_share").alias("_all"), F.max(F.struct("_share", "_group")).alias("_main"))
    rows = F.ceil(F.col("_all") / BLOCK_WEIGHT).cast("int")
    columns = F.ceil((F.col("_all") - F.col("_main._share")) / BLOCK_WEIGHT).cast("int")
    plan = plan.select("_region", F.col("_main._group").alias("_largest"), rows.alias("_rows"), columns.alias("_columns"))
    as_row = F.expr("transform(sequence(0, _columns - 1), c -> struct(int(pmod(xxhash64(_id), _rows)) AS r, c AS c, false AS other))")
    as_column = F.expr("transform(sequence(0, _rows - 1), r -> struct(r AS r, int(pmod(xxhash64(_id, 1), _columns)) AS c, true AS other))")
    blocks = F.when(F.col("_group") == F.col("_largest"), as_row).otherwise(F.concat(as_row, as_column))
    dealt = members.join(plan, "_region").select("_region", "_id", "_group", F.explode(blocks).alias("_block"))
    sets = settled(shingle_sets(members.select("_id").distinct(), texts, width))
    dealt = dealt.join(sets, "_id").select("_region", "_block.*", "_group", "_set")

    def compare(block: pa.Table) -> pa.Table:
        other = block["other"].to_numpy()
        groups = block["_group"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block["_set"].to_pylist()]
        left, right = np.flatnonzero(~other), np.flatnonzero(other)
        low = high = np.zeros(0, np.int64)
        if len(left) and len(right):
            shared = shared_shingles([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(x) for x in sets], np.float64)
            linked = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
            x, y = np.nonzero(linked & (groups[left][:, None] != groups[right]))
            low, high = np.unique(np.sort((groups[left[x]], groups[right[y]]), axis=0), axis=1)
        return pa.table({"a": low, "b": high})

    return dealt.groupBy("_region", "r", "c").applyInArrow(compare, "a long, b long").distinct()


def linked_groups(first: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``_id`` and ``root`` of every text of ``first`` that is linked with a smaller one.

    Nearest relatives link most texts at little cost. In a crowded region they may hide a link between
    two groups, so texts of different groups are then compared without such a bound.
    """
    pairs = settled(neighbour_pairs(first, percent / 100))
    ends = settled(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct())
    sets = settled(shingle_sets(ends, texts, width))
    links = settled(confirmed_links(pairs, sets, percent))
    roots = components(links)
    fresh = settled(links_between_groups(first, roots, texts, width, percent))
    if fresh.isEmpty():
        return roots
    merged = components(fresh)  # of whole groups, each named by its root
    moved = roots.join(merged.toDF("root", "_merged"), "root", "left").select("_id", F.coalesce("_merged", "root").alias("root"))
    return moved.union(merged)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of distinct ``shingle_words``-word shingles (ASCII letters
    lower-cased) have a Jaccard likeness of at least ``percent``. ``component_id`` is the smallest key
    reachable over links, and ``kept`` marks the document that has it. A shorter text is one shingle;
    null and empty texts have none and are linked with nothing. Rows without a key are kept with a
    null component; repeated rows stay and share a component. The key must be an integer. Other
    columns are left out.

    Equal sets are merged before the search, so copies cost no pairs. Two texts are compared if they
    share a region in one of the trees; at a likeness of 0.8, about 3 pairs in a million share none.
    """
    texts = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    signed = settled(signatures(texts, shingle_words))
    copies = settled(signed.where("digest is not null and _id is not null").groupBy("digest", "n_shingles").agg(F.min("_id").alias("_first")))
    first = signed.join(copies.select(F.col("_first").alias("_id")), "_id", "left_semi").dropDuplicates(["_id"])
    first = settled(first.where("digest is not null"))
    roots = linked_groups(first, texts, shingle_words, percent)
    classes = settled(
        copies.join(roots.withColumnRenamed("_id", "_first"), "_first", "left").select(
            "digest", F.col("n_shingles").alias("_n"), F.coalesce("root", "_first").alias("_root")
        )
    )
    found = signed.join(classes, (signed["digest"] == classes["digest"]) & (signed["n_shingles"] == classes["_n"]), "left")
    root = F.when(F.col("_id").isNotNull(), F.coalesce("_root", "_id"))
    return found.select(F.col("_id").alias(key), "n_shingles", root.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns as they are, with one document of each component.

    The one with the smallest key stays. Rows that repeat a key and its text count once, and rows
    without a key take part; one of them stays only if no other text of its component has a key.
    """
    name, own = free_name(docs, "_name"), F.col(f"`{key}`").alias("_key")
    named = docs.withColumn(name, F.xxhash64(key, text))
    found = near_duplicates(named, key=name, text=text, **options).select(name, "component_id").distinct()
    keys = named.select(name, own).distinct()
    least = F.min(F.struct(F.col("_key").isNull().alias("_last"), "_key", name))
    chosen = found.join(keys, name).groupBy("component_id").agg(least.alias("_least")).select(f"_least.{name}")
    return named.dropDuplicates([name]).join(chosen, name, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
