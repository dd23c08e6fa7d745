"""Compare document versions by invertible Bloom lookup sketches of their paragraphs.

A sketch is a small table of cells. Every paragraph digest is added to one cell in each of three
parts; a cell keeps the number of its digests, their XOR and the XOR of their check values.
Subtracting the sketches of two texts leaves only the paragraphs in which they differ. A cell with a
single one reveals it; taking it out of its other cells reveals more, until the table is empty. If
that gets stuck, larger sketches are tried. All of it is Spark SQL functions within a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.scale import settled

PART_CELLS = 16
SHIFTS = (20, 32, 44)  # a digest's place in each part comes from other bits
ROUNDS = 10  # of peeling; a table of this size is empty or stuck before
GROUP_DIGESTS = 16  # digests for which a table is meant when a larger sketch is made of several
LARGEST_SKETCH = 1 << 14  # digests; beyond, digest sets are compared directly
ROWS_PER_RANGE = 2000
MOST_RANGES = 10_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's non-empty lines."""
    lines = F.filter(F.split(text, "\n"), lambda p: p != "")
    return F.array_distinct(F.transform(lines, lambda p: F.xxhash64(p)))


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.alias("key"), check.alias("check"))


def sketch(digests: Column) -> Column:
    """The table of cells of an array of digests."""
    empty = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))
    last = F.lit(PART_CELLS - 1).cast("long")

    def fill(kept: Column, shift: int) -> Callable[[Column], Column]:
        def cell(spot: Column) -> Column:
            mine = F.filter(kept, lambda d: F.shiftrightunsigned(d, shift).bitwiseAND(last) == spot)
            return F.aggregate(mine, empty, lambda c, d: _cell(c["n"] + 1, c["key"].bitwiseXOR(d), c["check"].bitwiseXOR(F.hash(d))))

        return cell

    spots = F.sequence(F.lit(0).cast("long"), last)
    return let(digests, lambda kept: F.concat(*[F.transform(spots, fill(kept, shift)) for shift in SHIFTS]))


def subtract(left: Column, right: Column) -> Column:
    """What differs between two sketches: the cells that are not empty, with their index ``at``."""
    cells = F.zip_with(
        left, right, lambda a, b: _cell(a["n"] - b["n"], a["key"].bitwiseXOR(b["key"]), a["check"].bitwiseXOR(b["check"]))
    )
    return _used(F.transform(cells, lambda c, i: F.struct(i.alias("at"), c["n"].alias("n"), c["key"].alias("key"), c["check"].alias("check"))))


def places(digest: Column) -> Column:
    """Index of a digest's cell in each part."""
    last = F.lit(PART_CELLS - 1).cast("long")
    spots = [F.shiftrightunsigned(digest, s).bitwiseAND(last).cast("int") + i * PART_CELLS for i, s in enumerate(SHIFTS)]
    return F.array(*spots).alias("at")


def _used(cells: Column) -> Column:
    return F.filter(cells, lambda c: (c["n"] != 0) | (c["key"] != 0))


def peel(difference: Column) -> Column:
    """The digests in a subtracted sketch, each with ``n`` 1 (only left) or -1 (only right); null if stuck."""

    def take_out(state: Column, pure: Column) -> Column:
        def clear(cell: Column, digest: Column) -> Column:
            key = digest["key"]
            rest = F.struct(
                cell["at"].alias("at"),
                (cell["n"] - digest["n"]).alias("n"),
                cell["key"].bitwiseXOR(key).alias("key"),
                cell["check"].bitwiseXOR(F.hash(key)).alias("check"),
            )
            return F.when(cell["at"] == digest["at"][F.floor(cell["at"] / PART_CELLS).cast("int")], rest).otherwise(cell)

        cells = _used(F.transform(state["cells"], lambda c: F.aggregate(pure, c, clear)))
        return F.struct(cells.alias("cells"), F.concat(state["found"], pure).alias("found"))

    def one_round(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["key"]) == c["check"]))
        pure = F.array_distinct(F.transform(single, lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"), places(c["key"]))))
        return F.when(F.size(state["cells"]) == 0, state).otherwise(let(pure, lambda p: take_out(state, p)))

    start = F.struct(difference.alias("cells"), F.array().cast("array<struct<n:int,key:bigint,at:array<int>>>").alias("found"))
    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, one_round, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def differing(left: Column, right: Column, left_sketch: Column, right_sketch: Column) -> Column:
    """How many digests differ between two arrays: by their sketches, or by larger ones if those fail."""
    total = F.size(left) + F.size(right)

    def larger(attempt: int) -> Column:
        groups = F.pow(2.0, F.ceil(F.log2(total / GROUP_DIGESTS + 1)) + attempt).cast("long")
        fresh = [F.transform(side, lambda d: F.xxhash64(d, F.lit(attempt))) for side in (left, right)]

        def compare(sides: Column) -> Column:
            def one_group(g: Column) -> Column:
                parts = [F.filter(sides[s], lambda d: F.pmod(d, groups) == g) for s in ("a", "b")]
                return peel(subtract(sketch(parts[0]), sketch(parts[1])))

            return F.size(F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), groups - 1), one_group)))

        return F.when(total <= LARGEST_SKETCH, let(F.struct(fresh[0].alias("a"), fresh[1].alias("b")), compare))

    exact = F.size(F.array_except(left, right)) + F.size(F.array_except(right, left))
    return F.coalesce(F.size(peel(subtract(left_sketch, right_sketch))), larger(0), larger(2), exact)


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Shared share of two digest sets of which ``differing`` are in one only; 1 if both are empty."""
    total = F.size(left) + F.size(right)
    return F.when(total == 0, F.lit(1.0)).otherwise(let(differing, lambda d: (total - d) / (total + d)))


def as_text(table: Column) -> Column:
    """A sketch as one string: index, number, key and check of its used cells."""

    def cell(c: Column, i: Column) -> Column:
        return F.when(c["n"] != 0, F.concat_ws(".", i, c["n"], F.hex(c["key"]), F.hex(c["check"])))

    return F.array_join(F.transform(table, cell), " ")


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_key``, ``_text`` and ``_next``: the text of the next smaller key, the largest's for the last.

    Rows are dealt into key ranges of a few thousand, each with a copy of the row that follows it, so
    no task has to see the whole order.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"), place.alias("_place"))
    places = docs.select(place.cast("double").alias("_at"), place.alias("_place"))
    ranges = int(min(MOST_RANGES, places.count() // ROWS_PER_RANGE + 1))
    inner = places.approxQuantile("_at", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [float("-inf"), *sorted(set(inner) or {0.0}), float("inf")]
    deal = Bucketizer(splits=splits, inputCol="_at", outputCol="_range")
    heads = deal.transform(places).groupBy("_range").agg(F.max("_place").alias("_place")).orderBy("_range").collect()
    # The head of each range follows the last row of the range above; keys fall from range to range.
    follows = [(h["_place"], heads[(i + 1) % len(heads)]["_range"]) for i, h in enumerate(heads)]
    copies = docs.sparkSession.createDataFrame(follows, "_place long, _before double")
    dealt = deal.transform(rows.withColumn("_at", F.col("_place").cast("double"))).join(F.broadcast(copies), "_place", "left")
    own, copy = (F.struct(F.col(c).alias("range"), F.lit(x).alias("copy")) for c, x in (("_range", 0), ("_before", 1)))
    spots = F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    order = Window.partitionBy("_spot.range").orderBy("_spot.copy", F.desc("_place"), F.xxhash64("_text"))
    seen = dealt.select("_key", "_text", "_place", spots.alias("_spot")).withColumn("_next", F.lead("_text").over(order))
    return seen.where("_spot.copy = 0").select("_key", "_text", "_next")


def compare_versions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them and the next text.

    The edited version has the last half of its characters (rounded down) replaced by the first as
    many, or all, of the document with the next smaller key; the largest follows the smallest. Returns
    key, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``; the last two are the shared share of distinct paragraphs (non-empty lines), 0 to 1.
    Null texts count as empty, two empty texts are alike, and rows without a key come last in the
    order. Rows that repeat a key follow each other. Other columns are left out.
    """
    half = F.floor(F.char_length("_text") / 2).cast("int")
    edited = F.concat(F.expr("left(_text, char_length(_text) - int(floor(char_length(_text) / 2)))"), F.left("_next", half))
    versions = with_next(docs, key, text).select("_key", "_text", "_next", edited.alias("_edited"))
    narrow = versions.select(
        F.col("_key").alias(key),
        F.char_length("_text").cast("long").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(c)).alias(c) for c in ("_text", "_edited", "_next")],
    )
    names = ("_text", "_edited", "_next")
    tables = settled(narrow).select("*", *[sketch(F.col(c)).alias(f"{c}_sketch") for c in names])

    def near(other: str) -> Column:
        sides = F.col("_text"), F.col(other)
        return likeness(*sides, differing(*sides, F.col("_text_sketch"), F.col(f"{other}_sketch")))

    return tables.select(
        key,
        "n_chars",
        "edited_sha256",
        as_text(F.col("_text_sketch")).alias("fingerprint"),
        as_text(F.col("_edited_sketch")).alias("edited_fingerprint"),
        near("_edited").alias("near_edited"),
        near("_next").alias("near_next"),
    )
