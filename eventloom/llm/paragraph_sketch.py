"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraph digests.

A sketch has three rows of four cells.  Every digest is added to one cell in
each row: to an XOR of digests, and to a sum of counts and check numbers.  The
difference of two sketches holds only what the documents don't share.  A cell
with a single digest left shows it, taking that one out of its other cells
bares more, and so the differing paragraphs are peeled off one by one.

To compare two texts, their digests are dealt to as many such sketches as the
texts are long.  What can't be peeled is dealt anew, to more sketches for each
digest, until nothing is left.  Everything runs as Spark expressions; the
grouping happens where the rows already are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.common import id_order
from eventloom.session import reliable_checkpoint

#: Paragraphs end at the line's end or after 20 words.
PARAGRAPH = r"[^\x20\x09-\x0D]+(?:[\x20\x09]+[^\x20\x09-\x0D]+){0,19}"
ROWS, WIDTH, ONE = 3, 4, 2**40
#: Digests of both texts for each sketch, at the first try.
LOAD = 3.0
CELLS = "array<struct<x:bigint,n:bigint>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _slot(digest: Column, row: int) -> Column:
    return F.pmod(F.shiftright(digest, 7 + 17 * row), F.lit(WIDTH)) + row * WIDTH


def _entry(digest: Column) -> Column:
    """A count of one with a check number."""
    return F.lit(ONE) + F.xxhash64(digest).bitwiseAND(F.lit(2**32 - 1))


def _cell_sums(digest: Column, sign: Column, where: Column | None = None) -> Column:
    """The cells of a sketch as one aggregate."""
    cells = []
    for slot in range(ROWS * WIDTH):
        here = _slot(digest, slot // WIDTH) == slot
        here = here if where is None else here & where
        cells.append(F.struct(F.coalesce(F.bit_xor(F.when(here, digest)), F.lit(0)).cast("long").alias("x"),
                              F.coalesce(F.sum(F.when(here, sign * _entry(digest))), F.lit(0)).cast("long").alias("n")))
    return F.array(*cells)


def peeled(cells: Column) -> Column:
    """How many digests a difference of sketches holds; null if they can't all be taken out."""
    start = F.struct(cells.cast(CELLS).alias("cells"), F.lit(0).alias("found"))

    def single(cell: Column) -> Column:
        return F.abs(cell["n"]) == _entry(cell["x"])

    def step(state: Column, _: Column) -> Column:
        def take(bare: Column) -> Column:
            slots = F.array(*[_slot(bare["x"], row) for row in range(ROWS)])
            rest = _let(slots, lambda own: F.transform(state["cells"], lambda cell, i: F.when(
                F.array_contains(own, i.cast("long")),
                F.struct(cell["x"].bitwiseXOR(bare["x"]).alias("x"), (cell["n"] - bare["n"]).alias("n"))).otherwise(cell)))
            stuck = F.struct(state["cells"].alias("cells"), F.lit(-1).alias("found"))  # spares the steps that are left
            return F.when(bare.isNull(), stuck).otherwise(F.struct(rest.cast(CELLS).alias("cells"), (state["found"] + 1).alias("found")))
        return _let(F.get(F.filter(state["cells"], single), F.lit(0)), take)

    def empty(c: Column) -> Column:
        return F.forall(c, lambda cell: (cell["x"] == 0) & (cell["n"] == 0))

    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROWS * WIDTH)), start, lambda s, i: F.when((s["found"] < 0) | empty(s["cells"]), s).otherwise(step(s, i)))
    return F.when(empty(cells), F.lit(0)).otherwise(_let(end, lambda s: F.when(empty(s["cells"]), s["found"])))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``next_text``, the text of the document with the next larger id; the last one gets the first.

    Ranges of ids are ordered each on its own, and the first texts of the ranges
    go to the ones before.
    """
    n = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, high = docs.agg(F.min(F.col("doc_id").cast("double")), F.max(F.col("doc_id").cast("double"))).first()
    width = max(1.0, ((high or 0.0) - (low or 0.0) + 1) / n)
    range_ = F.coalesce(F.floor((F.col("doc_id").cast("double") - F.lit(low or 0.0)) / width), F.lit(n + 1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), id_order(F.col("doc_id")).alias("_id"), range_.alias("_range"))
    by = F.struct("_id", F.xxhash64("text"))
    # one small row for each range, and then one text
    heads = reliable_checkpoint(rows.groupBy("_range").agg(F.min(by).alias("_head")))
    before = heads.select("_head", F.coalesce(F.lag("_range").over(Window.orderBy("_range")), F.max("_range").over(Window.partitionBy())).alias("_before"))
    # ``before`` has at most n + 2 rows; broadcast, it spares the texts a second shuffle
    firsts = (rows.join(F.broadcast(before), by == F.col("_head")).groupBy(F.col("_before").alias("_range")).agg(F.first("text").alias("_first")))
    order = Window.partitionBy("_range").orderBy("_id", F.xxhash64("text"))
    return (rows.withColumn("_next", F.lead("text").over(order)).join(firsts, "_range")
            .select("doc_id", "text", F.coalesce("_next", "_first").alias("next_text")))


def _part(digest: Column, n: Column, load: float) -> Column:
    """The sketch that a digest is dealt to, when there is one for every ``load`` of ``n`` digests."""
    return F.pmod(F.xxhash64(digest, F.lit(load)), F.greatest(F.ceil(n / load), F.lit(1)))


def _marked(digests: Column, mark: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("d"), F.lit(mark).alias("mark")))


def differing(pairs: DataFrame) -> DataFrame:
    """``_row, to, differ``: how many digests only one side has, from ``_row, to, _own, _other``; several rows may add up."""
    found, load = [], LOAD
    while True:
        n = F.size("_own") + F.size("_other")
        dealt = (pairs.select("_row", "to", n.alias("_n"), F.explode_outer(F.concat(_marked(F.col("_own"), 1), _marked(F.col("_other"), -1))).alias("_e"))
                 .select("_row", "to", "_e.*", _part(F.col("_e.d"), F.col("_n"), load).alias("_part")))
        tried = reliable_checkpoint(
            dealt.groupBy("_row", "to", "_part").agg(_cell_sums(F.col("d"), F.col("mark")).alias("_cells"))
            .select("_row", "to", "_part", peeled(F.col("_cells")).alias("differ"))
            .groupBy("_row", "to").agg(F.sum("differ").alias("differ"), F.collect_list(F.when(F.col("differ").isNull(), F.col("_part"))).alias("_failed")))
        found.append(tried.select("_row", "to", F.coalesce("differ", F.lit(0)).alias("differ")))
        failed = tried.filter(F.size("_failed") > 0).select("_row", F.col("to").alias("_to"), "_failed")
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, found)

        def left(digests: str, load: float = load) -> Column:
            return F.filter(digests, lambda d: F.array_contains("_failed", _part(d, F.col("_n"), load))).alias(digests)

        pairs = reliable_checkpoint(pairs.withColumn("_n", n).join(failed.withColumnRenamed("_row", "_r"), (F.col("_row") == F.col("_r")) & (F.col("to") == F.col("_to")))
                                    .select("_row", "to", left("_own"), left("_other")))
        load /= 4


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    The edited text has its last quarter replaced by as many first characters of
    the next document.  A fingerprint is the sketch of a text in hexadecimal; texts
    with the same set of paragraphs have the same one.  Nearness is 1 less the
    share of differing paragraphs in both: 1 for the same paragraphs (also none),
    0 if no paragraph is shared.

    A null text counts as empty.  Rows without an id come last; rows that share an
    id are ordered by a hash of their text.  A single document is its own next one.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.char_length("text")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - F.floor(size / 4).cast("int")),
                      F.substring(F.col("next_text"), F.lit(1), F.floor(size / 4).cast("int")))
    rows = reliable_checkpoint(
        with_next_text(docs).withColumn("_edited", edited)
        .select(F.monotonically_increasing_id().alias("_row"), "doc_id", size.cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
                paragraph_digests(F.col("text")).alias("_own"), paragraph_digests(F.col("_edited")).alias("_new"),
                paragraph_digests(F.col("next_text")).alias("_next")))
    placed = rows.repartition(partitions, "_row")  # the groups below are made inside these partitions
    pairs = placed.select("_row", "_own", F.explode(F.array(*[F.struct(F.lit(to).alias("to"), F.col(other).alias("_other"))
                                                              for to, other in (("edited", "_new"), ("next", "_next"))])).alias("_p"))
    differ = differing(pairs.select("_row", "_p.to", "_own", "_p._other")).groupBy("_row").agg(
        *[F.sum(F.when(F.col("to") == to, F.col("differ"))).alias(f"_differ_{to}") for to in ("edited", "next")])

    document = ["_row", "doc_id", "n_chars", "edited_sha256", "_n_edited", "_n_next"]
    both = (placed.withColumns({f"_n_{to}": F.greatest(F.size("_own") + F.size(other), F.lit(1)) for to, other in (("edited", "_new"), ("next", "_next"))})
            .select(*document, F.explode_outer(F.concat(_marked(F.col("_own"), 1), _marked(F.col("_new"), -1))).alias("_e")).select(*document, "_e.*"))
    prints = both.groupBy(*document).agg(*[
        _cell_sums(F.col("d"), F.lit(1), F.col("mark") == mark).alias(name) for name, mark in (("_own_cells", 1), ("_new_cells", -1))])
    as_hex = lambda cells: F.array_join(F.transform(cells, lambda c: F.concat(F.lpad(F.hex(c["x"]), 16, "0"), F.lpad(F.hex(c["n"]), 16, "0"))), "")
    return prints.join(differ, "_row").select(
        "doc_id", "n_chars", "edited_sha256", as_hex(F.col("_own_cells")).alias("fingerprint"), as_hex(F.col("_new_cells")).alias("edited_fingerprint"),
        *[(1 - F.col(f"_differ_{to}") / F.col(f"_n_{to}")).alias(f"near_{to}") for to in ("edited", "next")])
