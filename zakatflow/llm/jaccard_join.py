"""Texts whose word shingles overlap by a Jaccard similarity of 0.75 or more.

The similarities are a product of the sparse text-by-shingle matrix with itself,
taken in blocks of columns. Each text's columns are ordered from rare to frequent.
Two similar texts share several columns so early in both orders that enough others
still follow to reach the overlap that their sizes set. Only such entries are
multiplied; pairs with too few of them are dropped, and the overlap over all columns
is then counted for the rest.

Groups of copies never multiply out:

* texts with the same shingles are one row of the matrix;
* near copies first gather around centres: of the texts that share a minimum of their
  shingles, the one whose shingles are the most frequent, as an original's are among
  its copies. Each keeps its exact distance from its centre. One minus the Jaccard
  similarity is a metric, so the distance of two centres tells for most members at
  once that no link is possible. Where it can't, the members take part in a product
  of their own;
* texts known to be in one component aren't multiplied with each other, unless the
  links themselves are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components, store
from .shingles import FACTORS, U, Words, mix
from .text import free_name, text_or_empty

#: Texts link when 100 * shared >= SIMILAR * all of their shingles.
SIMILAR = 75
#: Minima per text that lead it to a centre.
MINIMA = 8
#: Rows (id and hash of a text) that are broadcast to drop copies, about 50 MB; more are joined by shuffling.
MARKS = 1 << 20
#: Bits of the counters of shingle frequencies, and of the filter of wanted texts: 4 MB and 2 MB at any size of the table.
COUNTER_BITS, FILTER_BITS = 20, 24
COUNTER_PARTS = 64
#: Bytes of shingle sets that a task hands over at a time.
SENT_BYTES = 4 << 20
#: Early shared columns that a pair must have (or all that it needs to link, if fewer), and products formed at a time.
SHARED, PRODUCTS = 4, 1 << 17
#: Texts whose rare shingles are sorted together before they are dealt out.
SORTED_ROWS = 2000


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often shingles occur, in counters that share a fixed number of places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = Words(), np.zeros(1 << COUNTER_BITS, "<u4")
        for batch in batches:
            for shingles in words.of_column(batch["text"]):
                np.add.at(found, (shingles >> U(64 - COUNTER_BITS)).astype(np.int64), 1)
        parts = found.reshape(COUNTER_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    found = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), np.int64)
    for part, counts in rows:
        found[part] = np.frombuffer(counts, np.int64)
    return found.reshape(-1)


def _key(shingles: np.ndarray) -> int:
    """Names a set of shingles."""
    import xxhash

    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _classes(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per row: doc_id, text_hash, size and key of its shingle set, minima, its rarest shingles in order (binary), and how common all are."""
    levels = texts.sparkSession.sparkContext.broadcast(np.ceil(np.log2(counts + 1)).astype(np.uint8))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, level = Words(), levels.value
        seeds = mix(np.arange(1, MINIMA + 1, dtype=U) * U(FACTORS[0]))[:, None] | U(1)
        for batch in batches:
            rows = []
            for s in words.of_column(batch["text"]):
                if not len(s):
                    rows.append((0, None, None, None, None))
                    continue
                most = min(len(s), len(s) - -(-SIMILAR * len(s) // 100) + SHARED)
                levels_of = level[(s >> U(64 - COUNTER_BITS)).astype(np.int64)]
                rare = s[np.argsort(levels_of.astype(U) << U(58) | s >> U(6), kind="stable")[:most]]
                rows.append((len(s), _key(s), (s * seeds).min(1).view(np.int64).tolist(), rare.tobytes(), float(levels_of.mean())))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *(pa.array(x, k) for x, k in zip(columns, kinds))], ["doc_id", "text_hash", "n", "key", "minima", "rare", "common"])

    return texts.mapInArrow(describe, "doc_id long, text_hash long, n long, key long, minima array<long>, rare binary, common double")


def _compare(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` of keys (a, b) with the sizes and overlap of their shingle sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).select(F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place"))
    bits = wanted.groupBy(F.shiftright("place", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 31))")).alias("bits")).collect()
    filled = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    for word, value in bits:
        filled[word] = value
    held = texts.sparkSession.sparkContext.broadcast(filled)

    def rows_of(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, found.values())], dtype=np.int32)
        shingles = np.concatenate([np.zeros(0, np.int64), *found.values()])
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles))], ["key", "shingles"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, filled = Words(), held.value
        for batch in batches:
            found, held_bytes = {}, 0
            for s in words.of_column(batch["text"]):
                if held_bytes > SENT_BYTES:
                    yield rows_of(found)
                    found, held_bytes = {}, 0
                if len(s):
                    place = (key := _key(s)) & ((1 << FILTER_BITS) - 1)
                    if filled[place >> 5] >> (place & 31) & 1:
                        found[key] = s.view(np.int64)
                        held_bytes += s.nbytes
            yield rows_of(found)

    rows = texts.select("text").mapInArrow(sets, "key long, shingles array<long>").dropDuplicates(["key"])
    both = pairs.join(rows.toDF("a", "x"), "a").join(rows.toDF("b", "y"), "b")
    size = lambda c: F.size(c).cast("long")
    return both.select(*pairs.columns, size("x").alias("size_a"), size("y").alias("size_b"), size(F.array_intersect("x", "y")).alias("shared"))


def _similar(compared: DataFrame) -> DataFrame:
    """``compared`` with the distance of each pair, and whether it links."""
    every = F.col("size_a") + F.col("size_b") - F.col("shared")
    return compared.withColumn("distance", 1 - F.col("shared") / every).withColumn("linked", 100 * F.col("shared") >= SIMILAR * every)


def _centres(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, centre, distance) for near copies of a centre; most texts have none."""
    minima = classes.where("key IS NOT NULL").select("key", "common", F.posexplode("minima").alias("k", "m"))
    heads = minima.groupBy("k", "m").agg(F.max_by("key", F.struct("common", "key")).alias("head"), F.min("key").alias("first"), F.max("key").alias("last"))
    heads = heads.where("first < last").select("k", "m", "head")
    votes = minima.join(heads, ["k", "m"]).where("key != head").groupBy("key", "head").agg(F.count("*").alias("n"))
    best = votes.groupBy("key").agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("b")).withColumnRenamed("key", "a")
    return _similar(_compare(texts, store(best, "near_copies"))).where("linked").selectExpr("a key", "b centre", "distance")


ENTRY = np.dtype([("shingle", "<u8"), ("centre", "<i8"), ("component", "<i8"), ("distance", "<f4"), ("n", "<u4"), ("left", "<u4")])


def _combine(rows: np.ndarray) -> np.ndarray:
    """One entry per shingle and centre, in order of shingle and component, that promises as much as any it stands for."""
    rows = rows[np.lexsort((rows["centre"], rows["component"], rows["shingle"]))]
    first = np.flatnonzero(np.append(True, (rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["centre"][1:] != rows["centre"][:-1])))
    found = rows[first]
    for name, most in (("distance", np.maximum), ("n", np.minimum), ("left", np.maximum)):
        found[name] = most.reduceat(rows[name], first)
    return found


def _needed(n, m):
    """The smallest overlap with which sets of these sizes link."""
    return -(-SIMILAR * (n + m) // (100 + SIMILAR))


def _products(placed: DataFrame) -> DataFrame:
    """(a, b, spread, n, m) per early shared column of two centres of different components.

    ``placed``: rare, n, centre, distance, component. ``left`` is how many of a text's
    columns follow from an entry on, itself included.
    """
    blocks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SORTED_ROWS) for b in batches for i in range(0, b.num_rows, SORTED_ROWS)):
            rare = [np.frombuffer(x.as_buffer(), U) for x in batch["rare"]]
            rows = np.zeros(sum(map(len, rare)), ENTRY)
            rows["shingle"] = np.concatenate(rare)
            for name in ("centre", "component", "distance", "n"):
                rows[name] = np.repeat(batch[name].to_numpy(), [len(x) for x in rare])
            rows["left"] = rows["n"] - np.concatenate([np.arange(len(x)) for x in rare])
            rows = _combine(rows)
            block = mix(rows["shingle"]) % U(blocks)
            rows = rows[order := np.argsort(block, kind="stable")]
            names, starts = np.unique(block[order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array([x.tobytes() for x in np.split(rows, starts[1:])], pa.binary())], ["block", "entries"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(x.as_buffer(), ENTRY) for batch in batches for x in batch["entries"]]
        if not held:
            return
        rows = _combine(np.concatenate(held))
        del held
        new = np.append(True, rows["shingle"][1:] != rows["shingle"][:-1])
        other = new | np.append(True, rows["component"][1:] != rows["component"][:-1])
        end, begin = (np.append(np.flatnonzero(x), len(rows))[np.cumsum(x)] for x in (new, other))
        # An entry meets those of its shingle that belong to later components.
        who = np.flatnonzero(end > begin)
        total = np.cumsum((end - begin)[who])
        for some in np.split(who, np.flatnonzero(np.diff(total // PRODUCTS)) + 1):
            count = (end - begin)[some]
            x = np.repeat(some, count)
            y = np.arange(len(x)) - np.repeat(np.cumsum(count) - count - begin[some], count)
            n, m = rows["n"][x].astype(np.int64), rows["n"][y].astype(np.int64)
            early = np.minimum(rows["left"][x], rows["left"][y]) > _needed(n, m) - SHARED
            x, y = rows[x[early]], rows[y[early]]
            if len(x):
                swap = x["centre"] > y["centre"]
                x, y = np.where(swap, y, x), np.where(swap, x, y)
                columns = x["centre"], y["centre"], (x["distance"] + y["distance"]).astype(np.float64), x["n"].astype(np.int64), y["n"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["a", "b", "spread", "n", "m"])

    dealt = placed.select("rare", "n", "centre", "component", "distance").mapInArrow(deal, "block int, entries binary")
    return dealt.repartitionById(blocks, "block").mapInArrow(multiply, "a long, b long, spread double, n long, m long")


def _candidates(placed: DataFrame) -> DataFrame:
    """Pairs of centres (a, b) of different components that may link, or whose members may.

    ``spread`` is the largest distance of the members concerned from their centres.
    """
    summed = _products(placed).groupBy("a", "b").agg(F.max("spread").alias("spread"), F.count("*").alias("columns"), F.min("n").alias("n"), F.min("m").alias("m"))
    needed = F.ceil(SIMILAR * (F.col("n") + F.col("m")) / (100 + SIMILAR))
    return summed.where(F.col("columns") >= F.least(F.lit(SHARED), needed)).select("a", "b", "spread")


def _text_hash(text_col: str) -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64(text_or_empty(text_col))


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"), _text_hash(text_col).alias("text_hash"))


def _rooted(docs: DataFrame, text_col: str) -> DataFrame:
    """(doc_id, text_hash, n, root) for every row of ``docs``; rows without shingles have no root."""
    texts = _texts(docs, text_col)
    classes = store(_classes(texts, _frequencies(texts)), "near_copies")
    centres = store(_centres(texts, classes), "near_copies")
    links = centres.selectExpr("key a", "centre b")
    roots = components(links, "near_copies")

    known = classes.where("key IS NOT NULL").select("key", "n", "rare").join(centres, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
    placed = known.select("key", "n", "rare", F.coalesce("centre", "key").alias("centre"), F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("root", "key").alias("component"))
    compared = store(_similar(_compare(texts, store(_candidates(placed), "near_copies"))), "near_copies")
    more = compared.where("linked").select("a", "b")
    # Centres too far apart to link, but not far enough to rule out their members.
    unsure = compared.where((~F.col("linked")) & (F.col("spread") > 0) & (F.col("distance") <= 1 - SIMILAR / 100 + F.col("spread") + 1e-6))
    open_centres = store(unsure.select(F.explode(F.array("a", "b")).alias("centre")).distinct(), "near_copies")
    if not open_centres.isEmpty():
        members = placed.join(open_centres, "centre", "left_semi").withColumn("centre", F.col("key")).withColumn("distance", F.lit(0.0))
        more = more.union(_similar(_compare(texts, store(_candidates(members), "near_copies"))).where("linked").select("a", "b"))
    if not (more := store(more, "near_copies")).isEmpty():
        roots = components(roots.select("node", "root").toDF("a", "b").union(more), "near_copies")

    rows = classes.select("doc_id", "text_hash", "n", "key").join(roots.withColumnRenamed("node", "key"), "key", "left")
    return rows.select("doc_id", "text_hash", "n", F.coalesce("root", "key").alias("root"))


def near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Rows whose texts link, directly or through others, share ``component_id``, the
    smallest doc_id among them. Null texts and texts without words have no shingles
    and stand alone. A repeated row is a copy like any other; null ids never name a
    component unless all of its ids are null. Other columns are left out.
    """
    rows = _rooted(docs, text_col)
    first = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    alone = rows.where("root IS NULL").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    joined = rows.where("root IS NOT NULL").join(first, "root").select("doc_id", F.col("n").alias("n_shingles"), F.col("first").alias("component_id"))
    return joined.union(alone)


def similar_sets(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The shingle set of every row of ``docs``, and every link between two different sets.

    The first table is (doc_id, n_shingles, set_id); rows with the same shingles share
    ``set_id``, and it is null without shingles. The second is (a, b, size_a, size_b,
    shared) with set ids a < b, each pair once. Unlike the groups of ``near_copies``,
    the links of a large group grow with the square of its different sets.
    """
    texts = _texts(docs, text_col)
    classes = store(_classes(texts, _frequencies(texts)), "near_copies")
    # Every set is a centre and a component of its own, so that none is spared the product.
    alone = [F.col("key").alias("centre"), F.col("key").alias("component"), F.lit(0.0).alias("distance")]
    placed = classes.where("key IS NOT NULL").dropDuplicates(["key"]).select("rare", "n", *alone)
    pairs = store(_candidates(placed), "near_copies").select("a", "b")
    links = _similar(_compare(texts, pairs)).where("linked").select("a", "b", "size_a", "size_b", "shared")
    return classes.selectExpr("doc_id", "n n_shingles", "key set_id"), links


def drop_near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: that of the smallest doc_id.

    Texts that share an id are told apart: each belongs to its own component, and one
    of them stays if they are near copies. Of rows that repeat an id and its text, one
    stays. Rows without words stand alone and stay, and so do rows with a null id.
    """
    found = store(_rooted(docs, text_col), "near_copies")
    named = found.where("root IS NOT NULL AND doc_id IS NOT NULL").withColumn("row", F.struct("doc_id", "text_hash"))
    later = named.join(named.groupBy("root").agg(F.min("row").alias("first")), "root").where("row != first").select("doc_id", "text_hash").distinct()
    again = found.where("doc_id IS NOT NULL").groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash").join(later, ["doc_id", "text_hash"], "left_anti")
    # Only these narrow rows are compared; texts move once, and not at all while the marks fit into every executor.
    marks = store(later.withColumn("copies", F.lit(False)).union(again.withColumn("copies", F.lit(True))), "near_copies")
    names = [free_name(docs, name) for name in ("marked_id", "marked_hash", "copies")]
    known, some = marks.toDF(*names), marks.count()
    known = F.broadcast(known) if some <= MARKS else known
    joined = docs.join(known, (docs["doc_id"] == F.col(names[0])) & (_text_hash(text_col) == F.col(names[1])), "left")
    kept = joined.where(F.col(names[2]).isNull()).select(*docs.columns)
    if marks.where("copies").isEmpty():
        return kept
    return kept.union(joined.where(names[2]).select(*docs.columns).dropDuplicates(["doc_id", text_col]))
