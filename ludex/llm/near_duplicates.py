"""Near duplicates: documents whose sets of word shingles overlap enough.

The join runs on parity sketches. Every shingle flips one bit of a document's
sketch, so two sketches differ in at most as many bits as the shingle sets
differ in elements. Documents are compared within bands of similar set size;
a band fixes the largest set difference that the threshold allows, and its
sketches are cut into more lanes than that. By the pigeonhole principle two
linked documents agree on whole lanes, which are joined by their fingerprints.
There are more lanes than it takes, so each document leaves out those that most
others have too: a notice that many texts carry fills a few lanes of each and
would bring all of them together. Linked documents agree on more lanes than
either leaves out, and as both rank a lane alike, the rarest one stays.
A short sketch per document then rules out pairs whose Hamming distance is
already too large, and the rest is verified on the shingle sets themselves.

Documents with equal sets count as one from the start, so a group of copies
costs one row. Inside a group of near copies no list of all pairs is made:
every member of a shared lane is first compared with the lane's best connected
document, and after that only with documents it is not yet connected to. No
link is lost: each pair that shares a lane ends up connected or compared.

Words are separated by ASCII white space and A to Z are lower-cased. A text
with fewer words than a shingle is one shingle. A text without words has none
and is linked with nothing. A document without an id can only join its equals.
Where one id stands for several texts, each of them is a document of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ludex.llm.text import small_batches
from ludex.plans.common import write_frame
from ludex.session import checkpoint_dir

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SEEDS = np.random.default_rng(20_011).integers(0, 2**64, 1024, np.uint64) | np.uint64(1)
#: Random values of bytes, with A to Z sharing those of a to z.
_BYTE = np.where(np.isin(np.arange(256), np.arange(65, 91)), _SEEDS[np.arange(256) + 32],
                 _SEEDS[:256])
_BASE, _SKETCH_BITS = _SEEDS[300], 2048
_BAND_BITS = np.uint64(7)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _BASE), dtype=np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted 64-bit hashes."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = ~_SPACE[data]
    if not inside.any():
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    stops = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
    lengths = stops - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    longest = 1 << int(lengths.max()).bit_length()
    hashes = _mix(np.add.reduceat(_BYTE[data[inside]] * _powers(longest)[place], first))
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    joined = np.full(count, width, np.uint64)
    for k in range(width):
        joined += hashes[k:k + count] * _SEEDS[400 + k]
    return np.unique(_mix(joined))


class Similarity:
    """A Jaccard threshold in whole percent, and what follows from it."""

    def __init__(self, percent: int, band_ratio: float = 1.3):
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must lie between 50 and 100 percent")
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * max(band_ratio, 101 / percent))))
        self.edges = np.array(edges)

    def most_different(self, both_sizes):
        """How many elements two linked sets of these sizes together can differ in."""
        return (100 - self.percent) * both_sizes // (100 + self.percent)

    def common_lanes(self, band: int) -> int:
        """How many of its most common lanes a document leaves out."""
        return 2 + int(self.most_different(2 * (int(self.edges[band + 1]) - 1))) // 3

    def left_out(self, lane: Column) -> Column:
        """``common_lanes`` of the band in the last bits of a lane's fingerprint."""
        counts = F.array(*[F.lit(self.common_lanes(b)) for b in range(len(self.edges) - 1)])
        return F.get(counts.cast("array<long>"), lane.bitwiseAND(F.lit((1 << int(_BAND_BITS)) - 1)))

    def linked(self, common: Column, both_sizes: Column) -> Column:
        return 100 * common >= self.percent * (both_sizes - common)

    def lanes(self, hashes: np.ndarray) -> np.ndarray:
        """Fingerprints of the lanes on which a linked document may agree."""
        size = len(hashes)
        band = int(np.searchsorted(self.edges, size, "right")) - 1
        bands = [band] if 100 * size < self.percent * self.edges[band + 1] else [band, band + 1]
        return np.concatenate([self._lanes_in_band(hashes, b) for b in bands])

    def _lanes_in_band(self, hashes: np.ndarray, band: int) -> np.ndarray:
        differing = int(self.most_different(2 * (int(self.edges[band + 1]) - 1)))
        if not differing:
            return np.empty(0, np.uint64)  # only equal sets are linked here
        spare = 1 + differing // 12
        count = differing + 1 + spare + self.common_lanes(band)
        lane = (hashes >> np.uint64(20)) % np.uint64(count)
        order = np.argsort(lane, kind="stable")
        used, starts, sizes = np.unique(lane[order], return_index=True, return_counts=True)
        content = np.zeros(count, np.uint64)
        content[used] = np.bitwise_xor.reduceat(_mix(hashes[order]), starts)
        filled = np.zeros(count, np.int64)
        filled[used] = sizes
        # Linked documents agree on more than `spare` lanes, so that many of the
        # emptiest, which agree by chance, can be left out.
        least = next(k for k in (2, 1, 0) if (filled < k).sum() <= spare)
        chosen = np.flatnonzero(filled >= least).astype(np.uint64)
        lanes = _mix(content[chosen] ^ _mix(chosen + np.uint64(band << 40)))
        return lanes >> _BAND_BITS << _BAND_BITS | np.uint64(band)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    places = (hashes % np.uint64(_SKETCH_BITS)).astype(np.int64)
    flips = np.bincount(places, minlength=_SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


_LONGS = T.ArrayType(T.LongType())


def _profile(words: int) -> Callable:
    @F.pandas_udf(T.StructType([
        T.StructField("size", T.LongType()), T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()), T.StructField("sketch", _LONGS)]))
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, words)
            whole = [int(_signed(_mix(found * _SEEDS[500 + k]).sum(keepdims=True))[0])
                     for k in range(2)]
            rows.append((len(found), *whole, _sketch(found)))
        return pd.DataFrame(rows, columns=["size", "set_a", "set_b", "sketch"])

    return profile


def _lanes(words: int, similarity: Similarity) -> Callable:
    @F.pandas_udf(_LONGS)
    def lanes(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(similarity.lanes(found)) if len(found := shingles(
            text, words)) else [] for text in texts], dtype=object)

    return lanes


def _hashes(words: int) -> Callable:
    @F.pandas_udf(_LONGS)
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(shingles(text, words)) for text in texts], dtype=object)

    return hashes


def _ids(rows: DataFrame) -> DataFrame:
    """The distinct ids of ``rows`` as a written table.

    Spark knows such a table's size: it broadcasts a small one and spares the
    texts joined with it a shuffle, and shuffles both sides of a large one.
    """
    ids = rows.select("id").distinct().sortWithinPartitions("id")
    return write_frame(rows.sparkSession, ids, "document_ids")[0]


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id of every id in ``edges`` (``a, b``): ``id, component``.

    Each round points all neighbours of an id at the smallest of them, first
    those above the id and then those below, until only stars remain.
    """
    def star(pairs: DataFrame, upwards: bool) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        pointed = pairs.join(lowest, "a")
        pointed = pointed.where("b > a") if upwards else pointed.unionByName(
            lowest.select("a", F.col("a").alias("b"), "low"))
        return pointed.select(F.col("b").alias("a"), F.col("low").alias("b")).where(
            "a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = star(star(both_ways, upwards=True), upwards=False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


class _Linker:
    """Finds links among distinct shingle sets."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words: int, similarity: Similarity):
        self.docs, self.words, self.similarity = docs, words, similarity
        self.sizes = nodes.select("id", "size", "sketch")

    def _possible(self, a: str, b: str) -> Column:
        """Whether sizes and sketches allow a link between the two sides."""
        distance = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                       for i in range(_SKETCH_BITS // 64))
        sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
        p = self.similarity.percent
        most = F.floor((100 - p) * sizes / (100 + p))
        return (F.greatest(distance, F.abs(F.col(f"{a}.size") - F.col(f"{b}.size"))) <= most)

    def possible_pairs(self, pairs: DataFrame) -> DataFrame:
        a, b = (self.sizes.select(F.col("id").alias(side), F.struct("size", "sketch").alias(
            f"of_{side}")) for side in "ab")
        return pairs.join(a, "a").join(b, "b").where(self._possible("of_a", "of_b")).select("a", "b")

    def pairs_across(self, shared: DataFrame, labels: DataFrame) -> DataFrame:
        """Possible pairs that share a lane but no component yet."""
        rows = (shared.join(labels, "id", "left").join(self.sizes, "id")
                .withColumn("component", F.coalesce("component", "id")))
        lane = Window.partitionBy("lane")
        open_rows = (rows.withColumns({"low": F.min("component").over(lane),
                                       "high": F.max("component").over(lane)})
                     .where("low < high").drop("low", "high"))
        a, b = open_rows.alias("a"), open_rows.alias("b")
        return a.join(b, (F.col("a.lane") == F.col("b.lane"))
                      & (F.col("a.component") < F.col("b.component"))
                      & self._possible("a", "b")).select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose shingle sets are similar enough."""
        pairs = pairs.checkpoint()
        members = _ids(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        sets = self.docs.join(members, "id", "left_semi").select(
            "id", _hashes(self.words)("text").alias("set")).dropDuplicates(["id"])
        a, b = (sets.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}"))
                for side in "ab")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.join(a, "a").join(b, "b").where(self.similarity.linked(
            common, F.size("set_a") + F.size("set_b"))).select("a", "b")


def _link(docs: DataFrame, percent: int, words: int, id_col: str,
          text_col: str) -> tuple[DataFrame, Column]:
    """``id, size, component`` of every document, and what ``id`` is in ``docs``.

    That is the plain id, or id and text hash if an id has several texts.
    """
    checkpoint_dir(docs.sparkSession)
    small_batches(docs.sparkSession)
    similarity = Similarity(percent)
    key, text_hash = docs[id_col], F.xxhash64(docs[text_col])
    profiles = docs.select(key.alias("id"), text_hash.alias("text_hash"), _profile(words)(
        docs[text_col]).alias("p")).select("id", "text_hash", "p.*").checkpoint()
    texts = profiles.where("id IS NOT NULL").groupBy("id").agg(
        F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    if not texts.where("low != high").isEmpty():
        def with_text(id_: Column, hash_: Column) -> Column:
            return F.when(id_.isNotNull(), F.struct(id_.alias("id"), hash_.alias("text_hash")))

        key = with_text(key, text_hash)
        profiles = profiles.withColumn("id", with_text(F.col("id"), F.col("text_hash")))
    docs = docs.select(key.alias("id"), docs[text_col].alias("text"))
    same = ["set_a", "set_b", "size"]
    firsts = profiles.where("size > 0").groupBy(*same).agg(F.min("id").alias("first"))
    copies = _ids(profiles.join(firsts, same).where("id != first"))
    nodes = profiles.where("size > 0 AND id IS NOT NULL").join(copies, "id", "left_anti")
    # Lanes are as large as the texts: they go straight into the join, unstored.
    lanes = docs.where("id IS NOT NULL").join(copies, "id", "left_anti").select(
        "id", F.explode(_lanes(words, similarity)("text")).alias("lane"))

    shared = lanes.withColumn("docs", F.count(F.lit(1)).over(Window.partitionBy("lane"))).where("docs > 1")
    band = F.col("lane").bitwiseAND(F.lit((1 << int(_BAND_BITS)) - 1))
    common_first = Window.partitionBy("id", band).orderBy(F.desc("docs"), "lane")
    shared = shared.withColumn("place", F.row_number().over(common_first)).where(
        F.col("place") > similarity.left_out(F.col("lane"))).select("lane", "id").checkpoint()
    linker = _Linker(docs, nodes, words, similarity)

    ties = shared.groupBy("id").agg(F.count(F.lit(1)).alias("ties"))
    centres = shared.join(ties, "id").groupBy("lane").agg(
        F.max_by("id", F.struct("ties", "id")).alias("b"))
    spokes = shared.join(centres, "lane").where("id != b").select(
        F.col("id").alias("a"), "b").distinct()
    links = linker.verified(linker.possible_pairs(spokes)).checkpoint()
    across = linker.pairs_across(shared, components(links))
    links = links.unionByName(linker.verified(across))

    return (profiles.select("id", *same).join(firsts, same, "left")
            .join(components(links).withColumnRenamed("id", "first"), "first", "left")
            .select("id", "size", F.coalesce("component", "first", "id").alias("component"))), key


def link_documents(docs: DataFrame, percent: int = 80, words: int = 5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its group: ``id_col, n_shingles, component_id``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent``; ``component_id`` is the smallest id reachable.
    """
    linked, _ = _link(docs, percent, words, id_col, text_col)
    plain = "" if linked.schema["id"].dataType == docs.schema[id_col].dataType else ".id"
    return linked.select(F.col(f"id{plain}").alias(id_col), F.col("size").alias("n_shingles"),
                         F.col(f"component{plain}").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 80, words: int = 5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that are linked to a document with a smaller id."""
    linked, key = _link(docs, percent, words, id_col, text_col)
    surplus = _ids(linked.where("id != component"))
    return docs.join(surplus, key == surplus["id"], "left_anti")
