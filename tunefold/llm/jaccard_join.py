"""Jaccard join of documents on their word shingles, as classes of linked documents.

Jaccard distance is a metric, so pivots can split a set of documents into Voronoi regions: two
documents within the radius of each other meet if each is also copied to every region whose pivot
is at most twice the radius farther than its nearest one. Unrelated documents are all at distance
1, where pivots tell nothing apart. The outermost regions therefore come from sketches, the least
hashes of each set: of linked sets they share most. Documents with too few hashes that any
other document holds are out, and the others meet over the rarest hashes that they share.
The more documents there are, the more unrelated ones share some hash by chance, and chains of them
would end in one region. Large regions are therefore split: their documents meet again only if they
agree in several hashes at once.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.storage import saved
from tunefold.operators.components import connected_components

#: Documents compared without further pivots, pivots of one split, and documents of one task.
LEAF, PIVOTS, TILE = 256, 16, 4096
#: Shingles of one task.
TILE_SHINGLES = 8_000_000
#: Hashes in a sketch, and the probability that linked sketches share fewer than ``least_shared``.
#: It is of the order at which the 64-bit hashes of two different shingles are equal.
SKETCH, MISSED = 64, 1e-14
#: Groups of hashes, at most, by which the documents of a large region meet again.
BANDS = 256
#: One in so many of them is compared first, to unite near copies.
FIRST_BANDS = 8


class Shingler:
    """Distinct ``words``-word shingles of a text as sorted 64-bit hashes; it remembers words."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: str) -> np.ndarray:
        found = text.encode().lower().split()  # on bytes: A to Z, and the space and U+0009 to U+000D
        if not found:
            return np.empty(0, np.uint64)
        if len(self.known) > 500_000:
            self.known.clear()
        for word in set(found).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, found), np.uint64, len(found))
        size = min(self.words, len(found))
        out = np.full(len(found) - size + 1, size, np.uint64)
        for i in range(size):
            out = mix(out ^ hashes[i : i + len(out)])
        return np.unique(out)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def least_shared(percent: int) -> int:
    """Hashes that the sketches of two linked sets have in common at least.

    The least hashes of the union of two sets are a random sample of it, and those among them that
    both sets hold are in both sketches. So their number has at least a binomial distribution.
    """
    p, tail, k = percent / 100, 0.0, 0
    while k < SKETCH:
        tail += comb(SKETCH, k) * p**k * (1 - p) ** (SKETCH - k)
        if tail > MISSED:
            break
        k += 1
    return max(k, 1)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, sketch`` of every document; ``digest`` is null for an empty set."""

    def build(batches):
        shingler = Shingler(words)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingler(text or "")
                digest = xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None
                # Mixed once more, or the least hashes would be those of the same few words.
                least = mix(own ^ np.uint64(0x5851F42D4C957F2D))
                if len(least) > SKETCH:
                    least = np.partition(least, SKETCH)[:SKETCH]
                rows.append((len(own), digest, least.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_shingles", "digest", "sketch"]]

    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"
    return docs.select("doc_id", "text").mapInPandas(build, schema)


def near_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """``u, v``: pairs that connect all sets of ``classes`` (node, n_shingles, sketch) that may link.

    Linked sketches share at least ``need`` hashes. If each leaves out all but ``need - 1`` of its shared
    hashes, from the rarest on, the pair still meets. A phrase that many documents hold is thus
    passed over, unless a document consists of little else.
    """
    hashes = classes.select("node", "n_shingles", F.explode("sketch").alias("hash"))
    held = hashes.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    # The sketch of a small set is all of it, as is that of any set it can link with.
    small = F.col("n_shingles") * 100 <= SKETCH * percent
    need = F.when(small, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(least_shared(percent))
    own = Window.partitionBy("node")
    ranked = hashes.join(held, "hash").select(
        "node",
        "hash",
        (F.count("*").over(own) - need).alias("spare"),
        F.row_number().over(own.orderBy("holders", "hash")).alias("rarity"),
    )
    rare = saved(ranked.where(F.col("rarity") <= F.col("spare") + 1).select("node", "hash"), "rare-hashes")
    first = rare.groupBy("hash").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1")
    pairs = rare.join(first, "hash").where(F.col("node") != F.col("v"))
    return pairs.select(F.col("node").alias("u"), "v").distinct()


def bands(percent: int) -> tuple[int, int]:
    """Number of bands and of hashes in each by which linked sketches agree in a band, but for ``MISSED``.

    A sketch gives one value for each of many hash functions, its least one. Two sketches with ``k`` hashes in common
    agree in such a value with the probability ``k / (2 * SKETCH - k)``, and in a band if they agree in all of it.
    """
    p, best = percent / 100, (BANDS, 1)
    shared = np.arange(SKETCH + 1)
    chance = np.array([comb(SKETCH, k) * p**k * (1 - p) ** (SKETCH - k) for k in shared])
    for rows in range(1, 9):
        apart = 1 - (shared / (2 * SKETCH - shared)) ** rows
        enough = [n for n in range(1, BANDS + 1) if chance @ apart**n <= MISSED]
        if not enough:
            break
        best = enough[0], rows
    return best


def held_bands(signed: DataFrame, start: int, stop: int) -> DataFrame:
    """``node, band`` for the bands from ``start`` to ``stop`` of each row of ``signed`` (node, bands).

    Rows of one node are near copies and agree in most bands. What they agree in is given once for all that
    lie together, so that a large group of copies does not give all its bands for each copy.
    """

    def spread(batches):
        for batch in batches:
            if len(batch):
                bands = np.stack(batch["bands"].to_list())[:, start:stop]
                nodes = np.repeat(batch["node"].to_numpy(), bands.shape[1])
                yield pd.DataFrame({"node": nodes, "band": bands.ravel()}).drop_duplicates()

    return signed.select("node", "bands").mapInPandas(spread, "node bigint, band bigint")


def band_components(held: DataFrame) -> DataFrame:
    """``node, component`` of the nodes of ``held`` (node, band) that share a band with another one."""
    held = saved(held, "held-bands")
    first = held.groupBy("band").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v < last")
    pairs = held.join(first, "band").where(F.col("node") != F.col("v")).select(F.col("node").alias("u"), "v")
    pairs = saved(pairs.distinct(), "band-pairs")
    return connected_components(pairs.select(F.col("u").alias("node")).union(pairs.select("v")), pairs)


def split_regions(regions: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of ``regions`` with those of more than ``LEAF`` documents split into smaller ones.

    Documents that can link with none are left out of the split regions.
    """
    sizes = regions.groupBy("component").agg(F.count("*").alias("n"))
    large = saved(sizes.where(F.col("n") > LEAF).select("component"), "large-regions")
    if large.isEmpty():
        return regions
    n_bands, rows = bands(percent)
    factors = np.random.default_rng(1).integers(0, 1 << 32, n_bands * rows, dtype=np.uint32) | np.uint32(1)

    def sign(batches):
        for batch in batches:
            found = []
            for region, sketch in zip(batch["component"], batch["sketch"]):
                values = (np.asarray(sketch, np.int64).view(np.uint64) >> np.uint64(7)).astype(np.uint32)
                least = np.multiply.outer(factors, values).min(axis=1).astype(np.uint64).reshape(n_bands, rows)
                band = np.arange(n_bands, dtype=np.uint64) ^ mix(np.array([region], np.int64).view(np.uint64))
                for i in range(rows):
                    band = mix(band ^ least[:, i])
                found.append(band.view(np.int64))
            yield pd.DataFrame({"node": batch["node"], "bands": found})

    crowded = regions.join(large, "component", "left_semi").join(classes.select("node", "sketch"), "node")
    signed = crowded.select("node", "component", "sketch").mapInPandas(sign, "node bigint, bands array<bigint>")
    signed = saved(signed, "bands")
    # Near copies agree in most bands. The first few unite them, and they count as one document in the others.
    few = -(-n_bands // FIRST_BANDS)
    near = band_components(held_bands(signed, 0, few))
    near = saved(near.withColumnRenamed("component", "group"), "near-groups")
    grouped = signed.join(near, "node", "left").withColumn("group", F.coalesce("group", "node"))
    united = band_components(held_bands(grouped.select(F.col("group").alias("node"), "bands"), few, n_bands))
    parts = (
        signed.select("node")
        .join(near, "node", "left")
        .join(united.withColumnRenamed("node", "_own"), F.coalesce("group", "node") == F.col("_own"), "left")
        .select("node", F.coalesce("component", "group").alias("component"))
        .where("component is not null")
    )
    return regions.join(large, "component", "left_anti").select("node", "component").unionByName(parts)


class Region:
    """Documents that may link, with their shingle sets; ``root`` keeps who is linked to whom."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets], np.float32)
        _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(sets)), self.sizes.astype(int))
        shared = counts[columns] > 1  # a shingle of one document is in no intersection
        names, self.columns = np.unique(columns[shared], return_inverse=True)
        self.rows, self.width = rows[shared], len(names)
        self.starts = np.searchsorted(self.rows, np.arange(len(sets) + 1))
        self.root = np.arange(len(sets))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sizes of the intersections of each ``left`` with each ``right`` document."""
        out = np.zeros((len(left), len(right)), np.float32)
        mask = np.zeros(self.width, np.float32)
        cells = np.concatenate([self.columns[self.starts[r] : self.starts[r + 1]] for r in right])
        lengths = self.starts[right + 1] - self.starts[right]
        edges = np.r_[0, np.cumsum(lengths)]
        for i, l in enumerate(left):
            own = self.columns[self.starts[l] : self.starts[l + 1]]
            mask[own] = 1
            total = np.r_[0, np.cumsum(mask[cells], dtype=np.float64)]
            out[i] = total[edges[1:]] - total[edges[:-1]]
            mask[own] = 0
        return out

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        common = self.common(left, right)
        union = self.sizes[left][:, None] + self.sizes[right] - common
        for i, linked in zip(left, 100 * common >= self.percent * union):
            roots = np.unique(self.root[np.r_[i, right[linked]]])
            if len(roots) > 1:
                self.root[np.isin(self.root, roots[1:])] = roots[0]

    def join(self, members: np.ndarray) -> None:
        """Link all ``members`` that are near enough, region by region."""
        if len(members) > LEAF:
            pivots = members[:: -(-len(members) // PIVOTS)]
            common = self.common(pivots, members)
            distance = 1 - common / (self.sizes[pivots][:, None] + self.sizes[members] - common)
            reach = 2 * (1 - self.percent / 100) + 1e-4
            near = distance <= distance.min(axis=0) + reach
            if near.sum(axis=1).max() <= 0.7 * len(members):
                for own in near:
                    self.join(members[own])
                return
        # Too few or too alike to split. Members linked already need no comparison.
        while len(members) > 1:
            pivot, rest = members[:1], members[1:]
            apart = rest[self.root[rest] != self.root[pivot[0]]]
            if len(apart):
                self.link(pivot, apart)
            members = rest


def join_regions(docs: DataFrame, regions: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``u, v`` that connect the documents of each region of ``regions`` (doc_id, n_shingles, region).

    A region of more than ``TILE`` documents or ``TILE_SHINGLES`` shingles is cut into blocks, and each
    pair of blocks is a task of its own.
    """
    shingler = Shingler(words)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        region = Region([shingler(t or "") for t in rows["text"]], percent)
        region.join(np.arange(len(rows)))
        ids = rows["doc_id"].to_numpy()
        other = region.root != np.arange(len(rows))
        return pd.DataFrame({"u": ids[other], "v": ids[region.root[other]]})

    size = F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES)
    # A region that fits one task stays whole; two blocks of a larger one fit together.
    blocks = regions.groupBy("region").agg(F.when(size <= 1, 1).otherwise(F.ceil(2 * size)).cast("int").alias("blocks"))
    placed = regions.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = placed.withColumn("other", other).select(
        "doc_id", "region", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )
    # Stored, so that Spark knows its size and spares the texts a shuffle while it is small.
    texts = docs.select("doc_id", "text").join(saved(tiles, "tiles"), "doc_id")
    return texts.groupBy("region", "a", "b").applyInPandas(link, "u bigint, v bigint")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their intersection is at least ``percent`` per cent of their union, and
    ``component_id`` is the least doc_id that links lead to. Words are in lower case (A to Z); a
    text with fewer words than a shingle is one shingle. Null and empty texts have no shingles
    and link with nothing. Rows without a doc_id are left out; repeated rows give repeated, equal
    results. All texts are compared as a whole; a link is missed with a probability of ``MISSED``.
    """
    docs = docs.where("doc_id is not null")
    sets = saved(shingle_sets(docs, words), "shingle-sets")
    # Documents with the same shingles are one from here on, named by the least of their ids.
    classes = sets.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")
    )
    classes = saved(classes, "shingle-classes")
    near = saved(near_pairs(classes, percent), "near")
    nodes = near.select(F.col("u").alias("node")).union(near.select("v")).distinct()
    regions = split_regions(saved(connected_components(nodes, near), "near-regions"), classes, percent)
    regions = regions.join(classes.select("node", "n_shingles"), "node")
    regions = saved(regions.select(F.col("node").alias("doc_id"), "n_shingles", F.col("component").alias("region")), "regions")
    links = saved(join_regions(docs, regions, words, percent), "links")
    ends = links.select(F.col("u").alias("node")).union(links.select("v"))
    linked = connected_components(ends, links)
    named = classes.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return sets.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
