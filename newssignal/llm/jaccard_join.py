"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

The Jaccard distance is a metric, so pivots can divide the documents and the triangle
inequality tells which of them a border separates. It only helps where distances are
below 1, and most documents share nothing. So the join narrows in three steps:

1. Regions. A document's n-grams fall into ranges of their hash values. Two linked
   documents differ in few n-grams, so most ranges hold the same n-grams in both. Each
   document names its fullest ranges by their content, somewhat more than could differ;
   every linked pair then has several names in common. Documents that share too few
   names with others have no link. The rest are connected to regions by their common
   names. Equal documents are represented by one of them. A document has nearly as many
   names as n-grams, so they travel packed, as short hashes: two that agree by chance
   only have documents compared in vain.
2. Parts. A region too large for a task is dealt into parts that all get a copy of its
   first document as the common pivot. Documents that their part doesn't connect to
   that pivot are compared with every other part, since their links may lie anywhere.
3. Pivots. Within a part, pivots link the documents within the radius. Documents of
   different groups are compared only where their distances to the first pivots differ by
   no more than the radius. Linked documents have some of their rarest n-grams in common,
   so only documents that share one are measured, except by the first pivots.

The groups of linked documents are exact; links inside a group that is already
connected are not listed, so a group costs as much as its size, not its square.

Letters A-Z count as lower case; words are runs between ASCII white space. With fewer
words than n, the whole sequence is the one n-gram. Null and empty texts have no n-gram
and are linked with nothing. Rows with equal ids count as one document each; rows
without an id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.bitmaps import bitmap, marked
from newssignal.llm.tables import read_table, slices
from newssignal.llm.word_hashes import hash_words, mix, rolling
from newssignal.operators.graph import connected_components
from newssignal.session import stored

WORDS = 3
PERCENT = 90
# Documents that one task compares at a time.
PART_ROWS = 1_000

# Set sizes of one level differ by less than this factor; a link never spans more than two levels.
_LEVEL_GROWTH = {True: 1.3, False: 1.6}
_SEEDS = 16

# Bytes of a packed name and of its owner, a document on one level.
_NAME_BYTES, _OWNER_BYTES = 6, 5
# Names are dealt by their upper bits into so many ranges.
_RANGE_BITS = 13
_SETTLED_ROWS = 1024
# Pivots of a part whose distance to every document is known.
_FAR_PIVOTS = 32

_PACKED = "route int, settled boolean, names binary, owners binary, doc_id long, print long, n_shingles long, owner long, least int"
_MET = "name long, owner long, doc_id long, print long, n_shingles long, least int"


def shingle_hashes(text: str | None, n: int) -> np.ndarray:
    """Distinct hashes of a text's word n-grams, ascending."""
    words = hash_words((text or "").encode().lower().split())
    if 0 < len(words) < n:  # one n-gram, told apart from longer ones by its length
        return mix(rolling(words, len(words)) + np.uint64(len(words)))
    return np.unique(mix(rolling(words, n)))


@lru_cache
def _levels(percent: int) -> list[int]:
    """First set size of each level."""
    sizes, growth = [1], _LEVEL_GROWTH[percent >= 85]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, -(-sizes[-1] * 100 // percent), int(sizes[-1] * growth)))
    return sizes


def _limits(level: int, percent: int) -> tuple[int, int]:
    """For links whose smaller set is on ``level``: how many n-grams may differ, and how many names agree at least."""
    most = (100 - percent) * (_levels(percent)[level + 1] - 1) // percent
    return most, most // 8 + 1


def range_names(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(level, names) of a set's fullest hash ranges.

    With at most ``most`` differing elements, all but ``most`` ranges of a linked pair
    agree. Both sets rank their ranges by size, then content, so agreeing ranges have
    the same order in both, and at most ``most`` others come before them. Of ``most`` +
    ``common`` names, the pair thus shares ``common``. A set that fills fewer ranges is
    dealt once more with other hashes, as the agreeing ones might be empty; level -1
    takes what is left after all tries.
    """
    sizes, n = _levels(percent), len(shingles)
    own = int(np.searchsorted(sizes, n, side="right")) - 1
    # a smaller partner may be on the level below
    for level in (own, own - 1) if own and -(-n * percent // 100) < sizes[own] else (own,):
        most, common = _limits(level, percent)
        ranges = np.uint64(2 * (most + common))
        for seed in range(_SEEDS):
            dealt = np.sort(mix(shingles + np.uint64(seed))) if seed else shingles
            number = ((dealt >> np.uint64(32)) * ranges) >> np.uint64(32)
            start = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
            filled = np.diff(np.append(start, n))
            content = np.add.reduceat(mix(dealt), start)
            fullest = np.lexsort((content, filled))[::-1][: most + common]
            place = number[start[fullest]] + np.uint64((level * _SEEDS + seed) << 40)
            yield level, mix(mix(content[fullest]) + place)
            if len(start) >= most + common:
                break
        else:
            yield -1, np.array([level], np.uint64)


def _rows(schema: str, size: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = {name: kinds[kind] for name, kind in (c.split() for c in schema.split(","))}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in types.items()], list(types)
    )


def _packed(values: np.ndarray, first: np.ndarray, width: int) -> pa.Array:
    """Low ``width`` bytes of the values, joined from each ``first`` to the next."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    offsets = (np.append(first, len(values)) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)
    values = np.zeros((len(data), 8), np.uint8)
    values[:, :width] = data
    return values.view("<u8").ravel()


def _name_sets(n: int, percent: int):
    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = np.uint64(1 << _RANGE_BITS)
        for batch in slices(batches):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            sets = [shingle_hashes(t, n) for t in batch["text"].to_pylist()]
            prints = np.array([int(mix(mix(s)).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            counts = np.array([len(s) for s in sets], np.int64)
            route = (mix(ids.view(np.uint64)) % ranges).astype(np.int32)
            yield _rows(_PACKED, len(ids), route=route, doc_id=ids, print=prints, n_shingles=counts)
            # equal sets have equal names, so one of them speaks for all
            first = np.unique(np.stack([prints, counts], 1), axis=0, return_index=True)[1]
            named = [(i, *found) for i in first if counts[i] for found in range_names(sets[i], percent)]
            if not named:
                continue
            at, level = (np.array([row[i] for row in named], np.int64) for i in (0, 1))
            # owners are odd, as 0 stands for none
            owners = mix(mix(ids[at].view(np.uint64)) + level.view(np.uint64)) >> np.uint64(64 - 8 * _OWNER_BYTES) | np.uint64(1)
            least = np.array([_limits(x, percent)[1] if x >= 0 else 1 for x in level.tolist()], np.int32)
            yield _rows(_PACKED, len(at), route=route[at], doc_id=ids[at], owner=owners.view(np.int64), least=least)
            name = np.concatenate([names for _, _, names in named]) >> np.uint64(64 - 8 * _NAME_BYTES)
            owner = np.repeat(owners, [len(names) for _, _, names in named])
            order = np.argsort(name, kind="stable")
            name, owner = name[order], owner[order]
            # names that documents of this batch share are settled; one without an owner tells the others
            fresh = np.concatenate(([True], name[1:] != name[:-1]))
            shared = ~fresh | np.concatenate((~fresh[1:], [False]))
            told, teller = name[fresh], np.where(shared, np.uint64(0), owner)[fresh]
            route = (told >> np.uint64(8 * _NAME_BYTES - _RANGE_BITS)).astype(np.int32)
            start = np.flatnonzero(np.concatenate(([True], route[1:] != route[:-1])))
            yield _rows(_PACKED, len(start), route=route[start], settled=np.zeros(len(start), bool),
                        names=_packed(told, start, _NAME_BYTES), owners=_packed(teller, start, _OWNER_BYTES))
            name, owner = name[shared], owner[shared]
            start = np.arange(0, len(name), _SETTLED_ROWS)
            yield _rows(_PACKED, len(start), route=(mix(name[start] + owner[start]) % ranges).astype(np.int32),
                        settled=np.ones(len(start), bool), names=_packed(name, start, _NAME_BYTES),
                        owners=_packed(owner, start, _OWNER_BYTES))

    return name_sets


def _shared_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names that occur twice or more with their owners, and the rows of documents. Rows come sorted by route."""

    def met(name: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        return _rows(_MET, len(name), name=name.view(np.int64), owner=owner.view(np.int64))

    def twice(name: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(name, kind="stable")
        name, owner = name[order], owner[order]
        same = name[1:] == name[:-1]
        found = (np.append(same, False) | np.append(False, same)[: len(name)]) & (owner > 0)
        return met(name[found], owner[found])

    held_name, held_owner = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for batch in batches:
        docs = batch.filter(batch["doc_id"].is_valid())
        yield _rows(_MET, docs.num_rows, **{c: docs[c] for c in ("owner", "doc_id", "print", "n_shingles", "least")})
        done = batch.filter(batch["settled"])
        yield met(_unpacked(done["names"], _NAME_BYTES), _unpacked(done["owners"], _OWNER_BYTES))
        open_rows = batch.filter(pc.invert(batch["settled"]))
        name = np.concatenate((held_name, _unpacked(open_rows["names"], _NAME_BYTES)))
        owner = np.concatenate((held_owner, _unpacked(open_rows["owners"], _OWNER_BYTES)))
        # the last range waits, as the next batch may have more of it
        number = name >> np.uint64(8 * _NAME_BYTES - _RANGE_BITS)
        ready = number < number.max(initial=0)
        yield twice(name[ready], owner[ready])
        held_name, held_owner = name[~ready], owner[~ready]
    yield twice(held_name, held_owner)


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of spans of the given sizes, one span after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


class _Groups:
    """Linked groups among the sets of one task, found with pivots."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        values, codes, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.codes = codes[np.lexsort((codes, often[codes], owner))]
        # linked sets have one of so many of their rarest n-grams in common
        self.rare = self.sizes - -(-percent * self.sizes // 100) + 1
        at = _spans(self.offsets, self.rare)
        at = at[np.argsort(self.codes[at], kind="stable")]
        self.holders = owner[at]
        self.held = np.searchsorted(self.codes[at], np.arange(len(values) + 1))
        self.marked = np.zeros(len(values), bool)
        self.group = np.arange(len(sets))
        self.edges: list[tuple[int, int]] = []

    def near(self, one: int) -> np.ndarray:
        """Sets that share one of the rarest n-grams with ``one``: all that it can be linked with."""
        own = self.codes[self.offsets[one]: self.offsets[one] + self.rare[one]]
        found = np.zeros(len(self.sizes), bool)
        found[self.holders[_spans(self.held[own], self.held[own + 1] - self.held[own])]] = True
        return np.flatnonzero(found)

    def measure(self, pivot: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of ``others`` to ``pivot``, and which are within the radius; these join its group."""
        own = self.codes[self.offsets[pivot]: self.offsets[pivot] + self.sizes[pivot]]
        sizes = self.sizes[others]
        self.marked[own] = True
        common = np.add.reduceat(
            self.marked[self.codes[_spans(self.offsets[others], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        self.marked[own] = False
        union = sizes + self.sizes[pivot] - common
        linked = 100 * common >= self.percent * union
        joined = others[linked]
        for at in joined[np.unique(self.group[joined], return_index=True)[1]]:
            if self.group[at] != self.group[pivot]:
                self.edges.append((pivot, int(at)))
                self.group[self.group == self.group[at]] = self.group[pivot]
        return 1 - common / union, linked

    def link(self) -> list[tuple[int, int]]:
        """Edges that connect exactly what chains of links connect."""
        count, radius = len(self.sizes), 1 - self.percent / 100 + 1e-9
        reached, pivots, distances = np.zeros(count, bool), np.zeros(count, bool), []
        for i in range(count):
            if not reached[i]:
                # the first pivots measure all sets, for the triangle inequality
                others = np.arange(count) if len(distances) < _FAR_PIVOTS else self.near(i)
                distance, linked = self.measure(i, others)
                if len(distances) < _FAR_PIVOTS:
                    distances.append(distance.astype(np.float32))
                reached[others[linked]] = True
                pivots[i] = True
        to_pivots = np.stack(distances)
        # Every link between two groups has an end outside any one group, so the largest can be
        # skipped. It stays the same one throughout, known by a member, as groups merge meanwhile.
        member = int(np.flatnonzero(self.group == np.bincount(self.group).argmax())[0])
        for i in np.flatnonzero(~pivots):
            if self.group[i] == self.group[member]:
                continue
            others = self.near(i)
            others = others[self.group[others] != self.group[i]]
            apart = np.abs(to_pivots[:, others] - to_pivots[:, [i]]).max(0)
            others = others[apart <= radius + 1e-6]
            if len(others):
                self.measure(i, others)
        return self.edges


def _link_part(n: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        rows = table.select(["doc_id", "text"]).to_pandas().drop_duplicates("doc_id").sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        edges = _Groups([shingle_hashes(t, n) for t in rows["text"]], percent).link()
        ends = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"src": pa.array(ids[ends[:, 0]], pa.int64()), "dst": pa.array(ids[ends[:, 1]], pa.int64())})

    return link


def _only(marks: np.ndarray):
    """Rows of documents that may be marked."""

    def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(marks, batch["doc_id"].to_numpy())))

    return only


def _link_regions(members: DataFrame, texts: DataFrame, n: int, percent: int, part_rows: int) -> DataFrame:
    """Links (src, dst) within regions; ``members`` holds region and doc_id of different documents."""
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("pivot"))
    sized = members.join(sizes.where(F.col("n") > 1), "region").withColumn(
        "parts", F.ceil(F.col("n") / part_rows).cast("int")
    )
    part = F.when(F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    )
    placed = stored(sized.select("region", "doc_id", "pivot", "parts", part.alias("part")), "regions")
    compared = stored(texts.mapInArrow(_only(bitmap(placed.select("doc_id"))), "doc_id long, text string"), "compared-texts")

    def links(rows: DataFrame, *key: str) -> DataFrame:
        # a merge join at every size: a broadcast of few members would only suit small inputs
        return rows.hint("merge").join(compared, "doc_id").groupBy("region", *key).applyInArrow(
            _link_part(n, percent), "src long, dst long"
        )

    found = stored(links(placed.withColumn("part", F.explode("part")), "part"), "links")
    large = placed.where(F.col("parts") > 1)
    if large.isEmpty():
        return found
    # what no part connects to the common pivot meets every other part, each two parts in one task
    groups = connected_components(found)
    labelled = large.where(F.col("doc_id") != F.col("pivot")).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    main = groups.select(F.col("node").alias("pivot"), F.col("component").alias("main"))
    placed_apart = labelled.join(main, "pivot", "left").select(
        "region", "doc_id", F.col("part")[0].alias("own"), F.sequence(F.lit(0), F.col("parts") - 1).alias("all"),
        (~F.col("component").eqNullSafe(F.col("main")) | F.col("main").isNull()).alias("apart"),
    )
    visited = placed_apart.where("apart").groupBy("region").agg(F.collect_set("own").alias("with_apart"))
    visits = placed_apart.join(visited, "region").withColumn(
        "other", F.explode(F.when(F.col("apart"), F.col("all")).otherwise(F.col("with_apart")))
    ).where(F.col("other") != F.col("own"))
    crossed = links(
        visits.select("region", "doc_id", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("block")),
        "part", "block",
    )
    return found.union(crossed)


def _common_names(met: DataFrame) -> DataFrame:
    """Edges (src, dst) that connect documents with a common name, if they share enough names to have a link."""
    shared = met.where(F.col("name").isNotNull()).select("name", "owner")
    owners = met.where(F.col("least").isNotNull()).select("owner", "doc_id", "least")
    linkable = owners.join(shared.groupBy("owner").agg(F.count(F.lit(1)).alias("n")), "owner").where(F.col("n") >= F.col("least"))
    left = shared.join(linkable.select("owner", "doc_id"), "owner").select("name", "doc_id")
    first = left.groupBy("name").agg(F.min("doc_id").alias("dst"))
    return left.join(first, "name").where(F.col("doc_id") != F.col("dst")).select(
        F.col("doc_id").alias("src"), "dst"
    ).distinct()


def near_duplicate_groups(docs: DataFrame, n: int = WORDS, percent: int = PERCENT,
                          part_rows: int = PART_ROWS) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that chains of links reach."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    named = texts.mapInArrow(_name_sets(n, percent), _PACKED)
    met = stored(named.repartition("route").sortWithinPartitions("route").mapInArrow(_shared_names, _MET),
                 "shingle-sets")
    known = met.where(F.col("print").isNotNull()).select("doc_id", "print", "n_shingles")
    same = known.where(F.col("n_shingles") > 0).groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    twins = known.join(same, ["print", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")
    )
    twins = stored(twins, "equal-sets")
    regions = connected_components(_common_names(met))
    members = regions.join(twins, F.col("node") == F.col("doc_id")).select(
        F.col("component").alias("region"), F.col("first").alias("doc_id")
    ).distinct()
    groups = connected_components(_link_regions(members, texts, n, percent, part_rows))
    return twins.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: three-word n-grams, similarity of at least 0.9."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
