"""Near-duplicate texts: a Jaccard join on five-word shingles.

Texts with the same set of shingles are one node.  Each node has a signature, made
of its smallest shingles under 128 hash functions.  Ten of these places each deal
the nodes into buckets, and all signatures in a bucket are compared.

Texts that meet and look alike are put in one group.  Those of the largest group in a
bucket are not compared with each other, which keeps the work on many copies of one text small.  The
groups only say which texts can be near each other: within a group, every
text is then compared with every other on the whole shingle sets.  So each link
between two texts is counted once, yet what is stored grows with the texts and
not with their pairs.  A bucket or group of more than 2048 texts is compared in tiles, a pair of parts in each.

Cases: white space, case and punctuation do not count; a text of one to four
words is a single shingle; texts without words, null included, are duplicates
only of texts with the same characters, where null counts as empty.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.bitset import bit_set, may_hold
from airq.llm.columns import own_columns_kept
from airq.llm.components import components
from airq.llm.lineage import cut
from airq.llm.wordhash import mix, sequences, slices, words
from airq.operators.enrich import sized_broadcast

SHINGLE = 5
THRESHOLD = 0.8
PLACES = 128
#: Places by which all texts are dealt into buckets.
TREES = 10
#: Texts of a large bucket that are compared with all others first.
FIRST = 8
#: Places at which texts that may be near agree: five standard errors below the threshold.
ALIKE = int((THRESHOLD - 0.18) * PLACES)
#: Texts in a part of a bucket or group.
PART = 2048


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts by text, and where each text's begin."""
    found = words(batch.column("text"))
    counts, rows = np.diff(found.first), found.rows
    hashes, whole = sequences(found, SHINGLE)
    keys = [(rows[: len(hashes)][whole].astype(np.uint64) << np.uint64(32)) | (hashes[whole] >> np.uint64(32))]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            keys.append((short.astype(np.uint64) << np.uint64(32)) | (sequences(found, n)[0][found.first[short]] >> np.uint64(32)))
    keys = np.unique(np.concatenate(keys))
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(32))


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a hash of its shingle set, whether it has words, its signature, and its first buckets."""
    chance = np.random.default_rng(11)
    flips = chance.integers(0, 1 << 32, PLACES, dtype=np.uint32)
    factors = chance.integers(0, 1 << 31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in slices(batches, "text"):
        shingles, first = _shingles(batch)
        filled = np.flatnonzero(np.diff(first))
        least = np.zeros((batch.num_rows, PLACES), np.uint32)
        if len(filled):
            starts = first[filled]
            for i in range(PLACES):
                least[filled, i] = np.minimum.reduceat((shingles ^ flips[i]) * factors[i], starts)
        # One byte of each smallest shingle tells texts apart well enough; the first buckets need all of it.
        signature = (mix(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
        paths = mix(least[:, :TREES] | (np.arange(1, TREES + 1, dtype=np.uint64) << np.uint64(32)))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        columns |= {
            "set_id": pa.array(_set_ids(shingles, first).view(np.int64)), "words": pa.array(np.diff(first) > 0),
            "signature": pa.FixedSizeBinaryArray.from_buffers(pa.binary(PLACES), batch.num_rows, [None, pa.py_buffer(signature.tobytes())]).cast(pa.binary()),
            "paths": pa.FixedSizeListArray.from_arrays(pa.array(paths.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64())),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """An order-free hash of each text's shingles; 0 for none."""
    filled = np.flatnonzero(np.diff(first))
    sets = np.zeros(len(first) - 1, np.uint64)
    if len(filled):
        sets[filled] = mix(np.add.reduceat(mix(shingles.astype(np.uint64)), first[filled]))
    return sets


def _shingle_sets(bits: np.ndarray):
    """A function for `mapInArrow` with the shingles of the texts whose set may be in `bits`."""

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, first = _shingles(batch)
            sets = _set_ids(shingles, first)
            wanted = pa.array(may_hold(bits, sets) & (np.diff(first) > 0))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int32)))
            yield pa.RecordBatch.from_pydict({"set_id": pa.array(sets.view(np.int64)), "shingles": lists}).filter(wanted)

    return select


def _in_buckets(shared: np.ndarray):
    """A function for `mapInArrow` from texts to a row for each of their first buckets that may be in `shared`."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("paths").flatten().to_numpy().view(np.uint64)
            kept = np.flatnonzero(may_hold(shared, paths))
            texts = batch.select(["set_id", "signature"]).take(pa.array(kept // TREES))
            yield pa.RecordBatch.from_arrays([pa.array(paths[kept].view(np.int64)), *texts.columns], ["path", "set_id", "signature"])

    return deal


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by their first column as tables that hold all rows of each value, and where the values begin."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if waiting and waiting[0].column(0)[0].as_py() != keys[0]:
            yield _with_edges(waiting)
            waiting = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield _with_edges([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _with_edges(waiting)


def _with_edges(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])


def _unite(group: np.ndarray, one: int, near: np.ndarray) -> np.ndarray:
    """Put the rows `near` into the group of row `one`; returns a row of each group that was another."""
    names, first = np.unique(group[near], return_index=True)
    other = names != group[one]
    if other.any():
        group[np.isin(group, names[other])] = group[one]
    return near[first[other]]


def _alike(places: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The columns of `places` (a signature in each) that agree with `one` at enough places."""
    return np.flatnonzero((places == one[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8) >= ALIKE)


def _links_in_bucket(own: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all rows of `own` (signatures) that look alike."""
    group, links, order, apart = np.arange(len(own)), [], np.arange(len(own)), len(own) - 1
    places = np.ascontiguousarray(own.T)
    if len(own) > 8 * FIRST:
        # Of many copies of one text, a few rows gather most. These need no comparison with each other and come last.
        for one in range(0, len(own), len(own) // FIRST):
            links += [(one, int(other)) for other in _unite(group, one, _alike(places, own[one]))]
        largest = group == np.bincount(group).argmax()
        order, apart = np.argsort(largest, kind="stable"), min(apart, len(own) - np.count_nonzero(largest))
        places = np.ascontiguousarray(places[:, order])
    for i in range(apart):
        near = _alike(places[:, i + 1 :], places[:, i])
        if len(near):
            links += [(int(order[i]), int(other)) for other in _unite(group, order[i], order[near + i + 1])]
    return links


def _compare_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the texts of each tile which may be near; rows (tile, set_id, signature) come sorted by tile."""
    for table, edges in _runs(batches):
        ids = table.column("set_id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
        pairs = edges[:-1][np.diff(edges) == 2]
        pairs = pairs[np.count_nonzero(signatures[pairs] == signatures[pairs + 1], axis=1) >= ALIKE]
        found = [np.stack([pairs, pairs + 1], axis=1)]
        for i in np.flatnonzero(np.diff(edges) > 2):
            if links := _links_in_bucket(signatures[edges[i] : edges[i + 1]]):
                found.append(np.array(links) + edges[i])
        ends = ids[np.concatenate(found)]
        yield pa.RecordBatch.from_pydict({"a": pa.array(ends.min(axis=1)), "b": pa.array(ends.max(axis=1))})


def _compare_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text of each tile: how many others in it are near, and the first text that these lead to.

    Rows (tile, part, set_id, shingles) come sorted by tile.  In a tile of two parts, only texts
    of different parts are compared.
    """
    for table, edges in _runs(batches):
        ids, parts = table.column("set_id").to_numpy(), table.column("part").to_numpy()
        lists = table.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        shingles, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        n_links, leads_to = np.zeros(len(ids), np.int64), ids.copy()
        for start, stop in zip(edges[:-1], edges[1:]):
            values, places = np.unique(shingles[first[start] : first[stop]], return_inverse=True)
            begins, size, part = first[start : stop + 1] - first[start], sizes[start:stop], parts[start:stop]
            links, group, inside = n_links[start:stop], np.arange(stop - start), np.zeros(len(values), np.uint8)
            two = part.min() != part.max()
            for one in range(stop - start - 1):
                own, later = places[begins[one] : begins[one + 1]], begins[one + 1]
                inside[own] = 1
                common = np.add.reduceat(inside[places[later:]], begins[one + 1 : -1] - later, dtype=np.int64)
                inside[own] = 0
                near = common >= THRESHOLD * (size[one] + size[one + 1 :] - common)
                if two:
                    near &= part[one + 1 :] != part[one]
                near = np.flatnonzero(near) + one + 1
                if len(near):
                    links[one] += len(near)
                    links[near] += 1
                    _unite(group, one, near)
            leads_to[start:stop] = ids[start:stop][group]
        yield pa.RecordBatch.from_pydict({"set_id": pa.array(ids), "leads_to": pa.array(leads_to), "links": pa.array(n_links)})


def _in_tiles(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """`rows` with a set_id, once for each `tile` in which they are compared, and their `part` of all rows with their `key`.

    `sizes` has the number of rows (`size`) of each key.  Up to `PART` rows share one tile;
    more are dealt into parts, and any two parts meet in a tile.
    """
    large = sizes.where(F.col("size") > PART).select(key, F.ceil(F.col("size") / PART).alias("parts"))
    placed = rows.join(sized_broadcast(cut(large)), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    return (
        placed.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("tile", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
    )


def near_links(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Per shingle set (set_id) that has others with a Jaccard similarity of `THRESHOLD` or more: their number, and sets it leads to.

    There can be several rows for a set: `links` is to be added up, and `leads_to` connects all sets that
    links connect.  `sketches` are those of the texts in `docs`.
    """
    texts = cut(sketches.where("words").groupBy("set_id").agg(F.first("signature").alias("signature"), F.first("paths").alias("paths")))
    shared = cut(texts.select(F.explode("paths").alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    dealt = texts.mapInArrow(_in_buckets(bit_set(shared.select("path"))), "path bigint, set_id bigint, signature binary")
    tiles = _in_tiles(dealt, "path", shared).select("tile", "set_id", "signature").repartition("tile").sortWithinPartitions("tile")
    met = tiles.mapInArrow(_compare_buckets, "a bigint, b bigint")
    groups = cut(components(met).select(F.col("node").alias("set_id"), F.col("component").alias("group")))

    tiles = _in_tiles(groups, "group", groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))).select("tile", "part", "set_id")
    found = docs.select("text").mapInArrow(_shingle_sets(bit_set(groups.select("set_id"))), "set_id bigint, shingles array<int>")
    sets = found.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    compared = tiles.join(sets, "set_id").select("tile", "part", "set_id", "shingles").repartition("tile").sortWithinPartitions("tile")
    return compared.mapInArrow(_compare_sets, "set_id bigint, leads_to bigint, links bigint").where("links > 0")


def near_duplicates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of `docs` (text and the columns `keep`): its near-duplicate class.

    Adds `class_id`, the same for all rows of a class, `class_size` in rows, and
    `n_links`: the other rows with the same shingles, and every other set of
    shingles that is near, however many rows have it.
    """
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "_same bigint, set_id bigint, words boolean, signature binary, paths array<bigint>"])
    same = F.xxhash64(F.coalesce("text", F.lit(""))).alias("_same")
    sketches = cut(
        docs.select(*keep, same, "text").mapInArrow(_sketches, schema)
        .withColumn("set_id", F.when(F.col("words"), F.col("set_id")).otherwise(F.col("_same"))).drop("_same")
    )
    links = cut(near_links(docs, sketches))
    degree = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = sketches.groupBy("set_id").agg(F.count(F.lit(1)).alias("copies"))
    classes = components(links.select(F.col("set_id").alias("a"), F.col("leads_to").alias("b"))).withColumnRenamed("node", "set_id")
    classed = cut(
        sets.join(classes, "set_id", "left").join(degree, "set_id", "left")
        .select("set_id", F.coalesce("component", "set_id").alias("class_id"), "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    sizes = classed.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    return sketches.select(*keep, "set_id").join(classed.join(sizes, "class_id"), "set_id").select(*keep, "class_id", "class_size", "n_links")


@own_columns_kept
def one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each near-duplicate class: the lowest doc_id, then the lowest text digest.

    Null ids come last.  Of rows that repeat id and text, one stays.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    classed = cut(near_duplicates(docs.select("doc_id", "text", digest.alias("_digest")), ["doc_id", "_digest"]).where("class_size > 1"))
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_digest"))
    first = classed.groupBy("class_id").agg(F.min(place).alias("_first"))
    keys = classed.groupBy("class_id", "doc_id", "_digest").agg(F.count(F.lit(1)).alias("_times"))
    stays = keys.join(first, "class_id").select(
        F.col("doc_id").alias("_id"), "_digest", "_times", (place == F.col("_first")).alias("_stays")
    ).where("not _stays or _times > 1")
    marked = docs.withColumn("_text", digest).join(
        sized_broadcast(cut(stays)), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_digest")), "left"
    )
    single = marked.where("_stays is null")
    repeated = marked.where("_stays").dropDuplicates(["doc_id", "_text"])
    return single.unionByName(repeated).select(*(F.col(f"`{c}`") for c in docs.columns))
