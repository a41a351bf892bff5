"""The tree of shared beginnings of conversations, from double-array tries.

A node stands for the first turns of one or more conversations.  Conversations are
sorted by their turns, so those that begin alike lie together, and are dealt to tasks
as ranges of this order.  A task packs its range into a trie of two arrays: a turn leads
from node s to BASE[s] + its number, and CHECK has the node that a place belongs to.
Only the beginnings that a range has in common with its neighbours occur in several
tasks.  These few nodes are merged at the end; all others are complete.

A node that several ranges share is counted by the first, and tested for
having no children by the last, so the sums of all ranges simply add up.

Cases: turns go by number (null first), then by role and text; a null role or text is
empty; a conversation without turns ends at the root; a table without conversations has
no tree.  A conversation has to fit into one row, with 20 bytes for each turn.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.lineage import cut
from airq.operators.enrich import sized_broadcast

#: Conversations in one trie, about; the number of ranges follows from it.
RANGE = 50_000
PATH = "array<struct<turn:binary,chars:int>>"
NODES = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, ends string, node binary, parent binary, place bigint"""
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def paths(turns: DataFrame) -> DataFrame:
    """`turns` (conv_id, turn, role, text) as one row for each conversation: `conv_id` and its `path`,
    a digest and the length in characters of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 40).alias("start"), digest.alias("digest"), F.length(text).alias("chars"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("turn"), t.chars.alias("chars"))).alias("path"))


class DoubleArray:
    """A trie whose nodes are places in two arrays. Place 0 is the root; `order` has each node after its parent."""

    def __init__(self, rows: list[list[int]]):
        """`rows` are sorted lists of turn numbers."""
        self.base, self.check = [0], [0]
        self.order = [0]
        self.free = 1
        level = [(0, 0, len(rows))]
        depth = 0
        while level:
            following = []
            for node, start, stop in level:
                while start < stop and len(rows[start]) == depth:
                    start += 1
                children, begins = [], []
                for i in range(start, stop):
                    if not children or rows[i][depth] != children[-1]:
                        children.append(rows[i][depth])
                        begins.append(i)
                if children:
                    self._place(node, children)
                    for child, i, end in zip(children, begins, [*begins[1:], stop]):
                        place = self.base[node] + child
                        self.order.append(place)
                        following.append((place, i, end))
            level, depth = following, depth + 1

    def _place(self, node: int, children: list[int]):
        """Find a base for which the places of all children are free."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        least = min(children)
        base = self.free - least
        if len(children) > 1 and any(base + c < len(self.check) and self.check[base + c] >= 0 for c in children):
            base = len(self.check) - least
        missing = base + max(children) + 1 - len(self.check)
        self.check += [-1] * missing
        self.base += [0] * missing
        self.base[node] = base
        for child in children:
            self.check[base + child] = node

    def walk(self, row: list[int]) -> Iterator[int]:
        """The nodes of a row of turns, from the root on."""
        node = 0
        yield node
        for turn in row:
            node = self.base[node] + turn
            yield node


def _range_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations (conv_id, path, place, before, after).

    `before` and `after` are the numbers of turns that its first and last conversation have in common
    with the range before and after; null at either end.
    """
    ids, rows, numbers, chars, digests = [], [], {}, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        place, before, after = (batch.column(name)[0].as_py() for name in ("place", "before", "after"))
        ids += batch.column("conv_id").to_pylist()
        lists = batch.column("path")
        turns = lists.flatten()
        coded = []
        for digest, length in zip(turns.field(0).to_pylist(), turns.field(1).to_pylist()):
            if (number := numbers.setdefault(digest, len(numbers))) == len(chars):
                chars.append(length)
                digests.append(digest)
            coded.append(number)
        at = 0
        for n in lists.value_lengths().to_pylist():
            rows.append(coded[at : at + n])
            at += n
    if not ids:
        return
    trie = DoubleArray(rows)
    size = len(trie.check)
    members, least, ends = [0] * size, [0] * size, {}
    for conversation, row in zip(ids, rows):
        for node in trie.walk(row):
            if not members[node] or conversation < least[node]:
                least[node] = conversation
            members[node] += 1
        ends.setdefault(node, []).append(conversation)
    children, leaves, saved, depths = [0] * size, [0] * size, [0] * size, [0] * size
    earlier = set(list(trie.walk(rows[0]))[: before + 1]) if before is not None else set()
    later = set(list(trie.walk(rows[-1]))[: after + 1]) if after is not None else set()
    for node in trie.order[1:]:
        depths[node] = depths[trie.check[node]] + 1
    has_children = {trie.check[node] for node in trie.order[1:]}
    for node in reversed(trie.order):
        if node not in later and node not in has_children:
            leaves[node] = 1
        if node:
            above = trie.check[node]
            saved[node] += (members[node] - (node not in earlier)) * chars[node - trie.base[above]]
            children[above] += node not in earlier
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    shared = earlier | later
    keys = {0: b""}
    for node in trie.order[1:]:
        if node in shared:
            above = trie.check[node]
            keys[node] = hashlib.sha256(keys[above] + digests[node - trie.base[above]]).digest()
    out = []
    for node in trie.order:
        above = trie.check[node] if node else None
        known = node and above not in shared
        out.append((
            least[node], depths[node], least[above] if known else None, members[node], children[node], leaves[node], saved[node],
            ",".join(map(str, sorted(ends.get(node, ())))), keys[node] if node in shared else None,
            keys[above] if node and not known else None, place,
        ))
    names = [field.split()[0] for field in NODES.split(",")]
    kinds = {"ends": pa.string(), "node": pa.binary(), "parent": pa.binary()}
    for start in range(0, len(out), 10_000):
        columns = zip(*out[start : start + 10_000])
        yield pa.RecordBatch.from_pydict({name: pa.array(column, kinds.get(name, pa.int64())) for name, column in zip(names, columns)})


def _hashed_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of all `ends` of a node, joined by commas, from rows sorted by node; one row is held at a time."""
    current, hashed, empty = None, None, True
    done = lambda: pa.RecordBatch.from_pydict({"node": pa.array([current], pa.binary()), "ends_sha256": [hashed.hexdigest()]})
    for batch in batches:
        for node, ends in zip(batch.column("node"), batch.column("ends")):
            if (key := node.as_py()) != current:
                if current is not None:
                    yield done()
                current, hashed, empty = key, hashlib.sha256(), True
            if text := ends.as_py():
                hashed.update((text if empty else "," + text).encode())
                empty = False
    if current is not None:
        yield done()


def _in_common(a: Column, b: Column) -> Column:
    """The number of turns with which two paths begin alike; null without one of them."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).when(differs == 0, F.size(a).cast("long"))


def _ranges(conversations: DataFrame) -> DataFrame:
    """`conversations` in sorted ranges, each with its `place` among them and what it shares with its neighbours."""
    conversations = cut(conversations)
    n = max(conversations.count() // RANGE, int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = cut(conversations.repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("place", F.spark_partition_id().cast("long")))
    ends = ranged.groupBy("place").agg(F.min(F.struct("path", "conv_id"))["path"].alias("first"), F.max(F.struct("path", "conv_id"))["path"].alias("last"))
    following = Window.orderBy("place")  # one row for each range
    common = ends.select(
        F.col("place").alias("of"), _in_common(F.lag("last").over(following), F.col("first")).alias("before"),
        _in_common(F.col("last"), F.lead("first").over(following)).alias("after"),
    )
    return ranged.join(F.broadcast(cut(common)), F.col("place") == F.col("of")).drop("of")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each node of the tree of `conversations` (conv_id, path), see `paths`.

    `conv_id` is the smallest member and `parent_conv_id` that of the node above; `n_convs`
    are its members and `n_children` the nodes below it; `n_leaves`, the nodes without children, and
    `saved_tokens`, the characters of turns that needn't be read again, are sums over all nodes below
    and itself; `ends_sha256` is the hash of the members that end here.
    """
    nodes = cut(_ranges(conversations.select("conv_id", "path")).mapInArrow(_range_nodes, NODES))
    parts = nodes.where("node is not null")
    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in SUMS), F.min("parent").alias("parent"),
    )
    ends = parts.select("node", "place", "ends").repartition("node").sortWithinPartitions("node", "place").mapInArrow(_hashed_ends, "node binary, ends_sha256 string")
    merged = cut(merged.join(ends, "node"))
    single = nodes.where("node is null").withColumn("ends_sha256", F.sha2("ends", 256))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256", "parent"]
    everything = single.select(*columns).unionByName(merged.select(*columns))
    return everything.join(sized_broadcast(above), "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *SUMS, "ends_sha256"
    )
