"""Group near-duplicate documents with bottom-k sketches from one hash function.

1. A document is the set of its word shingles; documents with equal sets form one
   node, and everything below works on nodes.
2. A node's sketch is the ``SKETCH`` smallest hashes of its set.  Inverted lists of
   sketch values propose overlaps.  Two similar nodes share most of their sketches,
   so they still meet if each is listed only under its rarest values; passages that
   many documents hold thus build no long lists.
3. Each list is tied to its smallest node, the pivot, not paired within itself.
   The smallest values of both sketches together estimate the similarity, and
   pairs clearly below are dropped; the full sets decide the rest.  Members that
   a pivot drops get further pivots, each the smallest left in the list, until
   none has another member to meet.
4. Members that fail to reach a common pivot may still reach each other.  Their
   sets are known by their differences to the pivot's, so members are compared in
   bounded blocks, and only links that join separate groups are kept.
5. Groups are the connected components of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hexagone.sources.storage import shared_root
from hexagone.llm.hashing import WINDOW_BASES, mix, slices, window_hashes, word_hashes
from hexagone.llm.selection import identified, select_documents

SHINGLE = 5
SIMILARITY = 80
SKETCH = 32
LEAST_ESTIMATE = 0.3
"""Estimated similarity to a pivot below which a member is dropped; far enough below any threshold in use
that two similar nodes never lose each other by an unlucky sketch."""

SETTLED = 0.75
"""Estimated similarity to a pivot from which a member is done with the list: by the triangle inequality, whatever
is similar to that member is then well above ``LEAST_ESTIMATE`` to the pivot too, and meets it there."""

ALIKE = 0.5
"""Estimated similarity from which a member that its pivot keeps stays in the list for one that the pivot drops."""

BLOCK = 1024


def _shingle_sets(part: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, firsts = word_hashes(part["text"], fold_case=True)
    windows = window_hashes(words, shingle)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= shingle:
            yield np.unique(windows[a : b - shingle + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name for a set."""
    if not len(shingles):
        return None
    sums = [mix(shingles * np.uint64(base)).sum(dtype=np.uint64) for base in WINDOW_BASES]
    return np.array(sums, ">u8").tobytes()


def _sketches(documents: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_shingle_sets(part, shingle))
                smallest = [(x[:SKETCH] >> np.uint64(1)).astype(np.int64) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.binary()),
                     pa.array(smallest, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "sketch"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, node binary, sketch array<long>")


def _propose(nodes: DataFrame) -> DataFrame:
    """(value, pivot, node): each node with the smallest node of every inverted list that it is in."""
    # Hash joins on the complement of a value deal both sides anew, so Spark can split a frequent value.
    values = nodes.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select(
        F.bitwise_not("value").alias("key"), "n")
    listed = values.withColumn("key", F.bitwise_not("value")).join(common, "key").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), F.first("size").alias("size"))
    # Rarest first; values that no other sketch has come before all these.
    wanted = F.col("size") - F.ceil(F.col("size") / 2).cast("int") + 1 - (F.col("size") - F.size("values"))
    lists = listed.where(wanted > 0).select("node", F.explode(F.slice("values", 1, F.greatest(wanted, F.lit(0)))).alias(
        "entry")).select("node", "entry.value")
    pivots = lists.groupBy("value").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where(
        "pivot < last").select(F.bitwise_not("value").alias("key"), "pivot")
    return lists.select("node", F.bitwise_not("value").alias("key")).join(pivots, "key").where(
        "node != pivot").select(F.bitwise_not("key").alias("value"), "pivot", "node")


def _estimate(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose united sketches look similar enough to be worth comparing, and how similar."""
    sketches = nodes.select("node", "sketch")
    both = pairs.join(sketches, "node").join(
        sketches.select(F.col("node").alias("pivot"), F.col("sketch").alias("other")), "pivot")
    union = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.array_intersect(F.array_intersect("sketch", "other"), union)
    return both.select("pivot", "node", (F.size(shared) / F.size(union)).alias("estimate")).where(
        F.col("estimate") >= LEAST_ESTIMATE)


def further_pivots(members: pa.Table) -> pa.Table:
    """(pivot, node) among a list's members (node, sketch, dropped): the smallest member left is the next pivot.

    Members not ``dropped`` have met each other at an earlier pivot.
    """
    names = np.array(members["node"].to_pylist(), object)
    order = np.argsort(names)
    names, none = names[order], np.iinfo(np.int64).max
    sketches = np.full((len(names), SKETCH), none)
    for row, at in enumerate(order.tolist()):
        values = members["sketch"][at].values.to_numpy()
        sketches[row, : len(values)] = values
    # Up to its largest value a full sketch holds all of its set's hashes; a shorter one is the whole set.
    reach = np.minimum(sketches[:, -1], none - 1)

    def estimate(one: int, many: np.ndarray) -> np.ndarray:
        own, others = sketches[one], sketches[many]
        upto = np.minimum(reach[many], reach[one])
        within = others <= upto[:, None]
        shared = (within & (own[np.minimum(np.searchsorted(own, others), SKETCH - 1)] == others)).sum(axis=1)
        return shared / (within.sum(axis=1) + np.searchsorted(own, upto, side="right") - shared)

    def still_open(met: np.ndarray, dropped: np.ndarray) -> np.ndarray:
        """The dropped members, and those of ``met`` that are like one of them."""
        if len(met) <= len(dropped):
            like = np.array([(estimate(x, dropped) >= ALIKE).any() for x in met], bool)
        else:
            like = np.zeros(len(met), bool)
            for x in dropped:
                like |= estimate(x, met) >= ALIKE
        return np.sort(np.concatenate([dropped, met[like]]))

    dropped = members["dropped"].to_numpy()[order]
    left, pivots, nodes = still_open(np.flatnonzero(~dropped), np.flatnonzero(dropped)), [], []
    while len(left) > 1:
        pivot, left = left[0], left[1:]
        close = estimate(pivot, left)
        near = left[close >= LEAST_ESTIMATE]
        pivots += [names[pivot]] * len(near)
        nodes += names[near].tolist()
        left = still_open(left[(close >= LEAST_ESTIMATE) & (close < SETTLED)], left[close < LEAST_ESTIMATE])
    return pa.table({"pivot": pa.array(pivots, pa.binary()), "node": pa.array(nodes, pa.binary())})


def _propose_rest(listed: DataFrame, estimated: DataFrame, nodes: DataFrame) -> DataFrame:
    """(pivot, node) among the members of each list of which the first pivot dropped some."""
    rest = listed.join(estimated, ["pivot", "node"], "left").where(
        F.coalesce(F.col("estimate") < SETTLED, F.lit(True))).select(
        "value", "node", F.col("estimate").isNull().alias("dropped"))
    # Lists of the same members are searched once.
    lists = rest.groupBy("value").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "dropped")).alias("members"),
        F.max("dropped").alias("open")).where("n > 1 and open").groupBy("n", "members").agg(F.min("value").alias("value"))
    open_lists = lists.select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = _in_blocks(rest.join(open_lists, "value")).join(nodes.select("node", "sketch"), "node")
    return members.select("value", "low", "high", "node", "sketch", "dropped").groupBy(
        "value", "low", "high").applyInArrow(further_pivots, "pivot binary, node binary")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Each member once for every pair (low, high) of ``blocks`` blocks that holds its own."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return members.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})


def _full_sets(documents: DataFrame, nodes: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) of every node in a pair, from one of its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_shingle_sets(part, shingle))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_node, sets), pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
                    ["node", "shingles"])

    wanted = pairs.select(F.explode(F.array("pivot", "node")).alias("node")).distinct()
    origins = nodes.join(wanted, "node").select("doc_id").distinct()
    return documents.join(origins, "doc_id").mapInArrow(run, "node binary, shingles binary").where(
        "node is not null").groupBy("node").agg(F.first("shingles").alias("shingles"))


def _compare(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Whether each node reaches its pivot, and what its set lacks and adds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                for own, other in zip(part["shingles"], part["pivot_shingles"]):
                    x, p = (np.frombuffer(v.as_buffer(), np.uint64) for v in (own, other))
                    shared = np.intersect1d(x, p, assume_unique=True)
                    linked = 100 * len(shared) >= similarity * (len(x) + len(p) - len(shared))
                    out.append((linked, len(p), np.setdiff1d(p, shared, True).view(np.int64),
                                np.setdiff1d(x, shared, True).view(np.int64)))
                linked, sizes, lacks, adds = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["pivot"], part["node"], pa.array(linked), pa.array(sizes, pa.int64()),
                     pa.array(lacks, pa.list_(pa.int64())), pa.array(adds, pa.list_(pa.int64()))],
                    ["pivot", "node", "linked", "pivot_size", "lacks", "adds"])

    return pairs.join(sets, "node").join(sets.select(
        F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot").mapInArrow(
        run, "pivot binary, node binary, linked boolean, pivot_size long, lacks array<long>, adds array<long>")


def _codes(column: pa.ChunkedArray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    flat = column.combine_chunks()
    return np.searchsorted(values, flat.flatten().to_numpy()), np.concatenate(
        [[0], np.cumsum(flat.value_lengths().to_numpy())]).astype(np.int64)


def link_members(members: pa.Table, similarity: int) -> list[tuple[int, int]]:
    """Links among a pivot's members that join groups not yet joined through the pivot."""
    linked = members["linked"].to_numpy()
    size = members["pivot_size"][0].as_py()
    parts = []
    for name in ("lacks", "adds"):
        values = np.unique(members[name].combine_chunks().flatten().to_numpy())
        parts.append((*_codes(members[name], values), np.zeros(len(values) + 1, np.int64)))
    lacks, adds = (np.diff(bounds) for _, bounds, _ in parts)
    sizes = size - lacks + adds
    group = np.where(linked, -1, np.arange(len(linked)))
    links = []
    for x in np.flatnonzero(~linked):
        shared = size - lacks - lacks[x]
        for codes, bounds, marks in parts:
            own = codes[bounds[x] : bounds[x + 1]]
            marks[own] = 1
            sums = np.concatenate([[0], np.cumsum(marks[codes])])
            shared = shared + sums[bounds[1:]] - sums[bounds[:-1]]
            marks[own] = 0
        near = np.flatnonzero(100 * shared >= similarity * (sizes + sizes[x] - shared))
        for y in near[np.unique(group[near], return_index=True)[1]]:
            if group[x] != group[y]:
                links.append((int(x), int(y)))
                group[group == group[y]] = group[x] if group[y] != -1 else -1
                if group[y] == -1:
                    group[group == group[x]] = -1
    return links


def _link_rest(compared: DataFrame, similarity: int) -> DataFrame:
    """(a, b): links among members of a pivot of which some do not reach it."""
    def run(members: pa.Table) -> pa.Table:
        links = link_members(members, similarity)
        nodes = members["node"].to_pylist()
        return pa.table({"a": pa.array([nodes[x] for x, _ in links], pa.binary()),
                         "b": pa.array([nodes[y] for _, y in links], pa.binary())})

    open_pivots = compared.groupBy("pivot").agg(
        F.count("*").alias("members"), F.sum((~F.col("linked")).cast("int")).alias("rest")).where(
        "rest > 0 and members > 1").select("pivot", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    return _in_blocks(compared.join(open_pivots, "pivot")).groupBy("pivot", "low", "high").applyInArrow(run, "a binary, b binary")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node in ``links`` (a, b), by repeated contraction onto the smallest neighbour."""
    edges = links.where("a != b").distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("label")).agg(F.min("b").alias("low")).select(
            "label", F.least("label", "low").alias("parent")).checkpoint()
        labels = labels.join(parents, "label", "left").select(
            "node", F.coalesce("parent", "label").alias("label")).checkpoint()
        for side in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("label", side), side).drop(side).withColumnRenamed("parent", side)
        edges = edges.where("a != b").select("a", "b").distinct().checkpoint()
    return labels


def group_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document.

    Documents are linked if their sets of ``shingle``-word runs, A-Z read as a-z,
    share at least ``similarity`` in 100 of all their members; ``component_id`` is the
    smallest id that a chain of links reaches, and that document is ``kept``.  NULL
    texts and texts without words are linked with nothing.  Documents without an
    id stay unlinked to a smaller id only if their whole group has none; they are
    kept then.  Equal rows, id included, are all kept or all dropped.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = _sketches(texts, shingle).checkpoint()
    nodes = sketched.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")).checkpoint()
    listed = _propose(nodes).checkpoint()
    estimated = _estimate(listed.select("pivot", "node").distinct(), nodes).checkpoint()
    pairs = estimated.select("pivot", "node").union(_propose_rest(listed, estimated, nodes)).distinct().checkpoint()
    compared = _compare(pairs, _full_sets(texts, nodes, pairs, shingle), similarity).checkpoint()
    direct = compared.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    labels = connected_components(direct.union(_link_rest(compared, similarity)))
    grouped = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = grouped.join(smallest, "label").select("node", "component_id")
    found = sketched.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group; rows that share an id stay if one of them is kept.

    Documents without an id come after all others, so one stays only where its whole group has none;
    equal texts without an id then all stay.
    """
    grouped = group_near_duplicates(identified(documents), shingle, similarity)
    return select_documents(documents, grouped.where("kept"), keep=True)
