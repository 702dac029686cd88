"""Prefix tree of conversations, built as a burst trie.

A node is a distinct sequence of first turns. The tree shows how much text
conversations share, so that a trainer or a cache handles each shared start once.

1. Each turn becomes a code of 20 bytes: 16 of its hash and 4 for its length. The codes of
   a conversation, joined, are its path. Equal paths become one row with a count.
2. A container holds the paths below one node. One that is too large bursts: the turns that
   all its paths share become a head of the tree, and the next turn after them decides to
   which new container each path goes. Bursts run as rounds over the table, until every
   container is small. The few heads and the moved paths are written to the shared folder.
3. The remaining containers are dealt to tasks and sorted, and one pass over each turns its
   paths into nodes. The heads then add up what lies below them, the deepest first.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qanat.session import work_dir

#: Bytes of a turn in a path. The last four hold the length of its text.
TURN = 20
#: A container with more paths than this, or more bytes, bursts.
CONTAINER_PATHS = 4096
CONTAINER_BYTES = 1 << 23
#: Conversation ids are joined in runs of this many (as a power of two) before they are hashed.
RUN_BITS = 12

NO_ENDS = hashlib.sha256().hexdigest()

PATH_COLUMNS = ["path", "n", "conv_id", "ends_sha256"]
PATHS = "path binary, n long, conv_id long, ends_sha256 string"
NODES = ("up string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """(conv_id, path) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    code = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), code.alias("code")).alias("t"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return (rows.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: t["code"]), "")).alias("path")))


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids sorted by path and run -> one row for each path."""
    path, n, first, ends = None, 0, None, None
    for batch in batches:
        out = []
        for p, count, low, ids in zip(*(batch[c].to_pylist() for c in ("path", "n", "conv_id", "ids")), strict=True):
            if p == path:
                ends.update(b",")
                n += count
            else:
                if path is not None:
                    out.append((path, n, first, ends.hexdigest()))
                path, n, first, ends = p, count, low, hashlib.sha256()
            ends.update(ids.encode())
        yield _batch(out, PATHS)
    if path is not None:
        yield _batch([(path, n, first, ends.hexdigest())], PATHS)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once, with its conversations: their number, the smallest and a hash of all.

    Ids are joined run by run, so that no task receives each copy of a frequent conversation.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return (paths.groupBy("path", F.shiftright("conv_id", RUN_BITS).alias("run"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
            .repartition("path").sortWithinPartitions("path", "run").mapInArrow(merge_runs, PATHS))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns at the start that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN + 1
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * TURN:middle * TURN] == b[low * TURN:middle * TURN]:
            low = middle
        else:
            high = middle
    return low


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    names = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else ([] for _ in names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, names, strict=True)],
                                      names=[name for name, _ in names])


def _text_length(path: bytes, depth: int) -> int:
    return int.from_bytes(path[depth * TURN - 4:depth * TURN], "big") if depth else 0


def container_nodes(up: str | None, depth: int, above: int | None, paths: Iterable[tuple]) -> list[tuple]:
    """Nodes of one container, whose sorted paths have their first ``depth`` turns in common.

    The node at that depth is the container's own; it names the head ``up`` and its parent ``above``.
    """
    parents, depths, lengths, n, first, ends = [], [], [], [], [], []
    trail: list[int] = []  # nodes of the path before, from ``depth`` on
    before = None
    for path, count, conv_id, sha in paths:
        shared = depth - 1 if before is None else shared_turns(before, path)
        del trail[shared - depth + 1:]
        for d in range(shared + 1, len(path) // TURN + 1):
            parents.append(trail[-1] if trail else -1)
            trail.append(len(depths))
            depths.append(d)
            lengths.append(_text_length(path, d))
            n.append(0)
            first.append(conv_id)
            ends.append(NO_ENDS)
        n[-1], ends[-1], before = count, sha, path
    children, leaves, saved = [0] * len(n), [0] * len(n), [0] * len(n)
    for i in range(len(n) - 1, -1, -1):  # a node comes after its parent
        leaves[i] = leaves[i] or 1
        saved[i] += (n[i] - 1) * lengths[i]
        p = parents[i]
        if p >= 0:
            n[p] += n[i]
            first[p] = min(first[p], first[i])
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    return [(None if p >= 0 else up, first[i], depths[i], first[p] if p >= 0 else above, n[i], children[i], leaves[i],
             saved[i], ends[i]) for i, p in enumerate(parents)]


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Containers sorted by head and path -> their nodes."""
    key, held = None, []
    for batch in batches:
        out = []
        columns = (batch[c].to_pylist() for c in ("head", "up", "depth", "above", "path", "n", "conv_id", "ends_sha256"))
        for head, up, depth, above, *path in zip(*columns, strict=True):
            if held and head != key[0]:
                out += container_nodes(*key[1:], held)
                held = []
            key = (head, up, depth, above)
            held.append(path)
        yield _batch(out, NODES)
    if held:
        yield _batch(container_nodes(*key[1:], held), NODES)


def head_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Heads with the sums over what is below them -> a node for each turn that all their paths share."""
    for batch in batches:
        out = []
        for h in batch.to_pylist():
            saved, n, conv_id = h["saved_tokens"], h["n"], h["conv_id"]
            for depth in range(h["common"], h["depth"] - 1, -1):
                last, top = depth == h["common"], depth == h["depth"]
                saved += (n - 1) * _text_length(h["low"], depth)
                out.append((h["up"] if top else None, conv_id, depth, h["above"] if top else conv_id, n,
                            h["n_children"] if last else 1, h["n_leaves"], saved,
                            (last and h["ends_sha256"]) or NO_ENDS))
        yield _batch(out, NODES)


@F.arrow_udf(T.IntegerType())
def common_turns(low: pa.Array, high: pa.Array) -> pa.Array:
    return pa.array([shared_turns(a, b) for a, b in zip(low.to_pylist(), high.to_pylist(), strict=True)], pa.int32())


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None, container_paths: int = CONTAINER_PATHS,
                      container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """One row for each distinct start of a conversation, from the empty one on.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first, then by
    role; repeated rows are turns of their own. A null role or text counts as empty, and rows without a
    conv_id are left out. ``conv_ids`` can add conversations that have no turns. Without any conversation
    there are no nodes.

    Returns for each node: conv_id, the smallest conversation that starts so; depth, its number of turns;
    parent_conv_id, the same as conv_id for the start without the last turn; n_convs and n_children;
    n_leaves, the ends of the tree below it; saved_tokens, the characters that need not be stored again
    below and at it, as all its conversations share them; ends_sha256, the hash of the ids, in order and joined
    by commas, of conversations that are no longer than it.
    """
    spark, work = turns.sparkSession, work_dir(turns.sparkSession, "conversation-trie")
    distinct_paths(conversation_paths(turns, conv_ids)).write.parquet(f"{work}/paths")
    held = (spark.read.schema(PATHS).parquet(f"{work}/paths")
            .select("*", F.lit("").alias("head"), F.lit(None).cast("string").alias("up"), F.lit(0).alias("depth"),
                    F.lit(None).cast("long").alias("above")))
    columns = held.columns
    containers, heads = [], []
    while True:
        large = (held.groupBy("head", "up", "depth", "above")
                 .agg(F.count(F.lit(1)).alias("n_paths"), F.sum(F.length("path")).alias("n_bytes"), F.sum("n").alias("n"),
                      F.min("conv_id").alias("conv_id"), F.min("path").alias("low"), F.max("path").alias("high"))
                 .filter((F.col("n_paths") > container_paths)
                         | ((F.col("n_paths") > 1) & (F.col("n_bytes") > container_bytes)))
                 .select("*", common_turns("low", "high").alias("common")).drop("high", "n_paths", "n_bytes"))
        seen, at = Observation(f"large-containers-{len(heads)}"), f"{work}/burst-{len(heads)}"
        large.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{at}/heads")
        if not seen.get["n"]:
            containers.append(held)
            break
        large = spark.read.schema(large.schema).parquet(f"{at}/heads")
        burst = large.select("head", "common", F.col("conv_id").alias("first"))
        end = F.col("common") * TURN
        state = F.when(F.col("common").isNull(), "kept").when(F.length("path") == end, "ended").otherwise("moved")
        moves = held.join(burst, "head", "left").withColumn("state", state)
        moves.write.partitionBy("state").parquet(f"{at}/paths")
        moves = spark.read.schema(moves.schema).parquet(f"{at}/paths")
        containers.append(moves.filter("state = 'kept'").select(*columns))
        heads.append((large, moves.filter("state = 'ended'").select("head", "ends_sha256")))
        start = F.substring("path", F.lit(1), end + TURN)
        held = moves.filter("state = 'moved'").select(
            *PATH_COLUMNS, F.sha2(start, 256).alias("head"), F.col("head").alias("up"),
            (F.col("common") + 1).alias("depth"), F.col("first").alias("above"))

    swept = (functools.reduce(DataFrame.unionByName, containers).repartition("head").sortWithinPartitions("head", "path")
             .mapInArrow(sweep, NODES))
    levels = [_saved(swept, f"{work}/nodes") if heads else swept]
    for i, (large, ended) in reversed(list(enumerate(heads))):
        below = functools.reduce(DataFrame.unionByName, levels).filter("up is not null")
        sums = below.groupBy(F.col("up").alias("head")).agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        nodes = large.join(sums, "head").join(ended, "head", "left").mapInArrow(head_nodes, NODES)
        levels.append(_saved(nodes, f"{work}/nodes-of-heads-{i}"))
    return functools.reduce(DataFrame.unionByName, levels).drop("up")


def _saved(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
