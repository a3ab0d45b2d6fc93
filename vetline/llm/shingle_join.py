"""Near-copies by the Jaccard similarity of word shingles, found through a token-group matrix.

Documents whose shingle sets are equal become one set. Similar sets are partitioned into groups;
the matrix stores, for each group, the union of its members' tokens. A set can only reach the
threshold with a member of a group if it shares enough tokens with that union, so only groups
that pass this bound are opened and their members compared exactly. No linked pair can be missed.

Only a set's rarest tokens enter the matrix. Two sets of sizes ``a`` and ``b`` that overlap in
``t * (a + b) / (1 + t)`` tokens share at least one among their ``n - ceil(t * n) + 1`` first tokens,
in any order common to all sets. Rarest first keeps passages that many documents repeat out of the
matrix. Frequencies are counted over the whole corpus into a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetline.llm import counters
from vetline.llm.components import components
from vetline.llm.scratch import written
from vetline.llm.tokens import mix, shingle_sets

COUNTERS = 1 << 22
PIVOTS = 4
ID_BUCKETS = 1 << 20
PART, SHARE = 256, 4096
_ROWS = 2048


def _scan_sets(width: int):
    """Per row: set size and a 128-bit fingerprint; per task: token counts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "f1", "f2", "block", "width", "counts"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        seen = counters.Counter(COUNTERS)
        for batch in batches:
            marks = np.zeros((3, batch.num_rows), np.uint64)
            for i, tokens in shingle_sets(batch.column(1), width):
                marks[:, i] = len(tokens), mix(tokens ^ np.uint64(0xA5A5)).sum(), mix(tokens + np.uint64(77)).sum()
                seen.add((tokens >> np.uint64(42)).astype(np.int64))
            none = [pa.nulls(batch.num_rows, t) for t in types[4:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(m.view(np.int64)) for m in marks), *none], names)
        for b, w, raw in seen.blocks():
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, t) for t in types[:4]), pa.array([b], types[4]), pa.array([w], types[5]), pa.array([raw])], names
            )

    return scan


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Counts as ranks from 0 to 32767 that split the counters evenly; equal counts rank equally.

    Other tokens that share a counter only add about as much to one as to another, so a token of a
    few documents more than usual still ranks higher, however large the corpus.
    """
    places = len(counts) // 32768 * np.arange(1, 32768)
    limits = np.sort(counts)[places]
    ranks = np.empty(len(counts), np.uint16)
    for i in range(0, len(counts), counters.BLOCK):  # in blocks, as the places are four times as wide as the ranks
        ranks[i : i + counters.BLOCK] = np.searchsorted(limits, counts[i : i + counters.BLOCK], "left")
    return ranks


def _first_tokens(width: int, percent: int, rarity) -> callable:
    """The rarest tokens of each set; copies that a task has already seen are left out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        level = rarity.value
        for batch in batches:
            ids, rows, tokens = batch.column(0).to_numpy(zero_copy_only=False), [], []
            for i, s in shingle_sets(batch.column(1), width):
                mark = (len(s), int(mix(s ^ np.uint64(0xA5A5)).sum()))
                if len(s) and mark not in seen:
                    seen.add(mark)
                    order = (level[(s >> np.uint64(42)).astype(np.int64)].astype(np.uint64) << np.uint64(48)) | (s >> np.uint64(16))
                    k = len(s) + (-len(s) * percent) // 100
                    tokens.append(np.sort(np.partition(order, k)[: k + 1]))
                    rows.append(i)
                if len(rows) == _ROWS or i == batch.num_rows - 1:
                    if rows:
                        owner = np.repeat(ids[rows], [len(t) for t in tokens])
                        at = np.concatenate([np.arange(len(t), dtype=np.int32) for t in tokens])
                        every = np.concatenate(tokens).view(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(owner), pa.array(at)], ["token", "id", "at"])
                    rows, tokens = [], []

    return scan


def _match_groups(width: int, percent: int):
    """Compare each query with the members of its group; rows arrive by group, members first.

    Intersections are counted exactly, for all members at once. The members of a group are already
    linked with each other, so one link for each query is enough.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, index = None, [], [], None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("g", "part", "share")), strict=True))
            query, row_ids, found = batch.column("query").to_pylist(), batch.column("id").to_pylist(), []
            for i, tokens in shingle_sets(batch.column("text"), width):
                if keys[i] != group:
                    group, ids, sets, index = keys[i], [], [], None
                if not query[i]:
                    ids.append(row_ids[i])
                    sets.append(tokens)
                    continue
                if index is None:
                    sizes = np.array([len(t) for t in sets], np.int64)
                    every = np.concatenate(sets) if sets else np.empty(0, np.uint64)
                    order = np.argsort(every, kind="stable")
                    index = every[order], np.repeat(np.arange(len(sets)), sizes)[order], sizes
                every, owner, sizes = index
                lo, hi = np.searchsorted(every, tokens, "left"), np.searchsorted(every, tokens, "right")
                hits = np.repeat(lo - np.cumsum(hi - lo) + (hi - lo), hi - lo) + np.arange((hi - lo).sum())
                both = np.bincount(owner[hits], minlength=len(sizes))
                linked = np.flatnonzero((100 * both >= percent * (len(tokens) + sizes - both)) & (both > 0))
                if len(linked):
                    found.append((row_ids[i], ids[linked[0]]))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return match


def _linked(queries: DataFrame, members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Open groups: links ``(a, b)`` between queries ``(id, g)`` and members ``(id, g)`` of their group.

    Large groups are cut into parts of about ``PART`` members and many queries into shares of about
    ``SHARE``, each pair of which is a piece of work of its own. Texts that are not needed are dropped
    before the shuffle by the hash of their id; the table of needed hashes has at most ``ID_BUCKETS``
    rows.
    """
    sizes = members.groupBy("g").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    sizes = sizes.join(queries.groupBy("g").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares")), "g")
    piece = lambda c: F.pmod(F.xxhash64("id"), F.col(c)).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    asked = queries.join(sizes, "g").select("id", "g", every("parts").alias("part"), piece("shares").alias("share"), F.lit(True).alias("query"))
    held = members.join(sizes, "g").select("id", "g", piece("parts").alias("part"), every("shares").alias("share"), F.lit(False).alias("query"))
    work = written(asked.unionByName(held), "work")
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).cast("int").alias("bucket")
    texts = docs.select("id", "text", bucket).join(F.broadcast(work.select(bucket).distinct()), "bucket", "left_semi")
    rows = work.join(texts.select("id", "text"), "id").repartition("g", "part", "share")
    rows = rows.sortWithinPartitions("g", "part", "share", "query")
    return rows.mapInArrow(_match_groups(width, percent), "a long, b long")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Tokens that linked sets of sizes ``n`` and ``m`` have in common at least."""
    return F.ceil((n + m) * percent / (100 + percent) - 1e-9)


def _can_link(n: Column, m: Column, percent: int) -> Column:
    """Whether two sets can be linked, given how many first tokens they share and the last one's places.

    All else that they have in common comes after the last shared token in both, at ``i`` and ``j``.
    """
    return F.col("shared") + F.least(n - 1 - F.col("i"), m - 1 - F.col("j")) >= _needed(n, m, percent)


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Fewest of their first tokens that sets of sizes ``n`` and ``m`` share if they are linked."""
    behind = F.ceil(F.greatest(n, m) * percent / 100 - 1e-9) - 1
    return F.greatest(F.lit(1), _needed(n, m, percent) - behind)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have ``percent`` % Jaccard similarity.

    Returns ``id_col, n_shingles, component_id`` for every row: the size of its set and the smallest
    id it is linked to, directly or through others. A text with fewer words is one shingle; a null
    text or one without words has none and links with nothing. Rows that repeat an id count as one
    document. A row with a null id gets a null component. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spark = docs.sparkSession
    scanned = written(docs.mapInArrow(_scan_sets(width), f"id long, n long, f1 long, f2 long, {counters.BLOCK_FIELDS}"), "sets")
    rarity = spark.sparkContext.broadcast(_ranks(counters.total(scanned.where("block is not null"), COUNTERS)))
    sets = scanned.where("block is null").select("id", "n", "f1", "f2")
    firsts = sets.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("one"))
    nodes = written(sets.join(firsts, ["n", "f1", "f2"], "left").select("id", "n", "one"), "nodes")

    by_token = Window.partitionBy("token")
    tokens = docs.where("id is not null").mapInArrow(_first_tokens(width, percent, rarity), "token long, id long, at int")
    shared = tokens.withColumns({"lo": F.min("id").over(by_token), "hi": F.max("id").over(by_token)}).where("lo != hi")
    shared = shared.join(nodes, "id").select("token", F.col("one").alias("a"), "n", "at").distinct()
    shared = written(shared, "tokens")

    pivots = [F.min(F.struct(F.xxhash64("a", F.lit(k)), "a", "n", "at")).over(by_token) for k in range(PIVOTS)]
    tried = shared.select("a", "n", "at", F.array_distinct(F.array(*pivots)).alias("p"))
    tried = tried.select("a", "n", "at", F.explode("p").alias("p")).where("a != p.a")
    tried = tried.groupBy("a", "n", F.col("p.a").alias("b"), F.col("p.n").alias("m")).agg(
        F.count("*").alias("shared"), F.max("at").alias("i"), F.max("p.at").alias("j")
    )
    tried = tried.where(_can_link(F.col("n"), F.col("m"), percent))
    tried = written(tried.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("g")).distinct(), "pivots")
    links = written(_linked(tried, tried.select(F.col("g").alias("id"), "g").distinct(), docs, width, percent), "links")

    queries, members = _open_groups(shared, components(links), percent)
    found = components(links.unionByName(_linked(queries, members, docs, width, percent)))
    joined = nodes.join(found, F.col("one") == F.col("node"), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "one", "id")).alias("component_id"),
    )


def _open_groups(shared: DataFrame, groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sets ``(id, g)`` for which the token-group matrix can't rule out group ``g``, and the members.

    A set looks only into groups larger than its own (by size, then number), so each pair of groups
    is met once.

    If two sets share a first token, then both list all rarer ones that they share among their first
    tokens too. So the overlap is at most the rarer tokens that another group has as well (``before``),
    the shared one and all that follow (``after``), each limited by the set that has fewer. This keeps
    apart sets that share a common passage and not enough else.
    """
    own = shared.join(groups, F.col("a") == F.col("node"), "left")
    own = own.select("token", "a", "n", "at", F.coalesce("component", "a").alias("g"))
    sizes = own.select("a", "n", "g").distinct()
    spans = sizes.groupBy("g").agg(F.count("*").alias("members"), F.min("n").alias("lo"), F.max("n").alias("hi"))
    by_token = Window.partitionBy("token")
    mixed = own.withColumns({"g1": F.min("g").over(by_token), "g2": F.max("g").over(by_token)}).where("g1 != g2").drop("g1", "g2")
    before = F.row_number().over(Window.partitionBy("a").orderBy("at")) - 1
    mixed = mixed.withColumns({"before": before, "after": F.col("n") - F.col("at") - 1})
    mixed = written(mixed.join(spans, "g"), "tokens")
    matrix = mixed.groupBy("token", *(F.col(c).alias(f"{c}_") for c in ("g", "members", "lo", "hi"))).agg(
        F.min("at").alias("at_"), F.max("before").alias("before_"), F.max("after").alias("after_")
    )
    near = mixed.join(matrix, "token").where("members_ > members or (members_ = members and g_ > g)")
    near = near.where(F.col("n") * 100 >= F.col("lo_") * percent).where(F.col("hi_") * 100 >= F.col("n") * percent)
    overlap = F.least("before", "before_") + 1 + F.least("after", "after_")
    near = near.where(overlap >= _needed(F.col("n"), F.col("lo_"), percent))
    near = near.groupBy("a", "n", "g_", "members_", "lo_", "hi_").agg(
        F.count("*").alias("shared"), F.max("at").alias("i"), F.max("at_").alias("j")
    )
    ends = [F.greatest("lo_", F.ceil(F.col("n") * percent / 100)), F.least("hi_", F.floor(F.col("n") * 100 / percent))]
    # By rounding, sizes in between can need one shared token less than both ends.
    least = F.least(*(_least_overlap(F.col("n"), e, percent) for e in ends)) - F.when(F.col("lo_") < F.col("hi_"), 1).otherwise(0)
    single = (F.col("members_") > 1) | _can_link(F.col("n"), F.col("hi_"), percent)
    near = written(near.where((F.col("shared") >= least) & single).select(F.col("a").alias("id"), F.col("g_").alias("g")), "queries")
    members = sizes.select(F.col("a").alias("id"), "g").join(near.select("g").distinct(), "g", "left_semi")
    return near, members
