"""Near-duplicate documents by MinHash with banding, checked on full shingle sets.

1. Each text becomes a set of hashed five-word shingles and is sketched by the
   minima of 128 universal hash functions.  Documents with equal sets share
   one node from here on.
2. The minima are cut into 32 bands of four; nodes that agree in a band share
   a bucket.  A pair at a similarity of 0.75 shares none with a probability
   of 5e-6.
3. In each bucket all members are first compared with one hub, another one
   for each bucket, which joins large groups of copies without forming their
   pairs.  A last pass then compares what still lies in different components
   of a bucket, by signatures of eight times the length, so no link between
   components is lost.  Buckets that are still large hold documents that share
   a passage; their members meet only where they share one of their rarest
   shingles, as any two that are similar enough must.
4. Pairs that pass the check of their signatures are confirmed by the exact
   sizes of intersection and union of their sets.
5. Components are found by alternating large and small stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpanel.llm.components import connected_components
from tillpanel.llm.text import blocks, mixed, ngram_hashes, read_documents, word_hashes
from tillpanel.sources.files import checkpoint_table

WORDS = 5
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
FINE = 8 * MINIMA
#: Signatures hold two bits of each minimum, which differ with a probability of 3/16 at a similarity of 0.75.
#: More of them than this differ with a probability of about 1e-7.
COARSE_LIMIT, FINE_LIMIT = 48, 257
LOW_BITS = 0x5555555555555555
#: Members of a bucket with more nodes than this outside its largest component are paired by their rarest shingles instead.
LARGE = 64
#: A pair is left out where one of so many earlier rare shingles has already brought it together.
EARLIER = 16
#: Shingles are counted in so many cells, to tell rare ones from frequent ones.
CELLS = 1 << 20

_random = np.random.default_rng(20210)
_FACTORS = _random.integers(0, 1 << 32, FINE, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, FINE, np.uint32)
_BAND = _random.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    for _, data, offsets in blocks(column):
        hashes, first = word_hashes(data, offsets)
        grams, at = ngram_hashes(hashes, first, words)
        for i in range(len(offsets) - 1):
            if at[i] < at[i + 1]:
                yield np.unique(grams[at[i] : at[i + 1]])
            else:
                own = hashes[first[i] : first[i + 1]]
                yield ngram_hashes(own, np.array([0, len(own)]), len(own))[0] if len(own) else own


def minima(shingles: np.ndarray, functions: int = MINIMA) -> np.ndarray:
    """The least value of each hash function over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(functions, 0xFFFFFFFF, np.uint32)
    rows = 65536 // functions
    for i in range(0, len(x), rows):
        np.minimum(least, (x[i : i + rows, None] * _FACTORS[:functions] + _SHIFTS[:functions]).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """The bucket of each band, from rows of minima."""
    wide = mixed(least[:, :MINIMA].astype(np.uint64)).reshape(-1, BANDS, ROWS)
    return mixed((wide * _BAND).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 minima to a number."""
    bits = (mixed(least.astype(np.uint64)) & np.uint64(3)).reshape(len(least), -1, 32)
    return np.bitwise_or.reduce(bits << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        sizes, nodes, least = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros((n, MINIMA), np.uint32)
        for i, s in enumerate(shingle_sets(batch["text"])):
            sizes[i], nodes[i], least[i] = len(s), _node(s), minima(s)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), pa.array(nodes.view(np.int64)), _lists(band_keys(least)), _lists(signatures(least))],
            names=["doc_id", "n_shingles", "node", "bands", "coarse"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in shingle_sets(batch["text"]):
            least = minima(s, FINE)[None]
            node = pa.array([_node(s)], pa.uint64()).view(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [node, pa.array([s.view(np.int64)], pa.list_(pa.int64())), _lists(band_keys(least)), _lists(signatures(least))],
                names=["node", "shingles", "bands", "fine"],
            )


def full_sets(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The sets, buckets and long signatures of the texts whose ``doc_id`` is in ``rows``, each node once."""
    wanted = rows.select(F.col("doc_id").alias("id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = texts.mapInArrow(_full_sets, "node long, shingles array<long>, bands array<long>, fine array<long>")
    columns = [F.first(c).alias(c) for c in ("shingles", "bands", "fine")]
    return checkpoint_table(sets.groupBy("node").agg(*columns).withColumn("size", F.size("shingles")), "shingles")


def _differing(x: Column, y: Column) -> Column:
    """In how many of 32 minima two numbers of a signature differ."""
    bits = x.bitwiseXOR(y)
    return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW_BITS)))


def _agreeing(signature: str) -> Column:
    """The first numbers of the signatures on both sides of a join are alike enough.

    Spelt out, so that it is compiled into the join.
    """
    parts = [_differing(F.get(f"a.{signature}", F.lit(i)), F.get(f"b.{signature}", F.lit(i))) for i in range(MINIMA // 32)]
    return sum(parts[1:], parts[0]) <= COARSE_LIMIT


def _closely_agreeing() -> Column:
    """The long signatures on both sides of a join are alike enough."""
    return F.aggregate(F.zip_with("a.fine", "b.fine", _differing), F.lit(0), lambda n, x: n + x) <= FINE_LIMIT


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    common = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u")
        .join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
        .where(100 * common >= percent * (F.size("a") + F.size("b") - common))
        .select("u", "v")
    )


def _components_of(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component that the links give each node."""
    found = connected_components(links)
    joined = members.drop("component").join(found, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component."""
    several = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return members.join(several.select("key"), "key", "left_semi")


def _similar_in_size(percent: int) -> Column:
    return 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")


def _with_largest(rows: DataFrame) -> DataFrame:
    """``rows`` (key, component, ...) with the ``largest`` component of their key, and how many rows are in ``others``."""
    groups = rows.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    groups = groups.agg(F.max(F.struct("n", "component")).alias("x"), F.sum("n").alias("all"))
    return rows.join(groups.select("key", F.col("x.component").alias("largest"), (F.col("all") - F.col("x.n")).alias("others")), "key")


def _met(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs a and b of one key but different components, each once; the largest component isn't compared with itself."""
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.component") < F.col("b.component"))
    apart = (F.col("a.component") != F.col("b.component")) & once & _similar_in_size(percent)
    return rows.where("component <> largest").alias("a").join(rows.alias("b"), F.col("a.key") == F.col("b.key")).where(apart)


def _as_links(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v"))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return mixed(shingles.view(np.uint64)) % np.uint64(CELLS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, times = np.unique(_cells(batch["shingles"].flatten().to_numpy()), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(times)], names=["cell", "n"])


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the sets hold the shingles of each cell; an estimate for each shingle, never too low."""
    found = sets.select("shingles").mapInArrow(_counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component, size, rare): the first shingles of each set, rarest first, that a similar set must share one of."""
    sent = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, size = batch["shingles"].flatten().to_numpy(), batch["size"].to_numpy().astype(np.int64)
            of = np.repeat(np.arange(len(size)), size)
            shingles = shingles[np.lexsort((shingles, sent.value[_cells(shingles)], of))]
            kept = size - (size * percent + 99) // 100 + 1
            place = np.arange(len(of)) - (np.cumsum(size) - size)[of]
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()), pa.array(shingles[place < kept[of]]))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["component"], batch["size"], rare], names=["node", "component", "size", "rare"])

    rows = sets.select("node", "component", F.col("size").cast("long").alias("size"), "shingles")
    return rows.mapInArrow(first, "node long, component long, size long, rare array<long>")


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of nodes in different components, among them all whose sets are similar enough.

    ``sets`` has (node, component, size, shingles, fine).  In any order common
    to all sets, two of a similarity of at least ``percent`` share one of the
    first size - ceil(size * percent / 100) + 1 shingles of each.  With the
    rarest shingles first, sets that only share a passage many others hold
    don't meet.  Counts are estimated, which changes the order but loses no
    pair, so that only these first shingles become rows of their own.  Where
    sets do meet, the largest component is never compared with itself, and
    signatures are compared within the join.
    """
    first = checkpoint_table(rarest_shingles(sets, percent), "rare-shingles")
    each = first.select("node", "component", "size", F.posexplode("rare").alias("rank", "key"))
    apart = each.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    before = Window.partitionBy("node").orderBy("rank").rowsBetween(-EARLIER, -1)
    rare = each.join(apart, "key", "left_semi").select("node", "component", "size", "key", F.collect_list("key").over(before).alias("earlier"))
    rare = checkpoint_table(rare, "rare-shingles")
    rare = checkpoint_table(_with_largest(rare).join(sets.select("node", "fine"), "node"), "rare-shingles")
    first_met = ~F.arrays_overlap("a.earlier", "b.earlier")
    return _as_links(_met(rare, percent).where(_agreeing("fine") & first_met & _closely_agreeing())).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75, hub_rounds: int = 2) -> DataFrame:
    """One row per row of ``docs`` with the near-duplicate component it is in.

    Two documents are linked if their sets of five-word shingles have a
    similarity of at least ``percent`` (75 or more) in a hundred.  The words
    ignore the case of A-Z.  ``component_id`` is the smallest ``doc_id`` of
    the component, and the document that has it is kept.  A document without
    words, or with a null text, is linked with nothing.  Null ids take part
    but name a component only if it has no other id.  An empty table gives an
    empty result; other columns are ignored.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node long, bands array<long>, coarse array<long>"
    sketches = checkpoint_table(docs.select("doc_id", "text").mapInArrow(_sketches, schema), "sketches")
    nodes = sketches.where("n_shingles > 0")
    keyed = nodes.select("node", "coarse", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("key")
    members = checkpoint_table(
        keyed.join(shared, "key", "left_semi").dropDuplicates(["key", "node"]).withColumn("component", F.col("node")), "buckets"
    )
    active = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = full_sets(docs, active.groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    links = None
    for turn in range(hub_rounds):
        order = F.struct(F.xxhash64("node", "key", F.lit(turn)), "node", "component", "coarse")
        hubs = members.groupBy("key").agg(F.min(order).alias("hub")).select("key", "hub.*")
        apart = F.col("a.component") != F.col("b.component")
        near = members.alias("a").join(hubs.alias("b"), "key").where(apart & _agreeing("coarse"))
        near = near.select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct()
        found = checkpoint_table(_confirmed(near, sets, percent), "links")
        links = found if links is None else links.union(found)
        members = checkpoint_table(_mixed_buckets(_components_of(members, links)), "buckets")
    members = checkpoint_table(_with_largest(members.select("key", "node", "component")), "buckets")
    rest = checkpoint_table(members.where(F.col("others") <= LARGE).join(sets.drop("shingles"), "node"), "buckets")
    once = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.key")
    near = _as_links(_met(rest, percent).where(_agreeing("fine") & once & _closely_agreeing()))
    crowded = members.where(F.col("others") > LARGE).select("node", "component").distinct()
    near = near.union(pairs_by_rare_shingles(crowded.join(sets.drop("bands"), "node"), percent)).distinct()
    last = checkpoint_table(_confirmed(near, sets, percent), "links")
    links = last if links is None else links.union(last)
    components = connected_components(links)
    labelled = sketches.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    labelled = labelled.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    labelled = checkpoint_table(labelled.select("doc_id", "n_shingles", "component"), "components")
    names = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, all columns unchanged.

    Rows that share their ``doc_id`` stay or go together, so ids should be
    unique, as they are once exact copies are gone.
    """
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct()
    dropped = checkpoint_table(dropped, "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def document_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, folder))
