"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into one set each. Count shingles across all sets and sort them by
   ascending frequency. Prune sets with too many unique shingles to reach the threshold, and drop the
   unique shingles from the rest.
2. Group similar sets into bounded-size clusters ("families"), stored as a pivot plus per-member deltas.
3. Build an inverted index over the cluster prefixes and probe its posting lists with block skipping.
4. Within each cluster and each candidate pair of clusters, derive the members' overlaps from the
   overlap of the pivots.

Clustering is only an optimisation; cluster assignment does not affect the result. A large group of
near-duplicates spans many clusters, and its link counts and connectivity are computed without
enumerating every pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.batches import (
    lengths_to_bounds,
    select_id_and_text,
    owners,
    pack_ragged,
    concat_ranges,
    run_bounds,
    slice_batches,
    segment_sums,
    rebatch_by_key,
    sanitize_text,
)
from linkloom.llm.corpus import Corpus, CorpusScratch, CountLookup
from linkloom.llm.set_families import (
    MAX_FAMILY_SETS,
    SetCluster,
    SetClusterBuilder,
    JaccardThreshold,
    find_candidate_pairs,
)
from linkloom.llm.words import Words, ngram_hashes
from linkloom.operators.graph import connected_components
from linkloom.operators.skew import lookup_join
from linkloom.runtime.scratch import ScratchDir

SHINGLE_WORDS = 5
SIMILARITY = 0.75

MAX_OPEN_CLUSTERS = 8
TILE_ENTRIES = 128
OUTPUT_ELEMENTS = 1 << 19

SET_SCHEMA = (
    "set_id bigint, digest binary, first_id bigint, copies bigint, size bigint, "
    "shared binary, signature bigint, n_with_signature bigint"
)
CLUSTER_SCHEMA = "family_id bigint, n_sets bigint, family binary, entries array<struct<shingle: bigint, size: bigint, rest: bigint>>"


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and a text ``digest`` for each row.

    Each text becomes a set of distinct ``width``-word shingles, with A-Z lowercased; a shorter text is
    a single shingle. Two rows are linked if their Jaccard similarity is at least ``similarity``.
    ``n_links`` counts the other rows linked to a row, and ``component_id`` is the lowest id in its
    connected component.

    Null or blank texts have no shingles or links. Returns one row per input row, with duplicate rows
    linked to each other. A row with a null ``doc_id`` is linked as usual, but non-null ids take precedence
    as the component id. Other columns are ignored. The result is backed by tables in ``scratch``.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    shingle_join = ShingleJoin(width, JaccardThreshold.of(similarity))
    scratch = scratch or CorpusScratch(docs.sparkSession)
    texts = select_id_and_text(docs, _digest().alias("digest"))
    sets = _build_distinct_sets(texts, shingle_join, scratch)
    edges = _build_similarity_edges(sets, shingle_join, scratch)

    link_counts = scratch.store(
        edges.groupBy(col("source").alias("node")).agg(
            F.sum("n_linked").alias("n_linked")
        )
    )
    components = connected_components(
        link_counts.select("node"), edges, scratch
    ).select("node", "component")
    set_stats = scratch.store(
        sets.select(col("set_id").alias("node"), "digest", "first_id", "copies", "size")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    scratch.release(sets, edges, link_counts)

    component_ids = set_stats.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_sets = lookup_join(
        set_stats, component_ids, ["component"], spread_by=["node"]
    )
    labelled_docs = lookup_join(
        scratch.store(texts.drop("text")),
        labelled_sets,
        ["digest"],
        spread_by=["doc_id"],
    )
    has_words = col("size") > 0
    return labelled_docs.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, col("copies") - 1 + zeroifnull("n_linked"))
        .otherwise(0)
        .alias("n_links"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Keep the row with the lowest id in each ``find_near_duplicates`` component, preserving all columns.

    Rows with the same id and text are kept once. Texts without words are not duplicates of each other.
    """
    components = find_near_duplicates(docs, width, similarity, scratch)
    representatives = components.where(col("doc_id").eqNullSafe(col("component_id")))
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), _digest().alias("digest")
    ).alias("key")
    retained_docs = docs.select(join_key, struct("*").alias("row")).join(
        representatives.select(struct("doc_id", "digest").alias("key")), "key", "semi"
    )
    rank = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return retained_docs.withColumn("rank", rank).where("rank = 1").select("row.*")


def _digest() -> Column:
    return substring(unhex(sha2(sanitize_text(), 256)), 1, 16)


def _build_distinct_sets(
    texts: DataFrame, shingle_join: "ShingleJoin", scratch: ScratchDir
) -> DataFrame:
    distinct_texts = texts.groupBy("digest").agg(
        first("text").alias("text"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    corpus = Corpus(distinct_texts, scratch)
    shingle_counts = corpus.count(
        shingle_join.count_shingles, at_least=2, is_exact=False
    )
    sets = scratch.store(shingle_counts.map_chunks(shingle_join.describe, SET_SCHEMA))
    scratch.release(corpus.rows, shingle_counts.answers)
    return sets


def _build_similarity_edges(
    sets: DataFrame, shingle_join: "ShingleJoin", scratch: ScratchDir
) -> DataFrame:
    """Return edges from each ``source`` set to a connected ``target``, with the number of rows linked to the source."""
    n_salts = ceil(col("n_with_signature") / (0.9 * MAX_FAMILY_SETS))
    blocking_key = xxhash64("signature", pmod(xxhash64("digest"), n_salts))
    clusters = scratch.store(
        sets.where("n_with_signature > 0")
        .select(blocking_key.alias("block"), "set_id", "size", "copies", "shared")
        .repartition("block")
        .sortWithinPartitions("block", length("shared").desc(), "set_id")
        .mapInArrow(shingle_join.form_families, CLUSTER_SCHEMA)
    )

    # Split long posting lists into tiles and compare each pair of tiles in a separate cell.
    postings = clusters.select("family_id", inline("entries"))
    posting_counts = postings.groupBy("shingle").count().where("count > 1")
    n_tiles = ceil(col("count") / TILE_ENTRIES)
    tile = pmod(xxhash64("family_id"), n_tiles)
    other_tile = col("other_tile")
    cell = least(tile, other_tile) * n_tiles + greatest(tile, other_tile)
    candidates = scratch.store(
        lookup_join(
            postings, posting_counts, ["shingle"], spread_by=["family_id"], how="inner"
        )
        .withColumn("other_tile", explode(sequence(lit(0), n_tiles - 1)))
        .select("shingle", cell.alias("cell"), "family_id", "size", "rest")
        .repartition("shingle", "cell")
        .sortWithinPartitions("shingle", "cell", "size", desc("rest"))
        .mapInArrow(shingle_join.propose, "family_id bigint, other_id bigint")
        .distinct()
    )

    payloads = clusters.select("family_id", "family")
    pairs = lookup_join(candidates, payloads, ["family_id"], ["other_id"], "inner")
    pairs = lookup_join(
        pairs,
        payloads.toDF("other_id", "other"),
        ["other_id"],
        ["family_id"],
        "inner",
        candidates,
    )
    self_pairs = clusters.where("n_sets > 1").select(
        "family", lit(None).cast("binary").alias("other")
    )
    all_pairs = self_pairs.union(pairs.select("family", "other"))
    edges = scratch.store(
        all_pairs.mapInArrow(
            shingle_join.verify, "source bigint, target bigint, n_linked bigint"
        )
    )
    scratch.release(clusters, candidates)
    return edges


@dataclass(frozen=True)
class ShingleJoin:
    """The executor-side steps of the similarity join."""

    width: int
    threshold: JaccardThreshold

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a ragged array."""
        words = Words(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.width - words.counts, 0), 0
        )
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.counts + padding - self.width + 1, 0)
        shingles = ngram_hashes(hashes, self.width)[
            concat_ranges(lengths_to_bounds(words.counts + padding)[:-1], counts)
        ]
        bounds = lengths_to_bounds(counts)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        run_starts = run_bounds(shingles, owners(bounds))[:-1]
        return shingles[run_starts], np.searchsorted(run_starts, bounds)

    def count_shingles(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.shingle_sets(rows["text"])[0], return_counts=True)

    def describe(self, rows: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Compute each set's size and, if it can reach the threshold, its shared shingles by ascending frequency.

        A set's signature is the minimum hash among shingles close to its median frequency. This excludes
        both rare edits and common boilerplate, so near-duplicates usually share a signature.
        """
        shingles, bounds = self.shingle_sets(rows["text"])
        sizes = np.diff(bounds)
        frequencies = lookup_counts(shingles)
        n_shared = segment_sums(frequencies > 0, bounds)
        n_shared[n_shared < self.threshold.least_overlap(sizes)] = 0
        shared_idx = np.flatnonzero((frequencies > 0) & np.repeat(n_shared > 0, sizes))
        bounds = lengths_to_bounds(n_shared)
        set_idx = owners(bounds)
        frequency_order = shared_idx[np.lexsort((frequencies[shared_idx], set_idx))]

        medians = frequencies[
            frequency_order[(bounds[set_idx] + bounds[set_idx + 1]) // 2]
        ]
        near_median_idx = np.flatnonzero(
            (2 * frequencies[shared_idx] >= medians)
            & (frequencies[shared_idx] <= 2 * medians)
        )
        min_idx = shared_idx[near_median_idx[run_bounds(set_idx[near_median_idx])[:-1]]]
        signatures, n_with_signature = np.zeros((2, len(sizes)), np.int64)
        signatures[n_shared > 0], n_with_signature[n_shared > 0] = (
            shingles[min_idx].view(np.int64),
            frequencies[min_idx],
        )
        return pa.table(
            {
                "set_id": rows["row_id"],
                "digest": rows["digest"],
                "first_id": rows["first_id"],
                "copies": rows["copies"],
                "size": sizes,
                "shared": pack_ragged(shingles[frequency_order], bounds),
                "signature": signatures,
                "n_with_signature": n_with_signature,
            }
        )

    def form_families(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_elements = [], 0
        for builder in self._gather(batches):
            buffer.append(builder)
            n_elements += len(builder.pivot) + builder.n_elements
            if n_elements > OUTPUT_ELEMENTS:
                yield _clusters_to_batch(buffer)
                buffer, n_elements = [], 0
        if buffer:
            yield _clusters_to_batch(buffer)

    def propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "shingle", "cell"):
            shingles, cells, cluster_ids, sizes, n_remaining = (
                column.to_numpy() for column in batch.columns
            )
            left, right = map(
                cluster_ids.take,
                find_candidate_pairs(
                    run_bounds(shingles, cells), sizes, n_remaining, self.threshold
                ),
            )
            pairs = pa.table(
                {
                    "family_id": np.minimum(left, right),
                    "other_id": np.maximum(left, right),
                }
            )
            yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((0, 3), np.int64)]
            for payload, other_payload in zip(batch["family"], batch["other"]):
                cluster = SetCluster.from_bytes(payload.as_py())
                other_cluster = (
                    SetCluster.from_bytes(other_payload.as_py())
                    if other_payload.is_valid
                    else cluster
                )
                edges.append(cluster.links(other_cluster, self.threshold))
            yield pa.record_batch(
                list(np.concatenate(edges).T), ["source", "target", "n_linked"]
            )

    def _gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[SetClusterBuilder]:
        """Assign each set to the first open cluster in its block that accepts it, or make it the pivot of a new cluster."""
        rows = (
            row
            for batch in slice_batches(batches, "shared")
            for row in batch.to_pylist()
        )
        for _, block in groupby(rows, itemgetter("block")):
            open_builders = []
            for row in block:
                member = (
                    row["set_id"],
                    row["size"],
                    row["copies"],
                    np.frombuffer(row["shared"], np.int64),
                )
                if not any(builder.offer(*member) for builder in open_builders):
                    open_builders.append(SetClusterBuilder(member[-1], self.threshold))
                    open_builders[-1].offer(*member)
                    if len(open_builders) > MAX_OPEN_CLUSTERS:
                        yield open_builders.pop(0)
            yield from open_builders


def _clusters_to_batch(builders: list[SetClusterBuilder]) -> pa.RecordBatch:
    clusters = [builder.family() for builder in builders]
    entries = [builder.index_entries() for builder in builders]
    postings = pa.StructArray.from_arrays(
        [np.concatenate(arrays) for arrays in zip(*entries)],
        ["shingle", "size", "rest"],
    )
    return pa.record_batch(
        {
            "family_id": [int(cluster.ids[0]) for cluster in clusters],
            "n_sets": [len(cluster.ids) for cluster in clusters],
            "family": [cluster.to_bytes() for cluster in clusters],
            "entries": pa.ListArray.from_arrays(
                lengths_to_bounds([len(shingles) for shingles, _, _ in entries]),
                postings,
            ),
        }
    )
