"""Detect near-duplicate documents by word n-gram Jaccard similarity, using MinHash LSH (Broder, 1997).

1. Compute MinHash bands for each text. Texts with the same words are deduplicated into one node to avoid repeated work.
2. Shuffle nodes by band hash. Nodes that share a bucket are candidates.
3. Group overlapping buckets under one anchor node, so that each text is shuffled once rather than once per band.
4. In a large anchor group, compare every node with one pivot. Jaccard distance obeys the triangle inequality, so the
   nodes within half the maximum distance of the pivot (its *core*) are all linked. These links are only counted.
5. Texts that share a template collide without being similar. If an anchor group has many non-core (*rim*) nodes, prefix
   filtering on their rarest n-grams splits it into candidate groups (``family``) with no links between them.
6. Split each candidate group into blocks of bounded size. Each pair of blocks is a tile, unless both are core blocks.
   A task verifies a tile's candidates on their full n-gram sets, checking each pair only for its first shared band.
7. Cores and tiles emit a link count and one edge per node, never all pairs. Connected components give the clusters.

Bucket size is not capped. Work is linear for close variants of one text and for texts that share only a template. A
non-core text is compared with the candidates in its group, and tiling distributes those comparisons evenly.
"""

import hashlib
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from postlens.errors import InvalidInputError
from postlens.frames import create_small_frame
from postlens.llm.arrays import (
    Words,
    ngram_hashes,
    hash_strings,
    mix64,
    lengths_to_offsets,
    positions_in_row,
    to_lists,
)
from postlens.llm.components import connected_components
from postlens.llm.key_sets import KeySet
from postlens.llm.tasks import map_texts, row_key, sanitise_text
from postlens.operators.lookups import GroupStats, join_group_stats
from postlens.storage import materialise, materialise_as_parquet

MIN_BLOCK_ROWS = 96
MAX_BLOCK_ROWS = 1024
MAX_BLOCK_BYTES = 4 << 20
MAX_MATRIX_CELLS = 1 << 22
# Tiling replicates each text once per non-core block. Above this limit, splitting into candidate groups shuffles less.
MAX_RIM_BLOCKS = 8

_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"
_GROUP_KEYS = ["anchor", "family"]
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate settings. Texts are linked if their word ``n``-gram Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold becomes a candidate with probability ``recall``. The probability rises above it.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that meet the target recall within ``max_hashes``."""
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise InvalidInputError(
                "n must be positive, the threshold in (0, 1] and the recall in (0, 1)."
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** n_bands >= self.recall:
                    return n_bands, rows_per_band
        raise InvalidInputError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's word n-grams as a ragged array.

        A text with fewer than ``n`` words yields one n-gram. If it has no words, only exact duplicates share that hash.
        """
        words = Words.of(pc.utf8_lower(texts))
        n_words = np.diff(words.offsets)
        lengths = np.maximum(n_words, self.n)
        pad_values = np.zeros(len(texts), np.uint64)
        if not n_words.all():
            pad_values[n_words == 0] = hash_strings(texts.filter(n_words == 0))
        pad_rows = np.repeat(np.arange(len(texts)), lengths - n_words)
        ngrams = ngram_hashes(
            np.insert(
                words.hashes(), words.offsets[pad_rows + 1], pad_values[pad_rows]
            ),
            self.n,
        )
        counts = lengths - self.n + 1
        return ngrams[
            positions_in_row(lengths) < np.repeat(counts, lengths)
        ], lengths_to_offsets(counts)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, cluster id (``class_id``) and number of other rows linked to it (``n_links``).

    A cluster is a connected component of linked rows, identified by its smallest id, or null if it has none. Word
    comparison ignores case and ASCII punctuation. Null text is treated as empty, and a text without words is linked
    only to its exact duplicates. Repeated rows count as duplicates of each other. The threshold is inclusive.
    """
    clusters = _assign_clusters(
        docs,
        similarity,
        id_column,
        text_column,
        core_threshold=(1 + similarity.threshold) / 2,
    )
    return clusters.select(
        col("key.id").alias(id_column), col("first_key.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_near_duplicates`` cluster: the one whose id is the cluster id."""
    # Exact link counts are not needed, so the core can include all texts linked to the pivot: they share its cluster.
    clusters = _assign_clusters(
        docs, similarity, id_column, text_column, core_threshold=similarity.threshold
    )
    duplicates = materialise(
        clusters.filter(col("n_links") > 0).select("key", "first_key").distinct()
    )
    representatives = duplicates.filter(col("key") == col("first_key"))

    keyed_docs = docs.select(
        struct("*").alias("row"), row_key(id_column, text_column).alias("key")
    )
    unique_docs = KeySet(duplicates.select("key")).drop(keyed_docs)
    representative_docs = (
        KeySet(representatives.select("key")).keep(keyed_docs).dropDuplicates(["key"])
    )
    return unique_docs.unionByName(representative_docs).select("row.*")


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilaritySettings,
    id_column: str,
    text_column: str,
    core_threshold: float,
) -> DataFrame:
    """Return each row's ``key`` and ``n_links``, and the smallest key in its cluster (``first_key``).

    Texts whose similarity to the same pivot is at least ``core_threshold`` are treated as linked to each other.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        sanitise_text(text_column).alias("text"),
    )
    signatures = materialise_as_parquet(
        _compute_signatures(texts, similarity), "signatures"
    )
    distinct_texts = signatures.groupBy("digest").agg(
        F.min("key").alias("key"),
        count("*").alias("n_copies"),
        F.max("n_bytes").alias("n_bytes"),
        first("bands").alias("bands"),
    )
    nodes = materialise_as_parquet(
        distinct_texts.withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, similarity)

    candidates = _find_candidates(nodes)
    block_rows = _block_rows(candidates)
    cores = _find_cores(
        candidates, texts, replace(similarity, threshold=core_threshold), block_rows
    )
    candidates_with_core = candidates.join(cores.select("node", "core"), "node", "left")
    tiles = _tiles(
        _with_candidate_groups(candidates_with_core, texts, similarity, block_rows),
        texts,
        block_rows,
    )
    verified_links = tiles.groupBy(*_GROUP_KEYS, "low", "high").applyInArrow(
        verify_tile, _LINKS_SCHEMA
    )
    links = materialise(verified_links.unionByName(cores.drop("core")))
    components = connected_components(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )

    labelled_nodes = materialise(
        nodes.join(link_counts, "node", "left").select(
            "digest",
            "key",
            col("n_copies").alias("n_rows"),
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    cluster_stats = labelled_nodes.groupBy("component").agg(
        F.min("key").alias("first_key"), count("*").alias("n_rows")
    )
    clusters = join_group_stats(labelled_nodes, cluster_stats, ["component"]).select(
        "digest", "n_rows", "n_links", "first_key"
    )
    return join_group_stats(
        signatures.select("key", "digest"), clusters, ["digest"]
    ).drop("digest")


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each text's size in bytes, word digest and MinHash band hashes."""
    n_bands, n_rows = similarity.banding()
    multipliers = (
        mix64(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(n_bands, n_rows)
        | 1
    )

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        ngrams, offsets = similarity.grams(batch)
        digests = [
            hashlib.sha256(text_ngrams).digest()[:16]
            for text_ngrams in np.split(ngrams, offsets[1:-1])
        ]
        hashes = ngrams.astype(np.uint32)
        permuted = np.empty_like(hashes)
        bands = np.tile(
            mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(batch), 1)
        )
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets[:-1]
            )
            bands[:, band] = mix64(bands[:, band] + min_hashes)
        band_lists = to_lists(
            bands.view(np.int64).ravel(), n_bands * np.arange(len(batch) + 1)
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), band_lists], ["digest", "bands"]
        )

    signature = map_texts(
        "text", compute_batch_signatures, "struct<digest: binary, bands: array<bigint>>"
    )
    signatures = texts.select(
        "key", octet_length("text").alias("n_bytes"), signature.alias("signature")
    )
    return signatures.select("key", "n_bytes", "signature.*")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, once per ``anchor``, with the bands assigned to it (``own_bands``).

    A bucket's anchor is the smallest node in any bucket of any of its members. Stopping after one hop
    prevents a chain of random collisions from grouping unrelated texts.
    """

    def assign_anchors(band_rows: DataFrame, anchor_column: str) -> DataFrame:
        buckets = band_rows.groupBy("bucket").agg(
            F.min(anchor_column).alias("anchor"), count("*").alias("n_rows")
        )
        collisions = buckets.withColumn("n_collisions", col("n_rows") - 1).filter(
            col("n_collisions") > 0
        )
        return join_group_stats(band_rows, collisions, ["bucket"])

    colliding_bands = assign_anchors(
        nodes.select("node", posexplode("bands").alias("band", "bucket")), "node"
    )
    min_anchor = F.min("anchor").over(Window.partitionBy("node")).alias("nearest")
    anchored_bands = assign_anchors(
        materialise(colliding_bands.select("node", "band", "bucket", min_anchor)),
        "nearest",
    )
    candidates = anchored_bands.groupBy("anchor", "node").agg(
        collect_list("band").alias("own_bands"),
        F.sum("n_collisions").alias("n_collisions"),
    )
    return materialise(candidates.join(nodes.drop("digest"), "node"))


def _block_rows(candidates: DataFrame) -> int:
    """Return the block size: mean rows per shuffle partition, clamped. This only affects how work is distributed."""
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(math.ceil(candidates.count() / n_partitions), MIN_BLOCK_ROWS),
        MAX_BLOCK_ROWS,
    )


def _n_blocks(condition: Column, block_rows: int) -> Column:
    """Build an aggregate expression for the number of blocks needed by the nodes matching ``condition``."""
    n_nodes = count_if(condition)
    n_bytes = F.sum(when(condition, col("n_bytes")))
    return least(
        ceil(greatest(n_nodes / block_rows, n_bytes / MAX_BLOCK_BYTES)), n_nodes
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    nodes = materialise(nodes)
    return nodes.join(
        KeySet(nodes.select("key")).keep(texts).dropDuplicates(["key"]), "key"
    )


def _find_cores(
    candidates: DataFrame,
    texts: DataFrame,
    core_similarity: SimilaritySettings,
    block_rows: int,
) -> DataFrame:
    """Return the nodes similar to a pivot (``root``), with their ``n_links`` to the other rows in their ``core``.

    A core is identified by its anchor. A node is tested only in its largest anchor group, so it has at most one core.
    The pivot is the node with the most band collisions, which tends to be the text that the others derive from.
    """
    size_aggs = [
        _n_blocks(lit(True), block_rows).alias("n_blocks"),
        count("*").alias("n_rows"),
    ]
    large_groups = GroupStats(
        candidates.groupBy("anchor").agg(*size_aggs).filter(col("n_blocks") > 1),
        ["anchor"],
    )
    if not large_groups.n_groups:
        return create_small_frame(
            candidates.sparkSession, [], f"{_LINKS_SCHEMA}, core bigint"
        )
    largest = F.max(struct("n_blocks", "anchor", "n_collisions"))
    by_node = large_groups.attach(candidates).groupBy(
        "node", "key", "n_bytes", "n_copies"
    )
    members = by_node.agg(
        largest["anchor"].alias("core"), largest["n_collisions"].alias("n_collisions")
    )
    pivots = members.groupBy("core").agg(
        F.max(struct("n_collisions", "node"))["node"].alias("root"), *size_aggs
    )

    def filter_by_pivot_similarity(block: pa.Table) -> pa.Table:
        rows = np.arange(block.num_rows)
        pivot = block["node"].index(block["root"][0]).as_py()
        scores = _jaccard(
            block["text"].combine_chunks(),
            np.full_like(rows, pivot),
            rows,
            core_similarity,
        )
        return block.drop_columns(["block", "text"]).filter(
            (scores >= core_similarity.threshold) | (rows == pivot)
        )

    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    hashed_block = pmod(xxhash64("node"), "n_blocks")
    block_ids = when(col("node") == col("root"), all_blocks).otherwise(
        array(hashed_block)
    )
    member_texts = _with_texts(join_group_stats(members, pivots, ["core"]), texts)
    blocks = member_texts.select(
        "core", "node", "root", "n_copies", explode(block_ids).alias("block"), "text"
    )
    matches = blocks.groupBy("core", "block").applyInArrow(
        filter_by_pivot_similarity, blocks.drop("block", "text").schema.toNullable()
    )
    core_nodes = materialise(matches.distinct())
    core_sizes = core_nodes.groupBy("core").agg(
        F.sum("n_copies").alias("n_linked"), count("*").alias("n_rows")
    )
    linked_nodes = join_group_stats(
        core_nodes, core_sizes.filter(col("n_rows") > 1), ["core"]
    )
    return linked_nodes.select(
        "node", "root", (col("n_linked") - col("n_copies")).alias("n_links"), "core"
    )


def _with_candidate_groups(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_rows: int,
) -> DataFrame:
    """Add each candidate's group id (``family``). Drop those without one, as they have no link under their anchor.

    Only anchor groups with more than ``MAX_RIM_BLOCKS`` non-core blocks are split. Any other stays a single group.
    """
    n_non_core = _n_blocks(~col("core").eqNullSafe(col("anchor")), block_rows).alias(
        "n_rim"
    )
    anchor_stats = candidates.groupBy("anchor").agg(
        n_non_core, count("*").alias("n_rows")
    )
    large_groups = GroupStats(
        anchor_stats.filter(col("n_rim") > MAX_RIM_BLOCKS), ["anchor"]
    )
    if not large_groups.n_groups:
        return candidates.withColumn("family", col("anchor"))
    members = _with_texts(
        large_groups.attach(candidates).select("node", "key").distinct(), texts
    )
    components = connected_components(_rare_ngram_edges(members, similarity))
    with_components = large_groups.attach(candidates, "left").join(
        components, "node", "left"
    )
    group_id = when(isnull("n_rim"), col("anchor")).otherwise(col("component"))
    return materialise(
        with_components.select(*candidates.columns, group_id.alias("family")).dropna(
            subset="family"
        )
    )


def _rare_ngram_edges(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return edges from ``a`` to ``b`` that connect any two linked nodes, with at most one per n-gram of a node.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Linked texts share at least a ``threshold`` fraction of
    their n-grams, so when sorted rarest first, the first shared one falls in a short prefix of both. Each node points to
    the smallest node with the same prefix n-gram. ``GroupStats`` prevents template n-grams from becoming hot keys.
    """

    def extract_ngrams(batch: pa.Array) -> pa.Array:
        ngrams, offsets = similarity.grams(batch)
        return to_lists(ngrams.view(np.int64), offsets)

    ngram_sets = nodes.select(
        "node",
        array_distinct(map_texts("text", extract_ngrams, "array<bigint>")).alias(
            "grams"
        ),
    )
    min_overlap = ceil(size("grams") * similarity.threshold - _ROUNDING_TOLERANCE).cast(
        "int"
    )
    with_min_overlap = materialise_as_parquet(ngram_sets, "gram-sets").withColumn(
        "n_needed", min_overlap
    )
    node_ngrams = with_min_overlap.select(
        "node", "n_needed", explode("grams").alias("gram")
    )
    ngram_counts = (
        node_ngrams.groupBy("gram")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    shared_ngrams = join_group_stats(
        node_ngrams, ngram_counts.withColumn("n_nodes", col("n_rows")), ["gram"]
    )

    rarest_first = sort_array(collect_list(struct("n_nodes", "gram")))["gram"]
    sorted_ngrams = shared_ngrams.groupBy("node", "n_needed").agg(
        rarest_first.alias("grams")
    )
    prefix_length = greatest(size("grams") - col("n_needed") + 1, lit(0))
    prefixes = materialise_as_parquet(
        sorted_ngrams.select("node", explode(F.slice("grams", 1, prefix_length))).toDF(
            "a", "gram"
        ),
        "rare-grams",
    )
    min_nodes = prefixes.groupBy("gram").agg(
        F.min("a").alias("b"), count("*").alias("n_rows")
    )
    return join_group_stats(
        prefixes, min_nodes.filter(col("n_rows") > 1), ["gram"]
    ).select("a", "b")


def _tiles(candidates: DataFrame, texts: DataFrame, block_rows: int) -> DataFrame:
    """Return each candidate with its text and ``block``, once per tile (``low``, ``high``) containing that block.

    Within a candidate group, core blocks are numbered after the non-core blocks and are paired only with them.
    """
    in_core = col("core").eqNullSafe(col("anchor"))
    n_non_core = col("n_rim")
    n_core = col("n_core")
    group_sizes = candidates.groupBy(_GROUP_KEYS).agg(
        _n_blocks(~in_core, block_rows).alias("n_rim"),
        _n_blocks(in_core, block_rows).alias("n_core"),
        count("*").alias("n_rows"),
    )
    candidate_texts = _with_texts(
        join_group_stats(candidates, group_sizes.filter(n_non_core > 0), _GROUP_KEYS),
        texts,
    )

    node_hash = xxhash64("node")
    block_id = when(in_core, n_non_core + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_non_core)
    )
    n_tiles = when(in_core, n_non_core).otherwise(n_non_core + n_core)
    block_pairs = candidate_texts.withColumn("block", block_id).withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    tile_keys = [
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    ]
    return block_pairs.select(
        *_GROUP_KEYS,
        *tile_keys,
        "block",
        "node",
        "core",
        "n_copies",
        "bands",
        "own_bands",
        "text",
    )


def _verify_candidates(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Verify a tile's pairs. Return each linked node's count of linked rows and the smallest node in its component."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left, right = _candidate_pairs(tile)
    if len(left):
        is_link = (
            _jaccard(tile["text"].combine_chunks(), left, right, similarity)
            >= similarity.threshold
        )
        left, right = left[is_link], right[is_link]
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots][has_links],
            "n_links": n_links[has_links],
        }
    )


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs, one from each block, that share no core and first collide in a bucket of this anchor."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(tile.num_rows, -1)
    anchor_bands = tile["own_bands"].combine_chunks()
    is_anchor_band = np.zeros(bands.shape, bool)
    is_anchor_band[
        anchor_bands.value_parent_indices().to_numpy(),
        anchor_bands.flatten().to_numpy(),
    ] = True

    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    band_matches = bands[left_rows, None] == bands[None, right_rows]
    is_candidate = (
        band_matches.any(axis=2)
        & is_anchor_band[left_rows[:, None], band_matches.argmax(axis=2)]
    )
    cores = tile["core"].fill_null(-1).to_numpy()
    is_candidate &= (cores[left_rows, None] != cores[right_rows]) | (
        cores[right_rows] < 0
    )
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return left_rows[left], right_rows[right]


def _jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Compute the Jaccard similarity of each text pair by multiplying binary matrices of their shared n-grams."""
    ngrams, offsets = similarity.grams(texts)
    encoded = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    flat_idx = np.sort(
        encoded * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    ngram_idx, text_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_idx)
    is_shared = np.bincount(ngram_idx) > 1
    column_idx = (np.cumsum(is_shared) - 1)[ngram_idx][is_shared[ngram_idx]]
    text_idx = text_idx[is_shared[ngram_idx]]

    (left_rows, left_idx), (right_rows, right_idx) = np.unique(
        left, return_inverse=True
    ), np.unique(right, return_inverse=True)
    overlap = np.zeros((len(left_rows), len(right_rows)))
    n_columns = int(is_shared.sum())
    chunk_width = max(1, min(n_columns, MAX_MATRIX_CELLS // len(texts)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_width]))
        matrix = np.zeros((len(texts), chunk_width), np.float32)
        matrix[text_idx[chunk], column_idx[chunk] - start] = 1
        overlap += matrix[left_rows] @ matrix[right_rows].T
    overlap = overlap[left_idx, right_idx]
    return overlap / (set_sizes[left] + set_sizes[right] - overlap)
