"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the binary document-by-n-gram matrix, A·Aᵀ holds the overlap of every document pair. Almost
all of that product is pruned:

1. Identical rows are deduplicated, and rows that share too few n-grams for their size are dropped.
2. Columns with a single entry cannot contribute to an overlap and are dropped. The rest are sorted
   by ascending frequency, so two similar rows must share a column in their *prefix* (prefix
   filtering).
3. Rows are grouped into blocks by the most frequent column in their prefix. Two blocks form a
   *tile* only if their prefixes intersect and their set sizes allow a match.
4. Each task multiplies a tile's two blocks over their shared columns, and keeps the pairs that
   reach the minimum overlap for their sizes.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than n words yields
one shingle. A null text, or one without words, has no shingles and matches nothing. Shingles are
compared by 64-bit hash. Texts are never truncated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from spokehouse.llm.components import label_components_by_min_id, spanning_links
from spokehouse.llm.frames import broadcast_if_small, nest_columns, unnest_columns
from spokehouse.llm.shingles import (
    SimilarityConfig,
    prefilter_candidates,
    compute_shingle_sets,
)
from spokehouse.llm.words import (
    CHUNK_BYTES,
    sizes_to_segment_ids,
    release_memory,
    run_start_mask,
)
from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.lookups import (
    SkewAwareLookup,
    build_duplicate_key_lookup,
    build_aggregate_lookup,
)
from spokehouse.scratch import ScratchDirectory, materialize

# Target rows per block, reduced when the block would exceed BLOCK_ENTRIES nonzero entries.
BLOCK_ROWS = 512
BLOCK_ENTRIES = 2**19

# Number of non-empty columns multiplied at a time when accumulating overlaps.
_PANEL_COLUMNS = 2048

_DOCUMENT_KEY = ["id", "text_hash"]
_EDGES_SCHEMA = "node long, other long, overlap long"


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its cluster).

    Repeated rows are treated as duplicates, while rows that share only an id are separate
    documents. Rows with a null id match normally, but null ids are ignored when labelling, so
    ``component_id`` is null only if every id in the cluster is. Empty input gives an empty result.
    """
    clusters = _cluster_texts(_select_texts(docs, id_column, text_column), similarity)
    return clusters.select(col("id").alias(id_column), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest id, nulls last.

    Ties on id are broken by text hash, and only one copy of a repeated row is kept. Rows without
    words belong to no cluster and are always kept. All input columns are returned.
    """
    texts = _select_texts(docs, id_column, text_column)
    sort_key = struct(isnull("id").alias("unnamed"), *_DOCUMENT_KEY)
    clusters = _cluster_texts(texts.withColumn("id", sort_key), similarity).filter(
        "n_shingles > 0"
    )
    is_canonical = (col("id") == col("component_id")).alias("stays")
    duplicate_keys = (
        clusters.groupBy("id.id", "id.text_hash", is_canonical)
        .count()
        .filter("count > 1 OR NOT stays")
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys, ScratchDirectory(docs.sparkSession)
    )

    rows = nest_columns(docs, id=col(id_column), text_hash=xxhash64(text_column))
    deduplicated = join_null_safe(
        rows, duplicate_keys.select(*_DOCUMENT_KEY), _DOCUMENT_KEY, "left_anti"
    )
    repeated_keys = duplicate_keys.filter("stays").select(*_DOCUMENT_KEY)
    if not repeated_keys.isEmpty():
        repeated_rows = join_null_safe(rows, repeated_keys, _DOCUMENT_KEY, "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(_DOCUMENT_KEY)
        )
    return unnest_columns(deduplicated)


def find_jaccard_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Each set is identified by its smallest document id. The first DataFrame has ``left_id`` <=
    ``right_id``, ``overlap`` and ``jaccard``; the second maps the id of each row with words to its
    ``representative_id``. The number of pairs is quadratic in the size of a near-duplicate cluster,
    so prefer ``cluster_by_jaccard``.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        matrix = _IncidenceMatrix(
            _select_texts(docs, id_column, text_column), similarity, scratch
        )
        shingle_sets = matrix.sets.table.select("node", "first.id", "size")
        pairs = (
            matrix.all_links()
            .join(shingle_sets, "node")
            .join(shingle_sets.toDF("other", "other_id", "other_size"), "other")
            .selectExpr(
                "if(id <= other_id, id, other_id) AS left_id",
                "if(id <= other_id, other_id, id) AS right_id",
                "overlap",
                "overlap / (size + other_size - overlap) AS jaccard",
            )
        )
        members = matrix.sets.join(matrix.documents.filter("n_shingles > 0"))
        members = members.select("id", "first.id").toDF(id_column, "representative_id")
        return materialize(pairs), materialize(members)


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(id_column, xxhash64(text_column), text_column).toDF(
        *_DOCUMENT_KEY, "text"
    )


def _cluster_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with ScratchDirectory(texts.sparkSession) as scratch:
        matrix = _IncidenceMatrix(texts, similarity, scratch)
        shingle_sets = matrix.sets.table.withColumn("id", col("first.id"))
        components = label_components_by_min_id(
            shingle_sets, matrix.spanning_links(), scratch
        )
        labels = shingle_sets.join(components, "node", "left")
        labels = labels.selectExpr(
            "digest", "uses", "coalesce(component_id, id) AS component_id"
        )
        labelled_docs = SkewAwareLookup(labels, ["digest"], scratch).join(
            matrix.documents.filter("n_shingles > 0")
        )
        empty_docs = matrix.documents.filter("n_shingles = 0").select(
            "id", "n_shingles", "id"
        )
        return materialize(
            labelled_docs.select("id", "n_shingles", "component_id").union(empty_docs)
        )


class _IncidenceMatrix:
    """The document-by-n-gram matrix, pruned to rows and columns that can contribute to a match."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
    ) -> None:
        if similarity.n < 1 or not 0 < similarity.percent <= 100:
            raise ValueError(
                f"{similarity} needs at least one word and a percentage above 0"
            )
        self._similarity = similarity
        self._scratch = scratch
        self.documents, candidate_digests = prefilter_candidates(
            texts, similarity, scratch
        )

        representative = F.min(struct(isnull("id"), *_DOCUMENT_KEY))
        shingle_sets = (
            self.documents.filter("n_shingles > 0")
            .groupBy("digest", col("n_shingles").alias("size"))
            .agg(count("*").alias("uses"), representative.alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )
        self.sets = SkewAwareLookup(shingle_sets, ["digest"], scratch)

        candidate_keys = self.sets.table.join(candidate_digests, "digest")
        candidate_keys = candidate_keys.select("first.id", "first.text_hash", "node")
        candidates = join_null_safe(
            texts, broadcast_if_small(candidate_keys, scratch), _DOCUMENT_KEY
        )
        candidates = candidates.select("node", "text").dropDuplicates(["node"])
        self._rows = scratch.materialize(
            self._shared_columns(compute_shingle_sets(candidates, similarity.n))
        )
        self._prefixes = scratch.materialize(self._shared_prefixes())

    def all_links(self) -> DataFrame:
        """Return every similar pair of rows exactly once."""
        anchors = self._anchors().withColumn("settled", lit(False))
        return self._multiply(self._tiles(anchors), spanning=False)

    def spanning_links(self) -> DataFrame:
        """Return a reduced edge set with the same connected components as ``all_links``.

        Rows anchored on a high-frequency column are first compared only with its pivot (the most
        typical row). Rows that match the pivot are known to be connected, so their blocks are never
        multiplied with each other.
        """
        anchors = self._scratch.materialize(self._anchors())
        tile_id = expr(
            "xxhash64(pivot, scale, pmod(hash(node), uses div block_rows + 1))"
        )
        hot_anchors = anchors.filter("uses > block_rows").withColumn("tile", tile_id)
        pivots = hot_anchors.selectExpr(
            "tile", "pivot AS node", "true AS left", "false AS right"
        )
        candidates = hot_anchors.selectExpr(
            "tile", "node", "false AS left", "true AS right"
        )
        pivot_edges = self._multiply(
            pivots.distinct().unionByName(candidates), spanning=False
        )
        pivot_edges = self._scratch.materialize(pivot_edges)

        matched_nodes = pivot_edges.selectExpr("other AS node", "true AS settled")
        tiles = self._tiles(
            anchors.join(matched_nodes, "node", "left").fillna({"settled": False})
        )
        return pivot_edges.unionByName(self._multiply(tiles, spanning=True))

    def _shared_columns(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each row's n-grams that also occur in another row, by ascending frequency."""
        shingle_sets = self._scratch.materialize(
            shingle_sets.withColumn("size", size("grams").cast("long"))
        )
        entries = shingle_sets.selectExpr("node", "size", "explode(grams) AS gram")
        return (
            build_duplicate_key_lookup(entries, ["gram"], self._scratch)
            .join(entries)
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                expr("sort_array(collect_list((uses, gram))).gram AS grams"),
                expr("sum(uses) / size AS typicality"),
            )
            .filter(f"size(grams) >= {self._similarity.least_overlap('size')}")
        )

    def _shared_prefixes(self) -> DataFrame:
        """Return n-grams shared between prefixes, with their frequency and pivot (most typical row).

        In the smaller row of a similar pair, the shared n-gram must fall within an even shorter
        prefix, whose entries are flagged ``leading``.
        """
        prefix = f"slice(grams, 1, int(size(grams) - {self._similarity.least_overlap('size')} + 1))"
        last_leading = (
            f"size(grams) - {self._similarity.least_overlap_with_larger('size')}"
        )
        rows = self._rows.selectExpr(
            "node",
            "size",
            "typicality",
            f"{last_leading} AS last_leading",
            f"{prefix} AS prefix",
        )
        entries = rows.selectExpr("*", "posexplode(prefix) AS (place, gram)")
        pivot = expr("max_by(node, (typicality, node))")
        return (
            build_duplicate_key_lookup(entries, ["gram"], self._scratch, pivot=pivot)
            .join(entries)
            .selectExpr(
                "node",
                "size",
                "gram",
                "place <= last_leading AS leading",
                "uses",
                "pivot",
            )
        )

    def _anchors(self) -> DataFrame:
        """Return each row's anchor (most frequent prefix n-gram) and the block size for its scale."""
        max_rows_sql = f"{BLOCK_ENTRIES}L >> (2 * scale + 1)"
        return (
            self._prefixes.groupBy("node", expr("int(log(4, size)) AS scale"))
            .agg(expr("max((uses, gram, pivot)) AS anchor"))
            .select("node", "scale", "anchor.*")
            .withColumn(
                "block_rows", expr(f"greatest(1, least({BLOCK_ROWS}, {max_rows_sql}))")
            )
        )

    def _tiles(self, anchors: DataFrame) -> DataFrame:
        """Assign rows to the left and right sides of each tile.

        Rows with the same anchor and scale form a band, which is hash-partitioned into as many
        blocks as its row count requires.
        """
        rows = anchors.selectExpr(
            "node",
            "block_rows",
            "if(settled, pivot, NULL) AS class",
            "xxhash64(settled, if(settled, pivot, gram), scale) AS band",
        )
        rows = build_aggregate_lookup(rows, ["band"], self._scratch).join(rows)
        rows = rows.selectExpr(
            "node", "class", "band", "ceil(uses / block_rows) AS blocks"
        )
        rows = self._scratch.materialize(
            rows.selectExpr("*", "pmod(hash(node), blocks) AS block")
        )

        size_bounds = (
            self._prefixes.join(rows, "node")
            .groupBy("gram", "band", "class", "blocks")
            .agg(
                expr("min(size) FILTER (WHERE leading) AS least_leading"),
                F.min("size").alias("least"),
                F.max("size").alias("most"),
            )
        )
        join_condition = expr(
            f"""small.gram = large.gram AND small.least_leading <= large.most
            AND {self._similarity.percent} * large.least <= 100 * small.most
            AND (small.class = large.class) IS NOT TRUE"""
        )
        small_band = "(small.band, small.blocks)"
        large_band = "(large.band, large.blocks)"
        tiles = (
            size_bounds.alias("small")
            .join(size_bounds.alias("large"), join_condition)
            .selectExpr(
                f"least({small_band}, {large_band}) AS a",
                f"greatest({small_band}, {large_band}) AS b",
            )
            .distinct()
            .selectExpr("*", "explode(sequence(0, a.blocks - 1)) AS i")
            .selectExpr("*", "explode(sequence(if(a = b, i, 0), b.blocks - 1)) AS j")
            .withColumn("tile", xxhash64("a.band", "i", "b.band", "j"))
            .withColumn("diagonal", expr("a = b AND i = j"))
        )
        sides = tiles.selectExpr(
            "tile",
            "stack(2, a.band, i, true, diagonal, b.band, j, false, NOT diagonal)",
        ).toDF("tile", "band", "block", "left", "right")
        sides = sides.filter(col("left") | col("right"))
        return sides.join(rows, ["band", "block"]).select(
            "tile", "node", "left", "right"
        )

    def _multiply(self, tiles: DataFrame, *, spanning: bool) -> DataFrame:
        grouped = tiles.join(
            self._rows.select("node", "size", "grams"), "node"
        ).groupBy("tile")
        similarity = self._similarity
        return grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity, spanning), _EDGES_SCHEMA
        )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    left_mask = tile["left"].to_numpy()
    right_mask = tile["right"].to_numpy()
    overlaps = _count_overlaps(tile["grams"], left_mask, right_mask)
    if tile.nbytes > CHUNK_BYTES:
        release_memory()
    is_similar = similarity.holds(
        overlaps, sizes[left_mask, None], sizes[None, right_mask]
    )
    if np.array_equal(left_mask, right_mask):
        is_similar = np.triu(is_similar, 1)
    row, column = np.nonzero(is_similar)
    src = np.flatnonzero(left_mask)[row]
    dst = np.flatnonzero(right_mask)[column]
    if spanning:
        src, dst = spanning_links(src, dst, len(nodes))
    overlap = pa.nulls(len(src), pa.int64()) if spanning else overlaps[row, column]
    return pa.table({"node": nodes[src], "other": nodes[dst], "overlap": overlap})


def _count_overlaps(
    rows: pa.ChunkedArray, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Count shared n-grams by multiplying the sparse left rows by the transposed right rows."""
    grams = pc.list_flatten(rows).to_numpy()
    order = np.argsort(grams)
    row = sizes_to_segment_ids(pc.list_value_length(rows).to_numpy())[order]
    column = np.cumsum(run_start_mask(grams[order])) - 1
    is_shared = (
        np.bincount(column, left_mask[row]) * np.bincount(column, right_mask[row]) > 0
    )[column]
    row = row[is_shared]
    column = np.cumsum(run_start_mask(column[is_shared])) - 1

    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    num_columns = column[-1] + 1 if len(column) else 0
    for start in range(0, num_columns, _PANEL_COLUMNS):
        entries = slice(*np.searchsorted(column, [start, start + _PANEL_COLUMNS]))
        panel = np.zeros(
            (len(rows), min(_PANEL_COLUMNS, num_columns - start)), np.float32
        )
        panel[row[entries], column[entries] - start] = 1
        overlaps += (panel[left_mask] @ panel[right_mask].T).astype(np.int64)
    return overlaps
