"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

The incidence matrix has one row per distinct shingle set and one column per shingle, so multiplying it by its
transpose gives the overlap of every pair. At threshold t, at most n - ceil(t n) columns of a row of size n can be
absent from a matching row. This bound, the slack, prunes most of the product up front without losing any match:

1. Exact duplicates collapse into one row. A row is pruned if too many of its lowest hashes are unique to it.
2. Column frequencies are counted over the remaining rows. Singleton columns are dropped, as are rows with too many.
3. Similar rows are grouped into blocks of bounded size. Matching rows share a column among the slack + 1 rarest of
   each (prefix filter), so a row is sent only to blocks with such a column and compatible row sizes (length filter).
4. Each pair of blocks forms a tile. One task multiplies it and keeps the pairs that meet the threshold.

A tile returns one row per document rather than per pair, unless pairs are requested. Frequent shingles and large
duplicate groups only go through partial aggregations and joins that Spark can split on skew. Counting the links among
m distinct near-duplicates takes O(m^2) overlaps, spread over many tiles. Deduplication does not need link counts, so
it skips tiles whose rows are already connected. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pawledger.functions.core import make_struct
from pawledger.llm.frames import (
    join_lookup_table,
    pack_columns,
    clean_text,
    unpack_columns,
    with_struct_fields,
)
from pawledger.llm.ragged import (
    IS_SPACE,
    RaggedArray,
    hash_words,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    shingle_sets,
)
from pawledger.llm.workers import Columns, map_texts
from pawledger.operators.dedup import first_per_key
from pawledger.operators.graph import connected_components
from pawledger.operators.joins import look_up
from pawledger.session import default_setting
from pawledger.storage import materialize

# Percentage of a row, in addition to its slack, that is probed for unique columns.
_EXTRA_PROBE_PERCENT = 10

# Use dense multiplication for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
_COLUMN_CHUNK_SIZE = 2048

# A large group of n rows uses blocks of about sqrt(n) rows, capped at this multiple of block_rows.
_MAX_BLOCK_GROWTH = 16

_KEY_TYPE = "struct<doc_id bigint, variant int>"
_LINKABLE_CONDITION = "key.doc_id IS NOT NULL AND n_shingles > 0"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. A null or blank text has an empty set and no links. Texts are never truncated, and
    the threshold is inclusive. ``block_rows`` and ``block_entries`` limit the block size, and therefore task memory.
    Groups of similar rows that span more than ``crowd_blocks`` blocks are treated as skewed, and deduplication
    connects them in separate passes; smaller groups are faster to multiply in full. These three settings affect
    performance only.

    Repeated rows count as exact duplicates, and rows that share an id are each compared by their own text. A row
    with a null id cannot be referenced, so it has no links and a null component. Empty input gives empty output.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_rows: int = 128
    block_entries: int = 2**18
    crowd_blocks: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_rows, self.block_entries) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and min_percent between 1 and 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` and ``n_links`` to every row, replacing columns with those names.

        The component id is the smallest ``doc_id`` in the connected component. Link counts include exact duplicates.
        """
        clusters = self._classes(docs, self._all_links)
        return unpack_columns(
            look_up(_with_doc_key(docs), clusters, ["key"]),
            "n_shingles",
            "component_id",
            "n_links",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving the schema of ``docs``."""
        linked = self._classes(docs, self._connecting_links).filter("n_links > 0")
        is_first = col("key") == col("root")
        flags = _stored(
            linked.filter(~is_first | (col("repeats") > 1)).select(
                "key", is_first.alias("is_first")
            )
        )
        flagged = join_lookup_table(_with_doc_key(docs), flags, ["key"], "left")
        deduped = flagged.filter(col("is_first").isNull())
        if not flags.filter("is_first").isEmpty():
            deduped = deduped.unionByName(
                first_per_key(flagged.filter("is_first"), ["key"], ["key"])
            )
        return unpack_columns(deduped)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each linked pair as ``doc_id``, a larger ``other_id``, and ``intersection`` and ``union`` sizes.

        Exact duplicates are not expanded: the smallest id represents its shingle set, and each other duplicate is
        paired only with that representative.
        """
        members = self._members(docs)
        schema = "doc_id bigint, other_id bigint, intersection bigint, union bigint"
        near_dupes = self._multiplied(
            self._tiles(self._matrix_rows(docs, members)), _build_pair_table, schema
        )
        exact_dupes = members.filter("key.doc_id > set.doc_id")
        return near_dupes.union(
            exact_dupes.select("set.doc_id", "key.doc_id", "n_shingles", "n_shingles")
        )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(
            hash_words(pc.ascii_lower(texts), ~IS_SPACE), self.shingle_words
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Group documents with identical shingle sets, returning one row per ``key``.

        ``repeats`` is the key's row count, ``set`` is the group's smallest key and ``copies`` is the group's row count.
        """

        def compute_fingerprints(texts: pa.Array) -> Columns:
            shingles = self._shingles(texts)
            sums = [
                shingles.sums(),
                shingles.with_values(mix64(shingles.values)).sums(),
            ]
            return {
                "n_shingles": shingles.sizes,
                "sum": sums[0].view(np.int64),
                "other_sum": sums[1].view(np.int64),
            }

        hash_cols = ["n_shingles", "sum", "other_sum"]
        fields = map_texts(
            docs.sparkSession,
            compute_fingerprints,
            ", ".join(f"{name} bigint" for name in hash_cols),
        )
        fingerprinted = with_struct_fields(_with_doc_key(docs), fields)
        keys = _stored(
            fingerprinted.groupBy("key", *hash_cols).agg(count("*").alias("repeats"))
        )
        sets = (
            keys.filter(_LINKABLE_CONDITION)
            .groupBy(*hash_cols)
            .agg(F.min("key").alias("set"), F.sum("repeats").alias("n"))
        )
        members = look_up(keys, sets.filter("n > 1"), hash_cols)
        is_duplicate = col("n").isNotNull() & expr(_LINKABLE_CONDITION)
        set_key = when(is_duplicate, col("set")).otherwise(col("key")).alias("set")
        copies = when(is_duplicate, col("n")).otherwise(1).alias("copies")
        return _stored(members.select("key", "n_shingles", "repeats", set_key, copies))

    def _classes(
        self, docs: DataFrame, find_links: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``_members`` with each row's component ``root``, component id and number of links found."""
        members = self._members(docs)
        links = find_links(self._matrix_rows(docs, members))
        roots = connected_components(links.select("set", "root")).toDF("set", "root")
        set_stats = look_up(
            links.groupBy("set").agg(F.sum("links").alias("links")), roots, ["set"]
        )
        clusters = look_up(members, set_stats, ["set"]).withColumn(
            "root", coalesce("root", "set")
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        return clusters.withColumns(
            {"component_id": col("root.doc_id"), "n_links": n_links}
        )

    def _least_overlap(self, size_col: str) -> Column:
        """Return the minimum overlap a row of this size needs to match, which is also the minimum size of a match."""
        return _ceil_percent(col(size_col), self.min_percent)

    def _probed(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the ``key``, ``copies`` and ``size`` of the set representatives that pass the probe filter.

        A row's probe consists of its lowest hashes: its slack plus a tenth of its size. If the probes of two matching
        rows each extend k past the slack, both contain the k lowest common columns. A row is therefore pruned if the
        number of hashes it shares with other probes is below a tenth of the size of its smallest possible match.
        """
        probe_percent = min(100, 100 - self.min_percent + _EXTRA_PROBE_PERCENT)

        def extract_probes(texts: pa.Array) -> Columns:
            shingles = self._shingles(texts)
            probe_sizes = np.minimum(
                shingles.sizes * probe_percent // 100 + 1, shingles.sizes
            )
            return {"probe": shingles.heads(probe_sizes).to_lists()}

        size = col("n_shingles")
        probe_size = least(
            call_function("div", size * probe_percent, lit(100)) + 1, size
        )
        max_singletons = probe_size - _ceil_percent(
            self._least_overlap("n_shingles"), _EXTRA_PROBE_PERCENT
        )

        probes = with_struct_fields(
            _with_doc_key(docs),
            map_texts(docs.sparkSession, extract_probes, "probe array<bigint>"),
        )
        by_column = probes.select(
            "key.doc_id", explode("probe").alias("column")
        ).groupBy("column")
        singletons = by_column.agg(
            count("*").alias("holders"), F.max("doc_id").alias("doc_id")
        ).filter("holders = 1")
        singleton_counts = singletons.groupBy("doc_id").agg(count("*").alias("owned"))
        # Probes carry only the id to keep the shuffle small, so an id with multiple texts is never pruned.
        texts_per_id = members.groupBy("key.doc_id").agg(count("*").alias("texts"))
        representatives = (
            members.filter(_LINKABLE_CONDITION)
            .filter("key = set")
            .select("*", "key.doc_id")
        )
        with_counts = look_up(
            representatives,
            texts_per_id.join(singleton_counts, "doc_id").filter("texts = 1"),
            ["doc_id"],
        )
        candidates = with_counts.filter(zeroifnull("owned") <= max_singletons)
        return _stored(candidates.select("key", "copies", size.alias("size")))

    def _matrix_rows(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Build the candidate matrix rows, with their shared ``columns`` sorted by ascending frequency.

        The first ``rare`` columns are the prefix: those among the row's slack + 1 rarest. The minimum of the remaining
        columns is the ``anchor``, a MinHash blocking key that similar rows tend to share.
        """
        candidates = self._probed(docs, members)
        texts = first_per_key(
            join_lookup_table(_with_doc_key(docs), candidates, ["key"], "left_semi"),
            ["key"],
            ["key"],
        )
        shingles = map_texts(
            docs.sparkSession,
            lambda batch: {"row": self._shingles(batch).to_lists()},
            "row array<bigint>",
        )
        entries = with_struct_fields(texts, shingles).select(
            "key", explode("row").alias("column")
        )
        doc_freqs = (
            entries.groupBy("column")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        # Inverting the join key gives the join its own shuffles, which lets Spark split skewed partitions.
        shared = doc_freqs.select(bitwise_not("column").alias("inverse"), "holders")
        rarest_first = sort_array(collect_list(struct("holders", "column")))[
            "column"
        ].alias("columns")
        ordered = (
            entries.join(shared, bitwise_not("column") == col("inverse"))
            .groupBy("key")
            .agg(rarest_first)
        )
        rows = ordered.join(candidates, "key")
        prefix_length = (F.size("columns") - self._least_overlap("size") + 1).cast(
            "int"
        )
        anchor = array_min(F.slice("columns", col("rare"), F.size("columns")))
        return _stored(
            rows.withColumn("rare", prefix_length)
            .filter("rare > 0")
            .withColumn("anchor", anchor)
        )

    def _anchors(self, rows: DataFrame) -> DataFrame:
        """Return each ``anchor`` with the number of ``blocks`` its rows are hash-partitioned into."""
        max_block_rows = lit(_MAX_BLOCK_GROWTH * self.block_rows)
        rows_per_block = least(
            greatest(sqrt(count("*")), lit(self.block_rows)), max_block_rows
        )
        required_blocks = [
            count("*") / rows_per_block,
            F.sum("size") / self.block_entries,
        ]
        return rows.groupBy("anchor").agg(
            ceil(greatest(*required_blocks)).alias("blocks")
        )

    def _tiles(
        self, rows: DataFrame, known_components: DataFrame | None = None
    ) -> DataFrame:
        """Assign each row a ``block`` and replicate it to every (``low``, ``high``) tile it takes part in.

        A row is not sent to a block if all its candidates there share its ``group`` in ``known_components``.
        """
        prefixes = rows.select(
            "key", "size", "anchor", F.slice("columns", 1, col("rare")).alias("columns")
        )
        prefixes = (
            prefixes.withColumn("group", lit(0))
            if known_components is None
            else look_up(prefixes, known_components, ["key"])
        )
        block_cols = [
            _block(_block_index()).alias("block"),
            zeroifnull("group").alias("group"),
        ]
        with_blocks = look_up(prefixes, self._anchors(rows), ["anchor"])
        entries = with_blocks.select(
            "key", "size", *block_cols, explode("columns").alias("column")
        )
        prefix_index = entries.groupBy("column", col("block").alias("host")).agg(
            count("*").alias("holders"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            when(F.min("group") == F.max("group"), F.min("group"))
            .otherwise(0)
            .alias("sole_group"),
        )
        join_keys = ["column"]
        if known_components is not None:
            # Prune target blocks once per group rather than once per row.
            column_groups = entries.select("column", "group").distinct()
            join_keys = ["column", "group"]
            prefix_index = look_up(
                prefix_index, column_groups, ["column"], "inner"
            ).filter("group = 0 OR group <> sole_group")
        has_candidate = (col("host") != col("block")) | (col("holders") > 1)
        length_filter = (col("largest") >= self._least_overlap("size")) & (
            col("size") >= self._least_overlap("smallest")
        )
        assignments = (
            look_up(entries, prefix_index, join_keys, "inner")
            .filter(has_candidate & length_filter)
            .select("key", "block", "host")
        )
        return _assign_tiles(look_up(assignments.distinct(), rows, ["key"], "inner"))

    def _multiplied(
        self, tiles: DataFrame, build_output: Callable, schema: str
    ) -> DataFrame:
        find_links = partial(_find_tile_links, self.min_percent)
        return tiles.groupBy("low", "high").applyInArrow(
            lambda tile: build_output(tile, *find_links(tile)), schema
        )

    def _links_in(self, tiles: DataFrame) -> DataFrame:
        return _stored(
            self._multiplied(
                tiles,
                _summarize_links,
                f"set {_KEY_TYPE}, root {_KEY_TYPE}, links bigint",
            )
        )

    def _all_links(self, rows: DataFrame) -> DataFrame:
        return self._links_in(self._tiles(rows))

    def _connecting_links(self, rows: DataFrame) -> DataFrame:
        """Find enough links to recover the components, avoiding quadratic work on large near-duplicate groups.

        The first block of a skewed anchor is its hub. Each of the anchor's blocks is compared with the hub, and the
        hubs with each other. The full product then runs, skipping comparisons within already connected components.
        """
        skewed_anchors = _stored(
            self._anchors(rows).filter(col("blocks") > self.crowd_blocks)
        )
        if skewed_anchors.isEmpty():
            return self._all_links(rows)
        skewed_rows = look_up(rows, skewed_anchors, ["anchor"], "inner")
        is_hub = _block_index() == 0
        targets = transform(
            sequence(lit(0), when(is_hub, col("blocks") - 1).otherwise(0)), _block
        )
        spokes = skewed_rows.select(
            *rows.columns,
            _block(_block_index()).alias("block"),
            explode(targets).alias("host"),
        )
        hubs = _stored(skewed_rows.filter(is_hub).select(rows.columns))
        hub_links = self._links_in(_assign_tiles(spokes)).union(self._all_links(hubs))
        hub_components = connected_components(hub_links.select("set", "root"))
        endpoints = explode(array("node", "component")).alias("key")
        known_components = _stored(
            hub_components.select(
                endpoints, xxhash64("component").alias("group")
            ).distinct()
        )
        return hub_links.union(self._links_in(self._tiles(rows, known_components)))


def _block_index() -> Column:
    """Return the index of a row's block within its anchor."""
    return pmod(xxhash64("key"), "blocks")


def _block(number: Column) -> Column:
    return xxhash64("anchor", number)


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    tile_cols = {"low": least("block", "host"), "high": greatest("block", "host")}
    return assignments.withColumns(tile_cols).drop("host", "rare", "anchor")


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack the rows and add a ``key`` made of the id and a hash that distinguishes texts sharing that id."""
    key = make_struct(doc_id=col("doc_id").cast("bigint"), variant=F.hash(clean_text()))
    return pack_columns(docs, text=col("text"), key=key)


def _stored(df: DataFrame) -> DataFrame:
    """Materialize a result to shared storage and clean up its shuffle files, which dominate disk usage."""
    with default_setting(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        return materialize(df)


def _ceil_percent(size: Column, percent: int) -> Column:
    """Return ``ceil(size * percent / 100)`` using integer arithmetic."""
    return call_function("div", size.cast("bigint") * percent + 99, lit(100))


def overlap_counts(
    matrix: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Multiply the ``left`` rows of an incidence matrix by the transpose of its ``right`` rows.

    Each column adds one to the count of every row pair that shares it. Sparse columns use a scatter-add, and dense
    columns use a matrix product. Columns present on only one side are skipped.
    """
    vocabulary, column_ids = np.unique(matrix.values, return_inverse=True)

    def build_inverted_index(rows: np.ndarray) -> RaggedArray:
        entry_columns = column_ids[
            concat_ranges(matrix.offsets[rows], matrix.sizes[rows])
        ]
        postings = np.repeat(np.arange(len(rows)), matrix.sizes[rows])[
            np.argsort(entry_columns)
        ]
        return RaggedArray(
            postings,
            sizes_to_offsets(np.bincount(entry_columns, minlength=len(vocabulary))),
        )

    def get_postings(
        index: RaggedArray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = index.sizes[columns]
        return index.values[concat_ranges(index.offsets[columns], sizes)], np.repeat(
            np.arange(len(columns)), sizes
        )

    def to_dense(
        index: RaggedArray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        block = np.zeros((len(rows), len(columns)), np.float32)
        block[get_postings(index, columns)] = 1
        return block

    left_index = build_inverted_index(left)
    right_index = build_inverted_index(right)
    counts = np.zeros((len(left), len(right)), np.int64)
    pairs_per_column = left_index.sizes * right_index.sizes
    is_dense = pairs_per_column > _DENSITY_THRESHOLD * counts.size
    for chunk in _chunk_columns(np.flatnonzero(is_dense)):
        counts += (
            to_dense(left_index, left, chunk) @ to_dense(right_index, right, chunk).T
        ).astype(np.int64)
    for chunk in _chunk_columns(np.flatnonzero((pairs_per_column > 0) & ~is_dense)):
        left_rows, column_idx = get_postings(left_index, chunk)
        right_rows, entry_idx = get_postings(right_index, chunk[column_idx])
        np.add.at(counts.ravel(), left_rows[entry_idx] * len(right) + right_rows, 1)
    return counts


def _chunk_columns(columns: np.ndarray) -> list[np.ndarray]:
    return [
        columns[start : start + _COLUMN_CHUNK_SIZE]
        for start in range(0, len(columns), _COLUMN_CHUNK_SIZE)
    ]


def _find_tile_links(
    min_percent: int, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the overlap of each link in a tile."""
    sizes = tile["size"].to_numpy().astype(np.int64)
    is_low = pc.equal(tile["block"], tile["low"]).to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    left = np.flatnonzero(is_low)
    right = np.flatnonzero(is_low == is_diagonal)
    overlaps = overlap_counts(
        RaggedArray.of_lists(tile["columns"].combine_chunks()), left, right
    )
    is_link = (100 + min_percent) * overlaps >= min_percent * (
        sizes[left, None] + sizes[right]
    )
    left_idx, right_idx = np.nonzero(np.triu(is_link, 1) if is_diagonal else is_link)
    return left[left_idx], right[right_idx], overlaps[left_idx, right_idx]


def _build_pair_table(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, overlaps: np.ndarray
) -> pa.Table:
    ids = pc.struct_field(tile["key"], "doc_id").to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    id_cols = {
        "doc_id": np.minimum(ids[one], ids[other]),
        "other_id": np.maximum(ids[one], ids[other]),
    }
    return pa.table(
        {
            **id_cols,
            "intersection": overlaps,
            "union": sizes[one] + sizes[other] - overlaps,
        }
    )


def _summarize_links(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked row's number of linked documents and the smallest key in its component, within one tile."""
    src = np.concatenate([one, other])
    dst = np.concatenate([other, one])
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    ids, variants = tile["key"].combine_chunks().flatten()
    key_order = np.lexsort([variants.to_numpy(), ids.to_numpy()])
    root_rank = np.argsort(key_order)
    while (root_rank[one] != root_rank[other]).any():
        np.minimum.at(root_rank, src, root_rank[dst])
        root_rank = root_rank[key_order[root_rank]]
    linked = np.flatnonzero(link_counts)
    keys = pa.StructArray.from_arrays([ids, variants], ["doc_id", "variant"])
    return pa.table(
        {
            "set": keys.take(linked),
            "root": keys.take(key_order[root_rank[linked]]),
            "links": link_counts[linked],
        }
    )
