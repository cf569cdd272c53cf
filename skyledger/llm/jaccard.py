"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

Follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). When every set is sorted
by ascending shingle frequency, two similar sets must share a shingle within short prefixes.

1. Shingles unique to one document cannot match. They still count toward its prefix length, which
   prunes most documents. The rest keep only their shared shingles (``core``), and are deduplicated
   by a fingerprint of their size and core (``twin``).
2. Sets with the same prefix and size form a ``group``, which is indexed once.
3. Groups are partitioned by their most frequent prefix shingle (``hub``), and each hub's sets are
   hashed into buckets of bounded size (``cell``). Two cells form a *tile* if their hubs' groups
   share a prefix shingle, so a cluster of near-duplicates yields a few tiles, not a row per pair.
4. Each task filters a tile's group pairs, expands them to set pairs and verifies those. It returns
   only each set's link count and a spanning forest.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tasks
from skyledger.llm.corpus import (
    DOC_KEY,
    MAX_DOC_ID,
    Workspace,
    select_with_key,
    select_keyed_texts,
    materialize,
    join_doc_results,
    exclude_documents,
)
from skyledger.llm.frequencies import map_with_frequencies
from skyledger.llm.text import (
    TextBuffer,
    sizes_to_offsets,
    combine,
    run_start_mask,
    segmented_sum,
    hash_ngrams,
)
from skyledger.operators.components import connected_components
from skyledger.operators.frames import unnest
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import first_per_key

# Upper bounds on the average cell size. A task holds two cells in memory at a time.
CELL_SETS = 256
CELL_SHINGLES = 1 << 18

_TILE_KEY = 4096
_TILE = ["hub_a", "cell_a", "hub_b", "cell_b"]


def similarity_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it has
    fewer. Two documents are linked if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    Null or blank text has an empty set and no links. Duplicate rows count as one document.
    Long texts are not truncated. Other columns are ignored regardless of their names, and empty
    input produces empty output.
    """
    clusters = _cluster_documents(docs, shingle_words, percent)
    return (
        select_with_key(docs, "doc_id")
        .join(clusters, DOC_KEY)
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            f"coalesce(nullif(leader.id, {MAX_DOC_ID}), doc_id) AS component_id",
            "n_links",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one full row for the first document of each ``similarity_groups`` component."""
    clusters = _cluster_documents(docs, shingle_words, percent)
    representatives = exclude_documents(
        docs, clusters.filter("leader < struct(id, variant)")
    )
    duplicate_keys = materialize(
        select_with_key(representatives).groupBy(*DOC_KEY).count().filter("count > 1")
    )
    if not (num_keys := duplicate_keys.count()):
        return representatives
    rows = join_doc_results(
        select_with_key(docs, F.struct("*").alias("row")),
        duplicate_keys,
        num_keys,
        "inner",
    )
    return exclude_documents(representatives, duplicate_keys).union(
        first_per_key(rows, DOC_KEY, ["id"]).select("row.*")
    )


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes per text: ``hashes[bounds[i]:bounds[i + 1]]`` for text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, shingle_words: int) -> "ShingleSets":
        words = TextBuffer(pc.ascii_lower(texts)).words()
        word_hashes = words.hashes()
        starts, hashes = hash_ngrams(words, word_hashes, shingle_words)
        for num_words in range(1, shingle_words):
            short_starts = words.bounds[:-1][words.counts == num_words]
            short_hashes = reduce(
                combine,
                (word_hashes[short_starts + offset] for offset in range(num_words)),
            )
            positions = np.searchsorted(starts, short_starts)
            starts = np.insert(starts, positions, short_starts)
            hashes = np.insert(hashes, positions, short_hashes)
        bounds = np.searchsorted(starts, words.bounds)
        for text_hashes in np.split(hashes, bounds):
            text_hashes.sort()
        is_first = run_start_mask(words.owners[starts], hashes)
        return cls(hashes[is_first], sizes_to_offsets(segmented_sum(is_first, bounds)))


def _cluster_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each document's key, set ``size``, ``n_links`` and smallest component key (``leader``)."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingles need a word, and percent must be from 1 to 100")
    with Workspace(docs.sparkSession) as workspace:
        doc_prefixes = workspace.keep(
            map_with_frequencies(
                select_keyed_texts(docs),
                lambda block: ShingleSets.of(block["text"], shingle_words),
                partial(_compute_prefixes, percent=percent),
                "id long, variant long, size long, twin binary, prefix array<long>, core binary",
                bytes_per_item=6,
            )
        )
        sets = workspace.keep(_deduplicate_sets(doc_prefixes))
        verified = workspace.keep(
            _assign_tiles(workspace, sets, percent)
            .groupBy(*_TILE)
            .applyInArrow(
                lambda tile: _verify(tile, percent), "twin binary, root binary, n long"
            )
        )
        components = _label_components(workspace, sets, verified, percent)
        pruned_docs = doc_prefixes.filter("twin IS NULL").select(*DOC_KEY, "size")
        candidate_docs = lookup_join(
            doc_prefixes.filter("twin IS NOT NULL"), components, ["twin"], "left"
        )
        return materialize(
            candidate_docs.unionByName(
                pruned_docs, allowMissingColumns=True
            ).selectExpr(
                *DOC_KEY,
                "size",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(leader, struct(id, variant)) AS leader",
            )
        )


def _compute_prefixes(
    block: pa.Table, sets: ShingleSets, classes: np.ndarray, percent: int
) -> pa.Table:
    """Compute each document's set size and, if it can match, its fingerprint, prefix and core."""
    sizes = np.diff(sets.bounds)
    min_overlap = -(-percent * sizes // 100)
    prefix_sizes = segmented_sum(classes > 0, sets.bounds) - min_overlap + 1
    fingerprints, prefixes, cores = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        doc_slice = slice(sets.bounds[row], sets.bounds[row + 1])
        rarest_first = np.argsort(classes[doc_slice], stable=True)
        core = sets.hashes[doc_slice][
            rarest_first[classes[doc_slice][rarest_first] > 0]
        ]
        fingerprints[row] = xxhash.xxh3_128_digest(core.tobytes(), int(sizes[row]))
        prefixes[row], cores[row] = (
            core[: prefix_sizes[row]].view(np.int64),
            core.tobytes(),
        )
    return pa.table(
        {
            **{column: block[column] for column in DOC_KEY},
            "size": sizes,
            "twin": pa.array(fingerprints, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "core": pa.array(cores, pa.binary()),
        }
    )


def _deduplicate_sets(doc_prefixes: DataFrame) -> DataFrame:
    by_fingerprint = doc_prefixes.filter("twin IS NOT NULL").groupBy("twin", "size")
    sets = by_fingerprint.agg(
        F.expr("min(struct(id, variant)) AS first"),
        F.expr("count(*) AS copies"),
        F.expr("any_value(prefix) AS prefix"),
        F.expr("any_value(core) AS core"),
    )
    return sets.selectExpr(
        "*", "xxhash64(size, prefix) AS group", "length(core) DIV 8 AS shared"
    )


def _assign_tiles(workspace: Workspace, sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets of every tile, flagged as belonging to its first cell, its second or both."""
    groups = sets.groupBy("group", "size", "prefix").agg(F.expr("count(*) AS members"))
    postings = groups.selectExpr(
        "group", "size", "members", "explode(prefix) AS shingle"
    )
    shingle_counts = postings.groupBy("shingle").agg(F.expr("sum(members) AS holders"))
    postings = workspace.keep(
        lookup_join(postings, shingle_counts.filter("holders > 1"), ["shingle"])
    )

    cell_fraction = f"least(1, greatest(1 / {CELL_SETS}, size / {CELL_SHINGLES}))"
    group_loads = postings.groupBy("group").agg(
        F.expr("max(struct(holders, shingle)).shingle AS hub"),
        F.expr(f"max(members * {cell_fraction}) AS load"),
    )
    cell_counts = group_loads.groupBy("hub").agg(F.expr("ceil(sum(load)) AS cells"))
    group_hubs = workspace.keep(
        lookup_join(group_loads.drop("load"), cell_counts, ["hub"])
    )

    index = postings.join(group_hubs, "group").groupBy("shingle", "hub", "cells")
    index = index.agg(F.min("size"), F.max("size"))
    left, right = (
        index.toDF(
            "shingle", *(f"{name}_{side}" for name in ("hub", "cells", "least", "most"))
        )
        for side in "ab"
    )
    hub_pairs = left.join(right, "shingle").filter(
        f"hub_a <= hub_b AND 100 * least(most_a, most_b) >= {percent} * greatest(least_a, least_b)"
    )
    tiles = (
        hub_pairs.select("hub_a", "cells_a", "hub_b", "cells_b")
        .distinct()
        .selectExpr("*", "explode(sequence(0, cells_a - 1)) AS cell_a")
        .selectExpr(
            "*",
            "explode(sequence(IF(hub_a = hub_b, cell_a, 0), cells_b - 1)) AS cell_b",
        )
    )
    tile_cells = unnest(
        tiles, _TILE, [f"hub_{s} AS hub, cell_{s} AS cell, '{s}' AS side" for s in "ab"]
    )
    tile_cells = tile_cells.selectExpr(
        "*", *(f"hub = hub_{s} AND cell = cell_{s} AS in_{s}" for s in "ab")
    )
    bucketed_sets = lookup_join(sets, group_hubs, ["group"]).withColumn(
        "cell", F.expr("pmod(hash(twin), cells)")
    )
    tiled_sets = bucketed_sets.join(
        tile_cells.filter("side = 'a' OR NOT in_a"), ["hub", "cell"]
    )
    payload_columns = ("twin", "copies", "group", "size", "prefix", "core")
    return tiled_sets.select(*_TILE, "in_a", "in_b", *payload_columns)


def _verify(tile: pa.Table, percent: int) -> pa.Table:
    """Verify a tile's candidate pairs, returning each linked set's tree ``root`` and link count ``n``.

    ``n`` counts only links to the documents of other sets.
    """
    sizes = tile["size"].to_numpy()
    copies = tile["copies"].to_numpy()
    a, b = (np.flatnonzero(tile[side].to_numpy()) for side in ("in_a", "in_b"))
    is_same_cell = np.array_equal(a, b)
    candidates = _candidate_pair_mask(tile, a, b, percent)
    a, b = a[candidates.any(axis=1)], b[candidates.any(axis=0)]
    overlaps = _intersection_sizes(
        *(tasks.unpack_column(tile["core"].take(rows), np.int64) for rows in (a, b))
    )
    is_similar = 100 * overlaps >= percent * (sizes[a, None] + sizes[b] - overlaps)
    i, j = np.nonzero(np.triu(is_similar, 1) if is_same_cell else is_similar)
    src = np.append(a[i], b[j])
    dst = np.append(b[j], a[i])
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    result = pa.table(
        {"twin": tile["twin"], "root": tile["twin"].take(roots), "n": link_counts}
    )
    return result.filter(link_counts > 0)


def _candidate_pair_mask(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the row pairs whose groups pass the size filter and share a prefix shingle."""

    def extract_groups(rows):
        _, first_indices, inverse = np.unique(
            tile["group"].to_numpy()[rows], True, True
        )
        prefixes = tile["prefix"].take(rows[first_indices]).combine_chunks()
        prefix_sets = prefixes.offsets.to_numpy(), prefixes.flatten().to_numpy()
        return tile["size"].to_numpy()[rows[first_indices]], prefix_sets, inverse

    (sizes_a, prefixes_a, inverse_a), (sizes_b, prefixes_b, inverse_b) = extract_groups(
        a
    ), extract_groups(b)
    size_mask = 100 * np.minimum.outer(sizes_a, sizes_b) >= percent * np.maximum.outer(
        sizes_a, sizes_b
    )
    return (size_mask & (_intersection_sizes(prefixes_a, prefixes_b) > 0))[
        np.ix_(inverse_a, inverse_b)
    ]


def _intersection_sizes(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of two set collections, each as ``(bounds, elements)``."""
    common_elements = np.intersect1d(*(elements for _, elements in sides))
    overlaps = np.zeros([len(bounds) - 1 for bounds, _ in sides], np.int64)

    def build_incidence_matrix(bounds, elements, columns):
        in_range = np.flatnonzero((elements >= columns[0]) & (elements <= columns[-1]))
        positions = np.searchsorted(columns, elements[in_range])
        is_match = columns[positions] == elements[in_range]
        matrix = np.zeros((len(bounds) - 1, len(columns)), np.float32)
        matrix[
            np.searchsorted(bounds, in_range[is_match], "right") - 1,
            positions[is_match],
        ] = 1
        return matrix

    for start in range(0, len(common_elements), _TILE_KEY):
        a, b = (
            build_incidence_matrix(*side, common_elements[start : start + _TILE_KEY])
            for side in sides
        )
        overlaps += (a @ b.T).astype(np.int64)
    return overlaps


def _label_components(
    workspace: Workspace, sets: DataFrame, verified: DataFrame, percent: int
) -> DataFrame:
    """Return ``n_links`` and the component's ``leader`` for every fingerprint that has links.

    Documents with the same fingerprint (``twin``) link to each other only if their core is large
    enough. Otherwise, a link to any other set still puts them all in one component.
    """
    external_links = verified.groupBy("twin").agg(F.sum("n").alias("outside"))
    components = connected_components(verified.select("twin", "root")).toDF(
        "twin", "component"
    )
    has_internal_links = f"100 * shared >= {percent} * (2 * size - shared)"
    joined = sets.join(external_links, "twin", "left").join(components, "twin", "left")
    linked_sets = workspace.keep(
        joined.selectExpr(
            "twin",
            "first",
            "coalesce(component, twin) AS component",
            f"coalesce(outside, 0) + IF({has_internal_links}, copies - 1, 0) AS n_links",
        ).filter("n_links > 0")
    )
    representatives = linked_sets.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return lookup_join(linked_sets, representatives, ["component"]).select(
        "twin", "n_links", "leader"
    )
