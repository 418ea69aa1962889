"""Group documents whose word shingles meet a Jaccard similarity threshold, with no false negatives.

The similarity join uses the segment keys from ``parity_sketches`` and narrows the corpus in four steps:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Screening, a single aggregation, prunes sets with too many segments that no other set shares.
3. The remaining candidates are partitioned into blocks of bounded size, with similar sets co-located. Blocks
   are joined on the rarest segments of their sets; any matching pair must share at least one of these.
4. One task compares each joined pair of blocks, first by Hamming distance and then exactly. It returns a link
   count and a spanning edge per document instead of emitting the matching pairs.

Counting links in a large group of near-duplicates requires comparing all of its blocks pairwise. When only group
membership is needed, each block is first compared with one hub block, and sets connected in that pass are not
compared again.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from feedweir.llm.components import connected_components
from feedweir.llm.corpus import ID, TEXT, select_texts, filter_by_ids, exclude_by_ids
from feedweir.llm.parity_sketches import BAND_MASK, Band, shingle_sets
from feedweir.llm.set_blocks import (
    SERIALIZED_BLOCK_TYPE,
    compare_tiles,
    serialize_blocks,
)
from feedweir.llm.stored import store
from feedweir.llm.tasks import (
    Batches,
    limit_arrow_batch_size,
    list_array,
    map_batches,
    map_texts,
)
from feedweir.operators.joins import hint_shuffle_join
from feedweir.operators.union import concat_tables
from feedweir.storage.locations import scratch_folder

# Approximate block size in shingles. When sizing blocks, each set counts as at least 1 / BLOCK_SETS of a block.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512

# A group of similar sets is considered large if it spans at least this many blocks.
LARGE_GROUP_BLOCKS = 8

_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, allowances map<int,bigint>"
)
_SETS_SCHEMA = (
    "doc_id bigint, copies bigint, n_shingles bigint, shingles binary,"
    " bands array<struct<spare: int, keys: array<bigint>>>"
)
_BANDS_ARROW_TYPE = pa.list_(
    pa.struct({"spare": pa.int32(), "keys": pa.list_(pa.int64())})
)


@limit_arrow_batch_size
def find_similar_groups(
    documents: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest reachable id) and, optionally, ``n_links``.

    Words are split on ASCII whitespace, and A-Z is lowercased. Two documents are linked if the exact
    Jaccard similarity of their shingle sets is at least ``threshold``, with each shingle identified by
    a 64-bit hash. A text with too few words forms a single shingle, and long text is not truncated.

    Null or empty text has no shingles and no links. Duplicate rows are returned once per occurrence and
    count towards ``n_links``. Rows with a null id are dropped. Empty input returns no rows.
    """
    if words_per_shingle < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must lie above 0 and not above 1"
        )
    texts = select_texts(documents)
    settings = (words_per_shingle, Fraction(threshold).limit_denominator(10**6))
    with scratch_folder(documents.sparkSession, "jaccard") as folder:
        members = _group_identical_sets(
            map_texts(texts, partial(_compute_profiles, *settings), _PROFILES_SCHEMA),
            folder,
        )
        keys = map_texts(
            texts,
            partial(_compute_screening_keys, *settings),
            "doc_id bigint, keys array<bigint>",
        )
        candidates = texts.join(
            store(_find_candidates(members, keys), f"{folder}/suspects").side(), ID
        ).dropDuplicates([ID])
        sets = store(
            map_texts(candidates, partial(_compute_sets, *settings), _SETS_SCHEMA),
            f"{folder}/sets",
        ).rows
        probes = _build_probes(sets, folder).withColumn("is_connected", lit(False))
        assignments, max_blocks = _assign_blocks(
            probes, block_shingles, f"{folder}/labels"
        )
        links = []
        if not count_links and max_blocks >= LARGE_GROUP_BLOCKS:
            links.append(
                _links(
                    _build_hub_tiles(sets, assignments, folder),
                    settings[1],
                    f"{folder}/first-links",
                )
            )
            assignments, _ = _assign_blocks(
                _label_by_component(probes, links[0], folder),
                block_shingles,
                f"{folder}/new-labels",
            )
        links = concat_tables(
            [
                *links,
                _links(
                    _build_tiles(sets, assignments, folder),
                    settings[1],
                    f"{folder}/links",
                ),
            ]
        )
        components = connected_components(
            links.select("node", "root"), f"{folder}/components"
        )
        matches = links.unionByName(components, allowMissingColumns=True).groupBy(
            col("node").alias("representative")
        )
        matches = store(
            matches.agg(
                F.sum("links").alias("links"), F.min("component").alias("least")
            ),
            f"{folder}/found",
        )
        groups = members.join(matches.side(), "representative", "left").select(
            ID,
            "n_shingles",
            coalesce("least", "representative").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        return store(groups if count_links else groups.drop("n_links")).rows


def drop_near_duplicates(
    documents: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each group. Rows with a null id are also kept."""
    groups = find_similar_groups(
        documents, words_per_shingle, threshold, count_links=False
    )
    is_canonical = col(ID) == col("component_id")
    duplicate_ids = (
        groups.filter(is_canonical).groupBy(ID).count().filter("count > 1").select(ID)
    )
    if duplicate_ids.isEmpty():
        return exclude_by_ids(documents, groups.filter(~is_canonical))
    unique_docs = exclude_by_ids(
        documents, groups.filter(~is_canonical).select(ID).union(duplicate_ids)
    )
    return unique_docs.union(
        filter_by_ids(documents, duplicate_ids).dropDuplicates([ID])
    )


def _group_identical_sets(profiles: DataFrame, folder: str) -> DataFrame:
    """Annotate each profile with the ``representative`` of its shingle set and the number of ``copies`` of that set."""
    profiles = store(profiles, f"{folder}/profiles").rows
    sets = profiles.filter(col("n_shingles") > 0).groupBy("fingerprint")
    duplicates = sets.agg(
        F.min(ID).alias("representative"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    duplicates = store(duplicates, f"{folder}/copied", payload=length("fingerprint"))
    return profiles.join(duplicates.side(), "fingerprint", "left").withColumns(
        {
            "representative": coalesce("representative", ID),
            "copies": coalesce("copies", lit(1)),
        }
    )


def _find_candidates(members: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the representatives not pruned by screening. A key is private if it occurs only in copies of one set."""
    key_counts = keys.select(ID, explode("keys").alias("key")).groupBy("key")
    key_counts = key_counts.agg(F.min(ID).alias(ID), count("*").alias("copies"))
    band = col("key").bitwiseAND(BAND_MASK).cast("int").alias("band")
    private_counts = key_counts.groupBy(ID, "copies", band).agg(
        count("*").alias("private")
    )
    representatives = members.filter(col(ID) == col("representative"))
    bands = representatives.select(
        ID, "copies", explode("allowances").alias("band", "allowance")
    )
    band_stats = bands.join(private_counts, [ID, "copies", "band"], "left")
    return (
        band_stats.filter(coalesce("private", lit(0)) <= col("allowance"))
        .select(ID, "copies")
        .distinct()
    )


def _build_probes(sets: DataFrame, folder: str) -> DataFrame:
    """Return each set's shared ``keys``, minus the most frequent, and a ``label``: the smallest id with any of them."""
    exploded = (
        sets.select(ID, "n_shingles", inline("bands"))
        .withColumn("key", explode("keys"))
        .drop("keys")
    )
    key_counts = exploded.groupBy("key").agg(
        count("*").alias("holders"), F.min(ID).alias("least")
    )
    shared_keys = exploded.join(
        store(key_counts.filter(col("holders") > 1), f"{folder}/shared").side(), "key"
    )
    band_window = Window.partitionBy(ID, col("key").bitwiseAND(BAND_MASK)).orderBy(
        desc("holders"), "key"
    )
    rare_keys = (
        shared_keys.repartition(ID)
        .withColumn("place", row_number().over(band_window))
        .filter("place > spare")
    )
    probes = rare_keys.groupBy(ID, "n_shingles").agg(
        F.min("least").alias("label"), collect_list("key").alias("keys")
    )
    return store(probes, f"{folder}/probes").rows


def _assign_blocks(
    probes: DataFrame, block_shingles: int, folder: str
) -> tuple[DataFrame, int]:
    """Assign each set a ``block`` within its label, and return the assignments and the maximum blocks per label.

    Block assignment does not affect which links are found.
    """
    group_cols = ["label", "is_connected"]
    group_size = F.sum(greatest("n_shingles", lit(block_shingles // BLOCK_SETS)))
    split_groups = probes.groupBy(*group_cols).agg(
        ceil(group_size / block_shingles).alias("parts"), F.min(ID).alias("first")
    )
    split_groups = store(
        split_groups.filter(col("parts") > 1), folder, most=F.max("parts")
    )

    def compute_block_id(id_col: str) -> Column:
        return xxhash64(*group_cols, pmod(xxhash64(id_col), "parts"))

    assignments = probes.join(split_groups.side(), group_cols, "left").withColumns(
        {"block": compute_block_id(ID), "hub": compute_block_id("first")}
    )
    return assignments, split_groups.metrics["most"] or 1


def _label_by_component(probes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Relabel the sets connected by ``links`` with their component id."""
    components = connected_components(
        links.select("node", "root"), f"{folder}/first-components"
    )
    joined = probes.join(
        store(components.toDF(ID, "component"), f"{folder}/connected").side(),
        ID,
        "left",
    )
    return joined.withColumns(
        {
            "label": coalesce("component", "label"),
            "is_connected": isnotnull("component"),
        }
    )


def _build_hub_tiles(sets: DataFrame, assignments: DataFrame, folder: str) -> DataFrame:
    """Pair the hub block of each large group with every other block in that group."""
    large_groups = assignments.filter(col("parts") >= LARGE_GROUP_BLOCKS)
    blocks = _build_blocks(sets, large_groups, f"{folder}/first-blocks")
    return _join_block_pairs(
        blocks, large_groups.filter("block <> hub").select("block", "hub")
    )


def _build_tiles(sets: DataFrame, assignments: DataFrame, folder: str) -> DataFrame:
    """Build a tile per block and per pair of blocks sharing a key, skipping tiles whose sets are all already connected."""
    group = struct(
        "is_connected", when(col("is_connected"), col("label")).otherwise(col("block"))
    )
    block_keys = assignments.select(
        explode("keys").alias("key"), group.alias("group"), "block"
    ).distinct()
    right_groups = block_keys.select("key", col("group").alias("later")).distinct()
    group_pairs = block_keys.join(right_groups, "key").filter(
        col("group") < col("later")
    )
    pairs = group_pairs.join(
        block_keys.toDF("key", "later", "other"), ["key", "later"]
    ).select("block", "other")
    blocks = _build_blocks(sets, assignments, f"{folder}/blocks")
    self_join_tiles = blocks.filter(
        ~col("is_connected") & (size("sets.ids") > 1)
    ).select(col("sets").alias("left"))
    return _join_block_pairs(blocks, pairs).unionByName(
        self_join_tiles, allowMissingColumns=True
    )


def _build_blocks(sets: DataFrame, assignments: DataFrame, folder: str) -> DataFrame:
    members = sets.join(
        hint_shuffle_join(assignments.select(ID, "block", "is_connected")), ID
    ).groupBy("block", "is_connected")
    blocks = members.agg(collect_list(struct(ID, "copies", "shingles")).alias("sets"))
    return store(
        map_batches(
            blocks,
            serialize_blocks,
            f"block bigint, is_connected boolean, sets {SERIALIZED_BLOCK_TYPE}",
        ),
        folder,
    ).rows


def _join_block_pairs(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the sets of each distinct block pair as ``left`` and ``right``, repartitioned evenly across tasks."""
    block_sets = blocks.select("block", "sets")
    tiles = pairs.toDF("one", "other").distinct()
    for join_key, side in (("one", "left"), ("other", "right")):
        tiles = tiles.join(hint_shuffle_join(block_sets.toDF(join_key, side)), join_key)
    return tiles.repartition("one", "other").select("left", "right")


def _links(tiles: DataFrame, threshold: Fraction, folder: str) -> DataFrame:
    links = map_batches(
        tiles,
        partial(compare_tiles, threshold),
        "node bigint, root bigint, links bigint",
    )
    return store(links, folder).rows


def _compute_profiles(
    words_per_shingle: int, threshold: Fraction, batches: Batches
) -> Batches:
    for batch in batches:
        sets = shingle_sets(batch[TEXT], words_per_shingle)
        allowances = [
            [
                (band.number, band.allowance)
                for band in Band.all_for(len(shingles), threshold)
            ]
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                ID: batch[ID],
                "n_shingles": list(map(len, sets)),
                "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                "allowances": pa.array(allowances, pa.map_(pa.int32(), pa.int64())),
            }
        )


def _compute_screening_keys(
    words_per_shingle: int, threshold: Fraction, batches: Batches
) -> Batches:
    for batch in batches:
        sets = zip(
            batch[ID].to_pylist(),
            shingle_sets(batch[TEXT], words_per_shingle),
            strict=True,
        )
        rows = [
            (doc_id, band.screening_keys(shingles))
            for doc_id, shingles in sets
            for band in Band.all_for(len(shingles), threshold)
        ]
        if rows:
            ids, keys = zip(*rows, strict=True)
            yield pa.record_batch(
                {
                    ID: pa.array(ids),
                    "keys": list_array(np.concatenate(keys), list(map(len, keys))),
                }
            )


def _compute_sets(
    words_per_shingle: int, threshold: Fraction, batches: Batches
) -> Batches:
    for batch in batches:
        sets = shingle_sets(batch[TEXT], words_per_shingle)
        bands = [
            [
                (band.spare, band.keys(shingles))
                for band in Band.all_for(len(shingles), threshold)
            ]
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                ID: batch[ID],
                "copies": batch["copies"],
                "n_shingles": list(map(len, sets)),
                "shingles": [shingles.tobytes() for shingles in sets],
                "bands": pa.array(bands, _BANDS_ARROW_TYPE),
            }
        )
