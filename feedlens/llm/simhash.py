"""SimHash fingerprints and their groups within a small Hamming distance.

Candidates come from covering locality-sensitive hashing: for radius r, the
64 bits are dealt to the non-zero vectors of r + 1 bits, and each non-zero
vector v gives one table that compares only the bits whose vector has an odd
overlap with v. Any r differing bits leave some table untouched, so every pair
within the radius meets in at least one bucket, for certain.

Identical fingerprints are one node. A bucket with more nodes than a task should
compare is covered again over the bits that it leaves free; after three levels
a bucket can hold no more than 2**8 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.tables import stored

SHINGLE = 3
MAX_DISTANCE = 3
BITS = 64
BUCKET_NODES = 256
LEVELS = 3
HASH_SEED = 42
JOB = "simhash"


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Majority bits of the shingles' XXH64 values, unsigned; zero if there are no words.

    A-Z are lower-cased; words are runs without ASCII white space.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    votes = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Rows (doc_id, text_hash, bits): each document's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t, shingle) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.array(bits, np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "bits"],
            )

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the set bits of ``free`` of which any ``radius`` bits leave one untouched."""
    vectors = (1 << (radius + 1)) - 1
    masks = [0] * vectors
    for rank, bit in enumerate(b for b in range(BITS) if free >> b & 1):
        own = 1 + rank % vectors
        for v in range(vectors):
            if ((v + 1) & own).bit_count() % 2:
                masks[v] |= 1 << bit
    return masks


def _mask_levels(radius: int) -> list[list[list[int]]]:
    """For each level, the masks that follow each table of the level before."""
    full = (1 << BITS) - 1
    before, levels = [0], []
    for _ in range(LEVELS):
        levels.append([[fixed | mask for mask in covering_masks(full & ~fixed, radius)] for fixed in before])
        before = [mask for masks in levels[-1] for mask in masks]
    return levels


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _links_within(radius: int):
    """Link the nodes of each bucket to the smallest node of their local component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
            offsets = batch.column(0).offsets.to_numpy()
            members = batch.column(0).values
            nodes, bits = (members.field(k).to_numpy(zero_copy_only=False) for k in ("node", "bits"))
            for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
                order = lo + np.argsort(nodes[lo:hi])
                own = bits[order].view(np.uint64)
                near = np.bitwise_count(own[:, None] ^ own[None, :]) <= radius
                root = np.argmax(near, axis=1)
                while (closer := np.where(near, root[None, :], hi - lo).min(axis=1)).tolist() != root.tolist():
                    root = closer
                linked = root != np.arange(hi - lo)
                if linked.any():
                    ends.append(np.stack([nodes[order[linked]], nodes[order[root[linked]]]]))
            a, b = np.concatenate(ends, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def fingerprint_links(nodes: DataFrame, radius: int = MAX_DISTANCE, bucket_nodes: int = BUCKET_NODES) -> DataFrame:
    """Links (a, b) that connect all nodes whose ``bits`` differ in at most ``radius`` places.

    ``nodes`` has one row (node, bits) for each distinct fingerprint. The links
    join the same components as all close pairs would, but grow only in
    proportion to the nodes.
    """
    found = None
    rows = nodes.select("node", "bits", F.lit(0).alias("table"))
    for level, tables in enumerate(_mask_levels(radius)):
        masks = F.from_json(F.lit(str([[_signed(m) for m in t] for t in tables])), "array<array<bigint>>")
        rows = (
            rows.select("node", "bits", "table", F.posexplode(F.get(masks, "table")).alias("at", "mask"))
            .withColumn("table", F.col("table") * len(tables[0]) + F.col("at"))
            .select("node", "bits", "table", F.col("bits").bitwiseAND(F.col("mask")).alias("bucket"))
        )
        sizes = stored(rows.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), JOB)
        shared = stored(rows.join(sizes, ["table", "bucket"]), JOB)
        last = level == LEVELS - 1
        links = (
            shared.where(F.lit(last) | (F.col("size") <= bucket_nodes))
            .groupBy("table", "bucket")
            .agg(F.collect_list(F.struct("node", "bits")).alias("members"))
            .select("members")
            .mapInArrow(_links_within(radius), "a long, b long")
        )
        found = links if found is None else found.unionAll(links)
        rows = shared.where(F.col("size") > bucket_nodes).select("node", "bits", "table")
        if last or rows.isEmpty():
            break
    return found


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """Rows (doc_id, text_hash, bits, group, component_id); ``group`` is a fingerprint of the document's group.

    Nodes are fingerprints, not ids, so that texts that share an id don't link their groups.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), JOB)
    nodes = stored(
        prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("first")),
        JOB,
    )
    reached = connected_components(fingerprint_links(nodes.selectExpr("bits AS node", "bits"), radius))
    members = stored(
        nodes.join(reached.withColumnRenamed("node", "bits"), "bits", "left").select(
            "bits", "first", F.coalesce("component_id", "bits").alias("group")
        ),
        JOB,
    )
    smallest = members.groupBy("group").agg(F.min("first").alias("component_id"))
    groups = stored(members.join(smallest, "group").select("bits", "group", "component_id"), JOB)
    return prints.join(groups, "bits", "left")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id that the document reaches, itself
    included; one row for each input row. Documents without words share the
    fingerprint zero and are linked like any other. Rows without an id get a
    fingerprint but no component, and link nothing. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle, radius).select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), BITS // 4, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Columns stay as they are. Texts that share an id are judged one by one, so a text
    stays if nothing else is like it; of several in one group, the one with the smallest hash
    stays. Rows with that id and text become one row, any of them. Rows without an id
    belong to no group and stay.
    """
    key = ["doc_id", "text_hash"]
    groups = _grouped(docs, id_col, text_col, SHINGLE, MAX_DISTANCE).where("doc_id IS NOT NULL")
    texts = stored(groups.groupBy("group", *key).agg(F.count(F.lit(1)).alias("rows")), JOB)
    chosen = stored(texts.groupBy("group").agg(F.min(F.struct(*key, "rows")).alias("kept")).select("kept.*"), JOB)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash")
    )
    kept = rows.join(texts.join(chosen, key, "left_anti"), key, "left_anti")
    repeated = chosen.where("rows > 1")
    if not repeated.isEmpty():
        once = kept.join(repeated, key, "left_semi").dropDuplicates(key)
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select("row.*")
