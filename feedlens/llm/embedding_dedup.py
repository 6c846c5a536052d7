"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine.

Each table quantises a few random Gaussian projections of the normalised
vector into steps of a fixed width; vectors that fall into the same steps meet
in a bucket, where their exact cosine is checked in double precision. With the
default parameters a pair at cosine 0.98 (distance 0.2) meets in at least one of
the tables with probability 0.996, and closer pairs more often; unrelated
vectors share a bucket about twice in a million tries.

Identical vectors of a label are one node with a number of copies, so a vector
that a third of all rows repeat is hashed and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.tables import stored

MIN_COSINE = 0.98
TABLES = 24
PROJECTIONS = 14
STEP = 1.5
BLOCK = 1024
#: At most about how many vectors of small buckets are compared in one group.
GROUP_ROWS = 4096
SEED = 17
JOB = "embedding-dedup"


def _hash_family(dims: int, tables: int, projections: int, step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([SEED, dims])
    return (
        rng.standard_normal((dims, tables * projections)),
        rng.uniform(0, step, tables * projections),
        rng.integers(0, 1 << 63, projections, np.int64) | 1,
    )


def _buckets(tables: int, projections: int, step: float):
    """Normalise the usable vectors and give each its bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_dims: dict[int, list[int]] = {}
            values = batch.column(2)
            flat = values.flatten().to_numpy(zero_copy_only=False).astype(float)
            lengths = np.nan_to_num(pa.compute.list_value_length(values).to_numpy(zero_copy_only=False)).astype(int)
            begins = np.cumsum(lengths) - lengths
            for k, dims in enumerate(lengths):
                by_dims.setdefault(int(dims), []).append(k)
            for dims, at in by_dims.items():
                if not dims:
                    continue
                at = np.array(at)
                x = flat[begins[at][:, None] + np.arange(dims)]
                with np.errstate(all="ignore"):
                    peak = np.abs(x).max(axis=1, keepdims=True)
                    x = x / peak
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                usable = np.isfinite(x).all(axis=1)
                at, x = at[usable], x[usable]
                if not len(at):
                    continue
                directions, offsets, weights = _hash_family(dims, tables, projections, step)
                steps = np.floor((x @ directions + offsets) / step).astype(np.int64)
                codes = (steps.reshape(len(at), tables, projections) * weights).sum(axis=2)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at)),
                        batch.column(1).take(pa.array(at)),
                        pa.array(list(x), pa.list_(pa.float64())),
                        pa.array(list(codes), pa.list_(pa.int64())),
                        batch.column(3).take(pa.array(at)),
                    ],
                    names=["vec_id", "label", "unit", "codes", "copies"],
                )

    return run


def _links_in_block(left: pd.DataFrame, right: pd.DataFrame | None, min_cosine: float) -> list[np.ndarray]:
    """New links of each vector, and a link from each linked vector to its local root.

    A link counts once for each copy at its other end. A pair counts only in the
    first table where it meets, so that links found in several tables are
    counted once.
    """
    both = left if right is None else pd.concat([left, right])
    ids, copies = both["vec_id"].to_numpy(), both["copies"].to_numpy()
    a, codes_a = np.stack(left["unit"]), np.stack(left["codes"])
    b, codes_b = (a, codes_a) if right is None else (np.stack(right["unit"]), np.stack(right["codes"]))
    near = a @ b.T >= min_cosine
    if right is None:
        np.fill_diagonal(near, False)
    if not near.any():
        return []
    i, j = np.nonzero(near)
    fresh = np.ones(len(i), bool)
    for table in range(int(left["table"].iat[0])):
        fresh &= codes_a[i, table] != codes_b[j, table]
    if right is not None:
        j = j + len(a)
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, i[fresh], copies[j[fresh]])
    if right is not None:
        np.add.at(n_links, j[fresh], copies[i[fresh]])
    root = np.arange(len(ids))
    while True:
        lower = root.copy()
        np.minimum.at(lower, i, root[j])
        np.minimum.at(lower, j, root[i])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = (n_links > 0) | (root != np.arange(len(ids)))
    return [ids[linked], n_links[linked], ids[root[linked]]]


def _compare(min_cosine: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, _, _, first, second), rows in pdf.groupby(["table", "code", "label", "first", "second"], sort=False):
            if len(rows) < 2:
                continue
            if first == second:
                part = _links_in_block(rows, None, min_cosine)
            else:
                left, right = rows[rows["block"] == first], rows[rows["block"] == second]
                part = _links_in_block(left, right, min_cosine) if len(left) and len(right) else []
            if part:
                found.append(part)
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("vec_id", "n_links", "root"), columns, strict=True)))

    return run


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    step: float = STEP,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (true for that smallest one), one row for each input row. Vectors
    that are null, empty, zero or hold null or non-finite components, and
    vectors without a label or an id, link with nothing; neither do vectors of
    different lengths. Ids must be unique for exact link counts. A bucket with
    more than ``BLOCK`` vectors is compared in pairs of blocks, spread over the
    tasks, so no bucket is cut short.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("unit"),
    )
    given = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND unit IS NOT NULL")
    nodes = stored(
        given.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), JOB
    )
    hashed = stored(
        nodes.select("vec_id", "label", "unit", "copies").mapInArrow(
            _buckets(tables, projections, step),
            "vec_id long, label string, unit array<double>, codes array<long>, copies long",
        ),
        JOB,
    )
    bucket = ["table", "code", "label"]
    places = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    sizes = stored(places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where("size > 1"), JOB)
    small = sizes.where(F.col("size") <= BLOCK).agg(F.sum("size")).first()[0] or 0
    n_groups = max(small // GROUP_ROWS, 8 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = (
        places.join(sizes, bucket)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    groups = F.when(blocks > 1, F.xxhash64(*bucket, "first", "second")).otherwise(
        F.pmod(F.xxhash64(*bucket), F.lit(n_groups))
    )
    links = stored(
        met.groupBy(groups.alias("group")).applyInPandas(_compare(min_cosine), "vec_id long, n_links long, root long"),
        JOB,
    )
    reached = connected_components(links.select("vec_id", "root"))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    linked = counts.join(reached.withColumnRenamed("node", "vec_id"), "vec_id")
    groups = (
        hashed.select("vec_id", "copies")
        .join(linked, "vec_id", "left")
        .where("copies > 1 OR component_id IS NOT NULL")
        .select(
            F.col("vec_id").alias("node"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    # Two hashes in a row make 128 bits, enough to stand for the vector itself.
    same = [F.xxhash64("label", "unit").alias("h1"), F.xxhash64(F.lit(1), "label", "unit").alias("h2")]
    grouped = stored(
        nodes.select(F.col("vec_id").alias("node"), *same).join(groups, "node").select("h1", "h2", "n_links", "component_id"),
        JOB,
    )
    component = F.coalesce("component_id", "vec_id")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("unit").isNotNull()
    return (
        rows.select("vec_id", *(F.when(usable, h).alias(f"h{k}") for k, h in enumerate(same, 1)))
        .join(grouped, ["h1", "h2"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )
