"""Rates at which documents are drawn so that domains reach target shares of tokens.

A document belongs to every domain to some degree: a classifier trained on
labelled documents gives its posteriors. The rates solve a least-squares problem:
the expected tokens of each domain, summed over all documents, should match the
targets, with no negative rate. Rates start at 1 and follow the projected gradient, preconditioned
by the posteriors' Gram matrix. A step is one number for each domain, and a document's rate follows
from its posteriors and the steps so far, so a step needs only a few sums from the data.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.quality_rules import words_of
from feedlens.llm.tables import sampled, stored

DOMAINS = ("good", "poor", "toxic")
#: Share of all drawn tokens that each domain should have.
TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
MAX_LABELLED = 20_000
MAX_VOCABULARY = 1 << 16
MIN_DOCS = 5
REGULARISATION = 0.01
#: Largest difference between a domain's share and its target.
TOLERANCE = 1e-3
#: Keeps the Gram matrix invertible where posteriors are alike.
RIDGE = 1e-9
MAX_STEPS = 100
JOB = "mixing"


def domain_of_labels(labels: DataFrame) -> DataFrame:
    """Rows (doc_id, domain) from the columns quality and toxic; other rows have no domain."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).when(F.col("quality") == 0, 1)
    return labels.select("doc_id", domain.alias("domain")).where("doc_id IS NOT NULL AND domain IS NOT NULL")


def _with_words(texts: DataFrame) -> DataFrame:
    words = texts.withColumn("words", words_of(F.lower(F.coalesce("text", F.lit("")))))
    # Every text has the empty term, so the vocabulary is never empty.
    return words.withColumn("terms", F.array_append(F.array_distinct("words"), ""))


def posteriors(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Domain posteriors and token counts: (doc_id, text_hash, tokens, posterior).

    ``docs`` has doc_id and text, ``labels`` doc_id and domain. The classifier, a
    logistic regression on the ``MAX_VOCABULARY`` most frequent of the words that at least ``MIN_DOCS``
    training texts have, is fitted to a sample of about ``max_labelled`` labelled documents. With fewer
    than two labelled domains, every document gets the labels' shares.
    """
    chosen = stored(sampled(labels, "doc_id", max_labelled), JOB)
    labelled = stored(docs.join(chosen, "doc_id").select("text", "domain"), JOB)
    train = stored(_with_words(labelled).where("size(words) > 0").select("terms", "domain"), JOB)
    counts = {r["domain"]: r["count"] for r in train.groupBy("domain").count().collect()}
    scored = _with_words(docs)
    if len(counts) < 2:
        total = sum(counts.values()) + len(DOMAINS)
        posterior = F.array(*(F.lit((counts.get(k, 0) + 1) / total) for k in range(len(DOMAINS))))
    else:
        model = Pipeline(
            stages=[
                CountVectorizer(
                    vocabSize=MAX_VOCABULARY,
                    minDF=MIN_DOCS,
                    binary=True,
                    inputCol="terms",
                    outputCol="features",
                ),
                LogisticRegression(labelCol="domain", regParam=REGULARISATION, family="multinomial", maxIter=50),
            ]
        ).fit(train)
        scored = model.transform(scored)
        given = vector_to_array("probability")
        posterior = F.array(*(F.coalesce(F.get(given, F.lit(k)), F.lit(0.0)) for k in range(len(DOMAINS))))
    return scored.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size("words").cast("long").alias("tokens"), posterior.alias("posterior")
    )


def _rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates of the documents after the steps, never below zero."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(0, rate - posterior @ step)
    return rate


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(DOMAINS))


def _token_sums(members: DataFrame, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected tokens of each domain, and the posteriors' Gram matrix over the drawn and over all tokens."""
    n = len(DOMAINS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + 2 * n, n))
        for batch in batches:
            share, tokens = _matrix(batch.column(1)), batch.column(0).to_numpy()
            rate = _rates(share, steps)
            drawn = rate > 0
            sums[0] += (tokens * rate) @ share
            sums[1 : 1 + n] += (share[drawn].T * tokens[drawn]) @ share[drawn]
            sums[1 + n :] += (share.T * tokens) @ share
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], names=["place", "value"])

    parts = members.select("tokens", "posterior").mapInArrow(run, "place int, value double")
    total = np.zeros((1 + 2 * n) * n)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    total = total.reshape(-1, n)
    return total[0], total[1 : 1 + n], total[1 + n :]


def fit_steps(members: DataFrame, targets: dict[str, float]) -> list[np.ndarray]:
    """Steps whose rates bring the domains' expected tokens to the targets.

    The total stays that of the documents drawn once each. Rates count by tokens, so one
    long document does not steer the result. The Gram matrix of the drawn documents makes
    long steps; after one that led away from the targets, that of all documents makes a safe one.
    Where the steps settle without reaching the targets, no rates do, and a warning gives the closest
    shares. Raises RuntimeError if neither happens.
    """
    steps: list[np.ndarray] = []
    wanted = np.array([targets[d] for d in DOMAINS]) / sum(targets.values())
    expected, drawn, every = _token_sums(members, steps)
    total = expected.sum()
    if not total:
        return steps
    before, away = None, np.inf
    for _ in range(MAX_STEPS):
        reached = expected / total
        if np.abs(reached - wanted).max() <= TOLERANCE:
            return steps
        if before is not None and np.abs(reached - before).max() <= TOLERANCE / 1000:
            shares = ", ".join(f"{d} {s:.3f}" for d, s in zip(DOMAINS, reached, strict=True))
            warnings.warn(f"No rates reach the target shares of tokens; the closest are {shares}", stacklevel=2)
            return steps
        gram = drawn if np.linalg.norm(reached - wanted) < away else every
        before, away = reached, np.linalg.norm(reached - wanted)
        steps.append(np.linalg.solve(gram / total + RIDGE * np.eye(len(DOMAINS)), reached - wanted))
        expected, drawn, every = _token_sums(members, steps)
    raise RuntimeError(f"The rates did not settle in {MAX_STEPS} steps")


def mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    targets: dict[str, float] = TARGETS,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """How often to draw each document: (doc_id, text_hash, tokens, posterior, rate, copies).

    ``labels`` has rows (doc_id, domain), ``domain`` being a place in ``DOMAINS``.
    ``copies`` is the rate rounded up or down by a hash of the document, so that the
    copies add up to the rates on average and repeated runs agree. There is one row for
    each input row. Null texts have no tokens and get a rate by their posterior like
    any other; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    members = stored(posteriors(texts, labels, max_labelled), JOB)
    steps = fit_steps(members, targets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = _rates(_matrix(batch.column(3)), steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], names=[*batch.schema.names, "rate"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    return members.mapInArrow(run, f"{kinds}, rate double").withColumn("copies", F.floor(F.col("rate") + draw))


def mix(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, each as many times as its rate says, with their columns unchanged.

    Rows repeated with the same id and text are drawn alike.
    """
    rates = mixing_rates(docs, labels, id_col, text_col)
    drawn = stored(
        rates.where("copies <> 1")
        .groupBy(F.xxhash64("doc_id", "text_hash").alias("key"))
        .agg(F.max("copies").cast("int").alias("copies")),
        JOB,
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, F.xxhash64(text_col)).alias("key"))
    copies = F.coalesce("copies", F.lit(1))
    return (
        rows.join(drawn, "key", "left")
        .where(copies > 0)
        .select("row", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("row.*")
    )
