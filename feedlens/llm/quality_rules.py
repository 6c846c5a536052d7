"""Quality rules for documents, with verdicts on whole hosts.

Each document is measured on its own. Rule failures are then counted by host,
each host's failure rates are shrunk towards the corpus by a beta prior fitted
to the hosts themselves, and hosts that still fail are joined back to their
documents. Everything is a DataFrame expression on the row itself: only the
per-host counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINES_PER_100_WORDS = 5
MAX_HOST_RATE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JOB = "quality-rules"


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measure each text: rows (row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    ``row`` is a struct of all input columns, so no name can clash. A null text
    counts as empty. ``n_repeat_words`` counts the words covered by windows of
    eight words that occur twice or more in the text; windows are compared by
    64-bit hashes.
    """
    w = REPEAT_WINDOW
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.withColumns({"words": words_of(text), "lines": lines})
    counted = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    window = F.when(
        F.col("n_words") >= w,
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("hashes") - w, F.lit(0))),
            lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(w))),
        ),
    )
    hashed = counted.withColumn("windows", window)
    placed = hashed.withColumn(
        "places",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def beside(k: Column) -> Column:
        return F.coalesce(F.get("places", k)["h"], F.lit(None))

    repeated = placed.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter("places", lambda p, k: p["h"].eqNullSafe(beside(k - 1)) | p["h"].eqNullSafe(beside(k + 1))),
                lambda p: p["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(w), F.coalesce(F.get("starts", k + 1) - s, F.lit(w)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return repeated.select("row", *MEASURES[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias(MEASURES[-1]))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def host_rules() -> dict[str, Column]:
    """The failures that count against a host."""
    return {
        "base": base_failed(),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"),
        "lines": 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PER_100_WORDS * F.col("n_words"),
    }


def _beta_prior(hosts: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """Beta parameters of each rule by moments over the hosts' rates.

    The spread of the rates less what chance alone explains sets the weight of
    the prior; equal hosts give it the weight of an average host.
    """
    stats = [F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("hosts"), F.avg(1 / F.col("docs")).alias("noise")]
    for r in rules:
        rate = F.col(r) / F.col("docs")
        stats += [F.sum(r).alias(r), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias(f"{r}_spread")]
    total = hosts.agg(*stats).first()
    prior = {}
    for r in rules:
        mean = (total[r] + 0.5) / (total["docs"] + 1) if total["docs"] else 0.5
        typical = (total["docs"] or 0) / max(total["hosts"], 1) + 1
        spread = total[f"{r}_spread"] - mean * (1 - mean) * (total["noise"] or 0)
        weight = min(max(mean * (1 - mean) / spread - 1, 1.0), typical) if spread > 0 else typical
        prior[r] = (mean * weight, (1 - mean) * weight)
    return prior


def host_verdicts(measured: DataFrame, host: Column, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Shrunk failure rates by host, and whether any exceeds ``max_rate``: (host, docs, *_rate, host_failed)."""
    rules = host_rules()
    hosts = stored(
        measured.where(host.isNotNull())
        .groupBy(host.alias("host"))
        .agg(F.count(F.lit(1)).alias("docs"), *(F.count_if(c).alias(r) for r, c in rules.items())),
        JOB,
    )
    prior = _beta_prior(hosts, list(rules))
    rates = {f"{r}_rate": (F.col(r) + a) / (F.col("docs") + a + b) for r, (a, b) in prior.items()}
    failed = F.greatest(*rates.values()) > max_rate
    return stored(hosts.select("host", "docs", *(c.alias(n) for n, c in rates.items()), failed.alias("host_failed")), JOB)


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, the five measures, ``base_failed``, ``host_failed`` and
    ``kept``, one row for each input row. A document is kept if it passes the
    base rules and its host does not fail. Documents without a host are judged
    alone; null texts have no words and fail. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    measured = stored(measure(texts).select("row.doc_id", "row.host", *MEASURES), JOB)
    verdicts = host_verdicts(measured, F.col("host"), max_host_rate).select("host", "host_failed")
    host_failed = F.coalesce("host_failed", F.lit(False))
    return measured.join(verdicts, "host", "left").select(
        "doc_id",
        *MEASURES,
        base_failed().alias("base_failed"),
        host_failed.alias("host_failed"),
        (~base_failed() & ~host_failed).alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_host_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """The documents that ``judge`` keeps, with their columns unchanged.

    Texts are measured once and stored beside their measures. Hosts are judged from the
    few columns that this takes, and no text is shuffled.
    """
    measured, host = stored(measure(docs, text_col), JOB), F.col("row")[host_col]
    failed = host_verdicts(measured, host, max_host_rate).where("host_failed").select("host")
    return measured.where(~base_failed()).join(failed, host == failed["host"], "left_anti").select("row.*")
