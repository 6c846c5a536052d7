"""Secrets in texts: named patterns, and strings that look random to a Markov model.

Two first-order character models, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long token without a name in
front of it is a secret if the log-likelihood ratio of the two models says so.
Scanning works on each row alone with column functions; nothing is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import sampled

#: Kind, pattern, group whose length counts, and its least length, in output order.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z_]{5,}"
#: Names made of random digits that are no secrets.
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
MIN_RATIO = 1.0
SAMPLE_DOCS = 10_000
SPAN = "struct<start: int, rank: int, past: int>"
#: Array items that are folded together. An array grows by copying, so long ones are put together from slices.
SLICE = 128
MASK = "[secret]"


def labelled_strings(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Training strings (value, is_random) from a sample of about ``max_docs`` documents.

    Documents are picked by id, so a text with very many copies cannot swell the
    sample. Values that follow a secret's name are random strings; words of
    letters are ordinary, and so are names made of them with a year, a date or a version.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = sampled(texts, "doc_id", max_docs).where("text IS NOT NULL")
    _, named, group, least = PATTERNS[0]
    values = F.filter(F.regexp_extract_all(text, F.lit(named), F.lit(group)), lambda v: F.length(v) >= least)
    year = F.lit(1900) + F.pmod(F.xxhash64("doc_id"), F.lit(150))

    def name(word: Column, i: Column) -> Column:
        """Every other word as it is, and the rest as titles, paths with a date, and versions."""
        title, date = F.initcap(word), F.concat_ws("-", year, F.lpad(i % 12 + 1, 2, "0"), F.lpad(i % 28 + 1, 2, "0"))
        kinds = (F.concat_ws("_", title, title, year), F.concat_ws("/", F.lit(""), word, title, date), F.concat_ws("-", word, F.lit("v"), i % 50))
        return F.when(i % 2 == 0, word).otherwise(F.get(F.array(*kinds), F.floor(i / 2).cast("int") % len(kinds)))

    words = F.transform(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)), name)
    pair = F.explode(
        F.concat(
            F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(True).alias("is_random"))),
            F.transform(words, lambda v: F.struct(v.alias("value"), F.lit(False).alias("is_random"))),
        )
    )
    return sample.select(pair.alias("s")).select("s.*")


def _letter(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random over ordinary.

    ``samples`` has rows (value, is_random). Counts are smoothed by one, so without samples
    a model is uniform. The table has a fixed size, the square of the
    alphabet's with one place for all other characters.
    """
    size = len(ALPHABET) + 1
    at = F.col("at")
    pairs = (
        samples.where("length(value) > 1 AND is_random IS NOT NULL")
        .select("is_random", "value", F.explode(F.expr("sequence(1, length(value) - 1)")).alias("at"))
        .groupBy("is_random", *(_letter(F.substr("value", at + k, F.lit(1))).alias(name) for k, name in enumerate("ab")))
        .count()
        .collect()
    )
    counts = {kind: [[1] * size for _ in range(size)] for kind in (True, False)}
    for is_random, a, b, n in pairs:
        counts[is_random][a][b] += n
    logs = {k: [[math.log(n / sum(row)) for n in row] for row in table] for k, table in counts.items()}
    return [r - o for x, y in zip(logs[True], logs[False], strict=True) for r, o in zip(x, y, strict=True)]


def _ratio(value: Column, table: Column) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    size = len(ALPHABET) + 1
    start = F.struct(F.lit(None).cast("int").alias("row"), F.lit(0.0).alias("sum"))

    def step(state: Column, character: Column) -> Column:
        at = _letter(character)
        return F.struct((at * size).alias("row"), (state["sum"] + F.coalesce(F.get(table, state["row"] + at), F.lit(0.0))).alias("sum"))

    return F.aggregate(F.split(value, ""), start, step)["sum"] / (F.length(value) - 1)


def _folded(items: str, kind: str, step) -> Column:
    """What ``step(state, item)`` collects over a column's array, in time proportional to its length.

    The state holds ``at``, a number that starts at 0, and ``out``, an array of ``kind``.
    """
    column = F.col(items)
    nothing = F.array().cast(f"array<{kind}>").alias("out")

    def slice_of(parts: Column, begin: Column) -> Column:
        at = F.coalesce(F.get(parts, F.size(parts) - 1)["at"], F.lit(0))
        return F.array_append(parts, F.aggregate(F.slice(column, begin, SLICE), F.struct(at.alias("at"), nothing), step))

    begins = F.when(F.size(column) > 0, F.sequence(F.lit(1), F.size(column), F.lit(SLICE)))
    parts = F.aggregate(begins, F.array().cast(f"array<struct<at: int, out: array<{kind}>>>"), slice_of)
    return F.coalesce(F.flatten(F.transform(parts, lambda part: part["out"])), F.array().cast(f"array<{kind}>"))


def _grown(state: Column, at: Column, wanted: Column, *new: Column) -> Column:
    out = F.when(wanted, F.concat(state["out"], F.array(*new))).otherwise(state["out"])
    return F.struct(at.alias("at"), out.alias("out"))


def _pieces(text: Column, pattern: str, group: int) -> Column:
    """For each match of a pattern, the text before it, the match and its group."""
    parts = [F.split(text, pattern, -1).alias("gap")]
    parts += [F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(name) for g, name in ((0, "match"), (group, "value"))]
    return F.when(text.rlike(pattern), F.arrays_zip(*parts))


def _positions(pieces: str, rank: int, passes) -> Column:
    """Spans of the matches whose value ``passes``."""

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        past = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), past.alias("past"))
        return _grown(state, past, F.coalesce(passes(piece["value"]), F.lit(False)), span)

    return _folded(pieces, SPAN, step)


def scan(docs: DataFrame, ratios: list[float], text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Find the secrets of each text: rows (row, text, base, spans).

    ``row`` is a struct of all input columns. ``base`` and ``spans`` are sorted
    arrays of (start, rank, past) in characters, ``past`` exclusive; ``rank`` is
    the kind's place in ``KINDS``. ``base`` has the pattern matches, and
    ``spans`` also the random-looking tokens that overlap none of them. A null
    text has no secrets.
    """
    text = F.col("text")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = {kind: _pieces(text, pattern, group) for kind, pattern, group, _ in PATTERNS}
    matched = rows.select("*", *(c.alias(n) for n, c in found.items()), _pieces(text, CANDIDATE, 0).alias("tokens"))
    table = F.from_json(F.lit(str(ratios)), "array<double>")

    def looks_random(token: Column) -> Column:
        mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]") & ~token.rlike(UUID)
        return F.when(mixed, _ratio(token, table) >= min_ratio)

    base = (
        _positions(kind, rank, lambda value, least=least: F.length(value) >= least)
        for rank, (kind, _, _, least) in enumerate(PATTERNS)
    )
    placed = matched.select(
        "row", "text", F.sort_array(F.concat(*base)).alias("base"), _positions("tokens", len(PATTERNS), looks_random).alias("tokens")
    )
    every = F.sort_array(F.concat("base", "tokens"))
    beside = placed.withColumn("every", every).withColumn("every", F.arrays_zip("every", F.slice("every", 2, F.size("every")).alias("next")))

    def apart(state: Column, pair: Column) -> Column:
        # Tokens never overlap each other, so ``at``, the end of the base spans so far, and the next span tell.
        span, following = pair["every"], pair["next"]
        is_base = span["rank"] < len(PATTERNS)
        free = (state["at"] <= span["start"]) & F.coalesce(following["start"] >= span["past"], F.lit(True))
        return _grown(state, F.when(is_base, F.greatest(state["at"], span["past"])).otherwise(state["at"]), is_base | free, span)

    return beside.select("row", "text", "base", _folded("every", SPAN, apart).alias("spans"))


KINDS = tuple(kind for kind, *_ in PATTERNS) + (RANDOM,)


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["past"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def _masked(text: str, spans: str) -> Column:
    """The text with a mark in place of each span, or of several that overlap.

    Finding a character means counting from the start, so each slice of spans first cuts out its own part of the text.
    """
    whole, column = F.col(text), F.col(spans)
    begins = F.sequence(F.lit(1), F.size(column), F.lit(SLICE))
    kind = "array<struct<at: int, out: array<string>>>"

    def slice_of(parts: Column, begin: Column) -> Column:
        own = F.slice(column, begin, SLICE)
        first = F.coalesce(F.get(parts, F.size(parts) - 1)["at"], F.lit(0))
        past = F.greatest(first, F.array_max(F.transform(own, lambda s: s["past"])))
        part = F.struct(first.alias("first"), F.substr(whole, first + 1, past - first).alias("text"))

        def cut(part: Column) -> Column:
            def step(state: Column, s: Column) -> Column:
                kept = F.substr(part["text"], state["at"] - part["first"] + 1, s["start"] - state["at"])
                return _grown(state, F.greatest(state["at"], s["past"]), s["start"] >= state["at"], kept, F.lit(MASK))

            return F.aggregate(own, F.struct(part["first"].alias("at"), F.array().cast("array<string>").alias("out")), step)

        # The one-item array gives the part a name, so that it is cut out once.
        return F.concat(parts, F.transform(F.array(part), cut))

    parts = F.aggregate(begins, F.array().cast(kind), slice_of)

    def joined(parts: Column) -> Column:
        rest = F.substr(whole, F.get(parts, F.size(parts) - 1)["at"] + 1)
        return F.concat(F.array_join(F.flatten(F.transform(parts, lambda p: p["out"])), ""), rest)

    return F.get(F.transform(F.array(parts), joined), F.lit(0))


def mask_secrets(
    docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", id_col: str = "doc_id"
) -> DataFrame:
    """Replace every secret by a mark; documents without secrets stay as they are.

    The models are trained on the documents themselves. Overlapping secrets
    become one mark. ``length_col``, if there is one, follows the new text.
    Null texts stay null.
    """
    spans = F.col("spans")
    scanned = scan(docs, train(labelled_strings(docs, text_col, id_col)), text_col)
    cleaned = scanned.withColumn("clean", F.when(F.size(spans) > 0, _masked("text", "spans")))
    changed = F.col("clean").isNotNull()

    def column(name: str) -> Column:
        old = F.col("row")[name]
        if name == text_col:
            return F.coalesce("clean", old).alias(name)
        if name == length_col:
            return F.when(changed, F.length("clean").cast(docs.schema[name].dataType)).otherwise(old).alias(name)
        return old.alias(name)

    return cleaned.select(*(column(name) for name in docs.columns))
