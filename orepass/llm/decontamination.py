"""Benchmark decontamination by winnowing, in DataFrame functions alone.

Words are hashed, and every `gram` words give a hash. Of each window of `span` words
the smallest of its gram hashes is its fingerprint. Neighbouring windows
mostly share theirs, so a text has far fewer fingerprints than words, yet any
window that a document shares with a benchmark item has the same fingerprint in
both. Fingerprints are joined, and each match is extended to the words around it,
which tells which whole windows are equal.

Items shorter than a window are one window of their own length.

Defined results: a NULL text has no words; texts without words hit nothing; rows with
a repeated doc_id are taken together as one document, counting the words of the
longest; repeated items are named once. Words are compared by 64-bit hashes. Other
columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orepass.session import new_work_dir

# What separates words: all ASCII characters but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Windows of a benchmark up to this number (about 120 bytes each) are sent to all tasks.
_BROADCAST_WINDOWS = 200_000


def words(text: Column) -> Column:
    """The hashes of a text's words, lower-cased in A-Z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.array_remove(F.split(lower, _BETWEEN), ""), lambda w: F.xxhash64(w))


def _let(value: Column, body) -> Column:
    """`body(value)` with the value computed once per row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _runs(hashes: Column, span: int, gram: int) -> Column:
    """Runs of windows with one fingerprint: array of (fingerprint, first window, words of the run)."""
    per_window = span - gram + 1

    def of(h):
        grams = F.transform(F.sequence(F.lit(0), F.size(h) - gram), lambda i: F.xxhash64(*[h[i + k] for k in range(gram)]))
        least = lambda g: F.transform(F.sequence(F.lit(0), F.size(h) - span), lambda i: F.least(*[g[i + k] for k in range(per_window)])
                                      if per_window > 1 else g[i])

        def cut(m):
            # A run ends where the fingerprint changes, and after as many windows as can share one gram.
            begins = F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: (i % per_window == 0) | (m[i] != m[F.greatest(i - 1, F.lit(0))]))
            return F.transform(begins, lambda i: F.struct(m[i].alias("print"), i.alias("first"),
                                                          F.slice(h, i + 1, span + per_window - 1).alias("near")))

        return _let(_let(grams, least), cut)

    return F.when(F.size(hashes) >= span, _let(hashes, of))


def _windows(items: DataFrame, span: int, gram: int) -> DataFrame:
    """Distinct windows of `item, h`: fingerprint, the window's words and the items that have it."""
    per_window = span - gram + 1
    grams = lambda w: [F.xxhash64(*[w[i + k] for k in range(gram)]) for i in range(per_window)]
    each = items.where(F.size("h") >= span).select(
        "item", F.explode(F.transform(F.sequence(F.lit(1), F.size("h") - span + 1), lambda i: F.slice("h", i, span))).alias("window"))
    w = F.col("window")
    return each.groupBy("window").agg(F.collect_set("item").alias("items")).select(
        (F.least(*grams(w)) if per_window > 1 else grams(w)[0]).alias("print"), "window", "items")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """`doc_id, n_words, n_hit, items` for every document of `docs` (`doc_id, text`).

    `n_hit` counts the words inside any window of `span` words that also occurs in
    `benchmark` (`item_id, text`); `items` are the ids of those windows' items as
    sorted strings.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("h")).where(F.size("h") > 0)
    short = [r[0] for r in items.where(F.size("h") < span).select(F.size("h")).distinct().collect()]
    sizes = [(span, gram, items)] + [(n, n, items.where(F.size("h") == n)) for n in sorted(short)]
    texts = docs.select("doc_id", words(F.col("text")).alias("h"))
    hits = None
    for size, k, own in sizes:
        windows = _windows(own, size, k)
        if windows.count() <= _BROADCAST_WINDOWS:
            windows = F.broadcast(windows)
        runs = _runs(F.col("h"), size, k)
        if size == span:  # one more row per document carries its number of words
            none = F.struct(F.lit(None).cast("long").alias("print"), F.lit(-1).alias("first"), F.array().cast("array<bigint>").alias("near"))
            found = texts.select("doc_id", F.size("h").alias("n_words"), F.explode(F.concat(F.array(none), F.coalesce(runs, F.array(none)))).alias("r"))
        else:
            found = texts.select("doc_id", F.lit(0).alias("n_words"), F.explode(runs).alias("r"))
        found = found.select("doc_id", "n_words", "r.*").join(windows, "print", "left")
        # Extend the match: where in the words around the fingerprint does the whole window stand?
        shifts = F.filter(F.sequence(F.lit(0), F.size("near") - size), lambda i: F.slice("near", i + 1, size) == F.col("window"))
        found = found.select("doc_id", F.when(F.col("first") < 0, F.col("n_words")).alias("n_words"), "items",
                             F.when(F.col("window").isNotNull() & (F.size("near") >= size), F.transform(shifts, lambda i: i + F.col("first"))).alias("at"))
        found = found.where("n_words is not null or size(at) > 0").select(
            "doc_id", "n_words", F.when(F.size("at") > 0, F.col("items")).alias("items"),
            F.transform("at", lambda i: F.struct(i.alias("first"), (i + size).alias("end"))).alias("at"))
        hits = found if hits is None else hits.unionByName(found)
    per_doc = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set("at"))).alias("at"),
                                         F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Windows overlap: count each word once, going through them in order.
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["first"]))).alias("n"), F.greatest(s["end"], x["end"]).alias("end")))
    return per_doc.select("doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), covered["n"].cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """`docs` without the rows that share a window with the benchmark.

    Rows are told apart by a key of their own, since ids may be NULL or repeated.
    """
    folder = new_work_dir(docs.sparkSession, "decontaminated")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    found = find_overlaps(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark, span, gram).where("n_hit > 0")
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")
