"""Finding benchmark passages in documents by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.line_dedup import ascii_lower
from trailmark.llm.storage import broadcast_if_small, stored

# Everything in ASCII that is neither a digit nor a lower-case letter parts words.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_ROWS = 500_000


def words(text: Column | str) -> Column:
    """Words of a text, A-Z in lower case; null has none."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), _BREAKS), "")


def _grams(tokens: str, k: int) -> Column:
    """Hash of every run of ``k`` words of column ``tokens``, in order; none when there are fewer."""
    starts = F.when(F.size(tokens) >= k, F.sequence(F.lit(1), F.size(tokens) - (k - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, k))), F.array().cast("array<long>"))


def _minima(hashes: str, window: int) -> Column:
    """The smallest hash of every ``window`` consecutive ones, each value once."""
    starts = F.when(F.size(hashes) >= window, F.sequence(F.lit(1), F.size(hashes) - (window - 1)))
    return F.array_distinct(F.coalesce(
        F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, window))), F.array().cast("array<long>")))


def text_keys() -> list[Column]:
    """Two hashes that stand for a row's text, so equal texts are judged once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return [F.xxhash64(text).alias("_t1"), F.xxhash64(F.lit("text"), text).alias("_t2")]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """(documents, hits): which texts hold how much of which benchmark items.

    An item's windows are its runs of ``window`` words; a shorter item is one
    window as a whole, an item without words has none.  From a document only
    the smallest ``k``-gram hash of every ``window - k + 1`` neighbours is
    kept, and joined with all ``k``-grams of the items: a run of ``window``
    shared words always holds one such minimum, so no window is missed.
    Items shorter than ``window`` are looked up by all runs of their length.
    Texts with a match are then compared window by window.

    documents: doc_id, _t1, _t2 (see ``text_keys``), n_words, one row per input
    row.  hits: per text with a window, _t1, _t2, n_hit (words inside windows),
    n_items and items (sorted item_ids as strings).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("w"))
    items = items.where((F.size("w") > 0) & F.col("item").isNotNull())
    length = F.least(F.size("w"), F.lit(window))
    parts = F.transform(F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))
    passages = stored(items.select("item", length.alias("len"), F.explode(parts).alias("p"))
                      .select("item", "len", F.xxhash64("p").alias("h1"), F.xxhash64(F.lit("p"), "p").alias("h2"))
                      .distinct(), "benchmark-windows")
    short = sorted(r[0] for r in passages.where(F.col("len") < window).select("len").distinct().collect())
    probes = (items.where(F.size("w") >= window).select(F.explode(_grams("w", k)).alias("h"))
              .union(passages.where(F.col("len") < window).select("h1")).distinct())
    probes = broadcast_if_small(stored(probes, "benchmark-grams"), MAX_BROADCAST_ROWS)

    prints = F.flatten(F.array(_minima("g", window - k + 1), *[_grams("w", n) for n in short]))
    seen = stored(docs.select("doc_id", *text_keys(), words("text").alias("w"))
                  .select("doc_id", "_t1", "_t2", "w", _grams("w", k).alias("g"))
                  .select("doc_id", "_t1", "_t2", F.size("w").cast("long").alias("n_words"), prints.alias("prints")),
                  "fingerprints")
    suspects = (seen.select("_t1", "_t2", F.explode("prints").alias("h")).join(probes, "h", "left_semi")
                .select("_t1", "_t2").distinct())
    suspects = broadcast_if_small(stored(suspects, "suspects"), MAX_BROADCAST_ROWS)

    runs = F.concat(*[F.transform(_windows("w", n), lambda x: x) for n in sorted({*short, window})])
    found = (docs.select("text", *text_keys()).join(suspects, ["_t1", "_t2"], "left_semi")
             .select("_t1", "_t2", words("text").alias("w"))
             .select("_t1", "_t2", F.explode(runs).alias("r")).select("_t1", "_t2", "r.*")
             .join(broadcast_if_small(passages, MAX_BROADCAST_ROWS), ["len", "h1", "h2"]))
    hits = found.groupBy("_t1", "_t2").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("len")).alias("end")))).alias("spans"))
    # Spans in order of their start: each adds what lies beyond all earlier ones.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n")))
    return seen.drop("prints"), hits.select("_t1", "_t2", covered["n"].alias("n_hit"),
                                            F.size("items").cast("long").alias("n_items"), "items")


def _windows(tokens: str, n: int) -> Column:
    """(start, len, h1, h2) of every run of ``n`` words."""
    starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - (n - 1)))
    one = lambda i: F.struct(i.alias("start"), F.lit(n).alias("len"), F.xxhash64(F.slice(tokens, i, n)).alias("h1"),
                             F.xxhash64(F.lit("p"), F.slice(tokens, i, n)).alias("h2"))
    return F.coalesce(F.transform(starts, one), F.array().cast("array<struct<start:int,len:int,h1:bigint,h2:bigint>>"))


def contaminated(share: int = 20) -> Column:
    """Whether hit words make up at least 1/``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items and contaminated.

    Null, empty and wordless texts have no words and no hits.  Every input row
    gives one row, repeated ids included.
    """
    seen, hits = benchmark_hits(docs, benchmark)
    hits = broadcast_if_small(stored(hits, "benchmark-hits"), MAX_BROADCAST_ROWS)
    return (seen.join(hits, ["_t1", "_t2"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", contaminated()))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is contaminated; other rows stay as they are."""
    seen, hits = benchmark_hits(docs, benchmark)
    bad = (seen.select("_t1", "_t2", "n_words").join(hits, ["_t1", "_t2"]).where(contaminated())
           .select("_t1", "_t2").distinct())
    bad = broadcast_if_small(stored(bad, "contaminated-texts"), MAX_BROADCAST_ROWS)
    # In a struct, the columns of documents meet no others of the same name.
    return docs.select(F.struct("*").alias("row"), *text_keys()).join(bad, ["_t1", "_t2"], "left_anti").select("row.*")
