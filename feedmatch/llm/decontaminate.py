"""Finding passages of a benchmark in documents, with Spark's built-in functions only.

A passage is compared with every window of as many words in a document, or with the whole of a shorter
document. Windows that hold too few of the benchmark's shingles to be similar to any passage are
dropped first. The others get a SimHash fingerprint of their shingles. Two fingerprints within the radius agree
in one of their blocks but for one bit, so looking up each block finds all of them. Shingles weighted
by their number of occurrences then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.stored import sent_if_small, stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

SIMILARITY_PERCENT = 75
SHINGLE_WORDS = 5
#: A fingerprint has so many words of 64 bits. Its blocks of eight bits outnumber half the radius.
WORDS, RADIUS = 4, 63
MOST_SHINGLES = 15_000
#: Stands for a null id.
NO_ID = -(1 << 63)


def word_hashes(text: str = "text") -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _shingles(size: int, words: str = "words") -> Column:
    """Hashes of all runs of ``size`` words."""
    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), run))


def _counts(rows: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """``keys``, ``shingle`` and its ``times`` in the array ``words`` compared with a passage of ``size`` words."""
    shingles = F.coalesce(*(F.when(F.least("size", F.lit(SHINGLE_WORDS)) == k, _shingles(k)) for k in sizes))
    return rows.select(*keys, F.explode(shingles).alias("shingle")).groupBy(*keys, "shingle").agg(F.count("*").alias("times"))


def _fingerprints(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the SimHash fingerprint of the shingles that ``counts`` lists, as numbers of 64 bits.

    A bit is set if it is set in the hashes of more than half of all shingles. Four bits are counted in
    one number, 15 bits for each, so a fixed share of the shingles stands for those of very long passages.
    """
    lanes = 0x0001000100010001
    summed = counts.where(F.expr(f"pmod(shingle, 1 + size div {MOST_SHINGLES}) = 0")).withColumns({f"_h{w}": F.xxhash64("shingle", F.lit(w)) for w in range(WORDS)}).groupBy(*keys).agg(
        F.sum("times").alias("_all"),
        *[F.expr(f"sum((shiftrightunsigned(_h{w}, {g}) & {lanes}L) * times)").alias(f"_s{w}_{g}") for w in range(WORDS) for g in range(16)])
    # Adding this sets the highest bit of a count that is more than half.
    more = f"(16383 - _all div 2) * {lanes}L"
    bit = "shiftleft(shiftrightunsigned(try_add(_s{w}_{g}, {more}) & {high}L, 14), {g})"
    return summed.select(*keys, *[F.expr(" | ".join(bit.format(w=w, g=g, more=more, high=lanes << 14) for g in range(16))).alias(f"bits_{w}")
                                  for w in range(WORDS)])


def _blocks() -> Column:
    """The blocks of a fingerprint: their places and values."""
    return F.array(*[F.struct(F.lit(8 * w + b).alias("place"), F.expr(f"cast(shiftrightunsigned(bits_{w}, {8 * b}) & 255 as int)").alias("value"))
                     for w in range(WORDS) for b in range(8)])


def _candidates(windows: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of windows and the ``item_id`` of passages whose fingerprints differ in at most :data:`RADIUS` bits."""
    one_off = F.explode(F.expr(f"transform(array(0, 1, 2, 4, 8, 16, 32, 64, 128), x -> x ^ value)"))
    known = items.select("item_id", "size", *[F.col(f"bits_{w}").alias(f"of_{w}") for w in range(WORDS)], F.inline(_blocks())).withColumn("value", one_off)
    looked_up = windows.select(*keys, *[f"bits_{w}" for w in range(WORDS)], F.inline(_blocks()))
    apart = sum(F.bit_count(F.col(f"bits_{w}").bitwiseXOR(F.col(f"of_{w}"))) for w in range(WORDS))
    return looked_up.join(known, ["size", "place", "value"]).where(apart <= RADIUS).select(*keys, "item_id").distinct()


def _windows(documents: DataFrame, items: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id, text_id, start, size``: windows that hold enough shingles of ``k`` words from passages of ``size`` words."""
    known = sent_if_small(items.select("size", F.explode(_shingles(k)).alias("shingle")).distinct())
    hits = (documents.select("doc_id", "text_id", F.size("words").alias("n"), F.posexplode(_shingles(k)).alias("at", "shingle"))
            .join(known, "shingle").groupBy("doc_id", "text_id", "n", "size").agg(F.array_sort(F.collect_set("at")).alias("hits")))
    # Similar windows share so many of the shingles that both have together.
    length = F.least("size", "n")
    need = F.ceil(percent * (F.col("size") + length - 2 * (k - 1)) / (100 + percent)).cast("int")
    sized = (hits.withColumns({"length": length, "need": need}).where(F.col("need") <= F.size("hits"))
             .withColumn("first", F.explode(F.sequence(F.lit(0), F.size("hits") - F.col("need")))))
    last = F.get("hits", F.col("first") + F.col("need") - 1)
    low = F.greatest(F.lit(0), last - (F.col("length") - k))
    high = F.least(F.get("hits", "first"), F.col("n") - F.col("length"))
    return (sized.select("doc_id", "text_id", "size", low.alias("low"), high.alias("high")).where("low <= high")
            .select("doc_id", "text_id", F.explode(F.sequence("low", "high")).alias("start"), "size").distinct())


def leaked_passages(documents: DataFrame, benchmark: DataFrame, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) found in ``documents`` (``doc_id, text``).

    Returns ``doc_id, item_id, start, size, similarity``: the most similar window of ``size``
    words from word ``start`` on, for each document and passage whose shingles have a weighted
    Jaccard similarity of at least ``similarity_percent``. Passages of under five words must
    occur as they are. Texts that share an id are searched apart. Null and empty texts match
    nothing. Repeated rows count once; columns other than those named are ignored.
    """
    folder = work_dir(documents.sparkSession, "leaked-passages")
    items = stored(benchmark.select("item_id", word_hashes().alias("words")).distinct()
                   .withColumn("size", F.size("words")).where("size > 0"), folder, "items")
    sizes = [r.k for r in items.select(F.least("size", F.lit(SHINGLE_WORDS)).alias("k")).distinct().orderBy("k").collect()]
    if not sizes:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, size int, similarity double")
    documents = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), word_hashes().alias("words")).withColumn("text_id", F.xxhash64("words"))

    windows = None
    for k in sizes:
        own = _windows(documents, items.where(F.least("size", F.lit(SHINGLE_WORDS)) == k), k, similarity_percent)
        windows = own if windows is None else windows.unionByName(own)
    keys = ["doc_id", "text_id", "start", "size"]
    windows = stored(windows, folder, "windows")
    cut = (documents.join(sent_if_small(windows), ["doc_id", "text_id"])
           .select(*keys, F.slice("words", F.col("start") + 1, F.col("size")).alias("words")).distinct())
    ours = stored(_counts(cut.withColumn("length", F.size("words")), [*keys, "length"], sizes), folder, "ours")
    theirs = stored(_counts(items, ["item_id", "size"], sizes).withColumnRenamed("times", "theirs"), folder, "theirs")
    found = stored(_candidates(_fingerprints(ours, keys), _fingerprints(theirs.withColumnRenamed("theirs", "times"), ["item_id", "size"]), keys),
                   folder, "candidates")

    both = (ours.join(found, keys).join(theirs, ["item_id", "size", "shingle"])
            .groupBy(*keys, "length", "item_id").agg(F.sum(F.least("times", "theirs")).alias("common")))
    # A window is shorter than the passage where the document is.
    total = F.col("size") + F.col("length") - 2 * (F.least("size", F.lit(SHINGLE_WORDS)) - 1)
    best = F.max_by(F.struct("start", "size", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return (both.withColumn("similarity", F.col("common") / (total - F.col("common")))
            .where(100 * F.col("common") >= similarity_percent * (total - F.col("common")))
            .groupBy("doc_id", "item_id").agg(best)
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
