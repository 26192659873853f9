"""Mixing document sources to target weights by budgets over a tree of sources.

Weights set how a total number of tokens is shared among the children of every node, down
to the leaves. What a leaf cannot supply goes to its siblings first, and to other branches only
when they are used up too. Each leaf then repeats whole epochs of its documents and takes
the first tokens of one more, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.llm.stored import stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
#: Documents of a leaf are ordered by the high 12 bits of their rank, then within one range of it.
RANGE_SHIFT = 52
#: Stands for a null name.
NO_NAME = "\0"

Path = tuple[str, ...]


def tokens(text: str = "text") -> Column:
    """White-space separated words of a text, as the measure of its length."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share(total: float, wants: Mapping[str, float], holds: Mapping[str, float]) -> dict[str, float]:
    """Splits ``total`` by the weights ``wants``, giving none more than it ``holds``.

    What one cannot hold is split among the others by their weights.
    """
    given, open_, left = dict.fromkeys(wants, 0.0), {k for k in wants if wants[k] > 0}, total
    while open_:
        weight = sum(wants[k] for k in open_)
        full = {k for k in open_ if holds[k] * weight <= left * wants[k]}
        for k in full or open_:
            given[k] = float(holds[k]) if full else left * wants[k] / weight
        if not full:
            break
        left -= sum(given[k] for k in full)
        open_ -= full
    return given


def budgets(supply: Mapping[Path, int], total: float, weights: Mapping[Path, float], max_epochs: float) -> dict[Path, float]:
    """Tokens for each leaf of ``supply``, whose keys are paths from the root.

    ``weights`` holds weights among siblings by path; one is the default.
    """
    def below(at: Path, amount: float, leaves: list[Path]) -> dict[Path, float]:
        if leaves == [at]:
            return {at: amount}
        children: dict[str, list[Path]] = {}
        for leaf in leaves:
            children.setdefault(leaf[len(at)], []).append(leaf)
        parts = share(amount, {k: weights.get((*at, k), 1.0) for k in children},
                      {k: max_epochs * sum(supply[x] for x in v) for k, v in children.items()})
        return {leaf: n for k, v in sorted(children.items()) for leaf, n in below((*at, k), parts[k], v).items()}

    return below((), total, sorted(supply)) if supply else {}


def mixed(documents: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[Path, float] | None = None,
          used: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``documents`` with ``n_tokens`` and ``copies``, the times each is used in the mixture.

    ``levels`` name the columns that lead from the root to a leaf; a null there is a source of
    its own. The mixture has ``used`` times as many tokens as the documents, or fewer if they
    cannot supply them in ``max_epochs``. A leaf's last epoch ends before the document that would
    exceed its budget. Rows with the same ``doc_id`` are used equally often. Columns that are
    there already under the two names are replaced. The table of leaves, one row per source,
    is handled by the driver.
    """
    spark = documents.sparkSession
    leaf = F.array(*(F.coalesce(F.col(c).cast("string"), F.lit(NO_NAME)) for c in levels))
    kept = [c for c in documents.columns if c not in ("n_tokens", "copies")]
    sized = documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col("doc_id"), leaf.alias("leaf"),
                             tokens().alias("n_tokens"))
    rank = lambda epoch: F.xxhash64(F.lit(seed), epoch, F.coalesce("doc_id", F.lit(-1)))
    narrow = stored(sized.drop("row"), work_dir(spark, "mixing"), "sizes")
    supply = {tuple(r.leaf): r.held for r in narrow.groupBy("leaf").agg(F.sum("n_tokens").alias("held")).collect()}
    total = used * sum(supply.values())
    plan = [(list(k), int(b // supply[k]) if supply[k] else 1, int(b % supply[k]) if supply[k] else 0)
            for k, b in budgets(supply, total, weights or {}, max_epochs).items()]
    planned = F.broadcast(spark.createDataFrame(plan, "leaf array<string>, epochs int, rest long"))

    # The last document of each leaf's partial epoch: first its range of ranks, then itself.
    last = (narrow.join(planned, "leaf").where("rest > 0").withColumn("rank", rank(F.col("epochs")))
            .withColumn("range", F.shiftright("rank", RANGE_SHIFT)))
    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (last.groupBy("leaf", "range").agg(F.sum("n_tokens").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))).join(planned, "leaf")
              .where("before <= rest and before + held > rest").select("leaf", "range", "before"))
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("rank"))
    cuts = (last.join(F.broadcast(ranges), ["leaf", "range"]).withColumn("running", running)
            .groupBy("leaf").agg(F.min(F.when(F.col("running") > F.col("rest"), F.col("rank"))).alias("cut")))
    cuts = {tuple(r.leaf): r.cut for r in cuts.collect()}
    uses = spark.createDataFrame([(leaf, epochs, cuts.get(tuple(leaf)) if rest else -(1 << 63)) for leaf, epochs, rest in plan],
                                 "leaf array<string>, epochs int, cut long")
    copies = F.col("epochs") + F.coalesce(rank(F.col("epochs")) < F.col("cut"), F.lit(True)).cast("int")
    return sized.join(F.broadcast(uses), "leaf").select("row.*", "n_tokens", copies.alias("copies"))


def with_domain(documents: DataFrame) -> DataFrame:
    """``documents`` with a ``domain``: the name of its source without a trailing number."""
    return documents.withColumn("domain", F.regexp_replace("source", r"\d+$", ""))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored document is used when languages and sources weigh the same."""
    documents = with_domain(read_table(spark, folder, "documents"))
    return mixed(documents).select("doc_id", *LEVELS, "n_tokens", "copies")
