"""Mixing sources to target weights along a tree of domain, language and source.

The token budget is divided from the root down.  Every node passes its share on
to its children in proportion to their weights; a child that can't use its part,
even when its texts are repeated for the allowed number of epochs, leaves the
rest to its siblings.  Only what all of them can't take moves up to the parent's
siblings.  A source takes whole epochs of its documents and then a prefix of the
next one, in an order that a seed fixes anew for each epoch.

A prefix is a bound on a hash of the document's id, found from the token sums of
4,096 hash ranges and then from the documents of one range alone, so that no
task ever sorts a whole source.  Documents with equal ids are taken together.

Null languages and sources are nodes of their own.  Nulls and empty texts have
no tokens and follow the bound like any other document.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm import texts
from roadpulse.llm.components import saved

TREE = ["domain", "lang", "source"]


@dataclass(frozen=True)
class Mix:
    """Targets of a training mix.

    ``domains`` names each source's domain, all others belong to "web".
    ``weights`` maps a path from the root, such as ("web", "de"), to its weight
    among its siblings; paths that aren't named weigh 1.  ``share`` is the mix's
    size as a share of the tokens at hand; at 1 documents are left out only where
    the weights demand it.
    """

    domains: dict[str, str] = field(default_factory=dict)
    weights: dict[tuple, float] = field(default_factory=dict)
    share: float = 1.0
    epochs: int = 4
    seed: int = 17


#: The mix that the corpus jobs use: reference works and books count more than their size.
CORPUS_MIX = Mix(
    domains={"src1": "books", "src2": "books", "src3": "books", "src4": "reference", "src5": "reference"},
    weights={("web",): 0.7, ("books",): 0.18, ("reference",): 0.12,
             **{(domain, "en"): 4.0 for domain in ("web", "books", "reference")}})


def fill(amount: float, weights: dict, capacity: dict) -> dict:
    """Divide by weight without exceeding any capacity; what one can't take goes to the others."""
    given, open_ = dict.fromkeys(weights, 0.0), {k for k in weights if weights[k] > 0}
    while open_ and amount > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if amount * weights[k] / total >= capacity[k]}
        if not full:
            return given | {k: amount * weights[k] / total for k in open_}
        for k in full:
            given[k] = capacity[k]
        amount -= sum(capacity[k] for k in full)
        open_ -= full
    return given


def budgets(tokens: dict[tuple, int], mix: Mix) -> dict[tuple, float]:
    """Token budget of every leaf, from the tokens that each leaf holds."""
    capacity, children = defaultdict(float), defaultdict(set)
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            # Nothing flows to or through a node of weight 0.
            if all(mix.weights.get(leaf[:d], 1.0) > 0 for d in range(depth + 1, len(leaf) + 1)):
                capacity[leaf[:depth]] += n * mix.epochs
            if depth:
                children[leaf[:depth - 1]].add(leaf[:depth])
    budget = {(): min(sum(tokens.values()) * mix.share, capacity[()])}
    for depth in range(len(TREE)):
        for node in [n for n in budget if len(n) == depth]:
            below = {c: mix.weights.get(c, 1.0) for c in sorted(children[node], key=str)}
            budget.update(fill(budget[node], below, capacity))
    return {leaf: budget.get(leaf, 0.0) for leaf in tokens}


def order(seed: int, epoch: Column) -> Column:
    """Place of a document in an epoch, from 0 to 2^60."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch), 4)


def leaf_columns(mix: Mix) -> list[Column]:
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    domain = F.lit("web")
    for name, of in mix.domains.items():
        domain = F.when(source == name, F.lit(of)).otherwise(domain)
    return [domain.alias("domain"), F.coalesce("lang", F.lit("")).alias("lang"), source.alias("source")]


def plan(docs: DataFrame, mix: Mix) -> DataFrame:
    """domain, lang, source, epochs (taken whole) and bound: the next epoch's documents below it are taken too."""
    spark = docs.sparkSession
    measured = saved(docs.select("doc_id", *leaf_columns(mix), token_count().alias("tokens")), "mix-tokens")
    # One row per source and language comes to the driver, none per document.
    held = {tuple(r[:3]): int(r[3]) for r in measured.groupBy(*TREE).agg(F.sum("tokens")).collect()}
    # Rounding errors of the division must not cost a source its last document.
    parts = {leaf: divmod(b * (1 + 1e-12), held[leaf]) if held[leaf] else (0, 0) for leaf, b in budgets(held, mix).items()}
    rows = [(*leaf, int(epochs), float(rest)) for leaf, (epochs, rest) in parts.items()]
    targets = spark.createDataFrame(rows, "domain string, lang string, source string, epochs int, rest double")
    placed = (measured.join(targets, TREE).withColumn("at", order(mix.seed, F.col("epochs")))
              .withColumn("range", F.shiftright("at", 48)))
    ranges = placed.groupBy(*TREE, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    up_to = F.sum("tokens").over(Window.partitionBy(*TREE).orderBy("range"))
    last = (ranges.withColumn("before", up_to - F.col("tokens")).where("before <= rest")
            .groupBy(*TREE).agg(F.max_by("before", "range").alias("before"), F.max("range").alias("range")))
    within = F.sum("tokens").over(Window.partitionBy(*TREE).orderBy("at"))  # equal places count together
    bound = (placed.join(last, [*TREE, "range"]).withColumn("used", F.col("before") + within)
             .groupBy(*TREE).agg(F.coalesce(F.max(F.when(F.col("used") <= F.col("rest"), F.col("at") + 1)),
                                            F.shiftleft(F.max("range"), 48)).alias("bound")))
    return saved(targets.join(bound, TREE).select(*TREE, "epochs", "bound"), "mix-plan")


def token_count() -> Column:
    """Words of the whole text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def copies(docs: DataFrame, mix: Mix) -> DataFrame:
    """struct column ``_mix`` (domain, copies) beside every document: how often the mix takes it."""
    names = [f"_{name}" for name in TREE]
    leaves = plan(docs, mix).toDF(*names, "_epochs", "_bound")
    own = [c.alias(n) for c, n in zip(leaf_columns(mix), names)]
    taken = F.col("_epochs") + (order(mix.seed, F.col("_epochs")) < F.col("_bound")).cast("int")
    return (docs.select("*", *own).join(leaves, names)
            .withColumn("_mix", F.struct(F.col("_domain").alias("domain"), taken.alias("copies")))
            .drop(*names, "_epochs", "_bound"))


def mixed(docs: DataFrame, mix: Mix = CORPUS_MIX) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    again = F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies"))).alias("_again")
    return copies(docs, mix).select("*", again).drop("_again", "_mix")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often the corpus mix takes each document: doc_id, domain, lang, source, tokens, copies."""
    docs = texts.table(spark, root, "documents")
    return copies(docs, CORPUS_MIX).select("doc_id", "_mix.domain", "lang", "source", token_count().alias("tokens"),
                                           "_mix.copies")
