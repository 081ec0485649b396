"""Allowing and blocking URLs: listed rules first, gradient-boosted trees on lexical features for the rest.

The trees learn from the URLs that the rules decide, so they carry the rules' taste over to hosts and paths that no
rule names.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.storage import stored

# (verdict, host, start of the path). A rule also covers the host's subdomains; the longest that fits decides.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# The trees are fitted on about this many of the URLs that a rule decides, chosen by a hash of the URL.
SAMPLED_URLS = 20_000
SAMPLE_PARTITIONS = 4
TREES, DEPTH = 20, 4

FEATURES = ("url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "entropy", "hyphens",
            "parameters", "suffix_urls", "suffix_blocked")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parsed(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({"host": _lower(F.regexp_extract(url, parts, 1)), "path": F.regexp_extract(url, parts, 2)})


def ruled(urls: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``urls`` with the longest fitting ``rule`` (host and path, else null) and its ``ruling``."""
    rule = ruling = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        ruling = F.when(fits, verdict).otherwise(ruling)
    return urls.withColumns({"rule": rule, "ruling": ruling})


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.split(text, "")
    shares = F.transform(F.array_distinct(characters), lambda c: F.size(
        F.filter(characters, lambda x: x == c)) / F.size(characters))
    return -F.aggregate(shares, F.lit(0.0), lambda total, p: total + p * F.log2(p))


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def featured(urls: DataFrame, known: DataFrame) -> DataFrame:
    """``urls`` (with host and path) and their lexical features; ``known`` gives the statistics of suffixes.

    Statistics cover every row of ``known``: how many URLs a suffix has, and which share of those with a ruling is
    blocked, drawn towards one half where rulings are few.
    """
    blocked = (F.sum(F.when(F.col("ruling") == "block", 1).otherwise(0)) + 1) / (F.count("ruling") + 2)
    suffixes = known.groupBy(_suffix().alias("suffix")).agg(
        F.log1p(F.count("*")).alias("suffix_urls"), blocked.alias("suffix_blocked"))
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    urls = urls.withColumns({
        "suffix": _suffix(), "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_labels": F.size(F.split("host", r"\.")), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(F.concat("host", "path")), "hyphens": F.regexp_count("host", F.lit("-")),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&")))})
    urls = urls.join(suffixes, "suffix", "left")
    return urls.na.fill({"suffix_urls": 0.0, "suffix_blocked": 0.5}).drop("suffix")


def fitted(known: DataFrame) -> PipelineModel | None:
    """Trees fitted on a bounded sample of ``known`` rows that have a ruling; None unless both rulings occur."""
    counts = {r.ruling: r["count"] for r in known.where("ruling is not null").groupBy("ruling").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, SAMPLED_URLS / sum(counts.values()))
    chosen = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)
    sample = featured(known.where("ruling is not null").where(chosen), known)
    sample = sample.select(*FEATURES, (F.col("ruling") == "block").cast("double").alias("blocked"))
    # A few small partitions: every level of every tree is a pass over them.
    sample = stored(sample.repartition(SAMPLE_PARTITIONS), "sampled_urls")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="lexical")
    trees = GBTClassifier(featuresCol="lexical", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=7)
    return PipelineModel([assembler, trees.fit(assembler.transform(sample))])


def judged(pages: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_score`` of every page's url.

    The verdict is the longest fitting rule's, else that of the trees; ``blocked_score`` is what the trees say, null if
    the rules give no examples of both verdicts, in which case URLs without a rule are allowed. A null url has an empty
    host and path and is judged by the trees. Repeated rows are judged alike; other columns are ignored.
    """
    known = ruled(parsed(pages.select("page_id", "url")))
    model = fitted(known)
    if model is None:
        scored = known.withColumn("blocked_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(featured(known, known)).withColumn(
            "blocked_score", vector_to_array("probability")[1])
    verdict = F.coalesce("ruling", F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet"))
