"""Allow or block URLs: fixed rules first, then gradient-boosted trees on lexical features.

The trees learn from labelled URLs. They see the URL's length, depth, share of
digits, character entropy, parameters and punctuation, and how common its host
suffix is; never the host name itself, so they carry over to unseen hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import Carried

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``allow`` or block a host with all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (name, allow); null if none does."""
    found = F.lit(None).cast("struct<name:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.split(url, "")
    share = F.transform(F.array_distinct(letters), lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "labels": F.regexp_count(host, F.lit(r"[^.]+")),
        "depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "last_length": F.length(F.substring_index(path, "/", -1)),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / length,
        "path_digits": F.regexp_count(path, F.lit("[0-9]")),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "marks": F.regexp_count(url, F.lit("[^A-Za-z0-9]")) / length,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "entropy": F.aggregate(share, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
    }


def with_features(urls: DataFrame, url: str) -> tuple[DataFrame, list[str]]:
    """``urls`` with host, path and lexical features; ``site_share`` is the share of URLs whose hosts end in the same three labels."""
    text = F.coalesce(F.col(url), F.lit(""))
    judged = urls.withColumn("host", host_of(text)).withColumn("path", path_of(text))
    judged = judged.withColumn("suffix", F.substring_index("host", ".", -3))
    suffixes = judged.groupBy("suffix").agg(F.count(F.lit(1)).alias("same"))
    total = F.lit(urls.count())
    features = _features(text, F.col("host"), F.col("path"))
    return judged.join(suffixes.withColumn("site_share", F.col("same") / total), "suffix").withColumns(features), [*features, "site_share"]


def train(labelled: DataFrame, features: Sequence[str], sample: int = 20_000, trees: int = 12, depth: int = 4) -> GBTClassificationModel | None:
    """Boosted trees for the 0/1 column ``blocked``, from at most ``sample`` rows drawn by hash; None without any row."""
    rows = labelled.orderBy(F.xxhash64(*features), *features).limit(sample)
    rows = VectorAssembler(inputCols=[*features], outputCol="features").transform(rows).select("features", F.col("blocked").cast("double").alias("label"))
    if rows.isEmpty():
        return None
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5).fit(rows)


def judge(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``risk``.

    A fitting rule decides; elsewhere the trees do (``risk``, their probability
    of a block, at least one half). They learn from ``labelled`` (``url``,
    ``blocked``), or else from the URLs that the rules decide. With nothing to
    learn from, the risk is 0. Null URLs and URLs without ``://`` have an empty
    host and path and are judged too; repeated rows get equal verdicts.
    """
    carried = Carried(urls)
    frame, features = with_features(carried.frame, carried[url])
    frame = frame.withColumn("decided", rule_for(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = frame.filter("decided is not null").withColumn("blocked", ~F.col("decided.allow"))
    else:
        known, _ = with_features(labelled.select(F.col(url).alias("labelled_url"), "blocked").filter("blocked is not null"), "labelled_url")
    model = train(known, features)
    if model:
        frame = model.transform(VectorAssembler(inputCols=features, outputCol="features").transform(frame))
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit(0.0)
    allowed = F.coalesce(F.col("decided.allow"), risk < 0.5)
    return carried.restore(
        frame, host=F.col("host"), path=F.col("path"), rule=F.col("decided.name"), verdict=F.when(allowed, "allow").otherwise("block"), risk=risk
    )
