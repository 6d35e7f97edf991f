"""URL filter: exact allow and block rules, then logistic regression on character n-grams.

A rule names a host suffix and a path prefix (``example.org/es/``); it holds for
the host and all its subdomains.  The longest rule that fits decides.  URLs that
no rule covers are judged by a logistic regression on hashed character n-grams
of host and path, trained from a small labelled URL table.  Everything runs as
DataFrame expressions and Spark ML stages inside the JVM.

Defined cases: a NULL URL or one without ``://`` has an empty host and path and
is allowed (there is nothing to block); extra columns are ignored; repeated
rows are judged each.  A labelled table must hold both classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import ascii_lower, table

#: Rules of the standard filter: text of the rule and its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Words found in the host names of unwanted and of ordinary sites; the labelled starter table is built from them.
UNWANTED_WORDS = ["casino", "poker", "jackpot", "slots", "bets", "betting", "free-bets", "win-money", "pills",
                  "cheap-pills", "pharmacy-deal", "viagra", "diet-miracle", "spam", "link-farm", "content-farm",
                  "ads", "ad-server", "click-track", "tracker", "popup-ads", "free-prizes", "fast-loans",
                  "payday-cash", "xxx-cams", "adult-chat", "crypto-double", "replica-watches", "warez", "cracked-keys"]
ORDINARY_WORDS = ["news", "weather", "library", "museum", "garden", "recipes", "science", "history", "travel",
                  "university", "school", "music", "theatre", "sport", "health", "city", "forum", "journal",
                  "archive", "research", "letters", "nature", "theory", "handbook", "lessons", "photo", "river",
                  "another", "mountain", "education"]


def starter_urls(spark: SparkSession) -> DataFrame:
    """The labelled table (url, blocked) that trains the standard filter, one site name in three common shapes."""
    rows = [(f"https://{prefix}{word}.example{end}/{path}", blocked)
            for words, blocked in ((UNWANTED_WORDS, 1.0), (ORDINARY_WORDS, 0.0)) for word in words
            for prefix, end, path in (("www.", ".com", "en/12"), ("", ".net", "de/345.html"), ("blog.", ".org", "fr/6/"))]
    return spark.createDataFrame(rows, "url string, blocked double")


def url_host(url: Column) -> Column:
    """Host after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _ngrams(text: Column, shortest: int, longest: int) -> Column:
    """All character n-grams of ``text``, for each length from ``shortest`` to ``longest``."""
    def of(n: int) -> Column:
        last = F.greatest(F.length(text) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: text.substr(i, F.lit(n)))
    return F.concat(*[of(n) for n in range(shortest, longest + 1)])


def with_ngrams(urls: DataFrame, shortest: int = 3, longest: int = 5) -> DataFrame:
    """Add ``grams``: n-grams of host and of path, marked by the part they come from."""
    host = F.concat(F.lit("^"), url_host(F.col("url")), F.lit("$"))
    path = url_path(F.col("url"))
    return urls.withColumn("grams", F.concat(_ngrams(host, shortest, longest),
                                             F.transform(_ngrams(path, shortest, longest), lambda g: F.concat(F.lit("/"), g))))


def train(labelled: DataFrame, features: int = 1 << 16, regularisation: float = 0.01) -> PipelineModel:
    """Fit the classifier on a small table (url, blocked 0/1)."""
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
              LogisticRegression(labelCol="blocked", regParam=regularisation, maxIter=50)]
    return Pipeline(stages=stages).fit(with_ngrams(labelled.select("url", "blocked").where("url is not null")).coalesce(1))


def judge(urls: DataFrame, model: PipelineModel, rules: dict[str, str], key: str = "page_id", block_from: float = 0.7) -> DataFrame:
    """Return ``key``, host, path, rule, verdict and the model's score for every row of ``urls``.

    Where no rule fits, a URL is blocked from a score of ``block_from``: most of the web is wanted, while the
    labelled table holds as many unwanted sites as others.
    """
    parts = with_ngrams(urls.select(F.col(key), F.col("url")))
    scored = model.transform(parts).withColumn("score", vector_to_array("probability")[1])
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    named = scored.select(key, host.alias("host"), path.alias("path"), "score").withColumn(
        "rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_model = F.when((F.col("host") != "") & (F.col("score") >= block_from), F.lit("block")).otherwise(F.lit("allow"))
    return named.select(key, "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    return judge(table(spark, tables_dir, "pages"), train(starter_urls(spark)), RULES)
