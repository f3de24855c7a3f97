"""Allow or block urls: fixed rules, and token combinations mined from what they judge."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.session import stage_table

# (verdict, host, path); a rule fits its host and all subdomains below its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
OTHERWISE = "allow"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; empty for null or a url without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _fixed_rule(host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(RULES, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of a url: host labels, their last two together, and path segments."""
    labels = F.split(host, r"\.")
    domain = F.when(F.size(labels) > 1, F.concat(F.lit("domain:"), F.array_join(F.slice(labels, -2, 2), ".")))
    named = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)), F.array_compact(F.array(domain)),
                     F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.filter(named, lambda x: ~x.endswith(":")))


def merged_tokens(judged: DataFrame) -> Callable[[Column], Column]:
    """How to write token arrays with one token for all that always occur together.

    Without this, n tokens that many urls share give a rule for each of their 2^n
    combinations. Only tokens of at least ``MIN_SUPPORT`` can be in a rule, so only
    those are kept; as a url has few tokens, their number is bounded. Equal sums of the hashes
    of their urls tell which ones occur together.
    """
    seen = (judged.select(F.xxhash64("tokens").alias("url"), F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("urls"), F.sum(F.col("url").bitwiseAND(0xFFFFFFFF)).alias("low"),
                 F.sum(F.shiftrightunsigned("url", 32)).alias("high"))
            .where(F.col("urls") >= MIN_SUPPORT * judged.count()))
    together = Window.partitionBy("urls", "low", "high")
    named = seen.select("token", F.min("token").over(together).alias("name")).collect()
    names = F.map_from_arrays(*[F.lit([row[c] for row in named]).cast("array<string>") for c in ("token", "name")])
    return lambda tokens: F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(names, t))))


def mine_url_rules(judged: DataFrame) -> DataFrame:
    """Association rules from token combinations to a verdict.

    ``judged`` has ``tokens`` and ``verdict``. Returns ``tokens, verdict,
    confidence, support, anchor`` for all combinations that pass the support and
    confidence limits; ``anchor`` is the token that is rarest in the
    mined table, by which the rule is found. An empty table gives no rules.
    """
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = judged.select(F.concat("tokens", F.array(verdict)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
             .select(F.col("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"),
                     "confidence", "support"))
    common = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    anchors = (rules.select("tokens", "verdict", F.explode("tokens").alias("token")).join(common, "token")
               .groupBy("tokens", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor")))
    return rules.join(anchors, ["tokens", "verdict"])


def filter_urls(pages: DataFrame) -> DataFrame:
    """Judge every url: returns ``page_id, host, path, rule, verdict`` per row.

    A fixed rule decides if one fits. Other urls get the verdict of the most
    confident mined rule whose tokens they all hold, and ``allow`` if there is none.
    The mined rules are indexed by their rarest token, so a url meets only rules that
    it may satisfy. Urls with equal tokens are judged once, so repeated rows and very
    common hosts cost nothing extra. Null urls have no tokens and are allowed.
    """
    url = F.col("url")
    parsed = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("fixed", _fixed_rule(F.col("host"), F.col("path")))
              .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    parsed = stage_table(parsed, "urls")
    parsed = parsed.withColumn("tokens", merged_tokens(parsed.where("fixed IS NOT NULL"))(F.col("tokens")))
    mined = stage_table(mine_url_rules(parsed.where("fixed IS NOT NULL").select("tokens", "fixed.verdict")), "url-rules")
    open_sets = parsed.where("fixed IS NULL").select("tokens").distinct()
    best = (open_sets.withColumn("anchor", F.explode("tokens"))
            .join(mined.withColumnRenamed("tokens", "needed"), "anchor")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
            .select("tokens", F.col("best.verdict").alias("mined")))
    return (parsed.join(best, "tokens", "left")
            .select("page_id", "host", "path", F.col("fixed.rule").alias("rule"),
                    F.coalesce("fixed.verdict", "mined", F.lit(OTHERWISE)).alias("verdict")))
