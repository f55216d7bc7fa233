"""URL filters whose rules are indexed by their rarest literal token.

A rule is a host and the start of a path, such as ``example.com/en/``; ``*`` in the path
stands for any characters. It fits its host and all subdomains. The tokens of a URL (its
runs of letters and digits) fetch the few rules that are filed under one of them, and only
those run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"
# Tokens of a rule that are whole tokens of any URL it fits.
WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _filed(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each rule with its pattern and the token, of its own, that fewest URLs have.

    A rule without a whole token is filed under the empty token, which every URL has.
    """
    own = rules.select("rule", "verdict", F.explode_outer(F.expr(f"regexp_extract_all(rule, r'{WHOLE_TOKEN}', 0)")).alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("urls"))
    rarest = (own.join(counts, "token", "left").groupBy("rule", "verdict")
              .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), F.coalesce("token", F.lit("")).alias("token"))).alias("best")))
    literal = F.replace("rule", F.lit("*"), F.lit(r"\E.*\Q"))
    return rarest.select("rule", "verdict", F.col("best.token").alias("token"),
                         F.concat(F.lit(r"(?s)^([^/]*\.)?\Q"), literal, F.lit(r"\E")).alias("pattern"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has the columns ``rule`` and ``verdict``. The longest rule that fits decides;
    of equally long ones the last in order of text, then of verdict. Where none fits,
    ``rule`` is null and ``verdict`` the default: so for null URLs and those without
    ``://``. Every row stays; columns of those four names are replaced. Equal URLs are
    judged once.
    """
    address = F.concat(url_host(F.col("url")), url_path(F.col("url")))
    urls = pages.select(F.col(url_col).alias("url")).filter("url is not null").distinct()
    tokens = urls.withColumn("address", address).select("url", "address", F.explode(F.array_union(
        F.array(F.lit("")), F.regexp_extract_all("address", F.lit(TOKEN), F.lit(0)))).alias("token"))
    fitting = (tokens.join(_filed(rules.filter("rule is not null"), tokens), "token")
               .filter(F.expr("address rlike pattern"))
               .groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("_best"))
               .withColumnRenamed("url", "_url"))
    replaced = ("host", "path", "rule", "verdict")
    kept = pages.select(*[c for c in pages.columns if c not in replaced], F.col(url_col).alias("_key"))
    return (kept.join(fitting, F.col("_key") == F.col("_url"), "left")
            .withColumns({"host": url_host(F.col("_key")), "path": url_path(F.col("_key")),
                          "rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_key", "_url", "_best"))
