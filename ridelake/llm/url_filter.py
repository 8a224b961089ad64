"""URL filtering against host and path rules by hashed expressions.

Each distinct host and path is expanded into its host suffixes combined with the directory prefixes
of its path, as deep as some rule reaches. The expressions meet the rules on the first four bytes of their SHA-256
digests, an equi-join on small numbers; the full digests then confirm a match. Of the rules
that fit, the longest decides. Only URLs without a fitting rule get the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import table

#: host, path, verdict
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``rule_host, rule_path, rule_verdict`` from a list of tuples."""
    rows = [
        F.struct(F.lit(host).alias("rule_host"), F.lit(path).alias("rule_path"), F.lit(verdict).alias("rule_verdict"))
        for host, path, verdict in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _host_depth(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _path_depth(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def _expressions(depths: list[tuple[int, int]]) -> Column:
    """``suffix prefix`` texts of a row's ``host`` and ``path``, for each wanted number of host labels and of slashes."""
    wanted = []
    for labels, slashes in depths:
        suffix = F.substring_index("host", ".", -labels)
        prefix = F.concat(F.substring_index("path", "/", slashes), F.lit("/")) if slashes else F.lit("")
        reached = (F.col("host_depth") >= labels) & (F.col("path_depth") >= slashes)
        wanted.append(F.when(reached, _expression(suffix, prefix)))
    return F.array_compact(F.array(*wanted).cast("array<string>"))


def _expression(host: Column, path: Column) -> Column:
    return F.concat_ws(" ", host, path)


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host, path, rule, verdict`` to rows with a column ``url``, replacing columns of these names.

    ``rules`` has ``rule_host, rule_path, rule_verdict``. A rule fits a host and its
    subdomains where the path starts with the rule's path. The longest rule text wins, then
    the longer host, then ``block``. ``rule`` is host and path joined, NULL where none fits.
    NULL URLs and URLs without ``://`` have an empty host and path and fit no rule.
    """
    urls = urls.drop("host", "path", "rule", "verdict")
    given = urls.withColumns({"host": F.coalesce(url_host(F.col("url")), F.lit("")), "path": F.coalesce(url_path(F.col("url")), F.lit(""))})
    # A rule path that ends inside a segment is looked up by its last whole directory.
    rule_prefix = F.regexp_extract("rule_path", r"(?s)^.*/", 0)
    keyed = rules.withColumn("rule_digest", F.sha2(_expression(F.col("rule_host"), rule_prefix), 256))
    keyed = keyed.withColumn("short", F.substring("rule_digest", 1, 8))
    # One row per pair of depths: a few, however many rules there are.
    depths = rules.select(_host_depth(F.col("rule_host")), _path_depth(rule_prefix)).distinct().collect()
    looked_up = (
        given.select("host", "path").distinct()
        .withColumns({"host_depth": _host_depth(F.col("host")), "path_depth": _path_depth(F.col("path"))})
        .withColumn("expression", F.explode(_expressions([tuple(d) for d in depths])))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    text = F.concat("rule_host", "rule_path")
    fitting = (
        looked_up.join(keyed, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy(F.struct("host", "path").alias("place"))
        .agg(
            F.max(
                F.struct(
                    F.length(text).alias("length"),
                    F.length("rule_host").alias("host_length"),
                    (F.col("rule_verdict") == "block").alias("blocks"),
                    text.alias("rule"),
                    F.col("rule_verdict").alias("verdict"),
                )
            ).alias("best")
        )
        .select(F.col("place.host").alias("host"), F.col("place.path").alias("path"), "best.rule", "best.verdict")
    )
    return given.join(fitting, ["host", "path"], "left").select(
        *(given[c] for c in given.columns), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standing rules on the URL of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")
