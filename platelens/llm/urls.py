"""Judge URLs by host and path rules, looked up by short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.joins import materialize
from platelens.llm.tables import broadcast_within

ALLOW, BLOCK = "allow", "block"
# Hex digits of a digest that the join compares; the rest is confirmed afterwards.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _split_at(text: Column, mark: str, count: Column) -> Column:
    """What stands before the ``count``-th mark, or behind it, counted from the end, if negative."""
    return F.call_function("substring_index", text, F.lit(mark), count)


def _folder(path: Column, slashes: Column) -> Column:
    """The path's beginning up to and with its ``slashes``-th slash."""
    return F.when(slashes == 0, "").otherwise(F.concat(_split_at(path, "/", slashes), F.lit("/")))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every distinct ``page_id, url`` of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest fitting
    rule wins; among equally long ones that with the longer host, then a
    block. Without a rule the verdict is ``default``. Each URL is expanded into
    its host suffixes and leading folders, no deeper than any rule. These meet
    the rules on a short prefix of their digests; the full digest and the rest
    of the rule's path are compared afterwards. Null URLs and those without
    ``://`` have an empty host and path, which no rule fits; rules with a null
    or empty host or another verdict are left out. No rules give the default.
    """
    folder = _folder(F.col("path"), _slashes(F.col("path")))
    known = rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict").distinct()
    known = materialize(known.select(
        _digest(F.concat("host", folder)).alias("rule_digest"), F.col("path").alias("rule_path"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 (F.col("verdict") == BLOCK).alias("blocks"), F.concat("host", "path").alias("rule")).alias("found"),
        F.size(F.split("host", r"\.")).alias("labels"), _slashes(F.col("path")).alias("folders")))
    labels, folders = known.agg(F.max("labels"), F.max("folders")).first()
    hosts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(labels or 1)),
                                         lambda k: _split_at(F.col("host"), ".", -k)))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.lit(folders or 0), _slashes(F.col("path")))),
                         lambda k: _folder(F.col("path"), k))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: _digest(F.concat(h, p)))))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    expanded = urls.select("page_id", "host", "path", F.explode(expressions).alias("digest"))
    fits = ((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
            & (F.col("host") != ""))
    prefix = lambda digest: F.conv(F.substring(digest, 1, PREFIX_DIGITS), 16, 10).cast("long")
    met = (expanded.withColumn("prefix", prefix("digest"))
           .join(broadcast_within(known.withColumn("prefix", prefix("rule_digest")), F.octet_length("rule_path") * 3 + 200),
                 "prefix", "left"))
    best = met.groupBy("page_id", "host", "path").agg(F.max(F.when(fits, F.col("found"))).alias("found"))
    return best.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.when(F.col("found.blocks"), BLOCK).when(~F.col("found.blocks"), ALLOW).otherwise(default)
                       .alias("verdict"))
