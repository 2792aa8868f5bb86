"""URL verdicts from host and path rules, carried over to aliases.

Pages name other addresses of themselves: by a canonical link, or by a
redirect. Addresses joined by such links, directly or over others, are
aliases. If a rule blocks one of them, those that no rule judges are blocked
too. A rule that allows an address always prevails over a block that only its
aliases have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstats.llm.components import connected_components

#: (host, start of the path, allow or block)
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
_ALIAS_TAG = r"(?is)\brel\s*=\s*[\"']?[^\"'>]*\bcanonical\b|\bhttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?is)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_REFRESH = r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased;
    empty for a null address or one without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to a query or fragment; empty as the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start),
            F.struct(F.lit(len(rule_host + start)).alias("length"), F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for rule_host, start, verdict in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst): each page's address and those its canonical links and
    redirects name. Relative addresses are completed, and equal ones spelt alike."""
    tags = F.filter(F.regexp_extract_all(html_col, F.lit(_TAG), F.lit(0)), lambda tag: tag.rlike(_ALIAS_TAG))
    found = (
        pages.where(F.col(url_col).contains("://") & F.col(html_col).rlike(r"(?i)canonical|http-equiv"))
        .select(F.col(url_col).alias("url"), F.explode(tags).alias("tag"))
        .select(
            "url",
            F.when(F.col("tag").rlike(r"(?i)^<link"), F.concat(*(F.regexp_extract("tag", _HREF, i) for i in (1, 2, 3))))
            .otherwise(F.regexp_extract("tag", _REFRESH, 1)).alias("to"),
        )
        .where("to <> ''")
    )
    to, site = F.replace("to", F.lit("&amp;"), F.lit("&")), F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(url_path(F.col("url")), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/")))
    full = (
        F.when(to.contains("://"), to)
        .when(to.startswith("//"), F.concat(F.regexp_extract("url", r"(?s)^(.*?:)//", 1), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("?"), F.concat(site, url_path(F.col("url")), to))
        .when(to.startswith("#"), F.col("url"))
        .otherwise(F.concat(folder, to))
    )
    return found.select(_address(F.col("url")).alias("src"), _address(full).alias("dst"))


def _address(url: Column) -> Column:
    """One spelling for equal addresses: scheme and host in small letters, a path
    of "/" at least, steps like "../" carried out, and no fragment."""
    whole, path = F.regexp_extract(url, r"(?s)^([^#]*)", 1), url_path(url)
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?)://", 1), _UPPER, _LOWER)
    query = F.regexp_extract(whole, r"(?s)(\?.*)$", 1)
    step = lambda taken, name: (
        F.when(name == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(0)))).when(name == ".", taken).otherwise(F.array_append(taken, name))
    )
    names = F.split(F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    stepped = F.concat(F.lit("/"), F.array_join(F.aggregate(names, F.array().cast("array<string>"), step), "/"))
    plain = F.when(path == "", F.lit("/")).when(path.contains("/."), stepped).otherwise(path)
    return F.when(url.contains("://"), F.concat(scheme, F.lit("://"), url_host(url), plain, query)).otherwise(whole)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all hosts below it, where the path starts with
    the rule's; the longest fitting rule decides and is named in ``rule``. An
    address without a rule is blocked if a rule blocks one of its aliases, and
    allowed otherwise, as are null addresses. Input columns with the names of
    the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    links = alias_links(pages, url_col, html_col)
    groups = connected_components(links).select(F.col("node").alias("_alias"), "component")
    deciding = _deciding_rule(url_host(F.col("_alias")), url_path(F.col("_alias")), rules)
    blocked = groups.where(deciding["verdict"] == "block").select("component").distinct()
    tainted = groups.join(blocked, "component").select("_alias", F.lit(True).alias("_tainted"))

    kept = [c for c in pages.columns if c not in new]
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(*(f"`{c}`" for c in kept), _address(F.col(url_col)).alias("_alias"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_rule", _deciding_rule(F.col("host"), F.col("path"), rules)).join(tainted, "_alias", "left")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_tainted"), F.lit("block")), F.lit("allow"))
    return judged.select(*(f"`{c}`" for c in kept), "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))
