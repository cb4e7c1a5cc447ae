"""URL filtering that follows a page's other addresses.

Rules block or allow a host with all its subdomains, below a path. The longest
rule that fits a URL decides. Where none does, the page's other addresses are
asked: redirects and canonical links connect addresses of one page, and a
blocked address blocks everything connected to it, unless one of the connected
addresses is explicitly allowed. So a blocked page can't come back through a
mirror, and an allowed one isn't lost to a blocked alias.

Addresses are compared without what conventionally redirects: scheme, fragment,
a closing slash, and parameters that only track visits. Links are read as a
browser reads them: character references are decoded, and relative targets are
resolved against the page's URL or the base it declares.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and is allowed; null html has no links; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deliverlake.llm.components import connected_components
from deliverlake.llm.frames import materialize, table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?(?<![-\w])href""" + _VALUE
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?(?<![-\w])content""" + _VALUE
_BASE = r"(?is)<base\b[^>]*?(?<![-\w])href" + _VALUE
#: What a refresh holds before its target: seconds, ``url=``, or both.
_DELAY = re.compile(r"\s*(?:[\d.]+\s*[;,\s]\s*(?:url\s*=)?|[\d.;,\s]*url\s*=)\s*", re.I)
_REFERENCE = re.compile(r"&(?:#\d+|#x[\da-f]+|[a-z][a-z\d]*);", re.I)
_ABSOLUTE = re.compile(r"[a-z][a-z\d+.-]*://", re.I)


def url_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """What is left of a URL without the parts that conventionally redirect; null without a host."""
    query = F.regexp_replace(F.regexp_extract(url, _URL, 3), r"(?i)(?:^|&)(?:utm_\w+|gclid|fbclid|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    place = F.concat(url_host(url), F.regexp_replace(url_path(url), "/$", ""))
    return F.when(url_host(url) != "", F.concat(place, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _attribute(value: str | None) -> str:
    """An attribute's value as it stands in html, without its quotes and with references decoded."""
    value = value or ""
    if value[:1] in ("'", '"'):
        value = value[1:-1]
    return _REFERENCE.sub(lambda m: html.unescape(m[0]), value).strip()


def refresh_target(content: str) -> str:
    """The address in a refresh; empty if it only reloads the page."""
    delay = _DELAY.match(content)
    target = content[delay.end() :] if delay else ""
    return target[1:].split(target[0])[0].strip() if target[:1] in ("'", '"') else target


def resolve(url: str | None, base: str | None, target: str) -> str | None:
    """``target`` as an absolute URL; null if it has no host or can't be read."""
    try:
        found = urljoin(urljoin(url or "", base or ""), target)
    except ValueError:  # such as a bracket left open in the host
        return None
    return found if _ABSOLUTE.match(found) else None


@F.arrow_udf(StringType())
def _target(url: pa.Array, base: pa.Array, canonical: pa.Array, refresh: pa.Array) -> pa.Array:
    out = []
    for page, start, link, content in zip(*(c.to_pylist() for c in (url, base, canonical, refresh))):
        to = _attribute(link) or refresh_target(_attribute(content))
        out.append(resolve(page, _attribute(start), to) if to else None)
    return pa.array(out, pa.string())


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target``: the canonical link and the redirect that a page's html declares."""
    find = lambda pattern: F.regexp_extract(pages["html"], pattern, 1)
    link = lambda canonical, refresh: F.struct(canonical.alias("canonical"), refresh.alias("refresh"))
    declared = F.array(link(find(_CANONICAL), F.lit("")), link(F.lit(""), find(_REFRESH)))
    declared = F.filter(declared, lambda x: (x["canonical"] != "") | (x["refresh"] != ""))
    # The base is looked for only in pages that declare a link.
    found = pages.select("url", F.when(F.size(declared) > 0, F.struct(find(_BASE).alias("base"), declared.alias("links"))).alias("found"))
    found = found.select("url", "found.base", F.explode("found.links").alias("to"))
    return found.select("url", _target("url", "base", "to.canonical", "to.refresh").alias("target")).where("target is not null")


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, decision`` for the distinct ``host, path`` of ``places`` that a rule fits.

    Each host is looked up under all its parent domains, so a list of millions
    of rules is one equality join.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (
        places.select("host", "path").distinct().select("host", "path", F.explode(parents).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
    )
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("b")).select("host", "path", "b.rule", F.col("b.verdict").alias("decision"))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``rule_host, rule_path, verdict``; ``links`` has ``url,
    target`` for each redirect and canonical link.
    """
    parts = lambda url: (url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"))
    rows = pages.select("page_id", *parts(F.col("url")))
    linked = links.select(F.explode(F.array("url", "target")).alias("url")).select(*parts(F.col("url")))
    places = rows.select("host", "path", "address").unionByName(linked).distinct()
    decided = materialize(places.join(match_rules(places, rules), ["host", "path"], "left"), "url-rules")

    aliases = connected_components(links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")))
    grouped = decided.join(aliases, decided["address"] == aliases["node"], "left").select(
        "host", "path", "address", "rule", "decision", F.coalesce("root", "address").alias("page")
    )
    shared = grouped.groupBy("page").agg(
        (F.coalesce(F.bool_or(F.col("decision") == "block"), F.lit(False)) & ~F.coalesce(F.bool_or(F.col("decision") == "allow"), F.lit(False))).alias("blocked")
    )
    verdict = F.coalesce("decision", F.when(F.col("blocked"), "block").otherwise("allow"))
    judged = grouped.join(shared, "page", "left").select("host", "path", "address", "rule", verdict.alias("verdict"))
    same = (rows["host"] == judged["host"]) & (rows["path"] == judged["path"]) & rows["address"].eqNullSafe(judged["address"])
    return rows.join(judged, same, "left").select("page_id", rows["host"], rows["path"], "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page is blocked, by rule or through its other addresses."""
    pages = table(spark, root, "pages")
    return filter_urls(pages, rule_table(spark, RULES), page_links(pages))
