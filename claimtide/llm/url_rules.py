"""Allow and block rules for URLs, carried over to their aliases.

A rule names a host, with its subdomains, and the beginning of a path; the longest
one that fits decides.  URLs without a rule follow their aliases: addresses are
tied by canonical links and refreshes in the pages and by redirects seen while
crawling; on request also by the redirects that sites commonly make (to one
scheme, without ``www.`` or tracking parameters).  In each connected component an
allowed address outweighs blocked ones; without either, its URLs are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.components import connected_components
from claimtide.sources.tables import materialize


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def scheme_of(url: Column) -> Column:
    """What comes before the first ``://``, A-Z lower-cased."""
    return _lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))


def exact_address(url: Column) -> Column:
    """What a server is asked for: the URL without its fragment, scheme and host lower-cased, an empty path as ``/``."""
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.concat(scheme_of(url), F.lit("://"), host_of(url), path, F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def common_address(url: Column) -> Column:
    """Where a URL commonly redirects to: no scheme, ``www.``, ``m.``, default port or page, last slash, fragment or tracking."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.|:(?:80|443)$", "")
    path = F.regexp_replace(path_of(url), r"(?:/(?:index\.\w+)?|\.html?)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), r"(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&]*&?", "")
    return F.concat(host, path, F.regexp_replace(query, r"[?&]+$", ""))


def _walked(path: Column) -> Column:
    """``path`` (from the root) with its ``.`` and ``..`` steps taken."""
    step = lambda done, part: F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    return F.when(path.contains("/."), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")).otherwise(path)


def absolute_url(target: Column, page: Column) -> Column:
    """``target`` as a link on the page at URL ``page``; null for links that name no other page, such as ``mailto:``."""
    site = F.concat(scheme_of(page), F.lit("://"), host_of(page))
    folder = F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1)
    path, query = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None))
        .when(target.startswith("//"), F.concat(scheme_of(page), F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, _walked(path), query))
        .when(target.startswith("?"), F.concat(site, path_of(page), target))
        .otherwise(F.concat(site, _walked(F.concat(F.when(folder == "", "/").otherwise(folder), path)), query))
    )


def linked_url(url: Column, html: Column) -> Column:
    """The URL that a page names as its canonical one or refreshes to, made absolute; null without one.

    Attributes may come in any order.
    """
    canonical = F.regexp_extract(html, r"""(?i)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    moved = F.regexp_extract(html, r"""(?i)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    target = F.when(canonical != "", canonical).when(moved != "", moved)
    return F.when(host_of(url) != "", absolute_url(target, url))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of a short list of rules that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None, common_redirects: bool = False) -> DataFrame:
    """Judge ``pages`` (page_id, url, html; other columns are ignored) by ``rules`` and aliases.

    ``redirects`` (url, target) may add redirects; rows with a null or no ``://`` add nothing.  ``common_redirects``
    assumes those that most sites make, though none was seen (see ``common_address``).  One row per row of ``pages``:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block) and
    ``inherited`` (the verdict comes from an alias).  URLs that are null or have no ``://``
    have an empty host and path, no aliases, and are allowed.
    """
    url, address = F.col("url"), common_address if common_redirects else exact_address
    read = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), linked_url(url, F.col("html")).alias("linked"))
    read = read.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    node = F.when(F.col("host") != "", F.xxhash64("url"))
    read = materialize(read.select("page_id", "host", "path", "found", node.alias("node"), F.xxhash64(address(url)).alias("home"), F.xxhash64(address(F.col("linked"))).alias("linked_home"), F.col("linked").isNotNull().alias("links")), "url-pages")
    edges = read.select(F.col("node").alias("a"), F.col("home").alias("b")).unionByName(read.where("links").select(F.col("home").alias("a"), F.col("linked_home").alias("b")))
    if redirects is not None:
        redirects = redirects.where((host_of(F.col("url")) != "") & (host_of(F.col("target")) != ""))
        edges = edges.unionByName(redirects.select(F.xxhash64(address(F.col("url"))).alias("a"), F.xxhash64(address(F.col("target"))).alias("b")))
    aliases = materialize(connected_components(edges), "url-aliases")
    judged = read.where("found is not null").select("node", F.col("found.verdict").alias("verdict")).distinct()
    judged = judged.join(aliases, F.col("node") == F.col("id")).groupBy("component_id").agg(F.min("verdict").alias("inherited"))  # allow comes before block
    judged = materialize(judged, "url-verdicts")
    known = materialize(aliases.join(judged, "component_id").select(F.col("id").alias("node"), "inherited"), "url-inherited")
    out = read.join(known, "node", "left")
    verdict = F.coalesce("found.verdict", "inherited", F.lit("allow"))
    return out.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), (F.col("found").isNull() & F.col("inherited").isNotNull()).alias("inherited"))
