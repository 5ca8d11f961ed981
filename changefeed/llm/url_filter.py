"""Block and allow decisions for web pages, carried over redirects.

A rule fits a host with all its subdomains and the paths that begin with the
rule's; the longest fitting rule decides. A page that no rule fits shares the
decision of its aliases: pages that redirect to each other or name the same
canonical address, directly or through others, form one group (a connected
component), and the group is blocked when a rule blocks one of its addresses
and no rule allows another, whether or not these are among the pages. All other pages are allowed.

Only column functions and joins are used. Pages without such links never
enter the component search. A null url, or one without ``://``, has an empty
host and path, fits no rule and is allowed. Repeated pages are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.operators.graph import connected_components, write_table

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host and path as one text such as
    ``example.com/en/``) that fits, as a struct (``rule``, ``verdict``)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """A page's address without scheme, fragment and final slash."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)?", 1)
    return F.when(url.isNotNull(), F.concat(host_of(url), F.regexp_replace(path_of(url), r"/$", ""), query))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), lambda taken, step: (
        F.when(step == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1))))
        .when(step == ".", taken).otherwise(F.concat(taken, F.array(step))))), "/")


def _absolute(href: Column, url: Column) -> Column:
    """``href`` as seen from the page at ``url``; null for addresses that are
    no web pages (``mailto:``) and for relative ones on a page without a host."""
    path = F.regexp_extract(href, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(href, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    full = (F.when(path == "", path_of(url)).when(path.startswith("/"), _without_dots(path))
            .otherwise(_without_dots(F.concat(folder, path))))
    return (F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), href)
            .when(href.startswith("//"), F.concat(F.lit("http:"), href))
            .when(~href.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)") & (host_of(url) != ""),
                  F.concat(F.lit("http://"), host_of(url), full, rest)))


# Characters with a meaning in addresses and their names in HTML; the ampersand last, as it starts all of these.
_REFERENCES = {"/": "sol", ":": "colon", "?": "quest", "#": "num", "=": "equals", "%": "percnt", "&": "amp"}


def _decoded(href: Column) -> Column:
    """``href`` with its character references replaced: HTML writes ``&`` as ``&amp;``."""
    for character, name in _REFERENCES.items():
        code = ord(character)
        href = F.regexp_replace(href, rf"(?i)&(?:{name}|#0*{code}|#x0*{code:x});", character)
    return href


def _link_targets(html: Column, url: Column) -> Column:
    """The absolute urls of the page's redirect and canonical link."""
    marked = F.when(html.rlike(r"(?i)canonical|http-equiv"), html)
    hrefs = F.array(F.regexp_extract(marked, _REFRESH, 1), F.regexp_extract(marked, _CANONICAL, 1))
    return F.when(marked.isNotNull(), F.transform(F.filter(hrefs, lambda h: h != ""), lambda h: _absolute(_decoded(h), url)))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], *, page_id: str = "page_id",
                url: str = "url", html: str = "html") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every
    page, with its ``alias_group`` where the page has aliases by a link."""
    address = F.col(url).cast("string")
    targets = F.transform(_link_targets(F.col(html), address), lambda t: F.struct(
        host_of(t).alias("host"), path_of(t).alias("path"), _address(t).alias("address")))
    seen = write_table(pages.select(
        F.col(page_id).alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"),
        _address(address).alias("address"), targets.alias("targets"),
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "judged-urls")
    links = seen.select("address", F.explode("targets").alias("target")).where(
        (F.col("address") != "") & (F.col("target.address") != "") & (F.col("target.address") != F.col("address")))
    linked = links.select(F.explode(F.array("address", "target.address")).alias("address"), F.col("target.address").alias("hub"))
    groups = connected_components(linked, "address", "hub")
    seen = seen.join(groups, "address", "left").withColumn("page_group", F.coalesce("component", "address"))
    # A target need not be among the pages for its rule to count.
    beyond = links.select("target.*").distinct().withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).where(
        "fit is not null").join(groups, "address").select(F.col("component").alias("page_group"), "address", "fit")
    blocked = write_table(
        seen.select("page_group", "address", "fit").union(beyond).where(F.col("fit").isNotNull() & (F.col("address") != "")).groupBy("page_group")
        .agg(F.bool_or(F.col("fit.verdict") == "allow").alias("allowed"))
        .where(~F.col("allowed")).select("page_group", F.lit("block").alias("inherited")), "blocked-groups")
    return seen.join(blocked, "page_group", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "inherited", F.lit("allow")).alias("verdict"),
        F.col("component").alias("alias_group"))
