"""Allow or block pages using URL rules, and propagate blocks to each page's aliases.

Redirects and canonical links mark two URLs as the same page. They form the edges of a graph in which
a block applies to the whole connected component, except for pages that a rule explicitly allows.
Only built-in column functions are used, and only a page's URL and links are shuffled, never its content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from chalkline.llm.components import connected_components
from chalkline.operators.lookup import lookup
from chalkline.scratch import materialize, materialize_and_aggregate

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)\??([^#]*+)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"&(?:utm_[a-z]++|gclid|fbclid)=[^&]*+"
# Also match comments and scripts so that any tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_url_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``; empty if there is no host."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``, if any.

    Each rule has a ``verdict``, a ``host`` and a ``path``, and there may be millions of rules. A rule matches
    URLs on its host and subdomains by path prefix. The longest match takes precedence, with ties resolved in
    favour of allow rules. Rules containing nulls are ignored, and an unknown verdict raises ``ValueError``.

    An unmatched page has a null ``rule``. It is blocked if a rule blocks any of its aliases, crawled or not,
    and ``blocked_alias`` is then the first such alias in sort order; otherwise it is allowed. Aliases come from
    canonical links and meta refresh tags in ``html``, and from ``redirects``, which has the columns ``url`` and
    ``target``. URLs that differ only in scheme, ``www.``, default port, trailing slash, tracking
    parameters or fragment are equivalent. A null URL, or one without ``://``, has no host and no aliases.
    """
    html = coalesce("html", lit(""))
    crawled = materialize(
        pages.select("page_id", "url", _extract_redirect_targets(html).alias("targets"))
    )
    links = crawled.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(
        links.withColumn("target", _resolve_url(col("url"), trim("target")))
    )

    linked_urls = links.select(explode(array("url", "target")).alias("url")).distinct()
    urls = crawled.select("page_id", "url", lit(True).alias("is_page")).unionByName(
        linked_urls, allowMissingColumns=True
    )
    # Include the full URL in the salt: a redirector's links share one host and path and have no page id.
    urls = urls.withColumn("luck", F.hash("page_id", "url"))
    classified = materialize(
        _apply_rules(urls, rules).withColumn("node", _normalize_url(col("url")))
    )
    edges = links.select(
        _normalize_url(col("url")).alias("a"), _normalize_url(col("target")).alias("b")
    )
    url_components = lookup(
        classified, connected_components(edges), "node", spread_by="luck", stored=True
    )
    url_components = url_components.withColumn(
        "component", coalesce("component", "node")
    )
    blocked = (
        url_components.where(col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )
    return lookup(
        url_components.where("is_page"), blocked, "component", spread_by="luck"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce(
            "verdict", when(isnull("blocked_alias"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        when(isnull("rule"), col("blocked_alias")).alias("blocked_alias"),
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best-matching ``rule`` and its ``verdict``.

    Each URL is joined on its parent domains, then on its path truncated to each prefix length in that
    domain's rules. This avoids a Cartesian product for hosts with many pages and many rules.
    """
    domain = translate("host", _UPPER, _LOWER).alias("domain")
    rules, stats = materialize_and_aggregate(
        rules.select("verdict", domain, col("path").alias("prefix")).dropna(),
        labels=F.max(size(split("domain", r"\."))),
        unknown=count_if(~col("verdict").isin(ALLOW, BLOCK)),
    )
    if stats["unknown"]:
        raise ValueError(
            f"{stats['unknown']} rules have a verdict other than {ALLOW!r} or {BLOCK!r}."
        )
    urls = urls.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    host_suffixes = [
        substring_index("host", ".", -n_labels)
        for n_labels in range(1, (stats["labels"] or 1) + 1)
    ]
    url_domains = urls.select(
        "host",
        "path",
        "luck",
        explode(array_distinct(array(*host_suffixes))).alias("domain"),
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = lookup(
        url_domains, prefix_lengths, "domain", "inner", spread_by="luck"
    ).withColumn("prefix", left("path", "length"))
    matches = lookup(
        candidates, rules.distinct(), ["domain", "prefix"], "inner", spread_by="luck"
    )
    rule = concat("domain", "prefix")
    best_rule = F.max(
        struct(length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict")
    ).alias("best")
    best_matches = (
        matches.groupBy("host", "path")
        .agg(best_rule)
        .select("host", "path", "best.rule", "best.verdict")
    )
    return lookup(urls, best_matches, ["host", "path"], spread_by="luck")


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; null if there is no host."""
    host = nullif(
        regexp_replace(url_host(url), r"^www\.|\.?(?::80|:443)?\z", ""), lit("")
    )
    query = regexp_replace(
        concat(lit("&"), _url_part(url, 3)), rf"{_TRACKING_PARAM_PATTERN}|&\z", ""
    )
    return concat(host, regexp_replace(url_path(url), r"/\z", ""), lit("?"), query)


def _extract_redirect_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        canonical = regexp_extract(
            tag, r"""(?i)\shref\s*+=\s*+["']?\s*+([^"'\s]++)""", 1
        )
        refresh = regexp_extract(
            tag, r"""(?i)[;,]\s*+url\s*+=\s*+["']?([^"'\s]++)""", 1
        )
        is_canonical = tag.rlike(r"""(?is)^link.*\srel\s*+=\s*+["']?canonical\b""")
        is_refresh = tag.rlike(r"""(?is)^meta.*\shttp-equiv\s*+=\s*+["']?refresh\b""")
        return replace(
            when(is_canonical, canonical).when(is_refresh, refresh),
            lit("&amp;"),
            lit("&"),
        )

    return F.filter(
        transform(regexp_extract_all(html, lit(_HEAD_TAG_PATTERN)), extract_target),
        lambda target: target != "",
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL. Only leading dot segments are resolved."""
    scheme = substring_index(base, "://", 1)
    origin = concat(scheme, lit("://"), url_host(base))
    dot_segments = regexp_extract(target, r"^(?:\.\.?/)*+", 0)
    depth = regexp_count(url_path(base), lit("/")) - regexp_count(
        dot_segments, lit(r"\.\.")
    )
    directory = array_join(
        F.slice(split(url_path(base), "/"), 1, greatest(depth, lit(0))), "/"
    )
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*+:"), target)
        .when(target.startswith("//"), concat(scheme, lit(":"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, url_path(base), target))
        .when(target.startswith("#") | (target == ""), base)
        .otherwise(
            concat(
                origin, directory, lit("/"), substr(target, length(dot_segments) + 1)
            )
        )
    )
