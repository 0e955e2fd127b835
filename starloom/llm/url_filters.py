"""URL allowlist and blocklist rules that propagate across a page's aliases.

Redirects and canonical links indicate that two URLs serve the same content. Each connected component
of these links is an alias group, which may include URLs that were never fetched.
"""

import html
import re
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    when,
)

from starloom.llm.columns import (
    ascii_lower,
    extract_fields,
    expand_column,
    unique_column_name,
)
from starloom.llm.components import connected_components
from starloom.llm.findings import analysis
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import stage
from starloom.sources.tables import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

_VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "alias_rule")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments, scripts and styles are matched only so that any tags inside them are skipped.
_TAG_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1|\Z)|(?P<name>link|meta|base)\s(?P<attributes>[^<>]*)>)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rule table from entries such as ``example.org`` or ``example.org/ads/``."""
    entries = [(ALLOW, entry) for entry in allow] + [(BLOCK, entry) for entry in block]
    parsed_entries = ((action, *entry.partition("/")) for action, entry in entries)
    rows = [
        (action, host, slash + rest) for action, host, slash, rest in parsed_entries
    ]
    return create_small_dataframe(
        spark, rows, "action string, host string, path string"
    )


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return coalesce(regexp_extract(url_col, _URL_PATTERN, group_index), lit(""))


def _normalize_url(url_col: str) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if the URL has no ``://``."""
    path = coalesce(nullif(_extract_url_part(url_col, 2), lit("")), lit("/"))
    return when(
        col(url_col).contains("://"),
        concat(
            ascii_lower(_extract_url_part(url_col, 1)),
            path,
            _extract_url_part(url_col, 3),
        ),
    )


def _resolve_url(base_url: str, reference: str) -> str | None:
    try:
        return urljoin(base_url, reference.strip())
    except ValueError:
        return None


def parse_aliases(url: str, page_html: str) -> list[str]:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects, skipping malformed ones."""
    base_url, targets = None, []
    for tag in _TAG_PATTERN.finditer(page_html):
        name, pairs = (tag["name"] or "").lower(), _ATTRIBUTE_PATTERN.findall(
            tag["attributes"] or ""
        )
        attributes = {
            key.lower(): html.unescape("".join(values))
            for key, *values in reversed(pairs)
        }
        if name == "base" and "href" in attributes:
            base_url = base_url or _resolve_url(url, attributes["href"])
        elif (
            name == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
            and attributes.get("href")
        ):
            targets.append(attributes["href"])
        elif name == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if refresh := _META_REFRESH_PATTERN.match(attributes.get("content", "")):
                targets.append(refresh[1])
    return [
        absolute_url
        for target in targets
        if (absolute_url := _resolve_url(base_url or url, target))
    ]


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a ``url, target`` row for each alias declared in a page's ``html``."""

    @arrow_udf("array<string>")
    def parse_aliases_udf(urls: pa.Array, html_docs: pa.Array) -> pa.Array:
        aliases = [
            parse_aliases(url.as_py(), page_html.as_py())
            for url, page_html in zip(urls, html_docs)
        ]
        return pa.array(aliases, pa.list_(pa.string()))

    candidates = pages.filter(
        col("url").isNotNull() & col("html").rlike("(?i)canonical|refresh")
    )
    return candidates.select(
        "url",
        explode(parse_aliases_udf(*map(make_valid_utf8, ("url", "html")))).alias(
            "target"
        ),
    )


def _build_action_lookup(rules: DataFrame) -> Lookup:
    """Build an ``action`` lookup keyed by ``domain`` and ``prefix``."""
    valid_action = when(col("action").isin(ALLOW, BLOCK), col("action"))
    action = coalesce(
        valid_action, raise_error(f"the action of a rule must be {ALLOW} or {BLOCK}")
    )
    keys = ascii_lower(col("host")).alias("domain"), coalesce("path", lit("")).alias(
        "prefix"
    )
    deduplicated = (
        rules.dropna(subset=["action", "host"])
        .groupBy(*keys)
        .agg(F.min(action).alias("action"))
    )
    return Lookup.computed(deduplicated, "domain", "prefix")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a ``url, rule, action`` row for each matching rule.

    Each path is truncated only to the prefix lengths used by its domains' rules, then joined on those prefixes.
    The cost per URL therefore does not grow with the number of rules, even if they are skewed towards one host.
    """
    actions = _build_action_lookup(rules)
    max_labels = actions.rows.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = collect_set(length("prefix")).alias("cuts")
    length_lookup = Lookup.computed(
        actions.rows.groupBy("domain").agg(prefix_lengths), "domain"
    )

    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_labels + 1))
    )
    by_domain = urls.select(
        "url", "path", explode(array_distinct(domains)).alias("domain")
    )
    by_length = attach(by_domain, length_lookup, how="inner").withColumn(
        "cut", explode("cuts")
    )
    by_prefix = by_length.select("url", "domain", left("path", "cut").alias("prefix"))
    matches = attach(
        by_prefix if length_lookup.is_small else stage(by_prefix), actions, how="inner"
    )
    return matches.select("url", concat("domain", "prefix").alias("rule"), "action")


def _compute_verdicts(
    pages: DataFrame, links: DataFrame, rules: DataFrame
) -> DataFrame:
    components = connected_components(
        links.select(_normalize_url("url"), _normalize_url("target"))
    )
    url_parts = {
        "host": ascii_lower(_extract_url_part("url", 1)),
        "path": _extract_url_part("url", 2),
    }
    urls = pages.select("url").union(links.select(explode(array("url", "target"))))

    # "allow" sorts before "block", so both min aggregations give allow precedence.
    longest_match = F.min(
        when(isnotnull("rule"), struct(-length("rule"), "action", "rule"))
    ).alias("own")
    with_matches = urls.unionByName(
        _match_rules(urls.withColumns(url_parts), rules), allowMissingColumns=True
    )
    url_rules = (
        with_matches.groupBy("url")
        .agg(longest_match)
        .select("url", "own.action", "own.rule", _normalize_url("url").alias("node"))
    )
    with_components = stage(
        attach(stage(url_rules), components)
        .withColumn("component", coalesce("component", "node"))
        .drop("node")
    )
    component_rules = (
        with_components.dropna(subset="rule")
        .groupBy("component")
        .agg(F.min(struct("action", "rule")).alias("shared"))
    )
    verdict_columns = {
        "verdict": coalesce("action", "shared.action", lit(ALLOW)),
        "alias_rule": when(isnull("rule"), col("shared.rule")),
    }
    return (
        attach(with_components, Lookup.computed(component_rules, "component"))
        .withColumns(url_parts | verdict_columns)
        .select("url", *_VERDICT_COLUMNS)
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` to pages with ``url`` and ``html``.

    ``rules`` has ``action``, ``host`` and ``path`` columns and can be any size. A rule matches by path prefix
    on its host and all subdomains. The longest match applies, and allow takes precedence on ties.

    A page with no matching rule inherits its aliases' verdict, with the rule recorded in ``alias_rule``: it is
    allowed if a rule allows any alias, otherwise blocked if a rule blocks any, and allowed by default.
    Aliases come from the pages' HTML tags and from ``redirects``, a crawler log of ``url, target`` rows.

    A URL that is null or lacks ``://`` has an empty host and path, and no aliases. Null ``html`` declares no aliases.
    Rules without an action or host and redirects containing a null are ignored. A null rule path matches all paths.
    """
    with analysis(pages.sparkSession):
        links = extract_alias_links(pages)
        links = stage(
            links
            if redirects is None
            else links.union(redirects.select("url", "target"))
        )
        verdicts = Lookup.computed(_compute_verdicts(pages, links, rules), "url")
    temp_col = unique_column_name(pages)
    with_verdicts = attach(
        pages.select("url", struct("*").alias("page")), verdicts, null_safe=True
    )
    return expand_column(
        with_verdicts.select("page.*", struct(*_VERDICT_COLUMNS).alias(temp_col)),
        temp_col,
        extract_fields(*_VERDICT_COLUMNS),
    )
