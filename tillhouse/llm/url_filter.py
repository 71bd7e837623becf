"""Apply URL allow and block rules, propagating blocks to aliases.

Redirects and canonical links group URLs into equivalence classes that serve the same page. A URL
that matches a rule gets that rule's verdict. An unmatched URL is blocked if its class contains a
blocked URL and no explicitly allowed one. This prevents a blocked page from bypassing the filter
through an alias, or from getting a trusted page blocked by pointing to it. Only DataFrame
functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components, relabel
from tillhouse.llm.frames import workspace
from tillhouse.llm.urls import (
    normalize_url,
    extract_declared_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from tillhouse.operators.joins import join_lookup, block_pushdown
from tillhouse.sources.scratch import materialize


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a small (``verdict``, ``rule``) table from pairs like ``("block", "example.org/ads/")``."""
    pairs = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    typed_pairs = pairs.cast("array<struct<verdict string, rule string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_pairs))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each (``page_id``, ``url``, ``html``) row.

    A ``rule`` is a host plus a path prefix, and matches that host and its subdomains. The longest
    matching rule takes precedence, with ties going to allow. ``redirects`` optionally lists the
    crawl's HTTP redirects as ``url`` and ``location``. Rules also apply to URLs that appear only
    as link targets. The output has ``verdict``, ``page_id``, ``url``, ``host``, ``path``, the
    matching ``rule`` if any and, for blocked aliases, the smallest blocked URL in ``alias_of``.

    URLs that are null or lack ``://`` have an empty host and path, have no aliases, and are
    allowed. Null HTML declares no aliases. Redirect cycles and long chains are supported.
    Duplicate rows are preserved and extra columns are ignored. Empty ``pages`` give an empty
    result, and empty ``rules`` match nothing.
    """
    url = F.col("url").cast("string")
    targets = extract_declared_targets(url, F.col("html").cast("string"))
    with workspace(pages.sparkSession) as scratch:
        page_targets = scratch.store(
            pages.select("page_id", url, targets.alias("targets"))
        )
        links = page_targets.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(
                redirects.select(url, resolve_url(url, F.col("location")))
            )
        edges = links.select(
            normalize_url(url).alias("a"), normalize_url(F.col("target")).alias("b")
        )
        components = connected_components(block_pushdown(edges), scratch)

        linked_urls = links.select(
            F.explode(F.array("url", "target")).alias("url")
        ).distinct()
        all_urls = page_targets.select("page_id", "url", F.lit(True).alias("is_page"))
        all_urls = all_urls.unionByName(
            linked_urls, allowMissingColumns=True
        ).withColumns(
            {
                "host": extract_host(url),
                "path": extract_path(url),
                "class": normalize_url(url),
            }
        )
        best_rules = _match_best_rules(all_urls.select("host", "path"), rules)
        classified_urls = scratch.store(
            relabel(
                join_lookup(all_urls, best_rules, ["host", "path"]), components, "class"
            )
        )

        classified_pages = join_lookup(
            classified_urls.filter("is_page"),
            _find_blocked_classes(classified_urls),
            ["class"],
        )
        return materialize(
            classified_pages.selectExpr(
                *("page_id", "url", "host", "path", "rule"),
                "coalesce(verdict, if(blocked_url IS NULL, 'allow', 'block')) AS verdict",
                "if(rule IS NULL, blocked_url, NULL) AS alias_of",
            )
        )


def _match_best_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the highest-priority rule for each host and path using an equi-join on host suffixes."""
    rule_url = F.concat(F.lit("://"), "rule")
    rules = rules.filter(F.col("verdict").isin("allow", "block")).select(
        "verdict",
        "rule",
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("prefix"),
    )
    max_labels = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    label_counts = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    suffixes = F.expr(f"transform({label_counts}, n -> substring_index(host, '.', -n))")
    domain_matches = (
        host_paths.filter("host <> ''")
        .withColumn("domain", F.explode(suffixes))
        .join(rules, "domain")
    )
    priority = F.struct(
        F.length("rule"), F.col("verdict") == "allow", "rule", "verdict"
    )
    by_host_path = domain_matches.filter("startswith(path, prefix)").groupBy(
        "host", "path"
    )
    best_rules = by_host_path.agg(F.max(priority).alias("best"))
    return best_rules.select("host", "path", "best.rule", "best.verdict")


def _find_blocked_classes(classified_urls: DataFrame) -> DataFrame:
    by_class = classified_urls.filter("verdict IS NOT NULL").groupBy("class")
    class_verdicts = by_class.agg(
        F.expr("every(verdict = 'block') AS blocked"), F.min("url").alias("least")
    )
    return class_verdicts.filter("blocked").selectExpr("class", "least AS blocked_url")
