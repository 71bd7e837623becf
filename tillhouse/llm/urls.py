"""Column expressions for parsing URLs and extracting canonical link and meta refresh targets."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for tracking.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*=[\s"']*canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
)
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=[\s"']*refresh\b).*?[;,]\s*url\s*=[\s"']*([^\s"']+)"""


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or lacks ``://``.
    """
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize URL variants that commonly redirect to each other. Return null if there is no host.

    Strips the scheme, user info, ``www.`` or ``m.`` prefix, default port, index file, trailing
    slash, tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(.*@)?((www|m)\.(?=.*\..))?|\.?(:80|:443)?$", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(index\.(html?|php))?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.when(
        _extract_url_part(url, 1) != "", F.concat(host, path, F.lit("?"), query)
    )


def extract_declared_targets(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""
    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_HEAD_TAGS_PATTERN), 1
    )
    links = F.transform(
        F.array_remove(tags, ""),
        lambda tag: F.concat(
            *(
                F.regexp_extract(tag, pattern, 1)
                for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
            )
        ),
    )
    decoded = F.transform(
        links, lambda link: F.replace(link, F.lit("&amp;"), F.lit("&"))
    )
    return F.transform(F.array_remove(decoded, ""), lambda link: resolve_url(url, link))


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to get an absolute URL."""
    origin = F.regexp_extract(base_url, "^[^/?#]*://[^/?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base_url), "^.*/", 0)
    link_path = F.regexp_extract(link, "^[^?#]*", 0)
    path = (
        F.when(link_path == "", extract_path(base_url))
        .when(link.startswith("/"), link_path)
        .otherwise(F.concat(F.when(base_dir == "", "/").otherwise(base_dir), link_path))
    )
    query_and_fragment = F.regexp_extract(link, "(?s)[?#].*", 0)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"),
            F.concat(F.regexp_extract(base_url, "^[^/?#:]*:", 0), link),
        )
        .when(link.rlike("^(#|$)"), F.concat(F.substring_index(base_url, "#", 1), link))
        .otherwise(
            F.concat(origin, let(path, _remove_dot_segments), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.concat(acc, F.array(segment))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(appended)
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.contains("/."), normalized_path).otherwise(path)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
