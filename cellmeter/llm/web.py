"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Common second-level labels under country-code TLDs, as in co.uk or com.au.
_SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)


def extract_host(url: Column) -> Column:
    """Extract the host: everything after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or lacks ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment; empty if the URL is null or lacks ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_public_suffix(host: Column) -> Column:
    """Extract a host's public suffix, such as ``org`` or ``co.uk``."""
    return _extract_trailing_labels(host, 0)


def extract_registered_domain(host: Column) -> Column:
    """Extract a host's registered domain: its public suffix plus one label."""
    return _extract_trailing_labels(host, 1)


def _extract_trailing_labels(host: Column, extra_labels: int) -> Column:
    """Extract the public suffix plus ``extra_labels`` preceding labels.

    User info, port and trailing dot are stripped. IP addresses are returned in full.
    """
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    has_two_label_suffix = hostname.rlike(
        rf"(^|\.)({'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z][a-z]$"
    )
    return (
        when(hostname.rlike(r"^([\d.]+|\[.*\])$"), hostname)
        .when(has_two_label_suffix, substring_index(hostname, ".", -2 - extra_labels))
        .otherwise(substring_index(hostname, ".", -1 - extra_labels))
    )


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers; empty for null."""
    content = regexp_replace(coalesce(html, lit("")), _NON_CONTENT_PATTERN, " ")
    return regexp_replace(content, r"<[^<>]*>|&#?\w{1,32};", " ")


def extract_declared_language(html: Column) -> Column:
    """Extract the lowercase primary language subtag from ``<html lang>``, or null if absent."""
    pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return nullif(lower(regexp_extract(html, pattern, 1)), lit(""))
