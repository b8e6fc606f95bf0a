"""Text rules for ids carried inside resource ids, runner names and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _occurrences(text: Column, token: str) -> Column:
    return F.size(F.split(text, F.lit(_regex_literal(token)), -1)) - 1


def _regex_literal(token: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in token)


def after_single(text: Column, token: str, stop: str | None = None) -> Column:
    """Text after the only occurrence of ``token`` (up to ``stop`` if given); null for 0 or 2+ occurrences."""
    tail = F.substring_index(text, token, -1)
    if stop is not None:
        tail = F.substring_index(tail, stop, 1)
    return F.when(_occurrences(text, token) == 1, tail)


def project_from_name(text: Column) -> Column:
    """CI project id in a runner or pod name: after a single ``project-``, up to the next ``-``."""
    return after_single(text, "project-", "-")


def segment(text: Column, sep: str, n: int) -> Column:
    """The n-th (1-based) ``sep``-separated segment, null when absent."""
    return F.get(F.split(text, F.lit(_regex_literal(sep)), -1), n - 1)


def folder_of(key: Column) -> Column:
    """Object key without its last ``/`` and what follows."""
    return F.regexp_extract(key, r"^(.*)/", 1)


def gateway_id(text: Column) -> Column:
    """NAT gateway id of a gateway resource id: after a single ``natgateway/``."""
    return after_single(text, "natgateway/")
