"""URL host and path extraction, and allowlist/blocklist rules for URL filtering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.llm.columns import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule needs a host and the verdict {ALLOW} or {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path

    def covers(self, host: Column) -> Column:
        """Return whether ``host`` is the rule's host or one of its subdomains."""
        return (host == self.host.lower()) | host.endswith(f".{self.host.lower()}")


def host_of(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Returns an empty string if there is no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return ``rule`` and ``verdict`` for the longest match, or null. Block rules win ties."""
    matches = [
        F.when(
            rule.covers(host) & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
