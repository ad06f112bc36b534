"""URL rules and mixture weights used by the corpus preparation queries and pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.functions.common import map_literal_values
from filingdesk.llm.mixing import MixtureLevel, MixtureRecipe
from filingdesk.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Curated domains and their sources. Unlisted sources default to the "web" domain.
DOMAINS = {
    "books": ("src8", "src9", "src10", "src11"),
    "encyclopedias": ("src12", "src13", "src14", "src15"),
    "forums": ("src16", "src17", "src18", "src19"),
}

# The token budget equals the corpus size. Small, high-weight subsets are upsampled up to 3x.
RECIPE = MixtureRecipe(
    levels=(
        MixtureLevel(
            "domain", {"web": 45, "books": 20, "encyclopedias": 25, "forums": 10}
        ),
        MixtureLevel("lang", {"en": 50, "de": 18, "fr": 18, "es": 14}, default=2),
        MixtureLevel("source", {"src0": 4}),
    ),
    max_epochs=3,
)

# The same weights without upsampling, for a corpus that must stay free of duplicates.
SINGLE_EPOCH_RECIPE = replace(RECIPE, share=0.7, max_epochs=1)


def source_to_domain(source: Column | str) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    domain_by_source = {
        name: domain for domain, names in DOMAINS.items() for name in names
    }
    return F.coalesce(map_literal_values(source, domain_by_source), F.lit("web"))
