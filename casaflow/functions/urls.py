"""URL rules of the portal's search pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Child result pages append this word and the page number to the seed URL.
PAGE_SUFFIX = "pagina-"

# The area slug is the sixth '/'-separated field of a result-page URL.
SLUG_FIELD = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_of(url: str | Column, strict: bool = False) -> Column:
    """Area slug of a URL: its sixth '/'-separated field.

    Lenient mode gives NULL for a URL with fewer fields; strict mode raises.
    """
    parts = F.split(_col(url), "/", -1)
    if strict:
        return parts.getItem(SLUG_FIELD - 1)
    return F.get(parts, SLUG_FIELD - 1)


def seed_url(slug: str | Column, base_url: str, municipality: str) -> Column:
    """First result page of an area: ``{base}/{municipality}/{slug}/``."""
    return F.concat(F.lit(f"{base_url}/{municipality}/"), _col(slug), F.lit("/"))


def page_url(parent_url: str | Column, page_number: str | Column) -> Column:
    """Result page ``n`` of a seed: the seed URL plus ``pagina-{n}``."""
    return F.concat(_col(parent_url), F.lit(PAGE_SUFFIX), _col(page_number).cast("string"))


def seed_of(url: str | Column) -> Column:
    """Seed URL of a result page: the URL cut after its slug field, plus '/'."""
    parts = F.split(_col(url), "/", -1)
    return F.when(
        F.size(parts) >= SLUG_FIELD,
        F.concat(F.array_join(F.slice(parts, 1, SLUG_FIELD), "/"), F.lit("/")),
    )


def page_number_of(url: str | Column) -> Column:
    """Page number of a result-page URL: n for '...pagina-n', else 1."""
    n = F.regexp_extract(_col(url), PAGE_SUFFIX + r"([0-9]+)$", 1)
    return F.coalesce(n.try_cast("int"), F.lit(1))
