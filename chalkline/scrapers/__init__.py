"""Scrapers that parse captured pages into readings.

A *scrape* is the set of captures fetched for one gym in one run, keyed by
``gym_name`` and ``run_at``. The registry specifies which scraper parses it.
"""

from chalkline.scrapers.builtin import BUILT_IN
from chalkline.scrapers.scraper import Page, Requests, Scraper, register

__all__ = ["BUILT_IN", "Page", "Requests", "Scraper", "register"]
