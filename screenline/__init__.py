"""screenline: showtime data engine on Spark.

Turns landed fetches (HTML listing pages, JSON API payloads, chain pages) and CSV snapshot
rows into one table of screenings, merges overlapping feeds with first-wins deduplication,
reports feed health and publishes per-chain outputs. Every operator is a lazy
``DataFrame -> DataFrame`` function; whole jobs live in :mod:`screenline.plans`.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
