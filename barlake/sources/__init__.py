"""Table sources and sinks."""

from barlake.sources.tables import Lakehouse, read_price_feed, read_table

__all__ = ["Lakehouse", "read_price_feed", "read_table"]
