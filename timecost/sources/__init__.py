"""Reading landed feeds and writing/reading the managed tables."""

from timecost.sources.feeds import read_feed, Tables
from timecost.sources.tables import materialize, write_table

__all__ = ["read_feed", "Tables", "materialize", "write_table"]
