"""Sources: landed feed tables and CSV exports."""
from ledgerspark.sources.feeds import read_feed, read_feeds, read_payment_feeds

__all__ = [
    "read_feed",
    "read_feeds",
    "read_payment_feeds",
]
