"""Product analytics for online games, built on Spark DataFrames."""

from playtally.session import build_session
from playtally.sources.dataset import Dataset
from playtally.storage.versioned import VersionedTable

__all__ = ["Dataset", "VersionedTable", "build_session"]
