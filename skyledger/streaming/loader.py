"""The streaming vault loader."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.streaming import runner
from skyledger.vault.load import merge_feed
from skyledger.vault.stored import Vault


def start_loader(
    feed: DataFrame, vault: Vault, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the vault and quarantines invalid messages.

    Child records can load before their parents, since a link's hash keys are computed rather than
    looked up. Late-arriving changes are inserted at the correct point in the stored history.
    """
    return runner.start(feed, partial(merge_feed, vault), progress_path, every)
