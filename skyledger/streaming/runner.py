"""Start streaming queries and replay a recorded feed through them."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import literals
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.scratch import ScratchDir
from skyledger.sources.streams import read_file_stream
from skyledger.sources.tables import write_feed


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch, resuming from the checkpoint.

    With a trigger interval such as ``"1 minute"``, the query runs indefinitely. Without one, it
    stops after processing all available data.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(lambda batch, _batch_id: apply_batch(batch)).start()


class FeedReplay:
    """Replay a recorded feed as a stream, in batches split by arrival time.

    Use it to backfill a streaming job from an archive. Batches are roughly equal in size unless
    ``cuts`` specifies the timestamps to split at.
    """

    def __init__(
        self,
        feed: DataFrame,
        num_batches: int = 3,
        cuts: Sequence[datetime] = (),
        newest_first: bool = False,
    ):
        spark = feed.sparkSession
        scratch = ScratchDir(spark)
        self._waiting = scratch.path("waiting")
        self._inbox = scratch.path("inbox")
        self._files = HadoopFileSystem(spark, self._inbox)
        self._newest_first = newest_first
        boundaries = [
            literals.epoch_millis(cut) for cut in cuts
        ] or _compute_batch_boundaries(feed, num_batches)
        batch_index_expr = " + ".join(
            ["0", *(f"int(unix_millis(received_at) >= {b})" for b in boundaries)]
        )
        batched_df = feed.selectExpr(
            "*", f"lpad({batch_index_expr}, 6, '0') AS stretch"
        )
        write_feed(batched_df, self._waiting, ["stretch"])
        if not self._stretches():
            write_feed(feed, f"{self._waiting}/stretch=empty")
        self._files.make_folder(self._inbox)
        self.stream = read_file_stream(spark, self._inbox)

    def deliveries(self) -> Iterator[str]:
        """Move one batch at a time into the stream's source directory and yield its path."""
        for name in sorted(self._stretches(), reverse=self._newest_first):
            self._files.rename(f"{self._waiting}/{name}", f"{self._inbox}/{name}")
            yield f"{self._inbox}/{name}"

    def run(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Replay all batches, running the query from its checkpoint to completion after each."""
        for _ in self.deliveries():
            start_query(self.stream).awaitTermination()

    def _stretches(self) -> list[str]:
        return [
            name
            for name in self._files.names(self._waiting)
            if name.startswith("stretch=")
        ]


def _compute_batch_boundaries(feed: DataFrame, num_batches: int) -> list[int]:
    arrivals_df = feed.selectExpr("unix_millis(received_at) AS arrival")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    return [
        int(quantile)
        for quantile in arrivals_df.approxQuantile("arrival", probabilities, 0.01)
    ]
