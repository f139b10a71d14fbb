"""Running word count over a line stream, kept in checkpointed keyed state.

Each word's count lives in a value state of a stateful processor.  Within a
micro-batch a word's occurrences arrive unsorted, so they are sorted by
(seq, pos) before counting; across micro-batches the source delivers lines in
seq order.  Because the state is part of the query checkpoint, a query stopped
after any micro-batch and restarted on the same checkpoint continues exactly
where it stopped: no occurrence is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from skein.functions.tokens import explode_words

OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("ct", T.LongType()),
])

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RunningCount(StatefulProcessor):
    """Counts a key's rows in (seq, pos) order, emitting the running count per row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["seq", "pos"], kind="stable")
        start = self.count.get()[0] if self.count.exists() else 0
        cts = start + pd.RangeIndex(1, len(batch) + 1).to_numpy()
        self.count.update((int(cts[-1]),))
        yield pd.DataFrame({"seq": batch["seq"].to_numpy(), "pos": batch["pos"].to_numpy(),
                            "word": key[0], "ct": cts})

    def close(self) -> None:
        pass


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming (seq, pos, word, ct) from a line stream with columns seq and line."""
    lines.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    words = explode_words(lines.select("seq", "line"))
    return words.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningCount(), outputStructType=OUTPUT, outputMode="Append", timeMode="None")


def start_running_word_counts(lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Start the query writing parquet to ``output_path``; returns the query handle."""
    writer = (running_word_counts(lines).writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
