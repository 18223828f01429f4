"""Per-board running mean and alarm carried across micro-batches.

State per board is (count, sum) of the temperatures seen so far, kept by
``applyInPandasWithState`` in the checkpoint. Within a batch a board's
samples (bounded by the micro-batch size) are gathered and processed in
arrival order (sample id); each output row is
final when emitted (a late sample counts when it arrives), so the sink is
append-only and exactly-once through the file sink's log.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldsense.session import ship_package

OUTPUT_SCHEMA = "sample_id long, board_id string, time timestamp, running_mean double, alarm boolean"
STATE_SCHEMA = "n long, total double"


def _step(threshold: float):
    def step(key, batches, state):
        n, total = (state.get if state.exists else (0, 0.0))
        # a board's rows of one micro-batch come in several unordered chunks:
        # put them back in arrival (sample id) order before counting
        chunks = [c for c in batches if len(c)]
        if not chunks:
            return
        pdf = pd.concat(chunks, ignore_index=True).sort_values("sample_id", kind="stable")
        temps = pdf["temp1"].to_numpy(dtype="float64")
        counts = n + np.arange(1, len(temps) + 1)
        sums = total + temps.cumsum()
        means = sums / counts
        state.update((int(counts[-1]), float(sums[-1])))
        yield pd.DataFrame({"sample_id": pdf["sample_id"].to_numpy(), "board_id": pdf["board_id"].to_numpy(),
                            "time": pdf["time"].to_numpy(), "running_mean": means, "alarm": means > threshold})
    return step


def running_alarm(samples: DataFrame, threshold: float = 22.0) -> DataFrame:
    """Streaming running mean and alarm per board (rows with null temperature are skipped)."""
    ship_package(samples.sparkSession)
    rows = samples.where(F.col("temp1").isNotNull()).select("sample_id", "board_id", "time", "temp1")
    return rows.groupBy("board_id").applyInPandasWithState(
        _step(threshold), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_board_alarm(spark: SparkSession, samples: DataFrame, sink: str, checkpoint: str, threshold: float = 22.0,
                      available_now: bool = True):
    w = (running_alarm(samples, threshold).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()
