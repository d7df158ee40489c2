"""Run a pandas function over fixed-size batches of a DataFrame.

For per-batch work that built-in expressions cannot state. Rows stay in
their partitions; inside each task, Arrow batches are re-cut into pieces of
exactly ``batch_size`` rows (the last piece of a task may be shorter), and
``fn`` maps each piece to a pandas frame of ``schema``. Nothing is gathered
on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def process_in_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, batch_size: int = 1000) -> DataFrame:
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        held = 0
        for frame in frames:
            pending.append(frame)
            held += len(frame)
            while held >= batch_size:
                block = pd.concat(pending, ignore_index=True)
                yield fn(block.iloc[:batch_size].reset_index(drop=True))
                rest = block.iloc[batch_size:].reset_index(drop=True)
                pending, held = [rest], len(rest)
        if held:
            yield fn(pd.concat(pending, ignore_index=True))

    return df.mapInPandas(run, schema)
