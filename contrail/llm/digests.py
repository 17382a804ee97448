"""SHA-256 of long sequences that are spread over rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sequence_digests(rows: DataFrame, key_col: str, order_cols: list[str], piece_col: str, separator: str = "") -> DataFrame:
    """(key, sha256): digest of each key's pieces, joined in order.

    Rows pass through in sorted order and only the hash's state is kept, so a
    key may have any number of them. Null keys are left out.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = state = None
        for batch in batches:
            if batch.empty:
                continue
            keys = batch["key"].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            pieces, done = batch["piece"].tolist(), []
            for s, e in zip(starts, np.r_[starts[1:], len(keys)]):
                text = separator.join(pieces[s:e]).encode()
                if state is not None and keys[s] == key:
                    state.update(separator.encode() + text)
                    continue
                if state is not None:
                    done.append((key, state.hexdigest()))
                key, state = keys[s], hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if state is not None:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "sha256"])

    order = [f"order_{i}" for i in range(len(order_cols))]
    pieces = rows.filter(F.col(key_col).isNotNull()).select(
        F.col(key_col).alias("key"), *[F.col(c).alias(o) for c, o in zip(order_cols, order)], F.col(piece_col).alias("piece"))
    ordered = pieces.repartition("key").sortWithinPartitions("key", *order).select("key", "piece")
    kind = pieces.schema["key"].dataType.simpleString()
    return ordered.mapInPandas(hashed, f"key {kind}, sha256 string").withColumnRenamed("key", key_col)
