"""Training of small models in a task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def trained(rows: DataFrame, train: Callable[[pd.DataFrame], Any]) -> Any:
    """What ``train`` makes of all ``rows``; None where there are none.

    One task reads the rows and trains, so the driver holds only the finished model. Rows must be a bounded sample.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            yield pd.DataFrame({"model": [pickle.dumps(train(pd.concat(held, ignore_index=True)))]})

    found = rows.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None
