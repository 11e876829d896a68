"""Writing JSON arrays in parallel: one complete array per write task.

Tasks receive this module by value, so executors need not have the package
installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def array_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn one partition's JSON values (column ``value``) into the lines of one JSON array.

    The first element opens the array, later ones are preceded by a comma and
    a closing line ends it; an empty partition gives no lines.
    """
    opened = False
    for batch in batches:
        out = []
        for value in batch["value"].tolist():
            out.append(("," if opened else "[") + value)
            opened = True
        if out:
            yield pd.DataFrame({"value": out})
    if opened:
        yield pd.DataFrame({"value": ["]"]})
