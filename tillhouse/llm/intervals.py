"""Look up values in a table of consecutive intervals."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_interval(
    value: Column, starts: Sequence[int], fields: Mapping[str, Sequence[int]]
) -> Column:
    """Return a struct of the ``fields`` of the last interval starting at or before ``value``.

    The lookup table is shipped in the UDF closure and queried by binary search. A range join would
    compare every row with every interval.
    """
    bounds = np.array(starts, np.int64)
    columns = {name: np.array(values, np.int64) for name, values in fields.items()}

    @F.arrow_udf(", ".join(f"{name} bigint" for name in columns))
    def find_interval(values: pa.Array) -> pa.Array:
        indices = np.searchsorted(bounds, values.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [c[indices] for c in columns.values()], list(columns)
        )

    return find_interval(value)
