"""Arrow functions over text columns: one Python call per text, batches in and out."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string


def per_text(function: Callable[[str], object], returns: str | DataType):
    """A column function that applies ``function`` to each text; null counts as the empty text.

    For a struct type ``function`` returns a dict. The result is marked non-deterministic, so that
    a filter on it is not pushed below the projection, which would evaluate it twice.
    """
    kind = _parse_datatype_string(returns) if isinstance(returns, str) else returns
    arrow_kind = to_arrow_type(kind)

    @arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py() or "") for text in texts], type=arrow_kind)

    return apply.asNondeterministic()
