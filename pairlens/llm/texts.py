"""Running a Python function over whole texts, Arrow batch by Arrow batch.

Rows travel as one struct column beside the text, so a table's own columns can
have any name without clashing with what an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters of text handled at once in a Python worker: bounds its memory
# whatever the number of rows in an Arrow batch. A longer text is handled alone.
SLICE_CHARS = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of at most ``SLICE_CHARS`` bytes of ``column`` (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(df: DataFrame, function: Callable[[list[str | None]], pa.StructArray], result: T.StructType | str,
              text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Apply ``function`` to every text; return columns ``row`` (the kept columns) and ``result``.

    ``function`` takes a list of texts (None for null) and returns an Arrow
    struct array of the same length. ``keep`` lists the columns carried along
    (default: all). No row is added, dropped or moved between partitions.
    """
    source = df.select(F.struct(*(df[c] for c in (keep or df.columns))).alias("row"), df[text].cast("string").alias("text"))
    result_type = T._parse_datatype_string(result) if isinstance(result, str) else result
    schema = T.StructType([source.schema["row"], T.StructField("result", result_type)])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                out = function(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("row"), out], names=["row", "result"])

    return source.mapInArrow(run, schema)
