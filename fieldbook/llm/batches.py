"""Per-document measures of whole texts, computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.llm.words import Chunk, Splitter, chunks


def measure_texts(docs: DataFrame, id_column: str, text_column: str, splitter: Splitter, schema: str,
                  measure: Callable[[Chunk], tuple], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: its id, the columns in ``keep``, and what ``measure`` finds in its text.

    ``measure`` gets the words of some megabytes of texts at a time and returns
    one array per column of ``schema`` (DDL), with a value for each text. Other
    columns of ``docs`` are not read, whatever their names.
    """
    kept = [id_column, *keep]
    chosen = docs.select(*kept, F.col(text_column).alias("_text"))
    fields = StructType([chosen.schema[name] for name in kept] + StructType.fromDDL(schema).fields)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                parts = [measure(chunk) for chunk in chunks(batch.column(len(kept)), splitter)]
                found = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *found], names=fields.names)

    return chosen.mapInArrow(run, fields)
