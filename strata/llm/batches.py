"""Adding columns that Python works out from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TextFunction = Callable[[str | None], tuple]
TextsFunction = Callable[[list[str | None]], list[tuple]]

CHARS_AT_ONCE = 2_000_000


def each(function: TextFunction) -> TextsFunction:
    """Apply a function of one text to several."""
    return lambda texts: [function(text) for text in texts]


def _parts(column: pa.Array) -> Iterator[list[str | None]]:
    """Texts in lists of bounded size; a longer text is a list of its own."""
    texts, held = [], 0
    for value in column:
        text = value.as_py()
        if texts and held + len(text or "") > CHARS_AT_ONCE:
            yield texts
            texts, held = [], 0
        texts.append(text)
        held += len(text or "")
    yield texts


def with_text_columns(df: DataFrame, text_column: str, added: str, prepare: Callable[[], TextsFunction]) -> DataFrame:
    """Append the columns of schema ``added``; they replace existing ones of the same names.

    ``prepare`` runs once per task and returns the function from texts (or nulls) to
    the values of their rows.  All other columns pass through unchanged.
    """
    schema = StructType.fromDDL(added)
    kept = df.drop(*schema.names)
    fields = list(to_arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            rows = [row for texts in _parts(batch.column(text_column)) for row in function(texts)]
            columns = zip(*rows) if rows else [[] for _ in fields]
            new = [pa.array(list(values), type=field.type) for values, field in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays(batch.columns + new, names=batch.schema.names + schema.names)

    return kept.mapInArrow(run, StructType(kept.schema.fields + schema.fields))
