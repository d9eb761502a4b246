"""Running vectorised Python in tasks, over chunks whose size bounds the memory it needs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.support.arrays import sizes_to_bounds, run_bounds
from meterhouse.llm.support.rows import unique_column_name

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Working arrays take some thirty times the text, so a worker stays near 100 MB.
CHUNK_BYTES = 2 << 20
MAX_CACHE_BYTES = 32 << 20


def sanitized_text() -> Column:
    """Return ``text`` with null as empty, and with U+FFFD for bytes that are not UTF-8."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut texts into stretches of at most ``max_bytes``; a longer text stands alone, whole."""
    bounds = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        end = max(fitting, start + 1)
        yield slice(start, end)
        start = end


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each chunk of ``rows``, measured by their ``text``, into any number of new rows."""
    build = _make_batch_builder(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                yield build(function(batch[chunk]))

    return rows.mapInArrow(run, schema)


def with_text_columns(
    docs: DataFrame,
    function: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns that ``function`` derives from each text, replacing any of their names.

    Only the text travels to Python, so unused columns are still pruned. ``source`` takes its
    place: a binary column, or a struct that starts with the text.
    """
    build = _make_batch_builder(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            texts = values.field(0) if pa.types.is_struct(values.type) else values
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield build(function(values[chunk])).to_struct_array()

    fields = StructType.fromDDL(schema)
    # The mark keeps the optimiser from running the function again for a filter on its result.
    derive = arrow_udf(run, fields).asNondeterministic()
    result = unique_column_name(docs, "derived")
    derived = docs.withColumn(
        result, derive(sanitized_text() if source is None else source)
    )
    return derived.withColumns({name: col(result)[name] for name in fields.names}).drop(
        result
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the rows of each value of ``key``, a number that is never null.

    The caller bounds the groups. Unlike ``applyInArrow``, many small groups share one transfer.
    """
    build = _make_batch_builder(schema)

    def stretches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_bounds(keys).tolist()):
                yield keys[start], batch[start:end]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(stretches(batches), lambda stretch: stretch[0]):
            result = build(function(pa.concat_batches([batch for _, batch in group])))
            if result.num_rows:
                yield result

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


class BoundedCache:
    """Remembers what a costly function gave for each distinct value that a task has seen.

    Frequent words turn up early, so the memo simply stops growing at ``max_bytes``.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self.function = function
        self.max_bytes = max_bytes
        self.known: pa.Array | None = None
        self.results: pa.Array | None = None

    def __call__(self, values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        return self.of_distinct(coded.dictionary).take(coded.indices)

    def of_distinct(self, values: pa.Array) -> pa.Array:
        """Return the result for each of these values, of which no two are equal."""
        if self.known is None:
            self.known, self.results = values, self.function(values)
            return self.results
        places = pc.index_in(values, self.known).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        new = values.filter(is_new)
        places[is_new] = len(self.known) + np.arange(len(new))
        results = pa.concat_arrays([self.results, self.function(new)])
        if self.known.nbytes + self.results.nbytes < self.max_bytes:
            self.known, self.results = pa.concat_arrays([self.known, new]), results
        return results.take(places)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(values, data_type: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(data_type) if is_arrow else pa.array(values, data_type)

    def build(columns: Columns) -> pa.RecordBatch:
        arrays = [typed(columns[field.name], field.type) for field in arrow_schema]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build
