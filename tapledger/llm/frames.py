"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tapledger.plans.joins import LookupTable
from tapledger.plans.lineage import new_scratch_dir
from tapledger.sources.parquet import write_and_reload

CHUNK_BYTES = 2**19
MAX_LABELS = 1_000


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table on shared storage, so the result survives executor loss."""
    return write_and_reload(df, new_scratch_dir(df.sparkSession, name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any columns with the same names.

    The struct is passed through ``explode`` to stop Spark from re-evaluating it for each field reference.
    """
    temp_name = temp_column_name("record")
    exploded_df = df.select("*", explode(array(struct_col)).alias(temp_name))
    return (
        exploded_df.drop(*exploded_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame, *, listed: bool) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, or not in ``ids`` if ``listed`` is false. Matching is null-safe."""
    join_key = temp_column_name("id")
    match_flag = temp_column_name("found")
    null_safe_id = array(col("doc_id").cast("long")).alias(join_key)
    id_lookup = LookupTable(
        ids.select(null_safe_id, lit(True).alias(match_flag)).distinct(), join_key
    )
    return (
        id_lookup.join(docs.select("*", null_safe_id), "left")
        .where(col(match_flag).isNotNull() == listed)
        .drop(join_key, match_flag)
    )


def bounded_sample(
    df: DataFrame, label_col: str, key_col: str, rows_per_label: int
) -> DataFrame:
    """Return a deterministic stratified sample of distinct rows, selected by a hash of ``key_col``.

    The sample has about ``rows_per_label`` rows for each non-null value of ``label_col``. Its total size is capped
    at ``rows_per_label`` times the number of labels.
    """
    label_counts = (
        df.where(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not label_counts:
        return df.limit(0)
    count_map = create_map(*(lit(value) for row in label_counts for value in row))
    approx_rank = (
        shiftrightunsigned(xxhash64(key_col), 11) / 2**53 * count_map[col(label_col)]
    )
    return (
        df.where(approx_rank < rows_per_label)
        .distinct()
        .orderBy(approx_rank, label_col)
        .limit(rows_per_label * len(label_counts))
    )


def chunk_ranges(
    sizes: Sequence[int] | np.ndarray, max_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets = np.r_[0, np.cumsum(np.asarray(sizes, np.int64) + 1)]
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and whole texts of each chunk, sized to fit the CPU cache. Nulls become empty strings."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in chunk_ranges(pc.binary_length(encoded).to_numpy()):
        yield row_slice, [
            text.decode("utf-8", "replace") for text in encoded[row_slice].to_pylist()
        ]


def map_text_chunks(
    func: Callable[[list[str]], Sequence],
    schema_ddl: str,
    text_col: Column | str = "text",
) -> Column:
    """Compute a struct matching ``schema_ddl`` for each text. ``func`` maps a chunk of texts to one array per field."""
    return_type = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def process_chunk(texts: list[str]) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(func(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @arrow_udf(return_type)
    def process_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for _, chunk in iter_text_chunks(texts)]
        )

    return process_texts_udf(
        (col(text_col) if isinstance(text_col, str) else text_col).cast("string")
    )
