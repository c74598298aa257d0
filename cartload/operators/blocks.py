"""Block-partitioned tables for iterative algorithms.

Static data is shuffled once and cached. Changing data is exchanged between blocks as payloads.
Each payload is one row of compressed columnar data, much smaller than the individual rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from cartload.operators.joins import union_by_name

# A row's target block is the value of this column modulo the number of blocks.
TARGET_BLOCK_COLUMN = "to"

ROWS_PER_BLOCK = 1_000_000

# Blocks may shrink to this fraction of their target size to avoid leaving cores idle.
LEAST_FILL = 0.1

PAYLOAD_DDL = "block int, name string, rows binary"
_PAYLOAD_SCHEMA = pa.schema(
    {"block": pa.int32(), "name": pa.string(), "rows": pa.binary()}
)


class Block(dict[str, pd.DataFrame]):
    """The tables of block `number` out of `count`, keyed by name and lazily deserialized."""

    def __init__(
        self, number: int, count: int, serialized: Mapping[str, Sequence[bytes]]
    ) -> None:
        self.number = number
        self.count = count
        self._packed = serialized

    def __missing__(self, name: str) -> pd.DataFrame:
        self[name] = pa.concat_tables(
            map(_deserialize_table, self._packed[name])
        ).to_pandas()
        return self[name]

    def copies(
        self, rows: pd.DataFrame, row_indices: np.ndarray, keys: np.ndarray
    ) -> pd.DataFrame:
        """Route the rows at `row_indices` to their keys' blocks, at most once per row and block."""
        routes = pd.unique(row_indices * self.count + keys % self.count)
        return rows.iloc[routes // self.count].assign(to=routes % self.count)

    def to_all(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Replicate `rows` to every block."""
        return rows.merge(
            pd.DataFrame({TARGET_BLOCK_COLUMN: np.arange(self.count)}), how="cross"
        )


Tables = dict[str, pd.DataFrame]

# Returns the tables for the next step. Tables without `TARGET_BLOCK_COLUMN` stay in their block.
Step = Callable[[Block], Tables]


class Blocks:
    """Context manager that caches `static_tables` in `count` blocks, sorted within each block."""

    def __init__(self, count: int, **static_tables: DataFrame) -> None:
        self.count = count
        self._blanks = {
            name: _packed(rows.drop(TARGET_BLOCK_COLUMN).limit(0).toArrow())
            for name, rows in static_tables.items()
        }
        payloads = union_by_name(
            self.pack(name, rows) for name, rows in static_tables.items()
        )
        self._fixed = payloads.repartitionById(count, "block")

    def __enter__(self) -> Self:
        self._fixed.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._fixed.unpersist()

    def pack(self, name: str, rows: DataFrame) -> DataFrame:
        """Serialize `rows` into one payload per block, sorted by all columns from left to right."""

        def build_payload(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            table = table.drop_columns(TARGET_BLOCK_COLUMN)
            table = table.sort_by(
                [(column, "ascending") for column in table.column_names]
            )
            return pa.table(
                [[key[0].as_py()], [name], [_packed(table)]], schema=_PAYLOAD_SCHEMA
            )

        routed = rows.withColumn(
            TARGET_BLOCK_COLUMN, pmod(TARGET_BLOCK_COLUMN, lit(self.count)).cast("int")
        )
        return (
            routed.repartitionById(self.count, TARGET_BLOCK_COLUMN)
            .groupBy(TARGET_BLOCK_COLUMN)
            .applyInArrow(build_payload, PAYLOAD_DDL)
        )

    def run(self, payloads: DataFrame, steps: Sequence[Step]) -> DataFrame:
        """Apply `steps` and return the new payloads. A single block needs no shuffle in between."""
        for stage in [steps] if self.count == 1 else [[step] for step in steps]:
            payloads = self._stage(
                payloads, partial(_apply_steps, stage, self.count, self._blanks)
            )
        return payloads

    def _stage(
        self, payloads: DataFrame, stage_fn: Callable[..., pa.Table]
    ) -> DataFrame:
        grouped_payloads = payloads.repartitionById(self.count, "block").groupBy(
            col("block")
        )
        cogrouped = self._fixed.groupBy(col("block")).cogroup(grouped_payloads)
        return cogrouped.applyInArrow(
            lambda static, incoming: stage_fn(static, incoming), PAYLOAD_DDL
        )


def block_count(
    spark: SparkSession, rows: int, rows_per_block: int = ROWS_PER_BLOCK
) -> int:
    """Return the number of blocks to use for a table with `rows` rows."""
    full_blocks = rows / rows_per_block
    return int(
        np.ceil(
            max(
                1,
                full_blocks,
                min(full_blocks / LEAST_FILL, spark.sparkContext.defaultParallelism),
            )
        )
    )


def read_block_table(payloads: DataFrame, name: str, ddl: str) -> DataFrame:
    """Deserialize the table `name` from all blocks into a DataFrame."""

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized in batch["rows"]:
                yield from _deserialize_table(serialized.as_py()).to_batches()

    return payloads.where(col("name") == name).mapInArrow(deserialize_batches, ddl)


def _apply_steps(
    steps: Sequence[Step], count: int, blanks: Mapping[str, bytes], *held: pa.Table
) -> pa.Table:
    payloads = [payload for table in held for payload in table.to_pylist()]
    serialized = defaultdict(list)
    for payload in payloads:
        serialized[payload["name"]].append(payload["rows"])
    block = Block(
        payloads[0]["block"],
        count,
        {name: [blanks[name]] for name in blanks} | serialized,
    )
    for step in steps:
        tables = step(block)
        for name, rows in tables.items():
            block[name] = rows.drop(
                columns=TARGET_BLOCK_COLUMN, errors="ignore"
            ).reset_index(drop=True)
    outgoing = [
        {"block": number, "name": name, "rows": _packed(partition)}
        for name, rows in tables.items()
        for number, partition in _partition_by_block(rows, block)
    ]
    return pa.Table.from_pylist(outgoing, _PAYLOAD_SCHEMA)


def _partition_by_block(
    rows: pd.DataFrame, block: Block
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each target block's number and rows.

    The source block always gets a partition, even if empty, so that every block has every table.
    """
    table = pa.table(
        {name: rows[name].to_numpy() for name in rows if name != TARGET_BLOCK_COLUMN}
    )
    if TARGET_BLOCK_COLUMN not in rows:
        yield block.number, table
        return
    indices_by_block = rows.groupby(
        rows[TARGET_BLOCK_COLUMN].to_numpy() % block.count
    ).indices
    for number, row_indices in (
        {block.number: np.empty(0, int)} | indices_by_block
    ).items():
        yield int(number), table.take(row_indices)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()
