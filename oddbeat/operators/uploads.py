"""Parse readings from user-uploaded JSON files, whose lines have no ids and may be malformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from oddbeat.errors import SettingError
from oddbeat.operators.groups import count_by_group
from oddbeat.operators.records import parse_records
from oddbeat.readings import RECORD_SCHEMA, SIGNALS
from oddbeat.settings import MAX_GROUP_ROWS
from oddbeat.sources.workspace import stored


def parse_uploaded_readings(
    lines: DataFrame, signal_keys: Sequence[str] = SIGNALS
) -> DataFrame:
    """Parse and store each line that is a JSON object, reading its signals from ``signal_keys``.

    Values that do not match their type in ``RECORD_SCHEMA`` become null. ``reading_id`` is a hash
    of the file name, the fields and the occurrence number among duplicates, so the same files
    produce the same ids regardless of partitioning or order.
    """
    if len(signal_keys) != len(SIGNALS):
        raise SettingError(f"name {len(SIGNALS)} measures, not {list(signal_keys)}")
    metadata = {
        signal: {"json_key": key}
        for signal, key in zip(SIGNALS, signal_keys, strict=True)
    }
    fields = [
        StructField(f.name, f.dataType, metadata=metadata.get(f.name))
        for f in RECORD_SCHEMA
    ]
    records = parse_records(lines, StructType(fields)).filter("NOT is_corrupt")
    columns = ["source_file", *RECORD_SCHEMA.names]
    counts_df = count_by_group(records, columns)

    # Explode the duplicate counts back into rows, using blocks to spread large groups across tasks.
    block_size = MAX_GROUP_ROWS.of(lines.sparkSession)
    blocks_df = counts_df.selectExpr(
        "*", f"explode(sequence(1L, group_size, {block_size}L)) AS block"
    )
    numbered_df = blocks_df.hint("rebalance", "source_file", "block").selectExpr(
        *columns,
        f"explode(sequence(block, least(block + {block_size - 1}, group_size))) AS repeat_no",
    )
    return stored(
        numbered_df.selectExpr("xxhash64(to_json(struct(*))) AS reading_id", *columns)
    )
