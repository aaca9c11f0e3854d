"""Skew-resistant joins that stay balanced when one join key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    least,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.operators.windows import last_before, sliced_window
from tillroll.runtime.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16
_SALT = "_salt"
_MIN_SALTS, _MAX_SALTS = 8, 2000
# 64-bit words and keys per Bloom filter block (one row), giving a false positive rate of about 0.1%.
_SIEVE_WORDS, _SIEVE_KEYS = 8, 32


class Lookup:
    """A lookup table with one row per key, materialized and sized once for joins with large DataFrames.

    It is broadcast if its estimated size is within ``BROADCAST_LIMIT_SETTING``. Otherwise a salted shuffle
    join spreads the rows of each hot key across many tasks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self.table = materialize(df)
        size, self._count = self.table.agg(
            F.sum(_estimate_value_bytes(struct("*"), df.schema)), count("*")
        ).first()
        self._limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self._is_small = (size or 0) <= self._limit

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from the distinct keys in ``df``."""
        return cls(df.select(*keys).distinct(), keys)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, with this table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._is_small:
            return df.join(broadcast(self.table), self._keys, how)
        return self._salted_join(df, how)

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this table (semi join)."""
        return self.join(df, "left_semi").select(df.columns)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by key without shuffling it. False positives are possible, so an exact join must follow."""
        return self.filter(df) if self._is_small else self._sifted(df)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this table (anti join)."""
        return self.join(df, "left_anti").select(df.columns)

    def _sifted(self, df: DataFrame) -> DataFrame:
        """Apply a Bloom filter of the keys, keeping all matching rows and some false positives.

        Each key sets one bit in every word of one filter block. The filter is capped at the broadcast limit, so its
        false positive rate rises once the keys exceed its capacity.
        """
        max_blocks = self._limit // ((_SIEVE_WORDS + 2) * _BYTES_PER_FIELD)
        num_blocks = max(1, min(self._count // _SIEVE_KEYS, max_blocks))
        key_hash = xxhash64(
            *[col(key).try_cast(self.table.schema[key].dataType) for key in self._keys]
        )

        def with_block(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_hash", key_hash).withColumn(
                "_row", pmod(xxhash64("_hash"), lit(num_blocks))
            )

        bits = {
            f"_word{n}": call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftright("_hash", 6 * n).bitwiseAND(63),
            )
            for n in range(_SIEVE_WORDS)
        }
        bloom_df = (
            with_block(self.table)
            .groupBy("_row")
            .agg(*[bit_or(bit).alias(word) for word, bit in bits.items()])
        )
        all_bits_set = least(
            *[col(word).bitwiseAND(bit) != 0 for word, bit in bits.items()]
        )
        return (
            with_block(df)
            .join(broadcast(bloom_df), "_row")
            .filter(all_bits_set)
            .select(df.columns)
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = min(max(num_partitions, _MIN_SALTS), _MAX_SALTS)
        key_hash = xxhash64(*self._keys)
        # Returns at most `num_salts` hashes, covering every key with more than 1 / num_salts of the rows.
        hot_key_hashes = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], support=1 / num_salts)
            .first()[0]
        )
        salts_per_key = when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)
        salted_df = df.withColumn(_SALT, spark_partition_id() % salts_per_key)
        replicated_lookup = self.table.withColumn(
            _SALT, explode(sequence(lit(0), salts_per_key - 1))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*self._keys, _SALT], how
        ).drop(_SALT)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a lookup table that has one row per key. See ``Lookup``."""
    return Lookup(lookup_df, keys).join(df, how)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Match each distinct probe row to the latest event with the same keys and a strictly earlier time.

    With ``forward``, match the earliest event with a strictly later time. The event's non-key columns are
    returned in the ``match`` struct, which is null if there is no match. Ties on time go to the event with
    the lowest struct. Rows with a null key or time are dropped.

    Both sides are unioned and scanned in time order, which avoids a join fan-out however many rows a key has.
    """
    required_cols = [*keys, time_col]
    payload = struct(*[name for name in events.columns if name not in keys]).alias(
        "_event"
    )
    timeline = (
        probes.dropna(subset=required_cols)
        .unionByName(
            events.dropna(subset=required_cols).select(*required_cols, payload),
            allowMissingColumns=True,
        )
        .distinct()
    )
    # Sort each probe before events with the same timestamp, so that it cannot match them.
    order_by = [
        desc(time_col) if forward else asc(time_col),
        desc_nulls_first("_event"),
        *[name for name in probes.columns if name not in required_cols],
    ]
    matched = sliced_window(timeline, keys, order_by, match=last_before(col("_event")))
    return matched.filter(col("_event").isNull()).drop("_event")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, including nested values and erring on the high side."""
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        return lit(_BYTES_PER_FIELD)
    return coalesce(data_bytes.cast("long"), lit(0)) + _BYTES_PER_FIELD
