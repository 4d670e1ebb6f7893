"""Skew-tolerant joins of metadata onto answers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
)

from wavepool.runtime import checkpoint_with_aggregates

log = logging.getLogger(__name__)

BROADCAST_BYTES_CONF = "spark.wavepool.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SALT_COUNT_CONF = "spark.wavepool.salts"
DEFAULT_SALT_COUNT = 32

_PARTITION_BYTES = 8 << 20
_BITMAP_ROW_BYTES = 32
_AQE_CONF_KEYS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def join_by_hash(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, left_semi or left_anti join.

    Rows are joined on a 64-bit hash of the keys, then compared on the keys themselves. One integer
    is much faster to look up or sort than several strings. No other operator can reuse the
    partitioning by that hash, so adaptive query execution (AQE) can always split skewed partitions.
    """
    left_types = dict(left.dtypes)
    left_keys = [f"`{key}`" for key in on]
    right_keys = [f"`_right_{key}`" for key in on]
    cast_right_keys = [
        f"try_cast({right_key} AS {left_types[key]})"
        for key, right_key in zip(on, right_keys)
    ]
    # Avoid plain equality, which Spark would extract as an additional equi-join key.
    key_predicates = [
        f"({a} >= {b} AND {a} <= {b} OR {a} IS NULL AND {b} IS NULL)"
        for a, b in zip(left_keys, right_keys)
    ]
    join_condition = " AND ".join(
        [
            f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(cast_right_keys)})",
            *key_predicates,
        ]
    )
    renamed_right = right.withColumnsRenamed({key: f"_right_{key}" for key in on})
    return left.join(renamed_right, F.expr(join_condition), how).drop(
        *(f"_right_{key}" for key in on)
    )


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized once along with its size statistics.

    Selections, crosswalks and cell totals grow with the archive, so they may not fit in executor
    memory, and Spark's own size estimates are based on compressed files. A lookup is broadcast
    only if its measured size is within ``spark.wavepool.broadcastBytes``.

    Larger lookups use a shuffle join. For inner and semi joins, a key bitmap that fits the broadcast
    limit filters out most unmatched rows before the shuffle. AQE handles skewed keys; for streaming
    queries, or when AQE is disabled, keys are salted across ``spark.wavepool.salts`` partitions.
    """

    table: DataFrame
    n_rows: int
    n_bytes: int
    # False if n_rows and n_bytes are only upper bounds inherited from a larger table.
    is_measured: bool = True

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint a table and measure its size in the same pass."""
        row_bytes = F.expr(" + ".join(["16", *map(_field_size_expr, table.schema)]))
        checkpointed, (n_rows, n_bytes) = checkpoint_with_aggregates(
            table, F.count("*"), F.sum(row_bytes)
        )
        # A small table coalesced to one partition can be aggregated and self-joined without a shuffle.
        return cls(
            checkpointed.coalesce(1 + (n_bytes or 0) // _PARTITION_BYTES),
            n_rows,
            n_bytes or 0,
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter, projection or aggregation, keeping the current size as an upper bound."""
        return replace(self, table=transform(self.table), is_measured=False)

    def select(self, *columns: str) -> "Lookup":
        """Return a lookup with only the given columns."""
        return self.narrowed(lambda table: table.select(*columns))

    def fits_broadcast(self) -> bool:
        """Return whether this lookup is small enough to broadcast."""
        return self.n_bytes <= self._broadcast_limit()

    def _broadcast_limit(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def join_onto(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this lookup onto ``facts`` with ``join_by_hash``, choosing the strategy by lookup size."""
        conf = self.table.sparkSession.conf
        broadcast_limit = self._broadcast_limit()
        if self.n_bytes <= broadcast_limit:
            return join_by_hash(facts, self.table.hint("broadcast"), on, how)
        if broadcast_limit > 0 and not self.is_measured:
            return Lookup.of(self.table).join_onto(facts, on, how)
        log.info(
            "Joining on %s by a shuffle: %d bytes are too many to broadcast",
            on,
            self.n_bytes,
        )
        n_words = min(broadcast_limit // _BITMAP_ROW_BYTES, self.n_rows)
        if how in ("inner", "left_semi") and self.n_rows < 64 * n_words:
            facts = _prefilter_by_bitmap(facts, self.table, on, n_words)
        if not facts.isStreaming and all(
            conf.get(key) == "true" for key in _AQE_CONF_KEYS
        ):
            return join_by_hash(facts, self.table.hint("merge"), on, how)
        n_salts = int(conf.get(SALT_COUNT_CONF, str(DEFAULT_SALT_COUNT)))
        salted_facts = facts.withColumn(
            "_salt", F.pmod(_row_hash(facts), F.lit(n_salts))
        )
        replicated_lookup = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        return join_by_hash(
            salted_facts, replicated_lookup.hint("merge"), [*on, "_salt"], how
        ).drop("_salt")


def _prefilter_by_bitmap(
    facts: DataFrame, lookup_df: DataFrame, on: Sequence[str], n_words: int
) -> DataFrame:
    """Filter ``facts`` by a bitmap of the lookup keys in 64-bit words. False positives are possible."""

    def get_bit_position(key_hash: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)), key_hash.bitwiseAND(
            63
        ).cast("int")

    fact_types = dict(facts.dtypes)
    word, bit = get_bit_position(
        F.xxhash64(*(F.col(key).try_cast(fact_types[key]) for key in on))
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = lookup_df.groupBy(word.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word, bit = get_bit_position(F.xxhash64(*on))
    is_set = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return facts.join(bitmap.hint("broadcast"), is_set, "left_semi")


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{field.name}`), 0L)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    # Offsets and padding make a nested value a few times larger than its string representation.
    return f"16 + 4 * coalesce(octet_length(string(`{field.name}`)), 0L)"


def _row_hash(facts: DataFrame) -> Column:
    """Hash each row for a deterministic salt, so that task retries send it to the same partition."""
    cheap_to_hash_types = (IntegralType, StringType)
    return F.hash(
        *(
            field.name
            for field in facts.schema
            if isinstance(field.dataType, cheap_to_hash_types)
        )
    )
