"""Jumping-window counters as keyed streaming state, which Spark keeps, checkpoints and expires."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from stratum.functions.addresses import with_ipv4
from stratum.operators import windows
from stratum.streaming.runner import batch_path, run_batches

OCTETS = 256
# Every partition of the state costs time in each batch, and there is little state to spread.
STATE_PARTITIONS = 16
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class WindowCounters(StatefulProcessor):
    """The blocks of one octet in the window behind the clock, each with the positions that arrived.

    Positions are bits, so an arrival delivered twice counts once. Every batch moves the clock of
    every octet, also of silent ones, and removes the blocks that fell behind.
    """

    def __init__(self, size: int, kept: int) -> None:
        self.size, self.kept = size, kept

    def init(self, handle) -> None:
        self.clock = handle.getValueState("clock", "seq long")
        self.blocks = handle.getMapState("blocks", "block long", "positions binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(rows))
        clock = int(rows["clock"].max())
        if self.clock.exists():
            clock = max(clock, self.clock.get()[0])
        self.clock.update((clock,))
        oldest = (clock + 1) // self.size - self.kept + 1
        held = {k[0]: int.from_bytes(v[0]) for k, v in self.blocks.iterator()}
        new = dict(held)
        for block, positions in rows[["block", "positions"]].dropna().itertuples(index=False):
            new[int(block)] = new.get(int(block), 0) | int.from_bytes(positions)
        for block in new:
            if block < oldest:
                if block in held:
                    self.blocks.removeKey((block,))
            elif new[block] != held.get(block):
                self.blocks.updateValue((block,), (new[block].to_bytes(self.size // 8 + 1),))
        counts = [bits.bit_count() for block, bits in new.items() if block >= oldest]
        yield pd.DataFrame({"day": [rows["day"].max()], "last_seq": [clock], "octet": [key[0]], "counters": [len(counts)], "arrivals": [sum(counts)]})

    def close(self) -> None:
        pass


def window_state_sizes(stream: DataFrame, out: str, checkpoint: str, window: int = windows.WINDOW,
                       eps: float = windows.EPSILON) -> DataFrame:
    """``day, last_seq, octets, counters, most_blocks`` after each micro-batch of an arrival stream.

    ``stream`` has ``seq, src_ip, day``, and a batch belongs to its latest day. The state holds one
    counter per first octet and block, for the last ``window div B + 1`` blocks behind the greatest
    position received. Tasks first reduce their rows to such counters and tell every octet their
    latest position, so an octet's state meets few rows however many arrivals it has.
    """
    size, n_blocks = windows.block_size(window, eps), windows.kept_blocks(window, eps)
    spark = stream.sparkSession
    # Bad addresses are left out below: a filter here would parse every address several times.
    rows = with_ipv4(stream.select("seq", "src_ip", "day"), "src_ip").select("seq", "octet", "day")

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, clock, day = None, -1, None
        for batch in batches:
            batch = batch.dropna(subset=["octet"])
            if len(batch):
                clock, day = max(clock, int(batch["seq"].max())), max(filter(None, (day, batch["day"].max())))
                kept = pd.concat([kept, batch[["seq", "octet"]]])
                kept = kept[(kept["seq"] + 1) // size > (clock + 1) // size - n_blocks].drop_duplicates()
        if day is not None:
            blocks: dict[tuple[int, int], int] = {}
            for seq, octet in zip(kept["seq"].tolist(), kept["octet"].astype(int).tolist()):
                key = octet, (seq + 1) // size
                blocks[key] = blocks.get(key, 0) | 1 << (seq + 1) % size
            found = [(octet, block, bits.to_bytes(size // 8 + 1)) for (octet, block), bits in blocks.items()]
            found += [(octet, None, None) for octet in range(OCTETS)]
            octets, numbers, bits = zip(*found)
            yield pd.DataFrame({"octet": octets, "block": pd.array(numbers, "Int64"), "positions": bits, "clock": clock, "day": day})

    counters = rows.mapInPandas(reduced, "octet int, block long, positions binary, clock long, day date").groupBy("octet")
    sizes = counters.transformWithStateInPandas(
        WindowCounters(size, n_blocks), "day date, last_seq long, octet int, counters long, arrivals long", "Append", "None"
    )
    before = {name: spark.conf.get(name) for name in (_PROVIDER, _PARTITIONS)}
    spark.conf.set(_PROVIDER, _ROCKSDB)
    spark.conf.set(_PARTITIONS, str(min(STATE_PARTITIONS, int(before[_PARTITIONS]))))
    try:
        run_batches(sizes, lambda batch, i: batch.write.mode("overwrite").parquet(batch_path(f"{out}/sizes", i)), checkpoint)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(f"{out}/sizes").groupBy("batch_id").agg(
        F.max("day").alias("day"), F.max("last_seq").alias("last_seq"), F.count_if(F.col("counters") > 0).alias("octets"),
        F.sum("counters").alias("counters"), F.max("counters").alias("most_blocks"),
    ).drop("batch_id")
