"""Shuffle values as packed binary rows (packets) when one row per value, e.g. per word, is too expensive."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tremorlake.llm.arrays import to_binary_array, run_start_mask
from tremorlake.llm.frames import group_round_robin

# Maximum packets per sender. This avoids tiny packets when there are many receivers.
MAX_FAN_OUT = 4096


@dataclass(frozen=True)
class Route:
    """A shuffle plan from sender ids to receiver ids, for values with the given NumPy ``columns``.

    If there are more receivers than the fan-out, each packet targets a range of receivers. Each later hop
    merges packets from up to ``fan_out`` senders and splits them into narrower ranges, as in a radix sort.
    """

    columns: Mapping[str, type]
    receivers: int
    fan_out: int
    hops: int

    @classmethod
    def to(cls, n_receivers: int, **columns: type) -> "Route":
        hops = max(1, math.ceil(math.log(n_receivers, MAX_FAN_OUT)))
        return cls(
            columns | {"addresses": np.uint32},
            n_receivers,
            math.ceil(n_receivers ** (1 / hops)),
            hops,
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "receiver long",
                "sender long",
                *(f"{name} binary" for name in self.columns),
            ]
        )

    def send(
        self, sender: int, receivers: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        """Pack values into packets addressed to their receivers. Runs inside a task."""
        return self._pack(
            sender, values | {"addresses": receivers}, self.fan_out ** (self.hops - 1)
        )

    def deliver(self, packets_df: DataFrame) -> GroupedData:
        """Shuffle packets through any remaining hops and group them by final ``receiver``."""
        for hop in reversed(range(self.hops - 1)):
            packets_df = self._relay(packets_df, self.fan_out**hop)
        return group_round_robin(packets_df, "receiver", self.receivers)

    def open(self, packets: pa.Table, column: str) -> np.ndarray:
        """Unpack one column from all packets into a NumPy array. Runs inside a task."""
        return np.frombuffer(
            b"".join(packets[column].to_pylist()), self.columns[column]
        )

    def _relay(self, packets_df: DataFrame, range_size: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            values = {name: self.open(group, name) for name in self.columns}
            return self._pack(group["sender"][0].as_py(), values, range_size)

        rekeyed_df = packets_df.selectExpr(
            "receiver", f"sender div {self.fan_out} AS sender", *self.columns
        )
        return rekeyed_df.groupBy("receiver", "sender").applyInArrow(
            repack, self.schema
        )

    def _pack(
        self, sender: int, values: Mapping[str, np.ndarray], range_size: int
    ) -> pa.Table:
        range_ids = values["addresses"] // range_size
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        starts = np.flatnonzero(run_start_mask(range_ids[order]))
        packed = {
            "receiver": range_ids[order[starts]].astype(np.int64),
            "sender": pa.repeat(sender, len(starts)),
        }
        for name, dtype in self.columns.items():
            if name == "addresses" and range_size == 1:
                packed[name] = pa.repeat(b"", len(starts))
            else:
                packed[name] = to_binary_array(
                    values[name].astype(dtype)[order], np.append(starts, len(order))
                )
        return pa.table(packed)
