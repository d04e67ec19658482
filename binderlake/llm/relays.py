"""Multi-stage shuffle that routes packets of records to many targets while keeping the packets large.

A task writing directly to a million targets would emit single-record packets, so it writes to target ranges instead.
The packets for a range are spread over one intermediate group per target, and each group splits them into finer ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, pmod

from binderlake.llm import arrays
from binderlake.llm.frames import apply_in_blocks

# Maximum number of target ranges that one task writes to.
FAN_OUT = 1_024


@dataclass(frozen=True)
class ShuffleRoute:
    """Shuffle plan for numbered ``targets``. ``widths`` holds the number of targets per address at each stage, ending at 1."""

    targets: int
    widths: tuple[int, ...]

    @classmethod
    def to(cls, num_targets: int) -> ShuffleRoute:
        """Build the route with the fewest shuffles, all with the same fan-out."""
        num_shuffles = next(n for n in count(1) if FAN_OUT**n >= num_targets)
        fan_out = next(n for n in count(1) if n**num_shuffles >= num_targets)
        return cls(
            num_targets,
            tuple(
                fan_out**remaining_stages
                for remaining_stages in reversed(range(num_shuffles))
            ),
        )

    @property
    def addresses(self) -> int:
        """The number of addresses in the next shuffle."""
        return -(-self.targets // self.widths[0])

    def address(self, target_ids: np.ndarray) -> np.ndarray:
        """Map target ids to their addresses in the next shuffle."""
        return target_ids // self.widths[0]

    def relay(
        self, packets: DataFrame, repack: Callable[[pa.Table, ShuffleRoute], pa.Table]
    ) -> DataFrame:
        """Shuffle packets (an address column followed by binary columns) until each address is a single target.

        ``repack`` rebuilds one group's packets for the remaining route. Packets are assigned to groups by a hash that
        ignores byte order, so a retried task that collects the same records in a different order routes them identically.
        """
        address_col, *payload_cols = packets.columns
        for stage, (width, _) in enumerate(pairwise(self.widths), 1):
            salt = pmod(
                apply_in_blocks(_hash_packets, concat(*payload_cols), "long"),
                lit(width),
            )
            grouped = packets.withColumn("lane", salt).groupBy(address_col, "lane")
            packets = grouped.applyInArrow(
                _bind_route(repack, ShuffleRoute(self.targets, self.widths[stage:])),
                packets.schema,
            )
        return packets


def _bind_route(
    repack: Callable[[pa.Table, ShuffleRoute], pa.Table], route: ShuffleRoute
) -> Callable[[pa.Table], pa.Table]:
    return lambda packets: repack(packets, route)


def _hash_packets(packets: pa.Array) -> pa.Array:
    data, offsets = arrays.unpack(packets)
    return pa.array(
        arrays.sum_segments(
            arrays.mix64(np.arange(1, 257, dtype=np.uint64))[data], offsets
        ).view(np.int64)
    )
