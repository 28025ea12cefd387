"""Place documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own; the
shards then take turns, each claiming the first free slot of its order.  A
document's slot is its hashed id modulo the table size.  Shards get equal parts
of the table (within one slot), and when a shard is added or lost most
documents stay where they are.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

SLOTS = 65537
"""Table size, a prime well above 100 slots a shard."""


def fill_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one a slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every order visits each slot")
    names = [s.encode() for s in shards]
    at = [xxhash.xxh64_intdigest(n, seed=1) % slots for n in names]
    step = [xxhash.xxh64_intdigest(n, seed=2) % (slots - 1) + 1 for n in names]
    owners = np.full(slots, -1, np.int32)
    claimed = 0
    while claimed < slots:
        for shard in range(min(len(shards), slots - claimed)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owners[at[shard]] = shard
            claimed += 1
    return owners


def place_documents(documents: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """All rows with ``slot`` and ``shard`` added (existing columns of these names are replaced).

    The table has ``slots`` rows whatever the data, so it is broadcast and no
    document moves.  Rows with one ``doc_id`` share a shard; a NULL id counts as
    an id of its own.
    """
    owners = fill_table(shards, slots)
    table = documents.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners.tolist())], "slot int, shard string")
    rows = documents.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot", "left").select(*documents.drop("slot", "shard").columns, "slot", "shard")
