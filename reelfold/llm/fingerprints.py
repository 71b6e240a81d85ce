"""Duplicate fingerprint detection across a corpus, shuffling about ten bytes per fingerprint.

A corpus has as many word windows as words, so one Spark row per window would be several times
larger than the text. Instead, fingerprints are shuffled in binary packets, one per text batch and
key range, and only duplicates get a reply. Each batch deduplicates its fingerprints before sending
them, so even a passage repeated throughout the corpus adds only one record per batch.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reelfold.llm.arrays import run_offsets
from reelfold.llm.layout import estimate_group_count
from reelfold.llm.words import (
    MAX_BATCH_BYTES,
    to_binary_array,
    bounded_batches,
    texts_to_bytes,
)

_PACKET_SCHEMA = "receiver long, sender long, is_notes boolean, payload binary"


class FingerprintExchange(ABC):
    """Base class for a two-shuffle exchange from text batches to fingerprint key ranges and back."""

    #: The dtype of the record a batch sends per fingerprint. Its uint64 `key` is the fingerprint.
    record: np.dtype
    #: The dtype of the reply a batch receives for a fingerprint that also occurs in other batches.
    reply: np.dtype
    #: The output schema of `conclude`.
    schema: str

    @abstractmethod
    def describe(self, batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        """Return one record per distinct key, sorted by key, and the batch state for `conclude`."""

    @abstractmethod
    def answer(self, records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one reply per record. Records between consecutive offsets share a key."""

    @abstractmethod
    def conclude(self, state: dict, replies: np.ndarray) -> pa.Table:
        """Return the output rows for one batch."""

    def run(self, texts: DataFrame) -> DataFrame:
        """Run the three steps on `texts (doc_id, text)`. Each batch is sorted by `doc_id`."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_key_ranges = estimate_group_count(texts, total_bytes, MAX_BATCH_BYTES)
        # Sort so that a retried task produces the same batches, since the replies refer to them.
        return (
            texts.sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                lambda batches: self._send(batches, num_key_ranges), _PACKET_SCHEMA
            )
            .groupBy("receiver")
            .applyInArrow(lambda packets: self._respond(packets), _PACKET_SCHEMA)
            .groupBy("receiver")
            .applyInArrow(lambda packets: self._receive(packets), self.schema)
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], num_key_ranges: int
    ) -> Iterator[pa.RecordBatch]:
        first_sender = TaskContext.get().partitionId() << 32
        for sender, batch in enumerate(bounded_batches(batches), first_sender):
            records, state = self.describe(batch)
            receivers = (records["key"] >> np.uint64(32)) * np.uint64(
                num_key_ranges
            ) >> np.uint64(32)
            yield from _pack(records, receivers.astype(np.int64), sender).to_batches()
            yield pa.record_batch(
                {
                    "receiver": [sender],
                    "sender": [sender],
                    "is_notes": [True],
                    "payload": [pickle.dumps(state)],
                }
            )

    def _respond(self, packets: pa.Table) -> pa.Table:
        records, senders = _unpack(packets, self.record)
        order = np.argsort(records["key"])
        key_counts = np.diff(run_offsets(records["key"][order]))
        order = order[np.repeat(key_counts > 1, key_counts)]
        records, senders = records[order], senders[order]
        replies = self.answer(records, run_offsets(records["key"]))
        order = np.argsort(senders, kind="stable")
        state_packets = packets.filter(packets["is_notes"])
        reply_packets = _pack(replies[order], senders[order], sender=0)
        return pa.concat_tables(
            [reply_packets, state_packets.cast(reply_packets.schema)]
        )

    def _receive(self, packets: pa.Table) -> pa.Table:
        (pickled_state,) = packets.filter(packets["is_notes"])["payload"].to_pylist()
        return self.conclude(
            pickle.loads(pickled_state), _unpack(packets, self.reply)[0]
        )


def _pack(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialize records into one packet per run of equal receivers."""
    offsets = run_offsets(receivers)
    record_size = records.dtype.itemsize
    payload = np.empty(len(records) * record_size, np.uint8)
    record_bytes = np.asarray(records).view(np.uint8).reshape(-1, record_size)
    for byte_index, positions in enumerate(_byte_positions(offsets, record_size)):
        payload[positions] = record_bytes[:, byte_index]
    return pa.table(
        {
            "receiver": receivers[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender),
            "is_notes": np.zeros(len(offsets) - 1, bool),
            "payload": to_binary_array(payload, offsets * record_size),
        }
    )


def _unpack(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets, returning all records and the sender of each record."""
    packets = packets.filter(pc.invert(packets["is_notes"]))
    payload, byte_offsets = texts_to_bytes(packets["payload"].combine_chunks())
    offsets = byte_offsets // dtype.itemsize
    record_bytes = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for byte_index, positions in enumerate(_byte_positions(offsets, dtype.itemsize)):
        record_bytes[:, byte_index] = payload[positions]
    senders = np.repeat(packets["sender"].to_numpy(), np.diff(offsets))
    return record_bytes.ravel().view(dtype), senders


def _byte_positions(offsets: np.ndarray, record_size: int) -> Iterator[np.ndarray]:
    """Yield, for each byte index within a record, that byte's payload position for every record.

    Packets use a byte-stream-split layout (all first bytes, then all second bytes, and so on), so
    bytes that rarely vary compress well in the shuffle.
    """
    record_counts = np.diff(offsets)
    strides = np.repeat(record_counts, record_counts)
    positions = np.arange(offsets[-1]) + np.repeat(
        offsets[:-1] * (record_size - 1), record_counts
    )
    for _ in range(record_size):
        yield positions
        positions += strides
