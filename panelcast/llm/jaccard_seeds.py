"""Initial region assignment for the Jaccard join.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus
cannot separate them: every text would fall into every boundary window. The initial pivots are
therefore derived from the shingles. A shingle's *owner* is the first document that contains it, and
owners are ranked by id.

Consider two documents with similarity at least t, and the highest-ranked owner of their shared
shingles. In each document, a fraction of at least t of the shingles has an owner ranked no higher.
Assigning a document to the region of each of its owners that meets this condition therefore misses
no links. A document that owns more than a fraction 1 - t of its shingles joins no other document's
region, regardless of what it quotes.

This holds for any assignment of owners and ranks. Hashes can therefore be truncated for the
shuffle, and very common shingles can take their owner from a sample and skip the shuffle entirely.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.frames import uniform
from panelcast.llm.shingles import run_starts, shingle_set
from panelcast.llm.voronoi import Similarity

SHINGLES_PER_BUCKET = 2**21
_MIN_BUCKETS = 64
_SHINGLES_PER_BATCH = 2**20

# Common shingles occur in at least _MIN_COMMON_COUNT sampled documents. The most frequent are
# broadcast.
_MIN_SAMPLE = 2_000
_MIN_COMMON_COUNT = 8
_MAX_COMMON = 2**18
_FILTER_BITS = 22

_OWNER_COUNTS_SCHEMA = "id long, owner long, rare boolean, shingles long"
# Each row holds a bucket's truncated hashes with run-length encoded document ids. Rows with a
# negative bucket hold pre-aggregated owner counts instead.
_PACKED_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "runs": pa.list_(pa.int32()),
        "hashes": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int64()),
    }
)


def seed_regions(
    texts: DataFrame, sizes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sorted ``regions``, identified by owner id, for each ``id`` that may have a link.

    Args:
        texts: ``id`` and ``text`` of all documents.
        sizes: ``id``, ``n_shingles`` and ``first`` (the first id with an identical shingle set) of
            the same documents.
    """
    n_documents, n_shingles = sizes.agg(F.count("*"), F.sum("n_shingles")).first()
    n_buckets = max(_MIN_BUCKETS, math.ceil((n_shingles or 0) / SHINGLES_PER_BUCKET))
    # Scale the sample to detect any shingle frequent enough to fill a bucket on its own.
    fraction = max(
        _MIN_SAMPLE / max(n_documents, 1), 2 * _MIN_COMMON_COUNT / SHINGLES_PER_BUCKET
    )
    common = texts.sparkSession.sparkContext.broadcast(
        _Common.find(texts, fraction, similarity)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes in _iter_postings(batches, similarity.words):
            yield from _pack_postings(ids, hashes, common.value, n_buckets)

    owner_counts = (
        texts.mapInArrow(pack_batches, from_arrow_schema(_PACKED_POSTINGS_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(_count_shingles_by_owner, _OWNER_COUNTS_SCHEMA)
        .groupBy("id", "rare", "owner")
        .agg(F.sum("shingles").alias("shingles"))
        .join(sizes.where("id = first").select("id", "n_shingles"), "id")
    )
    running_total = F.sum("shingles").over(
        Window.partitionBy("id").orderBy("rare", "owner")
    )
    flagged = owner_counts.withColumn(
        "visits", similarity.reached(running_total, F.col("n_shingles"))
    )
    members = flagged.where("visits").select(
        F.explode(F.array("id", "owner")).alias("id"), "owner"
    )
    return members.groupBy("id").agg(
        F.sort_array(F.collect_set("owner")).alias("regions")
    )


@dataclass(frozen=True)
class _Common:
    """Sorted common shingle hashes and their owners, which rank below all rare-shingle owners."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def find(
        cls, texts: DataFrame, fraction: float, similarity: Similarity
    ) -> "_Common":
        sample = texts.where(uniform(F.col("id")) < fraction)
        frequent = (
            sample.select(
                "id", F.explode_outer(similarity.sets(F.col("text"))).alias("hash")
            )
            .groupBy("hash")
            .agg(F.count("hash").alias("holders"), F.min("id").alias("owner"))
            .where(F.col("holders") >= _MIN_COMMON_COUNT)
            .orderBy(F.desc("holders"), "hash")
            .limit(_MAX_COMMON)
            .toArrow()
            .sort_by("hash")
        )
        return cls(frequent["hash"].to_numpy(), frequent["owner"].to_numpy())

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the common shingles in ``hashes``, and their owners."""
        mask = 2**_FILTER_BITS - 1
        prefilter = np.zeros(mask + 1, bool)
        prefilter[self.hashes & mask] = True
        candidate_idx = np.flatnonzero(prefilter[hashes & mask])
        lookup_idx = np.searchsorted(self.hashes[:-1], hashes[candidate_idx])
        is_match = self.hashes[lookup_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], self.owners[lookup_idx[is_match]]


def _iter_postings(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield parallel arrays of document ids and shingle hashes, in batches of bounded size."""
    ids, shingle_sets, buffer_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            shingle_sets.append(shingle_set(text.as_py(), shingle_size))
            buffer_size += len(shingle_sets[-1]) + 1
            if buffer_size >= _SHINGLES_PER_BATCH:
                yield np.repeat(ids, list(map(len, shingle_sets))), np.concatenate(
                    shingle_sets
                )
                ids, shingle_sets, buffer_size = [], [], 0
    if ids:
        yield np.repeat(ids, list(map(len, shingle_sets))), np.concatenate(shingle_sets)


def _pack_postings(
    ids: np.ndarray, hashes: np.ndarray, common: _Common, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    common_idx, owners = common.locate(hashes)
    if len(common_idx):
        doc_ids, owners, counts = _count_pairs(ids[common_idx], owners)
        row = {
            "bucket": -1 - abs(hash(ids[0])),
            "ids": doc_ids,
            "runs": counts,
            "owners": owners,
        }
        yield pa.RecordBatch.from_pylist([row], _PACKED_POSTINGS_SCHEMA)
    ids = np.delete(ids, common_idx)
    hashes = np.delete(hashes, common_idx)
    bucket = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    ids = ids[order]
    short_hashes = hashes[order].astype(np.int32)
    bucket_starts = run_starts(bucket)
    runs = run_starts(bucket, ids)
    hash_offsets = np.append(bucket_starts, len(ids)).astype(np.int32)
    run_offsets = np.searchsorted(runs, hash_offsets).astype(np.int32)
    columns = [
        pa.array(bucket[bucket_starts], pa.int64()),
        pa.ListArray.from_arrays(run_offsets, ids[runs]),
        pa.ListArray.from_arrays(
            run_offsets, np.diff(runs, append=len(ids)).astype(np.int32)
        ),
        pa.ListArray.from_arrays(hash_offsets, short_hashes),
        pa.nulls(len(bucket_starts), _PACKED_POSTINGS_SCHEMA.field("owners").type),
    ]
    yield pa.record_batch(columns, schema=_PACKED_POSTINGS_SCHEMA)


def _count_shingles_by_owner(packets: pa.Table) -> pa.Table:
    """Count, within one bucket, how many of each document's shingles each other document owns."""

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(packets[name]).to_numpy()

    ids = flatten_column("ids")
    counts = flatten_column("runs")
    is_rare = packets["bucket"][0].as_py() >= 0
    if is_rare:
        # Pack the hash into the high bits and the document index into the low bits, so a single
        # sort groups by hash with the owner first.
        unique_ids, doc_idx = np.unique(ids, return_inverse=True)
        keys = flatten_column("hashes").astype(np.int64) << 32 | np.repeat(
            doc_idx, counts
        )
        keys.sort()
        repeat_idx = np.flatnonzero(keys[1:] >> 32 == keys[:-1] >> 32) + 1
        hash_starts = run_starts(keys[repeat_idx] >> 32)
        owner_idx = np.repeat(
            repeat_idx[hash_starts] - 1, np.diff(hash_starts, append=len(repeat_idx))
        )
        doc_ids, owners = (
            unique_ids[keys[idx] & 0xFFFFFFFF] for idx in (repeat_idx, owner_idx)
        )
        ids, owners, counts = _count_pairs(doc_ids, owners)
    else:
        owners = flatten_column("owners")
    return pa.table(
        {
            "id": ids,
            "owner": owners,
            "rare": np.full(len(ids), is_rare),
            "shingles": counts.astype(int),
        }
    )


def _count_pairs(ids: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    pairs = pa.table({"id": ids, "owner": owners}).group_by(
        ["id", "owner"], use_threads=False
    )
    return [
        values.to_numpy() for values in pairs.aggregate([([], "count_all")]).columns
    ]
