"""Near-duplicate embeddings by learned binary codes, multi-index Hamming tables and exact cosines.

Iterative quantisation turns the space so that the signs of the coordinates make balanced codes.  The
code is cut into parts, each the key of one table.  Two similar vectors agree in some part but for
signs of small coordinates, so a vector also looks under the keys with such signs turned over.
Cosines of the original vectors decide.

Large groups of copies are never multiplied out.  Vectors within half the widest angle of one other, the
centre of their group, are all linked with each other.  Between two groups, the angle of the centres often settles
all pairs at once; only where it doesn't are members compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.llm.storage import read_table, stored
from floodready.operators.components import linked_to_least

SIMILARITY = 0.95
CODE_BITS = 64
FIT_VALUES = 1 << 21     # numbers in the sample that the rotation is learned from (32,768 vectors of 64)
FIT_ROUNDS = 50
GROUP_SIZE = 16          # smaller groups are taken apart again, as a wide group is looked up under many keys
PROBED = 0.25            # share of the largest possible change of sign that is looked up, see ``probes``
BLOCK = 256              # members compared at once
ROUNDING = 1e-7

USABLE = """size(embedding) > 0 and exists(embedding, x -> x != 0)
            and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"""


class Codes(NamedTuple):
    """A learned rotation (dimensions x bits) and what follows from it."""

    mean: np.ndarray
    rotation: np.ndarray
    tables: int
    bits: int         # of the key of one table
    large: float      # coordinates beyond this are unlikely to change their sign

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.rotation

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """The key of each table for rows of signs, with the table's number in the upper bits."""
        parts = signs[:, :self.tables * self.bits].reshape(-1, self.tables, self.bits)
        return parts @ (1 << np.arange(self.bits)) + (np.arange(self.tables) << 40)


def unit_vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def packed(signs: np.ndarray) -> np.ndarray:
    """Up to 64 signs per row as one long."""
    padded = np.zeros((len(signs), CODE_BITS), bool)
    padded[:, :signs.shape[1]] = signs
    return np.packbits(padded, axis=1).view(">i8").ravel().astype(np.int64)


def learn_codes(sample: np.ndarray, n_vectors: int) -> Codes:
    """Principal directions of ``sample``, turned until signs lose as little of the coordinates as possible."""
    mean = sample.mean(0)
    _, directions = np.linalg.eigh(np.cov(sample - mean, rowvar=False).reshape(sample.shape[1], -1))
    directions = directions[:, ::-1][:, :CODE_BITS]
    projected = (sample - mean) @ directions
    width = projected.shape[1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]
    for _ in range(FIT_ROUNDS):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
        turn = left @ right
    bits = min(max(int(np.ceil(np.log2(n_vectors + 1))) + 1, 8), 32, width)  # about one vector for two keys
    return Codes(mean, directions @ turn, width // bits, bits, float(np.median(np.abs(projected @ turn))))


def probes(coordinates: np.ndarray, reach: np.ndarray, codes: Codes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) for each key that vectors within twice ``reach`` of a row are looked up under.

    Of two vectors at a distance d, the part of some table takes up at most d / sqrt(tables).  The
    coordinates that differ in sign there have a length of half of that at most in one of the two, which
    finds the other.  Nearly always it is far less, so only ``PROBED`` of its square is tried: at a
    cosine of just 0.95 this finds 99.9 % of pairs, and more above.
    """
    limit = PROBED * reach ** 2 / codes.tables
    for table in range(codes.tables):
        part = coordinates[:, table * codes.bits:(table + 1) * codes.bits]
        squares, own = part ** 2, codes.keys(coordinates > 0)[:, table]
        row, last, length, turned = np.arange(len(part)), np.full(len(part), -1), np.zeros(len(part)), np.zeros(len(part), np.int64)
        while len(row):
            yield row, own[row] ^ turned
            longer = length[:, None] + squares[row]
            at, bit = np.nonzero((longer <= limit[row][:, None]) & (np.arange(codes.bits) > last[:, None]))
            row, last, length, turned = row[at], bit, longer[at, bit], turned[at] | (1 << bit)


def may_be_within(distance: Column, a: str, b: str, codes: Codes) -> Column:
    """False if two codes differ so much that the vectors must lie further apart than ``distance``.

    Where signs differ, a vector's large coordinate alone makes up ``large``, and two make up twice that.
    """
    differ = F.col(f"{a}.code").bitwiseXOR(F.col(f"{b}.code"))
    large_a, large_b = F.col(f"{a}.large"), F.col(f"{b}.large")
    least = (4 * F.bit_count(differ.bitwiseAND(large_a).bitwiseAND(large_b))
             + F.bit_count(differ.bitwiseAND(large_a.bitwiseXOR(large_b))))
    return least * codes.large ** 2 <= distance * distance + ROUNDING


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of ``similarity`` or more.

    Returns vec_id, n_links (vectors linked directly), component_id (least vec_id reachable by links)
    and kept (whether it is the least).  A vector that is null, empty or zero, or has null or infinite
    components or another length than most, has no links.  Rows that repeat a vec_id count as one
    vector, the least.  Each row with a null vec_id is returned without links and component, and kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    named = stored(rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    usable = named.where(USABLE)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    without = (rows.where("vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), "vec_id", F.lit(True))
                   .toDF("vec_id", "n_links", "component_id", "kept"))
    if lengths is None:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept")).union(without)
    usable = usable.where(F.size("embedding") == lengths["length"])
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(max(FIT_VALUES // lengths["length"], 1)).select("embedding")
    codes = learn_codes(unit_vectors(sample.toArrow()["embedding"].combine_chunks()), lengths["count"])

    widest = float(np.arccos(similarity))
    members = stored(close_groups(usable, codes, widest / 2 - ROUNDING), "members")
    groups = stored(members.groupBy("center").agg(F.count(F.lit(1)).alias("size"), F.min("vec_id").alias("least"),
                                                  F.max("angle").alias("radius"))
                           .join(usable.toDF("center", "embedding"), "center"), "groups")
    pairs = compared(groups, candidates(groups, codes, widest), similarity)
    settled, open_pairs = pairs.where("linked"), pairs.where("not linked")
    counted = stored(compared_members(usable, members, groups, open_pairs, similarity), "compared-members")

    both = settled.select("a", "b").union(settled.select("b", "a")).toDF("center", "other")
    of_group = (both.join(groups.select(F.col("center").alias("other"), "size"), "other")
                    .groupBy("center").agg(F.sum("size").alias("others")))
    of_member = counted.groupBy("vec_id").agg(F.sum("n").alias("some"))
    least = groups.select("center", "least")
    links = settled.select("a", "b").union(counted.select("a", "b").distinct())
    roots = linked_to_least(links.join(least.toDF("a", "x"), "a").join(least.toDF("b", "y"), "b").select("x", "y").toDF("a", "b"))
    found = (members.select("vec_id", "center").join(groups.select("center", "size", "least"), "center")
                    .join(of_group, "center", "left").join(of_member, "vec_id", "left")
                    .join(roots.toDF("least", "root"), "least", "left")
                    .select("vec_id", (F.col("size") - 1 + F.coalesce("others", F.lit(0)) + F.coalesce("some", F.lit(0)))
                            .alias("n_links"), F.coalesce("root", "least").alias("component_id")))
    return (named.select("vec_id").join(found, "vec_id", "left")
                 .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"))
                 .withColumn("kept", F.col("vec_id") == F.col("component_id")).union(without))


def close_groups(vectors: DataFrame, codes: Codes, angle: float) -> DataFrame:
    """Give each vector a centre within ``angle``, which may be itself: vec_id, center, angle.

    Each key of each table has a leader, chosen by a hash of its id, so that a large group of copies
    most likely leads the keys it fills.  Vectors go to the leader with the least hash that is near.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = codes.coordinates(unit_vectors(batch["embedding"]))
            keys = codes.keys(coordinates > 0)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(packed(coordinates > 0)), pa.array(packed(np.abs(coordinates) > codes.large)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * codes.tables, pa.int32()), pa.array(keys.ravel()))],
                names=["vec_id", "code", "large", "keys"])

    entries = vectors.mapInArrow(keyed, "vec_id long, code long, large long, keys array<long>")
    entries = stored(entries.select(F.struct(F.xxhash64("vec_id").alias("hash"), "vec_id", "code", "large").alias("v"), "keys"),
                     "codes").select("v", F.explode("keys").alias("key"))
    leaders = stored(entries.groupBy("key").agg(F.min("v").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1"), "leaders")
    near = (entries.join(leaders, "key").where("v.vec_id != leader.vec_id")
                   .where(may_be_within(F.lit(2 * np.sin(angle / 2)), "v", "leader", codes))
                   .select(F.col("v.vec_id").alias("a"), F.col("leader.vec_id").alias("b")).distinct())
    near = with_cosines(near, vectors).where(F.acos(F.least("cosine", F.lit(1.0))) <= angle)
    nearest = near.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("hash"), F.col("b").alias("center"),
                                                   F.acos(F.least("cosine", F.lit(1.0))).alias("angle"))).alias("to"))
    nearest = stored(nearest.select(F.col("a").alias("vec_id"), "to"), "nearest-leaders")
    large = nearest.groupBy("to.center").count().where(F.col("count") >= GROUP_SIZE).select("center")
    nearest = nearest.join(large, nearest["to.center"] == large["center"], "left_semi")
    return (vectors.select("vec_id").join(nearest, "vec_id", "left")
                   .select("vec_id", F.coalesce("to.center", "vec_id").alias("center"),
                           F.coalesce("to.angle", F.lit(0.0)).alias("angle")))


def with_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the cosine of the vectors (id, embedding) to ``pairs`` (a, b)."""
    def cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.einsum("ij,ij->i", unit_vectors(batch["of_a"]), unit_vectors(batch["of_b"]))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine)], names=["a", "b", "cosine"])

    both = pairs.join(vectors.toDF("a", "of_a"), "a").join(vectors.toDF("b", "of_b"), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(cosines, "a long, b long, cosine double")


def candidates(groups: DataFrame, codes: Codes, widest: float) -> DataFrame:
    """Pairs (a, b) of groups that may hold vectors within the angle ``widest`` of each other."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = codes.coordinates(unit_vectors(batch["embedding"]))
            # Half the angle between two members of linked groups, and the way to the centre.
            reach = 2 * np.sin(np.minimum(widest / 2 + batch["radius"].to_numpy(), np.pi) / 2)
            found = list(probes(coordinates, reach, codes))
            row, key = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(row, kind="stable")
            own = codes.keys(coordinates > 0)
            yield pa.RecordBatch.from_arrays(
                [batch["center"], pa.array(packed(coordinates > 0)), pa.array(packed(np.abs(coordinates) > codes.large)),
                 pa.array(reach),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * codes.tables, pa.int32()), pa.array(own.ravel())),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(len(own) + 1)), pa.int32()),
                                          pa.array(key[order]))],
                names=["center", "code", "large", "reach", "keys", "probes"])

    entries = stored(groups.select("center", "embedding", "radius").mapInArrow(
        keyed, "center long, code long, large long, reach double, keys array<long>, probes array<long>"), "probes")
    entry = F.struct("center", "code", "large", "reach")
    at = entries.select(F.explode("keys").alias("key"), entry.alias("a"))
    looked_up = entries.select(F.explode("probes").alias("key"), entry.alias("b"))
    return stored(at.join(looked_up, "key").where("a.center != b.center")
                    .where(may_be_within(F.col("a.reach") + F.col("b.reach"), "a", "b", codes))
                    .select(F.least("a.center", "b.center").alias("a"), F.greatest("a.center", "b.center").alias("b"))
                    .distinct(), "candidates")


def compared(groups: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of groups; ``linked`` if all their members are, false if only members can tell."""
    side = groups.select("center", "radius", "size")
    both = (with_cosines(pairs, groups.select("center", "embedding"))
            .join(side.toDF("a", "radius_a", "size_a"), "a").join(side.toDF("b", "radius_b", "size_b"), "b"))
    angle, reach = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0))), F.col("radius_a") + F.col("radius_b")
    widest = float(np.arccos(similarity))
    single = (F.col("size_a") == 1) & (F.col("size_b") == 1) & (reach == 0)
    linked = F.when(single, F.col("cosine") >= similarity).otherwise(angle + reach < widest - ROUNDING)
    possible = F.when(single, F.col("cosine") >= similarity).otherwise(angle - reach <= widest + ROUNDING)
    return stored(both.where(possible).select("a", "b", linked.alias("linked")), "group-pairs")


def compared_members(vectors: DataFrame, members: DataFrame, groups: DataFrame, pairs: DataFrame,
                     similarity: float) -> DataFrame:
    """Compare the members of ``pairs`` of groups: vec_id, n of the other group linked with it, a, b."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, other = (batch[side][row].values for side in ("of_a", "of_b"))
                close = unit_vectors(one.field("embedding")) @ unit_vectors(other.field("embedding")).T >= similarity
                n = np.concatenate([close.sum(1), close.sum(0)])
                ids = np.concatenate([one.field("vec_id").to_numpy(), other.field("vec_id").to_numpy()])[n > 0]
                a, b = (pa.array(np.full(len(ids), batch[side][row].as_py())) for side in ("a", "b"))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n[n > 0]), a, b], names=["vec_id", "n", "a", "b"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("center")).distinct()
    blocks = (members.join(wanted, "center", "left_semi").join(groups.select("center", "size"), "center")
                     .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / BLOCK)))
                     .join(vectors, "vec_id").groupBy("center", "block")
                     .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("held")))
    blocks = stored(blocks.select("center", "held"), "blocks")
    return (pairs.select("a", "b").join(blocks.toDF("a", "of_a"), "a").join(blocks.toDF("b", "of_b"), "b")
                 .select("a", "b", "of_a", "of_b").mapInArrow(compare, "vec_id long, n long, a long, b long"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link all near-duplicates among the embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
