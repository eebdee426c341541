"""Drain polylines from ESRI shapefiles (.shp geometry, .shx index, .dbf attributes), read by record range.

A first job reads only the file headers; the index tells how many records there are, and these are dealt
in ranges over all tasks.  A task reads its slice of the index, then the bytes of its shapes and attribute
rows.  So one large shapefile keeps a whole cluster busy, and shapes and attributes need no join.

PolyLine records (types 3, 13 and 23; Z and M values are ignored) become one row each with their parts;
null shapes keep their row with no parts.  Missing or empty files raise ``MissingShapefile``; damaged ones, and those
with other shapes, ``UnreadableShapefile``.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodready.functions.geo import lines_length_m
from floodready.sources.raster import range_reader

# The decoders run in Python workers; ship this module with them so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT = "struct<lon:double,lat:double>"
HEADER_SCHEMA = "dataset string, shp string, shx string, dbf string, records bigint, problem string"
RECORD_SCHEMA = f"dataset string, record bigint, shape_type int, parts array<array<{POINT}>>, attributes map<string,string>"
DRAIN_SCHEMA = f"feature_id bigint, osm_id bigint, parts array<array<{POINT}>>, length_m double"
POLYLINE_TYPES = (3, 13, 23)
HEADER_BYTES = 100            # of .shp and .shx files
RECORDS_PER_RANGE = 5000
LARGEST_READ = 32 * 2 ** 20   # neighbouring shapes are fetched together up to so many bytes


class MissingShapefile(FileNotFoundError):
    """There is no shapefile, or one lacks its index or attributes."""


class UnreadableShapefile(ValueError):
    """A file is damaged or holds other shapes than lines."""


def count_records(shp: Callable[[int, int], bytes], shx: Callable[[int, int], bytes], dbf: Callable[[int, int], bytes]) -> int:
    """The number of records by the index header, after checking the headers of all three files."""
    for name, head in (("geometry", shp(0, HEADER_BYTES)), ("index", index := shx(0, HEADER_BYTES))):
        if len(head) < HEADER_BYTES or struct.unpack(">i", head[:4])[0] != 9994:
            raise UnreadableShapefile(f"the {name} file has no shapefile header")
        (kind,) = struct.unpack("<i", head[32:36])
        if kind not in (0, *POLYLINE_TYPES):
            raise UnreadableShapefile(f"shape type {kind} is not a polyline")
    records = (2 * struct.unpack(">i", index[24:28])[0] - HEADER_BYTES) // 8
    head = dbf(0, 32)
    if len(head) < 32 or struct.unpack("<I", head[4:8])[0] != records:
        raise UnreadableShapefile("the attribute file does not fit the index")
    return records


def decode_shape(body: bytes) -> tuple[int, list]:
    """Shape type and parts of one record."""
    (kind,) = struct.unpack("<i", body[:4])
    if kind == 0:
        return 0, []
    if kind not in POLYLINE_TYPES:
        raise UnreadableShapefile(f"shape type {kind} is not a polyline")
    parts, points = struct.unpack("<ii", body[36:44])
    starts = [*struct.unpack(f"<{parts}i", body[44:44 + 4 * parts]), points]
    xy = struct.unpack(f"<{2 * points}d", body[44 + 4 * parts:44 + 4 * parts + 16 * points])
    vertices = [{"lon": lon, "lat": lat} for lon, lat in zip(xy[::2], xy[1::2])]
    return kind, [vertices[a:b] for a, b in zip(starts, starts[1:])]


def read_shapes(shp: Callable[[int, int], bytes], shx: Callable[[int, int], bytes], first: int, count: int) -> Iterator[tuple[int, list]]:
    """The shapes of ``count`` records from number ``first`` (from 0) on."""
    index = list(struct.iter_unpack(">ii", shx(HEADER_BYTES + 8 * first, 8 * count)))
    held, start = b"", 0
    for n, (words, length) in enumerate(index):
        at, end = 2 * words + 8, 2 * (words + length) + 8
        if not (start <= at and end <= start + len(held)):
            # Fetch the shapes that follow this one in the file along with it.
            last = end
            for more, size in index[n + 1:]:
                if not last <= 2 * more + 8 or 2 * (more + size) + 8 - at > LARGEST_READ:
                    break
                last = 2 * (more + size) + 8
            held, start = shp(at, last - at), at
        yield decode_shape(held[at - start:end - start])


def read_attributes(dbf: Callable[[int, int], bytes], first: int, count: int) -> Iterator[dict | None]:
    """The attributes, as text, of ``count`` records from number ``first`` on; None for deleted ones."""
    header, width = struct.unpack("<HH", dbf(8, 4))
    fields, head = [], dbf(32, header - 32)
    while head[:1] not in (b"\r", b""):
        fields.append((head[:11].split(b"\0")[0].decode("ascii", "replace"), head[16]))
        head = head[32:]
    rows = dbf(header + first * width, count * width)
    for n in range(count):
        row, at, values = rows[n * width:(n + 1) * width], 1, {}
        for name, length in fields:
            values[name] = row[at:at + length].decode("utf-8", "replace").strip() or None
            at += length
        yield None if row[:1] == b"*" else values


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        records, problems = [], []
        for row in files.itertuples():
            try:
                found, problem = count_records(*map(range_reader, (row.shp, row.shx, row.dbf))), None
            except UnreadableShapefile as error:
                found, problem = 0, str(error)
            records.append(found)
            problems.append(problem)
        yield files.assign(records=records, problem=problems)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ranges in batches:
        for row in ranges.itertuples():
            shp, shx, dbf = map(range_reader, (row.shp, row.shx, row.dbf))
            shapes = read_shapes(shp, shx, row.first, row.count_)
            yield pd.DataFrame([(row.dataset, row.first + n, kind, parts, attributes) for n, ((kind, parts), attributes)
                                in enumerate(zip(shapes, read_attributes(dbf, row.first, row.count_)), start=1)],
                               columns=["dataset", "record", "shape_type", "parts", "attributes"])


def shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """One row per shapefile under ``path`` with the places of its files and its number of records."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,shx,dbf,SHP,SHX,DBF}")
                  .option("recursiveFileLookup", "true").load(path).select("path"))  # contents are not read here
    kind = F.lower(F.right("path", F.lit(3)))
    sets = (files.groupBy(F.expr("left(path, length(path) - 4)").alias("dataset"))
                 .agg(*[F.max(F.when(kind == name, F.col("path"))).alias(name) for name in ("shp", "shx", "dbf")]))
    lacking = sets.where("shp is null or shx is null or dbf is null").first()
    if lacking:
        raise MissingShapefile(f"{lacking['dataset']} lacks its {', '.join(n for n in ('shp', 'shx', 'dbf') if not lacking[n])} file")
    headers = sets.repartition(4 * spark.sparkContext.defaultParallelism, "dataset").mapInPandas(_headers, HEADER_SCHEMA)
    seen = headers.agg(F.count(F.lit(1)).alias("files"), F.min_by(F.struct("dataset", "problem"), F.when(
        F.col("problem").isNotNull(), F.col("dataset"))).alias("bad")).first()
    if not seen["files"]:
        raise MissingShapefile(f"no shapefile under {path}")
    if seen["bad"]:
        raise UnreadableShapefile(f"{seen['bad']['dataset']}: {seen['bad']['problem']}")
    return headers.drop("problem")


def read_drain_shapefiles(spark: SparkSession, path: str, records_per_range: int = RECORDS_PER_RANGE) -> DataFrame:
    """One row per polyline record: dataset, record (from 1), shape_type, parts, vertices, attributes.

    ``vertices`` lists those of all parts in order; the gap between two parts is no line, so measure ``parts``.
    """
    size = F.lit(records_per_range)
    ranges = (shapefiles(spark, path).where("records > 0")
              .withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("records") - 1, size.cast("bigint"))))
              .withColumn("count_", F.least(size, F.col("records") - F.col("first"))))
    rows = ranges.repartition(4 * spark.sparkContext.defaultParallelism, "dataset", "first").mapInPandas(_records, RECORD_SCHEMA)
    return rows.select("dataset", "record", "shape_type", "parts", F.flatten("parts").alias("vertices"), "attributes")


def ingest_drain_shapefiles(spark: SparkSession, shapes: str, output: str, id_field: str = "ID",
                            osm_field: str = "OSM_ID") -> DataFrame:
    """Write the drain table from all shapefiles under ``shapes`` and return it.

    One row per record, with its lines as ``parts`` and the sum of their great-circle lengths.
    """
    rows = read_drain_shapefiles(spark, shapes)
    drains = rows.select(F.col("attributes")[id_field].cast("bigint").alias("feature_id"),
                         F.col("attributes")[osm_field].cast("bigint").alias("osm_id"), "parts",
                         lines_length_m("parts").alias("length_m"))
    drains.write.mode("overwrite").parquet(output)
    return spark.read.schema(DRAIN_SCHEMA).parquet(output)
