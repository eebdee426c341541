"""Elevation rasters (GeoTIFF) to the long pixel table, read by byte range.

A first job reads only the headers and makes one row per block or strip; a second one deals these rows
over all tasks, each of which reads and decodes its own ranges.  So one national file keeps a whole
cluster busy, and no task holds more than a block.

The readers understand classic TIFF and BigTIFF with a single band of 32- or 64-bit floats or 8-, 16-
or 32-bit integers, in strips or blocks, uncompressed, LZW or Deflate, with or without differencing
(predictors 2 and 3), and the GeoTIFF pixel-scale and tie-point tags (north-up, pixel-is-area);
anything else is rejected with a clear error.  Cells equal to the nodata value (the GDAL nodata tag,
else -9999) or NaN are dropped.
"""

from __future__ import annotations

import os
import struct
import sys
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoders run in Python workers; ship this module with them so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIXEL_SCHEMA = "tile string, lon double, lat double, elevation_m double"
DEFAULT_NODATA = -9999.0

# TIFF tag numbers used here.
WIDTH, HEIGHT, BITS, COMPRESSION, STRIP_OFFSETS, SAMPLES, ROWS_PER_STRIP, STRIP_BYTES = 256, 257, 258, 259, 273, 277, 278, 279
PREDICTOR, SAMPLE_FORMAT = 317, 339
BLOCK_WIDTH, BLOCK_HEIGHT, BLOCK_OFFSETS, BLOCK_BYTES = 322, 323, 324, 325
PIXEL_SCALE, TIEPOINT, GDAL_NODATA = 33550, 33922, 42113

_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8, 16: 8, 17: 8, 18: 8}
_TYPE_CODES = {1: "B", 2: "s", 3: "H", 4: "I", 5: "II", 6: "b", 7: "B", 8: "h", 9: "i", 10: "ii", 11: "f", 12: "d",
               16: "Q", 17: "q", 18: "Q"}


class UnsupportedRaster(ValueError):
    pass


def read_tags(read: Callable[[int, int], bytes]) -> tuple[str, dict]:
    """Byte order and tags of the first image; ``read`` returns the bytes from an offset on."""
    head = read(0, 16)
    order = {b"II": "<", b"MM": ">"}.get(head[:2])
    kind = struct.unpack(order + "H", head[2:4])[0] if order else None
    if kind not in (42, 43):
        raise UnsupportedRaster("not a TIFF file")
    # BigTIFF differs in the width of its counts and offsets only.
    place, few, inline, at = ("I", "H", 4, 4) if kind == 42 else ("Q", "Q", 8, 8)
    number = lambda code, data: struct.unpack(order + code, data)[0]
    size, start = struct.calcsize(few), number(place, head[at:at + inline])
    entry = 4 + 2 * inline
    count = number(few, read(start, size))
    entries, tags = read(start + size, count * entry), {}
    for k in range(count):
        raw = entries[k * entry:(k + 1) * entry]
        tag, typ = struct.unpack(order + "HH", raw[:4])
        n, held = number(place, raw[4:4 + inline]), raw[4 + inline:]
        if typ not in _TYPE_SIZES:
            continue
        length = _TYPE_SIZES[typ] * n
        data = held[:length] if length <= inline else read(number(place, held), length)
        if typ == 2:
            tags[tag] = data.rstrip(b"\0").decode("ascii", "replace")
            continue
        values = struct.unpack(order + _TYPE_CODES[typ] * n, data)
        tags[tag] = tuple(a / b for a, b in zip(values[::2], values[1::2])) if typ in (5, 10) else values
    return order, tags


def lzw_decode(data: bytes) -> bytes:
    """TIFF's LZW: codes of 9 to 12 bits, highest bit first; 256 empties the table and 257 ends the data."""
    table = [bytes([value]) for value in range(256)] + [b"", b""]
    out, last, width, held, bits = [], b"", 9, 0, 0
    for byte in data:
        held, bits = (held << 8) | byte, bits + 8
        if bits < width:
            continue
        bits -= width
        code, held = held >> bits, held & ((1 << bits) - 1)
        if code == 257:
            break
        if code == 256:
            del table[258:]
            last, width = b"", 9
            continue
        if code > len(table) or (code == len(table) and not last):
            raise UnsupportedRaster("damaged LZW data")
        text = table[code] if code < len(table) else last + last[:1]
        if last:
            table.append(last + text[:1])
        out.append(text)
        last = text
        # The width grows one code before the table needs it.
        width = min(12, max(9, (len(table) + 1).bit_length()))
    return b"".join(out)


DECOMPRESS = {1: bytes, 5: lzw_decode, 8: zlib.decompress, 32946: zlib.decompress}

BLOCK_SCHEMA = ("path string, tile string, start long, size long, top int, left int, rows int, columns int, across int, "
                "dtype string, compression int, predictor int, x0 double, y0 double, dx double, dy double, nodata double")


def blocks_of(read: Callable[[int, int], bytes]) -> Iterator[dict]:
    """One row per stored block of a raster, with all that decoding it takes; strips are blocks as wide as the image."""
    order, tags = read_tags(read)
    first = lambda tag, default: tags.get(tag, (default,))[0]
    bits, kind = first(BITS, 8), {3: "f", 2: "i", 1: "u"}.get(first(SAMPLE_FORMAT, 1))
    if first(SAMPLES, 1) != 1:
        raise UnsupportedRaster("only single-band rasters are supported")
    if first(COMPRESSION, 1) not in DECOMPRESS:
        raise UnsupportedRaster(f"TIFF compression {first(COMPRESSION, 1)} is not supported")
    if kind is None or bits not in ((32, 64) if kind == "f" else (8, 16, 32)):
        raise UnsupportedRaster(f"samples of {bits} bits are not supported")
    if first(PREDICTOR, 1) not in ((1, 2, 3) if kind == "f" else (1, 2)):
        raise UnsupportedRaster(f"TIFF predictor {first(PREDICTOR, 1)} is not supported")
    if PIXEL_SCALE not in tags or TIEPOINT not in tags:
        raise UnsupportedRaster("GeoTIFF pixel scale and tie point are required")
    width, height = tags[WIDTH][0], tags[HEIGHT][0]
    if BLOCK_WIDTH in tags:
        across, down, places = tags[BLOCK_WIDTH][0], tags[BLOCK_HEIGHT][0], zip(tags[BLOCK_OFFSETS], tags[BLOCK_BYTES])
    else:
        across, down, places = width, min(height, first(ROWS_PER_STRIP, height)), zip(tags[STRIP_OFFSETS], tags[STRIP_BYTES])
    (dx, dy), (i, j, _, x, y, _) = tags[PIXEL_SCALE][:2], tags[TIEPOINT][:6]
    per_row = -(-width // across)
    for n, (start, size) in enumerate(places):
        top, left = n // per_row * down, n % per_row * across
        if size:  # blocks without any value may be left out of the file
            yield {"start": start, "size": size, "top": top, "left": left, "rows": min(down, height - top),
                   "columns": min(across, width - left), "across": across, "dtype": f"{order}{kind}{bits // 8}",
                   "compression": first(COMPRESSION, 1), "predictor": first(PREDICTOR, 1), "x0": x - i * dx,
                   "y0": y + j * dy, "dx": dx, "dy": dy,
                   "nodata": float(tags[GDAL_NODATA]) if GDAL_NODATA in tags else DEFAULT_NODATA}


def block_values(block, data: bytes) -> np.ndarray:
    """Decode the bytes of one block to rows x columns."""
    data, dtype = DECOMPRESS[block.compression](data), np.dtype(block.dtype)
    shape = (block.rows, block.across)
    if block.predictor == 3:
        # Bytes are differences along a row that holds all first bytes, then all second ones, and so on.
        rows = np.frombuffer(data, np.uint8, block.rows * block.across * dtype.itemsize).reshape(block.rows, -1)
        planes = np.cumsum(rows, axis=1, dtype=np.uint8).reshape(block.rows, dtype.itemsize, block.across)
        values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(dtype.newbyteorder(">")).reshape(shape)
    elif block.predictor == 2:
        # Differences of whole numbers, also where the bits are those of floats.
        whole = np.dtype(f"u{dtype.itemsize}")
        numbers = np.frombuffer(data, whole.newbyteorder(dtype.byteorder), block.rows * block.across).reshape(shape)
        values = np.cumsum(numbers.astype(whole), axis=1, dtype=whole).view(dtype.newbyteorder("="))
    else:
        values = np.frombuffer(data, dtype, block.rows * block.across).reshape(shape)
    return values[:, :block.columns].astype("float64")


def block_pixels(block, data: bytes) -> pd.DataFrame:
    """Valid cells of one block with their centre coordinates."""
    values = block_values(block, data)
    rows, columns = np.nonzero((values != block.nodata) & ~np.isnan(values))
    return pd.DataFrame({"tile": block.tile, "lon": block.x0 + (block.left + columns + 0.5) * block.dx,
                         "lat": block.y0 - (block.top + rows + 0.5) * block.dy, "elevation_m": values[rows, columns]})


def range_reader(path: str) -> Callable[[int, int], bytes]:
    """Read byte ranges of a file in any store that Arrow knows (local, HDFS, S3, GCS)."""
    store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    file = store.open_input_file(name)
    return lambda start, size: file.read_at(size, start)


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    for files in batches:
        for path in files["path"]:
            tile = os.path.splitext(os.path.basename(path))[0]
            yield pd.DataFrame([{"path": path, "tile": tile} | block for block in blocks_of(range_reader(path))], columns=names)


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for blocks in batches:
        for path, of_file in blocks.groupby("path"):
            read = range_reader(path)
            for block in of_file.itertuples():
                yield block_pixels(block, read(block.start, block.size))


def read_dem_tiles(spark: SparkSession, path: str, pattern: str = "*.tif") -> DataFrame:
    """Pixel table (tile, lon, lat, elevation_m) of every raster under ``path``; the tile name
    is the file name without its extension."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path"))  # contents are not read here
    tasks = 4 * spark.sparkContext.defaultParallelism
    return (files.repartition(tasks, "path").mapInPandas(_headers, BLOCK_SCHEMA)
                 .repartition(tasks, "path", "start").mapInPandas(_decoded, PIXEL_SCHEMA))


def mosaic(pixels: DataFrame) -> DataFrame:
    """One value per cell position (to 6 places) of all tiles: that of the tile whose name comes first.

    ``tiles`` counts the tiles with a value there.  A cell that a tile holds twice counts once.
    """
    cells = pixels.groupBy(F.round("lon", 6).alias("lon"), F.round("lat", 6).alias("lat"), "tile").agg(F.min("elevation_m").alias("elevation_m"))
    return cells.groupBy("lon", "lat").agg(F.min_by("elevation_m", "tile").alias("elevation_m"), F.count(F.lit(1)).alias("tiles"))


def mosaic_elevation_rasters(spark: SparkSession, rasters: str, output: str) -> DataFrame:
    """Write the seamless grid of all rasters under ``rasters`` and return it."""
    grid = mosaic(read_dem_tiles(spark, rasters))
    grid.write.mode("overwrite").parquet(output)
    return spark.read.schema(grid.schema).parquet(output)


def ingest_elevation_rasters(spark: SparkSession, rasters: str, output: str) -> DataFrame:
    """Write the elevation table from all rasters under ``rasters`` and return it.

    One row per cell with a value, at its centre to 6 places; files of one tile may overlap.
    """
    pixels = read_dem_tiles(spark, rasters)
    cells = pixels.select("tile", F.round("lon", 6).alias("lon"), F.round("lat", 6).alias("lat"), "elevation_m")
    cells.dropDuplicates(["tile", "lon", "lat"]).write.mode("overwrite").parquet(output)
    return spark.read.schema(cells.schema).parquet(output)
