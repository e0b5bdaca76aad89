"""Whole texts of Arrow batches as flat arrays of words.

The operators that measure or compare words read texts through Spark's
``mapInArrow``. A batch is cut into blocks of bounded size, and the words of
all texts of a block are found, hashed and numbered with array operations,
so Python never loops over single words. A text longer than a block is a
block of its own: texts are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.session import ship_package

#: Text bytes per block; the arrays of a block take about ten times as much.
BLOCK_BYTES = 4 << 20

_ALL = np.arange(256, dtype=np.uint8)
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (_ALL >= 0x80)

#: First two bytes of characters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer,
#: kana and Chinese characters.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in (
    (0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE2BA, 0xE2BF), (0xE381, 0xE9BF), (0xEFA4, 0xEFAB),
    (0xF0A0, 0xF0BF),
):
    UNSPACED[_first : _last + 1] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, eight bytes at a time."""
    length = end - start
    out = mix((length.astype(np.uint64) + np.uint64(seed)) * _STEP)
    if not len(start):
        return out
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    active, at = np.arange(len(start)), 0
    while len(active):
        rest = length[active] - at
        more = rest > 0
        if not more.all():
            active, rest = active[more], rest[more]
        if not len(active):
            break
        lane = lanes[start[active] + at]
        short = rest < 8
        unused = np.where(short, 64 - 8 * rest, 0).astype(np.uint64)
        lane = (lane << unused) >> unused
        out[active] = mix((out[active] ^ lane) * _STEP)
        at += 8
    return out


@dataclass
class Texts:
    """The UTF-8 bytes of some texts, end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are set in a mask over ``data``."""
        return per_text(mask, self.bounds)


def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set entries between each two bounds; zero where the bounds are equal."""
    if len(bounds) < 2:
        return np.zeros(0, np.int64)
    filled = np.append(mask, False)
    out = np.add.reduceat(filled, bounds[:-1], dtype=np.int64)
    out[bounds[1:] == bounds[:-1]] = 0
    return out


@dataclass
class Words:
    """Words in text order: byte spans, the text each belongs to, and 64-bit hashes.

    ``first`` has the number of the first word of each text, and the number
    of words at its end.
    """

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words inside one text."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        out = self.hashes[:n].copy()
        for k in range(1, size):
            out *= _STEP
            out += self.hashes[k : k + n]
        inside = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return inside, mix(out[inside])


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return Texts(data, bounds - bounds[0])


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Which bytes start a character of a script without spaces between words."""
    out = np.zeros(len(data), bool)
    at = np.flatnonzero(data[:-1] >= 0xE0)
    out[at] = UNSPACED[(data[at].astype(np.int64) << 8) | data[at + 1]]
    return out


def words_of(texts: Texts, word_byte: np.ndarray, lower: bool = False, characters: bool = False) -> Words:
    """Find the maximal runs of ``word_byte`` bytes in each text and hash them.

    With ``characters``, each character of a script without spaces is a word.
    """
    data, bounds = texts.data, texts.bounds
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_byte[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edge] = inside[edge + 1]
    closes[edge - 1] = inside[edge]
    if characters and (alone := unspaced_characters(data)).any():
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        single = alone[heads]
        cut = heads[1:][single[1:] | single[:-1]]
        opens[cut] = inside[cut + 1]
        closes[cut - 1] = inside[cut]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(start, end, text, first, hash_spans(LOWER[data] if lower else data, start, end))


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``size`` bytes, or one longer text."""
    for batch in batches:
        lengths = np.diff(texts_of(batch.column(text)).bounds)
        at = 0
        while at < batch.num_rows:
            take = int(np.searchsorted(np.cumsum(lengths[at : at + 65536]), size, side="right"))
            take = max(1, take)
            yield batch.slice(at, take)
            at += take


def measure_rows(
    df: DataFrame, text: str, name: str, fields: str, function: Callable[[Texts], list[pa.Array]]
) -> DataFrame:
    """Measure every whole text in one pass without moving rows.

    Returns two struct columns: ``row`` holds all columns of ``df`` untouched,
    whatever their names, and ``name`` holds the ``fields`` (a DDL string)
    that ``function`` computes for the texts of a block.
    """
    ship_package(df.sparkSession)
    packed = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))
    at = df.columns.index(text)
    measured = T.StructType.fromDDL(fields)
    schema = T.StructType([packed.schema["row"], T.StructField(name, measured, False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            for part in blocks(iter([pa.record_batch([rows, rows.field(at)], ["row", "text"])]), "text"):
                values = function(texts_of(part.column("text")))
                struct = pa.StructArray.from_arrays(values, names=measured.names)
                yield pa.record_batch([part.column("row"), struct], ["row", name])

    return packed.mapInArrow(run, schema)
