"""Words, fingerprints and row plumbing shared by the text operators.

Texts travel as Arrow batches and are handled as UTF-8 bytes: ``bytes.split`` breaks at exactly
the six ASCII white-space characters, ``bytes.lower`` changes A-Z only, and both are far faster
than regular expressions over characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.session import new_run_dir

#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
PLAIN_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                    for c in range(256))
PLAIN_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: A run of anything but ASCII white space, as ``bytes.split`` finds it.
ANY_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Runs of words: from the first's number up to that after the last.
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))
#: Distinct words whose fingerprints a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
#: Rows that a task turns into Python objects at once.
ROWS_AT_ONCE = 1_000
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordPrints(dict):
    """64-bit fingerprints of words; a dictionary, so that each distinct word is hashed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that their order and their low bits are as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_prints(prints: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """One fingerprint for each run of ``n`` consecutive word fingerprints; empty for fewer."""
    if len(prints) < n:
        return np.empty(0, np.uint64)
    total = np.full(len(prints) - n + 1, seed, np.uint64)
    for i in range(n):
        total = total * ODD + prints[i:len(prints) - n + 1 + i]
    return mix(total)


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker's memory doesn't depend on Spark's settings."""
    return (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))


def text_pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts of a batch, as many at once as ``most_bytes`` hold, one at least."""
    piece, size = [], 0
    for at in range(0, batch.num_rows, 100):
        for text in texts_of(batch.slice(at, 100), column):
            if piece and size + len(text) > most_bytes:
                yield piece
                piece, size = [], 0
            piece.append(text)
            size += len(text)
    if piece:
        yield piece


def spans_of(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit > 0, [0]]))).tolist()
    return [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])]


def without_spans(text: bytes, spans: list[dict], word: re.Pattern) -> str:
    """The text without the words in the spans and what stands between them."""
    if not spans:
        return text.decode()
    words, kept, at = [m.span() for m in word.finditer(text)], [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def with_columns_from(df: DataFrame, added: T.StructType,
                      compute: Callable[[Iterator[pa.RecordBatch]], Iterator[list]]) -> DataFrame:
    """``df`` with further columns, worked out batch by batch outside the JVM.

    ``compute`` takes the batches and gives, for each, the lists or Arrow arrays of the added
    columns in order. A column of ``df`` that has the name of an added one is replaced.
    """
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    target = T.StructType([*kept, *added])
    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        waiting = []

        def remember():
            for batch in slices(batches):
                waiting.append(batch)
                yield batch

        for columns in compute(remember()):
            batch = waiting.pop(0)
            arrays = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            arrays += [c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in target])

    return df.mapInArrow(run, target)


def written(df: DataFrame, purpose: str, folders: list[str] | None = None) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back: computed once, and safe
    from the loss of executors. ``folders`` gets the folder's name, to discard it once nothing reads it."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    if folders is not None:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_whole(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A written table of short rows, marked to go to every executor if it has few enough of them.

    Joins with it then move no text; a longer table is joined by a shuffle as usual.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, parts: int) -> Column:
    """A stable fold of a row: CRC-32 of its key as text, modulo ``parts``; 0 for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % parts, F.lit(0))


def share(key: Column, fraction: float) -> Column:
    """Whether a row belongs to a stable sample of about this share of all keys."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(min(1.0, fraction) * 1_000_000)


def sample_of_each(df: DataFrame, group: str, key: str, most_rows: int) -> DataFrame:
    """A stable sample of about ``most_rows`` rows of each group, all of a smaller one and never none.

    Rows with an equal ``key`` are in it together. ``group`` must not be null and has few values.
    """
    place = F.xxhash64(key, F.lit("sample")) / float(1 << 64) + 0.5
    sizes = df.groupBy(F.col(group).alias("_group")).agg((most_rows / F.count("*")).alias("_part"), F.min(place).alias("_least"))
    return df.join(F.broadcast(sizes), F.col(group) == F.col("_group")) \
        .where(place <= F.greatest("_part", "_least")).select(*df.columns)
