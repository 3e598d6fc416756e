"""Finds benchmark text in documents with an FM-index over each shard of documents.

A shard is a bounded run of documents held by one task. Its words are numbered by the benchmark's
vocabulary. Words that no benchmark has cannot be part of a match, so the index covers only the
stretches between them that are long enough for the shortest phrase. Backward search through the
ranks of a wavelet matrix finds each phrase, sampled suffix positions locate its occurrences, and
overlapping occurrences merge into removal spans. Nothing is shuffled: each shard meets the
benchmark in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewdelta.llm.common import PLAIN_WORD, PLAIN_WORDS, SPANS, read_table, spans_of, texts_of, with_columns_from, without_spans


class FMIndex:
    """Full-text index of a sequence of symbols; 0 separates stretches and ends the sequence."""

    def __init__(self, symbols: np.ndarray, highest: int, sample: int = 8):
        n = len(symbols)
        suffixes = self._sorted_suffixes(symbols)
        self.size, self.last = n, symbols[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 2))])
        self.levels = []
        row = self.last
        for bit in range(int(highest).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, n - int(ones.sum()), np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])))
            row = np.concatenate([row[~ones], row[ones]])
        # A walk back never crosses a separator, because the start of each stretch is sampled.
        known = (suffixes % sample == 0) | (symbols[suffixes - 1] == 0)
        self.known, self.nth, self.position = known, np.cumsum(known) - 1, suffixes[known]

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
        """Prefix doubling. Each separator sorts apart from the others, so it ends every comparison."""
        gaps = symbols == 0
        rank = np.where(gaps, np.cumsum(gaps), symbols.astype(np.int64) + gaps.sum())
        n, step = len(symbols), 1
        while True:
            key = rank * (2 * n + int(rank.max()) + 1)
            key[:-step or None] += rank[step:]
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            fresh = np.empty(n, np.int64)
            fresh[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
            rank, step = fresh, step * 2
            if rank.max() == n or step >= n:
                return order

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the last column."""
        start = np.zeros_like(stop)
        for bit, zeros, ones in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low, high = ones[start], ones[stop]
            start = np.where(one, zeros + low, start - low)
            stop = np.where(one, zeros + high, stop - high)
        return stop - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase (one a row, all of one length)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            low[alive] = self.before[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of the suffixes in these rows."""
        found, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            done = self.known[rows]
            found[open_[done]] = self.position[self.nth[rows[done]]] + steps
            open_, rows, steps = open_[~done], rows[~done], steps + 1
            rows = self.before[self.last[rows]] + self.rank(self.last[rows], rows)
        return found


class Phrases:
    """The search phrases of a block of items, numbered by the block's own vocabulary."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.symbols: dict[bytes, int] = {}
        self.items: list[list[str]] = []
        number: dict[tuple, int] = {}
        for item, text in items:
            words = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in text.translate(PLAIN_WORDS).split()]
            for i in range(max(len(words) - window + 1, 1) if words else 0):
                k = number.setdefault(tuple(words[i:i + window]), len(number))
                if k == len(self.items):
                    self.items.append([])
                if item is not None and item not in self.items[k]:
                    self.items[k].append(item)
        by_length = defaultdict(list)
        for phrase, k in number.items():
            by_length[len(phrase)].append((k, phrase))
        self.groups = [(n, np.array([k for k, _ in g]), np.array([p for _, p in g], np.int64))
                       for n, g in sorted(by_length.items())]


def mark_shard(words: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Which words of a shard are hit, where each document begins, and the items found in each."""
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    symbols = np.zeros(starts[-1], np.int32)
    for start, own in zip(starts, words):
        symbols[start:start + len(own)] = np.fromiter(map(phrases.symbols.get, own, repeat(0)), np.int32, len(own))
    hit, found = np.zeros(len(symbols) + 1, np.int32), [set() for _ in words]
    if not phrases.groups:
        return hit[:-1], starts, found
    edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols > 0, [0]])))
    begins, ends = edges[::2], edges[1::2]
    long_enough = ends - begins >= phrases.groups[0][0]
    kept = np.zeros(len(symbols) + 1, np.int32)
    kept[begins[long_enough]] += 1
    np.add.at(kept, ends[long_enough] + 1, -1)  # with the separator after the stretch
    places = np.flatnonzero(np.cumsum(kept[:-1]))
    if not len(places):
        return hit[:-1], starts, found
    index = FMIndex(symbols[places], len(phrases.symbols))
    for length, numbers, rows in phrases.groups:
        low, high = index.search(rows)
        counts = high - low
        which = np.repeat(np.arange(len(rows)), counts)
        at = places[index.locate(np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which])]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
        document = np.searchsorted(starts, at, side="right") - 1
        for d, k in np.unique(np.stack([document, numbers[which]]), axis=1).T.tolist():
            found[d].update(phrases.items[k])
    return np.cumsum(hit[:-1]), starts, found


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", clean: bool = False,
                        shard_words: int = 2_000_000, block_bytes: int = 8_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``removal_spans`` (of words) and ``found_items``.

    A phrase is ``window`` consecutive words of an item; an item with fewer words, but not none,
    is one phrase. With ``clean``, the text column loses the spans as well. Null and empty texts
    have no words and no spans; an item without an id marks words but is not reported. Items that
    repeat are reported once. An empty benchmark finds nothing. Columns of ``docs`` that have the
    name of an added column are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("body"))
    size = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("removal_spans", SPANS),
                          T.StructField("found_items", T.ArrayType(T.StringType()))])
    marked = docs
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Phrases([(r.item, bytes(r.body or b"")) for r in own], window))
        marked = with_columns_from(marked, added, _marker(shared, text, block > 0, shard_words))
    if clean:
        cleaned = T.StructType([T.StructField(text, T.StringType())])
        order = marked.columns

        def cut(batches):
            for batch in batches:
                spans = batch.column(batch.schema.get_field_index("removal_spans")).to_pylist()
                column = batch.column(batch.schema.get_field_index(text))
                yield [[None if old is None else without_spans(old, s, PLAIN_WORD) for old, s in
                        zip(column.cast("binary").to_pylist(), spans)]]

        marked = with_columns_from(marked, cleaned, cut).select(*order)
    return marked


def _marker(shared, text: str, again: bool, shard_words: int):
    def mark(batches):
        for batch in batches:
            rows, shard, size = [], [], 0
            texts = texts_of(batch, text)
            for i, body in enumerate(texts):
                shard.append(body.translate(PLAIN_WORDS).split())
                size += len(shard[-1])
                if size >= shard_words or i + 1 == len(texts):
                    hit, starts, found = mark_shard(shard, shared.value)
                    rows += [(len(w), spans_of(hit[a:a + len(w)]), sorted(f))
                             for w, a, f in zip(shard, starts.tolist(), found)]
                    shard, size = [], 0
            if again:  # join with what earlier blocks of the benchmark have found
                old = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("removal_spans", "found_items")]
                rows = [(n, _merged(n, spans + s), sorted({*names, *f}))
                        for (n, spans, names), s, f in zip(rows, *old)]
            yield [list(c) for c in zip(*rows)] or [[], [], []]
    return mark


def _merged(n: int, spans: list[dict]) -> list[dict]:
    hit = np.zeros(n, np.int8)
    for span in spans:
        hit[span["start"]:span["stop"]] = 1
    return spans_of(hit)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("removal_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found_items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "removal_spans")
