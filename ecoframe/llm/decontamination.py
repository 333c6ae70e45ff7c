"""Find benchmark passages in training text with an FM-index per block of documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import documents, stored
from ecoframe.sources.tables import read_input

#: Benchmark text handled at once; a larger benchmark takes more passes over the documents.
BENCHMARK_CHARS = 32_000_000
SAMPLE_EVERY = 8

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: UTF-8 bytes with A-Z in lower case and blanks for all that is not part of a word.
_FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, bit by bit from the top."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before ``position``, for arrays of both."""
        low, high = np.zeros_like(position), position
        for depth, (before, zeros) in enumerate(self.levels):
            one = (symbol >> (self.bits - 1 - depth)) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FmIndex:
    """Full-text index over an array of positive symbols in which 0 ends a stretch.

    Phrases hold no 0, so no walk crosses a stretch's start: each start is
    sampled, along with every ``SAMPLE_EVERY``-th position.
    """

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]])
        n = len(text)
        order = self._suffixes(text)
        self.last = text[order - 1]
        self.last[order == 0] = 0
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletMatrix(self.last, max(1, int(text.max()).bit_length()))
        starts = np.concatenate([[True], text[:-1] == 0])
        self.sampled = (starts | (np.arange(n) % SAMPLE_EVERY == 0))[order]
        self.position = np.where(self.sampled, order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling; ends of stretches differ by position."""
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum()).astype(np.int64)
        n, width = len(text), 1
        while True:
            after = np.full(n, 0, np.int64)
            after[:-width] = rank[width:] + 1
            key = rank * (max(int(rank.max()), n) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = new
            width *= 2
            if new[-1] == n - 1 or width >= n:
                return order

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start positions of all occurrences of equally long phrases."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            known = symbol < len(self.first) - 1
            alive, low, high, symbol = alive[known], low[known], high[known], symbol[known]
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = self.first[symbol] + self.ranks.rank(symbol, high)
            alive, low, high = alive[low < high], low[low < high], high[low < high]
        count = high - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        steps, position = np.zeros(len(rows), np.int64), self.position[rows]
        while (away := np.flatnonzero(position < 0)).size:
            symbol = self.last[rows[away]]
            rows[away] = self.first[symbol] + self.ranks.rank(symbol, rows[away])
            steps[away] += 1
            position[away] = self.position[rows[away]]
        return np.repeat(alive, count), position + steps


class Phrases:
    """The phrases of some benchmark items: all runs of ``size`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        symbols: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            words = [symbols.setdefault(w, len(symbols) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                owners[tuple(words[at : at + size])].add(item)
        self.symbols = symbols
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(np.array(p, np.int64), [owners[x] for x in p]) for p in by_length.values()]
        self.shortest = min(by_length, default=0)

    def search(self, texts: list[list[bytes]]) -> tuple[list[set[str | None]], list[np.ndarray]]:
        """Items found in each text, and which of its words an occurrence covers."""
        found: list[set[str | None]] = [set() for _ in texts]
        hits = [np.zeros(0, bool)] * len(texts)
        if not self.groups:
            return found, hits
        get = self.symbols.get
        sizes = np.array([len(t) + 1 for t in texts])
        text = np.zeros(sizes.sum(), np.int64)  # a 0 after each text, and for each word that no item has
        ends = np.cumsum(sizes)
        for words, end, size in zip(texts, ends, sizes):
            text[end - size : end - 1] = [get(w, 0) for w in words]
        # Stretches too short for any phrase need no index.
        cuts = np.flatnonzero(text == 0)
        before = np.concatenate([[-1], cuts[:-1]])
        long = cuts - before > self.shortest
        keep = np.repeat(long, cuts - before)
        where = np.flatnonzero(keep)
        if not len(where):
            return found, hits
        index = FmIndex(text[where])
        change = np.zeros(len(text) + 1, np.int64)
        for phrases, owners in self.groups:
            phrase, at = index.find(phrases)
            start = where[at]
            np.add.at(change, start, 1)
            np.add.at(change, start + phrases.shape[1], -1)
            doc = np.searchsorted(ends, start, side="right")
            for d, p in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
                found[d].update(owners[p])
        covered = np.cumsum(change[:-1]) > 0
        for d in {d for d, items in enumerate(found) if items}:
            hits[d] = covered[ends[d] - sizes[d] : ends[d] - 1]
        return found, hits


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character spans (start, end) of runs of hit words."""
    spans: list[list[int]] = []
    open_run = False
    for word, h in zip(WORD.finditer(text), hit.tolist()):
        if h and open_run:
            spans[-1][1] = word.end()
        elif h:
            spans.append([word.start(), word.end()])
        open_run = h
    return [(a, b) for a, b in spans]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(phrases: Phrases, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            words = [words_of(t) for t in texts]
            found, hits = phrases.search(words)
            items, spans = batch.column("found_items").to_pylist(), batch.column("found_spans").to_pylist()
            for d, new in enumerate(found):
                if new:
                    items[d] = sorted({*items[d], *new} - {None})
                    old = [(s["start"], s["end"]) for s in spans[d]]
                    spans[d] = [{"start": a, "end": b} for a, b in _merged([*old, *_spans(texts[d], hits[d])])]
            # All other columns pass unchanged.
            for name, values in (("n_words", list(map(len, words))), ("found_items", items), ("found_spans", spans)):
                at = batch.schema.get_field_index(name)
                field = batch.schema.field(at)
                batch = batch.set_column(at, field, pa.array(values, field.type))
            yield batch

    return run


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, item_col: str = "item_id", item_text: str = "text", text_col: str = "text"
) -> DataFrame:
    """Mark where documents repeat ``size`` consecutive words of a benchmark item.

    Each Arrow batch of documents gets an FM-index over its words; all phrases
    are searched backwards at once, and occurrences are located from sampled
    positions. The benchmark is the query set: it passes through the driver in
    parts of ``BENCHMARK_CHARS`` characters, each searched in all documents.
    The result of a full part is stored before the next part is read, so that
    neither the driver nor a plan holds more than one.

    Adds ``n_words``, ``found_items`` (sorted ids, as strings) and
    ``found_spans`` (character spans of covered words, merged over
    overlapping occurrences); columns of these names are replaced. Null texts and
    items have no words; items that repeat or have no words add nothing. Passages of
    an item without id are covered, but it is not among ``found_items``.
    """
    docs = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "found_items": F.array().cast("array<string>"),
        "found_spans": F.array().cast("array<struct<start:int,end:int>>"),
    })
    part: list[tuple[str | None, str | None]] = []
    chars, passes = 0, 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), item_text).toLocalIterator():
        part.append((item, text))
        chars += len(text or "")
        if chars >= BENCHMARK_CHARS:
            docs = stored(docs.mapInArrow(_scan(Phrases(part, size), text_col), docs.schema), "benchmark-hits")
            part, chars, passes = [], 0, passes + 1
    if part or not passes:
        docs = docs.mapInArrow(_scan(Phrases(part, size), text_col), docs.schema)
    return docs


def without_spans(text: str, spans: str) -> Column:
    """Column ``text`` without the character spans in column ``spans``."""
    s = F.col(spans)
    starts = F.concat(F.array(F.lit(0)), s["end"])
    ends = F.concat(s["start"], F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substr(F.col(text), a + 1, b - a))
    return F.when(F.size(s) > 0, F.array_join(kept, "")).otherwise(F.col(text))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words repeat the benchmark, and from which items."""
    docs = documents(spark, root).select("doc_id", "text")
    hits = benchmark_hits(docs, read_input(spark, root, "benchmark"))
    covered = F.transform("found_spans", lambda s: F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"]))
    words = F.transform(covered, lambda c: F.size(F.regexp_extract_all(c, F.lit(WORD.pattern), F.lit(0))))
    n_hit = F.aggregate(words, F.lit(0).cast("long"), lambda a, b: a + b)
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.size("found_spans") > 0).alias("contaminated"),
    )
