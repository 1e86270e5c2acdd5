"""Fill-in-the-middle examples: a text is cut at two line ends, and its middle
moves behind the rest, so that a model learns to write what is missing.

Texts are cut into chunks wherever a rolling hash of the last bytes ends in
zeros.  A passage that many texts share so gives the same chunks in all of
them, and each worker measures a chunk once: it remembers the chunk's content
with its line ends and letters.  Adding up the counts of a text's chunks tells
which chunk holds a cut and where it lies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percent of texts that are rearranged, and percent of those whose suffix comes first.
RATE, SUFFIX_FIRST = 100, 50
#: A chunk ends, on average, after this many bytes (a power of two), and never later than the longest.
CHUNK, LONGEST = 1024, 16384
#: Bytes of chunks that a worker remembers.
REMEMBERED = 64_000_000
#: Bytes of text whose rolling hash is taken at once.
AT_ONCE = 4_000_000


class Chunk(NamedTuple):
    """What a text's cuts need to know of a chunk."""
    letters: int
    ends: np.ndarray  # letters up to and with each line break


def measure(content: bytes) -> Chunk:
    """Count the letters and find the line ends of UTF-8 bytes."""
    data = np.frombuffer(content, np.uint8)
    starts = np.cumsum((data & 0xC0) != 0x80)
    return Chunk(int(starts[-1]), starts[data == 10])


def chunk_ends(data: np.ndarray, size: int = CHUNK, longest: int = LONGEST) -> np.ndarray:
    """Where the chunks of ``data`` end, from a hash of the 16 bytes before.

    A chunk may end inside a letter: letters count where they start.
    """
    rolling = np.random.default_rng(SEED).integers(0, 1 << 32, 256, np.uint32)[data]
    for step in (1, 2, 4, 8):
        rolling[step:] += rolling[:-step] * np.uint32(3 ** step)
    ends = np.flatnonzero(rolling >> np.uint32(33 - size.bit_length()) == 0) + 1
    ends = np.unique(np.concatenate([ends, [len(data)]]))
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > longest:
        ends = np.unique(np.concatenate([ends, *(np.arange(e - g, e, longest)[1:] for e, g in zip(ends, gaps) if g > longest)]))
    return ends


class LineCutter:
    """Cuts texts at line ends, measuring each remembered chunk once."""

    def __init__(self, size: int = CHUNK, longest: int = LONGEST, remembered: int = REMEMBERED):
        self.size, self.longest, self.limit = size, longest, remembered
        self.chunks, self.held = {}, 0

    def chunk(self, content: bytes) -> Chunk:
        # A dictionary compares the whole content, so equal hashes never mix up chunks.
        found = self.chunks.get(content)
        if found is None:
            found = measure(content)
            if self.held > self.limit:
                self.chunks.clear()
                self.held = 0
            self.chunks[content] = found
            self.held += len(content) + found.ends.nbytes + 300
        return found

    def cut(self, content: bytes, ends: np.ndarray, first: int, second: int) -> tuple[int, int, int]:
        """Number of lines, and letters before and between the cuts.  The cuts
        lie behind the smaller and the larger of ``first`` and ``second``
        modulo one more than the number of lines."""
        if not content:
            return 0, 0, 0
        chunks = [self.chunk(content[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        breaks = np.cumsum([len(c.ends) for c in chunks])
        letters = np.cumsum([c.letters for c in chunks])
        lines = int(breaks[-1]) + (content[-1] != 10)

        def position(line: int) -> int:
            if line == 0:
                return 0
            if line > breaks[-1]:
                return int(letters[-1])
            at = int(np.searchsorted(breaks, line))
            return int(letters[at] - chunks[at].letters + chunks[at].ends[line - breaks[at] - 1])

        low, high = sorted((first % (lines + 1), second % (lines + 1)))
        return lines, position(low), position(high) - position(low)

    def cut_all(self, texts: list[str], first: list[int], second: list[int]) -> list[tuple[int, int, int]]:
        """``cut`` for each text; the rolling hash is taken for many texts at once."""
        contents, found, begin = [t.encode("utf-8", "replace") for t in texts], [], 0
        while begin < len(contents):
            end, size = begin, 0
            while end < len(contents) and (end == begin or size + len(contents[end]) <= AT_ONCE):
                size += len(contents[end])
                end += 1
            bounds = np.cumsum([0] + [len(c) for c in contents[begin:end]])
            ends = chunk_ends(np.frombuffer(b"".join(contents[begin:end]), np.uint8), self.size, self.longest) if size else bounds[:0]
            at = np.searchsorted(ends, bounds, side="right")
            for i in range(end - begin):
                own = ends[at[i]:at[i + 1]] - bounds[i]
                if not len(own) or own[-1] != len(contents[begin + i]):
                    own = np.append(own, len(contents[begin + i]))
                found.append(self.cut(contents[begin + i], own, first[begin + i], second[begin + i]))
            begin = end
        return found


@functools.lru_cache(maxsize=1)
def worker_cutter() -> LineCutter:
    """The cutter that the tasks of one worker share."""
    return LineCutter()


def _draw(key: Column, i: int) -> Column:
    """The ``i``-th random number below 2^32 of a text's key."""
    return F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange ``docs(doc_id, text)``: ``form``, ``output``, number of ``lines``
    and letters of ``prefix`` and ``middle``.

    ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle, each
    behind its mark.  A text stays ``plain`` if it is empty, holds a mark
    itself, or is among those that ``rate`` leaves out.  Cuts and form depend
    on ``seed`` and ``doc_id`` alone: rows that repeat an id are cut alike, and
    rows without one count as id "".  A null text counts as empty.  An empty
    table gives no row.
    """

    @F.pandas_udf("lines long, prefix long, middle long")
    def line_cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, first, second in batches:
            found = worker_cutter().cut_all(text.tolist(), first.tolist(), second.tolist())
            yield pd.DataFrame(found, columns=["lines", "prefix", "middle"])

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    cut = drawn.withColumn("cut", line_cuts("text", _draw(F.col("key"), 0), _draw(F.col("key"), 1)))
    text, key, before, between = F.col("text"), F.col("key"), F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (_draw(key, 2) % 100 >= rate), "plain")
            .when(_draw(key, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, before + 1, between))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, before + between + 1, F.length(text)))
    formed = cut.withColumn("form", form)
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text))
    return formed.select("doc_id", "form", output.alias("output"), F.col("cut.lines").alias("lines"),
                         *[F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix", "middle")])


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    def part(mark: str, until: str | None) -> Column:
        rest = F.substring_index(output, mark, -1)
        return F.substring_index(rest, until, 1) if until else rest

    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX)))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every whole document; digests stand for the new and the restored text."""
    found = fill_in_middle(read(spark, root, "documents"))
    return found.select(
        "doc_id", F.col("lines").alias("n"), "form", F.col("prefix").alias("prefix_chars"),
        F.col("middle").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
