"""Recursively split text into overlapping chunks, trying the coarsest separator first."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.functions.slicing import sliced_udf

# Separators in priority order. If none matches, fall back to splitting between characters.
SEPARATORS = ("\n\n", "\n", ".", "!", "?", " ")


@dataclass(frozen=True)
class Splitter:
    """Split text into chunks of at most ``size`` code points, overlapping by at most ``overlap``.

    Text is split before each occurrence of the first matching separator, and adjacent segments
    are merged into chunks, so overlaps consist of whole segments. An oversized segment is split
    recursively with the remaining separators. Chunks are stripped and never empty.
    """

    size: int = 750
    overlap: int = 100
    separators: tuple[str, ...] = SEPARATORS

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"the chunk size must be positive, not {self.size}")
        if not 0 <= self.overlap <= self.size:
            raise ValueError(
                f"the overlap must be from 0 to {self.size}, not {self.overlap}"
            )

    def chunks(self, text: Column) -> Column:
        """Chunk a stripped, non-empty text. Only oversized texts are sent to the Python UDF."""
        oversized_text = F.when(F.length(text) > self.size, F.array(text))
        return F.coalesce(self.chunks_of_all(oversized_text), F.array(text))

    def chunks_of_all(self, texts: Column) -> Column:
        """Split each text in an array independently and return all chunks in order."""

        def split_texts(rows: pa.Array) -> pa.Array:
            chunks = (
                row and [chunk for text in row for chunk in self.split(text)]
                for row in rows.to_pylist()
            )
            return pa.array(chunks, pa.list_(pa.string()))

        return sliced_udf(split_texts, "array<string>")(texts)

    def split(self, text: str) -> list[str]:
        """Split one string into chunks, ignoring its leading and trailing whitespace."""
        text = text.strip()
        spans = [text] if len(text) <= self.size else self._spans(text, self.separators)
        return [chunk for span in spans if (chunk := span.strip())]

    def _spans(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        level = next(
            (i for i, sep in enumerate(separators) if sep and sep in text), None
        )
        if level is None:
            yield from self._pack(text, range(len(text) + 1))
            return
        sep = separators[level]
        head, *rest = text.split(sep)
        offsets = sorted(
            {0, *accumulate((len(sep) + len(p) for p in rest), initial=len(head))}
        )
        run_start = 0
        for index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            if end - start >= self.size:
                yield from self._pack(text, offsets[run_start : index + 1])
                yield from self._spans(text[start:end], separators[level + 1 :])
                run_start = index + 1
        yield from self._pack(text, offsets[run_start:])

    def _pack(self, text: str, offsets: Sequence[int]) -> Iterator[str]:
        """Greedily merge the segments delimited by ``offsets`` into overlapping spans."""
        start = offsets[0]
        while offsets[-1] - start > self.size:
            next_index = bisect_right(offsets, start + self.size)
            end = offsets[next_index - 1]
            yield text[start:end]
            start = offsets[
                bisect_left(
                    offsets, max(end - self.overlap, offsets[next_index] - self.size)
                )
            ]
        yield text[start : offsets[-1]]
