"""Template-matching OCR for scanned pages set in a single known monospaced typeface."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

# A text run within one row of cells. A gap of more than two spaces ends the run.
_TEXT_RUN = re.compile(r"\S+(?: {1,2}\S+)*")


@dataclass(frozen=True)
class Typeface:
    """Glyphs and their bitmaps. ``pixels`` is indexed by (glyph, row, column); 1 is foreground."""

    glyphs: tuple[str, ...]
    pixels: np.ndarray

    def read(self, bitmap: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """Yield ``(column, row, text)`` for each text run, located by its top-left pixel."""
        _, height, width = self.pixels.shape
        top, left = self._grid_offset(bitmap)
        cells = _cells(bitmap, top, left, height, width)
        templates = self.pixels.reshape(len(self.glyphs), -1).astype(np.float32)
        mismatches = (
            templates.sum(axis=1)
            - 2 * cells.reshape(*cells.shape[:2], -1) @ templates.T
        )
        for row, best_glyphs in enumerate(
            np.array(self.glyphs)[mismatches.argmin(axis=2)].tolist()
        ):
            for run in _TEXT_RUN.finditer("".join(best_glyphs)):
                yield left + (run.start() - 1) * width, top + (row - 1) * height, run[0]

    def _grid_offset(self, bitmap: np.ndarray) -> tuple[int, int]:
        """Return the grid offset that maximises the log-likelihood of the foreground pixels."""
        _, height, width = self.pixels.shape
        pixel_counts = _cells(bitmap, 0, 0, height, width).sum(axis=(0, 1))
        log_likelihood = np.log(self.pixels.mean(axis=0) + 1e-3)
        shifts = product(range(height), range(width))
        return max(
            shifts,
            key=lambda shift: (
                pixel_counts * np.roll(log_likelihood, shift, (0, 1))
            ).sum(),
        )


def _cells(
    bitmap: np.ndarray, top: int, left: int, height: int, width: int
) -> np.ndarray:
    """Split the page into a grid of cells. The first row and column are padded edge cells."""
    num_rows, num_cols = bitmap.shape
    padding = (height - top, (top - num_rows) % height), (
        width - left,
        (left - num_cols) % width,
    )
    padded = np.pad(bitmap, padding)
    return padded.reshape(len(padded) // height, height, -1, width).swapaxes(1, 2)
