"""Small versions of all input tables, covering ties, duplicates, nulls and boundary values.

All data is synthetic, including the deliberately corrupt files and malformed lines.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import entry, make_pdf, record, tagged

WORDS = ["año", "bola", "casa", "dedo", "éter", "foca", "gato", "hilo", "山川"]
SOURCES = [
    "a.pdf",
    "A.pdf",
    "a.pdf ",
    "b_chunk_1.txt",
    "ñ.pdf",
    "😀.pdf",
    "\uffff.pdf",
    None,
]
PADDED_TEXT = "\t" * 20 + "x" * 745 + "\xa0" * 20
LIMITS = [(2, 17, 0), (2, 17, 12), (3, 1, 0), (3, 15, 0)]

_VECTOR_TYPE = pa.list_(pa.float32())
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_METADATA_TYPE = pa.struct(
    dict(
        source=pa.string(),
        chunk_index=pa.int32(),
        title=pa.string(),
        chunk_size=pa.int32(),
    )
)
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["embeddings", "query_embedding", "vector_v1", "vector_v2"], _VECTOR_TYPE
    ),
    **dict.fromkeys(
        ["processed_at", "modified_at", "requested_at", "asked_at"], _TIMESTAMP_TYPE
    ),
    "withdrawn_at": _TIMESTAMP_TYPE,
    "metadata": _METADATA_TYPE,
}


def write(output_dir: Path, seed: int = 7) -> None:
    for name, rows in _EdgeCaseTableGenerator(seed).all().items():
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


class _EdgeCaseTableGenerator(random.Random):
    def all(self) -> dict[str, list[dict]]:
        self.vectors = [self.vector() for _ in range(12)]
        self.vectors += [[0.0] * 64, [19 * value for value in self.vectors[0]]]
        files, index = self.files(), self.index()
        questions = [
            None,
            "",
            "123",
            "BOLA casa",
            "casa, bola",
            *map(self.text, range(1, 9)),
        ]
        texts = [
            None,
            "",
            " \n ",
            *[f"{PADDED_TEXT}\nbola casa"] * 4,
            *map(self.text, [400] * 6),
        ]
        pages = [None, "", "<p>a<li>"]
        return {
            "source_files": files,
            "ingest_requests": self.with_repeats(self.ingest_requests(files)),
            "text_items": self.with_repeats(self.items()),
            "chunk_log": self.with_repeats(self.log(index)),
            "vector_index": index,
            "token_vectors": [
                {"token": word, "vector_v1": vector, "vector_v2": self.vector(96)}
                for word, vector in zip(WORDS[:-1], self.vectors)
            ],
            "questions": [
                {"query_id": n, "query": text} for n, text in enumerate(questions)
            ],
            "search_requests": self.with_repeats(self.search_requests()),
            "hit_labels": [
                {
                    "request_id": self.randrange(-5, 70),
                    "id": self.choice([*(row["id"] for row in index), "unknown"]),
                    "relevant": self.choice([True, False, None]),
                }
                for _ in range(1500)
            ],
            "snapshot_lines": self.numbered(self.snapshot_lines()),
            "answer_lines": self.numbered(self.answer_lines()),
            "documents": [
                {"doc_id": n - 1, "text": text} for n, text in enumerate(texts)
            ],
            "benchmark": [
                {"item_id": n, "text": text} for n, text in enumerate(questions)
            ],
            "pages": [{"page_id": n, "html": html} for n, html in enumerate(pages)],
            "withdrawals": self.with_repeats(self.withdrawals()),
        }

    def withdrawals(self) -> list[dict]:
        paths = [
            *(f"s3://b/{name}" for name in SOURCES),
            SOURCES[0],
            "s3://b/",
            "",
            None,
        ]
        return [
            {
                "withdrawal_id": n,
                "withdrawn_at": self.time() + timedelta(n % 2 * 60),
                "path": path,
            }
            for n, path in enumerate(paths)
        ]

    def vector(self, dimension: int = 64) -> list[float]:
        values = [self.gauss(0, 1) for _ in range(dimension)]
        return [round(value / math.hypot(*values), 4) for value in values]

    def any_vector(self) -> list[float | None] | None:
        valid = self.choice(self.vectors[:3])
        invalid = [
            [bad_value, *valid[1:]]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ]
        return self.choice(
            [None, [], valid[:48], [*valid, 0.0], *invalid, *self.vectors]
        )

    def text(self, num_words: int) -> str:
        separators = [" "] * 40 + self.sample(
            [". ", "! ", "?", "\n", "\n\n\n", "\u2003", "7", "😀"], 3
        )
        return "".join(
            self.choice(WORDS) + self.choice(separators) for _ in range(num_words)
        )

    def time(self) -> datetime:
        seconds = self.choice([-3600, -120, -60, -1e-6, 0, 1e-6, 60, 120.000001, 7200])
        boundary = datetime(2025, *self.choice(LIMITS), tzinfo=timezone.utc)
        return boundary + timedelta(seconds=seconds)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def numbered(self, values: list) -> list[dict]:
        lines = [
            json.dumps(value, ensure_ascii=self.random() < 0.5) for value in values
        ]
        valid = lines[0]
        lines += [
            "",
            " ",
            "null",
            "7",
            "[]",
            "{}",
            "no json",
            valid[:-1],
            valid[:40],
            f"[{valid}]",
        ]
        lines += [
            valid + suffix for suffix in (" ", "\0\0", " x", valid, "," + valid, "] x")
        ]
        return [
            {"line_id": n, "line": line}
            for n, line in enumerate(self.with_repeats(lines))
        ]

    def files(self) -> list[dict]:
        body = tagged("P", self.text(300).encode("cp1252", "ignore")) + tagged(
            "P", b"a\\361o"
        )
        contents = {
            "x/a.pdf": make_pdf(
                tagged("Title", b"T") + body, tagged("P", b" bola ", b"casa")
            ),
            "y/a.pdf": make_pdf(
                tagged("P", b"dedo") + tagged("LI", b"foca"), compress=True
            ),
            "ñ [1]/c+d #2%20.PDF": make_pdf(body, compress=True),
            "x/b_chunk_1.txt": f"bola\r\n\r\n\n{self.text(500)}\n{PADDED_TEXT}".encode(),
            "_hidden/e.txt": b"gato",
            "x/at 10:30 {a*b}.txt": b"foca",
            "x/.f.txt": b"hilo",
            "x/_g=1.txt": b"hilo",
            "x/scan.pdf": make_pdf(b"q 9 0 0 9 5 7 cm BI /W 1 ID 00> EI Q"),
            "x/form.pdf": make_pdf(tagged("H1", b"casa") + tagged("P", b"\\t\\240")),
            "x/cut.pdf": make_pdf(body)[:-9],
            "x/empty.pdf": b"",
            "x/empty.txt": b"",
            "x/latin.txt": b"a\xf1o",
            "x/lost.pdf": None,
            "x/other.bin": b"bola",
        }
        return [
            {
                "path": f"s3://bucket/{key}",
                "modified_at": self.time(),
                "content": content,
            }
            for key, content in contents.items()
        ]

    def ingest_requests(self, files: list[dict]) -> list[dict]:
        paths = [file["path"] for file in files]
        scheme_variants = [
            paths[0].replace("s3:", scheme)
            for scheme in ("s3a:", "S3:", " s3:", "https:")
        ]
        edge_cases = [
            None,
            "",
            "s3://",
            "s3://bucket",
            "s3://b/x/",
            "s3a://b\n/c//d\n",
            "/a",
            "a.pdf",
        ]
        return [
            {"run_id": n, "requested_at": self.time(), "input_path": path}
            for n, path in enumerate(
                [*paths, *paths[:3], *scheme_variants, paths[0] + "\n", *edge_cases]
            )
        ]

    def items(self) -> list[dict]:
        texts = [
            None,
            "",
            "\u3000\x1c",
            "\u200b",
            " bola\xa0",
            "x" * 750,
            "x" * 751,
            "." * 1600,
        ]
        labels = ["text"] * 6 + ["Text", "text ", "title", None]
        rows = [
            {
                "path": path,
                "title": self.choice(["one", "two", None]),
                "item_index": item_index,
                "label": self.choice(labels),
                "text": self.choice([*texts, *map(self.text, [3, 30, 150, 400, 900])]),
            }
            for path in (
                "s3://p/a.pdf",
                "s3://q/a.pdf",
                "s3://bucket/x/a.pdf",
                "plain",
                "s3://p/",
            )
            for item_index in self.sample([*range(12), 1023, 1024, 5000, 2**40], 12)
        ]
        for item_index, (label, text) in enumerate(
            [("text", None), ("text", " "), (None, "bola")]
        ):
            rows.append(
                dict(
                    path="none",
                    title=None,
                    item_index=item_index,
                    label=label,
                    text=text,
                )
            )
        return rows

    def index(self) -> list[dict]:
        rows = [
            entry(
                source,
                chunk_index,
                self.choice([*WORDS, None]),
                vector=self.choice(self.vectors),
            )
            for source in [*SOURCES[1:], "old.pdf"]
            for chunk_index in self.sample(
                [-1, 0, 1, 2, 3, 4, 7, 2**31 - 1], self.choice([1, 2, 7, 8])
            )
        ]
        duplicates = [
            row | {"id": f"twin {n}", "chunk": "twin"}
            for n, row in enumerate(rows[::3])
        ]
        return [*rows, *duplicates, entry(vector=self.vectors[1], id="", metadata=None)]

    def log(self, index: list[dict]) -> list[dict]:
        rows = [record(time=self.time()) | row for row in index[::2]]
        for _ in range(150):
            chunk = self.choice(["bola", "bola", "casa", "", None, "x" * 751])
            source = self.choice(SOURCES)
            chunk_index = self.choice([0, 1, 2, None])
            row = record(source, chunk_index, chunk, self.time(), self.any_vector())
            corruptions = [
                *({name: None} for name in row),
                {"processed_dt": "2025-03-16"},
                {
                    "id": f"once {len(rows)}",
                    "processed_dt": self.choice(["", "a/b=%41", None]),
                },
                {"id": f"undated {len(rows)}", "processed_at": None},
                {"metadata": row["metadata"] | {"title": None, "chunk_size": 4}},
            ]
            row |= self.choice([*corruptions, *[{}] * 15])
            rows += [row, *(row | {"embeddings": self.any_vector()} for _ in range(2))]
        return rows

    def search_requests(self) -> list[dict]:
        return [
            {
                "request_id": request_id,
                "asked_at": self.time(),
                "query": self.choice([None, *WORDS]),
                "source": self.choice([*SOURCES, None, None, "", "unknown.pdf"]),
                "query_embedding": self.any_vector(),
            }
            for request_id in range(-5, 70)
        ]

    def snapshot_lines(self) -> list[dict]:
        valid = entry(vector=self.vectors[0]) | {
            "processed_at": "2024-12-05T12:00:00.285Z"
        }
        timestamps = ["2024-12-05T13:00:00.285+01:00", "2024-12-05T12:00:01Z", None]
        overrides = {
            "id": [None, 7, ""],
            "chunk": [None, 7, ["a"], 'ñ "\n'],
            "processed_at": [
                *timestamps,
                "2024-12-05T12:00:00",
                "2024-02-30T12:00:00Z",
                "soon",
                7,
            ],
            "metadata": [
                None,
                {},
                "a",
                [],
                {"source": 7},
                {"title": True},
                {"other": 1},
            ]
            + [{"chunk_index": value} for value in (None, "7", 1.5, 2**31, -1)],
            "embeddings": [None, "x", [], [1] * 64, [1] * 63]
            + [[value] + [0.5] * 63 for value in (None, "1", True, 1e39, 1e-7)],
            "processed_dt": [7],
        }
        lines = [
            valid,
            *(valid | {"processed_at": t, "chunk": str(t)} for t in timestamps),
        ]
        for name, values in overrides.items():
            lines += [
                valid | {"id": f"{name} {n}", name: value}
                for n, value in enumerate(values)
            ]
        return lines

    def answer_lines(self) -> list[dict]:
        def make_answer() -> dict:
            texts = self.choices(["año", "año", "bola", None], k=self.randrange(4))
            return {
                "processed_at": self.time().replace(tzinfo=None).isoformat(),
                "query": self.choice(["¿año?", "¿Año?", ""]),
                "results": [
                    {"text": text, "similarity": self.random()} for text in texts
                ],
            }

        overrides = {
            "query": [None, 7],
            "processed_at": [None, 7, "2024-02-30T10:00:00", "2024-12-05 10:00:00"]
            + [
                f"2024-12-05T10:00:00{suffix}"
                for suffix in ("Z", ".1", ".1234567", "\n")
            ],
            "results": [
                None,
                {},
                "a",
                [None],
                [7],
                [[]],
                [{}],
                [{"text": 7}],
                [{"other": 1}],
            ]
            + [[{"similarity": value}] for value in (1, "1", None, 1e-7, False)],
            "note": ["ignored"],
        }
        lines = [make_answer() for _ in range(120)]
        return lines + [
            make_answer() | {name: v}
            for name, values in overrides.items()
            for v in values
        ]
