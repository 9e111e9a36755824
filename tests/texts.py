"""Synthetic text files and their expected records, computed by segmenting each file as a single string."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping
from pathlib import Path

from tests.awkward import wrap_randomly
from tests.support import make_order_text

Files = Mapping[int, list]

_TRICKY_WORDS = (
    ["final"] * 4
    + ["release."] * 4
    + ["semifinal", "release.glued", "Final", "12.", "é", "word"]
)


def generate_edge_case_files(seed: int) -> Files:
    """Generate files of random words with varied line breaks in and around the record terminator."""
    rng = random.Random(seed)
    word_counts = [600, 150, 150] + [rng.randrange(1, 6) for _ in range(25)]
    return {
        file_id: wrap_randomly(" ".join(rng.choices(_TRICKY_WORDS, k=count)), rng)
        for file_id, count in enumerate(word_counts)
    }


def order_file(*brands: str) -> list:
    """Return the lines of a file with one numbered order per brand."""
    text = " ".join(
        f"{record_no}. {make_order_text(vehicle=f'a red {brand} T3')}"
        for record_no, brand in enumerate(brands, 1)
    )
    return wrap_randomly(text, random.Random(len(brands)))


def line_rows(files: Files) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def land_files(base_dir: Path, files: Files, line_end: str = "\n") -> str:
    landing_dir = base_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    for file_id, lines in files.items():
        (landing_dir / f"file_id={file_id}.txt").write_bytes(
            "".join((line or "") + line_end for line in lines).encode()
        )
    return str(landing_dir)


def expected_records(files: Files) -> list[tuple]:
    records = []
    for file_id, lines in files.items():
        text = " ".join(re.findall(r"\S+", " ".join(filter(None, lines)), re.ASCII))
        segments = filter(
            None, text.replace("final release. ", "final release.\n").split("\n")
        )
        records += [
            (file_id, record_no, re.sub(r"^[0-9]+\. ?", "", segment))
            for record_no, segment in enumerate(segments, 1)
        ]
    return records
