"""Small test collections. All text is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topicmill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

TOPIC_WORDS = {
    "SEA": "wave tide reef coral whale harbour anchor sail".split(),
    "sea": "salt brine foam spray kelp dune shore gull".split(),
    "ÄRT": "canvas easel brush pigment mural fresco étude 𝔞𝔯𝔱".split(),
}

EDGE_CASE_TEXTS = [
    "",
    " \t ",
    "the and of",
    "KQ-6 q53 12345 vq1234567 a_b isn't e.g. left\\right",
    "ΟΔΟΣ İstanbul ǅungla straße ΑΒΓ mean\N{NO-BREAK SPACE}rate thin\N{THIN SPACE}space",
    "𝔞𝔟 𝔞𝔟𝔠 𝔞bc 𝟏ab ١٢٣٤٥ x²y 😀ab",
    "tab\tvertical\vfeed\freturn\rnew\nnext\x85line\u2028separator",
    "|piped ${dollar} 'quoted' \"double\" [12] 0.05% null NaN",
    "wave " * 3000,
]

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_collection(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables of a collection, creating empty ones for any missing from ``tables``."""
    for name in SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def append_deliveries(data_dir: str, rows: list[tuple]) -> None:
    """Append rows to the ``article_deliveries`` table as a new part file."""
    table_dir = Path(data_dir) / "article_deliveries.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        "article_deliveries",
        rows,
    )


def make_topic_text(rng: random.Random, code: str, n_words: int = 24) -> str:
    """Generate random text for one topic, mixed with a few stop words and off-topic words."""
    noise_words = [
        "the",
        "of",
        "Figure",
        "common,",
        *(words[0] for words in TOPIC_WORDS.values()),
    ]
    return " ".join(
        rng.choice(TOPIC_WORDS[code] * 3 + noise_words) for _ in range(n_words)
    )


def make_article(body: str) -> list[str]:
    """Return the lines of a well-formed article file with the given body."""
    return ["==== Front", "Title", "==== Body", body, "==== Refs", "Someone 2001"]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a collection with three topics and an example of each edge case."""
    rng = random.Random(7)
    return {
        "article_lines": _make_article_lines(rng),
        "article_deliveries": make_edge_case_deliveries(),
        "coded_lines": _make_coded_lines(rng),
        "abstracts": _make_abstracts(rng),
        "documents": [(row[0], row[-1]) for row in _make_abstracts(rng)],
        "stopword_lines": [
            ("a.txt", 1, "figure  TABLE\ttable"),
            ("a.txt", 2, " \t|Gull the"),
            ("a.txt", 3, "||piped within | e.g. ${dollar} 'quoted' back\\slash"),
            ("b.txt", 1, "ΑΒΓ mean\N{NO-BREAK SPACE}rate figure"),
            ("blank.txt", 1, "   |"),
        ],
        "run_settings": _make_run_settings(),
    }


def _make_article_lines(rng: random.Random) -> list[tuple]:
    files = {
        (journal, f"n{number}.txt"): make_article(make_topic_text(rng, code))
        for journal, code in zip(("Acta (B)", "acta", "Jöurnal"), TOPIC_WORDS)
        for number in range(12)
    }
    files |= {
        ("Bits", f"odd {n}.TXT"): make_article(text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    files |= {
        ("Bits", "no markers.txt"): ["plain"],
        ("Bits", "front only.txt"): ["==== Front", "Title"],
        ("Bits", "no body.txt"): ["==== Front", "==== Refs", "Someone"],
        ("Bits", "cut.txt"): ["==== Front", "==== Body", "left ==== right"],
        ("Bits", "ends in marker.txt"): ["==== Front", "==== Body", "wave", "===="],
        ("Bits", "long run.txt.bak"): ["=========", "", "tide"],
        ("Bits", "_not hidden here.txt"): ["==== Front ====Body", "", "reef"],
        ("Lonely", "empty.txt"): ["========"],
        ("Nothing", ""): [""],
    }
    rows = [
        (*key, 3 * n + 1, line)
        for key, lines in files.items()
        for n, line in enumerate(lines)
    ]
    rows += rows[::5] + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def make_edge_case_deliveries() -> list[tuple]:
    """Build deliveries in arrival order, with late, duplicate, tied, hidden and tombstone rows."""
    rng = random.Random(11)

    def make_content(code: str, newline: str = "\n") -> str:
        return newline.join(
            make_article(f"{make_topic_text(rng, code)} novel{rng.randrange(4)}")
        )

    versions = [
        ("acta", "n0.txt", 50, 50, make_content("SEA") + "\n"),
        ("acta", "n1.txt", 10, 34, None),
        ("acta", "n2.txt", 10, 34.001, "==== Front only"),
        (
            "acta",
            "new.txt",
            23.99,
            167.99,
            "\ufeff" + make_content("sea", "\r\n") + "\r\n\r\n",
        ),
        ("acta", "new.txt", 23.99, 168, make_content("ÄRT", "\r")),
        ("acta", "_hidden.txt", 1, 170, make_content("SEA")),
        ("acta", ".hidden.txt", 1, 171, make_content("SEA")),
        ("Fresh", "empty.txt", 1, 172, ""),
        ("Fresh", "mark.txt", 1, 173, "\ufeff"),
        ("Fresh", "marks.txt", 1, 174, "\ufeff\ufeff\n\r\r\n"),
        ("Fresh", "bare.txt", 1, 400, "========"),
        ("Fresh", "gone.txt", 1, 600, None),
        ("acta", "n0.txt", 20, 601, make_content("sea")),
        ("acta", "n1.txt", 5, 602, make_content("sea")),
        *(
            ("Fresh", f"odd{n}", 700, 700 + n, "========" + t)
            for n, t in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            ("Fresh", f"{n}.txt", 800, 800 + 20 * n, make_content("ÄRT"))
            for n in range(8)
        ),
    ]
    rows = [
        (
            2**33 + n,
            journal,
            name,
            *(MONDAY + timedelta(hours=h) for h in hour_offsets),
            text,
        )
        for n, (journal, name, *hour_offsets, text) in enumerate(versions)
    ]
    return rows + rows[::4]


def _make_coded_lines(rng: random.Random) -> list[tuple]:
    single_line_texts = [text for text in EDGE_CASE_TEXTS if "\n" not in text]
    escaped_texts = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in single_line_texts
    )
    files = {
        "good.csv": ["", '"the label" "full text"']
        + [f'{code} "{make_topic_text(rng, code)}"' for code in list(TOPIC_WORDS) * 14],
        "odd.csv": [
            "code text",
            *(f'SEA "{text}"' for text in escaped_texts),
            "SEA unquoted words here",
            "SEA",
            "SEA ",
            ' "no code"',
            '"" "empty code"',
            '"SEA" "unclosed wave',
            'SEA "extra" field',
            'SEA  "two spaces"',
            'SEA "lone \\ backslash and a last one \\\\"',
            'SEA in"side',
            'SEA "',
            " \t",
        ],
        "wide.csv": ["row code text", '1 SEA "wave"'],
        "narrow.csv": ["text", "wave"],
        "header only.csv": ["code text"],
        "blank.csv": ["", " "],
    }
    rows = [
        (name, n + 1, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    rows += rows[::6]
    rng.shuffle(rows)
    return rows


def _make_abstracts(rng: random.Random) -> list[tuple]:
    texts = [(code, make_topic_text(rng, code)) for code in list(TOPIC_WORDS) * 20]
    texts += [texts[0]] * 9 + [(None, texts[1][1]), ("RARE", "the"), ("GONE", None)]
    texts += [(rng.choice([None, "SEA"]), text) for text in EDGE_CASE_TEXTS]
    dates = [None, date(2001, 12, 31), date(2002, 1, 1), date(2004, 6, 1)]
    return [
        (7 * n - 70 if n < 40 else 2**40 + n, code, None, rng.choice(dates), text)
        for n, (code, text) in enumerate(texts)
    ]


def _make_run_settings() -> list[tuple]:
    requests = [
        {"k": 3, "max_iterations": 2},
        {
            "route": "coded",
            "algorithm": "ONLINE",
            "k": 2,
            "max_iterations": 1,
            "vocab_size": -1,
        },
        {
            "k": 2,
            "max_iterations": 0,
            "min_df": 0,
            "max_df": 1.0,
            "stopword_file": "a.txt",
        },
        {"k": 2, "max_iterations": 1, "vocab_size": 3, "stopword_file": "blank.txt"},
        {"max_df": 0.0},
        {"route": "lines"},
        {"route": "Articles"},
        {"algorithm": ""},
        {"k": 1},
        {"doc_concentration": 1.0},
        {"algorithm": "online", "topic_concentration": 0.0},
        {"topic_concentration": math.inf},
        {"max_df": math.nan},
        {"vocab_size": -2},
        {"checkpoint_interval": 0},
        {"min_df": -1},
        {"stopword_file": ""},
    ]
    names = [column.split()[0] for column in SCHEMAS["run_settings"].split(",")][1:]
    return [
        (n, *(request.get(name) for name in names))
        for n, request in enumerate(requests)
    ]
