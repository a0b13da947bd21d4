"""Generate small synthetic Parquet tables of schema-valid edge-case values."""

import json
import random
from datetime import date

import pyarrow.parquet as pq

from byline.queries import AUTHOR, CODE
from byline.sources.tables import SCHEMAS, table_path
from tests.samples import make_arrow_table

# The last two sort differently by code point than by UTF-16 code unit.
SURNAMES = [
    "",
    " ",
    "Li",
    "li",
    "L\xed",
    "Li\u0301",
    "van Dam",
    "O'Ra",
    'a"b\\',
    "Quorvane",
    "\uff2c",
    "\U0001d40b",
]
PERSONS = [AUTHOR] * 4 + [
    (name, surname) for name in ("", "A.", "\xc1na") for surname in SURNAMES
]
DOIS = [
    "",
    " ",
    "10.1/A",
    " 10.1/a",
    "10.1/a 10.1/0",
    "10.1/'\n",
    "\xe9",
    *(f"10.1/{n}" for n in range(25)),
]
STORED_CATEGORIES = [
    (CODE, "Same"),
    ("stat.ML", "Same"),
    ("plain", ""),
    ("a.b.c", "Dots"),
    (".x", "'"),
    ("un", "Used"),
]
CATEGORY_CODES = [
    CODE,
    CODE,
    "stat.ML",
    "plain",
    "a.b.c",
    ".x",
    "early",
    "late",
    "unknown",
    "STAT.CO",
    "",
]
TITLES = [
    None,
    "",
    " ",
    "Title",
    "title",
    " Title\n",
    "A ' b",
    "\\'e\x0b\xa0\u2028\x00",
]
DATES = [
    None,
    date(1, 1, 1),
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
]
DATE_STRINGS = [
    None,
    "",
    "n/a",
    "2023-02-29",
    "2023-1-5",
    "1500-10-10",
    "2023-01-31",
    "2023-03-02",
    "2023-03-03",
]
COMMENTS = [
    None,
    "",
    "0 pages",
    "3pages 4\tfigures",
    "2147483648 pages",
    "1 page, 2147483647 figures",
]
COUNTS = [None, -1, 0, 3, 8, 2**31 - 1]
# Chunk numbers are non-contiguous and only partly overlap between records and taxonomy pages.
RECORD_CHUNKS = [-1, 2, 10]
TAXONOMY_PAGES = [
    (
        -5,
        "<h4>early <span>(Early)</span></h4><h4>plain<span>(One)</span></h4><h4>plain<span>(Two)</span></h4>",
    ),
    (-1, None),
    (2, "Not found"),
    (7, "<H4>late <span>(R&amp;D)</span></H4><h4>early<span>x</span></h4>"),
    (11, "<h4>unknown <span>(Too late)</span></h4><h4><span>(No code)</span></h4>"),
]


def write_edge_case_tables(output_dir: str, seed: int = 0) -> str:
    rng = random.Random(seed)
    pick = rng.choice

    def random_list_or_none(values, max_size):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    def random_seq_numbers(n):
        return rng.sample(range(-50, 2**40), n - 1) + [-99]

    def make_raw_record():
        entries = [[surname, name, ""] for name, surname in PERSONS] + [
            None,
            [],
            ["Li"],
            [None, "A."],
            ["Li", None],
        ]
        codes = random_list_or_none(CATEGORY_CODES, 3)
        return {
            "id": pick([None, "", "1", "2"]),
            "doi": pick([None, *DOIS, *["10.0/pending"] * 12]),
            "title": pick(TITLES),
            "report_no": pick(TITLES),
            "update_date": pick(DATE_STRINGS),
            "categories": None if codes is None else " ".join(codes),
            "comments": pick(COMMENTS),
            "submitter": pick(
                [None, "", "Bo\xa0Li", "li\x1cL\xed Li", "O'Ra", "ORa van Dam"]
            ),
            "authors_parsed": random_list_or_none(entries, 4),
        }

    def make_handoff_record(seq):
        persons = [*PERSONS, None, (None, "Li"), ("A.", None)]
        authors = random_list_or_none(persons, 3)
        text_fields = pick(DOIS), pick(TITLES), pick(TITLES), pick(DATE_STRINGS)
        return (
            seq,
            *text_fields,
            random_list_or_none([*CATEGORY_CODES, None], 2),
            pick(COUNTS),
            pick(COUNTS),
            authors,
            pick(authors or persons),
        )

    def make_edges(n):
        return sorted({(*pick(PERSONS), pick(DOIS)) for _ in range(n)})

    records = [make_raw_record() for _ in range(70)]
    lines = [
        json.dumps(record).replace('"report_no"', '"report-no"') for record in records
    ]
    lines += [
        "",
        "{}",
        "[]",
        "null",
        lines[0][:40],
        lines[1] + " x",
        '{"other": {"doi": "\u2028"}, "n": 1.5}',
    ]
    team_authorships = [
        (*person, doi)
        for person in PERSONS[-3:]
        for doi in ("team/1", "team/2", *DOIS[:12])
    ]
    rows_by_table = {
        "dump_lines": zip(random_seq_numbers(len(lines) + 5), lines + lines[:5]),
        "raw_records": [
            {"seq": seq, "chunk_no": pick(RECORD_CHUNKS), **pick(records)}
            for seq in random_seq_numbers(90)
        ],
        "handoff_records": map(make_handoff_record, random_seq_numbers(70)),
        "taxonomy_pages": TAXONOMY_PAGES,
        "taxonomy_entries": [
            (5, "early", "Last"),
            (-2, "early", "First"),
            (3, "plain", ' "\n'),
            (9, CODE, "Same"),
        ],
        "graph_categories": STORED_CATEGORIES,
        "graph_publications": [
            (doi, pick(TITLES), pick(TITLES), pick(DATES), pick(COUNTS), pick(COUNTS))
            for doi in DOIS[:22]
        ],
        "graph_persons": sorted(set(rng.sample(PERSONS, 25))),
        "graph_is_in": sorted({(pick(DOIS), pick(CATEGORY_CODES)) for _ in range(80)}),
        "graph_is_author": sorted({*make_edges(60), *team_authorships}),
        "graph_submitted": make_edges(25),
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table[name], schema), table_path(output_dir, name)
        )
    return output_dir
