"""DuckDB SQL equivalents of the streaming jobs' final results."""

from byline.queries.analytics_sql import HAS_STORED_CODE, ORDERED_CATEGORY_PAIRS, placed
from byline.queries.loading_sql import ELEMENTS, load
from byline.queries.preparation_sql import (
    CLEAN_RECORDS,
    STAGED_RECORDS,
    TAXONOMY_EXTRACT,
)

_PAGES_READ = f"SELECT * FROM ({TAXONOMY_EXTRACT}) WHERE chunk_no <= (SELECT max(chunk_no) FROM raw_records)"
_LOAD_WITHOUT_PAGES = load(
    STAGED_RECORDS,
    "SELECT 0 AS chunk_no, 0 AS entry_no, * FROM graph_categories WHERE false",
)
_LISTINGS = f"SELECT seq, chunk_no, doi, update_date, unnest(list_distinct(categories)) AS code FROM ({STAGED_RECORDS})"


def _row_count_after_chunk(stored_table: str, new_table: str, key: str) -> str:
    return f"""(SELECT count(*) FROM (SELECT {key} FROM {stored_table}
                                      UNION SELECT {key} FROM {new_table} a WHERE a.chunk_no <= c.chunk_no))"""


STREAM_INGEST = f"WITH {load(STAGED_RECORDS, _PAGES_READ)} {ELEMENTS}"

STREAM_INGEST_RESUME = f"""
    WITH {_LOAD_WITHOUT_PAGES}
    SELECT chunk_no, n_records,
           {_row_count_after_chunk("graph_publications", "new_admitted", "doi")} AS n_publications,
           {_row_count_after_chunk("graph_persons", "new_authorships", "name, last_name")} AS n_persons,
           {_row_count_after_chunk("graph_is_in", "new_listings", "doi, code")} AS n_is_in,
           {_row_count_after_chunk("graph_is_author", "new_authorships", "name, last_name, doi")} AS n_is_author,
           {_row_count_after_chunk("graph_submitted", "new_submissions", "name, last_name, doi")} AS n_submitted
    FROM (SELECT chunk_no, count(*) AS n_records FROM raw_records GROUP BY ALL) c"""

STREAM_CLEAN = CLEAN_RECORDS

STREAM_TAXONOMY_REFRESH = f"""
    WITH entries AS (FROM ({TAXONOMY_EXTRACT}) UNION ALL BY NAME FROM graph_categories)
    SELECT seq, code, l.chunk_no, doi, last(name ORDER BY e.chunk_no NULLS FIRST, entry_no) AS category_name
    FROM ({_LISTINGS}) l JOIN entries e USING (code)
    WHERE e.chunk_no IS NULL OR e.chunk_no <= l.chunk_no GROUP BY ALL"""

STREAM_DROP_REDELIVERIES = """
    SELECT seq, chunk_no, doi FROM raw_records WHERE doi <> ''
    QUALIFY row_number() OVER (
        PARTITION BY doi, title, report_no, update_date, categories, comments, submitter, authors_parsed
        ORDER BY chunk_no, seq) = 1"""

STREAM_LATE_RECORDS = f"""
    WITH dated AS (SELECT seq, chunk_no, doi, update_date FROM ({STAGED_RECORDS}))
    SELECT *, (high_date - update_date)::INTEGER AS days_behind
    FROM (SELECT *, (SELECT max(update_date) FROM dated e WHERE e.chunk_no < d.chunk_no) AS high_date FROM dated d)
    WHERE days_behind > 30"""

STREAM_LATEST_PUBLICATION = f"""
    SELECT doi, count(*) AS n_records, last(seq ORDER BY chunk_no, seq) AS last_seq,
           last(id ORDER BY chunk_no, seq) AS id, last(update_date ORDER BY chunk_no, seq) AS update_date,
           max(update_date) AS newest_date
    FROM ({STAGED_RECORDS}) WHERE {HAS_STORED_CODE} GROUP BY doi"""

STREAM_CATEGORY_MONTH_COUNTS = f"""
    SELECT code, date_trunc('month', update_date)::DATE AS month_start, name AS category_name, count(*) AS n_records
    FROM ({_LISTINGS}) JOIN graph_categories USING (code) WHERE update_date IS NOT NULL GROUP BY ALL"""

_TOP_AUTHORS_AFTER_CHUNK = placed(
    """SELECT c.chunk_no, name, last_name, count(DISTINCT doi) AS n_publications
       FROM (SELECT DISTINCT chunk_no FROM raw_records) c
       JOIN (FROM new_authorships UNION ALL BY NAME FROM graph_is_author) a
         ON a.chunk_no IS NULL OR a.chunk_no <= c.chunk_no
       GROUP BY ALL""",
    "n_publications DESC, last_name, name",
    limit=5,
    group="chunk_no",
)
STREAM_TOP_AUTHORS = f"""
    WITH {_LOAD_WITHOUT_PAGES} SELECT chunk_no, place, name, last_name, n_publications FROM ({_TOP_AUTHORS_AFTER_CHUNK})"""

STREAM_CATEGORY_PAIRS = f"""
    WITH {_LOAD_WITHOUT_PAGES}
    SELECT code1, code2, n_publications FROM (WITH graph_is_in AS (FROM new_is_in) FROM ({ORDERED_CATEGORY_PAIRS}))"""
