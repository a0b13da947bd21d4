"""DuckDB reference SQL for the loading and export queries.

A load is a list of CTEs that reads the six graph tables under one prefix and defines six under another.
"""

from byline.queries import AUTHOR, CODE, analytics_sql
from byline.queries.loading import ERASE_BEFORE
from byline.queries.preparation_sql import (
    DUMP_RECORDS,
    HANDOFF_FILE_ROUNDTRIP,
    STAGED_RECORDS,
    TAXONOMY_EXTRACT,
)

KINDS = {
    "category": "categories",
    "publication": "publications",
    "person": "persons",
    "is_in": "is_in",
    "is_author": "is_author",
    "submitted": "submitted",
}
_PROPERTIES = ["title", "report_number", "update_date", "n_pages", "n_figures"]
_PUBLICATION = f"doi, {', '.join(_PROPERTIES)}"


def load(records: str, entries: str, old: str = "graph", new: str = "new") -> str:
    """Build CTEs that merge ``entries`` and ``records``, both with a ``chunk_no``, into the tables prefixed ``old``."""
    return f"""
    {new}_entries AS ({entries}),
    {new}_records AS (SELECT *, row_number() OVER (ORDER BY chunk_no, seq) AS turn FROM ({records})),
    {new}_listings AS (
        SELECT DISTINCT * FROM (SELECT turn, chunk_no, doi, unnest(categories) AS code FROM {new}_records) l
        WHERE code IN (SELECT code FROM {old}_categories)
           OR EXISTS (SELECT 1 FROM {new}_entries e WHERE e.code = l.code AND e.chunk_no <= l.chunk_no)),
    {new}_admitted AS (SELECT * FROM {new}_records WHERE turn IN (SELECT turn FROM {new}_listings)),
    {new}_attached AS (
        SELECT * FROM {new}_records r
        WHERE doi IN (SELECT doi FROM {old}_publications)
           OR turn >= (SELECT min(turn) FROM {new}_admitted a WHERE a.doi = r.doi)),
    {new}_authorships AS (
        SELECT author.name AS name, author.last_name AS last_name, doi, turn, chunk_no
        FROM (SELECT doi, turn, chunk_no, unnest(authors) AS author FROM {new}_attached)
        WHERE author.name IS NOT NULL AND author.last_name IS NOT NULL),
    {new}_submissions AS (
        SELECT * FROM (SELECT submitter.name AS name, submitter.last_name AS last_name, doi, turn, chunk_no
                       FROM {new}_attached) s
        WHERE EXISTS (SELECT 1 FROM {old}_persons p WHERE p.name = s.name AND p.last_name = s.last_name)
           OR turn >= (SELECT min(turn) FROM {new}_authorships a WHERE a.name = s.name AND a.last_name = s.last_name)),
    {new}_categories AS (
        SELECT code, last(name ORDER BY chunk_no, entry_no) AS name FROM {new}_entries GROUP BY code
        UNION ALL SELECT code, name FROM {old}_categories ANTI JOIN {new}_entries USING (code)),
    {new}_publications AS (
        SELECT {_PUBLICATION} FROM {new}_admitted QUALIFY turn = max(turn) OVER (PARTITION BY doi)
        UNION ALL SELECT {_PUBLICATION} FROM {old}_publications ANTI JOIN {new}_admitted USING (doi)),
    {new}_persons AS (SELECT name, last_name FROM {old}_persons UNION SELECT name, last_name FROM {new}_authorships),
    {new}_is_in AS (SELECT doi, code FROM {old}_is_in UNION SELECT doi, code FROM {new}_listings),
    {new}_is_author AS (SELECT * FROM {old}_is_author UNION SELECT name, last_name, doi FROM {new}_authorships),
    {new}_submitted AS (SELECT * FROM {old}_submitted UNION SELECT name, last_name, doi FROM {new}_submissions)"""


def _select_with_is_new(table: str, key: str) -> str:
    return f"""
    WITH {_HANDOFF_LOAD}
    SELECT {key}, was_stored IS NULL AS is_new
    FROM new_{table} LEFT JOIN (SELECT *, true AS was_stored FROM graph_{table}) USING ({key})"""


_ALL_TABLES = " UNION ALL BY NAME ".join(
    f"SELECT '{kind}' AS kind, * FROM new_{table}" for kind, table in KINDS.items()
)
ELEMENTS = f"SELECT kind, doi, code, name, last_name, {', '.join(_PROPERTIES)} FROM ({_ALL_TABLES})"

_HANDOFF = f"SELECT *, 0 AS chunk_no FROM ({HANDOFF_FILE_ROUNDTRIP})"
_TAXONOMY_FILE = "SELECT *, 0 AS chunk_no FROM taxonomy_entries"
_HANDOFF_LOAD = load(_HANDOFF, _TAXONOMY_FILE)
_INGESTION = load(STAGED_RECORDS, TAXONOMY_EXTRACT)

GRAPH_LOAD = f"WITH {_HANDOFF_LOAD} {ELEMENTS}"

INGEST_CHUNKS = f"WITH {_INGESTION} {ELEMENTS}"

GRAPH_BUILD_FROM_DUMP = f"""
    WITH {", ".join(f"empty_{table} AS (SELECT * FROM graph_{table} WHERE false)" for table in KINDS.values())},
         {load(f"SELECT *, 0 AS chunk_no, line_offset AS seq FROM ({DUMP_RECORDS})", _TAXONOMY_FILE, old="empty")}
    {ELEMENTS}"""

GRAPH_LOAD_RETRY = f"WITH {_HANDOFF_LOAD} " + " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, (SELECT count(*) FROM graph_{table}) AS n_before, count(*) AS n_after FROM new_{table}"
    for kind, table in KINDS.items()
)

GRAPH_RESET = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, count(*) AS n_before, 0::BIGINT AS n_after FROM graph_{table}"
    for kind, table in KINDS.items()
)

_REPAIRS = " UNION ALL BY NAME ".join(
    f"SELECT '{action}' AS action, '{kind}' AS kind, * FROM (FROM {left}_{table} EXCEPT FROM {right}_{table})"
    for kind, table in KINDS.items()
    if kind not in ("category", "publication")
    for action, left, right in (("added", "new", "graph"), ("removed", "graph", "new"))
)

GRAPH_REPAIR = f"""
    WITH new_is_in AS (
             FROM graph_is_in SEMI JOIN graph_publications USING (doi) SEMI JOIN graph_categories USING (code)),
         new_submitted AS (FROM graph_submitted SEMI JOIN graph_publications USING (doi)),
         new_is_author AS (FROM graph_is_author SEMI JOIN graph_publications USING (doi) UNION FROM new_submitted),
         new_persons AS (SELECT name, last_name FROM new_is_author)
    SELECT action, kind, doi, code, name, last_name FROM ({_REPAIRS})"""

GRAPH_ERASE = f"""
    WITH gone_codes AS (FROM graph_categories WHERE code = '{CODE}'),
         listed AS (FROM graph_is_in ANTI JOIN gone_codes USING (code)),
         gone_dois AS (
             FROM graph_publications
             WHERE update_date < '{ERASE_BEFORE}'
                OR doi IN (SELECT doi FROM graph_is_in EXCEPT SELECT doi FROM listed)),
         written AS (FROM graph_is_author ANTI JOIN gone_dois USING (doi)),
         gone_persons AS (
             FROM graph_persons WHERE name = '{AUTHOR.name}' AND last_name = '{AUTHOR.last_name}'
             UNION FROM graph_persons SEMI JOIN graph_is_author USING (name, last_name)
                   ANTI JOIN written USING (name, last_name)),
         new_categories AS (FROM graph_categories EXCEPT FROM gone_codes),
         new_publications AS (FROM graph_publications EXCEPT FROM gone_dois),
         new_persons AS (FROM graph_persons EXCEPT FROM gone_persons),
         new_is_in AS (FROM listed ANTI JOIN gone_dois USING (doi)),
         new_is_author AS (FROM written ANTI JOIN gone_persons USING (name, last_name)),
         new_submitted AS (
             FROM graph_submitted ANTI JOIN gone_dois USING (doi) ANTI JOIN gone_persons USING (name, last_name))
    SELECT DISTINCT * FROM ({ELEMENTS})"""


def _merged_person_edges_cte(table: str) -> str:
    return f"""
    new_{table} AS (
        SELECT DISTINCT coalesce(to_name, name) AS name, coalesce(to_last_name, last_name) AS last_name,
               coalesce(to_doi, doi) AS doi
        FROM graph_{table} LEFT JOIN doi_moves USING (doi) LEFT JOIN person_moves USING (name, last_name))"""


GRAPH_FUSE_DUPLICATES = f"""
    WITH RECURSIVE variants AS ({analytics_sql.DOI_VARIANTS}),
         alike AS (SELECT a.doi, b.doi AS other FROM variants a JOIN variants b USING (plain_doi)),
         chained AS (FROM alike UNION SELECT c.doi, a.other FROM chained c JOIN alike a ON a.doi = c.other),
         doi_moves AS (
             SELECT c.doi, first(other ORDER BY update_date DESC NULLS LAST, other) AS to_doi
             FROM chained c JOIN graph_publications p ON p.doi = c.other GROUP BY c.doi),
         person_moves AS (
             SELECT name, last_name, first(name) OVER by_output AS to_name,
                    first(last_name) OVER by_output AS to_last_name
             FROM (SELECT name, last_name, count(DISTINCT doi) AS n
                   FROM graph_persons LEFT JOIN graph_is_author USING (name, last_name) GROUP BY ALL)
             WINDOW by_output AS (PARTITION BY lower(strip_accents(name)), lower(strip_accents(last_name))
                                  ORDER BY n DESC, last_name, name)),
         new_categories AS (FROM graph_categories),
         new_publications AS (FROM graph_publications ANTI JOIN (FROM doi_moves WHERE doi <> to_doi) USING (doi)),
         new_persons AS (SELECT DISTINCT to_name AS name, to_last_name AS last_name FROM person_moves),
         new_is_in AS (
             SELECT DISTINCT coalesce(to_doi, doi) AS doi, code FROM graph_is_in LEFT JOIN doi_moves USING (doi)),
         {_merged_person_edges_cte("is_author")}, {_merged_person_edges_cte("submitted")}
    {ELEMENTS}"""

_EDGE_FINDINGS = " UNION ALL BY NAME ".join(
    f"SELECT '{kind}' AS kind, '{finding}' AS finding, []::VARCHAR[] AS fields, * "
    f"FROM (FROM {left}_{kind} EXCEPT FROM {right}_{kind}) SEMI JOIN latest USING (doi)"
    for kind in ("is_in", "is_author", "submitted")
    for finding, left, right in (
        ("missing", "listed", "graph"),
        ("stale", "graph", "listed"),
    )
)
_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN g.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in _PROPERTIES
)

DUMP_RECONCILE = f"""
    WITH latest AS (
             SELECT *, list_intersect(categories, (SELECT list(code) FROM graph_categories)) AS codes
             FROM ({DUMP_RECORDS}) WHERE list_has_any(categories, (SELECT list(code) FROM graph_categories))
             QUALIFY line_offset = max(line_offset) OVER (PARTITION BY doi)),
         listed_is_in AS (SELECT doi, unnest(codes) AS code FROM latest),
         listed_is_author AS (SELECT unnest(authors, recursive := true), doi FROM latest),
         listed_submitted AS (SELECT unnest(submitter), doi FROM latest WHERE submitter IS NOT NULL)
    SELECT kind, doi, code, name, last_name, finding, fields FROM (
        SELECT 'publication' AS kind, l.doi, if(g.doi IS NULL, 'missing', 'outdated') AS finding,
               list_filter([{_CHANGED_FIELDS}], lambda field: field IS NOT NULL AND g.doi IS NOT NULL) AS fields
        FROM latest l LEFT JOIN graph_publications g ON g.doi = l.doi WHERE g.doi IS NULL OR len(fields) > 0
        UNION ALL BY NAME {_EDGE_FINDINGS})"""


def _change_log_sql(run_no: int, old: str, new: str) -> str:
    def select_changes(kind: str, table: str) -> str:
        key = {"category": "code", "publication": "doi"}.get(kind)
        action = (
            f"if({key} IN (SELECT {key} FROM {old}_{table}), 'updated', 'inserted')"
            if key
            else "'inserted'"
        )
        changed_rows = f"FROM {new}_{table} EXCEPT SELECT {_PUBLICATION if key == 'doi' else '*'} FROM {old}_{table}"
        return f"SELECT {run_no} AS run_no, '{kind}' AS kind, *, {action} AS action FROM ({changed_rows})"

    return " UNION ALL BY NAME ".join(
        select_changes(kind, table) for kind, table in KINDS.items()
    )


_FIRST_CHUNK, _FIRST_PAGE = (
    f"(SELECT min(chunk_no) FROM {table})"
    for table in ("raw_records", "taxonomy_pages")
)
_RECORDS_WHERE = f"FROM ({STAGED_RECORDS}) WHERE"
_ENTRIES_WHERE = f"FROM ({TAXONOMY_EXTRACT}) WHERE"
# Each run processes its taxonomy pages before its records, regardless of their chunk numbers.
_FIRST_PAGE_ENTRIES = f"SELECT * REPLACE ({_FIRST_CHUNK} AS chunk_no) {_ENTRIES_WHERE} chunk_no = {_FIRST_PAGE}"

INGEST_CYCLE = f"""
    WITH {load(f"{_RECORDS_WHERE} chunk_no = {_FIRST_CHUNK}", _FIRST_PAGE_ENTRIES, "graph", "one")},
         {load(f"{_RECORDS_WHERE} chunk_no > {_FIRST_CHUNK}", f"{_ENTRIES_WHERE} false", "one", "two")},
         {load(f"{_RECORDS_WHERE} false", f"{_ENTRIES_WHERE} chunk_no > {_FIRST_PAGE}", "two", "three")}
    SELECT run_no, kind, doi, code, name, last_name, {", ".join(_PROPERTIES)}, action
    FROM ({_change_log_sql(1, "graph", "one")} UNION ALL BY NAME {_change_log_sql(2, "one", "two")}
          UNION ALL BY NAME {_change_log_sql(3, "two", "three")})"""

GRAPH_LOAD_REDELIVERY = f"""
    WITH {_HANDOFF_LOAD}, {load(_HANDOFF, _TAXONOMY_FILE, old="new", new="again")}
    SELECT 'person' AS kind, *, NULL::VARCHAR AS doi FROM (FROM again_persons EXCEPT FROM new_persons)
    UNION ALL SELECT 'is_author', * FROM (FROM again_is_author EXCEPT FROM new_is_author)
    UNION ALL SELECT 'submitted', * FROM (FROM again_submitted EXCEPT FROM new_submitted)"""

INGEST_AND_REPORT = f"""
    WITH {_INGESTION}
    SELECT * FROM (
        WITH {", ".join(f"graph_{table} AS (FROM new_{table})" for table in KINDS.values())}
        SELECT 'top_authors' AS report, place::BIGINT AS place, name AS label1, last_name AS label2,
               n_publications::DOUBLE AS measure
        FROM ({analytics_sql.TOP_AUTHORS})
        UNION ALL SELECT 'avg_authors_in_category', 1, '{CODE}', NULL, avg_authors
        FROM ({analytics_sql.AVG_AUTHORS_IN_CATEGORY})
        UNION ALL SELECT 'author_top_categories', place, code, category_name, n_publications
        FROM ({analytics_sql.AUTHOR_TOP_CATEGORIES})
        UNION ALL SELECT 'coauthors', place, coauthor, NULL, n_publications
        FROM ({analytics_sql.COAUTHORS})
        UNION ALL SELECT 'author_publications', place, title, NULL, n_categories
        FROM ({analytics_sql.AUTHOR_PUBLICATIONS})
        UNION ALL SELECT 'category_pairs', place, category1, category2, n_publications
        FROM ({analytics_sql.CATEGORY_PAIRS}))"""

LOAD_OUTCOMES = f"""
    WITH {_HANDOFF_LOAD}
    SELECT seq, doi, (SELECT count(*) FROM new_listings l WHERE l.turn = r.turn)::INTEGER AS n_known_codes,
           CASE WHEN turn IN (SELECT turn FROM new_admitted) THEN 'admitted'
                WHEN turn IN (SELECT turn FROM new_attached) THEN 'attached'
                WHEN doi IN (SELECT doi FROM new_admitted) THEN 'too_early'
                ELSE 'rejected' END AS outcome
    FROM new_records r"""

UPSERT_CATEGORIES = f"""
    WITH {_HANDOFF_LOAD}
    SELECT code, n.name,
           CASE WHEN g.name IS NULL THEN 'inserted' WHEN g.name <> n.name THEN 'updated' ELSE 'unchanged' END AS action
    FROM new_categories n LEFT JOIN graph_categories g USING (code)"""

UPSERT_PUBLICATIONS = f"""
    WITH {_HANDOFF_LOAD}
    SELECT n.*,
           CASE WHEN g.doi IS NULL THEN 'inserted'
                WHEN {" OR ".join(f"g.{name} IS DISTINCT FROM n.{name}" for name in _PROPERTIES)} THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM new_publications n LEFT JOIN graph_publications g ON g.doi = n.doi"""

UPSERT_PERSONS = _select_with_is_new("persons", "name, last_name")

MERGE_CATEGORY_EDGES = _select_with_is_new("is_in", "doi, code")

MERGE_AUTHOR_EDGES = _select_with_is_new("is_author", "name, last_name, doi")

MERGE_SUBMITTER_EDGES = _select_with_is_new("submitted", "name, last_name, doi")

PUBLICATION_HISTORY = f"""
    WITH {_HANDOFF_LOAD},
         versions AS (
             SELECT seq, {_PUBLICATION} FROM new_admitted UNION ALL SELECT NULL, {_PUBLICATION} FROM graph_publications)
    SELECT doi, count(seq) OVER w AS version_no, seq, lead(seq) OVER w AS next_seq, {", ".join(_PROPERTIES)},
           coalesce(update_date < lag(update_date) OVER w, false) AS went_back,
           {" + ".join(f"({p} IS NULL AND lag({p}) OVER w IS NOT NULL)::INTEGER" for p in _PROPERTIES)} AS n_erased
    FROM versions WINDOW w AS (PARTITION BY doi ORDER BY seq NULLS FIRST) QUALIFY seq IS NOT NULL"""

_PERSON_LIST = "list(struct_pack(name, last_name) ORDER BY last_name, name)"

PUBLICATION_DOCUMENTS = f"""
    SELECT {_PUBLICATION}, coalesce(c.items, []) AS categories, coalesce(a.items, []) AS authors,
           coalesce(s.items, []) AS submitters
    FROM graph_publications
    LEFT JOIN (SELECT doi, list(struct_pack(code, name) ORDER BY code) AS items
               FROM graph_is_in LEFT JOIN graph_categories USING (code) GROUP BY doi) c USING (doi)
    LEFT JOIN (SELECT doi, {_PERSON_LIST} AS items FROM graph_is_author GROUP BY doi) a USING (doi)
    LEFT JOIN (SELECT doi, {_PERSON_LIST} AS items FROM graph_submitted GROUP BY doi) s USING (doi)"""

CATEGORY_SUBGRAPH_EXPORT = f"""
    WITH new_publications AS (FROM graph_publications WHERE doi IN (SELECT doi FROM graph_is_in WHERE code = '{CODE}')),
         new_is_in AS (FROM graph_is_in SEMI JOIN new_publications USING (doi) SEMI JOIN graph_categories USING (code)),
         new_is_author AS (
             FROM graph_is_author SEMI JOIN new_publications USING (doi)
             SEMI JOIN graph_persons USING (name, last_name)),
         new_submitted AS (
             FROM graph_submitted SEMI JOIN new_publications USING (doi)
             SEMI JOIN graph_persons USING (name, last_name)),
         new_categories AS (FROM graph_categories SEMI JOIN new_is_in USING (code)),
         new_persons AS (SELECT name, last_name FROM new_is_author UNION SELECT name, last_name FROM new_submitted)
    {ELEMENTS}"""
