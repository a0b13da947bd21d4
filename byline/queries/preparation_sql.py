"""DuckDB reference SQL for the preparation queries."""

# Unicode whitespace, for use inside a regex character class.
_WHITE_SPACE = r"\x09-\x0D\x{85}\p{Z}"


def _strip_quotes_and_backslashes(text: str) -> str:
    return f"replace(replace({text}, chr(92), ''), chr(39), '')"


def parse_strict_date(text: str) -> str:
    """Build SQL that parses ``text`` as a date, yielding null unless it is a valid date in exact yyyy-MM-dd format."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


def _extract_count(unit: str) -> str:
    return rf"try_cast(regexp_extract(comments, '([0-9]+)[\x09-\x0D ]*{unit}', 1) AS INTEGER)"


def cleaned(source: str) -> str:
    """Build SQL that selects all rows of ``source`` with cleaned fields and the submitter's match ``candidates``."""
    title = r"trim(regexp_replace(title, '[\x09-\x0D ]+', ' ', 'g'), ' ')"
    return rf"""
    SELECT * EXCLUDE (title, update_date, categories, submitter, persons),
           {_strip_quotes_and_backslashes(title)} AS title,
           {_strip_quotes_and_backslashes("report_no")} AS report_number,
           {parse_strict_date("update_date")} AS update_date,
           string_split(categories, ' ') AS categories,
           {_extract_count("pages")} AS n_pages,
           {_extract_count("figures")} AS n_figures,
           persons AS authors,
           candidates[1] AS submitter
    FROM (
        SELECT *, list_filter(persons, lambda p: p.last_name <> '' AND list_contains(pieces, p.last_name)) AS candidates
        FROM (
            SELECT COLUMNS(lambda c: c <> 'authors'),
                   regexp_split_to_array(submitter, '[{_WHITE_SPACE}\x1C-\x1F]+') AS pieces,
                   list_transform(
                       list_filter(coalesce(authors_parsed, []), lambda a: a[1] IS NOT NULL AND a[2] IS NOT NULL),
                       lambda a: struct_pack(name := {_strip_quotes_and_backslashes("a[2]")}, last_name := {_strip_quotes_and_backslashes("a[1]")})
                   ) AS persons
            FROM {source}
        )
    )"""


def _strip_html(markup: str) -> str:
    """Build SQL that strips HTML tags from ``markup`` and decodes common entities."""
    text = f"regexp_replace({markup}, '<[^>]*>', '', 'g')"
    for entity, code_point in (
        ("&lt;", 60),
        ("&gt;", 62),
        ("&quot;", 34),
        ("&#39;", 39),
        ("&amp;", 38),
    ):
        text = f"replace({text}, '{entity}', chr({code_point}))"
    return text


_CLEANED_COLUMNS = "doi, title, report_number, update_date, categories, n_pages, n_figures, authors, submitter"

_DUMP_OBJECTS = """
    SELECT line_offset,
           CASE WHEN json_valid(line_text) AND ltrim(line_text, ' ' || chr(9)) LIKE '{%' THEN line_text END AS body
    FROM dump_lines"""

DUMP_SCAN = f"""
    SELECT line_offset, body IS NOT NULL AS is_record,
           body ->> 'id' AS id, body ->> 'doi' AS doi, body ->> 'title' AS title, body ->> 'report-no' AS report_no,
           body ->> 'update_date' AS update_date, body ->> 'categories' AS categories,
           body ->> 'comments' AS comments, body ->> 'submitter' AS submitter,
           CAST(body -> 'authors_parsed' AS VARCHAR[][]) AS authors_parsed
    FROM ({_DUMP_OBJECTS})"""

DUMP_SCHEMA_PROFILE = f"""
    WITH objects AS (SELECT * FROM ({_DUMP_OBJECTS}) WHERE body IS NOT NULL),
         keyed AS (SELECT *, unnest(json_keys(body)) AS field FROM objects),
         typed AS (SELECT *, json_type(body, '$."' || field || '"') AS found FROM keyed)
    SELECT field,
           CASE WHEN found = 'VARCHAR' THEN 'string'
                WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(found) END AS json_type,
           count(*) AS n_records, count(*) / (SELECT count(*) FROM objects) AS share, min(line_offset) AS first_offset
    FROM typed GROUP BY 1, 2"""

_NUMBERED_RECORDS = f"""
    SELECT *, row_number() OVER (ORDER BY line_offset) - 1 AS i, count(*) OVER () AS n
    FROM ({DUMP_SCAN}) WHERE is_record"""

DUMP_SPLIT = f"SELECT i // 50000 AS chunk_no, i % 50000 AS line_no, id, doi FROM ({_NUMBERED_RECORDS}) WHERE i < 150000"

DUMP_SPLIT_EVEN = f"""
    SELECT i // ((n + 31) // 32) AS chunk_no, count(*) AS n_records,
           min(line_offset) AS first_offset, max(line_offset) AS last_offset
    FROM ({_NUMBERED_RECORDS}) GROUP BY 1"""

STAGED_RECORDS = f"SELECT * FROM ({cleaned('raw_records')}) WHERE doi <> ''"
DUMP_RECORDS = f"SELECT * FROM ({cleaned(f'({DUMP_SCAN})')}) WHERE doi <> ''"

CLEAN_RECORDS = f"SELECT seq, {_CLEANED_COLUMNS} FROM ({STAGED_RECORDS})"

CLEAN_CHUNK_FILE = f"SELECT {_CLEANED_COLUMNS} FROM ({DUMP_RECORDS})"

HANDOFF_FILE_ROUNDTRIP = f"""
    SELECT * REPLACE ({parse_strict_date("update_date")} AS update_date,
                      CASE WHEN submitter.name IS NOT NULL THEN submitter END AS submitter)
    FROM handoff_records"""

AUTHOR_POSITIONS = f"""
    SELECT seq, author_no::INTEGER AS author_no, doi, authors[author_no].name AS name,
           authors[author_no].last_name AS last_name, len(authors)::INTEGER AS n_authors
    FROM (SELECT seq, doi, authors, generate_subscripts(authors, 1) AS author_no FROM ({cleaned("raw_records")}))"""

SUBMITTER_RESOLUTION = f"""
    SELECT seq, submitter.name AS name, submitter.last_name AS last_name,
           len(list_distinct(candidates))::INTEGER AS n_candidates
    FROM ({cleaned("raw_records")})"""

TAXONOMY_EXTRACT = rf"""
    WITH pages AS (
        SELECT chunk_no, regexp_extract_all(
                   regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g'),
                   '(?is)<h4\b[^>]*>(.*?)</h4\s*>', 1) AS headings
        FROM taxonomy_pages),
    headings AS (SELECT chunk_no, unnest(headings) AS heading, generate_subscripts(headings, 1) AS i FROM pages),
    parts AS (
        SELECT chunk_no, i, regexp_extract(heading, '(?is)<span\b[^>]*>(.*?)</span\s*>', 1) AS span,
               regexp_replace(heading, '(?is)<span\b[^>]*>.*?</span\s*>', '') AS rest
        FROM headings WHERE regexp_matches(heading, '(?i)<span\b'))
    SELECT chunk_no, row_number() OVER (PARTITION BY chunk_no ORDER BY i) - 1 AS entry_no,
           regexp_replace({_strip_html("rest")}, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g') AS code,
           regexp_extract({_strip_html("span")}, '(?s)^.(.*).$', 1) AS name
    FROM parts"""

TAXONOMY_FILE_ROUNDTRIP = """
    SELECT row_number() OVER (ORDER BY entry_no) - 1 AS element_no, code, name FROM taxonomy_entries"""

TAXONOMY_CHANGES = f"""
    WITH listed AS (SELECT chunk_no, code, arg_max(name, entry_no) AS name FROM ({TAXONOMY_EXTRACT}) GROUP BY ALL),
         grid AS (SELECT * FROM (SELECT DISTINCT chunk_no FROM listed), (SELECT DISTINCT code FROM listed)),
         steps AS (
             SELECT chunk_no, code, lag(name) OVER (PARTITION BY code ORDER BY chunk_no) AS old_name, name AS new_name
             FROM grid LEFT JOIN listed USING (chunk_no, code))
    SELECT chunk_no, code,
           CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'dropped' ELSE 'renamed' END AS action,
           old_name, new_name
    FROM steps WHERE old_name IS DISTINCT FROM new_name AND chunk_no > (SELECT min(chunk_no) FROM listed)"""

REJECTED_RECORDS_BACKFILL = f"""
    WITH entries AS ({TAXONOMY_EXTRACT}),
         listings AS (SELECT seq, chunk_no, doi, unnest(categories) AS code FROM ({STAGED_RECORDS})),
         admitted AS (
             SELECT seq FROM listings l
             WHERE code IN (SELECT code FROM graph_categories)
                OR EXISTS (SELECT 1 FROM entries e WHERE e.code = l.code AND e.chunk_no <= l.chunk_no))
    SELECT seq, l.chunk_no, doi, e.chunk_no AS ready_chunk_no, code
    FROM listings l JOIN entries e USING (code)
    WHERE seq NOT IN (SELECT seq FROM admitted)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY e.chunk_no, code) = 1"""
