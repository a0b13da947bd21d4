"""DuckDB reference SQL for the exact reports, statistics and audits."""

from byline.queries import AUTHOR, CODE
from byline.queries.preparation_sql import STAGED_RECORDS, cleaned

IS_TARGET_AUTHOR = f"(name = '{AUTHOR.name}' AND last_name = '{AUTHOR.last_name}')"
_BY_TARGET_AUTHOR = f"doi IN (SELECT doi FROM graph_is_author WHERE {IS_TARGET_AUTHOR})"
_TEAM_SIZES = "(SELECT doi, count(*) AS team_size FROM graph_is_author GROUP BY doi)"
HAS_STORED_CODE = "coalesce(list_has_any(categories, (SELECT list(code) FROM graph_categories)), false)"


def placed(
    query: str, order_by: str, limit: int | None = None, group: str | None = None
) -> str:
    """Add a leading ``place`` row number to ``query``, typed as int if ``limit`` is set and bigint otherwise."""
    rank_expr = f"row_number() OVER ({f'PARTITION BY {group}' if group else ''} ORDER BY {order_by})"
    if limit is None:
        return f"SELECT {rank_expr} AS place, * FROM ({query})"
    return f"SELECT ({rank_expr})::INTEGER AS place, * FROM ({query}) QUALIFY place <= {limit}"


TOP_AUTHORS = placed(
    "SELECT name, last_name, count(*) AS n_publications FROM graph_is_author GROUP BY ALL",
    "n_publications DESC, last_name, name",
    limit=5,
)

AVG_AUTHORS_IN_CATEGORY = f"""
    SELECT avg(team_size) AS avg_authors FROM graph_is_in JOIN {_TEAM_SIZES} USING (doi) WHERE code = '{CODE}'"""

AUTHOR_TOP_CATEGORIES = placed(
    f"""SELECT code, name AS category_name, count(*) AS n_publications
        FROM graph_is_in JOIN graph_categories USING (code) WHERE {_BY_TARGET_AUTHOR} GROUP BY ALL""",
    "n_publications DESC, code",
    limit=5,
)

COAUTHORS = placed(
    f"""SELECT last_name AS coauthor, count(*) AS n_publications
        FROM graph_is_author WHERE {_BY_TARGET_AUTHOR} AND NOT {IS_TARGET_AUTHOR} GROUP BY ALL""",
    "n_publications DESC, coauthor",
)

AUTHOR_PUBLICATIONS = placed(
    f"""SELECT title, count(*) AS n_categories
        FROM graph_publications JOIN graph_is_in USING (doi) WHERE {_BY_TARGET_AUTHOR} GROUP BY ALL""",
    "n_categories DESC, title NULLS FIRST",
)

ORDERED_CATEGORY_PAIRS = """
    WITH named AS (SELECT * FROM graph_is_in JOIN graph_categories USING (code))
    SELECT a.code AS code1, b.code AS code2, a.name AS category1, b.name AS category2, count(*) AS n_publications
    FROM named a JOIN named b USING (doi) WHERE a.name <> b.name GROUP BY ALL"""

CATEGORY_PAIRS = placed(
    ORDERED_CATEGORY_PAIRS, "n_publications DESC, code1, code2", limit=5
)

_RANKED_AUTHORS_BY_CODE = placed(
    "SELECT code, name, last_name, count(*) AS n FROM graph_is_author JOIN graph_is_in USING (doi) GROUP BY ALL",
    "n DESC, last_name, name",
    limit=5,
    group="code",
)
TOP_AUTHORS_BY_CATEGORY = f"SELECT code, place, name, last_name, n AS n_publications FROM ({_RANKED_AUTHORS_BY_CODE})"

_RANKED_CODES_BY_AUTHOR = placed(
    """SELECT a.name, last_name, code, c.name AS category_name, count(*) AS n_publications
       FROM graph_is_author a JOIN graph_is_in USING (doi) JOIN graph_categories c USING (code) GROUP BY ALL""",
    "n_publications DESC, code",
    limit=5,
    group="name, last_name",
)
ALL_AUTHORS_TOP_CATEGORIES = f"SELECT name, last_name, place, code, category_name, n_publications FROM ({_RANKED_CODES_BY_AUTHOR})"

AUTHOR_PROFILES = f"""
    WITH works AS (
             SELECT name, last_name, count(*) AS n, count(*) FILTER (team_size = 1) AS solo,
                    min(update_date) AS first_date, max(update_date) AS last_date
             FROM graph_is_author JOIN {_TEAM_SIZES} USING (doi) LEFT JOIN graph_publications USING (doi) GROUP BY ALL),
         submissions AS (SELECT name, last_name, count(*) AS submitted FROM graph_submitted GROUP BY ALL),
         breadth AS (
             SELECT name, last_name, count(DISTINCT code) AS codes
             FROM graph_is_author JOIN graph_is_in USING (doi) GROUP BY ALL)
    SELECT name, last_name, coalesce(n, 0) AS n_publications, coalesce(solo, 0) AS n_solo,
           coalesce(submitted, 0) AS n_submitted, coalesce(codes, 0) AS n_categories, first_date, last_date
    FROM graph_persons LEFT JOIN works USING (name, last_name) LEFT JOIN submissions USING (name, last_name)
         LEFT JOIN breadth USING (name, last_name)"""

AUTHOR_COHORTS = """
    WITH dated AS (
             SELECT (name, last_name) AS person, year(update_date)::INTEGER AS active_year,
                    min(active_year) OVER (PARTITION BY name, last_name) AS cohort_year
             FROM graph_is_author JOIN graph_publications USING (doi) WHERE update_date IS NOT NULL),
         cohorts AS (SELECT cohort_year, count(DISTINCT person) AS size FROM dated GROUP BY ALL)
    SELECT cohort_year, active_year, count(DISTINCT person) AS n_authors, count(*) AS n_authorships,
           count(DISTINCT person) / max(size) AS retention
    FROM dated JOIN cohorts USING (cohort_year) GROUP BY ALL"""

AUTHOR_ARCHIVE_MOVES = """
    WITH mains AS (
        SELECT name, last_name, year(update_date) AS year, split_part(code, '.', 1) AS to_archive
        FROM graph_is_author JOIN graph_is_in USING (doi) JOIN graph_publications USING (doi)
        WHERE update_date IS NOT NULL GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (
            PARTITION BY name, last_name, year ORDER BY count(DISTINCT doi) DESC, to_archive) = 1)
    SELECT from_archive, to_archive, count(*) AS n_moves, count(DISTINCT (name, last_name)) AS n_authors
    FROM (SELECT *, lag(to_archive) OVER (PARTITION BY name, last_name ORDER BY year) AS from_archive FROM mains)
    WHERE from_archive <> to_archive GROUP BY ALL"""

AUTHOR_REPEATED_TITLES = """
    SELECT name, last_name, title, count(*) AS n_publications, min(doi) AS first_doi, max(doi) AS last_doi
    FROM graph_is_author JOIN graph_publications USING (doi)
    WHERE title IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

AVG_AUTHORS_BY_CATEGORY = f"""
    SELECT code, name AS category_name, count(team_size) AS n_publications, avg(team_size) AS avg_authors,
           median(team_size) AS median_authors, max(team_size) AS max_authors
    FROM graph_categories LEFT JOIN graph_is_in USING (code) LEFT JOIN {_TEAM_SIZES} USING (doi) GROUP BY ALL"""

CATEGORY_LENGTH_STATS = """
    SELECT code, count(*) AS n_publications, count(n_pages) AS n_with_pages, count(n_figures) AS n_with_figures,
           avg(n_pages) AS avg_pages, median(n_pages) AS median_pages, avg(n_figures) AS avg_figures,
           sum(n_figures) FILTER (n_pages IS NOT NULL)
               / nullif(sum(n_pages) FILTER (n_figures IS NOT NULL), 0) AS figures_per_page
    FROM graph_is_in JOIN graph_publications USING (doi) GROUP BY ALL"""

CATEGORY_MONTHLY_OUTPUT = """
    WITH counts AS (
             SELECT code, date_trunc('month', update_date)::DATE AS month_start, count(*) AS n
             FROM graph_is_in JOIN graph_publications USING (doi) WHERE update_date IS NOT NULL GROUP BY ALL),
         calendar AS (
             SELECT code, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                        AS month_start
             FROM counts GROUP BY code)
    SELECT code, month_start, coalesce(n, 0) AS n_publications,
           (sum(coalesce(n, 0)) OVER (PARTITION BY code ORDER BY month_start ROWS 11 PRECEDING))::BIGINT AS n_last_12,
           (sum(n) OVER (PARTITION BY code ORDER BY month_start))::BIGINT AS n_to_date
    FROM calendar LEFT JOIN counts USING (code, month_start)"""

ARCHIVE_ROLLUP = """
    SELECT ['code', 'archive', NULL, 'all'][grouping(archive, code) + 1] AS tier, archive, code,
           count(DISTINCT doi) AS n_publications,
           count(DISTINCT (name, last_name)) FILTER (name IS NOT NULL) AS n_authors
    FROM (SELECT *, split_part(code, '.', 1) AS archive FROM graph_is_in LEFT JOIN graph_is_author USING (doi))
    GROUP BY ROLLUP (archive, code)"""

CATEGORY_OVERLAP = """
    WITH named AS (
        SELECT *, count(*) OVER (PARTITION BY code) AS n FROM graph_is_in JOIN graph_categories USING (code))
    SELECT a.code AS code1, b.code AS code2, a.n AS n1, b.n AS n2, count(*) AS n_both,
           count(*) / (a.n + b.n - count(*)) AS jaccard,
           count(*) * (SELECT count(DISTINCT doi) FROM named) / (a.n * b.n) AS lift, a.name = b.name AS same_name
    FROM named a JOIN named b USING (doi) WHERE a.code < b.code GROUP BY a.code, b.code, a.n, b.n, a.name, b.name"""

CATEGORY_SHARED_AUTHORS = """
    WITH used AS (
        SELECT name, last_name, code, list(doi) AS dois FROM graph_is_author JOIN graph_is_in USING (doi) GROUP BY ALL)
    SELECT a.code AS code1, b.code AS code2, count(*) AS n_authors,
           count(*) FILTER (NOT list_has_any(a.dois, b.dois)) AS n_separate
    FROM used a JOIN used b USING (name, last_name) WHERE a.code < b.code GROUP BY ALL"""

FREQUENT_CATEGORY_SETS = """
    WITH RECURSIVE subsets AS (
             SELECT doi, [code] AS codes FROM graph_is_in
             UNION ALL
             SELECT doi, list_append(codes, code) FROM subsets JOIN graph_is_in USING (doi) WHERE code > codes[-1]),
         total AS (SELECT count(DISTINCT doi) AS n FROM graph_is_in)
    SELECT codes, len(codes)::INTEGER AS n_codes, count(*) AS n_publications, count(*) / n AS support
    FROM subsets, total WHERE len(codes) > 1 GROUP BY codes, n HAVING count(*) >= 2 AND count(*) * 1000 >= n"""

CHUNK_QUALITY_REPORT = f"""
    SELECT chunk_no, count(*) AS n_records, count(*) FILTER (NOT kept) AS n_no_doi,
           count(DISTINCT doi) FILTER (kept) AS n_dois,
           count(*) FILTER (kept AND update_date IS NULL) AS n_no_date,
           count(*) FILTER (kept AND n_pages IS NULL) AS n_no_pages,
           count(*) FILTER (kept AND n_figures IS NULL) AS n_no_figures,
           count(*) FILTER (kept AND submitter IS NULL) AS n_no_submitter,
           count(*) FILTER (kept AND len(authors) = 0) AS n_no_authors,
           count(*) FILTER (kept AND NOT admitted) AS n_no_known_code
    FROM (SELECT *, coalesce(doi <> '', false) AS kept, {HAS_STORED_CODE} AS admitted FROM ({cleaned("raw_records")}))
    GROUP BY ALL"""

COMMENT_COUNT_WORDINGS = rf"""
    SELECT unit, regexp_replace(phrase, '[0-9]+', 'N', 'g') AS wording, count(*) AS n_records,
           count(if(unit = 'pages', n_pages, n_figures)) AS n_extracted
    FROM (SELECT *, regexp_extract(regexp_replace(comments, '[\x09-\x0D ]+', ' ', 'g'),
                                   '(?i)[0-9]+([,.+][0-9]+)* ?([a-z]+ )??(' || spellings || ')') AS phrase
          FROM ({STAGED_RECORDS}),
               (VALUES ('pages', 'pages?|pgs?|pp'), ('figures', 'figures?|figs?')) units(unit, spellings))
    WHERE phrase <> '' GROUP BY ALL"""

UNKNOWN_CATEGORY_CODES = f"""
    SELECT code, count(*) AS n_records, count(*) FILTER (NOT admitted) AS n_blocked, min(chunk_no) AS first_chunk_no
    FROM (SELECT chunk_no, {HAS_STORED_CODE} AS admitted, unnest(list_distinct(categories)) AS code
          FROM ({STAGED_RECORDS}))
    WHERE code <> '' AND code NOT IN (SELECT code FROM graph_categories) GROUP BY ALL"""

REPEATED_DOI_CONFLICTS = f"""
    SELECT doi, count(*) AS n_records, count(DISTINCT chunk_no) AS n_chunks, count(DISTINCT id) AS n_ids,
           count(DISTINCT title) AS n_titles, last(seq ORDER BY chunk_no, seq) AS last_seq
    FROM ({STAGED_RECORDS}) GROUP BY ALL HAVING count(*) > 1"""

GRAPH_INTEGRITY_CHECK = " UNION ALL ".join(
    f"""SELECT '{check}' AS check_name, (SELECT count(*) FROM graph_{source}) AS n_checked, count(*) AS n_failed
        FROM graph_{source} ANTI JOIN graph_{target} USING ({join_key})"""
    for check, source, target, join_key in [
        ("is_in_publication", "is_in", "publications", "doi"),
        ("is_author_publication", "is_author", "publications", "doi"),
        ("submitted_publication", "submitted", "publications", "doi"),
        ("is_in_category", "is_in", "categories", "code"),
        ("is_author_person", "is_author", "persons", "name, last_name"),
        ("submitted_person", "submitted", "persons", "name, last_name"),
        ("submitted_authorship", "submitted", "is_author", "name, last_name, doi"),
        ("publication_category", "publications", "is_in", "doi"),
        ("person_authorship", "persons", "is_author", "name, last_name"),
    ]
)

DOI_VARIANTS = """
    SELECT *, count(*) OVER (PARTITION BY plain_doi) AS n_publications
    FROM (SELECT DISTINCT translate(piece, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_doi, doi
          FROM (SELECT doi, unnest(string_split(doi, ' ')) AS piece FROM graph_publications) WHERE piece <> '')
    QUALIFY n_publications > 1"""

PERSON_NAME_VARIANTS = """
    SELECT name, last_name, surname_key, initial, count(*) OVER (PARTITION BY surname_key, initial) AS n_variants,
           first(name) OVER by_output AS main_name, first(last_name) OVER by_output AS main_last_name
    FROM (SELECT name, last_name, lower(strip_accents(last_name)) AS surname_key,
                 left(lower(strip_accents(name)), 1) AS initial, count(doi) AS n
          FROM graph_persons LEFT JOIN graph_is_author USING (name, last_name) GROUP BY ALL)
    WINDOW by_output AS (PARTITION BY surname_key, initial ORDER BY n DESC, last_name, name)
    QUALIFY n_variants > 1"""
