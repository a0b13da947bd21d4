"""DuckDB reference SQL that computes exact results for the co-author network queries.

These statements enumerate all co-author pairs, so they are easy to verify but only suitable for small tables.
"""

from byline.queries.analytics_sql import IS_TARGET_AUTHOR

_PAIRS = """
    persons AS (
        SELECT name, last_name, count(*) AS n_papers, row_number() OVER (ORDER BY last_name, name) AS p
        FROM graph_is_author GROUP BY name, last_name),
    links AS (
        SELECT p, doi, n_papers, count(*) OVER (PARTITION BY doi) AS team_size
        FROM graph_is_author JOIN persons USING (name, last_name)),
    pairs AS (
        SELECT a.p, b.p AS q, count(*) AS weight, sum(1 / (a.team_size - 1)) AS strength
        FROM links a JOIN links b USING (doi) WHERE a.p <> b.p GROUP BY ALL),
    degrees AS (SELECT p, count(q) AS degree, sum(weight) AS total FROM persons LEFT JOIN pairs USING (p) GROUP BY p)"""

_NAMED_PAIRS = "pairs JOIN persons a USING (p) JOIN persons b ON b.p = q"
_BOTH_NAMES = "a.name AS name1, a.last_name AS last_name1, b.name AS name2, b.last_name AS last_name2"
_TARGET_AUTHOR_CTE = f"subject AS (SELECT p FROM persons WHERE {IS_TARGET_AUTHOR})"

COAUTHOR_NETWORK = f"""
    WITH {_PAIRS} SELECT {_BOTH_NAMES}, weight AS n_publications, strength FROM {_NAMED_PAIRS} WHERE a.p < q"""

ALL_AUTHORS_TOP_COAUTHORS = f"""
    WITH {_PAIRS}
    SELECT a.name, a.last_name, (row_number() OVER (PARTITION BY a.p ORDER BY weight DESC, q))::INTEGER AS place,
           b.name AS coauthor_name, b.last_name AS coauthor_last_name, weight AS n_publications,
           count(*) OVER (PARTITION BY a.p) AS n_coauthors
    FROM {_NAMED_PAIRS} QUALIFY place <= 5"""

COLLABORATOR_SUGGESTIONS = f"""
    WITH {_PAIRS}, {_TARGET_AUTHOR_CTE}, circle AS (SELECT q FROM pairs JOIN subject USING (p))
    SELECT (row_number() OVER (ORDER BY count(*) DESC, p))::INTEGER AS place, name, last_name, count(*) AS n_mutual
    FROM pairs JOIN circle USING (q) JOIN persons USING (p)
    WHERE p NOT IN (FROM circle UNION FROM subject) GROUP BY p, name, last_name QUALIFY place <= 20"""

APPROX_INSEPARABLE_AUTHORS = f"""
    WITH {_PAIRS}
    SELECT {_BOTH_NAMES}, weight / (a.n_papers + b.n_papers - weight) AS jaccard
    FROM {_NAMED_PAIRS} WHERE a.p < q AND least(a.n_papers, b.n_papers) >= 3 AND jaccard >= 0.8"""

COAUTHOR_TRIANGLES = f"""
    WITH {_PAIRS},
         rising AS (SELECT p, q FROM pairs WHERE p < q),
         corners AS (
             SELECT unnest([a.p, a.q, b.q]) AS p
             FROM rising a JOIN rising b ON b.p = a.q JOIN rising c ON c.p = a.p AND c.q = b.q),
         counts AS (SELECT p, count(*) AS n FROM corners GROUP BY p)
    SELECT name, last_name, degree AS n_coauthors, coalesce(n, 0) AS n_triangles,
           coalesce(2 * n / (degree * (degree - 1)), 0) AS clustering
    FROM persons JOIN degrees USING (p) LEFT JOIN counts USING (p)"""

COAUTHOR_COMPONENTS = f"""
    WITH RECURSIVE {_PAIRS},
         roots(p, root) USING KEY (p) AS (
             SELECT p, p FROM persons
             UNION ALL
             SELECT q, min(changed.root)
             FROM roots changed JOIN pairs USING (p) JOIN recurring.roots known ON known.p = q
             WHERE changed.root < known.root GROUP BY q),
         sizes AS (
             SELECT root, count(DISTINCT p) AS n_members, count(DISTINCT doi) AS n_publications
             FROM roots JOIN links USING (p) GROUP BY root)
    SELECT a.name, a.last_name, b.name AS root_name, b.last_name AS root_last_name, n_members, n_publications
    FROM roots JOIN sizes USING (root) JOIN persons a USING (p) JOIN persons b ON b.p = root"""

COLLABORATION_DISTANCE = f"""
    WITH RECURSIVE {_PAIRS}, {_TARGET_AUTHOR_CTE},
         reached(p, distance) USING KEY (p) AS (
             SELECT p, 0 FROM subject
             UNION ALL
             SELECT DISTINCT q, distance + 1 FROM reached JOIN pairs USING (p)
             WHERE q NOT IN (SELECT p FROM recurring.reached))
    SELECT name, last_name, distance FROM persons LEFT JOIN reached USING (p)"""

_PAGERANK_STEPS = ", ".join(
    f"""scores{step + 1} AS MATERIALIZED (
        SELECT p, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n) AS score
        FROM persons
        LEFT JOIN (SELECT q AS p, sum(score * weight / total) AS received
                   FROM scores{step} JOIN pairs USING (p) JOIN degrees USING (p) GROUP BY q) USING (p),
        (SELECT count(*) AS n, sum(if(degree = 0, score, 0)) AS stranded FROM scores{step} JOIN degrees USING (p)))"""
    for step in range(20)
)

AUTHOR_PAGERANK = f"""
    WITH {_PAIRS}, scores0 AS (SELECT p, 1 / count(*) OVER () AS score FROM persons), {_PAGERANK_STEPS}
    SELECT name, last_name, score FROM scores20 JOIN persons USING (p)"""

_WALK_STEPS = ", ".join(
    f"""papers{step + 1} AS MATERIALIZED (
            SELECT doi, sum(mass / n_papers) AS score FROM masses{step} JOIN links USING (p) GROUP BY doi),
        masses{step + 1} AS (
            SELECT p, 0.85 * sum(score / team_size) + if(p IN (FROM subject), 0.15, 0) AS mass
            FROM papers{step + 1} JOIN links USING (doi) GROUP BY p)"""
    for step in range(10)
)

RELATED_PUBLICATIONS = f"""
    WITH {_PAIRS}, {_TARGET_AUTHOR_CTE}, masses0 AS (SELECT p, 1::DOUBLE AS mass FROM subject), {_WALK_STEPS}
    SELECT doi, score, doi IN (SELECT doi FROM links JOIN subject USING (p)) AS is_own FROM papers10"""
