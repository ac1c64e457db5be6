"""Straightforward DuckDB SQL reference implementations of the corpus queries."""

from thermcast.llm.queries import URL_RULES


def _lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(table: str, word_pattern: str) -> str:
    text_expr = _lower("coalesce(text, '')")
    return f"SELECT *, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM {table}"


_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_VISIBLE = r"[^\x20\x09-\x0D]+"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS ({_words("documents", _ALPHANUMERIC)}),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM ({_words("benchmark", _ALPHANUMERIC)}) WHERE len(words) > 0
), passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM passages JOIN windows USING (size, phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to,
       coalesce(url, 'about:blank') AS url
FROM (SELECT *, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest
      FROM pages)
"""

URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(listed, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, domain || prefix AS rule, coalesce(listed, 'allow') AS verdict
FROM located LEFT JOIN rules ON suffix('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 2], ' ')
         FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM ({_words("documents", _VISIBLE)})
), members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM members a JOIN members b USING (shingle)
    GROUP BY here, there, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS here FROM sets
    UNION SELECT doc_id, there FROM reach JOIN links USING (here)
)
SELECT doc_id, len(shingles) AS n_shingles, min(here) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY ALL
"""
