"""DuckDB SQL that restates the analyzer and the scores by a different route.

These strings are the independent statement of what the jobs return: the analyzer written
with DuckDB's RE2 regular expressions and list functions, and scores computed from a dense
document x query-term grid built by unnesting tokens, not by array counting.
"""

from __future__ import annotations

from quarry.functions.text import ENGLISH_STOP_WORDS

# RE2 has no \v in \s, so Java's white space is spelled out.
WS = r"[ \t\n\x0B\f\r]"


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


STOP_LIST = "[" + ", ".join(sql_str(w) for w in ENGLISH_STOP_WORDS) + "]"


def clean_sql(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g'))"


def tokenize_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '{WS}+$', '')"
    return (
        f"(CASE WHEN {expr} IS NULL THEN []::VARCHAR[] "
        f"WHEN length({trimmed}) = 0 AND length({expr}) > 0 THEN []::VARCHAR[] "
        f"WHEN length({trimmed}) = 0 THEN ['']::VARCHAR[] "
        f"ELSE string_split_regex({trimmed}, '{WS}') END)"
    )


def stop_sql(expr: str) -> str:
    return f"list_filter({expr}, lambda x: NOT list_contains({STOP_LIST}, x))"


def analyze_sql(expr: str) -> str:
    return stop_sql(tokenize_sql(clean_sql(expr)))


DOCUMENT_ROWS = f"""
doc_rows AS (
  SELECT row_number() OVER () AS rid, doc_id::BIGINT AS id, {analyze_sql('text')} AS w FROM documents
)"""


def query_terms_sql(query: str) -> str:
    return f"""
q AS (
  SELECT term, count(*)::BIGINT AS qtf
  FROM (SELECT unnest({analyze_sql(sql_str(query))}) AS term)
  GROUP BY term
)"""


def dense_grid_sql(query: str, rows_cte: str = DOCUMENT_ROWS) -> str:
    """CTEs ``doc_rows, q, tok, grid, stats, dfs, scored`` over ``doc_rows(rid, id, w)``."""
    return f"""WITH {rows_cte},
{query_terms_sql(query)},
tok AS (SELECT rid, unnest(w) AS t FROM doc_rows),
counts AS (SELECT rid, t, count(*) AS c FROM tok GROUP BY rid, t),
grid AS (
  SELECT d.rid, d.id, len(d.w) AS doc_len, q.term, q.qtf, coalesce(c.c, 0)::INTEGER AS tf
  FROM doc_rows d CROSS JOIN q LEFT JOIN counts c ON c.rid = d.rid AND c.t = q.term
),
stats AS (
  SELECT (SELECT count(*) FROM doc_rows) AS n_rows,
         (SELECT sum(qtf) FROM q) AS m,
         (SELECT avg(len(w)) FROM doc_rows) AS avg_len
),
dfs AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM grid GROUP BY term),
scored AS (
  SELECT g.rid, g.id, g.term, g.qtf, g.tf,
    CASE WHEN g.tf > 0 THEN g.tf * 2.5 / (g.tf + 1.5 * (0.25 + 0.75 * g.doc_len / s.avg_len)) ELSE 0.0 END AS sat,
    CASE WHEN f.df > 0 THEN ln((s.n_rows * s.m + 1.0) / (g.qtf * f.df + 1.0)) ELSE 0.0 END AS idf_add,
    ln((s.n_rows + 1.0) / (f.df + 1.0)) AS idf_ok
  FROM grid g JOIN dfs f USING (term) CROSS JOIN stats s
)"""


def id_scores_sql(query: str, mode: str = "additive", rows_cte: str = DOCUMENT_ROWS) -> str:
    part = "qtf * (idf_add + sat)" if mode == "additive" else "qtf * idf_ok * sat"
    return f"""{dense_grid_sql(query, rows_cte)},
id_scores AS (SELECT id, round(sum({part}), 6)::DOUBLE AS score FROM scored GROUP BY id)"""


def top_k_sql(query: str, k: int = 10, mode: str = "additive", rows_cte: str = DOCUMENT_ROWS) -> str:
    return f"""{id_scores_sql(query, mode, rows_cte)}
SELECT rank::INTEGER AS rank, id, score FROM (
  SELECT row_number() OVER (ORDER BY score DESC, id ASC) AS rank, id, score FROM id_scores
) WHERE rank <= {int(k)} ORDER BY rank"""


def json_pages_sql(folders: tuple[str, ...], text_field: str = "content") -> str:
    """CTEs ending in ``pages(file_id, folder, pos, id, title, content)`` for good JSON dumps.

    A file's reason follows the same order as the Spark reader: not one JSON object, then a
    ``mediawiki`` or ``page`` of the wrong shape, then a page id that is not an integer.
    """
    in_list = ", ".join(sql_str(f) for f in folders)
    return f"""f AS (
  SELECT file_id, path, split_part(path, '/', 1) AS folder,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM dump_files
),
cls AS (
  SELECT file_id, path, folder, j,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(j, '$.mediawiki'), 'NULL') NOT IN ('OBJECT', 'NULL') THEN 'page_not_array'
      WHEN coalesce(json_type(j, '$.mediawiki.page'), 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'page_not_array'
      WHEN json_type(j, '$.mediawiki.page') = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
        json_extract(j, '$.mediawiki.page[*]'), lambda x: json_type(x) = 'OBJECT')), true) THEN 'page_not_array'
      WHEN json_type(j, '$.mediawiki.page') = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
        json_extract(j, '$.mediawiki.page[*]'),
        lambda x: coalesce(json_type(x, '$.id'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT'))), true) THEN 'bad_page'
    END AS reason
  FROM f
),
arr AS (
  SELECT file_id, folder, json_extract(j, '$.mediawiki.page[*]') AS a FROM cls
  WHERE reason IS NULL AND json_type(j, '$.mediawiki.page') = 'ARRAY' AND folder IN ({in_list})
),
raw_pages AS (SELECT file_id, folder, unnest(range(len(a))) AS pos, unnest(a) AS pg FROM arr),
pages AS (
  SELECT file_id::BIGINT AS file_id, folder, pos::INTEGER AS pos, (pg->>'$.id')::BIGINT AS id,
         pg->>'$.title' AS title, pg->>'$.revision.text.{text_field}' AS content
  FROM raw_pages
)"""


def pages_rows_sql(folders: tuple[str, ...], text_field: str = "content") -> str:
    """``doc_rows(rid, id, w)`` over the JSON page rows of some folders."""
    return f"""{json_pages_sql(folders, text_field)},
doc_rows AS (SELECT row_number() OVER () AS rid, id, {analyze_sql('content')} AS w FROM pages)"""
