"""DuckDB SQL stating what the research retrieval jobs return, over the raw tables as views."""

from stockscope.plans.conversations_sql import CURRENT_MESSAGES_SQL

DEDUPE_RESEARCH_DOCS_SQL = r"""
WITH k AS (SELECT doc_id, regexp_replace(regexp_replace(body, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nb
           FROM research_docs)
SELECT doc_id, min(doc_id) OVER (PARTITION BY nb) AS canonical_doc_id, count(*) OVER (PARTITION BY nb) AS n_copies
FROM k
"""

_USABLE = "embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0"

RETRIEVE_TOP_K_SQL = f"""
WITH q AS (SELECT query_id, CAST(embedding AS DOUBLE[]) AS e FROM search_queries WHERE {_USABLE}),
d AS (SELECT doc_id, uri, body, CAST(embedding AS DOUBLE[]) AS e FROM research_docs WHERE {_USABLE}),
s AS (SELECT query_id, doc_id, uri, body, list_cosine_similarity(q.e, d.e) AS score FROM q CROSS JOIN d)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score, uri, body
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM s)
WHERE rank <= 5
"""

CONVERSATION_CONTEXT_RETRIEVAL_SQL = f"""
WITH cur AS ({CURRENT_MESSAGES_SQL}),
calls AS (SELECT conv_id, turn, unnest(tool_calls) AS c, unnest(range(len(tool_calls))) AS i
          FROM cur WHERE tool_calls IS NOT NULL),
named AS (
  SELECT conv_id, turn, i,
         CASE WHEN coalesce(json_valid(c.arguments), false) THEN
           CASE WHEN json_type(c.arguments) = 'OBJECT' THEN
             coalesce(CASE WHEN json_type(c.arguments, '$.stock_ticker') = 'VARCHAR'
                           THEN json_extract_string(c.arguments, '$.stock_ticker') END,
                      CASE WHEN json_type(c.arguments, '$.query') = 'VARCHAR'
                           THEN json_extract_string(c.arguments, '$.query') END) END END AS ticker
  FROM calls),
chat AS (SELECT conv_id, arg_min(ticker, (turn, i)) AS ticker FROM named WHERE ticker IS NOT NULL GROUP BY conv_id),
q AS (SELECT s.query_id, c.ticker, CAST(s.embedding AS DOUBLE[]) AS e
      FROM search_queries s JOIN chat c ON c.conv_id = s.conv_id WHERE {_USABLE.replace('embedding', 's.embedding')}),
d AS (SELECT doc_id, ticker, CAST(embedding AS DOUBLE[]) AS e FROM research_docs WHERE {_USABLE}),
s AS (SELECT q.query_id, q.ticker, d.doc_id, list_cosine_similarity(q.e, d.e) AS score
      FROM q JOIN d ON d.ticker = q.ticker)
SELECT query_id, ticker, CAST(rank AS INTEGER) AS rank, doc_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM s)
WHERE rank <= 3
"""
