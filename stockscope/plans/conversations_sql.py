"""DuckDB SQL stating what the conversation jobs return, over the raw tables as views."""

CURRENT_MESSAGES_SQL = """
SELECT conv_id, message_id, first_turn AS turn, seq, role, content, tool_calls, tool_call_id, logged_at
FROM (SELECT *, min(turn) OVER (PARTITION BY conv_id, message_id) AS first_turn,
             row_number() OVER (PARTITION BY conv_id, message_id ORDER BY seq DESC) AS rn
      FROM chat_messages)
WHERE rn = 1
"""

MERGE_MESSAGES_SQL = CURRENT_MESSAGES_SQL

CONVERSATION_STATUS_SQL = f"""
SELECT conv_id, turn AS last_turn, role AS last_role,
       CASE WHEN coalesce(len(tool_calls), 0) > 0 THEN 'continue' ELSE 'end' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, message_id DESC) AS rn
      FROM ({CURRENT_MESSAGES_SQL}))
WHERE rn = 1
"""

PREPEND_SYSTEM_PROMPT_SQL = f"""
SELECT conv_id, message_id, turn, seq, role, content FROM ({CURRENT_MESSAGES_SQL})
UNION ALL
SELECT conv_id, 'system-prompt', min(turn) - 1, 0, 'system', 'Answer with a bolded verdict first.'
FROM ({CURRENT_MESSAGES_SQL}) GROUP BY conv_id
"""

CALLS_SQL = f"""
SELECT conv_id, turn, logged_at, c.id AS call_id, c.name AS name
FROM (SELECT conv_id, turn, logged_at, unnest(tool_calls) AS c FROM ({CURRENT_MESSAGES_SQL}))
"""

TOOL_USAGE_BY_NAME_SQL = f"""
SELECT CASE WHEN name IS NULL THEN NULL ELSE regexp_extract(name, '[^.]*$') END AS tool,
       CAST(logged_at AS DATE) AS call_date, count(*) AS n_calls, count(DISTINCT conv_id) AS n_conversations
FROM ({CALLS_SQL}) GROUP BY 1, 2
"""

PAIRS_SQL = f"""
SELECT coalesce(c.conv_id, r.conv_id) AS conv_id,
       CASE WHEN c.conv_id IS NOT NULL THEN c.call_id ELSE r.tool_call_id END AS call_id,
       c.name AS tool_name, c.turn AS call_turn, r.turn AS result_turn,
       CASE WHEN c.conv_id IS NOT NULL AND r.conv_id IS NOT NULL THEN 'paired'
            WHEN c.conv_id IS NOT NULL THEN 'call_only' ELSE 'result_only' END AS status,
       c.logged_at AS call_logged_at, r.logged_at AS result_logged_at
FROM ({CALLS_SQL}) c
FULL OUTER JOIN (SELECT * FROM ({CURRENT_MESSAGES_SQL}) WHERE role = 'tool') r
  ON c.conv_id = r.conv_id AND c.call_id = r.tool_call_id
"""

PAIR_CALLS_RESULTS_SQL = f"""
SELECT conv_id, call_id, tool_name, call_turn, result_turn, status FROM ({PAIRS_SQL})
"""

TOOL_LATENCY_SQL = f"""
SELECT regexp_extract(tool_name, '[^.]*$') AS tool, count(*) AS n_paired,
       avg(lat) AS avg_latency_s, max(lat) AS max_latency_s, count(*) FILTER (WHERE lat < 0) AS n_negative
FROM (SELECT tool_name, (epoch_us(result_logged_at) - epoch_us(call_logged_at)) / 1e6 AS lat
      FROM ({PAIRS_SQL}) WHERE status = 'paired')
GROUP BY 1
"""

# Message text with every inline tool block removed and leading white space trimmed.
_ANSWER = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content,
  '<uc_function_call>.*?</uc_function_call>', '', 'gs'), '<tool_call_result>.*?</tool_call_result>', '', 'gs'),
  '<uc_function_result>.*?</uc_function_result>', '', 'gs'), '<tool_call>.*?</tool_call>', '', 'gs'), '^\s+', '')"""

CONVERSATION_VERDICTS_SQL = f"""
WITH cur AS ({CURRENT_MESSAGES_SQL}),
ans AS (SELECT conv_id, turn, message_id, {_ANSWER} AS answer FROM cur WHERE role = 'assistant'),
best AS (SELECT conv_id, arg_max(turn, (turn, message_id)) AS answer_turn, arg_max(answer, (turn, message_id)) AS answer
         FROM ans WHERE answer IS NOT NULL AND answer <> '' GROUP BY conv_id)
SELECT c.conv_id, b.answer_turn,
       CASE WHEN b.answer IS NULL THEN NULL WHEN starts_with(b.answer, '**Buy**') THEN 'Buy'
            WHEN starts_with(b.answer, '**Hold**') THEN 'Hold' WHEN starts_with(b.answer, '**Sell**') THEN 'Sell'
            ELSE 'none' END AS verdict,
       coalesce(starts_with(b.answer, '**Buy**') OR starts_with(b.answer, '**Hold**')
                OR starts_with(b.answer, '**Sell**'), false) AS verdict_first
FROM (SELECT DISTINCT conv_id FROM cur) c LEFT JOIN best b USING (conv_id)
"""
