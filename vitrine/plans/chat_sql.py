"""DuckDB reference queries for the ``chat`` reports."""

SESSIONS_CTE = """
sessions AS (
    SELECT *, {'role': role, 'content': coalesce(text, '')} AS message,
           count(*) FILTER (is_reset OR is_first) OVER (PARTITION BY conv_id ORDER BY turn) AS session_no
    FROM (SELECT *, turn = min(turn) OVER (PARTITION BY conv_id) AS is_first FROM (SELECT DISTINCT * FROM chat_turns))
)"""
SYSTEM_MESSAGES = "[{'role': 'system', 'content': 'You are a helpful assistant.'}]"

HISTORIES = f"""
WITH {SESSIONS_CTE}, shown AS (
    SELECT s.conv_id, s.turn, s.session_no, {SYSTEM_MESSAGES} || list(e.message ORDER BY e.turn) AS messages
    FROM sessions s JOIN sessions e ON e.conv_id = s.conv_id AND e.session_no = s.session_no AND e.turn <= s.turn
    WHERE s.role = 'user' AND e.role IN ('user', 'assistant')
    GROUP BY s.conv_id, s.turn, s.session_no
)
SELECT conv_id, turn, session_no, len(messages)::INT AS n_messages, messages FROM shown
"""

SESSION_SIZES = f"""
WITH {SESSIONS_CTE}
SELECT conv_id, session_no, min(turn) AS first_turn, count(*) AS n_turns,
       count(*) FILTER (role = 'user') AS n_user_turns, sum(length(message.content))::BIGINT AS n_chars,
       min(sent_at) AS started_at, max(sent_at) AS ended_at
FROM sessions GROUP BY ALL
"""

INSTRUCTION_PROMPTS = r"""
SELECT DISTINCT conv_id, turn,
       E'\n<s>[INST]<<SYS>>\nYou are a helpful assistant.\n<</SYS>>\n\n\n' || text || E'\n[/INST]\n' AS prompt
FROM chat_turns WHERE role = 'user'
"""

REQUEST_MESSAGES = """
SELECT question_id, unnest([1, 2]) AS message_no, unnest(['system', 'user']) AS role,
       unnest(['You are a helpful assistant.', text]) AS content
FROM questions WHERE text IS NOT NULL
"""
