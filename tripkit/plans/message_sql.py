"""DuckDB SQL stating what the message reports return, over the view ``message_texts``."""

# Unicode white space (the White_Space property) as an RE2 class.
_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"

MESSAGE_PROFILE_SQL = rf"""
SELECT channel, CAST(date_trunc('month', received_at) AS DATE) AS mes,
  CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) - count(body) AS BIGINT) AS null_bodies,
  CAST(count_if(coalesce(regexp_full_match(body, '{_WS}*'), false)) AS BIGINT) AS blank_bodies,
  CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS chars,
  CAST(count(DISTINCT body) AS BIGINT) AS distinct_bodies
FROM message_texts GROUP BY 1, 2
"""

DUPLICATE_MESSAGE_REPORT_SQL = rf"""
SELECT CAST(min(text_id) AS BIGINT) AS first_text_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT channel) AS BIGINT) AS channels, CAST(length(body) AS BIGINT) AS body_chars
FROM message_texts
WHERE body IS NOT NULL AND NOT regexp_full_match(body, '{_WS}*')
GROUP BY body HAVING count(*) >= 2
"""
