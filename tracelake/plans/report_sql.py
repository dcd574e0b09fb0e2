"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark plans.

It is written independently of the Spark code: it parses lines with DuckDB's
JSON functions over the `session_lines` and `history_lines` tables, so a
parsing mistake on one side shows up as a difference. `TYPED_EVENTS_CTE`
defines `typed_events` and `content_blocks`; every report query is prefixed
with it.

DuckDB renders JSON arrays in input key order, so `content_text` of array
content is not comparable here and no report below depends on it.
"""

from __future__ import annotations

TYPED_EVENTS_CTE = r"""
WITH tagged AS (
    SELECT 'subagent' AS source, path, line_no, written_at, line FROM session_lines
     WHERE regexp_matches(path, '/projects/[^/]*/[^/]*/subagents/[^/]*\.jsonl$')
    UNION ALL
    SELECT 'session', path, line_no, written_at, line FROM session_lines
     WHERE regexp_matches(path, '/projects/[^/]*/[^/]*\.jsonl$')
       AND NOT regexp_matches(path, '/projects/[^/]*/[^/]*/subagents/[^/]*\.jsonl$')
    UNION ALL
    SELECT 'history', path, line_no, written_at, line FROM history_lines
     WHERE regexp_matches(path, '/history\.jsonl$')
),
lines AS (
    SELECT source, path, line_no, any_value(written_at) AS written_at, any_value(line) AS line
      FROM tagged GROUP BY source, path, line_no
),
checked AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS text FROM lines
),
parsable AS (
    SELECT * FROM checked
     WHERE text <> '' AND left(text, 1) = '{' AND json_valid(text)
),
repeated_keys AS (
    SELECT DISTINCT p.path, p.line_no
      FROM parsable p, json_tree(p.text) t
     WHERE t.key IS NOT NULL
     GROUP BY p.path, p.line_no, t.parent
    HAVING count(*) > count(DISTINCT t.key)
),
valid AS (
    SELECT p.* FROM parsable p ANTI JOIN repeated_keys r USING (path, line_no)
),
keyed AS (
    SELECT *,
        CASE json_type(text, '$.sessionId') WHEN 'VARCHAR' THEN json_extract_string(text, '$.sessionId')
             WHEN 'BIGINT' THEN json_extract(text, '$.sessionId')::VARCHAR WHEN 'UBIGINT' THEN json_extract(text, '$.sessionId')::VARCHAR
             WHEN 'DOUBLE' THEN json_extract(text, '$.sessionId')::VARCHAR ELSE '' END AS k_session,
        CASE json_type(text, '$.timestamp') WHEN 'VARCHAR' THEN json_extract_string(text, '$.timestamp')
             WHEN 'BIGINT' THEN json_extract(text, '$.timestamp')::VARCHAR WHEN 'UBIGINT' THEN json_extract(text, '$.timestamp')::VARCHAR
             WHEN 'DOUBLE' THEN json_extract(text, '$.timestamp')::VARCHAR ELSE '' END AS k_ts,
        CASE json_type(text, '$.uuid') WHEN 'VARCHAR' THEN json_extract_string(text, '$.uuid')
             WHEN 'BIGINT' THEN json_extract(text, '$.uuid')::VARCHAR WHEN 'UBIGINT' THEN json_extract(text, '$.uuid')::VARCHAR
             WHEN 'DOUBLE' THEN json_extract(text, '$.uuid')::VARCHAR ELSE '' END AS k_uuid
      FROM valid
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY k_session, k_ts, k_uuid,
                     CASE WHEN k_uuid = '' THEN path END, CASE WHEN k_uuid = '' THEN text END
        ORDER BY written_at DESC, path DESC, line_no DESC) AS rn
      FROM keyed
),
records AS (SELECT * FROM ranked WHERE rn = 1),
typed_events AS (
    SELECT path, line_no, written_at,
        regexp_replace(path, '^.*/projects/([^/]+)/.*$', '\1', 's') AS project,
        CASE WHEN json_type(text, '$.type') = 'VARCHAR' THEN json_extract_string(text, '$.type') ELSE '' END AS type,
        CASE WHEN json_type(text, '$.subtype') = 'VARCHAR' THEN json_extract_string(text, '$.subtype') ELSE '' END AS subtype,
        CASE WHEN json_type(text, '$.sessionId') = 'VARCHAR' THEN json_extract_string(text, '$.sessionId') ELSE '' END AS session_id,
        CASE WHEN json_type(text, '$.uuid') = 'VARCHAR' THEN json_extract_string(text, '$.uuid') ELSE '' END AS uuid,
        CASE WHEN json_type(text, '$.parentUuid') = 'VARCHAR' THEN json_extract_string(text, '$.parentUuid') ELSE '' END AS parent_uuid,
        CASE
            WHEN json_type(text, '$.timestamp') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(text, '$.timestamp'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN date_trunc('millisecond', (try_cast(json_extract_string(text, '$.timestamp') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'))
            WHEN json_type(text, '$.timestamp') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(text, '$.timestamp'), '[0-9]+')
            THEN epoch_ms(try_cast(json_extract_string(text, '$.timestamp') AS BIGINT))
            WHEN json_type(text, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(json_extract(text, '$.timestamp')::BIGINT)
        END AS ts,
        CASE WHEN json_type(text, '$.gitBranch') = 'VARCHAR' THEN json_extract_string(text, '$.gitBranch') ELSE '' END AS git_branch,
        CASE WHEN json_type(text, '$.version') = 'VARCHAR' THEN json_extract_string(text, '$.version') ELSE '' END AS version,
        CASE WHEN json_type(text, '$.message.model') = 'VARCHAR' THEN json_extract_string(text, '$.message.model') ELSE '' END AS model,
        CASE WHEN json_type(text, '$.message.usage.input_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(text, '$.message.usage.input_tokens')::VARCHAR AS BIGINT)
             WHEN json_type(text, '$.message.usage.input_tokens') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.message.usage.input_tokens'), '[0-9]+')
             THEN try_cast(json_extract_string(text, '$.message.usage.input_tokens') AS BIGINT) END AS input_tokens_raw,
        CASE WHEN json_type(text, '$.message.usage.output_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(text, '$.message.usage.output_tokens')::VARCHAR AS BIGINT)
             WHEN json_type(text, '$.message.usage.output_tokens') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.message.usage.output_tokens'), '[0-9]+')
             THEN try_cast(json_extract_string(text, '$.message.usage.output_tokens') AS BIGINT) END AS output_tokens_raw,
        CASE WHEN json_type(text, '$.message.usage.cache_read_input_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(text, '$.message.usage.cache_read_input_tokens')::VARCHAR AS BIGINT)
             WHEN json_type(text, '$.message.usage.cache_read_input_tokens') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.message.usage.cache_read_input_tokens'), '[0-9]+')
             THEN try_cast(json_extract_string(text, '$.message.usage.cache_read_input_tokens') AS BIGINT) END AS cache_read_raw,
        CASE WHEN json_type(text, '$.message.usage.cache_creation_input_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(text, '$.message.usage.cache_creation_input_tokens')::VARCHAR AS BIGINT)
             WHEN json_type(text, '$.message.usage.cache_creation_input_tokens') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.message.usage.cache_creation_input_tokens'), '[0-9]+')
             THEN try_cast(json_extract_string(text, '$.message.usage.cache_creation_input_tokens') AS BIGINT) END AS cache_creation_raw,
        CASE WHEN json_type(text, '$.durationMs') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(text, '$.durationMs')::VARCHAR AS BIGINT)
             WHEN json_type(text, '$.durationMs') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.durationMs'), '[0-9]+')
             THEN try_cast(json_extract_string(text, '$.durationMs') AS BIGINT) END AS duration_ms_raw,
        CASE WHEN json_type(text, '$.prNumber') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(text, '$.prNumber')::VARCHAR AS BIGINT)
             WHEN json_type(text, '$.prNumber') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.prNumber'), '[0-9]+')
             THEN try_cast(json_extract_string(text, '$.prNumber') AS BIGINT) END AS pr_number_raw,
        CASE WHEN json_type(text, '$.prRepository') = 'VARCHAR' THEN json_extract_string(text, '$.prRepository') ELSE '' END AS pr_repository,
        CASE WHEN json_type(text, '$.prUrl') = 'VARCHAR' THEN json_extract_string(text, '$.prUrl') ELSE '' END AS pr_url,
        CASE WHEN json_type(text, '$.summary') = 'VARCHAR' THEN json_extract_string(text, '$.summary') ELSE '' END AS summary,
        CASE WHEN json_type(text, '$.project') = 'VARCHAR' THEN json_extract_string(text, '$.project') ELSE '' END AS history_project,
        CASE WHEN json_type(text, '$.display') = 'VARCHAR' THEN json_extract_string(text, '$.display') ELSE '' END AS display,
        CASE WHEN json_type(text, '$.message.content') = 'VARCHAR' THEN json_extract_string(text, '$.message.content')
             WHEN json_type(text, '$.message.content') = 'ARRAY' THEN json_extract(text, '$.message.content')::VARCHAR
             ELSE '' END AS content_text,
        CASE WHEN json_type(text, '$.message.content') = 'ARRAY' THEN json_extract(text, '$.message.content') END AS content_array
      FROM records
),
typed AS (
    SELECT * EXCLUDE (input_tokens_raw, output_tokens_raw, cache_read_raw, cache_creation_raw, duration_ms_raw, pr_number_raw),
        coalesce(input_tokens_raw, 0) AS input_tokens, coalesce(output_tokens_raw, 0) AS output_tokens,
        coalesce(cache_read_raw, 0) AS cache_read, coalesce(cache_creation_raw, 0) AS cache_creation,
        coalesce(duration_ms_raw, 0) AS duration_ms, coalesce(pr_number_raw, 0) AS pr_number
      FROM typed_events
),
block_items AS (
    SELECT t.path, t.line_no, t.session_id, t.ts, t.project, t.type, e.rowid AS pos, e.value AS block
      FROM typed t, json_each(t.content_array) e
     WHERE t.content_array IS NOT NULL
),
content_blocks AS (
    SELECT path, line_no, pos, session_id, ts, project, type,
        CASE WHEN json_type(block, '$.type') = 'VARCHAR' THEN json_extract_string(block, '$.type') ELSE '' END AS block_type,
        CASE WHEN json_type(block, '$.name') = 'VARCHAR' THEN json_extract_string(block, '$.name') ELSE '' END AS tool_name,
        CASE WHEN json_type(block, '$.input.command') = 'VARCHAR' THEN json_extract_string(block, '$.input.command') ELSE '' END AS command,
        CASE WHEN json_type(block, '$.input.description') = 'VARCHAR' THEN json_extract_string(block, '$.input.description') ELSE '' END AS description,
        CASE WHEN json_type(block, '$.input.file_path') = 'VARCHAR' THEN json_extract_string(block, '$.input.file_path') ELSE '' END AS file_path,
        CASE WHEN json_type(block, '$.input.pattern') = 'VARCHAR' THEN json_extract_string(block, '$.input.pattern') ELSE '' END AS pattern,
        CASE WHEN json_type(block, '$.input.subagent_type') = 'VARCHAR' THEN json_extract_string(block, '$.input.subagent_type') ELSE '' END AS subagent_type,
        CASE WHEN json_type(block, '$.input.prompt') = 'VARCHAR' THEN json_extract_string(block, '$.input.prompt') ELSE '' END AS prompt
      FROM block_items
),
chat AS (SELECT * FROM typed WHERE type IN ('user', 'assistant')),
named_models AS (SELECT * FROM typed WHERE type = 'assistant' AND model NOT IN ('', '<synthetic>')),
turn_rows AS (SELECT * FROM typed WHERE type = 'system' AND subtype = 'turn_duration'),
tool_blocks AS (SELECT * FROM content_blocks WHERE type = 'assistant' AND block_type = 'tool_use')
"""

# Counts and distinct counts over all records.
OVERVIEW = """
SELECT count(*) AS total_rows, count(*) FILTER (type = 'user') AS user_messages,
       count(*) FILTER (type = 'assistant') AS assistant_messages, count(*) FILTER (type = 'progress') AS progress_updates,
       count(DISTINCT session_id) AS sessions, count(DISTINCT project) AS projects
  FROM typed
"""

DAILY_ACTIVITY = """
SELECT ts::DATE AS day, count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs,
       count(DISTINCT session_id) AS sessions, sum(output_tokens)::BIGINT AS output_tokens
  FROM chat GROUP BY 1 ORDER BY 1 NULLS LAST
"""

PROJECT_ACTIVITY = """
SELECT project, count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs,
       count(DISTINCT session_id) AS sessions, sum(output_tokens)::BIGINT AS output_tokens
  FROM chat GROUP BY 1 ORDER BY user_msgs DESC, project
"""

MODEL_USAGE = """
SELECT model, count(*) AS messages, sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
       sum(cache_read)::BIGINT AS cache_read, sum(cache_creation)::BIGINT AS cache_creation, count(DISTINCT session_id) AS sessions
  FROM named_models GROUP BY 1 ORDER BY messages DESC, model
"""

TOOL_USAGE = """
SELECT tool_name, count(*) AS calls, count(DISTINCT session_id) AS sessions
  FROM tool_blocks GROUP BY 1 ORDER BY calls DESC, tool_name
"""

HOURLY_DISTRIBUTION = """
SELECT hour(ts)::INTEGER AS hour, count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs
  FROM chat GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TOKENS_PER_TURN = """
SELECT model, count(*) AS turns, avg(output_tokens) AS avg_output, avg(input_tokens) AS avg_input,
       max(output_tokens) AS max_output, avg(cache_read) AS avg_cache_read
  FROM named_models GROUP BY 1
"""

LONGEST_SESSIONS = """
SELECT session_id, project, min(ts) AS started, max(ts) AS ended,
       (floor(epoch_us(max(ts)) / 1000000) - floor(epoch_us(min(ts)) / 1000000))::BIGINT AS duration_sec,
       count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs,
       sum(output_tokens)::BIGINT AS output_tokens
  FROM chat GROUP BY 1, 2 ORDER BY duration_sec DESC NULLS LAST, session_id, project LIMIT 20
"""

TOP_SESSIONS_BY_TOKENS = """
SELECT session_id, project, count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs,
       sum(output_tokens)::BIGINT AS output_tokens
  FROM chat GROUP BY 1, 2 ORDER BY output_tokens DESC, session_id, project LIMIT 20
"""

SLOWEST_TURNS = """
SELECT project, session_id, ts, duration_ms / 1000.0::DOUBLE AS duration_sec
  FROM turn_rows ORDER BY duration_ms DESC, project, session_id, ts NULLS LAST LIMIT 20
"""

TURN_DURATION_BY_PROJECT = """
SELECT project, avg(duration_ms) / 1000.0::DOUBLE AS avg_sec, max(duration_ms) / 1000.0::DOUBLE AS max_sec, count(*) AS turns
  FROM turn_rows GROUP BY 1 ORDER BY avg_sec DESC, project
"""

WEEKLY_TOKENS = """
SELECT date_trunc('week', ts)::DATE AS week, sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
       sum(cache_read)::BIGINT AS cache_read, sum(cache_creation)::BIGINT AS cache_creation
  FROM typed WHERE type = 'assistant' GROUP BY 1 ORDER BY 1 NULLS LAST
"""

PR_LINKS = """
SELECT pr_repository AS repo, pr_number AS pr, pr_url AS url, ts
  FROM typed WHERE type = 'pr-link' ORDER BY ts DESC NULLS LAST, repo, pr, url
"""

SESSION_SUMMARIES = """
SELECT summary, project FROM typed WHERE type = 'summary' AND summary <> '' ORDER BY path, line_no
"""

GIT_BRANCHES = """
SELECT git_branch AS branch, project, count(*) FILTER (type = 'user') AS user_msgs, count(DISTINCT session_id) AS sessions
  FROM chat WHERE git_branch <> '' GROUP BY 1, 2 ORDER BY user_msgs DESC, branch, project LIMIT 30
"""

VERSIONS_OVER_TIME = """
SELECT version, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT session_id) AS sessions
  FROM typed WHERE type = 'user' AND version <> '' GROUP BY 1 ORDER BY first_seen NULLS LAST, version
"""

# Half-to-even rounding of an exact ratio to one decimal.
CACHE_HIT_RATIO = """
SELECT day, cache_read, cache_created,
       CASE WHEN cache_read + cache_created = 0 THEN 0.0
            ELSE round_even(100 * cache_read::DECIMAL(38, 6) / (cache_read + cache_created), 1)::DOUBLE END AS cache_hit_pct
  FROM (SELECT ts::DATE AS day, sum(cache_read)::BIGINT AS cache_read, sum(cache_creation)::BIGINT AS cache_created
          FROM typed WHERE type = 'assistant' GROUP BY 1)
 ORDER BY day NULLS LAST
"""

BASH_COMMANDS = """
SELECT command AS cmd, description AS descr, count(*) AS times
  FROM tool_blocks WHERE tool_name = 'Bash' GROUP BY 1, 2 ORDER BY times DESC, cmd, descr LIMIT 30
"""

FILE_ACCESS = """
SELECT file_path AS file, tool_name AS tool, count(*) AS times
  FROM tool_blocks WHERE tool_name IN ('Read', 'Edit', 'Write') GROUP BY 1, 2 ORDER BY times DESC, file, tool LIMIT 30
"""

GREP_PATTERNS = """
SELECT pattern, count(*) AS times, count(DISTINCT session_id) AS sessions
  FROM tool_blocks WHERE tool_name = 'Grep' GROUP BY 1 ORDER BY times DESC, pattern LIMIT 30
"""

SUBAGENT_USAGE = """
SELECT subagent_type AS subagent, left(prompt, 100) AS prompt_preview, count(*) AS times
  FROM tool_blocks WHERE tool_name = 'Task' GROUP BY 1, 2 ORDER BY times DESC, subagent, prompt_preview LIMIT 30
"""

HISTORY_ENTRIES = """
SELECT date_trunc('second', ts) AS ts, history_project AS project, left(display, 200) AS prompt
  FROM typed WHERE path LIKE '%history.jsonl' ORDER BY ts DESC NULLS LAST, project, prompt LIMIT 20
"""

SESSION_STATS = """
SELECT s.session_id, s.project, started, ended,
       (floor(epoch_us(ended) / 1000000) - floor(epoch_us(started) / 1000000))::BIGINT AS duration_sec,
       user_msgs, assistant_msgs, output_tokens, input_tokens, cache_read, cache_creation,
       coalesce(b.tool_calls, 0) AS tool_calls, turns, subagent_files
  FROM (SELECT session_id, project, min(ts) AS started, max(ts) AS ended,
               count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs,
               coalesce(sum(output_tokens) FILTER (type = 'assistant'), 0)::BIGINT AS output_tokens,
               coalesce(sum(input_tokens) FILTER (type = 'assistant'), 0)::BIGINT AS input_tokens,
               coalesce(sum(cache_read) FILTER (type = 'assistant'), 0)::BIGINT AS cache_read,
               coalesce(sum(cache_creation) FILTER (type = 'assistant'), 0)::BIGINT AS cache_creation,
               count(*) FILTER (type = 'system' AND subtype = 'turn_duration') AS turns,
               count(DISTINCT path) FILTER (path LIKE '%/subagents/%') AS subagent_files
          FROM typed WHERE session_id <> '' GROUP BY 1, 2) s
  LEFT JOIN (SELECT session_id, project, count(*) AS tool_calls FROM tool_blocks WHERE session_id <> '' GROUP BY 1, 2) b
    ON s.session_id = b.session_id AND s.project = b.project
"""

DAILY_MODEL_USAGE = """
SELECT ts::DATE AS day, model, count(*) AS messages, sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
       sum(cache_read)::BIGINT AS cache_read, sum(cache_creation)::BIGINT AS cache_creation, count(DISTINCT session_id) AS sessions
  FROM named_models GROUP BY 1, 2
"""

PROJECT_TOOL_USAGE = """
SELECT project, tool_name, count(*) AS calls, count(DISTINCT session_id) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts
  FROM tool_blocks GROUP BY 1, 2
"""

SESSION_TOOL_CALLS = """
SELECT session_id, tool_name, count(*) AS calls, count(*) FILTER (path LIKE '%/subagents/%') AS in_subagents,
       min(ts) AS first_ts, max(ts) AS last_ts
  FROM tool_blocks WHERE session_id <> '' GROUP BY 1, 2
"""

SUBAGENT_ACTIVITY = """
SELECT project, session_id, count(DISTINCT path) AS files, count(*) AS records, count(*) FILTER (type = 'assistant') AS assistant_msgs,
       sum(output_tokens)::BIGINT AS output_tokens, min(ts) AS started, max(ts) AS ended
  FROM typed WHERE path LIKE '%/subagents/%' GROUP BY 1, 2
"""

PR_LINKS_BY_REPO = """
SELECT pr_repository AS repo, count(*) AS links, count(DISTINCT pr_number) AS prs, count(DISTINCT session_id) AS sessions,
       min(ts) AS first_ts, max(ts) AS last_ts
  FROM typed WHERE type = 'pr-link' GROUP BY 1
"""

HISTORY_BY_PROJECT = """
SELECT history_project AS project, ts::DATE AS day, count(*) AS entries,
       count(*) FILTER (starts_with(regexp_replace(display, '^\\s+', ''), '/')) AS commands,
       sum(length(display))::BIGINT AS chars
  FROM typed WHERE path LIKE '%history.jsonl' GROUP BY 1, 2
"""

CACHE_HIT_BY_MODEL = """
SELECT model, cache_read, cache_created, input_tokens,
       CASE WHEN cache_read + cache_created = 0 THEN 0.0
            ELSE round_even(100 * cache_read::DECIMAL(38, 6) / (cache_read + cache_created), 1)::DOUBLE END AS cache_hit_pct
  FROM (SELECT model, sum(cache_read)::BIGINT AS cache_read, sum(cache_creation)::BIGINT AS cache_created,
               sum(input_tokens)::BIGINT AS input_tokens
          FROM typed WHERE type = 'assistant' AND model <> '' GROUP BY 1)
"""

WEEKLY_ACTIVE_PROJECTS = """
SELECT date_trunc('week', ts)::DATE AS week, count(DISTINCT project) AS projects, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (type = 'user') AS user_msgs, count(*) FILTER (type = 'assistant') AS assistant_msgs,
       sum(output_tokens)::BIGINT AS output_tokens
  FROM chat GROUP BY 1 ORDER BY 1 NULLS LAST
"""

VERSION_ADOPTION_DAILY = """
SELECT ts::DATE AS day, version, count(DISTINCT session_id) AS sessions, count(*) AS user_msgs
  FROM typed WHERE type = 'user' AND version <> '' GROUP BY 1, 2
"""

PROJECT_MODEL_USAGE = """
SELECT project, model, count(*) AS messages, sum(output_tokens)::BIGINT AS output_tokens, sum(input_tokens)::BIGINT AS input_tokens,
       count(DISTINCT session_id) AS sessions
  FROM named_models GROUP BY 1, 2
"""

LATE_LINES = """
SELECT path, count(*) AS records, count(*) FILTER (epoch_us(written_at) - epoch_us(ts) > 86400000000) AS late,
       trunc(max(epoch_us(written_at) - epoch_us(ts)) / 1000000)::BIGINT AS max_lag_sec
  FROM typed WHERE ts IS NOT NULL GROUP BY 1 HAVING late > 0
"""

REPORTS = {
    "overview": OVERVIEW,
    "daily_activity": DAILY_ACTIVITY,
    "project_activity": PROJECT_ACTIVITY,
    "model_usage": MODEL_USAGE,
    "tool_usage": TOOL_USAGE,
    "hourly_distribution": HOURLY_DISTRIBUTION,
    "tokens_per_turn": TOKENS_PER_TURN,
    "longest_sessions": LONGEST_SESSIONS,
    "top_sessions_by_tokens": TOP_SESSIONS_BY_TOKENS,
    "slowest_turns": SLOWEST_TURNS,
    "turn_duration_by_project": TURN_DURATION_BY_PROJECT,
    "weekly_tokens": WEEKLY_TOKENS,
    "pr_links": PR_LINKS,
    "session_summaries": SESSION_SUMMARIES,
    "git_branches": GIT_BRANCHES,
    "versions_over_time": VERSIONS_OVER_TIME,
    "cache_hit_ratio": CACHE_HIT_RATIO,
    "bash_commands": BASH_COMMANDS,
    "file_access": FILE_ACCESS,
    "grep_patterns": GREP_PATTERNS,
    "subagent_usage": SUBAGENT_USAGE,
    "history_entries": HISTORY_ENTRIES,
    "session_stats": SESSION_STATS,
    "daily_model_usage": DAILY_MODEL_USAGE,
    "project_tool_usage": PROJECT_TOOL_USAGE,
    "session_tool_calls": SESSION_TOOL_CALLS,
    "subagent_activity": SUBAGENT_ACTIVITY,
    "pr_links_by_repo": PR_LINKS_BY_REPO,
    "history_by_project": HISTORY_BY_PROJECT,
    "cache_hit_by_model": CACHE_HIT_BY_MODEL,
    "weekly_active_projects": WEEKLY_ACTIVE_PROJECTS,
    "version_adoption_daily": VERSION_ADOPTION_DAILY,
    "project_model_usage": PROJECT_MODEL_USAGE,
    "late_lines": LATE_LINES,
}


def report_sql(name: str) -> str:
    """Full DuckDB query text of a report over the raw lines tables."""
    return TYPED_EVENTS_CTE + REPORTS[name]
