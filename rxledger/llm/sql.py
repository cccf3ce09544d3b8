"""Simple DuckDB SQL reference implementations of corpus queries, used as test oracles."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
ordered AS (
    SELECT *, row_number() OVER in_order - 1 AS place, lag(role, 1, '^') OVER in_order AS previous
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
),
gathered AS (
    SELECT conv_id,
           count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS lines,
           coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '') AS trained,
           min(place) FILTER (previous || ' ' || role NOT IN (
               '^ system', '^ user', 'system user', 'user assistant', 'assistant user'
           )) AS rejected_at,
           arg_max(role, place) AS last_role
    FROM ordered
    GROUP BY conv_id
)
SELECT conv_id,
       n_turns,
       sha256(lines) AS turns_sha256,
       length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256,
       length(lines) + n_turns * (length('<|turn|><|text|></s>') - 2) + len(regexp_extract_all(
           lines, '\\|</?s>|\[/?INST\]|<\|(turn|text|endoftext)\|>'
       )) AS formatted_chars,
       rejected_at,
       rejected_at IS NULL AND last_role = 'assistant' AS complete
FROM gathered
"""
