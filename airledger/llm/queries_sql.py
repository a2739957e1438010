"""Plain DuckDB statements of what the exact operators compute. The tests compare the queries with them."""

# Every column of the fertility verdicts that doesn't depend on a vocabulary.
BASE_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, place FROM texts, unnest(range(1, len(words) - 1)) AS starts(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM windows, range(3) AS steps(step) GROUP BY doc_id
), repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM texts, unnest(string_split(body, chr(10))) AS lines(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(repeated_lines.n, 0) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
"""

# The digests straight from the turns, without formatting them.
CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS body FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || body || chr(10), '' ORDER BY turn NULLS LAST, speaker, body) AS spoken,
        string_agg(if(speaker = 'assistant', body, ''), '' ORDER BY turn NULLS LAST, speaker, body) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""
