"""DuckDB SQL equivalents of the node sync and its audits."""

from airledger.plans.shared_sql import each, parse_leading_number

_METRICS = "temperature, humidity, pm25, pm10, co, no2"
_READING_COLUMNS = f"observed_at, {_METRICS}"
_CURSOR_SUBQUERY = (
    "(SELECT coalesce(last_key, '') FROM sync_cursor ORDER BY id LIMIT 1)"
)
_IN_BACKLOG = f"({_CURSOR_SUBQUERY} = '' OR node_key > {_CURSOR_SUBQUERY})"


def _build_decode_cte(table: str) -> str:
    """Build CTEs that decode each payload into seven ``slots``, their ``texts``, ``has_date`` and reading columns."""
    metric_exprs = (
        f"{parse_leading_number(f'texts[{n}]')} AS {name}"
        for n, name in enumerate(_METRICS.split(", "), start=1)
    )
    return f"""parsed AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document,
            [{each("""coalesce(document -> '$[@]', document -> '$."@"')""", "0, 1, 2, 3, 4, 5, 6")}] AS slots
        FROM {table}
    ), flagged AS (
        SELECT *, [(slot ->> '$') FOR slot IN slots] AS texts, CASE
            WHEN json_type(slots[7]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(slots[7] AS DOUBLE) <> 0
            ELSE coalesce(CAST(slots[7] AS VARCHAR) NOT IN ('null', 'false', '""'), false)
        END AS has_date
        FROM parsed
    ), decoded AS (
        SELECT *, CASE WHEN has_date THEN texts[7] END AS observed_at, {", ".join(metric_exprs)} FROM flagged
    )"""


_DECODED_NODES_CTE = _build_decode_cte("nodes")

_CHILDREN_CTE = """children AS (
    SELECT export_id, child.key AS node_key, CAST(child.value AS VARCHAR) AS payload, child.type AS json_type
    FROM (SELECT export_id, CASE WHEN json_valid(body) THEN body END AS tree FROM node_exports), json_each(tree) child
    WHERE json_type(tree) = 'OBJECT'
)"""

SYNC_NODES = f"""
WITH {_DECODED_NODES_CTE}, loaded AS (SELECT node_key, {_READING_COLUMNS} FROM decoded WHERE has_date AND {_IN_BACKLOG})
SELECT * FROM loaded UNION ALL SELECT * FROM readings ANTI JOIN loaded USING (node_key)
"""

BOOTSTRAP_CURSOR = f"""
WITH {_DECODED_NODES_CTE}
SELECT node_key, {_READING_COLUMNS}, node_key AS cursor_key FROM decoded WHERE has_date ORDER BY node_key LIMIT 1
"""

REPLAY_NODES = f"""
WITH {_DECODED_NODES_CTE}, reached AS (SELECT * FROM decoded WHERE NOT {_IN_BACKLOG})
SELECT node_key, 'inserted' AS outcome, {_READING_COLUMNS} FROM reached ANTI JOIN readings USING (node_key)
UNION ALL
SELECT node_key, 'conflict', {_READING_COLUMNS} FROM readings SEMI JOIN reached USING (node_key)
"""

PREVIEW_NODES = f"""
WITH {_DECODED_NODES_CTE}
SELECT node_key, coalesce(texts[7], '2025-03-10T00:00:00.000Z') AS observed_at, texts[1] AS temperature,
    texts[2] AS humidity, texts[3] AS pm25, texts[4] AS pm10, texts[5] AS co, texts[6] AS no2, has_date
FROM flagged WHERE {_IN_BACKLOG}
"""

DECODE_READINGS = f"WITH {_DECODED_NODES_CTE} SELECT node_key, {_READING_COLUMNS} FROM decoded WHERE has_date"

DATE_COVERAGE = f"""
WITH {_DECODED_NODES_CTE}
SELECT coalesce({_IN_BACKLOG}, false) AS in_backlog, min(node_key) AS first_key, max(node_key) AS last_key,
    count(*) AS node_count, count(*) FILTER (has_date) AS dated_count, count(*) FILTER (NOT has_date) AS undated_count
FROM flagged GROUP BY in_backlog
"""

NODE_PAGE_PLAN = f"""
WITH {_DECODED_NODES_CTE}
SELECT page_no, min(node_key) AS first_key, max(node_key) AS last_key, count(*) AS node_count,
    count(*) FILTER (has_date) AS dated_count, count(*) FILTER (NOT has_date) AS undated_count
FROM (SELECT *, (row_number() OVER (ORDER BY node_key) - 1) // 300 + 1 AS page_no FROM flagged WHERE {_IN_BACKLOG})
GROUP BY ALL
"""

NODE_PAYLOAD_AUDIT = f"""
WITH {_DECODED_NODES_CTE}
SELECT CASE json_type(document) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'other' END AS shape,
    CAST(place - 1 AS INT) AS slot,
    CASE
        WHEN cell IS NULL THEN 'absent'
        WHEN json_type(cell) IN ('NULL', 'BOOLEAN') THEN lower(json_type(cell))
        WHEN json_type(cell) IN ('ARRAY', 'OBJECT') THEN 'nested'
        WHEN json_type(cell) <> 'VARCHAR' THEN 'number'
        WHEN {parse_leading_number("cell ->> '$'")} IS NULL THEN 'other_text'
        ELSE 'numeric_text'
    END AS kind, count(*) AS node_count
FROM parsed, unnest(slots) WITH ORDINALITY AS cells(cell, place) GROUP BY ALL
"""

RECONCILE_NODE_READINGS = f"""
WITH {_DECODED_NODES_CTE}
SELECT * FROM (
    SELECT node_key, CASE
        WHEN n.node_key IS NULL THEN 'orphan'
        WHEN NOT has_date THEN NULL
        WHEN r.node_key IS NULL THEN CASE WHEN NOT {_IN_BACKLOG} THEN 'missing' END
        WHEN {each("n.@ IS DISTINCT FROM r.@", _READING_COLUMNS, " OR ")} THEN 'differs'
    END AS problem
    FROM decoded n FULL JOIN readings r USING (node_key)
) WHERE problem IS NOT NULL
"""

RESTORE_READINGS_FROM_EXPORTS = f"""
WITH {_CHILDREN_CTE}, newest AS (
    SELECT * FROM children QUALIFY export_id = max(export_id) OVER (PARTITION BY node_key)
), {_build_decode_cte("newest")}
SELECT node_key, export_id, {_READING_COLUMNS} FROM decoded ANTI JOIN readings USING (node_key) WHERE has_date
"""

LOOKUP_NODES = f"""
WITH {_DECODED_NODES_CTE}, wanted AS (SELECT node_key FROM readings UNION SELECT last_key FROM sync_cursor WHERE last_key <> '')
SELECT node_key, payload IS NOT NULL AS found, payload, {_READING_COLUMNS}
FROM wanted LEFT JOIN (FROM decoded WHERE json_type(document) IS DISTINCT FROM 'NULL') USING (node_key)
"""

LOAD_READINGS_DATABASE = f"""
SELECT node_key, observed_at, {each("CASE WHEN isfinite(@) THEN @ END AS @", _METRICS)} FROM ({SYNC_NODES})
"""
