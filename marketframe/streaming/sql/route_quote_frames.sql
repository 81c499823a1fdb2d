-- Every distinct frame's messages with position, kind, type and symbol; unparseable frames as one bad_json row.
WITH f AS (
  SELECT DISTINCT frame_id, received_at, payload FROM quote_frames
), parsed AS (
  SELECT frame_id, payload,
         coalesce(try(json_type(payload)) IN ('OBJECT', 'ARRAY'), FALSE) AS ok,
         try(json_type(payload)) AS jt
  FROM f
), msgs AS (
  SELECT frame_id, 0 AS position, CAST(payload AS JSON) AS m, FALSE AS bad FROM parsed WHERE ok AND jt = 'OBJECT'
  UNION ALL
  SELECT frame_id, i AS position, json_extract(payload, '$[' || i || ']') AS m, FALSE AS bad
  FROM (SELECT frame_id, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM parsed WHERE ok AND jt = 'ARRAY')
  UNION ALL
  SELECT frame_id, 0 AS position, NULL AS m, TRUE AS bad FROM parsed WHERE NOT ok
)
SELECT frame_id, CAST(position AS INTEGER) AS position,
       CASE WHEN bad THEN 'bad_json'
            WHEN json_extract_string(m, '$.T') = 'q' THEN 'quote'
            WHEN json_extract_string(m, '$.T') IN ('t', 'success', 'subscription') THEN 'ignored'
            WHEN json_extract_string(m, '$.T') = 'error' THEN 'error'
            ELSE 'unknown' END AS kind,
       json_extract_string(m, '$.T') AS type,
       json_extract_string(m, '$.S') AS symbol
FROM msgs
