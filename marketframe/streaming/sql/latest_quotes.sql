-- The quote with the greatest quote time per ticker (ties: larger frame_id, then position).
WITH f AS (
  SELECT DISTINCT frame_id, received_at, payload FROM quote_frames
), parsed AS (
  SELECT frame_id, payload, coalesce(try(json_type(payload)) IN ('OBJECT', 'ARRAY'), FALSE) AS ok,
         try(json_type(payload)) AS jt
  FROM f
), msgs AS (
  SELECT frame_id, 0 AS position, CAST(payload AS JSON) AS m FROM parsed WHERE ok AND jt = 'OBJECT'
  UNION ALL
  SELECT frame_id, i AS position, json_extract(payload, '$[' || i || ']') AS m
  FROM (SELECT frame_id, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM parsed WHERE ok AND jt = 'ARRAY')
), q AS (
  SELECT frame_id, position, json_extract_string(m, '$.S') AS ticker,
         coalesce(CAST(json_extract(m, '$.bp') AS DOUBLE), 0.0) AS bid,
         coalesce(CAST(json_extract(m, '$.ap') AS DOUBLE), 0.0) AS ask,
         coalesce(CAST(json_extract(m, '$.bs') AS BIGINT), 0) AS bid_size,
         coalesce(CAST(json_extract(m, '$.as') AS BIGINT), 0) AS ask_size,
         CAST(regexp_replace(json_extract_string(m, '$.t'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS quote_ts
  FROM msgs WHERE json_extract_string(m, '$.T') = 'q'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY quote_ts DESC NULLS LAST, frame_id DESC, position DESC) AS rn
  FROM q
)
SELECT ticker, bid, ask, bid_size, ask_size, quote_ts, (bid + ask) / 2 AS mid FROM r WHERE rn = 1
