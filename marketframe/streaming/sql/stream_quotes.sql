-- Quote messages projected to bid, ask, sizes, quote time (microseconds), mid and a one-sided flag.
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
         CAST(json_extract(m, '$.bp') AS DOUBLE) AS bp, CAST(json_extract(m, '$.ap') AS DOUBLE) AS ap,
         CAST(json_extract(m, '$.bs') AS BIGINT) AS bs, CAST(json_extract(m, '$.as') AS BIGINT) AS az,
         CAST(regexp_replace(json_extract_string(m, '$.t'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS quote_ts
  FROM msgs WHERE json_extract_string(m, '$.T') = 'q'
)
SELECT frame_id, CAST(position AS INTEGER) AS position, ticker, coalesce(bp, 0.0) AS bid, coalesce(ap, 0.0) AS ask,
       coalesce(bs, 0) AS bid_size, coalesce(az, 0) AS ask_size, quote_ts,
       (coalesce(bp, 0.0) + coalesce(ap, 0.0)) / 2 AS mid, bp IS NULL OR ap IS NULL AS one_sided
FROM q
