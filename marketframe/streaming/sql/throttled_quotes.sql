-- Per ticker in arrival order: the first quote, then each quote at least 10 s after the last emitted one.
WITH RECURSIVE f AS (
  SELECT DISTINCT frame_id, received_at, payload FROM quote_frames
), parsed AS (
  SELECT frame_id, received_at, payload, coalesce(try(json_type(payload)) IN ('OBJECT', 'ARRAY'), FALSE) AS ok,
         try(json_type(payload)) AS jt
  FROM f
), msgs AS (
  SELECT frame_id, received_at, 0 AS position, CAST(payload AS JSON) AS m FROM parsed WHERE ok AND jt = 'OBJECT'
  UNION ALL
  SELECT frame_id, received_at, i AS position, json_extract(payload, '$[' || i || ']') AS m
  FROM (SELECT frame_id, received_at, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM parsed WHERE ok AND jt = 'ARRAY')
), q AS (
  SELECT frame_id, received_at, position, json_extract_string(m, '$.S') AS ticker,
         CAST(json_extract(m, '$.bp') AS DOUBLE) AS bp, CAST(json_extract(m, '$.ap') AS DOUBLE) AS ap,
         CAST(json_extract(m, '$.bs') AS BIGINT) AS bs, CAST(json_extract(m, '$.as') AS BIGINT) AS az,
         CAST(regexp_replace(json_extract_string(m, '$.t'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS quote_ts
  FROM msgs WHERE json_extract_string(m, '$.T') = 'q'
), qq AS (
  SELECT frame_id, received_at, CAST(position AS INTEGER) AS position, ticker, coalesce(bp, 0.0) AS bid, coalesce(ap, 0.0) AS ask,
         quote_ts, (coalesce(bp, 0.0) + coalesce(ap, 0.0)) / 2 AS mid
  FROM q
), o AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY received_at, frame_id, position) AS rn FROM qq
), walk AS (
  SELECT ticker, rn, quote_ts AS last_ts, quote_ts IS NOT NULL AS emit FROM o WHERE rn = 1
  UNION ALL
  SELECT o.ticker, o.rn,
         CASE WHEN o.quote_ts IS NOT NULL AND (w.last_ts IS NULL OR o.quote_ts >= w.last_ts + INTERVAL 10 SECOND)
              THEN o.quote_ts ELSE w.last_ts END,
         o.quote_ts IS NOT NULL AND (w.last_ts IS NULL OR o.quote_ts >= w.last_ts + INTERVAL 10 SECOND)
  FROM walk w JOIN o ON o.ticker = w.ticker AND o.rn = w.rn + 1
), kept AS (
  SELECT o.frame_id, o.position, o.ticker, o.bid, o.ask, o.quote_ts, o.mid
  FROM o JOIN walk ON o.ticker = walk.ticker AND o.rn = walk.rn WHERE walk.emit
)
SELECT * FROM kept
