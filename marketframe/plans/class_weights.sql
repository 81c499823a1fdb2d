-- over: touch_features
-- Balanced weights n / (3 * count) of the first-touch classes, over rows dated before the default split
-- (the ceil(0.8 k)-th of the k distinct dates).
WITH dates AS (SELECT date, row_number() OVER (ORDER BY date) AS rn FROM (SELECT DISTINCT date FROM touch_features)),
split AS (SELECT date AS split_date FROM dates
          WHERE rn = greatest(1, CAST(ceil(0.8 * (SELECT count(*) FROM dates)) AS BIGINT))),
train AS (SELECT t.* FROM touch_features t, split WHERE t.date < split.split_date)
SELECT CAST(move_status AS INT) AS move_status, count(*) AS count,
       (SELECT count(*) FROM train) / (3.0 * count(*)) AS weight
FROM train GROUP BY move_status
