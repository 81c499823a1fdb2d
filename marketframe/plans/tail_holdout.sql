-- over: touch_features
-- Per ticker, the earliest floor(0.9 n) of its n rows dated before the default split train and the
-- rest validate; rows on or after the split are test.
WITH dates AS (SELECT date, row_number() OVER (ORDER BY date) AS rn FROM (SELECT DISTINCT date FROM touch_features)),
split AS (SELECT date AS split_date FROM dates
          WHERE rn = greatest(1, CAST(ceil(0.8 * (SELECT count(*) FROM dates)) AS BIGINT))),
r AS (
  SELECT t.ticker, t.date, t.date < split.split_date AS tr FROM touch_features t, split
), n AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, tr ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY ticker, tr) AS cnt FROM r
)
SELECT ticker, date, CASE WHEN NOT tr THEN 'test' WHEN rn <= floor(cnt * 0.9) THEN 'train' ELSE 'validation' END AS part
FROM n
