-- over: touch_features
-- Every touch feature value scaled by the median and interquartile range (linear interpolation) of its
-- values on rows dated before the default split; a zero range scales by 1.
WITH dates AS (SELECT date, row_number() OVER (ORDER BY date) AS rn FROM (SELECT DISTINCT date FROM touch_features)),
split AS (SELECT date AS split_date FROM dates
          WHERE rn = greatest(1, CAST(ceil(0.8 * (SELECT count(*) FROM dates)) AS BIGINT))),
rows AS (
  SELECT t.ticker, t.date, t.date < split.split_date AS is_train,
         CAST(premarket_pct_change AS DOUBLE) AS premarket_pct_change,
         CAST(last_pm_9ma_diff AS DOUBLE) AS last_pm_9ma_diff, CAST(last_pm_20ma_diff AS DOUBLE) AS last_pm_20ma_diff,
         CAST(daily_9ma_diff AS DOUBLE) AS daily_9ma_diff, CAST(daily_20ma_diff AS DOUBLE) AS daily_20ma_diff,
         CAST(daily_ma9_slope AS DOUBLE) AS daily_ma9_slope, CAST(daily_ma20_slope AS DOUBLE) AS daily_ma20_slope,
         CAST(pm_ma9_slope AS DOUBLE) AS pm_ma9_slope, CAST(pm_ma20_slope AS DOUBLE) AS pm_ma20_slope
  FROM touch_features t, split
), long AS (
  UNPIVOT rows ON COLUMNS(* EXCLUDE (ticker, date, is_train)) INTO NAME feature VALUE value
), fit AS (
  SELECT feature, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM long WHERE is_train GROUP BY feature
)
SELECT l.ticker, l.date, l.feature, l.value,
       (l.value - f.median) / CASE WHEN f.iqr = 0 THEN 1.0 ELSE f.iqr END AS scaled, l.is_train
FROM long l LEFT JOIN fit f ON l.feature = f.feature
