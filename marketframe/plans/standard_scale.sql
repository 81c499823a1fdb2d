-- over: direction_features
-- Mean and population deviation of each direction feature over rows dated before the default split;
-- the scale is the deviation, or 1 when it is 0.
WITH dates AS (SELECT date, row_number() OVER (ORDER BY date) AS rn FROM (SELECT DISTINCT date FROM direction_features)),
split AS (SELECT date AS split_date FROM dates
          WHERE rn = greatest(1, CAST(ceil(0.8 * (SELECT count(*) FROM dates)) AS BIGINT))),
train AS (
  SELECT CAST(premarket_pct_change AS DOUBLE) AS premarket_pct_change,
         CAST(daily_ma9_slope AS DOUBLE) AS daily_ma9_slope, CAST(daily_ma20_slope AS DOUBLE) AS daily_ma20_slope,
         CAST(pm_ma9_slope AS DOUBLE) AS pm_ma9_slope, CAST(pm_ma20_slope AS DOUBLE) AS pm_ma20_slope,
         CAST(bb_position AS DOUBLE) AS bb_position, CAST(realized_volatility AS DOUBLE) AS realized_volatility,
         CAST(vix_open AS DOUBLE) AS vix_open, CAST(vix_close AS DOUBLE) AS vix_close,
         CAST(us10y_open AS DOUBLE) AS us10y_open, CAST(us10y_close AS DOUBLE) AS us10y_close,
         CAST(pm_ma9 AS DOUBLE) AS pm_ma9, CAST(pm_ma20 AS DOUBLE) AS pm_ma20
  FROM direction_features t, split WHERE t.date < split.split_date
), long AS (
  UNPIVOT train ON COLUMNS(*) INTO NAME feature VALUE value
)
SELECT feature, avg(value) AS mean, stddev_pop(value) AS stddev,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM long GROUP BY feature
