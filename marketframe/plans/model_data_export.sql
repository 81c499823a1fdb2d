-- over: touch_features
-- Touch features and labels of every ticker and day (no ticker or date limits), dates as ISO strings.
SELECT ticker, strftime(date, '%Y-%m-%d') AS date, premarket_pct_change, last_pm_9ma_diff, last_pm_20ma_diff,
       daily_9ma_diff, daily_20ma_diff, daily_ma9_slope, daily_ma20_slope, pm_ma9_slope, pm_ma20_slope,
       CAST(move_status AS INT) AS move_status
FROM touch_features
