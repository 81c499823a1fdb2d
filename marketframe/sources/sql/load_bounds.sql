-- Exchange-time bounds, row count and landing time of each landed load.
SELECT load_id, symbol,
       CASE timeframe WHEN 'five_min' THEN '5min' WHEN 'hour' THEN 'hourly' WHEN 'thirty_min' THEN '30min' ELSE timeframe END AS timeframe,
       min(timezone('America/New_York', "timestamp")) AS first_ts,
       max(timezone('America/New_York', "timestamp")) AS last_ts,
       count(*) AS row_count,
       max(landed_at) AS landed_at
FROM vendor_bars GROUP BY 1, 2, 3
